"""Join late-arriving labels to payments and measure their effect on model quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when, zeroifnull

from driftgauge.config import Thresholds
from driftgauge.functions.status import is_f1_below_threshold
from driftgauge.functions.values import (
    null_as_false,
    is_binary_label,
    label,
    prediction,
)
from driftgauge.operators.comparison import compare_variants
from driftgauge.operators.skew import deduplicate_with_counts
from driftgauge.session import materialize

LABEL_WINDOW_DAYS = 30


def filter_resolved_labels(label_events_df: DataFrame) -> DataFrame:
    """Keep label events resolved as fraud or legitimate, and drop their free text."""
    resolved_df = label_events_df.filter(is_binary_label("target"))
    return resolved_df.select("label_id", "txn_id", "labelled_at", "target")


def attach_labels(payments_df: DataFrame, label_events_df: DataFrame) -> DataFrame:
    """Set each deduplicated payment's ``target`` to its latest resolved label, if it has one.

    The original label is kept as ``batch_target``, and ``label_change`` records the change type.
    """
    sort_key = struct("labelled_at", "label_id", "target")
    latest_labels_df = (
        filter_resolved_labels(label_events_df)
        .distinct()
        .groupBy("txn_id")
        .agg(count("*").alias("n_verdicts"), F.max(sort_key).alias("verdict"))
    )
    batch_target = col("batch_target")
    resolved_target = coalesce("verdict.target", batch_target)
    label_change = (
        when(resolved_target.isNull(), "unlabelled")
        .when(batch_target.isNull(), "filled")
        .when(resolved_target != batch_target, "corrected")
        .otherwise("kept")
    )
    payments_df = payments_df.withColumn("batch_target", label("target")).drop("target")
    return payments_df.join(latest_labels_df, "txn_id", "left").select(
        *payments_df.columns,
        zeroifnull("n_verdicts").alias("n_verdicts"),
        "verdict.label_id",
        resolved_target.alias("target"),
        label_change.alias("label_change"),
    )


def prediction_outcomes(
    joined_df: DataFrame, max_delay_days: int = LABEL_WINDOW_DAYS
) -> DataFrame:
    """Classify predictions as TP, FP, TN or FN for labels assigned within ``max_delay_days``.

    ``joined_df`` contains label events joined to their scored payments.
    """
    delay = col("labelled_at") - col("event_ts")
    is_flagged = col("prediction") == 1
    is_correct = col("prediction") == col("target")
    outcome = (
        when(is_flagged & is_correct, "tp")
        .when(is_flagged, "fp")
        .when(is_correct, "tn")
        .when(~is_correct, "fn")
    )
    return (
        joined_df.filter(
            delay.between(
                expr("INTERVAL 0 DAYS"), expr(f"INTERVAL {max_delay_days} DAYS")
            )
        )
        .select(
            "label_id",
            "txn_id",
            "week",
            "target",
            delay.cast("interval second").cast("long").alias("delay_s"),
            prediction("score").alias("prediction"),
        )
        .withColumn("outcome", outcome)
    )


def recompute_quality(
    df: DataFrame, label_events_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compare weekly quality before and after late labels, and flag cleared F1 breaches."""
    payments_df = deduplicate_with_counts(df, "txn_id", ["week", "target", "score"])
    is_changed = col("label_change").isin("filled", "corrected").alias("changed")
    labelled_df = materialize(
        attach_labels(payments_df, label_events_df).select(
            "week", "copies", "score", "batch_target", "target", is_changed
        )
    )
    n_changed = F.sum(when(col("changed"), col("copies")).otherwise(0))
    variants = {"old": ("score", "batch_target"), "new": ("score", "target")}
    is_breach_cleared = is_f1_below_threshold("old_f1", limits) & null_as_false(
        col("new_f1") >= limits.f1_floor
    )
    return (
        labelled_df.groupBy("week")
        .agg(n_changed.alias("n_changed"))
        .join(compare_variants(labelled_df, ["week"], variants, "copies"), "week")
        .select("week", "n_changed", "old_f1", "old_pr_auc", "new_f1", "new_pr_auc")
        .withColumn("breach_cleared", is_breach_cleared)
    )
