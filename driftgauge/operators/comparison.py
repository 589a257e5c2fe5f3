"""Compare two models, or two sets of labels, on the same rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from driftgauge.config import HOLDOUT_DAYS, Thresholds
from driftgauge.functions.status import is_drifted
from driftgauge.functions.values import null_as_false, is_finite, is_binary_label
from driftgauge.functions.weeks import within_days
from driftgauge.operators.columns import feature_name
from driftgauge.operators.histograms import unpivot_with_slots
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import psi_by_feature
from driftgauge.operators.quality import confusion_matrix, quality
from driftgauge.operators.skew import deduplicate_with_counts
from driftgauge.operators.volume import latest_event_date

# Maps each variant name to its (score column, label column).
Variants = Mapping[str, tuple[str, str]]

COMPARISON_VARIANTS = {
    "current": ("current_score", "target"),
    "candidate": ("candidate_score", "target"),
}


def compare_variants(
    df: DataFrame,
    keys: Sequence[str],
    variants: Variants,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute ``<variant>_n_usable``, ``<variant>_f1`` and ``<variant>_pr_auc`` per group."""
    metrics_df = quality(
        _unpivot_variants(df, keys, variants, weight_col),
        [*keys, "variant"],
        weight=weight_col,
    )
    return _pivot_variants(metrics_df, keys, variants, ["n_usable", "f1", "pr_auc"])


def evaluate_candidate(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Evaluate ``current_score`` and ``candidate_score``; ``promote`` requires a strictly higher F1."""
    is_improved = null_as_false(col("candidate_f1") > col("current_f1"))
    return compare_variants(df, keys, COMPARISON_VARIANTS, weight_col).select(
        *keys,
        zeroifnull("current_n_usable").alias("n_rows"),
        "current_f1",
        "current_pr_auc",
        "candidate_f1",
        "candidate_pr_auc",
        is_improved.alias("promote"),
    )


def recent_holdout(df: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Return rows from the latest ``days`` calendar days of event time."""
    return df.filter(within_days("event_ts", latest_event_date(df), days))


def compare_models(
    holdout_df: DataFrame, shadow_scores_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Compare each registered model with the production model on rows scored by both."""
    metrics_df = evaluate_candidate(
        _pair(holdout_df, shadow_scores_df), ["model_id"], "copies"
    )
    all_models_df = registry_df.select("model_id").join(metrics_df, "model_id", "left")
    return all_models_df.fillna({"n_rows": 0, "promote": False})


def compare_models_by_bin(
    holdout_df: DataFrame,
    shadow_scores_df: DataFrame,
    profile: Profile,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute both models' F1 per bin of each drifted feature. Unbinned values go to bin -1."""
    drifted_features = _find_drifted_features(holdout_df, profile, limits)
    selected_profile = profile.only(drifted_features) if drifted_features else profile
    paired_df = _pair(holdout_df, shadow_scores_df, selected_profile.features).filter(
        lit(bool(drifted_features))
    )

    passthrough_cols = [
        "model_id",
        "copies",
        "target",
        "current_score",
        "candidate_score",
    ]
    binned_df = _bin_feature_values(paired_df, selected_profile, passthrough_cols)
    keys = ["model_id", "feature_index", "bin"]
    counts_df = confusion_matrix(
        _unpivot_variants(binned_df, keys, COMPARISON_VARIANTS, "copies"),
        [*keys, "variant"],
        weight="copies",
    )
    counts_df = counts_df.withColumn("n_rows", expr("tp + fp + fn + tn"))
    return _pivot_variants(
        counts_df, keys, COMPARISON_VARIANTS, ["n_rows", "f1"]
    ).select(
        "model_id",
        feature_name(selected_profile.features),
        "bin",
        col("current_n_rows").alias("n_rows"),
        "current_f1",
        "candidate_f1",
    )


def compare_by_drifted_bin(
    scored_df: DataFrame, profile: Profile, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compare ``current_score`` with ``candidate_score`` per bin of each drifted feature.

    Unbinned values go to bin -1. Overall metrics are reported as feature ``all``, bin 0.
    """
    passthrough_cols = ["target", "current_score", "candidate_score"]
    keys = ["feature", "bin"]
    slices_df = scored_df.select(
        lit("all").alias("feature"), lit(0).alias("bin"), *passthrough_cols
    )
    if drifted_features := _find_drifted_features(scored_df, profile, limits):
        selected_profile = profile.only(drifted_features)
        binned_df = _bin_feature_values(scored_df, selected_profile, passthrough_cols)
        slices_df = slices_df.union(
            binned_df.select(
                feature_name(selected_profile.features), "bin", *passthrough_cols
            )
        )

    metrics = ["tp", "fp", "f1", "pr_auc"]
    metrics_df = quality(
        _unpivot_variants(slices_df, keys, COMPARISON_VARIANTS, None),
        [*keys, "variant"],
    )
    return _pivot_variants(
        metrics_df, keys, COMPARISON_VARIANTS, ["n_usable", "n_positive", *metrics]
    ).select(
        *keys,
        col("current_n_usable").alias("n_rows"),
        col("current_n_positive").alias("n_positive"),
        *(f"{name}_{metric}" for name in COMPARISON_VARIANTS for metric in metrics),
        null_as_false(col("candidate_f1") > col("current_f1")).alias("improved"),
    )


def _find_drifted_features(
    df: DataFrame, profile: Profile, limits: Thresholds
) -> list[str]:
    drifted_df = psi_by_feature(df, profile, []).filter(is_drifted("psi", limits))
    return drifted_df.agg(collect_list("feature")).first()[0]


def _bin_feature_values(
    df: DataFrame, profile: Profile, passthrough_cols: Sequence[str]
) -> DataFrame:
    bin_index = greatest(col("slot") - 1, lit(-1))
    return unpivot_with_slots(df, profile, passthrough_cols).withColumn(
        "bin", bin_index
    )


def _pair(
    holdout_df: DataFrame,
    shadow_scores_df: DataFrame,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Join labelled payments to each model's shadow scores, keeping rows where both are finite."""
    valid_df = holdout_df.filter(is_binary_label("target") & is_finite("score"))
    payments_df = deduplicate_with_counts(
        valid_df, "txn_id", ["target", "score", *passthrough_cols]
    )
    candidate_scores_df = shadow_scores_df.filter(is_finite("score")).select(
        "txn_id", "model_id", col("score").alias("candidate_score")
    )
    paired_df = payments_df.withColumnRenamed("score", "current_score").join(
        candidate_scores_df.distinct(), "txn_id"
    )
    return paired_df.drop("txn_id")


def _unpivot_variants(
    df: DataFrame, keys: Sequence[str], variants: Variants, weight_col: str | None
) -> DataFrame:
    variant_structs = (
        struct(
            lit(name).alias("variant"),
            col(score_col).alias("score"),
            col(target_col).alias("target"),
        )
        for name, (score_col, target_col) in variants.items()
    )
    return df.select(
        *keys, *([weight_col] if weight_col else []), inline(array(*variant_structs))
    )


def _pivot_variants(
    metrics_df: DataFrame,
    keys: Sequence[str],
    variants: Variants,
    metrics: Sequence[str],
) -> DataFrame:
    return metrics_df.groupBy(*keys).agg(
        *(
            F.max(when(col("variant") == name, col(metric))).alias(f"{name}_{metric}")
            for name in variants
            for metric in metrics
        )
    )
