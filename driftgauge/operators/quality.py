"""Binary classification metrics computed from a score column and a label column.

A row is usable if its label is 0 or 1 and its score is finite. Groups without usable rows are
kept, with null metrics. ``weight`` names a column of frequency weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from driftgauge.config import DECISION_THRESHOLD
from driftgauge.functions.values import finite_or_null, is_binary_label
from driftgauge.operators.ordering import ValueRanges, cumulative_weights
from driftgauge.operators.skew import deduplicate_with_counts
from driftgauge.session import materialize

# Names of class 0 and class 1 in reports.
CLASS_NAMES = ("Legit", "Fraud")

CLASS_WEIGHTS = ("positives", "negatives")


def class_f1(correct_col: str) -> Column:
    """Compute a class's F1 from its correct-prediction count; null if the class never occurs."""
    return try_divide(
        2 * col(correct_col), 2 * col(correct_col) + col("fp") + col("fn")
    )


def macro_f1() -> Column:
    """Compute the unweighted mean F1 over the classes present in the labels or predictions."""
    negative_f1 = class_f1("tn")
    positive_f1 = class_f1("tp")
    return coalesce((negative_f1 + positive_f1) / 2, negative_f1, positive_f1)


def scored_values(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    target: str,
    weight: str | None = None,
) -> DataFrame:
    """Select the score as ``value``, with ``positives`` and ``negatives`` weight columns.

    Unusable rows get a null value and zero weights.
    """
    value = when(is_binary_label(target), finite_or_null(col(score).cast("double")))
    row_weight = col(weight) if weight else lit(1)

    def get_label_weight(label: int) -> Column:
        return when(value.isNotNull() & (col(target) == label), row_weight).otherwise(0)

    return df.select(
        *keys,
        value.alias("value"),
        get_label_weight(1).alias("positives"),
        get_label_weight(0).alias("negatives"),
    )


def confusion_matrix(
    df: DataFrame,
    keys: Sequence[str] = ("week",),
    score: str = "score",
    target: str = "target",
    weight: str | None = None,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and macro ``f1`` for each group."""
    scores_df = scored_values(df, keys, score, target, weight)
    return (
        scores_df.groupBy(*keys).agg(*_confusion_counts()).withColumn("f1", macro_f1())
    )


def cumulative_class_counts(
    scores_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, ValueRanges]:
    """Compute cumulative class counts over each group's distinct scores, in descending order."""
    return cumulative_weights(scores_df, keys, CLASS_WEIGHTS, descending=True)


def quality_from_values(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute :func:`quality` metrics from raw or pre-aggregated :func:`scored_values` output."""
    cumulative_df, _ = cumulative_class_counts(scores_df, keys)
    tp = col("positives_through")
    precision = try_divide(tp, tp + col("negatives_through"))
    avg_precision = coalesce(try_divide("precision_sum", "n_positive"), lit(0.0))
    return (
        cumulative_df.groupBy(*keys)
        .agg(
            zeroifnull(F.sum(col("positives") + col("negatives"))).alias("n_usable"),
            zeroifnull(F.sum("positives")).alias("n_positive"),
            F.sum(col("positives") * precision).alias("precision_sum"),
            *_confusion_counts(),
        )
        .withColumns(
            {"f1": macro_f1(), "pr_auc": when(col("n_usable") > 0, avg_precision)}
        )
        .drop("precision_sum")
    )


def quality(
    df: DataFrame,
    keys: Sequence[str] = ("week",),
    score: str = "score",
    target: str = "target",
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_usable``, ``n_positive``, confusion counts, macro ``f1`` and ``pr_auc`` by group.

    ``pr_auc`` is the exact step-wise average precision: tied scores share one threshold and nothing
    is interpolated (Davis and Goadrich, 2006). ``df`` is scanned once.
    """
    return quality_from_values(scored_values(df, keys, score, target, weight), keys)


def precision_recall_curve(
    df: DataFrame,
    keys: Sequence[str] = ("week",),
    score: str = "score",
    target: str = "target",
) -> DataFrame:
    """Return each group's precision-recall curve.

    Every distinct score in the positive class is a threshold. Steps are numbered in descending
    score order.
    """
    cumulative_df, ranges = cumulative_class_counts(
        scored_values(df, keys, score, target), keys
    )
    thresholds_df = cumulative_df.filter(col("positives") > 0).withColumn(
        "step", lit(1)
    )
    if ranges.heavy:
        thresholds_df = materialize(thresholds_df)
    tp = col("positives_through")
    fp = col("negatives_through")
    return ranges.accumulate(
        thresholds_df, keys, ["step"], ranges.offsets(thresholds_df, keys, ["step"])
    ).select(
        *keys,
        col("step_through").alias("step"),
        col("value").alias("cut"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        (tp / col("positives_total")).alias("recall"),
    )


def classification_report(
    counts_df: DataFrame,
    keys: Sequence[str] = ("week",),
    class_names: Sequence[str] = CLASS_NAMES,
) -> DataFrame:
    """Report precision, recall, F1 and support per class, plus accuracy and macro/weighted averages.

    ``counts_df`` holds the confusion counts of each group.
    """
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    classes = col("classes")
    metrics = ("precision", "recall", "f1")

    def build_row(label: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            value.cast("double").alias(metric) for metric, value in zip(metrics, values)
        )
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    def build_class_row(
        label: str, class_tp: Column, class_fp: Column, class_fn: Column
    ) -> Column:
        n_predicted = class_tp + class_fp
        support = class_tp + class_fn
        divisors = (n_predicted, support, (n_predicted + support) / 2)
        values = [zeroifnull(try_divide(class_tp, divisor)) for divisor in divisors]
        return when(n_predicted + support > 0, build_row(label, values, support))

    def average_metric(metric: str, weighted: bool) -> Column:
        def add(acc: Column, entry: Column) -> Column:
            return acc + entry[metric] * (entry["support"] if weighted else 1)

        return aggregate(classes, lit(0.0), add) / (n if weighted else size(classes))

    class_rows = array(
        build_class_row(class_names[0], tn, fn, fp),
        build_class_row(class_names[1], tp, fp, fn),
    )
    summary_rows = array(
        build_row("accuracy", [lit(None), lit(None), (tp + tn) / n], n),
        build_row(
            "macro avg", [average_metric(metric, False) for metric in metrics], n
        ),
        build_row(
            "weighted avg", [average_metric(metric, True) for metric in metrics], n
        ),
    )
    non_empty_df = counts_df.filter(n > 0).withColumn(
        "classes", array_compact(class_rows)
    )
    return non_empty_df.select(*keys, inline(concat(classes, summary_rows)))


def class_balance(
    df: DataFrame, keys: Sequence[str] = (), target: str = "target"
) -> DataFrame:
    """Compute each group's label counts, positive rate and class-balancing weight."""
    return _aggregate_class_balance(df.withColumn("copies", lit(1)), keys, target).drop(
        "n_txns"
    )


def batch_profile(df: DataFrame, keys: Sequence[str] = ("week",)) -> DataFrame:
    """Compute :func:`class_balance` metrics and the number of distinct transactions."""
    return _aggregate_class_balance(
        deduplicate_with_counts(df, "txn_id", [*keys, "target"]), keys, "target"
    )


def _aggregate_class_balance(
    payments_df: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("copies"))))

    n_rows = count_where(lit(True))
    n_positive = count_where(col(target) == 1)
    n_negative = count_where(col(target) == 0)
    return payments_df.groupBy(*keys).agg(
        n_rows.alias("n_rows"),
        count("*").alias("n_txns"),
        n_positive.alias("n_positive"),
        n_negative.alias("n_negative"),
        (n_rows - n_positive - n_negative).alias("n_unlabelled"),
        try_divide(n_positive, n_positive + n_negative).alias("positive_rate"),
        try_divide(n_negative, n_positive).alias("class_weight"),
    )


def _confusion_counts() -> list[Column]:
    predicted_positive = col("value") > DECISION_THRESHOLD
    cells = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
        "tn": (~predicted_positive, "negatives"),
    }
    return [
        zeroifnull(F.sum(when(condition, col(weight)))).alias(name)
        for name, (condition, weight) in cells.items()
    ]
