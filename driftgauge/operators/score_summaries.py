"""Approximate average precision, accurate to within 0.01, from mergeable weekly score summaries.

A summary merges adjacent scores into their maximum as long as neither class's cumulative count (in
descending score order) grows by more than a small fraction. The error bound is relative, so it
holds for rare positives and for any union of summaries, and errors from repeated downsampling are
only additive. Scores are downsampled per task, per week and per span of weeks, for a total error
of 0.4%, which changes average precision by at most twice that amount.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    floor,
    isnull,
    log,
    max_by,
    min_by,
)

from driftgauge.functions.values import nested_literal
from driftgauge.operators.quality import (
    CLASS_WEIGHTS,
    quality_from_values,
    cumulative_class_counts,
    scored_values,
)
from driftgauge.operators.runs import (
    VALUES_IN_MEMORY,
    iter_table_chunks,
    group_row_indices,
)
from driftgauge.operators.volume import list_weeks
from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

TASK_ERROR = 0.001
WEEK_ERROR = 0.002
SPAN_ERROR = 0.001

_SUMMARY_SCHEMA = "week int, value double, positives bigint, negatives bigint"


def score_summary(
    df: DataFrame, score: str = "score", target: str = "target"
) -> DataFrame:
    """Summarize each week's scores as a few thousand weighted points, regardless of row count.

    The input is scanned once and downsampled map-side, so only the summary points are shuffled.
    """
    scores_df = scored_values(df, ["week"], score, target)
    return _downsample(
        scores_df.mapInArrow(_downsample_partition, _SUMMARY_SCHEMA), "week", WEEK_ERROR
    )


def approx_average_precision(summary_df: DataFrame) -> DataFrame:
    """Compute weekly and cumulative average precision from :func:`score_summary` output.

    Weeks are merged into spans of length 1, 2, 4 and so on, as in a Fenwick tree. With n weeks,
    each week belongs to at most log n spans, and each cumulative result needs at most log n spans.
    """
    weeks = list_weeks(summary_df)
    span_lengths = {span: span & -span for span in range(1, len(weeks) + 1)}
    source_weeks = [
        weeks[span - length : span] for span, length in span_lengths.items()
    ]
    target_weeks = [
        weeks[span - 1 : span - 1 + length] for span, length in span_lengths.items()
    ]
    spans_by_week = [
        [span for span, span_weeks in enumerate(source_weeks) if week in span_weeks]
        for week in weeks
    ]

    def explode_at(lists: list[list[int]], index: Column) -> Column:
        return explode(nested_literal(lists, "array<array<int>>")[index])

    week_index = array_position(nested_literal(weeks, "array<int>"), col("week")) - 1
    spans_df = _downsample(
        summary_df.withColumn("span", explode_at(spans_by_week, week_index)),
        "span",
        SPAN_ERROR,
    )
    cumulative_df = spans_df.withColumn("week", explode_at(target_weeks, col("span")))
    combined_df = summary_df.unionByName(cumulative_df, allowMissingColumns=True)
    is_weekly = col("alone")
    metrics_df = quality_from_values(
        combined_df.withColumn("alone", isnull("span")), ["week", "alone"]
    )
    return metrics_df.groupBy("week").agg(
        *(
            max_by(name, is_weekly).alias(name)
            for name in ("n_usable", "n_positive", "pr_auc")
        ),
        min_by("pr_auc", is_weekly).alias("pr_auc_to_date"),
    )


def _downsample(points_df: DataFrame, key: str, relative_error: float) -> DataFrame:
    cumulative_df, _ = cumulative_class_counts(points_df, [key])
    log_buckets = (
        floor(log(f"{weight}_through") / math.log1p(relative_error))
        for weight in CLASS_WEIGHTS
    )
    return (
        cumulative_df.groupBy(key, *log_buckets)
        .agg(F.max("value").alias("value"), *(F.sum(w).alias(w) for w in CLASS_WEIGHTS))
        .select(key, "value", *CLASS_WEIGHTS)
    )


def _downsample_partition(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sample each class's scores at geometrically spaced ranks, in descending score order.

    A sampled score's weight counts itself and the lower scores skipped before the next sample.
    """
    for table in iter_table_chunks(batches, VALUES_IN_MEMORY // 4):
        row_indices, bounds = group_row_indices(table, ["week"])
        scores, *class_counts = (
            table[name].to_numpy() for name in ("value", *CLASS_WEIGHTS)
        )
        for start, end in pairwise(bounds):
            week_rows = row_indices[start:end]
            # A zero-weight placeholder preserves weeks with no usable rows.
            values = [[np.nan]]
            weights = [np.zeros((1, 2), np.int64)]
            for counts, one_hot in zip(class_counts, np.eye(2, dtype=np.int64)):
                class_scores = np.sort(scores[week_rows[counts[week_rows] > 0]])[::-1]
                n_steps = math.log1p(len(class_scores)) / math.log1p(TASK_ERROR)
                ranks = (
                    np.unique(np.ceil((1 + TASK_ERROR) ** np.arange(n_steps))).astype(
                        int
                    )
                    - 1
                )
                ranks = ranks[ranks < len(class_scores)]
                values.append(class_scores[ranks])
                weights.append(
                    np.outer(np.diff(ranks, append=len(class_scores)), one_hot)
                )
            values = pa.array(np.concatenate(values), from_pandas=True)
            columns = [pa.repeat(table["week"][week_rows[0]], len(values)), values]
            yield pa.record_batch(
                [*columns, *np.concatenate(weights).T], table.column_names
            )
