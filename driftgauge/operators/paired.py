"""Exact comparison of each batch's empirical CDF with the baseline's.

Both sides are partitioned into the same value ranges and shuffled once, as sorted runs. A task
receives one range of one feature, with the baseline's values in that range (once, regardless of
the number of batches) and each side's count below it. Spark then aggregates across ranges.

A range that is too large for memory is exploded into single values, which Spark sorts. The task
then processes it in slices of bounded size, carrying the running counts from one to the next.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lead,
    lit,
    sequence,
    size,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftgauge.functions.values import nested_literal
from driftgauge.operators.columns import quoted
from driftgauge.operators.ordering import (
    RANGE_COLUMN,
    ValueRanges,
    cumulative_frame,
    unbounded_frame,
)
from driftgauge.operators.runs import group_row_indices, build_sorted_runs
from driftgauge.operators.skew import broadcast_if_small, get_group_limit
from driftgauge.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of values a task holds in memory, as a multiple of the group limit.
_SLICE_GROUPS = 16
_RANGE_KEY = ["feature_index", RANGE_COLUMN]

_METRICS_SCHEMA = """feature_index int, n_baseline bigint, n_values bigint, gap double, area double,
    n_distinct bigint, categories array<struct<n: bigint, base: bigint>>"""


def compare_distributions(
    baseline_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    few: int,
) -> DataFrame:
    """Compute the inputs to the two-sample tests, one row per group and ``feature_index``.

    ``n_baseline`` and ``n_values`` count each side's finite values, and ``n_distinct`` the
    distinct values across both. ``statistic`` is the largest gap between the CDFs (KS statistic)
    and ``distance`` the area between them (Wasserstein distance); both are null if a side is
    empty. If ``n_distinct`` is at most ``few``, ``categories`` has each value's count per side.
    """
    feature_cols = list(map(quoted, features))
    combined_df = df.select(
        *keys, lit(False).alias("is_baseline"), *feature_cols
    ).unionByName(
        baseline_df.select(lit(True).alias("is_baseline"), *feature_cols),
        allowMissingColumns=True,
    )
    side_keys = [*keys, "is_baseline"]
    ranges = ValueRanges.plan(combined_df, features)
    cuts = ranges.cuts
    max_values = _SLICE_GROUPS * get_group_limit(df)
    runs_df = materialize(build_sorted_runs(combined_df, features, side_keys, cuts))
    offsets_df = _compute_range_offsets(runs_df, side_keys, cuts)
    if ranges.heavy:
        runs_df = _explode_large_ranges(runs_df, side_keys, max_values)
    schema = StructType(
        [*combined_df.schema.fields[: len(keys)], *StructType.fromDDL(_METRICS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_partition_metrics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (feature_index, range_index), chunks in groupby(
            _split_by_range(batches), itemgetter(0)
        ):
            slices = _iter_slices(
                map(itemgetter(1), chunks),
                max_values,
                cuts[feature_index][range_index : range_index + 1],
            )
            lower_bound = cuts[feature_index][max(range_index - 1, 0) : range_index]
            for metrics in _compute_range_metrics(slices, lower_bound, keys, few):
                output_rows = [
                    {"feature_index": feature_index, **row} for row in metrics
                ]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        _repartition_ranges(
            runs_df.unionByName(offsets_df, allowMissingColumns=True), cuts
        )
        .sortWithinPartitions(*_RANGE_KEY, get("values", 0))
        .mapInArrow(compute_partition_metrics, schema)
        .groupBy(*keys, "feature_index", "n_baseline", "n_values")
        .agg(
            F.max("gap").alias("statistic"),
            F.sum("area").alias("distance"),
            F.sum("n_distinct").alias("n_distinct"),
            flatten(collect_list("categories")).alias("categories"),
        )
    )


def _repartition_ranges(
    runs_df: DataFrame, cuts: Sequence[Sequence[float]]
) -> DataFrame:
    """Repartition to about one slice's worth of ranges per task, keeping Arrow batches small."""
    n_partitions = sum(map(len, cuts)) // _SLICE_GROUPS
    if n_partitions <= runs_df.sparkSession.sparkContext.defaultParallelism:
        return runs_df.repartition(*_RANGE_KEY)
    return runs_df.repartition(n_partitions, *_RANGE_KEY)


def _compute_range_offsets(
    runs_df: DataFrame, side_keys: Sequence[str], cuts: Sequence[Sequence[float]]
) -> DataFrame:
    """Compute ``n_before`` and ``n_total`` per side and range, forward-filling empty ranges."""
    range_sizes_df = runs_df.groupBy(*side_keys, "feature_index", RANGE_COLUMN).agg(
        F.sum("n").alias("n")
    )
    window = Window.partitionBy(*side_keys, "feature_index").orderBy(RANGE_COLUMN)
    last_range = nested_literal([len(points) for points in cuts], "array<int>")[
        col("feature_index")
    ]
    empty_until = coalesce(lead(RANGE_COLUMN).over(window) - 1, last_range)
    n_in_range = when(col(RANGE_COLUMN) == col("occupied"), col("n")).otherwise(0)
    return (
        range_sizes_df.select(
            "*",
            F.sum("n").over(cumulative_frame(window)).alias("n_through"),
            F.sum("n").over(unbounded_frame(window)).alias("n_total"),
            empty_until.alias("empty_until"),
        )
        .withColumnRenamed(RANGE_COLUMN, "occupied")
        .withColumn(RANGE_COLUMN, explode(sequence("occupied", "empty_until")))
        .withColumn("n_before", col("n_through") - n_in_range)
        .select(*side_keys, "feature_index", RANGE_COLUMN, "n_before", "n_total")
    )


def _explode_large_ranges(
    runs_df: DataFrame, side_keys: Sequence[str], max_values: int
) -> DataFrame:
    """Explode ranges with more than ``max_values`` values into one run per distinct value."""
    range_sizes_df = runs_df.groupBy(*_RANGE_KEY).agg(
        F.sum(size("values")).alias("size")
    )
    large_ranges_df = broadcast_if_small(range_sizes_df.where(col("size") > max_values))
    if large_ranges_df.isEmpty():
        return runs_df
    exploded_cols = inline(arrays_zip("values", "counts")).alias("value", "n")
    single_value_runs_df = (
        runs_df.join(large_ranges_df, _RANGE_KEY, "left_semi")
        .select(*side_keys, *_RANGE_KEY, exploded_cols)
        .groupBy(*side_keys, *_RANGE_KEY, "value")
        .agg(array("value").alias("values"), array(F.sum("n")).alias("counts"))
        .drop("value")
    )
    return runs_df.join(large_ranges_df, _RANGE_KEY, "left_anti").unionByName(
        single_value_runs_df, allowMissingColumns=True
    )


class _RangeSample(NamedTuple):
    """One side's data in a range. ``levels`` is its CDF before the first value and at each one."""

    values: np.ndarray
    counts: np.ndarray
    levels: np.ndarray
    total: int


def _split_by_range(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.Table]]:
    """Split sorted record batches wherever the feature or the range changes."""
    for batch in batches:
        range_keys = np.column_stack([batch[name] for name in _RANGE_KEY])
        start_indices = np.flatnonzero(
            np.diff(range_keys, axis=0, prepend=-1).any(axis=1)
        )
        for start, end in pairwise([*start_indices, len(batch)]):
            yield range_keys[start].tolist(), pa.table(batch[start:end])


def _iter_slices(
    chunks: Iterable[pa.Table], max_values: int, upper_bound: Sequence[float]
) -> Iterator[tuple[pa.Table, Sequence[float]]]:
    """Yield a range in slices of about ``max_values`` values, with their exclusive upper bounds."""
    buffer, n_values = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_values += len(pc.list_flatten(chunk["values"]))
        if n_values > max_values:
            # Only exploded ranges reach this branch, so values are ascending, one per row.
            table = pa.concat_tables(buffer)
            values = pc.list_flatten(table["values"]).to_numpy()
            n_values = np.count_nonzero(values == values[-1])
            buffer = [table[-n_values:]]
            yield table[:-n_values], values[-1:]
    yield pa.concat_tables(buffer), upper_bound


def _compute_range_metrics(
    slices: Iterable[tuple[pa.Table, Sequence[float]]],
    lower_bound: Sequence[float],
    keys: Sequence[str],
    few: int,
) -> Iterator[list[dict]]:
    """Yield partial metrics per group for each slice of one feature's value range."""
    baseline_side, counts_by_side = (True, *[None] * len(keys)), {}
    for table, upper_bound in slices:
        tables_by_side = _group_by_side(table, ["is_baseline", *keys])
        counts_by_side = counts_by_side or {baseline_side: [0, 0]} | {
            side: [
                pc.max(side_table[name]).as_py() or 0
                for name in ("n_before", "n_total")
            ]
            for side, side_table in tables_by_side.items()
        }
        samples = {
            side: _merge_runs(tables_by_side.get(side, table[:0]), *counts)
            for side, counts in counts_by_side.items()
        }
        for side, sample in samples.items():
            counts_by_side[side][0] += sample.counts.sum()
        baseline = samples.pop(baseline_side)
        yield [
            {
                **dict(zip(keys, group)),
                **_compare_samples(baseline, batch, [*lower_bound, *upper_bound], few),
            }
            for (_, *group), batch in samples.items()
        ]
        lower_bound = upper_bound


def _compare_samples(
    baseline: _RangeSample, batch: _RangeSample, bounds: Sequence[float], few: int
) -> dict:
    """Compute partial metrics comparing a batch with the baseline within one slice.

    The largest CDF gap occurs at or just before a batch value, so only those points are checked.
    """
    left_indices = np.searchsorted(baseline.values, batch.values)
    right_indices = np.searchsorted(baseline.values, batch.values, "right")
    n_distinct = len(baseline.values) + np.count_nonzero(left_indices == right_indices)
    metrics = {
        "n_baseline": baseline.total,
        "n_values": batch.total,
        "n_distinct": n_distinct,
    }
    if baseline.total and batch.total:
        gap_at_value = batch.levels[1:] - baseline.levels[right_indices]
        gap_before_value = baseline.levels[left_indices] - batch.levels[:-1]
        metrics["gap"] = np.maximum(gap_at_value, gap_before_value).max(initial=0.0)
        metrics["area"] = _area_between_cdfs(baseline, batch, left_indices, bounds)
    if 0 < n_distinct <= few:
        batch_counts, baseline_counts = (
            dict(zip(sample.values, sample.counts)) for sample in (batch, baseline)
        )
        metrics["categories"] = [
            (batch_counts.get(value, 0), baseline_counts.get(value, 0))
            for value in batch_counts | baseline_counts
        ]
    return metrics


def _group_by_side(table: pa.Table, side_keys: list[str]) -> dict[tuple, pa.Table]:
    """Group sorted runs and range offsets into one table per side."""
    sort_indices, bounds = group_row_indices(table, side_keys)
    sorted_table = table.take(sort_indices)
    side_tables = (sorted_table[start:end] for start, end in pairwise(bounds))
    return {
        tuple(side_table[name][0].as_py() for name in side_keys): side_table
        for side_table in side_tables
    }


def _merge_runs(side_table: pa.Table, n_before: int, n_total: int) -> _RangeSample:
    values, weights = (
        pc.list_flatten(side_table[name]).to_numpy() for name in ("values", "counts")
    )
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    counts = np.bincount(inverse_indices, weights).astype(np.int64)
    return _RangeSample(
        distinct_values,
        counts,
        np.append(n_before, counts).cumsum() / max(n_total, 1),
        n_total,
    )


def _area_between_cdfs(
    baseline: _RangeSample,
    batch: _RangeSample,
    left_indices: np.ndarray,
    bounds: Sequence[float],
) -> float:
    """Integrate the absolute difference between the two CDFs over the merged values.

    Every term is non-negative, so an extreme value cannot cancel the others.
    """
    merged_values = np.insert(baseline.values, left_indices, batch.values)
    batch_indices = np.insert(
        np.zeros(len(baseline.values) + 1, np.int64), left_indices + 1, 1
    ).cumsum()
    gaps = (
        batch.levels[batch_indices]
        - baseline.levels[np.arange(len(batch_indices)) - batch_indices]
    )
    endpoints = [*bounds, *merged_values[:1], *merged_values[-1:]] or [0.0]
    widths = np.diff(merged_values, prepend=min(endpoints), append=max(endpoints))
    return float(np.abs(gaps) @ widths)
