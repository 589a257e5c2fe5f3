"""Quantile summaries for many small groups, with a bounded number in memory per task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftgauge.operators.columns import quoted
from driftgauge.operators.runs import iter_table_chunks, group_row_indices
from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ROWS_AT_ONCE = 20_000
_MARKS = "marks array<struct<n: bigint, points: array<struct<edge: double, n_below: bigint>>>>"


def compute_group_quantiles(
    rows: DataFrame, features: Sequence[str], keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute ``n_baseline_rows`` and each feature's quantile summary (``marks``) per group.

    Rows are ordered by group with a Spark sort, which can spill to disk, and then streamed.
    """
    feature_exprs = (
        f"double({quoted(name)}) AS feature_{index}"
        for index, name in enumerate(features)
    )
    projected_df = rows.selectExpr(*map(quoted, keys), *feature_exprs)
    summary_schema = StructType.fromDDL(f"n_baseline_rows bigint, {_MARKS}")
    output_schema = StructType(
        [*projected_df.schema.fields[: len(keys)], *summary_schema]
    )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table, bounds in _iter_complete_groups(batches, list(keys)):
            key_arrays = [table[key].take(bounds[:-1]).combine_chunks() for key in keys]
            values = np.array(
                [column.to_numpy() for column in table.columns[len(keys) :]]
            )
            summaries = _compute_quantile_summaries(values, bounds, n_bins)
            yield pa.record_batch(
                [*key_arrays, np.diff(bounds), summaries], output_schema.names
            )

    return (
        projected_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(summarize_partition, output_schema)
    )


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups with their boundary offsets. Input must be sorted by key."""
    pending = []
    for chunk in iter_table_chunks(batches, _ROWS_AT_ONCE):
        table = pa.concat_tables([*pending, chunk])
        row_indices, bounds = group_row_indices(table, keys)
        group_starts = np.sort(np.minimum.reduceat(row_indices, bounds[:-1]))
        pending = [table[group_starts[-1] :]]
        if len(group_starts) > 1:
            yield table[: group_starts[-1]], group_starts
    for table in pending:
        yield table, np.array([0, len(table)])


def _compute_quantile_summaries(
    values: np.ndarray, bounds: np.ndarray, n_bins: int
) -> pa.Array:
    """Compute each group's quantile summaries from a matrix with one row per feature."""
    finite_mask = np.isfinite(values)
    values[~finite_mask] = np.nan
    for start, end in pairwise(bounds.tolist()):
        values[:, start:end].sort()
    tie_starts = np.zeros(values.shape, np.int64)
    tie_starts[:, 1:] = (values[:, 1:] != values[:, :-1]) * np.arange(
        1, values.shape[1]
    )
    np.maximum.accumulate(tie_starts, axis=1, out=tie_starts)

    # The arrays below have axes (group, feature, quantile).
    n = np.add.reduceat(finite_mask, bounds[:-1], axis=1, dtype=np.int64).T[..., None]
    feature_index = np.arange(len(values))[:, None]
    start = bounds[:-1, None, None]
    rank, remainder = np.divmod(np.maximum(n - 1, 0) * np.arange(n_bins + 1), n_bins)
    low = values[feature_index, start + rank]
    high = values[feature_index, start + rank + (remainder > 0)]
    edges = low + (high - low) * (remainder / n_bins)
    n_below = np.where(
        edges > low, rank + 1, (tie_starts[feature_index, start + rank] - start).clip(0)
    )

    distinct_mask = np.broadcast_to(n > 0, edges.shape).copy()
    distinct_mask[..., 1:] &= (edges[..., 1:] != edges[..., :-1]) | (
        np.diff(n_below) != 0
    )
    points = pa.StructArray.from_arrays(
        [edges[distinct_mask], n_below[distinct_mask]], ["edge", "n_below"]
    )
    point_offsets = np.append(0, distinct_mask.sum(axis=2).cumsum()).astype(np.int32)
    summary_arrays = [n.ravel(), pa.ListArray.from_arrays(point_offsets, points)]
    group_offsets = np.arange(len(bounds), dtype=np.int32) * len(values)
    return pa.ListArray.from_arrays(
        group_offsets, pa.StructArray.from_arrays(summary_arrays, ["n", "points"])
    )
