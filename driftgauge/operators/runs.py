"""Sorted runs: each task's distinct values and their counts, packed into arrays by value range.

Order statistics need the values themselves, not just counts. Sorting a column within its input
partition and shuffling a few arrays is much cheaper than shuffling and sorting one row per value.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from driftgauge.operators.columns import quoted
from driftgauge.operators.ordering import RANGE_COLUMN
from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of values a task sorts at a time, regardless of partition size.
VALUES_IN_MEMORY = 8_000_000

_RUN = f"""feature_index int, {RANGE_COLUMN} int, n_rows bigint, n bigint,
    values array<double>, counts array<int>"""
_RUN_COLUMNS = ["feature_index", RANGE_COLUMN, "n_rows", "n", "values", "counts"]


def build_sorted_runs(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    cuts: Sequence[Sequence[float]],
) -> DataFrame:
    """Build runs of ascending finite ``values`` with their ``counts``, which sum to ``n``.

    Each run belongs to one group, feature and value range, as defined by that feature's ``cuts``;
    this combination is not unique. Every group and feature also has empty runs in range 0, whose
    ``n_rows`` sum to the group's row count.
    """
    feature_exprs = (
        f"double({quoted(name)}) AS feature_{index}"
        for index, name in enumerate(features)
    )
    projected_df = rows.selectExpr(*map(quoted, keys), *feature_exprs)
    schema = StructType(
        [*projected_df.schema.fields[: len(keys)], *StructType.fromDDL(_RUN)]
    )
    cut_arrays = [np.array(feature_cuts, dtype=float) for feature_cuts in cuts]
    return projected_df.mapInArrow(
        partial(_sort_partition, keys=list(keys), cuts=cut_arrays), schema
    )


def _sort_partition(
    batches: Iterable[pa.RecordBatch], keys: list[str], cuts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's sorted runs, one chunk at a time.

    No reference to a chunk is kept here, so each is freed before the next is buffered.
    """
    chunks = iter_table_chunks(batches, VALUES_IN_MEMORY // len(cuts))
    return chain.from_iterable(map(partial(_sort_chunk, keys=keys, cuts=cuts), chunks))


def _sort_chunk(
    table: pa.Table, keys: list[str], cuts: list[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    row_indices, bounds = group_row_indices(table, keys)
    key_arrays = [
        table[key].take(row_indices[bounds[:-1]]).combine_chunks() for key in keys
    ]
    for index, column in enumerate(table.columns[len(keys) :]):
        group_ids, *run_cols = _build_column_runs(
            column.to_numpy()[row_indices], bounds, cuts[index]
        )
        key_cols = [
            *(array.take(group_ids) for array in key_arrays),
            np.full_like(group_ids, index),
        ]
        yield pa.record_batch([*key_cols, *run_cols], [*keys, *_RUN_COLUMNS])


def iter_table_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of approximately ``size`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def group_row_indices(
    table: pa.Table, keys: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices ordered by group, and the group offsets, including the end offset."""
    indices = np.arange(len(table))
    if not keys:
        return indices, np.array([0, len(table)])
    indexed = table.select(keys).append_column("member", pa.array(indices))
    grouped = indexed.group_by(keys, use_threads=False).aggregate([("member", "list")])
    indices_by_group = grouped["member_list"].combine_chunks()
    return indices_by_group.values.to_numpy(), indices_by_group.offsets.to_numpy()


def _build_column_runs(
    column: np.ndarray, bounds: np.ndarray, cuts: np.ndarray
) -> tuple:
    """Build sorted runs from a column ordered by group.

    Returns each run's group ID, range ID, ``n_rows``, ``n``, ``values`` and ``counts`` as arrays.
    """
    for start, end in pairwise(bounds.tolist()):
        column[start:end].sort()
    group_sizes = np.diff(bounds).astype(np.int64)
    group_ids = np.arange(len(group_sizes), dtype=np.int32)
    is_finite = np.isfinite(column)
    column = column[is_finite]
    value_group_ids = group_ids.repeat(group_sizes)[is_finite]

    value_bounds = _find_run_boundaries(value_group_ids, column)
    values = column[value_bounds[:-1]]
    value_group_ids = value_group_ids[value_bounds[:-1]]
    range_ids = np.searchsorted(cuts, values, "right").astype(np.int32)
    run_bounds = _find_run_boundaries(value_group_ids, range_ids)

    zeros = np.zeros_like(group_ids)
    offsets = np.append(zeros, run_bounds).astype(np.int32)
    return (
        np.append(group_ids, value_group_ids[run_bounds[:-1]]),
        np.append(zeros, range_ids[run_bounds[:-1]]),
        np.append(group_sizes, np.zeros_like(run_bounds[:-1])),
        np.diff(value_bounds[offsets]),
        pa.ListArray.from_arrays(offsets, values),
        pa.ListArray.from_arrays(offsets, np.diff(value_bounds).astype(np.int32)),
    )


def _find_run_boundaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the indices where either array starts a new value, followed by the array length."""
    is_boundary = np.ones(len(first) + 1, dtype=bool)
    is_boundary[1:-1] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(is_boundary)
