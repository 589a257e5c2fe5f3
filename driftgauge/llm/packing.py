"""Best-fit packing of document pieces into training sequences, by hierarchical residual packing.

Pieces are hash-partitioned into groups, and each group is packed best-fit decreasing by one task.
Nearly full bins are final. Underfull bins become the items of the next level, where 16 groups are
merged and repacked, until one group is left. A group promotes only its least-filled bins, which
can still be merged, so no task ever holds more items than a first-level group.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from driftgauge.llm.frames import column, unwrap_columns, wrap_columns
from driftgauge.operators.skew import GROUP_ROWS_COLUMN, HeavyGroups
from driftgauge.session import materialize

GROUP_ITEMS = 50_000
NEARLY_FULL_RATIO = 0.995

_FAN_IN = 16
_PLACEMENT_SCHEMA = "item long, bin long, offset long, group long, open_fill long"


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    keys: Sequence[str] = ("doc_id", "piece"),
    length_col: str = "length",
    group_items: int = GROUP_ITEMS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimize the sequence count.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Pieces are never split:
    an oversized piece raises ``ValueError``. ``keys`` determine a piece's group and break ties
    between equal lengths, so the packing does not depend on the input partitioning. The exception
    is a hot key with too many rows for one task, whose rows are distributed by position instead.

    Duplicate rows are packed separately, and null keys are treated like any other key. A null or
    negative length counts as 0. Other columns are preserved unless an output column overwrites
    them. Empty input returns an empty result.
    """
    wrapped = materialize(
        wrap_columns(
            pieces,
            item=monotonically_increasing_id(),
            length=greatest(column(length_col).cast("long"), lit(0)),
            rank=xxhash64(*map(column, keys)),
        )
    )
    n_items, max_length = wrapped.agg(count("*"), F.max("length")).first()
    if n_items and max_length > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}."
        )

    n_groups = max(1, math.ceil(n_items / group_items))
    items = _assign_initial_groups(wrapped.select("item", "length", "rank"), n_groups)
    placements = _pack_levels(items, n_groups, 0, capacity, group_items)
    placements = placements.withColumnRenamed("bin", "sequence_id")
    return unwrap_columns(wrapped.join(placements, "item"), "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces with ``doc_id`` and ``ids`` into one row per training sequence.

    Returns ``sequence_id``, its ``ids``, and the ordered ``doc_ids`` and ``lengths`` of its
    pieces, which are used to build attention masks.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def best_fit(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign items in order to the fullest bin that fits. Return bins, offsets and bin fills."""
    bins, offsets, fills = [], [], []
    free_capacities: list[int] = []
    bins_by_free_capacity = defaultdict(list)
    for length in lengths:
        best_idx = bisect_left(free_capacities, length)
        if best_idx == len(free_capacities):
            bin_id = len(fills)
            fills.append(0)
        else:
            candidate_bins = bins_by_free_capacity[free_capacities[best_idx]]
            bin_id = candidate_bins.pop()
            if not candidate_bins:
                del free_capacities[best_idx]
        bins.append(bin_id)
        offsets.append(fills[bin_id])
        fills[bin_id] += length
        free_capacity = capacity - fills[bin_id]
        if not bins_by_free_capacity[free_capacity]:
            insort(free_capacities, free_capacity)
        bins_by_free_capacity[free_capacity].append(bin_id)
    return tuple(np.array(values, np.int64) for values in (bins, offsets, fills))


def _assign_initial_groups(items: DataFrame, n_groups: int) -> DataFrame:
    """Assign each item a first-level ``group``, spreading hot keys across groups."""
    hot_keys = HeavyGroups.find(items, ["rank"]) if n_groups > 1 else None
    if hot_keys is None:
        return items.withColumn("group", pmod("rank", lit(n_groups)))
    group_hash = when(col(GROUP_ROWS_COLUMN).isNull(), col("rank")).otherwise(
        xxhash64("item")
    )
    return (
        hot_keys.mark(items)
        .withColumn("group", pmod(group_hash, lit(n_groups)))
        .drop(GROUP_ROWS_COLUMN)
    )


def _pack_levels(
    items: DataFrame, n_groups: int, group_offset: int, capacity: int, group_items: int
) -> DataFrame:
    """Pack recursively from this level and return each item's final ``bin`` and ``offset``."""
    max_open_bins = math.ceil(group_items / _FAN_IN)
    placements = items.groupBy("group").applyInArrow(
        lambda group: _pack_group(group, group_offset, capacity, max_open_bins),
        _PLACEMENT_SCHEMA,
    )
    if n_groups == 1:
        return placements.select("item", "bin", "offset")

    placements = materialize(placements)
    residuals = placements.filter(col("open_fill").isNotNull()).select(
        col("bin").alias("item"),
        col("open_fill").alias("length"),
        col("bin").alias("rank"),
        floor(col("group") / _FAN_IN).alias("group"),
    )
    merged = _pack_levels(
        residuals,
        math.ceil(n_groups / _FAN_IN),
        group_offset + n_groups,
        capacity,
        group_items,
    )
    return placements.join(
        merged.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
    ).select(
        "item",
        coalesce("outer_bin", "bin").alias("bin"),
        (col("offset") + coalesce("outer_offset", lit(0))).alias("offset"),
    )


def _pack_group(
    items: pa.Table, group_offset: int, capacity: int, max_open_bins: int
) -> pa.Table:
    """Pack one group, setting ``open_fill`` on the first item of each promoted bin."""
    items = items.sort_by(
        [("length", "descending"), ("rank", "ascending"), ("item", "ascending")]
    )
    bins, offsets, fills = best_fit(items["length"].to_pylist(), capacity)
    least_filled = np.argsort(fills, kind="stable")[:max_open_bins]
    underfull = least_filled[fills[least_filled] < NEARLY_FULL_RATIO * capacity]
    is_promoted = np.zeros(len(bins), bool)
    is_promoted[np.unique(bins, return_index=True)[1][underfull]] = True
    return pa.table(
        {
            "item": items["item"],
            "bin": ((group_offset + items["group"][0].as_py()) << 32) + bins,
            "offset": offsets,
            "group": items["group"],
            "open_fill": pa.array(fills[bins], mask=~is_promoted),
        }
    )
