"""Contiguous, byte-balanced sharding using a global prefix sum. No Python runs on executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    spark_partition_id,
    struct,
)

from driftgauge.llm.frames import (
    column,
    get_shuffle_partitions,
    unwrap_columns,
    wrap_columns,
)
from driftgauge.operators.skew import get_broadcast_limit
from driftgauge.session import materialize

# Size in bytes of the length prefix stored before each record's text.
RECORD_OVERHEAD = 8


def record_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length plus the record overhead. Null text has length 0."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Split rows, sorted by ``order_by``, into ``n_shards`` contiguous shards of near-equal size.

    Adds ``size`` (by default the :func:`record_size` of ``text``), ``shard``, and the row's
    zero-based ``slot`` and ``byte_offset`` within its shard. A row is assigned to the shard that
    contains its middle byte, so a shard deviates from the target size by at most the largest row.

    Null keys sort first, ties are broken by size, and duplicate rows each get their own slot. A
    null or negative size counts as 0. A shard can be empty if a very large row spans it. Other
    columns are preserved unless an output column overwrites them. Empty input returns an empty
    result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    size = record_size(col("text")) if size is None else size
    keyed = wrap_columns(
        df, key=struct(*map(column, order_by)), size=greatest(size.cast("long"), lit(0))
    )
    # Use the input partition id as a tiebreaker so that a hot key spans multiple ranges.
    # Range bounds are sampled, so materialize to keep the totals and running sums consistent.
    keyed = keyed.withColumn("origin", spark_partition_id())
    partitioned = keyed.repartitionByRange(
        get_shuffle_partitions(df), "key", "size", "origin"
    )
    partitioned = materialize(partitioned.withColumn("part", spark_partition_id()))

    # One row per partition: small enough for an unpartitioned window and a broadcast.
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy("part")
        .agg(F.sum("size").alias("n_bytes"), count("*").alias("n_rows"))
        .select(
            "part",
            coalesce(F.sum("n_bytes").over(preceding_window), lit(0)).alias(
                "bytes_before"
            ),
            coalesce(F.sum("n_rows").over(preceding_window), lit(0)).alias(
                "rows_before"
            ),
            greatest(F.sum("n_bytes").over(Window.partitionBy()), lit(1)).alias(
                "total"
            ),
        )
    )

    running_window = Window.partitionBy("part").orderBy("key", "size")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shard_expr = (
        f"cast(2 * start + size as decimal(20, 0)) * {n_shards} div (2 * total)"
    )
    sharded = (
        partitioned.withColumns(
            {
                "end": F.sum("size").over(running_window),
                "n": count("*").over(running_window),
            }
        )
        .join(broadcast(partition_offsets), "part")
        .withColumn("start", col("bytes_before") + col("end") - col("size"))
        .withColumn("position", col("rows_before") + col("n"))
        .withColumn("shard", least(expr(shard_expr), lit(n_shards - 1)).cast("int"))
    )

    shard_starts = sharded.groupBy("shard").agg(
        F.min("position").alias("first_position"), F.min("start").alias("first_byte")
    )
    if n_shards <= get_broadcast_limit(df):
        shard_starts = broadcast(shard_starts)
    with_offsets = sharded.join(shard_starts, "shard").withColumns(
        {
            "slot": col("position") - col("first_position"),
            "byte_offset": col("start") - col("first_byte"),
        }
    )
    return unwrap_columns(with_offsets, "size", "shard", "slot", "byte_offset")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet partitions ``shard=N``, in slot order.

    A large shard is written by several tasks; reading its files in name order preserves slot order.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
