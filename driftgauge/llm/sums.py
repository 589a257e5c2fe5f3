"""Tree aggregation of fixed-size, per-partition arrays."""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

_STRIPE = 1 << 16
_FAN_IN = 64
_SCHEMA = "source int, stripe int, cells binary"


def sum_over_partitions(
    rows: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: DTypeLike = np.float64,
) -> np.ndarray:
    """Sum ``aggregate_partition(batches)`` over all partitions, returning zeros for empty input.

    Arrays are shuffled as compressed stripes and merged at most 64 at a time. Only the final array
    is collected to the driver, regardless of the number of partitions.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partial_sum = aggregate_partition(chain([first_batch], batches)).ravel()
        for stripe, start in enumerate(range(0, size, _STRIPE)):
            compressed = _pack(partial_sum[start : start + _STRIPE].astype(dtype))
            yield pa.record_batch(
                {"stripe": pa.array([stripe], pa.int32()), "cells": [compressed]}
            )

    def merge_stripes(group: pa.Table) -> pa.Table:
        total = sum(
            _unpack(blob.as_py(), dtype).astype(np.float64) for blob in group["cells"]
        )
        compressed = pa.array([_pack(total.astype(dtype))])
        return (
            group.select(["source", "stripe"])
            .slice(0, 1)
            .append_column("cells", compressed)
        )

    n_sources = rows.rdd.getNumPartitions()
    stripes_df = rows.mapInArrow(compute_partial_sums, "stripe int, cells binary")
    stripes_df = stripes_df.withColumn("source", spark_partition_id())
    while n_sources > 1:
        stripes_df = stripes_df.withColumn(
            "source", floor(col("source") / _FAN_IN).cast("int")
        )
        stripes_df = stripes_df.groupBy("source", "stripe").applyInArrow(
            merge_stripes, _SCHEMA
        )
        n_sources = math.ceil(n_sources / _FAN_IN)

    total = np.zeros(size, dtype)
    for row in stripes_df.collect():
        total[row.stripe * _STRIPE : (row.stripe + 1) * _STRIPE] += _unpack(
            row.cells, dtype
        )
    return total


def _pack(cells: np.ndarray) -> bytes:
    return cells.nbytes.to_bytes(4) + pa.compress(cells.tobytes(), "zstd", asbytes=True)


def _unpack(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(compressed[4:], int.from_bytes(compressed[:4]), "zstd"), dtype
    )
