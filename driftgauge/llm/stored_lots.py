"""Text buckets for jobs whose lookup requests and results would not fit on disk all at once.

The texts are partitioned once and checkpointed as one compressed row per bucket. A step without
lookup results reads them without a shuffle. A step with lookup results can process the buckets in
multiple passes, so only a subset of the texts and results is duplicated in shuffle files at a time.
"""

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from driftgauge.llm.frames import materialize_and_release_shuffles
from driftgauge.llm.lots import LookupResults, TextBuckets, GlobalLookup

_MAX_PASSES = 6


class StoredTextBuckets(TextBuckets):
    """Checkpointed :class:`TextBuckets` that queries can reuse without reshuffling the texts."""

    def __init__(self, docs: DataFrame):
        super().__init__(docs)
        grouped = self._docs.repartitionById(self.count, "lot").groupBy("lot")
        serialized = grouped.applyInArrow(
            _serialize_bucket, "asker int, answerer int, answers binary"
        )
        self._stored = LookupResults(
            materialize_and_release_shuffles(serialized), np.uint8
        )
        self._numbers = range(self.count)

    def turns(self) -> Iterator[Self]:
        """Yield one subset of the buckets per pass, sized to keep all cores busy."""
        n_cores = self._docs.sparkSession.sparkContext.defaultParallelism
        buckets_per_pass = n_cores * math.ceil(
            len(self._numbers) / n_cores / _MAX_PASSES
        )
        for start in range(0, len(self._numbers), buckets_per_pass):
            subset = copy.copy(self)
            subset._numbers = self._numbers[start : start + buckets_per_pass]
            yield subset

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        lookup_results: Sequence[LookupResults] = (),
    ) -> DataFrame:
        """Run ``func(bucket, *results)`` on each bucket. It must return columns in schema order."""
        inputs = [self._stored, *lookup_results]
        dtypes = [results.dtype for results in inputs]

        def apply_without_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for serialized in batch["answers"]:
                    yield from func(
                        _deserialize_bucket(serialized.as_buffer())
                    ).to_batches()

        def apply_with_lookups(rows: pa.Table) -> pa.Table:
            serialized, *results = (
                _concat_replies(rows, i).view(dtype) for i, dtype in enumerate(dtypes)
            )
            return func(_deserialize_bucket(pa.py_buffer(serialized)), *results)

        in_pass = col("asker").between(self._numbers[0], self._numbers[-1])
        if not lookup_results:
            return self._stored.rows.filter(in_pass).mapInArrow(
                apply_without_lookups, schema
            )
        tagged = (
            r.rows.filter(in_pass).withColumn("question", lit(i))
            for i, r in enumerate(inputs)
        )
        rows = reduce(DataFrame.union, tagged).repartitionById(
            len(self._numbers), "asker"
        )
        return rows.groupBy("asker").applyInArrow(apply_with_lookups, schema)

    def ask(
        self, lookup: GlobalLookup, lookup_results: Sequence[LookupResults] = ()
    ) -> LookupResults:
        """Run a corpus-wide lookup and materialize only its results, for reuse across passes."""
        results = super().ask(lookup, lookup_results)
        return results._replace(rows=materialize_and_release_shuffles(results.rows))


def _serialize_bucket(lot: pa.Table) -> pa.Table:
    """Serialize a bucket as a lookup result row, so one shuffle co-locates it with its results."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, lot.schema, options=options) as writer:
        writer.write_table(lot)
    bucket_id = lot["lot"][:1]
    return pa.table(
        {"asker": bucket_id, "answerer": bucket_id, "answers": [bytes(sink.getvalue())]}
    )


def _deserialize_bucket(buffer: pa.Buffer) -> pa.Table:
    return pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _concat_replies(rows: pa.Table, lookup_idx: int) -> np.ndarray:
    """Concatenate the result bytes of one lookup, ordered by ``answerer``."""
    rows = rows.filter(pc.equal(rows["question"], lookup_idx)).sort_by("answerer")
    return np.frombuffer(b"".join(rows["answers"].to_numpy()), np.uint8)
