"""Corpus-wide aggregates for words, shingles or windows, without shuffling one row for each.

Documents are hash-partitioned into *buckets* of bounded size, identified by the ``lot`` column.
Each bucket pre-aggregates its keys and sends one packed row per hash range to the reducer task that
owns that range. The owner combines each key's values from all buckets and returns one result per
entry, in request order, so replies need neither keys nor positions. A key costs one entry per
bucket, regardless of how many documents contain it.

Every step is a pure function of a bucket's rows, so Spark can recompute any of them. The texts are
shuffled once: all steps of a query reuse the same exchange.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from driftgauge.llm.frames import Lookup
from driftgauge.llm.words import counts_to_offsets, to_binary_array
from driftgauge.session import materialize

BUCKET_BYTES_SETTING = "spark.driftgauge.llm.lotBytes"
DEFAULT_BUCKET_BYTES = 8 << 20

# Per-row overhead added to the text size, so that a bucket of empty texts is also bounded.
_ROW_BYTES = 64

ADDRESS_SCHEMA = "owner int, sender int"


class GlobalLookup(NamedTuple):
    """A corpus-wide aggregation whose results each bucket looks up for its own keys.

    ``pose(lot, *previous_results)`` is the map step. It returns three aligned arrays: ascending
    64-bit hashes that determine the owner, the keys, and the bucket's value for each key.
    ``answer(groups, values)`` is the reduce step. It receives the values from all buckets with a
    zero-based group id per key, and returns one result per value.
    """

    pose: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]
    answer: Callable[[np.ndarray, np.ndarray], np.ndarray]
    key_type: DTypeLike
    value_type: DTypeLike
    answer_type: DTypeLike


class LookupResults(NamedTuple):
    """The packed results of one lookup for all buckets."""

    rows: DataFrame
    dtype: DTypeLike


class TextBuckets:
    """A DataFrame with ``id`` and ``text`` columns, hashed by id into buckets of similar byte size.

    An id is *skewed* if its rows, excluding the largest, exceed the target bucket size. Rows with
    skewed ids are spread across all buckets. Callers that need each id in a single bucket can pass
    ``merge`` to aggregate those rows to one per id instead.
    """

    def __init__(
        self, docs: DataFrame, merge: Callable[[DataFrame], DataFrame] | None = None
    ):
        spark = docs.sparkSession
        bucket_bytes = int(
            spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        row_size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        key_sizes = docs.groupBy(_bucket_key().alias("key")).agg(
            F.sum(row_size).alias("n_bytes"),
            (F.sum(row_size) - F.max(row_size) > bucket_bytes).alias("crowded"),
        )
        n_bytes, has_skew = key_sizes.agg(
            zeroifnull(F.sum("n_bytes")), bool_or("crowded")
        ).first()
        self.count = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / bucket_bytes)
        )

        keyed_df = docs.withColumn("key", _bucket_key())
        if has_skew:
            keyed_df = _handle_skewed_keys(
                keyed_df, key_sizes.filter("crowded").select("key", "crowded"), merge
            )
        bucket_id = pmod(xxhash64("key"), lit(self.count)).cast("int")
        self._docs = (
            keyed_df.withColumn("lot", bucket_id).drop("key").repartition("lot")
        )

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        given: Sequence[LookupResults] = (),
    ) -> DataFrame:
        """Run ``func(lot, *results)`` on each bucket, with one array per lookup in ``given``."""
        buckets = self._docs.groupBy("lot")
        if not given:
            return buckets.applyInArrow(lambda lot: func(lot), schema)
        dtypes = [results.dtype for results in given]
        tagged = (
            results.rows.withColumn("question", lit(i))
            for i, results in enumerate(given)
        )
        replies = reduce(DataFrame.union, tagged).groupBy("asker")
        return buckets.cogroup(replies).applyInArrow(
            lambda lot, rows: func(lot, *_decode_replies(rows, dtypes)), schema
        )

    def ask(
        self, question: GlobalLookup, given: Sequence[LookupResults] = ()
    ) -> LookupResults:
        """Run a corpus-wide lookup, optionally using the results of earlier lookups."""
        request_fn = partial(_build_requests, question, self.count)
        reply_fn = partial(_build_replies, question)
        requests = self.apply(
            request_fn, f"{ADDRESS_SCHEMA}, keys binary, values binary", given
        )
        return reduce_at_owners(requests, reply_fn, question.answer_type)


def route_to_owners(
    lot: pa.Table, hashes: np.ndarray, n_owners: int
) -> tuple[dict, np.ndarray]:
    """Return the address columns of a bucket's requests and their offsets in the sorted hashes."""
    owners = (((hashes >> 32) * n_owners) >> 32).astype(np.int32)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    columns = {"owner": owners[starts], "sender": pa.repeat(lot["lot"][0], len(starts))}
    return columns, np.append(starts, len(owners))


def reduce_at_owners(
    requests: DataFrame,
    reply_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    dtype: DTypeLike,
) -> LookupResults:
    """Reduce each owner's requests with ``reply_fn`` and address the results to their senders.

    ``reply_fn`` returns a single result array and each request's offsets into it.
    """

    def reduce_requests(rows: pa.Table) -> pa.Table:
        results, offsets = reply_fn(rows)
        packed = to_binary_array(results.astype(dtype), offsets)
        return pa.table(
            {"asker": rows["sender"], "answerer": rows["owner"], "answers": packed}
        )

    schema = "asker int, answerer int, answers binary"
    return LookupResults(
        requests.groupBy("owner").applyInArrow(reduce_requests, schema), dtype
    )


def group_minimum(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum int64 value per group, given zero-based group ids."""
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _bucket_key() -> Column:
    return coalesce("id", xxhash64("text"))


def _handle_skewed_keys(
    keyed_df: DataFrame,
    skewed_keys: DataFrame,
    merge: Callable[[DataFrame], DataFrame] | None,
) -> DataFrame:
    """Merge the rows of each skewed key, or assign each of those rows a unique key.

    The new keys are checkpointed so that bucket assignment is stable across task retries.
    """
    flagged_df = Lookup.of(skewed_keys).attach(keyed_df, "key", ["crowded"])
    skewed_df = flagged_df.filter("crowded").drop("key", "crowded")
    if merge is None:
        skewed_df = skewed_df.withColumn("key", monotonically_increasing_id())
    else:
        skewed_df = merge(skewed_df).withColumn("key", _bucket_key())
    non_skewed_df = flagged_df.filter(col("crowded").isNull()).drop("crowded")
    return non_skewed_df.unionByName(materialize(skewed_df))


def _build_requests(
    question: GlobalLookup, n_owners: int, lot: pa.Table, *given: np.ndarray
) -> pa.Table:
    hashes, keys, values = question.pose(lot, *given)
    columns, offsets = route_to_owners(lot, hashes, n_owners)
    columns["keys"] = to_binary_array(keys.astype(question.key_type), offsets)
    columns["values"] = to_binary_array(values.astype(question.value_type), offsets)
    return pa.table(columns)


def _build_replies(
    question: GlobalLookup, rows: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    keys = _unpack(rows["keys"], question.key_type)
    _, groups = np.unique(keys, return_inverse=True)
    results = question.answer(groups, _unpack(rows["values"], question.value_type))
    return results, counts_to_offsets(
        pc.binary_length(rows["keys"]).to_numpy() // keys.itemsize
    )


def _decode_replies(rows: pa.Table, dtypes: Sequence[DTypeLike]) -> list[np.ndarray]:
    rows = rows.sort_by("answerer")
    return [
        _unpack(rows["answers"].filter(pc.equal(rows["question"], lookup_idx)), dtype)
        for lookup_idx, dtype in enumerate(dtypes)
    ]


def _unpack(packed: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)
