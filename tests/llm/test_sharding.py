"""Test shard assignment against a pure-Python running-sum implementation."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from driftgauge.llm.sharding import assign_shards, write_shards
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, assign_doc_ids


def running_sum_shards(rows, n_shards):
    doc_sizes = [(doc_id, len((text or "").encode()) + 8) for doc_id, text in rows]
    doc_sizes.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1]))
    total = sum(size for _, size in doc_sizes)
    start = 0
    slots = Counter()
    offsets = Counter()
    for doc_id, size in doc_sizes:
        shard = (2 * start + size) * n_shards // (2 * total)
        yield doc_id, size, shard, slots[shard], offsets[shard]
        start, slots[shard], offsets[shard] = (
            start + size,
            slots[shard] + 1,
            offsets[shard] + size,
        )


@pytest.mark.parametrize("n_shards", [1, 24, 2000])
def test_shard_assignment_matches_global_running_sum(spark, n_shards):
    rng = random.Random(0)
    rows = assign_doc_ids(
        ["é" * rng.randrange(200) for _ in range(400)] + corpus.EDGE_CASE_TEXTS
    )
    rows += [(77, "the same row")] * 200 + [
        (77, "x" * 50_000),
        (None, "no id"),
        (None, None),
    ]
    sharded_df = assign_shards(
        corpus.with_conflicting_columns(make_documents_df(spark, rows), "Shard", "n"),
        n_shards,
    )
    actual = sharded_df.collect()
    assert_rows(
        [(row.doc_id, *row[-4:]) for row in actual], running_sum_shards(rows, n_shards)
    )
    assert (
        corpus.preserves_conflicting_columns(actual)
        and "Shard" not in sharded_df.columns
    )
    assert "Python" not in corpus.get_executed_plan(sharded_df)


def test_written_shards_are_balanced_and_in_order(spark, tmp_path):
    rows = [(doc_id, "x" * (doc_id % 50)) for doc_id in range(600)]
    write_shards(
        assign_shards(make_documents_df(spark, rows), 4), str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet"))).to_pylist()
        for shard_dir in sorted(tmp_path.glob("shards/shard=*"))
    ]
    assert [row["doc_id"] for shard in shards for row in shard] == list(range(600))
    sizes = [sum(row["size"] for row in shard) for shard in shards]
    assert all(abs(size - sum(sizes) / 4) <= 57 for size in sizes)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 24).collect() == []
