"""Test the built-in corpus queries on the sample tables."""

import base64
import hashlib
import math
import zlib

import numpy as np
import pytest

from driftgauge.llm import queries, queries_sql
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.llm.test_packing import validated_sequence_lengths
from tests.llm.test_sharding import running_sum_shards

QUERIES_WITH_SQL = [
    "near_duplicate_groups",
    "repeated_passages",
    "url_verdicts",
    "nearest_embeddings",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_queries_match_reference_sql(spark, sample, name):
    result_df = getattr(queries, name)(spark, sample.data_dir)
    assert_matches_sql(result_df, sample.data_dir, getattr(queries_sql, name.upper()))


def test_shards_are_assigned_in_doc_id_order(spark, sample):
    texts = dict(run_sql(sample.data_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (
            doc_id,
            size,
            zlib.crc32(texts[doc_id].encode()),
            "bytes",
            shard,
            slot,
            None,
            offset,
        )
        for doc_id, size, shard, slot, offset in running_sum_shards(texts.items(), 24)
    ]
    assert_rows(queries.balanced_shards(spark, sample.data_dir), expected)


def test_packing_is_within_one_percent_of_lower_bound(spark, sample):
    pieces = queries.packed_sequences(spark, sample.data_dir).collect()
    lengths = validated_sequence_lengths(pieces, 4096)
    assert len({piece.doc_id for piece in pieces}) == sample["documents"].count()
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 4096)


def test_contamination_check_flags_all_verbatim_matches_and_few_others(spark, sample):
    verbatim_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    verbatim_ids = {doc_id for (doc_id,) in run_sql(sample.data_dir, verbatim_sql)}
    overlaps = queries.benchmark_overlaps(spark, sample.data_dir).collect()
    flagged_ids = {row.doc_id for row in overlaps if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_archived_pages_preserve_size_and_digest(spark, sample):
    pages_sql = (
        "SELECT page_id, encode(html), min(page_id) OVER (PARTITION BY html) FROM pages"
    )
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if first_page_id == page_id
            else ("revisit", first_page_id)
        )
        for page_id, html, first_page_id in run_sql(sample.data_dir, pages_sql)
    ]
    assert_rows(queries.archived_pages(spark, sample.data_dir), expected)


def test_quality_model_has_high_held_out_recall_for_both_classes(spark, sample):
    scores_df = queries.quality_scores(spark, sample.data_dir)
    held_out = scores_df.filter("held_out").join(sample["labels"], "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 3 == 1 for row in held_out)
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.9
        )
