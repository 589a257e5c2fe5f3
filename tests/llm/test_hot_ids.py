"""Tests for skewed corpora where one ID or duplicated row makes up a third of the table."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from driftgauge.llm import packing
from driftgauge.llm.jaccard import jaccard_join
from driftgauge.llm.language_model import score_corpus
from driftgauge.llm.lots import TextBuckets
from driftgauge.llm.substrings import remove_repeats
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, random_words


def text(seed):
    return " ".join(random_words(seed, 40))


UNIQUE_ROWS = [(doc_id, text(doc_id)) for doc_id in range(300)]
HOT_ID_ROWS = [(500, text(f"variant {i}")) for i in range(300)]
DUPLICATE_ROWS = [(600, text(7))] * 300


@pytest.mark.parametrize("settings", [[], ["no_broadcast", "tiny_groups"]])
def test_hot_ids_are_spread_across_buckets(spark, small_lots, request, settings):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    rows = [*UNIQUE_ROWS, *HOT_ID_ROWS, *DUPLICATE_ROWS, *[(None, text(8))] * 300]
    buckets = TextBuckets(make_documents_df(spark, rows).toDF("id", "text"))
    sizes = [
        n
        for (n,) in buckets.apply(
            lambda bucket: pa.table({"n": [len(bucket)]}), "n long"
        ).collect()
    ]
    assert sum(sizes) == len(rows)
    assert max(sizes) < 2 * len(rows) / buckets.count < 300


def test_jaccard_join_treats_hot_id_as_one_document(spark, small_lots):
    first_variant = min((variant for _, variant in HOT_ID_ROWS), key=str.encode)
    rows = [
        *UNIQUE_ROWS,
        *HOT_ID_ROWS,
        (500, None),
        *DUPLICATE_ROWS,
        (700, first_variant),
    ]
    matched = [(7, 7, 1, 1), (600, 7, 1, 300), (500, 500, 1, 301), (700, 500, 1, 1)]
    unmatched = [(doc_id, doc_id, 0, 1) for doc_id, _ in UNIQUE_ROWS if doc_id != 7]
    assert_rows(
        jaccard_join(make_documents_df(spark, rows)).drop("n_shingles"),
        matched + unmatched,
    )


def test_remove_repeats_ignores_same_id_matches_across_buckets(spark, small_lots):
    unchanged_rows = [*UNIQUE_ROWS, *HOT_ID_ROWS, *HOT_ID_ROWS]
    deduped_df = remove_repeats(
        make_documents_df(spark, unchanged_rows + DUPLICATE_ROWS), window=13
    )
    expected = [(*row, 0) for row in unchanged_rows] + [(600, "", 40)] * len(
        DUPLICATE_ROWS
    )
    assert_rows(deduped_df.select("doc_id", "text", "n_removed"), expected)


def test_duplicates_across_buckets_are_all_counted_and_scored_equally(
    spark, small_lots
):
    rows = UNIQUE_ROWS + HOT_ID_ROWS + DUPLICATE_ROWS
    scored_rows = score_corpus(
        make_documents_df(spark, rows), learn_from=lit(True)
    ).collect()
    assert [row.train_tokens for row in scored_rows] == [41 * len(rows)] * len(rows)
    duplicate_scores = [row.score for row in scored_rows if row.doc_id in (7, 600)]
    assert duplicate_scores == pytest.approx(
        [duplicate_scores[0]] * (len(DUPLICATE_ROWS) + 1)
    )


def test_packing_spreads_hot_key_across_groups(spark, tiny_groups):
    pieces_df = spark.range(400).select(
        lit(1).alias("doc_id"), lit(0).alias("piece"), lit(50).alias("length")
    )
    packed_rows = packing.pack_pieces(pieces_df, capacity=100, group_items=50).collect()
    assert sorted(row.offset for row in packed_rows) == sorted([0, 50] * 200)
    assert len({row.sequence_id for row in packed_rows}) == 200
    assert len({row.sequence_id >> 32 for row in packed_rows}) >= 8
