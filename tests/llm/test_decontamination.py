"""Tests for decontamination, checked against a brute-force sliding-window comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from driftgauge.llm import decontamination
from driftgauge.llm.decontamination import SeedConfig, find_contamination
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_words


def benchmark(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def has_overlap(doc_words, item_words):
    if min(len(doc_words), len(item_words)) < 13:
        return False
    doc_windows, item_windows = (
        sliding_window_view(np.array(words), 13) for words in (doc_words, item_words)
    )
    return bool(((doc_windows[:, None] != item_windows[None]).sum(axis=2) <= 3).any())


def test_matches_with_any_three_substitutions_but_not_four(spark):
    item = random_words("item", 13)
    position_sets = [*combinations(range(13), 3), *combinations(range(13), 4)]
    texts = [
        " ".join(
            [
                "before",
                *("other" if i in positions else w for i, w in enumerate(item)),
                "after",
            ]
        )
        for positions in position_sets
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    result_df = find_contamination(docs_df, benchmark(spark, [(0, " ".join(item))]))
    expected = [
        (doc_id, len(positions) == 3) for doc_id, positions in enumerate(position_sets)
    ]
    assert_rows(result_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("index_bytes", [1 << 20, 1500])
def test_overlapping_items_match_brute_force(spark, index_bytes):
    rng = random.Random(0)
    items = [
        random_words("template", 6) + random_words(f"item {i}", 7 + 3 * i)
        for i in range(12)
    ]
    texts = []
    for doc_id in range(150):
        start = rng.randrange(8)
        excerpt = rng.choice(items)[start : start + rng.randrange(8, 30)]
        excerpt = ["other" if rng.random() < 0.25 else word for word in excerpt]
        texts.append(
            random_words(doc_id, doc_id % 5)
            + excerpt
            + random_words(1000 + doc_id, doc_id % 4)
        )
    texts += texts[:10]

    docs_df = make_documents_df(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    actual = find_contamination(
        docs_df, benchmark_df, index_bytes=index_bytes
    ).collect()
    expected = [
        [i for i, item in enumerate(items) if has_overlap(words, item)]
        for words in texts
    ]
    assert 40 < sum(map(bool, expected)) < 130
    assert_rows(
        [
            (row.doc_id, sorted({overlap.item_id for overlap in row.overlaps}))
            for row in actual
        ],
        list(enumerate(expected)),
    )


def test_no_seeds_are_dropped_across_benchmark_batches_or_text_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SEEDS_AT_ONCE", 3)
    monkeypatch.setattr(decontamination, "_BLOCK_BYTES", 4000)
    item = random_words("item", 13)
    texts = [
        " ".join("other" if i in positions else word for i, word in enumerate(item))
        for positions in combinations(range(13), 3)
    ]
    benchmark_df = benchmark(
        spark, [(0, "?!"), (1, " ".join(item)), (2, " ".join(random_words(2, 10)))]
    )
    result_df = find_contamination(
        make_documents_df(spark, list(enumerate(texts))), benchmark_df
    )
    assert_rows(
        result_df.select("doc_id", "overlaps.item_id"),
        [(i, [1]) for i in range(len(texts))],
    )


def test_million_word_benchmark_is_matched_without_a_spark_join(spark):
    benchmark_df = spark.range(20_000).selectExpr(
        "id AS item_id",
        "array_join(transform(sequence(1, 50), i -> hex(hash(id, i))), ' ') AS text",
    )
    (item_text,) = benchmark_df.filter("item_id = 777").select("text").first()
    result_df = find_contamination(
        make_documents_df(spark, [(1, f"see {item_text}"), (2, "no quote")]),
        benchmark_df,
    )
    assert "Join" not in corpus.get_executed_plan(result_df)
    assert_rows(result_df.select("doc_id", "overlaps.item_id"), [(1, [777]), (2, [])])


def test_overlaps_are_maximal_and_edge_case_rows_have_none(spark):
    long, short, tiny = (" ".join(random_words(n, n)) for n in (40, 9, 7))
    items = [(4, long), (2, long), (None, short), (5, tiny), (6, None), (7, "")]
    edited_words = long.split()
    edited_words[20] = "other"
    rows = [
        (1, "So -- " + ",\n".join(edited_words).upper() + "!", [(2, 1, 40, 1)]),
        (2, " ".join(random_words(0, 50_000)) + " " + long, [(2, 50_000, 40, 0)]),
        (None, f"{tiny} {short}", [(-1, 7, 9, 0)]),
        (None, f"{tiny} {short}", [(-1, 7, 9, 0)]),
        (3, short.rpartition(" ")[0], []),
        *((9, text, []) for text in corpus.EDGE_CASE_TEXTS),
    ]
    docs_df = corpus.with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows]), "overlaps"
    )
    actual = find_contamination(docs_df, benchmark(spark, items)).collect()
    assert_rows(
        [(row.doc_id, row.text, list(map(tuple, row.overlaps))) for row in actual], rows
    )
    assert corpus.preserves_conflicting_columns(actual)


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, " ".join(random_words(0, 20)))]
    assert (
        find_contamination(
            make_documents_df(spark, []), benchmark(spark, rows)
        ).collect()
        == []
    )
    assert (
        not find_contamination(make_documents_df(spark, rows), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    SeedConfig(substitutions=1, masks=("111111",)).validate()
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(substitutions=2, masks=("111111",)).validate()
