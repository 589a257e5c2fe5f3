"""Test substring deduplication against a brute-force index of every sliding window."""

import random
from itertools import groupby

import pytest

from driftgauge.llm.substrings import remove_repeats
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, assign_doc_ids, random_words, words_of


def brute_force_dedup(rows, window):
    def get_ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        for ngram in get_ngrams(words_of(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if first_doc_ids[ngram] < doc_id
        ]
        removed_indices = {i for start in starts for i in range(start, start + window)}
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        yield doc_id, remaining_words, len(words), len(removed_indices), [
            (span[0], len(span)) for span in spans
        ]


def make_overlapping_documents(window):
    """Generate documents containing roughly window-sized slices of shared passages at random offsets."""
    rng, texts = random.Random(window), []
    passages = [random_words(f"shared {i}", 3 * window) for i in range(4)]
    for seed in range(120):
        words = random_words(seed, rng.randrange(window))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(2 * window)
            length = window + rng.randrange(-2, 4)
            words += rng.choice(passages)[start : start + length]
            words += random_words(f"{seed} {len(words)}", rng.randrange(3))
        texts.append(words)
    texts += [rng.choices("ab", k=4 * window) for _ in range(20)]
    texts += [
        ["la"] * 200,
        ["la"] * window,
        random_words("long", 30_000),
        random_words("long", 30_000)[777:9000],
    ]
    return assign_doc_ids(
        [*map(" ".join, texts), *corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("window", [1, 13, 50])
def test_removes_exactly_the_windows_seen_in_earlier_documents(
    spark, small_lots, window
):
    rows = make_overlapping_documents(window)
    actual = [
        (
            r.doc_id,
            words_of(r.text),
            r.n_words,
            r.n_removed,
            list(map(tuple, r.repeats)),
        )
        for r in remove_repeats(make_documents_df(spark, rows), window).collect()
    ]
    assert_rows(actual, list(brute_force_dedup(rows, window)))


def test_preserves_whitespace_and_extra_columns_and_shuffles_texts_once(spark):
    rows = [
        (1, " a b c  a b c "),
        (1, " a b c  a b c "),
        (2, "x\n\na\tb c y\nz"),
        (3, "A b c"),
    ]
    rows += [(None, "a b c d e f"), (None, "d e f"), (4, None)]
    deduplicated_df = remove_repeats(
        corpus.with_conflicting_columns(make_documents_df(spark, rows), "N_WORDS"),
        window=3,
    )
    actual = deduplicated_df.collect()
    expected = [(1, " a b c  a b c ", 0)] * 2 + [(2, "x\n\ny\nz", 3), (3, "A b c", 0)]
    expected += [(None, "d e f", 3), (None, "d e f", 0), (4, None, 0)]
    assert_rows([(row.doc_id, row.text, row.n_removed) for row in actual], expected)
    assert (
        corpus.preserves_conflicting_columns(actual)
        and "N_WORDS" not in deduplicated_df.columns
    )
    plan_lines = corpus.get_executed_plan(deduplicated_df).splitlines()
    assert (
        sum(
            "hashpartitioning(lot" in line and "Reused" not in line
            for line in plan_lines
        )
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert_rows(
        remove_repeats(make_documents_df(spark, rows)),
        [(*row, 0, 0, []) for row in rows],
    )
