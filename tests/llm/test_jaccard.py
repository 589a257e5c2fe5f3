"""Tests for the Jaccard join, checked against a brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgauge.llm.jaccard import drop_near_duplicates, jaccard_join
from driftgauge.llm.prefix_tree import OrderedSets
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    assign_doc_ids,
    random_words,
    words_of,
)


def brute_force_jaccard_join(rows, n, threshold):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        starts = range(max(len(words) - n + 1, 1)) if words else []
        shingles[doc_id] = {tuple(words[i : i + n]) for i in starts}
    component_ids, degrees = {doc_id: doc_id for doc_id in shingles}, Counter()
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return [(i, len(shingles[i]), component_ids[i], degrees[i], 1) for i in shingles]


def make_mixed_corpus():
    """Build a corpus with near and exact duplicates, chained edits, a shared prefix and edge cases."""
    texts = [
        apply_random_edits(random_words(f, 30 + 25 * f), 9 * f + i, i % 4)
        for f in range(6)
        for i in range(9)
    ]
    texts += [
        apply_random_edits(random_words("hot", 120), i, 1 + i % 3) for i in range(60)
    ]
    texts.append(random_words("chain", 150))
    for step in range(10):
        texts.append(apply_random_edits(texts[-1], step, 3))
    texts += [random_words("copied", 40)] * 40
    # Template variants that match each other directly, only through their template, or not at all.
    texts += [
        [*random_words(n, n), f"serial-{n}-{i % 12}"]
        for n in (60, 14, 9, 6)
        for i in range(15)
    ]
    texts += [random_words(14, 14), random_words(9, 9)]
    texts += [
        random_words("opening", 14) + random_words(100 + i, i % 5) for i in range(20)
    ]
    texts += [
        random_words("long", 20_000),
        apply_random_edits(random_words("long", 20_000), 0, 50),
        ["la"] * 3,
        ["la"] * 400,
    ]
    documents = [" ".join(words) for words in texts]
    variants = [
        documents[0].encode().upper().decode(),
        documents[0].replace(" ", " \n\t"),
    ]
    return assign_doc_ids(
        [*documents, *variants, *corpus.EDGE_CASE_TEXTS, *corpus.EDGE_CASE_TEXTS]
    )


@pytest.mark.parametrize("n, threshold", [(3, 0.9), (5, 0.8)])
def test_join_matches_brute_force(spark, n, threshold):
    rows = make_mixed_corpus()
    result_df = jaccard_join(
        corpus.with_conflicting_columns(
            make_documents_df(spark, rows), "size", "first"
        ),
        n,
        threshold,
    )
    assert_rows(result_df, brute_force_jaccard_join(rows, n, threshold))


def test_splitting_skewed_groups_across_trees_preserves_results(
    spark, small_lots, no_broadcast
):
    rows = make_mixed_corpus()
    result_df = jaccard_join(make_documents_df(spark, rows), 3, 0.9, tree_tokens=2000)
    assert_rows(result_df, brute_force_jaccard_join(rows, 3, 0.9))


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "a b c d e f g h x"),
    ]
    result_df = jaccard_join(make_documents_df(spark, rows), n=1, threshold=0.9)
    assert_rows(result_df, [(1, 10, 1, 1, 1), (2, 9, 1, 1, 1), (3, 9, 3, 0, 1)])


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(random_words(0, 100))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, "no id")]
    rows += [
        (1, None),
        (2, ""),
        (7, "second by bytes"),
        (7, "first by bytes"),
        (7, None),
    ]
    deduped_rows = drop_near_duplicates(
        corpus.with_conflicting_columns(make_documents_df(spark, rows), "goes")
    ).collect()
    expected = [(1, None), (2, ""), (3, text + " more"), (7, "first by bytes")]
    assert_rows([row[:2] for row in deduped_rows], expected)
    assert corpus.preserves_conflicting_columns(deduped_rows)


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(make_documents_df(spark, []), threshold=0)


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(st.sets(st.integers(0, 149), max_size=25), min_size=2, max_size=12),
    st.sets(st.integers(0, 3), min_size=1),
    st.sampled_from([Fraction(3, 4), Fraction(9, 10), Fraction(1)]),
    st.booleans(),
)
def test_prefix_tree_finds_pairs_whose_first_shared_token_is_an_anchor(
    exclusions, anchors, threshold, two_sided
):
    sets = [set(range(150)) - excluded for excluded in exclusions]
    sorted_sets = [np.array(sorted(s)) for s in sets]
    sizes = np.array([*map(len, sets)])
    group = OrderedSets(sorted_sets, sizes, np.array([*anchors]))
    row_indices = np.arange(len(sets))
    join_sides = (
        (row_indices[::2], row_indices[1::2]) if two_sided else (row_indices, None)
    )
    actual = [
        sorted([a, b])
        for a, matches in group.join(*join_sides, threshold)
        for b in matches
    ]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(row_indices, 2)
        if (a % 2 != b % 2 or not two_sided)
        and min(sets[a] & sets[b]) in anchors
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
