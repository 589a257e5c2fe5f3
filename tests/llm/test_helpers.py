"""Tests for word splitting, partition sums and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftgauge.llm import sums
from driftgauge.llm.components import connected_components
from driftgauge.llm.words import iter_text_chunks, hash_spans, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\r\x0b\x0c\x1c\x85\xa0aZÉ😀", max_size=12), max_size=8
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(0, 3), st.booleans())
def test_splits_words_on_ascii_whitespace_only(texts, offset, lower):
    words = split_words(pa.array(texts, pa.string())[offset:], lower)
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [words_of(text, lower) for text in texts[offset:]]


def test_chunks_by_size_without_splitting_texts():
    texts = ["abc", None, "d" * 50, "ef", "gh", "ij"]
    actual = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 5)]
    assert actual == [["abc", ""], ["d" * 50], ["ef", "gh"], ["ij"]]


def test_span_hash_depends_on_content_and_order_but_not_offset():
    values = np.array([7, 8, 9, 7, 8, 8, 7], np.uint64)
    starts = np.array([0, 3, 5, 0])
    ends = np.array([2, 5, 7, 3])
    original, shifted, swapped, longer = hash_spans(values, starts, ends)
    assert original == shifted and len({original, swapped, longer}) == 3


def test_sums_partitions_with_multi_level_aggregation(spark, monkeypatch):
    monkeypatch.setattr(sums, "_FAN_IN", 2)
    size = 70_000

    def build_histogram(batches):
        ids = np.concatenate([batch["id"] for batch in batches])
        return np.bincount(ids * 69 % size, minlength=size)

    total = sums.sum_over_partitions(
        spark.range(3000, numPartitions=5), build_histogram, size
    )
    assert (total == np.bincount(np.arange(3000) * 69 % size, minlength=size)).all()


@pytest.mark.parametrize("path_nodes, settings", [(40, []), (5, ["no_broadcast"])])
def test_connected_components_of_path_and_star_graphs(
    spark, request, path_nodes, settings
):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    path = random.Random(1).sample(range(path_nodes), path_nodes)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (300, 300),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges + edges, "x long, y long")
    )
    expected = dict.fromkeys(range(1, path_nodes), 0) | dict.fromkeys(
        [*range(501, 800), 999], 500
    )
    assert sorted(result_df.collect()) == sorted(expected.items())
