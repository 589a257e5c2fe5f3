"""Tests for vectorized tree traversal: correctness across tree shapes and array pass count."""

import random
from itertools import count

import numpy as np

from driftgauge.models.trees import _find_leaf_indices

OUTCOMES = np.random.default_rng(0).integers(2, size=(40, 300), dtype=np.uint8)


def grow_random_tree(depth, rng, leaf_ids, leaf_probability):
    if depth == 0 or rng.random() < leaf_probability:
        return np.uint8(next(leaf_ids))
    right, left = (
        grow_random_tree(depth - 1, rng, leaf_ids, leaf_probability) for _ in range(2)
    )
    return rng.randrange(len(OUTCOMES)), left, right


def walk(node, row):
    while isinstance(node, tuple):
        split_index, left, right = node
        node = left if row[split_index] else right
    return node


def test_leaf_indices_match_row_by_row_traversal_for_unbalanced_trees():
    for seed in range(30):
        root = grow_random_tree(6, random.Random(seed), count(), 0.25)
        expected = [walk(root, row) for row in OUTCOMES.T]
        assert np.all(
            _find_leaf_indices(root, OUTCOMES.__getitem__) == np.array(expected)
        )


def test_full_tree_uses_at_most_three_array_passes_per_two_splits():
    ufunc_calls = count()

    class UfuncCountingArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, *inputs):
            next(ufunc_calls)
            return ufunc(*map(np.asarray, inputs)).view(UfuncCountingArray)

    _find_leaf_indices(
        grow_random_tree(6, random.Random(0), count(), 0),
        OUTCOMES.view(UfuncCountingArray).__getitem__,
    )
    assert next(ufunc_calls) <= 1.5 * 63
