"""Check packed histograms of row counts and residuals against a NumPy reference."""

import numpy as np
import pyarrow as pa
import pytest

from driftgauge.models import fitting
from driftgauge.models.cuts import FEATURE_BINS, FeatureCuts

CUTS = [FeatureCuts(0.0, np.arange(FEATURE_BINS - 1) + 0.5)] * 4


def make_blocks(target, bins):
    table = pa.table([target, *bins.astype(float)], names=["target", *"abcd"])
    encoded_batches = fitting._encode(CUTS, table.to_batches(10_000))
    rows = ((batch["codes"][0].as_py(),) for batch in encoded_batches)
    return list(fitting._build_blocks(fitting._code_count(CUTS), rows))


@pytest.mark.parametrize("n_rows", [200, 300_000])
def test_small_and_large_node_histograms_match_bincount(n_rows):
    rng = np.random.default_rng(0)
    target = (rng.random(n_rows) < 0.1).astype(int)
    bins = rng.integers(FEATURE_BINS, size=(len(CUTS), n_rows))
    node_masks = {
        (): np.ones(n_rows, bool),
        ((2, 9, False), (3, 20, True)): (bins[2] > 9) & (bins[3] <= 20),
        ((2, 9, True), (1, 30, False)): (bins[2] <= 9) & (bins[1] > 30),
    }
    histograms = fitting._compute_node_histograms(
        list(node_masks), make_blocks(target, bins)
    )
    for mask, (counts, residuals) in zip(node_masks.values(), histograms, strict=True):
        for label in (0, 1):
            node_bins = bins[:, mask & (target == label)]
            expected = np.stack(
                [np.bincount(ids, minlength=FEATURE_BINS) for ids in node_bins]
            )
            assert np.array_equal(counts[label, : len(CUTS)], expected)
            assert np.array_equal(
                residuals[label, : len(CUTS)], expected * (label - 0.5)
            )


@pytest.mark.parametrize(("label", "residual"), [(0, -1), (1, 1)])
def test_full_blocks_with_max_residuals_in_one_bin_do_not_overflow(label, residual):
    n_rows = 2 * fitting._ROWS_PER_BLOCK
    blocks = make_blocks(
        np.full(n_rows, label), np.full((len(CUTS), n_rows), FEATURE_BINS - 1)
    )
    misclassified = [
        fitting._apply_tree({(): fitting.Node(-50.0 * residual)}, block)
        for block in blocks
    ]
    (histogram,) = fitting._compute_node_histograms([()], misclassified)
    assert histogram[:, label, 0, -1].tolist() == [n_rows, residual * n_rows]
