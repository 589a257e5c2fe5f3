"""NumPy reference implementations of the metrics, to test operators on small data without SQL."""

import numpy as np


def finite_values(values):
    array = np.array(values, dtype=float)
    return array[np.isfinite(array)]


def deciles(values):
    sorted_values = np.sort(finite_values(values))
    if not len(sorted_values):
        return sorted_values
    rank, remainder = np.divmod(np.arange(11) * (len(sorted_values) - 1), 10)
    low = sorted_values[rank]
    high = sorted_values[np.minimum(rank + 1, len(sorted_values) - 1)]
    return np.unique(low + (high - low) * (remainder / 10))


def psi(baseline, batch, edges=None):
    baseline, batch = finite_values(baseline), finite_values(batch)
    edges = deciles(baseline) if edges is None else edges
    if not (len(baseline) and len(batch)):
        return None
    if len(edges) == 1:
        return 0.0
    expected, actual = (
        np.histogram(x, edges)[0] / len(x) + 1e-4 for x in (baseline, batch)
    )
    return float(np.dot(actual - expected, np.log(actual) - np.log(expected)))


def cdf_gaps(baseline, batch):
    """Return the distinct values of both samples and the absolute ECDF difference at each."""
    samples = [np.sort(finite_values(x)) for x in (baseline, batch)]
    grid = np.unique(np.concatenate(samples))
    baseline_cdf, batch_cdf = (
        np.searchsorted(x, grid, "right") / len(x) for x in samples
    )
    return grid, np.abs(baseline_cdf - batch_cdf)


def average_precision(targets, scores):
    targets, scores = np.array(targets, dtype=float), np.array(scores, dtype=float)
    is_valid = np.isin(targets, (0, 1)) & np.isfinite(scores)
    if not is_valid.any():
        return None
    targets, scores = targets[is_valid], scores[is_valid]
    precisions = [
        targets[scores >= threshold].mean() for threshold in scores[targets == 1]
    ]
    return float(np.mean(precisions or 0.0))


def is_within_rank_error(estimate, values, quantile, error):
    """Return whether the estimate matches the given quantile within relative rank ``error``."""
    n = len(values)
    n_below = (values < estimate).sum()
    n_at_or_below = (values <= estimate).sum()
    return (
        n_below <= (quantile + error) * n + 1
        and n_at_or_below >= (quantile - error) * n - 1
    )
