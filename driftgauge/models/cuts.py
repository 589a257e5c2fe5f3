"""Per-feature medians and candidate split thresholds for training.

Each task sorts its values and summarizes them as evenly spaced order statistics, weighted by the
number of rows they represent. The summaries of each feature are then merged in a single task.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from driftgauge.operators.runs import iter_table_chunks
from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

BIN_BITS = 5
FEATURE_BINS = 1 << BIN_BITS

# Classes with at most this many rows are summarized exactly. Otherwise, rank error is within 0.2%.
_SAMPLE_POINTS_PER_CLASS = 20_000
_MIN_POINTS_PER_CHUNK = 256
_ROWS_PER_CHUNK = 100_000


class FeatureCuts(NamedTuple):
    """A feature's imputation value and the upper edges of all bins except the last."""

    median: float
    cuts: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, imputing non-finite values with the median."""
        imputed = np.where(np.isfinite(values), values, self.median)
        return (imputed > self.cuts[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)


def compute_feature_cuts(
    train_df: DataFrame, class_sizes: Sequence[int]
) -> list[FeatureCuts]:
    """Compute the median and bin edges of each feature.

    ``train_df`` has a 0/1 target followed by the features as doubles. Bins have roughly equal
    weight, with both classes weighted equally.
    """
    summaries_df = train_df.mapInArrow(
        partial(_summarize_partition, class_sizes),
        "feature long, target long, value double, n double",
    )
    cuts_df = summaries_df.groupBy("feature").applyInArrow(
        lambda group: _merge_summaries(class_sizes, group),
        "feature long, median double, cuts array<double>",
    )
    return [
        FeatureCuts(row.median, np.array(row.cuts)) for row in sorted(cuts_df.collect())
    ]


def _summarize_partition(
    class_sizes: Sequence[int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in iter_table_chunks(batches, _ROWS_PER_CHUNK):
        for target, class_size in enumerate(class_sizes):
            row_indices = np.flatnonzero(table[0].to_numpy() == target)
            sample_quota = math.ceil(
                len(row_indices) * _SAMPLE_POINTS_PER_CLASS / class_size
            )
            for feature, column in enumerate(table.columns[1:]):
                values = column.to_numpy()[row_indices]
                values = np.sort(values[np.isfinite(values)])
                n_points = min(len(values), max(sample_quota, _MIN_POINTS_PER_CHUNK))
                stride = len(values) / max(n_points, 1)
                points = values[((np.arange(n_points) + 0.5) * stride).astype(int)]
                yield pa.record_batch(
                    {
                        "feature": np.full(n_points + 1, feature),
                        "target": np.full(n_points + 1, target),
                        "value": np.append(points, np.nan),
                        "n": np.append(
                            np.full(n_points, stride), len(row_indices) - len(values)
                        ),
                    }
                )


def _merge_summaries(class_sizes: Sequence[int], points: pa.Table) -> pa.Table:
    points = points.filter(points["n"].to_numpy() > 0).sort_by("value")
    values, counts, targets = (
        points[name].to_numpy() for name in ("value", "n", "target")
    )
    is_finite = np.isfinite(values)
    ranks = counts[is_finite].cumsum()
    median = (
        values[is_finite][np.searchsorted(ranks, ranks[-1] / 2)]
        if is_finite.any()
        else 0.0
    )
    distinct, inverse = np.unique(
        np.where(is_finite, values, median), return_inverse=True
    )
    cuts = _weighted_quantile_cuts(
        distinct, np.bincount(inverse, counts / np.take(class_sizes, targets))
    )
    return pa.table(
        {"feature": points["feature"][:1], "median": [median], "cuts": [cuts]}
    )


def _weighted_quantile_cuts(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Select midpoints between sorted, distinct values that give bins of roughly equal weight."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= FEATURE_BINS:
        return midpoints
    mid_ranks = (weights.cumsum() - weights / 2)[1:] / weights.sum()
    cut_numbers = np.arange(1, FEATURE_BINS)
    nearest = np.searchsorted(mid_ranks, cut_numbers / FEATURE_BINS, "right")
    # When one value spans several bins, shift the duplicate cuts to the following values.
    cut_indices = np.maximum.accumulate(nearest - cut_numbers) + cut_numbers
    return midpoints[cut_indices[cut_indices < len(midpoints)]]
