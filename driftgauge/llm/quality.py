"""A document quality classifier: kernel ridge regression on text statistics, then calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is
linear and its normal equations can be accumulated per partition. All labelled rows are used, and
only fixed-size aggregates are collected to the driver.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, stddev_pop

from driftgauge.llm.frames import Lookup, column, unwrap_columns, wrap_columns
from driftgauge.llm.sums import sum_over_partitions
from driftgauge.llm.text_statistics import STATISTICS, text_statistics
from driftgauge.session import materialize, repartition_small_scan

_CALIBRATION_EDGES = np.linspace(-0.5, 1.5, 401)
_EXAMPLES_PER_TASK = 100_000
_EXAMPLES_AT_ONCE = 2048


class FourierFeatures(NamedTuple):
    """Feature map whose inner products approximate a Gaussian kernel on standardised statistics."""

    center: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return a cosine and a sine feature per frequency, plus a constant 1 for the intercept."""
        angles = (statistics - self.center) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


class QualityModel(NamedTuple):
    """Ridge weights and the isotonic calibration curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        raw_scores = self.features(text_statistics(texts)) @ self.weights
        return np.interp(raw_scores, self.knots, self.probabilities)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a binary classifier that predicts ``labels`` using only the text of ``docs``.

    ``bandwidth`` is the kernel width in standard deviations. The isotonic curve is fitted on exact
    leave-one-out scores, so calibration needs no holdout set and avoids in-sample bias.

    Labels other than 0 and 1, and rows with a null id, are ignored. Duplicate document rows and
    labels collapse to one example with the mean label. If there is only one class, every text is
    scored as that class. If there are no labelled documents, every text scores 0.5.
    """
    examples = materialize(
        _build_training_examples(docs, labels, label_col, id_col, text_col)
    )
    n_tasks = docs.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(max(n_tasks, examples.count() // _EXAMPLES_PER_TASK))

    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(*map(avg, stat_cols), *map(stddev_pop, stat_cols)).first()
    mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTICS), n_frequencies)
    )
    features = FourierFeatures(mean, directions / scale[:, None])

    n_features = 2 * n_frequencies + 1
    sums = sum_over_partitions(
        examples, partial(_normal_equations, features), n_features * (n_features + 1)
    )
    sums = sums.reshape(n_features, n_features + 1)
    penalties = np.append(np.full(n_features - 1, ridge), 1e-6)
    inverse = np.linalg.inv(sums[:, :-1] + np.diag(penalties))
    weights = inverse @ sums[:, -1]

    bin_scores = partial(_bin_held_out_scores, features, weights, inverse)
    bins = sum_over_partitions(
        examples, bin_scores, 3 * (len(_CALIBRATION_EDGES) + 1)
    ).reshape(3, -1)
    counts, score_sums, label_sums = bins[:, bins[0] > 0]
    if len(counts) == 0:
        return QualityModel(features, weights, np.zeros(1), np.full(1, 0.5))
    return QualityModel(
        features,
        weights,
        score_sums / counts,
        fit_isotonic(label_sums / counts, counts),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 when ``score >= 0.5``.

    Null text is scored as an empty string. Each input row is returned once, without a shuffle.
    Other columns are preserved unless an output column overwrites them. Empty input returns an
    empty result.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    wrapped = repartition_small_scan(
        wrap_columns(docs, text=column(text_col).cast("string"))
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    scored = wrapped.withColumn("score", score.asNondeterministic()("text"))
    scored = scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
    return unwrap_columns(scored, "score", "predicted")


def fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``values``, by pooling adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights, strict=True):
        total, size = value * weight, 1
        while pools and pools[-1][0] / pools[-1][1] > total / weight:
            total, weight, size = np.add(pools.pop(), (total, weight, size))
        pools.append((total, weight, int(size)))
    totals, pooled_weights, sizes = zip(*pools, strict=True)
    return np.repeat(np.divide(totals, pooled_weights), sizes)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Return the text statistics and label of each labelled document.

    Only statistics are shuffled, not texts. Labels that are small enough to broadcast filter the
    documents during the scan, which avoids computing statistics for unlabelled ones.
    """

    @arrow_udf("array<double>")
    def compute_statistics(texts: pa.Array) -> pa.Array:
        rows = pa.FixedSizeListArray.from_arrays(
            text_statistics(texts).ravel(), len(STATISTICS)
        )
        return rows.cast(pa.list_(pa.float64()))

    label = column(label_col).cast("double")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(column(id_col).alias("id"))
    label_lookup = Lookup.of(labels_by_id.agg(avg(label)))
    texts = repartition_small_scan(
        docs.select(column(id_col), column(text_col).cast("string")).toDF("id", "text")
    )
    if label_lookup.small:
        texts = texts.join(broadcast(label_lookup.table), "id", "left_semi")
    doc_stats = materialize(
        texts.select("id", compute_statistics("text").alias("statistics")).distinct()
    )
    return (
        label_lookup.attach(doc_stats, "id", ["label"])
        .filter(col("label").isNotNull())
        .drop("id")
    )


def _iter_feature_batches(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _EXAMPLES_AT_ONCE):
            chunk = batch.slice(start, _EXAMPLES_AT_ONCE)
            statistics = (
                chunk["statistics"].flatten().to_numpy().reshape(len(chunk), -1)
            )
            yield features(statistics), chunk["label"].to_numpy()


def _normal_equations(
    features: FourierFeatures, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    return sum(
        z.T @ np.column_stack([z, y])
        for z, y in _iter_feature_batches(features, batches)
    )


def _bin_held_out_scores(
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Bin the leave-one-out scores and return the count, score sum and label sum per bin."""
    sums = np.zeros((3, len(_CALIBRATION_EDGES) + 1))
    for z, y in _iter_feature_batches(features, batches):
        leverage = np.minimum(((z @ inverse) * z).sum(axis=1), 1 - 1e-9)
        scores = (z @ weights - leverage * y) / (1 - leverage)
        bins = np.digitize(scores, _CALIBRATION_EDGES)
        sums += [
            np.bincount(bins, values, sums.shape[1]) for values in (None, scores, y)
        ]
    return sums
