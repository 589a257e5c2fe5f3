"""Tests for splits, sampling and noise: exact sizes, uniformity and partitioning independence."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, explode, lit, row_number, when

from driftgauge.config import SEED
from driftgauge.functions.seeded import seeded_hash, uniform
from driftgauge.operators.sampling import sample_batches, stratified_split
from driftgauge.operators.stress import MAGNITUDES, STRESSED_FEATURES, shift_features
from driftgauge.plans import scoring, training
from tests import textbook
from tests.awkward import make_df
from tests.compare import assert_rows


@pytest.mark.parametrize(
    ("negatives", "positives", "held_out"), [(990, 10, (198, 2)), (3, 2, (1, 0))]
)
def test_stratified_split_holds_out_20_percent_per_class(
    spark, negatives, positives, held_out
):
    labels = [0] * negatives + [1] * positives + [None, 2]
    split_pdf = stratified_split(
        make_df(spark, enumerate(labels), "txn_id bigint, target int")
    ).toPandas()
    assert (
        tuple(
            ((split_pdf.split == "test") & (split_pdf.target == k)).sum()
            for k in (0, 1)
        )
        == held_out
    )
    assert list(split_pdf.split[-2:]) == ["unlabelled"] * 2


def test_stratified_split_matches_full_ranking_regardless_of_partitioning(spark):
    df = spark.range(200_000).selectExpr("id AS txn_id", "int(id % 40 = 0) AS target")
    rank = row_number().over(
        Window.partitionBy("target").orderBy(seeded_hash(SEED, "txn_id"))
    )
    holdout_size = when(col("target") == 1, 1000).otherwise(39_000)
    split_df = stratified_split(df.repartition(5)).withColumn(
        "ranked_in", rank <= holdout_size
    )
    assert split_df.where(col("ranked_in") != (col("split") == "test")).isEmpty()
    n_first_half = split_df.where(
        (col("split") == "test") & (col("txn_id") < 100_000)
    ).count()
    assert n_first_half == pytest.approx(20_000, abs=500)


@pytest.mark.parametrize("population", [30, 3000])
def test_samples_match_full_ranking_of_distinct_keys(spark, population):
    keys_df = spark.range(population).select(col("id").alias("txn_id"))
    with_duplicates_df = keys_df.union(
        spark.range(2000).select(col("id") % 2)
    ).repartition(3)
    rank = row_number().over(
        Window.partitionBy("draw").orderBy(uniform(SEED, "draw", "txn_id"))
    )
    ranked_df = keys_df.withColumn("draw", explode(lit([1, 2, 3]))).select(
        "draw", rank.alias("slot"), "txn_id"
    )
    assert_rows(
        sample_batches(with_duplicates_df, size=50, draws=3),
        ranked_df.where("slot <= 50"),
    )


def test_audit_samples_have_exact_size_and_are_independent(spark, sample):
    samples_pdf = training.sample_batches(spark, sample.data_dir).toPandas()
    draws = [set(ids) for _, ids in samples_pdf.groupby("draw").txn_id]
    population = sample["batch_rows"].select("txn_id").distinct().count()
    assert [len(ids) for ids in draws] == [5000] * 12
    for first, second in zip(draws, draws[1:]):
        assert len(first & second) == pytest.approx(5000 * 5000 / population, abs=150)


def test_shift_noise_has_expected_scale_and_is_independent(spark, sample):
    baseline_pdf = sample["baseline_rows"].toPandas().sort_values("txn_id")
    shifted_pdf = (
        scoring.shift_features(spark, sample.data_dir).toPandas().sort_values("txn_id")
    )
    standardised_noise = []
    for scenario, magnitude in enumerate(MAGNITUDES):
        for feature in STRESSED_FEATURES:
            before = baseline_pdf[feature].to_numpy()
            after = shifted_pdf[shifted_pdf.scenario == scenario][feature].to_numpy()
            shift = magnitude * textbook.finite_values(before).std()
            is_finite = np.isfinite(before)
            noise = after - before - shift
            expected_std = 0.3 * shift
            tolerance = 5 * expected_std / math.sqrt(is_finite.sum())
            assert (np.isfinite(after) == is_finite).all()
            assert abs(noise[is_finite].mean()) <= tolerance
            assert abs(noise[is_finite].std() - expected_std) <= tolerance
            if magnitude:
                standardised_noise.append(np.nan_to_num(noise / expected_std))
    correlations = np.corrcoef(standardised_noise) - np.eye(len(standardised_noise))
    assert np.abs(correlations).max() < 0.1


def test_shift_noise_does_not_depend_on_partitioning(spark):
    df = spark.range(64).selectExpr("id AS txn_id", "double(id) AS x")
    assert_rows(shift_features(df.repartition(7), ["x"]), shift_features(df, ["x"]))
