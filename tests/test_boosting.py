"""Tests for histogram-based boosting: MLlib parity, partition invariance and Spark job count."""

import uuid

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler

from driftgauge.config import BoostingConfig
from driftgauge.models import fitting
from driftgauge.models.boosting import BoostedClassifier
from driftgauge.models.cuts import FEATURE_BINS, compute_feature_cuts
from driftgauge.models.store import load_model
from tests.awkward import INF, NAN, make_df
from tests.compare import assert_rows

FEATURE_NAMES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Imbalanced training data whose target depends on all three features plus noise."""
    return spark.range(3001, numPartitions=5).selectExpr(
        "sin(id) AS a",
        "cos(1.7 * id) AS b",
        "double(id % 7) AS c",
        "int(a * b + c / 9 + sin(id * id) > 1.1) AS target",
    )


def count_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_scores_match_saved_mllib_pipeline(spark, rows, tmp_path):
    n_positive = rows.where("target = 1").count()
    filled_cols = [f"{name}_filled" for name in FEATURE_NAMES]
    weight_expr = (
        f"if(target = 1, {(rows.count() - n_positive) / n_positive}D, 1D) AS weight"
    )
    aliases = ", ".join(f"{name} AS {name}_filled" for name in FEATURE_NAMES)
    stages = [
        SQLTransformer(statement=f"SELECT *, {aliases} FROM __THIS__"),
        VectorAssembler(inputCols=filled_cols, outputCol="features"),
        GBTClassifier(
            labelCol="target", weightCol="weight", maxIter=8, maxDepth=6, stepSize=0.05
        ),
    ]
    Pipeline(stages=stages).fit(rows.selectExpr("*", weight_expr)).save(
        f"{tmp_path}/model"
    )
    model = BoostedClassifier.fit(rows, FEATURE_NAMES, BoostingConfig(n_estimators=8))
    scores = model.score(
        load_model(spark, f"{tmp_path}/model").score(rows, "expected")
    ).toPandas()
    assert np.allclose(scores.model_score, scores.expected, rtol=0, atol=1e-6)


def test_distributed_fit_matches_single_task_fit(rows, request, monkeypatch):
    config = BoostingConfig(n_estimators=5, max_depth=4)
    single_task_model = BoostedClassifier.fit(rows, FEATURE_NAMES, config)
    request.getfixturevalue("tiny_groups")
    monkeypatch.setattr(fitting, "_TREES_PER_CHECKPOINT", 2)
    distributed_model = BoostedClassifier.fit(
        rows.repartition(11), FEATURE_NAMES, config
    )
    assert distributed_model.fingerprint == single_task_model.fingerprint


def test_small_table_fit_does_not_run_a_job_per_tree(spark, rows):
    config = BoostingConfig(n_estimators=40)
    assert (
        count_jobs(spark, lambda: BoostedClassifier.fit(rows, FEATURE_NAMES, config))
        < 20
    )


def test_saved_model_imputes_non_finite_values_with_median(spark, tmp_path):
    df = spark.range(21).selectExpr(
        "double(id) AS x", "double(NULL) AS y", "int(id = 10) target"
    )
    fitted = BoostedClassifier.fit(df, ["x", "y"], BoostingConfig(n_estimators=2))
    fitted.save(f"{tmp_path}/model")
    loaded = load_model(spark, f"{tmp_path}/model")
    assert (loaded.features, loaded.fingerprint) == (["x", "y"], fitted.fingerprint)
    cases = [(x, 0.0, 1) for x in (10.0, None, NAN, INF, -INF)] + [
        (9.5, 0.0, 0),
        (11.0, 0.0, 0),
    ]
    scored = loaded.predict(make_df(spark, cases, "x double, y double, expected int"))
    assert_rows(scored.select("expected", "prediction").distinct(), [(0, 0), (1, 1)])


def test_feature_cuts_give_equal_weight_bins_on_large_table(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "int(id % 50 = 0) t", "sin(id) + t x"
    )
    (cuts,), pdf = compute_feature_cuts(df, [196_000, 4000]), df.toPandas()
    weights = np.bincount(cuts.bins(pdf.x.to_numpy()), np.where(pdf.t, 49, 1))
    assert np.allclose(weights / weights.sum(), 1 / FEATURE_BINS, atol=0.002)
    assert (pdf.x < cuts.median).mean() == pytest.approx(0.5, abs=0.002)


def test_config_resolves_feature_subsets_and_rejects_out_of_range_values():
    sizes = {
        "all": 30,
        "sqrt": 6,
        "log2": 5,
        "onethird": 10,
        "7": 7,
        "99": 30,
        "0.5": 15,
    }
    assert {
        rule: BoostingConfig(feature_subset=rule).features_per_split(30)
        for rule in sizes
    } == sizes
    with pytest.raises(ValueError, match="out of range"):
        BoostingConfig(min_leaf_rows=0)
