"""Tests for how often distributed boosting persists its training data."""

from pyspark import RDD

from driftgauge.config import BoostingConfig
from driftgauge.models.boosting import BoostedClassifier


def test_distributed_fit_builds_same_model_without_persisting_per_tree(
    spark, request, monkeypatch
):
    df = spark.range(900).selectExpr(
        "sin(id) AS a",
        "cos(1.7 * id) AS b",
        "int(a * b + sin(id * id) > 0.8) AS target",
    )
    config = BoostingConfig(n_estimators=8, max_depth=3)
    single_task_model = BoostedClassifier.fit(df, ["a", "b"], config)

    persist_calls, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: persist_calls.append(args) or persist(*args)
    )
    request.getfixturevalue("tiny_groups")
    distributed_model = BoostedClassifier.fit(df, ["a", "b"], config)
    assert distributed_model.fingerprint == single_task_model.fingerprint
    assert 1 <= len(persist_calls) <= 3
