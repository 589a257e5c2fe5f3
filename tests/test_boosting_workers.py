"""Tests for Python worker overhead between tree levels in distributed boosting."""

import gc

from driftgauge.config import BoostingConfig
from driftgauge.models.boosting import BoostedClassifier


def test_workers_exclude_library_objects_from_gc(spark, tiny_groups):
    df = spark.range(500).selectExpr("sin(id) AS x", "int(id % 9 = 0) AS target")
    BoostedClassifier.fit(df, ["x"], BoostingConfig(n_estimators=2, max_depth=2))
    rdd = spark.sparkContext.parallelize(range(64), 64)
    n_frozen, n_tracked = rdd.map(
        lambda _: (gc.get_freeze_count(), len(gc.get_objects()))
    ).max()
    assert n_tracked < n_frozen
