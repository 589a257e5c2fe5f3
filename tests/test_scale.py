"""Tests for query plan properties that determine scalability on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from driftgauge.operators import skew
from driftgauge.operators.columns import unpivot_features
from driftgauge.operators.ordering import RANGE_COLUMN, ValueRanges
from driftgauge.plans import drift, drift_tests, history, monitoring, quality
from driftgauge.plans.tables import Tables
from driftgauge.session import SHARED_FOLDER_SETTING, get_shared_folder
from tests.compare import assert_rows


@pytest.fixture
def plan_of(spark, awkward, capsys):
    def explain(query):
        query(spark, awkward.data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: key 0 has a third of the rows and every other key has two."""
    return spark.range(0, 3000, numPartitions=10).selectExpr(
        "if(id % 3 = 0, 0, id div 3 + 1) AS key", "sin(id) AS x"
    )


def test_psi_uses_single_scan_without_joins_or_python_udfs(plan_of):
    plan = plan_of(drift.psi_by_feature)
    assert plan.count("ReadSchema") == 1
    assert not re.search("Join|Python|Arrow|merchant_id", plan)


@pytest.mark.parametrize(
    ("query", "n_scans"),
    [
        (quality.average_precision, 1),
        (monitoring.registry_results, 1),
        (monitoring.monitoring_results, 2),
    ],
)
def test_production_table_has_no_redundant_scans(
    spark, awkward, tiny_groups, monkeypatch, query, n_scans
):
    """Count scanned rows with an accumulator to capture scans across all of a query's jobs."""
    original_getitem = Tables.__getitem__
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_with_row_count(tables, name):
        df = original_getitem(tables, name)
        return df.mapInArrow(count_rows, df.schema) if name == "batch_rows" else df

    n_rows = awkward["batch_rows"].count()
    monkeypatch.setattr(Tables, "__getitem__", read_with_row_count)
    query(spark, awkward.data_dir).collect()
    assert rows_read.value == n_scans * n_rows


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<week:int,target:int,score:double>" in plan_of(
        quality.macro_f1
    )
    assert "EqualTo(week,9)" in plan_of(drift.latest_report)


@pytest.mark.parametrize(
    "query",
    [
        drift.merchant_drift,
        drift.rolling_daily_drift,
        drift_tests.dataset_drift,
        history.retrain_decision,
        monitoring.monitoring_results,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(query)
    )


def test_range_partitioning_splits_only_skewed_groups(lopsided, tiny_groups):
    ranges = ValueRanges.plan(lopsided, ["x"], ["key"])
    range_counts_df = (
        ranges.assign(unpivot_features(lopsided, ["x"], ["key"]))
        .groupBy("key", RANGE_COLUMN)
        .count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] <= 40
    assert range_counts_df.filter("key > 0").count() == 1000


def test_detects_any_number_of_skewed_groups(spark, tiny_groups):
    df = spark.range(1200 * 21 + 5).selectExpr("id div 21 AS key")
    skewed_groups = skew.HeavyGroups.find(df, ["key"])
    assert skewed_groups.n_rows == skewed_groups.inside(df).count() == 1200 * 21
    assert skewed_groups.outside(df).count() == 5


def test_salted_join_matches_unsalted_join(spark, lopsided, tiny_groups):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS label")
    assert_rows(
        skew.salted_join(lopsided, lookup_df, ["key"], "left"),
        lopsided.join(lookup_df, "key", "left"),
    )


def test_cluster_requires_shared_folder_setting():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_cluster_session({}))
