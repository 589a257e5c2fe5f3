"""Batch scoring with the stored model, and stress tests of the model and alert thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.functions.values import finite_or_null
from driftgauge.jobs import train
from driftgauge.jobs.payments import split_examples
from driftgauge.models.store import ModelStore
from driftgauge.models.trees import feature_importance
from driftgauge.operators import diagnosis, model_drift, stress
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path, repartition_small_scan


def score_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud probability and predicted class for each production payment."""
    tables = Tables(spark, data_dir)
    scored_df = tables.model().predict(tables["batch_rows"])
    return scored_df.select(
        "txn_id", "week", "model_score", "prediction"
    ).dropDuplicates(["txn_id"])


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and promote the model as a new version, then reload it and score the baseline."""
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, new_workspace_path(spark, "models"))
    store.promote(store.save(tables.model()))
    scored_df = store.load().predict(tables["baseline_rows"])
    return scored_df.select("txn_id", "model_score", "prediction")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's F1 and average precision on the 20% test split of raw payments."""
    tables = Tables(spark, data_dir)
    test_df = split_examples(tables["card_txns"]).filter(col("split") == "test")
    metrics_df = train.compute_holdout_metrics(tables.model(), test_df)
    return metrics_df.select("n_usable", "n_positive", "f1", "pr_auc")


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift in the stored model's scores, an early signal that needs no labels."""
    tables = Tables(spark, data_dir)
    model = tables.model()
    return model_drift.score_drift(
        model.score(tables["baseline_rows"]), model.score(tables["batch_rows"])
    )


def drift_by_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight weekly PSI by feature importance to distinguish harmful drift from noise."""
    tables = Tables(spark, data_dir)
    importance_df = feature_importance(tables["model_trees"])
    return model_drift.weight_by_importance(tables.weekly_psi(), importance_df)


def shift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return copies of the baseline with increasing shift and noise on four important features."""
    shifted_df = stress.shift_features(Tables(spark, data_dir)["baseline_rows"])
    shifted_cols = (
        finite_or_null(name).alias(name) for name in stress.STRESSED_FEATURES
    )
    return shifted_df.select(
        "scenario", "txn_id", "magnitude", "phase", "target", *shifted_cols
    )


def shift_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model under increasing shifts to check whether PSI alerts before F1 degrades."""
    tables = Tables(spark, data_dir)
    return stress.shift_stress_test(
        repartition_small_scan(tables["baseline_rows"]), tables.model().score
    )


def detectable_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum shift per feature, in standard deviations, to trigger each alert level."""
    return stress.detectable_shift(Tables(spark, data_dir)["baseline_rows"])


def drift_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether quantile-mapping drifted features to the baseline clears each F1 breach."""
    tables = Tables(spark, data_dir)
    baseline_df = tables["baseline_rows"]
    batch_df = tables["batch_rows"]
    return diagnosis.drift_impact(
        baseline_df, batch_df, tables.profile(), tables.model()
    )
