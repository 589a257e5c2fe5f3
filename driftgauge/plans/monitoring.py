"""Weekly monitoring results combining drift and model quality, plus alert triage checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from driftgauge.functions.values import normalize_channel
from driftgauge.jobs.monitor import assess_drift_and_quality
from driftgauge.operators import monitoring, volume
from driftgauge.operators.monitoring import RESULT_COLUMNS
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources.storage import export_csv
from driftgauge.sources.tracking import RunTracker, weekly_metrics


def monitoring_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly F1, average precision, maximum PSI, drifted feature count and alert status."""
    tables = Tables(spark, data_dir)
    results_df = monitoring.monitoring_results(tables["batch_rows"], tables.profile())
    return results_df.select("week", *RESULT_COLUMNS)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weekly results as CSV in week order, and return the exported rows."""
    output_path = new_workspace_path(spark, "results")
    return export_csv(
        monitoring_results(spark, data_dir), output_path, "results", ["week"]
    )


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each week's run metrics and top drifted features, and return the metrics table."""
    tables = Tables(spark, data_dir)
    assessment = assess_drift_and_quality(tables["batch_rows"], tables.profile())
    metrics_table = RunTracker(spark, new_workspace_path(spark, "runs")).metrics
    metrics_table.upsert(weekly_metrics(assessment.results, assessment.report))
    return metrics_table.read().drop("monitor_id")


def registry_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly results per registered model, using its traffic, features and thresholds."""
    tables = Tables(spark, data_dir)
    return monitoring.registry_results(
        tables["batch_rows"],
        tables["shadow_scores"],
        tables["model_registry"],
        tables.profile(),
    )


def channel_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly results per payment channel against that channel's baseline segment."""
    tables = Tables(spark, data_dir)
    baseline_df, batch_df = (
        tables[name].withColumn("channel", normalize_channel("channel"))
        for name in ("baseline_rows", "batch_rows")
    )
    results_df = monitoring.segment_results(baseline_df, batch_df, ["channel"])
    return results_df.select(
        "channel", "week", "n_rows", "n_baseline_rows", *RESULT_COLUMNS
    )


def alert_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report low volume, drifted features, drift duration, seasonality and F1 per alerting week."""
    tables = Tables(spark, data_dir)
    results_df = monitoring.monitoring_results(tables["batch_rows"], tables.profile())
    return monitoring.alert_triage(results_df, tables["seasons"])


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible outages: weeks with no batch or with under half the median row count."""
    row_counts_df = (
        Tables(spark, data_dir)["batch_rows"]
        .groupBy("week")
        .agg(count("*").alias("n_rows"))
    )
    return volume.volume_check(row_counts_df)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch by event week to measure late-arriving data."""
    return volume.late_arrivals(Tables(spark, data_dir)["batch_rows"])
