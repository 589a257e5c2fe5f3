"""Dashboard and decision queries over the run history of multiple deployments."""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.functions.status import severity_band
from driftgauge.functions.weeks import batch_name, run_name
from driftgauge.operators import history
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources.tracking import RunTracker, weekly_params

_WEEK = ("monitor_id", "week")
_STATUSES = ("psi_status", "alert_status")


def batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's highest alert severity, or OK if there are no alerts."""
    return Tables(spark, data_dir).current_runs().select(*_WEEK, "alert_status")


def batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch name and run name for each reported week."""
    weeks_df = Tables(spark, data_dir)["run_history"].select(*_WEEK).distinct()
    return weeks_df.withColumns(
        {"batch_name": batch_name("week"), "run_name": run_name("week")}
    )


def metric_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time series of F1, F1 delta, maximum PSI and both statuses for trend charts."""
    timeline_df = history.metric_timeline(Tables(spark, data_dir).current_runs())
    return timeline_df.select(*_WEEK, "f1", "f1_delta", "max_psi", *_STATUSES)


def metric_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in F1 since each deployment's previous reported week."""
    return metric_timeline(spark, data_dir).select(*_WEEK, "f1", "f1_delta")


def latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for each deployment's latest week."""
    kpis_df = history.latest_kpis(Tables(spark, data_dir).current_runs())
    return kpis_df.select(*_WEEK, "f1", "f1_delta", "max_psi", "n_drifted", *_STATUSES)


def batches_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each deployment's weeks by status: OK, WARNING or CRITICAL."""
    return history.weeks_by_status(Tables(spark, data_dir).current_runs())


def first_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's first warning week and first critical week."""
    return history.first_breach(Tables(spark, data_dir).current_runs())


def detection_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployment's lead time in weeks from drift alerts to its first F1 breach."""
    return history.detection_lead(Tables(spark, data_dir).current_runs())


def degradation_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each F1 breach to drift or to suspected label or input feed issues."""
    return history.degradation_cause(Tables(spark, data_dir).current_runs())


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an action for each week: retrain now or later, investigate, hold, or none."""
    tables = Tables(spark, data_dir)
    return history.retrain_decision(tables.current_runs(), tables["seasons"])


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each week's maximum PSI to one of four severity bands and its escalation action."""
    bands_df = (
        Tables(spark, data_dir)
        .current_runs()
        .withColumn("band", severity_band("max_psi"))
    )
    return bands_df.select(*_WEEK, "max_psi", "band.*")


def run_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each run's week and status into the parameters table and return the table."""
    params_table = RunTracker(spark, new_workspace_path(spark, "runs")).params
    params_table.upsert(
        weekly_params(Tables(spark, data_dir).current_runs(), history.DEPLOYMENT_KEY)
    )
    return params_table.read()
