"""Queries for alert evaluation and alert log maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.jobs import fleet
from driftgauge.operators import alerts
from driftgauge.operators.alerts import ALERT_KEY
from driftgauge.operators.history import DEPLOYMENT_KEY
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources import alert_log


def evaluate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to two alerts per deployment and week, each with a message and an action."""
    return alerts.evaluate_alerts(
        Tables(spark, data_dir).current_runs(), DEPLOYMENT_KEY
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for weeks whose maximum PSI reaches the warning or critical threshold."""
    return _filter_by_type(evaluate_alerts(spark, data_dir), alerts.DATA_DRIFT)


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for weeks whose F1 is below the threshold, regardless of drift."""
    return _filter_by_type(
        evaluate_alerts(spark, data_dir), alerts.PERFORMANCE_DEGRADATION
    )


def alert_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-call message for each alert."""
    return evaluate_alerts(spark, data_dir).select(*ALERT_KEY, "message")


def alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each alert as a JSON log line, timestamped with its run's finish time."""
    runs_df = Tables(spark, data_dir).current_runs()
    alerts_df = alerts.evaluate_alerts(runs_df, [*DEPLOYMENT_KEY, "finished_at"])
    return alerts_df.select(
        *ALERT_KEY, alert_log.alert_to_json(col("finished_at")).alias("line_text")
    )


def append_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append triggered alerts missing from ``alert_lines`` and return the appended records."""
    tables = Tables(spark, data_dir)
    log = alert_log.AlertLog(
        spark, new_workspace_path(spark, "alert-log"), tables["alert_lines"]
    )
    return fleet.append_alert_log(tables["run_history"], log)


def scan_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw alert log into a typed table.

    Malformed lines are quarantined, and a missing log is treated as empty.
    """
    lines_df = alert_log.read_archive(
        spark, Tables(spark, data_dir).path("alert_lines")
    )
    return fleet.scan_alert_log(lines_df, new_workspace_path(spark, "alert-scan"))


def compact_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log across reruns to one record per deployment, week and alert type."""
    lines_df = Tables(spark, data_dir)["alert_lines"]
    return fleet.compact_alert_log(
        lines_df, new_workspace_path(spark, "alert-compaction")
    )


def reconcile_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged alerts with the current results, reporting matches and mismatches."""
    tables = Tables(spark, data_dir)
    logged_df = alerts.compact_alerts(alert_log.parse_log(tables["alert_lines"]))
    return alerts.reconcile_alerts(tables.current_runs(), logged_df)


def _filter_by_type(alerts_df: DataFrame, alert_type: str) -> DataFrame:
    filtered_df = alerts_df.filter(col("alert_type") == alert_type)
    return filtered_df.select(*DEPLOYMENT_KEY, "week", "severity", "value", "threshold")
