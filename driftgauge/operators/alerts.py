"""Generate alerts from weekly metrics and reconcile them with the alert log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    format_string,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from driftgauge.config import Thresholds
from driftgauge.functions import status
from driftgauge.functions.status import CRITICAL, WARNING
from driftgauge.functions.values import format_fixed_point

DATA_DRIFT = "data_drift"
PERFORMANCE_DEGRADATION = "performance_degradation"

ALERT_KEY = ("monitor_id", "week", "alert_type")

ACTIONS = {
    (
        DATA_DRIFT,
        WARNING,
    ): "Read the drift report and watch the next batches; do not retrain yet.",
    (DATA_DRIFT, CRITICAL): "Rule out a broken feed, then plan a retraining.",
    (
        PERFORMANCE_DEGRADATION,
        CRITICAL,
    ): "Retrain if drift came first; otherwise audit the labels.",
}


def evaluate_alerts(
    results_df: DataFrame, keys: Sequence[str] = (), limits: Thresholds = Thresholds()
) -> DataFrame:
    """Generate up to two alerts per row of weekly results, with the drift alert first.

    ``keys`` are the columns besides ``week`` that identify a row.
    """

    def build_alert(
        alert_type: str, severity: str, metric_col: str, threshold: float | Column
    ) -> Column:
        return struct(
            lit(alert_type).alias("alert_type"),
            lit(severity).alias("severity"),
            col(metric_col).alias("value"),
            lit(threshold).alias("threshold"),
            lit(ACTIONS[alert_type, severity]).alias("action"),
        )

    drift_alert = when(
        status.is_critical_drift("max_psi", limits),
        build_alert(DATA_DRIFT, CRITICAL, "max_psi", limits.psi_critical),
    ).when(
        status.is_drift_alert("max_psi", limits),
        build_alert(DATA_DRIFT, WARNING, "max_psi", limits.psi_warning),
    )
    performance_alert = when(
        status.is_f1_below_threshold("f1", limits),
        build_alert(PERFORMANCE_DEGRADATION, CRITICAL, "f1", limits.f1_floor),
    )
    exploded_alerts = posexplode(
        array_compact(array(drift_alert, performance_alert))
    ).alias("place", "alert")
    return results_df.select(*keys, "week", "n_drifted", exploded_alerts).select(
        *keys,
        "week",
        "alert.alert_type",
        (col("place") + 1).alias("alert_no"),
        "alert.severity",
        "alert.value",
        "alert.threshold",
        _format_message(col("alert")).alias("message"),
        "alert.action",
    )


def has_alert_key() -> Column:
    """Return whether a parsed log line has a non-null ``week`` and ``alert_type``."""
    return col("week").isNotNull() & col("alert_type").isNotNull()


def compact_alerts(log_df: DataFrame) -> DataFrame:
    """Deduplicate parsed log lines by monitor, week and type, keeping the latest line's text."""
    return (
        log_df.filter(has_alert_key())
        .groupBy(*ALERT_KEY)
        .agg(
            count("*").alias("n_lines"),
            F.max("line_id").alias("last_line_id"),
            max_by("severity", "line_id").alias("severity"),
            max_by("message", "line_id").alias("message"),
            max_by("action", "line_id").alias("action"),
            F.min("raised_at").alias("first_raised_at"),
            F.max("raised_at").alias("last_raised_at"),
        )
    )


def reconcile_alerts(
    results_df: DataFrame, compacted_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Compare the alerts expected from current results with those in the compacted log."""
    expected_df = evaluate_alerts(results_df, ["monitor_id"], limits).select(
        *ALERT_KEY, col("severity").alias("due_severity")
    )
    logged_df = compacted_df.select(
        *ALERT_KEY, "n_lines", col("severity").alias("logged_severity")
    )
    reported_weeks_df = results_df.select(
        "monitor_id", "week", lit(True).alias("reported")
    )
    finding = (
        when(col("n_lines").isNull(), "not_logged")
        .when(col("reported").isNull(), "no_result")
        .when(col("due_severity").isNull(), "not_due")
        .when(col("due_severity") == col("logged_severity"), "match")
        .otherwise("severity_differs")
    )
    return (
        expected_df.join(logged_df, list(ALERT_KEY), "full")
        .join(reported_weeks_df, ["monitor_id", "week"], "left")
        .select(*ALERT_KEY, "due_severity", "logged_severity", finding.alias("finding"))
    )


def _format_message(alert: Column) -> Column:
    """Format the alert message. The week comes first because legacy log readers expect it there."""
    max_psi_text = format_string(
        "largest PSI is %s", format_fixed_point(alert.value, 3)
    )
    drift_text = concat_ws("; drifted features: ", max_psi_text, "n_drifted")
    performance_text = format_string(
        "macro F1 is %s, under its floor of %s",
        format_fixed_point(alert.value, 4),
        alert.threshold,
    )
    message_body = when(alert.alert_type == DATA_DRIFT, drift_text).otherwise(
        performance_text
    )
    return format_string("Week %d: %s.", "week", message_body)
