"""Tests for classifier metrics, alert rules and history queries, using worked examples."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from driftgauge.functions.status import alert_status
from driftgauge.operators import history
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.monitoring import monitoring_results
from driftgauge.operators.profile import Profile
from driftgauge.operators.quality import classification_report, quality
from driftgauge.plans import alerts, alerts_sql
from driftgauge.sources.alert_log import AlertLog
from tests import textbook
from tests.awkward import make_df
from tests.compare import assert_rows, run_sql

SCORED_ROWS = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (0, 0.6),
    (1, 0.4),
    (0, 0.3),
    (0, 0.2),
    (0, 0.1),
]
WEEKLY_METRICS_SCHEMA = "week int, max_psi double, f1 double, n_drifted bigint"


def test_f1_is_macro_and_average_precision_is_stepwise(spark):
    rows = [(1, *row) for row in SCORED_ROWS] + [(2, 0, 0.5), (3, None, 0.9)]
    rows += [(4, target, 1000 * score**3) for target, score in SCORED_ROWS]
    metrics_df = quality(make_df(spark, rows, "week int, target int, score double"))
    expected_pr_auc = (1 + 2 / 3 + 3 / 5) / 3
    expected = [
        (1, (2 / 3 + 4 / 7) / 2, expected_pr_auc),
        (2, 1.0, 0.0),
        (3, None, None),
        (4, 3 / 11, expected_pr_auc),
    ]
    assert_rows(metrics_df.select("week", "f1", "pr_auc"), expected)


def test_classification_report(spark):
    metrics_df = quality(make_df(spark, SCORED_ROWS, "target int, score double"), [])
    expected = [
        ("Legit", 3 / 4, 3 / 5, 2 / 3, 5),
        ("Fraud", 1 / 2, 2 / 3, 4 / 7, 3),
        ("accuracy", None, None, 5 / 8, 8),
        ("macro avg", 5 / 8, 19 / 30, 13 / 21, 8),
        ("weighted avg", 21 / 32, 5 / 8, 53 / 84, 8),
    ]
    assert_rows(classification_report(metrics_df, []), expected)


def test_monitoring_supports_custom_features_and_nullable_group_keys(awkward):
    baseline_df = awkward["baseline_rows"]
    production_df = awkward["batch_rows"]
    results = monitoring_results(
        production_df, Profile.fit(baseline_df, ["v4"]), ["channel"]
    ).collect()
    baseline_pdf = baseline_df.toPandas()
    production_pdf = production_df.toPandas()
    assert {result.channel for result in results} == set(production_pdf.channel)
    for result in results:
        channel_pdf = production_pdf[production_pdf.channel.isin([result.channel])]
        assert result.max_psi == pytest.approx(
            textbook.psi(baseline_pdf.v4, channel_pdf.v4)
        )
        assert result.pr_auc == pytest.approx(
            textbook.average_precision(channel_pdf.target, channel_pdf.score)
        )


def test_alert_threshold_boundaries_and_messages(spark):
    weekly_metrics = [
        (1, 0.0999, 0.8, 0),
        (2, 0.1, 0.9, 0),
        (3, 0.2, 0.9, None),
        (4, None, 0.7999, 0),
        (5, 0.15, 0.5, 2),
    ]
    alerts_df = evaluate_alerts(make_df(spark, weekly_metrics, WEEKLY_METRICS_SCHEMA))
    expected = [
        (1, "WARNING", 0.1, "Week 2: largest PSI is 0.100; drifted features: 0."),
        (1, "CRITICAL", 0.2, "Week 3: largest PSI is 0.200."),
        (1, "CRITICAL", 0.8, "Week 4: macro F1 is 0.7999, under its floor of 0.8."),
        (1, "WARNING", 0.1, "Week 5: largest PSI is 0.150; drifted features: 2."),
        (2, "CRITICAL", 0.8, "Week 5: macro F1 is 0.5000, under its floor of 0.8."),
    ]
    assert_rows(
        alerts_df.select("alert_no", "severity", "threshold", "message"), expected
    )
    assert len({row.action for row in alerts_df.collect()}) == 3


def test_history_reports_growing_drift_without_f1_breach(spark):
    weekly_metrics = [
        (1, 0.004, 1.0, 0),
        (4, 0.005, 0.98, 0),
        (5, 0.106, 0.94, 1),
        (6, 0.201, 0.96, 4),
        (12, 2.96, 0.93, 4),
    ]
    results_df = make_df(spark, weekly_metrics, WEEKLY_METRICS_SCHEMA).withColumns(
        {"monitor_id": lit(1), "alert_status": alert_status()}
    )
    assert_rows(
        history.first_breach(results_df),
        [(1, "WARNING", 5, 0.106), (1, "CRITICAL", 6, 0.201)],
    )
    assert_rows(
        history.detection_lead(results_df), [(1, 5, None, None, 740.0, 0.93, 1.0)]
    )
    latest = history.latest_kpis(results_df).first()
    assert (latest.week, latest.psi_status) == (12, "CRITICAL")
    assert latest.f1_delta == pytest.approx(-0.03)


def test_expected_alerts_are_raised_and_serialised_to_json(spark, awkward):
    columns = ["monitor_id", "week", "severity", "value", "threshold", "alert_type"]
    alerts_df = alerts.evaluate_alerts(spark, awkward.data_dir)
    assert_rows(
        alerts_df.dropna().select(columns),
        run_sql(awkward.data_dir, alerts_sql.DUE_ALERTS),
    )

    entries = [
        json.loads(row.line_text)
        for row in alerts.alert_json(spark, awkward.data_dir).collect()
    ]
    assert all(
        datetime.fromisoformat(entry["timestamp"]).microsecond == 123456
        for entry in entries
    )
    logged_alerts = [
        (entry["monitor_id"], entry["week"], entry["type"], entry["message"])
        for entry in entries
    ]
    assert_rows(alerts.alert_message(spark, awkward.data_dir), logged_alerts)


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_appends_only_alerts_missing_from_archive(spark, request, source):
    data_dir = request.getfixturevalue(source).data_dir
    missing_alerts_sql = f"""SELECT monitor_id, week, alert_type, due_severity
        FROM ({alerts_sql.RECONCILE_ALERT_LOG}) WHERE finding = 'not_logged'"""
    appended_df = alerts.append_alert_log(spark, data_dir).dropna()
    assert_rows(
        appended_df.select(appended_df.columns[:4]),
        run_sql(data_dir, missing_alerts_sql),
    )


def test_alert_log_append_is_idempotent_and_preserves_malformed_lines(spark, tmp_path):
    log_dir = tmp_path / "log"
    now = datetime(2024, 3, 1, 9, 30)
    log = AlertLog(spark, str(log_dir))
    assert log.read().count() == 0

    alerts_df = evaluate_alerts(
        make_df(spark, [(-1, 0.3, 0.9, 1), (2, 0.15, 0.5, 2)], WEEKLY_METRICS_SCHEMA)
    )
    assert_rows(
        log.append_missing(alerts_df.where("week < 0"), now).select("raised_at"),
        [(now,)],
    )
    # Write a truncated line to simulate a writer crash.
    (log_dir / "broken.json").write_text('{"type": "data_drift", "message": "Week 2: ')
    original_contents = {path: path.read_bytes() for path in log_dir.glob("*.json")}

    assert [row.week for row in log.append_missing(alerts_df).collect()] == [2, 2]
    assert log.append_missing(alerts_df).count() == 0
    assert log.read().count() == 3
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )


def test_missing_archive_reads_as_empty_log(spark, tmp_path):
    assert alerts.scan_alert_log(spark, str(tmp_path)).count() == 0
