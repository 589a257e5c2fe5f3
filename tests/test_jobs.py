"""End-to-end tests for job outputs and idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from driftgauge.config import FEATURES
from driftgauge.jobs import fleet, monitor, payments, refresh, train
from driftgauge.jobs.labels import LabelledPayments
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.columns import MissingColumnsError
from driftgauge.plans import (
    drift_sql,
    drift_tests_sql,
    monitoring_sql,
    quality_sql,
    streams_sql,
)
from driftgauge.plans.shared_sql import CURRENT_RUNS
from driftgauge.sources.alert_log import AlertLog
from driftgauge.sources.tables import MissingBatchError, write_batches
from tests.compare import assert_matches_sql, assert_rows, run_sql


def collect_outputs(outputs):
    tables = (
        outputs.results,
        outputs.alert_log,
        outputs.runs.metrics,
        outputs.runs.params,
    )
    return [table.read().collect() for table in tables]


def assert_outputs_unchanged(outputs, snapshot):
    for actual, expected in zip(collect_outputs(outputs), snapshot):
        assert expected
        assert_rows(actual, expected)


def test_monitoring_from_csv_resumes_after_interruption(
    spark, awkward, tmp_path, monkeypatch
):
    baseline, batches, output = (
        str(tmp_path / name) for name in ("baseline", "batches", "out")
    )
    awkward["baseline_rows"].select("channel", *FEATURES).write.csv(
        baseline, header=True
    )
    reordered = awkward["batch_rows"].select("target", *reversed(FEATURES), "week")
    write_batches(reordered, batches, "csv")
    args = (spark, batches, output, baseline, awkward.path("model_trees"))

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monitor, "export_csv", interrupt)
        monitor.monitor_all_batches(*args)
    outputs = DeploymentOutputs(spark, output)
    snapshot = collect_outputs(outputs)

    results = monitor.monitor_all_batches(*args)
    expected = f"SELECT * EXCLUDE (n_rows) FROM ({streams_sql.MODEL_RESULTS})"
    assert_matches_sql(results, awkward.data_dir, expected)
    assert_outputs_unchanged(outputs, snapshot)
    assert_rows(
        outputs.alert_log.read().select("message"),
        evaluate_alerts(results).select("message"),
    )
    reports = spark.read.parquet(f"{output}/drift_reports")
    reordered_reports = reports.select("week", *reports.drop("week").columns)
    assert_matches_sql(reordered_reports, awkward.data_dir, drift_sql.DRIFT_REPORT)


def test_monitoring_fewer_weeks_removes_stale_outputs(spark, awkward, tmp_path):
    output = str(tmp_path / "out")
    subset_path = str(tmp_path / "few")
    outputs = DeploymentOutputs(spark, output)
    outputs.baselines.add(date(2023, 12, 31), awkward["baseline_rows"])
    outputs.models.promote(outputs.models.save(awkward.model()))
    assert (
        monitor.monitor_all_batches(spark, awkward.path("batch_rows"), output).count()
        == 9
    )

    awkward["batch_rows"].filter("week IN (2, 5, 9)").write.parquet(subset_path)
    tables = [
        train.monitor_active_model(spark, subset_path, output),
        spark.read.csv(f"{output}/results.csv", header=True, inferSchema=True),
        spark.read.parquet(outputs.drift_reports).filter("feature = 'v1'"),
        spark.read.parquet(outputs.test_reports).filter("feature = 'v1'"),
    ]
    for table in tables:
        assert_rows(table.select("week"), [(2,), (5,), (9,)])


def test_weekly_run_processes_one_week_and_is_idempotent(spark, awkward, tmp_path):
    batches = str(tmp_path / "batches")
    output = str(tmp_path / "out")
    write_batches(awkward["batch_rows"], batches)
    write_batches(awkward["batch_rows"].filter("week = 1").drop("v14"), batches)

    def run(day):
        baseline = awkward.path("baseline_rows")
        model = awkward.path("model_trees")
        return monitor.run_weekly_monitoring(
            spark, day, batches, output, baseline, model
        ).collect()

    with pytest.raises(MissingBatchError, match="week 4"):
        run(date(2024, 1, 22))
    with pytest.raises(MissingColumnsError, match="v14"):
        run(date(2024, 1, 1))

    day = date(2024, 2, 7)
    outputs = DeploymentOutputs(spark, output)
    first_result = run(day)
    snapshot = collect_outputs(outputs)
    ((*metrics, n_failed),) = run_sql(
        awkward.data_dir,
        f"""SELECT n_rows, f1, pr_auc, max_psi, weekly.n_drifted, tested.n_drifted
            FROM ({streams_sql.MODEL_RESULTS}) weekly
            JOIN ({drift_tests_sql.DATASET_DRIFT}) tested USING (week) WHERE week = 6""",
    )
    n_alerts = outputs.alert_log.read().count()
    assert_rows(
        first_result, [(6, day, "monitoring_week_06", *metrics, n_alerts, n_failed)]
    )
    assert_rows(run(day), first_result)
    assert_outputs_unchanged(outputs, snapshot)
    assert spark.read.parquet(f"{output}/test_reports").count() == len(FEATURES)


def test_backfill_adds_only_missed_weeks(spark, awkward, tmp_path):
    outputs = DeploymentOutputs(spark, str(tmp_path))
    existing = monitor.assess_drift_and_quality(
        awkward["batch_rows"].filter("week < 7"), awkward.profile()
    ).results
    outputs.results.upsert(existing.withColumn("backfilled", lit(False)))
    args = (
        spark,
        awkward.path("batch_rows"),
        str(tmp_path),
        awkward.path("baseline_rows"),
    )

    expected = (
        f"SELECT *, week >= 7 AS backfilled FROM ({monitoring_sql.MONITORING_RESULTS})"
    )
    assert_matches_sql(monitor.backfill_missed_weeks(*args), awkward.data_dir, expected)
    assert {row.week for row in outputs.alert_log.read().collect()} == {7, 8, 9}

    files_before = sorted(tmp_path.rglob("*"))
    assert_matches_sql(monitor.backfill_missed_weeks(*args), awkward.data_dir, expected)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_baseline_refresh_is_idempotent_and_keeps_previous_version(
    spark, awkward, tmp_path
):
    df = awkward["batch_rows"]
    initial_profile = awkward.profile()
    first_result = refresh.refresh_baseline(
        df, str(tmp_path), initial_profile
    ).collect()
    assert_rows(
        refresh.refresh_baseline(df, str(tmp_path), initial_profile), first_result
    )
    store = DeploymentOutputs(spark, str(tmp_path)).baselines
    day = first_result[0].baseline_date
    change_log = store.change_log().select("version", "baseline_date")
    assert_rows(change_log, [("initial", None), (day.isoformat(), day)])
    assert store.profile("initial") == initial_profile


def test_publishing_preserves_all_payments(spark, awkward, tmp_path):
    for _ in range(2):
        published = payments.publish_weekly_batches(
            spark, awkward.path("card_txns"), str(tmp_path)
        )
    quarantined = payments.get_untimed_payments_table(spark, str(tmp_path)).read()
    assert quarantined.count() > 0
    all_txn_ids = published.select("txn_id").union(quarantined.select("txn_id"))
    assert_rows(all_txn_ids, awkward["card_txns"].select("txn_id"))


def test_read_payments_generates_missing_ids(spark, awkward, tmp_path):
    extract = awkward["card_txns"].drop("txn_id")
    extract.withColumnsRenamed({"time_s": "Time", "class_label": "Class"}).write.csv(
        f"{tmp_path}/extract", header=True
    )
    payments_df = payments.read_payments(spark, f"{tmp_path}/extract")
    assert_rows(payments_df.drop("txn_id"), extract)
    assert payments_df.select("txn_id").dropna().distinct().count() == extract.count()


def test_split_of_extract_without_ids_is_independent_of_partitioning(
    spark, awkward, tmp_path
):
    extract = awkward["card_txns"].drop("txn_id")
    extract = extract.union(extract.filter("class_label = 1"))
    splits = []
    for n_files in (1, 7):
        path = f"{tmp_path}/{n_files}"
        extract.repartition(n_files).write.parquet(path)
        splits.append(payments.split_examples(payments.read_payments(spark, path)))
    assert_rows(*splits)


def test_label_merge_is_independent_of_arrival_order(spark, awkward, tmp_path):
    table = LabelledPayments(spark, str(tmp_path), ids_per_block=200)
    payments_df = awkward["batch_rows"]
    events_df = awkward["label_events"]
    table.merge(payments_df.filter("week < 5"), events_df.filter("label_id >= 100"))
    assert table.unmatched().count() > 1
    table.merge(payments_df.filter("week >= 5"), events_df.filter("label_id < 120"))
    assert_matches_sql(table.read(), awkward.data_dir, quality_sql.ATTACH_LABELS)
    assert_matches_sql(
        table.merge(payments_df.limit(0), events_df),
        awkward.data_dir,
        quality_sql.ATTACH_LABELS,
    )
    assert [row.label_id for row in table.unmatched().collect()] == [900]


def test_history_ignores_replays_and_older_runs(spark, awkward, tmp_path):
    history = fleet.ResultsHistory(spark, str(tmp_path))
    runs = awkward["run_history"]
    for hour in (2, 0, 1, 0):
        history.merge(runs.filter(F.hour("finished_at") == hour))
    assert_matches_sql(
        history.export(), awkward.data_dir, f"SELECT * FROM {CURRENT_RUNS}"
    )


def test_alert_log_maintenance_quarantines_invalid_lines(spark, awkward, tmp_path):
    lines = awkward["alert_lines"]
    scanned = fleet.scan_alert_log(lines, str(tmp_path))
    invalid_lines = lines.join(scanned.filter("NOT is_valid"), "line_id", "left_semi")
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantined_lines"), invalid_lines)

    n_compacted = (
        fleet.compact_alert_log(lines, str(tmp_path)).agg(F.sum("n_lines")).first()[0]
    )
    assert (
        n_compacted + spark.read.parquet(f"{tmp_path}/set_aside_lines").count()
        == scanned.count()
    )


def test_compacted_log_can_replace_original_log(spark, awkward, tmp_path):
    lines = awkward["alert_lines"]
    runs = awkward["run_history"]
    key = ["monitor_id", "week", "alert_type"]
    compacted = fleet.compact_alert_log(lines, str(tmp_path))
    log = AlertLog(spark, f"{tmp_path}/compacted_log.jsonl")
    assert_rows(
        log.read().select(*key, "raised_at"), compacted.select(*key, "last_raised_at")
    )
    assert log.append_missing(compacted).isEmpty()
    missing_alerts = fleet.append_alert_log(
        runs, AlertLog(spark, f"{tmp_path}/other", lines)
    )
    assert_rows(
        fleet.append_alert_log(runs, log).select(key), missing_alerts.select(key)
    )
