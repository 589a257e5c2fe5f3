"""Check that every query with a SQL equivalent matches the DuckDB result."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftgauge.plans import (
    alerts,
    alerts_sql,
    baseline,
    baseline_sql,
    drift,
    drift_sql,
    drift_tests,
    drift_tests_sql,
    history,
    history_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    training,
    training_sql,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    intake.amount_log: intake_sql.AMOUNT_LOG,
    intake.hour_of_day: intake_sql.HOUR_OF_DAY,
    intake.week_index: intake_sql.WEEK_INDEX,
    intake.select_features: intake_sql.SELECT_FEATURES,
    intake.drop_missing: intake_sql.DROP_MISSING,
    intake.publish_weekly_batches: intake_sql.PUBLISH_WEEKLY_BATCHES,
    intake.batch_file_schemas: intake_sql.BATCH_FILE_SCHEMAS,
    intake.ingest_batch_files: intake_sql.INGEST_BATCH_FILES,
    intake.batch_file_drift: intake_sql.BATCH_FILE_DRIFT,
    baseline.baseline_profile: baseline_sql.BASELINE_PROFILE,
    baseline.quantile_edges: baseline_sql.QUANTILE_EDGES,
    baseline.refresh_baseline: baseline_sql.REFRESH_BASELINE,
    drift.assign_bins: drift_sql.ASSIGN_BINS,
    drift.aligned_histograms: drift_sql.ALIGNED_HISTOGRAMS,
    drift.psi_by_feature: drift_sql.PSI_BY_FEATURE,
    drift.drift_summary: drift_sql.DRIFT_SUMMARY,
    drift.drift_report: drift_sql.DRIFT_REPORT,
    drift.latest_report: drift_sql.LATEST_REPORT,
    drift.feature_health: drift_sql.FEATURE_HEALTH,
    drift.trailing_drift: drift_sql.TRAILING_DRIFT,
    drift.rolling_daily_drift: drift_sql.ROLLING_DAILY_DRIFT,
    drift.drift_persistence: drift_sql.DRIFT_PERSISTENCE,
    drift.merchant_drift: drift_sql.MERCHANT_DRIFT,
    drift.drift_root_cause: drift_sql.DRIFT_ROOT_CAUSE,
    scoring.drift_impact: scoring_sql.DRIFT_IMPACT,
    drift_tests.ks_test: drift_tests_sql.KS_TEST,
    drift_tests.wasserstein_distance: drift_tests_sql.WASSERSTEIN_DISTANCE,
    drift_tests.jensen_shannon_distance: drift_tests_sql.JENSEN_SHANNON_DISTANCE,
    drift_tests.chi_square_test: drift_tests_sql.CHI_SQUARE_TEST,
    drift_tests.proportion_z_test: drift_tests_sql.PROPORTION_Z_TEST,
    drift_tests.column_drift: drift_tests_sql.COLUMN_DRIFT,
    quality.batch_profile: quality_sql.BATCH_PROFILE,
    quality.macro_f1: quality_sql.MACRO_F1,
    quality.average_precision: quality_sql.AVERAGE_PRECISION,
    quality.precision_recall_curve: quality_sql.PRECISION_RECALL_CURVE,
    quality.classification_report: quality_sql.CLASSIFICATION_REPORT,
    quality.merchant_quality: quality_sql.MERCHANT_QUALITY,
    quality.compare_models: quality_sql.COMPARE_MODELS,
    quality.compare_models_by_bin: quality_sql.COMPARE_MODELS_BY_BIN,
    quality.attach_labels: quality_sql.ATTACH_LABELS,
    quality.restate_quality: quality_sql.RESTATE_QUALITY,
    monitoring.monitoring_results: monitoring_sql.MONITORING_RESULTS,
    monitoring.run_metrics: monitoring_sql.RUN_METRICS,
    monitoring.registry_results: monitoring_sql.REGISTRY_RESULTS,
    monitoring.channel_results: monitoring_sql.CHANNEL_RESULTS,
    monitoring.alert_triage: monitoring_sql.ALERT_TRIAGE,
    monitoring.volume_check: monitoring_sql.VOLUME_CHECK,
    monitoring.late_arrivals: monitoring_sql.LATE_ARRIVALS,
    history.batch_label: history_sql.BATCH_LABEL,
    history.metric_timeline: history_sql.METRIC_TIMELINE,
    history.latest_kpis: history_sql.LATEST_KPIS,
    history.batches_by_status: history_sql.BATCHES_BY_STATUS,
    history.first_breach: history_sql.FIRST_BREACH,
    history.detection_lead: history_sql.DETECTION_LEAD,
    history.degradation_cause: history_sql.DEGRADATION_CAUSE,
    history.retrain_decision: history_sql.RETRAIN_DECISION,
    history.severity_bands: history_sql.SEVERITY_BANDS,
    history.run_params: history_sql.RUN_PARAMS,
    alerts.drift_alerts: alerts_sql.DRIFT_ALERTS,
    alerts.performance_alerts: alerts_sql.PERFORMANCE_ALERTS,
    alerts.scan_alert_log: alerts_sql.SCAN_ALERT_LOG,
    alerts.compact_alert_log: alerts_sql.COMPACT_ALERT_LOG,
    alerts.reconcile_alert_log: alerts_sql.RECONCILE_ALERT_LOG,
    scoring.score_batches: scoring_sql.SCORE_BATCHES,
    scoring.score_drift: scoring_sql.SCORE_DRIFT,
    scoring.drift_by_importance: scoring_sql.DRIFT_BY_IMPORTANCE,
    scoring.shift_stress_test: scoring_sql.SHIFT_STRESS_TEST,
    scoring.detectable_shift: scoring_sql.DETECTABLE_SHIFT,
    training.class_weight: training_sql.CLASS_WEIGHT,
    training.training_window: training_sql.TRAINING_WINDOW,
    streams.stream_drift: streams_sql.LIVE_DRIFT,
    streams.stream_closed_weeks: streams_sql.CLOSED_WEEKS,
    streams.stream_monitor: streams_sql.MODEL_RESULTS,
    streams.stream_scoring: streams_sql.PREDICTIONS,
    streams.stream_daily_volume: streams_sql.DAILY_VOLUME,
    streams.stream_label_join: streams_sql.LABEL_OUTCOMES,
    streams.stream_ingest_files: streams_sql.DELIVERY_LEDGER,
    streams.stream_sustained_drift: streams_sql.SUSTAINED_DRIFT,
}

# Thin views over the queries above, so testing them on one dataset is enough.
VIEWS = {
    intake.write_batches: intake_sql.WRITE_BATCHES,
    intake.common_features: intake_sql.COMMON_FEATURES,
    baseline.feature_stddev: baseline_sql.FEATURE_STDDEV,
    drift.weekly_histograms: drift_sql.WEEKLY_HISTOGRAMS,
    drift.paired_bin_counts: drift_sql.PAIRED_BIN_COUNTS,
    drift.bin_shares: drift_sql.BIN_SHARES,
    drift.overall_psi: drift_sql.OVERALL_PSI,
    drift.psi_status: drift_sql.PSI_STATUS,
    drift.drifted_features: drift_sql.DRIFTED_FEATURES,
    drift.top_drifted: drift_sql.TOP_DRIFTED,
    drift_tests.dataset_drift: drift_tests_sql.DATASET_DRIFT,
    history.batch_status: history_sql.BATCH_STATUS,
    history.metric_delta: history_sql.METRIC_DELTA,
    scoring.model_roundtrip: scoring_sql.BASELINE_SCORES,
    monitoring.write_results: monitoring_sql.MONITORING_RESULTS,
}

SKEW_HANDLING_QUERIES = [
    drift.aligned_histograms,
    drift.merchant_drift,
    drift_tests.column_drift,
    drift_tests.wasserstein_distance,
    monitoring.registry_results,
    quality.merchant_quality,
    quality.precision_recall_curve,
    quality.restate_quality,
    scoring.drift_impact,
    streams.stream_label_join,
]

BASELINE_QUERIES = [
    baseline.baseline_profile,
    drift.assign_bins,
    drift.drift_root_cause,
    drift.feature_health,
    drift.psi_by_feature,
    drift_tests.chi_square_test,
    drift_tests.column_drift,
    drift_tests.proportion_z_test,
    monitoring.channel_results,
    scoring.detectable_shift,
    scoring.drift_impact,
]

LATEST_ROW_QUERIES = [
    baseline.refresh_baseline,
    drift.latest_report,
    monitoring.volume_check,
    quality.compare_models,
    quality.compare_models_by_bin,
    training.training_window,
]


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def copy_with_empty_table(tables, table_name, parent_dir):
    """Copy the data directory, empty one table in the copy and return the new directory path."""
    copy_dir = Path(shutil.copytree(tables.data_dir, parent_dir / "tables"))
    pq.write_table(
        pq.read_table(tables.path(table_name)).slice(0, 0),
        copy_dir / f"{table_name}.parquet",
    )
    return str(copy_dir)


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def check(spark, request, outcomes):
    """Return a function that checks a query against its reference SQL.

    A single small query leaves most cores idle, so the first case of each test runs all selected
    cases in a thread pool. Each case then reports its own cached result.
    """

    def compare_with_sql(query, data_dir):
        assert_matches_sql(
            query(spark, data_dir), data_dir, (STATEMENTS | VIEWS)[query]
        )

    def check_query(query, data_dir):
        test_func = request.function
        if test_func not in outcomes:
            cases = (
                item for item in request.session.items if item.function is test_func
            )
            queries = [case.callspec.params["query"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_func] = {
                    q: pool.submit(compare_with_sql, q, data_dir) for q in queries
                }
        outcomes[test_func][query].result()

    return check_query


@parametrize_queries(STATEMENTS)
def test_matches_sql_on_sample_data(check, sample, query):
    check(query, sample.data_dir)


@parametrize_queries(STATEMENTS | VIEWS)
def test_matches_sql_on_edge_case_data(check, awkward, query):
    check(query, awkward.data_dir)


@parametrize_queries(SKEW_HANDLING_QUERIES)
def test_matches_sql_with_skewed_groups_split(check, awkward, tiny_groups, query):
    check(query, awkward.data_dir)


@parametrize_queries([monitoring.channel_results, drift_tests.jensen_shannon_distance])
def test_matches_sql_with_broadcast_disabled(
    check, awkward, tiny_groups, no_broadcast, query
):
    check(query, awkward.data_dir)


@parametrize_queries(BASELINE_QUERIES)
def test_matches_sql_with_empty_baseline(check, awkward, tmp_path, query):
    check(query, copy_with_empty_table(awkward, "baseline_rows", tmp_path))


@parametrize_queries(LATEST_ROW_QUERIES)
def test_matches_sql_with_empty_production_table(check, awkward, tmp_path, query):
    check(query, copy_with_empty_table(awkward, "batch_rows", tmp_path))
