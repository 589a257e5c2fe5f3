"""Tests on small datasets with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest

from driftgauge.functions import status
from driftgauge.jobs.any_table import monitor_any_table
from driftgauge.operators import comparison, diagnosis, history, monitoring, trends
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.distributions import column_drift
from driftgauge.operators.profile import FeatureBins, Profile
from driftgauge.operators.volume import volume_check
from tests.awkward import NAN, make_df
from tests.compare import assert_rows

# One feature with the bins [0, 1) and [1, 2], each holding half of the baseline.
TWO_BIN_PROFILE = Profile((FeatureBins("x", 4, [0.0, 1.0, 2.0], [2, 2]),), 4)
LOW, HIGH = 0.5, 1.5

# (week, F1, max PSI, drifted feature count) for a quarter with increasing drift from week 5.
QUARTER_WEEKLY_METRICS = [
    (1, 1.0, 0.0036, 0),
    (2, 1.0, 0.0033, 0),
    (3, 0.9666, 0.0036, 0),
    (4, 0.9814, 0.0052, 0),
    (5, 0.9374, 0.1057, 1),
    (6, 0.9209, 0.2007, 4),
    (7, 0.9545, 0.4097, 4),
    (8, 1.0, 0.6510, 4),
    (9, 0.9116, 1.1542, 4),
    (10, 0.9346, 1.6869, 4),
    (11, 0.9614, 2.2182, 4),
    (12, 0.9285, 2.9578, 4),
]


def psi(actual, expected=(0.5, 0.5)):
    return sum(
        (a - e) * math.log((a + 1e-4) / (e + 1e-4)) for a, e in zip(actual, expected)
    )


def test_increasing_drift_warns_once_then_stays_critical(spark):
    weekly_df = make_df(
        spark,
        QUARTER_WEEKLY_METRICS,
        "week int, f1 double, max_psi double, n_drifted bigint",
    )
    critical_alerts = [(week, "data_drift", "CRITICAL") for week in range(6, 13)]
    alerts_df = evaluate_alerts(weekly_df).select("week", "alert_type", "severity")
    assert_rows(alerts_df, [(5, "data_drift", "WARNING"), *critical_alerts])
    statuses = ["OK"] * 4 + ["WARNING"] + ["CRITICAL"] * 7
    assert_rows(
        weekly_df.select("week", status.alert_status()), list(enumerate(statuses, 1))
    )


def test_f1_breach_is_attributed_only_to_prior_or_concurrent_drift(spark):
    rows = [(1, 1, 0.7, 0.0), (1, 2, 0.9, 0.1), (1, 5, 0.7, 0.0), (1, 6, 0.8, 0.3)]
    rows += [(2, 5, 0.1, None), (2, 6, 0.1, 0.5)]
    metrics_df = make_df(
        spark, rows, "monitor_id bigint, week int, f1 double, max_psi double"
    )
    expected = [(1, 1, 0.7, None, None, "labels_or_data"), (1, 5, 0.7, 2, 3, "drift")]
    expected += [(2, 5, 0.1, None, None, "labels_or_data"), (2, 6, 0.1, 6, 0, "drift")]
    assert_rows(history.degradation_cause(metrics_df), expected)


def test_drift_episodes_end_at_stable_or_missing_week(spark):
    psi_by_week = {
        1: 0.3,
        2: 0.1,
        3: 0.2,
        4: 0.4,
        6: 0.2,
        7: 0.5,
        8: 0.2,
        9: 0.0,
        10: 0.11,
    }
    rows = [("x", *item) for item in psi_by_week.items()]
    weekly_df = make_df(spark, rows, "feature string, week int, psi double")
    expected = [
        (1, 1, 1, 0.3, "spike"),
        (3, 4, 2, 0.4, "brief"),
        (6, 8, 3, 0.5, "sustained"),
    ]
    expected.append((10, 10, 1, 0.11, "open"))
    assert_rows(trends.drift_episodes(weekly_df).drop("feature"), expected)


def test_trailing_drift_compares_against_previous_three_calendar_weeks(spark):
    df = make_df(
        spark, [(1, LOW), (2, HIGH), (4, HIGH), (5, HIGH)], "week int, x double"
    )
    expected = [
        (1, 0, None),
        (2, 1, psi([0, 1], [1, 0])),
        (4, 2, psi([0, 1])),
        (5, 2, 0.0),
    ]
    assert_rows(
        trends.trailing_drift(df, TWO_BIN_PROFILE).select("week", "n_trailing", "psi"),
        expected,
    )


def test_rolling_window_includes_days_without_data(spark):
    payments = [
        (datetime(2024, 1, day, 23), x) for day, x in ((1, LOW), (2, HIGH), (5, HIGH))
    ]
    df = make_df(spark, payments, "event_ts timestamp_ntz, x double")
    expected = [
        (1, psi([1, 0])),
        (2, 0.0),
        (1, psi([0, 1])),
        (0, None),
        (1, psi([0, 1])),
    ]
    assert_rows(
        trends.rolling_daily_drift(df, TWO_BIN_PROFILE, days=2),
        [(date(2024, 1, day), "x", *row) for day, row in enumerate(expected, 1)],
    )


def test_volume_at_half_the_median_is_not_flagged(spark):
    counts_df = make_df(
        spark, [(1, 100), (2, 50), (4, 49), (5, 100), (6, 900)], "week int, n_rows long"
    )
    flags = ["ok", "ok", "absent", "low", "ok", "ok"]
    assert_rows(
        volume_check(counts_df).select("week", "flag"), list(enumerate(flags, 1))
    )


def test_alert_triage_reports_low_volume_drift_streak_and_seasonality(spark):
    weeks = [(1, 90, 0.0, 0.9, [], "OK"), (2, 90, 0.1, 0.9, [], "WARNING")]
    weeks += [(3, 10, 0.3, 0.9, ["x"], "CRITICAL"), (4, 90, 0.0, 0.5, [], "CRITICAL")]
    schema = """week int, n_rows bigint, max_psi double, f1 double,
        drifted_features array<string>, alert_status string"""
    seasons_df = make_df(
        spark,
        [(date(2024, 1, 21), date(2024, 1, 21))],
        "first_day date, final_day date",
    )
    result_df = monitoring.alert_triage(make_df(spark, weeks, schema), seasons_df)
    assert_rows(
        result_df.select("week", "low_volume", "drift_streak", "in_season"),
        [(2, False, 1, False), (3, True, 2, True), (4, False, 0, False)],
    )


@pytest.fixture
def traffic(spark):
    """Four payments (first duplicated) and scores. Model 1 is always right; model 2 scores one."""
    payments = [(1, 1, 1, 0.1, LOW)] * 2 + [(2, 1, 0, 0.1, LOW), (3, 1, 0, 0.1, HIGH)]
    payments.append((4, 1, 0, 0.9, 7.0))
    predictions = [
        (1, 1, 0.9),
        (1, 1, 0.9),
        (2, 1, 0.2),
        (3, 1, 0.2),
        (4, 1, 0.2),
        (3, 2, 0.9),
    ]
    return (
        make_df(
            spark,
            payments,
            "txn_id bigint, week int, target int, score double, x double",
        ),
        make_df(spark, predictions, "txn_id bigint, model_id bigint, score double"),
    )


def test_each_registered_model_uses_its_own_rows_features_and_thresholds(
    spark, traffic
):
    thresholds = "psi_warning double, psi_critical double, f1_floor double"
    models = [(1, ["x"], None, 0.5, None), (2, ["other"], None, None, NAN)]
    registry_df = make_df(
        spark, models, f"model_id bigint, features array<string>, {thresholds}"
    )
    expected = [
        (1, 1, 5, 1.0, 1.0, psi([0.6, 0.2]), 1, "WARNING"),
        (2, 1, 1, 0.0, 0.0, 0.0, 0, "CRITICAL"),
    ]
    assert_rows(
        monitoring.registry_results(*traffic, registry_df, TWO_BIN_PROFILE), expected
    )


def test_models_are_compared_within_each_bin(traffic):
    expected = [
        (1, "x", 0, 3, 0.25, 1.0),
        (1, "x", 1, 1, 1.0, 1.0),
        (1, "x", -1, 1, 0.0, 1.0),
    ]
    result_df = comparison.compare_models_by_bin(*traffic, TWO_BIN_PROFILE)
    assert_rows(result_df, [*expected, (2, "x", 1, 1, 1.0, 0.0)])


def test_column_drift_uses_distance_metrics_for_large_baseline(spark):
    baseline_df = spark.range(1002).selectExpr(
        "id % 2 AS flag", "id % 6 AS level", "1 AS week"
    )
    batch_df = baseline_df.selectExpr("0 AS flag", "level + 1 AS level", "week")
    js = math.sqrt((math.log(4 / 3) + (math.log(2 / 3) + math.log(2)) / 2) / 2)
    result_df = column_drift(baseline_df, batch_df, ["flag", "level"]).select(
        "test", "drift_score", "drifted"
    )
    assert_rows(
        result_df,
        [("jensen_shannon", js, True), ("wasserstein", (35 / 12) ** -0.5, True)],
    )


def test_monitor_any_table_selects_statistical_test_per_column(spark, tmp_path):
    baseline = [
        "1,0,a,true,NA",
        "2,1,a,true,",
        "3,2,A,false,null",
        '4,3," a\n",false,inf',
    ]
    batch = [
        "9,N/A,true,a,4,x",
        "9,7,true,a,5,x",
        "9,7,true,a,nan,x",
        "9,7,NULL,A,-inf,x",
    ]
    (tmp_path / "baseline.csv").write_text(
        "\n".join(["id,Size (m.),kind,flag,blank", *baseline])
    )
    (tmp_path / "batch.csv").write_text(
        "\n".join(["week,blank,flag,kind,size (m.),new", *batch])
    )
    paths = (str(tmp_path / name) for name in ("baseline.csv", "batch.csv", "out"))

    ks_p_value = 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * k * k * 4 / 3) for k in range(1, 9)
    )
    z_score = 0.5 / math.sqrt(5 / 7 * 2 / 7 * (1 / 4 + 1 / 3))
    expected = [
        (
            "Size (m.)",
            "numeric",
            4,
            2,
            psi([0] * 4, [0.25] * 4),
            "ks",
            ks_p_value,
            False,
        ),
        ("kind", "categorical", 4, 4, None, "chi_square", math.exp(-1.5 / 2), False),
        (
            "flag",
            "categorical",
            4,
            3,
            None,
            "z",
            math.erfc(z_score / math.sqrt(2)),
            False,
        ),
        ("blank", "categorical", 0, 3, None, None, None, False),
    ]
    assert_rows(
        monitor_any_table(spark, *paths, ["id"]), [(9, *row) for row in expected]
    )
    for report in ("drift_reports", "test_reports"):
        assert spark.read.parquet(f"{tmp_path}/out/{report}/week=9").count() == 4


def test_drift_root_cause_decomposes_psi_by_segment(spark):
    schema = "week int, shop string, x double"
    baseline_df = make_df(
        spark, [(0, "a", 0.0), (0, "a", 2.0), (0, "", LOW), (0, "gone", HIGH)], schema
    )
    batch_df = make_df(
        spark,
        [(1, "a", LOW), (1, "a", HIGH), (1, None, HIGH), (1, "new", HIGH)],
        schema,
    )
    low_term, high_term = (
        math.log((share + 1e-4) / 0.5001) / 4 for share in (0.25, 0.75)
    )
    contributions = [("a", 2, 2, 0.0), ("unknown", 1, 1, high_term - low_term)]
    contributions += [("gone", 0, 1, -high_term), ("new", 1, 0, high_term)]
    result_df = diagnosis.drift_root_cause(
        baseline_df, batch_df, TWO_BIN_PROFILE, ["shop"]
    )
    assert_rows(
        result_df, [(1, "x", "shop", *row, psi([0.25, 0.75])) for row in contributions]
    )


@pytest.mark.parametrize("settings", [[], ["tiny_groups"]], ids=str)
def test_restore_by_rank_maps_values_to_baseline_quantiles_by_midrank(
    spark, request, settings
):
    for fixture_name in settings:
        request.getfixturevalue(fixture_name)
    baseline_df = make_df(
        spark,
        [(x,) for x in (1.0, 2.0, 3.0, 3.0, 3.0, 6.0, 7.0, 8.0, None)],
        "x double",
    )
    batch_rows = [(1, 50.0), (1, 60.0), (1, 60.0), (1, 70.0), (1, NAN), (2, 50.0)]
    batch_df = make_df(spark, batch_rows, "week int, x double")
    drifted_df = make_df(spark, [(1, "x")], "week int, feature string")
    restored_df = diagnosis.restore_by_rank(batch_df, batch_df, baseline_df, drifted_df)
    assert_rows(
        restored_df, [(1, 2.0), (1, 3.0), (1, 3.0), (1, 8.0), (1, NAN), (2, 50.0)]
    )
