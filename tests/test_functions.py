"""Edge-case tests for column functions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from driftgauge.config import Thresholds
from driftgauge.functions import features, status, tails, values, weeks
from tests.awkward import INF, NAN, make_df
from tests.compare import assert_rows


def apply(spark, function, inputs, data_type="double"):
    df = make_df(spark, enumerate(inputs), f"place int, x {data_type}")
    return [row[1] for row in sorted(df.select("place", function("x")).collect())]


def test_amount_log_is_null_where_undefined(spark):
    logs = apply(
        spark, features.amount_log, [0.0, math.e - 1, -0.5, -1.0, -7.0, INF, NAN, None]
    )
    assert logs == pytest.approx(
        [0.0, 1.0, math.log(0.5), None, None, None, None, None]
    )


def test_hour_of_day_is_fractional_and_never_negative(spark):
    hours = apply(spark, features.hour_of_day, [0.0, 5400.0, 86400.0, -1.0, NAN])
    assert hours == [0.0, 1.5, 0.0, 86399 / 3600, None]


def test_elapsed_week_floors_and_is_null_for_out_of_range_times(spark):
    times = [0.0, 604799.0, 604800.0, -1.0, 1e300, INF]
    assert apply(spark, features.elapsed_week, times) == [1, 1, 2, 0, None, None]


def test_weeks_start_on_monday_and_never_reset(spark):
    timestamps = [
        datetime(2023, 12, 24, 23, 59),
        datetime(2023, 12, 31, 23, 59),
        datetime(2024, 1, 1),
        datetime(2024, 1, 7, 23, 59),
        datetime(2025, 12, 29),
    ]
    assert apply(spark, weeks.week_index, timestamps, "timestamp_ntz") == [
        -1,
        0,
        1,
        1,
        105,
    ]
    assert [weeks.week_of(ts.date()) for ts in timestamps] == [-1, 0, 1, 1, 105]
    assert (weeks.monday_of(2), weeks.sunday_of(2)) == (
        date(2024, 1, 8),
        date(2024, 1, 14),
    )


def test_names_are_zero_padded_without_truncation(spark):
    assert apply(spark, weeks.batch_name, [6, 105, -1], "int") == [
        "week_06",
        "week_105",
        "week_-1",
    ]
    assert apply(spark, weeks.run_name, [5], "int") == ["monitoring_week_05"]


def test_format_fixed_point_matches_python_rounding(spark):
    numbers = [step / 10_000 for step in range(5, 30_000, 10)] + [
        0.0,
        0.0625,
        0.99949,
        1e9 + 0.5,
    ]
    formatted = apply(spark, lambda x: values.format_fixed_point(x, 3), numbers)
    assert formatted == [f"{number:.3f}" for number in numbers]


def test_psi_at_warning_threshold_warns_but_is_not_drifted(spark):
    psi_values = [0.0999, 0.1, 0.2, None]
    assert apply(spark, status.psi_status, psi_values) == [
        "OK",
        "WARNING",
        "CRITICAL",
        "OK",
    ]
    assert apply(spark, status.is_drifted, psi_values) == [False, False, True, False]


def test_thresholds_are_configurable(spark):
    thresholds = Thresholds(psi_warning=0.01, psi_critical=0.05)
    statuses = apply(spark, lambda x: status.psi_status(x, thresholds), [0.02, 0.05])
    assert statuses == ["WARNING", "CRITICAL"]


def test_severity_band_lower_bounds_are_inclusive(spark):
    bands = apply(
        spark,
        lambda x: status.severity_band(x)["severity"],
        [0.0, 0.1, 0.2, 0.25, None],
    )
    assert bands == ["Stable", "Warning", "Significant", "Critical", None]


def test_normal_tails_match_erfc(spark):
    scores = [0.0, 1e-8, 0.5, -1.7, 1.7321, 1.96, 3.0, -6.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in scores]
    assert apply(spark, tails.normal_tails, scores) == pytest.approx(
        expected, rel=1e-11, abs=0
    )
    assert apply(spark, tails.normal_tails, [7.0, None]) == [0.0, None]


@pytest.mark.parametrize("dof", [2, 10, 400, 20000])
def test_chi_square_tail_matches_poisson_sum(spark, dof):
    statistics = [
        max(0.1, dof + z * math.sqrt(2 * dof)) for z in (-3, -0.1, 0, 0.1, 1, 5)
    ]
    expected = [
        math.fsum(
            math.exp(k * math.log(x / 2) - x / 2 - math.lgamma(k + 1))
            for k in range(dof // 2)
        )
        for x in statistics
    ]
    actual = apply(spark, lambda x: tails.chi_square_tail(x, lit(dof)), statistics)
    assert actual == pytest.approx(expected, rel=1e-9, abs=0)


def test_kolmogorov_tail_matches_published_values(spark):
    actual = apply(
        spark, tails.kolmogorov_tail, [0.0, 0.16, 0.5, 1.0, 1.3581, 4.0, None]
    )
    assert_rows(
        [actual], [(1.0, 1.0, 0.963945, 0.270000, 0.050000, 0.0, None)], tolerance=1e-6
    )
