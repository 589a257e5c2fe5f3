"""Check binning, PSI and two-sample tests against worked examples and NumPy references."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from driftgauge.config import FEATURES
from driftgauge.functions.seeded import standard_normal
from driftgauge.functions.weeks import sunday_of
from driftgauge.jobs.refresh import replay_baseline_refresh
from driftgauge.operators import categories, distributions
from driftgauge.operators.paired import compare_distributions
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import (
    drift_report,
    drift_summary,
    psi_by_feature,
    top_drifted,
)
from driftgauge.operators.quantiles import quantile_bins
from driftgauge.operators.stress import shift_features
from tests import textbook
from tests.awkward import NON_FINITE_VALUES, make_df
from tests.compare import assert_rows

ONE_TO_HUNDRED = list(range(1, 101))


def make_single_column_df(spark, values):
    return make_df(spark, [(value,) for value in values], "x double")


def groups(spark, samples):
    rows = [(group, value) for group, values in samples.items() for value in values]
    return make_df(spark, rows, "week int, x double")


def random_samples(seed):
    """Generate groups of varying size: continuous, heavily tied, constant and partly non-finite."""
    rng = random.Random(seed)
    samplers = [
        lambda: rng.gauss(0, 1),
        lambda: float(rng.randrange(4)),
        lambda: rng.choice([0.0] * 8 + [rng.expovariate(0.01)]),
        lambda: 2.0,
        lambda: rng.choice([*NON_FINITE_VALUES, rng.random()]),
    ]
    sizes = [1, 2, 3, 10, 11, 21, 22, 101, 400]
    samples = [
        [sampler() for _ in range(size)] for size in sizes for sampler in samplers
    ]
    return dict(zip([None, *range(len(samples))], [*samples[::-1], [None] * 50]))


@pytest.fixture(params=["whole", "split"])
def either_path(request):
    if request.param == "split":
        request.getfixturevalue("tiny_groups")


def test_edges_are_interpolated_and_last_bin_is_closed(spark):
    (bins,) = Profile.fit(make_single_column_df(spark, ONE_TO_HUNDRED), ["x"]).bins
    assert bins.edges == pytest.approx([1 + 9.9 * step for step in range(11)])
    assert bins.baseline_counts == [10] * 10
    assert Profile.fit(make_single_column_df(spark, range(11)), ["x"]).bins[
        0
    ].baseline_counts == [1] * 9 + [2]
    assert Profile.fit(make_single_column_df(spark, range(9)), ["x"], n_bins=4).bins[
        0
    ].edges == [0, 2, 4, 6, 8]


def test_psi_matches_worked_examples(spark):
    batches = {
        1: ONE_TO_HUNDRED,
        2: range(51, 151),
        3: range(1001, 1101),
        4: [100] * 100,
        5: ONE_TO_HUNDRED + NON_FINITE_VALUES,
        6: NON_FINITE_VALUES,
    }
    actual = psi_by_feature(
        groups(spark, batches),
        Profile.fit(make_single_column_df(spark, ONE_TO_HUNDRED), ["x"]),
    )
    expected = [0.0, 3.454377, math.log(1001), 8.289396, 0.0, None]
    assert_rows(
        actual.select("week", "psi"), list(zip(batches, expected)), tolerance=1e-6
    )


@pytest.mark.parametrize(
    ("baseline", "batch"),
    [([7] * 100, ONE_TO_HUNDRED), ([0] * 95 + [1] * 5, [1] * 100)],
)
def test_psi_is_zero_for_constant_and_binary_features(spark, baseline, batch):
    actual = psi_by_feature(
        make_single_column_df(spark, batch),
        Profile.fit(make_single_column_df(spark, baseline), ["x"]),
        [],
    )
    assert actual.first().psi == 0.0


def test_psi_skips_features_missing_from_batch(spark):
    profile = Profile.fit(
        make_single_column_df(spark, ONE_TO_HUNDRED).selectExpr(
            "-x AS `odd name`", "x"
        ),
        ["odd name", "x"],
    )
    batch = make_single_column_df(spark, range(51, 151))
    actual = psi_by_feature(batch, profile.shared_with(batch), [])
    assert_rows(actual.select("feature", "psi"), [("x", 3.454377)], tolerance=1e-6)


def test_quantile_bins_match_numpy_on_random_groups(spark, either_path):
    samples = random_samples(1)
    actual = quantile_bins(
        groups(spark, samples).repartition(3), ["x"], ["week"]
    ).collect()
    assert len(actual) == len(samples)
    for week, n_rows, ((n_values, edges, counts),) in actual:
        values = textbook.finite_values(samples[week])
        assert (n_rows, n_values) == (len(samples[week]), len(values))
        assert edges == list(textbook.deciles(values))
        assert counts == (
            list(np.histogram(values, edges)[0]) if len(edges) > 1 else []
        )


@pytest.mark.parametrize("baseline_group", [0, 1, 3])
def test_distances_match_numpy_on_random_groups(spark, either_path, baseline_group):
    baseline = random_samples(2)[baseline_group]
    samples = random_samples(3)
    expected = []
    for week, values in samples.items():
        if len(textbook.finite_values(values)):
            grid, gaps = textbook.cdf_gaps(baseline, values)
            expected.append(
                (week, len(grid), float(gaps.max()), float(gaps[:-1] @ np.diff(grid)))
            )
        else:
            expected.append((week, len(set(baseline)), None, None))
    actual = compare_distributions(
        make_single_column_df(spark, baseline),
        groups(spark, samples),
        ["x"],
        ["week"],
        5,
    )
    assert_rows(actual.select("week", "n_distinct", "statistic", "distance"), expected)


def test_numeric_drift_tests_match_worked_example(spark):
    samples = make_single_column_df(spark, ONE_TO_HUNDRED), make_single_column_df(
        spark, range(51, 151)
    )
    assert distributions.ks_test(
        *samples, ["x"], []
    ).first().statistic == pytest.approx(0.5)
    wasserstein = distributions.wasserstein_distance(*samples, ["x"], []).first()
    assert (wasserstein.distance, wasserstein.normed_distance) == pytest.approx(
        (50, 1.732137)
    )


def test_categorical_drift_tests_match_worked_example(spark):
    samples = make_single_column_df(spark, [0] * 50 + [1] * 50), make_single_column_df(
        spark, [0] * 80 + [1] * 20
    )
    chi_square = categories.chi_square_test(*samples, ["x"], []).first()
    assert (chi_square.statistic, chi_square.dof, chi_square.drifted) == (36.0, 1, True)
    assert categories.proportion_z_test(*samples, ["x"], []).first().z == pytest.approx(
        -4.447496
    )
    distance = categories.jensen_shannon_distance(*samples, ["x"], []).first().distance
    assert distance == pytest.approx(0.225104, abs=1e-6)


def test_drift_report_breaks_ties_by_feature_order(spark):
    rows = [
        (6, 0, "a", 0.15),
        (6, 1, "b", 0.15 + 1e-12),
        (6, 2, "c", None),
        (6, 3, "d", 0.2007),
    ]
    report = drift_report(
        make_df(spark, rows, "week int, feature_index int, feature string, psi double")
    )
    assert_rows(
        report.select("feature", "psi_rank"), [("d", 1), ("a", 2), ("b", 3), ("c", 4)]
    )
    assert top_drifted(report, 4).count() == 3


def test_injected_drift_is_attributed_to_shifted_features(spark):
    def make_normal_df(seed):
        columns = (
            standard_normal(seed, lit(name), "id").alias(name) for name in "abcd"
        )
        return spark.range(5000).select(col("id").alias("txn_id"), *columns)

    shifted = shift_features(make_normal_df(1), ["b", "d"])
    psi_df = psi_by_feature(
        shifted, Profile.fit(make_normal_df(2), list("abcd")), ["scenario", "phase"]
    )
    summary = drift_summary(psi_df, ["scenario", "phase"]).where(
        col("phase") != "gradual"
    )
    expected = [("none", "OK", []), *[("severe", "CRITICAL", ["b", "d"])] * 4]
    assert_rows(summary.select("phase", "psi_status", "drifted_features"), expected)


@pytest.mark.parametrize("source", ["awkward", "sample"])
def test_refresh_replay_matches_week_by_week_loop(request, source):
    tables = request.getfixturevalue(source)
    pdf, baseline = tables["batch_rows"].toPandas(), tables["baseline_rows"].toPandas()
    expected = []
    version = 0
    streak = 0
    previous_week = None
    for week, batch in pdf.groupby("week"):
        scores = [textbook.psi(baseline[name], batch[name]) or 0.0 for name in FEATURES]
        streak = (
            (streak if previous_week == week - 1 else 0) + 1
            if max(scores) >= 0.2
            else 0
        )
        n_drifted = sum(score > 0.1 for score in scores)
        expected.append(
            (week, version, len(baseline), max(scores), n_drifted, streak, streak == 3)
        )
        if streak == 3:
            dates, end = pdf.event_ts.dt.date, sunday_of(week)
            baseline = pdf[
                (pdf.week <= week) & (dates <= end) & (dates > end - timedelta(days=60))
            ]
            version, streak = version + 1, 0
        previous_week = week
    assert version > 0
    assert_rows(
        replay_baseline_refresh(tables["batch_rows"], tables.profile()), expected
    )
