"""What-if analyses: inject synthetic feature drift into real data and evaluate the monitor."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, posexplode, when

from driftgauge.config import FEATURES, SEED, Thresholds
from driftgauge.functions import status
from driftgauge.functions.seeded import standard_normal
from driftgauge.functions.values import nested_literal, finite_or_null
from driftgauge.operators.columns import unpivot_features
from driftgauge.operators.histograms import aggregate_slots, with_slots
from driftgauge.operators.monitoring import RESULT_COLUMNS, verdicts
from driftgauge.operators.ordering import search_feature_cuts
from driftgauge.operators.profile import Profile, standard_deviations
from driftgauge.operators.psi import drift_summary, psi_by_feature, with_psi
from driftgauge.operators.quality import quality
from driftgauge.session import run_in_parallel, materialize

# The strongest fraud predictors and the shift magnitudes to test, in standard deviations.
STRESSED_FEATURES = ("v4", "v10", "v14", "amount_log")
MAGNITUDES = (0.0, 0.15, 0.3, 0.45, 0.6, 0.85, 1.1, 1.35, 1.6)
MAX_GRADUAL_SHIFT = 0.6
NOISE_PER_SHIFT = 0.3

SENSITIVITY_GRID = tuple(step / 20 for step in range(1, 33))


def shift_features(
    df: DataFrame,
    features: Sequence[str] = STRESSED_FEATURES,
    magnitudes: Sequence[float] = MAGNITUDES,
    noise: float = NOISE_PER_SHIFT,
    key_col: str = "txn_id",
    seed: int = SEED,
) -> DataFrame:
    """Replicate the rows for each ``scenario`` and shift ``features`` by its ``magnitude``.

    Each value also gets Gaussian noise with a standard deviation of ``noise`` times the shift.
    Other columns and non-finite values are unchanged.
    """
    magnitude = col("magnitude")

    def apply_shift(name: str, stddev: float | None) -> Column:
        shift = magnitude * (stddev or 0.0)
        if not noise:
            return col(name) + shift
        noise_term = (
            noise * shift * standard_normal(seed, lit(name), "scenario", key_col)
        )
        return col(name) + shift + noise_term

    phase = (
        when(magnitude == 0, "none")
        .when(magnitude <= MAX_GRADUAL_SHIFT, "gradual")
        .otherwise("severe")
    )
    stddevs = standard_deviations(df, features)
    scenarios = posexplode(nested_literal(magnitudes, "array<double>")).alias(
        "scenario", "magnitude"
    )
    return df.select(scenarios, "*").withColumns(
        {
            "phase": phase,
            **{
                name: apply_shift(name, stddev)
                for name, stddev in zip(features, stddevs)
            },
        }
    )


def shift_stress_test(
    baseline_df: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    features: Sequence[str] = STRESSED_FEATURES,
    magnitudes: Sequence[float] = MAGNITUDES,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the monitoring result for each noise-free shift of the baseline.

    ``score_fn`` must add a ``model_score`` column. Unshifted features match the baseline and
    have a PSI of 0, so they are skipped.
    """
    keys = ["scenario", "magnitude"]
    shifted_df = shift_features(baseline_df, features, magnitudes, noise=0.0)
    profile, scored_df = run_in_parallel(
        baseline_df.sparkSession,
        lambda: Profile.fit(baseline_df, features),
        lambda: materialize(
            score_fn(shifted_df).select("scenario", "target", "model_score")
        ),
    )
    psi_df = psi_by_feature(shifted_df, profile, keys)
    metrics_df = quality(scored_df, ["scenario"], "model_score")
    results_df = verdicts(
        drift_summary(psi_df, keys, thresholds), metrics_df, ["scenario"], thresholds
    )
    return results_df.select(*keys, *RESULT_COLUMNS)


def detectable_shift(
    baseline_df: DataFrame,
    features: Sequence[str] = FEATURES,
    grid: Sequence[float] = SENSITIVITY_GRID,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Find each feature's smallest grid shifts that reach the warning and critical PSI thresholds.

    To avoid replicating the baseline per shift, one scan groups values that share a bin under
    every shift. Only one representative per group is shifted, weighted by the group's count.
    """
    profile, stddevs = run_in_parallel(
        baseline_df.sparkSession,
        lambda: Profile.fit(baseline_df, features),
        lambda: standard_deviations(baseline_df, features),
    )
    breakpoints = [
        _shift_breakpoints(
            feature_bins.edges, [step * (stddev or 0.0) for step in grid]
        )
        for feature_bins, stddev in zip(profile.bins, stddevs)
    ]
    cell_counts_df = (
        search_feature_cuts(
            unpivot_features(baseline_df, features).dropna(), breakpoints, "cell"
        )
        .groupBy("feature_index", "cell")
        .agg(F.min("value").alias("value"), count("*").alias("n"))
    )
    stddev = nested_literal(stddevs, "array<double>")[col("feature_index")]
    magnitude = col("magnitude")
    shifted_df = cell_counts_df.withColumn(
        "magnitude", explode(nested_literal(grid, "array<double>"))
    ).withColumn("value", finite_or_null(col("value") + magnitude * stddev))
    slots_df = with_slots(shifted_df, profile)
    is_alert = status.is_drift_alert("psi", thresholds)
    is_critical = status.is_critical_drift("psi", thresholds)
    min_shifts_df = (
        with_psi(aggregate_slots(slots_df, ["magnitude"], profile.n_bins, "n"), profile)
        .groupBy("feature_index")
        .agg(
            F.min(when(is_alert, magnitude)).alias("warning_shift"),
            F.min(when(is_critical, magnitude)).alias("critical_shift"),
        )
    )
    return (
        profile.to_table(baseline_df.sparkSession)
        .join(min_shifts_df, "feature_index", "left")
        .select("feature", stddev.alias("stddev"), "warning_shift", "critical_shift")
    )


def _shift_breakpoints(edges: Sequence[float], shifts: Sequence[float]) -> list[float]:
    """Return the sorted, distinct values at which any of the shifts crosses a bin edge."""
    bounds = [*edges[:-1], *(math.nextafter(edge, math.inf) for edge in edges[-1:])]
    points = (
        _min_value_reaching_bound(bound, shift) for bound in bounds for shift in shifts
    )
    return sorted({point for point in points if math.isfinite(point)})


def _min_value_reaching_bound(bound: float, shift: float) -> float:
    """Binary search for the smallest double ``x`` such that ``x + shift >= bound``.

    Floating-point rounding can make the result differ from ``bound - shift``.
    """
    tolerance = 4 * math.ulp(max(abs(bound), abs(shift)))
    low = bound - shift - tolerance
    high = bound - shift + tolerance
    while low < (middle := low + (high - low) / 2) < high:
        low, high = (low, middle) if middle + shift >= bound else (middle, high)
    return high
