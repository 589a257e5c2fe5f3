"""Exact two-sample tests on numeric features, for any number of batches in a single query plan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from driftgauge.config import FEATURES, DriftTestConfig
from driftgauge.functions.tails import kolmogorov_tail, normal_tails
from driftgauge.functions.values import null_as_false
from driftgauge.operators import categories
from driftgauge.operators.columns import feature_name
from driftgauge.operators.paired import compare_distributions
from driftgauge.operators.profile import describe


def ks_test(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic and asymptotic p-value per group and feature."""
    return (
        compare_distributions(baseline_df, batch_df, features, keys, few=0)
        .select(*keys, feature_name(features), "n_baseline", "n_values", "statistic")
        .withColumn("p_value", _ks_p_value())
        .withColumn("drifted", null_as_false(col("p_value") < config.significance))
    )


def wasserstein_distance(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Compute Wasserstein distance per group and feature, raw and normalized by baseline stddev."""
    metrics = ("n_baseline", "n_values", "distance", "normed_distance")
    return (
        _compare_and_normalize(baseline_df, batch_df, features, keys, config)
        .select(*keys, feature_name(features), *metrics)
        .withColumn("drifted", null_as_false(col("normed_distance") >= config.distance))
    )


def column_drift(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Select and run the appropriate drift test for each group and feature.

    Large baselines produce tiny p-values, so they use a distance metric instead.
    Low-cardinality features are treated as categorical.
    """
    n_distinct = col("n_distinct")
    test = col("test")
    is_large_baseline = col("n_baseline") > config.small_baseline
    is_continuous = n_distinct > config.few_values
    selected_test = (
        when(~categories.both_sides_nonempty(), None)
        .when(is_large_baseline & is_continuous, "wasserstein")
        .when(is_large_baseline, "jensen_shannon")
        .when(is_continuous, "ks")
        .when(n_distinct > 2, "chi_square")
        .otherwise("z")
    )
    score = (
        when(test == "wasserstein", col("normed_distance"))
        .when(test == "jensen_shannon", categories.jensen_shannon())
        .when(test == "ks", _ks_p_value())
        .when(test == "chi_square", categories.chi_square_p_value("chi", "dof"))
        .when(test == "z", normal_tails("z"))
    )
    # The z-test is two-sided, so either of the two values can be the positive class.
    positive_class = get("categories", 0)
    return (
        _compare_and_normalize(baseline_df, batch_df, features, keys, config)
        .withColumn(
            "terms",
            transform("categories", lambda c: categories.category_terms(c.n, c.base)),
        )
        .withColumns(
            {name: _array_sum(f"terms.{name}") for name in categories.TERM_COLUMNS}
        )
        .select(
            "*",
            selected_test.alias("test"),
            (n_distinct - col("n_unseen") - 1).alias("dof"),
            categories.chi_square().alias("chi"),
            categories.proportion_z(positive_class.base, positive_class.n).alias("z"),
        )
        .withColumn("drift_score", score)
        .select(*keys, feature_name(features), *categories.outcome_columns(config))
    )


def dataset_drift(
    results_df: DataFrame,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Flag groups whose share of drifted features in :func:`column_drift` meets the threshold."""
    return (
        results_df.groupBy(*keys)
        .agg(count("test").alias("n_tested"), count_if("drifted").alias("n_drifted"))
        .withColumn("drifted_share", try_divide("n_drifted", "n_tested"))
        .withColumn(
            "drifted", null_as_false(col("drifted_share") >= config.dataset_share)
        )
    )


def _compare_and_normalize(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    config: DriftTestConfig,
) -> DataFrame:
    stddevs_df = describe(baseline_df, features).select("feature_index", "stddev")
    scale = greatest("stddev", lit(config.smallest_stddev))
    return (
        compare_distributions(baseline_df, batch_df, features, keys, config.few_values)
        .join(stddevs_df, "feature_index", "left")
        .withColumn("normed_distance", col("distance") / scale)
    )


def _array_sum(array_col: str) -> Column:
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def _ks_p_value() -> Column:
    n = col("n_baseline").cast("double")
    m = col("n_values")
    return kolmogorov_tail(col("statistic") * sqrt(try_divide(n * m, n + m)))
