"""Two-sample tests on category counts: Jensen-Shannon distance, chi-square and proportions.

Baseline categories are never replicated per batch. Terms are summed over the categories present
in a batch, and absent categories are added in closed form from their total baseline share.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from driftgauge.config import BINARY_FEATURES, CATEGORICAL_FEATURES, DriftTestConfig
from driftgauge.functions.tails import chi_square_tail, normal_tails
from driftgauge.functions.values import null_as_false, is_binary_label
from driftgauge.operators.columns import feature_array, feature_name, unpivot_features
from driftgauge.operators.skew import broadcast_if_small, null_safe_join
from driftgauge.session import materialize_all

TERM_COLUMNS = ("n_unseen", "n_matched", "divergence", "misfit")


def both_sides_nonempty() -> Column:
    """Return whether both the baseline and the batch have values."""
    return (col("n_baseline") > 0) & (col("n_values") > 0)


def category_terms(batch_count: Column, baseline_count: Column) -> Column:
    """Compute a category's contribution to each of ``TERM_COLUMNS`` from its counts."""
    p = try_divide(baseline_count, "n_baseline")
    q = try_divide(batch_count, "n_values")
    expected = try_divide(baseline_count.cast("double") * col("n_values"), "n_baseline")

    def compute_kl_term(share: Column) -> Column:
        return when(share > 0, share * log(2 * share / (p + q))).otherwise(0.0)

    return struct(
        ((batch_count > 0) & (baseline_count == 0)).cast("long").alias("n_unseen"),
        baseline_count.alias("n_matched"),
        (compute_kl_term(p) + compute_kl_term(q)).alias("divergence"),
        zeroifnull(
            try_divide((batch_count - expected) * (batch_count - expected), expected)
        ).alias("misfit"),
    )


def jensen_shannon() -> Column:
    """Compute the Jensen-Shannon distance (Lin, 1991) from summed :func:`category_terms`."""
    divergence = (col("divergence") + math.log(2) * _unmatched_share()) / 2
    clamped = least(greatest(divergence, lit(0.0)), lit(math.log(2)))
    return when(both_sides_nonempty(), sqrt(clamped))


def chi_square() -> Column:
    """Return Pearson's statistic, or null if the batch has a category absent from the baseline."""
    statistic = col("misfit") + col("n_values") * _unmatched_share()
    return when(both_sides_nonempty() & (col("n_unseen") == 0), statistic)


def chi_square_p_value(statistic_col: str, dof: Column | str) -> Column:
    """Return the p-value of :func:`chi_square`, or 0 if the batch has an unseen category."""
    has_unseen = both_sides_nonempty() & (col("n_unseen") > 0)
    return when(has_unseen, 0.0).otherwise(chi_square_tail(statistic_col, dof))


def proportion_z(baseline_positives: Column, batch_positives: Column) -> Column:
    """Return the pooled two-proportion z statistic, or 0 if all pooled values are identical."""
    n, m = col("n_baseline"), col("n_values")
    pooled_rate = (baseline_positives + batch_positives) / (n + m)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / m))
    rate_diff = batch_positives / m - baseline_positives / n
    return when(
        both_sides_nonempty(), zeroifnull(try_divide(rate_diff, standard_error))
    )


def outcome_columns(config: DriftTestConfig) -> list[Column | str]:
    """Return the test report columns, ending with a ``drifted`` flag based on ``drift_score``."""
    score = col("drift_score")
    is_distance = col("test").isin("wasserstein", "jensen_shannon")
    drifted = when(is_distance, score >= config.distance).otherwise(
        score < config.significance
    )
    return [
        "n_baseline",
        "n_values",
        "n_distinct",
        "test",
        score,
        null_as_false(drifted).alias("drifted"),
    ]


def category_drift(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Select and run the appropriate drift test for each group and categorical feature."""
    test = col("test")
    selected_test = (
        when(~both_sides_nonempty(), None)
        .when(col("n_baseline") > config.small_baseline, "jensen_shannon")
        .when(col("n_distinct") > 2, "chi_square")
        .otherwise("z")
    )
    score = (
        when(test == "jensen_shannon", jensen_shannon())
        .when(test == "chi_square", chi_square_p_value("chi", col("n_known") - 1))
        .when(test == "z", normal_tails("z"))
    )
    # The z-test is two-sided, so either of the two values can be the positive class.
    z = proportion_z(col("commonest_base"), col("commonest_n"))
    return (
        _sum_category_terms(baseline_df, batch_df, features, keys)
        .withColumn("n_distinct", col("n_known") + col("n_unseen"))
        .withColumns({"test": selected_test, "chi": chi_square(), "z": z})
        .withColumn("drift_score", score)
        .select(*keys, feature_name(features), *outcome_columns(config))
    )


def jensen_shannon_distance(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Compute the Jensen-Shannon distance from the baseline for each group and feature."""
    distances_df = _sum_category_terms(
        baseline_df, batch_df, features, keys
    ).withColumn("distance", jensen_shannon())
    return distances_df.select(
        *keys,
        feature_name(features),
        "n_baseline",
        "n_values",
        (col("n_known") + col("n_unseen")).alias("n_categories"),
        "distance",
        null_as_false(col("distance") >= config.distance).alias("drifted"),
    )


def chi_square_test(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Run a chi-square goodness-of-fit test against the baseline for each group and feature."""
    return (
        _sum_category_terms(baseline_df, batch_df, features, keys)
        .select(
            *keys,
            feature_name(features),
            "n_baseline",
            "n_values",
            "n_unseen",
            greatest(col("n_known") - 1, lit(0)).alias("dof"),
            chi_square().alias("statistic"),
        )
        .withColumn("p_value", chi_square_p_value("statistic", "dof"))
        .withColumn("drifted", null_as_false(col("p_value") < config.significance))
    )


def proportion_z_test(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str] = BINARY_FEATURES,
    keys: Sequence[str] = ("week",),
    config: DriftTestConfig = DriftTestConfig(),
) -> DataFrame:
    """Run a two-proportion z-test against the baseline for each group and binary feature."""

    def count_binary_values(
        df: DataFrame, group_keys: Sequence[str], total_col: str, positives_col: str
    ) -> DataFrame:
        grouped = unpivot_features(df, features, group_keys).groupBy(
            *group_keys, "feature_index"
        )
        return grouped.agg(
            count_if(is_binary_label("value")).alias(total_col),
            count_if(col("value") == 1).alias(positives_col),
        )

    return (
        count_binary_values(batch_df, keys, "n_values", "batch_ones")
        .join(
            count_binary_values(baseline_df, [], "n_baseline", "baseline_ones"),
            "feature_index",
            "left",
        )
        .fillna({"n_baseline": 0})
        .select(
            *keys,
            feature_name(features),
            "n_baseline",
            "n_values",
            try_divide("baseline_ones", "n_baseline").alias("baseline_rate"),
            try_divide("batch_ones", "n_values").alias("batch_rate"),
            proportion_z(col("baseline_ones"), col("batch_ones")).alias("z"),
        )
        .withColumn("p_value", normal_tails("z"))
        .withColumn("drifted", null_as_false(col("p_value") < config.significance))
    )


def _sum_category_terms(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Sum terms per group and feature, with sample sizes and baseline cardinality (``n_known``)."""

    def count_categories(
        df: DataFrame, group_keys: Sequence[str], count_col: str
    ) -> DataFrame:
        exploded = posexplode(feature_array(features, "string")).alias(
            "feature_index", "value"
        )
        grouped = df.select(*group_keys, exploded).groupBy(
            *group_keys, "feature_index", "value"
        )
        return grouped.agg(count("value").alias(count_col))

    feature_keys = [*keys, "feature_index"]
    baseline_counts_df, batch_counts_df = materialize_all(
        count_categories(baseline_df, [], "base"), count_categories(batch_df, keys, "n")
    )
    baseline_totals_df = baseline_counts_df.groupBy("feature_index").agg(
        F.sum("base").alias("n_baseline"), count("value").alias("n_known")
    )
    totals_df = (
        batch_counts_df.groupBy(*feature_keys)
        .agg(F.sum("n").alias("n_values"))
        .join(baseline_totals_df, "feature_index", "left")
    )
    joined_df = batch_counts_df.join(
        baseline_counts_df, ["feature_index", "value"], "left"
    )
    return (
        null_safe_join(joined_df, broadcast_if_small(totals_df), feature_keys)
        .fillna(0, ["base", "n_baseline", "n_known"])
        .withColumn("terms", category_terms(col("n"), col("base")))
        .groupBy(*feature_keys, "n_baseline", "n_values", "n_known")
        .agg(
            *(F.sum(f"terms.{name}").alias(name) for name in TERM_COLUMNS),
            F.max("n").alias("commonest_n"),
            max_by("base", "n").alias("commonest_base"),
        )
    )


def _unmatched_share() -> Column:
    return (col("n_baseline") - col("n_matched")) / col("n_baseline")
