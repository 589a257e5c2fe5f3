"""Population Stability Index (Yurdakul, 2018) and PSI-based drift reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    log,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from driftgauge.config import SHARE_SMOOTHING, Thresholds
from driftgauge.functions.status import is_drifted, psi_status
from driftgauge.functions.values import as_column
from driftgauge.operators.histograms import (
    compute_histograms,
    unpivot_with_slots,
    sum_slot_counts,
    aggregate_slots,
)
from driftgauge.operators.ordering import unbounded_frame
from driftgauge.operators.profile import Profile

# Round PSI to this many decimals before ranking so that summation order does not affect ranks.
RANK_DECIMALS = 9
TOP_FEATURES = 3


def smoothed_share(count: Column | str, total: Column | str) -> Column:
    """Return a bin's smoothed share of all finite values, including out-of-range values."""
    return try_divide(count, total) + SHARE_SMOOTHING


def psi_term(batch_share: Column | str, baseline_share: Column | str) -> Column:
    """Return a single bin's contribution to PSI."""
    actual = as_column(batch_share)
    expected = as_column(baseline_share)
    return (actual - expected) * log(actual / expected)


def psi(
    expected_counts: str = "baseline_counts", n_expected: str = "n_baseline"
) -> Column:
    """Compute the PSI of a row's histogram against expected counts; null if either is empty."""
    terms = transform(
        expected_counts,
        lambda n, i: psi_term(
            smoothed_share(col("counts")[i], "n_values"), smoothed_share(n, n_expected)
        ),
    )
    total = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return when((col("n_values") > 0) & (col(n_expected) > 0), total)


def with_psi(histograms_df: DataFrame, profile: Profile) -> DataFrame:
    """Attach the baseline histograms and add a ``psi`` column."""
    return profile.attach(histograms_df).withColumn("psi", psi())


def psi_by_feature(
    df: DataFrame, profile: Profile, keys: Sequence[str] = ("week",)
) -> DataFrame:
    """Return the batch histogram, baseline histogram and ``psi`` for each group and feature."""
    return with_psi(compute_histograms(df, profile, keys), profile)


def compare_profiles(
    df: DataFrame, old: Profile, new: Profile, keys: Sequence[str] = ("week",)
) -> DataFrame:
    """Compute ``old_psi`` and ``new_psi`` for each group and feature in a single scan."""
    combined = Profile(old.bins + new.bins, 0)
    is_old = col("feature_index") < len(old.bins)
    return (
        psi_by_feature(df, combined, keys)
        .groupBy(*keys, "feature")
        .agg(
            F.max(when(is_old, col("psi"))).alias("old_psi"),
            F.max(when(~is_old, col("psi"))).alias("new_psi"),
        )
    )


def psi_from_files(df: DataFrame, profile: Profile) -> DataFrame:
    """Compute weekly PSI per feature; ``n_files`` counts the input files with values for it."""
    file_keys = ["week", "file_id"]
    weekly_df = (
        aggregate_slots(
            unpivot_with_slots(df, profile, file_keys), file_keys, profile.n_bins
        )
        .filter(col("n_values") > 0)
        .groupBy("week", "feature_index")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_values").alias("n_values"),
            sum_slot_counts(profile.n_bins).alias("counts"),
        )
    )
    return with_psi(weekly_df, profile).select(
        "week", "feature", "n_files", "n_values", "psi"
    )


def aligned_histograms(psi_df: DataFrame, keys: Sequence[str] = ("week",)) -> DataFrame:
    """Return baseline and batch counts, shares and the PSI term per bin, including empty bins."""
    bin_index = col("bin")
    batch_n = col("counts")[bin_index]
    return (
        psi_df.select("*", posexplode("baseline_counts").alias("bin", "baseline_n"))
        .select(
            *keys,
            "feature",
            "bin",
            col("edges")[bin_index].alias("low_edge"),
            col("edges")[bin_index + 1].alias("high_edge"),
            "baseline_n",
            batch_n.alias("batch_n"),
            smoothed_share("baseline_n", "n_baseline").alias("baseline_share"),
            smoothed_share(batch_n, "n_values").alias("batch_share"),
        )
        .withColumn("psi_term", psi_term("batch_share", "baseline_share"))
    )


def drift_summary(
    psi_df: DataFrame,
    keys: Sequence[str] = ("week",),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each group's row count, max PSI, PSI status and drifted features in feature order."""
    drifted = is_drifted("psi", limits)
    sorted_features = sort_array(
        collect_list(when(drifted, struct("feature_index", "feature")))
    )
    return (
        psi_df.groupBy(*keys)
        .agg(
            F.max(col("n_values") + col("n_missing")).alias("n_rows"),
            coalesce(F.max("psi"), lit(0.0)).alias("max_psi"),
            count_if(drifted).alias("n_drifted"),
            sorted_features["feature"].alias("drifted_features"),
        )
        .withColumn("psi_status", psi_status("max_psi", limits))
    )


def drift_report(
    psi_df: DataFrame,
    keys: Sequence[str] = ("week",),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Rank each group's features by PSI, breaking ties by feature order, and add group totals."""
    rank_window = Window.partitionBy(*keys).orderBy(
        F.round("psi", RANK_DECIMALS).desc_nulls_last(), "feature_index"
    )
    return psi_df.select(
        *keys,
        "feature",
        "psi",
        row_number().over(rank_window).alias("psi_rank"),
        psi_status("psi", limits).alias("psi_status"),
        coalesce(F.max("psi").over(unbounded_frame(rank_window)), lit(0.0)).alias(
            "max_psi"
        ),
        count_if(is_drifted("psi", limits))
        .over(unbounded_frame(rank_window))
        .alias("n_drifted"),
    )


def top_drifted(report_df: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Return the top ``k`` features by PSI in each group, whether or not they have drifted."""
    return report_df.filter((col("psi_rank") <= k) & col("psi").isNotNull())
