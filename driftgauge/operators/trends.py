"""Drift trends. Window functions run over weekly or daily histograms, never over raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lead,
    row_number,
    sequence,
    size,
    unix_date,
    when,
    zeroifnull,
)

from driftgauge.config import SUSTAINED_WEEKS, TRAILING_WEEKS, Thresholds
from driftgauge.functions.status import is_drifted
from driftgauge.operators.histograms import compute_histograms, sum_slot_counts
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import psi, with_psi


def trailing_drift(
    df: DataFrame, profile: Profile, weeks: int = TRAILING_WEEKS
) -> DataFrame:
    """Compute each week's PSI against the preceding ``weeks`` combined, using baseline bins."""
    trailing_window = (
        Window.partitionBy("feature_index").orderBy("week").rangeBetween(-weeks, -1)
    )

    def sum_over_window(count: Column) -> Column:
        return zeroifnull(F.sum(count).over(trailing_window))

    trailing_df = compute_histograms(df, profile, ["week"]).select(
        "*",
        sum_slot_counts(profile.n_bins, sum_over_window).alias("trailing_counts"),
        sum_over_window(col("n_values")).alias("n_trailing"),
    )
    trailing_psi = when(col("n_baseline") > 0, psi("trailing_counts", "n_trailing"))
    return (
        profile.attach(trailing_df)
        .withColumn(
            "trailing_counts", F.slice("trailing_counts", 1, size("baseline_counts"))
        )
        .select("week", "feature", "n_values", "n_trailing", trailing_psi.alias("psi"))
    )


def rolling_daily_drift(df: DataFrame, profile: Profile, days: int = 7) -> DataFrame:
    """Compute PSI over a ``days``-day window ending on each date, including dates with no rows."""
    day = col("day")
    feature_window = Window.partitionBy("feature_index")
    dated_df = df.withColumn("day", unix_date(col("event_ts").cast("date")))
    rolling_window = feature_window.orderBy("as_of").rowsBetween(1 - days, 0)

    def sum_over_window(count: Column) -> Column:
        return F.sum(when(col("as_of") == day, count).otherwise(0)).over(rolling_window)

    rolling_df = (
        compute_histograms(dated_df, profile, ["day"])
        .withColumn(
            "quiet_until",
            coalesce(lead(day).over(feature_window.orderBy(day)) - 1, day),
        )
        .withColumn("as_of", explode(sequence(day, "quiet_until")))
        .select(
            "as_of",
            "feature_index",
            sum_slot_counts(profile.n_bins, sum_over_window).alias("counts"),
            sum_over_window(col("n_values")).alias("n_values"),
        )
    )
    return with_psi(rolling_df, profile).select(
        date_from_unix_date("as_of").alias("as_of"), "feature", "n_values", "psi"
    )


def drift_episodes(
    psi_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    sustained_weeks: int = SUSTAINED_WEEKS,
) -> DataFrame:
    """Group each feature's consecutive drifted weeks into episodes.

    Each episode is classified as ``sustained``, ``open``, ``spike`` or ``brief``.
    """
    feature_window = Window.partitionBy("feature")
    n_weeks = col("n_weeks")
    episode_kind = (
        when(n_weeks >= sustained_weeks, "sustained")
        .when(col("end_week") == col("newest_week"), "open")
        .when(n_weeks == 1, "spike")
        .otherwise("brief")
    )
    return (
        psi_df.select("feature", "week", "psi")
        .withColumn("newest_week", F.max("week").over(feature_window))
        .filter(is_drifted("psi", thresholds))
        .withColumn(
            "episode", col("week") - row_number().over(feature_window.orderBy("week"))
        )
        .groupBy("feature", "episode", "newest_week")
        .agg(
            F.min("week").alias("start_week"),
            F.max("week").alias("end_week"),
            F.count("*").cast("int").alias("n_weeks"),
            F.max("psi").alias("peak_psi"),
        )
        .select(
            "feature",
            "start_week",
            "end_week",
            "n_weeks",
            "peak_psi",
            episode_kind.alias("kind"),
        )
    )
