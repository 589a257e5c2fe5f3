"""Analyze weekly monitoring results across deployments.

Reruns are first deduplicated to one row per deployment and week, before any shuffle. A window
over one deployment therefore holds at most one row per calendar week, however many runs it had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from driftgauge.config import SUSTAINED_WEEKS, Thresholds
from driftgauge.functions import status
from driftgauge.functions.values import finite_or_null, null_as_false
from driftgauge.functions.weeks import week_index
from driftgauge.operators.ordering import cumulative_frame

DEPLOYMENT_KEY = ("monitor_id",)

# When a week has multiple runs, keep the last one in this sort order.
RUN_ORDER = ("finished_at", "run_id")


def latest_runs(
    runs_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each week's latest run and its ``alert_status``, with non-finite metrics as null."""
    metrics = (finite_or_null(name).alias(name) for name in ("f1", "pr_auc", "max_psi"))
    run = struct("run_id", "finished_at", *metrics, "n_drifted")
    return (
        runs_df.groupBy(*keys, "week")
        .agg(max_by(run, struct(*RUN_ORDER)).alias("run"))
        .select(*keys, "week", "run.*")
        .withColumn("alert_status", status.alert_status(limits=limits))
    )


def metric_timeline(
    results_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``f1_delta``, the change since the previous reported week, and ``psi_status``."""
    return results_df.withColumns(
        {
            "f1_delta": col("f1") - lag("f1").over(_week_window(keys)),
            "psi_status": status.psi_status("max_psi", limits),
        }
    )


def latest_kpis(
    results_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Return the latest row of each deployment's :func:`metric_timeline`."""
    timeline_df = metric_timeline(results_df, keys, limits)
    is_latest = lead("week").over(_week_window(keys)).isNull()
    return (
        timeline_df.withColumn("is_newest", is_latest)
        .filter("is_newest")
        .drop("is_newest")
    )


def weeks_by_status(
    results_df: DataFrame, keys: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Count and list the weeks for each deployment and alert status."""
    return results_df.groupBy(*keys, "alert_status").agg(
        count("*").alias("n_weeks"), sort_array(collect_list("week")).alias("weeks")
    )


def first_breach(
    results_df: DataFrame, keys: Sequence[str] = DEPLOYMENT_KEY
) -> DataFrame:
    """Return each deployment's first WARNING week and first CRITICAL week, with their PSI."""
    return (
        results_df.filter(col("alert_status") != status.OK)
        .groupBy(*keys, "alert_status")
        .agg(F.min("week").alias("week"), min_by("max_psi", "week").alias("max_psi"))
    )


def detection_lead(
    results_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute each deployment's detection lead time, PSI growth and F1 range.

    Lead time is the number of weeks from the first drift alert to the first F1 breach.
    """
    week = col("week")
    first_drift_week = F.min(when(status.is_drift_alert("max_psi", limits), week))
    first_f1_breach_week = F.min(when(status.is_f1_below_threshold("f1", limits), week))
    week_with_psi = when(col("max_psi").isNotNull(), week)
    psi_growth = try_divide(
        max_by("max_psi", week_with_psi), min_by("max_psi", week_with_psi)
    )
    return results_df.groupBy(*keys).agg(
        first_drift_week.alias("first_drift_week"),
        first_f1_breach_week.alias("first_f1_breach_week"),
        (first_f1_breach_week - first_drift_week).alias("lead_weeks"),
        psi_growth.alias("psi_growth"),
        F.min("f1").alias("min_f1"),
        F.max("f1").alias("max_f1"),
    )


def degradation_cause(
    results_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Attribute each F1 breach to the latest drift alert in or before that week.

    If there is no such alert, the suspected cause is the labels or the input data.
    """
    drift_week = when(status.is_drift_alert("max_psi", limits), col("week"))
    last_drift_week = col("last_drift_week")
    return (
        results_df.withColumn(
            "last_drift_week",
            F.max(drift_week).over(cumulative_frame(_week_window(keys))),
        )
        .filter(status.is_f1_below_threshold("f1", limits))
        .select(
            *keys,
            "week",
            "f1",
            last_drift_week,
            (col("week") - last_drift_week).alias("weeks_since_drift"),
            when(last_drift_week.isNull(), "labels_or_data")
            .otherwise("drift")
            .alias("cause"),
        )
    )


def with_streak(
    weekly_df: DataFrame, condition: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``streak``: the count of consecutive weeks meeting ``condition``, ending at each row."""
    week = col("week")
    streak_window = _week_window([*keys, "in_streak"])
    is_consecutive = null_as_false(lag("week").over(streak_window) == week - 1)
    streak_length = (
        week - F.max("streak_start").over(cumulative_frame(streak_window)) + 1
    )
    return (
        weekly_df.withColumn("in_streak", null_as_false(condition))
        .withColumn("streak_start", when(~is_consecutive, week))
        .select(
            *weekly_df.columns,
            when(col("in_streak"), streak_length).otherwise(0).alias("streak"),
        )
    )


def sustained_drift(
    results_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
    min_weeks: int = SUSTAINED_WEEKS,
) -> DataFrame:
    """Return each deployment's current and longest drift streaks, and flag sustained drift."""
    return (
        with_streak(results_df, status.is_drift_alert("max_psi", limits), keys)
        .groupBy(*keys)
        .agg(
            F.max("week").alias("latest_week"),
            max_by("streak", "week").alias("current_streak"),
            F.max("streak").alias("longest_streak"),
        )
        .withColumn("sustained", col("current_streak") >= min_weeks)
    )


def with_season(weekly_df: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Add ``in_season``. Seasons are exploded into week numbers to allow an equi-join."""
    season_week = explode(sequence(week_index("first_day"), week_index("final_day")))
    season_weeks_df = (
        seasons_df.filter(col("first_day") <= col("final_day"))
        .select(season_week.alias("week"), lit(True).alias("in_season"))
        .distinct()
    )
    joined_df = weekly_df.join(season_weeks_df, "week", "left")
    return joined_df.select(
        *weekly_df.columns, null_as_false(col("in_season")).alias("in_season")
    )


def retrain_decision(
    results_df: DataFrame,
    seasons_df: DataFrame,
    keys: Sequence[str] = DEPLOYMENT_KEY,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Recommend an action for each week, looking one week ahead to identify transient spikes."""
    week, window = col("week"), _week_window(keys)
    previous_psi = when(lag(week).over(window) == week - 1, lag("max_psi").over(window))
    next_psi = when(lead(week).over(window) == week + 1, lead("max_psi").over(window))
    is_spike = (
        status.is_drift_alert("max_psi", limits)
        & ~status.is_drift_alert(previous_psi, limits)
        & null_as_false(next_psi < limits.psi_warning)
    )
    return with_season(results_df.withColumn("is_spike", is_spike), seasons_df).select(
        *keys,
        "week",
        "in_season",
        "is_spike",
        decision(col("is_spike"), limits).alias("decision"),
    )


def decision(is_spike: Column, limits: Thresholds = Thresholds()) -> Column:
    """Choose an action from ``max_psi``, ``f1`` and ``in_season`` using the first matching rule."""
    is_critical = status.is_critical_drift("max_psi", limits)
    is_f1_breach = status.is_f1_below_threshold("f1", limits)
    return (
        when(~status.is_drift_alert("max_psi", limits) & ~is_f1_breach, "none")
        .when(col("in_season"), "hold_season")
        .when(is_critical & is_f1_breach, "retrain_now")
        .when(is_f1_breach, "investigate")
        .when(is_spike, "hold_spike")
        .when(is_critical, "schedule_retraining")
        .otherwise("hold_warning")
    )


def _week_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("week")
