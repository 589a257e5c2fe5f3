"""Refresh the baseline from recent production data after sustained drift."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from driftgauge.config import BASELINE_DAYS, SUSTAINED_WEEKS, Thresholds
from driftgauge.functions.status import is_critical_drift
from driftgauge.functions.weeks import sunday_of, within_days
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.jobs.replay import replay_until_action
from driftgauge.operators.history import with_streak
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import compare_profiles, drift_summary, psi_by_feature
from driftgauge.operators.volume import latest_event_date, list_weeks
from driftgauge.sources.storage import conform_to_schema, empty_df, replace_table

_PSI_HISTORY_SCHEMA = (
    "week int, feature string, baseline_date date, old_psi double, new_psi double"
)
_REPLAY_SCHEMA = """week int, baseline_version int, n_baseline_rows bigint, max_psi double,
    n_drifted bigint, streak int, refreshed boolean"""


def select_baseline_window(
    rows: DataFrame, as_of: date, window_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return all rows, labelled or not, in the baseline window ending on ``as_of``."""
    return rows.filter(within_days("event_ts", as_of, window_days))


def refresh_baseline(
    rows: DataFrame,
    output: str,
    old_profile: Profile | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Add a dated baseline version and compute weekly PSI against both the old and new baselines.

    ``old_profile`` defaults to the active baseline's profile, and ``as_of`` to the latest payment
    date. The new version has the same features and becomes active. Earlier versions are retained.
    """
    spark = rows.sparkSession
    as_of = as_of or latest_event_date(rows)
    if as_of is None:
        return empty_df(spark, _PSI_HISTORY_SCHEMA)
    store = DeploymentOutputs(spark, output).baselines
    old_profile = old_profile or store.load().profile
    store.start_from(old_profile)
    new_profile = store.add(
        as_of, select_baseline_window(rows, as_of), old_profile.features
    )
    psi_history = compare_profiles(rows, old_profile, new_profile).withColumn(
        "baseline_date", lit(as_of)
    )
    version_folder = store.folder(as_of.isoformat())
    return replace_table(
        conform_to_schema(psi_history, _PSI_HISTORY_SCHEMA),
        version_folder,
        "psi_history",
    )


def replay_baseline_refresh(
    rows: DataFrame,
    profile: Profile,
    limits: Thresholds = Thresholds(),
    sustained_weeks: int = SUSTAINED_WEEKS,
) -> DataFrame:
    """Backtest refreshing the baseline after ``sustained_weeks`` consecutive critical weeks.

    Returns the drift for each week. Each new baseline uses only the data available at that time.
    """

    def summarise_drift(df: DataFrame, baseline_profile: Profile) -> DataFrame:
        return drift_summary(psi_by_feature(df, baseline_profile), limits=limits)

    def flag_sustained_drift(summary: DataFrame) -> DataFrame:
        streak_df = with_streak(summary, is_critical_drift("max_psi", limits))
        return streak_df.withColumn("act", col("streak") >= sustained_weeks)

    replay_df = empty_df(rows.sparkSession, _REPLAY_SCHEMA)
    pending_weeks = list_weeks(rows)
    version = 0
    while pending_weeks:
        segment = replay_until_action(
            rows,
            pending_weeks,
            partial(summarise_drift, baseline_profile=profile),
            flag_sustained_drift,
        )
        metadata_columns = {
            "baseline_version": lit(version),
            "n_baseline_rows": lit(profile.n_rows),
            "refreshed": col("act"),
        }
        replay_df = replay_df.union(
            conform_to_schema(
                segment.weeks.withColumns(metadata_columns), _REPLAY_SCHEMA
            )
        )
        if pending_weeks := segment.remaining:
            refresh_week = segment.action.week
            history_df = rows.filter(col("week") <= refresh_week)
            profile = Profile.fit(
                select_baseline_window(history_df, sunday_of(refresh_week)),
                profile.features,
            )
            version += 1
    return replay_df
