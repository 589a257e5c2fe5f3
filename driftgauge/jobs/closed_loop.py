"""Closed-loop monitoring with automatic retraining, model promotion and baseline refresh."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from driftgauge.config import SUSTAINED_WEEKS, TRAINING_DAYS, BoostingConfig, Thresholds
from driftgauge.functions.status import is_drift_alert
from driftgauge.functions.values import null_as_false
from driftgauge.functions.weeks import sunday_of, is_on_or_before, within_days
from driftgauge.jobs.monitor import evaluate_model
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.jobs.refresh import select_baseline_window
from driftgauge.jobs.replay import replay_until_action
from driftgauge.jobs.train import retrain_and_promote
from driftgauge.models.base import Classifier
from driftgauge.models.boosting import MissingClassError
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.history import decision, with_season, with_streak
from driftgauge.operators.labels import attach_labels
from driftgauge.operators.monitoring import verdicts
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_summary, psi_by_feature
from driftgauge.operators.volume import list_weeks
from driftgauge.session import stage
from driftgauge.sources.baselines import INITIAL_VERSION
from driftgauge.sources.storage import conform_to_schema, empty_df, replace_table

# Weeks of new data required between retraining runs.
COOLDOWN_WEEKS = 4

_LOOP_WEEK_SCHEMA = """week int, model_version int, baseline_version string, n_rows bigint, f1 double,
    pr_auc double, max_psi double, n_drifted bigint, alert_status string, decision string,
    outcome string, current_f1 double, candidate_f1 double"""


class ClosedLoop:
    """Replays production week by week, using only the data available at the end of each week.

    Each week is evaluated on the labels delivered with its batch. Critical drift triggers
    retraining immediately if F1 is below its threshold, and otherwise once the drift is sustained.
    Training also uses the label events received by then. A promoted model and its refreshed
    baseline apply to later weeks. Model version 0 and baseline ``initial`` are the ones passed in.
    """

    def __init__(
        self,
        rows: DataFrame,
        label_events: DataFrame,
        seasons: DataFrame,
        model: Classifier,
        profile: Profile,
        output: str,
        settings: BoostingConfig = BoostingConfig(),
        limits: Thresholds = Thresholds(),
        cooldown_weeks: int = COOLDOWN_WEEKS,
    ) -> None:
        self._rows = rows
        self._label_events = label_events
        self._seasons = seasons
        self._settings = settings
        self._limits = limits
        self._cooldown = cooldown_weeks
        self._outputs = DeploymentOutputs(rows.sparkSession, output)
        self._model, self._model_version = model, 0
        self._profile = profile
        self._baseline_version = INITIAL_VERSION
        self._last_trained: int | None = None
        # The last week whose retraining attempt led to no promotion; its drift streak carries over.
        self._unresolved: Row | None = None

    def run(self) -> DataFrame:
        """Return one row per week with its results, ``decision`` and any retraining ``outcome``.

        The outcome is ``promoted`` or ``rejected``; ``cooldown`` if the last retraining was too
        recent; or ``too_few_labels`` if the training window was missing a class.
        """
        history_df = empty_df(self._rows.sparkSession, _LOOP_WEEK_SCHEMA)
        pending_weeks = list_weeks(self._rows)
        while pending_weeks:
            segment = replay_until_action(
                self._rows, pending_weeks, self._monitor, self._decide
            )
            version_columns = {
                "model_version": lit(self._model_version),
                "baseline_version": lit(self._baseline_version),
            }
            weekly_df = segment.weeks.withColumns(version_columns)
            pending_weeks = segment.remaining
            history_df = history_df.union(
                conform_to_schema(weekly_df.filter("NOT act"), _LOOP_WEEK_SCHEMA)
            )
            if segment.action is not None:
                response = self._respond(segment.action)
                action_df = weekly_df.filter("act").withColumns(
                    {k: lit(v) for k, v in response.items()}
                )
                history_df = history_df.union(
                    conform_to_schema(action_df, _LOOP_WEEK_SCHEMA)
                )
        history_df = replace_table(history_df, self._outputs.folder, "loop_history")
        self._outputs.alert_log.append_missing(
            evaluate_alerts(history_df, limits=self._limits)
        )
        return history_df

    def _monitor(self, rows: DataFrame) -> DataFrame:
        drift_df = drift_summary(
            psi_by_feature(rows, self._profile), limits=self._limits
        )
        return verdicts(
            drift_df, evaluate_model(rows, self._model), limits=self._limits
        )

    def _decide(self, results_df: DataFrame) -> DataFrame:
        """Add weekly decisions. With no lookahead, the first week of drift counts as a spike."""
        week = col("week")
        decision_col = col("decision")
        streak = col("streak")
        streaks_df = with_streak(results_df, is_drift_alert("max_psi", self._limits))
        if self._unresolved is not None:
            continues_streak = streak == week - self._unresolved.week
            previous_streak = when(continues_streak, self._unresolved.streak).otherwise(
                0
            )
            streaks_df = streaks_df.withColumn("streak", streak + previous_streak)

        is_sustained = (decision_col == "schedule_retraining") & (
            streak >= SUSTAINED_WEEKS
        )
        is_due = (decision_col == "retrain_now") | is_sustained
        in_cooldown = null_as_false(week - self._cooldown <= lit(self._last_trained))
        return (
            with_season(streaks_df, self._seasons)
            .withColumn("decision", decision(streak == 1, self._limits))
            .withColumns(
                {"act": is_due & ~in_cooldown, "outcome": when(is_due, "cooldown")}
            )
        )

    def _respond(self, action: Row) -> dict[str, object]:
        """Retrain as of the week's end; switch model and baseline if the candidate is promoted."""
        self._unresolved, week = action, action.week
        as_of = sunday_of(week)
        available_df = self._rows.filter(col("week") <= week)
        recent_df = available_df.filter(within_days("event_ts", as_of, TRAINING_DAYS))
        labelled_df = attach_labels(
            recent_df.select(
                "txn_id", "event_ts", *self._profile.features, "target"
            ).distinct(),
            self._label_events.filter(is_on_or_before("labelled_at", as_of)),
        )
        # Stage these rows because splitting the training window reads them several times.
        labelled_df = stage(labelled_df)
        try:
            comparison = retrain_and_promote(
                labelled_df,
                self._outputs.folder,
                self._model,
                self._profile,
                as_of,
                self._settings,
            ).first()
        except MissingClassError:
            return {"outcome": "too_few_labels"}

        self._last_trained = week
        if comparison.promote:
            self._unresolved = None
            self._model_version = self._outputs.models.in_service()
            self._model = self._outputs.models.load(self._model_version)
            self._baseline_version = as_of.isoformat()
            self._profile = self._outputs.baselines.add(
                as_of,
                select_baseline_window(available_df, as_of),
                self._profile.features,
            )
        return {
            "outcome": "promoted" if comparison.promote else "rejected",
            "current_f1": comparison.current_f1,
            "candidate_f1": comparison.candidate_f1,
        }
