"""Monitoring jobs for a full run over all batches, a scheduled weekly run, and backfills.

Each job uses the active baseline and model in its output folder unless explicit paths are given.
The baseline determines which features are monitored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from driftgauge.config import Thresholds
from driftgauge.functions import status
from driftgauge.functions.values import is_binary_label
from driftgauge.functions.weeks import run_name, week_of
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.models.base import Classifier
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.distributions import column_drift
from driftgauge.operators.monitoring import RESULT_COLUMNS, verdicts
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_report, drift_summary, psi_by_feature
from driftgauge.operators.quality import quality
from driftgauge.operators.volume import list_weeks
from driftgauge.session import run_in_parallel, materialize
from driftgauge.sources.baselines import Baseline
from driftgauge.sources.schemas import double_fields
from driftgauge.sources.storage import export_csv
from driftgauge.sources.tables import list_batch_paths, read_batches, read_table
from driftgauge.sources.tracking import weekly_metrics, weekly_params


@dataclass(frozen=True)
class Assessment:
    """Monitoring output for a set of weeks: a per-feature drift report and per-week results."""

    report: DataFrame
    results: DataFrame
    limits: Thresholds

    @classmethod
    def of(
        cls, psi_df: DataFrame, quality_df: DataFrame, limits: Thresholds
    ) -> "Assessment":
        """Combine drift and quality. ``psi_df`` is read several times, so materialize it first."""
        results = verdicts(
            drift_summary(psi_df, limits=limits), quality_df, limits=limits
        )
        return cls(drift_report(psi_df, limits=limits), materialize(results), limits)

    def record_runs(
        self, outputs: DeploymentOutputs, reports: str | None = None, **versions: str
    ) -> None:
        """Upsert the run metrics and parameters for each week."""
        params = weekly_params(self.results, reports=reports, **versions)
        run_in_parallel(
            outputs.spark,
            lambda: outputs.runs.metrics.upsert(
                weekly_metrics(self.results, self.report)
            ),
            lambda: outputs.runs.params.upsert(params),
        )

    def publish(
        self,
        outputs: DeploymentOutputs,
        only_these: bool = False,
        backfilled: bool = False,
        **versions: str,
    ) -> DataFrame:
        """Write reports, alerts, run records and results, and return the new results CSV.

        Reports and results for other weeks are preserved unless ``only_these`` is set. All writes
        are idempotent. Results are written last, so a result row marks its week as complete.
        """
        alerts = evaluate_alerts(self.results, limits=self.limits)
        run_in_parallel(
            outputs.spark,
            lambda: outputs.write_drift_reports(self.report, only_these),
            lambda: outputs.alert_log.append_missing(alerts),
            lambda: self.record_runs(outputs, outputs.drift_reports, **versions),
        )
        write_results = (
            outputs.results.replace if only_these else outputs.results.upsert
        )
        write_results(self.results.withColumn("backfilled", lit(backfilled)))
        history = outputs.results.read().select("week", *RESULT_COLUMNS)
        return export_csv(history, outputs.folder, "results", ["week"])


def evaluate_model(rows: DataFrame, model: Classifier | None) -> DataFrame:
    """Compute weekly quality on labelled rows, using the logged ``score`` if no model is given."""
    if model is None:
        return quality(rows)
    return quality(
        model.score(rows.filter(is_binary_label("target"))), score="model_score"
    )


def assess_drift_and_quality(
    rows: DataFrame,
    profile: Profile,
    model: Classifier | None = None,
    limits: Thresholds = Thresholds(),
) -> Assessment:
    """Measure drift and quality for every week in ``rows``."""
    psi_df, quality_df = run_in_parallel(
        rows.sparkSession,
        lambda: materialize(psi_by_feature(rows, profile)),
        lambda: evaluate_model(rows, model),
    )
    return Assessment.of(psi_df, quality_df, limits)


def monitor_all_batches(
    spark: SparkSession,
    batches: str,
    output: str,
    baseline: str | None = None,
    model: str | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Check drift and quality for every batch, alert, and overwrite all results and reports."""
    outputs = DeploymentOutputs(spark, output)
    reference, (model_version, classifier) = run_in_parallel(
        spark, lambda: outputs.baseline(baseline), lambda: outputs.model(model)
    )
    schema = batch_schema(reference.features, classifier.features)
    rows, profile = run_in_parallel(
        spark, lambda: read_batches(spark, batches, schema), lambda: reference.profile
    )
    assessment, _ = run_in_parallel(
        spark,
        lambda: assess_drift_and_quality(rows, profile, classifier, limits),
        lambda: outputs.write_test_reports(
            _run_drift_tests(reference, rows), only_these=True
        ),
    )
    return assessment.publish(
        outputs,
        only_these=True,
        baseline_version=reference.version,
        model_version=model_version,
    )


def run_weekly_monitoring(
    spark: SparkSession,
    run_date: date,
    batches: str,
    output: str,
    baseline: str | None = None,
    model: str | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Check drift and quality for the run date's week, alert, and record the run. Safe to retry."""
    outputs = DeploymentOutputs(spark, output)
    reference, (model_version, classifier) = outputs.baseline(baseline), outputs.model(
        model
    )
    schema = batch_schema(reference.features, classifier.features)
    rows = read_batches(spark, batches, schema, [week_of(run_date)])
    assessment, test_results = run_in_parallel(
        spark,
        lambda: assess_drift_and_quality(rows, reference.profile, classifier, limits),
        lambda: outputs.write_test_reports(_run_drift_tests(reference, rows)),
    )
    assessment.publish(
        outputs, baseline_version=reference.version, model_version=model_version
    )

    alert_flags = (
        status.is_drift_alert("max_psi", limits),
        status.is_f1_below_threshold("f1", limits),
    )
    drift_counts = test_results.groupBy("week").agg(
        count_if("drifted").alias("n_test_drifted")
    )
    return assessment.results.join(drift_counts, "week").select(
        "week",
        lit(run_date).alias("run_date"),
        run_name("week").alias("run_name"),
        "n_rows",
        "f1",
        "pr_auc",
        "max_psi",
        "n_drifted",
        sum(flag.cast("int") for flag in alert_flags).alias("n_alerts"),
        "n_test_drifted",
    )


def backfill_missed_weeks(
    spark: SparkSession,
    batches: str,
    output: str,
    baseline: str | None = None,
    model: str | None = None,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Backfill the weeks that have a batch but no stored result, and return all results.

    If no model is given and none is active, quality is computed from the batches' ``score`` column.
    """
    outputs = DeploymentOutputs(spark, output)
    available_weeks = list_batch_paths(spark, batches) or list_weeks(
        read_table(spark, batches, "week int")
    )
    if missed_weeks := sorted(
        set(available_weeks) - set(list_weeks(outputs.results.read()))
    ):
        reference = outputs.baseline(baseline)
        has_model = model or outputs.models.in_service()
        model_version, classifier = (
            outputs.model(model) if has_model else ("logged scores", None)
        )
        model_inputs = classifier.features if classifier else ["score"]
        rows = read_batches(
            spark, batches, batch_schema(reference.features, model_inputs), missed_weeks
        )
        assess_drift_and_quality(rows, reference.profile, classifier, limits).publish(
            outputs,
            backfilled=True,
            baseline_version=reference.version,
            model_version=model_version,
        )
    return outputs.results.read().select("week", *RESULT_COLUMNS, "backfilled")


def batch_schema(monitored_features: Sequence[str], model_inputs: Sequence[str]) -> str:
    """Return the DDL schema that monitoring reads from a batch, excluding ``week``."""
    unique_columns = {
        name.lower(): name for name in (*model_inputs, *monitored_features)
    }
    return f"{double_fields(list(unique_columns.values()))}, target int"


def _run_drift_tests(reference: Baseline, rows: DataFrame) -> DataFrame:
    return column_drift(reference.rows, rows, reference.features)
