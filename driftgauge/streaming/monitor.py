"""Run the monitoring cycle as a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from driftgauge.config import Thresholds
from driftgauge.functions.values import is_binary_label
from driftgauge.jobs.monitor import Assessment
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.models.base import Classifier
from driftgauge.operators.alerts import evaluate_alerts
from driftgauge.operators.columns import quoted
from driftgauge.operators.histograms import (
    HISTOGRAM_SCHEMA,
    compute_histograms,
    merge_histograms,
)
from driftgauge.operators.monitoring import RESULT_COLUMNS
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import with_psi
from driftgauge.operators.quality import (
    CLASS_WEIGHTS,
    quality_from_values,
    scored_values,
)
from driftgauge.operators.volume import list_weeks
from driftgauge.session import run_in_parallel, materialize
from driftgauge.sources.storage import KeyedTable
from driftgauge.streaming.base import StreamJob
from driftgauge.streaming.epochs import MicroBatchTable

_BIN_COUNTS_SCHEMA = f"week int, {HISTOGRAM_SCHEMA}"
_SCORE_COUNTS_SCHEMA = "week int, value double, positives bigint, negatives bigint"
_WEEK_ALERTS_SCHEMA = """week int, alert_type string, severity string, value double, threshold double,
    message string, action string"""


class LiveMonitor(StreamJob):
    """Scores incoming rows and updates the metrics, alerts and run records of affected weeks.

    Rows are binned and scored once. The state holds counts per bin and per score, partitioned by
    micro-batch ID. These sum to exact weekly totals, and a replay overwrites its own counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        model: Classifier,
        limits: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(
            spark, folder, baseline=profile.fingerprint, model=model.fingerprint
        )
        self._profile = profile
        self._model = model
        self._limits = limits
        self._bins = MicroBatchTable(
            spark, f"{folder}/bin_counts", _BIN_COUNTS_SCHEMA, "week"
        )
        self._scores = MicroBatchTable(
            spark, f"{folder}/score_counts", _SCORE_COUNTS_SCHEMA, "week"
        )
        self._alerts = KeyedTable(
            spark, f"{folder}/current_alerts", _WEEK_ALERTS_SCHEMA, ["week"]
        )
        self.outputs = DeploymentOutputs(spark, folder)

    def read(self) -> DataFrame:
        """Return one row per week."""
        return self.outputs.results.read().select("week", "n_rows", *RESULT_COLUMNS)

    def alerts(self) -> DataFrame:
        """Return the active alerts, one per week and alert type."""
        return self._alerts.read().filter(col("alert_type").isNotNull())

    def _writer(self, payments_df: DataFrame) -> DataStreamWriter:
        features = dict.fromkeys(
            map(quoted, [*self._profile.features, *self._model.features])
        )
        return payments_df.select("week", "target", *features).writeStream.foreachBatch(
            self._update
        )

    def _update(self, batch_df: DataFrame, epoch: int) -> None:
        scored_df = self._model.score(batch_df.filter(is_binary_label("target")))
        by_score = scored_values(scored_df, ["week"], "model_score", "target").groupBy(
            "week", "value"
        )
        score_counts_df = by_score.agg(
            *(F.sum(weight).alias(weight) for weight in CLASS_WEIGHTS)
        )
        bin_counts_df, _ = run_in_parallel(
            self._spark,
            lambda: self._bins.write(
                compute_histograms(batch_df, self._profile, ["week"]), epoch
            ),
            lambda: self._scores.write(score_counts_df, epoch),
        )

        affected_weeks = list_weeks(bin_counts_df)
        histograms_df = merge_histograms(
            self._bins.read(affected_weeks), ["week"], self._profile.n_bins
        )
        quality_df = quality_from_values(self._scores.read(affected_weeks), ["week"])
        psi_df = materialize(with_psi(histograms_df, self._profile))
        assessment = Assessment.of(psi_df, quality_df, self._limits)

        # A week without alerts gets a null placeholder row, so the upsert clears its old alerts.
        alerts_df = evaluate_alerts(assessment.results, limits=self._limits)
        results_df = assessment.results.withColumn("backfilled", lit(False))
        run_in_parallel(
            self._spark,
            lambda: self._alerts.upsert(
                results_df.select("week").join(alerts_df, "week", "left")
            ),
            lambda: assessment.record_runs(self.outputs),
            lambda: self.outputs.results.upsert(results_df),
        )
