"""Streaming jobs with table-backed state: file ingestion and sustained drift per deployment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from driftgauge.config import Thresholds
from driftgauge.jobs.fleet import ResultsHistory, deployment_bucket
from driftgauge.operators.history import DEPLOYMENT_KEY, sustained_drift
from driftgauge.sources.deliveries import DeliveryStore
from driftgauge.sources.storage import KeyedTable
from driftgauge.streaming.base import StreamJob


class FileIngest(StreamJob):
    """Ingests weekly CSV files as they arrive. ``store`` holds the parsed and quarantined rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.store = DeliveryStore(spark, folder)

    def read(self) -> DataFrame:
        """Return the ingestion ledger, with one row per file path."""
        return self.store.ledger()

    def _writer(self, deliveries_df: DataFrame) -> DataStreamWriter:
        return deliveries_df.writeStream.foreachBatch(
            lambda batch_df, _: self.store.load(batch_df)
        )


class SustainedDrift(StreamJob):
    """Tracks consecutive weeks of drift for each deployment.

    A late rerun can merge or split earlier streaks, so the latest run for every week is retained.
    Each micro-batch recomputes streaks for the affected deployments from that history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = Thresholds()
    ) -> None:
        super().__init__(spark, folder)
        self._limits = limits
        self._history = ResultsHistory(spark, folder, limits)
        self._streaks = KeyedTable(
            spark,
            f"{folder}/streaks",
            """monitor_id bigint, latest_week int, current_streak int, longest_streak int,
               sustained boolean""",
            DEPLOYMENT_KEY,
            bucket=deployment_bucket(),
        )

    def read(self) -> DataFrame:
        """Return one row per deployment."""
        return self._streaks.read()

    def _writer(self, runs_df: DataFrame) -> DataStreamWriter:
        return runs_df.writeStream.foreachBatch(
            lambda batch_df, _: self._update(batch_df)
        )

    def _update(self, runs_df: DataFrame) -> None:
        self._history.merge(runs_df)
        history_df = self._history.of_deployments(runs_df)
        self._streaks.upsert(sustained_drift(history_df, limits=self._limits))
