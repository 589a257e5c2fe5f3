"""Streaming drift by event week, updated continuously or published once the week closes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftgauge.config import Thresholds
from driftgauge.functions.weeks import week_index
from driftgauge.operators.histograms import (
    HISTOGRAM_SCHEMA,
    compute_histograms,
    merge_histograms,
    unpivot_with_slots,
    aggregate_slots,
)
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_summary, with_psi
from driftgauge.session import run_in_parallel
from driftgauge.sources.schemas import PAYMENT_SCHEMA
from driftgauge.sources.storage import AppendOnlyTable, KeyedTable
from driftgauge.streaming.base import StreamJob
from driftgauge.streaming.epochs import MicroBatchTable


class LiveDrift(StreamJob):
    """Maintains PSI per event week and feature, including arbitrarily late data.

    The state is one histogram per week and feature, so it stays small without a watermark.
    Nothing else is shuffled, so keep ``spark.sql.shuffle.partitions`` low at any data volume.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        super().__init__(spark, folder, baseline=profile.fingerprint)
        self._profile = profile
        self._table = KeyedTable(
            spark,
            f"{folder}/psi",
            "event_week int, feature string, n_values bigint, psi double",
            ["event_week", "feature"],
        )

    def read(self) -> DataFrame:
        """Return one row per event week and feature."""
        return self._table.read()

    def _writer(self, payments_df: DataFrame) -> DataStreamWriter:
        events_df = payments_df.withColumn("event_week", week_index("event_ts"))
        slots_df = unpivot_with_slots(events_df, self._profile, ["event_week"])
        psi_df = with_psi(
            aggregate_slots(slots_df, ["event_week"], self._profile.n_bins),
            self._profile,
        )
        return psi_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: self._table.upsert(batch_df)
        )


class ClosedWeeks(StreamJob):
    """Appends one immutable drift summary per closed event week.

    An event week accepts rows from batches up to ``grace_weeks`` later, and closes once the last of
    those batches is fully processed. A weekly batch may span micro-batches, so :meth:`run` closes
    weeks only after the query finishes; batches must be fully written before it starts. A
    long-running stream assumes batches arrive in week order, and treats each as complete once a
    later one arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        limits: Thresholds = Thresholds(),
        grace_weeks: int = 1,
    ) -> None:
        super().__init__(spark, folder, baseline=profile.fingerprint)
        self._profile = profile
        self._limits = limits
        self._grace = grace_weeks
        self._keeps_running = False
        self._counts = MicroBatchTable(
            spark, f"{folder}/counts", f"event_week int, week int, {HISTOGRAM_SCHEMA}"
        )
        self._too_late = MicroBatchTable(spark, f"{folder}/too_late", PAYMENT_SCHEMA)
        self._published = AppendOnlyTable(
            spark,
            f"{folder}/closed_weeks",
            "event_week int, n_rows bigint, max_psi double, n_drifted bigint, epoch bigint",
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. With ``every``, eligible weeks close after each micro-batch."""
        self._keeps_running = every is not None
        return super().start(*streams, every=every)

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then publish the newly closed weeks."""
        self.start(*streams).awaitTermination()
        self._close_weeks(newest_is_complete=True)
        return self.read()

    def read(self) -> DataFrame:
        """Return one row per closed event week."""
        return self._published.read().drop("epoch", "commit")

    def too_late(self) -> DataFrame:
        """Return rows that arrived after the grace period or after their event week closed."""
        return self._too_late.read().drop("epoch")

    def _writer(self, payments_df: DataFrame) -> DataStreamWriter:
        events_df = payments_df.withColumn("event_week", week_index("event_ts"))
        return events_df.writeStream.foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, epoch: int) -> None:
        # A replayed micro-batch must ignore weeks closed by its own earlier attempt.
        was_open = _is_after_closed_weeks(
            self._published.read().filter(col("epoch") < epoch)
        )
        is_on_time = (col("week") <= col("event_week") + self._grace) & was_open
        counts_df = compute_histograms(
            batch_df.filter(is_on_time), self._profile, ["event_week", "week"]
        )
        run_in_parallel(
            self._spark,
            lambda: self._counts.write(counts_df, epoch),
            lambda: self._too_late.write(batch_df.filter(~is_on_time), epoch),
        )
        if self._keeps_running:
            self._close_weeks(newest_is_complete=False)

    def _close_weeks(self, newest_is_complete: bool) -> None:
        counts_df = self._counts.read()
        processed_df = counts_df.select("week", "epoch").union(
            self._too_late.read().select("week", "epoch")
        )
        latest_week, epoch = processed_df.agg(F.max("week"), F.max("epoch")).first()
        if latest_week is None:
            return
        cutoff_week = latest_week - self._grace - (0 if newest_is_complete else 1)
        eligible_df = counts_df.filter(
            _is_after_closed_weeks(self.read()) & (col("event_week") <= cutoff_week)
        )
        if not eligible_df.isEmpty():
            psi_df = with_psi(
                merge_histograms(eligible_df, ["event_week"], self._profile.n_bins),
                self._profile,
            )
            summary_df = drift_summary(psi_df, ["event_week"], self._limits)
            self._published.append(summary_df.withColumn("epoch", lit(epoch)))


def _is_after_closed_weeks(closed_df: DataFrame) -> Column:
    """Return a predicate that is true when ``event_week`` is later than every closed week."""
    last_closed_week = closed_df.agg(F.max("event_week")).first()[0]
    return (
        lit(True) if last_closed_week is None else col("event_week") > last_closed_week
    )
