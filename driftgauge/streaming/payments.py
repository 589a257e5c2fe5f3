"""Payment-level streaming jobs: scoring, daily volume and label joins."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from driftgauge.functions.values import normalize_channel
from driftgauge.functions.weeks import week_index
from driftgauge.models.base import Classifier
from driftgauge.operators.labels import (
    LABEL_WINDOW_DAYS,
    filter_resolved_labels,
    prediction_outcomes,
)
from driftgauge.operators.skew import salted_join
from driftgauge.operators.volume import list_weeks
from driftgauge.sources.schemas import LABEL_EVENT_SCHEMA
from driftgauge.sources.storage import KeyedTable
from driftgauge.streaming.base import StreamJob
from driftgauge.streaming.epochs import MicroBatchTable, StreamDeduplicator

_PAYMENT_EVENT_SCHEMA = "txn_id bigint, event_ts timestamp_ntz"
_VOLUME_KEYS = ["event_date", "channel"]
_VOLUME_SCHEMA = """event_date date, channel string, n_rows bigint, n_txns bigint, n_positive bigint,
    n_late bigint"""
_OUTCOME_SCHEMA = """label_id bigint, txn_id bigint, week int, target int, delay_s bigint,
    prediction int, outcome string"""


class LiveScoring(StreamJob):
    """Appends each payment's prediction exactly once, even with late or duplicate events."""

    def __init__(self, spark: SparkSession, folder: str, model: Classifier) -> None:
        super().__init__(spark, folder, model=model.fingerprint)
        self._model = model
        self._predictions = _payments(
            spark, f"{folder}/predictions", "model_score double, prediction int"
        )

    def read(self) -> DataFrame:
        """Return one row per payment."""
        return self._predictions.read()

    def _writer(self, payments_df: DataFrame) -> DataStreamWriter:
        # Score before deduplicating: scoring a few duplicates is cheaper than shuffling all features.
        scored_df = self._model.predict(payments_df).select(
            "txn_id", "event_ts", "model_score", "prediction"
        )
        return scored_df.writeStream.foreachBatch(self._predictions.add)


class DailyVolume(StreamJob):
    """Counts rows and distinct, fraudulent and late payments per event date and channel."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._seen = _payments(
            spark, f"{folder}/payments", "week int, target int, channel string"
        )
        self._increments = MicroBatchTable(
            spark, f"{folder}/increments", f"{_VOLUME_SCHEMA}, week int", "week"
        )
        self._volume = KeyedTable(
            spark, f"{folder}/volume", _VOLUME_SCHEMA, _VOLUME_KEYS
        )

    def read(self) -> DataFrame:
        """Return one row per event date and channel."""
        return self._volume.read()

    def _writer(self, payments_df: DataFrame) -> DataStreamWriter:
        channel = normalize_channel("channel").alias("channel")
        events_df = payments_df.select("txn_id", "event_ts", "week", "target", channel)
        return events_df.writeStream.foreachBatch(self._update)

    def _update(self, batch_df: DataFrame, epoch: int) -> None:
        keys = [col("event_ts").cast("date").alias("event_date"), "channel"]
        row_counts_df = batch_df.groupBy(*keys).agg(count("*").alias("n_rows"))
        grouped_new_txns = self._seen.add(batch_df, epoch).groupBy(*keys)
        txn_counts_df = grouped_new_txns.agg(
            count("*").alias("n_txns"),
            count_if(col("target") == 1).alias("n_positive"),
            count_if(col("week") > col("time_week")).alias("n_late"),
        )
        increment_df = row_counts_df.join(txn_counts_df, _VOLUME_KEYS, "left").fillna(0)
        with_week_df = increment_df.withColumn("week", week_index("event_date"))
        written_df = self._increments.write(with_week_df, epoch)

        week_increments_df = self._increments.read(list_weeks(written_df))
        affected_df = week_increments_df.join(written_df, _VOLUME_KEYS, "left_semi")
        count_columns = increment_df.drop(*_VOLUME_KEYS).columns
        totals_df = affected_df.groupBy(_VOLUME_KEYS).agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )
        self._volume.upsert(totals_df)


class LabelJoin(StreamJob):
    """Joins labels to payments within the label window and appends the prediction outcomes.

    Either side of the join may arrive first.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: int = LABEL_WINDOW_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self._days = days
        self._payments = _payments(
            spark, f"{folder}/payments", "week int, score double"
        )
        self._verdicts = StreamDeduplicator(
            spark, f"{folder}/verdicts", LABEL_EVENT_SCHEMA, "label_id", "labelled_at"
        )
        self._outcomes = MicroBatchTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per label matched to a payment."""
        return self._outcomes.read().drop("epoch")

    def _writer(
        self, payments_df: DataFrame, label_events_df: DataFrame
    ) -> DataStreamWriter:
        scored_df = payments_df.select("txn_id", "event_ts", "week", "score")
        events_df = scored_df.unionByName(
            filter_resolved_labels(label_events_df), allowMissingColumns=True
        )
        return events_df.writeStream.foreachBatch(self._pair)

    def _pair(self, batch_df: DataFrame, epoch: int) -> None:
        """Emit each payment-label match exactly once, in the micro-batch of the later arrival."""
        is_label = col("label_id").isNotNull()
        payments_df = self._payments.add(batch_df.filter(~is_label), epoch)
        labels_df = self._verdicts.add(batch_df.filter(is_label), epoch)
        outcomes_df = self._join(labels_df, payments_df)
        if epoch > 0:
            offsets = range(math.ceil(self._days / 7) + 1)
            label_weeks = {
                week + offset
                for week in list_weeks(payments_df, "time_week")
                for offset in offsets
            }
            payment_weeks = {
                week - offset
                for week in list_weeks(labels_df, "time_week")
                for offset in offsets
            }
            outcomes_df = outcomes_df.union(
                self._join(self._verdicts.before(epoch, label_weeks), payments_df)
            )
            outcomes_df = outcomes_df.union(
                self._join(labels_df, self._payments.before(epoch, payment_weeks))
            )
        self._outcomes.write(outcomes_df, epoch)

    def _join(self, labels_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        return prediction_outcomes(
            salted_join(filter_resolved_labels(labels_df), payments_df, ["txn_id"]),
            self._days,
        )


def _payments(
    spark: SparkSession, folder: str, extra_fields: str
) -> StreamDeduplicator:
    return StreamDeduplicator(
        spark, folder, f"{_PAYMENT_EVENT_SCHEMA}, {extra_fields}", "txn_id", "event_ts"
    )
