"""Maintains a table of payments whose labels are updated by late-arriving label events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from driftgauge.operators.labels import attach_labels, filter_resolved_labels
from driftgauge.operators.skew import salted_join
from driftgauge.session import materialize
from driftgauge.sources.schemas import LABEL_EVENT_SCHEMA
from driftgauge.sources.storage import KeyedTable

# Consecutive ids share a bucket, so a week's payments and label events touch only a few buckets.
N_BUCKETS = 256
IDS_PER_BLOCK = 1 << 24

_LABELLED_SCHEMA = """txn_id bigint, week int, batch_target int, n_verdicts bigint, label_id bigint,
    target int, label_change string"""


class LabelledPayments:
    """Stores payments with their best known label. Handles out-of-order and duplicate input."""

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_block: int = IDS_PER_BLOCK
    ) -> None:
        bucket = expr(f"int(pmod(txn_id div {ids_per_block}, {N_BUCKETS}))")

        def make_table(name: str, schema: str, key: str) -> KeyedTable:
            return KeyedTable(spark, f"{folder}/{name}", schema, [key], bucket=bucket)

        self._verdicts = make_table(
            "verdicts", f"{LABEL_EVENT_SCHEMA}, set_aside boolean", "label_id"
        )
        self._payments = make_table("labelled_payments", _LABELLED_SCHEMA, "txn_id")

    def merge(self, payments_df: DataFrame, label_events: DataFrame) -> DataFrame:
        """Upsert payments and label events, relabel the affected payments and return the table.

        The merge reads only the affected payments' buckets, once each.
        """
        new_payments = payments_df.select("txn_id", "week", "target")
        new_events = filter_resolved_labels(label_events)
        txn_ids = materialize(
            new_payments.select("txn_id").union(new_events.select("txn_id")).distinct()
        )
        buckets = self._payments.buckets_of(txn_ids)

        stored_events = (
            self._verdicts.read(buckets)
            .drop("set_aside")
            .join(txn_ids, "txn_id", "left_semi")
        )
        events_df = materialize(new_events.unionByName(stored_events).distinct())
        stored_payments = self._payments.read(buckets).join(
            txn_ids, "txn_id", "left_semi"
        )
        affected_df = new_payments.union(
            stored_payments.select("txn_id", "week", "batch_target")
        )
        labelled_df = materialize(
            attach_labels(affected_df.dropDuplicates(["txn_id"]), events_df)
        )

        matched_df = labelled_df.select("txn_id", lit(False).alias("set_aside"))
        self._verdicts.upsert(
            salted_join(events_df, matched_df, ["txn_id"], "left").fillna(True)
        )
        self._payments.upsert(labelled_df)
        return self.read()

    def read(self) -> DataFrame:
        """Return one row per payment."""
        return self._payments.read()

    def unmatched(self) -> DataFrame:
        """Return label events with no matching payment. They are applied once it arrives."""
        return self._verdicts.read().filter("set_aside").drop("set_aside")
