"""Queries that run each streaming job over all currently available source data."""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources import schemas
from driftgauge.streaming.drift import ClosedWeeks, LiveDrift
from driftgauge.streaming.monitor import LiveMonitor
from driftgauge.streaming.payments import DailyVolume, LabelJoin, LiveScoring
from driftgauge.streaming.records import FileIngest, SustainedDrift


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update PSI per event week and feature as payments arrive."""
    tables = Tables(spark, data_dir)
    job = LiveDrift(spark, new_workspace_path(spark, "live-drift"), tables.profile())
    return job.run(_payments(tables))


def stream_closed_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event week's drift once the following batch has been read."""
    tables = Tables(spark, data_dir)
    job = ClosedWeeks(
        spark, new_workspace_path(spark, "closed-weeks"), tables.profile()
    )
    return job.run(_payments(tables))


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update weekly results, alerts and run records as batches arrive."""
    tables = Tables(spark, data_dir)
    job = LiveMonitor(
        spark,
        new_workspace_path(spark, "live-monitor"),
        tables.profile(),
        tables.model(),
    )
    return job.run(_payments(tables))


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments with the stored model and write each prediction exactly once."""
    tables = Tables(spark, data_dir)
    job = LiveScoring(spark, new_workspace_path(spark, "live-scoring"), tables.model())
    return job.run(_payments(tables))


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed health per day and channel: row, distinct payment, fraud and late counts."""
    job = DailyVolume(spark, new_workspace_path(spark, "daily-volume"))
    return job.run(_payments(Tables(spark, data_dir)))


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scored payments to labels from the next 30 days and classify the prediction outcomes."""
    tables = Tables(spark, data_dir)
    job = LabelJoin(spark, new_workspace_path(spark, "label-join"))
    return job.run(
        _payments(tables), tables.stream("label_events", schemas.LABEL_EVENT_SCHEMA)
    )


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest delivered files as they arrive, and return an ingestion summary per file path."""
    job = FileIngest(spark, new_workspace_path(spark, "file-ingest"))
    return job.run(
        Tables(spark, data_dir).stream("batch_files", schemas.DELIVERY_SCHEMA)
    )


def stream_sustained_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each deployment's drift duration as its run records arrive."""
    job = SustainedDrift(spark, new_workspace_path(spark, "sustained-drift"))
    return job.run(Tables(spark, data_dir).stream("run_history", schemas.RUN_SCHEMA))


def _payments(tables: Tables) -> DataFrame:
    return tables.stream("batch_rows", schemas.PAYMENT_SCHEMA)
