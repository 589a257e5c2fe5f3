"""Ingestion queries: derive features from raw payments and parse delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from driftgauge.config import FEATURES
from driftgauge.functions import features, weeks
from driftgauge.jobs import payments
from driftgauge.operators import columns
from driftgauge.operators.psi import psi_from_files
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources.deliveries import (
    DeliveryStore,
    check_headers,
    get_latest_delivery_ids,
    parse_lines,
)


def amount_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-transformed amount feature for each raw payment."""
    amount_log_col = features.amount_log("amount").alias("amount_log")
    return Tables(spark, data_dir)["card_txns"].select("txn_id", amount_log_col)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional hour of day for each raw payment."""
    hour_col = features.hour_of_day("time_s").alias("hour_of_day")
    return Tables(spark, data_dir)["card_txns"].select("txn_id", hour_col)


def week_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each production payment's monitoring week from its event time."""
    event_week_col = weeks.week_index("event_ts").alias("event_week")
    return (
        Tables(spark, data_dir)["batch_rows"]
        .select("txn_id", "event_ts", event_week_col)
        .distinct()
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 model features and the target column for each raw payment."""
    raw_df = Tables(spark, data_dir)["card_txns"]
    input_cols = columns.feature_columns(
        raw_df, ["txn_id", "time_s", "amount", "class_label"]
    )
    target = col("class_label").alias("target")
    return raw_df.select("txn_id", *features.build_feature_columns(input_cols), target)


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the baseline, dropping individual null or non-finite values, not whole rows."""
    return columns.drop_missing(
        Tables(spark, data_dir)["baseline_rows"], FEATURES, ["txn_id"]
    )


def publish_weekly_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw payments' features as one batch per week, and return the batches."""
    source_path = Tables(spark, data_dir).path("card_txns")
    return payments.publish_weekly_batches(
        spark, source_path, new_workspace_path(spark, "batches")
    )


def write_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export production data as one CSV batch per week, then read it back."""
    batch_df = Tables(spark, data_dir)["batch_rows"]
    return payments.export_batches(
        batch_df, f"{new_workspace_path(spark, 'export')}/batches"
    )


def batch_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header, listing common, missing and extra columns."""
    return check_headers(Tables(spark, data_dir)["batch_files"])


def common_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered file and feature it has in common with the baseline."""
    feature_col = explode("common_features").alias("feature")
    return batch_file_schemas(spark, data_dir).select("file_id", feature_col)


def ingest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the delivered files, quarantine invalid ones, and return both."""
    store = DeliveryStore(spark, new_workspace_path(spark, "deliveries"))
    store.load(Tables(spark, data_dir)["batch_files"])
    return store.lines().select(
        "file_path", "line_no", "week", "verdict", *FEATURES, "target"
    )


def batch_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly PSI directly from the delivered files, for the features they contain."""
    tables = Tables(spark, data_dir)
    deliveries_df = tables["batch_files"]
    lines_df = parse_lines(
        deliveries_df.join(
            get_latest_delivery_ids(deliveries_df), "file_id", "left_semi"
        )
    )
    return psi_from_files(lines_df, tables.profile())
