"""Queries for train/test splitting, sampling, training and retraining."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.jobs import train
from driftgauge.jobs.closed_loop import ClosedLoop
from driftgauge.operators import sampling
from driftgauge.operators.quality import class_balance
from driftgauge.operators.volume import latest_event_date
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 80/20 split of the labelled raw payments, exact within each class."""
    payments = Tables(spark, data_dir)["card_txns"]
    labels = payments.select("txn_id", col("class_label").alias("target"))
    return sampling.stratified_split(labels).filter(col("split") != "unlabelled")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive class weight that balances the training split."""
    train_df = stratified_split(spark, data_dir).filter(col("split") == "train")
    return class_balance(train_df).select("n_negative", "n_positive", "class_weight")


def sample_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw twelve independent, reproducible audit samples of 5,000 production payments."""
    payments = Tables(spark, data_dir)["batch_rows"].select("txn_id", "week", "target")
    return sampling.sample_batches(payments)


def training_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest 90 days of labelled payments for retraining, holding out the last 14."""
    payments = Tables(spark, data_dir)["batch_rows"]
    output_dir = new_workspace_path(spark, "training-window")
    window_df = train.write_training_window(
        payments, output_dir, latest_event_date(payments)
    )
    return window_df.select("txn_id", "event_date", "target", "split")


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a class-weighted classifier, then score all raw payments with the saved model."""
    payments_path = Tables(spark, data_dir).path("card_txns")
    return train.train_classifier(
        spark, payments_path, new_workspace_path(spark, "classifier")
    )


def train_then_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the raw payments, then monitor each production week with that model and baseline."""
    tables = Tables(spark, data_dir)
    output_dir = new_workspace_path(spark, "deployment")
    payments_path = tables.path("card_txns")
    batches_path = tables.path("batch_rows")
    return train.train_then_monitor(spark, payments_path, batches_path, output_dir)


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the latest 90 days and promote the candidate only if it beats the stored model."""
    tables = Tables(spark, data_dir)
    output_dir = new_workspace_path(spark, "retraining")
    return train.retrain_and_promote(tables["batch_rows"], output_dir, tables.model())


def retrain_drift_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a candidate and compare it with the stored model per bin of the drifted features."""
    tables = Tables(spark, data_dir)
    output_dir = new_workspace_path(spark, "review")
    model, profile = tables.model(), tables.profile()
    return train.retrain_and_review(tables["batch_rows"], output_dir, model, profile)


def closed_loop_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run closed-loop retraining over all production data and return each week's outcome."""
    tables = Tables(spark, data_dir)
    return ClosedLoop(
        tables["batch_rows"],
        tables["label_events"],
        tables["seasons"],
        tables.model(),
        tables.profile(),
        new_workspace_path(spark, "closed-loop"),
    ).run()
