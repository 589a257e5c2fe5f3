"""Queries for model quality from logged and shadow scores, and for ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.functions.status import is_f1_below_threshold
from driftgauge.jobs.labels import LabelledPayments
from driftgauge.operators import comparison, labels, quality
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and class balance of each weekly batch."""
    return quality.batch_profile(Tables(spark, data_dir)["batch_rows"])


def macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and macro F1 for each week."""
    return quality.confusion_matrix(Tables(spark, data_dir)["batch_rows"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact step-wise average precision for each week."""
    metrics_df = quality.quality(Tables(spark, data_dir)["batch_rows"])
    return metrics_df.select("week", "n_usable", "n_positive", "pr_auc")


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly precision-recall curve, with true and false positives per threshold."""
    return quality.precision_recall_curve(Tables(spark, data_dir)["batch_rows"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly precision, recall and F1 per class, with accuracy and averages."""
    return quality.classification_report(macro_f1(spark, data_dir))


def merchant_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 and average precision per merchant to find where the model underperforms."""
    batch_df = Tables(spark, data_dir)["batch_rows"].filter(
        col("merchant_id").isNotNull()
    )
    below_threshold = is_f1_below_threshold("f1").alias("below_floor")
    metrics_df = quality.quality(batch_df, ["merchant_id"])
    return metrics_df.select(
        "merchant_id", "n_usable", "n_positive", "f1", "pr_auc", below_threshold
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model with the production model on the latest 14 days."""
    tables = Tables(spark, data_dir)
    holdout_df = comparison.recent_holdout(tables["batch_rows"])
    return comparison.compare_models(
        holdout_df, tables["shadow_scores"], tables["model_registry"]
    )


def compare_models_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's F1 with the production model's, per drifted feature and bin."""
    tables = Tables(spark, data_dir)
    holdout_df = comparison.recent_holdout(tables["batch_rows"])
    return comparison.compare_models_by_bin(
        holdout_df, tables["shadow_scores"], tables.profile()
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving labels into a stored table so each payment has its latest valid label."""
    tables = Tables(spark, data_dir)
    labelled_payments = LabelledPayments(spark, new_workspace_path(spark, "labels"))
    return labelled_payments.merge(tables["batch_rows"], tables["label_events"])


def restate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly quality before and after late labels, flagging the F1 breaches they clear."""
    tables = Tables(spark, data_dir)
    return labels.recompute_quality(tables["batch_rows"], tables["label_events"])
