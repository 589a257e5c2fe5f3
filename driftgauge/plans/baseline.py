"""Queries for profiling and refreshing the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.jobs import refresh
from driftgauge.jobs.payments import split_examples
from driftgauge.jobs.train import store_baseline
from driftgauge.operators import profile
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path
from driftgauge.sources.baselines import INITIAL_VERSION, BaselineStore


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save each feature's profile so later runs avoid rescanning the baseline."""
    store = BaselineStore(spark, new_workspace_path(spark, "baselines"))
    return store.save_profile(
        INITIAL_VERSION, Tables(spark, data_dir)["baseline_rows"]
    ).select(
        "feature",
        (col("feature_index") + 1).alias("feature_pos"),
        "n_values",
        "n_missing",
        "n_distinct",
        "min_value",
        "max_value",
        "mean",
        "stddev",
    )


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact, deduplicated decile edges of each baseline feature."""
    return profile.quantile_edges(Tables(spark, data_dir)["baseline_rows"])


def feature_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline feature's population standard deviation, used to scale shifts."""
    return profile.describe(Tables(spark, data_dir)["baseline_rows"]).select(
        "feature", "stddev"
    )


def write_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training split of the raw transactions as a baseline, without fitting a model."""
    examples = split_examples(Tables(spark, data_dir)["card_txns"])
    return store_baseline(examples, new_workspace_path(spark, "baseline"))


def refresh_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated baseline from the latest 60 days and return weekly PSI before and after."""
    tables = Tables(spark, data_dir)
    output_path = new_workspace_path(spark, "refresh")
    return refresh.refresh_baseline(tables["batch_rows"], output_path, tables.profile())


def baseline_refresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a policy that refreshes the baseline after three critical weeks."""
    tables = Tables(spark, data_dir)
    return refresh.replay_baseline_refresh(tables["batch_rows"], tables.profile())
