"""Two-sample tests of every weekly batch against the baseline."""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.operators import categories, distributions
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path


def ks_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic and its p-value per week and feature."""
    return distributions.ks_test(*_load_baseline_and_batches(spark, data_dir))


def wasserstein_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Wasserstein distance from the baseline per week and feature."""
    return distributions.wasserstein_distance(
        *_load_baseline_and_batches(spark, data_dir)
    )


def jensen_shannon_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance from the baseline per week and categorical feature."""
    return categories.jensen_shannon_distance(
        *_load_baseline_and_batches(spark, data_dir)
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of weekly counts against the baseline and count unseen categories."""
    return categories.chi_square_test(*_load_baseline_and_batches(spark, data_dir))


def proportion_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on binary features, whose single bin hides drift from PSI."""
    return categories.proportion_z_test(*_load_baseline_and_batches(spark, data_dir))


def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the appropriate drift test for each week and feature, and write one report per week."""
    results_df = distributions.column_drift(
        *_load_baseline_and_batches(spark, data_dir)
    )
    reports_df = DeploymentOutputs(
        spark, new_workspace_path(spark, "reports")
    ).write_test_reports(results_df)
    return reports_df.drop("n_baseline", "n_values")


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weeks in which at least half of the tested features drifted."""
    return distributions.dataset_drift(
        distributions.column_drift(*_load_baseline_and_batches(spark, data_dir))
    )


def _load_baseline_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["baseline_rows"], tables["batch_rows"]
