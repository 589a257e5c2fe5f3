"""PSI-based feature drift queries. None of them requires labels or a model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftgauge.config import FEATURES
from driftgauge.functions import status
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.operators import diagnosis, histograms, psi, trends
from driftgauge.operators.profile import describe
from driftgauge.operators.segments import segment_drift
from driftgauge.operators.volume import latest_week
from driftgauge.plans.tables import Tables
from driftgauge.session import new_workspace_path

_BIN = ("week", "feature", "bin")


def assign_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction's features to baseline bins, for drill-down into drifted bins."""
    tables = Tables(spark, data_dir)
    binned_df = histograms.assign_bins(
        tables["batch_rows"], tables.profile(), ["txn_id", "week"]
    )
    return binned_df.distinct()


def aligned_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin's baseline count, weekly count and PSI contribution."""
    return psi.aligned_histograms(Tables(spark, data_dir).weekly_psi())


def weekly_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty bins and their counts for each week and feature."""
    bins_df = aligned_histograms(spark, data_dir)
    return bins_df.filter(col("batch_n") > 0).select(
        *_BIN, "low_edge", "high_edge", "batch_n"
    )


def paired_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline and weekly counts for each bin, including empty bins."""
    return aligned_histograms(spark, data_dir).select(*_BIN, "baseline_n", "batch_n")


def bin_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed baseline and weekly proportions for each bin."""
    return aligned_histograms(spark, data_dir).select(
        *_BIN, "baseline_share", "batch_share"
    )


def overall_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PSI per feature, treating all production data as one batch."""
    tables = Tables(spark, data_dir)
    psi_df = psi.psi_by_feature(tables["batch_rows"], tables.profile(), keys=[])
    return psi_df.select("feature", "n_baseline", "n_values", "psi")


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PSI and sample sizes for each week and feature."""
    n_out_of_range = (col("n_below") + col("n_above")).alias("n_out_of_range")
    psi_df = Tables(spark, data_dir).weekly_psi()
    return psi_df.select(
        "week", "feature", "n_baseline", "n_values", n_out_of_range, "psi"
    )


def psi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feature's weekly PSI as OK, WARNING or CRITICAL."""
    psi_df = Tables(spark, data_dir).weekly_psi()
    return psi_df.select(
        "week", "feature", "psi", status.psi_status("psi").alias("psi_status")
    )


def drifted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks and features whose PSI is strictly above the warning threshold."""
    psi_df = Tables(spark, data_dir).weekly_psi()
    return psi_df.filter(status.is_drifted("psi")).select("week", "feature", "psi")


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift severity and drifted features, with one row per week."""
    return psi.drift_summary(Tables(spark, data_dir).weekly_psi())


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the weekly drift reports, which rank all features by PSI."""
    report_df = psi.drift_report(Tables(spark, data_dir).weekly_psi())
    return DeploymentOutputs(
        spark, new_workspace_path(spark, "reports")
    ).write_drift_reports(report_df)


def top_drifted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by PSI for each week."""
    report_df = psi.drift_report(Tables(spark, data_dir).weekly_psi())
    return psi.top_drifted(report_df).select("week", "psi_rank", "feature", "psi")


def latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's drift report. Only that week's rows are binned."""
    tables = Tables(spark, data_dir)
    batch_df = tables["batch_rows"]
    latest_week_df = batch_df.filter(col("week") == lit(latest_week(batch_df)))
    report_df = psi.drift_report(psi.psi_by_feature(latest_week_df, tables.profile()))
    return report_df.drop("max_psi", "n_drifted")


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values per week and feature to detect upstream issues."""
    tables = Tables(spark, data_dir)
    baseline_stats_df = describe(tables["baseline_rows"])
    return histograms.feature_health(
        baseline_stats_df, tables["batch_rows"], FEATURES, ["week"]
    )


def trailing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's PSI against the prior three to separate new from persistent drift."""
    tables = Tables(spark, data_dir)
    return trends.trailing_drift(tables["batch_rows"], tables.profile())


def rolling_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily PSI over a rolling seven-day window of transactions."""
    tables = Tables(spark, data_dir)
    return trends.rolling_daily_drift(tables["batch_rows"], tables.profile())


def drift_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's drift episodes, from one-week spikes to sustained shifts."""
    return trends.drift_episodes(Tables(spark, data_dir).weekly_psi())


def merchant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant with its own baseline to detect drift masked by aggregation."""
    tables = Tables(spark, data_dir)
    baseline_df, batch_df = (
        tables[name].filter(col("merchant_id").isNotNull())
        for name in ("baseline_rows", "batch_rows")
    )
    return segment_drift(baseline_df, batch_df, ["merchant_id"]).filter(
        col("n_baseline_rows") > 0
    )


def drift_root_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each drifted feature's PSI by merchant, channel, region and device."""
    tables = Tables(spark, data_dir)
    baseline_df = tables["baseline_rows"]
    batch_df = tables["batch_rows"]
    return diagnosis.drift_root_cause(baseline_df, batch_df, tables.profile())
