"""The layout of a deployment's output folder, shared by all jobs."""

from pyspark.sql import DataFrame, SparkSession

from driftgauge.models.base import Classifier
from driftgauge.models.store import ModelStore, load_model
from driftgauge.sources.alert_log import AlertLog
from driftgauge.sources.baselines import Baseline, BaselineStore, BaselineTable
from driftgauge.sources.storage import KeyedTable, read_back
from driftgauge.sources.tracking import RunTracker

_RESULT_SCHEMA = """week int, n_rows bigint, n_usable bigint, f1 double, pr_auc double, max_psi double,
    n_drifted bigint, alert_status string, backfilled boolean"""

# Reports are tiny, so file creation dominates the write time.
_N_REPORT_WRITERS = 8


class DeploymentOutputs:
    """The output paths, tables and stores of one deployment."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.drift_reports = f"{folder}/drift_reports"
        self.test_reports = f"{folder}/test_reports"
        self.model_reviews = f"{folder}/models/reviews"
        self.results = KeyedTable(spark, f"{folder}/results", _RESULT_SCHEMA, ["week"])
        self.alert_log = AlertLog(spark, f"{folder}/alert_log")
        self.runs = RunTracker(spark, f"{folder}/runs")
        self.models = ModelStore(spark, f"{folder}/models")
        self.baselines = BaselineStore(spark, f"{folder}/baselines")

    def baseline(self, path: str | None = None) -> Baseline:
        """Load the baseline table at ``path``, defaulting to the active baseline version."""
        return BaselineTable(self.spark, path) if path else self.baselines.load()

    def model(self, path: str | None = None) -> tuple[str, Classifier]:
        """Return ``(run-tracking label, model)`` for the model at ``path`` or the active model."""
        if path:
            return path, load_model(self.spark, path)
        version = self.models.in_service()
        return str(version), self.models.load(version)

    def write_drift_reports(
        self, report: DataFrame, only_these: bool = False
    ) -> DataFrame:
        """Overwrite the PSI report for each week in ``report``, and read all reports back.

        Partitions for other weeks are preserved unless ``only_these`` is set.
        """
        return _write_reports(report, self.drift_reports, "psi_rank", only_these)

    def write_test_reports(
        self, test_results: DataFrame, only_these: bool = False
    ) -> DataFrame:
        """Write drift test results with the same semantics as :meth:`write_drift_reports`."""
        return _write_reports(test_results, self.test_reports, "feature", only_these)


def _write_reports(
    df: DataFrame, path: str, sort_column: str, only_these: bool
) -> DataFrame:
    partitioned_df = df.repartition(_N_REPORT_WRITERS, "week").sortWithinPartitions(
        "week", sort_column
    )
    writer = partitioned_df.write.option(
        "partitionOverwriteMode", "static" if only_these else "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy="week")
    return read_back(df, path)
