"""Access to the tables in a data directory and the derived inputs that most queries share."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from driftgauge.models.base import Classifier
from driftgauge.models.store import load_model
from driftgauge.operators.history import latest_runs
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import psi_by_feature
from driftgauge.streaming.base import read_stream


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored in ``data_dir`` as ``<name>.parquet`` files or directories."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return read_stream(self.spark, self.path(name), schema)

    def profile(self) -> Profile:
        """Fit the feature bins on ``baseline_rows``."""
        return Profile.fit(self["baseline_rows"])

    def model(self) -> Classifier:
        """Load the classifier from ``model_trees``."""
        return load_model(self.spark, self.path("model_trees"))

    def weekly_psi(self) -> DataFrame:
        """Compute histograms and PSI per week and feature of ``batch_rows``."""
        return psi_by_feature(self["batch_rows"], self.profile())

    def current_runs(self) -> DataFrame:
        """Return the latest run per deployment and week in ``run_history``."""
        return latest_runs(self["run_history"])
