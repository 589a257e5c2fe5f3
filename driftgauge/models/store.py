"""Versioned model storage, with a promotion log that tracks the active version."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import max_by

from driftgauge.models.base import Classifier
from driftgauge.models.boosting import BoostedClassifier
from driftgauge.models.trees import TreeEnsemble
from driftgauge.sources import files
from driftgauge.sources.storage import AppendOnlyTable, single_row_df


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a saved classifier, a Parquet tree table, or a model store's active version."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no model at {path}")
    if files.list_partition_numbers(spark, path, "version"):
        return ModelStore(spark, path).load()
    if any(files.exists(spark, f"{path}/{subdir}") for subdir in ("trees", "stages")):
        return BoostedClassifier.load(path)
    return TreeEnsemble(spark.read.parquet(path))


class ModelStore:
    """A store of immutable model versions. Promotion only updates the active version pointer."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark, self._folder = spark, base_path
        self._promotions = AppendOnlyTable(
            spark, f"{base_path}/promotions", "version int"
        )

    def path(self, version: int | None = None) -> str:
        """Return the path of a version, defaulting to the active one."""
        version = self.in_service() if version is None else version
        if version is None:
            raise FileNotFoundError(f"No model is in service under {self._folder}")
        return f"{self._folder}/version={version}"

    def save(self, model: Classifier) -> int:
        """Save a model as the next version without promoting it."""
        version = (
            max(
                files.list_partition_numbers(self._spark, self._folder, "version"),
                default=0,
            )
            + 1
        )
        model.save(self.path(version))
        return version

    def promote(self, version: int) -> None:
        """Make a saved version the active one."""
        self._promotions.append(single_row_df(self._spark, version=version))

    def in_service(self) -> int | None:
        """Return the most recently promoted version, or None if none has been promoted."""
        return self._promotions.read().agg(max_by("version", "commit")).first()[0]

    def load(self, version: int | None = None) -> Classifier:
        """Load a version, defaulting to the active one."""
        return load_model(self._spark, self.path(version))
