"""The classifier interface used by the jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from driftgauge.functions.values import prediction
from driftgauge.operators.columns import require_columns


class Classifier(ABC):
    """A binary classifier that scores rows on the executors."""

    @property
    @abstractmethod
    def features(self) -> list[str]:
        """The model's input columns."""

    @property
    @abstractmethod
    def fingerprint(self) -> str:
        """A string that identifies this model and is stable across save and load."""

    @abstractmethod
    def save(self, path: str) -> None:
        """Write the model to a directory that must not already exist."""

    @abstractmethod
    def _add_score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the fraud probability to a DataFrame that has all feature columns."""

    def score(self, df: DataFrame, output_col: str = "model_score") -> DataFrame:
        """Add the fraud probability. Missing values are allowed; missing columns raise an error."""
        require_columns(df.columns, self.features, "The table to score")
        return self._add_score(df, output_col)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``model_score`` and the ``prediction`` column derived from it."""
        return self.score(df).withColumn("prediction", prediction("model_score"))
