"""File stream reader and the base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from driftgauge.sources import files

FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    if not files.is_folder(spark, path):
        # The file stream source accepts a single file only as a glob pattern.
        folder, _, filename = path.rpartition("/")
        path = f"{folder or '.'}/{{{filename}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(path)


class ChangedInputError(ValueError):
    """Raised when a stream resumes with a baseline or model that does not match its saved state."""


class StreamJob(ABC):
    """Base class for a streaming query and the output table it maintains.

    ``fingerprints`` identify the inputs the job's state depends on, such as its baseline and model.
    They are stored next to the checkpoint, and resuming fails if they have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, **fingerprints: str) -> None:
        self._spark = spark
        self._folder = folder
        self._fingerprints = fingerprints

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        for name, fingerprint in self._fingerprints.items():
            self._require_unchanged(name, fingerprint)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self._folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the output."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _require_unchanged(self, name: str, fingerprint: str) -> None:
        prefix = f"{self._folder}/started_with/{name}="
        marker_paths = files.glob_paths(self._spark, f"{prefix}*")
        if not all(path.endswith(f"={fingerprint}") for path in marker_paths):
            raise ChangedInputError(
                f"The stream in {self._folder} was started with another {name}, and its state "
                "cannot be mixed with this one's. Give it a new folder."
            )
        files.create_marker_file(self._spark, prefix + fingerprint)
