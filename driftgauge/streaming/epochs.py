"""Streaming state stored in Parquet tables, partitioned by week and micro-batch.

Duplicates and labels can arrive arbitrarily late, so no watermark could evict a payment without
changing results. This state is kept in shared storage instead of a state store: it uses no
executor memory, and each micro-batch reads only the week partitions its rows could match.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftgauge.functions.weeks import week_index
from driftgauge.operators.volume import list_weeks
from driftgauge.session import materialize
from driftgauge.sources import files
from driftgauge.sources.storage import (
    conform_to_schema,
    empty_df,
    read_parquet,
    replace_partitions,
)


class MicroBatchTable:
    """A table partitioned by micro-batch ID (``epoch``) so that replays are idempotent.

    If a ``week`` column is given, it becomes the top-level partition. Reading selected weeks then
    avoids listing or opening files for other weeks, regardless of the table's history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, week: str = ""
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._week = week
        self._schema = f"{schema}, epoch bigint"

    def write(self, batch_df: DataFrame, epoch: int) -> DataFrame:
        """Write a micro-batch and return its rows, read back from storage."""
        output_df = conform_to_schema(
            batch_df.withColumn("epoch", lit(epoch)), self._schema
        )
        if not self._week:
            replace_partitions(output_df, self._folder, ["epoch"])
            return self._read([f"epoch={epoch}"])
        rebalanced_df = output_df.hint("rebalance", self._week)
        replace_partitions(rebalanced_df, self._folder, [self._week, "epoch"])
        return self._read([f"{self._week}=*/epoch={epoch}"])

    def read(self, weeks: Iterable[int] | None = None) -> DataFrame:
        """Read the given weeks (all by default), including the ``epoch`` column."""
        if weeks is None:
            return read_parquet(self._spark, self._folder, self._schema)
        return self._read(f"{self._week}={week}" for week in weeks)

    def _read(self, patterns: Iterable[str]) -> DataFrame:
        glob_results = (
            files.glob_paths(self._spark, f"{self._folder}/{pattern}")
            for pattern in patterns
        )
        paths = [path for matches in glob_results for path in matches]
        if not paths:
            return empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._folder)
        return conform_to_schema(reader.parquet(*paths), self._schema)


class StreamDeduplicator:
    """Deduplicates a stream by key, assuming that rows with the same key are identical.

    Duplicates share a timestamp, so only the matching ``time_week`` partitions are checked.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: str, time_column: str
    ) -> None:
        self._schema = schema
        self._key = key
        self._time = time_column
        self._table = MicroBatchTable(
            spark, folder, f"{schema}, time_week int", "time_week"
        )

    def add(self, batch_df: DataFrame, epoch: int) -> DataFrame:
        """Store and return the previously unseen rows of a micro-batch."""
        distinct_df = conform_to_schema(batch_df, self._schema).distinct()
        new_df = distinct_df.withColumn("time_week", week_index(self._time))
        if epoch > 0:
            new_df = materialize(new_df)
            existing_df = self.before(epoch, list_weeks(new_df, "time_week"))
            new_df = new_df.join(existing_df, self._key, "left_anti")
        return self._table.write(new_df, epoch)

    def before(self, epoch: int, weeks: Iterable[int]) -> DataFrame:
        """Return the rows in ``weeks`` written by micro-batches before ``epoch``."""
        return self._table.read(weeks).filter(col("epoch") < epoch)

    def read(self) -> DataFrame:
        """Return all deduplicated rows."""
        return self._table.read().drop("epoch", "time_week")
