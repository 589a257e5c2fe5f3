"""Retry-safe writes on plain Parquet and CSV. Assumes one writer per table at a time."""

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lit, rank
from pyspark.sql.types import StructType

from driftgauge.operators.columns import quoted
from driftgauge.sources import files

# Marker file that Spark creates in the output directory when a write completes.
_COMPLETE = "_SUCCESS"
_MARK_COMPLETE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

ISO_TIMESTAMPS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {"header": "true", **ISO_TIMESTAMPS}

# A KeyedTable commit whose number is a multiple of this is a full snapshot of the buckets it writes.
SNAPSHOT_INTERVAL = 16


def single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame with the given column values."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(single_row_df(spark), schema).limit(0)


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with null."""
    existing_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in StructType.fromDDL(schema)
        )
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return empty_df(spark, schema)
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema)


def read_back(written_df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema and column order of ``written_df``."""
    return (
        written_df.sparkSession.read.schema(written_df.schema)
        .parquet(path)
        .select(written_df.columns)
    )


def replace_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the table ``name`` in a job's output directory and read it back."""
    rows.write.parquet(f"{folder}/{name}", mode="overwrite")
    return read_back(rows, f"{folder}/{name}")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.options(partitionOverwriteMode="dynamic", header=True)
    writer.save(path, file_format, "overwrite", list(partition_by))


def export_csv(
    rows: DataFrame, folder: str, name: str, order: Sequence[str]
) -> DataFrame:
    """Overwrite the CSV export ``name``, sorted and with headers, and read it back."""
    path = f"{folder}/{name}.csv"
    rows.orderBy(*order).write.options(**_CSV_OPTIONS).csv(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).options(**_CSV_OPTIONS).csv(path)


def export_json_lines(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the JSON Lines export ``name`` and read it back."""
    path = f"{folder}/{name}.jsonl"
    rows.write.options(**ISO_TIMESTAMPS).json(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).options(**ISO_TIMESTAMPS).json(path)
    )


class AppendOnlyTable:
    """An append-only table. Each write is a numbered commit directory, hidden until complete."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def commits(self) -> list[int]:
        """Return the completed commit numbers in ascending order."""
        return files.list_partition_numbers(
            self._spark, self._folder, "commit", holding=_COMPLETE
        )

    def next_commit(self) -> int:
        """Return the next commit number. Numbers of incomplete writes are not reused."""
        return (
            max(
                files.list_partition_numbers(self._spark, self._folder, "commit"),
                default=0,
            )
            + 1
        )

    def append(
        self, rows: DataFrame, partition_by: Sequence[str] = (), step: int = 1
    ) -> int:
        """Append rows and return their commit number, which is the next multiple of ``step``."""
        commit = -(-self.next_commit() // step) * step
        writer = conform_to_schema(rows, self._schema).write.options(**_MARK_COMPLETE)
        writer.parquet(self._path(commit), partitionBy=list(partition_by))
        return commit

    def read(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (default: all completed commits), with a ``commit`` column."""
        selected_commits = self.commits() if commits is None else commits
        return self.read_folders([self._path(commit) for commit in selected_commits])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given commit directories, or partition directories within them."""
        schema = f"{self._schema}, commit int"
        if not paths:
            return empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        return conform_to_schema(reader.parquet(*paths), schema)

    def _path(self, commit: int) -> str:
        return f"{self._folder}/commit={commit}"


class KeyedTable:
    """A merge-on-read table in which upserting a key replaces all existing rows for that key.

    An upsert appends only its own rows and never modifies existing files, so an interrupted write
    leaves the previous state readable. Reads keep the latest rows per key, ranked by the ``order``
    columns, if any, then by commit. Periodic snapshots keep this merge cheap.

    Tables that grow with the data define a ``bucket``, a non-negative integer that never changes
    for a key. Buckets can be read independently, and a snapshot rewrites only changed buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        bucket: Column | None = None,
    ) -> None:
        self._spark, self._folder = spark, folder
        self._schema = schema
        self._keys = keys
        self._order = order
        self._bucket = bucket
        self._partitions = [] if bucket is None else ["bucket"]
        self._journal = AppendOnlyTable(
            spark, folder, schema + ", bucket int" * len(self._partitions)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert rows. The input must not contain multiple versions of the same key."""
        commit = self._journal.next_commit()
        rows = conform_to_schema(rows, self._schema)
        if self._partitions:
            rows = rows.withColumn("bucket", self._bucket)
        if commit % SNAPSHOT_INTERVAL == 0:
            paths_by_bucket = self._live_folders()
            affected_buckets = self.buckets_of(rows)
            paths_to_compact = [
                path
                for b, paths in paths_by_bucket.items()
                if b in affected_buckets or paths[1:]
                for path in paths
            ]
            updates = rows.withColumn("commit", lit(commit))
            rows = self._newest(
                updates.unionByName(self._journal.read_folders(paths_to_compact))
            )
        if self._partitions:
            rows = rows.hint("rebalance", "bucket")
        self._journal.append(rows, self._partitions)

    def replace(self, rows: DataFrame) -> None:
        """Replace the entire contents of an unbucketed table with ``rows``."""
        if self._partitions:
            raise ValueError("A table with buckets can only be upserted.")
        self._journal.append(rows, step=SNAPSHOT_INTERVAL)

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct buckets for the keys in ``rows``."""
        if not self._partitions:
            return [0]
        return rows.agg(collect_set(self._bucket)).first()[0]

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets (default: all buckets)."""
        paths_by_bucket = self._live_folders()
        path_groups = [
            paths
            for bucket, paths in paths_by_bucket.items()
            if buckets is None or bucket in buckets
        ]
        versions = self._journal.read_folders(
            [path for paths in path_groups for path in paths]
        )
        current_rows = (
            self._newest(versions)
            if any(paths[1:] for paths in path_groups)
            else versions
        )
        return current_rows.drop("commit", *self._partitions)

    def _live_folders(self) -> dict[int, list[str]]:
        """Return each bucket's committed directories, starting from its latest snapshot."""
        pattern = f"{self._folder}/commit=*" + "/bucket=*" * len(self._partitions)
        partitions = []
        for path in files.glob_paths(self._spark, pattern):
            partition_values = re.search(
                r"/commit=(\d+)(?:/bucket=(\d+))?$", path
            ).groups("0")
            partitions.append((*map(int, partition_values), path))
        completed_commits = set(self._journal.commits())
        paths_by_bucket = defaultdict(list)
        for commit, bucket, path in sorted(partitions):
            if commit in completed_commits:
                paths_by_bucket[bucket] = (
                    [*paths_by_bucket[bucket], path]
                    if commit % SNAPSHOT_INTERVAL
                    else [path]
                )
        return paths_by_bucket

    def _newest(self, versions: DataFrame) -> DataFrame:
        sort_columns = map(desc, [*self._order, "commit"])
        recency_window = Window.partitionBy(*self._keys).orderBy(*sort_columns)
        ranked = versions.withColumn("recency", rank().over(recency_window))
        return ranked.filter(col("recency") == 1).drop("recency", "commit")
