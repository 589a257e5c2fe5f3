"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, when

PARQUET_MAGIC = "PAR1"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_partition_numbers(
    spark: SparkSession, folder: str, column: str, holding: str = ""
) -> list[int]:
    """List N for each ``column=N`` partition, optionally only those with the file ``holding``."""
    suffix = f"/{holding}" if holding else ""
    pattern = re.compile(rf"/{column}=(\d+){re.escape(suffix)}$")
    matches = map(pattern.search, glob_paths(spark, f"{folder}/{column}=*{suffix}"))
    return sorted(int(match[1]) for match in matches if match)


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return the first line of each non-empty file by path, or ``PAR1`` for a Parquet file.

    Files are read on the executors and may be compressed. Each split gets its own partition, so
    the first row of a partition at file offset 0 is that file's first line.
    """
    if not paths:
        return {}
    session = spark.newSession()
    split_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    row_number = monotonically_increasing_id() % (1 << 33)
    line = when(col("value").startswith(PARQUET_MAGIC), PARQUET_MAGIC).otherwise(
        col("value")
    )
    first_lines_df = (
        session.read.option("recursiveFileLookup", True)
        .text(list(paths))
        .select(
            "_metadata.file_path",
            line,
            (col("_metadata.file_block_start") + row_number),
        )
        .toDF("path", "line", "place")
        .filter(col("place") == 0)
    )
    lines = {
        _normalize_uri(unquote(row.path)): row.line for row in first_lines_df.collect()
    }
    return {
        path: lines[_normalize_uri(path)]
        for path in paths
        if _normalize_uri(path) in lines
    }


def _normalize_uri(uri: str) -> str:
    return uri.replace(":///", ":/")


def _resolve(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
