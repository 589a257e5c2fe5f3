"""Spark session setup and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from driftgauge.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# A job plans dozens of similar queries. Disabling artifact isolation and enlarging the codegen
# cache lets those queries, and all micro-batches of a stream, reuse compiled code.
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session. Set master, memory and shuffle partitions in ``settings`` or spark-submit."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("driftgauge").config(map=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temp dir."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="driftgauge-")
    sc.setCheckpointDir(folder)
    return folder


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory for a single run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared directory for checkpoints unless a checkpoint directory is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to avoid recomputation. The checkpoint survives executor loss."""
    enable_checkpoints(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent DataFrames concurrently."""
    return run_in_parallel(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def stage(frame: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column pruning on wide DataFrames.

    The staged files are deleted when the application exits.
    """
    path = new_workspace_path(frame.sparkSession, "staged")
    frame.write.parquet(path)
    files.remove_at_exit(frame.sparkSession, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise use at most half of them."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 2 * scan.rdd.getNumPartitions() <= parallelism
        else scan
    )


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in threads so their Spark jobs overlap, and return the results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
