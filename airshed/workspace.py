"""Shared storage for intermediate results, and small helpers for running a job's actions.

Everything is stored under the folder configured in `spark.checkpoint.dir`, so no result depends
on an executor's local disk.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="airshed-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared folder for one run of `job_name`."""
    folder = f"{get_shared_folder(spark)}/airshed/{job_name}-{uuid.uuid4().hex}"
    logger.info("The outputs of this run go to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate the lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob, on any file system accessible to the session."""
    file_system, glob = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    )


def ensure_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist, and return its fully qualified URI."""
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    return file_system.makeQualified(path).toString()


def hadoop_path(spark: SparkSession, uri: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a URI. PySpark has no public API for either."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
