"""Cluster runtime helpers: shared scratch storage, materialized intermediate results and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stockferry.errors import MigrationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_ACTIONS = 8
# Writer options for large tables sorted by id, which compress poorly with the default codec.
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd"}

Result = TypeVar("Result")

_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if context.master.split("[")[0] != "local":
            raise MigrationError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="stockferry-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so that later reads see the same rows even if executors are lost."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize `rows` like `pin`, but as Parquet, so later steps get column pruning and accurate size statistics.

    The table is deleted when the innermost active `Workspace` exits or, if there is none, when the application ends.
    `options` are passed to the Parquet writer.
    """
    return _materialize_in_workspace(_workspace.get(), rows, **options)


def _materialize_in_workspace(
    workspace: Workspace | None, rows: DataFrame, **options: str
) -> DataFrame:
    if workspace:
        return workspace.stash(rows, **options)
    path = new_scratch_path(rows.sparkSession, "stash")
    file_system, hadoop_path = locate(rows.sparkSession, path)
    table = _write_and_read_back(rows, path, **options)
    file_system.deleteOnExit(hadoop_path)
    return table


def _write_and_read_back(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Workspace:
    """Context manager that stores materialized tables in its own temporary directory and deletes it on exit.

    Unless the session already configures it, eager shuffle file cleanup is enabled within the block. Otherwise each
    action's shuffle files would stay on the executors until the next garbage collection, even though the materialized
    table makes them redundant.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = new_scratch_path(spark, "work")
        self._outer = _workspace.get()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        _workspace.set(self)
        self._sets_cleanup = self.spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
        if self._sets_cleanup:
            self.spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        _workspace.set(self._outer)
        if self._sets_cleanup:
            self.spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
        self._delete(self._folder)

    def new_path(self) -> str:
        """Return a unique path within the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stash(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows` as a Parquet table in this workspace."""
        path = self.new_path()
        table = _write_and_read_back(rows, path, **options)
        self._paths[table] = path
        return table

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the enclosing scope, so that the result outlives this workspace."""
        return _materialize_in_workspace(self._outer, rows)

    def release(self, *tables: DataFrame) -> None:
        """Delete the given materialized tables to free their storage before the workspace exits."""
        for table in tables:
            self._delete(self._paths.pop(table))

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = locate(self.spark, path)
        file_system.delete(hadoop_path, True)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without reading any data."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the size above which Spark always splits a file across multiple tasks."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    Results are returned in input order. If one action fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
