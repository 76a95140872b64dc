"""Resolve command-line names and paths to jobs, databases and stock sheets."""

from __future__ import annotations

import inspect
import json
from collections.abc import Callable, Mapping
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockferry.errors import MigrationError
from stockferry.schemas import TARGET_SCHEMAS
from stockferry.sources.databases import Database, ParquetDatabase
from stockferry.sources.jdbc import JdbcDatabase
from stockferry.sources.legacy import LegacySource
from stockferry.sources.sheets import read_sheets, quarantine_malformed_lines
from stockferry.sources.targets import FileTarget, JdbcTarget, Target

_JOB_PACKAGES = (
    "migration",
    "sources",
    "audit",
    "maintenance",
    "reports",
    "matching",
    "models",
    "plans",
)


def discover_snapshot_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs that run on a snapshot directory, keyed by name."""
    modules = (
        import_module(f"stockferry.{package}.queries") for package in _JOB_PACKAGES
    )
    functions = (
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        name: job
        for name, job in functions
        if "data_dir" in inspect.signature(job).parameters
    }


def open_database(spark: SparkSession, location: str) -> Database:
    """Open a JDBC database if `location` is a .json connection file, otherwise a Parquet directory.

    Reading connection settings from a file keeps passwords off the command line.
    """
    if location.endswith(".json"):
        return JdbcDatabase(
            spark, **json.loads(Path(location).read_text(encoding="utf-8"))
        )
    return ParquetDatabase(spark, location.rstrip("/").rpartition("/")[2], location)


def open_source(spark: SparkSession, location: str) -> LegacySource:
    """Open the legacy database at `location`."""
    return LegacySource(open_database(spark, location))


def open_target(
    spark: SparkSession,
    location: str,
    schemas: Mapping[str, StructType] = TARGET_SCHEMAS,
) -> Target:
    """Open the JDBC or file-based target at `location`."""
    database = open_database(spark, location)
    return (
        JdbcTarget(database, schemas)
        if isinstance(database, JdbcDatabase)
        else FileTarget.over(database, schemas)
    )


def open_file_target(spark: SparkSession, location: str) -> FileTarget:
    """Open the target at `location` for a job that rewrites tables, raising if it is not file-based."""
    target = open_target(spark, location)
    if not isinstance(target, FileTarget):
        raise MigrationError("this job rewrites tables, so its target must be a folder")
    return target


def open_source_or_target(
    spark: SparkSession, source: str | None, target: str | None
) -> Database:
    """Open either the source or the target database. Exactly one must be specified."""
    if (source is None) == (target is None):
        raise MigrationError("give either --source or --target")
    return open_database(spark, source) if source else open_target(spark, target)


def open_sheets(
    spark: SparkSession, path: str | None, quarantine_dir: str
) -> DataFrame | None:
    """Read the stock sheets at `path`, quarantining malformed lines. Return None if no path is given."""
    return (
        quarantine_malformed_lines(read_sheets(spark, path), quarantine_dir)
        if path
        else None
    )
