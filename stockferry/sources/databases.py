"""Database abstraction over a Parquet directory, a catalog namespace or a database server (see `jdbc`)."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockferry.runtime import stash
from stockferry.sources.folders import list_names

_SUFFIX = ".parquet"


class Database(ABC):
    """Base class for a named set of tables that can be listed, read and queried."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the names of the tables currently in the database."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return all rows of a table."""

    def stable(self) -> Database:
        """Return a view of this database that is cheap to re-read and provides repeatable reads."""
        return self

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query against the tables without modifying session views of the same name."""
        tokens = set(re.findall(r"\w+", sql.lower()))
        tables = [table for table in self.table_names() if table.lower() in tokens]
        statement = sql.strip().rstrip(";")
        if not tables:
            return self.spark.sql(statement)
        table_dfs = {
            f"table{index}": self.read(table) for index, table in enumerate(tables)
        }
        ctes = ", ".join(
            f"`{table}` AS (SELECT * FROM {{{placeholder}}})"
            for table, placeholder in zip(tables, table_dfs)
        )
        escaped_sql = statement.replace("{", "{{").replace("}", "}}")
        return self.spark.sql(f"WITH {ctes} (\n{escaped_sql}\n)", **table_dfs)


class ParquetDatabase(Database):
    """Database backed by the `<table>.parquet` files or directories under `path` whose names start with `prefix`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schemas: Mapping[str, StructType] | None = None,
        prefix: str = "",
    ):
        super().__init__(spark, name)
        self.path = path.rstrip("/")
        self._schemas = schemas or {}
        self._prefix = prefix

    def table_names(self) -> list[str]:
        file_names = (
            name for name in list_names(self.spark, self.path) if name.endswith(_SUFFIX)
        )
        return [
            name.removesuffix(_SUFFIX)
            for name in file_names
            if name.startswith(self._prefix)
        ]

    def read(self, table: str) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schemas[table])
            if table in self._schemas
            else self.spark.read
        )
        return reader.parquet(self._location(table))

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table from `df`. Fails if the table already exists."""
        df.write.parquet(self._location(table))

    def _location(self, table: str) -> str:
        return f"{self.path}/{table}{_SUFFIX}"


class CatalogDatabase(Database):
    """Database backed by the namespace `name` in the session catalog."""

    def table_names(self) -> list[str]:
        return sorted(
            table.name
            for table in self.spark.catalog.listTables(self.name)
            if table.namespace
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.name}.`{table}`")


class StagedDatabase(Database):
    """Stages each table of a live database in the shared scratch directory on first read, one table at a time."""

    def __init__(self, live_database: Database):
        super().__init__(live_database.spark, live_database.name)
        self._live = live_database
        self._copies: dict[str, DataFrame] = {}
        self._copying = Lock()

    def table_names(self) -> list[str]:
        return self._live.table_names()

    def read(self, table: str) -> DataFrame:
        with self._copying:
            if table.lower() not in self._copies:
                self._copies[table.lower()] = stash(self._live.read(table))
        return self._copies[table.lower()]
