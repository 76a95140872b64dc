"""Migration targets: a directory of Parquet tables or a relational database."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.functions.text import strip
from stockferry.operators.lookups import attach_parent_id
from stockferry.operators.shaping import conform_to_schema
from stockferry.runtime import COMPRESSED_PARQUET_OPTIONS, pin
from stockferry.schemas import INVENTORY, TARGET_SCHEMAS, TEXT, columns
from stockferry.sources.databases import Database, ParquetDatabase
from stockferry.sources.jdbc import JdbcDatabase
from stockferry.sources.tables import FileTable


class Target(Database):
    """Base class for access to the ten target tables. Appends are atomic, and only one job may write at a time."""

    numbers_own_rows = False

    def __init__(self, spark: SparkSession, schemas: Mapping[str, StructType]):
        super().__init__(spark, "target")
        self.schemas = schemas

    def table_names(self) -> list[str]:
        return list(self.schemas)

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""

    @abstractmethod
    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append `df`, which must include all table columns, and return a materialized copy independent of its lineage."""

    def last_id(self, table: str) -> int:
        """Return the maximum id in a table, or 0 if it is empty."""
        return get_max_id(self.read(table))

    def read_where(self, table: str, condition: Column) -> DataFrame:
        """Read the rows matching `condition`, which may be pushed down and so must not be stricter under any collation."""
        return self.read(table).filter(condition)

    def stocked(self) -> DataFrame:
        """Return each stocked `product_id` with the `id` of every inventory row that holds its stock."""
        return self.read(INVENTORY).select("id", "product_id")

    def compact(self, table: str, key: str) -> None:
        """Compact a frequently appended table for efficient reads by `key`. A no-op for targets that do not need it."""


def get_max_id(df: DataFrame) -> int:
    """Return the maximum `id`, or 0 if `df` is empty."""
    max_row = df.select("id").orderBy(F.desc("id")).first()
    return max_row.id if max_row else 0


class FileTarget(Target):
    """Target that stores each table as a `FileTable` under `path`. `seeds` supply the tables' initial rows.

    `merged_spellings` lists the whitespace-padded item numbers whose stock was merged into the trimmed number's row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, StructType] = TARGET_SCHEMAS,
        seeds: Mapping[str, Callable[[], DataFrame]] | None = None,
    ):
        super().__init__(spark, schemas)
        self.path = path.rstrip("/")
        self.merged_spellings = FileTable(
            spark, f"{self.path}/merged_spellings", columns(product_id=TEXT)
        )
        self._tables = {
            name: FileTable(
                spark,
                f"{self.path}/{name}",
                schema,
                (seeds or {}).get(name),
                COMPRESSED_PARQUET_OPTIONS,
            )
            for name, schema in schemas.items()
        }
        self._last_ids: dict[str, int] = {}

    @classmethod
    def over(
        cls,
        database: ParquetDatabase,
        schemas: Mapping[str, StructType] = TARGET_SCHEMAS,
    ) -> FileTarget:
        """Create a target that is seeded from the database's Parquet tables and writes changes to sibling directories."""
        seeds = {
            table: partial(database.read, table) for table in database.table_names()
        }
        return cls(database.spark, database.path, schemas, seeds)

    def table(self, name: str) -> FileTable:
        """Return the underlying `FileTable`, for jobs that overwrite it."""
        return self._tables[name]

    def read(self, table: str) -> DataFrame:
        return self.table(table).read()

    def append(self, table: str, df: DataFrame) -> DataFrame:
        return self.table(table).append(df)

    def last_id(self, table: str) -> int:
        # Filter on the previous high-water mark so the scan can skip all older files.
        df = self.read(table)
        previous_max_id = self._last_ids.get(table)
        new_max_id = (
            get_max_id(df.filter(F.col("id") >= previous_max_id))
            if previous_max_id
            else 0
        )
        self._last_ids[table] = new_max_id or get_max_id(df)
        return self._last_ids[table]

    def stocked(self) -> DataFrame:
        inventory_df = super().stocked()
        merged_df = attach_parent_id(
            self.merged_spellings.read(),
            strip("product_id"),
            inventory_df,
            "product_id",
            "id",
        )
        return inventory_df.unionByName(merged_df.filter(F.col("id").isNotNull()))

    def compact(self, table: str, key: str) -> None:
        self.table(table).compact(key)


class JdbcTarget(Target):
    """JDBC target with database-generated ids. The ids passed to `append` only determine the insertion order."""

    numbers_own_rows = True

    def __init__(
        self, database: JdbcDatabase, schemas: Mapping[str, StructType] = TARGET_SCHEMAS
    ):
        super().__init__(database.spark, schemas)
        self.database = database

    def read(self, table: str) -> DataFrame:
        schema = self.schemas[table]
        return conform_to_schema(
            self.database.read(table).select(*schema.names), schema
        )

    def read_where(self, table: str, condition: Column) -> DataFrame:
        return conform_to_schema(
            self.database.read(table, preselect=condition), self.schemas[table]
        ).filter(condition)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        column_names = self.schemas[table].names
        df = pin(df)
        self.database.append(
            table,
            df.select(*column_names),
            order="id" if "id" in column_names else None,
        )
        return df.drop("id")

    def last_id(self, table: str) -> int:
        return self.database.highest(table, "id") or 0
