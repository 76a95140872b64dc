"""Export tables and databases as fully quoted CSV, and restore tables from those exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockferry.runtime import run_concurrently
from stockferry.sources.databases import Database
from stockferry.sources.folders import GZIP_OPTIONS, VersionedFolder, resolve_read_paths

# Escape quotes by doubling them and preserve whitespace. By default Spark escapes with backslashes and trims on write.
DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Multiline CSV files are not splittable on read, so cap the number of records per file.
WRITE_OPTIONS = {**DIALECT, "quoteAll": True, "maxRecordsPerFile": 1_000_000}
READ_OPTIONS = {
    **DIALECT,
    "multiLine": True,
    "enforceSchema": False,
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def export_table(df: DataFrame, path: str, compress: bool = False) -> str:
    """Export `df` to `path`, replacing any previous export, and return the output directory."""
    writer = df.write.options(**WRITE_OPTIONS, **(GZIP_OPTIONS if compress else {}))
    return VersionedFolder(df.sparkSession, path).hand_over(writer.csv)


def restore_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the latest export at `path`. The round trip is lossless except that empty strings become null."""
    return (
        spark.read.options(**READ_OPTIONS)
        .schema(schema)
        .csv(resolve_read_paths(spark, path))
    )


def export_tables(
    database: Database, path: str, compress: bool = False
) -> dict[str, str]:
    """Export every table under `<path>/<database>/<table>` and return the output directories by table name."""

    def export(table: str) -> str:
        return export_table(
            database.read(table), f"{path}/{database.name}/{table}", compress
        )

    tables = database.table_names()
    return dict(
        zip(
            tables,
            run_concurrently(
                database.spark, [partial(export, table) for table in tables]
            ),
            strict=True,
        )
    )
