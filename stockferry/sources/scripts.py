"""Write and parse change sets as scripts of single-line INSERT statements, to be reviewed and run on the target."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.functions.literals import (
    SQL_LITERAL_PATTERN,
    is_null_literal,
    parse_sql_literal,
    to_sql_literal,
)
from stockferry.functions.text import lower_case, strip
from stockferry.runtime import pin
from stockferry.sources.folders import GZIP_OPTIONS, VersionedFolder, resolve_read_paths
from stockferry.sources.tables import FileTable, save_table

UNREADABLE, BAD_COLUMN, BAD_VALUE = REASONS = ("unreadable", "bad_column", "bad_value")


def insert_statement(
    table: str, schema: StructType, column_names: Sequence[str] | None = None
) -> Column:
    """Build each row's INSERT statement for `column_names`, which defaults to all columns in `schema`."""
    column_names = column_names or schema.names
    values = F.concat_ws(
        ",", *(to_sql_literal(name, schema[name].dataType) for name in column_names)
    )
    return F.concat(
        F.lit(f"insert into {table}({','.join(column_names)}) values ("),
        values,
        F.lit(");"),
    )


def target_insert_statement(table: str, schema: StructType) -> Column:
    """Build a target table's INSERT statement: `id` omitted, `version` first, other columns in alphabetical order."""
    return insert_statement(
        table, schema, ["version", *sorted(set(schema.names) - {"id", "version"})]
    )


def write_script(
    df: DataFrame, statement: Column | str, path: str, compress: bool = False
) -> str:
    """Write one statement per row, replacing any existing script at `path`, and return the output directory."""
    writer = df.select(statement).write.options(**(GZIP_OPTIONS if compress else {}))
    return VersionedFolder(df.sparkSession, path).hand_over(writer.text)


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the script file or directory at `path` into the `value` column."""
    return spark.read.text(resolve_read_paths(spark, path))


def parse_insert_statements(
    lines_df: DataFrame, table: str, schema: StructType
) -> DataFrame:
    """Parse the INSERT statements in the `value` column into rows, skipping blank lines.

    A statement may list any subset of the table's columns in any order; omitted columns are null. Valid statements
    produce a `row` struct. Invalid ones produce the original `statement` and a rejection `reason`.
    """
    literal_pattern = rf"\s*+{SQL_LITERAL_PATTERN}\s*+"
    prefix_pattern = (
        rf"(?i)\A\s*insert\s+into\s+{re.escape(table)}\s*\(([\w\s,]++)\)\s*values\s*\("
    )
    statement_pattern = (
        rf"{prefix_pattern}({literal_pattern}(?:,{literal_pattern})*+)\)\s*;\s*\z"
    )
    column_list = lower_case(F.regexp_extract("value", prefix_pattern, 1))
    literals = F.regexp_extract_all(
        F.regexp_extract("value", statement_pattern, 2), F.lit(SQL_LITERAL_PATTERN), 0
    )
    tokenized_df = lines_df.filter(strip("value") != "").select(
        "*",
        F.split(F.regexp_replace(column_list, r"\s", ""), ",").alias("names"),
        literals.alias("literals"),
    )

    def get_literal(name: str) -> Column:
        return F.get(
            "literals", F.array_position("names", name.lower()).cast("int") - 1
        )

    values = (
        parse_sql_literal(get_literal(field.name), field.dataType).alias(field.name)
        for field in schema
    )
    parse_failures = (
        F.col("row")[name].isNull() & ~is_null_literal(get_literal(name))
        for name in schema.names
    )
    known_columns = F.array_intersect(
        "names", F.lit([name.lower() for name in schema.names])
    )
    reason = (
        F.when(F.size("literals") != F.size("names"), UNREADABLE)
        .when(F.size(known_columns) != F.size("names"), BAD_COLUMN)
        .when(F.array_contains(F.array(*parse_failures), True), BAD_VALUE)
    )
    validated_df = tokenized_df.withColumn("row", F.struct(*values)).withColumn(
        "reason", reason
    )
    is_valid = F.col("reason").isNull()
    output_columns = {
        "row": F.when(is_valid, F.col("row")),
        "statement": F.when(~is_valid, F.col("value")),
    }
    return validated_df.withColumns(output_columns).select(
        *lines_df.drop("value").columns, *output_columns, "reason"
    )


def apply_script(
    path: str, table_name: str, table: FileTable, quarantine_path: str
) -> DataFrame:
    """Append the rows inserted by the script files at `path` to `table`, and quarantine invalid statements.

    Returns the rejected statements with their reasons. The table is left unchanged if no statement is valid.
    """
    parsed_df = pin(
        parse_insert_statements(
            read_script(table.spark, path), table_name, table.schema
        )
    )
    rejected_df = save_table(
        parsed_df.filter(F.col("reason").isNotNull()).drop("row"), quarantine_path
    )
    valid_df = parsed_df.filter(F.col("reason").isNull()).select("row.*")
    if not valid_df.isEmpty():
        table.append(valid_df)
    return rejected_df
