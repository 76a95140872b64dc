"""Test helpers for building small tables and comparing results against reference SQL."""

import os
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from stockferry.operators.skew import HOT_KEY_SETTING
from stockferry.schemas import OPTIONAL_SNAPSHOT_SCHEMAS, SNAPSHOT_SCHEMAS

PRIOR_RUN_TIME = datetime(2023, 3, 6, 21, 10)
COLUMN_DEFAULTS = {
    "version": 0,
    "date_created": PRIOR_RUN_TIME,
    "last_updated": PRIOR_RUN_TIME,
    "file_name": "a.csv",
    "file_time": PRIOR_RUN_TIME,
}
DEFAULT_MEMBERS = [
    {"id": 1, "kind": "unit", "code": "none", "name": "none"},
    {"id": 2, "kind": "category", "code": "none", "name": "None"},
]

# Simulate large inputs on small data: disable automatic broadcast joins and partition coalescing, and lower the hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "6",
    HOT_KEY_SETTING: "2",
}


def create_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns use COLUMN_DEFAULTS or null."""

    def to_record(row):
        record = {
            **COLUMN_DEFAULTS,
            **(row if isinstance(row, dict) else dict(zip(schema.names, row))),
        }
        decimal_columns = [
            field.name for field in schema if isinstance(field.dataType, DecimalType)
        ]
        return record | {
            name: Decimal(str(record[name]))
            for name in decimal_columns
            if record.get(name) is not None
        }

    return pa.Table.from_pylist(
        [to_record(row) for row in rows], to_arrow_schema(schema)
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_snapshot(path, **tables):
    """Write a snapshot directory. Omitted required tables are empty, except `new_lookup`, which gets DEFAULT_MEMBERS."""
    Path(path).mkdir(parents=True, exist_ok=True)
    tables = {"new_lookup": DEFAULT_MEMBERS, **tables}
    optional_schemas = {
        name: schema
        for name, schema in OPTIONAL_SNAPSHOT_SCHEMAS.items()
        if name in tables
    }
    for name, schema in (SNAPSHOT_SCHEMAS | optional_schemas).items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), f"{path}/{name}.parquet"
        )
    return str(path)


def to_multiset(df, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        if file.stem in SNAPSHOT_SCHEMAS | OPTIONAL_SNAPSHOT_SCHEMAS:
            connection.read_parquet(
                f"{file}/*.parquet" if file.is_dir() else str(file)
            ).create_view(file.stem)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as the DuckDB query. Floats are compared approximately."""
    connection = connect_duckdb(data_dir)
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    expected_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sorted(expected.fetchall(), key=repr)
    ]
    assert sorted(actual.fetchall(), key=repr) == expected_rows
