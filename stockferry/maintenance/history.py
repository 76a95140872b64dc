"""Track the history of producer details as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.clock import run_timestamp
from stockferry.functions.text import strip
from stockferry.maintenance.merging import differs_from
from stockferry.operators.joins import lookup_join, find_missing_rows
from stockferry.operators.shaping import conform_to_schema
from stockferry.plans.parties import producer_detail_columns
from stockferry.schemas import INTEGER, TIMESTAMP, ORDINAL, TEXT, columns
from stockferry.sources.tables import FileTable

HISTORY_SCHEMA = columns(
    id=INTEGER,
    revision=ORDINAL,
    name=TEXT,
    address=TEXT,
    contact_info=TEXT,
    description=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def record_producer_changes(
    legacy_producers: DataFrame,
    target_producers: DataFrame,
    path: str,
    run_time: datetime,
) -> DataFrame:
    """Update the history table at `path` from `legacy_producers` and return it.

    Rows of `target_producers` with no history are inserted as revision 1. When the latest legacy record with the same
    name has different details, the current revision is closed at `run_time` and a new one is opened.
    """
    table = FileTable(legacy_producers.sparkSession, path, HISTORY_SCHEMA)
    history = table.read()
    first_revision = {"revision": F.lit(1), "valid_from": F.col("date_created")}
    history = history.unionByName(
        conform_to_schema(
            find_missing_rows(target_producers, "id", history, "id"),
            HISTORY_SCHEMA,
            first_revision,
        )
    )

    detail_columns = producer_detail_columns()
    latest_details = (
        legacy_producers.withColumns(detail_columns)
        .groupBy(strip("producer_name").alias("key"))
        .agg(F.max_by(F.struct(*detail_columns), "id").alias("source"))
    )
    source_values = {name: F.col("source")[name] for name in detail_columns}
    is_superseded = (
        F.col("valid_to").isNull()
        & F.col("source").isNotNull()
        & differs_from(source_values)
    )

    now = run_timestamp(run_time)
    existing_row = F.struct(*HISTORY_SCHEMA.names)
    updates = {**source_values, "revision": F.col("revision") + 1, "valid_from": now}
    new_row = F.struct(
        *(updates.get(name, F.col(name)).alias(name) for name in HISTORY_SCHEMA.names)
    )
    revisions = F.when(
        is_superseded, F.array(existing_row.withField("valid_to", now), new_row)
    ).otherwise(F.array(existing_row))
    joined = lookup_join(
        history.withColumn("key", strip("name")), latest_details, "key"
    )
    return table.replace(joined.select(F.inline(revisions)))
