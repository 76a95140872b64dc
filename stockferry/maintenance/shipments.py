"""Synchronise target shipments with the legacy source at cutover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.codes import CODE_SEPARATOR, status_id
from stockferry.maintenance.merging import (
    differs_from,
    update_where,
    union_inserted_rows,
)
from stockferry.migration.loader import Loader
from stockferry.operators.joins import find_missing_rows, salted_join
from stockferry.plans.documents import filter_missing_header
from stockferry.plans.shipments import batch_code, plan_shipments
from stockferry.runtime import stash
from stockferry.schemas import SHIPMENT_DETAILS, SHIPMENT_HEADERS
from stockferry.sources.targets import FileTarget


def synchronise(
    shipments: DataFrame, target: FileTarget, run_time: datetime, quarantine_dir: str
) -> DataFrame:
    """Insert missing headers and details, update statuses and dates, and delete shipments no longer in the source.

    Headers with a manually entered code are retained. Returns every header, including deleted ones, with its `action`.

    Inserts run before deletes so that deleted ids are not reused, and details are deleted before their headers. Each
    step derives its changes from the current state, so an interrupted run can be completed by rerunning it.
    """
    headers = target.table(SHIPMENT_HEADERS)
    details = target.table(SHIPMENT_DETAILS)
    header_changes = stash(_plan_header_changes(headers.read(), shipments, run_time))
    inserted = _append_missing(shipments, target, run_time, quarantine_dir).select(
        *headers.schema.names
    )

    merged = union_inserted_rows(header_changes, inserted)
    is_deleted = F.col("action") == "deleted"
    if not header_changes.filter(is_deleted).isEmpty():
        details.replace(
            find_missing_rows(
                details.read(), "shipping_id", header_changes.filter(is_deleted), "id"
            )
        )
    if not header_changes.filter(F.col("action") != "kept").isEmpty():
        headers.replace(merged.filter(~is_deleted))
    return merged


def _plan_header_changes(
    existing: DataFrame, shipments: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each existing header with source updates applied and its `action`."""
    source_values = F.struct(
        status_id("shipping_status").alias("shipping_status_id"), "shipped_date"
    ).alias("current")
    joined = salted_join(
        existing,
        shipments.select(batch_code().alias("batch_code"), source_values),
        "batch_code",
    )
    values = {
        name: F.col("current")[name] for name in ("shipping_status_id", "shipped_date")
    }
    is_outdated = values["shipping_status_id"].isNotNull() & differs_from(values)
    is_deleted = F.col("current").isNull() & F.col("batch_code").rlike(
        rf"\A[0-9]+{CODE_SEPARATOR}"
    )
    updated = update_where(
        joined,
        existing.schema,
        is_outdated,
        values,
        run_time,
        is_deleted.alias("is_gone"),
    )
    return updated.withColumn(
        "action", F.when(F.col("is_gone"), "deleted").otherwise(F.col("action"))
    ).drop("is_gone")


def _append_missing(
    shipments: DataFrame, target: FileTarget, run_time: datetime, quarantine_dir: str
) -> DataFrame:
    """Load the shipments that have no header with details in the target; return the inserted headers.

    Ids referenced by orphaned details are reserved, so those details are not linked to a new header by accident.
    """
    headers = target.read(SHIPMENT_HEADERS)
    details = target.read(SHIPMENT_DETAILS)
    headers_with_details = headers.join(
        details.select(F.col("shipping_id").alias("id")).distinct(), "id"
    )
    shipments_to_load = filter_missing_header(
        shipments, batch_code(), headers_with_details, "batch_code"
    )
    reserved_ids = {SHIPMENT_HEADERS: details.agg(F.max("shipping_id")).first()[0] or 0}
    loader = Loader(target, run_time, quarantine_dir, reserved_ids=reserved_ids)
    header_result, _ = loader.apply_documents(
        lambda: plan_shipments(
            shipments_to_load, headers, details.limit(0), target.stocked()
        )
    )
    return header_result.rows
