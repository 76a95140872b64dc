"""Load plans that split each flat legacy shipment into a header and a detail."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.codes import document_code, status_id
from stockferry.functions.numbers import null_to_zero
from stockferry.operators.lookups import attach_parent_id
from stockferry.operators.skew import find_hot_keys
from stockferry.plans.change_set import ChangeSet, null_key
from stockferry.plans.documents import (
    DocumentChanges,
    already_stored,
    filter_missing_detail,
    filter_missing_header,
)
from stockferry.schemas import SHIPMENT_DETAILS, SHIPMENT_HEADERS

# The legacy system had only one store.
STORE_ID = 1


def batch_code() -> Column:
    """Return the header code for a legacy shipment."""
    return document_code("id", "item_no")


def plan_shipment_headers(shipments: DataFrame, headers: DataFrame) -> ChangeSet:
    """Plan one header per shipment whose status maps to a target status id."""
    return _build_header_change_set(
        filter_missing_header(shipments, batch_code(), headers, "batch_code"),
        shipments,
        headers,
    )


def plan_shipment_details(
    shipments: DataFrame, details: DataFrame, headers: DataFrame, inventory: DataFrame
) -> ChangeSet:
    """Plan one detail per shipment whose target header has none yet, referencing its item's oldest inventory row."""
    header_refs = details.select("shipping_id")
    hot_keys = find_hot_keys(shipments, "item_no")
    enriched_df = attach_parent_id(
        shipments, "item_no", inventory, "product_id", "shipping_product_id", hot_keys
    )
    pending_df = filter_missing_detail(
        enriched_df,
        shipments.select("id"),
        batch_code(),
        headers,
        "batch_code",
        header_refs,
    )
    column_exprs = {
        "shipping_quantity": F.col("quantity"),
        "selling_price": null_to_zero("selling_price"),
    }
    reject_rules = {
        "no_header": F.col("shipping_id").isNull(),
        "no_inventory": F.col("shipping_product_id").isNull(),
    }
    find_existing = partial(
        already_stored, shipments, batch_code(), headers, "batch_code", header_refs
    )
    return ChangeSet(
        "shipment_details",
        SHIPMENT_DETAILS,
        shipments,
        pending_df,
        column_exprs,
        ["id"],
        reject_rules,
        find_existing,
        is_large=True,
    )


def plan_shipments(
    shipments: DataFrame, headers: DataFrame, details: DataFrame, inventory: DataFrame
) -> DocumentChanges:
    """Plan the header and detail loads together, from one comparison with the target's `headers` and `details`."""
    detail_changes = plan_shipment_details(shipments, details, headers, inventory)
    return DocumentChanges.combine(
        _build_header_change_set(detail_changes.pending, shipments, headers),
        detail_changes,
        "shipping_id",
    )


def _build_header_change_set(
    pending_df: DataFrame, shipments: DataFrame, headers: DataFrame
) -> ChangeSet:
    pending_df = pending_df.withColumn(
        "shipping_status_id", status_id("shipping_status")
    )
    column_exprs = {
        "batch_code": batch_code(),
        "estimated_delivery_date": F.col("shipped_date"),
        "is_in_progress": F.lit(False),
        "remarks": F.lit(""),
        "store_id": F.lit(STORE_ID),
    }
    reject_rules = {
        **null_key("item_no"),
        "bad_status": F.col("shipping_status_id").isNull(),
    }
    find_existing = partial(
        already_stored, shipments, batch_code(), headers, "batch_code"
    )
    return ChangeSet(
        "shipment_headers",
        SHIPMENT_HEADERS,
        shipments,
        pending_df,
        column_exprs,
        ["id"],
        reject_rules,
        find_existing,
        is_large=True,
    )
