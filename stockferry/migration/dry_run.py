"""Dry run that uses the migration's own plans to predict rejected rows without writing to the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.operators.shaping import union_all
from stockferry.plans import catalog, parties
from stockferry.plans.change_set import ChangeSet
from stockferry.plans.documents import UNASSIGNED_ID, DocumentChanges
from stockferry.plans.receipts import plan_receipts
from stockferry.plans.shipments import plan_shipments
from stockferry.runtime import stash
from stockferry.schemas import (
    CATEGORIES,
    CLIENTS,
    PRODUCERS,
    PRODUCTS,
    RECEIPT_DETAILS,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    SHIPMENT_HEADERS,
    UNITS,
)
from stockferry.sources.legacy import LegacySource
from stockferry.sources.targets import Target


def predict_rejects(source: LegacySource, target: Target) -> DataFrame:
    """Return the `step`, `source_key` and `reason` for each source row that a migration step would reject."""

    def simulate_load(change: ChangeSet) -> DataFrame:
        new_rows = change.new_rows(target.schemas[change.table], datetime.now())
        return union_all(
            [target.read(change.table), new_rows.withColumn("id", F.lit(UNASSIGNED_ID))]
        )

    units = catalog.plan_units(source.units, target.read(UNITS))
    categories = catalog.plan_categories(source.categories, target.read(CATEGORIES))
    products = catalog.plan_products(
        source.products,
        target.read(PRODUCTS),
        catalog.build_unit_crosswalk(source.units, target.read(UNITS)),
        catalog.build_category_crosswalk(source.categories, simulate_load(categories)),
        UNASSIGNED_ID,
    )
    producers = parties.plan_producers(source.producers, target.read(PRODUCERS))
    clients = parties.plan_clients(source.clients, target.read(CLIENTS))

    producer_crosswalk = parties.build_producer_crosswalk(
        source.producers, simulate_load(producers)
    )
    receipts = plan_receipts(
        source.receipts,
        target.read(RECEIPT_HEADERS),
        target.read(RECEIPT_DETAILS),
        producer_crosswalk,
    )
    # A single pass over the receipts yields both the rejects and the distinct products that valid rows will stock.
    is_valid = receipts.details.reason.isNull()
    receipt_outcomes = _validate_document_rows(
        receipts, F.when(is_valid, F.col("product")).alias("product_id")
    )
    receipt_outcomes = stash(receipt_outcomes.distinct())

    inventory_sources = (
        receipt_outcomes,
        target.read(RECEIPT_DETAILS),
        target.stocked(),
    )
    stocked_products = union_all(
        df.select("product_id", F.lit(UNASSIGNED_ID).alias("id"))
        for df in inventory_sources
    )
    shipments = plan_shipments(
        source.shipments,
        target.read(SHIPMENT_HEADERS),
        target.read(SHIPMENT_DETAILS),
        stocked_products,
    )

    changes_with_keys = (
        (units, "id"),
        (categories, "id"),
        (products, "item_no"),
        (producers, "id"),
        (clients, "client_name"),
    )
    master_data_outcomes = (
        change.pending.select(*_build_reject_columns(change, key, change.reason))
        for change, key in changes_with_keys
    )
    outcomes = union_all(
        [
            *master_data_outcomes,
            receipt_outcomes.drop("product_id"),
            _validate_document_rows(shipments),
        ]
    )
    return outcomes.filter(F.col("reason").isNotNull())


def _build_reject_columns(
    change: ChangeSet, key_col: str, reason: Column
) -> list[Column]:
    source_key = F.when(reason.isNotNull(), F.col(key_col).cast("string"))
    return [
        F.lit(change.step).alias("step"),
        source_key.alias("source_key"),
        reason.alias("reason"),
    ]


def _validate_document_rows(changes: DocumentChanges, *extra_cols: Column) -> DataFrame:
    """Return the header and detail validation results for each pending row; valid rows have a null key and reason."""
    header_cols = _build_reject_columns(
        changes.headers, "id", F.when(changes.lacks_header, changes.headers.reason)
    )
    detail_cols = _build_reject_columns(changes.details, "id", changes.details.reason)
    return changes.pending.select(
        F.inline(F.array(F.struct(*header_cols), F.struct(*detail_cols))), *extra_cols
    )
