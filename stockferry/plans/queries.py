"""Read-only queries that preview individual load transformations on a snapshot.

Use them to trace unexpected output from a load back to the step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.functions.clock import audit_values, run_timestamp
from stockferry.functions.codes import STATUS_IDS, recode, status_id
from stockferry.functions.literals import to_sql_literal
from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import slugify, strip
from stockferry.operators import joins
from stockferry.operators.lookups import remap
from stockferry.operators.shaping import union_all
from stockferry.plans import catalog, parties, receipts, shipments
from stockferry.plans.documents import with_header_id
from stockferry.plans.stock_sheet import consolidate_sheet_lines
from stockferry.schemas import (
    CATEGORIES,
    CLIENTS,
    INVENTORY,
    PRODUCERS,
    PRODUCTS,
    RECEIPT_HEADERS,
    UNITS,
    VARIANT_TARGET_SCHEMAS,
)
from stockferry.sources.snapshot import RUN_TIME, Snapshot


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each producer's name and details, trimmed as they are during a load."""
    detail_columns = (
        expr.alias(name) for name, expr in parties.producer_detail_columns().items()
    )
    return Snapshot(spark, data_dir).source.producers.select(
        "id", strip("producer_name").alias("name"), *detail_columns
    )


def slug_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code generated by slugifying each producer's name."""
    return Snapshot(spark, data_dir).source.producers.select(
        "id", "producer_name", slugify("producer_name").alias("code")
    )


def quote_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy products with every value formatted as a SQL literal for an INSERT script."""
    products = Snapshot(spark, data_dir).source.products
    return products.select(
        *(
            to_sql_literal(field.name, field.dataType).alias(field.name)
            for field in products.schema
        )
    )


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header code of every receipt and shipment, or null if the item number is null."""
    source = Snapshot(spark, data_dir).source
    documents_by_kind = {
        "receipt": (source.receipts, receipts.bill_code()),
        "shipment": (source.shipments, shipments.batch_code()),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "id", code.alias("code"))
        for kind, (df, code) in documents_by_kind.items()
    )


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's status, its recoded value, and the target status id if that value is numeric."""
    status = F.col("shipping_status")
    return Snapshot(spark, data_dir).source.shipments.select(
        "id",
        status,
        recode(status, STATUS_IDS).alias("recoded"),
        status_id(status).alias("shipping_status_id"),
    )


def decimal_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact decimal total of each receipt."""
    df = Snapshot(spark, data_dir).source.receipts
    return df.select(
        "id", "cost_price", "quantity", receipts.bill_total().alias("bill_total")
    )


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's selling price with nulls filled with zero, and a flag marking the filled rows."""
    price = F.col("selling_price")
    df = Snapshot(spark, data_dir).source.shipments
    return df.select(
        "id",
        null_to_zero(price).alias("selling_price"),
        price.isNull().alias("was_missing"),
    )


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy producers with the audit columns (version and timestamps) that a load adds to new rows."""
    return Snapshot(spark, data_dir).source.producers.withColumns(
        audit_values(RUN_TIME)
    )


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds from each inventory row's last update to the run time. A negative age suggests clock skew."""
    run_time = run_timestamp(RUN_TIME)
    age_seconds = F.timestamp_diff("SECOND", F.col("last_updated"), run_time)
    df = Snapshot(spark, data_dir).stored(INVENTORY)
    return df.select(
        "id",
        "last_updated",
        run_time.alias("run_time"),
        age_seconds.alias("age_seconds"),
    )


def map_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing clients conformed to the variant target schema, before id assignment."""
    snapshot = Snapshot(spark, data_dir)
    change_set = parties.plan_clients(snapshot.source.clients, snapshot.stored(CLIENTS))
    return change_set.new_rows(VARIANT_TARGET_SCHEMAS[CLIENTS], RUN_TIME).drop("id")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's receipt headers projected to the columns that the detail load uses: id and code."""
    return Snapshot(spark, data_dir).stored(RECEIPT_HEADERS).select("id", "bill_code")


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target's producers: the rows of the snapshot's party file whose kind is 'producer'."""
    return Snapshot(spark, data_dir).stored(PRODUCERS)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct bill codes that are considered migrated."""
    return joins.distinct_keys(
        Snapshot(spark, data_dir).stored(RECEIPT_HEADERS), "bill_code", "bill_code"
    )


def key_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that have been received but have no inventory row."""
    snapshot = Snapshot(spark, data_dir)
    return joins.find_missing_keys(
        snapshot.source.receipts, "product", snapshot.stored(INVENTORY), "product_id"
    )


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments whose item has a matching inventory row."""
    snapshot = Snapshot(spark, data_dir)
    return joins.matching_rows(
        snapshot.source.shipments, "item_no", snapshot.stored(INVENTORY), "product_id"
    )


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts whose bill code has no exact match in the target."""
    snapshot = Snapshot(spark, data_dir)
    return receipts.find_unbilled_receipts(
        snapshot.source.receipts, snapshot.stored(RECEIPT_HEADERS)
    )


def missing_rows_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products missing from the target, comparing trimmed item numbers."""
    snapshot = Snapshot(spark, data_dir)
    return joins.find_missing_rows(
        snapshot.source.products,
        strip("item_no"),
        snapshot.stored(PRODUCTS),
        strip("item_no"),
    )


def left_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each shipment to all inventory rows for its item. A load uses only the oldest."""
    snapshot = Snapshot(spark, data_dir)
    inventory = snapshot.stored(INVENTORY).select(
        F.col("product_id").alias("item_no"), F.col("id").alias("inventory_id")
    )
    return joins.lookup_join(snapshot.source.shipments, inventory, "item_no").select(
        "id", "item_no", "inventory_id"
    )


def attach_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt with the id of its target header, if it has one."""
    snapshot = Snapshot(spark, data_dir)
    receipt_codes = snapshot.source.receipts.select(
        "id", receipts.bill_code().alias("bill_code")
    )
    return with_header_id(
        receipt_codes,
        F.col("bill_code"),
        snapshot.stored(RECEIPT_HEADERS),
        "bill_code",
        "batch_entry_id",
    )


def remap_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's legacy producer id and the target id that it maps to."""
    snapshot = Snapshot(spark, data_dir)
    crosswalk = parties.build_producer_crosswalk(
        snapshot.source.producers, snapshot.stored(PRODUCERS)
    )
    return remap(
        snapshot.source.receipts.select("id", "producer"),
        "producer",
        crosswalk,
        "producer_id",
    )


def remap_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's legacy and target unit ids, falling back to the default unit if there is no match."""
    snapshot = Snapshot(spark, data_dir)
    target_units = snapshot.stored(UNITS)
    crosswalk = catalog.build_unit_crosswalk(snapshot.source.units, target_units)
    products = snapshot.source.products.select("item_no", "unit")
    return remap(
        products, "unit", crosswalk, "unit_id", catalog.default_unit(target_units)
    )


def default_member_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target products that use the default unit or category."""
    snapshot = Snapshot(spark, data_dir)
    default_flags = {
        "default_unit": F.col("unit_id").eqNullSafe(
            catalog.default_unit(snapshot.stored(UNITS))
        ),
        "default_category": F.col("category_id").eqNullSafe(
            catalog.default_category(snapshot.stored(CATEGORIES))
        ),
    }
    flagged_df = (
        snapshot.stored(PRODUCTS)
        .withColumns(default_flags)
        .select("item_no", *default_flags)
    )
    return flagged_df.filter(F.col("default_unit") | F.col("default_category"))


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total quantity for each stock sheet code."""
    return consolidate_sheet_lines(Snapshot(spark, data_dir)["stock_sheet"]).select(
        "code", "line_count", "quantity"
    )


def group_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, area and price that an import selects for each stock sheet code."""
    return consolidate_sheet_lines(Snapshot(spark, data_dir)["stock_sheet"]).select(
        "code", "name", "area", "selling_price"
    )
