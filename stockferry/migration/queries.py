"""Trial loads and migrations run on a snapshot. Each returns what it wrote to its working copy of the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.functions.codes import document_code
from stockferry.functions.text import strip
from stockferry.migration.controls import compute_shipment_controls
from stockferry.migration.dry_run import predict_rejects
from stockferry.migration.loader import Loader
from stockferry.migration.runs import migrate_master_data
from stockferry.migration.sampling import sample_coverage, write_sample
from stockferry.migration.steps import Migration
from stockferry.operators.joins import lookup_join
from stockferry.operators.numbering import number_rows
from stockferry.operators.shaping import union_all
from stockferry.plans.catalog import build_category_crosswalk, build_unit_crosswalk
from stockferry.plans.parties import plan_producers, build_producer_crosswalk
from stockferry.plans.receipts import (
    bill_code,
    join_receipt_dimensions,
    find_unbilled_receipts,
)
from stockferry.plans.stock_sheet import consolidate_sheet_lines
from stockferry.runtime import pin
from stockferry.schemas import (
    CATEGORIES,
    PRODUCERS,
    PRODUCTS,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    SHIPMENT_HEADERS,
    TARGET_SCHEMAS,
    UNITS,
    VARIANT_TARGET_SCHEMAS,
)
from stockferry.sources.scripts import target_insert_statement, write_script
from stockferry.sources.snapshot import RUN_TIME, Snapshot
from stockferry.sources.tables import save_table
from stockferry.sources.targets import Target, get_max_id

DEFAULT_FIRST_RUN_TIME = datetime(2023, 7, 1)


def rehearsal(
    snapshot: Snapshot, target: Target | None = None, run_time: datetime = RUN_TIME
) -> Migration:
    """Build a migration from the snapshot's legacy tables to `target` (default: the snapshot's working copy)."""
    loader = Loader(
        target or snapshot.working_target(), run_time, f"{snapshot.work_dir}/quarantine"
    )
    return Migration(loader, snapshot.source)


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Move `leading_cols` to the front, dropping `source_id` unless it is one of them."""
    return df.select(
        *leading_cols,
        *(name for name in df.columns if name not in (*leading_cols, "source_id")),
    )


def load_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy units of measure that are missing from the target."""
    return _move_columns_first(
        rehearsal(Snapshot(spark, data_dir)).units().rows, "source_id"
    )


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy product categories that are missing from the target."""
    return _move_columns_first(
        rehearsal(Snapshot(spark, data_dir)).categories().rows, "source_id"
    )


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the missing products whose category already exists in the target."""
    return rehearsal(Snapshot(spark, data_dir)).products().rows


def load_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy producers that are missing from the target."""
    return _move_columns_first(
        rehearsal(Snapshot(spark, data_dir)).producers().rows, "source_id"
    )


def load_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy clients that are missing from the target."""
    return rehearsal(Snapshot(spark, data_dir)).clients().rows


def load_receipt_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a header for each receipt that has none."""
    return _move_columns_first(
        rehearsal(Snapshot(spark, data_dir)).receipt_headers().rows, "bill_code"
    )


def load_receipt_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing headers, then the details; `new_header` flags details whose header was added by this run."""
    snapshot = Snapshot(spark, data_dir)
    max_header_id = get_max_id(snapshot.stored(RECEIPT_HEADERS))
    _, detail_load = rehearsal(snapshot).receipt_documents()
    details = detail_load.rows.withColumns(
        {
            "bill_code": document_code("source_id", "product_id"),
            "new_header": F.col("batch_entry_id") > max_header_id,
        }
    )
    return _move_columns_first(
        details, "bill_code", "id", "batch_entry_id", "new_header"
    )


def load_shipment_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a header for each shipment, mapping its status to a status id."""
    return _move_columns_first(
        rehearsal(Snapshot(spark, data_dir)).shipment_headers().rows, "batch_code"
    )


def load_products_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a placeholder product for each stock sheet code that is missing from the target."""
    snapshot = Snapshot(spark, data_dir)
    return (
        rehearsal(snapshot)
        .sheet_products(consolidate_sheet_lines(snapshot["stock_sheet"]))
        .rows
    )


def load_inventory_from_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one consolidated inventory row per stock sheet code without modifying the catalog."""
    snapshot = Snapshot(spark, data_dir)
    return _move_columns_first(
        rehearsal(snapshot)
        .sheet_inventory(consolidate_sheet_lines(snapshot["stock_sheet"]))
        .rows,
        "product_id",
    )


def migrate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate units, categories and products; return the new products joined to their category and unit."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.working_target()
    max_category_id = target.last_id(CATEGORIES)
    *_, product_load = rehearsal(snapshot, target).catalog()
    categories = target.read(CATEGORIES).select(
        F.col("id").alias("category_id"),
        strip("name").alias("category_name"),
        "category_code",
        (F.col("id") > max_category_id).alias("new_category"),
    )
    units = target.read(UNITS).select(
        F.col("id").alias("unit_id"), strip("unit_name").alias("unit_name")
    )
    return lookup_join(
        lookup_join(product_load.rows, categories, "category_id"), units, "unit_id"
    ).select(
        "item_no", "name", "category_name", "category_code", "unit_name", "new_category"
    )


def migrate_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate receipts to headers and details; return the inventory rows created from them."""
    *_, inventory_load = rehearsal(Snapshot(spark, data_dir)).receipts()
    return _move_columns_first(inventory_load.rows, "product_id")


def migrate_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate shipments to headers and details; return each target detail row with its header's code and status."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.working_target()
    rehearsal(snapshot, target).shipments()
    headers = target.read(SHIPMENT_HEADERS).select(
        F.col("id").alias("shipping_id"), "batch_code", "shipping_status_id"
    )
    details = target.read(SHIPMENT_DETAILS).join(headers, "shipping_id")
    return _move_columns_first(
        details, "batch_code", "id", "shipping_id", "shipping_status_id"
    )


def catch_up_shipments(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime = DEFAULT_FIRST_RUN_TIME,
) -> DataFrame:
    """Backfill the shipments dated before `first_run_time` ahead of the cutover, then load the rest incrementally."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.working_target()
    rehearsal(snapshot, target, first_run_time).shipments(
        only=F.col("shipped_date") < first_run_time.date()
    )
    rehearsal(snapshot, target).shipments()
    return compute_shipment_controls(target)


def run_master_data_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load master data into the variant target and enrich the receipts; count the rows before and after each step."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.working_target(VARIANT_TARGET_SCHEMAS)
    loads, enriched_receipts = migrate_master_data(
        snapshot.source, target, RUN_TIME, snapshot.work_dir
    )
    steps = [
        (load.step, F.count("*") - load.appended, target.read(load.table))
        for load in loads
    ]
    steps.append(
        (
            "enriched_receipts",
            F.lit(snapshot.source.receipts.count()),
            enriched_receipts,
        )
    )
    return union_all(
        df.select(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            rows_before.cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for step_no, (step, rows_before, df) in enumerate(steps, start=1)
    )


def enrich_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every receipt to its legacy producer, target producer and target product."""
    snapshot = Snapshot(spark, data_dir)
    source = snapshot.source
    return join_receipt_dimensions(
        source.receipts,
        source.producers,
        snapshot.stored(PRODUCERS),
        snapshot.stored(PRODUCTS),
    )


def dry_run_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every source row that a full migration would reject, with the reason."""
    snapshot = Snapshot(spark, data_dir)
    return predict_rejects(snapshot.source, snapshot.working_target())


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the auto-increment ids that the unbilled receipts would get if they were inserted in order."""
    snapshot = Snapshot(spark, data_dir)
    headers = snapshot.stored(RECEIPT_HEADERS)
    unbilled = find_unbilled_receipts(
        snapshot.source.receipts.filter(F.col("product").isNotNull()), headers
    )
    bills = unbilled.select(
        F.col("id").alias("receipt_id"), bill_code().alias("bill_code")
    )
    return number_rows(
        bills,
        ["receipt_id"],
        "id",
        get_max_id(headers),
        snapshot.source.receipts.select("id"),
    )


def build_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the crosswalk from legacy ids to target ids for units, categories and producers."""
    snapshot = Snapshot(spark, data_dir)
    crosswalks = {
        "unit": build_unit_crosswalk(snapshot.source.units, snapshot.stored(UNITS)),
        "category": build_category_crosswalk(
            snapshot.source.categories, snapshot.stored(CATEGORIES)
        ),
        "producer": build_producer_crosswalk(
            snapshot.source.producers, snapshot.stored(PRODUCERS)
        ),
    }
    combined_df = union_all(
        df.select(F.lit(entity).alias("entity"), "*")
        for entity, df in crosswalks.items()
    )
    return save_table(combined_df, f"{snapshot.work_dir}/id_crosswalk")


def export_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the missing producers as an INSERT script instead of appending them; return the statements."""
    snapshot = Snapshot(spark, data_dir)
    schema = TARGET_SCHEMAS[PRODUCERS]
    new_rows = plan_producers(
        snapshot.source.producers, snapshot.stored(PRODUCERS)
    ).new_rows(schema, RUN_TIME)
    statements = pin(
        new_rows.select(
            "source_id", target_insert_statement(PRODUCERS, schema).alias("statement")
        )
    )
    write_script(statements, "statement", f"{snapshot.work_dir}/scripts/producers")
    return statements


def sample_rehearsal_database(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample the legacy database for trial runs; report whether each item was sampled and its written row count."""
    snapshot = Snapshot(spark, data_dir)
    sample = write_sample(snapshot, f"{snapshot.work_dir}/sample", fraction, seed)
    return sample_coverage(snapshot, sample, fraction, seed)
