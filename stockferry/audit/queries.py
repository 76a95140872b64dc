"""Audit jobs that run against a snapshot."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.audit import (
    estimates,
    keys,
    profiling,
    quantities,
    receipts,
    reconciliation,
    sheets,
)
from stockferry.functions.text import empty_to_null, strip
from stockferry.operators.duplicates import profile_key_uniqueness
from stockferry.operators.shaping import union_all
from stockferry.plans.receipts import bill_code
from stockferry.schemas import (
    CLIENTS,
    FOREIGN_KEYS,
    INVENTORY,
    PRODUCERS,
    PRODUCTS,
    RECEIPT_DETAILS,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    SHIPMENT_HEADERS,
)
from stockferry.sources.csv_files import export_table
from stockferry.sources.snapshot import Snapshot
from stockferry.sources.tables import save_table

NATURAL_KEYS = {
    "stock_sheet": "code",
    "old_product": "item_no",
    "old_producer": "producer_name",
    "old_client": "client_name",
    "new_product": "item_no",
    "new_batch_entry": "bill_code",
    "new_inventory": "product_id",
}
ITEM_COLUMNS = {
    "in_catalog": ("old_product", "item_no"),
    "in_receipts": ("old_product_entry", "product"),
    "in_shipments": ("old_shipping", "item_no"),
    "in_sheet": ("stock_sheet", "code"),
    "in_target": ("new_product", "item_no"),
    "in_inventory": ("new_inventory", "product_id"),
}
JOIN_COLUMNS = {
    "old_product_entry": ("product", "producer"),
    "old_shipping": ("item_no",),
    "stock_sheet": ("code",),
    "old_client": ("client_name",),
}


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length of every legacy column to help choose target types."""
    return profiling.profile_columns(Snapshot(spark, data_dir).legacy_files)


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest target columns for each legacy text column based on value overlap."""
    snapshot = Snapshot(spark, data_dir)
    return profiling.rank_column_overlaps(snapshot.legacy_files, snapshot.target_files)


def check_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each natural key is unique. `Migration(unique_keys=True)` fails a load on the same check."""
    snapshot = Snapshot(spark, data_dir)

    def profile_key(table: str, column: str) -> DataFrame:
        stats_df = profile_key_uniqueness(
            snapshot[table], empty_to_null(column) if table == "stock_sheet" else column
        )
        return stats_df.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "*"
        )

    return union_all(
        profile_key(table, column) for table, column in NATURAL_KEYS.items()
    )


def find_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy foreign key values with no matching parent row."""
    source = Snapshot(spark, data_dir).source
    references = {
        "old_product.unit": (source.products, "unit", source.units, "id"),
        "old_product.category": (source.products, "category", source.categories, "id"),
        "old_product_entry.producer": (
            source.receipts,
            "producer",
            source.producers,
            "id",
        ),
        "old_product_entry.product": (
            source.receipts,
            strip("product"),
            source.products,
            strip("item_no"),
        ),
        "old_shipping.item_no": (
            source.shipments,
            strip("item_no"),
            source.products,
            strip("item_no"),
        ),
    }
    return _check_each_reference(keys.orphans, references)


def check_target_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of each target foreign key after prior runs and manual edits."""
    snapshot = Snapshot(spark, data_dir, with_prior=True)
    references = {
        f"{snapshot.file_names[child]}.{column}": (
            snapshot.stored(child),
            column,
            snapshot.stored(parent),
            key,
        )
        for child, column, parent, key in FOREIGN_KEYS
        if child in snapshot.file_names
    }
    return _check_each_reference(keys.reference_integrity, references)


def _check_each_reference(
    check_fn: Callable[..., DataFrame], references: Mapping[str, tuple]
) -> DataFrame:
    results = {name: check_fn(*reference) for name, reference in references.items()}
    return union_all(
        df.select(F.lit(name).alias("child_column"), "*")
        for name, df in results.items()
    )


def compare_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which source and target tables contain each item number."""
    snapshot = Snapshot(spark, data_dir)
    key_dfs = {
        flag: snapshot[table].select(column)
        for flag, (table, column) in ITEM_COLUMNS.items()
    }
    return keys.check_key_presence(key_dfs, "item_no")


def find_code_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producer codes that would map to multiple names after the migration."""
    snapshot = Snapshot(spark, data_dir)
    return keys.detect_code_collisions(
        snapshot.source.producers, snapshot.stored(PRODUCERS)
    )


def report_duplicate_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stock sheet lines with duplicate codes to a CSV report and return them."""
    snapshot = Snapshot(spark, data_dir)
    duplicates_df = sheets.find_duplicate_codes(snapshot["stock_sheet"])
    export_table(duplicates_df, f"{snapshot.work_dir}/duplicate_sheet_rows")
    return duplicates_df


def report_sheet_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where consolidating the stock sheet discards a conflicting area, name or rate."""
    return sheets.find_conflicts(Snapshot(spark, data_dir)["stock_sheet"])


def find_resent_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stock sheet files resent under a different name, which would double-count their stock."""
    return sheets.find_duplicate_files(Snapshot(spark, data_dir)["stock_sheet"])


def find_double_entered_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive duplicate receipts. Their ids differ, so a migration would bill each one."""
    return receipts.find_double_entries(Snapshot(spark, data_dir).source.receipts)


def flag_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag receipt costs far from the item's median cost, such as those with a misplaced decimal point."""
    return receipts.find_cost_outliers(Snapshot(spark, data_dir).source.receipts)


def diff_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog changes that an append-only migration misses."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compare_products(
        snapshot.source.products, snapshot.stored(PRODUCTS)
    )


def reconcile_bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills whose target headers do not match the legacy receipts."""
    snapshot = Snapshot(spark, data_dir)
    return reconciliation.compare_bills(
        snapshot.source.receipts, snapshot.stored(RECEIPT_HEADERS)
    )


def reconcile_bill_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target headers that would pay a different producer than the one on the legacy receipt."""
    snapshot = Snapshot(spark, data_dir)
    source = snapshot.source
    read_target = snapshot.stored
    return reconciliation.find_producer_mismatches(
        source.receipts,
        read_target(RECEIPT_HEADERS),
        source.producers,
        read_target(PRODUCERS),
    )


def verify_migrated_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the source-to-target differences in received and shipped quantities per item."""
    snapshot = Snapshot(spark, data_dir, with_prior=True)
    source = snapshot.source
    read_target = snapshot.stored
    gaps_by_flow = {
        "receipts": quantities.compute_receipt_gaps(
            source.receipts, read_target(RECEIPT_HEADERS), read_target(RECEIPT_DETAILS)
        ),
        "shipments": quantities.compute_shipment_gaps(
            source.shipments,
            read_target(SHIPMENT_HEADERS),
            read_target(SHIPMENT_DETAILS),
            read_target(INVENTORY),
        ),
    }
    return union_all(
        gaps_df.select(F.lit(flow).alias("flow"), "*")
        for flow, gaps_df in gaps_by_flow.items()
    )


def estimate_pending_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save source and target key sketches per entity, and use them to estimate how many keys are left to load."""
    snapshot = Snapshot(spark, data_dir)
    source = snapshot.source
    key_sets = {
        ("products", "source"): (source.products, strip("item_no")),
        ("products", "target"): (snapshot.stored(PRODUCTS), strip("item_no")),
        ("producers", "source"): (source.producers, strip("producer_name")),
        ("producers", "target"): (snapshot.stored(PRODUCERS), strip("name")),
        ("clients", "source"): (source.clients, strip("client_name")),
        ("clients", "target"): (snapshot.stored(CLIENTS), strip("name")),
        ("receipts", "source"): (source.receipts, bill_code()),
        ("receipts", "target"): (snapshot.stored(RECEIPT_HEADERS), "bill_code"),
    }
    sketches_df = union_all(
        estimates.build_key_sketch(df, key).select(
            F.lit(entity).alias("entity"), F.lit(side).alias("side"), "sketch"
        )
        for (entity, side), (df, key) in key_sets.items()
    )
    return estimates.pending_keys(
        save_table(sketches_df, f"{snapshot.work_dir}/key_sketches")
    )


def estimate_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 receipt costs per producer, for use as load validation thresholds."""
    receipts_df = Snapshot(spark, data_dir).source.receipts
    stats_df = estimates.estimate_percentiles(
        receipts_df, "producer", "cost_price", {"p50": 50, "p90": 90, "p99": 99}
    )
    return stats_df.withColumnRenamed("size", "receipts")


def find_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed join keys: items, producers and client names that account for 0.5% or more of a column's rows."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        estimates.find_frequent_values(
            snapshot[table], {f"{table}.{column}": column for column in join_cols}
        )
        for table, join_cols in JOIN_COLUMNS.items()
    )
