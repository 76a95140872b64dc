"""CLI commands. Each function's parameters define its options, and its docstring is used as the help text."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stockferry import schemas
from stockferry.cli.inputs import (
    open_database,
    open_source_or_target,
    open_file_target,
    open_sheets,
    open_source,
    open_target,
    discover_snapshot_jobs,
)
from stockferry.errors import MigrationError
from stockferry.maintenance import (
    details,
    history,
    inventory,
    products,
    repair,
    rollback,
    shipments,
)
from stockferry.migration import runs
from stockferry.migration.dry_run import predict_rejects
from stockferry.migration.loader import Loader, build_load_report
from stockferry.plans.scripts import plan_script
from stockferry.sources.csv_files import export_tables
from stockferry.sources.jdbc import JdbcDatabase
from stockferry.sources.scripts import read_script
from stockferry.sources.snapshot import Snapshot


def migrate(
    spark: SparkSession,
    source: str,
    target: str,
    work_dir: str,
    run_time: datetime,
    sheet: str | None = None,
    movements: bool = False,
    unique_keys: bool = False,
    skip_refused: bool = False,
) -> DataFrame:
    """Export the legacy database, load it into the target and optionally import a stock sheet."""
    inputs = (
        open_source(spark, source),
        open_target(spark, target),
        sheet,
        run_time,
        work_dir,
    )
    return build_load_report(
        runs.migrate(
            *inputs,
            movements=movements,
            unique_keys=unique_keys,
            skip_refused=skip_refused,
        )
    )


def import_sheets(
    spark: SparkSession,
    sheet: str,
    target: str,
    work_dir: str,
    run_time: datetime,
    skip_refused: bool = False,
) -> DataFrame:
    """Import products and inventory from stock sheets."""
    load_results, _ = runs.import_sheets(
        sheet, open_target(spark, target), run_time, work_dir, skip_refused
    )
    return build_load_report(load_results)


def master_data(
    spark: SparkSession, source: str, target: str, work_dir: str, run_time: datetime
) -> DataFrame:
    """Load master data into the variant target and show the matching receipts."""
    variant_target = open_target(spark, target, schemas.VARIANT_TARGET_SCHEMAS)
    _, receipts_df = runs.migrate_master_data(
        open_source(spark, source), variant_target, run_time, work_dir
    )
    return receipts_df


def dry_run(spark: SparkSession, source: str, target: str) -> DataFrame:
    """List the rows that a full migration would reject."""
    return predict_rejects(open_source(spark, source), open_target(spark, target))


def apply_script(
    spark: SparkSession,
    script: str,
    table: str,
    target: str,
    work_dir: str,
    run_time: datetime,
) -> DataFrame:
    """Append the rows of an INSERT script to a target table."""
    loader = Loader(
        open_target(spark, target),
        run_time,
        f"{work_dir}/quarantine",
        count_present=True,
    )
    return build_load_report(
        [
            loader.apply(
                plan_script(
                    read_script(spark, script), table, schemas.TARGET_SCHEMAS[table]
                )
            )
        ]
    )


def export(
    spark: SparkSession, to: str, source: str | None = None, target: str | None = None
) -> None:
    """Export every table of a database as CSV and print each table's output directory."""
    for table, output_dir in export_tables(
        open_source_or_target(spark, source, target), to
    ).items():
        print(table, output_dir, sep="\t")


def sql(
    spark: SparkSession,
    query: str,
    source: str | None = None,
    target: str | None = None,
    in_database: bool = False,
) -> DataFrame:
    """Run a SQL query against the tables of a database."""
    tables = open_source_or_target(spark, source, target)
    if not in_database:
        return tables.query(query)
    database = open_database(spark, source or target)
    if not isinstance(database, JdbcDatabase):
        raise MigrationError("only a relational database can run a query itself")
    return database.remote_query(query)


def take_snapshot(
    spark: SparkSession, source: str, target: str, to: str, sheet: str | None = None
) -> None:
    """Copy both databases and the stock sheets to a snapshot directory for the `job` command."""
    sheet_df = open_sheets(spark, sheet, f"{to}/quarantine")
    Snapshot.take(open_source(spark, source), open_target(spark, target), sheet_df, to)


def job(spark: SparkSession, name: str, snapshot: str) -> DataFrame:
    """Run an audit, report, model or trial run on a snapshot."""
    jobs = discover_snapshot_jobs()
    if name not in jobs:
        raise MigrationError(f"there is no job {name!r}; see `job --help`")
    return jobs[name](spark, snapshot)


def merge_products(
    spark: SparkSession, source: str, target: str, work_dir: str, run_time: datetime
) -> DataFrame:
    """Upsert products into the target: update changed rows and insert missing ones."""
    quarantine_dir = f"{work_dir}/quarantine/products"
    return products.merge_products(
        open_source(spark, source),
        open_file_target(spark, target),
        run_time,
        quarantine_dir,
    )


def apply_count(
    spark: SparkSession, sheet: str, target: str, run_time: datetime
) -> DataFrame:
    """Set inventory quantities to the counts in a stock sheet."""
    file_target = open_file_target(spark, target)
    return inventory.apply_stock_count(
        open_sheets(spark, sheet, f"{file_target.path}/quarantine"),
        file_target,
        run_time,
    )


def book_receipts(
    spark: SparkSession, source: str, target: str, run_time: datetime
) -> DataFrame:
    """Increase inventory by the quantities of receipts not yet recorded in the target."""
    return inventory.book_receipts(
        open_source(spark, source).receipts, open_file_target(spark, target), run_time
    )


def collapse_inventory(
    spark: SparkSession, target: str, run_time: datetime
) -> DataFrame:
    """Merge duplicate inventory rows into one row per item."""
    file_target = open_file_target(spark, target)
    return inventory.merge_duplicate_rows(
        file_target, run_time, f"{file_target.path}/merged_inventory_ids"
    )


def track_producers(
    spark: SparkSession, source: str, target: str, to: str, run_time: datetime
) -> DataFrame:
    """Record changes to producer attributes in a dated history table."""
    target_producers_df = open_target(spark, target).read(schemas.PRODUCERS)
    return history.record_producer_changes(
        open_source(spark, source).producers, target_producers_df, to, run_time
    )


def roll_back(spark: SparkSession, target: str, day: date) -> DataFrame:
    """Roll back the migration run of the given day."""
    return rollback.roll_back(open_file_target(spark, target), day)


def repair_text(spark: SparkSession, target: str) -> DataFrame:
    """Fix doubled apostrophes and nulls stored as placeholder strings."""
    return repair.repair_text(open_file_target(spark, target))


def remove_doubled_details(spark: SparkSession, target: str) -> DataFrame:
    """Deduplicate receipt and shipment detail rows."""
    return details.deduplicate_details(open_file_target(spark, target))


def sync_shipments(
    spark: SparkSession, source: str, target: str, work_dir: str, run_time: datetime
) -> DataFrame:
    """Insert, update and delete target shipments to match the legacy source."""
    legacy_df = open_source(spark, source).shipments
    file_target = open_file_target(spark, target)
    return shipments.synchronise(
        legacy_df, file_target, run_time, f"{work_dir}/quarantine"
    )
