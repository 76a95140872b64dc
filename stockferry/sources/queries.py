"""Exports and ad hoc SQL over a snapshot's legacy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.operators.shaping import union_all
from stockferry.schemas import INTEGER, LEGACY_PRODUCT, TEXT
from stockferry.sources.csv_files import export_table, export_tables, restore_table
from stockferry.sources.snapshot import Snapshot

SHIPMENT_STATUSES = """
SELECT shipping_status, count(*) AS shipments, count(DISTINCT item_no) AS items, sum(quantity) AS quantity,
       min(shipped_date) AS first_date, max(shipped_date) AS last_date
FROM old_shipping
GROUP BY shipping_status
"""


def query_source_database(
    spark: SparkSession, data_dir: str, sql: str = SHIPMENT_STATUSES
) -> DataFrame:
    """Run `sql` against the legacy tables. The default query summarizes the shipment statuses to be remapped."""
    return Snapshot(spark, data_dir).legacy_files.query(sql)


def export_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every legacy table to CSV and return per-column control totals computed from the exported files."""
    snapshot = Snapshot(spark, data_dir)
    database = snapshot.legacy_files
    export_dirs = export_tables(database, f"{snapshot.work_dir}/export")
    return union_all(
        _compute_control_totals(
            table, restore_table(spark, export_dir, database.read(table).schema)
        )
        for table, export_dir in export_dirs.items()
    )


def restore_table_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the legacy product table to CSV and restore it using only the exported files."""
    snapshot = Snapshot(spark, data_dir)
    export_dir = f"{snapshot.work_dir}/export/old_product"
    export_table(snapshot.source.products, export_dir)
    return restore_table(spark, export_dir, LEGACY_PRODUCT)


def _compute_control_totals(table: str, restored_df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("empty_count"),
            (
                total(F.length(field.name))
                if field.dataType == TEXT
                else F.lit(None).cast(INTEGER)
            ).alias("text_length"),
        )
        for field in restored_df.schema
    )
    return restored_df.agg(F.array(*column_stats).alias("figures")).select(
        F.inline("figures")
    )
