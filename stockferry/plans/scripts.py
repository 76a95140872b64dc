"""Load plan for rows that come from a staged INSERT script instead of the legacy database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.plans.change_set import ChangeSet
from stockferry.sources.folders import file_order_key
from stockferry.sources.scripts import REASONS, parse_insert_statements


def plan_script(lines: DataFrame, table: str, schema: StructType) -> ChangeSet:
    """Plan the load of the INSERT statements in `lines` (from `read_script`), with ids assigned in script order.

    Like running the script on a database, this is not idempotent: it does not check the target for existing rows.
    """
    statements = parse_insert_statements(
        lines.withColumn("place", file_order_key()), table, schema
    )
    column_exprs = {name: F.col("row")[name] for name in schema.names}
    reject_rules = {reason: F.col("reason") == reason for reason in REASONS}
    return ChangeSet(
        f"script_{table}",
        table,
        statements.select("statement"),
        statements,
        column_exprs,
        ["place"],
        reject_rules,
    )
