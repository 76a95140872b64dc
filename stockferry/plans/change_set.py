"""The change set that describes a single load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.functions.clock import audit_values
from stockferry.operators.joins import matching_rows, find_missing_rows
from stockferry.operators.shaping import conform_to_schema


def new_id_column(table: str) -> str:
    """Return the name of the column that holds the ids assigned to pending rows for a target table."""
    return f"_id_in_{table}"


@dataclass(frozen=True)
class ChangeSet:
    """The source rows missing from a target table, with the rules for validating and inserting them.

    Attributes:
        step: the load's name in reports and in the quarantine.
        table: the target table.
        offered: all source rows, whether or not they already exist in the target.
        pending: the source rows missing from the target, enriched with lookup columns.
        values: expressions over `pending` for target columns; other columns are copied by name.
        order: the sort columns used to assign ids to new rows.
        faults: rejection reasons mapped to their conditions; a pending row gets the first reason that matches.
        present: returns the source rows already in the target, independently of `pending`; None if there are none.
        is_large: whether the rows are receipts or shipments, which are ordered by id and expensive to recompute.
    """

    step: str
    table: str
    offered: DataFrame
    pending: DataFrame
    values: Mapping[str, Column]
    order: Sequence[str] = ()
    faults: Mapping[str, Column] = field(default_factory=dict)
    present: Callable[[], DataFrame] | None = None
    is_large: bool = False

    @cached_property
    def reason(self) -> Column:
        """The rejection reason for a pending row, or null if the row is valid."""
        reason_exprs = (
            F.when(condition, name) for name, condition in self.faults.items()
        )
        return F.coalesce(*reason_exprs, F.lit(None).cast("string")).alias("reason")

    def with_pending(self, pending_df: DataFrame) -> ChangeSet:
        """Return a copy with `pending` replaced, for example by a materialized version with ids assigned."""
        return replace(self, pending=pending_df)

    def rejects(self) -> DataFrame:
        """Return the source rows that fail validation, with their rejection `reason`."""
        return self.pending.filter(self.reason.isNotNull()).select(
            *self.offered.columns, self.reason
        )

    def new_rows(self, schema: StructType, run_time: datetime) -> DataFrame:
        """Return the rows to append, plus `source_id` if the source has an id column. Unassigned ids are null."""
        id_column = new_id_column(self.table)
        new_id = F.col(id_column) if id_column in self.pending.columns else F.lit(None)
        column_exprs = {**audit_values(run_time), **self.values, "id": new_id}
        lineage_columns = (
            [F.col("id").alias("source_id")] if "id" in self.offered.columns else []
        )
        return conform_to_schema(
            self.pending.filter(self.reason.isNull()),
            schema,
            column_exprs,
            lineage_columns,
        )


def compare_by_key(
    source_df: DataFrame, source_key: Column, target_df: DataFrame, target_key: Column
) -> tuple[DataFrame, Callable[[], DataFrame]]:
    """Compare source and target on a natural key and return a change set's `pending` and `present`."""
    return find_missing_rows(source_df, source_key, target_df, target_key), partial(
        matching_rows, source_df, source_key, target_df, target_key
    )


def null_key(column: str) -> dict[str, Column]:
    """Return the rule that rejects rows with a null natural key, since they could never be detected as loaded."""
    return {"null_key": F.col(column).isNull()}
