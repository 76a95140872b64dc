"""Shared logic for receipts and shipments, where each legacy row joins to a target header on its document code."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.codes import CODE_SEPARATOR, document_source_id
from stockferry.operators.numbering import (
    SLICE_COLUMN,
    slice_at_boundaries,
    compute_id_boundaries,
)
from stockferry.plans.change_set import ChangeSet

# Placeholder for an id that has not been assigned yet.
UNASSIGNED_ID = -(1 << 63)


@dataclass(frozen=True)
class DocumentChanges:
    """A header load and its detail load, planned over the same `pending` rows: those without a detail in the target.

    Sharing the rows avoids scanning, joining and sorting the largest tables twice. `link` names the foreign key column
    that holds the header id: `UNASSIGNED_ID` if the header load will insert it, null if that load rejects the row.
    """

    pending: DataFrame
    link: str
    _headers: ChangeSet
    _details: ChangeSet

    @classmethod
    def combine(
        cls, headers: ChangeSet, details: ChangeSet, foreign_key: str
    ) -> DocumentChanges:
        """Combine the two change sets. `headers` must have been built from the pending rows of `details`."""
        header_id = F.coalesce(
            foreign_key, F.when(headers.reason.isNull(), UNASSIGNED_ID)
        )
        pending_df = headers.pending.withColumns(
            {"_lacks_header": F.col(foreign_key).isNull(), foreign_key: header_id}
        )
        return cls(pending_df, foreign_key, headers, details)

    @property
    def lacks_header(self) -> Column:
        """Whether a pending row has no existing header and is therefore part of the header load."""
        return F.col("_lacks_header")

    @property
    def headers(self) -> ChangeSet:
        return self._headers.with_pending(self.pending.filter(self.lacks_header))

    @property
    def details(self) -> ChangeSet:
        return self._details.with_pending(self.pending)


def with_header_id(
    rows: DataFrame,
    code: Column,
    headers: DataFrame,
    header_code: str,
    output_column: str,
) -> DataFrame:
    """Add each row's header id: the smallest if several headers match its `code`, null if none does.

    These are the largest joins in a migration, and neither side is ever small enough to broadcast. Codes contain the
    row id, so null is the only possible hot key. Rows with a null code are distributed by id to avoid skew, and each
    side is shuffled once.
    """
    header_ids = (
        headers.groupBy(F.col(header_code).alias("_code"))
        .agg(F.min("id").alias(output_column))
        .hint("merge")
    )
    join_condition = (
        F.coalesce(code, F.col("id").cast("string")) == F.col("_code")
    ) & code.isNotNull()
    return rows.join(header_ids, join_condition, "left").drop("_code")


def filter_missing_header(
    rows: DataFrame, code: Column, headers: DataFrame, header_code: str
) -> DataFrame:
    """Return the rows without a header, including those that cannot get one because their code is null."""
    header_codes = headers.select(header_code, F.lit(True).alias("id"))
    return (
        with_header_id(rows, code, header_codes, header_code, "_stored")
        .filter(F.col("_stored").isNull())
        .drop("_stored")
    )


def already_stored(
    rows: DataFrame,
    code: Column,
    headers: DataFrame,
    header_code: str,
    links: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that have a header. Given `links`, the details' foreign key column, also require a detail."""
    header_ids = headers.groupBy(F.col(header_code).alias("_code")).agg(
        F.min("id").alias("_header")
    )
    if links is not None:
        header_ids = header_ids.join(links.toDF("_header").distinct(), "_header")
    return rows.join(header_ids, code == F.col("_code"), "left_semi")


def filter_missing_detail(
    rows: DataFrame,
    source_ids: DataFrame,
    code: Column,
    headers: DataFrame,
    header_code: str,
    links: DataFrame,
) -> DataFrame:
    """Return the rows that have no header, or whose header is not in `links`, the details' foreign key column.

    The header id, resolved as in `with_header_id`, is added under that column's name. `source_ids` is the source's id
    column. Each code starts with its row's id, so rows and headers are range-partitioned on the same id boundaries and
    joined within each slice. The result keeps `SLICE_COLUMN` so that id assignment can reuse this shuffle; do all other
    lookups before calling this function.
    """
    (foreign_key,) = links.columns
    header_keys = headers.select(
        F.col("id").alias(foreign_key), F.col(header_code).alias("_code")
    )
    header_keys = header_keys.withColumn("id", document_source_id("_code"))
    header_keys = header_keys.filter(
        F.col("_code").contains(CODE_SEPARATOR) & F.col("id").isNotNull()
    )
    boundaries = compute_id_boundaries(source_ids.union(header_keys.select("id")))
    join_keys = [SLICE_COLUMN, "id", "_code"]
    detail_flags = links.distinct().withColumn("_detailed", F.lit(True)).hint("merge")
    first_header_has_detail = F.min(foreign_key) == F.min(
        F.when(F.col("_detailed"), F.col(foreign_key))
    )
    header_status = (
        slice_at_boundaries(
            header_keys.join(detail_flags, foreign_key, "left"), "id", boundaries
        )
        .groupBy(*join_keys)
        .agg(
            F.min(foreign_key).alias(foreign_key),
            first_header_has_detail.alias("_done"),
        )
    )
    joined_df = (
        slice_at_boundaries(rows, "id", boundaries)
        .withColumn("_code", code)
        .join(header_status.hint("merge"), join_keys, "left")
    )
    return joined_df.filter(~F.col("_done").eqNullSafe(True)).select(
        *rows.columns, foreign_key, SLICE_COLUMN
    )
