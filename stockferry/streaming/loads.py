"""Incremental loads that run on each micro-batch of new legacy rows.

Like the batch loads, they diff against the target to decide what to insert, so replayed batches and duplicate
deliveries add no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.codes import source_id_between
from stockferry.functions.text import strip
from stockferry.migration.loader import Loader
from stockferry.operators.id_ranges import compute_id_ranges, in_any_range
from stockferry.operators.shaping import create_literal_df
from stockferry.plans.documents import DocumentChanges
from stockferry.plans.parties import plan_clients, build_producer_crosswalk
from stockferry.plans.receipts import plan_receipts
from stockferry.runtime import pin, stash
from stockferry.schemas import (
    CLIENTS,
    INTEGER,
    PRODUCERS,
    RECEIPT_DETAILS,
    RECEIPT_HEADERS,
    TEXT,
    columns,
    extend_schema,
)
from stockferry.sources.targets import Target
from stockferry.streaming.job import StreamJob, batch_label


class _StreamingLoad(StreamJob):
    """Base class that records the last id in `table` on first start. Rows with a larger id belong to this job."""

    def __init__(
        self,
        rows: DataFrame,
        target: Target,
        table: str,
        job_dir: str,
        clock: Callable[[], datetime],
    ):
        super().__init__(rows, job_dir)
        self.target = target
        self.clock = clock
        self.quarantine = self._table(
            "quarantine", extend_schema(rows.schema, reason=TEXT)
        )
        start_table = self._table("start", columns(last_id=INTEGER))
        if not start_table.folder.current():
            start_table.append(
                create_literal_df(
                    self.spark, [(target.last_id(table),)], start_table.schema
                )
            )
        self._start_id = start_table.read().first().last_id

    def _loader(self) -> Loader:
        return Loader(self.target, self.clock())

    def _own_rows(self, table: str) -> DataFrame:
        return self.target.read(table).filter(F.col("id") > self._start_id)


class ReceiptMigration(_StreamingLoad):
    """Insert a header and a detail row for each incoming receipt, unless it had a header before the job started."""

    def __init__(
        self,
        receipts: DataFrame,
        producers: DataFrame,
        target: Target,
        job_dir: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(receipts, target, RECEIPT_HEADERS, job_dir, clock)
        self._producer_ids = pin(
            build_producer_crosswalk(producers, target.read(PRODUCERS))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        id_ranges = compute_id_ranges(batch_df, "id")
        if not id_ranges:
            return
        # Only headers whose receipt id is in the batch's id ranges can match, so this filter skips most of the table.
        header_filter = in_any_range(id_ranges, partial(source_id_between, "bill_code"))
        receipts_df = batch_df.dropDuplicates(["id"])

        def plan_changes() -> DocumentChanges:
            headers_df = self.target.read_where(RECEIPT_HEADERS, header_filter)
            job_header_ranges = compute_id_ranges(
                headers_df.filter(F.col("id") > self._start_id), "id"
            )
            details_df = self.target.read_where(
                RECEIPT_DETAILS,
                in_any_range(job_header_ranges, F.col("batch_entry_id").between),
            )
            is_job_header = F.col("batch_entry_id") > self._start_id
            changes = plan_receipts(
                receipts_df, headers_df, details_df, self._producer_ids
            )
            return replace(
                changes,
                pending=changes.pending.filter(changes.lacks_header | is_job_header),
            )

        load_result, _ = self._loader().apply_documents(plan_changes)
        if load_result.rejected:
            quarantined_df = self.quarantine.read().filter(
                in_any_range(id_ranges, F.col("id").between)
            )
            self.quarantine.append(
                load_result.rejects.join(quarantined_df, "id", "left_anti")
            )
            self.quarantine.compact("id")
        for table in (RECEIPT_HEADERS, RECEIPT_DETAILS):
            self.target.compact(table, "id")

    def result(self) -> DataFrame:
        headers_df = self._own_rows(RECEIPT_HEADERS).withColumnRenamed(
            "id", "header_id"
        )
        details_df = self.target.read(RECEIPT_DETAILS).withColumnRenamed(
            "batch_entry_id", "header_id"
        )
        return headers_df.join(details_df, "header_id").select(
            "bill_code",
            "header_id",
            "bill_total",
            "producer_id",
            "product_id",
            "quantity",
        )


class NewClientLoad(_StreamingLoad):
    """Insert clients missing from the target, deduplicated by name within and across batches."""

    def __init__(
        self,
        clients: DataFrame,
        target: Target,
        job_dir: str,
        clock: Callable[[], datetime] = datetime.now,
    ):
        super().__init__(clients, target, CLIENTS, job_dir, clock)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        is_name_null = F.col("client_name").isNull()
        # Nulls sort first, so max picks a row with an address whenever the name has one.
        preferred_details = F.max(F.struct("address", "client_desc")).alias("details")
        deduplicated_df = stash(
            batch_df.filter(~is_name_null)
            .groupBy(strip("client_name").alias("client_name"))
            .agg(preferred_details)
        )
        clients_df = deduplicated_df.select("client_name", "details.*").unionByName(
            batch_df.filter(is_name_null)
        )
        existing_df = self.target.read(CLIENTS).join(
            deduplicated_df, strip("name") == F.col("client_name"), "left_semi"
        )
        load_result = self._loader().apply(plan_clients(clients_df, existing_df))
        if load_result.rejected:
            self.quarantine.append_once(load_result.rejects, batch_label(batch_id))
        self.target.compact(CLIENTS, "id")

    def result(self) -> DataFrame:
        return self._own_rows(CLIENTS).select("name", "billing_address", "description")
