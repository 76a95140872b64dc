"""Apply a change set: assign surrogate keys, append the valid rows and quarantine the rejects."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.operators.numbering import number_where
from stockferry.operators.shaping import create_literal_df, union_all
from stockferry.plans.change_set import ChangeSet, new_id_column
from stockferry.plans.documents import DocumentChanges
from stockferry.runtime import Workspace, run_concurrently, pin
from stockferry.sources.scripts import target_insert_statement, write_script
from stockferry.sources.tables import save_table
from stockferry.sources.targets import Target

log = logging.getLogger(__name__)

# Maps each table name to the (append, reject) conditions for its pending rows.
_WriteConditions = Mapping[str, tuple[Column, Column]]


@dataclass(frozen=True)
class LoadResult:
    """Result of one load: the appended `rows`, the quarantined `rejects` and the input source rows (`offered`).

    `present` is the number of input rows that already existed in the target, or None if they were not counted.
    """

    step: str
    table: str
    offered: DataFrame
    rows: DataFrame
    rejects: DataFrame
    appended: int
    rejected: int
    present: int | None


@dataclass(frozen=True)
class Loader:
    """Writes change sets to `target`, using `run_time` as the audit timestamp.

    Each step writes the rejects of its latest run to `quarantine_dir`, and its appended rows to `script_dir` as
    INSERT statements. Either output is skipped if its directory is not set. With `count_present`, each load
    independently counts the rows already in the target, so that dropped rows show up in `build_load_report`.
    New ids exceed both a table's `reserved_ids` entry and its current maximum id. `compress_scripts` gzips scripts.
    """

    target: Target
    run_time: datetime
    quarantine_dir: str | None = None
    script_dir: str | None = None
    count_present: bool = False
    reserved_ids: Mapping[str, int] = field(default_factory=dict)
    compress_scripts: bool = False

    def apply(self, change: ChangeSet) -> LoadResult:
        """Append the change set's valid rows, continuing the table's id sequence in source order.

        The pending rows are materialized first because they are derived from the table being appended to.
        """
        with Workspace(self.target.spark):
            pending, counts = self._settle(
                change, {change.table: _append_and_reject_conditions(change)}, [change]
            )
            return self._store(change.with_pending(pending), *counts[change.table])

    def apply_documents(self, plan: Callable[[], DocumentChanges]) -> list[LoadResult]:
        """Append headers, then their details. Each call to `plan` diffs against the current state of the target."""
        changes = plan()
        if self.target.numbers_own_rows:
            headers = self.apply(changes.headers)
            return [headers, self.apply(plan().details)]

        headers = changes.headers
        details = changes.details
        conditions = {
            headers.table: _append_and_reject_conditions(headers, changes.lacks_header),
            details.table: _append_and_reject_conditions(details),
        }
        header_id = F.coalesce(new_id_column(headers.table), changes.link)
        with Workspace(self.target.spark):
            pending, counts = self._settle(details, conditions, [headers, details])
            changes = replace(
                changes, pending=pending.withColumn(changes.link, header_id)
            )
            return [
                self._store(change, *counts[change.table])
                for change in (changes.headers, changes.details)
            ]

    def set_aside(self, step: str, rejects: DataFrame) -> DataFrame:
        """Quarantine `rejects`, overwriting the step's previous rejects so that reruns do not create duplicates."""
        return (
            save_table(rejects, f"{self.quarantine_dir}/{step}")
            if self.quarantine_dir
            else pin(rejects)
        )

    def _settle(
        self,
        change: ChangeSet,
        conditions: _WriteConditions,
        change_sets: Sequence[ChangeSet],
    ) -> tuple[DataFrame, dict[str, tuple[int, int, int | None]]]:
        """Materialize the pending rows with new ids and count the new, rejected and existing rows per table."""
        count_tasks = (partial(self._present, change_set) for change_set in change_sets)
        (df, counts), *present_counts = run_concurrently(
            self.target.spark, [partial(self._number, change, conditions), *count_tasks]
        )
        return df, {
            change_set.table: (*counts[change_set.table], present_count)
            for change_set, present_count in zip(
                change_sets, present_counts, strict=True
            )
        }

    def _present(self, change: ChangeSet) -> int | None:
        if not self.count_present:
            return None
        return change.present().count() if change.present else 0

    def _number(
        self, change: ChangeSet, conditions: _WriteConditions
    ) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
        if "id" not in self.target.schemas[change.table].names:
            df = pin(change.pending)
            return df, {
                change.table: df.agg(*map(F.count_if, conditions[change.table])).first()
            }
        id_conditions = {
            new_id_column(table): is_valid
            for table, (is_valid, _) in conditions.items()
        }
        reject_conditions = {
            table: is_rejected for table, (_, is_rejected) in conditions.items()
        }
        source_ids = change.offered.select("id") if change.is_large else None
        numbering_task = partial(
            number_where,
            change.pending,
            change.order,
            id_conditions,
            reject_conditions,
            source_ids,
        )
        last_id_tasks = (partial(self._last_id, table) for table in conditions)
        (df, counts), *last_ids = run_concurrently(
            self.target.spark, [numbering_task, *last_id_tasks]
        )
        df = df.withColumns(
            {
                name: F.col(name) + last_id
                for name, last_id in zip(id_conditions, last_ids, strict=True)
            }
        )
        return df, {
            table: (counts[new_id_column(table)], counts[table]) for table in conditions
        }

    def _last_id(self, table: str) -> int:
        last_id = self.target.last_id(table)
        return max(last_id, self.reserved_ids.get(table, last_id))

    def _store(
        self,
        change: ChangeSet,
        append_count: int,
        reject_count: int,
        present_count: int | None,
    ) -> LoadResult:
        spark = self.target.spark
        schema = self.target.schemas[change.table]
        new_rows, rejects = change.new_rows(schema, self.run_time), change.rejects()
        new_rows = (
            new_rows if append_count else create_literal_df(spark, [], new_rows.schema)
        )

        def append_rows() -> DataFrame:
            # Write the script first: once the rows are appended, a rerun can no longer identify them as new.
            if self.script_dir:
                sorted_rows = (
                    new_rows.sortWithinPartitions("id")
                    if "id" in schema.names
                    else new_rows
                )
                statement = target_insert_statement(change.table, schema)
                path = f"{self.script_dir}/{change.step}"
                output_dir = write_script(
                    sorted_rows, statement, path, self.compress_scripts
                )
                log.info("%s: the script is in %s", change.step, output_dir)
            return (
                self.target.append(change.table, new_rows) if append_count else new_rows
            )

        quarantine_rejects = partial(
            self.set_aside, change.step, rejects if reject_count else rejects.limit(0)
        )
        appended_df, quarantined_df = run_concurrently(
            spark, [append_rows, quarantine_rejects]
        )
        log.info(
            "%s: appended %d rows to %s, rejected %d",
            change.step,
            append_count,
            change.table,
            reject_count,
        )
        return LoadResult(
            change.step,
            change.table,
            change.offered,
            appended_df,
            quarantined_df,
            append_count,
            reject_count,
            present_count,
        )


def _append_and_reject_conditions(
    change: ChangeSet, row_filter: Column | bool = True
) -> tuple[Column, Column]:
    """Return the (append, reject) conditions for the pending rows that match `row_filter`."""
    return change.reason.isNull() & row_filter, change.reason.isNotNull() & row_filter


def build_load_report(loads: Sequence[LoadResult]) -> DataFrame:
    """Return one row per load, reconciling the input count (`offered`) with `present`, `appended` and `rejected`."""
    return union_all(
        load.offered.select(
            F.lit(step_no).alias("step_no"),
            F.lit(load.step).alias("step"),
            F.count("*").alias("offered"),
            F.lit(load.present).cast("bigint").alias("present"),
            F.lit(load.appended).cast("bigint").alias("appended"),
            F.lit(load.rejected).cast("bigint").alias("rejected"),
        )
        for step_no, load in enumerate(loads, start=1)
    )
