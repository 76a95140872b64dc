"""Entry points for end-to-end migrations from a legacy source to a target."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from stockferry.migration.loader import LoadResult, Loader
from stockferry.migration.steps import Migration, SheetLoadSteps
from stockferry.plans.receipts import join_receipt_dimensions
from stockferry.runtime import run_concurrently
from stockferry.schemas import PRODUCERS, PRODUCTS
from stockferry.sources.csv_files import export_tables
from stockferry.sources.legacy import LegacySource
from stockferry.sources.sheets import (
    ParsedSheets,
    read_sheets,
    quarantine_malformed_lines,
)
from stockferry.sources.targets import Target

log = logging.getLogger(__name__)


def migrate(
    source: LegacySource,
    target: Target,
    sheet: str | DataFrame | None,
    run_time: datetime,
    work_dir: str,
    *,
    movements: bool = False,
    scripts: bool = True,
    compress: bool | None = None,
    unique_keys: bool = False,
    skip_refused: bool = False,
) -> list[LoadResult]:
    """Export the legacy database, load its master data into the target and import the stock sheet.

    Args:
        sheet: path to the sheet's CSV files, all validated before any write to the target, or a DataFrame of lines.
            The import is not idempotent, so it runs last; pass None on a rerun to avoid double-counting stock.
        run_time: audit timestamp for every new row.
        work_dir: parent of the `export`, `quarantine` and `scripts` output directories.
        movements: also migrate receipts and shipments.
        scripts: write each change set as an INSERT script.
        compress: gzip the export and the scripts. Defaults to the value of `movements`, because the uncompressed
            statements for movements are many times larger than the source.
        unique_keys: fail a load that has duplicate natural keys.
        skip_refused: quarantine a sheet with an invalid header or an unclosed quote instead of failing.

    Returns the load results in order; use `build_load_report` to summarize them as a DataFrame.
    """
    quarantine_dir = f"{work_dir}/quarantine"
    spark = target.spark
    compress = movements if compress is None else compress

    def read_sheet_lines() -> DataFrame | None:
        return (
            quarantine_malformed_lines(
                read_sheets(spark, sheet, skip_refused), quarantine_dir
            )
            if isinstance(sheet, str)
            else sheet
        )

    export_task = partial(
        export_tables, source.database, f"{work_dir}/export", compress
    )
    lines, export_dirs = run_concurrently(spark, [read_sheet_lines, export_task])
    for table, export_dir in export_dirs.items():
        log.info("%s: the export is in %s", table, export_dir)
    script_dir = f"{work_dir}/scripts" if scripts else None
    loader = Loader(
        target,
        run_time,
        quarantine_dir,
        script_dir,
        count_present=True,
        compress_scripts=compress,
    )
    migration = Migration(loader, source, unique_keys=unique_keys)
    loads = migration.master_data()
    if movements:
        loads += migration.movements()
    if lines is not None:
        loads += migration.stock_sheet(lines)
    return loads


def import_sheets(
    sheet_path: str,
    target: Target,
    run_time: datetime,
    work_dir: str,
    skip_refused: bool = False,
) -> tuple[list[LoadResult], ParsedSheets]:
    """Run only the sheet import of `migrate` on `sheet_path`. Return both load results and the parsed sheets."""
    sheets = read_sheets(target.spark, sheet_path, skip_refused)
    loader = Loader(
        target,
        run_time,
        f"{work_dir}/quarantine",
        f"{work_dir}/scripts",
        count_present=True,
    )
    return (
        SheetLoadSteps(loader).stock_sheet(
            quarantine_malformed_lines(sheets, loader.quarantine_dir)
        ),
        sheets,
    )


def migrate_master_data(
    source: LegacySource, target: Target, run_time: datetime, work_dir: str
) -> tuple[list[LoadResult], DataFrame]:
    """Load only the master data, skipping the export and sheet import; rejects go to `<work_dir>/quarantine`.

    Returns the load results and, for inspection, the receipts joined to their producers and products after the load.
    """
    loads = Migration(
        Loader(target, run_time, f"{work_dir}/quarantine"), source
    ).master_data()
    return loads, join_receipt_dimensions(
        source.receipts, source.producers, target.read(PRODUCERS), target.read(PRODUCTS)
    )
