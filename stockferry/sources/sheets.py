"""Stock sheets: hand-typed CSV counts with the columns Code, Area, Particular, Qty and Rate."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.functions.numbers import parse_plain_number
from stockferry.functions.text import empty_to_null, lower_case
from stockferry.operators.joins import salted_join
from stockferry.operators.numbering import (
    SLICE_COLUMN,
    number_sliced_rows,
    slice_by_range,
)
from stockferry.runtime import stash
from stockferry.schemas import MONEY, QUANTITY
from stockferry.sources.csv_records import (
    assemble_records,
    mark_record_boundaries,
    scan_lines,
    split_cells,
)
from stockferry.sources.folders import NO_MAX_FILE_AGE_OPTIONS
from stockferry.sources.tables import save_table

log = logging.getLogger(__name__)

PLAIN_HEADER = ("Code", "Area", "Particular", "Qty", "Rate")
NUMBERED_HEADER = ("row_no", *PLAIN_HEADER)
CELL_COLUMNS = tuple(name.lower() for name in PLAIN_HEADER)
LINEAGE_COLUMNS = ("file_path", "file_name", "line_no", "raw_line")

_MAX_REPORTED_FILES = 100


class ParsedSheets(NamedTuple):
    """Stock sheet lines, split into well-formed and malformed records.

    Every non-header line is in one of the two DataFrames, with its `LINEAGE_COLUMNS`. A multiline record is one row.

    Attributes:
        lines: `row_no`, `file_time` and the five cells, kept as strings to preserve codes such as '007' and 'NA'.
        malformed: Rejected lines with a `reason`: `bad_header` or `unclosed_quote` for all lines of a rejected file,
            `bad_cells` for a line that does not split into its header's columns, or `bad_row_no`.
    """

    lines: DataFrame
    malformed: DataFrame


def read_sheets(
    spark: SparkSession, path: str, skip_refused: bool = False
) -> ParsedSheets:
    """Recursively read and validate all CSV files under `path`. See `parse_sheets`."""
    return parse_sheets(scan_lines(spark.read, path), skip_refused)


def stream_sheets(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream the raw text of CSV files arriving at `path`. Pass each micro-batch to `parse_sheets`."""
    return scan_lines(
        spark.readStream.options(
            **NO_MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
        ),
        path,
    )


def parse_sheets(
    raw_df: DataFrame, skip_refused: bool = False, after: int = 0
) -> ParsedSheets:
    """Parse scanned files into cells using each file's own header, which may reorder columns or include extra ones.

    A file is rejected if its header does not contain each of the five columns exactly once, or if it ends with an
    unclosed quote. This raises a `MigrationError` naming the file; with `skip_refused`, a warning is logged instead
    and only that file is treated as malformed.
    If every accepted file has a `row_no` column, it defines the line order. Otherwise, lines are numbered by file
    path and position, starting at `after` + 1.
    """
    lines_df = mark_record_boundaries(raw_df)
    files_df = stash(_validate_file_headers(lines_df))
    _report_rejected_files(files_df, skip_refused)
    is_rejected = F.col("reason").isNotNull()
    has_row_numbers = files_df.filter(
        ~is_rejected & ~F.array_contains("header", "row_no")
    ).isEmpty()

    body_df = salted_join(lines_df, files_df, "file_path", "inner").filter(
        F.col("line_no") > 1
    )
    records_df = assemble_records(
        body_df.filter(~is_rejected), "file_name", "file_time", "header"
    )
    row_no = _get_cell("row_no").try_cast("bigint")
    reason = F.when(~F.array_size("cells").eqNullSafe(F.size("header")), "bad_cells")
    reason = reason.when(row_no.isNull() & has_row_numbers, "bad_row_no").alias(
        "reason"
    )
    cells = split_cells("raw_line")
    output_columns = [
        row_no.alias("row_no"),
        *map(_get_cell, CELL_COLUMNS),
        "file_time",
        *LINEAGE_COLUMNS,
        reason,
    ]
    if has_row_numbers:
        records_df = stash(
            records_df.withColumn("cells", cells).select(*output_columns)
        )
    else:
        sort_keys = ["file_path", "line_no"]
        records_df = (
            slice_by_range(records_df, sort_keys)
            .withColumn("cells", cells)
            .select(*output_columns, SLICE_COLUMN)
        )
        records_df = number_sliced_rows(
            records_df, sort_keys, {"row_no": ~is_rejected}
        ).rows
        records_df = records_df.withColumn("row_no", F.col("row_no") + after)
    malformed_dfs = [
        df.filter(is_rejected).select(*LINEAGE_COLUMNS, "reason")
        for df in (body_df, records_df)
    ]
    return ParsedSheets(
        records_df.filter(~is_rejected).drop("reason"),
        malformed_dfs[0].union(malformed_dfs[1]),
    )


def cast_sheet_lines(lines_df: DataFrame) -> DataFrame:
    """Convert empty cells and unparseable numbers to null, and add each line's first validation error as `problem`."""
    text_columns = {
        name: empty_to_null(name) for name in ("code", "area", "particular")
    }
    numeric_columns = {
        "qty": parse_plain_number("qty", QUANTITY),
        "rate": parse_plain_number("rate", MONEY),
    }
    return lines_df.withColumns(
        {**text_columns, **numeric_columns, "problem": _validation_error()}
    )


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines with a missing code or an unparseable number, with their raw values and a `reason`."""
    return lines_df.withColumn("reason", _validation_error()).filter(
        F.col("reason").isNotNull()
    )


def validate_sheets(sheets: ParsedSheets, quarantine_dir: str) -> DataFrame:
    """Save invalid lines to `sheet_lines` and quarantine malformed ones.

    Returns all well-formed lines, including the invalid ones, cast to their column types.
    """
    save_table(find_invalid_lines(sheets.lines), f"{quarantine_dir}/sheet_lines")
    return cast_sheet_lines(quarantine_malformed_lines(sheets, quarantine_dir)).select(
        "row_no", *CELL_COLUMNS, "problem"
    )


def quarantine_malformed_lines(sheets: ParsedSheets, quarantine_dir: str) -> DataFrame:
    """Store the malformed lines as `malformed_sheet_lines`, warn if there are any, and return the others."""
    path = f"{quarantine_dir}/malformed_sheet_lines"
    if malformed_count := save_table(sheets.malformed, path).count():
        log.warning(
            "%d malformed stock sheet lines are left out and listed in %s",
            malformed_count,
            path,
        )
    return sheets.lines


def _validate_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its lowercase `header` and its rejection `reason`, if any."""
    # A single-line record starts and ends outside quotes, so skipping it does not change the file's final quote state.
    relevant_lines_df = lines_df.filter(
        (F.col("line_no") == 1) | ~F.col("stands_alone")
    )
    files_df = relevant_lines_df.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("raw_line"))).alias("header"),
        F.max_by("ends_in_quotes", "line_no").alias("ends_in_quotes"),
    )
    header = F.transform(
        split_cells("header"),
        lambda name: F.coalesce(lower_case(F.trim(name)), F.lit("")),
    )
    matched_columns = F.sort_array(
        F.filter("header", lambda name: name.isin(*CELL_COLUMNS))
    )
    reason = F.when(
        ~matched_columns.eqNullSafe(F.lit(sorted(CELL_COLUMNS))), "bad_header"
    )
    reason = reason.when(F.col("ends_in_quotes"), "unclosed_quote")
    return files_df.withColumn("header", header).select(
        "file_path", "header", reason.alias("reason")
    )


def _report_rejected_files(files_df: DataFrame, skip_refused: bool) -> None:
    rejected_df = files_df.filter(F.col("reason").isNotNull())
    if details := [
        f"{row.file_path} ({row.reason})"
        for row in rejected_df.orderBy("file_path").take(_MAX_REPORTED_FILES)
    ]:
        message = f"{rejected_df.count()} stock sheet(s) refused: {', '.join(details)}"
        if not skip_refused:
            raise MigrationError(message)
        log.warning(message)


def _get_cell(name: str) -> Column:
    return F.get("cells", F.array_position("header", name).cast("int") - 1).alias(name)


def _validation_error() -> Column:
    return (
        F.when(empty_to_null("code").isNull(), "no_code")
        .when(
            (F.col("qty") != "") & parse_plain_number("qty", QUANTITY).isNull(),
            "bad_qty",
        )
        .when(
            (F.col("rate") != "") & parse_plain_number("rate", MONEY).isNull(),
            "bad_rate",
        )
    )
