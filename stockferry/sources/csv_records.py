"""Parse potentially malformed CSV without losing any input lines.

Spark's CSV reader drops extra cells, merges the lines after an unclosed quote into one cell, and reads each file in a
single task in multiline mode. This module scans files as plain text lines in parallel instead. Whether a line ends
inside a quoted cell depends only on the line and on whether it began inside one, so record boundaries can be found with
running aggregates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import as_column, empty_to_null
from stockferry.operators.joins import lookup_join
from stockferry.runtime import estimate_size_bytes, get_max_split_bytes, stash

LINES_PER_CHUNK = 100_000
SMALL_FILE_BYTES = 1 << 20
TASK_BYTES = 16 << 20
TASKS_PER_CORE = 8

# A quote starts a quoted cell only as the cell's first character. Elsewhere, as in `5" bag`, it is a literal.
_TO_CLOSING_QUOTE = r'[^"]*+(?:""[^"]*+)*+"'
_CELL = rf'(?:"{_TO_CLOSING_QUOTE}|(?!")[^,]*+)'
_REMAINING_CELLS = rf"[^,]*+(?:,{_CELL}[^,]*+)*+\z"

_SINGLE_BYTE_CHARSET = "ISO-8859-1"
_PARSE_STATE_TYPE = "struct<begins: boolean, ends: boolean, records: bigint>"
_LINE_STATE_SCHEMA = f"part bigint, line_no bigint, is_last boolean, outside {_PARSE_STATE_TYPE}, inside {_PARSE_STATE_TYPE}"


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Recursively read the files under `path`, one row per `raw_line`, with `file_path`, `file_name` and `file_time`.

    Spark assigns each file an open cost of several megabytes, so it would start a task for every few dozen small files.
    Its line reader also takes longer to initialize than a small file takes to read. Small CSV files are therefore read
    whole and coalesced by actual size, except in streaming reads, which already limit the files per micro-batch.
    """
    reader = reader.options(lineSep="\n", recursiveFileLookup=True)
    if isinstance(reader, DataStreamReader):
        return _select_text_lines(reader.text(path))
    files = reader.load(path, "binaryFile")
    spark = files.sparkSession
    is_csv = F.col("_metadata.file_name").rlike(r"(?i)\.csv\z")
    is_small = is_csv & (
        F.col("_metadata.file_size") < min(SMALL_FILE_BYTES, get_max_split_bytes(spark))
    )
    num_partitions = max(
        TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(files) / TASK_BYTES),
    )
    lines = _split_file_lines(files.filter(is_small)).coalesce(num_partitions)
    return (
        lines
        if files.filter(~is_small).isEmpty()
        else _select_text_lines(reader.text(path).filter(~is_small)).union(lines)
    )


def _select_text_lines(text: DataFrame) -> DataFrame:
    return text.select(
        *_file_metadata_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("raw_line"),
    )


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Split binary files into lines as the text source does, stripping the BOM and preserving invalid UTF-8 bytes."""
    text = F.regexp_replace(
        F.decode("content", _SINGLE_BYTE_CHARSET), r"\A\xEF\xBB\xBF", ""
    )
    line = F.explode(F.regexp_extract_all(text, F.lit(r"(?!\z)([^\n]*+)\n?")))
    lines = files.select(
        *_file_metadata_columns(), F.lit(0).cast("bigint").alias("block"), "content"
    ).withColumn("raw_line", line)
    return lines.drop("content").withColumn(
        "raw_line", F.encode("raw_line", _SINGLE_BYTE_CHARSET).cast("string")
    )


def _file_metadata_columns() -> list[Column]:
    return [
        _url_decode("_metadata.file_path").alias("file_path"),
        _url_decode("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("file_time"),
    ]


def _url_decode(url: str) -> Column:
    decoded = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    return F.when(F.col(url).contains("%"), decoded).otherwise(F.col(url))


def mark_record_boundaries(
    scanned_lines: DataFrame, stretch_lines: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add each line's 1-based `line_no`, 0-based `record` index and `ends_in_quotes` flag.

    `stands_alone` flags single-line records. The input must come directly from `scan_lines`, before any shuffle.
    Files are split into chunks of at most `stretch_lines` lines, and each chunk is parsed speculatively for both
    initial states: outside and inside a quoted cell. The last lines of a file's chunks then determine which applies.
    """
    line = F.col("raw_line")
    has_quote = F.col("raw_line").contains('"')
    transitions = {
        "opens": has_quote & ~line.rlike(rf"\A{_CELL}{_REMAINING_CELLS}"),
        "stays_open": ~has_quote
        | ~line.rlike(rf"\A{_TO_CLOSING_QUOTE}{_REMAINING_CELLS}"),
    }
    lines = _track_quote_state(scanned_lines.withColumns(transitions), stretch_lines)
    lines = stash(
        lines.withColumn("stretch", F.struct("block", "part")).drop(
            "block", "part", *transitions
        )
    )
    chunk_offsets = stash(_compute_chunk_offsets(lines.filter("is_last")))
    passthrough_columns = scanned_lines.drop("block").columns
    if chunk_offsets.isEmpty():
        default_offsets = {
            "began_inside": F.lit(False),
            "lines_before": F.lit(0).cast("bigint"),
            "records_before": F.lit(0),
        }
        return _resolve_line_state(
            lines.withColumns(default_offsets), passthrough_columns
        )
    return stash(
        _resolve_line_state(
            lookup_join(lines, chunk_offsets, ["file_path", "stretch"]),
            passthrough_columns,
        )
    )


def _track_quote_state(lines: DataFrame, stretch_lines: int) -> DataFrame:
    """Add the `_LINE_STATE_SCHEMA` columns per chunk. A scan yields a block's lines in order, so no shuffle is needed."""

    def last_true_index(flags: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))

    def get_chunk_positions(table: pa.Table) -> np.ndarray:
        file_changed, block_changed = (
            pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
            for name in ("file_path", "block")
        )
        return (
            np.arange(len(table))
            - last_true_index(
                np.append(True, np.logical_or(file_changed, block_changed))
            )
        ) % stretch_lines

    def add_state_columns(
        table: pa.Table, positions: np.ndarray, row_offset: int
    ) -> list[pa.RecordBatch]:
        opens = table["opens"].to_numpy()
        stays_open = table["stays_open"].to_numpy()
        is_first = positions == 0
        # Each line preserves the quote state, toggles it, or resets it to a value independent of the previous state.
        chunk_start = last_true_index(is_first)
        last_reset = last_true_index(is_first | (opens == stays_open))
        toggles = np.cumsum(opens & ~stays_open)
        state_columns = {
            "part": row_offset + chunk_start,
            "line_no": positions + 1,
            "is_last": np.roll(is_first, -1),
        }
        for initial_state, began_inside in (("outside", False), ("inside", True)):
            ends_inside = np.where(is_first & began_inside, stays_open, opens)[
                last_reset
            ] ^ ((toggles - toggles[last_reset]) % 2 == 1)
            begins_inside = np.where(is_first, began_inside, np.roll(ends_inside, 1))
            cumulative_records = np.cumsum(~ends_inside)
            chunk_records = (
                cumulative_records
                - cumulative_records[chunk_start]
                + ~ends_inside[chunk_start]
            )
            state_columns[initial_state] = pa.StructArray.from_arrays(
                [begins_inside, ends_inside, chunk_records],
                ["begins", "ends", "records"],
            )
        return pa.table(
            {**dict(zip(table.column_names, table.columns)), **state_columns}
        ).to_batches()

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Buffer the last chunk of each batch, since it may continue in the next batch.
        buffered, row_offset = [], 0
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*buffered, batch]).combine_chunks()
            positions = get_chunk_positions(table)
            if num_ready := len(table) - int(positions[-1]) - 1:
                yield from add_state_columns(
                    table[:num_ready], positions[:num_ready], row_offset
                )
            buffered = table[num_ready:].to_batches()
            row_offset = row_offset + num_ready
        if buffered:
            table = pa.Table.from_batches(buffered)
            yield from add_state_columns(table, np.arange(len(table)), row_offset)

    return lines.mapInArrow(
        process_batches,
        StructType(
            [*lines.schema, *StructType.fromDDL(_LINE_STATE_SCHEMA)]
        ).toNullable(),
    )


def _resolve_line_state(lines: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    state = F.when(F.col("began_inside"), F.col("inside")).otherwise(F.col("outside"))
    return lines.select(
        *passthrough_columns,
        (null_to_zero("lines_before") + F.col("line_no")).alias("line_no"),
        state["ends"].alias("ends_in_quotes"),
        (
            null_to_zero("records_before")
            + state["records"]
            - (~state["ends"]).cast("int")
        ).alias("record"),
        (~state["begins"] & ~state["ends"]).alias("stands_alone"),
    )


def _compute_chunk_offsets(last_lines: DataFrame) -> DataFrame:
    """Return the initial quote state (`began_inside`) and line and record offsets of each chunk after a file's first."""
    file_window = Window.partitionBy("file_path").orderBy("stretch")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    record_count = F.when(F.col("began_inside"), F.col("inside.records")).otherwise(
        F.col("outside.records")
    )
    return (
        last_lines.withColumn(
            "ends",
            _ends_in_quotes(F.col("outside.ends"), F.col("inside.ends"), file_window),
        )
        .withColumn("began_inside", F.lag("ends", 1, False).over(file_window))
        .withColumns(
            {
                "lines_before": F.sum("line_no").over(preceding_window),
                "records_before": F.sum(record_count).over(preceding_window),
            }
        )
        .filter(F.col("lines_before").isNotNull())
        .select(
            "file_path", "stretch", "began_inside", "lines_before", "records_before"
        )
    )


def _ends_in_quotes(opens: Column, stays_open: Column, window: WindowSpec) -> Column:
    # Like a line, a chunk preserves the quote state, toggles it, or resets it regardless of the previous state.
    toggles = F.count_if(opens & ~stays_open).over(_cumulative_window(window))
    reset_offset = F.last(
        F.when(opens == stays_open, toggles + opens.cast("int")), ignorenulls=True
    ).over(_cumulative_window(window))
    return (toggles + null_to_zero(reset_offset)) % 2 == 1


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def assemble_records(lines: DataFrame, *file_columns: str) -> DataFrame:
    """Merge marked lines into one row per record, with its first `line_no`, full `raw_line` and `file_columns`.

    Only multiline records are shuffled.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "raw_line")))[
        "raw_line"
    ]
    multiline_groups = lines.filter(~F.col("stands_alone")).groupBy(
        "file_path", "record", *file_columns
    )
    multiline_records = multiline_groups.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("raw_line"),
    ).drop("record")
    return (
        lines.filter("stands_alone")
        .select(*multiline_records.columns)
        .union(multiline_records)
    )


def split_cells(record: Column | str) -> Column:
    """Split a record into unquoted cells, with null for empty cells.

    Return null if a quote is unclosed or text follows a closing quote.
    """
    record = as_column(record)
    text = F.when(
        record.endswith("\r"), F.regexp_replace(record, r"\r\z", "")
    ).otherwise(record)

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return empty_to_null(F.when(cell.startswith('"'), unescaped).otherwise(cell))

    cells = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(f"({_CELL}),"))
    plain_cells = F.when(
        ~record.contains('"'), F.transform(F.split(text, ","), empty_to_null)
    )
    return plain_cells.when(
        text.rlike(rf"\A{_CELL}(?:,{_CELL})*+\z"), F.transform(cells, unquote)
    )
