"""Column profiling for a database, and value overlap between the columns of two databases."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.shaping import create_literal_df, union_all
from stockferry.runtime import run_concurrently, get_shuffle_partitions
from stockferry.schemas import BOOLEAN, INTEGER, TEXT, columns
from stockferry.sources.databases import Database

CHUNK_BYTES = 32 << 20
TASK_CELLS = 2_000_000

_COUNTS_SCHEMA = columns(column_no=INTEGER, value=TEXT, count=INTEGER)
_LABELS_SCHEMA = columns(
    column_no=INTEGER, table_name=TEXT, column_name=TEXT, is_text=BOOLEAN
)


def _build_column_labels(
    tables: Mapping[str, DataFrame],
) -> tuple[dict[str, int], DataFrame]:
    """Return each table's starting `column_no` and a DataFrame with one row of labels per column."""
    offsets, labels = {}, []
    for table, df in tables.items():
        offsets[table] = len(labels)
        labels += [
            (i, table, field.name, field.dataType == TEXT)
            for i, field in enumerate(df.schema, len(labels))
        ]
    return offsets, create_literal_df(
        next(iter(tables.values())).sparkSession, labels, _LABELS_SCHEMA
    )


def _unpivot_tables(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return all cells as (`column_no`, `value`) rows, scanning each table once, along with the column labels."""
    (offsets, labels_df), cell_dfs = _build_column_labels(tables), []
    for table, df in tables.items():
        values = F.array(*(F.col(name).cast("string") for name in df.columns))
        long_df = df.select(F.posexplode(values).alias("position", "value"))
        cell_dfs.append(
            long_df.select(
                (F.col("position") + offsets[table]).cast(INTEGER).alias("column_no"),
                "value",
            )
        )
    return union_all(cell_dfs), labels_df


def _count_values_per_chunk(df: DataFrame, offset: int) -> DataFrame:
    """Count each `value` per `column_no` (numbered from `offset`) within chunks of about `CHUNK_BYTES`.

    This pre-aggregates frequent values before the shuffle. Spark's own partial aggregation would hold all of a task's
    values in memory.
    """

    def count_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column_no, column in enumerate(
            pa.Table.from_batches(chunk).columns if chunk else [], offset
        ):
            values, counts = column.value_counts().flatten()
            yield pa.record_batch(
                {
                    "column_no": pa.repeat(column_no, len(values)),
                    "value": values,
                    "count": counts,
                }
            )

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            chunk_bytes += batch.nbytes
            if chunk_bytes >= CHUNK_BYTES:
                yield from count_values(chunk)
                chunk, chunk_bytes = [], 0
        yield from count_values(chunk)

    return df.select(*(F.col(name).cast("string") for name in df.columns)).mapInArrow(
        count_chunks, _COUNTS_SCHEMA
    )


def profile_columns(database: Database) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus empty and padded counts and max length for text.

    Values are repartitioned into one task per `TASK_CELLS` cells so that task memory does not grow with the database.
    """
    spark = database.spark
    tables = {table: database.read(table) for table in database.table_names()}
    offsets, labels_df = _build_column_labels(tables)
    row_counts = run_concurrently(spark, [df.count for df in tables.values()])
    cell_count = sum(
        row_count * len(df.columns)
        for row_count, df in zip(row_counts, tables.values(), strict=True)
    )
    value, frequency = F.col("value"), F.col("count")
    stats_df = (
        union_all(
            _count_values_per_chunk(df, offsets[table]) for table, df in tables.items()
        )
        .repartition(
            max(get_shuffle_partitions(spark), math.ceil(cell_count / TASK_CELLS)),
            "column_no",
            "value",
        )
        .groupBy("column_no", "value")
        .agg(F.sum(frequency).alias("count"))
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(value == "", frequency)).alias("empty_count"),
            F.sum(F.when(value != strip("value"), frequency)).alias("padded_count"),
            F.max(F.length(value)).cast(INTEGER).alias("max_length"),
        )
    )
    return labels_df.join(stats_df, "column_no", "left").select(
        "table_name",
        "column_name",
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        *(
            F.when(F.col("is_text"), null_to_zero(name)).alias(name)
            for name in ("empty_count", "padded_count")
        ),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _select_text_columns(database: Database, side: str) -> dict[str, DataFrame]:
    tables = {
        f"{side}:{table}": database.read(table) for table in database.table_names()
    }
    text_cols = {
        table: [field.name for field in df.schema if field.dataType == TEXT]
        for table, df in tables.items()
    }
    return {
        table: df.select(*text_cols[table])
        for table, df in tables.items()
        if text_cols[table]
    }


def rank_column_overlaps(source: Database, target: Database) -> DataFrame:
    """For each source text column, rank the target text columns by the number of distinct trimmed values in common.

    Each value is reduced to a bitset of the columns that contain it, and values are then counted per bitset.
    Columns are paired only after this aggregation, so the full data is shuffled once.
    """
    source_tables = _select_text_columns(source, "source")
    target_tables = _select_text_columns(target, "target")
    cells_df, labels_df = _unpivot_tables({**source_tables, **target_tables})
    source_count = sum(len(df.columns) for df in source_tables.values())
    column_count = source_count + sum(len(df.columns) for df in target_tables.values())

    bit = F.expr("shiftleft(1L, int(column_no % 64))")
    words = (
        F.when(F.shiftright("column_no", 6) == word, bit).otherwise(0)
        for word in range(column_count // 64 + 1)
    )
    bitset_counts_df = (
        cells_df.select("column_no", strip("value").alias("value"))
        .filter(F.col("value") != "")
        .groupBy("value")
        .agg(F.array(*map(F.bit_or, words)).alias("bits"))
        .groupBy("bits")
        .count()
    )

    def explode_set_bits(indices: range) -> Column:
        """Explode the indices whose bit is set, plus a null wildcard that yields the other side's distinct count."""
        set_bits = F.filter(
            F.lit(list(indices)),
            lambda i: F.getbit(F.col("bits")[F.shiftright(i, 6)], i % 64) == 1,
        )
        return F.explode(F.array_append(set_bits, None))

    def get_column_names(side: str) -> DataFrame:
        full_name = F.concat_ws(
            ".", F.substring_index("table_name", ":", -1), "column_name"
        )
        return labels_df.select(
            F.col("column_no").alias(side), full_name.alias(f"{side}_column")
        )

    totals = {
        f"{side}_values": F.max("shared_values").over(Window.partitionBy(side))
        for side in ("source", "target")
    }
    window = Window.partitionBy("source").orderBy(
        F.desc("shared_values"), "target_column"
    )
    return (
        bitset_counts_df.withColumn("source", explode_set_bits(range(source_count)))
        .withColumn("target", explode_set_bits(range(source_count, column_count)))
        .groupBy("source", "target")
        .agg(F.sum("count").alias("shared_values"))
        .withColumns(totals)
        .join(get_column_names("source"), "source")
        .join(get_column_names("target"), "target")
        .select(
            "source_column",
            "target_column",
            "shared_values",
            *totals,
            F.row_number().over(window).alias("place"),
        )
    )
