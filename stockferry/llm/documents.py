"""Helpers for processing text in Arrow batches and joining the results back to the source documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20

Item = TypeVar("Item")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, aliased to `text`, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def document_key(*context_columns: str) -> Column:
    """Build the join key `key` from `doc_id` and a hash of the text and `context_columns`.

    Unlike `doc_id` alone, the key is null-safe and distinguishes different texts that share an id. Unlike a hash of
    the text alone, it does not cause skew when a text has many duplicates.
    """
    return F.struct(
        "doc_id", F.xxhash64("text", *context_columns).alias("content")
    ).alias("key")


def add_document_keys(docs_df: DataFrame, *context_columns: str) -> DataFrame:
    """Return each document's `key`, with its original columns nested in a `row` struct to avoid name collisions."""
    return docs_df.select(document_key(*context_columns), F.struct("*").alias("row"))


def replace_texts(keyed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the `row` struct from `add_document_keys`, replacing its text wherever `new_text` is not null.

    If there is an `n_chars` column, it is recomputed for the updated rows.
    """
    row_schema = keyed_df.schema["row"].dataType
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(row_schema["n_chars"].dataType)
        )
    output_row = F.when(F.col("text").isNull(), F.col("row")).otherwise(updated_row)
    return (
        keyed_df.select("row", new_text.alias("text"))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def rewrite_texts(
    keyed_df: DataFrame, edits_column: str, rewrite_fn: Callable[[str, list], str]
) -> DataFrame:
    """Call `replace_texts` with `rewrite_fn(text, edits)` for rows that have a non-empty array in `edits_column`."""
    schema, arrow_schema = build_result_schema(
        keyed_df.select("row"), "rewritten string"
    )

    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            pairs = zip(batch["text"].to_pylist(), batch[edits_column].to_pylist())
            rewritten = [
                rewrite_fn(text, edits) if edits else None for text, edits in pairs
            ]
            yield pa.record_batch([batch["row"], rewritten], schema=arrow_schema)

    text = (
        F.when(F.size(edits_column) > 0, sanitize_text("row.text"))
        .otherwise("")
        .alias("text")
    )
    return replace_texts(
        keyed_df.select("row", text, edits_column).mapInArrow(rewrite_batches, schema),
        F.col("rewritten"),
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `max_bytes` of `text`. An oversized text gets its own slice."""
    for batch in batches:
        offsets = np.append(
            0, np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
        )
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def chunk_by_size(
    items: Iterable[Item],
    size_fn: Callable[[Item], int],
    target_size: int = SLICE_BYTES,
) -> Iterator[list[Item]]:
    """Group items into chunks, ending each chunk once its total size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def build_result_schema(df: DataFrame, result_ddl: str) -> tuple[StructType, pa.Schema]:
    """Return nullable Spark and Arrow schemas with the columns of `df` followed by those in `result_ddl`."""
    schema = StructType(
        df.schema.fields + StructType.fromDDL(result_ddl).fields
    ).toNullable()
    return schema, to_arrow_schema(schema)


def map_texts(
    df: DataFrame, batch_fn: Callable[[pa.Array], Sequence], result_ddl: str
) -> DataFrame:
    """Replace the non-null `text` column with the `result_ddl` columns that `batch_fn` computes per slice of texts."""
    schema, arrow_schema = build_result_schema(df.drop("text"), result_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *batch_fn(batch["text"])],
                schema=arrow_schema,
            )

    return df.mapInArrow(map_batches, schema)
