"""Format conversations for training, with a loss mask, attachment references and expanded token counts."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.llm.bpe import Encoder, read_tokenizer
from stockferry.llm.chat_template import (
    PlaceholderExpansion,
    Flattener,
    parse_turns,
    typed_part,
    unescape,
)
from stockferry.llm.documents import chunk_by_size, build_result_schema, sanitize_text
from stockferry.llm.words import sizes_to_offsets
from stockferry.runtime import stash

SEGMENT_TURNS = 1024

_LAST_BLOCK = 2**63 - 1
_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = """segment struct<block bigint, part int>, text string, loss_spans array<struct<start bigint, end bigint>>,
    attachments array<struct<type string, uri string, start bigint, end bigint, tokens bigint>>, n_tokens bigint"""
_TOTAL_COLUMNS = (
    "n_turns",
    "loss_chars",
    "formatted_chars",
    "n_attachments",
    "n_tokens",
)
_DIGEST_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}


def text_parts(column: str) -> Column:
    """Wrap a plain text column as the `parts` array of a turn."""
    return F.array(F.struct(F.lit("text").alias("type"), sanitize_text(column))).alias(
        "parts"
    )


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str,
    expansion: PlaceholderExpansion = PlaceholderExpansion(),
    trained_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts`.

    `parts` is an array of structs, each with a `type` and the fields for that type.

    Returns `conv_id`, `segment`, `text`, `loss_spans`, `attachments` and `n_tokens`, the token count after placeholder
    expansion. A conversation with at most `segment_turns` turns produces one row with a null `segment`. Longer ones are
    partitioned by turn number and produce multiple rows of at most `segment_turns` turns, sortable by `segment`.

    Null turn numbers sort last, ties are broken by role and content, and duplicate rows are kept as separate turns. A
    null role, text or parts array is treated as empty, and null parts are skipped. Rows with a null id form one
    conversation.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    schema, arrow_schema = build_result_schema(
        turns_df.select("conv_id"), _FORMATTED_SCHEMA
    )

    def iter_segments(rows: Iterable[dict]) -> Iterator[tuple[dict, Flattener]]:
        for (conv_id, block), group in groupby(rows, itemgetter("conv_id", "block")):
            for part_index in count():
                flattener = Flattener(expansion)
                for turn in islice(group, segment_turns):
                    parts = map(typed_part, filter(None, turn["parts"] or ()))
                    flattener.add_turn(
                        turn["role"], parts, turn["role"] in trained_roles
                    )
                if not flattener.length:
                    break
                yield {
                    "conv_id": conv_id,
                    "segment": (
                        None if block is None else {"block": block, "part": part_index}
                    ),
                }, flattener

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_by_size(
            iter_segments(_rows(batches)), lambda segment: segment[1].length
        ):
            encoder = encoder or Encoder(tokenizer_json, specials_as_text=True)
            yield pa.RecordBatch.from_pylist(_finished(chunk, encoder), arrow_schema)

    ordered_df = _assign_turn_blocks(turns_df, segment_turns).repartition(
        "conv_id", "block"
    )
    ordered_df = ordered_df.sortWithinPartitions(
        "conv_id", "block", F.asc_nulls_last("turn"), "role", "parts"
    )
    return ordered_df.mapInArrow(format_partition, schema)


def summarize_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse formatted conversations and summarize each one for validation against the source data.

    Returns `conv_id`, `n_turns`, `loss_chars`, `formatted_chars`, `n_attachments`, `n_tokens`, `turns_sha256` (a digest
    of each turn's role and content, each followed by a newline) and `loss_sha256` (a digest of the text in the loss
    spans). Text is shuffled only for multi-segment conversations. Partial digests cannot be merged, so each of those
    conversations is streamed through a single task, a few segments at a time.
    """
    totals_ddl = ", ".join(f"{name} bigint" for name in _TOTAL_COLUMNS)
    keys_df = formatted_df.select("conv_id", "segment")
    parsed_schema, parsed_arrow_schema = build_result_schema(
        keys_df, f"{totals_ddl}, transcript binary, loss_text binary"
    )
    schema, arrow_schema = build_result_schema(
        keys_df.drop("segment"),
        f"{totals_ddl}, turns_sha256 string, loss_sha256 string",
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_size(
            map(_parse_segment, _rows(batches)), itemgetter("formatted_chars")
        ):
            yield pa.RecordBatch.from_pylist(chunk, parsed_arrow_schema)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            _summarize_segments(conv_id, group)
            for conv_id, group in groupby(_rows(batches), itemgetter("conv_id"))
        )
        while chunk := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    segments_df = formatted_df.select(
        "conv_id", "segment", "text", "loss_spans", "attachments", "n_tokens"
    )
    parsed_df = segments_df.mapInArrow(parse_partition, parsed_schema)
    is_unsplit = F.col("segment").isNull()
    for digest_col, text_col in _DIGEST_COLUMNS.items():
        parsed_df = parsed_df.withColumns(
            {
                digest_col: F.when(is_unsplit, F.sha2(text_col, 256)),
                text_col: F.when(~is_unsplit, F.col(text_col)),
            }
        )
    return (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
        .mapInArrow(summarize_partition, schema)
    )


def _assign_turn_blocks(turns_df: DataFrame, segment_turns: int) -> DataFrame:
    """Add a `block` column that buckets the turns of long conversations by turn number; null for other conversations."""
    turns_df = turns_df.select(
        F.struct("conv_id").alias("key"),
        "turn",
        sanitize_text("role").alias("role"),
        "parts",
    )
    long_conversations_df = stash(
        turns_df.groupBy("key").count().filter(F.col("count") > segment_turns)
    )
    block = F.coalesce(
        F.call_function("div", F.col("turn"), F.lit(segment_turns)), F.lit(_LAST_BLOCK)
    )
    block = F.when(F.col("count").isNotNull(), block).alias("block")
    return turns_df.join(long_conversations_df, "key", "left").select(
        "key.conv_id", block, "turn", "role", "parts"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _finished(segments: list[tuple[dict, Flattener]], encoder: Encoder) -> list[dict]:
    """Build the output rows for flattened segments, tokenizing their text in a single batch."""
    _, token_offsets = encoder.encode(
        pa.array(
            [run for _, flattener in segments for run in flattener.runs],
            pa.large_string(),
        )
    )
    token_counts = np.diff(
        token_offsets[
            sizes_to_offsets(
                np.array([len(flattener.runs) for _, flattener in segments])
            )
        ]
    )
    return [
        {
            **key_fields,
            "text": "".join(flattener.pieces),
            "loss_spans": flattener.loss_spans,
            "attachments": flattener.attachments,
            "n_tokens": flattener.fixed_tokens + text_tokens,
        }
        for (key_fields, flattener), text_tokens in zip(segments, token_counts.tolist())
    ]


def _parse_segment(segment: dict) -> dict:
    text = segment["text"]
    turns = parse_turns(segment["text"])
    loss_text = "".join(
        unescape(text[span["start"] : span["end"]]) for span in segment["loss_spans"]
    )
    return segment | {
        "n_turns": len(turns),
        "loss_chars": len(loss_text),
        "formatted_chars": len(text),
        "n_attachments": len(segment["attachments"]),
        "transcript": "".join(
            f"{role}\n{content}\n" for role, content in turns
        ).encode(),
        "loss_text": loss_text.encode(),
    }


def _summarize_segments(conv_id: object, segments: Iterable[dict]) -> dict:
    totals, digests = dict.fromkeys(_TOTAL_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_COLUMNS
    }
    for segment in segments:
        if segment["segment"] is None:
            return segment
        totals = {name: total + segment[name] for name, total in totals.items()}
        for name, digest in digests.items():
            digest.update(segment[_DIGEST_COLUMNS[name]])
    return {
        "conv_id": conv_id,
        **totals,
        **{name: digest.hexdigest() for name, digest in digests.items()},
    }
