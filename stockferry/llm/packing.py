"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., JACM 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to minimise the sum
of N(g)^2. This keeps many different gap sizes available, so later pieces are likely to find an exact fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.llm.bpe import Encoder, read_tokenizer
from stockferry.llm.documents import (
    build_result_schema,
    slice_text_batches,
    sanitize_text,
)
from stockferry.llm.words import sizes_to_offsets, concat_ranges
from stockferry.runtime import stash

SEQUENCE_CAPACITY = 2048
PIECES_PER_SHARD = 20_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each row, append `eos_id`, and split rows longer than `capacity` into a remainder followed by full pieces.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian uint32).
    A null or empty text produces one piece containing only `eos_id`. Duplicate rows each produce their own pieces.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    schema, arrow_schema = build_result_schema(
        docs.select("doc_id"), "piece int, start bigint, length bigint, ids binary"
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_text_batches(batches):
            encoder = encoder or Encoder(tokenizer_definition)
            ids, bounds = encoder.encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            piece_counts = -(-sizes // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                sizes[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(ends, capacity)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(lengths) * ids.itemsize),
                pa.py_buffer(ids),
            ]
            binary_ids = pa.Array.from_buffers(
                pa.large_binary(), len(piece_indices), buffers
            )
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices,
                ends - lengths,
                lengths,
                binary_ids,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return docs.select("doc_id", sanitize_text()).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` in that sequence, replacing any columns with those names.

    `length` must be between 1 and `capacity`. A full piece gets its own sequence. For the other pieces, only the lengths
    are hash-partitioned into shards of about `shard_pieces` rows, which are packed independently. The shards are
    balanced regardless of row contents.
    """
    indexed = stash(
        pieces.select(
            F.monotonically_increasing_id().alias("slot"), F.struct("*").alias("row")
        )
    )
    partial_pieces = indexed.select("slot", "row.length").filter(
        ~F.col("length").eqNullSafe(capacity)
    )
    num_shards = max(1, -(-partial_pieces.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("slot", "ascending")])
        first_pieces, offsets = pack_by_sum_of_squares(
            shard["length"].fill_null(0).to_numpy(), capacity
        )
        return pa.table(
            {
                "slot": shard["slot"],
                "sequence_id": shard["slot"].take(first_pieces),
                "offset": offsets,
            }
        )

    sharded = partial_pieces.withColumn(
        "shard", F.pmod(F.xxhash64("slot"), F.lit(num_shards))
    ).repartition(num_shards, "shard")
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_shard, "slot bigint, sequence_id bigint, offset bigint"
    )
    row = F.col("row").withField("sequence_id", F.coalesce("sequence_id", "slot"))
    row = row.withField("offset", F.coalesce("offset", F.lit(0)))
    return (
        indexed.join(assignments, "slot", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with the concatenated `ids` and its pieces' `doc_ids` and `offsets` in order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("members")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its own offset.

    Ties are broken by best fit. A new sequence is opened only when a piece fits in no existing one: opening one just to
    balance the gap sizes helps on an unbounded stream, but produces more sequences on a finite batch.
    """
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    first_pieces, offsets = np.empty((2, len(lengths)), np.int64)
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    for piece, length in enumerate(lengths.tolist()):
        gaps = np.flatnonzero(gap_counts[length:]) + length
        if len(gaps):
            cost_deltas = (
                1
                - 2 * gap_counts[gaps]
                + 2 * gap_counts[gaps - length]
                + (gaps > length)
            )
            gap = int(gaps[cost_deltas.argmin()])
            first_piece = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        else:
            gap, first_piece = capacity, piece
        first_pieces[piece], offsets[piece] = first_piece, capacity - gap
        if gap > length:
            sequences_by_gap[gap - length].append(first_piece)
            gap_counts[gap - length] += 1
    return first_pieces, offsets
