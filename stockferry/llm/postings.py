"""A positional inverted index with phrase and proximity search.

The index is partitioned by document. Each segment covers a few megabytes of text and has one row per document and one
row per term, holding the term's word positions within the segment. Building the index therefore needs no shuffle, and
posting lists are bounded by the segment size regardless of term frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.llm.documents import (
    document_key,
    build_result_schema,
    slice_text_batches,
    sanitize_text,
)
from stockferry.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)
from stockferry.runtime import stash

SEGMENT_BYTES = 8 << 20
BLOCK_BYTES = 4 << 20

_CANDIDATES_PER_BATCH = 200_000
_WINDOWS_PER_BATCH = 50_000
_ITEM_OVERHEAD_BYTES = 32
_NO_TERM, _NEVER = -1, 1 << 31
# Sorted positions compress best with delta encoding, which requires the Parquet v2 writer.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into terms: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased."""
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


class PositionalIndex:
    """A positional index stored at `path`. Documents are identified by `segment` and `row` within the segment."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = spark.read.parquet(path)

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
    ) -> PositionalIndex:
        """Index all words into a new directory at `path`. A text larger than `segment_bytes` gets its own segment."""
        texts = docs.select(document_key(), sanitize_text())
        columns_ddl = (
            "segment bigint, row int, n_words bigint, term string, positions array<int>"
        )
        schema, arrow_schema = build_result_schema(texts.select("key"), columns_ddl)

        def build_batch(segment_id: int, num_rows: int, **columns) -> pa.RecordBatch:
            columns["segment"] = np.full(num_rows, segment_id)
            values = [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in arrow_schema
            ]
            return pa.record_batch(values, schema=arrow_schema)

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment_id, batch in enumerate(
                slice_text_batches(batches, segment_bytes),
                TaskContext.get().partitionId() << 32,
            ):
                words = tokenize_terms(batch["text"])
                postings = np.sort(
                    words.ids.astype(np.int64) << 32 | np.arange(len(words.ids))
                )
                posting_lists = pa.LargeListArray.from_arrays(
                    sizes_to_offsets(np.bincount(words.ids)), postings.astype(np.int32)
                )
                yield build_batch(
                    segment_id,
                    len(batch),
                    key=batch["key"],
                    row=np.arange(len(batch)),
                    n_words=words.counts(),
                )
                yield build_batch(
                    segment_id,
                    len(posting_lists),
                    term=words.vocabulary,
                    positions=posting_lists,
                )

        texts.mapInArrow(build_segments, schema).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `segment`, `row`, `key` and `n_words` of each indexed document."""
        return self.table.filter(F.col("row").isNotNull()).select(
            "segment", "row", "key", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        width: int,
        slop: int = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Find occurrences of any `width`-word n-gram of each item (`item_id`, `text`). Shorter items must match in full.

        The words must appear in order, with at most `slop` intervening words in total. Returns `segment`, `row`,
        `item_id`, the `start` and `end` word offsets in the document, and `exact` (true if no words intervene).
        Overlapping matches of an item may be merged. Items with no words match nothing, and duplicate items count once.

        Items are broadcast to the segments in blocks of about `block_bytes`, with one index scan per block.
        """
        items = items.select("item_id", sanitize_text()).distinct()
        total_bytes = (
            items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
            or 1
        )
        num_blocks = -(-total_bytes // block_bytes)
        blocks = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            )
            for block_id in range(num_blocks)
        )
        return reduce(
            DataFrame.union,
            (stash(self._search_block(block, width, slop)) for block in blocks),
        )

    def _search_block(self, items: DataFrame, width: int, slop: int) -> DataFrame:
        block = items.toArrow()
        item_ids = block["item_id"].combine_chunks()
        words = tokenize_terms(block["text"].combine_chunks())
        terms = pa.table(
            {"term": words.vocabulary, "term_id": np.arange(len(words.vocabulary))}
        )
        columns_ddl = "segment bigint, row int, start bigint, end bigint, exact boolean"
        schema, arrow_schema = build_result_schema(items.select("item_id"), columns_ddl)

        def search_segment(rows: pa.Table) -> pa.Table:
            segment = _Segment(rows, len(words.vocabulary))
            result_batches = []
            for item, start, end, exact in segment.matches(words, width, slop):
                row = segment.row_at(start)
                doc_start = segment.bounds[row]
                segment_ids = np.full(len(row), rows["segment"][0].as_py())
                values = [
                    item_ids.take(item),
                    segment_ids,
                    row,
                    start - doc_start,
                    end - doc_start,
                    exact,
                ]
                result_batches.append(pa.record_batch(values, schema=arrow_schema))
            return pa.Table.from_batches(result_batches, arrow_schema)

        with_term_ids = self.table.join(
            F.broadcast(items.sparkSession.createDataFrame(terms)), "term", "left"
        )
        relevant_rows = with_term_ids.filter(
            F.col("term_id").isNotNull() | F.col("row").isNotNull()
        ).drop("term", "key")
        return relevant_rows.groupBy("segment").applyInArrow(search_segment, schema)


class _Segment:
    """One segment's posting lists for the query terms, stored as a single array sorted by term and position."""

    def __init__(self, rows: pa.Table, term_count: int):
        documents = rows.select(["row", "n_words"]).drop_null().sort_by("row")
        posting_lists = (
            rows.select(["term_id", "positions"]).drop_null().sort_by("term_id")
        )
        self.bounds = sizes_to_offsets(documents["n_words"].to_numpy())
        self.sizes = np.zeros(term_count, np.int64)
        self.sizes[posting_lists["term_id"].to_numpy()] = pc.list_value_length(
            posting_lists["positions"]
        ).to_numpy()
        self.offsets = sizes_to_offsets(self.sizes)
        self.positions = pc.list_flatten(posting_lists["positions"]).to_numpy()
        postings = np.repeat(np.arange(term_count) << 32, self.sizes) + self.positions
        self.postings = np.append(postings, (term_count + 1) << 32)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row of the document that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def matches(
        self, items: TokenizedTexts, width: int, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (item, start, end, exact) arrays, processing a bounded number of candidates per batch."""
        window_starts = items.window_starts(width)
        remaining = items.remaining()
        term_offsets = np.arange(width)
        for batch_starts in np.split(
            window_starts,
            range(_WINDOWS_PER_BATCH, len(window_starts), _WINDOWS_PER_BATCH),
        ):
            in_bounds = term_offsets < remaining[batch_starts, None]
            terms = np.where(
                in_bounds,
                items.ids.take(batch_starts[:, None] + term_offsets, mode="clip"),
                _NO_TERM,
            ).astype(np.int64)
            frequencies = np.where(in_bounds, self.sizes[terms], _NEVER)
            candidate_windows = np.flatnonzero(frequencies.min(axis=1))
            chunk_ids = (
                np.cumsum(frequencies[candidate_windows].min(axis=1))
                // _CANDIDATES_PER_BATCH
            )
            for chunk in np.split(
                candidate_windows, np.flatnonzero(np.diff(chunk_ids)) + 1
            ):
                window, start = self._intersect(
                    terms[chunk], frequencies[chunk].argsort(axis=1), slop
                )
                window = chunk[window]
                end = self._walk(terms, window, start)
                extra_words = end - start - in_bounds.sum(axis=1)[window]
                is_match = (extra_words <= slop) & (
                    self.row_at(start) == self.row_at(end - 1)
                )
                if is_match.any():
                    yield _merge_overlapping_matches(
                        items.owners[batch_starts[window[is_match]]],
                        start[is_match],
                        end[is_match],
                        extra_words[is_match] == 0,
                    )

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows and start positions where every term occurs at its offset or up to `slop` words later."""
        rarest_terms = terms[np.arange(len(terms)), rarest_first[:, 0]]
        window = np.repeat(np.arange(len(terms)), self.sizes[rarest_terms])
        start = (
            self.positions[
                concat_ranges(self.offsets[rarest_terms], self.sizes[rarest_terms])
            ]
            - rarest_first[window, 0]
        )
        window = np.repeat(window, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        for term_offsets in rarest_first.T[1:]:
            term = terms[window, term_offsets[window]]
            expected_position = start + term_offsets[window]
            is_present = (term == _NO_TERM) | (
                self._next(term, expected_position) <= expected_position + slop
            )
            window = window[is_present]
            start = start[is_present]
        is_anchored = self._next(terms[window, 0], start) == start
        return window[is_anchored], start[is_anchored]

    def _walk(
        self, terms: np.ndarray, window: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Match each window's terms in order from `start` and return the earliest end position."""
        end = start
        for column in terms.T:
            end = np.where(
                column[window] == _NO_TERM, end, self._next(column[window], end) + 1
            )
        return end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the first occurrence of each term at or after `position`, or `_NEVER` if there is none."""
        base = term << 32
        return np.minimum(
            self.postings[np.searchsorted(self.postings, base + position)] - base,
            _NEVER,
        )


def _merge_overlapping_matches(
    item: np.ndarray, start: np.ndarray, end: np.ndarray, exact: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each item's overlapping matches, keeping exact and inexact matches separate."""
    group_key = (item * 2 + exact) << 32
    order = np.argsort(group_key + start)
    running_max_end = np.maximum.accumulate((group_key + end)[order])
    run_starts = np.flatnonzero(
        (group_key + start)[order] >= np.append(0, running_max_end[:-1])
    )
    first_match = order[run_starts]
    return (
        item[first_match],
        start[first_match],
        np.maximum.reduceat(end[order], run_starts),
        exact[first_match],
    )
