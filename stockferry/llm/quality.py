"""Quality filters for repetition within a document and boilerplate lines repeated across a host's documents.

Texts are scanned once to compute per-document metrics and per-line hashes. Only those are aggregated and shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.llm.documents import (
    document_key,
    add_document_keys,
    map_texts,
    replace_texts,
    sanitize_text,
)
from stockferry.llm.words import group_into_lists, split_words, hash_strings
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.runtime import Workspace

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINES_SCHEMA = "lines array<struct<number int, words int, line bigint>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    them are in repeated three-word windows. A line is boilerplate if it appears in more than `max_line_documents` of
    a host's documents and also in more than `max_line_share` of them; the share keeps the rule from getting stricter
    as the corpus grows. A document is also rejected if more than `max_removed_percent` of its words are boilerplate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 4
    max_line_share: float = 0.01
    max_removed_percent: int = 50


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and the filter result for each input row.

    Returns `key`, the `METRIC_COLUMNS`, `base_failed`, `removed_lines` (zero-based), `n_removed_words` and `kept`.

    Words are split on ASCII whitespace. Lines are compared after lowercasing, replacing each number with 0 and
    normalizing whitespace; blank lines are never removed. Identical texts on a host count as one document, so
    duplicate rows and exact copies do not turn their own lines into boilerplate. Documents with a null host are
    grouped as one host. A null text has no words and therefore fails.
    """
    texts = docs.select(
        document_key(host_col), F.xxhash64(host_col).alias("host"), sanitize_text()
    )
    metrics_schema = ", ".join(
        [*(f"{name} bigint" for name in METRIC_COLUMNS), _LINES_SCHEMA]
    )
    with Workspace(docs.sparkSession) as workspace:
        metrics = workspace.stash(
            map_texts(texts, _compute_text_metrics, metrics_schema)
        )
        lines = metrics.select("key", "host", F.inline("lines")).withColumn(
            "line", F.xxhash64("host", "line")
        )
        removed_lines = (
            salted_join(
                lines,
                workspace.stash(_find_boilerplate_lines(metrics, rules)),
                "line",
                "left_semi",
            )
            .groupBy("key")
            .agg(
                F.sort_array(F.collect_set(F.struct("number", "words"))).alias(
                    "removed"
                )
            )
        )
        n_words = F.col("n_words")
        n_removed = F.aggregate(
            "removed.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        is_repetitive = (
            100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
        )
        results = lookup_join(metrics, removed_lines, "key").select(
            "key",
            *METRIC_COLUMNS,
            ((n_words < rules.min_words) | is_repetitive).alias("base_failed"),
            F.coalesce("removed.number", F.array()).alias("removed_lines"),
            F.coalesce(n_removed, F.lit(0)).alias("n_removed_words"),
        )
        exceeds_boilerplate_limit = (
            100 * F.col("n_removed_words") > rules.max_removed_percent * n_words
        )
        return workspace.keep(
            results.withColumn(
                "kept", ~F.col("base_failed") & ~exceeds_boilerplate_limit
            )
        )


def clean_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with boilerplate lines removed.

    Duplicate rows and all input columns are preserved.
    """
    accepted = (
        evaluate_documents(docs, host_col, rules)
        .filter("kept")
        .select("key", "removed_lines")
        .distinct()
    )
    cleaned_text = F.when(
        F.size("removed_lines") > 0,
        _remove_lines(sanitize_text("row.text"), F.col("removed_lines")),
    )
    return replace_texts(
        lookup_join(add_document_keys(docs, host_col), accepted, "key", "inner"),
        cleaned_text,
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`, in time linear in its length regardless of how many are removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: lines[number]), "\n"
        )

    # Bind the split to a lambda argument so it runs once. As a column, filter pushdown would repeat it for each line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each `line`, hashed with its host, that exceeds both the document count and share thresholds."""
    unique_docs = metrics.select(
        "host", "key.content", F.array_distinct("lines.line").alias("lines")
    ).distinct()
    host_totals = metrics.groupBy("host").agg(
        F.count_distinct("key.content").alias("total")
    )
    line_counts = (
        unique_docs.select("host", F.explode("lines").alias("line"))
        .groupBy("host", "line")
        .count()
    )
    candidates = lookup_join(
        line_counts.filter(F.col("count") > rules.max_line_documents),
        host_totals,
        "host",
        "inner",
    )
    boilerplate = candidates.filter(
        F.col("count") > rules.max_line_share * F.col("total")
    )
    return boilerplate.select(F.xxhash64("host", "line").alias("line"))


def _compute_text_metrics(texts: pa.Array) -> list:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    line_to_text = pc.list_parent_indices(lines_by_text).to_numpy()
    words = split_words(lines)
    word_to_text = line_to_text[words.owners]
    nonblank_indices = np.flatnonzero(words.counts())

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    _, first_indices = np.unique(
        line_to_text[nonblank_indices] * len(lines)
        + _factorize(lines)[nonblank_indices],
        return_index=True,
    )
    normalized_words = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), "[0-9]+", "0"
    ).take(words.ids)
    space = pa.scalar(" ", normalized_words.type)
    normalized_lines = pc.binary_join(
        pa.LargeListArray.from_arrays(words.bounds, normalized_words), space
    )
    line_records = pa.record_batch(
        {
            "number": np.arange(len(lines))
            - lines_by_text.offsets.to_numpy()[line_to_text],
            "words": words.counts(),
            "line": hash_strings(normalized_lines).view(np.int64),
        }
    )
    return [
        sum_by_text(word_to_text),
        sum_by_text(
            word_to_text, pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ),
        sum_by_text(
            word_to_text,
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()[
                words.ids
            ],
        ),
        sum_by_text(line_to_text[np.delete(nonblank_indices, first_indices)]),
        sum_by_text(word_to_text, _is_in_repeated_window(words.ids, word_to_text)),
        group_into_lists(
            line_records.to_struct_array().take(nonblank_indices),
            line_to_text[nonblank_indices],
            len(texts),
        ),
    ]


def _is_in_repeated_window(
    word_ids: np.ndarray, word_to_text: np.ndarray
) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    starts = np.flatnonzero(
        word_to_text[: 1 - REPEAT_WINDOW] == word_to_text[REPEAT_WINDOW - 1 :]
    )
    window_ids = word_to_text[starts]
    for offset in range(REPEAT_WINDOW):
        window_ids = _factorize(
            pa.array(window_ids * len(word_ids) + word_ids[starts + offset])
        )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
