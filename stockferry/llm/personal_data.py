"""Personal data (PII) detection by bootstrapped pattern learning (based on Agichtein and Gravano, "Snowball", 2000).

Identifiers with an unambiguous format are the seeds. The words adjacent to any identifier form its context patterns,
such as "call me on _". Confidence is propagated iteratively over the bipartite graph of patterns and identifiers: a
pattern is trusted if, across the corpus, it mostly occurs next to trusted identifiers of one kind, and its confidence
then propagates to the other identifiers it occurs with. This detects values like "555 0134" that no rule classifies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.llm.documents import (
    document_key,
    add_document_keys,
    map_texts,
    rewrite_texts,
    slice_text_batches,
    sanitize_text,
)
from stockferry.llm.identifiers import (
    IDENTIFIER_KINDS,
    PREFILTER_PATTERN,
    find_identifiers,
    hash_identifier,
)
from stockferry.llm.key_filter import build_bloom_filter
from stockferry.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    code_point_offsets,
    split_words,
)
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.runtime import Workspace, stash

WORDS_BEFORE = (1, 2, 3)
WORDS_AFTER = (2, 3)

_MAX_CONTEXT_WORDS = max(WORDS_BEFORE + WORDS_AFTER)
_MENTIONS_SCHEMA = """mentions array<struct<
    start bigint, end bigint, kind int, instance bigint, contexts array<struct<pattern string, phrase bigint>>
>>"""


@dataclass(frozen=True)
class BootstrapConfig:
    """A pattern is trusted once it has at least `min_support` distinct trusted identifiers and `min_confidence`.

    Pattern confidence is the total confidence of those identifiers divided by (number of neighbours + 1). Each distinct
    identifier counts as one neighbour, while any other adjacent word counts once per occurrence. A discovered identifier
    inherits the confidence of its best pattern, so confidence decays with each hop from a seed, up to `passes` hops.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    passes: int = 4


class PersonalDataResult(NamedTuple):
    """`documents` has each row's `key` and `spans`; `patterns` has each trusted `pattern`, `kind` and `confidence`."""

    documents: DataFrame
    patterns: DataFrame


def extract_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> PersonalDataResult:
    """Find seed identifiers, learn context patterns across the corpus, and use them to discover more identifiers.

    Each span has a `kind`, `start` and `end` offsets in code points, and a `learned` flag. Spans are sorted by start,
    with ties in `IDENTIFIER_KINDS` order. Seeds may overlap each other, but a learned span never overlaps a seed.
    Every occurrence of a discovered identifier is reported. Null and empty texts have no spans.
    """
    texts = docs.select(document_key(), sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        doc_mentions = workspace.stash(
            map_texts(texts, _extract_mentions, _MENTIONS_SCHEMA)
        )
        mentions = doc_mentions.select("key", F.inline("mentions"))
        patterns, discovered = _propagate_confidence(
            _build_pattern_graph(texts, mentions, config, workspace),
            mentions,
            config,
            workspace,
        )

        unlabelled = mentions.filter(F.col("kind").isNull()).drop("kind")
        learned = salted_join(unlabelled, discovered, "instance", "inner").groupBy(
            "key"
        )
        learned = learned.agg(
            F.collect_set(_build_span(F.struct("start", "kind", "end"), True)).alias(
                "learned"
            )
        )
        seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
        spans = F.concat(
            F.transform(seeds, lambda seed: _build_span(seed, False)),
            F.coalesce("learned", F.array()),
        )
        spans = F.transform(
            F.sort_array(spans),
            lambda span: span.withField("kind", _kind_name(span["kind"])),
        )
        documents = lookup_join(doc_mentions, learned, "key").select(
            "key", spans.alias("spans")
        )
        return PersonalDataResult(
            workspace.keep(documents),
            workspace.keep(patterns.withColumn("kind", _kind_name(F.col("kind")))),
        )


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span with a tag such as `[EMAIL]`, keeping all rows and columns. Overlapping spans use the first tag."""
    doc_spans = (
        extract_personal_data(docs, config)
        .documents.filter(F.size("spans") > 0)
        .distinct()
    )
    # Only texts that match the prefilter can have spans, so the rest skip the join and its shuffle.
    matches_prefilter = sanitize_text().rlike(PREFILTER_PATTERN)
    annotated = add_document_keys(docs.filter(matches_prefilter)).join(
        stash(doc_spans), "key", "left"
    )
    return rewrite_texts(annotated, "spans", _redact_text).union(
        docs.filter(~matches_prefilter)
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _build_span(mention: Column, learned: bool) -> Column:
    return F.struct(
        *(mention[name].alias(name) for name in ("start", "kind", "end")),
        F.lit(learned).alias("learned"),
    )


def _kind_name(kind: Column) -> Column:
    return F.get(F.lit(list(IDENTIFIER_KINDS)), kind)


def _build_pattern_graph(
    texts: DataFrame, mentions: DataFrame, config: BootstrapConfig, workspace: Workspace
) -> DataFrame:
    """Return (`pattern`, `instance`) edges with a `neighbours` count, for patterns that could reach `min_support`."""
    contexts = mentions.select("instance", F.inline("contexts"))
    edges = workspace.stash(contexts.groupBy("pattern", "phrase", "instance").count())
    patterns = edges.groupBy("pattern", "phrase").agg(
        F.count("*").alias("instances"), F.sum("count").alias("mentions")
    )
    patterns = workspace.stash(
        patterns.filter(F.col("instances") >= config.min_support)
    )
    neighbours = (F.col("occurrences") - F.col("mentions") + F.col("instances")).alias(
        "neighbours"
    )
    neighbour_counts = patterns.join(_count_phrases(texts, patterns), "phrase").select(
        "pattern", neighbours
    )
    return workspace.stash(
        salted_join(
            edges.select("pattern", "instance"), neighbour_counts, "pattern", "inner"
        )
    )


def _propagate_confidence(
    graph: DataFrame, mentions: DataFrame, config: BootstrapConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and instances until no instance is added. Return the trusted patterns and instances."""
    seeds = mentions.filter(F.col("kind").isNotNull()).select(
        "instance", "kind", F.lit(1.0).alias("confidence")
    )

    def select_most_confident(candidates: DataFrame) -> DataFrame:
        best_per_instance = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return workspace.stash(
            best_per_instance.select("instance", "best.kind", "best.confidence")
        )

    trusted = seeds = select_most_confident(seeds)
    for _ in range(max(1, config.passes)):
        evidence = salted_join(graph, trusted, "instance", "inner").groupBy(
            "pattern", "kind", "neighbours"
        )
        confidence = F.round(
            F.sum("confidence") / (F.greatest("neighbours", F.count("*")) + 1), 9
        )
        scored = evidence.agg(
            F.count("*").alias("support"), confidence.alias("confidence")
        )
        meets_thresholds = (F.col("support") >= config.min_support) & (
            F.col("confidence") >= config.min_confidence
        )
        patterns = workspace.stash(
            scored.filter(meets_thresholds).select("pattern", "kind", "confidence")
        )
        if patterns.isEmpty():
            break
        inferred = salted_join(graph, patterns, "pattern", "inner").select(
            *seeds.columns
        )
        previous_count = trusted.count()
        trusted = select_most_confident(seeds.union(inferred))
        if trusted.count() == previous_count:
            break
    return patterns, trusted


def _count_phrases(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Count corpus-wide `occurrences` of each pattern `phrase`. May include a few Bloom filter false positives."""
    apply_bloom_filter = build_bloom_filter(patterns, "phrase")

    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = _split_context_words(batch["text"])
            for hashes in words.window_hashes(_MAX_CONTEXT_WORDS):
                yield pa.record_batch(
                    list(np.unique_counts(apply_bloom_filter(hashes))),
                    names=["phrase", "occurrences"],
                )

    partial_counts = texts.select("text").mapInArrow(
        count_in_batches, "phrase bigint, occurrences bigint"
    )
    return partial_counts.groupBy("phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _split_context_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, ASCII_NON_ALPHANUMERIC, lower=True)


def _extract_mentions(texts: pa.Array) -> list[list]:
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, PREFILTER_PATTERN)
    )
    words = _split_context_words(texts.take(candidate_rows))
    mentions = [[] for _ in range(len(texts))]
    hashes = words.window_hashes(_MAX_CONTEXT_WORDS)
    for row, doc_start, doc_end in zip(
        candidate_rows.to_pylist(), words.bounds, words.bounds[1:]
    ):
        text, doc_slice = texts[row].as_py().encode(), slice(doc_start, doc_end)
        starts, ends, char_offsets = (
            words.starts[doc_slice],
            words.ends[doc_slice],
            code_point_offsets(text),
        )
        for start, end, kind in find_identifiers(text):
            num_before, next_word = np.searchsorted(
                ends, start, "right"
            ), np.searchsorted(starts, end)
            windows = [
                ("{} _", num_before - size, size)
                for size in WORDS_BEFORE
                if size <= num_before
            ]
            windows += [
                ("_ {}", next_word, size)
                for size in WORDS_AFTER
                if next_word + size <= len(starts)
            ]
            contexts = []
            for template, first_word, size in windows:
                phrase = b" ".join(
                    text[starts[i] : ends[i]]
                    for i in range(first_word, first_word + size)
                )
                contexts.append(
                    (
                        template.format(phrase.lower().decode()),
                        hashes[size - 1][doc_start + first_word],
                    )
                )
            mentions[row].append(
                (
                    char_offsets[start],
                    char_offsets[end],
                    kind,
                    hash_identifier(text[start:end]),
                    contexts,
                )
            )
    return [mentions]
