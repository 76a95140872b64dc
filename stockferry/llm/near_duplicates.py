"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its distinct `width`-word
n-grams. A shorter text is a single shingle; a null text or one with no words has an empty set and matches nothing.
Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.

Two steps prune most of the corpus before the join. First, identical sets are deduplicated. Second, a set is dropped if
nearly all of its smallest hashes are unique to it, since it cannot match another set. This is the same prefix filter
that the join uses, with shingles ordered by hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.llm.documents import (
    document_key,
    add_document_keys,
    map_texts,
    sanitize_text,
)
from stockferry.llm.prefix_join import PrefixJoin
from stockferry.llm.words import sizes_to_offsets, split_words
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.runtime import Workspace

# The prefilter requires one prefix match, plus one more for every this many shingles.
_SHINGLES_PER_MATCH = 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, lower=True)
        starts = words.window_starts(self.width)
        hashes = words.window_hashes(self.width)[-1][starts]
        sorted_hashes = map(
            np.sort, np.split(hashes, np.searchsorted(starts, words.bounds[1:-1]))
        )
        return [
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            for shingles in sorted_hashes
        ]


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return `key`, `n_shingles` and `leader` for each row.

    A cluster is a connected component of matching documents, and `leader` is its key with the smallest id (nulls last).
    Rows with the same id but different texts are treated as different documents.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_digests, sets, prefix_join = _prepare_similarity_join(
            docs, config, workspace
        )
        components = workspace.stash(
            sets.join(prefix_join.components(), "node").select(
                "digest", "key", "component"
            )
        )
        leaders = components.groupBy("component").agg(_first_key().alias("leader"))
        digest_leaders = salted_join(components, leaders, "component", "inner").select(
            "digest", "leader"
        )
        clusters = sets.join(digest_leaders, "digest", "left").select(
            "digest", F.coalesce("leader", "key").alias("leader")
        )
        clustered = salted_join(doc_digests, clusters, "digest")
        return workspace.keep(
            clustered.select(
                "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the leader of each cluster with all its columns. Rows with the same id and text are deduplicated."""
    duplicate_keys = (
        cluster_near_duplicates(docs, config)
        .filter(F.col("key") != F.col("leader"))
        .select("key")
        .distinct()
    )
    # An outer join reuses the aggregate's shuffle; an anti join would be pushed below it, where keys can be skewed.
    flagged = (
        add_document_keys(docs)
        .dropDuplicates(["key"])
        .join(duplicate_keys.withColumn("led", F.lit(True)), "key", "left")
    )
    return flagged.filter(F.col("led").isNull()).select("row.*")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return pairs of similar documents as `doc_a`, `doc_b` and `similarity`.

    Documents with identical shingle sets are each paired with the first of them, which represents them in other pairs.
    Every match between distinct sets is returned, so a group of n distinct near-duplicates can produce n^2/2 rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        doc_digests, sets, prefix_join = _prepare_similarity_join(
            docs, config, workspace
        )
        pairs = workspace.stash(prefix_join.links())
        for side in "ab":
            doc_ids = sets.select(
                F.col("node").alias(side), F.col("key.doc_id").alias(f"doc_{side}")
            )
            pairs = lookup_join(pairs, doc_ids, side, "inner")
        first_keys = sets.select("digest", F.col("key").alias("first"))
        duplicates = (
            salted_join(doc_digests, first_keys, "digest", "inner")
            .filter(F.col("key") != F.col("first"))
            .distinct()
        )
        duplicates = duplicates.select("first.doc_id", "key.doc_id", F.lit(1.0))
        return workspace.keep(
            pairs.select("doc_a", "doc_b", "similarity").union(duplicates)
        )


def _prepare_similarity_join(
    docs: DataFrame, config: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame, PrefixJoin]:
    """Return each row's set digest, each distinct set's `node` and first `key`, and the join over candidate sets."""
    texts = docs.select(document_key(), sanitize_text())
    sketch_schema = (
        "n_shingles bigint, digest binary, max_own bigint, smallest array<bigint>"
    )
    sketches = workspace.stash(
        map_texts(texts, lambda batch: _sketch_texts(batch, config), sketch_schema)
    )
    distinct_sets = sketches.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "max_own"
    )
    distinct_sets = distinct_sets.agg(
        _first_key().alias("key"), F.first("smallest").alias("smallest")
    )
    distinct_sets = workspace.stash(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    doc_digests = workspace.stash(sketches.select("key", "n_shingles", "digest"))
    workspace.release(sketches)

    postings = distinct_sets.select("node", F.explode("smallest").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min("node").alias("node")
    )
    unique_counts = shingle_counts.filter(F.col("sets") == 1).groupBy("node").count()
    is_candidate = (F.coalesce("count", F.lit(0)) <= F.col("max_own")).alias("may_link")
    sets = workspace.stash(
        distinct_sets.join(unique_counts, "node", "left").select(
            "node", "digest", "key", is_candidate
        )
    )
    workspace.release(distinct_sets)

    candidates = (
        texts.join(sets.filter("may_link"), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingled = map_texts(
        candidates,
        lambda batch: [_to_list_array(config.shingle_sets(batch))],
        "shingles array<bigint>",
    )
    return doc_digests, sets, PrefixJoin(shingled, config.percent, workspace)


def _sketch_texts(texts: pa.Array, config: SimilarityConfig) -> list:
    """Return each set's size, digest, maximum number of unique prefix hashes that still allows a match, and prefix."""
    sets = config.shingle_sets(texts)
    sizes = np.array([len(shingles) for shingles in sets])
    min_overlap = -(-sizes * config.percent // 100)
    prefix_lengths = np.minimum(
        sizes - min_overlap + 1 + sizes // _SHINGLES_PER_MATCH, sizes
    )
    # The smallest set that could match has `min_overlap` shingles, so it requires the fewest prefix matches.
    max_unique = prefix_lengths - (1 + min_overlap // _SHINGLES_PER_MATCH)
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
    return [
        sizes,
        digests,
        max_unique,
        _to_list_array(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        ),
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.LargeListArray.from_arrays(
        sizes_to_offsets(np.array([len(array) for array in arrays])),
        np.concatenate(arrays),
    )


def _first_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))
