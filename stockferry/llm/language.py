"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as a unit vector of TF-IDF weights over its character n-grams, using feature hashing. Each
language's examples are clustered with spherical k-means, so that different scripts or registers get their own
centroids. A text is assigned the language of the centroid with the highest cosine similarity, and is rejected if the
distance exceeds a threshold derived from that language's training examples.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockferry.llm.documents import map_texts, slice_text_batches, sanitize_text

UNDETERMINED = "und"
DIMENSION_BITS = 15
DIMENSIONS = 1 << DIMENSION_BITS
MAX_NGRAM_LENGTH = 3
# Caps the model size at 128 MB, since it is sent to every task.
MAX_CENTROIDS = 1024

_SPACE = ord(" ")
# There are no letters at or above this code point.
_LETTER_CODE_POINT_LIMIT = 0x40000
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for `fit_language_model`.

    For each language, up to `centroids` centroids are fitted in `steps` iterations on at most `sample_rows` distinct
    texts, sampled by text hash. A text is rejected if its cosine similarity is below `tolerance` times the
    `outlier_share` quantile of the similarities in that language's sample.
    """

    centroids: int = 4
    sample_rows: int = 1000
    steps: int = 8
    outlier_share: float = 0.02
    tolerance: float = 0.6


@dataclass(frozen=True)
class Vectorizer:
    """Converts texts to sparse TF-IDF vectors. `alphabet` maps each code point to its lowercase form or a space."""

    alphabet: np.ndarray
    idf: np.ndarray

    def grams(self, text: str) -> np.ndarray:
        """Return the feature index of every character n-gram, after collapsing each run of non-letters to a space."""
        code_points = self.alphabet.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
        )
        is_letter = code_points != _SPACE
        code_points = code_points[is_letter | np.append(True, is_letter[:-1])]
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
        return np.concatenate(hashes) >> (32 - DIMENSION_BITS)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's feature indices and their L2-normalised TF-IDF weights."""
        feature_indices, counts = np.unique_counts(self.grams(text))
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf[feature_indices]
        return feature_indices.astype(np.int32), weights / np.sqrt(weights @ weights)


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier.

    Column `i` of `centroids` belongs to `languages[i]` and accepts texts within a cosine distance of `radii[i]`.
    """

    vectorizer: Vectorizer
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, the cosine similarity to its centroid, and whether the text is rejected."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        feature_indices, weights = self.vectorizer.vector(text)
        similarities = np.einsum(
            "i,ij->j", weights, self.centroids.take(feature_indices, axis=0)
        )
        nearest = similarities.argmax()
        similarity = min(1.0, float(similarities.max()))
        return self.languages[nearest], similarity, 1 - similarity > self.radii[nearest]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with a null language or no letters.

    IDF weights are computed from all remaining rows. Centroids are fitted on the bounded sample defined by `config`.
    """
    train_df = labelled_df.select(F.col("lang").cast("string"), sanitize_text())
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    lang_counts = (
        train_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_CENTROIDS // config.centroids + 1)
    )
    if len(lang_counts) * config.centroids > MAX_CENTROIDS:
        raise ValueError(
            f"a model holds at most {MAX_CENTROIDS} centroids; there are too many languages"
        )
    vectorizer = Vectorizer(_build_alphabet(), _compute_idf(train_df))

    def vectorize_batch(texts: pa.Array) -> list[list]:
        return [
            list(column) for column in zip(*map(vectorizer.vector, texts.to_pylist()))
        ]

    def fit_centroids(examples: pa.Table) -> pa.Table:
        centroids, similarities = _spherical_k_means(examples.sort_by("draw"), config)
        radius = 1 - config.tolerance * float(
            np.quantile(similarities, config.outlier_share)
        )
        return pa.table(
            {
                "lang": examples["lang"][:1],
                "centroids": [centroids.ravel()],
                "radius": [radius],
            }
        )

    sample_df = _sample_per_language(train_df, dict(lang_counts), config.sample_rows)
    features_df = map_texts(
        sample_df, vectorize_batch, "dimensions array<int>, weights array<float>"
    )
    fitted = features_df.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids array<float>, radius double"
    )
    fitted = fitted.toArrow().sort_by("lang")
    centroid_metadata = fitted.select(["lang", "radius"]).take(
        pc.list_parent_indices(fitted["centroids"])[::DIMENSIONS]
    )
    centroids = (
        pc.list_flatten(fitted["centroids"]).to_numpy().reshape(-1, DIMENSIONS).T.copy()
    )
    return LanguageModel(
        vectorizer,
        centroids,
        centroid_metadata["lang"].to_pylist(),
        centroid_metadata["radius"].to_pylist(),
    )


def predict_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the nearest language `lang_pred`, its cosine similarity `score`, and `rejected` for each row.

    Ties are broken by language sort order. If the text is null or has no letters, or the model has no languages, the
    row is labelled `und` and rejected with a score of 0.
    """

    def classify_batch(texts: pa.Array) -> list[list]:
        return [list(column) for column in zip(*map(model.classify, texts.to_pylist()))]

    return map_texts(
        docs_df.select("doc_id", sanitize_text()),
        classify_batch,
        "lang_pred string, score double, rejected boolean",
    )


@cache
def _build_alphabet() -> np.ndarray:
    characters = map(chr, range(_LETTER_CODE_POINT_LIMIT))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, np.uint32)


def _compute_idf(df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights from per-partition document frequencies. An extra slot holds the document count."""
    vectorizer = Vectorizer(_build_alphabet(), np.ones(DIMENSIONS, np.float32))

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in slice_text_batches(batches):
            counts[DIMENSIONS] += len(batch)
            for text in batch["text"].to_pylist():
                counts[vectorizer.grams(text)] += 1
        yield pa.record_batch(
            {"dimension": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts_df = df.select("text").mapInArrow(
        count_document_frequencies, "dimension bigint, documents bigint"
    )
    totals = (
        partial_counts_df.groupBy("dimension")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    counts = np.bincount(
        totals["dimension"].to_numpy(), totals["documents"].to_numpy(), DIMENSIONS + 1
    )
    return (1 + np.log((1 + counts[DIMENSIONS]) / (1 + counts[:DIMENSIONS]))).astype(
        np.float32
    )


def _sample_per_language(
    df: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Return the `limit` distinct texts with the smallest hash (`draw`) for each language.

    Rows are prefiltered by hash, so only about twice that many distinct texts are shuffled.
    """
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in lang_counts.items()
            for value in (lang, (2 * limit + 30) / count)
        )
    )
    hashed_df = df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = hashed_df.filter(
        F.col("draw") <= fractions.cast("map<string, double>")[F.col("lang")]
    )
    ranked_df = candidates_df.dropDuplicates(["lang", "draw"])
    ranked_df = ranked_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked_df.filter(F.col("rank") <= limit).select("lang", "draw", "text")


def _spherical_k_means(
    examples: pa.Table, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length centroids and each example's cosine similarity to its nearest centroid.

    The centroids are initialised from the first examples.
    """
    row_indices = pc.list_parent_indices(examples["weights"]).to_numpy()
    feature_indices, weights = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("dimensions", "weights")
    )
    assignments = np.where(
        np.arange(len(examples)) < config.centroids, np.arange(len(examples)), -1
    )
    for _ in range(config.steps + 1):
        cluster_masks = (
            assignments[row_indices] == cluster
            for cluster in np.unique(assignments[assignments >= 0])
        )
        centroids = np.array(
            [
                np.bincount(feature_indices[mask], weights[mask], DIMENSIONS)
                for mask in cluster_masks
            ]
        )
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        similarities = np.array(
            [
                np.bincount(row_indices, weights * centroid[feature_indices])
                for centroid in centroids
            ]
        )
        assignments = similarities.argmax(axis=0)
    return centroids.astype(np.float32), similarities.max(axis=0)
