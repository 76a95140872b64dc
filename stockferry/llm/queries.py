"""Flat reports that run the operators on a corpus directory of `documents`, `pages` and `benchmark` Parquet tables."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.llm.archive import ContentArchive, index_records
from stockferry.llm.chat import (
    format_conversations,
    summarize_conversations,
    text_parts,
)
from stockferry.llm.decontamination import check_contamination
from stockferry.llm.identifiers import IDENTIFIER_KINDS
from stockferry.llm.language import fit_language_model, predict_languages
from stockferry.llm.licenses import scan_for_licenses
from stockferry.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from stockferry.llm.packing import tokenize_into_pieces, pack_pieces
from stockferry.llm.personal_data import extract_personal_data
from stockferry.llm.quality import METRIC_COLUMNS, evaluate_documents
from stockferry.llm.wordpiece import count_pieces, read_vocabulary
from stockferry.runtime import new_scratch_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORDPIECE_VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page as a WARC record to a new archive, then read the records back and index them."""
    archive = ContentArchive(spark, new_scratch_path(spark, "archive"))
    archive.add_pages(read_table(spark, data_dir, "pages"), datetime.now(UTC))
    return index_records(archive.records())


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of those detected without context."""
    detections = extract_personal_data(
        read_table(spark, data_dir, "documents")
    ).documents
    detections = detections.withColumn(
        "seeds", F.filter("spans", lambda span: ~span["learned"])
    )

    def count_seed_spans(kind: str) -> Column:
        return (
            F.size(F.filter("seeds", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "key.doc_id",
        *map(count_seed_spans, IDENTIFIER_KINDS),
        F.sha2(_listed("seeds", "kind"), 256).alias("base_sha256"),
        _listed("spans", "kind").alias("spans"),
        (F.size("spans") - F.size("seeds")).cast("bigint").alias("n_learned"),
    )


def count_word_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and out-of-vocabulary words in each document."""
    return count_pieces(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(resolve_tokenizer_path(WORDPIECE_VOCABULARY_FILE)),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much of it is source boilerplate, and whether it is kept."""
    results = evaluate_documents(read_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("bigint").alias("n_removed_lines")
    return results.select(
        "key.doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document quotes or names, their spans, and the highest template coverage."""
    return scan_for_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("matches").cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct("matches.license")), ",").alias(
            "licenses"
        ),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        _listed("matches", "license").alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the corpus.

    Documents with a null id are never used for training.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    predictions = predict_languages(docs, fit_language_model(docs.filter(fold != 1)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(1).alias("held_out"), "lang_pred", "score", "rejected"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    Documents are linked if their four-word shingles have a Jaccard similarity of at least 85%.
    """
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4, percent=85)
    )
    return clusters.select(
        "key.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words overlap the benchmark, and which items they match."""
    results = check_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return results.select(
        "key.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        "contaminated",
        "n_near_hit",
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_packing_plan` on all documents in the corpus."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with its token ids replaced by a checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def build_chat_report(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format turns with a plain `text` column and summarize each conversation from the formatted output."""
    turns = conversations.select("conv_id", "turn", "role", text_parts("text"))
    summary = summarize_conversations(
        format_conversations(
            turns, resolve_tokenizer_path(BPE_TOKENIZER_FILE, tokenizer_dir)
        )
    )
    digest_columns = ("turns_sha256", "loss_chars", "loss_sha256")
    return summary.select(
        "conv_id",
        "n_turns",
        *digest_columns,
        "formatted_chars",
        "n_attachments",
        "n_tokens",
    )


def _listed(spans_col: str, label_field: str) -> Column:
    """Format an array of spans as comma-separated `label:start:end` entries."""
    return F.array_join(
        F.transform(
            spans_col,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
