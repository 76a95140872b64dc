"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the previous stage's full
output. All but the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockferry.llm.decontamination import drop_contaminated
from stockferry.llm.near_duplicates import drop_near_duplicates
from stockferry.llm.personal_data import redact_personal_data
from stockferry.llm.quality import clean_documents
from stockferry.llm.queries import build_packing_plan, read_table
from stockferry.runtime import Workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, and drop texts that are null, short, repetitive or mostly boilerplate."""
    return clean_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per cluster at 80% five-word shingle similarity.

    Duplicate rows are reduced to one. Texts without words match no other document and are retained.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table by 5% or more. Null texts and duplicates are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No rows are dropped; null texts and texts without PII are unchanged."""
    return redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, one row per segment. A null text contributes only its EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = source_df = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as pipeline_workspace:
        for _, stage in filter_stages:
            with Workspace(spark) as stage_workspace:
                previous_df, docs = docs, stage_workspace.keep(
                    stage(spark, docs, sf_dir)
                )
            if previous_df is not source_df:
                pipeline_workspace.release(previous_df)
        return pipeline_workspace.keep(final_stage(spark, docs, sf_dir))
