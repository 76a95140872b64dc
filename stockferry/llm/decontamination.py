"""Detect benchmark contamination in training documents by searching a positional index of the corpus."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.llm.documents import add_document_keys
from stockferry.llm.postings import PositionalIndex
from stockferry.runtime import Workspace

_DOCUMENT_KEY_COLUMNS = ["segment", "row"]


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram matching settings and the threshold for flagging a document as contaminated.

    A word is a hit if it is part of an exact match of `width` consecutive words of a benchmark item, or of the whole
    item if that is shorter. A document is contaminated if it has at least one hit and at least `min_hit_percent` of
    its words are hits. Proximity matches with up to `slop` inserted words are reported but do not affect the flag.
    """

    width: int = 13
    slop: int = 2
    min_hit_percent: int = 5


def measure_contamination(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit`, sorted matching `item_ids`, `contaminated` and `n_near_hit` per indexed row.

    `n_near_hit` counts the words covered by exact or proximity matches. Null document and benchmark texts have no
    words. An item with a null id contributes hits but is omitted from `item_ids`. An empty benchmark flags nothing.
    """
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered_words(end: Column) -> Column:
        return F.greatest(
            end - F.greatest("start", F.max(end).over(preceding_window)), F.lit(0)
        )

    matches_df = index.search(benchmark_df, rule.width, rule.slop).select(
        *_DOCUMENT_KEY_COLUMNS,
        F.when(F.col("exact"), F.col("item_id")).alias("item_id"),
        count_newly_covered_words(F.when(F.col("exact"), F.col("end"))).alias("hit"),
        count_newly_covered_words(F.col("end")).alias("near"),
    )
    totals_df = matches_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        F.sum("hit").alias("hit"),
        F.sum("near").alias("near"),
        F.collect_set("item_id").alias("items"),
    )
    hit_count = F.coalesce("hit", F.lit(0))
    docs_df = index.documents().join(totals_df, _DOCUMENT_KEY_COLUMNS, "left")
    return docs_df.select(
        "key",
        "n_words",
        hit_count.alias("n_hit"),
        F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
        (
            (hit_count > 0)
            & (100 * hit_count >= rule.min_hit_percent * F.col("n_words"))
        ).alias("contaminated"),
        F.coalesce("near", F.lit(0)).alias("n_near_hit"),
    )


def check_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Build a temporary index of the documents and run `measure_contamination` on it."""
    with Workspace(docs_df.sparkSession) as workspace:
        return workspace.keep(
            measure_contamination(
                PositionalIndex.build(docs_df, workspace.new_path()), benchmark_df, rule
            )
        )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the uncontaminated rows with all their columns, including duplicates and rows with null text."""
    with Workspace(docs_df.sparkSession) as workspace:
        metrics_df = measure_contamination(
            PositionalIndex.build(docs_df, workspace.new_path()), benchmark_df, rule
        )
        contaminated_keys_df = workspace.keep(
            metrics_df.filter("contaminated").select("key").distinct()
        )
    return (
        add_document_keys(docs_df)
        .join(contaminated_keys_df, "key", "left_anti")
        .select("row.*")
    )
