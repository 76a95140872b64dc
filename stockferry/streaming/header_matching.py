"""Streaming join of legacy receipts to target headers while both systems are live."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.codes import document_source_id
from stockferry.operators.id_ranges import compute_id_ranges, in_any_range
from stockferry.operators.shaping import union_all
from stockferry.plans.receipts import bill_code, bill_total
from stockferry.schemas import AMOUNT, BOOLEAN, INTEGER, columns
from stockferry.streaming.job import StreamJob, batch_label

MATCHED_PAIR_SCHEMA = columns(
    header_id=INTEGER,
    receipt_id=INTEGER,
    source_total=AMOUNT,
    bill_total=AMOUNT,
    agrees=BOOLEAN,
)


class HeaderMatching(StreamJob):
    """Join receipts to headers on bill code, appending each pair in the batch where its second side arrives.

    Either side can be arbitrarily late and a bill code can recur, so rows can never be evicted. A stream-stream join
    would keep them all in the state store, with each code in a single partition. They are buffered in a Parquet table
    instead, and each batch reads only the few receipt id ranges it touches.
    """

    def __init__(self, receipts: DataFrame, headers: DataFrame, job_dir: str):
        receipts_df = receipts.select(
            F.col("id").alias("receipt_id"),
            bill_code().alias("bill_code"),
            bill_total().alias("total"),
        )
        headers_df = headers.select(
            document_source_id("bill_code").alias("receipt_id"),
            "bill_code",
            F.col("bill_total").alias("total"),
            F.col("id").alias("header_id"),
        )
        super().__init__(
            union_all([receipts_df, headers_df]).dropna(
                subset=["receipt_id", "bill_code"]
            ),
            job_dir,
        )
        self.seen = self._table("seen", self.stream.schema)
        self.pairs = self._table("pairs", MATCHED_PAIR_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        label = batch_label(batch_id)
        seen_df = self.seen.read().filter(
            in_any_range(
                compute_id_ranges(batch_df, "receipt_id"), F.col("receipt_id").between
            )
        )
        pairs_df = _join_matched_pairs(
            batch_df, seen_df.unionByName(batch_df)
        ).unionByName(_join_matched_pairs(seen_df, batch_df))
        self.pairs.append_once(pairs_df, label)
        self.seen.append_once(batch_df.sortWithinPartitions("receipt_id"), label)
        self.seen.compact("receipt_id")

    def result(self) -> DataFrame:
        return self.pairs.read()


def _join_matched_pairs(
    header_side_df: DataFrame, receipt_side_df: DataFrame
) -> DataFrame:
    is_header = F.col("header_id").isNotNull()
    headers_df = header_side_df.filter(is_header).withColumnRenamed(
        "total", "bill_total"
    )
    receipts_df = receipt_side_df.filter(~is_header).select(
        "receipt_id", "bill_code", F.col("total").alias("source_total")
    )
    totals_match = F.col("source_total").eqNullSafe(F.col("bill_total"))
    return (
        headers_df.join(receipts_df, ["receipt_id", "bill_code"])
        .withColumn("agrees", totals_match)
        .select(*MATCHED_PAIR_SCHEMA.names)
    )
