"""A content-addressed store of WARC records.

The `payloads` table holds deduplicated, compressed payloads keyed by SHA-256 (the content address). The `headers` table
holds each record's raw header bytes and its payload's address. Reads join the two tables to reconstruct the original
records and verify every payload against its address.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.llm.warc import (
    RECORD_END,
    header_field,
    build_page_header,
    page_record_id,
)
from stockferry.operators.joins import lookup_join, salted_join
from stockferry.runtime import Workspace, stash
from stockferry.sources.tables import FileTable

REVISIT_BYTES = 1000


class ContentArchive:
    """A WARC archive stored in `path`, which need not exist yet. Concurrent writers are not supported.

    Payloads are committed before the headers that reference them, so a failed write leaves no dangling references.
    Empty payloads have a null address and are not stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.headers = FileTable(
            spark,
            f"{path}/headers",
            StructType.fromDDL("header binary, address binary"),
        )
        self.payloads = FileTable(
            spark, f"{path}/payloads", StructType.fromDDL("address binary, blob binary")
        )

    def add_records(self, records_df: DataFrame) -> None:
        """Append records with binary `header` and `payload` columns, as returned by `read_warc`, keeping duplicates."""
        self._add_payloads(records_df.select("payload"))
        self.headers.append(
            records_df.select(
                "header", _content_address(F.col("payload")).alias("address")
            )
        )

    def add_pages(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        revisit_bytes: int = REVISIT_BYTES,
    ) -> None:
        """Append one record per row of `page_id`, `url` and `html`, with `captured_at` (UTC) as the capture time.

        Among pages sharing a payload of at least `revisit_bytes`, the page with the largest id becomes a response
        record and the others become revisit records that refer to it. Smaller pages and pages tied for the largest id
        are all responses. Null ids sort lowest, null html is an empty payload and a null URL becomes `about:blank`.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        self._add_payloads(pages_df.select(payload.alias("payload")))
        hashed_df = pages_df.select(
            "page_id",
            "url",
            _content_address(payload).alias("address"),
            F.length(payload).alias("size"),
        )
        with Workspace(pages_df.sparkSession) as workspace:
            captures_df = workspace.stash(
                hashed_df.withColumn("record_id", page_record_id(captured_at))
            )
            large_df = captures_df.filter(F.col("size") >= revisit_bytes)
            originals_df = large_df.groupBy("address").agg(
                F.max(F.struct("page_id", "record_id", "url")).alias("original")
            )
            revisit_target = F.when(
                ~F.col("page_id").eqNullSafe(F.col("original.page_id")),
                F.col("original"),
            )
            resolved_df = salted_join(captures_df, originals_df, "address").withColumn(
                "original", revisit_target
            )
            response_address = F.when(F.col("original").isNull(), F.col("address"))
            self.headers.append(
                resolved_df.select(
                    build_page_header(captured_at).alias("header"),
                    response_address.alias("address"),
                )
            )

    def records(self) -> DataFrame:
        """Return each record's `header`, `payload` and full `record`. A missing or corrupt payload fails the job."""
        joined_df = salted_join(self.headers.read(), self.payloads.read(), "address")
        decompressed_df = joined_df.select(
            "header",
            "address",
            F.arrow_udf(_decompress, "binary")("blob").alias("payload"),
        )
        error_message = F.concat(
            F.lit("the archive has no intact payload with SHA-256 "),
            F.lower(F.hex("address")),
        )
        checksum_matches = _content_address(F.col("payload")).eqNullSafe(
            F.col("address")
        )
        payload = F.when(checksum_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        verified_df = decompressed_df.select("header", payload.alias("payload"))
        return verified_df.withColumn(
            "record", F.concat("header", "payload", F.lit(RECORD_END))
        )

    def _add_payloads(self, payloads: DataFrame) -> None:
        blobs_df = payloads.filter(F.length("payload") > 0).select(
            _content_address(F.col("payload")).alias("address"),
            F.arrow_udf(_compress, "binary")("payload").alias("blob"),
        )
        # Use a left join so it runs after deduplication has removed key skew; the optimizer would push an anti join
        # below the aggregate.
        existing_df = self.payloads.read().select(
            "address", F.lit(True).alias("stored")
        )
        deduplicated_df = blobs_df.dropDuplicates(["address"]).join(
            existing_df, "address", "left"
        )
        self.payloads.append(
            deduplicated_df.filter(F.col("stored").isNull()).drop("stored")
        )


def index_records(records_df: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest` (SHA-1), `record_type`, `refers_to` and `url` per record.

    Size and digest are computed from the payload. A revisit record inherits them from the record it references, whose
    page id becomes `refers_to`. All three are null if the referenced record is not in `records_df`.
    """
    entries_df = stash(
        records_df.select(
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ("payload_bytes", "payload_digest")
    non_revisits_df = entries_df.filter(~is_revisit)
    originals_df = non_revisits_df.groupBy(F.col("record_id").alias("original_id")).agg(
        F.max(F.struct(F.col("page_id").alias("refers_to"), *payload_cols)).alias(
            "original"
        )
    )
    revisits_df = lookup_join(
        entries_df.filter(is_revisit).drop(*payload_cols), originals_df, "original_id"
    ).select("*", "original.*")
    resolved_df = non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)
    return resolved_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )


def _content_address(payload: Column) -> Column:
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _compress(payloads: pa.Array) -> pa.Array:
    compressor = zstandard.ZstdCompressor()
    return pa.array(
        (compressor.compress(payload.as_py()) for payload in payloads),
        pa.binary(),
        size=len(payloads),
    )


def _decompress(blobs: pa.Array) -> pa.Array:
    decompressor = zstandard.ZstdDecompressor()
    payloads = (
        decompressor.decompress(blob.as_py()) if blob.is_valid else b""
        for blob in blobs
    )
    return pa.array(payloads, pa.binary(), size=len(blobs))
