"""WARC 1.1 (ISO 28500) support: build and parse record headers, and read and write WARC files.

A record is represented as `header` (all bytes before the payload, including any HTTP headers) and `payload`.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.llm.documents import chunk_by_size, build_result_schema

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


def header_field(name: str) -> Column:
    """Extract a WARC field from the `header` column, or return null if it is absent."""
    warc_header = F.substring_index(
        F.col("header").cast("string"), RECORD_END.decode(), 1
    )
    return F.get(
        F.regexp_extract_all(warc_header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")), 0
    )


def page_record_id(captured_at: datetime) -> Column:
    """Build a name-based UUID from `page_id`, `url`, `address` and `captured_at`, so it is stable across task retries."""
    digest = F.md5(
        F.to_json(
            F.struct(
                "page_id",
                "url",
                "address",
                F.lit(captured_at.isoformat()).alias("time"),
            )
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_header(captured_at: datetime) -> Column:
    """Build a page's header bytes from its `page_id`, `record_id`, `url`, and its payload's `size` and `address`.

    The record is a revisit of the page in the `original` struct, or a response if `original` is null.
    """
    warc_date = F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}")
    is_revisit = F.col("original").isNotNull()
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    digest = F.coalesce(F.lower(F.hex("address")), F.sha2(F.lit(""), 256))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_uri("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _encode_uri("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.length(http_header) + F.when(is_revisit, 0).otherwise(F.col("size"))
        ).cast("string"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _encode_uri(column: str) -> Column:
    """Percent-encode the URL characters that would terminate or fold a header line."""
    uri = F.coalesce(column, F.lit("about:blank"))
    for character in "\t\n\r ":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write the records to a new directory of gzipped WARC files, using Spark's default file names."""
    unterminated_records = records.select(
        F.concat("header", F.coalesce("payload", F.lit(b""))).cast("string")
    )
    unterminated_records.write.option("maxRecordsPerFile", records_per_file).text(
        path, "gzip", RECORD_END.decode()
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of `path`, `header`, `payload` and `digest_ok`.

    `digest_ok` indicates whether the payload matches the record's declared digest. It is null for revisits and for
    records without a digest in a supported algorithm. A corrupt file fails the job with an error naming the file.
    Each task holds its raw files in memory and decompresses them one record at a time.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema, arrow_schema = build_result_schema(
        files.select("path"), "header binary, payload binary, digest_ok boolean"
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for file in batch.to_pylist()
            for record in _iter_records(**file)
        )
        for chunk in chunk_by_size(
            records, lambda record: len(record["header"]) + len(record["payload"])
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return files.mapInArrow(parse_batches, schema)


def _iter_records(path: str, content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(_GZIP_MAGIC)
        else io.BytesIO(content)
    )
    record_number = 1
    try:
        while version_line := stream.readline():
            yield {"path": path, **_read_record(version_line, stream)}
            record_number += 1
    except (ValueError, EOFError, OSError, zlib.error) as error:
        raise ValueError(
            f"{path}: record {record_number} is damaged: {error}"
        ) from error


def _read_record(version_line: bytes, stream: BinaryIO) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("it does not begin with a WARC version")
    lines = [version_line]
    while lines[-1] not in (b"\r\n", b""):
        lines.append(stream.readline())
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(b":") for line in lines)
    }
    block = stream.read(int(fields.get(b"content-length", b"")))
    if stream.read(len(RECORD_END)) != RECORD_END:
        raise ValueError("it does not end where its Content-Length says")
    payload_offset = 0
    if fields.get(b"content-type", b"").startswith(b"application/http"):
        payload_offset = (
            blank_line.end()
            if (blank_line := _BLANK_LINE_PATTERN.search(block))
            else len(block)
        )
    declared_digest = (
        b""
        if fields.get(b"warc-type") == b"revisit"
        else fields.get(b"warc-payload-digest", b"")
    )
    payload = block[payload_offset:]
    return {
        "header": b"".join(lines) + block[:payload_offset],
        "payload": payload,
        "digest_ok": _verify_digest(payload, declared_digest),
    }


def _verify_digest(payload: bytes, declared_digest: bytes) -> bool | None:
    algorithm, _, expected = declared_digest.lower().partition(b":")
    if algorithm not in (b"md5", b"sha1", b"sha256", b"sha512"):
        return None
    digest = hashlib.new(algorithm.decode(), payload).digest()
    return expected.rstrip(b"=") in (
        digest.hex().encode(),
        base64.b32encode(digest).lower().rstrip(b"="),
    )
