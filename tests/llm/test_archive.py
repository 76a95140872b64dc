import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from stockferry.llm import queries
from stockferry.llm.archive import ContentArchive, index_records
from stockferry.llm.sql import PAGE_INDEX_SQL
from stockferry.llm.warc import read_warc, write_warc
from stockferry.schemas import INTEGER, TEXT, columns
from tests.llm.corpus import run_duckdb_query, add_conflicting_columns
from tests.support import to_multiset, create_df

PAGE = columns(page_id=INTEGER, url=TEXT, html=TEXT)
NOON = datetime(2024, 1, 1, 12)
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
# Synthetic page content that mimics a WARC record boundary.
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n" * 9000
)
PAGES = [
    *((n, f"http://example.com/{n}", AT_LIMIT) for n in (*range(20), 19, 3, None)),
    *((n, "http://example.com/small", BELOW_LIMIT) for n in (30, 31)),
    (40, None, None),
    (41, "http://example.com/a b\r\nWARC-Page-ID: 7", ""),
    (42, "", EMBEDDED_WARC_HEADERS),
]


def make_external_warc_record(payload, digest_input):
    """Build a WARC record as a third-party tool might, with different header casing and whitespace."""
    block = b"HTTP/1.0 404 Gone\nServer: \xff\n\n" + payload
    header_template = (
        b"WARC/1.0\r\nwarc-type:response\r\nX-Note:  kept \r\nContent-Type: application/http;msgtype=response\r\n"
        b"WARC-Payload-Digest: sha1:%s\r\ncontent-length: %d\r\n\r\n"
    )
    return (
        header_template
        % (base64.b32encode(hashlib.sha1(digest_input).digest()), len(block))
        + block
        + b"\r\n\r\n"
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = ContentArchive(spark, str(tmp_path_factory.mktemp("archive")))
    archive.add_pages(add_conflicting_columns(create_df(spark, PAGE, PAGES)), NOON)
    return archive


def test_report_matches_reference_sql(spark, small_dir):
    assert to_multiset(queries.archive_pages(spark, small_dir)) == run_duckdb_query(
        PAGE_INDEX_SQL, small_dir
    )


@pytest.mark.usefixtures("as_if_large")
def test_duplicates_reference_max_id_and_are_stored_once(spark, archive):
    index = to_multiset(index_records(archive.records()))
    assert index == run_duckdb_query(
        PAGE_INDEX_SQL, pages=create_df(spark, PAGE, PAGES)
    )
    assert Counter(row[4] for row in index.elements()) == {19: 21, None: 7}
    assert archive.payloads.read().count() == 3


def test_exported_files_contain_reconstructed_records(spark, archive, tmp_path):
    write_warc(archive.records(), f"{tmp_path}/files", records_per_file=7)
    exported_df = read_warc(spark, f"{tmp_path}/files")
    assert to_multiset(exported_df, "header", "payload") == to_multiset(
        archive.records(), "header", "payload"
    )
    assert to_multiset(exported_df, "digest_ok") == {(True,): 7, (None,): 21}


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    payload = bytes(range(256))
    records = [
        make_external_warc_record(payload, payload),
        make_external_warc_record(payload, b"other"),
        make_external_warc_record(b"", b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, f"{tmp_path}/in.warc.gz")
    archive = ContentArchive(spark, f"{tmp_path}/archive")
    assert [row.digest_ok for row in records_df.collect()] == [True, False, True]
    for _ in range(2):
        archive.add_records(records_df)
    assert to_multiset(archive.records(), "record") == Counter(
        (record,) for record in records * 2
    )
    assert archive.payloads.read().count() == 1
    write_warc(records_df, f"{tmp_path}/out")
    assert b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.gz")
    ) == b"".join(records)


def test_truncated_file_raises_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        (make_external_warc_record(b"abc", b"abc") * 2)[:-6]
    )
    with pytest.raises(Exception, match="cut.warc: record 2 is damaged"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("damage", ["lost", "swapped"])
def test_missing_or_corrupt_payload_raises(spark, archive, tmp_path, damage):
    corrupt_archive = ContentArchive(spark, str(tmp_path))
    payloads_df = archive.payloads.read()
    corrupt_archive.headers.append(archive.headers.read())
    if damage == "swapped":
        corrupt_archive.payloads.append(
            payloads_df.withColumn("blob", F.lit(payloads_df.first().blob))
        )
    with pytest.raises(Exception, match="no intact payload"):
        corrupt_archive.records().collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_pages(create_df(spark, PAGE, []), NOON)
    assert index_records(archive.records()).collect() == []
