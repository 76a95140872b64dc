"""Test parsing of manually entered CSV sheets, using synthetic data entry errors."""

import csv
import gzip
import io
import random
from collections import Counter
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.sources import csv_records
from stockferry.sources.csv_records import (
    assemble_records,
    mark_record_boundaries,
    scan_lines,
)
from stockferry.sources.sheets import (
    CELL_COLUMNS,
    find_invalid_lines,
    read_sheets,
    cast_sheet_lines,
)
from tests.support import to_multiset, get_executed_plan, settings

HEADER = "Code,Area,Particular,Qty,Rate"


def write(directory, **files):
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(lines), newline="")
    return str(directory)


def test_reads_cells_as_strings_and_reports_validation_errors(spark, tmp_path):
    lines = [
        f"row_no,{HEADER}",
        '1,007,NA,"a, ""b""\nc", 2.5 ,',
        "2,,x,y,12 pcs,1",
        '3,A, ,5" bag,1,"1.234"',
        "",
    ]
    (tmp_path / "count.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    sheets = read_sheets(spark, str(tmp_path))
    assert sorted(
        to_multiset(
            cast_sheet_lines(sheets.lines),
            "row_no",
            "line_no",
            *CELL_COLUMNS,
            "problem",
        )
    ) == [
        (1, 2, "007", "NA", 'a, "b"\nc', Decimal("2.5"), None, None),
        (2, 4, None, "x", "y", None, 1, "no_code"),
        (3, 5, "A", " ", '5" bag', 1, None, "bad_rate"),
    ]
    assert set(to_multiset(find_invalid_lines(sheets.lines), "qty", "reason")) == {
        ("12 pcs", "no_code"),
        ("1", "bad_rate"),
    }
    assert sheets.malformed.collect() == []


def test_quarantines_malformed_lines_with_raw_text(spark, tmp_path):
    reason_by_line = {
        "2,A1,east,Bag,1,200,15": "bad_cells",
        "3,A1,east,Bag,1": "bad_cells",
        "": "bad_cells",
        '4,A1,east,"Royal" bag,1,15': "bad_cells",
        '5,A1,east,"Bag,1,15\n6,A2,west,"Hat, red",2,5': "bad_cells",
        "x7,A1,east,Bag,1,15": "bad_row_no",
        ",A1,east,Bag,1,15": "bad_row_no",
    }
    sheets = read_sheets(
        spark,
        write(
            tmp_path,
            count=[f"row_no,{HEADER}", "1,A1,,,2,", *reason_by_line, "9,A3,,,4,"],
        ),
    )
    assert to_multiset(sheets.malformed, "raw_line", "reason") == Counter(
        reason_by_line.items()
    )
    assert sorted(to_multiset(sheets.lines, "row_no", "line_no", "qty")) == [
        (1, 2, "2"),
        (9, 11, "4"),
    ]


@pytest.mark.parametrize(
    ("lines", "reason"),
    [
        (
            [HEADER, "A0,,,1,", 'A1,east,"Bag,1,15', "A2,,,1,", "A3,,,1,"],
            "unclosed_quote",
        ),
        (["Code,Area,Particular,Qty", "A,x,y,2"], "bad_header"),
        (["Code,Area,Particular,Qty,Price", '"A,x,y,2,1'], "bad_header"),
        ([f"{HEADER},Qty", "A,x,y,2,1,3"], "bad_header"),
    ],
)
def test_rejected_file_is_reported_by_name_and_does_not_affect_other_files(
    spark, tmp_path, caplog, lines, reason
):
    path = write(tmp_path, **{"a b+c": lines, "good": [HEADER, "B,,,1,"]})
    with pytest.raises(MigrationError, match=rf"a b\+c.csv \({reason}\)"):
        read_sheets(spark, path)
    sheets = read_sheets(spark, path, skip_refused=True)
    assert "a b+c.csv" in caplog.text
    assert list(to_multiset(sheets.lines, "row_no", "code")) == [(1, "B")]
    expected = [
        ("a b+c.csv", line_no, line, reason)
        for line_no, line in enumerate(lines[1:], 2)
    ]
    assert sorted(to_multiset(sheets.malformed.drop("file_path"))) == expected


def test_resolves_columns_from_each_file_header(spark, tmp_path):
    reordered_lines = [",Qty,Code,Area,Particular,Rate,", "0,2,A,x,y,3,"]
    lines_df = read_sheets(
        spark,
        write(
            tmp_path, a=reordered_lines, b=[f"row_no, {HEADER.upper()}", "0,B,x,y,4,5"]
        ),
    ).lines
    assert sorted(to_multiset(lines_df, "row_no", *CELL_COLUMNS)) == [
        (1, "A", "x", "y", "2", "3"),
        (2, "B", "x", "y", "4", "5"),
    ]


def test_only_multiline_records_require_reassembly(spark, tmp_path):
    path = write(tmp_path, a=["a,b", '"c', "", 'd",e', '"f",g', "", 'h,"i', '"', "j"])
    marked_df = mark_record_boundaries(scan_lines(spark.read, path))
    assert sorted(to_multiset(marked_df.filter("stands_alone"), "line_no")) == [
        (1,),
        (5,),
        (6,),
        (9,),
    ]
    expected_records = {
        1: "a,b",
        2: '"c\n\nd",e',
        5: '"f",g',
        6: "",
        7: 'h,"i\n"',
        9: "j",
    }
    assert to_multiset(assemble_records(marked_df), "line_no", "raw_line") == Counter(
        expected_records.items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_reads_large_multiline_csv_in_parallel(spark, tmp_path):
    rng, buffer = random.Random(1), io.StringIO()
    rows = [
        ["".join(rng.choices('a,"\n\r ', k=rng.randint(1, 4))) for _ in CELL_COLUMNS]
        for _ in range(600)
    ]
    csv.writer(buffer).writerows(rows)
    path = write(tmp_path, b=[HEADER, buffer.getvalue()], a=[HEADER, "1,2,3,4,5"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert (
            len(
                to_multiset(
                    scan_lines(spark.read, f"{path}/b.csv").select(
                        F.spark_partition_id()
                    )
                )
            )
            > 5
        )
        lines = (
            read_sheets(spark, path)
            .lines.orderBy("row_no")
            .select(*CELL_COLUMNS)
            .collect()
        )
    assert [list(line) for line in lines] == [list("12345"), *rows]


@pytest.mark.parametrize("stretch_lines", [1, 7])
def test_record_boundaries_are_independent_of_chunk_size(
    spark, tmp_path, stretch_lines
):
    rng = random.Random(2)
    files = {
        name: ["".join(rng.choices('a,"', k=rng.randint(0, 4))) for _ in range(150)]
        for name in "ab"
    }
    scanned_df = scan_lines(spark.read, write(tmp_path, **files))
    assert to_multiset(
        mark_record_boundaries(scanned_df, stretch_lines)
    ) == to_multiset(mark_record_boundaries(scanned_df))


@pytest.mark.usefixtures("as_if_large")
def test_boundary_detection_avoids_range_partition_sampling(
    spark, tmp_path, monkeypatch
):
    scanned_df = scan_lines(
        spark.read, write(tmp_path, a=[str(n) for n in range(1, 301)])
    )
    monkeypatch.setattr(
        type(scanned_df),
        "repartitionByRange",
        lambda *_: pytest.fail("the lines were sampled"),
    )
    assert sorted(
        to_multiset(mark_record_boundaries(scanned_df), "line_no", "raw_line")
    ) == [(n, str(n)) for n in range(1, 301)]


def test_scan_packs_small_files_and_splits_large_file_across_partitions(
    spark, tmp_path
):
    num_files = 32 * spark.sparkContext.defaultParallelism
    path = write(
        tmp_path,
        large=["x" * 999] * 1200,
        **{f"small{n}": [str(n)] for n in range(num_files)},
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        lines = (
            scan_lines(spark.read, path)
            .select("file_name", "raw_line", F.spark_partition_id())
            .collect()
        )
    assert Counter(line for _, line, _ in lines) == Counter(
        ["x" * 999] * 1200 + list(map(str, range(num_files)))
    )
    assert (
        len({partition_id for name, _, partition_id in lines if name == "large.csv"})
        == 12
    )
    assert (
        len({partition_id for name, _, partition_id in lines if name != "large.csv"})
        <= num_files / 4
    )


def test_boundary_detection_does_not_shuffle_or_split_short_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv_records, "stash", stash_spy := Mock(wraps=csv_records.stash)
    )
    scanned_df = scan_lines(
        spark.read, write(tmp_path, **dict.fromkeys("abcd", "123"))
    ).coalesce(1)
    assert to_multiset(
        mark_record_boundaries(scanned_df, stretch_lines=4), "line_no", "raw_line"
    ) == {(n, str(n)): 4 for n in (1, 2, 3)}
    lines_df, carryover_df = (call.args[0] for call in stash_spy.call_args_list)
    assert "Exchange" not in get_executed_plan(lines_df)
    assert carryover_df.isEmpty()


@pytest.mark.parametrize(("batch_lines", "stretch_lines"), [(1, 5), (7, 3), (7, 1000)])
def test_record_boundaries_match_csv_reader_across_arrow_batch_sizes(
    spark, tmp_path, batch_lines, stretch_lines
):
    rng, expected = random.Random(3), Counter()
    files = {
        name: ["".join(rng.choices('a,"', k=rng.randint(1, 4))) for _ in range(40)]
        for name in "abc"
    }
    for name, lines in files.items():
        reader, start = csv.reader(lines), 0
        for _ in reader:
            expected[
                f"{name}.csv", start + 1, "\n".join(lines[start : reader.line_num])
            ] += 1
            start = reader.line_num
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines)}
    ):
        marked_df = mark_record_boundaries(
            scan_lines(spark.read, write(tmp_path, **files)).coalesce(1), stretch_lines
        )
    assert (
        to_multiset(
            assemble_records(marked_df, "file_name"), "file_name", "line_no", "raw_line"
        )
        == expected
    )


def test_preserves_non_utf8_bytes_and_returns_no_lines_for_empty_file(spark, tmp_path):
    path = write(tmp_path, empty=[])
    assert read_sheets(spark, path).lines.isEmpty()
    (tmp_path / "latin.csv").write_bytes(f"{HEADER}\né,,,1,\n".encode("latin-1"))
    assert list(
        to_multiset(read_sheets(spark, path).lines.select("row_no", F.hex("raw_line")))
    ) == [(1, "E92C2C2C312C")]


def test_whole_file_scan_matches_spark_text_source(spark, tmp_path):
    bom = "".encode("utf-8-sig")
    contents = [
        b"",
        b"\n",
        b"\n\na",
        b"a\r\n\rb\n\n",
        b"\xe9\x00\x85\n",
        "é🎁\u2028".encode(),
    ]
    for n, content in enumerate([*contents, bom, bom + b"\n" + bom]):
        (tmp_path / f"{n}.csv").write_bytes(content)
        (tmp_path / f"{n}.csv.gz").write_bytes(gzip.compress(content))
    scanned_df = scan_lines(spark.read, str(tmp_path)).select(
        "file_name", F.hex("raw_line")
    )
    expected_df = spark.read.text(str(tmp_path), lineSep="\n").select(
        "_metadata.file_name", F.hex("value")
    )
    assert to_multiset(scanned_df) == to_multiset(expected_df)
