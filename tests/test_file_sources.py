import csv
import io
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from stockferry.errors import MigrationError
from stockferry.schemas import DATE, BOOLEAN, INTEGER, TIMESTAMP, MONEY, TEXT, columns
from stockferry.sources import folders, tables
from stockferry.sources.csv_files import export_table, export_tables, restore_table
from stockferry.sources.databases import CatalogDatabase, ParquetDatabase
from stockferry.sources.scripts import apply_script, insert_statement, write_script
from stockferry.sources.tables import FileTable
from stockferry.sources.targets import FileTarget
from tests.support import to_multiset, create_df

NOTES_SCHEMA = columns(id=INTEGER, note=TEXT)
ALL_TYPES_SCHEMA = columns(
    note=TEXT,
    id=INTEGER,
    price=MONEY,
    day=DATE,
    moment=TIMESTAMP,
    flag=BOOLEAN,
    last=TEXT,
)
TYPED_VALUES = (
    -(1 << 63),
    Decimal("-0.05"),
    date(1500, 2, 3),
    datetime(2024, 1, 1, 2, 3, 4, 56),
    True,
)

# All strings of length 1 to 3 built from characters with special meaning in CSV or SQL.
SPECIAL_CHAR_TEXTS = [
    "".join(chars)
    for length in range(1, 4)
    for chars in product("\"',\\n\n\r #\0)", repeat=length)
]


def test_file_table_append_and_replace_do_not_affect_earlier_reads(spark, tmp_path):
    table = FileTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        seed=lambda: create_df(spark, columns(id=INTEGER), [(1,)]),
    )
    table.append(
        create_df(spark, NOTES_SCHEMA, [(2, "b")]).withColumn(
            "remark", F.lit("not part of the table")
        )
    )
    before_df = table.read()
    table.replace(before_df.filter("id = 2"))
    table.append(create_df(spark, NOTES_SCHEMA, [(3, "c")]))
    assert set(to_multiset(before_df)) == {(1, None), (2, "b")}
    assert set(to_multiset(table.read())) == {(2, "b"), (3, "c")}


@pytest.mark.parametrize("write", [FileTable.append, FileTable.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = FileTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.append(create_df(spark, NOTES_SCHEMA, [(1, "kept")]))
    failing_col = F.when(F.col("id") == 7, F.raise_error("made to fail")).otherwise(
        "lost"
    )
    with pytest.raises(Exception, match="made to fail"):
        write(table, spark.range(8).withColumn("note", failing_col), "attempt")
    assert not table.folder.has_label("attempt")
    for _ in range(2):
        table.append_once(create_df(spark, NOTES_SCHEMA, [(2, "once")]), "attempt")
    assert to_multiset(table.read()) == Counter([(1, "kept"), (2, "once")])


def test_append_rejects_schema_mismatch(spark, tmp_path):
    with pytest.raises(ValueError, match="note"):
        FileTable(spark, str(tmp_path), NOTES_SCHEMA).append(
            spark.range(1).withColumn("note", F.lit(1))
        )


def test_last_id_reflects_appends_and_deletes(spark, tmp_path):
    target = FileTarget(spark, str(tmp_path), {"notes": NOTES_SCHEMA})
    assert target.last_id("notes") == 0
    for write, new_id in (
        (FileTable.append, -5),
        (FileTable.append, 9),
        (FileTable.replace, 3),
    ):
        write(target.table("notes"), create_df(spark, NOTES_SCHEMA, [(new_id,)]))
        assert target.last_id("notes") == new_id


def test_restore_rejects_incomplete_export(spark, tmp_path):
    with pytest.raises(Exception, match="made to fail"):
        export_table(
            spark.range(1).withColumn(
                "note", F.raise_error("made to fail").cast("string")
            ),
            str(tmp_path),
        )
    with pytest.raises(MigrationError, match="finished"):
        restore_table(spark, str(tmp_path), NOTES_SCHEMA)


def test_csv_dialect(spark, tmp_path):
    export_dir = export_table(
        create_df(
            spark,
            columns(a=TEXT, b=TEXT, c=TEXT, d=INTEGER),
            [(' a"b\\ ', None, "", 7)],
        ),
        str(tmp_path),
    )
    assert [file.read_text() for file in Path(export_dir).glob("*.csv")] == [
        '"a","b","c","d"\n" a""b\\ ","","","7"\n'
    ]


def test_csv_round_trip_replaces_previous_export(spark, tmp_path):
    rows = [(text, *TYPED_VALUES, text) for text in SPECIAL_CHAR_TEXTS] + [
        (None,) * 7
    ] * 2
    export_table(create_df(spark, ALL_TYPES_SCHEMA, [("earlier",)]), str(tmp_path))
    export_table(create_df(spark, ALL_TYPES_SCHEMA, rows), str(tmp_path))
    assert to_multiset(
        restore_table(spark, str(tmp_path), ALL_TYPES_SCHEMA)
    ) == Counter(rows)


def test_export_tables_discovers_all_tables(spark, tmp_path):
    database = ParquetDatabase(spark, "shop", str(tmp_path / "db"))
    database.create("notes", create_df(spark, NOTES_SCHEMA, [(1, "a")]))
    database.create("nothing", create_df(spark, NOTES_SCHEMA, []))
    export_dirs = export_tables(database, str(tmp_path))
    assert export_dirs == {
        table: str(tmp_path / "shop" / table / "000001-replace")
        for table in ("notes", "nothing")
    }
    assert [
        restore_table(spark, export_dir, NOTES_SCHEMA).count()
        for export_dir in export_dirs.values()
    ] == [1, 0]


def test_catalog_database_lists_and_queries_namespace_tables(spark):
    spark.range(3).createOrReplaceGlobalTempView("shared_ids")
    spark.range(1).createOrReplaceTempView("own_ids")
    database = CatalogDatabase(spark, "global_temp")
    assert database.table_names() == ["shared_ids"]
    assert database.query("SELECT sum(id) FROM shared_ids").first()[0] == 3


def test_database_query_preserves_session_temp_views(spark, tmp_path):
    database = ParquetDatabase(spark, "shop", str(tmp_path))
    database.create(
        "notes", create_df(spark, NOTES_SCHEMA, [(1, "{a}"), (2, "{a}"), (3, "b")])
    )
    spark.range(9).createOrReplaceTempView("notes")
    sql = "WITH odd AS (SELECT * FROM Notes WHERE note = '{a}') SELECT id FROM odd ORDER BY id DESC; "
    assert [row.id for row in database.query(sql).collect()] == [2, 1]
    assert spark.table("notes").count() == 9


def test_script_round_trip(spark, tmp_path):
    rows = [
        (text, *TYPED_VALUES, text)
        for text in [*SPECIAL_CHAR_TEXTS, "", "NULL", "a\\'" * 30_000]
    ] + [(None,) * 7] * 2
    write_script(
        create_df(spark, ALL_TYPES_SCHEMA, rows),
        insert_statement("things", ALL_TYPES_SCHEMA),
        str(tmp_path / "script"),
    )
    table = FileTable(spark, str(tmp_path / "things"), ALL_TYPES_SCHEMA)
    assert (
        apply_script(
            str(tmp_path / "script"), "things", table, str(tmp_path / "rejects")
        ).collect()
        == []
    )
    assert to_multiset(table.read()) == Counter(rows)


def test_apply_script_quarantines_invalid_statements(spark, tmp_path):
    # Synthetic, deliberately invalid statements, mapped to the expected reject reason.
    invalid_statements = {
        "insert into notes(id,note) values (3,'open);": "unreadable",
        "insert into notes(id,note) values (3);": "unreadable",
        "insert into others(id) values (3);": "unreadable",
        "drop table notes;": "unreadable",
        "insert into notes(id,colour) values (3,'red');": "bad_column",
        "insert into notes(id,id) values (3,4);": "bad_column",
        "insert into notes(id) values (nan);": "bad_value",
        "insert into notes(note) values (nan);": "bad_value",
    }
    valid_lines = [
        "INSERT INTO notes (note, ID) VALUES ( 'a' , 1 ) ;",
        "",
        "insert into notes(id) values (2);",
    ]
    (tmp_path / "script").mkdir()
    (tmp_path / "script" / "empty.sql").touch()
    (tmp_path / "script" / "notes.sql").write_text(
        "\n".join([*valid_lines, *invalid_statements])
    )
    table = FileTable(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    apply_script(
        str(tmp_path / "script" / "empty.sql"),
        "notes",
        table,
        str(tmp_path / "rejects"),
    )
    assert table.folder.current() == []
    assert (
        dict(
            apply_script(
                str(tmp_path / "script"), "notes", table, str(tmp_path / "rejects")
            ).collect()
        )
        == invalid_statements
    )
    assert set(to_multiset(table.read())) == {(1, "a"), (2, None)}


def test_external_readers_can_read_latest_export_via_pointer_file(spark, tmp_path):
    rows = [(1, 'a "b"\nc'), (2, "x"), (2, "x")]
    *_, latest_dir = (
        export_table(create_df(spark, NOTES_SCHEMA, rows), str(tmp_path))
        for _ in range(2)
    )
    assert tmp_path / (tmp_path / folders.POINTER_FILE).read_text().strip() == Path(
        latest_dir
    )
    file_contents = (file.read_text() for file in Path(latest_dir).glob("*.csv"))
    records = [
        record
        for content in file_contents
        for record in csv.DictReader(io.StringIO(content))
    ]
    assert sorted((int(record["id"]), record["note"]) for record in records) == rows


def test_writes_are_visible_across_table_instances(spark, tmp_path):
    table_a, table_b = (FileTable(spark, str(tmp_path), NOTES_SCHEMA) for _ in range(2))
    for row_id, table in enumerate([table_a, table_b, table_a, table_a, table_b]):
        table.append(create_df(spark, NOTES_SCHEMA, [(row_id, "")]))
    assert (
        sorted(to_multiset(table_a.read(), "id"))
        == sorted(to_multiset(table_b.read(), "id"))
        == [(n,) for n in range(5)]
    )


def test_compaction_preserves_rows_seed_and_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_MERGE", 2)
    table = FileTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        seed=lambda: create_df(spark, NOTES_SCHEMA, [(-1,)]),
    )
    for batch_id in [*range(5), 0]:
        table.append_once(
            create_df(spark, NOTES_SCHEMA, [(batch_id,)]), f"batch-{batch_id}"
        )
        table.compact("id")
    assert sorted(to_multiset(table.read(), "id").elements()) == [
        (n,) for n in range(-1, 5)
    ]
    assert [
        write.mode for write in folders.VersionedFolder(spark, str(tmp_path)).current()
    ] == ["merge", "append"]


def test_file_system_calls_per_batch_are_bounded(spark, tmp_path, monkeypatch):
    calls = []
    call_counts = []
    original_locate = folders.locate
    monkeypatch.setattr(
        folders, "locate", lambda *args: calls.append(args) or original_locate(*args)
    )
    monkeypatch.setattr(
        FileTable, "_rows_of", lambda table, writes: calls.extend(writes) or Mock()
    )
    table = FileTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.read()
    monkeypatch.setattr(
        folders, "list_names", Mock(side_effect=AssertionError("listed again"))
    )
    for batch_id in range(500):
        calls.clear()
        assert not table.folder.has_label(f"batch-{batch_id}")
        table.folder.mark(f"batch-{batch_id}")
        table.compact("id")
        table.read()
        call_counts.append(len(calls))
    assert max(call_counts) < 45
    assert sum(call_counts[-100:]) < 1.5 * sum(call_counts[:100])
