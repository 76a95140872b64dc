"""End-to-end CLI tests against a small database that uses the legacy system's table names."""

import json
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stockferry import cli, schemas
from stockferry.audit.queries import check_target_references
from stockferry.operators.shaping import conform_to_schema
from stockferry.sources.csv_files import restore_table
from stockferry.sources.databases import ParquetDatabase
from stockferry.sources.snapshot import Snapshot
from stockferry.sources.targets import FileTarget
from tests.support import to_multiset, create_df

LEGACY_TABLES = {
    "product_unit": (schemas.LEGACY_UNIT, [(1, "kg ")]),
    "product_category": (schemas.LEGACY_CATEGORY, [(1, " Felt Bags ")]),
    "product": (
        schemas.LEGACY_PRODUCT,
        [("A1", "Bag", "kid's", None, 1, 1), ("A2", "Lost", None, None, None, 9)],
    ),
    "producer": (schemas.LEGACY_PRODUCER, [(4, "Loom"), (3, "Kiln")]),
    "client": (schemas.LEGACY_CLIENT, [("Acme",), ("Acme",)]),
    "product_entry": (
        schemas.LEGACY_RECEIPT,
        [(12, "A1", 4, "0.10", None, 3, "S1"), (11, "A1", None, 1, 2, 1)],
    ),
    "shipping": (
        schemas.LEGACY_SHIPMENT,
        [(1, "A1", "pending", date(2022, 1, 1), None, 2), (2, "A1", "lost")],
    ),
}
TARGET_TABLES = {
    schemas.UNITS: [(1, "none", "none")],
    schemas.CATEGORIES: [(1, "none", "None")],
}


def create_parquet_database(spark, path, tables):
    database = ParquetDatabase(spark, "files", str(path))
    for name, (schema, rows) in tables.items():
        database.create(name, create_df(spark, schema, rows))
    return database


def test_master_data_loads_into_variant_target(spark, tmp_path):
    create_parquet_database(spark, tmp_path / "old", LEGACY_TABLES)
    args = [
        "master-data",
        f"--source={tmp_path}/old",
        f"--target={tmp_path}/new",
        f"--work-dir={tmp_path}/work",
    ]
    with pytest.raises(SystemExit, match=schemas.UNITS):
        cli.main(args)
    target = FileTarget(spark, f"{tmp_path}/new", schemas.VARIANT_TARGET_SCHEMAS)
    assert target.read(schemas.PRODUCTS).count() == 0

    default_unit = {
        "id": F.lit(9),
        "unit_code": F.lit("none"),
        "unit_name": F.lit("none"),
    }
    target.append(
        schemas.UNITS,
        conform_to_schema(
            spark.range(1), schemas.TARGET_SCHEMAS[schemas.UNITS], default_unit
        ),
    )
    cli.main([*args, "--run-time=2024-05-06T07:08:09", f"--output={tmp_path}/receipts"])
    assert to_multiset(target.read(schemas.CLIENTS), "name", "is_producer") == Counter(
        [("Acme", False)] * 2
    )
    assert target.read(schemas.PRODUCTS).first().date_created == datetime(
        2024, 5, 6, 7, 8, 9
    )
    receipts_df = spark.read.parquet(f"{tmp_path}/receipts")
    matches = set(
        to_multiset(receipts_df, "batch_code", "new_producer_id", "product_name")
    )
    assert matches == {("11__A1", None, "Bag"), ("12__A1", 2, "Bag")}


def test_sql_and_export_include_file_target_changes(spark, tmp_path, capsys):
    units_schema = schemas.TARGET_SCHEMAS[schemas.UNITS]
    target = FileTarget.over(
        create_parquet_database(
            spark,
            tmp_path / "new",
            {schemas.UNITS: (units_schema, [(1, "none", "none")])},
        )
    )
    target.append(schemas.UNITS, create_df(spark, units_schema, [(2, "kg", "kg")]))
    cli.main(
        [
            "sql",
            f"--target={target.path}",
            f"--output={tmp_path}/ids",
            "--query=SELECT id FROM product_unit",
        ]
    )
    cli.main(["export", f"--target={target.path}", f"--to={tmp_path}/backup"])
    assert (
        f"product_unit\t{tmp_path}/backup/target/product_unit/000001-replace\n"
        in capsys.readouterr().out
    )
    assert sorted(to_multiset(spark.read.parquet(f"{tmp_path}/ids"))) == [(1,), (2,)]
    assert to_multiset(
        restore_table(spark, f"{tmp_path}/backup/target/product_unit", units_schema)
    ) == to_multiset(target.read(schemas.UNITS))


@pytest.fixture
def databases(spark, tmp_path):
    """Create a legacy database, a target with only default members, and a stock sheet; return their CLI options."""
    create_parquet_database(spark, tmp_path / "old", LEGACY_TABLES)
    create_parquet_database(
        spark,
        tmp_path / "new",
        {
            name: (schemas.TARGET_SCHEMAS[name], rows)
            for name, rows in TARGET_TABLES.items()
        },
    )
    (tmp_path / "count.csv").write_text(
        "Code,Area,Particular,Qty,Rate\nA1 ,nan,Bag,2,10\n"
    )
    return (
        f"--source={tmp_path}/old",
        f"--target={tmp_path}/new",
        f"--sheet={tmp_path}/count.csv",
    )


def test_job_runs_on_take_snapshot_output(spark, tmp_path, databases, capsys):
    cli.main(["take-snapshot", *databases, f"--to={tmp_path}/snapshot"])
    snapshot = Snapshot(spark, f"{tmp_path}/snapshot")
    assert set(to_multiset(snapshot["old_lookup"])) == {
        (1, "unit", "kg "),
        (1, "category", " Felt Bags "),
    }
    assert list(
        to_multiset(snapshot["stock_sheet"].dropna(), "row_no", "file_name", "code")
    ) == [(1, "count.csv", "A1 ")]
    cli.main(["job", "--name=migrate_catalog", f"--snapshot={tmp_path}/snapshot"])
    assert "felt-bags" in capsys.readouterr().out


def test_snapshot_includes_all_target_tables_and_exposes_orphan_detail(
    spark, tmp_path, databases
):
    cli.main(["migrate", "--movements", *databases[:2], f"--work-dir={tmp_path}/work"])
    target = FileTarget.over(ParquetDatabase(spark, "new", f"{tmp_path}/new"))
    target.append(
        schemas.SHIPMENT_DETAILS,
        create_df(
            spark, schemas.TARGET_SCHEMAS[schemas.SHIPMENT_DETAILS], [(9, 404, 1)]
        ),
    )
    cli.main(["take-snapshot", *databases, f"--to={tmp_path}/snapshot"])
    snapshot_target = Snapshot(spark, f"{tmp_path}/snapshot").working_target()
    for table in schemas.TARGET_SCHEMAS:
        assert (
            to_multiset(snapshot_target.read(table), *schemas.AUDIT_COLUMNS)
            == to_multiset(target.read(table), *schemas.AUDIT_COLUMNS)
            != Counter()
        )
    reference_checks = check_target_references(spark, f"{tmp_path}/snapshot").collect()
    assert len(reference_checks) == 8
    assert [row.child_column for row in reference_checks if not row.is_intact] == [
        "new_shipping_detail.shipping_id"
    ]


def test_maintenance_commands_modify_target_in_place(
    spark, tmp_path, databases, capsys
):
    source_arg, target_arg, sheet_arg = databases
    target = FileTarget(spark, f"{tmp_path}/new")
    cli.main(["dry-run", source_arg, target_arg])
    assert "no_category" in capsys.readouterr().out
    cli.main(["merge-products", source_arg, target_arg, f"--work-dir={tmp_path}/work"])
    cli.main(["track-producers", source_arg, target_arg, f"--to={tmp_path}/history"])
    cli.main(["apply-count", sheet_arg, target_arg, "--run-time=2024-01-01"])
    cli.main(["roll-back", target_arg, "--day=2024-01-01"])
    assert target.read(schemas.INVENTORY).count() == 0

    for command in (
        ["book-receipts", source_arg],
        ["apply-count", sheet_arg],
        ["collapse-inventory"],
        ["repair-text"],
    ):
        cli.main([*command, target_arg])
    assert list(
        to_multiset(target.read(schemas.INVENTORY).drop(*schemas.AUDIT_COLUMNS))
    ) == [(1, "A1", 6, 10, None, "")]

    cli.main(["sync-shipments", source_arg, target_arg, f"--work-dir={tmp_path}/work"])
    target.append(
        schemas.SHIPMENT_DETAILS,
        target.read(schemas.SHIPMENT_DETAILS).withColumn("id", F.col("id") + 1),
    )
    cli.main(["remove-doubled-details", target_arg])
    assert list(
        to_multiset(target.read(schemas.SHIPMENT_DETAILS), "id", "shipping_quantity")
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "arguments",
    [["sql", "--query=SELECT 1"], ["job", "--name=nothing", "--snapshot=nowhere"]],
)
def test_invalid_command_exits_with_error_message(spark, arguments):
    with pytest.raises(SystemExit, match="stockferry: "):
        cli.main(arguments)
