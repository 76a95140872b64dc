"""Snapshots of the legacy database, the target and the stock sheets, stored as one directory of Parquet files.

Each package's `queries` module runs its jobs against a snapshot. Jobs write to a working copy in the shared scratch
directory, so the snapshot is immutable and dry runs can be repeated any number of times.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry import schemas
from stockferry.operators.shaping import conform_to_schema, create_literal_df, union_all
from stockferry.runtime import run_concurrently, new_scratch_path
from stockferry.sources.databases import Database, ParquetDatabase
from stockferry.sources.legacy import LegacySource
from stockferry.sources.targets import FileTarget, Target

# Fixed timestamp for rows written by dry runs on a snapshot, so that results are comparable across runs.
RUN_TIME = datetime(2024, 1, 1)

LEGACY_PREFIX = "old_"
TARGET_PREFIX = "new_"
PRIOR_PREFIX = "prior_"

# Maps each table to (file name, `kind` discriminator if the file is shared, column renames).
_LEGACY_FILES = {
    "product_unit": ("old_lookup", "unit", {"name": "unit_name"}),
    "product_category": ("old_lookup", "category", {"name": "category_name"}),
    "product": ("old_product", None, {}),
    "producer": ("old_producer", None, {}),
    "client": ("old_client", None, {}),
    "product_entry": ("old_product_entry", None, {}),
    "shipping": ("old_shipping", None, {}),
}
_TARGET_FILES = {
    schemas.UNITS: ("new_lookup", "unit", {"code": "unit_code", "name": "unit_name"}),
    schemas.CATEGORIES: ("new_lookup", "category", {"code": "category_code"}),
    schemas.PRODUCTS: ("new_product", None, {}),
    schemas.PRODUCERS: ("new_party", "producer", {}),
    schemas.CLIENTS: ("new_party", "client", {"address": "billing_address"}),
    schemas.RECEIPT_HEADERS: ("new_batch_entry", None, {}),
    schemas.INVENTORY: ("new_inventory", None, {}),
    schemas.RECEIPT_DETAILS: ("new_batch_detail", None, {}),
    schemas.SHIPMENT_HEADERS: ("new_shipping", None, {}),
    schemas.SHIPMENT_DETAILS: ("new_shipping_detail", None, {}),
}
_SCHEMAS = schemas.SNAPSHOT_SCHEMAS | schemas.OPTIONAL_SNAPSHOT_SCHEMAS


def _extract_table(
    database: Database, file_name: str, kind: str | None, renames: Mapping[str, str]
) -> DataFrame:
    df = database.read(file_name)
    return (
        df.filter(F.col("kind") == kind).drop("kind").withColumnsRenamed(dict(renames))
        if kind
        else df
    )


class _SnapshotSource(LegacySource):
    def read(self, table: str) -> DataFrame:
        return _extract_table(self.database, *_LEGACY_FILES[table])


class Snapshot:
    """A snapshot stored at `path`. Index it by file name to read that file, e.g. `snapshot["old_product"]`.

    The receipt detail, shipment header and shipment detail files are optional. If one is missing, its table is empty
    unless `with_prior` is set and a matching `prior_` file exists.
    """

    def __init__(self, spark: SparkSession, path: str, with_prior: bool = False):
        self.spark = spark
        self._prefixes = (
            (TARGET_PREFIX, PRIOR_PREFIX) if with_prior else (TARGET_PREFIX,)
        )
        self.legacy_files = ParquetDatabase(
            spark, "legacy", path, _SCHEMAS, LEGACY_PREFIX
        )
        self.target_files = ParquetDatabase(
            spark, "target", path, _SCHEMAS, TARGET_PREFIX
        )
        self.source: LegacySource = _SnapshotSource(self.legacy_files)

    @classmethod
    def take(
        cls, source: LegacySource, target: Target, lines_df: DataFrame | None, path: str
    ) -> Snapshot:
        """Write a new snapshot of both databases and the sheet lines in `lines_df`, which must include file names."""
        dfs_by_file = defaultdict(list)
        for read_table, file_mapping in (
            (source.read, _LEGACY_FILES),
            (target.read, _TARGET_FILES),
        ):
            for table, (file_name, kind, renames) in file_mapping.items():
                overrides = {
                    "kind": F.lit(kind),
                    **{
                        file_col: F.col(table_col)
                        for file_col, table_col in renames.items()
                    },
                }
                dfs_by_file[file_name].append(
                    conform_to_schema(read_table(table), _SCHEMAS[file_name], overrides)
                )
        sheet_schema = schemas.SNAPSHOT_SCHEMAS["stock_sheet"]
        dfs_by_file["stock_sheet"].append(
            create_literal_df(target.spark, [], sheet_schema)
            if lines_df is None
            else conform_to_schema(lines_df, sheet_schema)
        )
        database = ParquetDatabase(target.spark, "snapshot", path)
        run_concurrently(
            target.spark,
            [
                partial(database.create, file_name, union_all(dfs))
                for file_name, dfs in dfs_by_file.items()
            ],
        )
        return cls(target.spark, path)

    def __getitem__(self, file_name: str) -> DataFrame:
        return self.legacy_files.read(file_name)

    @cached_property
    def file_names(self) -> dict[str, str]:
        """Mapping of target table to file name, for the tables present in the snapshot."""
        existing_files = ParquetDatabase(
            self.spark, "snapshot", self.target_files.path
        ).table_names()
        file_by_table = {}
        for table, (file_name, _, _) in _TARGET_FILES.items():
            candidates = [
                file_name.replace(TARGET_PREFIX, prefix) for prefix in self._prefixes
            ]
            if matches := [
                name
                for name in candidates
                if name in existing_files or name in schemas.SNAPSHOT_SCHEMAS
            ]:
                file_by_table[table] = matches[0]
        return file_by_table

    def stored(self, table: str) -> DataFrame:
        """Return a target table's rows as stored in the snapshot."""
        if table not in self.file_names:
            return create_literal_df(self.spark, [], schemas.TARGET_SCHEMAS[table])
        _, kind, renames = _TARGET_FILES[table]
        return _extract_table(self.target_files, self.file_names[table], kind, renames)

    @cached_property
    def work_dir(self) -> str:
        """A new scratch directory for the output of jobs run on this snapshot."""
        return new_scratch_path(self.spark, "rehearsal")

    def working_target(
        self,
        table_schemas: Mapping[str, StructType] = schemas.TARGET_SCHEMAS,
        path: str | None = None,
    ) -> FileTarget:
        """Return a writable target seeded with the snapshot's rows, at `path` or by default under `work_dir`."""
        seeds = {table: partial(self.stored, table) for table in self.file_names}
        return FileTarget(
            self.spark, path or f"{self.work_dir}/target", table_schemas, seeds
        )
