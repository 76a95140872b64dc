"""Parquet tables with atomic append and overwrite."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockferry.operators.shaping import conform_to_schema, create_literal_df, union_all
from stockferry.sources.folders import VersionedFolder, WriteAttempt

WRITES_PER_MERGE = 8


class FileTable:
    """A Parquet table stored in a versioned directory.

    `seed` supplies the initial rows. They are read in place and never modified, so a working copy of a large table
    requires no data copying. Written rows may include columns outside `schema`, such as their source id. These
    remain in the files as an audit trail but are not part of the table.
    `options` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        seed: Callable[[], DataFrame] | None = None,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self._seed = seed
        self._options = options or {}

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        writes = self.folder.current()
        dfs = [self._rows_of(writes)] if writes else []
        if self._seed and all(write.mode != "replace" for write in writes):
            seed_df = self._seed()
            dfs.append(
                seed_df
                if seed_df.schema == self.schema
                else conform_to_schema(seed_df, self.schema)
            )
        return union_all(dfs) if dfs else create_literal_df(self.spark, [], self.schema)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` and return them read back from storage."""
        return self._write("append", rows, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from it, and return them read back from storage."""
        return self._write("replace", rows, label)

    def append_once(self, rows: DataFrame, label: str) -> None:
        """Append `rows` idempotently, skipping the write if one with this label is already committed."""
        if not self.folder.has_label(label):
            self.append(rows, label)

    def compact(self, key: str) -> None:
        """Run tiered compaction: merge recent writes, sorted by `key`, once a tier has `WRITES_PER_MERGE` of them.

        When called after each of n appends, this rewrites each row O(log n) times and leaves O(log n) directories to read.
        """
        while (
            len(writes := _select_writes_to_compact(self.folder.current()))
            >= WRITES_PER_MERGE
        ):
            compacted_df = (
                self._rows_of(writes).repartitionByRange(key).sortWithinPartitions(key)
            )
            writer = compacted_df.write.options(**self._options)
            self.folder.publish(
                "merge", writer.parquet, str(min(write.first for write in writes))
            )

    def _rows_of(self, writes: Sequence[WriteAttempt]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(write.path for write in writes)
        )

    def _write(self, mode: str, rows: DataFrame, label: str | None) -> DataFrame:
        actual_types = {
            field.name: field.dataType.simpleString() for field in rows.schema
        }
        mismatched_columns = [
            field.name
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatched_columns:
            raise ValueError(
                f"rows for {self.folder.path} lack or mistype the columns {mismatched_columns}"
            )
        path = self.folder.publish(
            mode, rows.write.options(**self._options).parquet, label
        )
        return self.spark.read.schema(rows.schema).parquet(path)


def _select_writes_to_compact(writes: Sequence[WriteAttempt]) -> list[WriteAttempt]:
    """Return the trailing writes whose compaction tier is no higher than that of the latest write."""

    def get_tier(write: WriteAttempt) -> int:
        return int(math.log(write.number - write.first + 1, WRITES_PER_MERGE))

    return list(
        takewhile(
            lambda write: write.first and get_tier(write) <= get_tier(writes[-1]),
            reversed(writes),
        )
    )


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Create or overwrite the table at `path` with `rows` and return them read back from storage."""
    return FileTable(rows.sparkSession, path, rows.schema).replace(rows)
