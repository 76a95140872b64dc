"""A table with one row per key, upserted by each micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.operators.shaping import conform_to_schema
from stockferry.schemas import INTEGER, extend_schema
from stockferry.sources.tables import FileTable
from stockferry.streaming.job import batch_label

COMPACT_EVERY = 16


class KeyedTable:
    """A merge-on-read table: each batch appends only its changed rows, and reads return the latest row per key.

    Superseded rows are dropped by compaction every `compact_every` batches, which caps the versions stored per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_columns: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ):
        self._table = FileTable(spark, path, extend_schema(schema, batch_id=INTEGER))
        self._keys = list(key_columns)
        self._compact_every = compact_every

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key. If given, filter to the non-null keys in `keys_df` before deduplicating."""
        df = (
            self._table.read()
            if keys_df is None
            else self._table.read().join(keys_df, self._keys, "left_semi")
        )
        return (self._latest(df) if len(self._table.folder.current()) > 1 else df).drop(
            "batch_id"
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been written."""
        return self._table.folder.has_label(batch_label(batch_id))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, which must have one row per key. Repeating the call for the same batch is idempotent."""
        updates_df = conform_to_schema(
            df, self._table.schema, {"batch_id": F.lit(batch_id)}
        )
        self._table.append(updates_df, batch_label(batch_id))
        if len(self._table.folder.current()) >= self._compact_every:
            self._table.replace(self._latest(self._table.read()), batch_label(batch_id))

    def _latest(self, df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in df.columns if name not in self._keys)
        )
        latest_df = df.groupBy(*self._keys).agg(
            F.max_by(value_struct, "batch_id").alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*")
