"""Sample the legacy database while preserving its existing referential integrity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.sampling import is_sampled
from stockferry.functions.text import strip
from stockferry.operators.joins import matching_rows
from stockferry.operators.shaping import union_all
from stockferry.runtime import run_concurrently
from stockferry.sources.snapshot import Snapshot

# The legacy files that are sampled by item, each with its item key column.
_ITEM_FILES = {
    "products": ("old_product", "item_no"),
    "receipts": ("old_product_entry", "product"),
    "shipments": ("old_shipping", "item_no"),
}


def write_sample(snapshot: Snapshot, path: str, fraction: float, seed: int) -> Snapshot:
    """Write a new snapshot at `path` with the legacy rows for approximately `fraction` of the items.

    Items are sampled by a hash of the item number, so each table is filtered independently without a shuffle. The
    sample also includes the producers of the sampled receipts, all lookups and the same fraction of client names.
    """
    sample = Snapshot(snapshot.spark, path)
    tables = {"old_lookup": snapshot["old_lookup"]}
    for file, key in (*_ITEM_FILES.values(), ("old_client", "client_name")):
        tables[file] = snapshot[file].filter(
            F.col(key).isNotNull() & is_sampled(strip(key), fraction, seed)
        )
    run_concurrently(
        snapshot.spark,
        [partial(sample.legacy_files.create, file, df) for file, df in tables.items()],
    )
    producers = matching_rows(
        snapshot.source.producers, "id", sample.source.receipts, "producer"
    )
    sample.legacy_files.create("old_producer", producers)
    return sample


def sample_coverage(
    snapshot: Snapshot, sample: Snapshot, fraction: float, seed: int
) -> DataFrame:
    """Return each item's row count per source table, its `sampled` flag and `rows_written` counted from the sample."""
    item_occurrences = union_all(
        dataset[file].select(
            strip(key).alias("item_no"), F.lit(count_col).alias("place")
        )
        for name, (file, key) in _ITEM_FILES.items()
        for dataset, count_col in ((snapshot, name), (sample, "rows_written"))
    )
    return (
        item_occurrences.filter(F.col("item_no").isNotNull())
        .groupBy("item_no")
        .agg(
            *(
                F.count_if(F.col("place") == count_col).alias(count_col)
                for count_col in (*_ITEM_FILES, "rows_written")
            )
        )
        .select(
            "item_no",
            *_ITEM_FILES,
            is_sampled("item_no", fraction, seed).alias("sampled"),
            "rows_written",
        )
    )
