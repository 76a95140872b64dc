"""Entry points that run the matching jobs against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockferry.matching import articles, clusters, linkage, names
from stockferry.operators.shaping import union_all
from stockferry.schemas import CLIENTS, PRODUCERS
from stockferry.sources.snapshot import Snapshot


def find_near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find producers and clients that a load would duplicate because their names differ only in case or whitespace."""
    snapshot = Snapshot(spark, data_dir)
    near_misses = {
        "producer": names.find_near_misses(
            snapshot.source.producers, "producer_name", snapshot.stored(PRODUCERS)
        ),
        "client": names.find_near_misses(
            snapshot.source.clients, "client_name", snapshot.stored(CLIENTS)
        ),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*") for kind, df in near_misses.items()
    )


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate legacy clients into master records, flagging those that are also producers."""
    source = Snapshot(spark, data_dir).source
    return names.build_master_clients(source.clients, source.producers)


def cluster_duplicate_producers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster producer records that are transitively linked by shared names or phone numbers."""
    return clusters.cluster_producers(Snapshot(spark, data_dir).source.producers)


def plan_migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find independent groups of producers and items that can be cut over one at a time."""
    return clusters.find_cutover_groups(Snapshot(spark, data_dir).source.receipts)


def suggest_item_for_unknown_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue item for each mistyped sheet code, before an import creates a new product for it."""
    snapshot = Snapshot(spark, data_dir)
    return articles.suggest_code_corrections(
        snapshot["stock_sheet"], snapshot.source.products
    )


def find_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate products with different item numbers."""
    return articles.find_similar_articles(Snapshot(spark, data_dir).source.products)


def link_clients_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each legacy client to its most likely target client, tolerating misspelt names and changed addresses."""
    snapshot = Snapshot(spark, data_dir)
    return linkage.link_clients(snapshot.source.clients, snapshot.stored(CLIENTS))
