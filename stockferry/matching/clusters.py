"""Cluster producers using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import lower_without_whitespace, strip
from stockferry.operators.components import (
    attach_component,
    connected_components,
    build_star_edges,
)
from stockferry.operators.joins import lookup_join
from stockferry.runtime import stash

# Shorter numbers are placeholders or extensions.
MIN_PHONE_DIGITS = 7


def cluster_producers(producers: DataFrame) -> DataFrame:
    """Cluster producers by shared name or phone number; return each with its cluster's minimum id and size."""
    name = lower_without_whitespace("producer_name")
    phone = F.regexp_replace("contact_no", "[^0-9]+", "")
    match_keys = F.array(
        F.when(name != "", F.concat(F.lit("name:"), name)),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), phone)),
    )
    producer_keys = producers.select("id", F.explode(match_keys).alias("key")).filter(
        F.col("key").isNotNull()
    )
    components = connected_components(build_star_edges(producer_keys, "id", "key"))
    cluster_sizes = components.groupBy(F.col("component").alias("cluster_id")).agg(
        F.count("*").alias("cluster_size")
    )
    clustered = attach_component(producers.select("id"), "id", components, "cluster_id")
    return (
        lookup_join(clustered, cluster_sizes, "cluster_id")
        .select("id", *cluster_sizes.columns)
        .fillna({"cluster_size": 1})
    )


def find_cutover_groups(receipts: DataFrame) -> DataFrame:
    """Group producers and items connected by receipts; return each producer with its group id and group totals.

    Each group can be migrated independently.
    """
    producer_items = (
        receipts.dropna(subset=["producer", "product"])
        .groupBy("producer", strip("product").alias("item_no"))
        .agg(F.count("*").alias("receipts"))
    )
    # Count each item once, on the self-loop of the hub producer in its star graph.
    edges = stash(
        build_star_edges(producer_items, "producer", "item_no")
        .groupBy("a", "b")
        .agg(
            F.count_if(F.col("a") == F.col("b")).alias("items"),
            F.sum("receipts").alias("receipts"),
        )
    )
    producer_totals = edges.groupBy(F.col("b").alias("producer")).agg(
        F.sum("items").alias("items"), F.sum("receipts").alias("receipts")
    )
    grouped = attach_component(
        producer_totals, "producer", connected_components(edges), "group_id"
    )
    group_totals = grouped.groupBy("group_id").agg(
        F.count("*").alias("group_producers"),
        F.sum("items").alias("group_items"),
        F.sum("receipts").alias("group_receipts"),
    )
    return lookup_join(grouped, group_totals, "group_id").select(
        "producer", *group_totals.columns
    )
