"""Match names after normalising Unicode form, case and whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import normalize_name, strip
from stockferry.operators.joins import distinct_keys, lookup_join, find_missing_groups

_CLIENT_FIELDS = {
    "name": "client_name",
    "address": "address",
    "description": "client_desc",
}


def find_near_misses(
    source: DataFrame, name_col: str, existing: DataFrame
) -> DataFrame:
    """Return the trimmed source names that a load would insert even though they match `existing` once normalised."""
    name_counts = (
        source.filter(strip(name_col) != "")
        .groupBy(strip(name_col).alias("name"))
        .agg(F.count("*").alias("source_rows"))
    )
    unmatched = find_missing_groups(name_counts, "name", existing, strip("name"))
    normalized_targets = (
        existing.withColumn("form", normalize_name("name"))
        .groupBy("form")
        .agg(
            F.min("id").alias("target_id"), F.min_by("name", "id").alias("target_name")
        )
    )
    return lookup_join(
        unmatched.withColumn("form", normalize_name("name")),
        normalized_targets,
        "form",
        "inner",
    ).drop("form")


def build_master_clients(clients: DataFrame, producers: DataFrame) -> DataFrame:
    """Build one master record per normalised client name from each field's most frequent value (smallest on ties)."""
    field_values = F.array(*map(strip, _CLIENT_FIELDS.values()))
    value_counts = (
        clients.filter(strip("client_name") != "")
        .select(
            normalize_name("client_name").alias("match_key"),
            field_values.alias("cells"),
        )
        .select("match_key", F.posexplode("cells").alias("field", "value"))
        .filter(F.col("value") != "")
        .groupBy("match_key", "field", "value")
        .count()
    )
    most_frequent_values = (
        F.min(F.when(F.col("field") == index, F.struct(-F.col("count"), "value")))[
            "value"
        ].alias(name)
        for index, name in enumerate(_CLIENT_FIELDS)
    )
    # Every row has a name (field 0), so the name counts sum to the source row count.
    source_rows = F.sum(F.when(F.col("field") == 0, F.col("count"))).alias(
        "source_rows"
    )
    producer_keys = distinct_keys(
        producers, normalize_name("producer_name"), "match_key"
    )
    return (
        value_counts.groupBy("match_key")
        .agg(*most_frequent_values, source_rows)
        .join(producer_keys.withColumn("is_producer", F.lit(True)), "match_key", "left")
        .fillna({"is_producer": False})
    )
