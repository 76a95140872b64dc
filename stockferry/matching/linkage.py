"""Unsupervised probabilistic record linkage of legacy clients to target clients (Fellegi and Sunter, 1969).

Pairs are scored by field agreement. Agreement is weighted by how rare the shared value is in the target, so a common
value such as 'Walk-in' carries little evidence. The agreement rates of true matches (m-probabilities) and the share of
legacy clients present in the target are estimated by expectation maximisation over agreement pattern counts.

Candidate pairs are generated with one blocking key per combination of agreeing fields. Target clients in a block agree
on the same fields, so only the oldest is kept, which prevents join fan-out on common names or addresses.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import normalize_nfc, lower_without_whitespace, strip
from stockferry.operators.edit_distance import deletion_signatures
from stockferry.operators.joins import lookup_join
from stockferry.runtime import run_concurrently, stash

COMPARISON_FIELDS = ("name", "address", "description")

# Initial m-probabilities for each field and agreement level. Only names can be 'close', i.e. one typo apart.
PRIOR_RATES = {
    "name": {"same": 0.9, "close": 0.09, "differs": 0.01},
    "address": {"same": 0.85, "differs": 0.15},
    "description": {"same": 0.85, "differs": 0.15},
}

# Weight of the priors as a pseudo-count of observed pairs, which stabilises the estimates on small datasets.
_PRIOR_PAIRS = 20
_ITERATIONS = 50


@dataclass(frozen=True)
class LinkModel:
    """Model parameters: the share of legacy clients present in the target, and the m-probabilities for each field."""

    overlap: float
    rates: dict[str, dict[str, float]]

    @classmethod
    def fit(cls, patterns: pd.DataFrame, num_clients: int) -> LinkModel:
        """Fit by EM on the `count` of best pairs per agreement pattern and `rarity`, for `num_clients` legacy clients."""
        model = cls(0.5, PRIOR_RATES)
        for _ in range(_ITERATIONS):
            log_odds = model._prior_log_odds() + patterns["rarity"].astype(float)
            for field, rates in model.rates.items():
                log_odds += np.log(
                    patterns[f"{field}_match"].map(rates).astype(float).fillna(1.0)
                )
            expected_matches = patterns["count"] / (1 + np.exp(-log_odds))
            rates = {}
            for field, priors in PRIOR_RATES.items():
                level_counts = {
                    level: expected_matches[patterns[f"{field}_match"] == level].sum()
                    for level in priors
                }
                smoothed_total = sum(level_counts.values()) + _PRIOR_PAIRS
                rates[field] = {
                    level: (level_counts[level] + _PRIOR_PAIRS * priors[level])
                    / smoothed_total
                    for level in priors
                }
            model = cls((expected_matches.sum() + 1) / (num_clients + 2), rates)
        return model

    def log_odds(self) -> Column:
        """Return the log odds that a compared pair is a match. Fields missing on either side contribute nothing."""
        log_odds = F.col("rarity") + self._prior_log_odds()
        for field, rates in self.rates.items():
            weights = (
                F.when(F.col(f"{field}_match") == level, math.log(rate))
                for level, rate in rates.items()
            )
            log_odds += F.coalesce(*weights, F.lit(0.0))
        return log_odds

    def _prior_log_odds(self) -> float:
        return math.log(self.overlap / (1 - self.overlap))


def link_clients(
    clients: DataFrame, target_clients: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return one row per distinct named legacy client, with its most likely target client and an `is_match` flag.

    The `*_match` columns hold each field's agreement level, and `probability` is 0 for a client with no candidates.
    """
    legacy_records, target_records = run_concurrently(
        clients.sparkSession,
        [
            lambda: stash(_prepare_legacy_records(clients)),
            lambda: stash(_prepare_target_records(target_clients)),
        ],
    )
    pairs = stash(
        _compare_pairs(
            _generate_candidate_pairs(legacy_records, target_records), target_records
        )
    )

    level_columns = [f"{field}_match" for field in COMPARISON_FIELDS]
    initial_matches = _select_best_matches(pairs, LinkModel(0.5, PRIOR_RATES))
    patterns = initial_matches.groupBy(
        *level_columns, F.floor(F.col("rarity") + 0.5).alias("rarity")
    ).count()
    model = LinkModel.fit(
        pd.DataFrame(patterns.collect(), columns=patterns.columns),
        legacy_records.count(),
    )

    probability = F.coalesce(1 / (1 + F.exp(-F.col("log_odds"))), F.lit(0.0))
    return legacy_records.join(
        _select_best_matches(pairs, model), "client", "left"
    ).select(
        *COMPARISON_FIELDS,
        "source_rows",
        "target_id",
        "target_name",
        *level_columns,
        probability.alias("probability"),
        (probability >= threshold).alias("is_match"),
    )


def _prepare_legacy_records(clients: DataFrame) -> DataFrame:
    trimmed_fields = (
        strip(column).alias(field)
        for field, column in zip(
            COMPARISON_FIELDS, ("client_name", "address", "client_desc")
        )
    )
    deduplicated = (
        clients.where(strip("client_name") != "")
        .groupBy(*trimmed_fields)
        .agg(F.count("*").alias("source_rows"))
    )
    return _with_normalized_fields(deduplicated, "mine").withColumn(
        "client", F.unhex(F.md5(F.to_json(F.struct(*COMPARISON_FIELDS))))
    )


def _prepare_target_records(target_clients: DataFrame) -> DataFrame:
    named_clients = target_clients.where(strip("name") != "").withColumnRenamed(
        "billing_address", "address"
    )
    grouped = _with_normalized_fields(named_clients, "theirs").groupBy("theirs")
    return grouped.agg(
        F.min("id").alias("target_id"), F.min_by("name", "id").alias("target_name")
    )


def _with_normalized_fields(df: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of the comparison fields, normalised for Unicode form, case and whitespace. Blanks become null."""
    normalized = (
        F.when(
            strip(field) != "", lower_without_whitespace(normalize_nfc(field))
        ).alias(field)
        for field in COMPARISON_FIELDS
    )
    return df.withColumn(output_col, F.struct(*normalized))


def _build_blocking_keys(df: DataFrame, id_col: str, normalized: Column) -> DataFrame:
    """Return one blocking `key` per combination of a row's fields, using the exact name or a deletion signature."""
    omitted = F.lit(0).cast("bigint")
    name_hashes = F.concat(
        F.array(omitted, F.xxhash64(F.lit("same"), normalized["name"])),
        deletion_signatures(normalized["name"]),
    )
    detail_hashes = [omitted]
    for fields in (["address"], ["description"], ["address", "description"]):
        values = [normalized[field] for field in fields]
        detail_hashes.append(
            F.when(F.concat(*values).isNotNull(), F.xxhash64(F.lit(fields), *values))
        )
    return (
        df.select(
            id_col,
            F.array(*detail_hashes).alias("details"),
            F.explode(name_hashes).alias("name"),
        )
        .select(id_col, "name", F.explode("details").alias("detail"))
        .where(
            F.col("detail").isNotNull()
            & ((F.col("name") != omitted) | (F.col("detail") != omitted))
        )
        .select(id_col, F.xxhash64("name", "detail").alias("key"))
    )


def _generate_candidate_pairs(
    legacy_records: DataFrame, target_records: DataFrame
) -> DataFrame:
    target_keys = _build_blocking_keys(target_records, "target_id", F.col("theirs"))
    oldest_per_key = target_keys.groupBy("key").agg(
        F.min("target_id").alias("target_id")
    )
    legacy_keys = _build_blocking_keys(legacy_records, "client", F.col("mine"))
    candidates = (
        lookup_join(legacy_keys, oldest_per_key.hint("merge"), "key", "inner")
        .select("client", "target_id")
        .distinct()
    )
    return candidates.join(legacy_records.select("client", "mine"), "client")


def _compare_pairs(candidates: DataFrame, target_records: DataFrame) -> DataFrame:
    """Compute each pair's agreement levels and `rarity`, the negative log of the expected number of chance matches."""
    value_counts = {
        (field, "same"): _count_clients_per_value(target_records, field)
        for field in COMPARISON_FIELDS
    }
    value_counts["name", "close"] = _count_clients_per_similar_name(
        value_counts["name", "same"]
    )
    population = max(target_records.count(), 1)
    weight_tables = run_concurrently(
        target_records.sparkSession,
        [
            partial(_compute_agreement_weights, counts, population)
            for counts in value_counts.values()
        ],
    )

    weighted_targets = target_records.select("*", "theirs.*")
    rarity = F.lit(-math.log(population))
    for (field, level), weights in zip(value_counts, weight_tables, strict=True):
        weighted_targets = lookup_join(
            weighted_targets,
            weights.withColumnRenamed("weight", f"{field}_{level}"),
            field,
        )
        rarity += F.when(
            F.col(f"{field}_match") == level, F.col(f"{field}_{level}")
        ).otherwise(0.0)
    level_columns = {
        f"{field}_match": _agreement_level(field) for field in COMPARISON_FIELDS
    }
    pairs = lookup_join(candidates, weighted_targets, "target_id", "inner").withColumns(
        level_columns
    )
    return pairs.select(
        "client", "target_id", "target_name", *level_columns, rarity.alias("rarity")
    )


def _agreement_level(field: str) -> Column:
    legacy_value = F.col("mine")[field]
    target_value = F.col("theirs")[field]
    level = F.when(legacy_value == target_value, "same")
    if "close" in PRIOR_RATES[field]:
        level = level.when(
            F.arrays_overlap(
                deletion_signatures(legacy_value), deletion_signatures(target_value)
            ),
            "close",
        )
    return level.when(legacy_value != target_value, "differs").otherwise("missing")


def _count_clients_per_value(target_records: DataFrame, field: str) -> DataFrame:
    """Count the target clients with each value of `field`. Rows that also agree on a second field count as one."""
    other_field = "address" if field == "name" else "name"
    non_null = target_records.select("theirs.*").where(F.col(field).isNotNull())
    return non_null.groupBy(field).agg(
        F.greatest(F.count_distinct(other_field), F.lit(1)).alias("count")
    )


def _count_clients_per_similar_name(name_counts: DataFrame) -> DataFrame:
    """For each name, return the largest `count` of target clients that share one of its deletion signatures."""
    signatures = name_counts.withColumn(
        "signature", F.explode(F.array_distinct(deletion_signatures("name")))
    )
    signature_counts = signatures.groupBy("signature").agg(
        F.sum("count").alias("family")
    )
    joined = lookup_join(
        signatures, signature_counts.hint("merge"), "signature", "inner"
    )
    return joined.groupBy("name").agg(F.max("family").alias("count"))


def _compute_agreement_weights(holders: DataFrame, population: int) -> DataFrame:
    """Compute each value's agreement `weight`: the negative log of its chance agreement rate (u-probability).

    `holders` contains the client count per value. Chance matches are the other clients with that value, plus a
    Good-Turing estimate of those expected even for a value seen only once.
    """
    holders = stash(holders)
    num_singletons, num_doubletons = holders.agg(
        F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    chance_matches = (
        F.col("count") - 1 + min((2 * num_doubletons + 1) / (num_singletons + 1), 1.0)
    )
    return holders.withColumn("weight", F.log(population / chance_matches)).drop(
        "count"
    )


def _select_best_matches(pairs: DataFrame, model: LinkModel) -> DataFrame:
    scored = pairs.withColumn("log_odds", model.log_odds())
    best_match = F.min_by(
        F.struct(*scored.columns), F.struct(-F.col("log_odds"), "target_id")
    )
    return scored.groupBy("client").agg(best_match.alias("best")).select("best.*")
