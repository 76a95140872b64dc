from collections import Counter

import pytest
from pyspark.sql import functions as F

from stockferry.errors import DefaultMemberError, DuplicateKeyError
from stockferry.operators.duplicates import profile_key_uniqueness, require_unique
from stockferry.operators.joins import (
    find_missing_keys,
    lookup_join,
    matching_rows,
    find_missing_rows,
    salted_join,
    tiled_join,
)
from stockferry.operators.lookups import build_crosswalk, get_default_member_id, remap
from stockferry.operators.skew import find_hot_keys
from stockferry.schemas import INTEGER, TEXT, columns
from tests.support import to_multiset, create_df, get_executed_plan, settings

KEYED_SCHEMA = columns(id=INTEGER, key=TEXT)


def create_skewed_df(spark, num_rows, num_partitions=24):
    """Return a DataFrame where a third of the rows share the key 'hot' and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    return spark.range(num_rows, numPartitions=num_partitions).select(
        "id", key.alias("key")
    )


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_null_keys_never_match_and_duplicate_rows_are_preserved(spark):
    source_df = create_df(
        spark, KEYED_SCHEMA, [(1, "a"), (2, "b"), (2, "b"), (3, None), (4, "A")]
    )
    target_df = create_df(spark, KEYED_SCHEMA, [(7, "a"), (8, "a"), (9, None)])
    assert to_multiset(
        find_missing_rows(source_df, "key", target_df, "key")
    ) == Counter([(2, "b"), (2, "b"), (3, None), (4, "A")])
    assert to_multiset(matching_rows(source_df, "key", target_df, "key")) == Counter(
        [(1, "a")]
    )
    assert to_multiset(
        find_missing_keys(source_df, "key", target_df, "key")
    ) == Counter([("b",), ("A",)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salting_does_not_change_join_result(spark, how):
    df = create_df(
        spark, KEYED_SCHEMA, [(n, ["a", "b", "c", None][n % 4]) for n in range(40)]
    ).repartition(5)
    lookup_df = create_df(
        spark,
        columns(key=TEXT, value=INTEGER),
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
    )
    assert to_multiset(
        lookup_join(df, lookup_df, "key", how, hot=["a", "c", None])
    ) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_is_detected_and_salted_across_partitions(spark):
    df = create_skewed_df(spark, 30_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        assert find_hot_keys(df, "key") == ["hot"]
        assert (
            get_max_partition_fraction(
                salted_join(df, df.groupBy("key").count(), "key", "inner")
            )
            < 0.15
        )


def test_small_inputs_have_no_hot_keys(spark):
    assert find_hot_keys(create_skewed_df(spark, 300), "key") == []


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_applies_when_lookup_is_aggregated_on_join_key(spark):
    df = create_skewed_df(spark, 30_000).withColumn(
        "payload", F.md5(F.col("id").cast("string"))
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            lookup_join(df, df.groupBy("key").count(), "key")
        )


@pytest.mark.usefixtures("as_if_large")
def test_tiled_join_emits_each_pair_once_and_balances_partitions(spark):
    df = create_df(
        spark, KEYED_SCHEMA, [(n, "hot" if n < 60 else "cold") for n in range(63)]
    )
    df = df.withColumn("size", F.when(F.col("key") == "hot", 60).otherwise(3))
    pairs_df = tiled_join(
        df.withColumnRenamed("id", "a"),
        df.withColumnRenamed("id", "b"),
        "key",
        "size",
        tile_rows=8,
    )
    assert to_multiset(pairs_df, "a", "b") == Counter(
        (a, b) for a in range(63) for b in range(63) if (a < 60) == (b < 60)
    )
    assert get_max_partition_fraction(pairs_df) < 0.4


def test_remap_matches_on_stripped_name_and_uses_smallest_id(spark):
    legacy_df = create_df(spark, KEYED_SCHEMA, [(1, "kg "), (2, "Kg"), (3, None)])
    crosswalk_df = build_crosswalk(
        legacy_df,
        "key",
        create_df(spark, KEYED_SCHEMA, [(9, "kg"), (4, "\tkg"), (5, None)]),
        "key",
    )
    df = create_df(spark, columns(unit=INTEGER), [(1,), (2,), (3,), (99,), (None,)])
    assert set(to_multiset(crosswalk_df)) == {
        (1, "kg", 4, 2),
        (2, "Kg", None, 0),
        (3, None, None, 0),
    }
    assert dict(remap(df, "unit", crosswalk_df, "unit_id", default=0).collect()) == {
        1: 4,
        2: 0,
        3: 0,
        99: 0,
        None: 0,
    }


@pytest.mark.parametrize("codes", [[], ["None", "none "], ["none", "none"]])
def test_default_member_must_exist_exactly_once(spark, codes):
    with pytest.raises(DefaultMemberError, match="some_table"):
        get_default_member_id(
            create_df(spark, KEYED_SCHEMA, list(enumerate(codes))), "key", "some_table"
        )


def test_uniqueness_ignores_nulls(spark):
    df = create_df(spark, KEYED_SCHEMA, [(1, "a"), (1, None), (2, None)])
    assert tuple(profile_key_uniqueness(df, "key").first()) == (3, 2, 1, 0, True)
    assert tuple(profile_key_uniqueness(df.limit(0), "key").first()) == (
        0,
        0,
        0,
        0,
        True,
    )
    with pytest.raises(DuplicateKeyError, match="the ids"):
        require_unique(df, "id", "the ids")
