"""Test order-dependent operators against plain Python reference implementations."""

import math
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stockferry.operators.as_of import as_of_join
from stockferry.operators.numbering import (
    SLICE_COLUMN,
    slice_by_id,
    number_rows,
    number_where,
    slice_by_range,
)
from stockferry.operators.quantiles import exact_percentiles
from stockferry.operators.running import (
    running_count,
    running_max,
    with_running_aggregates,
    with_global_running_aggregates,
    running_sum,
)
from stockferry.operators.runs import find_duplicate_runs
from stockferry.schemas import INTEGER, TEXT, columns
from tests.support import to_multiset, create_df

pytestmark = pytest.mark.usefixtures("as_if_large")

EVENTS_SCHEMA = columns(id=INTEGER, key=TEXT, value=INTEGER)


def generate_events(seed, count=300):
    rng = random.Random(seed)
    keys = ["hot"] * 10 + [None] * 8 + list("abcdefgh")
    return [
        (n, rng.choice(keys), rng.choice([None, rng.randint(-50, 50)]))
        for n in rng.sample(range(-500, 500), count)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_contiguous_regardless_of_partitioning(spark, partitions):
    rows = generate_events(1)
    conditions = {"up": F.col("value") > 0, "down": F.col("value") < 10}
    events_df = create_df(spark, EVENTS_SCHEMA, rows).repartition(partitions)
    result = number_where(
        events_df, ["id"], conditions, also_count={"all": F.lit(True)}
    )
    for name, values in {"up": range(1, 99), "down": range(-99, 10)}.items():
        matching_ids = sorted(row[0] for row in rows if row[2] in values)
        expected = {row[0]: None for row in rows} | {
            row_id: n for n, row_id in enumerate(matching_ids, 1)
        }
        assert dict(result.rows.select("id", name).collect()) == expected
        assert result.counts[name] == len(matching_ids)
    assert result.counts["all"] == len(rows)
    numbered_df = number_rows(events_df, ["id"], "n", after=1 << 40).select("n", "id")
    assert dict(numbered_df.collect()) == dict(
        enumerate(sorted(row[0] for row in rows), (1 << 40) + 1)
    )


def test_row_numbers_are_stable_after_shuffle_file_loss(spark):
    # The tokens are non-deterministic, so recomputing these rows would change the numbering.
    token = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("token")
    numbered_df = number_rows(spark.range(200).select(token), ["token"], "n")
    before = to_multiset(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(numbered_df, "token", "n") == before
    assert [n for _, n in sorted(before)] == list(range(1, 201))


def test_slice_by_id_evaluates_input_once(spark):
    ids_df = spark.range(-500, 700).select((F.col("id") * (1 << 53) + 1).alias("id"))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    sliced_df = slice_by_id(
        ids_df.mapInArrow(count_rows, ids_df.schema), "id", ids_df, min_rows=300
    )
    rows = sorted(sliced_df.withColumn("partition", F.spark_partition_id()).collect())
    assert row_counter.value == len(rows) == 1200
    assert (
        [row.partition for row in rows]
        == [row[SLICE_COLUMN] for row in rows]
        == sorted(row[SLICE_COLUMN] for row in rows)
    )
    assert sorted(Counter(row[SLICE_COLUMN] for row in rows).values()) == pytest.approx(
        [300] * 4, abs=45
    )


def test_numbering_handles_empty_input(spark):
    result = number_where(
        create_df(spark, EVENTS_SCHEMA, []), ["id"], {"n": F.lit(True)}
    )
    assert (result.rows.count(), result.counts) == (0, {"n": 0})


def test_identical_rows_are_split_across_slices_and_numbered(spark):
    duplicates_df = spark.range(1200, numPartitions=12).select(
        (F.col("id") < 0).alias("same")
    )
    assert (
        max(to_multiset(slice_by_range(duplicates_df, ["same"]), SLICE_COLUMN).values())
        <= 400
    )
    assert sorted(
        row.n for row in number_rows(duplicates_df, ["same"], "n").collect()
    ) == list(range(1, 1201))


def test_running_aggregates_per_key(spark):
    rows = generate_events(2)
    expected = Counter()
    values_by_key = {}
    for row_id, key, value in sorted(rows):
        values_by_key.setdefault(key, []).append(value)
        non_null_values = [v for v in values_by_key[key] if v is not None]
        expected[
            row_id,
            key,
            value,
            len(values_by_key[key]),
            sum(non_null_values),
            max(non_null_values, default=None),
        ] += 1
    aggregates = {
        "place": running_count(),
        "sum": running_sum("value"),
        "max": running_max("value"),
    }
    assert (
        to_multiset(
            with_running_aggregates(
                create_df(spark, EVENTS_SCHEMA, rows), "key", ["id"], aggregates
            )
        )
        == expected
    )


def test_global_running_count_in_descending_order(spark):
    rows = generate_events(3)
    ranked_df = with_global_running_aggregates(
        create_df(spark, EVENTS_SCHEMA, rows),
        [F.desc("id")],
        {"place": running_count()},
    )
    assert dict(ranked_df.select("place", "id").collect()) == dict(
        enumerate(sorted((r[0] for r in rows), reverse=True), 1)
    )


def test_as_of_join_matches_latest_fact_at_or_before_event_time(spark):
    rows = generate_events(4)
    facts = generate_events(5, count=60)

    def get_latest_fact_id(key, time):
        candidates = [
            (t, n)
            for n, k, t in facts
            if None not in (key, time, t) and k == key and t <= time
        ]
        return max(candidates)[1] if candidates else None

    facts_df = create_df(spark, EVENTS_SCHEMA, facts).withColumnRenamed("id", "fact")
    joined_df = as_of_join(
        create_df(spark, EVENTS_SCHEMA, rows), facts_df, "key", "value"
    )
    assert to_multiset(joined_df) == Counter(
        (*row, get_latest_fact_id(*row[1:])) for row in rows
    )


def test_exact_percentiles(spark):
    rows, expected = generate_events(6), Counter()
    for key in {row[1] for row in rows if row[2] is not None}:
        values = sorted(
            value for _, row_key, value in rows if row_key == key and value is not None
        )
        expected[
            key,
            len(values),
            *(values[math.ceil(len(values) * p / 100) - 1] for p in (50, 99)),
        ] += 1
    assert (
        to_multiset(
            exact_percentiles(
                create_df(spark, EVENTS_SCHEMA, rows),
                "key",
                "value",
                {"p50": 50, "p99": 99},
            )
        )
        == expected
    )


@pytest.mark.parametrize("step", [1, 20_000, 1 << 31, 1 << 47])
def test_duplicate_runs_span_id_block_boundaries(spark, step):
    rng = random.Random(step)
    segments = (
        [rng.choice("ab") * rng.randint(0, 1) or None] * rng.choice([1, 1, 2, 30])
        for _ in range(80)
    )
    values = [value for segment in segments for value in segment]
    ids = [
        -(1 << 63),
        *((n - len(values) // 2) * step for n in range(len(values) - 2)),
        (1 << 63) - 1,
    ]
    rows = list(zip(ids, values, strict=True))
    runs = [(list(run), value) for value, run in groupby(rows, lambda row: row[1])]
    expected = Counter(
        (run[0][0], run[-1][0], len(run), value) for run, value in runs if len(run) > 1
    )
    rng.shuffle(rows)
    assert (
        to_multiset(
            find_duplicate_runs(
                create_df(spark, columns(id=INTEGER, key=TEXT), rows), "id"
            )
        )
        == expected
    )
