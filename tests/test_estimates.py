import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockferry.audit.estimates import (
    find_frequent_values,
    build_key_sketch,
    pending_keys,
    estimate_percentiles,
)
from stockferry.audit.queries import (
    JOIN_COLUMNS,
    estimate_cost_quantiles,
    estimate_pending_keys,
    find_hot_keys,
)
from stockferry.schemas import INTEGER, MONEY, columns
from stockferry.sources.snapshot import Snapshot
from tests.support import create_df

PERCENTILES = {"p50": 50, "p90": 90, "p99": 99}


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_ranks_are_close(estimates, rows):
    values_by_key = {}
    for key, value in rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    assert Counter(row[:2] for row in estimates) == Counter(
        (key, len(values)) for key, values in values_by_key.items()
    )
    for key, count, *quantiles in estimates:
        for quantile, percent in zip(quantiles, PERCENTILES.values(), strict=True):
            min_rank = math.floor((percent - 0.5) * count / 100)
            max_rank = math.ceil((percent + 0.5) * count / 100)
            assert (
                quantile in sorted(values_by_key[key])[max(min_rank, 1) - 1 : max_rank]
            )


def test_cost_quantiles(spark, data_dir):
    costs = (
        Snapshot(spark, data_dir)
        .source.receipts.select("producer", "cost_price")
        .collect()
    )
    assert_ranks_are_close(estimate_cost_quantiles(spark, data_dir).collect(), costs)


def test_quantiles_handle_large_groups_and_values_beyond_double_precision(spark):
    rng = random.Random(1)
    rows = [(1, Decimal(rng.randint(-999, 10**9)) / 100) for _ in range(30_000)]
    rows += [(None, Decimal(10**18 - cents) / 100) for cents in range(1, 30)]
    costs_df = create_df(spark, columns(key=INTEGER, cost=MONEY), rows)
    assert_ranks_are_close(
        estimate_percentiles(costs_df, "key", "cost", PERCENTILES).collect(), rows
    )


def test_hot_keys(spark, data_dir):
    results = find_hot_keys(spark, data_dir).collect()
    for table, column in (
        (table, column)
        for table, column_names in JOIN_COLUMNS.items()
        for column in column_names
    ):
        counts = Counter(
            str(row[0])
            for row in Snapshot(spark, data_dir)[table]
            .select(column)
            .dropna()
            .collect()
        )
        total_rows, hot_keys = counts.total(), {
            row.key_value: row
            for row in results
            if row.key_column == f"{table}.{column}"
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total_rows
        } <= set(hot_keys)
        for value, row in hot_keys.items():
            assert counts[value] >= 0.004 * total_rows and row.total_rows == total_rows
            assert abs(row.estimated_rows - counts[value]) <= 0.001 * total_rows


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 5, -1)
        .when(bucket < 8, -2)
        .when(bucket < 300, None)
        .otherwise(F.col("id"))
    )
    (frequent_row,) = find_frequent_values(
        spark.range(500_000).select(value.alias("v")), {"values": "v"}, share=0.006
    ).collect()
    assert frequent_row.key_value == "-1"
    assert abs(frequent_row.estimated_rows - 2_500) <= 0.001 * frequent_row.total_rows


def test_pending_keys(spark, data_dir):
    snapshot = Snapshot(spark, data_dir)

    def collect_keys(df, column):
        return {row[0].strip() for row in df.select(column).dropna().collect()}

    bill_codes = {
        f"{row.id}__{row.product}"
        for row in snapshot.source.receipts.dropna(subset="product").collect()
    }
    keys_by_entity = {
        "products": (
            collect_keys(snapshot.source.products, "item_no"),
            collect_keys(snapshot["new_product"], "item_no"),
        ),
        "producers": (
            collect_keys(snapshot.source.producers, "producer_name"),
            collect_keys(snapshot.stored("producer"), "name"),
        ),
        "clients": (
            collect_keys(snapshot.source.clients, "client_name"),
            collect_keys(snapshot.stored("client"), "name"),
        ),
        "receipts": (
            bill_codes,
            {row.bill_code for row in snapshot["new_batch_entry"].collect()},
        ),
    }
    estimates = {
        row.entity: row for row in estimate_pending_keys(spark, data_dir).collect()
    }
    for entity, (source_keys, target_keys) in keys_by_entity.items():
        row = estimates[entity]
        assert row[1:4] == pytest.approx(
            (len(source_keys), len(target_keys), len(source_keys | target_keys)),
            rel=0.02,
        )
        assert row.pending_keys == max(row.all_keys - row.target_keys, 0)


def test_key_sketch_has_bounded_size_and_handles_empty_input(spark):
    sketch_dfs = [
        build_key_sketch(spark.range(num_rows), "id").withColumn("side", F.lit(side))
        for side, num_rows in (("source", 10**6), ("target", 0))
    ]
    assert len(sketch_dfs[0].first().sketch) < 70_000
    estimate = pending_keys(
        sketch_dfs[0].union(sketch_dfs[1]).withColumn("entity", F.lit("ids"))
    ).first()
    assert estimate[1:] == pytest.approx((10**6, 0, 10**6, 10**6), rel=0.02)
