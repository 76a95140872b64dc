import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from stockferry.cli.inputs import discover_snapshot_jobs
from stockferry.errors import MigrationError
from stockferry.plans.receipts import plan_receipt_inventory
from stockferry.runtime import Workspace, run_concurrently, pin, get_shared_dir, stash
from stockferry.sources.snapshot import Snapshot
from tests.support import to_multiset, get_executed_plan


def make_stub_session(master, checkpoint_dir):
    assigned_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(assigned_dirs), None),
        setCheckpointDir=assigned_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(MigrationError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session(master, None))


def test_shared_dir_is_created_once_in_local_mode():
    session = make_stub_session("local[2]", None)
    assert get_shared_dir(session) == get_shared_dir(session)
    assert Path(get_shared_dir(session)).is_dir()


@pytest.mark.parametrize("keep", [pin, stash])
def test_materialized_rows_are_computed_once(spark, keep):
    df = keep(
        spark.range(5).select(
            F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("token")
        )
    )
    assert to_multiset(df) == to_multiset(df.select("token"))


def test_workspace_deletes_only_its_own_intermediate_files(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with Workspace(spark) as workspace:
        first_df, (second_df,) = workspace.stash(spark.range(3)), run_concurrently(
            spark, [lambda: stash(spark.range(4))]
        )
        result_df = workspace.keep(first_df.union(second_df))
        workspace.release(first_df)
        assert (exists_on_disk(first_df), exists_on_disk(second_df)) == (False, True)
        with pytest.raises(KeyError):
            workspace.release(result_df)
    assert not exists_on_disk(second_df)
    assert result_df.count() == 7


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stock_balance", 2),
        ("reconcile_bill_totals", 2),
        ("compare_item_keys", 1),
        ("daily_stock_ledger", 3),
    ],
)
def test_plan_has_expected_shuffle_count(spark, small_dir, name, shuffles):
    plan = get_executed_plan(discover_snapshot_jobs()[name](spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not any(
        node in plan
        for node in ("SinglePartition", "Python", "CartesianProduct", "NestedLoop")
    )


def test_fifo_without_skew_uses_one_shuffle_with_filter_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = get_executed_plan(
        discover_snapshot_jobs()["fifo_shipment_costs"](spark, small_dir)
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull" in plan
    assert "location_code" not in plan


def get_downstream_plan_nodes(df, column):
    """Return the optimized plan's Aggregate and Join nodes above its leftmost relation, which must contain `column`."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    downstream_plan, _, remainder = plan.partition("Relation [")
    assert column in remainder.splitlines()[0]
    return re.findall(r"\b(Aggregate|Join) ", downstream_plan)[::-1]


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("top_producers_by_category", "cost_price"),
        ("monthly_shipments_by_category", "shipped_date"),
    ],
)
def test_facts_are_aggregated_before_category_join(spark, small_dir, name, column):
    assert get_downstream_plan_nodes(
        discover_snapshot_jobs()[name](spark, small_dir), column
    )[:2] == ["Aggregate", "Join"]


def test_details_are_aggregated_before_inventory_join(spark, small_dir):
    snapshot = Snapshot(spark, small_dir)
    change = plan_receipt_inventory(
        snapshot["prior_batch_detail"], snapshot["new_inventory"], None
    )
    assert get_downstream_plan_nodes(change.pending, "batch_entry_id") == [
        "Aggregate",
        "Join",
    ]
