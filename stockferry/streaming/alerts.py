"""Stateful alerts that depend on an item's full shipment history. Batches must arrive in id order.

State from previous batches is stored in a table with one row per item. A per-key state function would send all of an
item's rows in a batch to a single task, whereas a running aggregate seeded from the state row can spread them across
tasks. Only the state rows for items in the current batch are loaded.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockferry.functions.numbers import null_to_zero
from stockferry.functions.text import strip
from stockferry.operators.joins import lookup_join
from stockferry.operators.running import (
    running_max,
    with_running_aggregates,
    running_sum,
)
from stockferry.operators.shaping import conform_to_schema
from stockferry.reports.items import has_status, sum_received_per_item
from stockferry.runtime import pin, stash
from stockferry.schemas import DATE, BOOLEAN, INTEGER, ORDINAL, STOCK, TEXT, columns
from stockferry.streaming.job import StreamJob, batch_label
from stockferry.streaming.keyed_table import KeyedTable


class _ItemAlertJob(StreamJob):
    """Base class for per-item alerts. State is written after the alerts, so a retried batch sees the same state."""

    alert_schema: StructType
    state_schema: StructType

    def __init__(self, shipments: DataFrame, job_dir: str):
        keyed_df = shipments.filter(F.col("item_no").isNotNull()).withColumn(
            "item_no", strip("item_no")
        )
        super().__init__(keyed_df, job_dir)
        self.alerts = self._table("alerts", self.alert_schema)
        self.state = KeyedTable(
            self.spark, f"{self.job_dir}/items", self.state_schema, ["item_no"]
        )

    @abstractmethod
    def summary(self) -> Column:
        """Return the per-item aggregate over a batch that is used to update the item's state."""

    @abstractmethod
    def advance(
        self, batch_df: DataFrame, items_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the batch's alerts and updated state. `items_df` holds each item's `summary` and previous state."""

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.state.has_batch(batch_id):
            return
        items_df = stash(
            batch_df.groupBy("item_no").agg(self.summary().alias("summary"))
        )
        alerts_df, state_df = self.advance(
            batch_df, items_df.join(self.state.read(items_df), "item_no", "left")
        )
        self.alerts.append_once(
            conform_to_schema(alerts_df, self.alert_schema), batch_label(batch_id)
        )
        self.state.upsert(state_df, batch_id)
        self.alerts.compact("item_no")

    def result(self) -> DataFrame:
        return self.alerts.read()


class LateShipmentAlerts(_ItemAlertJob):
    """Flag shipments dated more than `grace_days` before a previously entered shipment of the same item."""

    alert_schema = columns(
        id=INTEGER, item_no=TEXT, shipped_date=DATE, latest_date=DATE, days_late=ORDINAL
    )
    state_schema = columns(item_no=TEXT, latest_date=DATE)

    def __init__(self, shipments: DataFrame, job_dir: str, grace_days: int = 7):
        dated_df = shipments.filter(F.col("shipped_date").isNotNull())
        super().__init__(dated_df.select("id", "item_no", "shipped_date"), job_dir)
        self.grace_days = grace_days

    def summary(self) -> Column:
        return F.max("shipped_date")

    def advance(
        self, batch_df: DataFrame, items_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        latest_date = F.greatest("latest_date", "latest_in_batch")
        running_df = with_running_aggregates(
            batch_df,
            "item_no",
            ["id"],
            {"latest_in_batch": running_max("shipped_date")},
        )
        late_df = (
            lookup_join(running_df, items_df, "item_no")
            .withColumns(
                {
                    "latest_date": latest_date,
                    "days_late": F.datediff(latest_date, "shipped_date"),
                }
            )
            .filter(F.col("days_late") > self.grace_days)
        )
        return late_df, items_df.withColumn(
            "latest_date", F.greatest("latest_date", "summary")
        )


class OversoldAlerts(_ItemAlertJob):
    """Flag the first accepted shipment at which an item's cumulative quantity exceeds its total in `receipts`."""

    alert_schema = columns(
        item_no=TEXT, shipment_id=INTEGER, shipped=STOCK, received=STOCK
    )
    state_schema = columns(item_no=TEXT, shipped=STOCK, alerted=BOOLEAN)

    def __init__(self, shipments: DataFrame, receipts: DataFrame, job_dir: str):
        accepted_df = shipments.filter(
            has_status("accepted") & F.col("quantity").isNotNull()
        )
        super().__init__(accepted_df.select("id", "item_no", "quantity"), job_dir)
        self._receipts = receipts

    @cached_property
    def _received(self) -> DataFrame:
        return pin(sum_received_per_item(self._receipts))

    def summary(self) -> Column:
        return F.sum("quantity")

    def advance(
        self, batch_df: DataFrame, items_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        unalerted_df = items_df.filter(~F.col("alerted").eqNullSafe(True))
        unalerted_df = unalerted_df.join(
            self._received.join(items_df.select("item_no"), "item_no", "left_semi"),
            "item_no",
            "left",
        )
        running_df = with_running_aggregates(
            batch_df, "item_no", ["id"], {"shipped_in_batch": running_sum("quantity")}
        )
        alerts_df = stash(
            lookup_join(running_df, unalerted_df, "item_no", "inner")
            .withColumns(
                {
                    "shipped": null_to_zero("shipped") + F.col("shipped_in_batch"),
                    "received": null_to_zero("received"),
                }
            )
            .filter(F.col("shipped") > F.col("received"))
            .groupBy("item_no", "received")
            .agg(
                F.min("id").alias("shipment_id"),
                F.min_by("shipped", "id").alias("shipped"),
            )
        )
        is_alerted = (
            F.col("alerted").eqNullSafe(True) | F.col("shipment_id").isNotNull()
        )
        state_df = items_df.join(
            alerts_df.select("item_no", "shipment_id"), "item_no", "left"
        )
        return alerts_df, state_df.withColumns(
            {
                "shipped": null_to_zero("shipped") + F.col("summary"),
                "alerted": is_alerted,
            }
        )
