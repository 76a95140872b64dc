"""Forecast monthly demand per category with a multiplicative level, trend and seasonality model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockferry.functions.numbers import null_to_zero
from stockferry.reports.items import with_category
from stockferry.runtime import stash
from stockferry.schemas import STOCK

# Number of shipments in a calendar month at which category and overall seasonality are weighted equally.
SEASON_PRIOR_SHIPMENTS = 100


def forecast_demand(
    shipments: DataFrame,
    products: DataFrame,
    first_month: date,
    training_months: int,
    horizon: int,
) -> DataFrame:
    """Return the `forecast` and `actual` quantity per category for the `horizon` months after the training period.

    Trend and seasonality are estimated across all categories. Each category has its own level, and its seasonality is
    shrunk towards the overall pattern based on its shipment count. Later shipments are only used for `actual`.
    """
    month_index = (
        (F.year("shipped_date") - first_month.year) * 12
        + F.month("shipped_date")
        - first_month.month
    )
    filtered_df = shipments.filter(
        (F.col("quantity") > 0) & month_index.between(0, training_months + horizon - 1)
    )
    item_demand_df = filtered_df.groupBy("item_no", month_index.alias("month")).agg(
        F.sum("quantity").alias("actual"), F.count("*").alias("shipments")
    )
    monthly_df = stash(
        with_category(item_demand_df, "item_no", products)
        .filter(F.col("category").isNotNull())
        .groupBy("category", "month")
        .agg(
            F.sum("actual").cast(STOCK).alias("actual"),
            F.sum("shipments").alias("shipments"),
        )
    )
    train_df = monthly_df.filter(F.col("month") < training_months)

    # Safe to collect: at most one row per training month.
    totals = dict(
        train_df.groupBy("month").agg(F.sum("actual").cast("double")).collect()
    )
    overall_demand = F.lit(
        _forecast_overall_demand(
            [totals.get(index, 0.0) for index in range(training_months)], horizon
        )
    )
    calendar_df = (
        train_df.select("category")
        .distinct()
        .select("category", F.posexplode(overall_demand).alias("month", "shared"))
    )

    category_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", F.col("month") % 12)
    shipment_count = null_to_zero(_training_sum("shipments").over(season_window))
    seasonal_weight = shipment_count / (shipment_count + SEASON_PRIOR_SHIPMENTS)
    base_share = F.try_divide(
        _training_sum("actual").over(category_window),
        _training_sum("shared").over(category_window),
    )
    seasonal_share = F.try_divide(
        _training_sum("actual").over(season_window),
        _training_sum("shared").over(season_window),
    )
    forecast = F.col("shared") * (
        seasonal_weight * null_to_zero(seasonal_share)
        + (1 - seasonal_weight) * base_share
    )
    return (
        calendar_df.join(monthly_df, ["category", "month"], "left")
        .withColumn("in_training", F.col("month") < training_months)
        .withColumn("forecast", forecast)
        .filter(~F.col("in_training"))
        .select(
            "category",
            F.add_months(F.lit(first_month.replace(day=1)), F.col("month")).alias(
                "month_start"
            ),
            null_to_zero("actual").alias("actual"),
            "forecast",
        )
    )


def _training_sum(column: str) -> Column:
    return F.sum(F.when(F.col("in_training"), F.col(column)))


def _forecast_overall_demand(totals: list[float], horizon: int) -> list[float]:
    """Extend the overall monthly totals by averaging the same month of prior years, adjusted for annual growth."""
    start = next((index for index, quantity in enumerate(totals) if quantity), 0)
    active_totals = totals[start:]
    annual_growth = (
        sum(active_totals[12:]) / sum(active_totals[:-12])
        if sum(active_totals[:-12])
        else 1.0
    )
    series = list(totals)
    for month in range(len(totals), len(totals) + horizon):
        same_month_indices = [
            index for index in range(start, len(totals)) if (month - index) % 12 == 0
        ]
        estimates = [
            totals[index] * annual_growth ** ((month - index) // 12)
            for index in same_month_indices
        ] or active_totals
        series.append(sum(estimates) / len(estimates))
    return series
