"""Streaming aggregates, updated incrementally as rows arrive.

Rows can be arbitrarily late, so there is no watermark. State holds one row per output row, and each task partially
aggregates its rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.functions.aggregates import total
from stockferry.functions.codes import status_group
from stockferry.functions.numbers import line_total
from stockferry.operators.joins import distinct_keys
from stockferry.operators.shaping import conform_to_schema, union_all
from stockferry.runtime import stash
from stockferry.schemas import INTEGER, MONEY, STOCK, TEXT, columns
from stockferry.sources.sheets import find_invalid_lines, parse_sheets, cast_sheet_lines
from stockferry.streaming.job import StreamJob, batch_label
from stockferry.streaming.keyed_table import KeyedTable

# Sheets without `row_no` are numbered per batch, offset so that they sort after all previous batches.
_ROWS_PER_BATCH = 1 << 40
# Output columns that take the first non-null value per code, mapped to their source column and data type.
_FIRST_NON_NULL_COLUMNS = {
    "name": ("particular", TEXT),
    "area": ("area", TEXT),
    "selling_price": ("rate", MONEY),
}
_SHEET_STOCK_SCHEMA = columns(
    code=TEXT,
    line_count=INTEGER,
    quantity=STOCK,
    **{
        name: columns(row_no=INTEGER, value=data_type)
        for name, (_, data_type) in _FIRST_NON_NULL_COLUMNS.items()
    },
)
_QUARANTINE_SCHEMA = columns(
    file_path=TEXT, line_no=INTEGER, raw_line=TEXT, reason=TEXT
)


class DailyShipmentTotals(StreamJob):
    """Aggregate shipment count, quantity and amount by day and status. Late rows update the day they shipped on."""

    output_mode = "update"

    def __init__(self, shipments: DataFrame, job_dir: str):
        daily_df = shipments.groupBy(
            "shipped_date", status_group("shipping_status").alias("status")
        ).agg(
            F.count("*").alias("shipments"),
            total("quantity").alias("quantity"),
            total(line_total("selling_price", "quantity")).alias("amount"),
        )
        super().__init__(daily_df, job_dir)
        self.totals = KeyedTable(
            self.spark,
            f"{self.job_dir}/totals",
            daily_df.schema,
            ["shipped_date", "status"],
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("shipped_date").isNotNull())

    def undated(self) -> DataFrame:
        """Return per-status totals for shipments with a null date, which `result` excludes."""
        return (
            self.totals.read()
            .filter(F.col("shipped_date").isNull())
            .drop("shipped_date")
        )


class SheetImport(StreamJob):
    """Aggregate stock by code across all `stream_sheets` input. A code is `known` if it matches a target product.

    Malformed and invalid lines, and all lines of a rejected file, go to `quarantine` without failing the stream.
    """

    def __init__(self, sheets_df: DataFrame, products: DataFrame, job_dir: str):
        super().__init__(sheets_df, job_dir)
        self.products = products
        self.totals = KeyedTable(
            self.spark, f"{self.job_dir}/totals", _SHEET_STOCK_SCHEMA, ["code"]
        )
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            return
        sheets = parse_sheets(
            batch_df, skip_refused=True, after=batch_id * _ROWS_PER_BATCH
        )
        rejected_df = union_all(
            conform_to_schema(df, _QUARANTINE_SCHEMA)
            for df in (sheets.malformed, find_invalid_lines(sheets.lines))
        )
        self.quarantine.append_once(rejected_df, batch_label(batch_id))

        column_exprs = {"line_count": F.lit(1), "quantity": F.col("qty")}
        for name, (source_column, _) in _FIRST_NON_NULL_COLUMNS.items():
            column_exprs[name] = F.when(
                F.col(source_column).isNotNull(), F.struct("row_no", source_column)
            )
        batch_totals_df = stash(
            _aggregate_stock(
                conform_to_schema(
                    cast_sheet_lines(sheets.lines).dropna(subset="code"),
                    _SHEET_STOCK_SCHEMA,
                    column_exprs,
                )
            )
        )
        self.totals.upsert(
            _aggregate_stock(
                batch_totals_df.unionByName(self.totals.read(batch_totals_df))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        stock_df = self.totals.read().withColumns(
            {name: F.col(name)["value"] for name in _FIRST_NON_NULL_COLUMNS}
        )
        known_codes_df = distinct_keys(self.products, "item_no", "code").withColumn(
            "known", F.lit(True)
        )
        return stock_df.join(known_codes_df, "code", "left").fillna({"known": False})


def _aggregate_stock(stock_df: DataFrame) -> DataFrame:
    sum_exprs = (total(name).alias(name) for name in ("line_count", "quantity"))
    return stock_df.groupBy("code").agg(
        *sum_exprs, *(F.min(name).alias(name) for name in _FIRST_NON_NULL_COLUMNS)
    )
