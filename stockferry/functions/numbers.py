"""Exact decimal arithmetic and parsing of manually entered numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockferry.functions.text import as_column, strip
from stockferry.schemas import MONEY, QUANTITY


def parse_plain_number(column: str, data_type: DecimalType) -> Column:
    """Parse a plain decimal such as ' -12.5'. Return null for '12 pcs', '1,200', '1e3' or excess decimal places."""
    text = strip(column)
    return F.when(
        text.rlike(rf"\A-?[0-9]{{1,12}}(\.[0-9]{{1,{data_type.scale}}})?\z"),
        text.cast(data_type),
    )


def line_total(price: Column | str, quantity: Column | str) -> Column:
    """Multiply price by quantity as decimals to avoid floating-point error; null if either input is null."""
    return as_column(price).cast(MONEY) * as_column(quantity).cast(QUANTITY)


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))
