"""Expressions that derive target codes and ids from legacy values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockferry.functions.text import as_column

CODE_SEPARATOR = "__"

# Maps each legacy shipment status to its target id.
STATUS_IDS = {"accepted": "1", "pending": "2", "rejected": "3"}


def document_code(source_id: Column | str, item_no: Column | str) -> Column:
    """Build the code linking a target header to its legacy receipt or shipment; null if either input is null."""
    return F.concat(as_column(source_id).cast("string"), F.lit(CODE_SEPARATOR), item_no)


def document_source_id(code: Column | str) -> Column:
    """Extract the legacy id prefix from a document code; null for a manually entered code without one."""
    return F.substring_index(code, CODE_SEPARATOR, 1).try_cast("bigint")


def source_id_between(code: str, first: int, last: int) -> Column:
    """Check whether a document code's legacy id is between `first` and `last`, inclusive.

    Where possible, redundant prefix predicates are added for pushdown. They let a file scan skip files and a database
    use its index, regardless of collation.
    """
    in_range = document_source_id(code).between(first, last)
    bucket_size = 10 ** (len(str(last - first)) - 1)
    if first < bucket_size:
        return in_range
    prefix_filters = (
        F.col(code).startswith(str(prefix))
        for prefix in range(first // bucket_size, last // bucket_size + 1)
    )
    return reduce(or_, prefix_filters) & in_range


def recode(value: Column | str, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving all others unchanged."""
    value = as_column(value)
    return F.coalesce(
        *(F.when(value == old, new) for old, new in replacements.items()), value
    )


def status_id(status: Column | str) -> Column:
    """Map a shipment status to its target id. Digit strings are treated as ids; other unknown statuses map to null."""
    recoded = recode(status, STATUS_IDS)
    return F.when(recoded.rlike(r"\A[0-9]{1,18}\z"), recoded.cast("bigint"))


def status_group(status: Column | str) -> Column:
    """Keep known shipment statuses and map the rest to 'other'."""
    status = as_column(status)
    return F.when(status.isin(*STATUS_IDS), status).otherwise("other")
