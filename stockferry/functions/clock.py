"""Run timestamps and audit columns for the rows a job writes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockferry.schemas import TIMESTAMP


def run_timestamp(run_time: datetime) -> Column:
    """Return `run_time` as a timestamp literal, truncated to seconds and without time zone conversion."""
    return F.lit(run_time.replace(tzinfo=None).isoformat(" ", "seconds")).cast(
        TIMESTAMP
    )


def audit_values(run_time: datetime) -> dict[str, Column]:
    """Return the audit column values for a newly created row."""
    timestamp = run_timestamp(run_time)
    return {
        "version": F.lit(0).cast("bigint"),
        "date_created": timestamp,
        "last_updated": timestamp,
    }
