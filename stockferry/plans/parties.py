"""Load plans for producers and clients. Names are trimmed and matched case-sensitively."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockferry.functions.text import slugify, strip
from stockferry.operators.lookups import build_crosswalk
from stockferry.plans.change_set import ChangeSet, compare_by_key, null_key
from stockferry.schemas import CLIENTS, PRODUCERS


def producer_detail_columns() -> dict[str, Column]:
    """Return the expressions that map a legacy producer's details to target columns."""
    return {
        "address": strip("address"),
        "contact_info": strip("contact_no"),
        "description": strip("producer_desc"),
    }


def plan_producers(producers: DataFrame, target_df: DataFrame) -> ChangeSet:
    """Plan the producer load, using each slugified name as the producer code."""
    column_exprs = {
        "name": strip("producer_name"),
        "code": slugify("producer_name"),
        **producer_detail_columns(),
    }
    pending_df, find_existing = compare_by_key(
        producers, column_exprs["name"], target_df, strip("name")
    )
    return ChangeSet(
        "producers",
        PRODUCERS,
        producers,
        pending_df,
        column_exprs,
        ["id"],
        null_key("producer_name"),
        find_existing,
    )


def build_producer_crosswalk(producers: DataFrame, target_df: DataFrame) -> DataFrame:
    """Build the crosswalk from legacy to target producer ids."""
    return build_crosswalk(producers, "producer_name", target_df, "name")


def plan_clients(clients: DataFrame, target_df: DataFrame) -> ChangeSet:
    """Plan the client load, mapping the legacy address to billing. The target schema keeps one of the two flags."""
    column_exprs = {
        "name": strip("client_name"),
        "billing_address": strip("address"),
        "billing_address_same_as_shipping_address": F.lit(True),
        "is_producer": F.lit(False),
        "country": F.lit(""),
        "description": strip("client_desc"),
        "shipping_address": F.lit(None),
    }
    pending_df, find_existing = compare_by_key(
        clients, column_exprs["name"], target_df, strip("name")
    )
    sort_columns = ["client_name", "address", "client_desc"]
    return ChangeSet(
        "clients",
        CLIENTS,
        clients,
        pending_df,
        column_exprs,
        sort_columns,
        null_key("client_name"),
        find_existing,
    )
