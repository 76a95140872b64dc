"""Access to the seven legacy database tables that a migration reads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockferry.schemas import LEGACY_SCHEMAS
from stockferry.sources.databases import Database


class LegacySource:
    """Reads the legacy tables by their original names, projected and cast to the declared schemas.

    Each table keeps its state as of the first read, so the export and all loads in a run see consistent data.
    Create a new instance for each run.
    """

    def __init__(self, database: Database):
        self.database = database.stable()

    @cached_property
    def units(self) -> DataFrame:
        return self.read("product_unit")

    @cached_property
    def categories(self) -> DataFrame:
        return self.read("product_category")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("product")

    @cached_property
    def producers(self) -> DataFrame:
        return self.read("producer")

    @cached_property
    def clients(self) -> DataFrame:
        return self.read("client")

    @cached_property
    def receipts(self) -> DataFrame:
        return self.read("product_entry")

    @cached_property
    def shipments(self) -> DataFrame:
        return self.read("shipping")

    def read(self, table: str) -> DataFrame:
        """Read a table by its legacy name and cast it to its declared schema."""
        df = self.database.read(table)
        return df.select(
            *(
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in LEGACY_SCHEMAS[table]
            )
        )
