"""The twelve load steps of a migration, each planned against the target's state after the preceding steps."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame

from stockferry.functions.text import empty_to_null, strip
from stockferry.migration.loader import LoadResult, Loader
from stockferry.operators.duplicates import require_unique
from stockferry.plans import catalog, parties, receipts, shipments, stock_sheet
from stockferry.plans.documents import DocumentChanges
from stockferry.runtime import Workspace, run_concurrently, pin
from stockferry.schemas import (
    CATEGORIES,
    CLIENTS,
    PRODUCERS,
    PRODUCTS,
    RECEIPT_DETAILS,
    RECEIPT_HEADERS,
    SHIPMENT_DETAILS,
    SHIPMENT_HEADERS,
    UNITS,
)
from stockferry.sources.legacy import LegacySource
from stockferry.sources.sheets import find_invalid_lines


@dataclass(frozen=True)
class SheetLoadSteps:
    """Load steps that need no legacy database. With `unique_keys`, duplicate keys fail a load before it writes."""

    loader: Loader
    unique_keys: bool = field(default=False, kw_only=True)

    def sheet_products(self, stock: DataFrame) -> LoadResult:
        """Append a product for each new code in a consolidated sheet. Requires the default unit and category."""
        unit_id = catalog.default_unit(self._stored(UNITS))
        category_id = catalog.default_category(self._stored(CATEGORIES))
        return self.loader.apply(
            stock_sheet.plan_sheet_products(
                stock, self._stored(PRODUCTS), unit_id, category_id
            )
        )

    def sheet_inventory(self, stock: DataFrame) -> LoadResult:
        """Append an inventory row for every code in a consolidated sheet."""
        return self.loader.apply(stock_sheet.plan_sheet_inventory(stock))

    def stock_sheet(self, lines: DataFrame) -> list[LoadResult]:
        """Load products for new codes, then inventory for all codes, from raw sheet lines.

        Invalid lines are quarantined under 'sheet_lines', but their parseable values are still loaded.
        """
        self._gate(lines, empty_to_null("code"), "stock sheet codes")
        stock, _ = run_concurrently(
            self.loader.target.spark,
            [
                lambda: pin(stock_sheet.consolidate_sheet_lines(lines)),
                lambda: self.loader.set_aside("sheet_lines", find_invalid_lines(lines)),
            ],
        )
        return [self.sheet_products(stock), self.sheet_inventory(stock)]

    def _stored(self, table: str) -> DataFrame:
        return self.loader.target.read(table)

    def _gate(self, df: DataFrame, key: Column, key_description: str) -> None:
        if self.unique_keys:
            require_unique(df, key, key_description)


@dataclass(frozen=True)
class Migration(SheetLoadSteps):
    """Migrates rows from `source` to the loader's target.

    Every load except `sheet_inventory` is idempotent because it diffs the source against the target, so an
    interrupted migration can be resumed by rerunning it.
    """

    source: LegacySource

    def units(self) -> LoadResult:
        """Append the units of measure that are missing from the target."""
        self._gate(self.source.units, strip("unit_name"), "legacy unit names")
        return self.loader.apply(
            catalog.plan_units(self.source.units, self._stored(UNITS))
        )

    def categories(self) -> LoadResult:
        """Append the product categories that are missing from the target."""
        self._gate(
            self.source.categories, strip("category_name"), "legacy category names"
        )
        return self.loader.apply(
            catalog.plan_categories(self.source.categories, self._stored(CATEGORIES))
        )

    def products(self) -> LoadResult:
        """Append the missing products. Fails before writing unless the target has exactly one default unit."""
        self._gate(self.source.products, strip("item_no"), "legacy item numbers")
        target_units = self._stored(UNITS)
        change = catalog.plan_products(
            self.source.products,
            self._stored(PRODUCTS),
            catalog.build_unit_crosswalk(self.source.units, target_units),
            catalog.build_category_crosswalk(
                self.source.categories, self._stored(CATEGORIES)
            ),
            catalog.default_unit(target_units),
        )
        return self.loader.apply(change)

    def producers(self) -> LoadResult:
        """Append the producers that are missing from the target."""
        self._gate(
            self.source.producers, strip("producer_name"), "legacy producer names"
        )
        return self.loader.apply(
            parties.plan_producers(self.source.producers, self._stored(PRODUCERS))
        )

    def clients(self) -> LoadResult:
        """Append the clients that are missing from the target."""
        self._gate(self.source.clients, strip("client_name"), "legacy client names")
        return self.loader.apply(
            parties.plan_clients(self.source.clients, self._stored(CLIENTS))
        )

    def receipt_headers(self) -> LoadResult:
        """Append a header for each receipt that has none."""
        headers = self._stored(RECEIPT_HEADERS)
        return self.loader.apply(
            receipts.plan_receipt_headers(
                self.source.receipts, headers, self._producer_ids()
            )
        )

    def receipt_details(self) -> LoadResult:
        """Append a detail row for each receipt whose header in the target has none."""
        details = self._stored(RECEIPT_DETAILS)
        headers = self._stored(RECEIPT_HEADERS)
        return self.loader.apply(
            receipts.plan_receipt_details(self.source.receipts, details, headers)
        )

    def receipt_inventory(self, details_from_one_run: bool = False) -> LoadResult:
        """Create inventory rows from the target's receipt details for products that are not yet stocked."""
        details = self._stored(RECEIPT_DETAILS)
        stocked_products = self.loader.target.stocked()
        headers = None if details_from_one_run else self._stored(RECEIPT_HEADERS)
        return self.loader.apply(
            receipts.plan_receipt_inventory(details, stocked_products, headers)
        )

    def shipment_headers(self) -> LoadResult:
        """Append a header for each shipment that has none."""
        return self.loader.apply(
            shipments.plan_shipment_headers(
                self.source.shipments, self._stored(SHIPMENT_HEADERS)
            )
        )

    def shipment_details(self) -> LoadResult:
        """Append a detail row for each shipment whose header in the target has none and whose item is stocked."""
        tables = (
            self._stored(SHIPMENT_DETAILS),
            self._stored(SHIPMENT_HEADERS),
            self.loader.target.stocked(),
        )
        return self.loader.apply(
            shipments.plan_shipment_details(self.source.shipments, *tables)
        )

    def catalog(self) -> list[LoadResult]:
        """Load units and categories concurrently, then the products that reference them."""
        return [
            *run_concurrently(self.loader.target.spark, [self.units, self.categories]),
            self.products(),
        ]

    def master_data(self) -> list[LoadResult]:
        """Load the catalog, producers and clients concurrently, since none of them reads another's tables."""
        catalog_loads, *party_loads = run_concurrently(
            self.loader.target.spark, [self.catalog, self.producers, self.clients]
        )
        return [*catalog_loads, *party_loads]

    def receipt_documents(self) -> list[LoadResult]:
        """Load receipt headers, then the details that reference them."""

        def plan_changes() -> DocumentChanges:
            headers = self._stored(RECEIPT_HEADERS)
            details = self._stored(RECEIPT_DETAILS)
            return receipts.plan_receipts(
                self.source.receipts, headers, details, producer_crosswalk
            )

        with Workspace(self.loader.target.spark) as workspace:
            # Materialize the crosswalk so Spark knows its size and shuffles the receipts only if it is too big to broadcast.
            producer_crosswalk = workspace.stash(
                self._producer_ids().select("old_id", "new_id")
            )
            return self.loader.apply_documents(plan_changes)

    def receipts(self) -> list[LoadResult]:
        """Load receipt headers and details, then inventory for products that are not yet stocked."""
        is_first_run = self._stored(RECEIPT_DETAILS).isEmpty()
        return [
            *self.receipt_documents(),
            self.receipt_inventory(details_from_one_run=is_first_run),
        ]

    def shipments(self, only: Column | None = None) -> list[LoadResult]:
        """Load shipment headers and details, optionally filtering the source by the `only` condition."""
        source_df = (
            self.source.shipments
            if only is None
            else self.source.shipments.filter(only)
        )

        def plan_changes() -> DocumentChanges:
            headers = self._stored(SHIPMENT_HEADERS)
            details = self._stored(SHIPMENT_DETAILS)
            return shipments.plan_shipments(
                source_df, headers, details, self.loader.target.stocked()
            )

        return self.loader.apply_documents(plan_changes)

    def movements(self) -> list[LoadResult]:
        """Load receipts, then shipments, which depend on the inventory that the receipts create."""
        return [*self.receipts(), *self.shipments()]

    def _producer_ids(self) -> DataFrame:
        return parties.build_producer_crosswalk(
            self.source.producers, self._stored(PRODUCERS)
        )
