"""Declared schemas of the legacy database, the target database and their snapshot files."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INTEGER = LongType()
ORDINAL = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 3)
STOCK = DecimalType(28, 3)
STOCK_TOTAL = DecimalType(38, 3)
AMOUNT = DecimalType(37, 5)
AMOUNT_TOTAL = DecimalType(38, 5)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return `schema` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


AUDIT_COLUMNS = {
    "version": INTEGER,
    "date_created": TIMESTAMP,
    "last_updated": TIMESTAMP,
}

LEGACY_UNIT = columns(id=INTEGER, unit_name=TEXT)
LEGACY_CATEGORY = columns(id=INTEGER, category_name=TEXT)
LEGACY_PRODUCT = columns(
    item_no=TEXT,
    name=TEXT,
    description=TEXT,
    image_url=TEXT,
    unit=INTEGER,
    category=INTEGER,
)
LEGACY_PRODUCER = columns(
    id=INTEGER, producer_name=TEXT, address=TEXT, contact_no=TEXT, producer_desc=TEXT
)
LEGACY_CLIENT = columns(client_name=TEXT, address=TEXT, client_desc=TEXT)
LEGACY_RECEIPT = columns(
    id=INTEGER,
    product=TEXT,
    producer=INTEGER,
    cost_price=MONEY,
    selling_price=MONEY,
    quantity=QUANTITY,
    location_code=TEXT,
)
LEGACY_SHIPMENT = columns(
    id=INTEGER,
    item_no=TEXT,
    shipping_status=TEXT,
    shipped_date=DATE,
    selling_price=MONEY,
    quantity=QUANTITY,
)
LEGACY_SCHEMAS = {
    "product_unit": LEGACY_UNIT,
    "product_category": LEGACY_CATEGORY,
    "product": LEGACY_PRODUCT,
    "producer": LEGACY_PRODUCER,
    "client": LEGACY_CLIENT,
    "product_entry": LEGACY_RECEIPT,
    "shipping": LEGACY_SHIPMENT,
}

UNITS = "product_unit"
CATEGORIES = "product_category"
PRODUCTS = "sample_product"
PRODUCERS = "producer"
CLIENTS = "client"
RECEIPT_HEADERS = "batch_entry"
RECEIPT_DETAILS = "batch_detail_entry"
INVENTORY = "warehouse_inventory"
SHIPMENT_HEADERS = "shipping"
SHIPMENT_DETAILS = "shipping_details"


def _client_schema(flag_column: str) -> StructType:
    return columns(
        id=INTEGER,
        name=TEXT,
        billing_address=TEXT,
        **{flag_column: BOOLEAN},
        country=TEXT,
        description=TEXT,
        shipping_address=TEXT,
        **AUDIT_COLUMNS,
    )


# `product_id` holds an item number; `shipping_product_id` holds the id of an inventory row.
TARGET_SCHEMAS = {
    UNITS: columns(id=INTEGER, unit_code=TEXT, unit_name=TEXT, **AUDIT_COLUMNS),
    CATEGORIES: columns(id=INTEGER, category_code=TEXT, name=TEXT, **AUDIT_COLUMNS),
    PRODUCTS: columns(
        item_no=TEXT,
        category_id=INTEGER,
        description=TEXT,
        image_url=TEXT,
        name=TEXT,
        unit_id=INTEGER,
        **AUDIT_COLUMNS,
    ),
    PRODUCERS: columns(
        id=INTEGER,
        name=TEXT,
        code=TEXT,
        address=TEXT,
        contact_info=TEXT,
        description=TEXT,
        **AUDIT_COLUMNS,
    ),
    CLIENTS: _client_schema("billing_address_same_as_shipping_address"),
    RECEIPT_HEADERS: columns(
        id=INTEGER,
        bill_code=TEXT,
        bill_total=AMOUNT,
        producer_id=INTEGER,
        **AUDIT_COLUMNS,
    ),
    RECEIPT_DETAILS: columns(
        id=INTEGER,
        batch_entry_id=INTEGER,
        product_id=TEXT,
        cost_price=MONEY,
        quantity=QUANTITY,
        location_code=TEXT,
        sale_price=MONEY,
        selling_price=MONEY,
        **AUDIT_COLUMNS,
    ),
    INVENTORY: columns(
        id=INTEGER,
        product_id=TEXT,
        quantity=STOCK,
        selling_price=MONEY,
        area=TEXT,
        comment=TEXT,
        **AUDIT_COLUMNS,
    ),
    SHIPMENT_HEADERS: columns(
        id=INTEGER,
        batch_code=TEXT,
        estimated_delivery_date=DATE,
        is_in_progress=BOOLEAN,
        remarks=TEXT,
        shipped_date=DATE,
        shipping_status_id=INTEGER,
        store_id=INTEGER,
        **AUDIT_COLUMNS,
    ),
    SHIPMENT_DETAILS: columns(
        id=INTEGER,
        shipping_id=INTEGER,
        shipping_product_id=INTEGER,
        shipping_quantity=QUANTITY,
        selling_price=MONEY,
        **AUDIT_COLUMNS,
    ),
}

# Foreign keys in the target, as (table, column, referenced table, referenced column).
FOREIGN_KEYS = (
    (PRODUCTS, "unit_id", UNITS, "id"),
    (PRODUCTS, "category_id", CATEGORIES, "id"),
    (RECEIPT_HEADERS, "producer_id", PRODUCERS, "id"),
    (RECEIPT_DETAILS, "batch_entry_id", RECEIPT_HEADERS, "id"),
    (RECEIPT_DETAILS, "product_id", PRODUCTS, "item_no"),
    (INVENTORY, "product_id", PRODUCTS, "item_no"),
    (SHIPMENT_DETAILS, "shipping_id", SHIPMENT_HEADERS, "id"),
    (SHIPMENT_DETAILS, "shipping_product_id", INVENTORY, "id"),
)

# In the variant target, the client table has an `is_producer` flag instead of the same-address flag.
VARIANT_TARGET_SCHEMAS = {**TARGET_SCHEMAS, CLIENTS: _client_schema("is_producer")}

# A snapshot stores both databases in one directory. Its lookup and party files each hold two tables, with `kind` as the
# discriminator column.
SNAPSHOT_SCHEMAS = {
    "old_lookup": columns(id=INTEGER, kind=TEXT, name=TEXT),
    "old_product": LEGACY_PRODUCT,
    "old_producer": LEGACY_PRODUCER,
    "old_client": LEGACY_CLIENT,
    "old_product_entry": LEGACY_RECEIPT,
    "old_shipping": LEGACY_SHIPMENT,
    "stock_sheet": columns(
        row_no=INTEGER,
        file_name=TEXT,
        file_time=TIMESTAMP,
        code=TEXT,
        area=TEXT,
        particular=TEXT,
        qty=TEXT,
        rate=TEXT,
    ),
    "new_lookup": columns(id=INTEGER, kind=TEXT, code=TEXT, name=TEXT, **AUDIT_COLUMNS),
    "new_product": TARGET_SCHEMAS[PRODUCTS],
    "new_party": columns(
        id=INTEGER,
        kind=TEXT,
        name=TEXT,
        code=TEXT,
        address=TEXT,
        contact_info=TEXT,
        description=TEXT,
        **AUDIT_COLUMNS,
    ),
    "new_batch_entry": TARGET_SCHEMAS[RECEIPT_HEADERS],
    "new_inventory": TARGET_SCHEMAS[INVENTORY],
}

# Optional snapshot files: the remaining three target tables, and the rows that previous runs wrote to them.
OPTIONAL_SNAPSHOT_SCHEMAS = {
    "new_batch_detail": TARGET_SCHEMAS[RECEIPT_DETAILS],
    "new_shipping": TARGET_SCHEMAS[SHIPMENT_HEADERS],
    "new_shipping_detail": TARGET_SCHEMAS[SHIPMENT_DETAILS],
    "prior_batch_detail": TARGET_SCHEMAS[RECEIPT_DETAILS],
    "prior_shipping": TARGET_SCHEMAS[SHIPMENT_HEADERS],
    "prior_shipping_detail": TARGET_SCHEMAS[SHIPMENT_DETAILS],
}
