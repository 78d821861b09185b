"""Declared schema of the nine marketplace tables.

One spec per table: column types, text length limits, primary key, references,
required columns and value checks.  Loading, conformance and constraint jobs
all read their rules from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)
COORDINATE = DecimalType(10, 6)


@dataclass(frozen=True)
class Column:
    name: str
    dtype: object
    max_length: int | None = None  # text columns only; None means unbounded


@dataclass(frozen=True)
class Reference:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Check:
    rule: str
    column: str
    low: int | None = None  # inclusive bounds; null values pass
    high: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    required: tuple[str, ...] = ()
    checks: tuple[Check, ...] = ()
    # Column that identifies a row for de-duplication by first occurrence;
    # tables without one drop exact repeated rows.
    first_by: tuple[str, ...] = field(default=())
    # Key whose equal values mark copies of one row (the tables guarantee it),
    # so de-duplicating on it equals dropping exact repeats.
    copies_key: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self) -> StructType:
        return StructType([StructField(c.name, c.dtype, True) for c in self.columns])

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


def _s(name: str, n: int | None) -> Column:
    return Column(name, StringType(), n)


TS = TimestampNTZType()

CUSTOMERS = TableSpec(
    "customers",
    (
        _s("customer_id", 50),
        _s("customer_unique_id", 50),
        _s("customer_zip_code_prefix", 10),
        _s("customer_city", 100),
        _s("customer_state", 5),
    ),
    primary_key=("customer_id",),
    required=("customer_unique_id",),
    copies_key=("customer_id",),
)

SELLERS = TableSpec(
    "sellers",
    (_s("seller_id", 50), _s("seller_zip_code_prefix", 10), _s("seller_city", 100), _s("seller_state", 5)),
    primary_key=("seller_id",),
    copies_key=("seller_id",),
)

TRANSLATION = TableSpec(
    "product_category_name_translation",
    (_s("product_category_name", 100), _s("product_category_name_english", 100)),
    primary_key=("product_category_name",),
)

PRODUCTS = TableSpec(
    "products",
    (
        _s("product_id", 50),
        _s("product_category_name", 100),
        Column("product_name_lenght", IntegerType()),
        Column("product_description_lenght", IntegerType()),
        Column("product_photos_qty", IntegerType()),
        Column("product_weight_g", IntegerType()),
        Column("product_length_cm", IntegerType()),
        Column("product_height_cm", IntegerType()),
        Column("product_width_cm", IntegerType()),
    ),
    primary_key=("product_id",),
    references=(
        Reference("product_category_name", "product_category_name_translation", "product_category_name"),
    ),
    copies_key=("product_id",),
)

ORDERS = TableSpec(
    "shop_orders",
    (
        _s("order_id", 50),
        _s("customer_id", 50),
        _s("order_status", 20),
        Column("order_purchase_timestamp", TS),
        Column("order_approved_at", TS),
        Column("order_delivered_carrier_date", TS),
        Column("order_delivered_customer_date", TS),
        Column("order_estimated_delivery_date", TS),
    ),
    primary_key=("order_id",),
    references=(Reference("customer_id", "customers", "customer_id"),),
    required=("order_status",),
    copies_key=("order_id",),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _s("order_id", 50),
        Column("order_item_id", IntegerType()),
        _s("product_id", 50),
        _s("seller_id", 50),
        Column("shipping_limit_date", TS),
        Column("price", MONEY),
        Column("freight_value", MONEY),
    ),
    primary_key=("order_id", "order_item_id"),
    references=(
        Reference("order_id", "shop_orders", "order_id"),
        Reference("product_id", "products", "product_id"),
        Reference("seller_id", "sellers", "seller_id"),
    ),
    required=("order_item_id",),
    checks=(Check("price_nonnegative", "price", low=0), Check("freight_nonnegative", "freight_value", low=0)),
    copies_key=("order_id", "order_item_id"),
)

PAYMENTS = TableSpec(
    "payments",
    (
        _s("order_id", 50),
        Column("payment_sequential", IntegerType()),
        _s("payment_type", 20),
        Column("payment_installments", IntegerType()),
        Column("payment_value", MONEY),
    ),
    primary_key=("order_id", "payment_sequential"),
    references=(Reference("order_id", "shop_orders", "order_id"),),
    required=("payment_sequential",),
    checks=(Check("payment_nonnegative", "payment_value", low=0),),
    copies_key=("order_id", "payment_sequential"),
)

REVIEWS = TableSpec(
    "reviews",
    (
        _s("review_id", 50),
        _s("order_id", 50),
        Column("review_score", IntegerType()),
        _s("review_comment_title", 255),
        _s("review_comment_message", None),
        Column("review_creation_date", TS),
        Column("review_answer_timestamp", TS),
    ),
    primary_key=("review_id",),
    references=(Reference("order_id", "shop_orders", "order_id"),),
    checks=(Check("score_range", "review_score", low=1, high=5),),
    first_by=("review_id",),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        _s("geolocation_zip_code_prefix", 10),
        Column("geolocation_lat", COORDINATE),
        Column("geolocation_lng", COORDINATE),
        _s("geolocation_city", 100),
        _s("geolocation_state", 5),
    ),
)

# Parents before children: the order tables are loaded and checked in.
TABLES: tuple[TableSpec, ...] = (
    CUSTOMERS,
    SELLERS,
    TRANSLATION,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
    GEOLOCATION,
)

SPECS = {t.name: t for t in TABLES}

# Raw coordinate samples arrive as doubles before conformance.
RAW_COORDINATE = DoubleType()


def raw_struct(spec: TableSpec) -> StructType:
    """The schema of the raw files: the declared one, but coordinates as parsed doubles.

    Handing it to the reader spares the job that would otherwise open every
    file footer to infer the schema.
    """
    return StructType(
        [StructField(c.name, RAW_COORDINATE if c.dtype == COORDINATE else c.dtype, True) for c in spec.columns]
    )
