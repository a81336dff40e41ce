"""Schemas of the marketplace's tables: columns, maximum string lengths and keys."""

from dataclasses import dataclass

TIMESTAMP = "timestamp_ntz"
AMOUNT = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and, for bounded strings, its width in characters."""

    name: str
    type: str = "string"
    width: int | None = None


@dataclass(frozen=True)
class TableSchema:
    """A table's ordered columns and primary key.

    Parallel reads partition a table by its key or, if it has none, by the ``slice_by`` columns.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    slice_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        """Return the field with the given name."""
        return self.fields[self.columns.index(name)]


GEOLOCATION = TableSchema(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", width=10),
        Field("geolocation_lat", "double"),
        Field("geolocation_lng", "double"),
        Field("geolocation_city", width=100),
        Field("geolocation_state", width=2),
    ),
    slice_by=("geolocation_lat",),
)

CATEGORY_TRANSLATION = TableSchema(
    "category_translation",
    (
        Field("product_category_name", width=100),
        Field("product_category_name_english", width=100),
    ),
    key=("product_category_name",),
)

CUSTOMERS = TableSchema(
    "customers",
    (
        Field("customer_id", width=50),
        Field("customer_unique_id", width=50),
        Field("customer_zip_code_prefix", width=10),
        Field("customer_city", width=100),
        Field("customer_state", width=2),
    ),
    key=("customer_id",),
)

SELLERS = TableSchema(
    "sellers",
    (
        Field("seller_id", width=50),
        Field("seller_zip_code_prefix", width=10),
        Field("seller_city", width=100),
        Field("seller_state", width=2),
    ),
    key=("seller_id",),
)

PRODUCTS = TableSchema(
    "products",
    (
        Field("product_id", width=50),
        Field("product_category_name", width=100),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "double"),
        Field("product_length_cm", "double"),
        Field("product_height_cm", "double"),
        Field("product_width_cm", "double"),
    ),
    key=("product_id",),
)

SHOP_ORDERS = TableSchema(
    "shop_orders",
    (
        Field("order_id", width=50),
        Field("customer_id", width=50),
        Field("order_status", width=30),
        Field("order_purchase_timestamp", TIMESTAMP),
        Field("order_approved_at", TIMESTAMP),
        Field("order_delivered_carrier_date", TIMESTAMP),
        Field("order_delivered_customer_date", TIMESTAMP),
        Field("order_estimated_delivery_date", TIMESTAMP),
    ),
    key=("order_id",),
)

ORDER_ITEMS = TableSchema(
    "order_items",
    (
        Field("order_id", width=50),
        Field("order_item_id", "int"),
        Field("product_id", width=50),
        Field("seller_id", width=50),
        Field("shipping_limit_date", TIMESTAMP),
        Field("price", AMOUNT),
        Field("freight_value", AMOUNT),
    ),
    key=("order_id", "order_item_id"),
)

ORDER_PAYMENTS = TableSchema(
    "order_payments",
    (
        Field("order_id", width=50),
        Field("payment_sequential", "int"),
        Field("payment_type", width=30),
        Field("payment_installments", "int"),
        Field("payment_value", AMOUNT),
    ),
    key=("order_id", "payment_sequential"),
)

ORDER_REVIEWS = TableSchema(
    "order_reviews",
    (
        Field("review_id", width=50),
        Field("order_id", width=50),
        Field("review_score", "smallint"),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIMESTAMP),
        Field("review_answer_timestamp", TIMESTAMP),
    ),
    slice_by=("review_answer_timestamp",),
)

# The CDC feed: the full order row after each change, with its update and extraction timestamps.
ORDER_UPDATES = TableSchema(
    "order_updates",
    (
        Field("update_id", "bigint"),
        *SHOP_ORDERS.fields,
        Field("updated_at", TIMESTAMP),
        Field("extracted_at", TIMESTAMP),
    ),
    slice_by=("order_id",),
)

_DATABASE_SCHEMAS = (
    GEOLOCATION,
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    SHOP_ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)
SOURCE_TABLES = tuple(schema.name for schema in _DATABASE_SCHEMAS)
SCHEMAS = {schema.name: schema for schema in (*_DATABASE_SCHEMAS, ORDER_UPDATES)}
