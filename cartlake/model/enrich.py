"""Joins between facts and dimensions.

The ``with_...`` functions are left joins that preserve the row count and give nulls for unmatched
rows. ``keys_from`` is a stored table to scan for hot keys instead of an expensive input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cartlake.model.columns import CATEGORY, MONTH, PERSON, PURCHASED
from cartlake.model.facts import aggregate_order_payments
from cartlake.operators.joins import join_dimension
from cartlake.operators.skew import repartition_unless_skewed


def with_customer(
    orders: DataFrame, addresses: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the unique customer id and cleaned address, joining on ``customer_id``."""
    return join_dimension(orders, addresses, "customer_id", keys_from=keys_from)


def with_seller(
    items: DataFrame, sellers: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the seller's cleaned address, joining on ``seller_id``."""
    return join_dimension(items, sellers, "seller_id", keys_from=keys_from)


def with_category(
    items: DataFrame, products: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Add the product's English ``category``, joining on ``product_id``."""
    categories = products.select("product_id", col(CATEGORY).alias("category"))
    return join_dimension(items, categories, "product_id", keys_from=keys_from)


def with_coordinates(addresses: DataFrame, points: DataFrame, entity: str) -> DataFrame:
    """Add ``<entity>_lat`` and ``<entity>_lng``, joining on ``<entity>_zip_code_prefix``."""
    point_cols = ("zip_code_prefix", "lat", "lng")
    coordinates = points.select(
        [col(name).alias(f"{entity}_{name}") for name in point_cols]
    )
    return join_dimension(addresses, coordinates, f"{entity}_zip_code_prefix")


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's item totals: ``units``, ``revenue``, ``freight`` and ``gmv``."""
    return orders.join(_aggregate_items(items, "order_id"), "order_id", "left")


def sales_amounts(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return each order's customer, purchase time, item totals and ``total_payment_value``."""
    order_totals = with_item_totals(
        orders.select("order_id", "customer_id", PURCHASED, MONTH), items
    )
    payment_totals = aggregate_order_payments(payments).select(
        "order_id", "total_payment_value"
    )
    return order_totals.join(payment_totals, "order_id", "left")


def aggregate_by_order_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ``units``, ``revenue``, ``freight`` and ``gmv`` by order and ``category``.

    Even large orders reduce to one row per category, so later joins need no skew handling.
    """
    categorized_items = repartition_unless_skewed(
        with_category(items, products), "order_id", keys_from=items
    )
    return _aggregate_items(categorized_items, "order_id", "category")


def join_order_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Inner join ``items`` to ``orders``, adding the order columns to each item."""
    return join_dimension(items, orders, "order_id", "inner")


def person_orders(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join orders to customer addresses, keeping only those with a non-null unique customer id."""
    return join_dimension(
        orders, addresses.where(col(PERSON).isNotNull()), "customer_id", "inner"
    )


def _aggregate_items(items: DataFrame, *group_cols: str) -> DataFrame:
    return items.groupBy(*group_cols).agg(
        count("*").alias("units"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
        F.sum("gmv").alias("gmv"),
    )
