"""Delivery mart: lead times, origin and destination of each order."""

from pyspark.sql import DataFrame

from cartlake.functions.classes import delay_bucket, delivery_route
from cartlake.model.columns import MONTH, PROMISED, PURCHASED, RECEIVED
from cartlake.model.enrich import with_customer, with_coordinates, with_seller
from cartlake.model.facts import deliveries, get_first_items
from cartlake.operators.sizes import materialize_if_large

KEY = ("order_id",)


def enrich_orders_with_routes(
    orders: DataFrame, items: DataFrame, addresses: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Add each order's customer, the seller of its first item, and the route between them.

    Sellers are joined to items first. Joining them later would cause skew, because all orders
    without items would share a null ``seller_id``.
    """
    order_sellers = with_seller(get_first_items(items), sellers, keys_from=items)
    enriched_orders = with_customer(
        orders.join(order_sellers, "order_id", "left"), addresses, keys_from=orders
    )
    return enriched_orders.withColumn(
        "delivery_route", delivery_route("seller_state", "customer_state")
    )


def located_orders(
    orders: DataFrame,
    items: DataFrame,
    addresses: DataFrame,
    sellers: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Apply ``enrich_orders_with_routes``, including customer and seller coordinates."""
    points = materialize_if_large(points)
    return enrich_orders_with_routes(
        orders,
        items,
        with_coordinates(addresses, points, "customer"),
        with_coordinates(sellers, points, "seller"),
    )


def mart_delivery(
    orders: DataFrame,
    items: DataFrame,
    addresses: DataFrame,
    sellers: DataFrame,
    points: DataFrame,
) -> DataFrame:
    """Return one row per valid delivery, with lead times, origin, destination and delay bucket."""
    return located_orders(deliveries(orders), items, addresses, sellers, points).select(
        "order_id",
        MONTH,
        PURCHASED,
        RECEIVED,
        PROMISED,
        "delivery_time_days",
        "estimated_delivery_days",
        "delay_days",
        "is_on_time",
        *_location_columns("customer"),
        *_location_columns("seller"),
        "total_items",
        "total_freight",
        delay_bucket("delay_days").alias("delay_bucket"),
        "delivery_route",
    )


def _location_columns(entity: str) -> list[str]:
    return [f"{entity}_{suffix}" for suffix in ("state", "city", "lat", "lng")]
