"""Satisfaction mart: reviews enriched with product and delivery details.

Customers and categories are looked up once per order, before joining reviews. Otherwise an order
with a very large number of reviews would turn its customer and product into hot keys as well.
"""

from pyspark.sql import DataFrame

from cartlake.functions.classes import nps_class, nps_points
from cartlake.model.columns import MONTH
from cartlake.model.enrich import with_category, with_customer
from cartlake.model.facts import get_first_items
from cartlake.operators.joins import join_dimension

KEY = ("review_id",)


def add_nps_columns(reviews: DataFrame) -> DataFrame:
    """Add each review's Net Promoter Score (NPS) category and score contribution."""
    return reviews.withColumns(
        {
            "nps_category": nps_class("review_score"),
            "nps_score_contribution": nps_points("review_score"),
        }
    )


def get_main_sellers(items: DataFrame) -> DataFrame:
    """Return the ``main_seller_id`` and ``product_id`` from each order's first item."""
    return get_first_items(items).withColumnRenamed("seller_id", "main_seller_id")


def main_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add the first item's category to the ``get_main_sellers`` result as ``main_category``."""
    categorized_items = with_category(
        get_main_sellers(items), products, keys_from=items
    )
    return categorized_items.withColumnRenamed("category", "main_category")


def join_order_details(
    reviews: DataFrame, *detail_tables: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join reviews to tables that have one row per order. Unmatched reviews get nulls."""
    keys_from = reviews if keys_from is None else keys_from
    for detail_table in detail_tables:
        reviews = join_dimension(reviews, detail_table, "order_id", keys_from=keys_from)
    return reviews


def mart_satisfaction(
    reviews: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    addresses: DataFrame,
    products: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return one row per review, with its order's delivery metrics, main category and seller."""
    return join_order_details(
        add_nps_columns(reviews),
        with_customer(orders, addresses),
        main_categories(items, products),
        keys_from=keys_from,
    ).select(
        "review_id",
        "order_id",
        MONTH,
        "customer_state",
        "main_category",
        "main_seller_id",
        "review_score",
        "review_sentiment",
        "has_comment",
        "response_time_hours",
        "delay_days",
        "is_on_time",
        "delivery_time_days",
        "total_price",
        "nps_category",
        "nps_score_contribution",
    )
