"""Seller performance mart: monthly sales, rating, on-time rate and tier for each seller."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from cartlake.functions.classes import seller_tier
from cartlake.functions.measures import (
    SUBTOTAL,
    safe_divide,
    sum_columns,
    weighted_mean,
    weighted_sum,
)
from cartlake.model.columns import MONTH
from cartlake.model.facts import filter_dispatched_orders
from cartlake.operators.joins import join_dimension
from cartlake.operators.skew import repartition_unless_skewed

KEY = ("seller_id", MONTH)


def seller_months(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute order count, revenue, rating, on-time rate and tier per seller and month.

    Each item is counted once and inherits its order's average score and delay, so larger orders
    have more weight.
    """
    return _aggregate_seller_months(
        _enrich_order_lines(items, orders, reviews),
        revenue=F.sum("price"),
        freight=F.sum("freight_value"),
        score=weighted_mean(safe_divide("score_sum", "score_count"), "units"),
        on_time=weighted_mean(col("is_on_time").cast("int"), "units"),
        delay=weighted_mean("delay_days", "units"),
    )


def mart_seller_performance(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Return the ``seller_months`` metrics with each seller's state and city."""
    return _join_seller_location(seller_months(items, orders, reviews), sellers)


def mart_seller_performance_fanout(
    items: DataFrame, orders: DataFrame, reviews: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build the seller mart with the legacy formulas, which count an item once per order review.

    Items are weighted by review count, so the fan-out is never materialized.
    """
    fanout_factor = coalesce("review_count", lit(1))
    weight = fanout_factor * col("units")
    monthly_metrics = _aggregate_seller_months(
        _enrich_order_lines(items, orders, reviews),
        revenue=weighted_sum("price", fanout_factor),
        freight=weighted_sum("freight_value", fanout_factor),
        score=safe_divide(
            weighted_sum("score_sum", "units"), weighted_sum("score_count", "units")
        ),
        on_time=weighted_mean(col("is_on_time").cast("int"), weight),
        delay=weighted_mean("delay_days", weight),
    )
    return _join_seller_location(monthly_metrics, sellers)


def _enrich_order_lines(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Inner join ``_aggregate_order_lines`` to dispatched orders and their review totals."""
    review_totals = reviews.groupBy("order_id").agg(
        count("*").alias("review_count"),
        count("review_score").alias("score_count"),
        F.sum("review_score").alias("score_sum"),
    )
    enriched_orders = filter_dispatched_orders(orders).join(
        review_totals, "order_id", "left"
    )
    return join_dimension(
        _aggregate_order_lines(items),
        enriched_orders,
        "order_id",
        "inner",
        keys_from=items,
    )


def _aggregate_order_lines(items: DataFrame) -> DataFrame:
    """Aggregate items by order, seller and product.

    ``orders`` is 1 on exactly one row per order and seller, so summing it gives the order count.
    That leaves a single distinct count downstream, so Spark doesn't need to triple the rows.
    """
    stacked_items = repartition_unless_skewed(items, "order_id").selectExpr(
        "order_id",
        "seller_id",
        """stack(
            2,
            product_id, 1, price, freight_value, 0,
            NULL, 0, NULL, NULL, 1
        ) AS (product_id, units, price, freight_value, orders)""",
    )
    return stacked_items.groupBy("order_id", "product_id", "seller_id").agg(
        *sum_columns("units", "price", "freight_value"), F.max("orders").alias("orders")
    )


def _aggregate_seller_months(
    order_lines: DataFrame,
    *,
    revenue: Column,
    freight: Column,
    score: Column,
    on_time: Column,
    delay: Column,
) -> DataFrame:
    totals = order_lines.groupBy(*KEY).agg(
        F.sum("orders").alias("total_orders"),
        revenue.cast(SUBTOTAL).alias("total_revenue"),
        freight.cast(SUBTOTAL).alias("total_freight"),
        score.alias("avg_review_score"),
        on_time.alias("on_time_rate"),
        delay.alias("avg_delay_days"),
        count_distinct("product_id").alias("unique_products_sold"),
    )
    return totals.withColumn(
        "seller_tier", seller_tier("avg_review_score", "on_time_rate")
    )


def _join_seller_location(monthly_metrics: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add the seller's state and city.

    Joining after aggregation avoids skew, as even the largest seller has only one row per month.
    """
    seller_locations = sellers.select("seller_id", "seller_state", "seller_city")
    return seller_locations.join(monthly_metrics, "seller_id", "right")
