"""Fact tables for orders, order items and reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    expr,
    min_by,
    sort_array,
)

from cartlake.functions.classes import sentiment
from cartlake.functions.measures import SUBTOTAL, freight_share, sum_columns
from cartlake.functions.text import clean_label, has_text
from cartlake.functions.times import DAY, HOUR, elapsed, year_month
from cartlake.model.columns import APPROVED, MONTH, PROMISED, PURCHASED, RECEIVED
from cartlake.operators.frames import deduplicate_by_key
from cartlake.operators.skew import repartition_unless_skewed

# Order statuses included in sales metrics and in seller performance metrics, respectively.
SALES_STATUSES = ("delivered", "shipped", "invoiced", "approved")
DISPATCHED_STATUSES = ("delivered", "shipped")

# Maps each duration column to (start column, end column, time unit).
_DURATIONS = {
    "approval_time_hours": (PURCHASED, APPROVED, HOUR),
    "delivery_time_days": (PURCHASED, RECEIVED, DAY),
    "estimated_delivery_days": (PURCHASED, PROMISED, DAY),
    "delay_days": (PROMISED, RECEIVED, DAY),
}

# Sort order for deduplicating reviews: keep the latest answer. The other columns are tiebreakers.
REVIEW_PRECEDENCE = (
    "review_answer_timestamp",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
)


def timed_orders(orders: DataFrame) -> DataFrame:
    """Clean the order status and add durations, on-time and invalid-date flags and purchase month.

    A duration is null if either timestamp is missing, as is any flag derived from it.
    """
    durations = {name: elapsed(*spec) for name, spec in _DURATIONS.items()}
    return orders.withColumns(durations).withColumns(
        {
            "order_status": clean_label("order_status"),
            "is_on_time": col("delay_days") <= 0,
            "has_invalid_dates": col("delivery_time_days") < 0,
            MONTH: year_month(PURCHASED),
        }
    )


def sales_orders(orders: DataFrame) -> DataFrame:
    """Filter cleaned orders to those that count as sales."""
    return orders.where(col("order_status").isin(*SALES_STATUSES))


def filter_dispatched_orders(orders: DataFrame) -> DataFrame:
    """Filter cleaned orders to those that are shipped or delivered."""
    return orders.where(col("order_status").isin(*DISPATCHED_STATUSES))


def is_valid_delivery() -> Column:
    """Check that a cleaned order was delivered with a non-null, non-negative lead time."""
    return expr("order_status = 'delivered' AND delivery_time_days >= 0")


def deliveries(orders: DataFrame) -> DataFrame:
    """Filter cleaned orders to valid deliveries."""
    return orders.where(is_valid_delivery())


def aggregate_order_items(items: DataFrame) -> DataFrame:
    """Return the item count, total price and total freight for each order with items."""
    return items.groupBy("order_id").agg(
        count("*").alias("total_items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )


def aggregate_order_items_with_distinct_counts(items: DataFrame) -> DataFrame:
    """Return the ``aggregate_order_items`` totals plus distinct seller and product counts.

    Two ``count_distinct`` calls would triple the rows and shuffle them twice. Instead, items are
    shuffled once, then each is stacked into a seller row with amounts and a product row without.
    """
    stacked_items = repartition_unless_skewed(items, "order_id").selectExpr(
        "order_id",
        """stack(
            2,
            seller_id, NULL, 1, price, freight_value,
            NULL, product_id, 0, NULL, NULL
        ) AS (seller_id, product_id, units, price, freight)""",
    )
    subtotals = stacked_items.groupBy("order_id", "seller_id", "product_id").agg(
        *sum_columns("units", "price", "freight")
    )
    return subtotals.groupBy("order_id").agg(
        F.sum("units").alias("total_items"),
        F.sum("price").cast(SUBTOTAL).alias("total_price"),
        F.sum("freight").cast(SUBTOTAL).alias("total_freight"),
        count("seller_id").alias("total_sellers"),
        count("product_id").alias("total_products"),
    )


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by order: total value, maximum installments and sorted payment types."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        array_join(sort_array(collect_set("payment_type")), ",").alias("payment_types"),
    )


def aggregate_order_reviews(reviews: DataFrame) -> DataFrame:
    """Return the average and minimum score for each order with reviews."""
    return (
        reviews.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            avg("review_score").alias("avg_review_score"),
            F.min("review_score").alias("min_review_score"),
        )
    )


def get_first_items(items: DataFrame) -> DataFrame:
    """Return the seller and product of each order's first item, even if they are null."""
    first_item_cols = [
        min_by(name, "order_item_id").alias(name)
        for name in ("seller_id", "product_id")
    ]
    return items.groupBy("order_id").agg(*first_item_cols)


def totalled_orders(orders: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Left join aggregates that have at most one row per order, then apply ``timed_orders``."""
    for aggregate in aggregates:
        orders = orders.join(aggregate, "order_id", "left")
    return timed_orders(orders)


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return every order with its item, payment and review aggregates, durations and flags.

    Each detail table is pre-aggregated to one row per order. This avoids double counting and hot
    join keys, and lets all three joins share the same partitioning.
    """
    return totalled_orders(
        orders,
        aggregate_order_items_with_distinct_counts(items),
        aggregate_order_payments(payments),
        aggregate_order_reviews(reviews),
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Add gross merchandise value (price plus freight), a free-shipping flag and freight share."""
    return items.withColumn("gmv", expr("price + freight_value")).withColumns(
        {
            "is_free_shipping": col("freight_value") == 0,
            "freight_pct": freight_share("freight_value", "gmv"),
        }
    )


def enrich_reviews(reviews: DataFrame) -> DataFrame:
    """Add the sentiment, a ``has_comment`` flag and the response time to each review."""
    return reviews.withColumns(
        {
            "review_sentiment": sentiment("review_score"),
            "has_comment": has_text("review_comment_message"),
            "response_time_hours": elapsed(
                "review_creation_date", "review_answer_timestamp", HOUR
            ),
        }
    )


def fact_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews by ``review_id``, keeping the latest answer, and enrich them.

    The selected order and score don't depend on the comment columns, so score reports prune them.
    """
    first_comment_index = REVIEW_PRECEDENCE.index("review_comment_title")
    return enrich_reviews(
        deduplicate_by_key(reviews, "review_id", REVIEW_PRECEDENCE, first_comment_index)
    )
