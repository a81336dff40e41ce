"""Seller reports. ``seller_months`` is the seller mart, with or without the sellers' addresses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from cartlake.functions.measures import money_total, rate, safe_divide, share
from cartlake.functions.times import HOUR, elapsed, month_index
from cartlake.model.columns import MONTH, SHIPPED
from cartlake.model.enrich import join_order_items, with_category
from cartlake.operators.frames import get_top_n_per_group
from cartlake.reports.satisfaction import net_promoter_score

# Scores that are equal after rounding to this many decimals tie in the ranking.
_RANKING_DECIMALS = 6


def _drop_null_keys(seller_months: DataFrame) -> DataFrame:
    return seller_months.dropna(subset=["seller_id", MONTH])


def tier_distribution(seller_months: DataFrame) -> DataFrame:
    """Compute the distribution of seller-months, sellers and revenue across tiers."""
    measures = {
        "sellers": count_distinct("seller_id"),
        "total_revenue": money_total("total_revenue"),
        "avg_on_time_rate": avg("on_time_rate"),
        "avg_review_score": avg("avg_review_score"),
    }
    tier_stats = seller_months.groupBy("seller_tier").agg(
        count("*").alias("seller_months"),
        *[expr.alias(name) for name, expr in measures.items()]
    )
    return tier_stats.select(
        "seller_tier", "seller_months", share("seller_months").alias("share"), *measures
    )


def ranking(seller_months: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's best and worst rated sellers, breaking ties by most orders, then revenue."""
    score = F.round("avg_review_score", _RANKING_DECIMALS)
    candidates = (
        _drop_null_keys(seller_months)
        .where("avg_review_score IS NOT NULL")
        .withColumn("side", explode(lit(["best", "worst"])))
    )
    return get_top_n_per_group(
        candidates,
        [MONTH, "side"],
        top_n,
        when(col("side") == "best", -score).otherwise(score),
        desc("total_orders"),
        desc_nulls_last("total_revenue"),
        "seller_id",
    ).select(
        MONTH,
        "side",
        "position",
        "seller_id",
        "avg_review_score",
        "on_time_rate",
        "total_orders",
        "total_revenue",
        "seller_tier",
    )


def with_nps(seller_months: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add NPS to each seller-month, attributing each review to its main seller."""
    seller_nps = reviews.groupBy(col("main_seller_id").alias("seller_id"), MONTH).agg(
        count("*").alias("reviews"),
        count_if(col("nps_category") == "detractor").alias("detractors"),
        net_promoter_score(),
    )
    return (
        _drop_null_keys(seller_months)
        .select("seller_id", MONTH, "seller_tier", "total_orders", "total_revenue")
        .join(seller_nps, ["seller_id", MONTH], "left")
        .fillna(0, ["reviews", "detractors"])
    )


def tier_transitions(seller_months: DataFrame) -> DataFrame:
    """Count month-to-month tier transitions; a following month without sales is "inactive"."""
    seller_window = Window.partitionBy("seller_id").orderBy("month_no")
    is_retained = lead("month_no").over(seller_window) == col("month_no") + 1
    to_tier = when(is_retained, lead("seller_tier").over(seller_window)).otherwise(
        "inactive"
    )
    return (
        _drop_null_keys(seller_months)
        .withColumn("month_no", month_index(MONTH))
        .select(
            "month_no", col("seller_tier").alias("from_tier"), to_tier.alias("to_tier")
        )
        .groupBy("month_no", "from_tier", "to_tier")
        .agg(count("*").alias("moves"))
        .withColumn("latest_month_no", F.max("month_no").over(Window.partitionBy()))
        .where("month_no < latest_month_no")
        .groupBy("from_tier", "to_tier")
        .agg(F.sum("moves").alias("moves"))
        .withColumn("share", share("moves", "from_tier"))
    )


def dispatch_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each seller's shipments that were dispatched late, delivered late, or both.

    A shipment is a seller's part of an order, due by the earliest deadline of its items.
    """
    valid_items = items.dropna(subset=["seller_id", "shipping_limit_date"])
    shipments = (
        join_order_items(orders.dropna(subset=SHIPPED), valid_items)
        .groupBy("order_id", "seller_id", SHIPPED, "is_on_time")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    hours_late = elapsed("deadline", SHIPPED, HOUR)
    late_dispatch = hours_late > 0
    late_delivery = ~col("is_on_time")
    return shipments.groupBy("seller_id").agg(
        count("*").alias("shipments"),
        count_if(late_dispatch).alias("late_dispatches"),
        rate(late_dispatch).alias("late_dispatch_rate"),
        avg(when(late_dispatch, hours_late)).alias("avg_hours_late"),
        count_if(late_delivery).alias("late_deliveries"),
        count_if(late_dispatch & late_delivery).alias("late_both"),
    )


def concentration(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute revenue concentration per category, over the sellers with revenue in ``orders``.

    ``effective_sellers`` is the inverse Herfindahl index: the number of equally sized sellers with
    the same concentration. It needs only two sums, so a category's sellers are never collected.
    """
    per_seller = (
        with_category(join_order_items(orders, items), products, keys_from=items)
        .dropna(subset=["category", "seller_id"])
        .groupBy("category", "seller_id")
        .agg(F.sum("price").alias("revenue"))
        .where("revenue > 0")
    )
    revenue = col("revenue")
    return per_seller.groupBy("category").agg(
        count("*").alias("sellers"),
        money_total(revenue).alias("total_revenue"),
        min_by("seller_id", struct(-revenue, "seller_id")).alias("top_seller_id"),
        safe_divide(F.max(revenue), F.sum(revenue)).alias("top_seller_share"),
        (F.sum(revenue) ** 2 / F.sum(revenue**2)).alias("effective_sellers"),
    )
