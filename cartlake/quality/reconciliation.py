"""Financial reconciliation of items against payments, and of raw tables against marts."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, zeroifnull

from cartlake.functions.measures import MONEY, money_total
from cartlake.model.columns import MONTH
from cartlake.model.facts import SALES_STATUSES
from cartlake.operators.frames import union_by_name

TOLERANCE = Decimal("0.01")


def find_payment_mismatches(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders with no items, no payments, or mismatched billed and paid totals.

    Null amounts count as 0, so a total is null only if the order has no rows in that table.
    """
    item_amount = zeroifnull("price") + zeroifnull("freight_value")
    billed_totals = items.groupBy("order_id").agg(
        money_total(item_amount).alias("billed")
    )
    paid_totals = payments.groupBy("order_id").agg(
        money_total("payment_value").alias("paid")
    )

    billed, paid = col("billed"), col("paid")
    difference = (paid - billed).cast(MONEY)
    finding = (
        when(billed.isNull() & paid.isNull(), "no_items_or_payments")
        .when(billed.isNull(), "no_items")
        .when(paid.isNull(), "no_payments")
        .when(difference > TOLERANCE, "overpaid")
        .when(difference < -TOLERANCE, "underpaid")
    )
    return (
        orders.select("order_id")
        .join(billed_totals, "order_id", "left")
        .join(paid_totals, "order_id", "left")
        .withColumns({"difference": difference, "finding": finding})
        .where("finding IS NOT NULL")
    )


def reconcile_revenue(
    orders: DataFrame,
    sales_mart: DataFrame,
    seller_mart: DataFrame,
    fanout_mart: DataFrame,
) -> DataFrame:
    """Compare monthly item revenue with the revenue reported by each mart.

    A month is balanced if the sales mart's revenue exactly equals the raw revenue that passes its
    status filter. ``orders`` must include the order fact's totals.
    """
    is_sale = col("order_status").isin(*SALES_STATUSES)
    raw_revenue = orders.select(
        MONTH,
        col("total_price").alias("raw_revenue"),
        when(is_sale, None).otherwise(col("total_price")).alias("excluded_revenue"),
    )
    marts = {
        "sales_mart_revenue": sales_mart,
        "seller_mart_revenue": seller_mart,
        "fanout_revenue": fanout_mart,
    }
    mart_revenues = [
        mart.select(MONTH, col("total_revenue").alias(name))
        for name, mart in marts.items()
    ]
    amounts = union_by_name([raw_revenue, *mart_revenues])
    accounted_revenue = col("excluded_revenue") + col("sales_mart_revenue")
    return (
        amounts.groupBy(MONTH)
        .agg(
            *[
                money_total(name).alias(name)
                for name in amounts.columns
                if name != MONTH
            ]
        )
        .withColumn("is_balanced", col("raw_revenue") == accounted_revenue)
    )
