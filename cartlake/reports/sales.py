"""Sales reports.

``orders`` holds the sales orders, ``order_totals`` adds their sums, and ``items`` is the item fact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    row_number,
    to_date,
    when,
    zeroifnull,
)

from cartlake.functions.measures import (
    MONEY,
    money_total,
    safe_divide,
    share,
    sum_columns,
    total,
)
from cartlake.functions.text import clean_label
from cartlake.functions.times import month_index
from cartlake.model.columns import MONTH, PERSON, PURCHASED
from cartlake.model.enrich import aggregate_by_order_category, with_customer
from cartlake.operators.cubes import aggregate_cube
from cartlake.operators.skew import repartition_unless_skewed


def overview(order_totals: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute the top-level KPIs: orders, revenue, freight, GMV, payments, ticket and customers.

    Pre-aggregating by customer gives the distinct customer count and avoids hot keys in the join.
    """
    per_customer = order_totals.groupBy("customer_id").agg(
        count("*").alias("orders"),
        *sum_columns("revenue", "freight", "gmv", "total_payment_value"),
    )
    return per_customer.join(addresses, "customer_id", "left").agg(
        total("orders").alias("total_orders"),
        money_total("revenue").alias("total_revenue"),
        money_total("freight").alias("total_freight"),
        money_total("gmv").alias("total_gmv"),
        money_total("total_payment_value").alias("total_payment_value"),
        safe_divide(money_total("revenue"), F.sum("orders")).alias("avg_ticket"),
        count("customer_id").alias("unique_customers"),
        count_distinct(PERSON).alias("unique_persons"),
    )


def monthly_trend(order_totals: DataFrame) -> DataFrame:
    """Compute monthly GMV, its growth over the previous calendar month and its running total."""
    monthly_totals = (
        order_totals.dropna(subset=MONTH)
        .groupBy(MONTH)
        .agg(count("*").alias("total_orders"), money_total("gmv").alias("total_gmv"))
    )
    window = Window.orderBy(month_index(MONTH))
    gmv = col("total_gmv")
    previous_gmv = col("previous_gmv")
    monthly_totals = monthly_totals.withColumn(
        "previous_gmv", F.max(gmv).over(window.rangeBetween(-1, -1))
    )
    return monthly_totals.withColumns(
        {
            "growth": when(
                previous_gmv > 0, safe_divide(gmv - previous_gmv, previous_gmv)
            ),
            "cumulative_gmv": F.sum(gmv).over(window).cast(MONEY),
        }
    )


def daily_trend(order_totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute orders and GMV per calendar day, with a 7-day moving average and month-to-date GMV."""
    daily_totals = order_totals.groupBy(to_date(PURCHASED).alias("date_reference")).agg(
        count("*").alias("total_orders"), money_total("gmv").alias("total_gmv")
    )
    window_7d = Window.orderBy("date_reference").rowsBetween(-6, 0)
    window_mtd = Window.partitionBy(MONTH).orderBy("date_reference")
    return (
        calendar.join(daily_totals, "date_reference", "left")
        .fillna(0, ["total_orders", "total_gmv"])
        .select(
            *daily_totals.columns,
            safe_divide(
                F.sum("total_gmv").over(window_7d), count("*").over(window_7d)
            ).alias("gmv_7d_avg"),
            F.sum("total_gmv").over(window_mtd).cast(MONEY).alias("gmv_month_to_date"),
        )
    )


def by_state(order_totals: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute orders, GMV, revenue, average ticket, GMV share and GMV rank per customer state."""
    state_totals = (
        with_customer(order_totals, addresses)
        .groupBy("customer_state")
        .agg(
            count("*").alias("total_orders"),
            money_total("gmv").alias("total_gmv"),
            money_total("revenue").alias("total_revenue"),
        )
    )
    return state_totals.withColumns(
        {
            "avg_ticket": safe_divide("total_revenue", "total_orders"),
            "gmv_share": share("total_gmv"),
            "gmv_rank": rank().over(Window.orderBy(desc("total_gmv"))),
        }
    )


def breakdown(
    orders: DataFrame, items: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a sales cube over month, state and category, with exact distinct counts.

    An order has one month and one state but can span categories, so only one of its category rows
    is flagged for counting.
    """
    is_first_row = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    flagged = aggregate_by_order_category(items, products).withColumns(
        {"entries": lit(1), "orders": is_first_row.cast("int")}
    )
    enriched = with_customer(
        flagged.join(orders, "order_id"), addresses, keys_from=orders
    )
    dimensions = {
        "by_month": MONTH,
        "by_state": "customer_state",
        "by_category": "category",
    }
    measures = ("entries", "orders", "units", "revenue", "gmv")

    total_orders = when(col("by_category"), col("entries")).otherwise(col("orders"))
    return aggregate_cube(enriched, dimensions, measures, counted=PERSON).select(
        *dimensions,
        *dimensions.values(),
        col("units").alias("total_items"),
        total_orders.alias("total_orders"),
        col("distinct_count").alias("unique_persons"),
        zeroifnull("revenue").cast(MONEY).alias("total_revenue"),
        zeroifnull("gmv").cast(MONEY).alias("total_gmv"),
        safe_divide(zeroifnull("revenue"), total_orders).alias("avg_ticket"),
    )


def payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute payments, orders, value, monthly share and installments by month and payment type."""
    per_order = (
        repartition_unless_skewed(payments, "order_id")
        .groupBy("order_id", clean_label("payment_type").alias("payment_type"))
        .agg(
            count("*").alias("payments"),
            F.sum("payment_value").alias("value"),
            F.sum("payment_installments").alias("installments"),
            count("payment_installments").alias("plans"),
        )
    )
    return (
        per_order.join(orders, "order_id")
        .groupBy(MONTH, "payment_type")
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("total_orders"),
            money_total("value").alias("total_value"),
            safe_divide(F.sum("installments"), F.sum("plans")).alias(
                "avg_installments"
            ),
        )
        .select(
            MONTH,
            "payment_type",
            "payments",
            "total_orders",
            "total_value",
            share("total_value", MONTH).alias("value_share"),
            "avg_installments",
        )
    )
