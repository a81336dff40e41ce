"""Sales mart: sales metrics by month, location, category and order status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_distinct, lit

from cartlake.functions.measures import (
    MONEY,
    freight_share,
    safe_divide,
    weighted_mean,
    weighted_sum,
)
from cartlake.model.columns import CATEGORY, MONTH
from cartlake.model.enrich import aggregate_by_order_category, with_customer
from cartlake.model.facts import sales_orders

KEY = (MONTH, "customer_state", "customer_city", CATEGORY, "order_status")


def mart_sales(
    orders: DataFrame, items: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by month, customer state and city, category and status.

    Each item is counted once, and each order once per category it contains. Orders without items
    are kept with a null category.
    """
    return _aggregate_sales(
        _build_order_categories(orders, items, addresses, products),
        units=F.sum("units"),
        revenue=F.sum("revenue"),
        freight=F.sum("freight"),
        gmv=F.sum("gmv"),
        ticket=safe_divide(F.sum("revenue"), count("*")),
        units_per_order=safe_divide(F.sum("units"), count("*")),
        installments=avg("max_installments"),
    )


def mart_sales_fanout(
    orders: DataFrame, items: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Build the sales mart with the legacy formulas, which count order totals once per item.

    This overstates revenue and uses payments as GMV; it exists to reconcile previously published
    figures. Totals are weighted by item count, so the fan-out is never materialized.
    """
    fanout_factor = coalesce("units", lit(1))
    return _aggregate_sales(
        _build_order_categories(orders, items, addresses, products),
        units=weighted_sum("total_items", fanout_factor),
        revenue=weighted_sum("total_price", fanout_factor),
        freight=weighted_sum("total_freight", fanout_factor),
        gmv=weighted_sum("total_payment_value", fanout_factor),
        ticket=weighted_mean("total_price", fanout_factor),
        units_per_order=weighted_mean("total_items", fanout_factor),
        installments=weighted_mean("max_installments", fanout_factor),
    )


def _build_order_categories(
    orders: DataFrame, items: DataFrame, addresses: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per sales order and category, with order and customer columns."""
    category_totals = aggregate_by_order_category(items, products).withColumnRenamed(
        "category", CATEGORY
    )
    order_categories = sales_orders(orders).join(category_totals, "order_id", "left")
    return with_customer(order_categories, addresses, keys_from=orders)


def _aggregate_sales(
    order_categories: DataFrame,
    *,
    units: Column,
    revenue: Column,
    freight: Column,
    gmv: Column,
    ticket: Column,
    units_per_order: Column,
    installments: Column,
) -> DataFrame:
    totals = order_categories.groupBy(*KEY).agg(
        count("*").alias("total_orders"),
        units.alias("total_items_sold"),
        revenue.cast(MONEY).alias("total_revenue"),
        freight.cast(MONEY).alias("total_freight_revenue"),
        gmv.cast(MONEY).alias("total_gmv"),
        ticket.alias("avg_ticket"),
        units_per_order.alias("avg_items_per_order"),
        installments.alias("avg_installments"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    return totals.withColumns(
        {
            "revenue_per_order": safe_divide("total_revenue", "total_orders"),
            "freight_pct_revenue": freight_share("total_freight_revenue", "total_gmv"),
        }
    )
