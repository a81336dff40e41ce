"""Report entry points, run against a source table directory or a refreshed lake.

On a lake they read the stored facts and marts. On source tables they derive only what they need.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.model.tables import Tables
from cartlake.reports import (
    customers,
    lifecycle,
    logistics,
    products,
    sales,
    satisfaction,
    scorecard,
    sellers,
)
from cartlake.sources.lake import Lake


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive KPIs: GMV, revenue, payments, orders, average ticket and customers."""
    tables = Tables.at(spark, data_dir)
    return sales.overview(tables.sales_amounts, tables.customer_addresses)


def gmv_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly GMV with its growth and running total."""
    return sales.monthly_trend(Tables.at(spark, data_dir).sales_amounts)


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily orders and GMV with a 7-day moving average and a month-to-date total."""
    tables = Tables.at(spark, data_dir)
    return sales.daily_trend(tables.sales_amounts, tables.dim_calendar)


def gmv_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV, orders, average ticket and rank per customer state."""
    tables = Tables.at(spark, data_dir)
    return sales.by_state(tables.sales_amounts, tables.customer_addresses)


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales at every drill-down level of month, state and category."""
    tables = Tables.at(spark, data_dir)
    return sales.breakdown(
        tables.sales_orders,
        tables.fact_order_items,
        tables.customer_addresses,
        tables.dim_products,
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment value, share and installments per payment type and month."""
    tables = Tables.at(spark, data_dir)
    return sales.payment_mix(tables.sales_orders, tables.order_payments)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by GMV and their share of the total."""
    tables = Tables.at(spark, data_dir)
    return products.top_categories(
        tables.sales_orders, tables.fact_order_items, tables.dim_products
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    tables = Tables.at(spark, data_dir)
    return products.abc_classes(tables.sales_orders, tables.fact_order_items)


def category_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category pairs bought together, with support and lift."""
    tables = Tables.at(spark, data_dir)
    return products.basket_pairs(
        tables.sales_orders, tables.fact_order_items, tables.dim_products
    )


def logistics_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead time, promised time, delay and on-time rate by customer state and month."""
    return logistics.by_state_month(Tables.at(spark, data_dir).addressed_deliveries)


def delay_bucket_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of deliveries across the five delay buckets."""
    return logistics.delay_distribution(Tables.at(spark, data_dir).deliveries)


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 routes (seller state to customer state) with the lowest on-time rate."""
    return logistics.worst_routes(Tables.at(spark, data_dir).routed_deliveries)


def route_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promised lead time each route needs to reach a 90% on-time rate."""
    return logistics.route_promises(Tables.at(spark, data_dir).routed_deliveries)


def lead_time_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's lead time into approval, seller handling and transit."""
    return logistics.stages_by_month(Tables.at(spark, data_dir).deliveries)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight, lead time and on-time rate by distance band."""
    return logistics.by_distance(Tables.at(spark, data_dir).mart_delivery)


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 lead time per customer state."""
    return logistics.lead_time_percentiles(
        Tables.at(spark, data_dir).addressed_deliveries
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders for each day."""
    tables = Tables.at(spark, data_dir)
    return lifecycle.backlog(tables.sales_orders, tables.dim_calendar)


def delivery_arrival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Kaplan-Meier delivery curves per purchase month, accounting for open orders."""
    return lifecycle.arrival_curves(Tables.at(spark, data_dir).sales_orders)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency and average elapsed time of each status transition in the change feed."""
    tables = Tables.at(spark, data_dir)
    return lifecycle.status_transitions(
        tables.order_status_history, tables.order_updates
    )


def nps_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net promoter score (NPS) and its breakdown, per month and overall."""
    return satisfaction.nps_by_month(Tables.at(spark, data_dir).order_ratings)


def score_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average review score, sentiment breakdown and NPS per product category."""
    return satisfaction.by_category(Tables.at(spark, data_dir).category_ratings)


def score_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, score, comment rate, response time and on-time performance per sentiment."""
    return satisfaction.by_sentiment(Tables.at(spark, data_dir).order_ratings)


def score_delay_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delivery delay with review score, per customer state and overall."""
    return satisfaction.delay_correlation(Tables.at(spark, data_dir).addressed_ratings)


def seller_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of seller-months and revenue across the four tiers."""
    return sellers.tier_distribution(Tables.at(spark, data_dir).seller_months)


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 and bottom 10 sellers by review score."""
    return sellers.ranking(Tables.at(spark, data_dir).seller_months)


def seller_month_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly NPS, tier and revenue."""
    tables = Tables.at(spark, data_dir)
    return sellers.with_nps(tables.seller_months, tables.seller_ratings)


def seller_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month seller tier transitions, including transitions to inactive."""
    return sellers.tier_transitions(Tables.at(spark, data_dir).seller_months)


def seller_dispatch_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's dispatch SLA breaches and whether late deliveries follow."""
    tables = Tables.at(spark, data_dir)
    return sellers.dispatch_sla(tables.fact_order_items, tables.timed_orders)


def category_seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure seller revenue concentration per category."""
    tables = Tables.at(spark, data_dir)
    return sellers.concentration(
        tables.sales_orders, tables.fact_order_items, tables.dim_products
    )


def monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per month of sales, on-time delivery, satisfaction and seller health metrics."""
    tables = Tables.at(spark, data_dir)
    return scorecard.monthly_scorecard(
        tables.dim_calendar,
        tables.sales_gmv,
        tables.deliveries,
        tables.order_ratings,
        tables.seller_months,
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase cohort."""
    return customers.cohort_retention(Tables.at(spark, data_dir).person_orders)


def repurchase_by_first_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 180-day repurchase rate by the delay bucket of each customer's first order."""
    return customers.repurchase_by_delay(Tables.at(spark, data_dir).person_orders)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5 by quintile."""
    tables = Tables.at(spark, data_dir)
    return customers.rfm_scores(tables.person_orders, tables.fact_order_items)


def approx_unique_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by month and state, storing sketches in the lake at ``lake_dir``."""
    sketch_layer = Lake.at(spark, lake_dir).layer("sketches")
    sketches = customers.buyer_sketches(Tables.at(spark, data_dir).person_orders)
    sketch_layer.replace("buyers", sketch_layer.stamped(sketches))
    return customers.estimate_unique_buyers(sketch_layer.read_registered("buyers"))
