"""Entry points that build a single dimension, fact or mart from a directory of source tables.

Lake tables are also written with audit metadata and registered, then read back and returned without
that metadata. If ``lake_dir`` is omitted, they are written to a new lake in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.sources.lake import Lake


def dim_customers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension: one cleaned row per unique customer, flagging repeat buyers."""
    return _write_and_read_table("dim_customers", spark, source_dir, lake_dir)


def dim_sellers(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the seller dimension: one row per seller with a cleaned address."""
    return _write_and_read_table("dim_sellers", spark, source_dir, lake_dir)


def dim_products(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the product dimension: English category, volume, and 0 for missing measures."""
    return _write_and_read_table("dim_products", spark, source_dir, lake_dir)


def dim_geolocation(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the geolocation dimension: one centroid per zip code prefix and state."""
    return _write_and_read_table("dim_geolocation", spark, source_dir, lake_dir)


def fact_orders(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the order fact table: totals, lead times, delay and date validity of every order."""
    return _write_and_read_table("fact_orders", spark, source_dir, lake_dir)


def fact_order_items(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the order item fact table: GMV and freight share of every unit sold."""
    return _write_and_read_table("fact_order_items", spark, source_dir, lake_dir)


def fact_reviews(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the review fact table: the latest answer per review, its sentiment and response time."""
    return _write_and_read_table("fact_reviews", spark, source_dir, lake_dir)


def order_status_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each order's status history, which daily reloads would otherwise lose."""
    return _write_and_read_table("order_status_history", spark, source_dir, lake_dir)


def customer_address_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write each customer's delivery address history; the dimension keeps only one address."""
    return _write_and_read_table(
        "customer_address_history", spark, source_dir, lake_dir
    )


def mart_sales(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the sales mart: metrics by month, customer state and city, category and status."""
    return _write_and_read_table("mart_sales", spark, source_dir, lake_dir)


def mart_delivery(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the delivery mart: each delivered order with lead times, locations and route."""
    return _write_and_read_table("mart_delivery", spark, source_dir, lake_dir)


def mart_satisfaction(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the satisfaction mart: each review with its order details and NPS category."""
    return _write_and_read_table("mart_satisfaction", spark, source_dir, lake_dir)


def mart_seller_performance(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the seller mart: revenue, rating, on-time rate and tier per seller and month."""
    return _write_and_read_table("mart_seller_performance", spark, source_dir, lake_dir)


def mart_sales_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales mart with the legacy formulas, to reconcile previously published figures."""
    return Tables.from_folder(spark, source_dir).mart_sales_fanout


def mart_seller_performance_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the seller mart with the legacy formulas, to reconcile previously published figures."""
    return Tables.from_folder(spark, source_dir).mart_seller_performance_fanout


def zip_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exactly one point per zip code prefix, with the number of states the prefix spans."""
    return Tables.from_folder(spark, source_dir).zip_points


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily calendar dimension spanning all purchase dates."""
    return Tables.from_folder(spark, source_dir).dim_calendar


def product_median_imputation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products with missing weights and sizes imputed from the category median."""
    return Tables.from_folder(spark, source_dir).product_median_imputation


def _write_and_read_table(
    name: str, spark: SparkSession, source_dir: str, lake_dir: str | None
) -> DataFrame:
    lake = Lake.at(spark, lake_dir)
    layer = lake.gold if name in GOLD_TABLES else lake.silver
    df = Tables.from_folder(spark, source_dir)[name]
    layer.replace(name, layer.stamped(df))
    return layer.read_registered(name).select(df.columns)
