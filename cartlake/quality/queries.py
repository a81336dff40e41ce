"""Data quality check entry points, run against a source table directory or a refreshed lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartlake.model.columns import APPROVED, RECEIVED, SHIPPED
from cartlake.model.dimensions import get_valid_points
from cartlake.model.history import apply_order_updates
from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.quality import (
    audit,
    freshness,
    integrity,
    profiles,
    reconciliation,
    restatements,
)
from cartlake.sources.schemas import SOURCE_TABLES
from cartlake.sources.scratch import materialize

# Join and grouping keys to check for skew, mapped to their tables.
_SKEW_CHECK_KEYS = {
    "seller_id": "order_items",
    "product_id": "order_items",
    "customer_unique_id": "customers",
    "geolocation_zip_code_prefix": "geolocation",
}


def order_date_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null approval, carrier and delivery timestamps in the raw orders."""
    orders = Tables.at(spark, data_dir).shop_orders
    return profiles.count_nulls(orders, [APPROVED, SHIPPED, RECEIVED])


def order_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent raw order statuses."""
    return profiles.status_distribution(Tables.at(spark, data_dir).shop_orders)


def reviews_without_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews with no comment."""
    return profiles.comment_coverage(Tables.at(spark, data_dir).order_reviews)


def products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw products with a missing or untranslated category."""
    tables = Tables.at(spark, data_dir)
    return profiles.category_coverage(tables.products, tables.category_translation)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and approximate distinct counts for every raw column."""
    return profiles.profile_columns(Tables.at(spark, data_dir).named(SOURCE_TABLES))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among the seller, product, customer and zip code prefix keys."""
    tables = Tables.at(spark, data_dir)
    return profiles.find_heavy_hitters(
        {key: tables[name] for key, name in _SKEW_CHECK_KEYS.items()}
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, duplicate and conflicting keys in each raw table."""
    return integrity.count_key_violations(
        Tables.at(spark, data_dir).named(integrity.KEYS)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned raw rows for each foreign key that the marts rely on."""
    return integrity.count_orphans(Tables.at(spark, data_dir).named(SOURCE_TABLES))


def impossible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with invalid timestamps, including those excluded from the delivery mart."""
    return integrity.find_timestamp_violations(Tables.at(spark, data_dir).shop_orders)


def geolocation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zip code prefixes whose centroid is distorted by outlier coordinates."""
    return integrity.find_geolocation_outliers(
        get_valid_points(Tables.at(spark, data_dir).geolocation)
    )


def order_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Detect days with abnormally low or high order volume, e.g. from a missed or duplicate load."""
    return freshness.detect_volume_anomalies(
        Tables.at(spark, data_dir).shop_orders, as_of
    )


def stale_snapshot_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders and columns that differ between the daily snapshot and the change feed."""
    tables = Tables.at(spark, data_dir)
    return freshness.find_stale_orders(tables.shop_orders, tables.order_updates)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match their item prices plus freight."""
    tables = Tables.at(spark, data_dir)
    return reconciliation.find_payment_mismatches(
        tables.shop_orders, tables.order_items, tables.order_payments
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue against the marts and show the legacy formulas' totals."""
    tables = Tables.at(spark, data_dir)
    return reconciliation.reconcile_revenue(
        tables.totalled_orders,
        tables.mart_sales,
        tables.mart_seller_performance,
        tables.mart_sales_fanout,
    )


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each mart's key is unique and its control totals match the fact tables."""
    tables = Tables.at(spark, data_dir)
    return audit.compute_control_totals(tables.named(GOLD_TABLES), tables)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the change feed would add, remove or update per mart and month."""
    reported = Tables.at(spark, data_dir)
    orders = materialize(
        apply_order_updates(reported.shop_orders, reported.order_updates)
    )
    return restatements.compute_restatements(reported, orders, reported.order_updates)
