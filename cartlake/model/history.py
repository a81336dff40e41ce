"""Change history that a daily reload would lose: order versions, statuses and addresses."""

from pyspark.sql import DataFrame

from cartlake.functions.text import clean_label
from cartlake.model.columns import PERSON, PURCHASED
from cartlake.model.enrich import person_orders
from cartlake.operators.frames import deduplicate_by_key
from cartlake.operators.periods import build_validity_periods
from cartlake.operators.sizes import materialize_if_large

# Order versions are sequenced by update time, regardless of arrival order.
VERSION_ORDER = ("updated_at", "update_id")


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order in the change feed."""
    return deduplicate_by_key(updates, "order_id", VERSION_ORDER)


def apply_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest version of each changed or new order into ``orders``."""
    latest_versions = get_latest_versions(updates).select(orders.columns)
    return orders.join(latest_versions, "order_id", "anti").unionByName(latest_versions)


def build_status_history(updates: DataFrame) -> DataFrame:
    """Return one row per order and contiguous status period, ignoring duplicate versions."""
    status = clean_label("order_status").alias("order_status")
    versions = updates.select("order_id", *VERSION_ORDER, status).distinct()
    return build_validity_periods(
        versions, "order_id", "order_status", VERSION_ORDER, keys_from=updates
    )


def build_address_history(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per unique customer and contiguous period of orders to one zip code prefix.

    Addresses have no timestamp, so validity periods are derived from purchase timestamps.
    """
    zip_col = "customer_zip_code_prefix"
    sort_cols = (PURCHASED, "order_id")
    customer_orders = person_orders(orders.dropna(subset=PURCHASED), addresses)
    versions = materialize_if_large(customer_orders.select(PERSON, zip_col, *sort_cols))
    periods = build_validity_periods(versions, PERSON, zip_col, sort_cols)
    return periods.withColumnRenamed("version_count", "total_orders")
