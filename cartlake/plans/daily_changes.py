"""Incremental daily run that propagates order changes through the lake by month partition."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from cartlake.functions.times import year_month
from cartlake.model.columns import MONTH, PURCHASED
from cartlake.model.details import (
    PER_ORDER_MARTS,
    get_changed_orders,
    prefilter_order_details,
)
from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.operators.joins import semi_join, anti_join
from cartlake.plans.incremental import CurrentOrders
from cartlake.plans.layers import new_batch_id, with_control_columns
from cartlake.plans.outcomes import store_each
from cartlake.sources.lake import Lake, Layer
from cartlake.sources.partitioned import PartitionedTable, Partitions, in_partitions

# The silver tables that depend on the orders.
ORDER_FACTS = ("fact_orders", "sales_amounts")

_BRONZE_MONTH = "_bronze_month"


def apply_changes(
    lake: Lake, updates: DataFrame, cut_off: datetime | None = None
) -> list[str | None]:
    """Apply changes extracted up to ``cut_off`` to a refreshed lake and return the rebuilt months.

    Updates the bronze orders, then the order facts, then the marts; other months are untouched.
    The high-water mark advances last, so the next run completes an interrupted one. Tables not yet
    partitioned by month are converted, and a full refresh restarts the feed from its own snapshot.
    """
    lake = replace(lake, partition_by=MONTH)
    # A full refresh replaces the bronze orders folder, including these versions and their mark.
    orders = CurrentOrders(lake.spark, f"{lake.bronze.path('shop_orders')}/_versions")
    if orders.mark.read() is None:
        snapshot = lake.bronze.read_stored("shop_orders")
        _get_partitioned_bronze(lake).replace(
            "shop_orders", _add_bronze_month(snapshot)
        )
        orders.start_from(lake.bronze.read("shop_orders"))
    return orders.merge(updates, cut_off, partial(_rebuild, lake))


def _get_partitioned_bronze(lake: Lake) -> Layer:
    return lake.layer("bronze", _BRONZE_MONTH)


def _add_bronze_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(_BRONZE_MONTH, year_month(PURCHASED))


def _rebuild(
    lake: Lake, months: Partitions, orders: DataFrame, changes: DataFrame
) -> None:
    """Overwrite ``months`` in all three layers, given the current ``orders`` in those months.

    Rows derived from a single order are recomputed only if it changed; otherwise they are copied.
    """
    bronze_orders = _add_bronze_month(
        with_control_columns(orders, "shop_orders", new_batch_id())
    )
    _get_partitioned_bronze(lake).replace_partitions(
        "shop_orders", months, bronze_orders, rebalance=False
    )
    changed_orders = get_changed_orders(orders, changes)

    def merge_changes(layer: Layer, tables: Tables, name: str) -> int:
        target = layer.partitioned(name)
        if name == "mart_satisfaction":
            partitions = _include_orphan_review_partition(
                target, months, changed_orders
            )
            existing = target.read(partitions)
        else:
            partitions = months
            existing = target.read(months).where("order_id IS NOT NULL")
        recomputed = target.in_even_files(layer.stamped(tables[name]))
        merged = anti_join(existing, changed_orders, "order_id").unionByName(
            recomputed.select(existing.columns)
        )
        return layer.replace_partitions(name, partitions, merged, rebalance=False)

    raw = Tables.from_raw(lake.bronze)
    details = prefilter_order_details(
        raw, changed_orders, "order_items", "order_payments", "order_reviews"
    )
    raw = raw.with_tables(shop_orders=changed_orders, **details)
    store_each(lake.silver, ORDER_FACTS, partial(merge_changes, lake.silver, raw))

    silver = Tables.from_silver(lake.silver)
    detail_names = ("fact_order_items", "customer_addresses")
    facts = silver.fact_orders.where(in_partitions(MONTH, months))
    affected_month_tables = silver.with_tables(
        fact_orders=facts,
        **prefilter_order_details(silver, orders, "fact_reviews", *detail_names),
    )
    changed_order_tables = silver.with_tables(
        fact_orders=get_changed_orders(facts, changed_orders),
        fact_reviews=semi_join(silver.fact_reviews, changed_orders, "order_id"),
        **prefilter_order_details(silver, changed_orders, *detail_names),
    )

    def write_mart(name: str) -> int:
        if name in PER_ORDER_MARTS:
            return merge_changes(lake.gold, changed_order_tables, name)
        return lake.gold.replace_partitions(
            name, months, lake.gold.stamped(affected_month_tables[name])
        )

    store_each(lake.gold, GOLD_TABLES, write_mart)


def _include_orphan_review_partition(
    reviews: PartitionedTable, months: Partitions, orders: DataFrame
) -> Partitions:
    """Add the null partition to ``months`` if any of its orphan reviews now match an order."""
    if None in months or semi_join(reviews.read([None]), orders, "order_id").isEmpty():
        return months
    return {*months, None}
