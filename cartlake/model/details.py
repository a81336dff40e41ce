"""Filters that restrict the model to a subset of orders for incremental processing."""

from pyspark.sql import DataFrame

from cartlake.model.tables import Tables
from cartlake.operators.joins import semi_join, prefilter_by_keys
from cartlake.operators.sizes import materialize_if_large

# Marts where each row depends on a single order. In the others, each row depends on a single month.
PER_ORDER_MARTS = ("mart_delivery", "mart_satisfaction")


def get_changed_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders listed in ``changes``, plus those with a null id, which can't be matched."""
    matched_orders = semi_join(orders, changes, "order_id")
    return materialize_if_large(
        matched_orders.unionByName(orders.where("order_id IS NULL"))
    )


def prefilter_order_details(
    tables: Tables, orders: DataFrame, *table_names: str
) -> dict[str, DataFrame]:
    """Prefilter tables by the keys in ``orders`` to reduce shuffling. Extra rows may remain."""

    def prefilter(df: DataFrame) -> DataFrame:
        join_key = "order_id" if "order_id" in df.columns else "customer_id"
        return prefilter_by_keys(df, orders, join_key)

    return {name: prefilter(tables[name]) for name in table_names}
