"""Integrity checks on keys, relationships, dates and coordinates. The lake enforces none of them."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    xxhash64,
)

from cartlake.functions.geo import great_circle_km
from cartlake.functions.measures import total
from cartlake.functions.text import clean_label, clean_zip
from cartlake.functions.times import HOUR, elapsed
from cartlake.model.columns import APPROVED, PURCHASED, RECEIVED, SHIPPED
from cartlake.operators.frames import aggregate_to_rows, union_by_name
from cartlake.operators.joins import join_dimension
from cartlake.operators.medians import compute_exact_medians
from cartlake.operators.sizes import materialize_if_large
from cartlake.sources.schemas import SCHEMAS, SOURCE_TABLES

OUTLIER_KM = 50

# Primary keys declared by the source, plus the key that the review fact table assumes.
KEYS = {table: SCHEMAS[table].key for table in SOURCE_TABLES if SCHEMAS[table].key} | {
    "order_reviews": ("review_id",)
}

# The (child, parent) table pairs that the marts join, grouped by join key.
RELATIONSHIPS = {
    "customer_id": [("shop_orders", "customers")],
    "order_id": [
        ("order_items", "shop_orders"),
        ("order_payments", "shop_orders"),
        ("order_reviews", "shop_orders"),
        ("shop_orders", "order_items"),
    ],
    "product_id": [("order_items", "products")],
    "seller_id": [("order_items", "sellers")],
    "product_category_name": [("products", "category_translation")],
    "zip_code_prefix": [("customers", "geolocation"), ("sellers", "geolocation")],
}

# Event ordering rules as (event, predecessor) pairs. A rule is violated if the event occurs first.
SEQUENCE_RULES = {
    "delivered_before_purchase": (RECEIVED, PURCHASED),
    "approved_before_purchase": (APPROVED, PURCHASED),
    "shipped_before_approval": (SHIPPED, APPROVED),
    "delivered_before_shipping": (RECEIVED, SHIPPED),
}


def count_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows per table in ``KEYS``."""
    return union_by_name(
        _count_table_key_violations(name, df, KEYS[name]) for name, df in tables.items()
    )


def _count_table_key_violations(
    table_name: str, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    # Compare rows by a 64-bit hash to avoid shuffling long strings. The hash skips nulls,
    # so each column's null flag is hashed too.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    key_stats = (
        df.select(*key, row_hash.alias("content"))
        .groupBy(*key)
        .agg(
            count("*").alias("copies"),
            (F.min("content") < F.max("content")).alias("differ"),
        )
    )
    key_not_null = reduce(and_, map(isnotnull, key))
    row_count = col("copies")
    return key_stats.agg(
        lit(table_name).alias("table_name"),
        total(row_count).alias("row_count"),
        total(row_count, where=~key_not_null).alias("null_key_rows"),
        count_if(key_not_null & (row_count > 1)).alias("repeated_keys"),
        total(row_count - 1, where=key_not_null).alias("surplus_rows"),
        count_if(key_not_null & col("differ")).alias("conflicting_keys"),
    )


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count child rows with a null foreign key or no matching parent, per relationship.

    No joins are used. All tables that share a join key are counted by key value in one aggregation,
    which covers every relationship on that key and is unaffected by skewed or duplicate keys.
    """
    return union_by_name(
        _count_orphans_by_key(column, pairs, tables)
        for column, pairs in RELATIONSHIPS.items()
    )


def _count_orphans_by_key(
    column: str, pairs: Sequence[tuple[str, str]], tables: Mapping[str, DataFrame]
) -> DataFrame:
    table_names = sorted({table for pair in pairs for table in pair})
    tagged_keys = union_by_name(
        tables[name].select(
            _join_key(tables[name], column).alias("link"), lit(index).alias("side")
        )
        for index, name in enumerate(table_names)
    )
    counts = tagged_keys.groupBy("link").agg(
        *[
            count_if(col("side") == index).alias(name)
            for index, name in enumerate(table_names)
        ]
    )
    return aggregate_to_rows(
        counts, [_orphan_counts_struct(child, parent) for child, parent in pairs]
    )


def _orphan_counts_struct(child: str, parent: str) -> Column:
    """Build the orphan aggregates. Expects one row per ``link`` value and a count column per table."""
    is_null = col("link").isNull()
    is_orphan = ~is_null & (col(parent) == 0) & (col(child) > 0)
    return struct(
        lit(child).alias("child_table"),
        lit(parent).alias("parent_table"),
        total(child).alias("child_rows"),
        total(child, where=is_null).alias("null_rows"),
        total(child, where=is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def _join_key(df: DataFrame, column: str) -> Column:
    if column != "zip_code_prefix":
        return col(column)
    return clean_zip(next(name for name in df.columns if name.endswith(column)))


def find_timestamp_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, with how many hours early the event occurred."""
    checks = []
    for rule, (event, predecessor) in SEQUENCE_RULES.items():
        hours_early = elapsed(event, predecessor, HOUR)
        checks.append((rule, hours_early, hours_early > 0))
    has_missing_dates = col(PURCHASED).isNull() | col(RECEIVED).isNull()
    is_delivered = clean_label("order_status") == "delivered"
    checks.append(
        (
            "delivered_without_dates",
            lit(None).cast("double"),
            is_delivered & has_missing_dates,
        )
    )

    results = [
        struct(
            lit(rule).alias("rule"),
            hours.alias("hours_early"),
            is_violated.alias("broken"),
        )
        for rule, hours, is_violated in checks
    ]
    return (
        orders.select("order_id", inline(array(*results)))
        .where("broken")
        .drop("broken")
    )


def find_geolocation_outliers(
    points: DataFrame, threshold_km: float = OUTLIER_KM
) -> DataFrame:
    """Return zip code prefixes with points more than ``threshold_km`` from their median point."""
    medians = compute_exact_medians(
        points, "zip_code_prefix", ["lat", "lng"]
    ).withColumnsRenamed({"lat": "median_lat", "lng": "median_lng"})
    return (
        join_dimension(
            points, materialize_if_large(medians), "zip_code_prefix", "inner"
        )
        .withColumn(
            "distance_km", great_circle_km("median_lat", "median_lng", "lat", "lng")
        )
        .groupBy("zip_code_prefix", "median_lat", "median_lng")
        .agg(
            count("*").alias("point_count"),
            count_if(col("distance_km") > threshold_km).alias("outlier_count"),
            F.max("distance_km").alias("max_distance_km"),
        )
        .where("outlier_count > 0")
    )
