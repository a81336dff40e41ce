"""Detect restatements: changes to reported figures that are hidden when a rebuild overwrites marts."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct

from cartlake.functions.measures import total
from cartlake.functions.times import year_month
from cartlake.model.columns import MONTH, PURCHASED
from cartlake.model.details import (
    PER_ORDER_MARTS,
    get_changed_orders,
    prefilter_order_details,
)
from cartlake.model.tables import (
    GOLD_TABLES,
    MART_KEYS,
    SILVER_HELPERS,
    SILVER_TABLES,
    Tables,
)
from cartlake.operators.frames import union_by_name
from cartlake.operators.sizes import materialize_if_large
from cartlake.sources.partitioned import in_partitions
from cartlake.sources.schemas import SOURCE_TABLES

# Allows for floating-point error in averages when the same rows are summed in a different order.
TOLERANCE = 1e-8


def restated_rows(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the before, after, added, removed and changed row counts per mart and month.

    Rows are joined on the mart key and month, so a row whose month changes counts as removed from
    the old month and added to the new one.
    """
    return union_by_name(_diff_mart(name, before[name], after[name]) for name in before)


def compute_restatements(
    reported: Tables, orders: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute ``restated_rows`` for all marts with ``orders`` replacing the reported orders.

    The two versions must differ only in the orders listed in ``changes``. Rows those orders cannot
    affect are identical in both versions, so they are counted but not diffed. Any row of a stored
    table may be stale, so a lake gets a full diff.
    """
    if any(map(reported.is_stored, SILVER_TABLES + SILVER_HELPERS + GOLD_TABLES)):
        rebuilt = Tables(reported.named(SOURCE_TABLES)).with_tables(shop_orders=orders)
        return restated_rows(reported.named(GOLD_TABLES), rebuilt.named(GOLD_TABLES))

    reviews = reported.fact_reviews.drop(
        "review_comment_title", "review_comment_message"
    )
    shared_tables = reported.with_tables(
        fact_reviews=materialize_if_large(reviews),
        **{
            name: materialize_if_large(reported[name])
            for name in ("dim_products", "zip_points")
        },
    )
    versions = (reported.shop_orders, orders)
    changed_orders = [get_changed_orders(version, changes) for version in versions]
    months = [
        row[0]
        for row in union_by_name(changed_orders)
        .select(year_month(PURCHASED))
        .distinct()
        .collect()
    ]
    affected_month_orders = [
        version.withColumn(MONTH, year_month(PURCHASED)).where(
            in_partitions(MONTH, months)
        )
        for version in versions
    ]
    per_month_marts = [name for name in GOLD_TABLES if name not in PER_ORDER_MARTS]
    diffs = [
        restated_rows(
            *_build_marts_per_version(shared_tables, changed_orders, PER_ORDER_MARTS)
        ),
        restated_rows(
            *_build_marts_per_version(
                shared_tables, affected_month_orders, per_month_marts
            )
        ),
    ]
    return _add_full_row_counts(union_by_name(diffs), shared_tables.named(GOLD_TABLES))


def _build_marts_per_version(
    tables: Tables, versions: Sequence[DataFrame], mart_names: Sequence[str]
) -> list[dict[str, DataFrame]]:
    """Build the marts for each version of an order subset, sharing detail tables to reuse shuffles.

    Reviews of orders outside the subset are orphaned in every version, so they produce no diff.
    """
    detail_names = ("order_items", "order_payments", "fact_reviews", "customers")
    details = prefilter_order_details(tables, union_by_name(versions), *detail_names)
    return [
        tables.with_tables(shop_orders=orders, **details).named(mart_names)
        for orders in versions
    ]


def _add_full_row_counts(
    diffs: DataFrame, before: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the before and after counts of a partial ``restated_rows`` with full mart counts."""
    row_counts = [
        df.groupBy(lit(mart_name).alias("mart_name"), MONTH).agg(
            count("*").alias("rows_before")
        )
        for mart_name, df in before.items()
    ]
    return (
        union_by_name([diffs.drop("rows_before", "rows_after"), *row_counts])
        .groupBy("mart_name", MONTH)
        .agg(
            total("rows_before").alias("rows_before"),
            (total("rows_before") + total(expr("rows_added - rows_removed"))).alias(
                "rows_after"
            ),
            *[
                total(name).alias(name)
                for name in ("rows_added", "rows_removed", "rows_changed")
            ],
        )
        .where("rows_before > 0 OR rows_after > 0")
    )


def _diff_mart(mart_name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    key_columns = list(dict.fromkeys([*MART_KEYS[mart_name], MONTH]))
    value_dtypes = {
        name: dtype for name, dtype in before.dtypes if name not in key_columns
    }
    old, new = (
        df.select(struct(*key_columns).alias("key"), struct(*value_dtypes).alias(side))
        for side, df in (("old", before), ("new", after))
    )
    in_old = col("old").isNotNull()
    in_new = col("new").isNotNull()
    is_unchanged = reduce(
        and_, [_values_match(name, dtype) for name, dtype in value_dtypes.items()]
    )
    return (
        old.join(new, "key", "full")
        .groupBy(lit(mart_name).alias("mart_name"), f"key.{MONTH}")
        .agg(
            count_if(in_old).alias("rows_before"),
            count_if(in_new).alias("rows_after"),
            count_if(~in_old).alias("rows_added"),
            count_if(~in_new).alias("rows_removed"),
            count_if(in_old & in_new & ~is_unchanged).alias("rows_changed"),
        )
    )


def _values_match(name: str, kind: str) -> Column:
    old = col(f"old.{name}")
    new = col(f"new.{name}")
    if kind != "double":
        return old.eqNullSafe(new)
    return old.eqNullSafe(new) | (F.abs(old - new) <= TOLERANCE).eqNullSafe(True)
