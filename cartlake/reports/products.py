"""Product reports. ``orders`` always holds the sales orders and ``items`` the item fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from cartlake.functions.measures import MONEY, money_total, safe_divide, share
from cartlake.model.enrich import (
    aggregate_by_order_category,
    join_order_items,
    with_category,
)
from cartlake.operators.frames import get_top_n
from cartlake.operators.windows import RangePartitionedGroups
from cartlake.sources.scratch import materialize_with_metric

# ABC thresholds: exclusive upper bounds on the cumulative revenue percentage of higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top categories by GMV. The share's denominator includes uncategorized items."""
    categories = (
        aggregate_by_order_category(items.where("gmv IS NOT NULL"), products)
        .join(orders, "order_id", "semi")
        .groupBy("category")
        .agg(
            money_total("gmv").alias("total_gmv"),
            F.sum("units").alias("total_items"),
            count("*").alias("total_orders"),
        )
        .withColumn("gmv_share", share("total_gmv"))
        .where("category IS NOT NULL")
    )
    return get_top_n(categories, limit, desc("total_gmv"), asc("category"))


def abc_classes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = (
        join_order_items(orders, items.where("product_id IS NOT NULL"))
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"))
        .where("revenue > 0")
        .withColumn("highest_first", -col("revenue"))
    )
    ranked = RangePartitionedGroups.of(product_revenue, ["highest_first", "product_id"])
    running_totals = ranked.with_running_sums(
        position=lit(1), so_far=col("revenue")
    ).rows
    total_revenue = ranked.rows.agg(F.sum("revenue")).scalar()

    # Cross-multiply instead of dividing to keep the comparisons exact.
    scaled_preceding_revenue = (col("so_far") - col("revenue")) * 100
    abc_class = (
        when(scaled_preceding_revenue < col("all_revenue") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < col("all_revenue") * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return running_totals.withColumn("all_revenue", total_revenue).select(
        "product_id",
        col("revenue").cast(MONEY),
        "position",
        safe_divide("so_far", "all_revenue").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def basket_pairs(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute support and lift for category pairs bought in the same order.

    To avoid an item-level self-join, orders are reduced to category sets and counted per distinct
    set. Each set then contributes its order count to every pair it contains.
    """
    baskets, total_orders = materialize_with_metric(
        _baskets(orders, items, products), F.sum("orders")
    )
    exploded = baskets.select("*", posexplode("categories").alias("place", "category"))
    following_categories = F.slice("categories", col("place") + 2, size("categories"))
    pairs = (
        exploded.withColumn("category_b", explode(following_categories))
        .groupBy(col("category").alias("category_a"), "category_b")
        .agg(F.sum("orders").alias("pair_orders"))
    )
    category_counts = exploded.groupBy("category").agg(F.sum("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(
            category_counts.toDF(f"category_{side}", f"orders_{side}"),
            f"category_{side}",
        )

    return pairs.select(
        "category_a",
        "category_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        safe_divide("pair_orders", lit(total_orders)).alias("support"),
        (
            safe_divide("pair_orders", "orders_a")
            * safe_divide(lit(total_orders), "orders_b")
        ).alias("lift"),
    )


def _baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Count ``orders`` for each distinct sorted set of ``categories``."""
    return (
        with_category(items, products)
        .where("category IS NOT NULL")
        .groupBy("order_id")
        .agg(sort_array(collect_set("category")).alias("categories"))
        .join(orders, "order_id", "semi")
        .groupBy("categories")
        .agg(count("*").alias("orders"))
    )
