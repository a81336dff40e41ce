"""Data profiling for the raw tables. Each profile takes a single pass over its table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    trim,
)

from cartlake.functions.measures import safe_divide, sum_columns, total
from cartlake.functions.text import has_text
from cartlake.model.columns import CATEGORY
from cartlake.operators.frames import aggregate_to_rows, union_by_name, get_top_n
from cartlake.operators.sketches import (
    distinct_estimate,
    distinct_sketch,
    frequent_values,
    group_by_merge_bucket,
)

DOMINANT_SHARE = 0.005


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null percentage for each of ``columns``."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            _null_count(name),
            count("*").alias("total_rows"),
        )
        for name in columns
    ]
    counts = aggregate_to_rows(df, column_stats)
    return counts.withColumn(
        "null_pct", safe_divide(100 * col("null_count"), "total_rows")
    )


def status_distribution(orders: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent order statuses, left unnormalized to expose spelling variants."""
    status_counts = orders.groupBy("order_status").agg(count("*").alias("order_count"))
    return get_top_n(
        status_counts, limit, desc("order_count"), asc_nulls_last("order_status")
    )


def comment_coverage(reviews: DataFrame) -> DataFrame:
    """Count review rows with a null or blank comment."""
    return reviews.agg(
        count_if(~has_text("review_comment_message")).alias("without_comment"),
        count("*").alias("total_reviews"),
    )


def category_coverage(
    products: DataFrame, category_translation: DataFrame
) -> DataFrame:
    """Count product rows with no category and those whose category has no English translation."""
    category_counts = products.groupBy("product_category_name").agg(
        count("*").alias("products")
    )
    is_missing = col("product_category_name").isNull()
    is_untranslated = ~is_missing & col(CATEGORY).isNull()
    return category_counts.join(
        category_translation, "product_category_name", "left"
    ).agg(
        total("products").alias("total_products"),
        total("products", where=is_missing).alias("without_category"),
        total("products", where=is_untranslated).alias("without_translation"),
        count_if(is_untranslated).alias("untranslated_categories"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count for each column."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    def build_column_stats(column: str, data_type: str) -> Column:
        blank_count = count_if(trim(column) == "") if data_type == "string" else lit(0)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            _null_count(column),
            blank_count.cast("bigint").alias("blank_count"),
            distinct_sketch(column).alias("sketch"),
        )

    column_stats = array(*[build_column_stats(*column) for column in df.dtypes])
    partial_stats = group_by_merge_bucket(df).agg(column_stats.alias("lines"))
    return (
        partial_stats.select(lit(table_name).alias("table_name"), inline("lines"))
        .groupBy("table_name", "column_name")
        .agg(
            *sum_columns("row_count", "null_count", "blank_count"),
            distinct_estimate("sketch").alias("distinct_count"),
        )
    )


def _null_count(column: str) -> Column:
    return (count("*") - count(column)).alias("null_count")


def find_heavy_hitters(
    tables_by_column: Mapping[str, DataFrame], min_share: float = DOMINANT_SHARE
) -> DataFrame:
    """Return each column's values that account for at least ``min_share`` of its table's rows."""
    return union_by_name(
        frequent_values(df, col(name), min_share).select(
            lit(name).alias("column_name"),
            col("value").alias("key_value"),
            "estimated_rows",
            "total_rows",
        )
        for name, df in tables_by_column.items()
    )
