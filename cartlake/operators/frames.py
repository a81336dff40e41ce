"""DataFrame helpers for unions, aggregation, deduplication and ranking."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, row_number, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_to_rows(df: DataFrame, agg_structs: Sequence[Column]) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per struct in ``agg_structs``."""
    return df.agg(array(*agg_structs).alias("lines")).select(inline("lines"))


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str], prefix_length: int = 0
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is independent of input order. Partial
    aggregation reduces a hot key to one row per task before the shuffle. The first
    ``prefix_length`` ordering columns are aggregated separately, so Spark can prune the other
    columns when a query uses only those.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    max_row = F.max(struct(*order_by, *other_cols))
    max_prefix = F.max(struct(*order_by[:prefix_length]))
    agg_exprs = [
        (max_prefix if name in order_by[:prefix_length] else max_row)[name].alias(name)
        for name in (*order_by, *other_cols)
    ]
    return df.groupBy(key).agg(*agg_exprs).select(df.columns)


def get_top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, with a leading 1-based ``position`` column."""
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return df.orderBy(*order_by).limit(n).select(position, "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the rank filter in each task before the shuffle, so no task gets a whole group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)
