"""Fixed-memory sketches for approximate distinct counts and frequent values."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.operators.sizes import estimate_input_bytes

# Input bytes covered by one sketch merge task, and the maximum number of merge buckets per table.
SECTION_BYTES = 32 << 30
_MAX_MERGE_BUCKETS = 500

# 2^15 registers give a standard error of 0.6%, so a 5% error exceeds eight standard deviations.
_REGISTER_BITS = 15

# Counters tracked and candidates emitted by each merge bucket, per potentially frequent value.
# These keep the count error below a tenth of the reporting threshold.
_COUNTERS_PER_VALUE = 60
_CANDIDATES_PER_VALUE = 20


def group_by_merge_bucket(rows: DataFrame) -> GroupedData:
    """Group rows into arbitrary buckets so that table-wide sketches merge in two stages.

    A global aggregate would send sketches from several hundred thousand tasks to a single task.
    """
    num_buckets = min(
        math.ceil(estimate_input_bytes(rows) / SECTION_BYTES), _MAX_MERGE_BUCKETS
    )
    return (
        rows.groupBy(spark_partition_id() % num_buckets)
        if num_buckets > 1
        else rows.groupBy()
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, _REGISTER_BITS)


def distinct_estimate(sketches: Column | str) -> Column:
    """Return an aggregate that merges HyperLogLog sketches and estimates the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketches))


def frequent_values(rows: DataFrame, value: Column, share: float) -> DataFrame:
    """Find non-null values with a relative frequency of at least ``share`` in a single pass.

    Returns ``value``, ``estimated_rows`` and ``total_rows``. There are no false negatives, and no
    value with a frequency below ``0.8 * share`` is reported.
    """
    num_counters = math.ceil(_COUNTERS_PER_VALUE / share)
    num_candidates = math.ceil(_CANDIDATES_PER_VALUE / share)
    bucket_top_k = group_by_merge_bucket(
        rows.select(value.alias("value")).dropna()
    ).agg(
        expr(f"approx_top_k(value, {num_candidates}, {num_counters}) AS top"),
        count("*").alias("rows"),
    )
    # Carry the total row count under a null sentinel item, which always has the largest count.
    counts = bucket_top_k.selectExpr(
        "inline(concat(top, array(struct(NULL AS item, rows AS count))))"
    )
    return (
        counts.groupBy(col("item").alias("value"))
        .agg(F.sum("count").alias("estimated_rows"))
        .orderBy(desc("estimated_rows"))
        .limit(num_candidates)
        .withColumn("total_rows", F.max("estimated_rows").over(Window.partitionBy()))
        .dropna()
        .where(col("estimated_rows") >= col("total_rows") * (0.9 * share))
    )
