"""Exact medians for groups of any size.

Spark's ``median`` holds all distinct values of a group in memory. Given bounds that contain the
middle values, anything outside them only needs to be counted. Histogram passes therefore narrow
the bounds for each large group until few enough values remain in range to be sorted.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    size,
    sort_array,
    struct,
    when,
)

from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import materialize_with_metric

MAX_VALUES_PER_GROUP = 50_000
_BINS = 4_096


def compute_exact_medians(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return the median of each double column per ``key``, or null if it has no values.

    Null keys form their own group. No task holds more than ``max_values`` values per group and
    column.
    """
    # Wrap the key in a struct to make joins null-safe.
    df = df.select(*columns, key, struct(key).alias("group"))
    bounds = _find_median_bounds(df, key, columns, max_values)
    if bounds is None:
        with_bounds = df.withColumn(
            "spans", lit(None).cast("map<string, array<double>>")
        )
    else:
        with_bounds = join_dimension(df, _collect_bounds_by_group(bounds), "group")
    digests = with_bounds.groupBy(key).agg(
        *[_digest(name).alias(name) for name in columns]
    )
    return digests.withColumns(
        {name: _median_from_digest(col(name)) for name in columns}
    )


def _digest(column: str) -> Column:
    """Aggregate the bounds, sorted in-range values, count at or below ``low`` and total count."""
    value = col(column)
    interval = col("spans")[column]
    in_range = interval.isNull() | ((interval[0] < value) & (value < interval[1]))
    return struct(
        F.min(interval[0]).alias("low"),
        F.max(interval[1]).alias("high"),
        sort_array(collect_list(when(in_range, value))).alias("inside"),
        count_if(value <= interval[0]).alias("below"),
        count(value).alias("count"),
    )


def _median_from_digest(digest: Column) -> Column:
    def get_value_at(rank: Column) -> Column:
        index = floor(rank) - digest["below"]
        return (
            when(index < 0, digest["low"])
            .when(index < size(digest["inside"]), digest["inside"][index])
            .otherwise(digest["high"])
        )

    return (
        get_value_at((digest["count"] - 1) / 2) / 2
        + get_value_at(digest["count"] / 2) / 2
    )


def _find_median_bounds(
    df: DataFrame, key: str, columns: Sequence[str], max_values: int
) -> DataFrame | None:
    """Return tight median bounds per large group and column, or None if no group is large."""
    range_stats = [
        struct(lit(name).alias("column"), *_range_aggregates(name)) for name in columns
    ]
    bounds, num_unconverged = materialize_with_metric(
        df.groupBy(key)
        .agg(array(*range_stats).alias("extents"))
        .select(struct(key).alias("group"), inline("extents"))
        .where(col("inside") > max_values),
        count("*"),
    )
    if not num_unconverged:
        return None

    is_unconverged = (col("inside") > max_values) & (
        _clamp_and_halve("high") > _clamp_and_halve("low")
    )
    converged = [bounds.where(~is_unconverged)]
    while num_unconverged:
        refined = _refine_bounds(df, bounds.where(is_unconverged), columns)
        bounds, num_unconverged = materialize_with_metric(
            refined, count_if(is_unconverged)
        )
        converged.append(bounds.where(~is_unconverged))
    return union_by_name(converged)


def _refine_bounds(
    df: DataFrame, bounds: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Narrow the bounds to the histogram bin, or gap between two bins, containing the median."""
    interval = col("spans")[col("column")]
    values = (
        join_dimension(df, _collect_bounds_by_group(bounds), "group", "inner")
        .unpivot(["group", "spans"], list(columns), "column", "value")
        .withColumns({"low": interval[0], "high": interval[1]})
        .where("value IS NOT NULL AND low IS NOT NULL")
    )
    normalized = (_clamp_and_halve("value") - _clamp_and_halve("low")) / (
        _clamp_and_halve("high") - _clamp_and_halve("low")
    )
    bin_index = (
        when(col("value") < col("low"), -1)
        .when(col("value") > col("high"), _BINS + 1)
        .otherwise(floor(normalized * _BINS))
    )
    histogram = values.groupBy("group", "column", bin_index.alias("bin")).agg(
        *_range_aggregates("value")
    )

    window = Window.partitionBy("group", "column")
    median_bins = histogram.withColumns(
        {
            "through": F.sum("inside").over(window.orderBy("bin")),
            "total": F.sum("inside").over(window),
        }
    ).where("2 * through >= total AND 2 * (through - inside) <= total")
    return median_bins.groupBy("group", "column").agg(
        least(F.max("low"), F.min("high")).alias("low"),
        greatest(F.max("low"), F.min("high")).alias("high"),
        when(count("*") == 1, F.sum("inside")).otherwise(0).alias("inside"),
    )


def _range_aggregates(column: str) -> list[Column]:
    return [
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        count(column).alias("inside"),
    ]


def _collect_bounds_by_group(bounds: DataFrame) -> DataFrame:
    """Return one row per group, with ``spans`` mapping each column name to ``[low, high]``."""
    entries = collect_list(struct("column", array("low", "high")))
    return bounds.groupBy("group").agg(map_from_entries(entries).alias("spans"))


def _clamp_and_halve(column: str) -> Column:
    """Clamp a value to the finite double range and halve it so differences cannot overflow."""
    return (
        least(greatest(column, lit(-sys.float_info.max)), lit(sys.float_info.max)) / 2
    )
