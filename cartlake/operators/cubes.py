"""Cube aggregation with sums and an exact distinct count for every grouping set."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct, when

from cartlake.functions.measures import sum_columns


def aggregate_cube(
    df: DataFrame, dimensions: Mapping[str, str], measures: Sequence[str], counted: str
) -> DataFrame:
    """Sum ``measures`` and compute the ``distinct_count`` of ``counted`` for every grouping set.

    ``dimensions`` maps flag names to columns. A flag is true if its column is in the grouping set.

    Spark's ``cube`` would shuffle every counted value once per grouping set. This repartitions by
    value before expanding. Pre-aggregation limits even a hot value to one row per cube cell.
    """
    base_cells = df.groupBy(counted, *dimensions.values()).agg(*sum_columns(*measures))
    grouping_sets = [
        _grouping_set_struct(dimensions, mask)
        for mask in product((True, False), repeat=len(dimensions))
    ]
    return (
        base_cells.repartition(counted)
        .select(counted, *measures, inline(array(*grouping_sets)))
        .groupBy(*dimensions, *dimensions.values())
        .agg(*sum_columns(*measures), count_distinct(counted).alias("distinct_count"))
    )


def _grouping_set_struct(dimensions: Mapping[str, str], mask: Sequence[bool]) -> Column:
    fields = []
    for (flag, column), is_grouped in zip(
        dimensions.items(), map(lit, mask), strict=True
    ):
        fields += [is_grouped.alias(flag), when(is_grouped, col(column)).alias(column)]
    return struct(*fields)
