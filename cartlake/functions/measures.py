"""Measure definitions shared by all reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide, when

from cartlake.functions.columns import ColumnLike, as_column

# SUBTOTAL is the type for order- and seller-level amounts; MONEY is for higher-level totals.
SUBTOTAL = "decimal(20,2)"
MONEY = "decimal(30,2)"


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if there are no non-null values."""
    return [F.sum(name).alias(name) for name in columns]


def total(value: ColumnLike, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``where``, returning 0 if there are no values."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def money_total(amount: ColumnLike) -> Column:
    """Sum an amount as an exact decimal, returning 0 if there are no values."""
    return total(amount).cast(MONEY)


def rate(flag: ColumnLike) -> Column:
    """Aggregate a boolean column to the fraction of non-null values that are true."""
    return avg(as_column(flag).cast("int"))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Divide as doubles to avoid decimal precision loss, returning null on division by zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def weighted_sum(value: ColumnLike, weight: ColumnLike) -> Column:
    """Sum ``value * weight`` across rows."""
    return F.sum(as_column(value) * as_column(weight))


def weighted_mean(value: ColumnLike, weight: ColumnLike) -> Column:
    """Compute the weighted mean across rows, ignoring null values and their weights."""
    effective_weight = when(as_column(value).isNotNull(), as_column(weight))
    return safe_divide(weighted_sum(value, weight), F.sum(effective_weight))


def freight_share(freight: ColumnLike, gmv: ColumnLike) -> Column:
    """Return freight as a fraction of GMV if GMV is positive, otherwise 0."""
    return when(as_column(gmv) > 0, safe_divide(freight, gmv)).otherwise(0.0)


def share(measure: str, *partition_cols: str) -> Column:
    """Return each row's share of its window partition's total.

    Use only on aggregated rows, because a single task processes each window partition.
    """
    return safe_divide(
        measure, F.sum(measure).over(Window.partitionBy(*partition_cols))
    )
