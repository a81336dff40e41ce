"""Forecast sales per category with a least-squares linear trend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    greatest,
    lit,
    sequence,
    zeroifnull,
)

from cartlake.functions.measures import safe_divide
from cartlake.functions.times import month_index, year_month
from cartlake.model.columns import PURCHASED
from cartlake.model.enrich import join_order_items, with_category

FORECAST_MONTHS = 3


def forecast_category_gmv(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    horizon_months: int = FORECAST_MONTHS,
) -> DataFrame:
    """Forecast each category's monthly GMV by fitting a linear trend to its history.

    The history spans the first to the last sale across all categories. Months without sales count
    as 0 and add nothing to the regression sums, so they need no rows.
    """
    first_month = month_index("history_start")
    last_month = month_index("history_end")
    month_count = (last_month - first_month + 1).cast("double")
    # The least-squares slope simplifies to this closed form for consecutive months.
    centred_moment = 2 * col("moment") - (first_month + last_month) * col("gmv")
    slope = zeroifnull(
        6 * safe_divide(centred_moment, month_count * (month_count**2 - 1))
    )
    midpoint_offset = (month_count - 1) / 2 + col("ahead")
    trend_gmv = safe_divide("gmv", month_count) + slope * midpoint_offset
    return (
        _aggregate_history(orders, items, products)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_months))))
        .select(
            "category",
            year_month(add_months("history_end", "ahead")).alias("forecast_month"),
            greatest(trend_gmv, lit(0.0)).alias("forecast_gmv"),
            slope.alias("monthly_slope"),
        )
    )


def _aggregate_history(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum ``gmv`` and month-weighted GMV (``moment``) per category, with the overall date range."""
    dated_items = join_order_items(
        orders.dropna(subset=PURCHASED), items.where("gmv IS NOT NULL")
    )
    global_window = Window.partitionBy()
    return (
        with_category(dated_items, products, keys_from=items)
        .where("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.sum("gmv").alias("gmv"),
            F.sum(col("gmv") * month_index(PURCHASED)).alias("moment"),
            F.min(F.min(PURCHASED)).over(global_window).alias("history_start"),
            F.max(F.max(PURCHASED)).over(global_window).alias("history_end"),
        )
    )
