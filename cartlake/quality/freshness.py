"""Completeness and freshness checks for the loaded orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    percentile,
    struct,
    to_date,
    when,
)

from cartlake.model.columns import PURCHASED
from cartlake.model.dimensions import dim_calendar
from cartlake.model.history import get_latest_versions

# Each day is compared with the same weekday over this many preceding weeks.
BASELINE_WEEKS = 8

# A day is anomalous if it differs from the baseline by this factor and by this many Poisson
# standard deviations. The factor is well below 2 to catch a duplicate load even on a low-volume day.
ANOMALY_FACTOR = 1.5
ANOMALY_DEVIATIONS = 3


def detect_volume_anomalies(
    orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return days whose order count is far below or above the baseline for their weekday.

    This catches loads that dropped or duplicated a day, even when every row is valid. The baseline
    is a median, so one anomaly does not mask the next. Every day before the ``as_of`` date is
    expected, so missing recent loads are detected too.
    """
    calendar = dim_calendar(orders, as_of and as_of.date() - timedelta(days=1))
    daily_counts = orders.groupBy(to_date(PURCHASED).alias("date_reference")).agg(
        count("*").alias("total_orders")
    )
    weekday_window = Window.partitionBy("day_of_week").orderBy("date_reference")
    median = percentile("total_orders", 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )

    actual = col("total_orders")
    baseline = col("usual_orders")
    is_significant = (actual - baseline) ** 2 > ANOMALY_DEVIATIONS**2 * greatest(
        baseline, lit(1)
    )
    meets_ratio_threshold = greatest(actual, baseline) >= ANOMALY_FACTOR * least(
        actual, baseline
    )
    return (
        calendar.join(daily_counts, "date_reference", "left")
        .fillna(0, ["total_orders"])
        .select("date_reference", "total_orders", median.alias("usual_orders"))
        .where(is_significant & meets_ratio_threshold)
        .withColumn("finding", when(actual < baseline, "too_few").otherwise("too_many"))
    )


def find_stale_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return orders whose latest change feed version is missing from or differs from the snapshot.

    The marts are out of date for these orders until the next daily run.
    """
    columns = sorted(set(orders.columns) - {"order_id"})
    snapshot = orders.select("order_id", struct(*columns).alias("held"))
    differences = [
        when(~col(name).eqNullSafe(col(f"held.{name}")), name) for name in columns
    ]
    in_snapshot = col("held").isNotNull()
    return (
        get_latest_versions(updates)
        .join(snapshot, "order_id", "left")
        .select(
            "order_id",
            "updated_at",
            when(in_snapshot, "differs").otherwise("missing").alias("finding"),
            when(in_snapshot, concat_ws(",", *differences)).alias("differing_columns"),
        )
        .where("finding = 'missing' OR differing_columns <> ''")
    )
