"""Order lifecycle reports, covering the open orders that the delivery mart excludes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    lit,
    product,
    struct,
    to_date,
)

from cartlake.functions.measures import share, sum_columns
from cartlake.functions.times import HOUR, elapsed
from cartlake.model.columns import MONTH, PROMISED, PURCHASED, RECEIVED
from cartlake.operators.windows import sort_within_groups


def backlog(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count placed, received, open and overdue sales orders for each calendar day.

    Each order emits deltas on at most three days. The deltas are summed per day and accumulated
    into running totals, which avoids joining orders to every day they were open.
    """
    placed_on = col("placed_on")
    received_on = col("received_on")
    overdue_on = greatest(date_add(PROMISED, 1), placed_on)
    becomes_overdue = col(PROMISED).isNotNull() & (
        received_on.isNull() | (overdue_on < received_on)
    )
    events = array(
        _backlog_delta(placed_on, placed=1),
        _backlog_delta(overdue_on, overdue=becomes_overdue.cast("int")),
        _backlog_delta(received_on, received=1, overdue=-becomes_overdue.cast("int")),
    )
    measures = ("placed", "received", "overdue")
    daily_deltas = (
        _add_lifecycle_dates(orders)
        .select(inline(events))
        .groupBy("date_reference")
        .agg(*sum_columns(*measures))
    )
    cumulative_window = Window.orderBy("date_reference")
    return (
        calendar.join(daily_deltas, "date_reference", "left")
        .fillna(0, measures)
        .select(
            "date_reference",
            "placed",
            "received",
            F.sum(col("placed") - col("received"))
            .over(cumulative_window)
            .alias("open_orders"),
            F.sum("overdue").over(cumulative_window).alias("overdue_orders"),
        )
    )


def _backlog_delta(
    day: Column, placed: int = 0, received: int = 0, overdue: Column | int = 0
) -> Column:
    return struct(
        day.alias("date_reference"),
        lit(placed).alias("placed"),
        lit(received).alias("received"),
        lit(overdue).alias("overdue"),
    )


def arrival_curves(orders: DataFrame) -> DataFrame:
    """Estimate the share of sales orders delivered within N calendar days, per purchase month.

    Averaging only delivered orders understates lead time in recent months, whose slow orders are
    still open. This Kaplan-Meier estimate right-censors open orders at the latest purchase date.
    """
    dated_orders = _add_lifecycle_dates(orders)
    observation_end = coalesce(
        "received_on", dated_orders.agg(F.max("placed_on")).scalar()
    )
    duration_counts = (
        dated_orders.withColumn("days", datediff(observation_end, "placed_on"))
        .groupBy(MONTH, "days")
        .agg(count("*").alias("orders"), count("received_on").alias("received"))
    )
    month_window = Window.partitionBy(MONTH)
    survival_prob = product(1 - col("received") / col("waiting")).over(
        month_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("orders").over(month_window.orderBy(desc("days")))
        )
        .where("received > 0")
        .select(
            MONTH,
            "days",
            "waiting",
            "received",
            (1 - survival_prob).alias("arrived_share"),
        )
    )


def _add_lifecycle_dates(orders: DataFrame) -> DataFrame:
    """Add ``placed_on`` and ``received_on`` dates and drop orders where they are invalid."""
    return orders.withColumns(
        {"placed_on": to_date(PURCHASED), "received_on": to_date(RECEIVED)}
    ).where(
        "placed_on IS NOT NULL AND coalesce(received_on >= placed_on, order_status <> 'delivered')"
    )


def status_transitions(
    history: DataFrame, keys_from: DataFrame | None = None
) -> DataFrame:
    """Compute the count, share and average elapsed hours of each status transition."""
    transitions = (
        sort_within_groups(history, "order_id", ["period_no"], keys_from)
        .with_previous("before", struct("order_status", "valid_from"))
        .rows.where("before IS NOT NULL")
        .select(
            col("before.order_status").alias("from_status"),
            col("order_status").alias("to_status"),
            elapsed("before.valid_from", "valid_from", HOUR).alias("hours"),
        )
    )
    return (
        transitions.groupBy("from_status", "to_status")
        .agg(count("*").alias("moves"), avg("hours").alias("avg_hours"))
        .withColumn("share", share("moves", "from_status"))
    )
