"""Logistics reports. ``deliveries`` holds valid delivered orders from the mart or the fact table."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    avg,
    ceil,
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    percentile_approx,
    when,
)

from cartlake.functions.classes import DELAY_BUCKETS, delay_bucket
from cartlake.functions.geo import shipping_distance_km
from cartlake.functions.measures import rate, safe_divide, share
from cartlake.functions.times import DAY, elapsed
from cartlake.model.columns import (
    APPROVED,
    MONTH,
    PROMISED,
    PURCHASED,
    RECEIVED,
    SHIPPED,
)
from cartlake.operators.frames import get_top_n

BAND_KM = 100
ROUTE_MIN_DELIVERIES = 10
LEAD_TIME_PERCENTILES = (50, 90, 99)
ON_TIME_TARGET_PERCENT = 90

# Lead time stages, mapped to their start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, SHIPPED),
    "transit": (SHIPPED, RECEIVED),
}

# The relative rank error of ``percentile_approx`` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def by_state_month(deliveries: DataFrame) -> DataFrame:
    """Aggregate lead time, promised time, delay and on-time rate by customer state and purchase month."""
    return deliveries.groupBy("customer_state", MONTH).agg(
        count("*").alias("deliveries"),
        count_if(~col("is_on_time")).alias("late_deliveries"),
        rate("is_on_time").alias("on_time_rate"),
        avg("delivery_time_days").alias("avg_delivery_days"),
        avg("estimated_delivery_days").alias("avg_estimated_days"),
        avg("delay_days").alias("avg_delay_days"),
    )


def delay_distribution(deliveries: DataFrame) -> DataFrame:
    """Count deliveries per delay bucket.

    Deliveries without a promised date fall in the last bucket and are also counted separately.
    """
    labels = lit(list(DELAY_BUCKETS))
    return (
        deliveries.groupBy(delay_bucket("delay_days").alias("delay_bucket"))
        .agg(
            count("*").alias("deliveries"),
            count_if(col(PROMISED).isNull()).alias("without_estimate"),
        )
        .select(
            array_position(labels, col("delay_bucket")).cast("int").alias("bucket_no"),
            "*",
            share("deliveries").alias("share"),
        )
    )


def worst_routes(
    deliveries: DataFrame, limit: int = 10, min_deliveries: int = ROUTE_MIN_DELIVERIES
) -> DataFrame:
    """Return the routes with the lowest on-time rate.

    Only routes between known states with at least ``min_deliveries`` deliveries are ranked.
    """
    routes = (
        _filter_known_states(deliveries)
        .where("delay_days IS NOT NULL")
        .groupBy("delivery_route")
        .agg(
            count("*").alias("deliveries"),
            rate("is_on_time").alias("on_time_rate"),
            avg("delay_days").alias("avg_delay_days"),
            avg("delivery_time_days").alias("avg_delivery_days"),
        )
        .where(col("deliveries") >= min_deliveries)
    )
    sort_keys = (asc("on_time_rate"), desc("deliveries"), asc("delivery_route"))
    return get_top_n(routes, limit, *sort_keys)


def route_promises(
    deliveries: DataFrame, target_percent: int = ON_TIME_TARGET_PERCENT
) -> DataFrame:
    """Compute the minimum whole-day lead time covering ``target_percent`` of each route's deliveries.

    The result includes the average promised lead time and on-time rate. Deliveries are
    pre-aggregated into a lead time histogram, so the percentile is exact without sorting a route's
    deliveries. ``few_deliveries`` flags routes whose sample is too small to be reliable.
    """
    histogram = (
        _filter_known_states(deliveries)
        .groupBy("delivery_route", ceil("delivery_time_days").cast("int").alias("days"))
        .agg(
            count("*").alias("deliveries"),
            count("is_on_time").alias("promises"),
            count_if("is_on_time").alias("promises_kept"),
            F.sum("estimated_delivery_days").alias("promised_days"),
        )
    )
    route_window = Window.partitionBy("delivery_route")
    running_count = F.sum("deliveries").over(route_window.orderBy("days"))
    return (
        histogram.withColumn(
            "suffices",
            100 * running_count
            >= target_percent * F.sum("deliveries").over(route_window),
        )
        .groupBy("delivery_route")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            safe_divide(F.sum("promises_kept"), F.sum("promises")).alias(
                "on_time_rate"
            ),
            safe_divide(F.sum("promised_days"), F.sum("promises")).alias(
                "avg_promised_days"
            ),
            F.min(when(col("suffices"), col("days"))).alias("days_to_promise"),
        )
        .withColumn("few_deliveries", col("deliveries") < ROUTE_MIN_DELIVERIES)
    )


def _filter_known_states(deliveries: DataFrame) -> DataFrame:
    return deliveries.where("seller_state <> '' AND customer_state <> ''")


def stages_by_month(deliveries: DataFrame) -> DataFrame:
    """Compute the average days spent in each delivery stage, per purchase month.

    Only traced deliveries (all timestamps present and in chronological order) are averaged, so the
    stage averages sum to those deliveries' average lead time.
    """
    stage_days = {
        stage: elapsed(start, end, DAY) for stage, (start, end) in STAGES.items()
    }
    is_traced = reduce(and_, [duration >= 0 for duration in stage_days.values()])
    return deliveries.groupBy(MONTH).agg(
        count("*").alias("deliveries"),
        count_if(is_traced).alias("traced_deliveries"),
        *[
            avg(when(is_traced, stage_days[stage])).alias(f"avg_{stage}_days")
            for stage in STAGES
        ],
    )


def by_distance(deliveries: DataFrame, band_km: int = BAND_KM) -> DataFrame:
    """Aggregate freight, lead time and on-time rate by distance band (null if a location is missing)."""
    band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    return (
        deliveries.withColumn("distance_km", shipping_distance_km())
        .groupBy(band.alias("band_km"))
        .agg(
            count("*").alias("deliveries"),
            avg("distance_km").alias("avg_distance_km"),
            avg(col("total_freight").cast("double")).alias("avg_freight"),
            avg("delivery_time_days").alias("avg_delivery_days"),
            rate("is_on_time").alias("on_time_rate"),
        )
    )


def lead_time_percentiles(deliveries: DataFrame) -> DataFrame:
    """Estimate lead time percentiles per customer state, using sketches merged across tasks."""
    quantiles = [percent / 100 for percent in LEAD_TIME_PERCENTILES]
    state_stats = deliveries.groupBy("customer_state").agg(
        count("*").alias("deliveries"),
        percentile_approx("delivery_time_days", quantiles, _PERCENTILE_ACCURACY).alias(
            "days"
        ),
    )
    percentile_exprs = [
        f"days[{i}] AS p{percent}_days"
        for i, percent in enumerate(LEAD_TIME_PERCENTILES)
    ]
    return state_stats.selectExpr("customer_state", "deliveries", *percentile_exprs)
