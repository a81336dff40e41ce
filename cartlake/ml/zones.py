"""Demand clustering for delivery hub placement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from cartlake.functions.geo import is_finite_point
from cartlake.model.enrich import with_customer
from cartlake.operators.kmeans import weighted_kmeans

NUM_ZONES = 8
HUB_TOLERANCE_DEGREES = 0.04


def cluster_demand_zones(
    orders: DataFrame,
    addresses: DataFrame,
    points: DataFrame,
    num_zones: int = NUM_ZONES,
) -> DataFrame:
    """Cluster zip code prefixes with orders around hubs, using k-means weighted by order count."""
    demand = (
        with_customer(orders, addresses)
        .groupBy(col("customer_zip_code_prefix").alias("zip_code_prefix"))
        .agg(count("*").alias("weight"))
    )
    valid_points = points.where(is_finite_point("lat", "lng")).selectExpr(
        "zip_code_prefix", "lat AS x", "lng AS y"
    )
    clustered = weighted_kmeans(
        valid_points.join(demand, "zip_code_prefix"), num_zones, HUB_TOLERANCE_DEGREES
    )
    return clustered.selectExpr(
        "zip_code_prefix",
        "x AS lat",
        "y AS lng",
        "weight AS total_orders",
        "cluster AS zone_id",
        "hub_x AS hub_lat",
        "hub_y AS hub_lng",
    )
