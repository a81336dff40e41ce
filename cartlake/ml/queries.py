"""Entry points for the ML queries, run on a directory of source tables or a refreshed lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_ntz_literal
from cartlake.ml import (
    cities,
    delivery,
    forecast,
    freight,
    identities,
    recommendations,
    sentiment,
    topics,
    zones,
)
from cartlake.model.columns import PURCHASED
from cartlake.model.dimensions import get_valid_points
from cartlake.model.tables import Tables
from cartlake.operators.geometric_median import compute_geometric_medians

# Default train/test split date: models train on earlier data and score data from this date on.
CUT_OFF = datetime(2023, 7, 1)


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Predict the late-delivery probability of each order purchased since the cut-off."""
    return delivery.predict_late_risk(
        Tables.at(spark, data_dir).located_deliveries, cut_off
    )


def open_order_risk(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Predict the probability that each open order misses its promised date."""
    return delivery.predict_open_order_risk(
        Tables.at(spark, data_dir).located_orders, as_of
    )


def delivery_time_prediction(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Predict the lead time, as of purchase, of each delivery purchased since the cut-off."""
    return delivery.predict_lead_times(
        Tables.at(spark, data_dir).located_deliveries, cut_off
    )


def comment_sentiment_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Predict the sentiment of comments since the cut-off and flag mismatches with the score."""
    return sentiment.predict_sentiments(
        Tables.at(spark, data_dir).fact_reviews, cut_off
    )


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from negative comments and compute their share in each product category."""
    tables = Tables.at(spark, data_dir)
    return topics.topics_by_category(tables.fact_reviews, tables.main_categories)


def product_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Recommend five unpurchased products to each person who bought before the cut-off."""
    tables = Tables.at(spark, data_dir)
    past_orders = tables.person_orders.where(
        col(PURCHASED) < timestamp_ntz_literal(cut_off)
    )
    return recommendations.recommend(past_orders, tables.fact_order_items)


def freight_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the freight tariff: a base charge plus rates by weight, volume and distance."""
    tables = Tables.at(spark, data_dir)
    observations = freight.freight_observations(
        tables.sales_orders,
        tables.fact_order_items,
        tables.dim_products,
        tables.customer_addresses,
        tables.dim_sellers,
        tables.zip_points,
    )
    return freight.fit_freight_tariff(observations)


def category_gmv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each category's GMV trend three months ahead."""
    tables = Tables.at(spark, data_dir)
    return forecast.forecast_category_gmv(
        tables.sales_orders, tables.fact_order_items, tables.dim_products
    )


def zip_robust_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each zip prefix, which is robust to outlier coordinates."""
    points = get_valid_points(Tables.at(spark, data_dir).geolocation)
    return compute_geometric_medians(points, "zip_code_prefix", "lat", "lng")


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer locations by demand into eight zones, each with a hub."""
    tables = Tables.at(spark, data_dir)
    return zones.cluster_demand_zones(
        tables.sales_orders, tables.customer_addresses, tables.zip_points
    )


def city_name_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every city name variant to its canonical spelling."""
    tables = Tables.at(spark, data_dir)
    return cities.build_city_name_mapping(
        tables.customers, tables.sellers, tables.geolocation
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers whose orders share a review id."""
    tables = Tables.at(spark, data_dir)
    return identities.find_linked_groups(
        tables.order_reviews, tables.shop_orders, tables.customers
    )
