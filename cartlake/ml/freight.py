"""Fit the freight tariff by least squares using a single aggregation."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop

from cartlake.functions.geo import shipping_distance_km
from cartlake.model.enrich import (
    join_order_items,
    with_customer,
    with_coordinates,
    with_seller,
)
from cartlake.operators.joins import join_dimension
from cartlake.operators.sizes import materialize_if_large
from cartlake.session import create_summary_df

# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


def freight_observations(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    sellers: DataFrame,
    zip_points: DataFrame,
) -> DataFrame:
    """Return ``kg``, ``litres``, ``km`` and ``freight`` for charged items that have all four."""
    zip_points = materialize_if_large(zip_points)
    destinations = with_customer(
        orders, with_coordinates(addresses, zip_points, "customer")
    )
    shipments = join_order_items(destinations, items.where("freight_value > 0"))
    shipments = with_seller(
        shipments, with_coordinates(sellers, zip_points, "seller"), keys_from=items
    )
    measured_products = products.where("has_physical_info")
    return (
        join_dimension(
            shipments, measured_products, "product_id", "inner", keys_from=items
        )
        .select(
            (col("product_weight_g") / 1000).alias("kg"),
            (col("product_volume_cm3") / 1000).alias("litres"),
            shipping_distance_km().alias("km"),
            col("freight_value").cast("double").alias("freight"),
        )
        .where("km IS NOT NULL")
    )


def fit_freight_tariff(observations: DataFrame) -> DataFrame:
    """Fit freight as a base charge plus a cost per kilogram, litre and kilometre.

    Spark computes the means and covariances, leaving three normal equations to solve on the
    driver. The coefficients are null if the solution is not unique.
    """
    columns = ["kg", "litres", "km", "freight"]
    count, means, has_variance, covariances = observations.agg(
        F.count("*"),
        array(*[avg(name) for name in columns]),
        array(*[F.min(name) < F.max(name) for name in columns]),
        array(
            *[covar_pop(*pair) for pair in combinations_with_replacement(columns, 2)]
        ),
    ).first()
    fit = (
        _solve_least_squares(means, covariances, has_variance[-1])
        if all(has_variance[:-1])
        else None
    )
    return create_summary_df(
        observations.sparkSession,
        [(count, *(fit or [None] * 5))],
        "observations bigint, base_cost double, cost_per_kg double, cost_per_litre double,"
        " cost_per_km double, r_squared double",
    )


def _solve_least_squares(
    means: list[float], upper_triangle: list[float], target_has_variance: bool
) -> list | None:
    """Return intercept, slopes and R-squared for the last variable, or None if the rest are collinear."""
    covariance = np.zeros((len(means), len(means)))
    covariance[np.triu_indices(len(means))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    target_covariance = covariance[:-1, -1]
    stddevs = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    slopes = np.linalg.solve(correlation, target_covariance / stddevs) / stddevs
    r_squared = (
        slopes @ target_covariance / covariance[-1, -1] if target_has_variance else None
    )
    return [means[-1] - slopes @ means[:-1], *slopes, r_squared]
