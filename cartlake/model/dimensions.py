"""Customer, seller, product, geolocation and calendar dimensions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    month,
    quarter,
    sequence,
    struct,
    to_date,
    weekday,
    year,
)

from cartlake.functions.geo import is_finite_point
from cartlake.functions.measures import safe_divide
from cartlake.functions.text import clean_address, clean_city, clean_state, clean_zip
from cartlake.functions.times import year_month
from cartlake.model.columns import CATEGORY, MONTH, PERSON, PURCHASED
from cartlake.operators.joins import join_dimension
from cartlake.operators.medians import compute_exact_medians
from cartlake.operators.sizes import materialize_if_large

PRODUCT_MEASURES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Maps misspelled source columns to their correct names.
PRODUCT_COLUMN_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}


def customer_addresses(customers: DataFrame) -> DataFrame:
    """Return the unique customer id and cleaned address for every ``customer_id``.

    A customer gets a new ``customer_id`` with nearly every order, so orders join to this table
    rather than ``dim_customers``, which keeps only one id per unique customer.
    """
    return customers.withColumns(clean_address("customer"))


def dim_customers(customers: DataFrame) -> DataFrame:
    """Keep the row with the highest ``customer_id`` per unique customer and flag repeat buyers."""
    attribute_cols = [name for name in customers.columns if not name.endswith("_id")]
    unique_customers = customers.groupBy(PERSON).agg(
        F.max(struct("customer_id", *attribute_cols)).alias("kept"),
        (count(PERSON) > 1).alias("is_repeat_customer"),
    )
    flattened = unique_customers.select("*", "kept.*").select(
        *customers.columns, "is_repeat_customer"
    )
    return customer_addresses(flattened)


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Deduplicate sellers and clean their addresses. Assumes rows sharing an id are identical."""
    return sellers.dropDuplicates(["seller_id"]).withColumns(clean_address("seller"))


def deduplicate_and_rename_products(products: DataFrame) -> DataFrame:
    """Deduplicate products and fix column names. Assumes rows sharing an id are identical."""
    return products.dropDuplicates(["product_id"]).withColumnsRenamed(
        PRODUCT_COLUMN_RENAMES
    )


def dim_products(products: DataFrame, category_translation: DataFrame) -> DataFrame:
    """Return one row per product with its English category, volume, and 0 for missing measures.

    Untranslated categories fall back to their original name.
    """
    unique_products = deduplicate_and_rename_products(products)
    return (
        join_dimension(unique_products, category_translation, "product_category_name")
        .select(
            *unique_products.columns,
            coalesce(CATEGORY, "product_category_name").alias(CATEGORY),
        )
        .withColumns({name: coalesce(name, lit(0.0)) for name in PRODUCT_MEASURES})
        .withColumn("product_volume_cm3", _volume())
        .withColumn(
            "has_physical_info", least("product_weight_g", "product_volume_cm3") > 0
        )
    )


def impute_product_measures(products: DataFrame) -> DataFrame:
    """Return one row per product, imputing missing measures with the exact category median.

    Products with a null category form their own group. Falls back to 0 if a category has no values.
    """
    base_cols = ["product_id", "product_category_name"]
    unique_products = materialize_if_large(
        products.select(*base_cols, *PRODUCT_MEASURES).distinct()
    )
    medians = compute_exact_medians(
        unique_products, "product_category_name", PRODUCT_MEASURES
    )

    # Wrap the category in a struct to make the join null-safe.
    join_key = struct("product_category_name").alias("peers")
    median_lookup = materialize_if_large(
        medians.select(join_key, struct(*PRODUCT_MEASURES).alias("median"))
    )
    imputed_cols = {
        name: coalesce(name, f"median.{name}", lit(0.0)) for name in PRODUCT_MEASURES
    }
    null_count = sum(col(name).isNull().cast("int") for name in PRODUCT_MEASURES)
    return (
        join_dimension(unique_products.select("*", join_key), median_lookup, "peers")
        .withColumns({**imputed_cols, "imputed_count": null_count})
        .withColumn("product_volume_cm3", _volume())
        .select(*base_cols, *PRODUCT_MEASURES, "product_volume_cm3", "imputed_count")
    )


def _volume() -> Column:
    return expr("product_length_cm * product_height_cm * product_width_cm")


def dim_geolocation(geolocation: DataFrame) -> DataFrame:
    """Return the centroid and most frequent city for each cleaned zip code prefix and state.

    Observations are pre-aggregated by raw address, so text is cleaned and compared only once per
    distinct spelling.
    """
    zip_col = "geolocation_zip_code_prefix"
    state_col = "geolocation_state"
    city_col = "geolocation_city"
    coord_cols = ("geolocation_lat", "geolocation_lng")
    address_totals = geolocation.groupBy(zip_col, state_col, city_col).agg(
        count(city_col).alias("mentions"),
        *[F.sum(coord).alias(f"{coord}_sum") for coord in coord_cols],
        *[count(coord).alias(f"{coord}_count") for coord in coord_cols],
    )
    return address_totals.groupBy(
        clean_zip(zip_col).alias(zip_col), clean_state(state_col).alias(state_col)
    ).agg(
        *[
            safe_divide(F.sum(f"{coord}_sum"), F.sum(f"{coord}_count")).alias(coord)
            for coord in coord_cols
        ],
        clean_city(max_by(city_col, struct("mentions", city_col))).alias(city_col),
    )


def zip_points(geolocation: DataFrame) -> DataFrame:
    """Return exactly one point per zip code prefix, so coordinate lookups never fan out.

    A prefix that spans several states uses its centroid in the state with the most observations.
    """
    state_centroids = (
        geolocation.where("geolocation_zip_code_prefix IS NOT NULL")
        .groupBy(
            clean_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            clean_state("geolocation_state").alias("state"),
        )
        .agg(
            avg("geolocation_lat").alias("lat"),
            avg("geolocation_lng").alias("lng"),
            count("*").alias("state_rows"),
        )
    )
    sort_key = expr("struct(-state_rows, state IS NULL, state)")
    return (
        state_centroids.groupBy("zip_code_prefix")
        .agg(
            min_by(struct("state", "lat", "lng", "state_rows"), sort_key).alias("main"),
            F.sum("state_rows").alias("total_rows"),
            count("state").alias("state_count"),
        )
        .select("zip_code_prefix", "main.*", "total_rows", "state_count")
    )


def get_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return the observations that have a zip code prefix and finite coordinates."""
    points = geolocation.where("geolocation_zip_code_prefix IS NOT NULL").select(
        clean_zip("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        col("geolocation_lat").alias("lat"),
        col("geolocation_lng").alias("lng"),
    )
    return points.where(is_finite_point("lat", "lng"))


def dim_calendar(orders: DataFrame, extend_to: date | None = None) -> DataFrame:
    """Return one row per day from the first purchase to the last, or to ``extend_to`` if later.

    ``day_of_week`` starts at 1 for Monday.
    """
    purchase_date = to_date(PURCHASED)
    end_date = greatest(F.max(purchase_date), lit(extend_to))
    date_range = orders.agg(sequence(F.min(purchase_date), end_date).alias("days"))
    day = col("date_reference")
    return date_range.select(explode("days").alias("date_reference")).select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        (weekday(day) >= 5).alias("is_weekend"),
        year_month(day).alias(MONTH),
    )
