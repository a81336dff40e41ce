"""Central registry of the model's tables and their upstream dependencies."""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cartlake.model import dimensions, enrich, facts, history
from cartlake.model.marts import delivery, sales, satisfaction, seller_performance
from cartlake.sources.files import ParquetFolder, TableSource
from cartlake.sources.lake import Lake
from cartlake.sources.schemas import SCHEMAS

SILVER_TABLES = (
    "dim_customers",
    "dim_sellers",
    "dim_products",
    "dim_geolocation",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
)
# Internal silver tables, stored because the marts and reports depend on them.
SILVER_HELPERS = ("customer_addresses", "zip_points", "sales_amounts")
MART_KEYS = {
    "mart_sales": sales.KEY,
    "mart_delivery": delivery.KEY,
    "mart_satisfaction": satisfaction.KEY,
    "mart_seller_performance": seller_performance.KEY,
}
GOLD_TABLES = tuple(MART_KEYS)

_Derivation = Callable[["Tables"], DataFrame]


def _source_table_property(name: str) -> cached_property:
    """Create a cached property for a source table, which is always read and never derived."""
    return cached_property(lambda tables: tables.read(name))


def _stored_or_derived_property(name: str) -> Callable[[_Derivation], cached_property]:
    """Create a property decorator that reads table ``name`` if stored, else derives the rows."""

    def decorator(derive: _Derivation) -> cached_property:
        @wraps(derive)
        def read_or_derive(tables: "Tables") -> DataFrame:
            return tables.read(name) if tables.is_stored(name) else derive(tables)

        return cached_property(read_or_derive)

    return decorator


def _storable(derive: _Derivation) -> cached_property:
    """Define a lake table named after the method, derived only if it is not stored."""
    return _stored_or_derived_property(derive.__name__)(derive)


class Tables:
    """Expose tables as attributes, read from storage if available and derived otherwise.

    The same report can therefore run against a refreshed lake, where it scans one mart, or against
    the source tables, where it joins only what it needs.
    """

    def __init__(self, sources: Mapping[str, TableSource | DataFrame]):
        self._stored = sources

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load tables from a directory containing either a lake or the source tables."""
        lake_tables = cls.from_lake(Lake.at(spark, data_dir))
        return lake_tables if lake_tables._stored else cls.from_folder(spark, data_dir)

    @classmethod
    def from_raw(cls, raw: TableSource) -> Self:
        """Derive everything from the source tables."""
        return cls(dict.fromkeys(SCHEMAS, raw))

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Self:
        """Derive everything from the source tables in a directory of Parquet files."""
        return cls.from_raw(ParquetFolder(spark, source_dir))

    @classmethod
    def from_silver(cls, silver: TableSource) -> Self:
        """Derive the marts from a stored silver layer."""
        return cls(dict.fromkeys(SILVER_TABLES + SILVER_HELPERS, silver))

    @classmethod
    def from_lake(cls, lake: Lake) -> Self:
        """Read the tables that already exist in the lake and derive the rest."""
        layers = [
            (lake.bronze, SCHEMAS),
            (lake.silver, SILVER_TABLES + SILVER_HELPERS),
            (lake.gold, GOLD_TABLES),
        ]
        candidates = {
            name: layer for layer, names in layers if layer.exists() for name in names
        }
        return cls(
            {name: layer for name, layer in candidates.items() if layer.has(name)}
        )

    def with_tables(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables overridden by the given DataFrames."""
        return type(self)({**self._stored, **overrides})

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def named(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def is_stored(self, name: str) -> bool:
        """Return whether a table can be read rather than derived."""
        return name in self._stored

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        if not self.is_stored(name):
            raise LookupError(
                f"{name} is a source table, and the lake's bronze layer lacks it"
            )
        source = self._stored[name]
        return source if isinstance(source, DataFrame) else source.read(name)

    # Source tables

    geolocation = _source_table_property("geolocation")
    category_translation = _source_table_property("category_translation")
    customers = _source_table_property("customers")
    sellers = _source_table_property("sellers")
    products = _source_table_property("products")
    shop_orders = _source_table_property("shop_orders")
    order_items = _source_table_property("order_items")
    order_payments = _source_table_property("order_payments")
    order_reviews = _source_table_property("order_reviews")
    order_updates = _source_table_property("order_updates")

    # Dimensions

    @_storable
    def customer_addresses(self) -> DataFrame:
        """One row per ``customer_id``."""
        return dimensions.customer_addresses(self.customers)

    @_storable
    def dim_customers(self) -> DataFrame:
        """One row per unique customer."""
        return dimensions.dim_customers(self.customers)

    @_storable
    def dim_sellers(self) -> DataFrame:
        """One row per seller."""
        return dimensions.dim_sellers(self.sellers)

    @_storable
    def dim_products(self) -> DataFrame:
        """One row per product."""
        return dimensions.dim_products(self.products, self.category_translation)

    @cached_property
    def product_median_imputation(self) -> DataFrame:
        """One row per product, with missing measures imputed from category medians."""
        return dimensions.impute_product_measures(self.products)

    @_storable
    def dim_geolocation(self) -> DataFrame:
        """One row per postal prefix and state."""
        return dimensions.dim_geolocation(self.geolocation)

    @_storable
    def zip_points(self) -> DataFrame:
        """One row per postal prefix."""
        return dimensions.zip_points(self.geolocation)

    @cached_property
    def dim_calendar(self) -> DataFrame:
        """One row per day."""
        return dimensions.dim_calendar(self.shop_orders)

    # Facts

    @_storable
    def fact_orders(self) -> DataFrame:
        """One row per order."""
        return facts.fact_orders(
            self.shop_orders, self.order_items, self.order_payments, self.order_reviews
        )

    @_storable
    def fact_order_items(self) -> DataFrame:
        """One row per unit sold."""
        return facts.fact_order_items(self.order_items)

    @_storable
    def fact_reviews(self) -> DataFrame:
        """One row per review."""
        return facts.fact_reviews(self.order_reviews)

    @_storable
    def sales_amounts(self) -> DataFrame:
        """One row per sales order, with item and payment totals."""
        return enrich.sales_amounts(
            self.sales_orders, self.fact_order_items, self.order_payments
        )

    @cached_property
    def order_status_history(self) -> DataFrame:
        """One row per order and status validity period."""
        return history.build_status_history(self.order_updates)

    @cached_property
    def customer_address_history(self) -> DataFrame:
        """One row per unique customer and postal prefix validity period."""
        return history.build_address_history(self.timed_orders, self.customer_addresses)

    # Marts

    @_storable
    def mart_sales(self) -> DataFrame:
        """One row per month, customer state and city, category and status."""
        return sales.mart_sales(
            self.totalled_orders,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_products,
        )

    @cached_property
    def mart_sales_fanout(self) -> DataFrame:
        """``mart_sales`` computed with the legacy formulas."""
        return sales.mart_sales_fanout(
            self.totalled_orders,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_products,
        )

    @_storable
    def mart_delivery(self) -> DataFrame:
        """One row per delivered order."""
        return delivery.mart_delivery(
            self.totalled_orders,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_sellers,
            self.zip_points,
        )

    @_storable
    def mart_satisfaction(self) -> DataFrame:
        """One row per review."""
        return satisfaction.mart_satisfaction(
            self.fact_reviews,
            self.totalled_orders,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_products,
            keys_from=self._stored_reviews,
        )

    @_storable
    def mart_seller_performance(self) -> DataFrame:
        """One row per seller and month."""
        return seller_performance.mart_seller_performance(
            self.fact_order_items,
            self.timed_orders,
            self.fact_reviews,
            self.dim_sellers,
        )

    @cached_property
    def mart_seller_performance_fanout(self) -> DataFrame:
        """``mart_seller_performance`` computed with the legacy formulas."""
        return seller_performance.mart_seller_performance_fanout(
            self.fact_order_items,
            self.timed_orders,
            self.fact_reviews,
            self.dim_sellers,
        )

    # Narrower views that let reports skip unnecessary joins

    @_stored_or_derived_property("fact_orders")
    def timed_orders(self) -> DataFrame:
        """Orders with durations but no totals."""
        return facts.timed_orders(self.shop_orders)

    @_stored_or_derived_property("fact_orders")
    def totalled_orders(self) -> DataFrame:
        """Orders with durations, item totals and payment totals."""
        return facts.totalled_orders(
            self.shop_orders,
            facts.aggregate_order_items(self.order_items),
            facts.aggregate_order_payments(self.order_payments),
        )

    @cached_property
    def sales_orders(self) -> DataFrame:
        """Orders that count as sales."""
        return facts.sales_orders(self.timed_orders)

    @cached_property
    def person_orders(self) -> DataFrame:
        """Sales orders linked to a known unique customer."""
        return enrich.person_orders(self.sales_orders, self.customer_addresses)

    @_stored_or_derived_property("mart_sales")
    def sales_gmv(self) -> DataFrame:
        """Rows with a purchase month and a ``total_gmv`` column that sums to overall sales GMV."""
        return self.sales_amounts.withColumnRenamed("gmv", "total_gmv")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Orders with a valid delivery."""
        return facts.deliveries(self.timed_orders)

    @_stored_or_derived_property("mart_delivery")
    def addressed_deliveries(self) -> DataFrame:
        """Deliveries with the customer's address."""
        return enrich.with_customer(self.deliveries, self.customer_addresses)

    @_stored_or_derived_property("mart_delivery")
    def routed_deliveries(self) -> DataFrame:
        """Deliveries with the customer address, seller address and route."""
        return delivery.enrich_orders_with_routes(
            self.deliveries,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_sellers,
        )

    @cached_property
    def located_orders(self) -> DataFrame:
        """Sales orders with their seller, plus customer and seller addresses and coordinates."""
        return delivery.located_orders(
            self.sales_orders,
            self.fact_order_items,
            self.customer_addresses,
            self.dim_sellers,
            self.zip_points,
        )

    @cached_property
    def located_deliveries(self) -> DataFrame:
        """``located_orders`` filtered to valid deliveries."""
        return facts.deliveries(self.located_orders)

    @_stored_or_derived_property("mart_satisfaction")
    def order_ratings(self) -> DataFrame:
        """Rated reviews with their order's month and durations."""
        return self._ratings_with(self.timed_orders)

    @_stored_or_derived_property("mart_satisfaction")
    def addressed_ratings(self) -> DataFrame:
        """``order_ratings`` with the customer's state."""
        return self._ratings_with(
            enrich.with_customer(self.timed_orders, self.customer_addresses)
        )

    @_stored_or_derived_property("mart_satisfaction")
    def seller_ratings(self) -> DataFrame:
        """``order_ratings`` with the order's main seller."""
        main_sellers = satisfaction.get_main_sellers(self.fact_order_items)
        return self._ratings_with(self.timed_orders, main_sellers)

    @_stored_or_derived_property("mart_satisfaction")
    def category_ratings(self) -> DataFrame:
        """Rated reviews with their order's main category."""
        return self._ratings_with(self.main_categories)

    @cached_property
    def main_categories(self) -> DataFrame:
        """The main seller and category of each order that has items."""
        return satisfaction.main_categories(self.fact_order_items, self.dim_products)

    @_stored_or_derived_property("mart_seller_performance")
    def seller_months(self) -> DataFrame:
        """The seller performance mart without seller addresses."""
        return seller_performance.seller_months(
            self.fact_order_items, self.timed_orders, self.fact_reviews
        )

    def _ratings_with(self, *details: DataFrame) -> DataFrame:
        ratings = satisfaction.add_nps_columns(self.fact_reviews)
        return satisfaction.join_order_details(
            ratings, *details, keys_from=self._stored_reviews
        )

    @property
    def _stored_reviews(self) -> DataFrame:
        """Reviews that can be scanned for hot keys without deduplicating them first."""
        return (
            self.fact_reviews if self.is_stored("fact_reviews") else self.order_reviews
        )
