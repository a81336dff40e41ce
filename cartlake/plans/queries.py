"""Entry points that run the lake's jobs against a directory of source tables.

Each job writes its tables to the lake at ``lake_dir``, or to a new lake in the shared folder.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cartlake.model.columns import MONTH
from cartlake.model.dimensions import deduplicate_and_rename_products
from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.plans import incremental
from cartlake.plans.daily_changes import apply_changes
from cartlake.plans.dashboard import build_dashboard
from cartlake.plans.publish import publish
from cartlake.sources.files import ParquetFolder
from cartlake.sources.lake import Lake

_CATCH_UP_RUNS = 3


def products_schema_overwrite(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Register the raw products, then overwrite them with deduplicated rows and renamed columns."""
    staging = Lake.at(spark, lake_dir).layer("staging")
    products = ParquetFolder(spark, source_dir).read("products")
    staging.replace("products", products)
    staging.replace("products", deduplicate_and_rename_products(products))
    return staging.read_registered("products")


def orders_incremental_upsert(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the orders table in batches."""
    source = ParquetFolder(spark, source_dir)
    orders = incremental.CurrentOrders(
        spark, Lake.at(spark, lake_dir).live.path("orders")
    )
    orders.start_from(source.read("shop_orders"))
    orders.catch_up(source.read("order_updates"), _CATCH_UP_RUNS)
    return orders.read()


def mart_sales_incremental(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the sales mart partitioned by month, then rebuild only the months with changes."""
    tables = Tables.from_folder(spark, source_dir)
    folder = Lake.at(spark, lake_dir).live.path("mart_sales")
    sales = incremental.CurrentSales(spark, folder, tables)
    sales.start()
    sales.refresh(tables.order_updates)
    return sales.read()
