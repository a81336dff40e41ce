"""Running sales totals from the order item stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.measures import money_total, sum_columns
from cartlake.model.columns import MONTH
from cartlake.model.enrich import join_order_items, with_category
from cartlake.model.facts import fact_order_items
from cartlake.operators.joins import prefilter_by_keys
from cartlake.streaming.job import StreamJob


class CategoryGmv(StreamJob):
    """Aggregates item counts and GMV by purchase month and category for the given sales orders.

    The joins run in ``foreachBatch`` because stream-static joins would shuffle the full static
    tables in every batch and could not adapt to skew. Running totals alternate between two folders,
    which makes replays idempotent: a replayed batch starts from the same previous totals.
    """

    inputs = ("order_items",)
    stored_inputs = ("sales_orders", "dim_products")
    columns = (
        "order_year_month string, category string, total_items bigint, free_shipping_items bigint,"
        " total_gmv decimal(30,2)"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sales_orders: DataFrame,
        dim_products: DataFrame,
    ):
        super().__init__(spark, folder)
        self.orders = sales_orders
        self.products = dim_products

    def _writer(self, items: DataFrame) -> DataStreamWriter:
        required_columns = ["order_id", "product_id", "is_free_shipping", "gmv"]
        return (
            fact_order_items(items)
            .select(required_columns)
            .writeStream.foreachBatch(self._add)
        )

    def _add(self, items: DataFrame, batch_id: int) -> None:
        orders = prefilter_by_keys(self.orders, items, "order_id")
        products = prefilter_by_keys(self.products, items, "product_id")
        partial_totals = with_category(
            join_order_items(orders, items), products, keys_from=items
        ).select(
            MONTH,
            "category",
            lit(1).alias("total_items"),
            when(col("is_free_shipping"), 1).otherwise(0).alias("free_shipping_items"),
            col("gmv").alias("total_gmv"),
        )
        if batch_id > 0:
            partial_totals = partial_totals.unionByName(
                self._totals_after(batch_id - 1)
            )
        totals = partial_totals.groupBy(MONTH, "category").agg(
            *sum_columns("total_items", "free_shipping_items"),
            money_total("total_gmv").alias("total_gmv"),
        )
        totals.write.mode("overwrite").parquet(self._turn(batch_id))
        self._overwrite(self._totals_after(batch_id))

    def _turn(self, batch_id: int) -> str:
        return f"{self.folder}/running/{'odd' if batch_id % 2 else 'even'}"

    def _totals_after(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.columns).parquet(self._turn(batch_id))
