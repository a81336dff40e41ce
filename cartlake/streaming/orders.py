"""Streaming views over the order change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, to_date, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartlake.functions.text import clean_label
from cartlake.functions.times import (
    DAY,
    elapsed_precise,
    timestamp_ntz_literal,
    year_month,
)
from cartlake.model.columns import MONTH, PROMISED, RECEIVED
from cartlake.model.facts import timed_orders
from cartlake.model.history import VERSION_ORDER
from cartlake.operators.upsert import upsert
from cartlake.sources.partitioned import HighWaterMark, PartitionedTable
from cartlake.streaming.job import StreamJob

TERMINAL_STATUSES = ("delivered", "canceled", "unavailable")
LATE_AFTER_HOURS = 24


class OrderState(StreamJob):
    """Upserts each order's current status and delay from its latest version."""

    inputs = ("order_updates",)
    columns = (
        "order_id string, update_id bigint, updated_at timestamp_ntz, customer_id string,"
        " order_status string, order_year_month string, delivery_time_days double,"
        " delay_days double, is_on_time boolean"
    )

    def _writer(self, updates: DataFrame) -> DataStreamWriter:
        states = timed_orders(updates).select(StructType.fromDDL(self.columns).names)
        return states.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        table = PartitionedTable(
            batch_df.sparkSession, self.path, batch_df.schema, MONTH
        )
        upsert(table, batch_df, "order_id", VERSION_ORDER)


class DailyStatusCounts(StreamJob):
    """Counts updates per day and status.

    Replayed updates are deduplicated, and late updates are counted under their event date.
    """

    inputs = ("order_updates",)
    columns = (
        "update_date date, order_status string, updates bigint, late_updates bigint,"
        " last_updated_at timestamp_ntz"
    )

    def _writer(self, updates: DataFrame) -> DataStreamWriter:
        versions = updates.select(
            "update_id",
            "updated_at",
            clean_label("order_status").alias("order_status"),
            expr(
                f"extracted_at > updated_at + INTERVAL {LATE_AFTER_HOURS} HOURS AS is_late"
            ),
        ).dropDuplicates(["update_id"])
        counts = versions.groupBy(
            to_date("updated_at").alias("update_date"), "order_status"
        ).agg(
            count("*").alias("updates"),
            count_if("is_late").alias("late_updates"),
            F.max("updated_at").alias("last_updated_at"),
        )
        writer = counts.writeStream.outputMode("complete")
        return writer.foreachBatch(
            lambda all_counts, _batch_id: self._overwrite(all_counts)
        )


class OverdueOrders(StreamJob):
    """Tracks open orders past their promised date, as of the feed's latest event time.

    Closed orders are retained so that a late-arriving older version cannot reopen them. They are
    stored in separate partitions, so recomputing the output reads only the open orders.
    """

    inputs = ("order_updates",)
    columns = f"order_id string, order_status string, {PROMISED} timestamp_ntz, overdue_days double"

    def _writer(self, updates: DataFrame) -> DataStreamWriter:
        status = clean_label("order_status")
        is_closed = col(RECEIVED).isNotNull() | status.isin(*TERMINAL_STATUSES)
        versions = updates.select(
            "order_id",
            *VERSION_ORDER,
            status.alias("order_status"),
            PROMISED,
            when(is_closed, year_month("updated_at"))
            .otherwise("open")
            .alias("settled_in"),
        )
        return versions.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        (max_updated_at,) = batch_df.agg(F.max("updated_at")).first()
        if max_updated_at is None:
            return
        spark = batch_df.sparkSession
        orders = PartitionedTable(
            spark, f"{self.folder}/orders", batch_df.schema, "settled_in"
        )
        upsert(orders, batch_df, "order_id", VERSION_ORDER)
        as_of = timestamp_ntz_literal(
            HighWaterMark(spark, f"{self.folder}/clock").advance(max_updated_at)
        )
        overdue = orders.read(["open"]).where(col(PROMISED) < as_of)
        overdue_days = elapsed_precise(PROMISED, as_of, DAY).alias("overdue_days")
        self._overwrite(
            overdue.select("order_id", "order_status", PROMISED, overdue_days)
        )
