"""Update tables incrementally from the order change feed instead of rebuilding them."""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cartlake.functions.times import timestamp_ntz_literal, year_month
from cartlake.model.columns import MONTH, PURCHASED
from cartlake.model.details import prefilter_order_details
from cartlake.model.history import VERSION_ORDER
from cartlake.model.tables import Tables
from cartlake.operators.sizes import materialize_if_large
from cartlake.operators.upsert import upsert
from cartlake.sources import storage
from cartlake.sources.partitioned import HighWaterMark, PartitionedTable, Partitions
from cartlake.sources.schemas import SHOP_ORDERS
from cartlake.sources.scratch import delete_materialized, materialize_with_metric

# Refreshes downstream tables. Receives the affected months, all current orders in those months,
# and a DataFrame containing the ``order_id`` of every changed order.
RebuildCallback = Callable[[Partitions, DataFrame, DataFrame], object]


@dataclass(frozen=True)
class CurrentOrders:
    """The latest version of every order, stored under ``folder`` with its high-water mark.

    Partitioned by purchase month. Most changes affect recent orders, so a merge rewrites little.
    """

    spark: SparkSession
    folder: str

    @property
    def mark(self) -> HighWaterMark:
        """The ``extracted_at`` timestamp up to which the feed has been merged."""
        return HighWaterMark(self.spark, f"{self.folder}/mark")

    def read(self) -> DataFrame:
        """Read the orders; ``update_id`` and ``updated_at`` are set only on rows from the feed."""
        return self._table.read().drop(MONTH)

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial snapshot. No-op if the table is already initialized."""
        if self.mark.read() is None:
            unversioned = orders.selectExpr(
                "*",
                "bigint(NULL) AS update_id",
                "cast(NULL AS timestamp_ntz) AS updated_at",
            )
            self._table.replace_all(self._storable(unversioned))
            self.mark.advance(datetime.min)

    def merge(
        self,
        updates: DataFrame,
        cut_off: datetime | None = None,
        rebuild: RebuildCallback | None = None,
    ) -> list[str | None]:
        """Merge changes extracted after the high-water mark and up to ``cut_off``, then advance it.

        Returns the months that orders changed in, moved into or moved out of; ``rebuild`` receives
        them before the mark advances. They are recorded in a write-ahead log before the orders are
        modified, so the next run can complete a run interrupted at any point.
        """
        since = self.mark.read()
        if since is None:
            raise ValueError(
                f"there is no mark in {self.folder}; call start or start_from first"
            )
        changes, max_extracted_at = _materialize_changes_between(
            updates, since, cut_off
        )
        wal_dir = f"{self.folder}/changed_months/{since:%Y%m%dT%H%M%S.%f}"

        def record_changed_months(months: Partitions) -> None:
            storage.create_text_file(
                self.spark, f"{wal_dir}/{uuid.uuid4().hex}", json.dumps([*months])
            )

        months = set()
        if max_extracted_at is not None:
            is_resumed = bool(storage.list_folder(self.spark, wal_dir))
            upsert(
                self._table,
                self._storable(changes),
                "order_id",
                VERSION_ORDER,
                record_changed_months,
            )
            for name in storage.list_folder(self.spark, wal_dir):
                months.update(
                    json.loads(storage.read_text(self.spark, f"{wal_dir}/{name}"))
                )
            if rebuild and months:
                orders = materialize_if_large(
                    self._table.read(months).select(SHOP_ORDERS.columns)
                )
                # An interrupted run may have merged other changes, so treat all orders as changed.
                rebuild(months, orders, orders if is_resumed else changes)
            self.mark.advance(max_extracted_at)
        delete_materialized(changes)
        return list(months)

    def catch_up(self, updates: DataFrame, num_batches: int) -> None:
        """Process a change feed backlog in ``num_batches`` merges."""
        for cut_off in compute_even_cut_offs(updates, num_batches):
            self.merge(updates, cut_off)

    @property
    def _table(self) -> PartitionedTable:
        ddl = f"{SHOP_ORDERS.ddl}, update_id bigint, updated_at timestamp_ntz, {MONTH} string"
        path = f"{self.folder}/table"
        return PartitionedTable(self.spark, path, StructType.fromDDL(ddl), MONTH)

    @staticmethod
    def _storable(versions: DataFrame) -> DataFrame:
        month = year_month(PURCHASED).alias(MONTH)
        return versions.select(*SHOP_ORDERS.columns, "update_id", "updated_at", month)


@dataclass(frozen=True)
class CurrentSales:
    """The incrementally maintained sales mart, stored under ``folder`` and partitioned by month.

    ``snapshot`` provides the orders before any changes, plus all other tables. The mart keeps its
    own ``CurrentOrders``, so a refresh reads only new changes and the months they affect.
    """

    spark: SparkSession
    folder: str
    snapshot: Tables

    def read(self) -> DataFrame:
        """Read the sales mart."""
        return self._table.read()

    def start(self) -> None:
        """Write the initial mart from the snapshot. No-op if the table is already initialized."""
        if self._orders.mark.read() is None:
            self._table.replace_all(self.snapshot.mart_sales)
            self._orders.start_from(self.snapshot.shop_orders)

    def refresh(self, updates: DataFrame) -> list[str | None]:
        """Rebuild and return the months that newly changed orders were in or are now in."""
        return self._orders.merge(updates, rebuild=self._rebuild)

    def _rebuild(
        self, months: Partitions, orders: DataFrame, _changes: DataFrame
    ) -> None:
        detail_names = (
            "order_items",
            "order_payments",
            "fact_order_items",
            "customer_addresses",
        )
        tables = Tables(
            prefilter_order_details(self.snapshot, orders, *detail_names)
        ).with_tables(shop_orders=orders, dim_products=self.snapshot.dim_products)
        self._table.replace(months, tables.mart_sales)

    @property
    def _orders(self) -> CurrentOrders:
        return CurrentOrders(self.spark, f"{self.folder}/orders")

    @property
    def _table(self) -> PartitionedTable:
        schema = self.snapshot.mart_sales.schema
        return PartitionedTable(self.spark, f"{self.folder}/table", schema, MONTH)


def compute_even_cut_offs(
    updates: DataFrame, num_batches: int
) -> list[datetime | None]:
    """Return cut-offs that split the feed into equal time intervals; the last is unbounded."""
    first, last = updates.agg(F.min("extracted_at"), F.max("extracted_at")).first()
    if first is None:
        return []
    return [
        *(first + (last - first) * i / num_batches for i in range(1, num_batches)),
        None,
    ]


def _materialize_changes_between(
    updates: DataFrame, since: datetime, cut_off: datetime | None
) -> tuple[DataFrame, datetime | None]:
    """Materialize changes in ``(since, cut_off]`` and return them with their max ``extracted_at``.

    Changes extracted while this batch is being processed are left for the next run.
    """
    changes = updates.where(col("extracted_at") > timestamp_ntz_literal(since))
    if cut_off is not None:
        changes = changes.where(col("extracted_at") <= timestamp_ntz_literal(cut_off))
    changes, max_extracted_at = materialize_with_metric(
        changes, F.max("extracted_at").cast("string")
    )
    return changes, max_extracted_at and datetime.fromisoformat(max_extracted_at)
