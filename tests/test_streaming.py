"""Test the streaming jobs with late and duplicate rows, restarting them after each input batch."""

import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from cartlake.model.tables import Tables
from cartlake.sources.files import read_file_stream
from cartlake.sources.lake import Lake
from cartlake.streaming.bronze import BronzeAppend
from cartlake.streaming.orders import DailyStatusCounts, OrderState, OverdueOrders
from cartlake.streaming.reviews import BadReviewAlerts, ReviewFact
from cartlake.streaming.sales import CategoryGmv
from tests.marketplace import generate_edge_case_marketplace
from tests.support import (
    SQL,
    make_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job on one batch of rows per input.

    It writes the batches to the landing directories, waits for the job to process them
    and returns the job's output table.
    """

    def run_job(job, *batches):
        streams = []
        for table, rows in zip(job.inputs, batches, strict=True):
            landing_dir = Path(tmp_path, "landing", table)
            landing_dir.mkdir(parents=True, exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(table, rows),
                    landing_dir / f"{uuid.uuid4().hex}.parquet",
                )
            streams.append(read_file_stream(spark, str(landing_dir), table))
        job.start(*streams).awaitTermination()
        return job.read()

    return run_job


def make_order_version(
    update_id,
    order_id,
    status,
    updated_at,
    received=None,
    promised=None,
    extracted=None,
):
    return {
        "update_id": update_id,
        "order_id": order_id,
        "order_status": status,
        "order_purchase_timestamp": "2023-01-01",
        "order_delivered_customer_date": received,
        "order_estimated_delivery_date": promised,
        "updated_at": updated_at,
        "extracted_at": extracted or updated_at,
    }


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_bronze_ingests_each_row_exactly_once(spark, deliver, folder, table_format):
    job = BronzeAppend(
        Lake(spark, folder, table_format, schema="landed").bronze, "order_payments"
    )
    assert deliver(job, []).count() == 0
    deliver(job, [("a", 1, " Voucher", None, None)])
    deliver(job, [("a", 2, None, 0, "0")])
    bronze_df = deliver(job, [])
    assert collect_sorted_tuples(
        bronze_df, "payment_sequential", "payment_type", "_bronze_source"
    ) == [
        (1, " Voucher", "source.order_payments"),
        (2, None, "source.order_payments"),
    ]
    assert bronze_df.select("_bronze_batch_id").dropna().distinct().count() == 2
    assert_same_rows(spark.table("landed.bronze_order_payments"), bronze_df)


def test_bronze_append_rejects_table_with_existing_full_load(spark, deliver, folder):
    bronze = Lake(spark, folder, schema="landed").bronze
    bronze.replace("sellers", spark.range(1))
    with pytest.raises(ValueError, match="full load"):
        deliver(BronzeAppend(bronze, "sellers"), [])


def test_order_state_keeps_latest_version(spark, deliver, folder):
    job = OrderState(spark, folder)
    delivered = make_order_version(
        5, "a", " Delivered", "2023-01-09", "2023-01-08 12:00", "2023-01-10"
    )
    deliver(job, [delivered, make_order_version(1, "b", "created", "2023-01-01")])
    undated = make_order_version(2, "b", None, "2023-01-01") | {
        "order_purchase_timestamp": None
    }
    state_df = deliver(
        job, [make_order_version(9, "a", "shipped", "2023-01-03"), delivered, undated]
    )
    assert collect_sorted_tuples(state_df.drop("updated_at", "customer_id")) == [
        ("a", 5, "delivered", "2023-01", 7.5, -1.5, True),
        ("b", 2, None, None, None, None, None),
    ]


def test_daily_counts_deduplicate_replays_and_group_late_updates_by_event_date(
    spark, deliver, folder
):
    job = DailyStatusCounts(spark, folder)
    on_time = make_order_version(
        1, "a", "shipped", "2023-01-01 08:00", extracted="2023-01-02 08:00"
    )
    late = make_order_version(
        3, "b", "SHIPPED ", "2023-01-01 07:00", extracted="2023-01-02 07:00:00.000001"
    )
    deliver(job, [on_time, make_order_version(2, "a", None, "2023-06-01")])
    assert collect_sorted_tuples(deliver(job, [on_time, late, late])) == [
        (date(2023, 1, 1), "shipped", 2, 1, datetime(2023, 1, 1, 8)),
        (date(2023, 6, 1), None, 1, 0, datetime(2023, 6, 1)),
    ]


def test_failed_batch_write_leaves_table_unchanged(spark, deliver, folder):
    job = DailyStatusCounts(spark, folder)
    before = collect_sorted_tuples(
        deliver(job, [make_order_version(1, "a", "shipped", "2023-01-01")])
    )
    with pytest.raises(Exception, match="disk full"):
        job._overwrite(
            job.read().withColumn("updates", raise_error("disk full").cast("long"))
        )
    assert collect_sorted_tuples(job.read()) == before


def test_overdue_orders_use_event_time_and_stay_resolved_after_late_updates(
    spark, deliver, folder
):
    def run_overdue_job(*versions):
        return collect_sorted_tuples(
            deliver(OverdueOrders(spark, folder), versions), "order_id", "overdue_days"
        )

    assert (
        run_overdue_job(
            make_order_version(1, "a", None, "2023-01-10", promised="2023-01-10")
        )
        == []
    )
    assert run_overdue_job(
        make_order_version(2, "b", "canceled", "2023-01-11 12:00")
    ) == [("a", 1.5)]
    assert (
        run_overdue_job(
            make_order_version(
                4, "a", "shipped", "2023-01-11", "2023-01-11", "2023-01-10"
            )
        )
        == []
    )
    assert run_overdue_job(
        make_order_version(
            3, "a", "shipped", "2023-01-10 06:00", promised="2023-01-10"
        ),
        make_order_version(5, "c", "approved", "2023-01-02", promised="2023-01-09"),
    ) == [("c", 2.5)]


def test_streaming_review_fact_matches_sql_definition(
    spark, deliver, folder, awkward_dir
):
    reviews = generate_edge_case_marketplace()["order_reviews"]
    for batch_index in range(3):
        actual_df = deliver(ReviewFact(spark, folder), reviews[batch_index::3])
    assert_same_rows(actual_df, run_duckdb_query(awkward_dir, SQL["fact_reviews"]))


def test_alerts_are_emitted_once_regardless_of_arrival_order(spark, deliver, folder):
    def make_review(review_id, order_id, score, answered_at):
        return (review_id, order_id, score, None, None, None, answered_at)

    job = BadReviewAlerts(spark, folder)
    delivery_update = make_order_version(
        1, "a", "DELIVERED", "2023-01-01", received="2023-01-01"
    )
    early_review = make_review("early", "b", 1, "2023-03-01 06:00")
    assert deliver(job, [delivery_update], [early_review]).count() == 0
    deliver(
        job,
        [make_order_version(2, "b", "delivered", "2023-09-01", received="2023-03-01")],
        [
            make_review("at once", "a", 2, "2023-01-01"),
            make_review("last moment", "a", 0, "2023-01-08"),
            make_review("too late", "a", 1, "2023-01-08 00:00:00.000001"),
            make_review("too soon", "a", 1, "2022-12-31 23:59:59.999999"),
            make_review("content", "a", 3, "2023-01-02"),
            make_review(None, "a", 1, "2023-01-02"),
        ],
    )
    alerts_df = deliver(job, [delivery_update | {"update_id": 3}], [early_review])
    assert collect_sorted_tuples(alerts_df, "review_id", "hours_after_delivery") == [
        ("at once", 0.0),
        ("early", 6.0),
        ("last moment", 168.0),
    ]


def test_category_gmv_is_idempotent_on_batch_replay(
    spark, deliver, folder, awkward_dir, as_if_large
):
    class FailBeforeCommitJob(CategoryGmv):
        def _add(self, items_df, batch_id):
            super()._add(items_df, batch_id)
            raise RuntimeError("stopped")

    items = generate_edge_case_marketplace()["order_items"]
    static_tables = Tables.from_folder(spark, awkward_dir).named(
        CategoryGmv.stored_inputs
    )
    deliver(CategoryGmv(spark, folder, **static_tables), items[0::3])
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(FailBeforeCommitJob(spark, folder, **static_tables), items[1::3])
    totals_df = deliver(CategoryGmv(spark, folder, **static_tables), items[2::3])

    expected = {}
    for line in run_duckdb_query(awkward_dir, SQL["sales_lines"]):
        if line["order_item_id"] is not None:
            key = line["order_year_month"], line["category"]
            item_count, free_shipping_count, gmv = expected.get(key, (0, 0, 0))
            expected[key] = (
                item_count + 1,
                free_shipping_count + (line["freight_value"] == 0),
                gmv + (line["gmv"] or 0),
            )
    assert {row[:2]: row[2:] for row in collect_sorted_tuples(totals_df)} == expected
