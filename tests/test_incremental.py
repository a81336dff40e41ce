"""Tests for incremental upserts into stored tables, including recovery after an interruption."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cartlake.functions.times import timestamp_ntz_literal
from cartlake.model.columns import MONTH
from cartlake.model.tables import MART_KEYS, Tables
from cartlake.operators.upsert import upsert
from cartlake.plans import incremental, queries
from cartlake.quality.queries import gold_restatements
from cartlake.session import create_summary_df
from cartlake.sources import storage
from cartlake.sources.partitioned import HighWaterMark, PartitionedTable
from tests.support import (
    SQL,
    assert_same_rows,
    list_data_files,
    frame,
    run_duckdb_query,
    collect_sorted_tuples,
    write_updated_sources,
    write_sources,
)


class SimulatedInterruption(Exception):
    """Raised to simulate the application stopping mid-run."""


def interrupt(*_arguments):
    raise SimulatedInterruption


@pytest.fixture
def versions(spark):
    return lambda *rows: create_summary_df(
        spark, rows, "key string, part string, version int"
    )


@pytest.fixture
def table(spark, tmp_path, versions):
    initial_df = versions(
        ("a", "x", 1), ("b", None, 1), (None, "y", 5), ("c", "z", 1), ("d", "x", 1)
    )
    table = PartitionedTable(spark, str(tmp_path / "table"), initial_df.schema, "part")
    table.replace_all(initial_df)
    return table


def test_upsert_moves_rows_across_partitions_and_skips_unaffected_partitions(
    table, versions
):
    unaffected_files = list_data_files(f"{table.path}/part=z")
    changes = versions(("b", "x", 2), ("b", "x", 2), (None, "x", 4), ("e", "new", 1))
    for _ in range(2):
        upsert(table, changes, "key", ["version"])
        assert collect_sorted_tuples(table.read()) == [
            (None, "y", 5),
            ("a", "x", 1),
            ("b", "x", 2),
            ("c", "z", 1),
            ("d", "x", 1),
            ("e", "new", 1),
        ]
    assert list_data_files(f"{table.path}/part=z") == unaffected_files
    assert not storage.has_glob_match(table.spark, table.path, "_standby/part=*")


def test_upsert_of_stale_changes_writes_nothing(table, versions):
    files_before = list_data_files(table.path)
    upsert(table, versions(("a", "x", 1), (None, "x", 4)), "key", ["version"])
    assert list_data_files(table.path) == files_before


def test_small_upsert_writes_once_without_shuffling_unchanged_rows(
    table, versions, monkeypatch
):
    plans = []
    original_write = PartitionedTable._write

    def capture_plan_and_write(self, df, folder):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(self, df, folder)

    monkeypatch.setattr(PartitionedTable, "_write", capture_plan_and_write)
    upsert(table, versions(("a", "x", 2)), "key", ["version"])
    [plan] = plans
    assert "Exchange" not in plan[: plan.index("FileScan")] and "LeftAnti" in plan


def test_interrupted_partition_swap_recovers_without_data_loss(
    table, versions, monkeypatch
):
    move_side_effects = [interrupt, storage.move]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(storage, "move", lambda *paths: move_side_effects.pop()(*paths))
        upsert(table, versions(("a", "x", 2)), "key", ["version"])
    assert table.read(["x"]).count() == 0

    upsert(table, versions(("a", "x", 3)), "key", ["version"])
    table.recover()
    assert collect_sorted_tuples(table.read(["x"])) == [("a", "x", 3), ("d", "x", 1)]


def test_partition_replace_rejects_path_traversal(table, versions):
    with pytest.raises(ValueError, match="label"):
        table.replace(["x/../part=z"], versions(("a", "x", 2)))
    assert collect_sorted_tuples(table.read(["z"])) == [("c", "z", 1)]


def test_high_water_mark_is_monotonic(spark, tmp_path):
    high_water_mark = HighWaterMark(spark, str(tmp_path / "mark"))
    latest = datetime(2023, 5, 1, 6, 0, 0, 17)
    assert high_water_mark.read() is None
    assert [
        high_water_mark.advance(ts)
        for ts in (datetime.min, latest, datetime(2023, 1, 1))
    ] == [
        datetime.min,
        latest,
        latest,
    ]
    assert high_water_mark.read() == latest


def test_order_merge_resumes_from_stored_high_water_mark(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables.from_folder(spark, awkward_dir)
    snapshot = tables.shop_orders
    change_feed = tables.order_updates
    orders = incremental.CurrentOrders(spark, str(tmp_path))
    with pytest.raises(ValueError, match="start_from"):
        orders.merge(change_feed)
    orders.start_from(snapshot)
    orders.merge(change_feed, datetime(2023, 11, 4))
    high_water_mark = orders.mark.read()
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterruption):
        patch.setattr(HighWaterMark, "advance", interrupt)
        orders.merge(change_feed, datetime(2023, 11, 8))
    assert orders.mark.read() == high_water_mark

    stale_update = {"update_id": 0, "order_id": "old", "extracted_at": "2023-11-02"}
    restarted = incremental.CurrentOrders(spark, str(tmp_path))
    restarted.start_from(snapshot)
    restarted.merge(change_feed.union(frame(spark, "order_updates", [stale_update])))
    assert_same_rows(
        restarted.read(),
        run_duckdb_query(awkward_dir, SQL["orders_incremental_upsert"]),
    )

    files_before = list_data_files(tmp_path)
    restarted.merge(change_feed)
    assert list_data_files(tmp_path) == files_before


def test_incremental_sales_refresh_matches_full_rebuild(spark, source_dir, tmp_path):
    actual = queries.mart_sales_incremental(spark, source_dir)
    assert_same_rows(
        actual,
        run_duckdb_query(
            write_updated_sources(source_dir, tmp_path), SQL["mart_sales"]
        ),
    )


def make_order_update(update_id, order_id, status, purchased_at, updated_at):
    return (
        update_id,
        order_id,
        None,
        status,
        purchased_at,
        None,
        None,
        None,
        None,
        updated_at,
        updated_at,
    )


def test_refresh_rewrites_only_affected_months_and_drops_empty_partitions(
    spark, tmp_path
):
    folder = write_sources(
        tmp_path / "source",
        shop_orders=[
            ("kept", None, "delivered", "2023-01-10"),
            ("canceled", None, "delivered", "2023-02-10"),
            ("wandering", None, "shipped", None),
        ],
        order_updates=[
            make_order_update(1, "canceled", "canceled", "2023-02-10", "2023-06-01"),
            make_order_update(2, "wandering", "shipped", "2023-03-10", "2023-06-01"),
            make_order_update(3, "wandering", "shipped", "2023-04-10", "2023-06-02"),
        ],
    )
    tables = Tables.from_folder(spark, folder)
    sales = incremental.CurrentSales(spark, str(tmp_path / "mart"), tables)
    sales.start()
    january_partition = tmp_path / "mart" / "table" / "order_year_month=2023-01"
    january_files = list_data_files(january_partition)
    for day, rebuilt_months, month in (
        (1, {None, "2023-02", "2023-03"}, "2023-03"),
        (2, {"2023-03", "2023-04"}, "2023-04"),
        (2, set(), "2023-04"),
    ):
        is_extracted = col("extracted_at") <= timestamp_ntz_literal(
            datetime(2023, 6, day)
        )
        assert (
            set(sales.refresh(tables.order_updates.where(is_extracted)))
            == rebuilt_months
        )
        assert collect_sorted_tuples(sales.read(), "order_year_month") == [
            ("2023-01",),
            (month,),
        ]
    assert january_files and list_data_files(january_partition) == january_files


def test_restatements_count_added_removed_and_changed_rows(spark, sample_dir, tmp_path):
    def differs(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return not math.isclose(left, right, rel_tol=0, abs_tol=1e-8)
        return left != right

    folders = (sample_dir, write_updated_sources(sample_dir, tmp_path))
    expected = set()
    for mart, key_columns in MART_KEYS.items():
        old_rows, new_rows = (
            {
                (row[MONTH], *map(row.get, key_columns)): row.values()
                for row in run_duckdb_query(folder, SQL[mart])
            }
            for folder in folders
        )
        for month in {key[0] for key in old_rows | new_rows}:
            old_keys, new_keys = (
                {key for key in rows if key[0] == month}
                for rows in (old_rows, new_rows)
            )
            changed_keys = {
                key
                for key in old_keys & new_keys
                if any(map(differs, old_rows[key], new_rows[key]))
            }
            counts = map(
                len,
                (
                    old_keys,
                    new_keys,
                    new_keys - old_keys,
                    old_keys - new_keys,
                    changed_keys,
                ),
            )
            expected.add((mart, month, *counts))
    assert set(collect_sorted_tuples(gold_restatements(spark, sample_dir))) == expected
