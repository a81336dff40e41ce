"""Test that restatements compare only rows affected by order updates but still count all rows."""

from cartlake.model.history import apply_order_updates
from cartlake.model.tables import GOLD_TABLES, Tables
from cartlake.quality import restatements
from cartlake.quality.queries import gold_restatements
from cartlake.session import overridden
from tests.support import collect_sorted_tuples, write_sources


def test_unaffected_rows_are_counted_but_not_compared(spark, tmp_path, monkeypatch):
    def make_order(order_id, status, month):
        return (order_id, None, status, f"{month}-01", None, None, f"{month}-11", None)

    order_months = {"a": "2023-01", "b": "2023-02", "c": "2023-02"}
    source_dir = write_sources(
        tmp_path,
        shop_orders=[
            make_order(order_id, "delivered", month)
            for order_id, month in order_months.items()
        ],
        order_updates=[
            (1, *make_order("c", "canceled", "2023-02"), "2023-06-01", "2023-06-01")
        ],
    )
    compared_tables = {}
    original_restated_rows = restatements.restated_rows

    def spy_restated_rows(before, after):
        compared_tables.update(before)
        return original_restated_rows(before, after)

    monkeypatch.setattr(restatements, "restated_rows", spy_restated_rows)
    assert collect_sorted_tuples(gold_restatements(spark, source_dir)) == [
        ("mart_delivery", "2023-01", 1, 1, 0, 0, 0),
        ("mart_delivery", "2023-02", 2, 1, 0, 1, 0),
        ("mart_sales", "2023-01", 1, 1, 0, 0, 0),
        ("mart_sales", "2023-02", 1, 1, 0, 0, 1),
    ]
    assert collect_sorted_tuples(compared_tables["mart_delivery"], "order_id") == [
        ("c",)
    ]
    assert collect_sorted_tuples(compared_tables["mart_sales"], "order_year_month") == [
        ("2023-02",)
    ]


def test_restatements_match_full_table_comparison(spark, awkward_dir):
    before = Tables.from_folder(spark, awkward_dir)
    after = before.with_tables(
        shop_orders=apply_order_updates(before.shop_orders, before.order_updates)
    )
    expected = collect_sorted_tuples(
        restatements.restated_rows(before.named(GOLD_TABLES), after.named(GOLD_TABLES))
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "256"}):
        assert collect_sorted_tuples(gold_restatements(spark, awkward_dir)) == expected
