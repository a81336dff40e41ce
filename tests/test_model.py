"""Tests for fact tables and marts on a small dataset with hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from cartlake.model.tables import Tables
from tests.support import collect_sorted_tuples, write_sources


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Build tables where order "a" has three items in two categories, two payments and two reviews."""

    def make_update(update_id, status, updated_at):
        return {
            "update_id": update_id,
            "order_id": "a",
            "order_status": status,
            "updated_at": updated_at,
        }

    folder = write_sources(
        tmp_path_factory.mktemp("model"),
        geolocation=[
            ("1001", -10.0, -40.0, "alta", "SP"),
            ("01001", -12.0, None, "alta", "sp "),
            ("01001", 0.0, 0.0, "baixa", "MG"),
        ],
        category_translation=[("vasos", "pots")],
        customers=[
            ("c1", "ana", "1001", " alta", "sp"),
            ("c2", "ana", "2", "baixa", "RJ"),
            ("c3", None, "3", "x", "RJ"),
            ("c4", None, "4", "x", "RJ"),
        ],
        sellers=[("s1", "01001", "alta", "SP")] * 2,
        products=[("p1", "vasos"), ("p1", "vasos"), ("p2", "redes")],
        shop_orders=[
            (
                "a",
                "c1",
                " Delivered",
                "2023-01-01",
                None,
                None,
                "2023-01-13 12:00",
                "2023-01-11",
            ),
            (
                "b",
                "c2",
                "delivered",
                "2023-02-01",
                None,
                None,
                "2023-01-31",
                "2023-02-11",
            ),
            ("c", "c3", "canceled", "2023-02-01"),
        ],
        order_items=[
            ("a", 3, "p1", "s1", None, 10, 1),
            ("a", 4, "p1", "s1", None, 10, 1),
            ("a", 2, "p2", None, None, 30, 3),
            ("c", 1, "p1", "s1", None, 99, 9),
        ],
        order_payments=[
            ("a", 1, "voucher", 1, 5),
            ("a", 2, "credit_card", 4, 50),
            ("c", 1),
        ],
        order_reviews=[
            ("r1", "a", 1, None, None, "2023-01-14", "2023-01-15"),
            ("r1", "a", 5, None, None, "2023-01-14", "2023-01-16"),
            ("r2", "a", 3, None, None, "2023-01-14", "2023-01-15"),
            ("r3", "gone", None),
        ],
        order_updates=[
            make_update(1, None, "2023-01-01"),
            make_update(2, "shipped", "2023-01-02"),
            make_update(2, "shipped", "2023-01-02"),
            make_update(3, " SHIPPED", "2023-01-03"),
            make_update(4, None, "2023-01-03"),
        ],
    )
    return Tables.from_folder(spark, folder)


def test_repeat_customer_is_flagged_before_deduplication(tables):
    assert collect_sorted_tuples(tables.dim_customers) == [
        ("c2", "ana", "00002", "Baixa", "RJ", True),
        ("c4", None, "00004", "X", "RJ", False),
    ]


def test_zip_prefix_in_two_states_resolves_to_one_point(tables):
    assert tables.dim_geolocation.count() == 2
    assert collect_sorted_tuples(tables.zip_points) == [
        ("01001", "SP", -11.0, -40.0, 2, 3, 2)
    ]


def test_order_totals_distinguish_missing_detail_rows_from_null_values(tables):
    columns = (
        "order_id",
        "total_items",
        "total_sellers",
        "payment_types",
        "avg_review_score",
    )
    assert collect_sorted_tuples(tables.fact_orders, *columns) == [
        ("a", 3, 1, "credit_card,voucher", 3.0),
        ("b", None, None, None, None),
        ("c", 1, 1, "", None),
    ]


def test_sales_mart_counts_each_item_once_unlike_legacy_fanout(tables):
    columns = (
        "product_category_name_english",
        "customer_state",
        "total_revenue",
        "total_gmv",
    )
    assert collect_sorted_tuples(tables.mart_sales, *columns) == [
        (None, "RJ", None, None),
        ("pots", "SP", 20, 22),
        ("redes", "SP", 30, 33),
    ]
    assert collect_sorted_tuples(tables.mart_sales_fanout, *columns) == [
        (None, "RJ", None, None),
        ("pots", "SP", 100, 110),
        ("redes", "SP", 50, 55),
    ]


def test_delivery_uses_seller_of_first_item_even_if_null(tables):
    columns = (
        "order_id",
        "delay_days",
        "customer_lat",
        "seller_state",
        "delivery_route",
    )
    assert collect_sorted_tuples(tables.mart_delivery, *columns) == [
        ("a", 2.5, -11.0, None, "SP")
    ]


def test_reviews_deduplicate_by_latest_answer_and_keep_orphans(tables):
    columns = ("review_id", "main_category", "response_time_hours", "nps_category")
    assert collect_sorted_tuples(tables.mart_satisfaction, *columns) == [
        ("r1", "redes", 48.0, "promoter"),
        ("r2", "redes", 24.0, "detractor"),
        ("r3", None, None, "detractor"),
    ]


@pytest.mark.parametrize(
    ("mart", "revenue"),
    [
        ("mart_seller_performance", Decimal(20)),
        ("mart_seller_performance_fanout", Decimal(40)),
    ],
)
def test_review_fanout_doubles_seller_revenue_only_in_legacy_mart(
    tables, mart, revenue
):
    columns = (
        "total_orders",
        "total_revenue",
        "avg_review_score",
        "on_time_rate",
        "seller_tier",
    )
    actual = collect_sorted_tuples(tables[mart].where("seller_id = 's1'"), *columns)
    assert actual == [(1, revenue, 4.0, 0.0, "Regular")]


def test_reverting_to_earlier_status_starts_new_history_period(tables):
    jan_1, jan_2, jan_3 = (datetime(2023, 1, day) for day in (1, 2, 3))
    assert collect_sorted_tuples(tables.order_status_history) == [
        ("a", 1, None, jan_1, jan_2, False, 1),
        ("a", 2, "shipped", jan_2, jan_3, False, 2),
        ("a", 3, None, jan_3, None, True, 1),
    ]
