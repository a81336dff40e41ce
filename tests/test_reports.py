"""Test the reports against hand-computed results on a small marketplace dataset."""

from datetime import date

import pytest
from pytest import approx

from cartlake.reports import queries
from tests.support import collect_sorted_tuples, write_sources


def make_order(order_id, customer_id, status, *days):
    """Build an order row from MM-DD dates in 2023.

    The dates are, in order: purchase, approval, carrier handoff, delivery and estimated delivery.
    """
    return order_id, customer_id, status, *[day and f"2023-{day}" for day in days]


def make_order_update(update_id, order_id, status, updated_at):
    return {
        "update_id": update_id,
        "order_id": order_id,
        "order_status": status,
        "updated_at": updated_at,
    }


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("small"),
        customers=[
            (name, name, None, None, "RJ") for name in ("ana", "bia", "caio", "davi")
        ],
        sellers=[("big", None, None, "SP"), ("small", None, None, "SP")],
        products=[(name, "toys") for name in ("kite", "ball", "top")],
        shop_orders=[
            make_order(
                "a1", "ana", "delivered", "01-01", "01-02", "01-04", "01-08", "01-10"
            ),
            make_order(
                "b1", "bia", "delivered", "01-02", "01-02", "01-03", "01-05", "01-03"
            ),
            make_order("c1", "caio", "delivered", "01-03", None, None, "01-04", None),
            make_order("a2", "ana", "shipped", "03-01", None, None, None, "03-02"),
            make_order("b2", "bia", "approved", "09-01"),
            make_order(
                "d1", "davi", "delivered", "08-01", None, None, "08-03", "08-10"
            ),
            make_order("void", "caio", "canceled", "02-01"),
        ],
        order_items=[
            ("a1", 1, "kite", "big", None, 40, 0),
            ("a2", 1, "kite", "big", None, 40, 0),
            ("b1", 1, "ball", "small", None, 15, 0),
            ("c1", 1, "top", "small", None, 5, 0),
            ("void", 1, "top", "small", None, 900, 0),
        ],
        order_updates=[
            make_order_update(1, "x", "approved", "2023-01-01"),
            make_order_update(2, "x", "Approved", "2023-01-02"),
            make_order_update(3, "x", "shipped", "2023-01-03"),
            make_order_update(5, "y", "canceled", "2023-01-02"),
            make_order_update(4, "y", "approved", "2023-01-01"),
        ],
    )
    return lambda query, condition="true": collect_sorted_tuples(
        query(spark, source_dir).where(condition)
    )


def test_route_promises(report):
    assert report(queries.route_promises) == [("SP → RJ", 3, 0.5, 5.0, 7, True)]


def test_lead_time_stages(report):
    assert report(queries.lead_time_stages) == [
        ("2023-01", 3, 2, 0.5, 1.5, 3.0),
        ("2023-08", 1, 0, None, None, None),
    ]


def test_repurchases_are_counted_within_fully_elapsed_fixed_window(report):
    assert report(queries.repurchase_by_first_delivery) == [
        (None, 1, 0, 0.0),
        ("até 3 dias de atraso", 1, 0, 0.0),
        ("no prazo", 1, 1, 1.0),
    ]


def test_status_transitions(report):
    assert report(queries.order_status_transitions) == [
        ("approved", "canceled", 1, 24.0, 0.5),
        ("approved", "shipped", 1, 48.0, 0.5),
    ]


def test_seller_concentration(report):
    assert report(queries.category_seller_concentration) == [
        ("toys", 2, 100, "big", 0.8, approx(1 / (0.8**2 + 0.2**2)))
    ]


def test_rfm_scores(report):
    assert report(queries.customer_rfm) == [
        ("ana", 184, 2, 80, 2, 3, 4),
        ("bia", 0, 2, 15, 4, 3, 3),
        ("caio", 241, 1, 5, 1, 1, 2),
        ("davi", 31, 1, 0, 3, 1, 1),
    ]


def test_abc_classes_at_exact_boundaries(report):
    assert report(queries.product_abc_classes) == [
        ("ball", 15, 2, 0.95, "B"),
        ("kite", 80, 1, 0.8, "A"),
        ("top", 5, 3, 1.0, "C"),
    ]


def test_backlog(report):
    assert report(queries.open_order_backlog, "date_reference < '2023-01-07'") == [
        (date(2023, 1, 1), 1, 0, 1, 0),
        (date(2023, 1, 2), 1, 0, 2, 0),
        (date(2023, 1, 3), 1, 0, 3, 0),
        (date(2023, 1, 4), 0, 1, 2, 1),
        (date(2023, 1, 5), 0, 1, 1, 0),
        (date(2023, 1, 6), 0, 0, 1, 0),
    ]
    assert report(queries.open_order_backlog)[-1] == (date(2023, 9, 1), 1, 0, 2, 1)


def test_cohort_retention(report):
    assert report(queries.customer_cohort_retention) == [
        ("2023-01", 0, 3, 3, 3, 1.0),
        ("2023-01", 2, 1, 1, 3, 1 / 3),
        ("2023-01", 8, 1, 1, 3, 1 / 3),
        ("2023-08", 0, 1, 1, 1, 1.0),
    ]


def test_totals_are_reported_even_without_reviews(report):
    assert report(queries.nps_by_month) == [("all", 0, 0, 0, 0, None, None)]
    assert report(queries.score_delay_correlation) == [
        (True, None, 0, None, None, None)
    ]
