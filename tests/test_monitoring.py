"""Test the data freshness checks and reports against hand-computed results."""

import random
from datetime import date, datetime, timedelta

import pytest

from cartlake.model.facts import timed_orders
from cartlake.quality.freshness import find_stale_orders, detect_volume_anomalies
from cartlake.reports.lifecycle import arrival_curves
from tests.support import frame, collect_sorted_tuples


def test_volume_check_flags_missing_and_doubled_days_but_not_weekly_seasonality(spark):
    days = [datetime(2023, 1, 2) + timedelta(days=n) for n in range(42)]
    volumes = {day: 5 if day.weekday() == 6 else 40 for day in days}
    volumes |= {
        datetime(2023, 1, 25): 0,
        datetime(2023, 2, 1): 80,
        datetime(2023, 2, 5): 11,
    }
    rows = [
        (f"{day} {n}", None, None, day) for day in days for n in range(volumes[day])
    ]
    orders_df = frame(spark, "shop_orders", [*rows, ("undated",)])
    assert collect_sorted_tuples(detect_volume_anomalies(orders_df)) == [
        (date(2023, 1, 25), 0, 40, "too_few"),
        (date(2023, 2, 1), 80, 40, "too_many"),
    ]


def test_volume_check_flags_doubled_low_volume_day_and_missing_last_day_despite_noise(
    spark,
):
    rng = random.Random(0)
    volumes = {
        datetime(2023, 1, 2) + timedelta(days=n): rng.randint(34, 46) for n in range(42)
    }
    volumes[datetime(2023, 2, 1)] = 2 * 34
    rows = [
        (f"{day} {n}", None, None, day) for day in volumes for n in range(volumes[day])
    ]
    anomalies_df = detect_volume_anomalies(
        frame(spark, "shop_orders", rows), as_of=datetime(2023, 2, 14, 6)
    )
    assert collect_sorted_tuples(anomalies_df, "date_reference", "finding") == [
        (date(2023, 2, 1), "too_many"),
        (date(2023, 2, 13), "too_few"),
    ]


def test_stale_order_check_compares_only_latest_version_to_snapshot(spark):
    snapshot = [
        ("same", None, "shipped"),
        ("changed", "c", "shipped"),
        ("quiet", "c", "created"),
    ]
    versions = [
        ("same", None, "created"),
        ("same", None, "shipped"),
        ("changed",),
        ("new",),
    ]
    updates_df = frame(
        spark,
        "order_updates",
        [(update_id, *row) for update_id, row in enumerate(versions)],
    )
    stale_df = find_stale_orders(frame(spark, "shop_orders", snapshot), updates_df)
    assert collect_sorted_tuples(stale_df.drop("updated_at")) == [
        ("changed", "differs", "customer_id,order_status"),
        ("new", "missing", None),
    ]


def test_arrival_curves_treat_open_orders_as_right_censored(spark):
    rows = [
        ("quick", None, "delivered", "2023-01-01", None, None, "2023-01-03"),
        ("slow", None, "delivered", "2023-01-01", None, None, "2023-01-06"),
        ("stuck", None, "shipped", "2023-01-01"),
        ("recent", None, "shipped", "2023-01-07"),
        ("today", None, "approved", "2023-01-10"),
        ("receipt unknown", None, "delivered", "2023-01-01"),
    ]
    assert collect_sorted_tuples(
        arrival_curves(timed_orders(frame(spark, "shop_orders", rows)))
    ) == [
        ("2023-01", 2, 4, 1, pytest.approx(1 - 3 / 4)),
        ("2023-01", 5, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2)),
    ]
