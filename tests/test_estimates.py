"""Tests that approximate reports match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import pytest

from cartlake.quality import queries as quality
from cartlake.reports import queries as reports
from cartlake.sources.schemas import SCHEMAS, SOURCE_TABLES
from tests.support import SQL, run_duckdb_query, collect_sorted_tuples


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_profile(spark, source_dir):
    expected = []
    for table in SOURCE_TABLES:
        rows = run_duckdb_query(source_dir, f"FROM {table}")
        for column in SCHEMAS[table].columns:
            values = [row[column] for row in rows]
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            distinct_count = approx_count(len(set(values) - {None}))
            expected.append(
                (
                    table,
                    column,
                    len(rows),
                    values.count(None),
                    blank_count,
                    distinct_count,
                )
            )
    assert collect_sorted_tuples(
        quality.approx_column_profile(spark, source_dir)
    ) == sorted(expected)


def test_merged_partial_profiles_stay_within_error_bounds(
    spark, awkward_dir, many_sections
):
    test_column_profile(spark, awkward_dir)
    test_dominant_keys(spark, awkward_dir)


def test_dominant_keys(spark, source_dir):
    actual = quality.approx_dominant_keys(spark, source_dir).collect()
    for table, column in (
        ("order_items", "seller_id"),
        ("order_items", "product_id"),
        ("customers", "customer_unique_id"),
        ("geolocation", "geolocation_zip_code_prefix"),
    ):
        counts = Counter(
            row[column] for row in run_duckdb_query(source_dir, f"FROM {table}")
        )
        del counts[None]
        total = counts.total()
        reported = {row.key_value: row for row in actual if row.column_name == column}
        assert {key for key, count in counts.items() if count >= 0.005 * total} <= set(
            reported
        )
        for key, row in reported.items():
            assert row.total_rows == total and counts[key] >= 0.004 * total
            assert abs(row.estimated_rows - counts[key]) <= 0.001 * total


def test_unique_customers_at_every_grouping_level(spark, source_dir):
    order_ids = defaultdict(set)
    customer_ids = defaultdict(set)
    for line in run_duckdb_query(source_dir, SQL["sales_lines"]):
        month = line["order_year_month"]
        state = line["customer_state"]
        if line["customer_unique_id"] is not None:
            for key in (
                ("month_state", month, state),
                ("month", month, None),
                ("state", None, state),
                ("all", None, None),
            ):
                order_ids[key].add(line["order_id"])
                customer_ids[key].add(line["customer_unique_id"])
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(
            reports.approx_unique_customers(spark, source_dir)
        )
    }
    assert actual == {
        key: (len(order_ids[key]), approx_count(len(customer_ids[key])))
        for key in order_ids
    }


def test_lead_time_percentiles(spark, source_dir):
    lead_times = defaultdict(list)
    for delivery in run_duckdb_query(source_dir, SQL["mart_delivery"]):
        lead_times[delivery["customer_state"]].append(delivery["delivery_time_days"])
    actual = collect_sorted_tuples(
        reports.approx_lead_time_percentiles(spark, source_dir)
    )
    assert {row[0]: row[1] for row in actual} == {
        key: len(days) for key, days in lead_times.items()
    }
    for state, count, *percentiles in actual:
        days = lead_times[state]
        for fraction, percentile in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert percentile in days
            assert (
                sum(day < percentile for day in days) <= (fraction + 0.002) * count + 1
            )
            assert (
                sum(day <= percentile for day in days) >= (fraction - 0.002) * count - 1
            )
