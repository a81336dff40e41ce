"""Reconciliation checks that the marts must pass before they are published."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cartlake.functions.measures import money_total
from cartlake.model import facts
from cartlake.model.tables import MART_KEYS, Tables
from cartlake.operators.frames import union_by_name

_ROWS = "row_count"

# Per mart: a fact table getter, and a mapping from each control total to the fact column it sums.
# On the mart side, a control total sums the column of the same name, or counts rows.
_CONTROL_TOTALS = {
    "mart_sales": (
        lambda tables: tables.sales_amounts,
        {
            "total_items_sold": "units",
            "total_revenue": "revenue",
            "total_freight_revenue": "freight",
            "total_gmv": "gmv",
        },
    ),
    "mart_delivery": (
        lambda tables: facts.deliveries(tables.totalled_orders),
        {_ROWS: _ROWS, "total_items": "total_items", "total_freight": "total_freight"},
    ),
    "mart_satisfaction": (
        lambda tables: tables.fact_reviews,
        {_ROWS: _ROWS, "review_score": "review_score"},
    ),
    "mart_seller_performance": (
        lambda tables: facts.filter_dispatched_orders(tables.totalled_orders),
        {"total_revenue": "total_price", "total_freight": "total_freight"},
    ),
}


class AuditFailed(RuntimeError):
    """Raised when a mart has duplicate keys or does not reconcile with the fact tables."""


def validate_control_totals(marts: Mapping[str, DataFrame], tables: Tables) -> None:
    """Raise ``AuditFailed`` if any check from ``compute_control_totals`` fails."""
    failures = [
        f"{row.mart}.{row.control} is {row.found}, not {row.expected}"
        for row in compute_control_totals(marts, tables).where("NOT passed").collect()
    ]
    if failures:
        raise AuditFailed("; ".join(sorted(failures)))


def compute_control_totals(marts: Mapping[str, DataFrame], tables: Tables) -> DataFrame:
    """Return ``expected``, ``found`` and ``passed`` for each mart and control total.

    Expected values come from the facts in ``tables``. A join that drops or fans out rows changes a
    count or sum or duplicates a key, and a stale mart from an earlier run has different sums.
    """
    totals = union_by_name(
        _compute_mart_and_fact_totals(name, mart, tables)
        for name, mart in marts.items()
    )
    return (
        totals.groupBy("mart", "control")
        .agg(
            money_total("expected").alias("expected"),
            money_total("found").alias("found"),
        )
        .withColumn("passed", col("expected") == col("found"))
    )


def _compute_mart_and_fact_totals(
    mart_name: str, mart_df: DataFrame, tables: Tables
) -> DataFrame:
    """Compute the control totals for both the mart and its fact table."""
    get_facts, control_columns = _CONTROL_TOTALS[mart_name]
    mart_df, fact_df = (
        df.withColumn(_ROWS, lit(1)) for df in (mart_df, get_facts(tables))
    )
    per_key = mart_df.groupBy(*MART_KEYS[mart_name]).agg(
        (count("*") - 1).alias("surplus_rows"),
        *[F.sum(name).alias(name) for name in control_columns],
    )
    actual = {name: money_total(name) for name in ("surplus_rows", *control_columns)}
    expected = {
        name: money_total(fact_column) for name, fact_column in control_columns.items()
    }
    totals = union_by_name(
        [
            _unpivot_totals(per_key, actual, "found"),
            _unpivot_totals(fact_df, expected, "expected"),
        ]
    )
    return totals.withColumn("mart", lit(mart_name))


def _unpivot_totals(
    df: DataFrame, totals: Mapping[str, Column], value_column: str
) -> DataFrame:
    aggregated = df.agg(*[value.alias(name) for name, value in totals.items()])
    return aggregated.unpivot([], list(totals), "control", value_column)
