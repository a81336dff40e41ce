"""Tests for change batches that are too large to broadcast but small relative to the table."""

import pytest
from pyspark.sql.functions import lit
from cartlake.operators.joins import semi_join, prefilter_by_keys, anti_join
from cartlake.operators.sizes import is_broadcastable
from cartlake.operators.upsert import upsert
from cartlake.session import overridden
from cartlake.sources.partitioned import PartitionedTable
from tests.support import collect_sorted_tuples

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def keys(spark, step):
    """Return every ``step``-th integer below 20,000 as a string key, with null in place of 0."""
    return spark.range(0, 20_000, step).selectExpr("string(nullif(id, 0)) AS key")


def test_prefilter_prunes_rows_when_batch_exceeds_broadcast_threshold(spark):
    df = keys(spark, 1)
    batch_df = keys(spark, 10).dropna()
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "12k"}):
        assert not is_broadcastable(batch_df)
        filtered_rows = collect_sorted_tuples(prefilter_by_keys(df, batch_df, "key"))
    assert (
        set(collect_sorted_tuples(batch_df)) <= set(filtered_rows)
        and len(filtered_rows) < 3_000
    )


@pytest.mark.parametrize("limit", ["-1", "32", "2k", "1m"])
def test_semi_and_anti_joins_are_exact_regardless_of_filter_saturation(spark, limit):
    df = keys(spark, 1).union(keys(spark, 4))
    batch_df = keys(spark, 10).union(keys(spark, 20))
    all_rows = collect_sorted_tuples(df)
    batch_keys = set(collect_sorted_tuples(batch_df.dropna()))
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        assert collect_sorted_tuples(semi_join(df, batch_df, "key")) == [
            row for row in all_rows if row in batch_keys
        ]
        assert collect_sorted_tuples(anti_join(df, batch_df, "key")) == [
            row for row in all_rows if row not in batch_keys
        ]


def test_large_upsert_replaces_only_matching_rows(spark, tmp_path):
    initial_df = keys(spark, 1).withColumns({"version": lit(1), "part": lit("x")})
    updates_df = keys(spark, 5).withColumns({"version": lit(2), "part": lit("y")})
    table = PartitionedTable(spark, str(tmp_path / "table"), initial_df.schema, "part")
    table.replace_all(initial_df)
    with overridden(spark, {BROADCAST_THRESHOLD_KEY: "4k"}):
        upsert(table, updates_df, "key", ["version"])
    latest_by_key = {
        row[0]: row
        for row in collect_sorted_tuples(initial_df) + collect_sorted_tuples(updates_df)
    }
    assert collect_sorted_tuples(table.read()) == list(latest_by_key.values())
