"""Test scalability: column pruning, shuffle counts, partition balance and idempotent retries."""

import re
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, expr, lit, spark_partition_id, udf

from cartlake.model.enrich import aggregate_by_order_category
from cartlake.model.facts import aggregate_order_items_with_distinct_counts
from cartlake.model.tables import GOLD_TABLES, SILVER_TABLES, Tables
from cartlake.operators import skew
from cartlake.operators.joins import join_dimension
from cartlake.operators.windows import RangePartitionedGroups
from cartlake.registry import QUERIES
from cartlake.session import overridden
from cartlake.sources.lake import Lake
from cartlake.sources.scratch import materialize
from tests.support import collect_sorted_tuples, write_sources

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("table", SILVER_TABLES + GOLD_TABLES)
def test_large_tables_use_only_keyed_shuffles(spark, awkward_dir, plan_of, table):
    plan = plan_of(Tables.from_folder(spark, awkward_dir)[table])
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        ("order_status_distribution", "order_status"),
        (
            "gmv_monthly_trend",
            "order_id order_status order_purchase_timestamp price freight_value",
        ),
        (
            "nps_by_month",
            "review_id order_id review_score review_answer_timestamp order_purchase_timestamp",
        ),
    ],
)
def test_reports_scan_only_required_columns(
    spark, awkward_dir, plan_of, query, columns
):
    assert get_scanned_columns(plan_of(QUERIES[query](spark, awkward_dir))) == set(
        columns.split()
    )


def test_delivery_mart_skips_unused_order_fact_sources(spark, awkward_dir):
    input_files = " ".join(
        Tables.from_folder(spark, awkward_dir).mart_delivery.inputFiles()
    )
    assert "order_items" in input_files
    assert "order_payments" not in input_files and "order_reviews" not in input_files


def test_order_join_reuses_category_aggregation_partitioning(
    spark, sample_dir, plan_of
):
    tables = Tables.from_folder(spark, sample_dir)
    totals_df = aggregate_by_order_category(
        tables.fact_order_items, tables.dim_products
    )
    joined_df = totals_df.join(tables.shop_orders, "order_id")
    assert count_shuffles(plan_of(joined_df)) == count_shuffles(plan_of(totals_df)) + 1


def test_order_with_many_reviews_does_not_skew_partitions(spark, tmp_path):
    ids = range(1_000)
    source_dir = write_sources(
        tmp_path,
        customers=[(f"c{n}",) for n in ids],
        products=[(f"p{n}",) for n in ids],
        shop_orders=[(f"o{n}", f"c{n}") for n in ids],
        order_items=[(f"o{n}", 1, f"p{n}") for n in ids],
        order_reviews=[(f"r{n}", f"o{n if n in ids else 0}") for n in range(2_000)],
    )
    assert (
        get_max_partition_fraction(
            Tables.from_folder(spark, source_dir).mart_satisfaction
        )
        < 0.3
    )


def test_orders_without_seller_do_not_skew_partitions(spark, tmp_path):
    ids = range(2_000)
    delivery_fields = ("delivered", "2023-01-01", None, None, "2023-01-05")
    source_dir = write_sources(
        tmp_path,
        customers=[(f"c{n}",) for n in ids],
        sellers=[(f"s{n}",) for n in ids],
        shop_orders=[(f"o{n}", f"c{n}", *delivery_fields) for n in ids],
        order_items=[(f"o{n}", 1, None, f"s{n}") for n in ids[::2]],
    )
    assert (
        get_max_partition_fraction(Tables.from_folder(spark, source_dir).mart_delivery)
        < 0.3
    )


def test_global_ranking_does_not_skew_partitions(spark):
    ranked = RangePartitionedGroups.of(spark.range(8_000), ["id"]).with_running_sums(
        position=lit(1)
    )
    assert get_max_partition_fraction(ranked.rows) < 0.2


def test_order_item_aggregation_uses_single_shuffle(spark, sample_dir, plan_of):
    items_df = Tables.from_folder(spark, sample_dir).order_items
    assert (
        count_shuffles(plan_of(aggregate_order_items_with_distinct_counts(items_df)))
        == 1
    )


def test_seller_mart_plan_has_no_expand_operator(spark, sample_dir, plan_of):
    assert "Expand" not in plan_of(
        Tables.from_folder(spark, sample_dir).mart_seller_performance
    )


def test_skew_detection_scans_each_key_column_once_across_marts(
    spark, tmp_path, monkeypatch
):
    plan_hashes = []
    original_frequent_values = skew.frequent_values

    def spy_frequent_values(keys_df, *args):
        plan_hashes.append(keys_df.semanticHash())
        return original_frequent_values(keys_df, *args)

    monkeypatch.setattr(skew, "frequent_values", spy_frequent_values)
    source_dir = write_sources(tmp_path)
    for mart in GOLD_TABLES:
        Tables.from_folder(spark, source_dir).named([mart])
    assert plan_hashes and len(plan_hashes) == len(set(plan_hashes))


def test_key_below_hot_threshold_can_be_oversized_with_many_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "_LEAST_HOT_SHARE", 0.1)
    df = spark.range(20_000).selectExpr("id", "if(id < 1000, 0, id) AS key")
    with overridden(spark, {"spark.sql.shuffle.partitions": "40"}):
        assert not skew.find_hot_keys(df, "key")
        assert skew.has_oversized_key(df, "key") and not skew.has_oversized_key(
            df, "id"
        )


def test_results_and_row_counts_are_correct_after_task_retries(spark, tmp_path):
    @udf("bigint", useArrow=False)
    def fail_first_attempt(value):
        if TaskContext.get().attemptNumber() == 0 and value % 100 == 99:
            raise RuntimeError("executor lost")
        return value

    facts_df = spark.range(0, 3_000, 1, 8).select(
        fail_first_attempt("id").alias("id"), expr("if(id % 3 = 0, 0, id) AS key")
    )
    joined_df = join_dimension(
        facts_df, spark.range(3_000).selectExpr("id AS key", "1 AS weight"), "key"
    )
    ranked_df = (
        RangePartitionedGroups.of(joined_df, ["id"])
        .with_running_sums(position=col("weight"))
        .rows
    )
    layer = Lake(spark, str(tmp_path)).layer("trial")
    assert (
        layer.replace(
            "ranked", ranked_df.withColumn("position", fail_first_attempt("position"))
        )
        == 3_000
    )
    assert collect_sorted_tuples(layer.read("ranked"), "id", "position") == [
        (n, n + 1) for n in range(3_000)
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
