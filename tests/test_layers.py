"""Tests for lake layer writes, failure recovery and publishing."""

import os
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error
from cartlake.model.tables import GOLD_TABLES
from cartlake.plans.publish import publish
from cartlake.sources import storage
from cartlake.sources.files import ParquetFolder
from cartlake.sources.lake import Lake
from tests.support import (
    collect_sorted_tuples,
)

BATCH_ID = "20240101_060000"


class FailingPaymentsSource(ParquetFolder):
    """A source whose ``order_payments`` table fails at execution time rather than in ``read``."""

    def read(self, table):
        df = super().read(table)
        error_expr = raise_error("connection lost").cast("string")
        return (
            df.withColumn("payment_type", error_expr)
            if table == "order_payments"
            else df
        )


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_failed_write_keeps_old_data_readable_via_path_catalog_and_view(
    spark, tmp_path, partition_by
):
    gold = Lake(spark, str(tmp_path), schema="steady", partition_by=partition_by).gold
    df = spark.range(0, 90, 1, 3).withColumn("part", lit("a"))
    gold.replace("mart_sales", df.where("id < 2"))
    [view] = publish(gold, "steady_views", ["mart_sales"])

    def get_row_counts():
        mart_dfs = (
            gold.read("mart_sales"),
            gold.read_registered("mart_sales"),
            spark.table(view),
        )
        return {mart_df.count() for mart_df in mart_dfs}

    with pytest.raises(Exception, match="disk full"):
        gold.replace(
            "mart_sales", df.where("id < 80 OR raise_error('disk full') IS NULL")
        )
    assert get_row_counts() == {2}
    gold.replace("mart_sales", df)
    assert get_row_counts() == {90}


@pytest.mark.parametrize("moves_done", [1, 2])
def test_replace_recovers_from_interrupted_swap(
    spark, tmp_path, monkeypatch, moves_done
):
    layer = Lake(spark, str(tmp_path)).layer("trial")
    move_side_effects = [storage.move] * moves_done
    layer.replace("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(storage, "move", lambda *paths: move_side_effects.pop()(*paths))
        layer.replace("numbers", spark.range(2))
    assert (
        layer.replace("numbers", spark.range(3))
        == layer.read_registered("numbers").count()
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_replace_overwrites_schema_in_storage_and_catalog(
    spark, tmp_path, table_format
):
    layer = Lake(spark, str(tmp_path), table_format).layer("trial")
    assert layer.replace("numbers", spark.range(5).toDF("old")) == 5
    assert spark.table("trial_numbers").count() == 5
    assert layer.replace("numbers", spark.range(2).selectExpr("string(id) AS new")) == 2
    for actual in (spark.table("trial_numbers"), layer.read("numbers")):
        assert (actual.columns, collect_sorted_tuples(actual)) == (
            ["new"],
            [("0",), ("1",)],
        )


def test_relative_path_resolves_consistently_for_readers_and_catalog(spark, tmp_path):
    layer = Lake(spark, os.path.relpath(tmp_path / "my lake")).layer("relative")
    layer.replace("replaced", spark.range(2))
    layer.append("appended", spark.range(2))
    for table in ("replaced", "appended"):
        assert (
            collect_sorted_tuples(layer.read(table))
            == collect_sorted_tuples(layer.read_registered(table))
            == [(0,), (1,)]
        )


def test_published_views_are_read_only_and_reflect_gold_changes(spark, tmp_path):
    gold = Lake(spark, str(tmp_path), schema="private").gold
    for mart in GOLD_TABLES:
        gold.replace(mart, spark.range(1))
    spark.sql("DROP TABLE private.gold_mart_delivery")
    assert publish(gold, "shopfront") == publish(gold, "shopfront")
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables("shopfront")
    }
    assert table_types == dict.fromkeys(GOLD_TABLES, "VIEW")
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO shopfront.mart_sales VALUES (1)")

    assert collect_sorted_tuples(spark.table("shopfront.mart_sales")) == [(0,)]
    gold.replace("mart_sales", spark.range(2).withColumn("added", lit("x")))
    assert collect_sorted_tuples(spark.table("shopfront.mart_sales")) == [
        (0, "x"),
        (1, "x"),
    ]


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_replace_preserves_catalog_entry_unless_schema_changes(
    spark, tmp_path, partition_by
):
    layer = Lake(spark, str(tmp_path)).layer("kept", partition_by)
    layer.replace("sums", spark.sql("VALUES ('jan', 1), ('feb', 2) AS (month, total)"))
    spark.sql("ALTER TABLE kept_sums SET TBLPROPERTIES ('team' = 'finance')")
    assert collect_sorted_tuples(layer.read_registered("sums"), "total") == [(1,), (2,)]

    layer.replace("sums", spark.sql("VALUES ('feb', 3), ('mar', 4) AS (month, total)"))
    assert collect_sorted_tuples(layer.read_registered("sums"), "month", "total") == [
        ("feb", 3),
        ("mar", 4),
    ]
    assert ("team", "finance") in collect_sorted_tuples(
        spark.sql("SHOW TBLPROPERTIES kept_sums")
    )

    layer.replace("sums", spark.sql("VALUES ('feb', 'many') AS (month, total)"))
    assert collect_sorted_tuples(layer.read_registered("sums"), "month", "total") == [
        ("feb", "many")
    ]
