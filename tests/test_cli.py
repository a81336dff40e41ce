"""End-to-end CLI tests, from CSV exports to published marts and live tables."""

import shutil
import uuid
from pathlib import Path

import pytest

from cartlake.cli import main
from cartlake.registry import QUERIES
from tests.support import frame, collect_sorted_tuples, write_csv_export


def test_pipeline_runs_from_exports_to_published_marts(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv(
        "CARTLAKE_JDBC_URL", f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    )
    write_csv_export(tmp_path, "shop_orders", ["a,c,shipped,2023-01-31 10:00:00,,,,"])
    write_csv_export(
        tmp_path, "order_items", ["a,1,p,s,,10.00,2.50", "a,2,p,s,,ten,2.50"]
    )
    lake_args = ["--lake", str(tmp_path / "lake")]
    assert main(["load-csv", "--exports", str(tmp_path), *lake_args]) == 0
    for layer in ("bronze", "silver", "gold"):
        assert main([layer, *lake_args]) == 0
        capsys.readouterr()
        assert main(["query", "kpi_overview", "--data", lake_args[1]]) == 0
        assert "12.50" in capsys.readouterr().out

    for command in ("audit", "publish"):
        assert main([command, *lake_args]) == 0
    assert spark.table("analytics.mart_sales").first().total_gmv == 12.5


def test_bronze_ingests_exports_without_database(spark, tmp_path, caplog):
    command = ["bronze", "--exports", str(tmp_path), "--lake", str(tmp_path / "lake")]
    assert main(command) == 1
    assert not (tmp_path / "lake").exists()

    write_csv_export(tmp_path, "sellers", ["s1,1,alta,SP", "s1,2,baixa,RJ", "s2,1"])
    assert main([*command, "--tables", "sellers", "products"]) == 0
    assert collect_sorted_tuples(
        spark.table("bronze_sellers"), "seller_id", "seller_city"
    ) == [("s1", "alta")]
    assert (
        spark.table("bronze_products").count() == 0
        and "no export of products" in caplog.text
    )
    assert spark.table("quarantine_csv_records").count() == 2


def test_missing_export_is_skipped_and_preserves_existing_data(spark, tmp_path, capsys):
    def run_with_export(command, table, record):
        (tmp_path / table).mkdir()
        write_csv_export(tmp_path / table, table, [record])
        return main(
            [
                command,
                "--exports",
                str(tmp_path / table),
                "--lake",
                str(tmp_path / "lake"),
            ]
        )

    assert (
        run_with_export("bronze", "shop_orders", "a,c,shipped,2023-01-31 10:00:00,,,,")
        == 0
    )
    assert run_with_export("refresh", "sellers", "s1,1,alta,SP") == 0
    assert "shop_orders|skipped" in capsys.readouterr().out
    assert (
        spark.table("bronze_shop_orders").count()
        == spark.table("gold_mart_sales").count()
        == 1
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_incremental_commands_populate_live_tables_after_refresh(
    spark, awkward_dir, tmp_path
):
    lake_args = ["--lake", str(tmp_path)]
    shutil.copytree(
        Path(awkward_dir, "order_items.parquet"), tmp_path / "landing" / "order_items"
    )
    assert main(["refresh", "--source", awkward_dir, *lake_args]) == 0
    assert main(["merge-orders", "--source", awkward_dir, *lake_args]) == 0
    assert main(["refresh-sales", "--source", awkward_dir, *lake_args]) == 0
    assert (
        main(
            [
                "stream",
                "category_gmv",
                "--landing",
                str(tmp_path / "landing"),
                *lake_args,
            ]
        )
        == 0
    )
    assert (
        main(["apply-changes", "--source", awkward_dir, *lake_args])
        == main(["audit", *lake_args])
        == 0
    )
    for table in ("orders", "mart_sales", "category_gmv"):
        assert spark.read.parquet(str(tmp_path / "live" / table / "table")).count() > 0


def test_failed_run_prints_report_and_exits_with_error(spark, tmp_path, capsys):
    assert (
        main(["refresh", "--source", str(tmp_path), "--lake", str(tmp_path / "lake")])
        == 1
    )
    assert "not_run" in capsys.readouterr().out


def test_renamed_source_column_fails_ingestion(spark, tmp_path, caplog):
    sellers = frame(spark, "sellers", [("s1",)]).withColumnRenamed(
        "seller_city", "town"
    )
    sellers.write.parquet(str(tmp_path / "sellers.parquet"))
    command = ["bronze", "--source", str(tmp_path), "--lake", str(tmp_path / "lake")]
    assert main([*command, "--tables", "sellers"]) == 1
    assert "lacks seller_city" in caplog.text


def test_unreachable_database_exits_with_error(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("CARTLAKE_JDBC_URL", "jdbc:derby:memory:absent")
    assert (
        main(["load-csv", "--exports", str(tmp_path), "--lake", str(tmp_path / "lake")])
        == 1
    )


def test_query_that_writes_a_table_requires_lake_option(spark, awkward_dir, tmp_path):
    command = ["query", "dim_sellers", "--data", awkward_dir]
    with pytest.raises(SystemExit):
        main(command)
    assert main([*command, "--lake", str(tmp_path)]) == 0
    assert (tmp_path / "silver" / "dim_sellers" / "_SUCCESS").exists()


def test_model_query_accepts_cutoff_and_writes_output(spark, awkward_dir, tmp_path):
    command = ["query", "comment_sentiment_model", "--data", awkward_dir]
    assert (
        main([*command, "--cut-off", "2000-01-01", "--output", str(tmp_path / "out")])
        == 0
    )
    untrained_predictions = spark.read.parquet(str(tmp_path / "out"))
    assert {row.predicted_sentiment for row in untrained_predictions.collect()} == {
        "neutral"
    }
