"""Test helpers for building small source tables and comparing rows."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.schemas import AMOUNT, SCHEMAS, TIMESTAMP
from cartlake.sql_definitions import load_definitions

SQL = load_definitions()
RESULT_COLUMNS = dict(
    " ".join(paragraph.split()).split(": ")
    for paragraph in Path(__file__)
    .with_name("result_columns.txt")
    .read_text()
    .split("\n\n")[1:]
)
MARKETPLACES = ("sample", "awkward", "empty")

# Exercise large-input code paths on small data by disabling automatic broadcast joins and partition
# coalescing. The time zone observes daylight saving time, which must not affect any result.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    AMOUNT: pa.decimal128(10, 2),
    TIMESTAMP: pa.timestamp("us"),
}


def get_dataset_path(scale: str) -> str:
    """Return the sample dataset directory for a scale factor such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow source table. Omitted columns are null; timestamps and amounts may be strings."""
    schema = SCHEMAS[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.columns, row))
        for row in rows
    ]
    assert all(set(row) <= set(schema.columns) for row in records)
    return pa.table(
        {
            field.name: pa.array(
                [_cast_value(row.get(field.name), field.type) for row in records],
                _ARROW_TYPES[field.type],
            )
            for field in schema.fields
        }
    )


def _cast_value(value, data_type: str):
    if data_type == TIMESTAMP and isinstance(value, str):
        return datetime.fromisoformat(value)
    return Decimal(str(value)) if data_type == AMOUNT and value is not None else value


def frame(
    spark: SparkSession, table: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame for a source table. See ``make_arrow_table`` for the row format."""
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table].ddl)


def write_sources(folder: Path, **rows_by_table) -> str:
    """Write each source table to ``folder`` as multiple Parquet files. Omitted tables are empty."""
    for table in SCHEMAS:
        rows = list(rows_by_table.pop(table, []))
        (folder / f"{table}.parquet").mkdir(parents=True)
        for part in range(3):
            file = folder / f"{table}.parquet" / f"part-{part}.parquet"
            pq.write_table(make_arrow_table(table, rows[part::3]), file)
    assert not rows_by_table
    return str(folder)


@cache
def _get_duckdb_connection(folder: str):
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(folder: str, statement: str) -> list[dict]:
    """Run a DuckDB query on the source tables in ``folder`` and return the rows as dictionaries."""
    result = _get_duckdb_connection(folder).sql(statement)
    columns = result.columns
    return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_nulls_first_key)


def _nulls_first_key(values: Iterable) -> list:
    return [(value is not None, value) for value in values]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        collect_dicts(x) if isinstance(x, DataFrame) else x for x in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not actual:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row: dict) -> list:
        exact_values = [
            value for name, value in row.items() if name not in float_columns
        ]
        return _nulls_first_key(
            exact_values
            + [row[name] and f"{row[name]:.5f}" or "" for name in float_columns]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                matches = math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-9
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name} differs:\n  found    {actual_row}\n  expected {expected_row}"


def assert_schema_contract(query_name: str, df: DataFrame) -> None:
    """Assert that column names and types match the query's schema contract, if it has one."""
    if query_name in RESULT_COLUMNS:
        assert ", ".join(map(" ".join, df.dtypes)) == RESULT_COLUMNS[query_name]


def write_updated_sources(source_dir: str, folder: Path) -> str:
    """Write a copy of the source tables with the full change feed upserted into the orders."""
    rows_by_table = {
        table: run_duckdb_query(source_dir, f"FROM {table}") for table in SCHEMAS
    }
    rows_by_table["shop_orders"] = [
        [order[name] for name in SCHEMAS["shop_orders"].columns]
        for order in run_duckdb_query(source_dir, SQL["orders_incremental_upsert"])
    ]
    return write_sources(folder, **rows_by_table)


def assert_valid_clusters(rows: Sequence[tuple]) -> None:
    """Assert that the rows form eight compact, converged clusters, or one per distinct point if fewer.

    Each row is (x, y, weight, cluster, centroid x, centroid y).
    """
    if not rows:
        return
    x, y, weights, clusters, centroid_x, centroid_y = np.array(rows).T
    points = x + 1j * y
    centroids = centroid_x + 1j * centroid_y
    assert set(clusters) == set(range(min(8, len(set(points)))))
    for cluster in set(clusters):
        in_cluster = clusters == cluster
        [centroid] = set(centroids[in_cluster])
        assert (
            abs(centroid - np.average(points[in_cluster], weights=weights[in_cluster]))
            <= 0.05
        )
    distances = abs(points - centroids)
    assert (
        distances <= abs(points[:, None] - np.unique(centroids)).min(axis=1) + 1e-12
    ).all()
    distances_to_mean = abs(points - np.average(points, weights=weights))
    assert weights @ distances**2 <= 0.35 * (weights @ distances_to_mean**2) + 1e-20


def list_data_files(folder: str | Path) -> set[Path]:
    """Return relative paths of all Parquet files under ``folder``. Spark names each new file uniquely."""
    return {file.relative_to(folder) for file in Path(folder).rglob("*.parquet")}


def write_csv_export(
    folder: str | Path,
    table: str,
    records: Sequence[str],
    suffix: str = "",
    line_end: str = "\n",
) -> None:
    """Write the records to a CSV file with the table's column names as the header."""
    text = line_end.join([",".join(SCHEMAS[table].columns), *records])
    (Path(folder) / f"{table}{suffix}.csv").write_bytes(text.encode())
