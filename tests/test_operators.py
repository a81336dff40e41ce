"""Test the generic operators against brute-force results on data with hot keys, nulls and ties."""

import math
import random
import statistics
from collections import Counter
from itertools import groupby, zip_longest

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    grouping,
    lag,
    lit,
    row_number,
    spark_partition_id,
)

from cartlake.operators.components import connected_components
from cartlake.operators.cubes import aggregate_cube
from cartlake.operators.frames import deduplicate_by_key
from cartlake.operators.geometric_median import compute_geometric_medians
from cartlake.operators.joins import join_dimension
from cartlake.operators.kmeans import weighted_kmeans
from cartlake.operators.medians import compute_exact_medians
from cartlake.operators.periods import build_validity_periods
from cartlake.operators.sizes import is_broadcastable
from cartlake.operators.sketches import frequent_values
from cartlake.operators.windows import RangePartitionedGroups
from cartlake.session import overridden, create_summary_df
from tests.support import assert_same_rows, assert_valid_clusters, collect_sorted_tuples


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the keys are 0, a third null and the rest unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 6_000, 1, 8).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, skewed_facts, as_if_large, how):
    dimension_df = spark.range(3_000).selectExpr("id AS key", "-id AS value")
    actual_df = join_dimension(skewed_facts, dimension_df, "key", how)
    assert_same_rows(actual_df, skewed_facts.join(dimension_df, "key", how))


def test_join_dimension_distributes_hot_and_null_keys_evenly(
    spark, skewed_facts, as_if_large
):
    joined_df = join_dimension(skewed_facts, spark.range(3_000).toDF("key"), "key")
    partition_sizes = Counter(
        value for (value,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 6_000 / 8


def test_join_dimension_distributes_hot_key_from_single_partition(
    spark, skewed_facts, as_if_large
):
    joined_df = join_dimension(
        skewed_facts.coalesce(1), spark.range(3_000).toDF("key"), "key"
    )
    partition_sizes = Counter(
        value for (value,) in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 1.2 * 6_000 / 8


def test_is_broadcastable_compares_input_size_to_session_threshold(spark):
    joined_df = spark.range(1_000).join(spark.range(1_000), "id")
    for threshold, expected in (("20k", True), ("10k", False), ("-1", False)):
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            assert is_broadcastable(joined_df) is expected


@pytest.mark.parametrize("leading", [0, 1])
def test_deduplicate_by_key_groups_null_keys_and_ranks_null_values_lowest(
    spark, leading
):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", 2, "b"),
        (None, None, "z"),
        (None, 0, "y"),
    ]
    df = create_summary_df(spark, rows + rows, "key string, version int, text string")
    deduplicated_df = deduplicate_by_key(df.repartition(3), "key", ["version"], leading)
    assert collect_sorted_tuples(deduplicated_df) == [(None, 0, "y"), ("a", 2, "b")]


def test_frequent_values_with_more_keys_than_counters(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 WHEN id > 0 THEN id END"
    [row] = frequent_values(
        spark.range(0, 400_000, 1, 8), expr(value_expr), 0.005
    ).collect()
    assert (row.value, row.total_rows) == (-1, 400_000)
    assert row.estimated_rows == pytest.approx(2_000, abs=400)


def test_frequent_values_include_counts_from_sections_where_they_are_rare(
    spark, many_sections
):
    """The value -1 is frequent only in the first section; -2 is below the overall threshold."""
    value_expr = "CASE WHEN id < 1602 OR id % 1000 = 0 THEN -1 WHEN id >= 398500 THEN -2 ELSE id END"
    [row] = frequent_values(
        spark.range(0, 400_000, 1, 8), expr(value_expr), 0.005
    ).collect()
    assert (row.value, row.total_rows) == (-1, 400_000)
    assert row.estimated_rows == pytest.approx(2_000, abs=400)


def test_aggregate_cube_matches_builtin_cube(spark, skewed_facts, as_if_large):
    df = skewed_facts.selectExpr(
        "id", "key % 50 AS key", "nullif(id % 4, 0) AS a", "id % 7 AS b"
    )
    expected_df = df.cube("a", "b").agg(
        (grouping("a") == 0).alias("by_a"),
        (grouping("b") == 0).alias("by_b"),
        F.sum("id").alias("id"),
        count_distinct("key").alias("distinct_count"),
    )
    actual_df = aggregate_cube(df, {"by_a": "a", "by_b": "b"}, ["id"], counted="key")
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_range_partitioned_groups_match_window_functions(spark, as_if_large, group_by):
    df = spark.range(2_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 50 END AS group",
        "hash(id) AS place",
        "nullif(id % 5, 0) AS label",
        "id % 11 - 3 AS amount",
    )
    actual_df = (
        RangePartitionedGroups.of(df, ["place"], group_by)
        .with_previous("before", col("label"))
        .with_running_sums(total=col("amount"), number=lit(1))
        .rows
    )
    window = Window.partitionBy(*group_by).orderBy("place")
    expected_df = df.withColumns(
        {
            "before": lag("label").over(window),
            "total": F.sum("amount").over(window),
            "number": row_number().over(window),
        }
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("hot_share", [0, 0.4])
def test_validity_periods_match_reference_implementation(spark, as_if_large, hot_share):
    rng = random.Random(4)
    versions = [
        (
            0 if rng.random() < hot_share else rng.randrange(60),
            time,
            rng.choice(["a", None]),
        )
        for time in range(900)
    ]
    expected = []
    for key, key_versions in groupby(sorted(versions), key=lambda version: version[0]):
        runs = [
            list(run)
            for _, run in groupby(key_versions, key=lambda version: version[2])
        ]
        for period_number, (run, next_run) in enumerate(
            zip_longest(runs, runs[1:]), start=1
        ):
            (_, start, state), end = run[0], next_run and next_run[0][1]
            expected.append(
                (key, period_number, state, start, end, next_run is None, len(run))
            )
    df = create_summary_df(spark, versions, "key int, time int, state string")
    assert (
        collect_sorted_tuples(build_validity_periods(df, "key", "state", ["time"]))
        == expected
    )


@pytest.mark.parametrize("values_per_group", [3, 10_000])
def test_medians_are_exact_regardless_of_values_per_group(spark, values_per_group):
    rng = random.Random(1)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(1_001)],
        "tight with outliers": [rng.gauss(5, 1e-4) for _ in range(500)] + [-1e6, 1e6],
        "two clumps": [1.0] * 50 + [9.0] * 50,
        "mostly equal": [2.5] * 90 + [rng.random() * 5 for _ in range(30)],
        "unbounded": [-math.inf, -1e308, 1.0, 2.0, 4.0, 1e308, math.inf],
        "single": [3.0],
        "constant": [7.0] * 20,
        None: [1.0, 2.0, 4.0, 8.0, None],
    }
    rows = [(key, value, None) for key, values in groups.items() for value in values]
    df = create_summary_df(spark, rows, "key string, a double, b double")
    medians_df = compute_exact_medians(df, "key", ["a", "b"], values_per_group)
    assert {row.key: (row.a, row.b) for row in medians_df.collect()} == {
        key: (statistics.median(value for value in values if value is not None), None)
        for key, values in groups.items()
    }


def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(100, 200), 100)
    edges = (
        [(n, n + 1) for n in range(60)]
        + list(zip(shuffled_nodes, shuffled_nodes[1:]))
        + [(299, n) for n in range(200, 299)]
        + [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
        + [(600, 600), (601, None), (602, 603), (603, 602)]
    )
    components: dict[int, set[int]] = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    actual_df = connected_components(
        create_summary_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(actual_df) == sorted(
        (node, min(members), len(members)) for node, members in components.items()
    )


def find_min_mean_distance(points: np.ndarray) -> float:
    """Minimize mean distance by coarse-to-fine grid search; convexity ensures convergence."""
    steps = np.linspace(-1, 1, 11)
    grid = (steps[:, None] + 1j * steps).ravel()
    best = points.mean()
    radius = abs(points - points.mean()).max()
    for _ in range(90):
        candidates = best + radius * grid
        best = candidates[abs(points - candidates[:, None]).mean(axis=1).argmin()]
        radius *= 0.8
    return abs(points - best).mean()


def test_geometric_medians_are_within_one_percent_of_optimum(spark):
    rng = np.random.default_rng(3)

    def make_cluster(count, centre, stddev):
        return list(
            centre + stddev * (rng.normal(size=count) + 1j * rng.normal(size=count))
        )

    groups = [
        [1 + 2j],
        [0.1 + 0.7j] * 7,
        [0j, 0j, 5j],
        [0j] * 501 + [1 + 0j] * 499,
        [-20 - 40j] * 999 + [0j],
        list(np.arange(9) ** 3 * (1 + 1j)),
        make_cluster(2_000, -20 - 40j, 1e-3) + [0j, -40 - 20j] * 10,
        make_cluster(200, 0, 0.03) + make_cluster(200, 1, 0.03),
        *[
            make_cluster(rng.integers(2, 7), 0, 1)
            + make_cluster(rng.integers(4), 9, 1e-3)
            for _ in range(150)
        ],
    ]
    rows = [(key, p.real, p.imag) for key, points in enumerate(groups) for p in points]
    points_df = create_summary_df(spark, rows, "key int, lat double, lng double")
    medians = sorted(
        compute_geometric_medians(points_df, "key", "lat", "lng").collect()
    )
    for row, points in zip(medians, map(np.array, groups), strict=True):
        assert row.point_count == len(points)
        assert row.mean_distance == pytest.approx(
            abs(points - row.lat - 1j * row.lng).mean()
        )
        assert row.mean_distance <= 1.01 * find_min_mean_distance(points) + 1e-6


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(0.1, 0.7, 3)] * 3,
        [(0.1, 0.7, 3), (0.1, 0.7, 1), (5.0, 5.0, 1), (5.0, 5.000001, 9)],
        [(n % 7 / 1e3, n % 5 / 1e3, n + 1) for n in range(35)] + [(80.0, 80.0, 1)],
        [
            (math.sin(n) * 20, math.cos(n * n) * 20, 10_000 if n == 9 else 1)
            for n in range(300)
        ],
    ],
    ids=[
        "none",
        "one place",
        "three places",
        "one grid cell and a stray",
        "one heavy point",
    ],
)
def test_kmeans_converges_without_empty_clusters(spark, points):
    points_df = create_summary_df(spark, points, "x double, y double, weight bigint")
    assignments = collect_sorted_tuples(weighted_kmeans(points_df, 8, 0.04))
    assert [row[:3] for row in assignments] == sorted(points)
    assert_valid_clusters(assignments)
