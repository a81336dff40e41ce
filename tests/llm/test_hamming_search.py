"""Tests for multi-index hashing, compared with brute-force Hamming search."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from cartlake.llm.hamming_search import (
    MultiIndex,
    find_nearest_neighbours,
    binary_quantize,
)
from tests.llm.corpus import table
from tests.support import collect_sorted_tuples

CODES_SCHEMA = "id long, code array<long>"


@pytest.mark.parametrize(
    ("count", "words", "k"), [(1, 1, 1), (12, 1, 12), (3_000, 1, 10), (500, 3, 4)]
)
def test_index_matches_brute_force(count, words, k):
    rng = np.random.default_rng(count)
    codes = rng.integers(0, 2**64, (count, words), np.uint64)
    queries = np.vstack(
        [codes[:5] ^ 3, ~codes[:5], rng.integers(0, 2**64, (20, words), np.uint64)]
    )
    pairwise_distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    distances, neighbours = MultiIndex(codes).search(queries, k)
    assert (
        neighbours == np.argsort(pairwise_distances, axis=1, kind="stable")[:, :k]
    ).all()
    assert (distances == np.sort(pairwise_distances, axis=1)[:, :k]).all()


def test_search_stops_expanding_radius_once_top_k_is_found(monkeypatch):
    index = MultiIndex(
        np.random.default_rng(1).integers(0, 2**64, (5_000, 1), np.uint64)
    )
    steps, executed = index._steps(), []
    monkeypatch.setattr(
        index, "_steps", lambda: (executed.append(step) or step for step in steps)
    )
    distances, _ = index.search(index.codes[:9] ^ 0b11, 1)
    assert (distances == 2).all() and len(executed) == 3


def test_sharded_search_returns_exact_top_k_and_breaks_ties_by_id(spark):
    rng = random.Random(0)
    codes = {n: 5 if n % 3 == 0 else rng.getrandbits(20) for n in range(400)}
    edge_cases = [(None, [5]), (400, None), (401, []), (6, [5]), (6, [9]), (9, [5, 0])]
    corpus = table(
        spark, CODES_SCHEMA, [(n, [code]) for n, code in codes.items()] + edge_cases
    )
    result = find_nearest_neighbours(
        corpus.where("id % 2 = 0 OR id IS NULL"), corpus, 4, rows_per_task=70
    )
    assert collect_sorted_tuples(result) == [
        (query_id, rank, neighbour_id, distance)
        for query_id in range(0, 400, 2)
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                ((codes[query_id] ^ code).bit_count(), n) for n, code in codes.items()
            )[:4],
            1,
        )
    ]


def test_search_returns_all_rows_of_small_corpus_and_pads_short_codes(spark):
    corpus = table(spark, CODES_SCHEMA, [(1, [1]), (2, [1, -1])])
    assert collect_sorted_tuples(
        find_nearest_neighbours(corpus.where("id = 1"), corpus)
    ) == [(1, 1, 1, 0), (1, 2, 2, 64)]
    assert find_nearest_neighbours(corpus, table(spark, CODES_SCHEMA, [])).count() == 0


def test_binary_quantize_sets_bits_for_positive_values(spark):
    vectors = [[1.0, -1.0, None, float("nan"), 0.0, 2.0], [1.0] * 65, [], None]
    df = table(spark, "id long, vector array<double>", enumerate(vectors))
    result = collect_sorted_tuples(df.select("id", binary_quantize(col("vector"))))
    assert result == [(0, [0b100001]), (1, [-1, 1]), (2, None), (3, None)]
