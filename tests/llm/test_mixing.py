"""Tests for source mixing and the splitting tree that assigns blocks to shards."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from cartlake.llm.mixing import DataMixture, weights_by_name, cyclic_weights
from cartlake.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm.corpus import get_python_plan_nodes, table
from tests.support import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("total", "marked", "draws"), [(12, 9, 7), (2_000, 700, 1_000)]
)
def test_samples_follow_hypergeometric_distribution(spark, total, marked, draws):
    count = sample_hypergeometric(
        *(lit(n).cast("long") for n in (total, marked, draws)), col("id")
    )
    histogram = dict(collect_sorted_tuples(spark.range(8_000).groupBy(count).count()))
    cdf_error = 0
    for k in range(min(marked, draws) + 1):
        num_combinations = math.comb(marked, k) * math.comb(total - marked, draws - k)
        assert num_combinations or k not in histogram
        cdf_error += histogram.get(k, 0) / 8_000 - num_combinations / math.comb(
            total, draws
        )
        assert abs(cdf_error) < 0.02


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark, shards):
    quotas = {1: 900, 2: 0, 3: 1, 4: 350}
    leaves = split_quotas(
        table(spark, "source_no long, blocks long", quotas.items()), shards, 0
    )
    rows = collect_sorted_tuples(leaves)
    slots = [
        (source, first_slot + n)
        for _, source, first_slot, blocks in rows
        for n in range(blocks)
    ]
    assert sorted(slots) == [
        (source, n) for source in quotas for n in range(quotas[source])
    ]
    totals = [sum(row[3] for row in rows if row[0] == shard) for shard in range(shards)]
    assert max(totals) - min(totals) <= 1 and not get_python_plan_nodes(leaves)


def test_targets_are_capped_redistributed_and_met(spark, as_if_large):
    rng = random.Random(0)
    # With 20,000 words and weights of 5, 2, 1 and 5, "B" would exceed the cap of three times its
    # size. So would "a" once the excess is redistributed.
    sizes = {"B": 500, "a": 1_500, "hot": 14_000, None: 4_000}
    targets = {"B": 1_500, "a": 4_500, "hot": 14_000 / 6, None: 14_000 * 5 / 6}
    rows = [(None, None, "a"), (None, "", "a")]
    for source, size in sizes.items():
        for length in (rng.randrange(1, 20) for _ in range(size // 20)):
            rows.append((len(rows), "w\t" * length, source))
            rows.append((len(rows), "w " * (20 - length), source))
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    mix = DataMixture.of(docs, cyclic_weights([5, 2, 1]), shard_words=4_000)

    usage = mix.usage().collect()
    sampled_words = Counter()
    assert len(usage) == len(rows) and not get_python_plan_nodes(mix.usage())
    for row in usage:
        epochs = row.target / row.source_size
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (
            row.size * math.floor(epochs),
            row.size * math.ceil(epochs),
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 10 for source, target in targets.items()
    )

    for shard in range(5):
        word_counts = Counter()
        for row in usage:
            word_counts[row.source] += row.size * row.shards.count(shard)
        assert abs(word_counts.total() - 4_000) < 500
        assert all(
            abs(word_counts[source] - target / 5) < 500
            for source, target in targets.items()
        )

    repartitioned_mix = DataMixture.of(
        docs.repartition(2), cyclic_weights([5, 2, 1]), shard_words=4_000
    )
    columns = "shard", "position", "doc_id"
    assert collect_sorted_tuples(
        repartitioned_mix.placements, *columns
    ) == collect_sorted_tuples(mix.placements, *columns)
    output_ids = [row.doc_id for row in mix.documents(docs).collect()]
    assert output_ids == [
        doc_id for *_, doc_id in collect_sorted_tuples(mix.placements, *columns)
    ]


def test_counts_duplicate_rows_and_excludes_sources_without_weights(spark):
    long_text = "w " * 500_000
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c d", "x"),
        (2, long_text, "y"),
        (3, None, "z"),
    ]
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    mixed = DataMixture.of(docs, weights_by_name({"x": 1, "z": 1})).documents(docs)
    assert mixed.columns == docs.columns
    assert (
        collect_sorted_tuples(mixed, "doc_id", "text", "source")
        == [rows[0]] * 6 + [rows[2]] * 3
    )


def test_fills_target_with_short_documents_when_long_ones_exceed_it(spark):
    rows = [(n, "w " * (1_000 if n < 10 else 10), "x") for n in range(110)]
    mix = DataMixture.of(table(spark, DOCUMENTS_SCHEMA, rows), lit(1), share=0.05)
    assert (
        sum(
            sampled_words
            for (sampled_words,) in collect_sorted_tuples(mix.usage(), "taken")
        )
        == 550
    )
