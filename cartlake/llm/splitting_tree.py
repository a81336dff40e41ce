"""Allocates exact block quotas to shards using a tree of multivariate hypergeometric draws.

The root holds every source's quota. Each node samples a proportional share of its blocks without
replacement for the left half of its shards and assigns the rest to the right half. The result is
distributed like a global shuffle of all blocks, but only counts are processed. See Sanders et al.,
"Efficient Parallel Random Sampling" (2018). All draws are hash-based, so reruns are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

# Number of tree levels between repartitions of the nodes.
_LEVELS_PER_TASK = 8

_QUOTAS_TYPE = "array<struct<source_no long, first_slot long, blocks long>>"


def split_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split each ``source_no``'s quota of ``blocks`` into a block count per ``shard``.

    Each row covers the source's slots starting at ``first_slot``. Shard totals differ by at most
    one.
    """
    quota = struct("source_no", lit(0).alias("first_slot"), "blocks")
    nodes = quotas.where(col("blocks") > 0).agg(
        lit(0).alias("shard"),
        lit(num_shards).alias("shards"),
        sort_array(collect_list(quota)).cast(_QUOTAS_TYPE).alias("quotas"),
    )
    left_quotas = _sample_left_quotas(seed).alias("drawn")
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = nodes.select("*", left_quotas).select(inline(_split_node()))
    return nodes.select("shard", inline("quotas"))


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` in ``total`` items appear in ``draws`` without replacement.

    Uses the Gumbel-max trick: derive each count's log probability from the ratio to the previous
    count's, add Gumbel noise and take the argmax. Counts more than 5 * sqrt(draws) from the mean
    are skipped: by Hoeffding's bound their probability is below 1e-21, too small to sample at
    double precision.
    """
    mean = draws / total * successes
    max_deviation = 5 * sqrt(least(draws, successes))
    min_count = greatest(floor(mean - max_deviation), draws + successes - total, lit(0))
    max_count = least(ceil(mean + max_deviation), draws, successes)

    def make_state(log_weight: Column, key: Column, count: Column) -> Column:
        return struct(
            log_weight.alias("log_weight"), key.alias("key"), count.alias("count")
        )

    def update_argmax(acc: Column, count: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, count), 12) + 0.5) / 2.0**52
        key = acc["log_weight"] - log(-log(uniform))
        remaining_failures = total - successes - (draws - count)
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (remaining_failures + 1)
        )
        best_count = when(key > acc["key"], count).otherwise(acc["count"])
        return make_state(
            acc["log_weight"] + log(ratio), greatest(key, acc["key"]), best_count
        )

    initial_state = make_state(lit(0.0), lit(float("-inf")), min_count)
    return aggregate(sequence(min_count, max_count), initial_state, update_argmax)[
        "count"
    ]


def _sample_left_quotas(seed: int) -> Column:
    """Sample the left child's block count for each source in turn, from the remaining blocks."""
    total = aggregate("quotas.blocks", lit(0).cast("long"), lambda acc, n: acc + n)
    left_shards = expr("shards div 2")
    sample_size = call_function("div", total * left_shards, col("shards"))

    def make_state(total: Column, sample_size: Column, counts: Column) -> Column:
        return struct(
            total.alias("total"), sample_size.alias("wanted"), counts.alias("drawn")
        )

    def sample_source(acc: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            remaining = acc["total"] - quota["blocks"]
            return make_state(
                remaining, acc["wanted"] - count, array_append(acc["drawn"], count)
            )

        source_seed = xxhash64(lit(seed), "shard", "shards", quota["source_no"])
        count = sample_hypergeometric(
            acc["total"], quota["blocks"], acc["wanted"], source_seed
        )
        # Wrap the sample in an array so it is evaluated once, however often it is referenced.
        return transform(array(count), update_state)[0]

    return aggregate(
        "quotas",
        make_state(total, sample_size, array().cast("array<long>")),
        sample_source,
    )["drawn"]


def _split_node() -> Column:
    """Split a node into two children. A single-shard node has no left child and is unchanged."""

    def build_child_sql(
        shard: str, num_shards: str, first_slot: str, blocks: str
    ) -> str:
        quota = f"struct(q.source_no, {first_slot} AS first_slot, {blocks} AS blocks)"
        quotas = (
            f"filter(zip_with(quotas, drawn, (q, n) -> {quota}), q -> q.blocks > 0)"
        )
        return f"struct(int({shard}) AS shard, int({num_shards}) AS shards, {quotas} AS quotas)"

    left_shards = "shards div 2"
    left = build_child_sql("shard", left_shards, "q.first_slot", "n")
    right = build_child_sql(
        f"shard + {left_shards}",
        f"shards - {left_shards}",
        "q.first_slot + n",
        "q.blocks - n",
    )
    return expr(f"filter(array({left}, {right}), node -> node.shards > 0)")
