"""Mixes sources to target weights and splits the mix into shuffled shards, using only DataFrames.

Each source is treated as a stream: its documents in random order, repeated until its target is
met, and split into equal-length blocks. The splitting tree allocates exact block quotas to the
shards. Each shard takes its own slots from a permutation of the blocks and shuffles its documents.
Randomness comes from hashes of the seed and the rows, so reruns are deterministic. Only the sources
table, with one row per source, is ever processed in a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.llm.documents import (
    repartition_if_small,
    text_or_empty,
    join_documents,
    word_count,
)
from cartlake.llm.splitting_tree import split_quotas
from cartlake.operators.joins import join_dimension
from cartlake.operators.windows import RangePartitionedGroups
from cartlake.sources.scratch import materialize, materialize_with_metric

_BLOCKS_PER_SHARD = 256

# A prime larger than any block count, so modular multiplication by it permutes the blocks.
_STRIDE = 2**31 - 1


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. Unlisted sources get a weight of 0."""
    matches = [when(col("source").eqNullSafe(name), weights[name]) for name in weights]
    return coalesce(*matches, lit(0.0))


def cyclic_weights(pattern: Sequence[float]) -> Column:
    """Assign weights from ``pattern`` round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in pattern])[source_index % len(pattern)]


@dataclass(frozen=True)
class DataMixture:
    """The documents sampled into a mix, with the shard and position of each occurrence.

    Sizes are in words. A document is sampled whole if its midpoint lies before the source's target,
    so a source misses its target by at most half a document. Null and empty texts have size 0 and
    are sampled by their offset in the stream. A null source is a separate source, ids may be null,
    and duplicate rows all count. Other columns are ignored, and empty input gives an empty mix.

    ``sources`` has each ``source`` with its ``source_size`` and ``target``. ``placements`` has one
    row per sampled occurrence of a ``doc_id``, with its ``epoch``, ``shard`` and ``position``.
    """

    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame
    shards: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_epochs: int = 3,
        shard_words: int = 4_000_000,
        seed: int = 0,
    ) -> Self:
        """Allocate ``share`` of all words to sources by ``weight``, an expression over ``source``.

        Each target is capped at ``max_epochs`` times its source's size, and the excess is
        redistributed to the others by weight. The mix has one shard per ``shard_words`` words.
        """
        doc_sizes = repartition_if_small(docs).select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col("source").cast("string"),
            _fingerprint().alias("fingerprint"),
            word_count(text_or_empty()).alias("size"),
        )
        # Wrap the source in a struct to make the join key null-safe.
        sizes = materialize(doc_sizes).withColumn("source_key", struct("source"))
        sources, total_words = materialize_with_metric(
            _allocate_source_targets(sizes, weight, share, max_epochs),
            zeroifnull(F.round(F.sum("target"))),
        )
        n_shards = max(math.ceil(total_words / shard_words), 1)
        block_words = max(math.ceil(total_words / n_shards / _BLOCKS_PER_SHARD), 1)

        quotas = sources.select(
            "source_no", ceil(col("target") / block_words).alias("blocks")
        )
        sampled = materialize(
            _expand_epochs(
                _compute_document_offsets(sizes, sources, seed), max_epochs, block_words
            )
        )
        sharded = join_dimension(
            sampled,
            materialize(_assign_blocks_to_shards(quotas, n_shards, seed)),
            "block",
        )
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64("lot", "epoch"), "epoch", "row"
        )
        placements = sharded.withColumn("position", row_number().over(shard_window) - 1)
        return cls(
            sizes, sources, materialize(placements.drop("block", "lot")), n_shards
        )

    def usage(self) -> DataFrame:
        """Return sampling statistics with one row per document.

        Columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and
        the ``shards`` the document was assigned to.
        """
        doc_shards = self.placements.groupBy("row").agg(
            sort_array(collect_list("shard")).alias("to")
        )
        doc_stats = join_dimension(
            self.sizes, self.sources.drop("source"), "source_key"
        )
        return doc_stats.join(doc_shards, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * coalesce(array_size(to), 0) AS taken",
            "source",
            "coalesce(to, array()) AS shards",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns, one partition per shard."""
        placements = self.placements.select(
            "position", "shard", struct("doc_id", "fingerprint").alias("key")
        )
        join_key = struct("doc_id", _fingerprint().alias("fingerprint"))
        return (
            join_documents(placements, docs, join_key)
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
            .select("document.*")
        )


def _fingerprint() -> Column:
    """Hash the source and text to distinguish rows that share an id."""
    return xxhash64("source", col("source").isNull(), "text")


def _allocate_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling: weight times a common level, up to each source's cap.

    Sources are sorted by cap per unit of weight. Assuming that only the sources before a given one
    are capped yields a candidate level for the rest. No candidate exceeds the true level and one
    equals it, so the maximum is correct.
    """
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(
        try_divide("brim", "weight").asc_nulls_last(), "source_no"
    )
    preceding_window = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    remaining_window = cap_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    total_budget = share * F.sum("source_size").over(global_window)
    remaining_budget = total_budget - zeroifnull(F.sum("brim").over(preceding_window))
    level = zeroifnull(F.max("level").over(global_window))
    return (
        sizes.groupBy("source", "source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "source_no", row_number().over(Window.orderBy("source")).cast("long")
        )
        .withColumn("brim", col("source_size") * max_epochs)
        .withColumn(
            "level",
            try_divide(remaining_budget, F.sum("weight").over(remaining_window)),
        )
        .withColumn("target", least("brim", col("weight") * level))
        .select("source", "source_key", "source_no", "source_size", "target")
    )


def _compute_document_offsets(
    sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's source statistics and its ``end`` word offset in the source stream.

    Documents are ordered by a seeded hash, up to the last one that fits the target. After that,
    those too long for the remaining gap move to the end, so that shorter ones can fill it.
    """

    def with_end_offsets(df: DataFrame, *order_cols: str) -> DataFrame:
        ranges = RangePartitionedGroups.of(
            df, [*order_cols, "lot", "row"], ["source_no"]
        )
        return ranges.with_running_sums(end=col("size")).rows

    random_key = xxhash64(lit(seed), "doc_id", "fingerprint")
    keyed_docs = (
        join_dimension(sizes, sources, "source_key")
        .drop("source", "source_key")
        .withColumn("lot", random_key)
    )
    initial_offsets = materialize(
        with_end_offsets(keyed_docs).withColumn(
            "excess", expr("end - try_mod(target, source_size)")
        )
    )
    gaps = initial_offsets.where("excess > 0 AND excess <= size").selectExpr(
        "source_no", "size - excess gap"
    )
    too_long = expr("excess > 0 AND size > gap").alias("too_long")
    return with_end_offsets(
        join_dimension(initial_offsets, gaps, "source_no").select("*", too_long),
        "too_long",
    )


def _expand_epochs(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Return one row per ``epoch`` in which a document is sampled, with its ``block``."""
    return (
        doc_offsets.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("middle", expr("epoch * source_size + end - (size + 1) div 2"))
        .where(col("middle") < col("target"))
        .withColumn(
            "block", expr(f"struct(source_no, middle div {block_words} AS number)")
        )
        .select("row", "doc_id", "fingerprint", "epoch", "lot", "block")
    )


def _assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign each ``block`` to a ``shard``. Slots are disjoint, so no block is assigned twice."""
    slots = materialize(split_quotas(quotas, n_shards, seed)).selectExpr(
        "explode(sequence(first_slot, first_slot + blocks - 1)) AS slot",
        "shard",
        "source_no",
    )
    shift = f"pmod(xxhash64({seed}, source_no), blocks)"
    permuted = f"(slot * {_STRIDE} + {shift}) % blocks"
    return join_dimension(slots, quotas, "source_no").selectExpr(
        f"struct(source_no, {permuted} AS number) AS block", "shard"
    )
