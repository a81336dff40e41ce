"""Exact top-k search over binary codes using incremental multi-index hashing.

The method is from Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing"
(2014). Codes are split into m segments with one table each. Step s probes table s mod m at radius
s div m. Any code not seen by then differs in more than s bits, so a query terminates as soon as its
kth verified distance is at most s.

The corpus is hash partitioned into shards and the queries into blocks, both of bounded size. Each
task searches one (block, shard) cell, and the per-shard results are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    count,
    isnan,
    lit,
    sequence,
    shiftleft,
    size,
    transform,
    when,
)

from cartlake.llm import arrays
from cartlake.operators.frames import get_top_n_per_group
from cartlake.shipping import ship_library
from cartlake.sources.scratch import materialize_with_metric

_NEIGHBOURS_SCHEMA = "query_id long, id long, distance long"

# Queries are batched so that even probing every code yields at most this many candidates.
_MAX_CANDIDATES = 4_000_000


def binary_quantize(vector: Column) -> Column:
    """Set a bit for each positive component, packing 64 per long. Null and NaN count as zero."""

    def append_bit(bits: Column, value: Column) -> Column:
        is_positive = (value > 0) & ~isnan(value)
        return shiftleft(bits, 1).bitwiseOR(is_positive.eqNullSafe(True).cast("long"))

    def pack_word(start: Column) -> Column:
        return aggregate(F.slice(vector, start, 64), lit(0).cast("long"), append_bit)

    starts = sequence(lit(1), size(vector), lit(64))
    return when(size(vector) > 0, transform(starts, pack_word))


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 10, rows_per_task: int = 500_000
) -> DataFrame:
    """Return ``query_id``, ``position``, ``id`` and Hamming ``distance`` for each query's top k.

    Both inputs need an ``id`` and a ``code`` (an array of longs); shorter codes are zero-padded.
    Ties are broken by smallest id, and a query that is in the corpus matches itself. Rows with a
    null id or a null or empty code are dropped from both inputs. Ids are deduplicated by taking the
    minimum code. Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(corpus.sparkSession)
    queries, query_count = _materialize_codes(queries)
    corpus, corpus_count = _materialize_codes(corpus)
    cores = corpus.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(query_count / rows_per_task), 1)
    num_shards = max(
        math.ceil(corpus_count / rows_per_task), math.ceil(cores / num_blocks)
    )

    def group_by_cell(df: DataFrame, block: str, shard: str):
        cells = df.selectExpr("id", "code", f"{block} AS block", f"{shard} AS shard")
        with_cell_id = cells.selectExpr(
            "id", "code", f"int(block * {num_shards} + shard) AS cell"
        )
        return with_cell_id.repartitionById(num_blocks * num_shards, "cell").groupBy(
            "cell"
        )

    hash_expr = "pmod(xxhash64(id), {})".format
    replicate_expr = "explode(sequence(0, {} - 1))".format
    candidates = (
        group_by_cell(queries, hash_expr(num_blocks), replicate_expr(num_shards))
        .cogroup(
            group_by_cell(corpus, replicate_expr(num_blocks), hash_expr(num_shards))
        )
        .applyInArrow(partial(_search_cell, k), _NEIGHBOURS_SCHEMA)
    )
    top_k = get_top_n_per_group(candidates, ["query_id"], k, "distance", "id")
    return top_k.select("query_id", "position", "id", "distance")


class MultiIndex:
    """An index over a shard's codes, with one direct-address table per segment."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.bits = 64 * codes.shape[1]
        segment_bits = max(len(codes).bit_length() - 1, 4)
        self.segments = np.array_split(
            np.arange(self.bits), math.ceil(self.bits / segment_bits)
        )
        self.tables = []
        for segment, keys in zip(self.segments, self._keys(codes)):
            bucket_sizes = np.bincount(keys, minlength=1 << len(segment))
            self.tables.append(
                (
                    np.argsort(keys),
                    arrays.lengths_to_offsets(bucket_sizes),
                    bucket_sizes,
                )
            )

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k distances and row indexes. Requires ``k <= len(codes)``."""
        num_codes = len(self.codes)
        query_keys = self._keys(queries)
        # Encode distance and row index as one integer, so that a plain sort breaks ties by row.
        top_k = np.full((len(queries), k), (self.bits + 1) * num_codes) + np.arange(k)
        active = np.arange(len(queries))
        for step, (table, flip_masks) in enumerate(self._steps()):
            sorted_rows, bucket_starts, bucket_sizes = self.tables[table]
            buckets = (query_keys[table][active, None] ^ flip_masks).ravel()
            rows = sorted_rows[
                arrays.expand_ranges(bucket_starts[buckets], bucket_sizes[buckets])
            ]
            query_indexes = np.repeat(
                np.repeat(active, len(flip_masks)), bucket_sizes[buckets]
            )
            distances = np.bitwise_count(self.codes[rows] ^ queries[query_indexes]).sum(
                1, np.int64
            )
            top_k = _merge_top_k(top_k, query_indexes, distances * num_codes + rows)
            active = active[top_k[active, -1] // num_codes > step]
            if not len(active):
                break
        return np.divmod(top_k, num_codes)

    def _steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each table's index and bit-flip masks for each radius, in increasing order."""
        for radius in range(self.bits + 1):
            for table, segment in enumerate(self.segments):
                flip_masks = np.arange(1 << len(segment))
                yield table, flip_masks[np.bitwise_count(flip_masks) == radius]

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return [
            bits[:, segment] @ (1 << np.arange(len(segment)))
            for segment in self.segments
        ]


def _merge_top_k(
    top_k: np.ndarray, query_indexes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge each query's new candidates into its row of ``top_k``, dropping duplicates."""
    is_better = candidates < top_k[query_indexes, -1]
    query_indexes = np.concatenate(
        [np.repeat(np.arange(len(top_k)), top_k.shape[1]), query_indexes[is_better]]
    )
    query_indexes, candidates = arrays.distinct_pairs(
        query_indexes, np.concatenate([top_k.ravel(), candidates[is_better]])
    )
    return candidates[arrays.positions_in_runs(query_indexes) < top_k.shape[1]].reshape(
        top_k.shape
    )


def _materialize_codes(df: DataFrame) -> tuple[DataFrame, int]:
    valid_codes = df.selectExpr("bigint(id) AS id", "code").where(
        "id IS NOT NULL AND size(code) > 0"
    )
    deduplicated_codes = valid_codes.groupBy("id").agg(F.min("code").alias("code"))
    return materialize_with_metric(deduplicated_codes, count("*"))


def _search_cell(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(queries) and len(shard):
        shard = shard.sort_by("id")
        matrix = _to_code_matrix(
            pa.concat_arrays(queries["code"].chunks + shard["code"].chunks)
        )
        query_codes = matrix[: len(queries)]
        shard_codes = matrix[len(queries) :]
        # Ties are broken by id, so only the first k rows with the same code can reach the top k.
        order = np.lexsort(shard_codes.T)
        eligible = np.sort(order[arrays.positions_in_runs(*shard_codes[order].T) < k])
        index = MultiIndex(shard_codes[eligible])
        ids = shard["id"].to_numpy()[eligible]
        for batch in arrays.slices(
            np.full(len(query_codes), len(ids)), _MAX_CANDIDATES
        ):
            distances, rows = index.search(query_codes[batch], min(k, len(ids)))
            query_ids = np.repeat(queries["id"][batch].to_numpy(), rows.shape[1])
            results.append(np.stack([query_ids, ids[rows.ravel()], distances.ravel()]))
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "distance"])


def _to_code_matrix(codes: pa.ListArray) -> np.ndarray:
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        codes.flatten().fill_null(0).to_numpy()
    )
    return matrix.view(np.uint64)
