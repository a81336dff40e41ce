"""Build a corpus vocabulary and encode documents as word ids, with frequent words first.

The vocabulary grows with the corpus, so it is neither collected nor broadcast. It is sharded by
word hash, one file per shard. Each block of documents looks up only its distinct words, so a word
costs one entry per block regardless of its frequency. Words are identified by 62-bit hashes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from cartlake.llm import arrays
from cartlake.llm.documents import prepare_for_python_udf, text_or_empty
from cartlake.llm.elias_fano import Trie
from cartlake.llm.packets import bucket_count, pack, map_buckets, map_rows, unpack
from cartlake.llm.routing import ShuffleRoute
from cartlake.llm.trie_files import open_trie, write_trie
from cartlake.sources.scratch import materialize

# Word counts are binned into log-scale frequency bands. Band 0 holds unknown words, and higher
# bands hold rarer words. Ids are assigned by band, so a word's probability follows from its id.
_BANDS_PER_DOUBLING = 8
_BANDS = 64 * _BANDS_PER_DOUBLING

# End-of-text token. It cannot collide with a real word.
_END_TOKEN = " "

_DOCUMENT_SCHEMA = "doc_id long, learned boolean, n_tokens long"
_BLOCKS_SCHEMA = f"documents array<struct<{_DOCUMENT_SCHEMA}>>, words long, hashes binary, indexes binary"
SCORED_DOCUMENT_SCHEMA = f"{_DOCUMENT_SCHEMA}, n_known long, base_score double"
_ENCODED_SCHEMA = (
    f"bucket long, documents array<struct<{SCORED_DOCUMENT_SCHEMA}>>, ids binary"
)


def build_word_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Tokenize the corpus into materialized blocks of sorted word ``hashes`` and token indexes."""

    def tokenize_batches(batches):
        return map(_tokenize_block, arrays.iter_text_blocks(batches))

    prepared_docs = prepare_for_python_udf(docs).select(
        col("doc_id").cast("long"),
        is_training.eqNullSafe(True).alias("learned"),
        text_or_empty().alias("text"),
    )
    blocks = prepared_docs.mapInArrow(tokenize_batches, _BLOCKS_SCHEMA)
    return materialize(blocks.withColumn("bucket", monotonically_increasing_id()))


@dataclass(frozen=True)
class Vocabulary:
    """A sharded vocabulary with token and type counts, and each band's first id and probability."""

    folder: str
    shards: int
    tokens: int
    types: int
    first_ids: Sequence[int]
    band_probabilities: Sequence[float]

    @classmethod
    def count(cls, blocks: DataFrame, folder: str) -> Self:
        """Count the words in the training documents and write the shards to ``folder``."""
        shards = bucket_count(
            blocks.sparkSession, blocks.agg(F.sum("words")).first()[0] or 0
        )
        route = plan_shuffle_route(blocks, shards)
        words = blocks.select("documents", "hashes", "indexes")
        counts = route.deliver(
            map_rows(words, partial(_emit_word_counts, route, shards))
        )
        shard_stats = map_buckets(
            counts, partial(_write_shard, folder), "band long, types long, tokens long"
        )
        totals = shard_stats.groupBy("band").agg(
            F.sum("types"), F.sum("tokens"), F.max("types")
        )
        types, tokens, max_shard_types = band_stats = np.zeros((3, _BANDS), np.int64)
        for band, *stats in totals.collect():
            band_stats[:, band] = stats

        first_ids = np.concatenate(
            [[0], 1 + arrays.lengths_to_offsets(max_shard_types[1:-1] * shards)]
        )
        mean_counts = tokens / np.maximum(types, 1)
        probabilities = _smoothed_probabilities(mean_counts, tokens.sum(), types.sum())
        sizes = int(tokens.sum()), int(types.sum())
        return cls(folder, shards, *sizes, first_ids.tolist(), probabilities.tolist())

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Materialize the blocks with word ``ids`` (0 if unknown) and document unigram scores."""
        route = plan_shuffle_route(blocks, self.shards)
        requests = map_rows(
            blocks.select("bucket", "hashes"), partial(self._ask, route)
        )
        responses = map_buckets(route.deliver(requests), partial(self._answer, route))
        grouped_responses = route.deliver(responses).groupBy("bucket")
        grouped_blocks = blocks.select("bucket", "documents", "indexes").groupBy(
            "bucket"
        )
        encode_block = partial(Vocabulary._encode_block, self)
        return materialize(
            grouped_blocks.cogroup(grouped_responses).applyInArrow(
                encode_block, _ENCODED_SCHEMA
            )
        )

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each id, quantised to the mean of its band."""
        bands = np.searchsorted(self.first_ids, ids, side="right") - 1
        return np.array(self.band_probabilities)[bands]

    def _ask(
        self, route: ShuffleRoute, block: pa.Scalar, packed_hashes: pa.Scalar
    ) -> pa.RecordBatch:
        [hashes] = unpack([packed_hashes])
        block_ids = np.full(len(hashes), block.as_py())
        return route.send(_shard_of(hashes, self.shards), hashes, block_ids)

    def _answer(
        self, route: ShuffleRoute, shard: int, requests: np.ndarray
    ) -> pa.RecordBatch:
        hashes, block_ids = requests
        ids, counts = np.zeros((2, len(hashes)), np.int64)
        if shard_data := open_trie(_shard_path(self.folder, shard)):
            trie, (word_counts, band_positions) = shard_data
            [nodes] = trie.walk([hashes])
            known = np.flatnonzero(nodes >= 0)
            counts[known] = word_counts[nodes[known]]
            first_ids = np.array(self.first_ids)[_frequency_band(counts[known])]
            ids[known] = first_ids + band_positions[nodes[known]] * self.shards + shard
        return route.send(block_ids, np.full(len(ids), shard), ids, counts)

    def _encode_block(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        # Shards are hash ranges, so sorting the responses by shard restores the block's word order.
        unpacked = unpack(responses["packet"])
        _, ids, counts = unpacked.take(np.argsort(unpacked[0], kind="stable"), axis=1)
        [indexes], documents = unpack(block["indexes"]), block["documents"][0].values
        starts = arrays.lengths_to_offsets(documents.field("n_tokens").to_numpy())[:-1]
        known_counts = np.add.reduceat((counts > 0)[indexes], starts, dtype=np.int64)
        log_probabilities = np.log10(
            _smoothed_probabilities(counts, self.tokens, self.types)
        )
        scored = (
            pa.RecordBatch.from_struct_array(documents)
            .append_column("n_known", known_counts)
            .append_column(
                "base_score", np.add.reduceat(log_probabilities[indexes], starts)
            )
        )
        columns = {
            "documents": _to_single_list_array(scored),
            "ids": [pack(ids[indexes])],
        }
        return pa.table({"bucket": block["bucket"], **columns})


def plan_shuffle_route(blocks: DataFrame, shards: int) -> ShuffleRoute:
    """Plan a route for shuffling in both directions between materialized blocks and shards."""
    return ShuffleRoute.among(blocks.sparkSession, max(blocks.count(), shards))


def training_token_mask(documents: pa.StructArray) -> np.ndarray:
    """Return a mask of the tokens in a block that belong to training documents."""
    is_training = documents.field("learned").to_numpy(zero_copy_only=False)
    return np.repeat(is_training, documents.field("n_tokens").to_numpy())


def _smoothed_probabilities(
    counts: np.ndarray, token_count: int, type_count: int
) -> np.ndarray:
    """Apply additive smoothing of 0.5 to every known word and to the unknown word."""
    return (counts + 0.5) / (token_count + 0.5 * (type_count + 1))


def _frequency_band(counts: np.ndarray) -> np.ndarray:
    return _BANDS - 1 - (np.log2(counts) * _BANDS_PER_DOUBLING).astype(np.int64)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return hashes // ((1 << 62) // shards + 1)


def _shard_path(folder: str, shard: int) -> str:
    return f"{folder}/1-grams-{shard}.arrow"


def _to_single_list_array(batch: pa.RecordBatch) -> pa.ListArray:
    return arrays.to_list_array(batch.to_struct_array(), np.array([len(batch)]))


def _tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
    words, indexes, lengths = arrays.split_words(pc.ascii_lower(block["text"]))
    indexes = np.insert(indexes, np.cumsum(lengths), len(words))
    all_hashes = np.append(
        arrays.hash_words(words), arrays.hash_words(pa.array([_END_TOKEN]))
    )
    hashes, inverse_indexes = np.unique(all_hashes % (1 << 62), return_inverse=True)
    documents = block.drop_columns("text").append_column(
        "n_tokens", pa.array(lengths + 1)
    )
    return pa.record_batch(
        {
            "documents": _to_single_list_array(documents),
            "words": [len(hashes)],
            "hashes": [pack(hashes)],
            "indexes": [pack(inverse_indexes[indexes])],
        }
    )


def _emit_word_counts(
    route: ShuffleRoute,
    shards: int,
    documents: pa.Scalar,
    packed_hashes: pa.Scalar,
    packed_indexes: pa.Scalar,
) -> pa.RecordBatch:
    [hashes], [indexes] = unpack([packed_hashes]), unpack([packed_indexes])
    counts = np.bincount(
        indexes[training_token_mask(documents.values)], minlength=len(hashes)
    )
    hashes = hashes[counts > 0]
    counts = counts[counts > 0]
    return route.send(_shard_of(hashes, shards), hashes, counts)


def _write_shard(folder: str, shard: int, tallies: np.ndarray) -> pa.RecordBatch:
    """Write each word's count and position in its band; return type and token counts per band."""
    hashes, counts = tallies.take(np.argsort(tallies[0]), axis=1)
    starts, _ = arrays.find_runs(hashes)
    hashes = hashes[starts]
    counts = np.add.reduceat(counts, starts)
    band_order = np.argsort(_frequency_band(counts), kind="stable")
    bands = _frequency_band(counts[band_order])
    band_positions = np.empty(len(counts), np.int64)
    band_positions[band_order] = arrays.positions_in_runs(bands)
    write_trie(_shard_path(folder, shard), Trie.of([hashes]), [counts, band_positions])

    starts, types = arrays.find_runs(bands)
    tokens = np.add.reduceat(counts[band_order], starts)
    return pa.record_batch({"band": bands[starts], "types": types, "tokens": tokens})
