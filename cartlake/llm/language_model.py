"""An interpolated Kneser-Ney trigram model in sharded, memory-mapped Elias-Fano tries.

N-grams are not pruned. An n-gram's trie path is its context in reverse order, followed by its last
word. Leaves store quantised smoothed probabilities, and their parent nodes store the backoff
weight of each context.

The model is as large as its corpus, so n-grams are shuffled to the shards instead of broadcasting
the model. Bigrams are partitioned by the context word. Trigrams are sub-partitioned by the word
before it, with more sub-partitions for more frequent context words. A task therefore needs one
file per order, and at most the distinct successors of one word have to be co-located.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cartlake.llm import arrays
from cartlake.llm.elias_fano import Trie
from cartlake.llm.packets import bucket_count, pack, map_buckets, map_rows, unpack
from cartlake.llm.routing import ShuffleRoute
from cartlake.llm.trie_files import open_trie, write_trie
from cartlake.llm.vocabulary import (
    SCORED_DOCUMENT_SCHEMA,
    Vocabulary,
    training_token_mask,
    plan_shuffle_route,
    build_word_blocks,
)
from cartlake.session import overridden
from cartlake.sources import storage
from cartlake.sources.scratch import delete_materialized, materialize

DISCOUNT = 0.75

# Probabilities are stored as costs: negative log10 values, quantised with this step size.
COST_STEP = 1 / 64

# Every step materializes its result, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small enough for a batch's arrays to stay in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 14

# Minimum number of lookups from one block to one shard before they are salted across tasks.
_MIN_LANE_LOAD = 64

# N-grams as one array of word ids for each level of the trie.
Paths = Sequence[np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Scores whole texts by their log10 probability.

    Texts are split on ASCII whitespace, A to Z are lowercased, and one end token is appended; a
    null or empty text has only the end token. Every row is counted and scored independently, even
    if its id is null or duplicated. Other columns are ignored. Empty input returns an empty result,
    and a model trained on no data scores every text as 0.
    """

    vocabulary: Vocabulary
    shards: int

    @classmethod
    def train(cls, docs: DataFrame, folder: str) -> Self:
        """Train on all documents. ``folder`` must be empty and shared by all executors."""
        model, encoded = cls._train(docs, lit(True), folder)
        delete_materialized(encoded)
        return model

    @classmethod
    def train_and_score(
        cls, docs: DataFrame, learn_from: Column, folder: str
    ) -> tuple[Self, DataFrame]:
        """Train on the rows matching ``learn_from`` and score all rows, reading the input once."""
        model, encoded = cls._train(docs, learn_from, folder)
        return model, model._score_encoded(encoded)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a trained model from ``folder``."""
        metadata = json.loads(storage.read_text(spark, f"{folder}/model.json"))
        overrides = {"folder": storage.qualify_path(spark, folder)}
        return cls(Vocabulary(**metadata["vocabulary"] | overrides), metadata["shards"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``learned``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        ``base_score`` is the exact log10 probability under the unigram model alone.
        """
        blocks = build_word_blocks(docs, lit(False))
        with overridden(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            encoded = self.vocabulary.encode(blocks)
        delete_materialized(blocks)
        return self._score_encoded(encoded)

    @classmethod
    def _train(
        cls, docs: DataFrame, learn_from: Column, folder: str
    ) -> tuple[Self, DataFrame]:
        spark = docs.sparkSession
        if storage.list_folder(spark, folder):
            raise ValueError(f"{folder} is not empty")
        storage.create_folder(spark, folder)
        with overridden(spark, _SHUFFLE_CLEANUP_CONF):
            blocks = build_word_blocks(docs, learn_from)
            vocabulary = Vocabulary.count(blocks, storage.qualify_path(spark, folder))
            encoded = vocabulary.encode(blocks)
            delete_materialized(blocks)
            model = cls(vocabulary, bucket_count(spark, vocabulary.tokens))
            model._build(encoded)
        storage.create_text_file(
            spark, f"{folder}/model.json", json.dumps(asdict(model))
        )
        return model, encoded

    def _build(self, encoded: DataFrame) -> None:
        """Compute trigram counts and bigram continuation counts; write shards, bigrams first."""

        def extract_training_trigrams(documents, ids):
            is_training = training_token_mask(documents.values)
            return [
                words[is_training] for words in _extract_trigrams(documents.values, ids)
            ]

        def extract_bigrams(packet):
            return _to_backoff_paths(unpack([packet])[:-1])

        route = ShuffleRoute.among(encoded.sparkSession, self.shards)
        trigrams = self._counted(
            route, encoded.select("documents", "ids"), extract_training_trigrams
        )
        for ngram_counts in (self._counted(route, trigrams, extract_bigrams), trigrams):
            by_shard = route.deliver(
                map_rows(ngram_counts, partial(self._to_shards, route))
            )
            write_stats = map_buckets(by_shard, self._write_shard, "ngrams long")
            write_stats.agg(F.sum("ngrams")).collect()
            delete_materialized(ngram_counts)

    def _counted(
        self, route: ShuffleRoute, df: DataFrame, extract_paths: Callable[..., Paths]
    ) -> DataFrame:
        """Materialize packets of n-gram counts, aggregated per row and then per hash bucket."""

        def count_partial(*row):
            ngram_counts = arrays.sum_by_key(extract_paths(*row))
            return route.send(
                arrays.hash_rows(ngram_counts[:-1]) % self.shards, *ngram_counts
            )

        def merge_counts(_, partials):
            return pa.record_batch(
                {"packet": [pack(*arrays.sum_by_key(partials[:-1], partials[-1]))]}
            )

        return materialize(
            map_buckets(
                route.deliver(map_rows(df, count_partial)),
                merge_counts,
                "packet binary",
            )
        )

    def _to_shards(self, route: ShuffleRoute, packet: pa.Scalar) -> pa.RecordBatch:
        ngram_counts = unpack([packet])
        return route.send(self._shard_of(ngram_counts[:-1]), *ngram_counts)

    def _shard_of(self, paths: Paths) -> np.ndarray:
        """Return each n-gram's shard. A trigram's shard modulo ``shards`` is its bigram's shard."""
        context_ids, indexes = arrays.factorise(paths[0])
        shards = (arrays.mix64(context_ids) % self.shards).take(indexes)
        if len(paths) == 2:
            return shards
        n_splits = np.ceil(
            2 * self.shards * self.vocabulary.probabilities(context_ids)
        ).astype(np.int64)
        return arrays.mix64(paths[1]) % n_splits.take(indexes) * self.shards + shards

    def _path(self, order: int, shard: int) -> str:
        return f"{self.vocabulary.folder}/{order}-grams-{shard}.arrow"

    def _write_shard(self, shard: int, ngram_counts: np.ndarray) -> pa.RecordBatch:
        ngram_counts = arrays.sum_by_key(ngram_counts[:-1], ngram_counts[-1])
        paths = ngram_counts[:-1]
        counts = ngram_counts[-1]
        starts, n_successors = arrays.find_runs(*paths[:-1])
        totals = np.add.reduceat(counts, starts)
        backoffs = DISCOUNT * n_successors / totals
        lower_order_probs = 10 ** (
            -COST_STEP * self._costs(shard % self.shards, _to_backoff_paths(paths))
        )
        discounted_probs = (counts - DISCOUNT) / np.repeat(totals, n_successors)
        smoothed_probs = (
            discounted_probs + np.repeat(backoffs, n_successors) * lower_order_probs
        )
        values = [_quantize_log_probs(backoffs), _quantize_log_probs(smoothed_probs)]
        write_trie(self._path(len(paths), shard), Trie.of(paths), values)
        return pa.record_batch({"ngrams": [len(counts)]})

    def _costs(self, shard: int, paths: Paths) -> np.ndarray:
        """Return the cost of each n-gram's last word given its context, backing off if unseen."""
        if len(paths) == 1:
            return _quantize_log_probs(self.vocabulary.probabilities(paths[0]))
        costs = np.zeros(len(paths[0]), np.int64)
        unseen = np.ones(len(paths[0]), bool)
        if shard_data := open_trie(self._path(len(paths), shard)):
            trie, (backoffs, probabilities) = shard_data
            for start in range(0, len(costs), _LOOKUP_BATCH_SIZE):
                batch = slice(start, start + _LOOKUP_BATCH_SIZE)
                *_, contexts, leaves = trie.walk([words[batch] for words in paths])
                unseen[batch] = leaves < 0
                seen = leaves >= 0
                use_backoff = (contexts >= 0) & (leaves < 0)
                costs[batch][seen] = probabilities[leaves[seen]]
                costs[batch][use_backoff] = backoffs[contexts[use_backoff]]
        backoff_paths = [words[unseen] for words in _to_backoff_paths(paths)]
        costs[unseen] += self._costs(shard % self.shards, backoff_paths)
        return costs

    def _score_encoded(self, encoded: DataFrame) -> DataFrame:
        route = plan_shuffle_route(encoded, self.shards)
        requests = route.deliver(map_rows(encoded, partial(self._ask, route)))
        sums = route.deliver(
            map_buckets(requests, partial(self._answer, route))
        ).groupBy("bucket")
        blocks = encoded.select("bucket", "documents").groupBy("bucket")
        return blocks.cogroup(sums).applyInArrow(
            _sum_document_scores, f"{SCORED_DOCUMENT_SCHEMA}, score double"
        )

    def _ask(
        self,
        route: ShuffleRoute,
        block: pa.Scalar,
        documents: pa.Scalar,
        ids: pa.Scalar,
    ) -> pa.RecordBatch:
        """Build a block's lookup requests, salting hot shards as any task can memory-map them."""
        doc_indices = arrays.lengths_to_row_indices(
            documents.values.field("n_tokens").to_numpy()
        )
        paths = _extract_trigrams(documents.values, ids)
        shards = self._shard_of(paths)
        _, shard_codes = arrays.factorise(shards)
        n_salts = (
            np.bincount(shard_codes) // max(len(shards) // self.shards, _MIN_LANE_LOAD)
            + 1
        )
        salts = (arrays.mix64(np.array([block.as_py()])) % n_salts).take(shard_codes)
        block_ids = np.full(len(salts), block.as_py())
        return route.send(
            salts * self._lane_size + shards, block_ids, doc_indices, *paths
        )

    def _answer(
        self, route: ShuffleRoute, bucket: int, requests: np.ndarray
    ) -> pa.RecordBatch:
        """Look up costs in this shard and send per-document sums back to each requesting block."""
        block_ids, doc_indices, *paths = requests
        context_order = arrays.argsort_rows(paths[:2])
        sorted_paths = [words.take(context_order) for words in paths]
        costs = np.empty_like(context_order)
        costs[context_order] = self._costs(bucket % self._lane_size, sorted_paths)
        starts, sizes = arrays.find_runs(block_ids, doc_indices)
        return route.send(
            block_ids[starts], doc_indices[starts], arrays.row_sums(costs, sizes)
        )

    @property
    def _lane_size(self) -> int:
        """Exclusive upper bound on shard ids, used as the salt multiplier in bucket ids."""
        return 2 * self.shards * self.shards


def _extract_trigrams(documents: pa.StructArray, packed_ids: pa.Scalar) -> Paths:
    """Return the trigram path of each token in a block, left-padding texts with end tokens."""
    [ids] = unpack([packed_ids])
    starts = arrays.lengths_to_offsets(documents.field("n_tokens").to_numpy())[:-1]
    prev_ids = np.roll(ids, 1)
    prev2_ids = np.roll(ids, 2)
    prev2_ids[starts] = ids[-1]
    return prev_ids, prev2_ids, ids


def _to_backoff_paths(paths: Paths) -> Paths:
    """Drop the earliest context word from each path."""
    return [*paths[:-2], paths[-1]]


def _quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probabilities) / COST_STEP).astype(np.int64)


def _sum_document_scores(block: pa.Table, sums: pa.Table) -> pa.Table:
    documents = pa.Table.from_struct_array(block["documents"][0].values)
    doc_indices, costs = unpack(sums["packet"])
    return documents.append_column(
        "score", pa.array(np.bincount(doc_indices, -costs) * COST_STEP)
    )
