"""Tests for the Elias-Fano trie, and for the language model against a dict-based reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cartlake.llm.elias_fano import EliasFano, Trie
from cartlake.llm.language_model import COST_STEP, DISCOUNT, LanguageModel
from cartlake.llm.packets import BUCKET_ENTRIES_KEY
from cartlake.llm.trie_files import open_trie, write_trie
from cartlake.session import overridden
from tests.llm.corpus import documents, generate_words, words_of
from tests.support import collect_sorted_tuples

NUMBERS = st.one_of(st.integers(0, 20), st.integers(0, 2**40))
END_TOKEN = None


@given(
    st.lists(NUMBERS).map(sorted), st.lists(st.one_of(NUMBERS, st.integers(0, 2**62)))
)
def test_elias_fano_random_access_and_successor_search(values, targets):
    values, targets = np.array(values, np.int64), np.array(values + targets, np.int64)
    sequence = EliasFano.of(values)
    assert (sequence[np.arange(len(values))] == values).all()
    assert (
        sequence.successor(targets, 0, len(values)) == np.searchsorted(values, targets)
    ).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    sequence = EliasFano.of(np.arange(10_000) * 64)
    assert 8 * (sequence.low.data.nbytes + sequence.high.data.nbytes) <= 10_000 * 8.1


@given(
    *[st.sets(st.tuples(st.integers(0, 3), st.integers(0, 3), NUMBERS), min_size=1)] * 2
)
def test_trie_contains_exactly_the_stored_prefixes(stored_paths, extra_paths):
    stored_paths, query_paths = sorted(stored_paths), [*stored_paths, *extra_paths]
    nodes = Trie.of(np.array(stored_paths).T).walk(np.array(query_paths).T)
    for depth, actual in enumerate(nodes, 1):
        prefixes = {
            prefix: n
            for n, prefix in enumerate(sorted({path[:depth] for path in stored_paths}))
        }
        assert actual.tolist() == [
            prefixes.get(path[:depth], -1) for path in query_paths
        ]


def test_trie_files_are_memory_mapped(tmp_path):
    paths = np.array([[1, 1, 2], [5, 6, 5]])
    write_trie(f"file:{tmp_path}/a b.arrow", Trie.of(paths), [np.array([7, 8, 900])])
    trie, [values] = open_trie(f"{tmp_path}/a b.arrow")
    assert values[trie.walk(paths)[-1]].tolist() == [7, 8, 900]
    assert not values.data.flags.writeable
    assert open_trie(f"{tmp_path}/absent.arrow") is None
    with pytest.raises(FileNotFoundError):
        open_trie(f"{tmp_path}/unmounted/a.arrow")


class ReferenceModel:
    """Unquantised interpolated Kneser-Ney model with add-half unigram smoothing."""

    def __init__(self, texts):
        self.unigrams = Counter()
        self.successors = defaultdict(Counter)
        for prev2, prev1, word in (
            trigram for text in texts for trigram in self.trigrams(text)
        ):
            self.unigrams[word] += 1
            self.successors[(prev1,)][word] += word not in self.successors[prev2, prev1]
            self.successors[prev2, prev1][word] += 1
        self.mass = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)

    @staticmethod
    def trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *words_of(text), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, *ngram):
        if len(ngram) == 1:
            return (self.unigrams[ngram[0]] + 0.5) / self.mass
        counts = self.successors[ngram[:-1]]
        lower_order_prob = self.probability(*ngram[1:])
        discounted_count = max(counts[ngram[-1]] - DISCOUNT, 0)
        return (
            (discounted_count + DISCOUNT * len(counts) * lower_order_prob)
            / counts.total()
            if counts
            else lower_order_prob
        )


def test_scores_match_reference_model_regardless_of_sharding(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n, " ".join(generate_words(rng, rng.randrange(60), 400)) + " Of THE" * 9)
        for n in range(200)
    ]
    rows += [
        (None, "no id"),
        (201, None),
        (202, ""),
        (203, "twice"),
        (203, "twice"),
        (203, "ÉTÉ"),
    ]
    rows += [
        (204, " ".join(generate_words(rng, 30_000, 50))),
        (205, "wholly unseen words"),
    ]
    reference = ReferenceModel(text for n, text in rows if n is not None and n % 5)
    docs = documents(spark, rows)
    train_filter = col("doc_id") % 5 != 0
    model, scores = LanguageModel.train_and_score(
        docs, train_filter, str(tmp_path / "few")
    )
    assert model.vocabulary.tokens == reference.unigrams.total()

    expected = defaultdict(list)
    for n, text in rows:
        trigrams = reference.trigrams(text)
        base_score = sum(
            math.log10(reference.probability(word)) for *_, word in trigrams
        )
        score = sum(math.log10(reference.probability(*trigram)) for trigram in trigrams)
        in_vocab_count = sum(word in reference.unigrams for *_, word in trigrams)
        tolerance = COST_STEP * min(3 * len(trigrams), 10 + len(trigrams) / 2)
        approx_scores = pytest.approx(base_score, rel=1e-11), pytest.approx(
            score, abs=tolerance
        )
        expected[n].append(
            (bool(n and n % 5), len(trigrams), in_vocab_count, *approx_scores)
        )
    for doc_id, *actual in collect_sorted_tuples(scores):
        expected[doc_id].remove(tuple(actual))
    assert not any(expected.values())

    with overridden(spark, {BUCKET_ENTRIES_KEY: "1000"}):
        LanguageModel.train(docs.where(train_filter), str(tmp_path / "many"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "many"))
    assert loaded_model.shards > 30
    assert collect_sorted_tuples(
        loaded_model.score(docs), "doc_id", "score"
    ) == collect_sorted_tuples(scores, "doc_id", "score")
    with pytest.raises(ValueError, match="not empty"):
        LanguageModel.train(docs, str(tmp_path / "many"))


def test_empty_training_set_gives_zero_scores(spark, tmp_path):
    docs = documents(spark, [(1, "a b")])
    _, scores = LanguageModel.train_and_score(docs, lit(False), str(tmp_path))
    assert collect_sorted_tuples(scores) == [(1, False, 3, 0, 0.0, 0.0)]
