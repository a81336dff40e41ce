"""Tests for the toxicity and quality classifiers. All texts, insults and spam are synthetic."""

import random

import numpy as np
import pytest

from cartlake.llm.block_max import BlockMaxIndex, SparseRows
from cartlake.llm.calibration import Calibration
from cartlake.llm.compression_quality import CompressionClassifier
from cartlake.llm.documents import sample_labelled_documents
from cartlake.llm.telling_terms import select_discriminative_terms
from cartlake.llm.toxicity import ToxicityModel
from tests.llm.corpus import documents, generate_words, table
from tests.support import collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, mark int"
INSULTS = ["Nitwit!", "dunderhead", "“oaf”"]
LONG_TOXIC_TEXT = " ".join([*(f"w{n}" for n in range(6_000)), "oaf"])


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, terms, matrix[rows, terms])


@pytest.mark.parametrize("examples", [0, 3, 1_000])
def test_index_matches_brute_force_and_breaks_ties_by_example_index(examples):
    rng = np.random.default_rng(examples)
    matrix = rng.integers(1, 4, (examples + 600, 40)) * (
        rng.random((examples + 600, 40)) < 0.05
    )
    queries = matrix[:600] / 4
    corpus = matrix[600:] / 4
    neighbours, scores = BlockMaxIndex(to_sparse_rows(corpus), 40).nearest(
        to_sparse_rows(queries), 5
    )
    for row, dot_products in enumerate(queries @ corpus.T):
        top_k = sorted(
            (-score, index) for index, score in enumerate(dot_products) if score
        )[:5]
        assert [*zip(-scores[row], neighbours[row])] == top_k + [(0, -1)] * (
            5 - len(top_k)
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(0.1, 1, 6_400)[:, None]), 1)
    calls, score_blocks = [], index._score_blocks
    monkeypatch.setattr(
        index, "_score_blocks", lambda *args: calls.append(args) or score_blocks(*args)
    )
    neighbours, _ = index.nearest(to_sparse_rows(np.ones((1, 1))), 2)
    assert neighbours.tolist() == [[6_399, 6_398]] and len(calls) == 1


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(5, 2, (20_000, 1))
    true_probs = 1 / (1 + np.exp(4 - features[:, 0]))
    calibration = Calibration.fit(
        features, (rng.random(20_000) < true_probs).astype(int)
    )
    assert np.abs(calibration.probabilities(features) - true_probs).max() < 0.02


def test_labelled_sample_respects_limit_and_drops_null_and_duplicate_labels(spark):
    docs = documents(spark, [(None, "x"), (1, None), (2, "a"), (2, "b"), (3, "c")])
    labels = table(spark, LABELS_SCHEMA, [(None, 1), (1, 0), (2, 0), (2, 1), (3, None)])
    assert collect_sorted_tuples(
        sample_labelled_documents(docs, labels, "mark", 9)
    ) == [(1, 0, ""), (2, 1, "b")]
    assert sample_labelled_documents(docs, labels, "mark", 1).count() == 1


def test_toxicity_score_reflects_nearest_neighbour_labels(spark):
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 80) + rng.sample(INSULTS, 2) * (n % 5 == 0))
        for n in range(400)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(300)])
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels, "mark")

    long_text = " ".join(generate_words(rng, 300_000))
    edge_cases = [
        (None, "OAF"),
        (401, None),
        (402, ""),
        (403, long_text),
        (405, long_text + " dunderheads"),
    ]
    rows = [*enumerate(texts[300:], 300), *edge_cases, edge_cases[0]]
    result = model.score(documents(spark, rows)).drop("text").collect()
    assert len(result) == len(rows)
    for row in result:
        is_toxic = (row.doc_id or 0) % 5 == 0
        assert 0.8 < row.score <= 1 if is_toxic else 0 <= row.score < 0.1
        assert len(row.evidence) == 10 * is_toxic
        assert all(
            neighbour.label == 1 and neighbour.doc_id % 5 == 0
            for neighbour in row.evidence
        )
        sort_keys = [
            (-neighbour.similarity, neighbour.doc_id) for neighbour in row.evidence
        ]
        assert sort_keys == sorted(sort_keys)


def test_term_selection_keeps_rare_informative_term_and_drops_redundant_term(spark):
    labels = (np.arange(330) < 50).astype(int)
    matrix = np.zeros((330, 4))
    common, rare, redundant, neutral = matrix.T
    common[:47] = rare[47:50] = redundant[:3] = neutral[::2] = 1
    names = ["common", "rare", "companion", "everyday"]
    rows = [(n, labels[n], names[term]) for n, term in zip(*np.nonzero(matrix))]
    occurrences = table(spark, "doc_id long, label long, term string", rows)
    assert select_discriminative_terms(occurrences, 50, 280) == {
        "common": True,
        "rare": True,
    }


def fit_with_toxic_texts(spark, toxic_texts):
    """Fit a toxicity model on 300 short texts, a few containing an insult, plus ``toxic_texts``."""
    rng = random.Random(0)
    texts = [
        " ".join(generate_words(rng, 80) + ["oaf"] * 3 * (n < 12)) for n in range(300)
    ] + toxic_texts
    labels = table(
        spark, LABELS_SCHEMA, [(n, int(not 12 <= n < 300)) for n in range(len(texts))]
    )
    return ToxicityModel.fit(documents(spark, enumerate(texts)), labels, "mark")


def test_fit_deduplicates_long_toxic_examples(spark):
    duplicates = [
        LONG_TOXIC_TEXT,
        LONG_TOXIC_TEXT.upper(),
        LONG_TOXIC_TEXT.replace(" ", ",\n"),
        f" {LONG_TOXIC_TEXT}!",
    ] * 8
    model = fit_with_toxic_texts(spark, duplicates)
    assert model.terms.to_pylist() == ["oaf"]
    assert model.example_ids.tolist() == list(range(301))


def test_term_is_retained_despite_thousands_of_stronger_candidates(spark):
    model = fit_with_toxic_texts(
        spark, [f"{LONG_TOXIC_TEXT} edit{n}" for n in range(20)]
    )
    query_docs = documents(spark, enumerate(["oaf oaf oaf", "w17 w18"]))
    toxic, non_toxic = model.score(query_docs).orderBy("doc_id").collect()
    assert {"oaf", *LONG_TOXIC_TEXT.split()} <= set(model.terms.to_pylist())
    assert len(toxic.evidence) == 10 and non_toxic.score < 0.5 < toxic.score


def test_toxicity_score_increases_with_term_count_and_ignores_padding(spark):
    rng = random.Random(0)
    insult_counts = [4] * 100 + [1] * 12 + [0] * 400
    texts = [
        " ".join(generate_words(rng, 80) + ["oaf"] * count) for count in insult_counts
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        [(n, int(count > 1)) for n, count in enumerate(insult_counts)],
    )
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels, "mark")

    query_texts = [
        "oaf",
        "oaf " * 4,
        " ".join(generate_words(rng, 50_000)) + " oaf" * 4,
    ]
    scores = collect_sorted_tuples(
        model.score(documents(spark, enumerate(query_texts))), "doc_id", "score"
    )
    single_score, repeated_score, padded_score = (score for _, score in scores)
    assert single_score < 0.5 < repeated_score == padded_score


def generate_low_quality_text(rng, words):
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * len(words)),
    ]
    return rng.choice(variants)


def test_quality_classifier_scores_full_text(spark):
    rng = random.Random(0)
    word_lists = [generate_words(rng, rng.randrange(60, 400)) for _ in range(500)]
    texts = [
        " ".join(words) if n % 4 else generate_low_quality_text(rng, words)
        for n, words in enumerate(word_lists)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(400)])
    model = CompressionClassifier.fit(
        documents(spark, enumerate(texts)), labels, "mark"
    )

    long_doc_words = generate_words(rng, 200_000)
    corrupted_text = " ".join(long_doc_words[:5_000]) + " | ".join(
        long_doc_words[5_000:]
    )
    edge_cases = [
        (None, texts[1]),
        (None, texts[1]),
        (501, " ".join(long_doc_words)),
        (504, corrupted_text),
    ]
    docs = documents(spark, [*enumerate(texts[400:], 400), *edge_cases])
    filtered_docs = model.keep_good(docs, 0.3)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_tuples(filtered_docs, "doc_id") == [
        (None,),
        (None,),
        *((n,) for n in range(400, 502) if n % 4),
    ]
    (null_score,), (empty_score,) = collect_sorted_tuples(
        model.score(documents(spark, [(1, None), (2, "")])), "score"
    )
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize("kind", [ToxicityModel, CompressionClassifier])
@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([1] * 30, 0.97), ([0] * 30, 0.03)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, kind, marks, expected):
    docs = documents(spark, [(n, f"text {n} " * n) for n in range(30)])
    model = kind.fit(docs, table(spark, LABELS_SCHEMA, enumerate(marks)), "mark")
    assert all(
        abs(score - expected) < 0.02
        for (score,) in collect_sorted_tuples(model.score(docs), "score")
    )
