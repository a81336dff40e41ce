"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from cartlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import documents, generate_words, words_of
from tests.support import collect_sorted_tuples


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(2)
        )
    return words


def generate_near_duplicates(seed):
    """Generate clusters of near-duplicate texts by random edits, most with a shared footer."""
    rng = random.Random(seed)
    footer, texts = generate_words(rng, 12), []
    for _ in range(25):
        cluster = [
            generate_words(rng, rng.choice([2, 8, 40, 90]), 60)
            + footer * (rng.random() < 0.8)
        ]
        for _ in range(rng.randrange(25)):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randrange(4))
            )
        texts += map(" ".join, cluster)
    long_doc = generate_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        " ".join(apply_random_edits(rng, long_doc, 50)),
        " ".join(long_doc[:30_000]),
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one\t",
        "ÉTÉ",
        "été",
        "a b",
        "a  B",
        "a b a b a b a b a b",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-20))


def shingles(text, size):
    words = words_of(text)
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    return {
        (low, high): overlap
        for (low, left), (high, right) in combinations(sorted(shingle_sets.items()), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    }


def reference_components(nodes, edges):
    neighbours, components = defaultdict(list), {}
    for low, high in edges:
        neighbours[low].append(high)
        neighbours[high].append(low)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.7")])
def test_join_matches_brute_force(spark, request, size, threshold):
    if size == 5:
        request.getfixturevalue("as_if_large")
    rows = generate_near_duplicates(seed=size)
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    edges = brute_force_similar_pairs(shingle_sets, Fraction(threshold))
    components = reference_components(shingle_sets, edges)

    join = JaccardJoin.of(documents(spark, rows), size, float(threshold))
    assert collect_sorted_tuples(join.components()) == [
        (n, len(shingle_sets[n]), components[n]) for n in sorted(shingle_sets)
    ]
    members = dict(collect_sorted_tuples(join.members(), "doc_id", "representative"))
    assert all(
        shingle_sets[doc_id] == shingle_sets[representative]
        for doc_id, representative in members.items()
    )
    representatives = set(members.values())
    expected = sorted(
        (*pair, overlap)
        for pair, overlap in edges.items()
        if representatives >= set(pair)
    )
    assert collect_sorted_tuples(join.links(), "low", "high", "overlap") == expected


def test_candidate_pair_count_is_linear_for_near_duplicates(spark, monkeypatch):
    original = [f"w{n}" for n in range(300)]
    rows = [(n, " ".join([*original, f"own{n}"])) for n in range(900)]
    pair_counts = []
    original_linked = JaccardJoin._linked

    def linked_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_linked(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_linked", linked_spy)
    result = JaccardJoin.of(documents(spark, rows)).components()
    assert collect_sorted_tuples(result.groupBy("component_id").count()) == [(0, 900)]
    assert sum(pair_counts) < 2 * len(rows)


def test_drop_near_duplicates_handles_ties_and_null_or_duplicate_ids(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (2, nine_words),
        (1, nine_words + " j"),
        (None, nine_words),
        (3, "twice over"),
        (3, "twice over"),
        (None, "nameless"),
        (4, None),
        (5, ""),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs, words=1, threshold=0.9)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text") == [
        rows[index] for index in (5, 1, 3, 6, 7)
    ]


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin.of(documents(spark, []), threshold=0)
