"""Tests that shuffle relays bound the number of packets without changing results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.language_model import LanguageModel
from cartlake.llm.packets import unpack
from cartlake.llm.routing import FAN_OUT_KEY, ShuffleRoute
from cartlake.session import overridden
from tests.llm.corpus import documents, generate_words
from tests.support import collect_sorted_tuples

ENTRIES = st.tuples(
    st.sampled_from([0, 1, 2, 300, 2**40]), st.integers(-(2**63), 2**63 - 1)
)


def unpack_by_bucket(batches):
    packets_by_bucket = defaultdict(list)
    for batch in batches:
        for bucket, packet in zip(*batch.columns):
            packets_by_bucket[bucket.as_py()].append(packet)
    return {bucket: unpack(packets) for bucket, packets in packets_by_bucket.items()}


def simulate_routing(route, blocks):
    """Return the batch each task emits at every routing step."""
    steps = [[route.send(*block) for block in blocks]]
    for step in range(1, route.relays + 1):
        steps.append(
            [
                route._forward(step, *group)
                for group in unpack_by_bucket(steps[-1]).items()
            ]
        )
    return steps


@given(
    st.lists(st.lists(ENTRIES, max_size=20), max_size=5),
    st.integers(0, 3),
    st.integers(2, 4),
)
def test_routing_preserves_entry_order_per_bucket_and_block(blocks, relays, radix):
    rows = [
        [(bucket, n, value) for bucket, value in block]
        for n, block in enumerate(blocks)
    ]
    columns = [np.array(block, np.int64).reshape(-1, 3).T for block in rows]
    entries_by_bucket = unpack_by_bucket(
        simulate_routing(ShuffleRoute(relays, radix), columns)[-1]
    )
    received = [
        (bucket, *entry)
        for bucket in entries_by_bucket
        for entry in entries_by_bucket[bucket].T.tolist()
    ]
    sent = [row for block in rows for row in block]
    assert sorted(received, key=lambda row: row[:2]) == sorted(
        sent, key=lambda row: row[:2]
    )


def test_task_fan_out_and_relay_input_size_are_bounded():
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 400, (2, 2_000)) for _ in range(400)]
    steps = simulate_routing(ShuffleRoute(relays=1, radix=20), blocks)
    assert max(len(batch) for step in steps for batch in step) <= 2 * 20
    assert (
        max(entries.shape[1] for entries in unpack_by_bucket(steps[0]).values())
        <= 3 * 2_000
    )


def test_relay_assignment_is_deterministic_regardless_of_entry_order():
    route = ShuffleRoute(relays=2, radix=9)
    block = np.random.default_rng(0).integers(0, 700, (2, 500))
    assert route.send(*block)["bucket"] == route.send(*block[:, ::-1])["bucket"]


def test_routes_use_fewest_relays_within_fan_out_limit(spark):
    routes = [
        ShuffleRoute.among(spark, num_groups)
        for num_groups in (0, 8_192, 10_000, 16_000_000, 10**9)
    ]
    assert routes == [
        ShuffleRoute(0, 1),
        ShuffleRoute(0, 8_192),
        ShuffleRoute(1, 100),
        ShuffleRoute(1, 4_000),
        ShuffleRoute(2, 1_000),
    ]
    with overridden(spark, {FAN_OUT_KEY: "1"}), pytest.raises(
        ValueError, match="at least 2"
    ):
        ShuffleRoute.among(spark, 5)


def test_operator_results_match_with_and_without_relays(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(generate_words(rng, 80)) for _ in range(30)]
    texts += [f"{texts[n % 3]} extra{n % 20}" for n in range(120)] + [None, "", "short"]
    docs = documents(spark, enumerate(texts))

    def run_operators(model_dir):
        _, scores = LanguageModel.train_and_score(
            docs, col("doc_id") % 5 > 0, str(model_dir)
        )
        return collect_sorted_tuples(
            JaccardJoin.of(docs).links()
        ), collect_sorted_tuples(scores)

    direct_results = run_operators(tmp_path / "direct")
    with overridden(spark, {FAN_OUT_KEY: "2"}):
        assert (
            all(direct_results)
            and run_operators(tmp_path / "relayed") == direct_results
        )
