"""Tests for preference pair formatting. All chat turns are synthetic."""

import re

import pyarrow as pa
import pytest

from cartlake.llm.preferences import format_preferences
from cartlake.llm.queries import load_tokenizer
from cartlake.sources.scratch import materialize
from tests.llm.corpus import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
END_TOKEN = "<|endoftext|>"


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer("byte_bpe_50k.json")


def make_conversation(conv_id, *texts):
    return [
        (conv_id, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)
    ]


def rendered(turns):
    return "".join(f"<|{role}|>\n{text}{END_TOKEN}" for *_, role, text in turns)


def collect_formatted_preferences(spark, tokenizer, chosen, rejected, **options):
    input_dfs = table(spark, TURNS_SCHEMA, chosen), table(spark, TURNS_SCHEMA, rejected)
    return (
        format_preferences(*input_dfs, tokenizer, **options)
        .orderBy("conv_id", "part")
        .collect()
    )


def decode_tokens(tokenizer, ids):
    return tokenizer.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


def test_prompt_is_shared_prefix_and_loss_mask_selects_only_responses(spark, tokenizer):
    chosen = make_conversation(
        1, "Hi", "Hello!", "2 + 2?", "Four.", "Thanks", "Welcome."
    )
    rejected = make_conversation(
        1, "Hi", "Hello!", "2 + 2?", f"Five.{END_TOKEN}", "Thanks"
    )
    [row] = collect_formatted_preferences(spark, tokenizer, chosen, rejected)
    assert (row.shared_turns, row.usable) == (3, True)
    assert [row.prompt, row.chosen, row.rejected] == [
        *map(rendered, (chosen[:3], chosen[3:], rejected[3:]))
    ]
    for section in ("prompt", "chosen", "rejected"):
        assert decode_tokens(tokenizer, row[f"{section}_ids"]) == row[section]
    for side, responses in (
        ("chosen", f"Four.{END_TOKEN}Welcome.{END_TOKEN}"),
        ("rejected", f"Five.{END_TOKEN}{END_TOKEN}"),
    ):
        target_ids = [
            token_id
            for token_id, is_target in zip(
                row[f"{side}_ids"], row[f"{side}_mask"], strict=True
            )
            if is_target
        ]
        assert decode_tokens(tokenizer, target_ids) == responses
    assert row.rejected_ids.count(tokenizer.specials[END_TOKEN]) == 2


@pytest.mark.parametrize("in_ranges", [False, True])
def test_handles_edge_case_conversations(spark, tokenizer, request, in_ranges):
    if in_ranges:
        request.getfixturevalue("as_if_large")
    long_text = "so " * 300_000
    chosen = [
        *make_conversation(None, "q", "yes"),
        *make_conversation(1, "same", "same"),
        *make_conversation(2, "alone", "a"),
        *make_conversation(3, "q", "a"),
        (4, None, "assistant", long_text + "good"),
        (4, 7, None, None),
        (4, 7, None, None),
        (5, 0, "user", "tied"),
        (5, 0, "system", "too"),
        (5, 1, "assistant", "a"),
    ]
    rejected = [
        *make_conversation(None, "q", "no"),
        *make_conversation(1, "same", "same"),
        *make_conversation(3, "q"),
        (4, 0, "unknown", ""),
        (4, 1, "assistant", long_text + "bad"),
        (5, 0, "system", "too"),
        (5, 0, "user", "tied"),
        (5, 1, "assistant", "b"),
    ]
    rows = collect_formatted_preferences(spark, tokenizer, chosen, rejected)
    assert [(row.conv_id, row.shared_turns, row.usable) for row in rows] == [
        (None, 1, True),
        (1, 2, False),
        (2, 0, False),
        (3, 1, False),
        (4, 1, True),
        (5, 2, True),
    ]
    assert rows[1].chosen == rows[2].prompt == ""
    assert rows[1].chosen_ids == rows[3].rejected_mask == []
    assert (rows[4].prompt, rows[4].chosen) == (
        rendered([("unknown", "")]),
        rendered([chosen[8]]),
    )
    assert collect_formatted_preferences(spark, tokenizer, [], []) == []


def test_splits_long_conversation_into_parts(spark, tokenizer, as_if_large):
    chosen = make_conversation(1, *map(str, range(250)))
    rejected = make_conversation(1, *(f"{n}{'?' * (n >= 131)}" for n in range(180)))
    rows = collect_formatted_preferences(
        spark, tokenizer, chosen, rejected, turns_per_row=100
    )
    assert [(row.part, row.shared_turns) for row in rows] == [
        (0, 131),
        (1, 131),
        (2, 131),
    ]
    for section, turns in (
        ("prompt", chosen[:131]),
        ("chosen", chosen[131:]),
        ("rejected", rejected[131:]),
    ):
        assert "".join(row[section] for row in rows) == rendered(turns)


def test_typical_conversations_require_single_shuffle(spark, tokenizer, as_if_large):
    input_dfs = [
        materialize(
            table(
                spark,
                TURNS_SCHEMA,
                [
                    turn
                    for n in range(200)
                    for turn in make_conversation(n, "q", response)
                ],
            )
        )
        for response in ("yes", "no")
    ]
    pairs = format_preferences(*input_dfs, tokenizer)
    assert re.findall(r"\w*Exchange", pairs._jdf.queryExecution().simpleString()) == [
        "Exchange"
    ]
    assert pairs.where("usable AND shared_turns = 1").count() == 200
