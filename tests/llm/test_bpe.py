"""Tests for BPE: parity with the tokenizers library and encode/decode round trips."""

import json
import os
import random
import unicodedata
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlake.llm import bpe
from cartlake.llm.queries import load_tokenizer
from tests.llm.corpus import documents, table
from tests.support import collect_sorted_tuples

WORD_LEVEL, BYTE_LEVEL = FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    "᠎",
    "​",
    "\0",
    "ΟΔΟΣ",
    "İ",
    "ẞ",
    "é",
    "̸",
    "à",
    "12",
    "½",
    "日本語",
    "한",
    "😀",
    "a",
    "aa",
    "the",
    "The",
    "!!",
    "...",
    "</w>",
]


@cache
def both(name):
    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / name)
    )
    return load_tokenizer(name), reference


def assert_matches_reference(name, texts):
    tokenizer, reference = both(name)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert not [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ]
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=20,
    )
)
def test_edge_case_texts_match_reference(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_assigned_unicode_characters_match_reference(name):
    chars = (
        chr(c)
        for c in range(0x20000)
        if unicodedata.category(chr(c)) not in ("Cn", "Cs")
    )
    assert_matches_reference(name, [f"a{char} {char}1" for char in chars])


@pytest.mark.parametrize("name", FILES)
def test_long_words_and_repeated_characters_match_reference(name):
    rng = random.Random(0)
    runs = "".join(
        rng.choice(["a", "o", "ha", "e", "th"]) * rng.randrange(200) for _ in range(500)
    )
    punctuation = "".join(rng.choice("-=.*_!") * rng.randrange(400) for _ in range(200))
    letters = "".join(rng.choices("etaoinshrdlu", k=100_000))
    assert_matches_reference(
        name, ["a" * 100_001, "ha" * 5_000 + "h", runs, punctuation, letters, ""]
    )


@pytest.mark.parametrize("name", FILES)
def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(name):
    tokenizer, reference = both(name)
    ids = [[127, 64, 900_000, 172, 253], []]
    assert tokenizer.decode(pa.array([*ids, None])).to_pylist() == [
        *reference.decode_batch(ids),
        "",
    ]


def test_rejects_unsupported_normalizer(tmp_path):
    spec = json.loads((Path(os.environ["TOKENIZER_DIR"]) / WORD_LEVEL).read_text())
    (tmp_path / WORD_LEVEL).write_text(
        json.dumps(spec | {"normalizer": {"type": "Strip"}})
    )
    with pytest.raises(ValueError, match="Strip"):
        load_tokenizer(WORD_LEVEL, str(tmp_path))


def test_dataframe_round_trip_preserves_text_and_extra_columns(spark):
    rows = [
        (None, "No id"),
        (1, None),
        (2, ""),
        *[(3, "é \n😀")] * 2,
        (4, "long " * 2_000_000),
    ]
    tokenizer, _ = both(BYTE_LEVEL)
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows), tokenizer), tokenizer)
    assert collect_sorted_tuples(decoded_df, "doc_id", "text", "key") == [
        (n, text or "", "extra") for n, text in rows
    ]
    tokens_df = table(spark, "token_ids array<int>", [(None,), ([64],)])
    assert collect_sorted_tuples(bpe.decode(tokens_df, tokenizer), "text") == [
        ("",),
        ("a",),
    ]
