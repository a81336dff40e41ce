"""A byte-level BPE tokenizer loaded from a JSON file in the Hugging Face tokenizers format."""

import json
import unicodedata
from collections.abc import Callable
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from cartlake.llm import arrays
from cartlake.llm.bpe_merges import MergeTable

# Constants defined by the format: the ByteLevel split pattern, and the bytes that map to
# themselves in a vocabulary. All other bytes map to code points starting at 256.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)

# Lookup table: whether a byte can be the last byte of a UTF-8 whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    range(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()]
)


class Tokenizer:
    """Encodes and decodes blocks of texts. Truncation, padding and post-processing are not applied.

    Raises ``ValueError`` if the tokenizer file requires an unsupported step.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        _validate_options(spec)
        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        escaped_specials = map(
            regex.escape, sorted(self.specials, key=len, reverse=True)
        )
        self._special_pattern = regex.compile(
            f"({'|'.join(escaped_specials) or '(?!)'})"
        )
        self._normalizers = [
            _build_normalizer(step) for step in _steps(spec["normalizer"])
        ]
        self._word_pattern = regex.compile(_word_pattern(_steps(spec["pre_tokenizer"])))

        extra_code_points = count(256)
        alphabet = [
            chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
            for byte in range(256)
        ]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._last_byte_ids = np.array([vocab[char + suffix] for char in alphabet])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._merges = MergeTable.of(merges, reach=max(map(len, vocab)))

        # Without a decoder, the format outputs tokens verbatim, separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = [b""] * (max((vocab | self.specials).values()) + 1)
        for token, token_id in (vocab | self.specials).items():
            is_byte_level = spec["decoder"] and token not in self.specials
            token_bytes = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
            id_to_bytes[token_id] = token_bytes + self._separator
        self._spellings = pa.array([*id_to_bytes, b""], pa.large_binary())

    def encode(self, texts: pa.Array, specials: bool = True) -> pa.ListArray:
        """Encode texts to token ids. If ``specials`` is false, special tokens are plain text."""
        chunks, chunk_counts = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        pre_tokenize = self._words_and_specials if specials else self._words
        chunk_words = [
            pre_tokenize(chunk) for chunk in dict_encoded.dictionary.to_numpy(False)
        ]
        unique_words = dict.fromkeys(chain.from_iterable(chunk_words))
        word_to_index = dict(zip(unique_words, count()))
        word_indices = np.fromiter(
            map(word_to_index.get, chain.from_iterable(chunk_words)), np.int64
        )

        ids_by_word = self._encode_words(list(unique_words))
        ids_by_chunk = _concat_lists(
            ids_by_word.take(word_indices), np.fromiter(map(len, chunk_words), np.int64)
        )
        return _concat_lists(ids_by_chunk.take(dict_encoded.indices), chunk_counts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < empty_id), flat_ids, empty_id
        )
        data, offsets = arrays.texts_to_bytes(self._spellings.take(valid_ids))
        text_offsets = offsets[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            data[start:stop].tobytes()
            for start, stop in zip(text_offsets, text_offsets[1:])
        )
        return pa.array(
            [
                text.removesuffix(self._separator).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    def _words(self, text: str) -> list[str]:
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word_pattern.findall(text)

    def _words_and_specials(self, text: str) -> list[str | int]:
        """Split a text into words, replacing each special token with its id."""
        first, *rest = self._special_pattern.split(text)
        pieces = self._words(first)
        for special, following_text in zip(rest[::2], rest[1::2]):
            pieces += [self.specials[special], *self._words(following_text)]
        return pieces

    def _encode_words(self, words: list[str | int]) -> pa.ListArray:
        """Apply BPE merges to each word. Special tokens are single symbols, so they never merge."""
        special_ids = {
            index: word for index, word in enumerate(words) if isinstance(word, int)
        }
        word_strings = [word if isinstance(word, str) else " " for word in words]
        data, offsets = arrays.texts_to_bytes(pa.array(word_strings, pa.string()))
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        return arrays.to_list_array(*self._merges.apply(symbols, np.diff(offsets)))


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space that follows non-whitespace, a boundary no word can span.

    Most chunks are duplicates, so only a fraction of them need to be normalised, split and merged.
    """
    data, offsets = arrays.texts_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(data)] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_END_BYTE[
        data[:-1]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.bytes_to_texts(data, boundaries), np.diff(
        np.searchsorted(boundaries, offsets)
    )


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(arrays.lengths_to_offsets(counts)), lists.values
    )


def _steps(component: dict | None) -> list[dict]:
    if component and component["type"] == "Sequence":
        return component.get("normalizers") or component.get("pretokenizers") or []
    return [component] if component else []


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(
                _replace, regex.compile(pattern), content.replace("\\", r"\\")
            )
        case {"type": "Lowercase"}:
            return _lowercase_per_char
    raise ValueError(f"unsupported normalizer: {step}")


def _replace(pattern: regex.Pattern, replacement: str, text: str) -> str:
    return pattern.sub(replacement, text)


def _lowercase_per_char(text: str) -> str:
    """Lowercase text without Python's word-final sigma rule, which the format does not apply."""
    return text.replace("Σ", "σ").lower()


def _word_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _validate_options(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"only BPE models without {', '.join(unsupported_options)} are supported"
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"unsupported decoder: {decoder}")
    for token in spec["added_tokens"]:
        has_match_options = any(map(token.get, ("single_word", "lstrip", "rstrip")))
        is_normalised = token["normalized"] and spec["normalizer"]
        if has_match_options or is_normalised or " " in token["content"]:
            raise ValueError(f"unsupported added token: {token}")
