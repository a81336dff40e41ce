"""NumPy and Arrow steps that tasks share. Ragged data is a flat array and its rows' lengths."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The text that a task works on at once. Its arrays take about twenty times as much memory.
BLOCK_BYTES = 8 << 20

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts in the flat array, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """The row that each element of the flat array belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each row of integers or booleans; rows may be empty."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before it in any of the columns."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    return opens


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal positions."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def positions_in_runs(*columns: np.ndarray) -> np.ndarray:
    """How many equal positions come right before each position."""
    starts, lengths = find_runs(*columns)
    return expand_ranges(np.zeros_like(starts), lengths)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of any integers in order, each once."""
    major, minor = sorted_pairs(major, minor)
    first = is_run_start(major, minor)
    return major[first], minor[first]


def sorted_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of any integers in order."""
    order = argsort_rows([*_to_non_negative_keys(major), *_to_non_negative_keys(minor)])
    return major.take(order), minor.take(order)


def _to_non_negative_keys(values: np.ndarray) -> list[np.ndarray]:
    """Non-negative columns that sort as the values do. The widest ranges need two."""
    above_least = values.astype(np.int64, copy=False) - (
        values.min() if len(values) else 0
    )
    if above_least.min(initial=0) >= 0:
        return [above_least]
    return [(above_least < 0).astype(np.int64), above_least & np.iinfo(np.int64).max]


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """The stable order of rows of non-negative integers, by their first column first.

    The rows are sorted as long numbers, digit by digit. Positions ride in the low bits of a plain
    sort, which is several times as fast as ``lexsort``.
    """
    positions = np.arange(len(columns[0]))
    order = positions
    position_bits = len(positions).bit_length()
    for digit in _iter_radix_digits(columns, 63 - position_bits):
        keys = (digit if order is positions else digit.take(order)) << position_bits
        keys |= positions
        keys.sort()
        keys &= (1 << position_bits) - 1
        order = keys if order is positions else order.take(keys)
    return order


def _iter_radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """The bits that the columns use, strung together and cut into digits, the lowest first."""
    digit, filled = 0, 0
    for column in reversed(columns):
        left = int(column.max(initial=1)).bit_length()
        while filled + left > digit_bits:
            room = digit_bits - filled
            yield (column & ((1 << room) - 1)) << filled | digit
            column = column >> room
            left = left - room
            digit = 0
            filled = 0
        digit = (column << filled | digit) if filled else column
        filled = filled + left
    yield digit


def sum_by_key(
    columns: Sequence[np.ndarray], values: np.ndarray | None = None
) -> list[np.ndarray]:
    """The distinct rows in ``row_order``, then the sum of their values or else their number."""
    order = argsort_rows(columns)
    columns = [column.take(order) for column in columns]
    starts, counts = find_runs(*columns)
    sums = counts if values is None else row_sums(values.take(order), counts)
    return [*(column.take(starts) for column in columns), sums]


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in no particular order, and each value's index among them."""
    coded = pa.array(values).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed.view(np.int64)


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of integers."""
    return reduce(lambda so_far, column: mix64(so_far + column), columns, 0)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Ragged data as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the offsets of the texts in it."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows of these sizes into even stretches that exceed ``limit`` by less than one row."""
    offsets = lengths_to_offsets(sizes + 1)
    marks = np.linspace(0, offsets[-1], -(-offsets[-1] // limit) + 1)
    cuts = np.searchsorted(offsets, marks).tolist()
    return (slice(start, stop) for start, stop in pairwise(cuts) if start < stop)


def text_slices(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut texts into blocks of whole texts."""
    return slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks by the size of their ``text`` column."""
    return (batch[part] for batch in batches for part in text_slices(batch["text"]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each word's index in them, words per text."""
    pieces = pc.ascii_split_whitespace(texts)
    words = pieces.flatten().dictionary_encode()
    indexes = words.indices.to_numpy()
    filled = (pc.binary_length(words.dictionary).to_numpy() > 0)[indexes]
    return (
        words.dictionary,
        indexes[filled],
        row_sums(filled, pieces.value_lengths().to_numpy()),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    hashes = map(
        xxhash.xxh3_64_intdigest, words.cast(pa.large_binary()).to_numpy(False)
    )
    return np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
