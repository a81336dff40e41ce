"""Bit-packed arrays, Elias-Fano sequences and a trie built on them, all with vectorised lookups.

The trie follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from cartlake.llm import arrays


@dataclass(frozen=True)
class BitArray:
    """``count`` non-negative integers of ``width`` bits each, read in place from ``data``."""

    count: int
    width: int
    data: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> Self:
        """Pack the low ``width`` bits of each value, defaulting to the maximum's bit length."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        if width > 56:
            raise ValueError("a value must fit a 64-bit read from any bit of a byte")
        as_bytes = values.astype("<i8").view(np.uint8).reshape(-1, 8)
        return cls.of_bits(
            np.unpackbits(as_bytes, axis=1, count=width, bitorder="little")
        )

    @classmethod
    def of_bits(cls, bits: np.ndarray) -> Self:
        """Pack a bit matrix with one row per value, least significant bit first."""
        return cls(*bits.shape, np.pad(np.packbits(bits, bitorder="little"), (0, 8)))

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros_like(indexes)
        unaligned_view = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=1)
        bit_offsets = indexes * self.width
        return unaligned_view[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence stored as packed ``low`` bits and unary-coded ``high`` bits."""

    low: BitArray
    high: BitArray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode in about 2 + log2(max_value / count) bits per value."""
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        unary = np.zeros((len(values) + (max_value >> width) + 1, 1), np.uint8)
        unary[(values >> width) + np.arange(len(values))] = 1
        return cls(BitArray.of(values, width), BitArray.of_bits(unary))

    def __len__(self) -> int:
        return self.low.count

    def __getitem__(self, indexes: np.ndarray) -> np.ndarray:
        return (self._ones.take(indexes) - indexes) << self.low.width | self.low[
            indexes
        ]

    def successor(
        self, targets: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Return the first index in ``[start, stop)`` with a value >= each target, else ``stop``.

        The target's high bits select a bucket of values, and a binary search on the low bits finds
        the position within it.
        """
        buckets = np.minimum(targets >> self.low.width, len(self._run_starts) - 2)
        positions = np.clip(self._run_starts.take(buckets), start, stop)
        ends = np.clip(self._run_starts.take(buckets + 1), start, stop)
        active = np.flatnonzero(positions < ends)
        lower, upper = positions[active], ends[active]
        target_low_bits = targets[active] & ((1 << self.low.width) - 1)
        while len(active):
            middle = (lower + upper) >> 1
            too_low = self.low[middle] < target_low_bits
            lower += too_low * (middle + 1 - lower)
            upper = middle + too_low * (upper - middle)
            positions[active] = lower
            remaining = np.flatnonzero(lower < upper)
            if len(remaining) < len(active):
                active = active.take(remaining)
                target_low_bits = target_low_bits.take(remaining)
                lower = lower.take(remaining)
                upper = upper.take(remaining)
        return positions

    @cached_property
    def _ones(self) -> np.ndarray:
        """The select index of the high bits, built lazily on first use in a task."""
        return np.flatnonzero(self._unary())

    @cached_property
    def _run_starts(self) -> np.ndarray:
        """The start offset of each high-bits bucket, followed by two end-offset sentinels."""
        zeros = np.flatnonzero(~self._unary())
        return np.concatenate([[0], zeros - np.arange(len(zeros)), [len(self)]])

    def _unary(self) -> np.ndarray:
        return np.unpackbits(
            self.high.data, count=self.high.count, bitorder="little"
        ).view(bool)


@dataclass(frozen=True)
class TrieLevel:
    """One trie level, in which the children of parent node n start at ``pointers[n]``.

    Each child's word id is offset by the last stored value of the previous context, so the level's
    ``words`` form a single monotone sequence. That sequence begins with a sentinel 0.
    """

    pointers: EliasFano
    words: EliasFano

    @classmethod
    def of(cls, parents: np.ndarray, words: np.ndarray) -> Self:
        """Build a level from sorted (parent, word) pairs. Every parent must have a child."""
        starts, sizes = arrays.find_runs(parents)
        bases = arrays.lengths_to_offsets(words[starts + sizes - 1])[:-1]
        offset_words = np.concatenate([[0], words + np.repeat(bases, sizes)])
        return cls(
            EliasFano.of(arrays.lengths_to_offsets(sizes)), EliasFano.of(offset_words)
        )

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Look up each parent's child by word, returning -1 if the child or parent is missing."""
        valid = np.flatnonzero(parents >= 0)
        start = self.pointers[parents[valid]]
        stop = self.pointers[parents[valid] + 1]
        targets = self.words[start] + words[valid]
        # The search falls back to the last child, which is then the only remaining candidate.
        positions = self.words.successor(targets, start + 1, stop)
        children = np.full(len(parents), -1)
        children[valid] = (self.words[positions] == targets) * positions - 1
        return children


@dataclass(frozen=True)
class Trie:
    """A trie of equal-length paths, with each level's nodes numbered in path order."""

    levels: Sequence[TrieLevel]

    @classmethod
    def of(cls, paths: Sequence[np.ndarray]) -> Self:
        """Build a trie from distinct sorted paths, given as one array of words per level."""
        levels = []
        parents = np.zeros(len(paths[0]), np.int64)
        for words in paths:
            is_new = arrays.is_run_start(parents, words)
            levels.append(TrieLevel.of(parents[is_new], words[is_new]))
            parents = np.cumsum(is_new) - 1
        return cls(levels)

    @classmethod
    def from_arrays(cls, bit_arrays: Sequence[BitArray]) -> Self:
        """Rebuild a trie from the output of ``to_arrays``."""
        sequences = [
            EliasFano(*pair) for pair in zip(bit_arrays[::2], bit_arrays[1::2])
        ]
        return cls([TrieLevel(*pair) for pair in zip(sequences[::2], sequences[1::2])])

    def to_arrays(self) -> list[BitArray]:
        """Flatten the trie into its underlying bit arrays."""
        sequences = [
            sequence
            for level in self.levels
            for sequence in (level.pointers, level.words)
        ]
        return [
            bit_array
            for sequence in sequences
            for bit_array in (sequence.low, sequence.high)
        ]

    def walk(self, paths: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the node each path reaches at each level, or -1 from its first mismatch onwards."""
        nodes = [np.zeros(len(paths[0]), np.int64)]
        for level, words in zip(self.levels, paths):
            starts, run_lengths = arrays.find_runs(nodes[-1], words)
            nodes.append(
                np.repeat(level.children(nodes[-1][starts], words[starts]), run_lengths)
            )
        return nodes[1:]
