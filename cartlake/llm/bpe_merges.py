"""Vectorized byte-pair merges over a batch of words.

The symbols of all words are stored in one flat array. Each iteration merges the lowest-ranked pair
in every word, looking up ranks by binary search over the sorted pair keys. Fully merged words are
removed from the array.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cartlake.llm import arrays

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Merge rules indexed by sorted pair key. ``reach`` is the maximum token length in symbols."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    reach: int

    @classmethod
    def of(cls, merges: np.ndarray, reach: int) -> Self:
        """Build a table from rows of (left, right, merged) token IDs, ordered by rank."""
        left, right, merged_ids = merges.astype(np.int64).T
        rank_by_token = np.full(merges.max() + 1, -1)
        rank_by_token[merged_ids] = np.arange(len(merges))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge must rank after those that make its parts")
        keys = left << 32 | right
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        return cls(keys[ranks], ranks, merged_ids.astype(np.int32), reach)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges and return tokens and per-word token counts. Words must be non-empty."""
        tokens = np.full(len(symbols), -1, np.int32)
        symbols, positions = symbols.astype(np.int32), np.arange(len(symbols))
        is_word_start = arrays.is_run_start(arrays.lengths_to_row_indices(lengths))
        ranks = self._ranks(positions, symbols, is_word_start)

        while len(symbols):
            word_starts = np.flatnonzero(is_word_start)
            is_finished = np.minimum.reduceat(ranks, word_starts) == _NO_MERGE
            drop_mask = np.repeat(
                is_finished, np.diff(word_starts, append=len(symbols))
            )
            tokens[positions[drop_mask]] = symbols[drop_mask]

            merge_indices = self._next_merges(ranks, is_word_start)
            symbols[merge_indices] = self.products[ranks[merge_indices]]
            drop_mask[merge_indices + 1] = True
            keep_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_indices]
            positions = positions[keep_indices]
            is_word_start = is_word_start[keep_indices]
            ranks = ranks[keep_indices]

            new_indices = np.searchsorted(keep_indices, merge_indices)
            stale_indices = np.concatenate(
                [new_indices, new_indices[~is_word_start[new_indices]] - 1]
            )
            ranks[stale_indices] = self._ranks(stale_indices, symbols, is_word_start)
        return tokens[tokens >= 0], arrays.row_sums(tokens >= 0, lengths)

    def _ranks(
        self, left: np.ndarray, symbols: np.ndarray, is_word_start: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position in ``left``."""
        right = (left + 1) % max(len(symbols), 1)
        keys = symbols[left].astype(np.int64) << 32 | symbols[right]
        key_indices = np.searchsorted(self.keys[:-1], keys)
        can_merge = (self.keys[key_indices] == keys) & ~is_word_start[right]
        return np.where(can_merge, self.ranks[key_indices], _NO_MERGE)

    def _next_merges(self, ranks: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the positions of locally lowest-ranked pairs, resolving overlaps left to right.

        Only a merge within ``reach`` can consume a pair's symbols. Long words are therefore split
        into segments that are compared only with adjacent segments, which takes far fewer
        iterations than there are merges.
        """
        is_segment_start = is_word_start.copy()
        is_segment_start[:: self.reach] = True
        starts = np.flatnonzero(is_segment_start)
        segment_min = np.minimum.reduceat(ranks, starts)
        prev_min = np.where(is_word_start[starts], _NO_MERGE, np.roll(segment_min, 1))
        next_min = np.roll(np.where(is_word_start[starts], _NO_MERGE, segment_min), -1)
        local_min = np.repeat(
            np.min([prev_min, segment_min, next_min], axis=0),
            np.diff(starts, append=len(ranks)),
        )
        candidates = np.flatnonzero((ranks == local_min) & (ranks != _NO_MERGE))

        # In a run such as "aaaaa", merge every other pair, but only once the run's first pair
        # is a candidate.
        run_offsets = arrays.positions_in_runs(candidates - np.arange(len(candidates)))
        return candidates[
            (run_offsets % 2 == 0)
            & (ranks[candidates - run_offsets - 1] != ranks[candidates])
        ]
