"""A block-max inverted index for exact top-k dot product search over sparse vectors.

Examples are split into blocks, and each term's postings store their maximum weight per block,
following Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). These
maxima give an upper bound on the score of any example in a block. A query scans blocks in
descending order of upper bound and prunes those whose bound is below its kth best score. Weights
must be positive.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cartlake.llm import arrays

_BLOCK_SIZE = 64
_QUERY_BATCH_SIZE = 256

# Round scores to this many decimals so that summation order does not affect tie-breaking.
_DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``count`` rows, in coordinate (COO) format and sorted by row."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Return a matrix with only the entries selected by ``mask``."""
        return SparseRows(
            self.count, self.rows[mask], self.terms[mask], self.weights[mask]
        )

    def between(self, start: int, stop: int) -> Self:
        """Return the rows in ``[start, stop)``, reindexed from 0."""
        entries = slice(*np.searchsorted(self.rows, [start, stop]))
        count = min(stop, self.count) - start
        return SparseRows(
            count,
            self.rows[entries] - start,
            self.terms[entries],
            self.weights[entries],
        )


class BlockMaxIndex:
    """Postings sorted by term and example. A cell holds one term's postings within one block."""

    def __init__(self, examples: SparseRows, term_count: int):
        order = np.argsort(examples.terms, kind="stable")
        terms = examples.terms[order]
        self._weights = examples.weights[order]
        blocks, self._places = np.divmod(examples.rows[order], _BLOCK_SIZE)
        self._block_count = examples.count // _BLOCK_SIZE + 1
        self._cell_starts, self._cell_sizes = arrays.find_runs(terms, blocks)
        self._cell_blocks = blocks[self._cell_starts]
        self._cell_maxima = np.maximum.reduceat(self._weights, self._cell_starts)
        self._cell_counts = np.bincount(terms[self._cell_starts], minlength=term_count)
        self._first_cells = arrays.lengths_to_offsets(self._cell_counts)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k example indices and scores, highest score first.

        Ties are broken by example index. If fewer than k examples share a term with a query, its
        results are padded with index -1 and score 0.
        """
        examples = np.full((queries.count, k), -1)
        scores = np.zeros((queries.count, k))
        for start in range(0, queries.count, _QUERY_BATCH_SIZE):
            stop = start + _QUERY_BATCH_SIZE
            self._search(
                queries.between(start, stop), examples[start:stop], scores[start:stop]
            )
        return examples, scores

    def _search(
        self, queries: SparseRows, examples: np.ndarray, scores: np.ndarray
    ) -> None:
        """Fill ``examples`` and ``scores`` in place with the top-k results.

        Each iteration scores one (query, block) pair for every active query.
        """
        cell_counts = self._cell_counts[queries.terms]
        cells = arrays.expand_ranges(self._first_cells[queries.terms], cell_counts)
        weights = np.repeat(queries.weights, cell_counts)
        pair_ids = (
            np.repeat(queries.rows, cell_counts) * self._block_count
            + self._cell_blocks[cells]
        )
        pair_count = queries.count * self._block_count
        upper_bounds = np.bincount(
            pair_ids, weights * self._cell_maxima[cells], pair_count
        )
        upper_bounds = upper_bounds.reshape(queries.count, -1).round(_DECIMALS)

        pair_order = np.argsort(pair_ids, kind="stable")
        cells_per_pair = np.bincount(pair_ids, minlength=pair_count)
        pair_offsets = arrays.lengths_to_offsets(cells_per_pair)
        active = np.arange(queries.count)
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            upper_bound = upper_bounds[active, next_blocks[active]]
            active = active[(upper_bound > 0) & (upper_bound >= scores[active, -1])]
            if not len(active):
                return
            active_pairs = active * self._block_count + next_blocks[active]
            selected = pair_order[
                arrays.expand_ranges(
                    pair_offsets[active_pairs], cells_per_pair[active_pairs]
                )
            ]
            block_scores = self._score_blocks(
                cells_per_pair[active_pairs], cells[selected], weights[selected]
            )
            block_examples = next_blocks[active, None] * _BLOCK_SIZE + np.arange(
                _BLOCK_SIZE
            )

            candidates = np.hstack([examples[active], block_examples])
            candidate_scores = np.hstack([scores[active], block_scores])
            top_k = np.lexsort((candidates, -candidate_scores))[:, : scores.shape[1]]
            examples[active] = np.take_along_axis(candidates, top_k, axis=1)
            scores[active] = np.take_along_axis(candidate_scores, top_k, axis=1)

    def _score_blocks(
        self, cell_counts: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Score one block per query, given ``cell_counts`` weighted cells for each query."""
        sizes = self._cell_sizes[cells]
        postings = arrays.expand_ranges(self._cell_starts[cells], sizes)
        score_indices = (
            np.repeat(arrays.lengths_to_row_indices(cell_counts), sizes) * _BLOCK_SIZE
            + self._places[postings]
        )
        products = np.repeat(weights, sizes) * self._weights[postings]
        scores = np.bincount(score_indices, products, len(cell_counts) * _BLOCK_SIZE)
        return scores.reshape(len(cell_counts), _BLOCK_SIZE).round(_DECIMALS)
