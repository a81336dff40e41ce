"""Scores toxicity with a k-nearest-neighbour vote over labelled examples.

A few words can make a long text toxic, so neighbours over the full vocabulary would only share its
language and topic. Vectors are therefore restricted to discriminative terms learned from the
labels: words, plus stems that also match other forms of a word. Neighbour search over these terms
is exact and uses TF-IDF cosine similarity. The similarity-weighted votes are calibrated into a
probability. Cosine similarity cannot distinguish one isolated match from many, so the calibration
also learns how much to discount a vote based on few words. Surrounding benign text does not affect
the score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    explode,
    lower,
    min_by,
    regexp_replace,
    sha2,
    trim,
)

from cartlake.llm import arrays
from cartlake.llm.block_max import BlockMaxIndex, SparseRows
from cartlake.llm.calibration import Calibration
from cartlake.llm.documents import (
    prepare_for_python_udf,
    sample_labelled_documents,
    text_or_empty,
)
from cartlake.llm.telling_terms import select_discriminative_terms
from cartlake.sources.scratch import delete_materialized, materialize_with_metric

_STEM_LENGTHS = (5, 7)

# Smoothing weight added to every vote's denominator, so a few distant neighbours have little effect.
_ABSTENTION_WEIGHT = 1.0

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
_NON_ASCII_SEPARATORS = r"[^\p{L}\p{M}\p{N}\x00-\x7f]"
_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id long, label int, similarity double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier over at most ``max_examples`` labelled examples.

    The examples' discriminative terms are stored in a block-max index.
    """

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        neighbours: int = 10,
        max_examples: int = 20_000,
    ) -> Self:
        """Fit on all discriminative terms of at most ``max_examples`` labelled documents.

        Examples are deduplicated by text and label, keeping the smallest id. Document frequencies
        are computed over all of ``docs``. With only one class, every text scores close to that
        label; with no labels, every text scores 0.5.
        """
        sample, class_counts = materialize_with_metric(
            _deduplicate_examples(
                sample_labelled_documents(docs, labels, label_col, max_examples)
            ),
            array(count_if(col("label") == 1), count_if(col("label") == 0)),
        )
        texts = prepare_for_python_udf(sample)
        occurrences = texts.select(
            "doc_id", "label", explode(_distinct_terms()).alias("term")
        )
        selected_terms = select_discriminative_terms(occurrences, *class_counts)
        terms = pa.array(list(selected_terms), pa.string())
        is_stable = np.fromiter(selected_terms.values(), bool)
        examples = (
            texts.select("doc_id", "label", _term_counts(terms))
            .toArrow()
            .sort_by("doc_id")
        )
        delete_materialized(sample)

        ids = examples["doc_id"].to_numpy()
        targets = examples["label"].to_numpy()
        counts = _to_sparse_rows(examples["counts"].combine_chunks())
        idf = _compute_idf(docs, terms)
        index = BlockMaxIndex(_to_normalized_tfidf(counts, idf), len(terms))

        # Calibrate on leave-one-out votes: exclude each example from its own neighbours, and drop
        # the terms that are only discriminative because of it.
        loo_counts = counts.where(is_stable[counts.terms] | (targets[counts.rows] == 0))
        indices, similarities = index.nearest(
            _to_normalized_tfidf(loo_counts, idf), neighbours + 1
        )
        is_not_self = indices != np.arange(len(ids))[:, None]
        similarities *= is_not_self & (is_not_self.cumsum(axis=1) <= neighbours)
        votes = _compute_vote_scores(
            targets[indices],
            similarities,
            _count_discriminative_words(loo_counts, terms),
        )
        return cls(
            terms, idf, index, ids, targets, neighbours, Calibration.fit(votes, targets)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and an ``evidence`` column listing the nearest examples.

        Existing columns with those names are replaced. Each row is scored independently on its full
        text, so duplicate rows get the same result. A text with no discriminative terms, including
        null or empty text, has no neighbours and is scored at the toxic rate of such examples.
        Similarity ties are broken by smallest id. Empty input produces an empty result.
        """

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(block) for block in _iter_blocks(texts)]
            )

        prediction = predict_udf(text_or_empty())
        return prepare_for_python_udf(docs).withColumns(
            {name: prediction[name] for name in ("score", "evidence")}
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        _, counts = _count_terms(texts, self.terms)
        indices, similarities = self.index.nearest(
            _to_normalized_tfidf(counts, self.idf), self.neighbours
        )
        is_valid = indices >= 0
        labels = np.zeros(indices.shape, np.int32)
        labels[is_valid] = self.example_labels[indices[is_valid]]
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[indices[is_valid]],
                labels[is_valid],
                similarities[is_valid],
            ],
            ["doc_id", "label", "similarity"],
        )
        votes = _compute_vote_scores(
            labels, similarities, _count_discriminative_words(counts, self.terms)
        )
        scores = self.calibration.probabilities(votes)
        evidence = arrays.to_list_array(neighbours, is_valid.sum(axis=1))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and text, ignoring case and separators and keeping the smallest id."""
    normalized_text = trim(regexp_replace(lower("text"), _SEPARATORS, " "))
    return (
        sample.groupBy("label", sha2(normalized_text, 256).alias("words"))
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
        .drop("words")
    )


def _compute_vote_scores(
    labels: np.ndarray, similarities: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the weighted toxic vote share, both raw and discounted for low word counts.

    Each discriminative word halves the discount.
    """
    weights = similarities**2
    toxic_share = (weights * labels).sum(axis=1) / (
        weights.sum(axis=1) + _ABSTENTION_WEIGHT
    )
    return np.column_stack([toxic_share, toxic_share * (1 - 0.5**word_counts)])


def _count_discriminative_words(counts: SparseRows, terms: pa.Array) -> np.ndarray:
    """Return a lower bound on discriminative words per text. A word and its stems count once."""
    forms = pc.if_else(pc.ends_with(terms, "-"), pc.utf8_length(terms), 0).to_numpy()
    counts_by_form = np.zeros((counts.count, forms.max(initial=0) + 1))
    np.add.at(counts_by_form, (counts.rows, forms[counts.terms]), counts.weights)
    return counts_by_form.max(axis=1)


def _to_normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    norms = np.sqrt(np.bincount(counts.rows, weights**2, counts.count))
    return SparseRows(
        counts.count, counts.rows, counts.terms, weights / norms[counts.rows]
    )


def _iter_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        texts[block_slice]
        for block_slice in arrays.text_slices(texts, arrays.BLOCK_BYTES // 2)
    )


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the terms and their counts per text. ``terms`` defaults to all terms in ``texts``."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " ")
    )
    data, offsets = arrays.texts_to_bytes(lowercased)
    normalized = arrays.bytes_to_texts(_SEPARATOR_TO_SPACE[data], offsets)
    words, word_indices, lengths = arrays.split_words(normalized)
    words = words.cast(pa.string())
    forms = [words]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "-", ""
        )
        forms.append(pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None))
    if terms is None:
        terms = pc.unique(pa.concat_arrays(forms)).drop_null()

    rows = arrays.lengths_to_row_indices(lengths)
    keys = []
    for form in forms:
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[word_indices]
        keys.append(rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return terms, SparseRows(len(texts), *np.divmod(keys, 1 << 32), counts)


def _term_counts(terms: pa.Array) -> Column:
    """Build a ``counts`` column with the index and frequency of each term found in the text."""

    def count_block(texts: pa.Array) -> pa.Array:
        _, counts = _count_terms(texts, terms)
        entries = pa.StructArray.from_arrays(
            [counts.terms, counts.weights], ["term", "times"]
        )
        return arrays.to_list_array(
            entries, np.bincount(counts.rows, minlength=len(texts))
        )

    @arrow_udf("array<struct<term long, times long>>")
    def count_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([count_block(block) for block in _iter_blocks(texts)])

    return count_terms_udf(text_or_empty()).alias("counts")


def _to_sparse_rows(counts: pa.ListArray) -> SparseRows:
    term_ids, frequencies = (field.to_numpy() for field in counts.flatten().flatten())
    rows = arrays.lengths_to_row_indices(counts.value_lengths().to_numpy())
    return SparseRows(len(counts), rows, term_ids, frequencies)


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""
    occurrences = (
        prepare_for_python_udf(docs)
        .select(_term_counts(terms))
        .select(explode("counts.term").alias("term"))
    )
    doc_frequencies = np.zeros(len(terms))
    for term_id, doc_count in occurrences.groupBy("term").count().collect():
        doc_frequencies[term_id] = doc_count
    return np.log((1 + docs.count()) / (1 + doc_frequencies)) + 1


def _distinct_terms() -> Column:
    """Build an array column of the distinct terms in the text."""

    def extract_block_terms(texts: pa.Array) -> pa.Array:
        terms, counts = _count_terms(texts)
        lengths = np.bincount(counts.rows, minlength=len(texts))
        return arrays.to_list_array(terms.take(counts.terms), lengths)

    @arrow_udf("array<string>")
    def extract_terms_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [extract_block_terms(block) for block in _iter_blocks(texts)]
        )

    return extract_terms_udf(text_or_empty())
