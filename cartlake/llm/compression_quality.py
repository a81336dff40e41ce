"""A text quality classifier based on Zstandard dictionary compression.

One dictionary is trained per class. Each text is compressed with both, in short chunks so that the
dictionaries affect its end as much as its start. Two features are calibrated into a probability:
the difference between the compression ratios, and the smaller ratio. The latter is needed because
repetitive text compresses to almost nothing with either dictionary, leaving no useful difference.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, pmod, xxhash64

from cartlake.llm.arrays import to_list_array
from cartlake.llm.calibration import Calibration
from cartlake.llm.documents import (
    prepare_for_python_udf,
    sample_labelled_documents,
    text_or_empty,
)
from cartlake.shipping import ship_library
from cartlake.sources.scratch import delete_materialized, materialize

_CHUNK_BYTES = 512
_COMPRESSION_LEVEL = 3
_FOLDS = 3

# Small dictionaries with short segments capture style; large ones overfit to specific passages.
_DICTIONARY_BYTES = 8 << 10
_SEGMENT_BYTES = 16

# Zstandard frame overhead per chunk.
_FRAME_BYTES = 9

# Smooth the ratios with this many bytes of neutral text, so short texts do not get extreme scores.
_NEUTRAL_BYTES = 128

Dictionaries = tuple[bytes, bytes]


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores text quality from 0 (bad) to 1 (good) using one compression dictionary per class.

    Each row is scored independently on its full text, so duplicate rows get the same score. Null
    text is treated as an empty string. Empty input produces an empty result.
    """

    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = 20_000,
        max_chunks: int = 10_000,
    ) -> Self:
        """Train on at most ``max_examples`` labelled documents, where label 1 means good.

        Each dictionary is trained on at most ``max_chunks`` chunks, sampled from anywhere in the
        texts of its class. Calibration uses out-of-fold features of the full texts. With only one
        class, all scores are close to its label; with no labels, all scores are 0.5.
        """
        ship_library(docs.sparkSession)
        fold = pmod(F.hash("doc_id"), lit(_FOLDS))
        examples = materialize(
            sample_labelled_documents(docs, labels, label, max_examples).withColumn(
                "fold", fold
            )
        )
        bad_chunks, good_chunks = (
            _sample_chunks(examples.where(f"label = {y}"), max_chunks) for y in (0, 1)
        )

        def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
            return tuple(
                _train_dictionary(
                    [row.piece for row in rows if row.fold != held_out_fold]
                )
                for rows in (bad_chunks, good_chunks)
            )

        features, targets = _compute_out_of_fold_features(
            examples, [*map(train_dictionaries, range(_FOLDS))]
        )
        delete_materialized(examples)
        return cls(train_dictionaries(None), Calibration.fit(features, targets))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column, replacing any existing column of that name."""
        return prepare_for_python_udf(docs).withColumn("score", self._score())

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
        return prepare_for_python_udf(docs).where(self._score() >= threshold)

    def _score(self) -> Column:
        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration.probabilities(
                    _compute_features(texts, self.dictionaries)
                )
            )

        return predict_quality(text_or_empty().cast("binary"))


def _split_into_chunks(text: bytes) -> list[bytes]:
    """Split the text into the fewest evenly sized chunks of at most ``_CHUNK_BYTES``."""
    num_chunks = math.ceil(len(text) / _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _sample_chunks(examples: DataFrame, max_chunks: int) -> list:
    """Sample distinct chunks, so that a heavily duplicated text cannot dominate a dictionary."""

    @arrow_udf("array<binary>")
    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_split_into_chunks, texts.to_pylist()), pa.list_(pa.binary())
        )

    chunks = examples.select(
        "fold", explode(split_texts(col("text").cast("binary"))).alias("piece")
    )
    distinct_chunks = chunks.groupBy("piece").agg(F.min("fold").alias("fold"))
    sampled_chunks = materialize(
        distinct_chunks.orderBy(xxhash64("piece")).limit(max_chunks)
    )
    rows = sampled_chunks.collect()
    delete_materialized(sampled_chunks)
    return rows


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a dictionary, falling back to the raw chunks if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=_SEGMENT_BYTES, d=6, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(chunks)[-_DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _compute_features(texts: pa.Array, dictionaries: Dictionaries) -> np.ndarray:
    """Return the difference (bad minus good) and minimum of each text's two compression ratios."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_content_size=False,
            write_dict_id=False,
        )
        for dictionary in dictionaries
    ]
    sizes = np.zeros((len(texts), 3))
    for row, text in enumerate(texts):
        chunks = _split_into_chunks(text.as_py())
        compressed_sizes = [
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        ]
        sizes[row] = sum(map(len, chunks)), *(
            size - _FRAME_BYTES * len(chunks) for size in compressed_sizes
        )
    raw_sizes, bad_sizes, good_sizes = (
        sizes + np.array([1, 0.5, 0.5]) * _NEUTRAL_BYTES
    ).T
    return np.column_stack(
        [
            (bad_sizes - good_sizes) / raw_sizes,
            np.minimum(bad_sizes, good_sizes) / raw_sizes,
        ]
    )


def _compute_out_of_fold_features(
    examples: DataFrame, dictionaries_by_fold: Sequence[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return features and labels, using the dictionaries trained without each example's fold."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), 2))
        for fold, dictionaries in enumerate(dictionaries_by_fold):
            indexes = np.flatnonzero(folds.to_numpy() == fold)
            features[indexes] = _compute_features(texts.take(indexes), dictionaries)
        return to_list_array(features.ravel(), np.full(len(texts), 2))

    labelled_features = examples.select(
        extract_features(col("text").cast("binary"), "fold"), "label"
    )
    rows = sorted(labelled_features.collect())
    return np.reshape([row[0] for row in rows], (-1, 2)), np.array(
        [row.label for row in rows]
    )
