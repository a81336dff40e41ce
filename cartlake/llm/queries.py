"""Entry points that run the corpus operators on whole tables with production settings.

Each query takes a Spark session and a folder containing the Parquet tables ``documents``,
``labels`` or ``embeddings``.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.llm import bpe
from cartlake.llm.compression_quality import CompressionClassifier
from cartlake.llm.documents import in_fold, read_table
from cartlake.llm.exact_dedup import find_exact_duplicates
from cartlake.llm.hamming_search import find_nearest_neighbours, binary_quantize
from cartlake.llm.jaccard_join import JaccardJoin
from cartlake.llm.language_model import LanguageModel
from cartlake.llm.line_templates import TemplateTree
from cartlake.llm.mixing import DataMixture, cyclic_weights
from cartlake.llm.tokenizer import Tokenizer
from cartlake.llm.toxicity import ToxicityModel
from cartlake.sources.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
CORPUS_TOKENIZER = "word_bpe_49k.json"

# Folds held out when training the classifiers and the language model.
_CLASSIFIER_TEST_FOLD = 0
_LANGUAGE_MODEL_TEST_FOLD = 1


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load the named tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def fit_quality_classifier(spark: SparkSession, folder: str) -> CompressionClassifier:
    """Fit the quality classifier on the training labels in ``folder``."""
    return CompressionClassifier.fit(
        _documents(spark, folder), _read_training_labels(spark, folder)
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and pick the document to keep in each group."""
    return find_exact_duplicates(_documents(spark, folder))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (Jaccard >= 0.9 on three-word shingles)."""
    return JaccardJoin.of(
        _documents(spark, folder), words=3, threshold=0.9
    ).components()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find every 100th embedding's ten nearest neighbours by Hamming distance on sign bits."""
    codes = read_table(spark, folder, "embeddings").select(
        col("vec_id").alias("id"), binary_quantize(col("embedding")).alias("code")
    )
    neighbours = find_nearest_neighbours(codes.where(col("id") % 100 == 0), codes)
    return neighbours.withColumnRenamed("id", "vec_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    texts = _documents(spark, folder).select("doc_id", "text")
    return bpe.round_trip(texts, load_tokenizer(CORPUS_TOKENIZER)).selectExpr(
        "doc_id",
        "length(packed_ids) div 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines, identified by templates that recur across documents."""
    return TemplateTree().clean(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and its nearest labelled examples."""
    docs = _documents(spark, folder)
    scored = ToxicityModel.fit(docs, _read_training_labels(spark, folder)).score(docs)
    return _select_predictions(scored, TOXICITY_THRESHOLD, "evidence")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word usage in the weighted source mixture."""
    return DataMixture.of(
        _documents(spark, folder), cyclic_weights(SOURCE_WEIGHTS)
    ).usage()


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    scored = fit_quality_classifier(spark, folder).score(_documents(spark, folder))
    return _select_predictions(scored, QUALITY_THRESHOLD)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document log10 probabilities from a trigram model trained on 80% of the corpus."""
    model, scores = LanguageModel.train_and_score(
        _documents(spark, folder),
        learn_from=~in_fold(_LANGUAGE_MODEL_TEST_FOLD),
        folder=create_scratch_folder(spark, "language-model"),
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.vocabulary.tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~in_fold(_CLASSIFIER_TEST_FOLD))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    held_out = in_fold(_CLASSIFIER_TEST_FOLD).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted, *extra_cols)
