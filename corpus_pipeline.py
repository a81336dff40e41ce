"""Training corpus pipeline: quality filtering, deduplication, source mixing and tokenisation.

Each stage consumes the full output of the previous one and is materialized before the next starts.
All but the last preserve the input schema, including any extra columns. Null texts are treated as
empty, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from cartlake.llm import bpe, queries
from cartlake.llm.documents import read_table
from cartlake.llm.exact_dedup import drop_exact_duplicates
from cartlake.llm.jaccard_join import drop_near_duplicates
from cartlake.llm.mixing import DataMixture, cyclic_weights
from cartlake.sources.scratch import delete_materialized, materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    return queries.fit_quality_classifier(spark, sf_dir).keep_good(
        docs, queries.QUALITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, using each row at most three times, and shuffle."""
    return DataMixture.of(docs, cyclic_weights(queries.SOURCE_WEIGHTS)).documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its ``token_ids`` and ``n_tokens``."""
    encoded = bpe.encode(docs, queries.load_tokenizer(queries.CORPUS_TOKENIZER))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each in the shared folder."""
    docs = source = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if previous is not source:
            delete_materialized(previous)
    return docs
