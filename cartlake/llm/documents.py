"""Shared helpers for reading, tokenising, joining and sampling corpus documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    regexp_count,
    struct,
    xxhash64,
)

from cartlake.operators.joins import join_dimension
from cartlake.operators.sizes import estimate_input_bytes
from cartlake.shipping import ship_library

# Words are separated by ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Input bytes per core for which repartitioning pays off; Spark splits larger files itself.
_REPARTITION_BYTES_RANGE = range(256 << 10, 32 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def word_count(text: Column | str) -> Column:
    """Count the words in a text column."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def in_fold(fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table of a few mid-sized files across all cores, for expensive per-row work."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(docs) // cores in _REPARTITION_BYTES_RANGE
        and 2 * len(docs.inputFiles()) <= cores
    ):
        return docs.repartition(cores)
    return docs


def prepare_for_python_udf(docs: DataFrame) -> DataFrame:
    """Ship this library to the executors and apply ``repartition_if_small``."""
    ship_library(docs.sparkSession)
    return repartition_if_small(docs)


def join_documents(selected: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Inner join ``selected`` to ``docs`` on ``key``, adding each match as a ``document`` struct.

    Documents are deduplicated by key before the shuffle, keeping the row with the highest text
    hash. Nesting the columns of ``docs`` in a struct avoids name collisions.
    """
    # With identical key types on both sides, the join reuses the aggregation's shuffle.
    key_type = selected.schema["key"].dataType.simpleString()
    keyed_docs = docs.select(
        key.cast(key_type).alias("key"), struct("*").alias("document")
    )
    document_agg = max_by("document", xxhash64("document.text")).alias("document")
    selected = selected.withColumn("key", col("key").cast(key_type))
    return join_dimension(
        selected, keyed_docs.groupBy("key").agg(document_agg), "key", "inner"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for at most ``size`` labelled documents.

    Sampling by id hash makes the result deterministic, and ``size`` bounds the broadcast. Null ids
    and labels are ignored. Ids are deduplicated by taking the maximum label and text.
    """
    binary_labels = labels.select(
        "doc_id", (col(label).cast("int") > 0).cast("int").alias("label")
    )
    deduplicated_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        size
    )
    return (
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
