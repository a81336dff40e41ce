"""Sort-based exact deduplication.

Normalised texts are range partitioned, Spark's external sort makes duplicates adjacent, and
adjacent rows are compared byte for byte. Hash collisions therefore cannot cause false matches.

Each sampled range boundary holds a text prefix, a hash of the full text, and the id. This keeps the
sample small regardless of text length and lets a duplicate group span any number of partitions.
Only runs at the boundaries of a sorted block can continue in another, so only those are regrouped.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    size,
    struct,
    substring,
    xxhash64,
)

from cartlake.llm.arrays import to_list_array, text_slices
from cartlake.llm.documents import text_or_empty, join_documents
from cartlake.operators.joins import join_dimension
from cartlake.shipping import ship_library
from cartlake.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_SPLITTER_BYTES = 32

_MEMBER_TYPE = "struct<shortness long, nameless boolean, doc_id long, fingerprint long>"
_RUNS_SCHEMA = f"members array<{_MEMBER_TYPE}>, text_sha256 string, edge_content binary"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Texts are compared after removing ASCII whitespace, and ``text_sha256`` hashes that normalised
    form. Null, empty and blank texts therefore form one group. Exactly one row per group is kept,
    even among identical rows: the one with the most characters, with ties broken by smallest id,
    nulls last. Texts are never truncated and other columns are ignored. Empty input produces an
    empty result.
    """
    return _resolve_duplicate_groups(docs).drop("fingerprint")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    retained_keys = (
        _resolve_duplicate_groups(docs)
        .where("kept")
        .select(struct("doc_id", "fingerprint").alias("key"))
    )
    join_key = struct(col("doc_id").cast("long").alias("doc_id"), _fingerprint())
    return join_documents(retained_keys, docs, join_key).select("document.*")


def _fingerprint() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(text_or_empty()).alias("fingerprint")


def _resolve_duplicate_groups(docs: DataFrame) -> DataFrame:
    ship_library(docs.sparkSession)
    block_runs = _sort_by_content(docs).mapInArrow(
        _group_adjacent_duplicates, _RUNS_SCHEMA
    )
    runs = materialize(block_runs.withColumn("run", monotonically_increasing_id()))
    runs = runs.withColumns(
        {
            "best": struct(col("members")[0].alias("member"), "run"),
            "group_size": size("members").cast("long"),
        }
    )
    boundary_runs = runs.where(col("edge_content").isNotNull())
    merged_groups = boundary_runs.groupBy("edge_content").agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )
    return (
        runs.where(col("edge_content").isNull())
        .unionByName(
            join_dimension(
                boundary_runs.drop("best", "group_size"), merged_groups, "edge_content"
            )
        )
        .select("run", "best", "group_size", "text_sha256", posexplode("members"))
        .selectExpr(
            "col.doc_id",
            "best.member.doc_id AS keep_id",
            "group_size",
            "run = best.run AND pos = 0 AS kept",
            "text_sha256",
            "col.fingerprint",
        )
    )


def _sort_by_content(docs: DataFrame) -> DataFrame:
    """Sort so that duplicates are adjacent, with the highest-priority ``member`` first."""
    content = text_or_empty()
    for character in _WHITE_SPACE:
        content = replace(content, lit(character))
    member = struct(
        (-length(text_or_empty())).cast("long").alias("shortness"),
        col("doc_id").isNull().alias("nameless"),
        col("doc_id").cast("long").alias("doc_id"),
        _fingerprint(),
    )
    return (
        docs.select(content.cast("binary").alias("content"), member.alias("member"))
        .withColumn("head", substring("content", 1, _SPLITTER_BYTES))
        .withColumn("hash", xxhash64("content"))
        .repartitionByRange("head", "hash", "member")
        .sortWithinPartitions("head", "hash", "content", "member")
        .drop("head")
    )


def _group_adjacent_duplicates(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of equal texts in a block. Boundary runs retain their content."""
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["content"])
    ):
        content = block["content"]
        hashes = block["hash"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(np.concatenate([[True], content_changed]))
        texts = content.take(starts)
        is_boundary = np.isin(hashes[starts], hashes[[0, -1]])
        yield pa.record_batch(
            {
                "members": to_list_array(
                    block["member"], np.diff(starts, append=len(block))
                ),
                "text_sha256": [
                    hashlib.sha256(text.as_buffer()).hexdigest() for text in texts
                ],
                "edge_content": content.take(pa.array(starts, mask=~is_boundary)),
            }
        )
