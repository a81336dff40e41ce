"""Tests for sort-based exact deduplication."""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from cartlake.llm import exact_dedup
from cartlake.llm.documents import join_documents
from cartlake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from cartlake.session import overridden
from cartlake.sources.scratch import materialize
from tests.llm.corpus import documents
from tests.support import collect_sorted_tuples

LONG_TEXT = "word " * 400_000
EDGE_CASE_DOCUMENTS = [
    (1, "a b"),
    (2, " a\tb\r\n\v\f"),
    (3, "ab"),
    (4, "AB"),
    (5, "a\xa0b"),
    (6, None),
    (7, ""),
    (8, " "),
    (10, "é x"),
    (9, "éx "),
    (11, "twice"),
    (11, "twice"),
    (11, "another text under that id"),
    (None, "twice"),
    (None, "nameless"),
    (12, LONG_TEXT + "x"),
    (13, LONG_TEXT + "y"),
    (14, LONG_TEXT + " x"),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result = find_exact_duplicates(documents(spark, EDGE_CASE_DOCUMENTS))
    assert collect_sorted_tuples(result, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 11, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 2, True),
        (10, 9, 2, False),
        (11, 11, 1, True),
        (11, 11, 3, False),
        (11, 11, 3, True),
        (12, 14, 2, False),
        (13, 13, 1, True),
        (14, 14, 2, True),
    ]
    digests = dict(collect_sorted_tuples(result, "doc_id", "text_sha256"))
    assert [digests[6], digests[10]] == [
        sha256(text.encode()).hexdigest() for text in ("", "éx")
    ]


def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_docs = drop_exact_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = [
        EDGE_CASE_DOCUMENTS[index] for index in (14, 1, 3, 4, 7, 9, 12, 10, 16, 17)
    ]
    assert collect_sorted_tuples(deduplicated_docs, "doc_id", "text") == expected


def test_deduplicates_skewed_group_across_partitions_and_arrow_batches(
    spark, as_if_large
):
    docs = documents(
        spark, [(n, "hot" if n % 3 == 0 else f"t{n % 200}") for n in range(1_200)]
    )
    partition_ids = exact_dedup._sort_by_content(docs).selectExpr(
        "spark_partition_id() AS part"
    )
    assert (
        max(
            count
            for _, count in collect_sorted_tuples(partition_ids.groupBy("part").count())
        )
        < 250
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = collect_sorted_tuples(
            find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
        )

    def build_expected_row(n):
        keep_id = (
            0 if n % 3 == 0 else next(m for m in range(n % 200, 1_200, 200) if m % 3)
        )
        return n, keep_id, 400 if n % 3 == 0 else 4, n == keep_id

    assert result == [*map(build_expected_row, range(1_200))]


def test_hash_collision_does_not_merge_distinct_texts():
    batch = pa.record_batch(
        {"content": [b"a", b"b", b"b"], "hash": [7] * 3, "member": [1, 2, 3]}
    )
    [groups] = exact_dedup._group_adjacent_duplicates([batch])
    assert groups["members"].to_pylist() == [[1], [2, 3]]
    assert groups["edge_content"].to_pylist() == [b"a", b"b"]


def test_join_documents_shuffles_each_side_once(spark, as_if_large):
    docs = materialize(documents(spark, [(n, str(n)) for n in range(200)]))
    join_key = struct("doc_id", F.hash("text").alias("h"))
    joined_docs = join_documents(
        materialize(docs.select(join_key.alias("key"))), docs, join_key
    )
    plan = joined_docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
