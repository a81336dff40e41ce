"""End-to-end tests for the entry points and pipeline on the sample corpus and an empty corpus."""

import hashlib
import os
import struct
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tokenizers

import corpus_pipeline
from cartlake.llm import queries
from cartlake.llm.documents import read_table
from cartlake.session import run_concurrently
from cartlake.sources.scratch import materialize
from tests.llm.corpus import table
from tests.support import (
    SQL,
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

ENTRY_POINTS = (
    queries.exact_copy_groups,
    queries.near_copy_components,
    queries.nearest_embeddings,
    queries.token_digests,
    queries.documents_without_boilerplate,
    queries.toxicity_scores,
    queries.source_mix,
    queries.quality_scores,
    queries.language_model_scores,
    corpus_pipeline.run,
)


def run_all(spark, data_dir):
    """Return each entry point's rows. They run concurrently because each leaves most cores idle."""

    def run_query(query):
        return collect_dicts(query(spark.newSession(), data_dir))

    return dict(zip(ENTRY_POINTS, run_concurrently(spark, run_query, ENTRY_POINTS)))


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def labelled(sample_dir):
    rows = run_duckdb_query(
        sample_dir, "FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    )
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def their_tokenizer():
    path = Path(os.environ["TOKENIZER_DIR"]) / queries.CORPUS_TOKENIZER
    return tokenizers.Tokenizer.from_file(str(path))


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_table(Path(sample_dir) / name)[:0], tmp_path / name)
    assert not any(run_all(spark, str(tmp_path)).values())


@pytest.mark.parametrize(
    "query", [queries.exact_copy_groups, queries.near_copy_components]
)
def test_query_matches_reference_sql(results, sample_dir, query):
    assert_same_rows(results[query], run_duckdb_query(sample_dir, SQL[query.__name__]))


def test_nearest_embeddings_match_brute_force_search(results, sample_dir):
    rows = run_duckdb_query(sample_dir, "SELECT * FROM embeddings")
    positive_dims = {
        row["vec_id"]: {n for n, x in enumerate(row["embedding"]) if x > 0}
        for row in rows
    }
    expected = [
        (query_id, rank, neighbour_id, distance)
        for query_id in sorted(n for n in positive_dims if n % 100 == 0)
        for rank, (distance, neighbour_id) in enumerate(
            sorted(
                (len(positive_dims[query_id] ^ positive_dims[n]), n)
                for n in positive_dims
            )[:10],
            1,
        )
    ]
    assert (
        sorted(tuple(row.values()) for row in results[queries.nearest_embeddings])
        == expected
    )


def test_token_digests_match_tokenizers_library(results, labelled, their_tokenizer):
    assert len(results[queries.token_digests]) == len(labelled)
    for row in results[queries.token_digests]:
        ids = their_tokenizer.encode(
            labelled[row["doc_id"]]["text"], add_special_tokens=False
        ).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            their_tokenizer.decode(ids, False).encode(),
        )
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_meet_recall_thresholds_on_held_out_labels(
    results, labelled, query, label
):
    held_out = [row for row in results[query] if row["held_out"]]
    pairs = [(row["predicted"], labelled[row["doc_id"]][label]) for row in held_out]
    recalls = [
        pairs.count((y, y)) / (pairs.count((0, y)) + pairs.count((1, y)))
        for y in (0, 1)
    ]
    assert len(results[query]) == len(labelled)
    assert max(recalls) >= 0.95 and min(recalls) >= 0.6


def test_trigram_model_outperforms_unigram_model_on_held_out_text(results):
    held_out = [
        row for row in results[queries.language_model_scores] if row["held_out"]
    ]
    assert (
        0
        > sum(row["score"] for row in held_out)
        > sum(row["base_score"] for row in held_out)
    )


def test_pipeline_output_is_filtered_deduplicated_and_tokenized(
    results, labelled, their_tokenizer
):
    output_by_id = {row["doc_id"]: row for row in results[corpus_pipeline.run]}
    high_quality_ids = {
        row["doc_id"] for row in results[queries.quality_scores] if row["predicted"]
    }
    duplicate_groups = results[queries.exact_copy_groups]
    group_ids = {
        row["keep_id"] for row in duplicate_groups if row["doc_id"] in output_by_id
    }
    assert (
        output_by_id.keys() <= high_quality_ids
        and len(group_ids) == len(output_by_id) > len(labelled) / 3
    )
    for doc_id, row in output_by_id.items():
        assert row["token_ids"] == their_tokenizer.encode(labelled[doc_id]["text"]).ids


def test_every_stage_handles_edge_case_rows_and_extra_columns(
    spark, sample_dir, labelled
):
    quality_texts = [row["text"] for row in labelled.values() if row["quality"]]
    base_text, other_text, *_ = (text for text in quality_texts if len(text) > 3_000)
    rows = [
        (1, base_text, "a"),
        (1, base_text, "a"),
        (2, base_text + " extra", "a"),
        (None, other_text * 200, None),
        (3, " ### ".join(base_text.upper().split()), "a"),
        (4, None, "a"),
        (5, "", "a"),
    ]
    docs = table(spark, "doc_id long, text string, source string", rows)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    outputs = run_concurrently(
        spark, lambda stage: materialize(stage(spark, docs, sample_dir)), stages
    )
    assert all(output.columns == docs.columns for output in outputs[:-1])
    ids_by_stage = (
        [doc_id for (doc_id,) in collect_sorted_tuples(output, "doc_id")]
        for output in outputs
    )
    quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, encoded_ids = ids_by_stage
    assert quality_ids[:4] == [None, 1, 1, 2] and 3 not in quality_ids
    assert (exact_dedup_ids, near_dedup_ids) == ([None, 1, 2, 3, 4], [None, 1, 3, 4, 5])
    assert [mixed_ids.count(n) for n in (None, 1, 2, 3)] == [1, 6, 3, 3]
    assert encoded_ids == [None, 1, 1, 2, 3, 4, 5]


def test_training_set_excludes_held_out_labels(spark, sample_dir):
    training_labels = queries._read_training_labels(spark, sample_dir)
    assert training_labels.where("crc32(string(doc_id)) % 5 = 0").count() == 0
    assert (
        training_labels.count() > read_table(spark, sample_dir, "labels").count() * 0.7
    )
