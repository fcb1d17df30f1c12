"""Test Grace hash deduplication against a simple group-by reference."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import create_documents_df, make_edge_case_documents
from tripflow.llm import exact_dedup, queries
from tripflow.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_duplicates,
    find_representative_indices,
)


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    ids_by_text, result = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        ]
    return result


@given(
    st.lists(st.binary(max_size=2), max_size=60),
    st.sampled_from([len, lambda content: 7]),
)
def test_hash_table_distinguishes_contents_despite_collisions(contents, hash_fn):
    representative_indices = find_representative_indices(
        pa.array(contents, pa.binary()), hash_fn
    )
    assert [contents[index] for index in representative_indices] == contents
    assert len(set(representative_indices)) == len(set(contents))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_cases_match_reference(spark, rows):
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, rows)).drop("text_hash"),
        reference_exact_dedup(rows),
    )


def test_hot_key_is_merged_across_spill_levels(spark, spark_settings, monkeypatch):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    spill_labels = []
    original_stored = exact_dedup.stored
    monkeypatch.setattr(
        exact_dedup,
        "stored",
        lambda df, label: spill_labels.append(label) or original_stored(df, label),
    )
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 170}")
        for doc_id in range(400)
    ]
    assert_rows_equal(
        find_exact_duplicates(create_documents_df(spark, rows), bucket_bytes=1000).drop(
            "text_hash"
        ),
        reference_exact_dedup(rows),
    )
    assert "spill-1" in spill_labels


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    deduped_df = drop_exact_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [
            (row[0],)
            for row in reference_exact_dedup(make_edge_case_documents())
            if row[3]
        ],
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_tables_equal(
        queries.exact_duplicates(spark, corpus_dir),
        run_sql(corpus_dir, queries.EXACT_DUPLICATES_SQL),
    )
