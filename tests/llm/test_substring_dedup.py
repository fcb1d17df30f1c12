"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    collect_as_dicts,
)
from tripflow.llm import passages, queries, substring_dedup
from tripflow.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tripflow.llm.words import window_hashes


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]

    def extract_ngrams(doc_id, words):
        sort_key = (doc_id is not None, doc_id or 0)
        return [
            (tuple(words[start : start + window]), (sort_key, start))
            for start in range(len(words) - window + 1)
        ]

    first_seen = {}
    for ngram, position in (
        pair for row in tokenized_docs for pair in extract_ngrams(*row)
    ):
        first_seen[ngram] = min(position, first_seen.get(ngram, position))
    result = []
    for doc_id, words in tokenized_docs:
        duplicate_starts = [
            position[1]
            for ngram, position in extract_ngrams(doc_id, words)
            if first_seen[ngram] < position
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduped_text = b" ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), deduped_text.decode()))
    return result


def make_overlapping_documents(seed: int) -> list[tuple]:
    """Build documents by concatenating overlapping slices of a few source texts with very small vocabularies."""
    rng = random.Random(seed)
    sources = [rng.choices("abcdefg"[: rng.randint(1, 7)], k=80) for _ in range(8)]

    def random_slice() -> list[str]:
        return (
            rng.choice(sources)[rng.randrange(60) :][: rng.randint(1, 50)]
            + prose(rng.random(), 1).split()
        )

    def random_text() -> str:
        return " ".join(
            word
            for _ in range(rng.randrange(5))
            for word in random_slice()[: rng.randint(1, 60)]
        )

    return [(doc_id, random_text()) for doc_id in rng.sample(range(1000), 120)]


@pytest.mark.parametrize("window", [1, 4, 20])
def test_overlapping_and_periodic_passages_match_reference(spark, window):
    rows = make_overlapping_documents(window)
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), window, shard_bytes=700
    )
    assert_rows_equal(
        result_df.drop("removed_spans"), reference_substring_dedup(rows, window)
    )


def test_result_is_unaffected_by_hash_collisions_and_small_group_and_automaton_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(
        passages,
        "window_hashes",
        lambda *args: window_hashes(*args) & 0xC00000000000003F,
    )
    monkeypatch.setattr(passages, "_SHARDS_PER_GROUP", 2)
    monkeypatch.setattr(substring_dedup, "_AUTOMATON_STATES", 50)
    monkeypatch.setattr(substring_dedup, "_ALPHABET", 2)
    rows = make_overlapping_documents(0)
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows), 5).drop(
            "removed_spans"
        ),
        reference_substring_dedup(rows, 5),
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, None)], []],
    ids=["odd", "no words", "empty"],
)
def test_edge_cases_match_reference(spark, rows):
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows)).drop(
            "removed_spans"
        ),
        reference_substring_dedup(rows, 20),
    )


def test_reports_removed_spans_and_repeated_passages(spark, monkeypatch):
    monkeypatch.setattr(passages, "_SHARDS_PER_GROUP", 1)
    docs_df = create_documents_df(
        spark, [(2, "x a b c d y a b c"), (1, "z a b c d"), (3, "c d")]
    )
    spans = {
        row["doc_id"]: row["removed_spans"]
        for row in collect_as_dicts(remove_repeated_passages(docs_df, 3))
    }
    assert spans == {
        1: [],
        2: [{"start": 1, "stop": 5}, {"start": 6, "stop": 9}],
        3: [],
    }
    assert_rows_equal(
        find_repeated_passages(docs_df, 3),
        [("a b c", 3, 3, 1, 1), ("b c d", 3, 2, 1, 2)],
    )


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, corpus_dir, capsys):
    result_df = queries.repeated_passage_removal(spark, corpus_dir)
    assert_tables_equal(
        result_df, run_sql(corpus_dir, queries.REPEATED_PASSAGE_REMOVAL_SQL)
    )
    result_df.explain()
    assert (
        capsys.readouterr().out.partition("== Initial Plan ==")[0].count("FileScan")
        == 1
    )
