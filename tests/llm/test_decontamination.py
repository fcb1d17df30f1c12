"""Test greedy tiling and contamination detection against a naive quadratic reference. Benchmark items are synthetic."""

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    collect_as_dicts,
)
from tripflow.llm import decontamination, queries
from tripflow.llm.decontamination import drop_contaminated, find_contamination
from tripflow.llm.tables import read_table
from tripflow.llm.tiling import Tokens, greedy_tiles
from tripflow.sources.local import create_local_dataframe


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id BIGINT, text STRING")


def reference_greedy_tiling(item: list, document: list, min_match: int) -> list[tuple]:
    item, document, tiles = [*item, "end of item"], [*document, "end of document"], []

    def match_length(item_start: int, doc_start: int) -> int:
        return next(
            length
            for length in range(len(item))
            if item[item_start + length] != document[doc_start + length]
        )

    while True:
        neg_length, item_start, doc_start = min(
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(document))
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((item_start, doc_start, -neg_length))
        (
            item[item_start : item_start - neg_length],
            document[doc_start : doc_start - neg_length],
        ) = ["marked"] * -neg_length, ["taken"] * -neg_length


@settings(max_examples=300)
@given(
    st.lists(st.integers(1, 3), max_size=25),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 4),
)
def test_greedy_tiles_match_reference(item, document, min_match):
    positions = np.flatnonzero(document)
    doc_tokens = Tokens(positions, np.array(document, np.uint64)[positions])
    tiles = greedy_tiles(
        Tokens(np.arange(len(item)), np.array(item, np.uint64)), doc_tokens, min_match
    )
    assert tiles == reference_greedy_tiling(item, document, min_match)


def test_flags_reordered_item_but_not_short_quotation(spark):
    first, second, third = (prose(seed, 10) for seed in range(3))
    rows = [
        (1, f"Start. {third.upper()}! {prose(9, 30)} {first}, and {second}"),
        (2, f"{prose(8, 50)} {first} {first}"),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(7, f"{first} {second} {third}")]),
    )
    flagged, clean = sorted(collect_as_dicts(result_df), key=lambda row: row["doc_id"])
    assert (flagged["contaminated"], flagged["item_id"], flagged["coverage"]) == (
        True,
        7,
        1.0,
    )
    assert [tuple(tile.values()) for tile in flagged["tiles"]] == [
        (0, 41, 10),
        (10, 52, 10),
        (20, 1, 10),
    ]
    assert (clean["contaminated"], clean["n_items"], clean["item_id"]) == (
        False,
        0,
        None,
    )


def test_saturated_filter_and_skipped_common_phrases_cause_no_false_negatives(
    spark, spark_settings, monkeypatch
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    monkeypatch.setattr(decontamination, "_STOCK_PHRASE_ITEMS", 1)
    rng = random.Random(2)
    items, texts = (
        [rng.choices("abcde", k=rng.randint(1, max_words)) for _ in range(25)]
        for max_words in (20, 30)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        coverages = [
            sum(tile[2] for tile in reference_greedy_tiling(item, text, 3)) / len(item)
            for item in items
        ]
        best_match = (
            (coverages.index(max(coverages)), max(coverages))
            if max(coverages) >= 0.5
            else (None, None)
        )
        expected.append(
            (doc_id, sum(coverage >= 0.5 for coverage in coverages), *best_match)
        )
    text_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    result_df = find_contamination(
        create_documents_df(spark, text_rows),
        create_benchmark_df(spark, item_rows),
        min_match=3,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_items", "item_id", "coverage"), expected
    )
    assert 3 < sum(row[1] > 0 for row in expected) < 23


def test_document_containing_entire_benchmark_is_tiled_only_on_each_items_span(
    spark, monkeypatch
):
    def tile_if_item_sized(item: Tokens, document: Tokens, min_match: int) -> list:
        return (
            greedy_tiles(item, document, min_match)
            if len(document.places) == 20
            else []
        )

    monkeypatch.setattr(decontamination, "greedy_tiles", tile_if_item_sized)
    items = [(item_id, prose(item_id, 20)) for item_id in range(2_000)]
    benchmark_dump = " ".join(text for _, text in reversed(items))
    (row,) = collect_as_dicts(
        find_contamination(
            create_documents_df(spark, [(1, benchmark_dump)]),
            create_benchmark_df(spark, items),
        )
    )
    assert (row["n_items"], row["tiles"]) == (
        2_000,
        [{"item_start": 0, "doc_start": 1_999 * 20, "length": 20}],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    story = prose("story", 60)
    tail = " ".join(prose("endless", 70_000).split()[-20:])
    benchmark_df = create_benchmark_df(
        spark,
        [(1, story), (1, story), (None, tail), (2, None), (3, ""), (4, "same id")],
    )
    docs_df = create_documents_df(spark, make_edge_case_documents())
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, 2, 3, 5, 5, None, 2**62, 10)],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        drop_contaminated(
            create_documents_df(spark, [(1, "a b c d")]), create_benchmark_df(spark, [])
        ).select("doc_id"),
        [(1,)],
    )
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b c d")])
    ).isEmpty()


def test_query_flags_only_documents_sharing_long_ngrams_with_benchmark(
    spark, corpus_dir
):
    def extract_ngrams(text: str) -> set:
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    benchmark_ngrams = {
        ngram
        for _, text in to_sorted_rows(read_table(spark, corpus_dir, "benchmark"))
        for ngram in extract_ngrams(text)
    }
    doc_rows = to_sorted_rows(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in doc_rows
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, corpus_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
    assert any(is_contaminated for _, is_contaminated in expected)
