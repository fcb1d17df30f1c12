"""Test SimHash fingerprints, anchor assignment and connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import create_documents_df, make_edge_case_documents, prose
from tripflow.llm import queries
from tripflow.llm.anchors import assign_anchors, find_spanning_edges
from tripflow.llm.components import find_component_roots
from tripflow.llm.simhash import drop_near_copies, find_near_duplicates, compute_simhash
from tripflow.llm.tables import read_table
from tripflow.sources.local import create_local_dataframe


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(edges, nodes) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )


def make_random_walk_fingerprints(seed: int, max_bit_flips: int) -> np.ndarray:
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
        )
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64)


@given(st.text(st.sampled_from("aBÉ \t\x0b\x1c\xa0\n"), max_size=40))
def test_simhash_matches_reference(text):
    assert compute_simhash(text.encode()) == reference_simhash(text)


def test_simhash_counts_all_shingles_in_long_text():
    assert compute_simhash(b"a " * 70_000 + b"b " * 66_000) == reference_simhash(
        "a a a"
    )


def test_fingerprint_has_one_primary_anchor_per_half_and_bounded_fanout(spark):
    fingerprints_df = create_local_dataframe(
        spark,
        [(value,) for value in make_random_walk_fingerprints(0, 9).tolist()],
        "fingerprint BIGINT",
    )
    anchor_counts = (
        assign_anchors(fingerprints_df, 3)
        .toPandas()
        .groupby("fingerprint")
        .at_home.agg(["sum", "size"])
    )
    assert (anchor_counts["sum"] == 2).all() and anchor_counts["size"].max() == 34


@pytest.mark.parametrize("distance, block_size", [(1, 1024), (3, 1024), (3, 2), (5, 8)])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, spark_settings, distance, block_size
):
    spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    fingerprints = make_random_walk_fingerprints(distance, distance + 1)
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints.tolist()], "fingerprint BIGINT"
    )
    actual = reference_connected_components(
        to_sorted_rows(find_spanning_edges(fingerprints_df, distance, block_size)),
        fingerprints.tolist(),
    )
    assert actual == reference_connected_components(
        fingerprints[find_near_pairs(fingerprints, distance)].tolist(),
        fingerprints.tolist(),
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    expected = reference_connected_components(
        edges, {node for edge in edges for node in edge}
    )
    roots_df = find_component_roots(
        create_local_dataframe(spark, edges, "node BIGINT, other BIGINT")
    )
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    edited_text = prose("endless", 70_000).replace(" ", " edit ", 3)
    docs_df = create_documents_df(
        spark, [*make_edge_case_documents(), (7, edited_text)]
    )
    deduped_df = drop_near_copies(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(doc_id,) for doc_id in (1, -7, 5, 5, None, 2**62, 7, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference(spark, corpus_dir):
    doc_ids, texts = zip(
        *to_sorted_rows(
            read_table(spark, corpus_dir, "documents").select("doc_id", "text")
        )
    )
    fingerprints = np.array([reference_simhash(text) for text in texts], np.uint64)
    roots = reference_connected_components(
        np.array(doc_ids)[find_near_pairs(fingerprints, 3)].tolist(), doc_ids
    )
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in zip(doc_ids, fingerprints.tolist())
    ]
    assert_rows_equal(queries.near_duplicates(spark, corpus_dir), expected)
