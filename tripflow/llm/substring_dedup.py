"""Substring deduplication with sharded Aho-Corasick automata.

The corpus is hash-partitioned once into shards of bounded size. The ``passages`` module verifies which passages are
duplicated and lists the shards that contain each. Every shard then builds an automaton from its own passages and scans
its documents with it, so a document is matched against only one shard's passages and the cost is linear in corpus size.
"""

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.batches import coverage_mask, split_by_weight, run_starts
from tripflow.llm.passages import find_verified_passages, read_shard
from tripflow.llm.tables import select_id_and_text
from tripflow.llm.words import TokenizedTexts

WINDOW_WORDS = 20
SHARD_BYTES = 8 << 20

_AUTOMATON_STATES = 1 << 20
_ALPHABET = 32
_RESULT = """doc_id long, n_words long, n_removed long, kept_text string,
    removed_spans array<struct<start: long, stop: long>>"""


def find_repeated_passages(
    documents_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find passages of at least ``window_size`` words that occur more than once.

    A passage ends where its occurrences diverge, so each of its windows has the same occurrences as the passage.
    Returns passage (space-joined words), length, occurrences, first_doc_id and first_start (a word index).
    """
    passages_df = find_verified_passages(
        *_shard_documents(documents_df, shard_bytes), window_size
    )
    return passages_df.filter(col("passage").isNotNull()).drop("copies")


def remove_repeated_passages(
    documents_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_size`` words that also occurs earlier in the corpus.

    Text is split on ASCII whitespace without normalisation. Occurrences are ordered by ``doc_id``, then by start
    position, and all windows are matched against the original input. Returns one row per input row: doc_id, n_words,
    n_removed, kept_text (the remaining words, space-joined) and removed_spans (word indices, stop exclusive).

    Null or blank text has no words, and null ids sort first. Rows that share an id are treated as one document, so
    duplicate rows get identical results. Other columns are ignored, and empty input produces empty output. A task
    keeps about ``shard_bytes`` of text in memory at a time, or a single text if that is larger.
    """
    sharded_df, num_shards = _shard_documents(documents_df, shard_bytes)
    passages_df = find_verified_passages(sharded_df, num_shards, window_size)
    shard_passages_df = passages_df.select(
        inline("copies"), "length", "first_doc_id", "first_start"
    )
    cogrouped = sharded_df.groupBy("shard").cogroup(shard_passages_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda documents, passages: _remove_later_occurrences(
            documents, passages, window_size
        ),
        _RESULT,
    )


def _shard_documents(
    documents_df: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the documents repartitioned by shard, and the shard count. All passes reuse this one shuffle."""
    texts_df = select_id_and_text(documents_df)
    total_bytes = texts_df.agg(zeroifnull(F.sum(octet_length("text") + 16))).first()[0]
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        documents_df.sparkSession.sparkContext.defaultParallelism,
    )
    shard_id = pmod(xxhash64("doc_id", "text"), lit(num_shards)).cast("int")
    return texts_df.withColumn("shard", shard_id).repartition("shard"), num_shards


def _remove_later_occurrences(
    documents: pa.Table, passages: pa.Table, window_size: int
) -> pa.Table:
    """Remove duplicate passages from a shard's documents, keeping only the first occurrence in the corpus."""
    ids, words = read_shard(documents)
    positions = passages["place"].to_numpy()
    lengths = passages["length"].to_numpy()
    matches = _find_occurrences(
        words.codes, positions.tolist(), lengths.tolist(), window_size
    )
    starts, passage_indices = np.fromiter(matches, np.dtype((np.int64, 2))).T
    stops = starts + lengths[passage_indices]
    doc_indices = words.text_of(starts)
    match_doc_ids = _to_sortable_ids(ids)[doc_indices]
    first_doc_ids = _to_sortable_ids(passages["first_doc_id"])[passage_indices]
    starts_after_first = (
        starts - words.offsets[doc_indices]
        > passages["first_start"].to_numpy()[passage_indices]
    )
    is_duplicate = (
        (match_doc_ids > first_doc_ids)
        | ((match_doc_ids == first_doc_ids) & starts_after_first)
    ) & (stops <= words.offsets[doc_indices + 1])

    is_removed = coverage_mask(
        starts[is_duplicate], stops[is_duplicate], len(words.codes)
    )
    kept_positions = np.flatnonzero(~is_removed)
    removed_positions = np.flatnonzero(is_removed)
    return pa.table(
        {
            "doc_id": ids,
            "n_words": words.counts(),
            "n_removed": np.diff(np.searchsorted(removed_positions, words.offsets)),
            "kept_text": pc.binary_join(
                words.by_text(kept_positions, words.at(kept_positions)), " "
            ),
            "removed_spans": _positions_to_spans(words, removed_positions),
        }
    )


def _to_sortable_ids(ids: pa.ChunkedArray) -> np.ndarray:
    return ids.fill_null(np.iinfo(np.int64).min).to_numpy()


def _find_occurrences(
    codes: np.ndarray, places: list[int], lengths: list[int], window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start position, passage index) for every occurrence of the passages given by ``places`` and ``lengths``.

    Each word maps to one symbol, and the alphabet is small because the automaton scans a state's transitions linearly.
    Every passage has a unique first window, so only these prefixes are indexed; each match is then verified in full.
    """
    symbols = (codes % _ALPHABET + ord("A")).astype(np.uint8).tobytes().decode()
    for chunk in split_by_weight(np.full(len(places), window_size), _AUTOMATON_STATES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        index_by_prefix = {}
        for passage_index, position in enumerate(places[chunk], chunk.start):
            automaton.add_word(symbols[position : position + window_size])
            index_by_prefix[codes[position : position + window_size].tobytes()] = (
                passage_index
            )
        automaton.make_automaton()
        for end_index, _ in automaton.iter(symbols):
            start = end_index + 1 - window_size
            if (
                passage_index := index_by_prefix.get(
                    codes[start : end_index + 1].tobytes()
                )
            ) is not None:
                position = places[passage_index]
                length = lengths[passage_index]
                if (
                    codes[start : start + length].tobytes()
                    == codes[position : position + length].tobytes()
                ):
                    yield start, passage_index


def _positions_to_spans(words: TokenizedTexts, places: np.ndarray) -> pa.ListArray:
    """Merge consecutive word positions in ``places`` into (start, stop) spans for each text."""
    doc_indices = words.text_of(places)
    run_offsets = run_starts(places - np.arange(len(places)), doc_indices)
    starts = places[run_offsets] - words.offsets[doc_indices[run_offsets]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_offsets, append=len(places))], ["start", "stop"]
    )
    return words.by_text(places[run_offsets], spans)
