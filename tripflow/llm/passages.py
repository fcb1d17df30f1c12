"""Find repeated passages in a sharded corpus without shuffling one row per word.

Each window is hashed to a fingerprint and assigned to a bucket, with as many buckets as shards. A shard sends
one packed array to each bucket, and the bucket responds with one bit per entry:

1. Shards report their fingerprints, and buckets flag those reported more than once as candidates.
2. Shards report the words adjacent to each candidate, and buckets flag branch points, where occurrences diverge.
3. Shards split their candidates into passages at the branch points, and passages are verified by exact text match.

A shard reports each fingerprint at most twice regardless of its frequency, so common passages do not skew buckets.
Fingerprint collisions only add candidates and splits, identically for all occurrences, and do not change the result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, sha2, struct, unhex, when

from tripflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    split_by_weight,
    concat_ranges,
    run_starts,
    unpack_binary,
)
from tripflow.llm.words import TokenizedTexts, window_hashes

_FINGERPRINTS = "shard int, bucket int, fingerprints binary"
_CANDIDATES = "shard int, bucket int, recurs binary"
_NEIGHBOURS = f"{_CANDIDATES}, fingerprints binary, before string, after string"
_CUTS = f"{_CANDIDATES}, opens binary, closes binary"
_PASSAGES = "passage string, shard int, place long, length long, occurrences long, doc_id long, start long"

# Sentinel word code for a neighbour that is missing or differs between occurrences.
_NO_SINGLE_WORD = -1
_LOW_HALF = np.uint64(0xFFFFFFFF)
_WORDS_JOINED_AT_ONCE = 1 << 20
_SHARDS_PER_GROUP = 2048


class ShardText(NamedTuple):
    """A shard's documents sorted by id, nulls first, so word positions are deterministic across reads."""

    ids: pa.ChunkedArray
    words: TokenizedTexts


def read_shard(documents: pa.Table) -> ShardText:
    """Sort a shard's documents and return their ids and tokenized text."""
    sorted_docs = documents.sort_by(
        [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start"
    )
    return ShardText(
        sorted_docs["doc_id"],
        TokenizedTexts.split(sorted_docs["text"].combine_chunks()),
    )


def find_verified_passages(
    sharded_df: DataFrame, num_shards: int, window_size: int
) -> DataFrame:
    """Return the repeated passages in ``sharded_df`` (shard, doc_id, text).

    Each passage has one row per shard group containing it, which keeps array sizes bounded as the corpus grows.
    Each row has length, occurrences, first_doc_id, first_start and ``copies``, which lists the position of one
    occurrence per matching shard in the group. Only one row per passage carries the text, in ``passage``.
    """
    if window_size < 1:
        raise ValueError(f"A window has at least one word, not {window_size}")

    def cogroup_with_documents(
        responses_df: DataFrame, shard_fn: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = sharded_df.groupBy("shard").cogroup(responses_df.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda key, documents, responses: shard_fn(
                _ShardWindows(key, documents, num_shards, window_size), responses
            ),
            schema,
        )

    fingerprints_df = sharded_df.groupBy("shard").applyInArrow(
        lambda key, documents: _ShardWindows(
            key, documents, num_shards, window_size
        ).report_fingerprints(),
        _FINGERPRINTS,
    )
    candidates_df = fingerprints_df.groupBy("bucket").applyInArrow(
        _mark_recurring, _CANDIDATES
    )
    neighbours_df = cogroup_with_documents(
        candidates_df, _ShardWindows.report_neighbours, _NEIGHBOURS
    )
    branch_points_df = neighbours_df.groupBy("bucket").applyInArrow(
        _mark_branch_points, _CUTS
    )
    passage_groups_df = (
        cogroup_with_documents(branch_points_df, _ShardWindows.cut_passages, _PASSAGES)
        .groupBy(
            "passage", "length", floor(col("shard") / _SHARDS_PER_GROUP).alias("group")
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.min(struct("doc_id", "start")).alias("first"),
            collect_list(struct("shard", "place")).alias("copies"),
        )
    )
    digest_window = Window.partitionBy("digest")
    first_occurrence = F.min("first").over(digest_window)
    return (
        passage_groups_df.withColumn("digest", unhex(sha2("passage", 256)))
        .select(
            when(
                col("group") == F.min("group").over(digest_window), col("passage")
            ).alias("passage"),
            "length",
            F.sum("occurrences").over(digest_window).alias("occurrences"),
            first_occurrence["doc_id"].alias("first_doc_id"),
            first_occurrence["start"].alias("first_start"),
            "copies",
        )
        .filter(col("occurrences") > 1)
    )


class _ShardWindows:
    """One shard's sliding windows. Each key has the bucket in its high 32 bits and the fingerprint in its low 32."""

    def __init__(
        self, key: tuple, documents: pa.Table, num_buckets: int, window_size: int
    ):
        self.shard, self.window = key[0], window_size
        self.ids, self.words = read_shard(documents)
        self.starts = self.words.window_starts(window_size)
        hashes = window_hashes(self.words.hashes(), window_size)[self.starts]
        self.keys = ((hashes >> 32) * np.uint64(num_buckets) & ~_LOW_HALF) | (
            hashes & _LOW_HALF
        )
        sorted_keys = np.sort(self.keys)
        self.reported = np.concatenate(
            (sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]])
        )

    def report_fingerprints(self) -> pa.Table:
        bucket_starts = run_starts(self.reported >> 32)
        return pa.table(
            {
                "shard": pa.repeat(self.shard, len(bucket_starts)),
                "bucket": (self.reported[bucket_starts] >> 32).astype(np.int32),
                "fingerprints": pack_binary(
                    self.reported.astype(np.uint32),
                    np.append(bucket_starts, len(self.reported)),
                ),
            }
        )

    def report_neighbours(self, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        candidates, starts, candidate_indices = self._candidates(responses)
        stops = starts + self.window
        doc_indices = self.words.text_of(starts)
        codes = self.words.codes
        bucket_offsets = np.append(run_starts(candidates >> 32), len(candidates))
        report = responses.append_column(
            "fingerprints", pack_binary(candidates.astype(np.uint32), bucket_offsets)
        )
        for side, neighbours in {
            "before": np.where(
                starts > self.words.offsets[doc_indices],
                codes[starts - 1],
                _NO_SINGLE_WORD,
            ),
            "after": np.where(
                stops < self.words.offsets[doc_indices + 1],
                codes.take(stops, mode="clip"),
                _NO_SINGLE_WORD,
            ),
        }.items():
            common_codes = _common_code_per_group(
                neighbours, candidate_indices, len(candidates)
            )
            words = self.words.vocabulary.take(
                pa.array(common_codes, mask=common_codes == _NO_SINGLE_WORD)
            ).fill_null("")
            report = report.append_column(
                side, pc.binary_join(to_list_array(bucket_offsets, words), " ")
            )
        return report

    def cut_passages(self, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("bucket")
        candidates, positions, candidate_indices = self._candidates(responses)
        is_start, is_end = (
            _unpack_key_mask(candidates, responses, column)[candidate_indices]
            for column in ("opens", "closes")
        )
        is_start[1:] |= is_end[:-1]
        is_start[run_starts(positions - np.arange(len(positions)))] = True
        starts, lengths = (
            positions[is_start],
            np.diff(np.flatnonzero(is_start), append=len(positions)) + self.window - 1,
        )

        first_index_by_passage: dict[bytes, int] = {}
        passage_keys = (
            self.words.codes[start:stop].tobytes()
            for start, stop in zip(starts, starts + lengths)
        )
        occurrences = np.bincount(
            np.fromiter(
                map(
                    first_index_by_passage.setdefault, passage_keys, range(len(starts))
                ),
                np.int64,
            )
        )
        first_indices = np.flatnonzero(occurrences)
        starts, lengths, doc_indices = (
            starts[first_indices],
            lengths[first_indices],
            self.words.text_of(starts[first_indices]),
        )
        return pa.table(
            {
                "passage": self._joined(starts, lengths),
                "shard": pa.repeat(self.shard, len(first_indices)),
                "place": starts,
                "length": lengths,
                "occurrences": occurrences[first_indices],
                "doc_id": self.ids.take(doc_indices),
                "start": starts - self.words.offsets[doc_indices],
            }
        )

    def _candidates(
        self, responses: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct repeated keys, the positions of matching windows, and each match's key index."""
        keys = self.reported[_unpack_key_mask(self.reported, responses, "recurs")]
        keys = keys[run_starts(keys)]
        key_indices = pc.index_in(self.keys, pa.array(keys)).fill_null(-1).to_numpy()
        return keys, self.starts[key_indices >= 0], key_indices[key_indices >= 0]

    def _joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ChunkedArray:
        chunks = [
            pc.binary_join(
                to_list_array(
                    lengths_to_offsets(lengths[chunk_slice]),
                    self.words.at(
                        concat_ranges(starts[chunk_slice], lengths[chunk_slice])
                    ),
                ),
                " ",
            )
            for chunk_slice in split_by_weight(lengths, _WORDS_JOINED_AT_ONCE)
        ]
        return pa.chunked_array(chunks, pa.string())


def _mark_recurring(reports: pa.Table) -> pa.Table:
    group_ids, offsets = _group_by_fingerprint(reports)
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    responses = reports.select(["shard", "bucket"]).append_column(
        "recurs", _pack_bitmaps(is_repeated, offsets)
    )
    return responses.filter(np.logical_or.reduceat(is_repeated, offsets[:-1]))


def _mark_branch_points(reports: pa.Table) -> pa.Table:
    group_ids, offsets = _group_by_fingerprint(reports)
    responses = reports.select(["shard", "bucket", "recurs"])
    for side, column in (("before", "opens"), ("after", "closes")):
        words = (
            pc.split_pattern(reports[side].combine_chunks(), " ")
            .flatten()
            .dictionary_encode()
        )
        codes = words.indices.to_numpy()
        codes = np.where(
            codes == words.dictionary.index("").as_py(), _NO_SINGLE_WORD, codes
        )
        is_branch_point = (
            _common_code_per_group(codes, group_ids, group_ids.max() + 1)
            == _NO_SINGLE_WORD
        )
        responses = responses.append_column(
            column, _pack_bitmaps(is_branch_point[group_ids], offsets)
        )
    return responses


def _group_by_fingerprint(reports: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the fingerprints and return each entry's group id and the per-report offsets."""
    fingerprints, offsets = unpack_binary(
        reports["fingerprints"].combine_chunks(), np.uint32
    )
    return pc.dictionary_encode(fingerprints).indices.to_numpy(), offsets


def _common_code_per_group(
    codes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the word code shared by all members of each group, or ``_NO_SINGLE_WORD`` if they differ."""
    common_codes = np.empty(num_groups, np.int64)
    common_codes[group_ids] = codes
    common_codes[group_ids[codes != common_codes[group_ids]]] = _NO_SINGLE_WORD
    return common_codes


def _pack_bitmaps(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``mask`` into one bitmap per segment between consecutive ``offsets``."""
    byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[concat_ranges(8 * byte_offsets[:-1], np.diff(offsets))] = mask
    return pack_binary(np.packbits(bits), byte_offsets)


def _unpack_key_mask(keys: np.ndarray, responses: pa.Table, column: str) -> np.ndarray:
    """Unpack the per-bucket bitmaps into a boolean mask over ``keys``, the reported keys in ascending order."""
    packed_bits, byte_offsets = unpack_binary(
        responses[column].combine_chunks(), np.uint8
    )
    set_bits = np.flatnonzero(np.unpackbits(packed_bits))
    response_indices = np.searchsorted(8 * byte_offsets, set_bits, side="right") - 1
    bucket_starts = np.searchsorted(
        keys, responses["bucket"].to_numpy().astype(np.uint64) << 32
    )
    mask = np.zeros(len(keys), bool)
    mask[
        bucket_starts[response_indices] + set_bits - 8 * byte_offsets[response_indices]
    ] = True
    return mask
