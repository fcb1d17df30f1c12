"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and partitioned into buckets by content hash. Buckets that fit in memory
are deduplicated with an open-addressing hash table that compares the full content. Oversized buckets are spilled
again and recursively repartitioned with a new hash until they all fit.

Duplicates always hash to the same bucket, so repartitioning alone cannot fix the skew they cause. Co-located
duplicates are therefore pre-aggregated before each spill: first within each batch, then within each slice of an
oversized bucket. This reduces even a text that makes up a third of the corpus to a few records. The result is
then propagated back through the same merges to the original rows.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)

from tripflow.llm.batches import to_list_array, run_starts
from tripflow.llm.tables import (
    select_id_and_text,
    drop_rejected_documents,
    stored,
    text_hash,
)

BUCKET_BYTES = 16 << 20

_RECORD_OVERHEAD = 64
# A bucket with this many records always counts as fitting, regardless of text size, so the recursion terminates.
_FEWEST_RECORDS = 8
_RECORD = ("record_id", "keep_id", "group_size", "text_hash", "content")
_MERGED = (
    "members array<long>, keep_id long, group_size long, text_hash long, content binary"
)
_SETTLED = "members array<long>, keep_id long, group_size long, text_hash long, text_sha256 string"


def find_exact_duplicates(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256 and text_hash.

    Null text is treated as empty, and null ids sort lowest. Exactly one row per group is ``kept``, even if rows or
    ids are duplicated. Other columns are ignored, and empty input returns an empty result. Each hash table holds
    at most ``bucket_bytes`` of text or eight texts, whichever is larger.
    """
    records = select_id_and_text(documents).select(
        col("doc_id").alias("record_id"),
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        text_hash().alias("text_hash"),
        col("text").cast("binary").alias("content"),
    )
    results = _deduplicate_by_bucket(
        records.mapInArrow(_merge_batches, _MERGED), bucket_bytes, level=0
    )
    return results.withColumnRenamed("record_id", "doc_id")


def drop_exact_copies(
    documents: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all columns."""
    return drop_rejected_documents(
        documents, find_exact_duplicates(documents, bucket_bytes)
    )


def _deduplicate_by_bucket(
    merged: DataFrame, bucket_bytes: int, level: int
) -> DataFrame:
    """Spill the merged records, deduplicate each bucket, and return one result row per group member."""
    record_bytes = least(
        octet_length("content") + _RECORD_OVERHEAD, lit(bucket_bytes / _FEWEST_RECORDS)
    )
    spilled = stored(
        merged.select(
            "*",
            monotonically_increasing_id().alias("record_id"),
            xxhash64(lit(level), "content").alias("level_hash"),
            record_bytes.alias("weight"),
        ),
        f"spill-{level}",
    )
    # Target half capacity so that random variation rarely overflows a bucket or slice.
    target_bytes = bucket_bytes / 2
    min_buckets = math.ceil(
        spilled.agg(zeroifnull(F.sum("weight"))).first()[0] / target_bytes
    )
    num_buckets = max(
        min_buckets, 4 * merged.sparkSession.sparkContext.defaultParallelism
    )
    records = spilled.withColumn("bucket", pmod("level_hash", lit(num_buckets)))
    slice_counts = records.groupBy("bucket").agg(
        ceil(F.sum("weight") / target_bytes).alias("slices")
    )
    oversized_buckets = stored(
        slice_counts.filter(col("slices") > 2), "overflowing-buckets"
    )

    small_bucket_records = records.join(
        oversized_buckets, "bucket", "left_anti"
    ).select("bucket", *_RECORD)
    results = _explode_group_members(
        small_bucket_records.groupBy("bucket")
        .applyInArrow(_deduplicate_bucket, _SETTLED)
        .withColumn("kept", lit(True))
    )
    if not oversized_buckets.isEmpty():
        slice_id = pmod(xxhash64(lit(level), "record_id"), "slices").alias("slice")
        salted_records = records.join(oversized_buckets, "bucket").select(
            "bucket", slice_id, *_RECORD
        )
        merged_slices = salted_records.groupBy("bucket", "slice").applyInArrow(
            _merge_duplicates, _MERGED
        )
        results = results.union(
            _deduplicate_by_bucket(merged_slices, bucket_bytes, level + 1)
        )
    return _explode_group_members(
        spilled.select("record_id", "members").join(results, "record_id")
    )


def _explode_group_members(groups: DataFrame) -> DataFrame:
    """Explode each group's result into one row per member. Only the first member can be marked as kept."""
    return groups.select("*", posexplode("members").alias("rank", "member")).select(
        col("member").alias("record_id"),
        "keep_id",
        "group_size",
        (col("kept") & (col("rank") == 0)).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Merge records with identical content, listing the member with the largest ``keep_id`` first."""
    representatives = find_representative_indices(records["content"].combine_chunks())
    # Break ties on record_id so that task retries keep the same record.
    sort_keys = [
        ("owner", "ascending"),
        ("keep_id", "descending"),
        ("record_id", "ascending"),
    ]
    order = pc.sort_indices(
        records.append_column("owner", pa.array(representatives)), sort_keys
    ).to_numpy()
    group_starts = run_starts(representatives[order])
    canonical_records = records.take(order[group_starts])
    return pa.table(
        {
            "members": to_list_array(
                np.append(group_starts, len(order)),
                records["record_id"].take(order).combine_chunks(),
            ),
            "keep_id": canonical_records["keep_id"],
            "group_size": np.add.reduceat(
                records["group_size"].to_numpy()[order], group_starts
            ),
            "text_hash": canonical_records["text_hash"],
            "content": canonical_records["content"],
        }
    )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    groups = _merge_duplicates(bucket)
    digests = [
        hashlib.sha256(content.as_buffer()).hexdigest() for content in groups["content"]
    ]
    return groups.drop_columns("content").append_column(
        "text_sha256", pa.array(digests, pa.string())
    )


def find_representative_indices(
    contents: pa.Array, hash_fn=xxhash.xxh3_64_intdigest
) -> np.ndarray:
    """Map each value to the index of its duplicate group's representative, using an open-addressing hash table.

    Linear probing is vectorized: in each round, a record takes its slot if it is empty, stops if the slot holds
    identical content, and otherwise advances to the next slot. Hashes are only used to skip comparisons; equality
    is always checked on the full content.
    """
    hashes = np.fromiter(
        (hash_fn(content.as_buffer()) for content in contents), np.uint64, len(contents)
    )
    hash_table = np.full(2 * len(contents) + 1, -1)
    representatives = np.empty(len(contents), np.int64)
    pending = np.arange(len(contents))
    slots = (hashes % np.uint64(len(hash_table))).astype(np.int64)
    while len(pending):
        is_empty = hash_table[slots] < 0
        hash_table[slots[is_empty]] = pending[is_empty]
        entries = hash_table[slots]
        is_resolved = entries == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[entries] == hashes[pending])
        )
        is_equal = pc.equal(
            contents.take(entries[hash_matches]), contents.take(pending[hash_matches])
        )
        is_resolved[hash_matches] = is_equal.to_numpy(zero_copy_only=False)
        representatives[pending[is_resolved]] = entries[is_resolved]
        pending = pending[~is_resolved]
        slots = (slots[~is_resolved] + 1) % len(hash_table)
    return representatives
