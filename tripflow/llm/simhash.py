"""Near-duplicate detection using SimHash fingerprints, bucketed by the anchors of a covering code."""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from tripflow.llm.anchors import BLOCK_SIZE, find_spanning_edges
from tripflow.llm.components import find_component_roots
from tripflow.llm.tables import (
    select_id_and_text,
    drop_rejected_documents,
    stored,
    text_hash,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned 64-bit SimHash of UTF-8 text by strict bitwise majority over its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace, and shingles are weighted by frequency. Text with
    fewer than ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.uint64)[0])


def find_near_duplicates(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: doc_id, fingerprint (as a signed long), component_id (the component's minimum
    doc_id), component_size, kept and text_hash. Identical fingerprints are treated as a single node.

    Null and blank texts have fingerprint 0 and are linked like any other. Exactly one row per component is marked
    ``kept``, even with duplicate rows or ids; the smallest doc_id is preferred, with nulls last. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
            )
            signed_fingerprints = np.fromiter(fingerprints, np.uint64, len(batch)).view(
                np.int64
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(signed_fingerprints)
            )

    texts_df = select_id_and_text(documents_df).select(
        "doc_id", text_hash().alias("text_hash"), col("text").cast("binary")
    )
    fingerprints_df = texts_df.mapInArrow(
        add_fingerprints, "doc_id long, text_hash long, fingerprint long"
    )
    fingerprints_df = stored(
        fingerprints_df.withColumn("row_id", monotonically_increasing_id()),
        "fingerprints",
    )
    distinct_fingerprints_df = stored(
        fingerprints_df.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots_df = find_component_roots(
        find_spanning_edges(distinct_fingerprints_df, max_distance, block_size)
    )

    membership_df = fingerprints_df.join(
        roots_df, col("fingerprint") == col("node"), "left"
    )
    membership_df = stored(
        membership_df.select(
            *fingerprints_df.columns, coalesce("root", "fingerprint").alias("root")
        ),
        "rooted",
    )
    sort_key = struct(col("doc_id").isNull(), "doc_id", "text_hash", "row_id")
    components_df = membership_df.groupBy("root").agg(
        F.min(sort_key).alias("leader"), count("*").alias("component_size")
    )
    return membership_df.join(stored(components_df, "components"), "root").select(
        "doc_id",
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
        (col("row_id") == col("leader.row_id")).alias("kept"),
        "text_hash",
    )


def drop_near_copies(
    documents_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Drop near-duplicates, returning the rows that ``find_near_duplicates`` marks ``kept`` with all their columns."""
    return drop_rejected_documents(
        documents_df, find_near_duplicates(documents_df, shingle_words, max_distance)
    )
