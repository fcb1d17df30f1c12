"""Hamming distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code. A fingerprint's home anchor is the nearest one, at most the covering
radius away. Each fingerprint is replicated to every anchor within that radius plus the distance threshold. By the
triangle inequality this includes the home anchor of every near neighbour, so comparing each anchor's home
fingerprints with all fingerprints assigned to it finds every match.

A single code over all 64 bits would need thousands of replicas per fingerprint, so each 32-bit half is covered
separately: fingerprints within ``d`` bits are within ``d // 2`` in at least one half. The code is the length-31
Hamming code plus one free bit, with 2^27 codewords and covering radius 1. For ``d`` = 3 this gives at most 17
replicas per half.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    xxhash64,
)

from tripflow.llm.batches import (
    split_by_weight,
    concat_ranges,
    run_starts,
    rebatch_by_group,
)
from tripflow.llm.tables import stored

COVERING_RADIUS = 1
BLOCK_SIZE = 1024

_HALF_BITS = 32
_SYNDROME_BITS = 5
_COMPARISON_BATCH_SIZE = 1 << 20


def assign_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``fingerprint`` and assigned anchor, with ``at_home`` marking its home anchors."""
    halves = fingerprints.select(
        "fingerprint", explode(array(lit(0), lit(1))).alias("half")
    )
    bits = call_function(
        "shiftrightunsigned", col("fingerprint"), col("half") * _HALF_BITS
    )
    point = bits.bitwiseAND((1 << _HALF_BITS) - 1) + shiftleft(
        col("half").cast("long"), _HALF_BITS
    )
    # A word's syndrome is the XOR of its set bit positions. Anchors are the words with syndrome 0.
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> i & 1)
        for i in range(_SYNDROME_BITS)
    ]
    parities = [bit_count(col("point").bitwiseAND(mask)) % 2 for mask in parity_masks]
    syndrome = reduce(add, (parity * (1 << i) for i, parity in enumerate(parities)))
    anchor_masks = array(
        *(
            lit(np.array(row))
            for row in _build_anchor_masks(COVERING_RADIUS + max_distance // 2)
        )
    )
    return (
        halves.select("fingerprint", point.alias("point"))
        .select("*", posexplode(anchor_masks[syndrome]).alias("rank", "step"))
        .select(
            col("point").bitwiseXOR(col("step")).alias("anchor"),
            "fingerprint",
            (col("rank") == 0).alias("at_home"),
        )
    )


def _build_anchor_masks(radius: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks that map a word to each anchor within ``radius`` bits, nearest first."""
    masks = [[] for _ in range(1 << _SYNDROME_BITS)]
    for distance in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), distance):
            masks[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return masks


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (node, other) with the same connected components as all pairs within ``max_distance``.

    Expects distinct ``fingerprints``. An anchor with more than ``block_size`` fingerprints is split into blocks,
    and each pair of blocks forms a separate tile. Each task reduces its matches to a spanning forest, so it never
    outputs more rows than it reads.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError(
            f"The bit distance must be between 0 and 7, not {max_distance}"
        )
    # Fingerprints are small but fan out to many anchors, so use more partitions than their size would suggest.
    repartitioned = fingerprints.repartition(
        fingerprints.sparkSession.sparkContext.defaultParallelism
    )
    assignments = assign_anchors(repartitioned, max_distance)
    block_counts = assignments.groupBy("anchor").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    skewed_anchors = stored(block_counts.filter(col("blocks") > 1), "crowded-anchors")
    n_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    tile = least(block_id, "partner") * n_blocks + greatest(block_id, "partner")
    return (
        assignments.join(skewed_anchors, "anchor", "left")
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .select("anchor", tile.alias("tile"), "fingerprint", "at_home")
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(
            lambda batches: _compare_fingerprints(batches, max_distance),
            "node long, other long",
        )
    )


def _compare_fingerprints(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["anchor", "tile"]):
        fingerprints = batch["fingerprint"].to_numpy()
        tile_starts = run_starts(batch["anchor"].to_numpy(), batch["tile"].to_numpy())
        home_rows = np.flatnonzero(batch["at_home"].to_numpy(zero_copy_only=False))
        home_tiles = np.searchsorted(tile_starts, home_rows, side="right") - 1
        n_candidates = np.diff(tile_starts, append=len(batch))[home_tiles]
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(distinct))
        for chunk in split_by_weight(n_candidates, _COMPARISON_BATCH_SIZE):
            left = np.repeat(home_rows[chunk], n_candidates[chunk])
            right = concat_ranges(tile_starts[home_tiles[chunk]], n_candidates[chunk])
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_components(
                roots, nodes[left[is_match]], nodes[right[is_match]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(distinct)))
        yield pa.record_batch(
            {"node": distinct[non_roots], "other": distinct[roots[non_roots]]}
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each (``left``, ``right``) pair using union-find and return every node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
