"""Detect benchmark contamination with greedy string tiling, which also matches reordered passages.

A seed is the hash of an n-gram of ``min_match`` words. A single corpus scan reduces each document to the seeds
that pass a Bloom filter of the benchmark, along with their positions. Joining on seed yields the candidate
(document, item) pairs that could reach the threshold. Every possible tile is covered by a pair's shared seeds,
so only those words are tiled, and a document that quotes a whole benchmark is not replicated for each item.
The filter size is capped and all other steps are joins, so the benchmark can be arbitrarily large.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from tripflow.llm.batches import to_list_array, run_starts, split_batches
from tripflow.llm.tables import (
    drop_rejected_documents,
    stored,
    text_hash,
    text_or_empty,
)
from tripflow.llm.tiling import Tile, Tokens, greedy_tiles
from tripflow.llm.words import TokenizedTexts, window_hashes

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_MAX_FILTER_WORDS = 1 << 22
# Each seed sets three bits in one filter word, indexed by the seed's 6-bit fields at these offsets.
_FILTER_SHIFTS = (40, 48, 56)
_STOCK_PHRASE_ITEMS = 16
_SEEDS = "seeds array<struct<seed: long, starts: array<long>>>"
_TILED = """row_id long, item_id long, coverage double,
    tiles array<struct<item_start: long, doc_start: long, length: long>>"""


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag documents where tiles of at least ``min_match`` words cover ``min_coverage`` of a benchmark item.

    ``benchmark`` must have item_id and text columns. Words are alphanumeric runs, compared in lowercase. Returns
    one row per input row: doc_id, contaminated, n_items (the number of items that reach the threshold), the
    item_id, coverage and tiles of the highest-coverage item (smallest id on ties; null for clean documents), and
    text_hash.

    Null and empty texts are clean, and items shorter than ``min_match`` words never match. Benchmark rows are
    deduplicated. Document rows are evaluated independently, so their ids may be null or duplicated. Other columns
    are ignored. An empty benchmark marks all documents as clean, and empty input returns an empty result.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    text = make_valid_utf8(text_or_empty()).alias("text")
    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"), text
    ).distinct()
    items = items.mapInArrow(
        lambda batches: _hash_benchmark_items(batches, min_match),
        f"item_id long, hashes array<long>, {_SEEDS}",
    )
    items = stored(
        items.withColumn("item", monotonically_increasing_id()), "benchmark-items"
    )

    bloom = documents.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    doc_seeds = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_hash().alias("text_hash"), text
    )
    doc_seeds = doc_seeds.mapInArrow(
        lambda batches: _extract_candidate_seeds(batches, min_match, bloom.value),
        f"doc_id long, text_hash long, {_SEEDS}",
    )
    doc_seeds = stored(
        doc_seeds.withColumn("row_id", monotonically_increasing_id()), "excerpts"
    )

    candidates = stored(
        _candidates(doc_seeds, items, min_match, min_coverage), "candidates"
    )
    matches = (
        _join_shared_seeds(candidates, doc_seeds, items)
        .join(items.select("item", "item_id", "hashes"), "item")
        .mapInArrow(lambda batches: _tile_pairs(batches, min_match), _TILED)
        .filter(col("coverage") >= min_coverage)
        .groupBy("row_id")
        .agg(
            count("*").alias("n_items"),
            F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
                "best"
            ),
        )
    )
    return doc_seeds.join(matches, "row_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "best.item_id",
        "best.coverage",
        "best.tiles",
        "text_hash",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns."""
    results = find_contamination(documents, benchmark, min_match, min_coverage)
    return drop_rejected_documents(
        documents, results.withColumn("kept", ~col("contaminated"))
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all item seeds, capped at 32 MB. The false positive rate rises as it fills."""
    seeds = items.select(explode("seeds.seed").alias("seed"))
    size = min(1 << (4 * seeds.count()).bit_length(), _MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    filter_words = (
        seeds.groupBy(col("seed").bitwiseAND(size - 1))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    bloom = np.zeros(size, np.uint64)
    bloom[filter_words[0].to_numpy()] = filter_words[1].to_numpy().view(np.uint64)
    return bloom


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    filter_words = bloom[seeds & np.uint64(len(bloom) - 1)]
    hits = np.uint64(1)
    for shift in _FILTER_SHIFTS:
        hits = hits & (filter_words >> (seeds >> shift & 63))
    return hits.astype(bool)


def _hash_benchmark_items(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    """Replace the text column with each item's word hashes and seeds."""
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts.folded(batch["text"])
        hashes = words.hashes()
        starts = words.window_starts(min_match)
        seeds = _group_seeds_by_text(
            words, starts, window_hashes(hashes, min_match)[starts]
        )
        hash_lists = to_list_array(words.offsets, hashes.view(np.int64))
        yield batch.drop_columns("text").append_column(
            "hashes", hash_lists
        ).append_column("seeds", seeds)


def _extract_candidate_seeds(
    batches: Iterable[pa.RecordBatch], min_match: int, bloom: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Replace the text column with the seeds that pass the Bloom filter."""
    for batch in split_batches(batches, "text"):
        words = TokenizedTexts.folded(batch["text"])
        starts = words.window_starts(min_match)
        seeds = window_hashes(words.hashes(), min_match)[starts]
        hits = _bloom_might_contain(seeds, bloom)
        yield batch.drop_columns("text").append_column(
            "seeds", _group_seeds_by_text(words, starts[hits], seeds[hits])
        )


def _group_seeds_by_text(
    words: TokenizedTexts, starts: np.ndarray, seeds: np.ndarray
) -> pa.ListArray:
    """Return each text's distinct ``seeds`` with the word positions where they start."""
    text_indices = words.text_of(starts)
    order = np.lexsort((seeds, text_indices))
    group_starts = run_starts(text_indices, seeds[order])
    positions = to_list_array(
        np.append(group_starts, len(order)), starts[order] - words.offsets[text_indices]
    )
    distinct_seeds = pa.StructArray.from_arrays(
        [seeds[order[group_starts]].view(np.int64), positions], ["seed", "starts"]
    )
    return to_list_array(
        np.searchsorted(text_indices[group_starts], np.arange(len(words.offsets))),
        distinct_seeds,
    )


def _candidates(
    doc_seeds: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the (row_id, item) pairs whose shared seeds could reach the threshold at ``min_match`` words per seed.

    A common phrase would blow up the join by pairing every document and item that contain it. Each item's most
    frequent seeds are therefore pruned and assumed to match, provided they cannot reach the threshold on their own.
    """

    def can_reach_threshold(seed_count: Column) -> Column:
        return seed_count * min_match / col("n_words") >= min_coverage

    item_seeds = items.select(
        "item", F.size("hashes").alias("n_words"), inline("seeds")
    )
    item_seeds = item_seeds.withColumn("count", F.size("starts")).drop("starts")
    seed_frequencies = stored(
        item_seeds.groupBy("seed").agg(count("*").alias("items")), "seed-spread"
    )
    running_count = F.sum("count").over(
        Window.partitionBy("item").orderBy(desc("items"), "seed")
    )
    is_pruned = (col("items") > _STOCK_PHRASE_ITEMS) & ~can_reach_threshold(
        running_count
    )
    pruned_count = zeroifnull(
        F.sum(when(col("is_waived"), col("count"))).over(Window.partitionBy("item"))
    )
    seed_index = (
        item_seeds.join(seed_frequencies, "seed")
        .withColumn("is_waived", is_pruned)
        .withColumn("waived", pruned_count)
    )
    return (
        doc_seeds.select("row_id", explode("seeds.seed").alias("seed"))
        .join(stored(seed_index.filter(~col("is_waived")), "seed-index"), "seed")
        .groupBy("row_id", "item", "n_words", "waived")
        .agg(F.sum("count").alias("shared"))
        .filter(can_reach_threshold(col("shared") + col("waived")))
        .select("row_id", "item")
    )


def _join_shared_seeds(
    candidates: DataFrame, doc_seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Collect each candidate pair's ``shared`` seeds, with one item position and all document positions per seed."""
    candidate_item_seeds = candidates.join(items, "item").select(
        "row_id", "item", inline("seeds")
    )
    candidate_doc_seeds = doc_seeds.join(candidates, "row_id", "left_semi").select(
        "row_id", inline("seeds")
    )
    return (
        candidate_item_seeds.select(
            "row_id", "item", "seed", col("starts")[0].alias("item_start")
        )
        # Force a sort-merge join: Spark only knows the pre-explode sizes, so neither side is safe to broadcast.
        .join(candidate_doc_seeds.hint("merge"), ["row_id", "seed"])
        .groupBy("row_id", "item")
        .agg(collect_list(struct("item_start", "starts")).alias("shared"))
    )


def _reconstruct_shared_tokens(
    item: Tokens, shared_seeds: pa.StructArray, min_match: int
) -> Tokens:
    """Reconstruct the document tokens covered by ``shared_seeds`` from the matching item tokens."""
    item_starts, doc_starts = shared_seeds.flatten()
    offsets = np.arange(min_match)
    item_positions = np.add.outer(
        np.repeat(item_starts.to_numpy(), doc_starts.value_lengths().to_numpy()),
        offsets,
    )
    doc_positions, first_indices = np.unique(
        np.add.outer(doc_starts.flatten().to_numpy(), offsets), return_index=True
    )
    return Tokens(doc_positions, item.hashes[item_positions.ravel()[first_indices]])


def _tile_pairs(
    batches: Iterable[pa.RecordBatch], min_match: int
) -> Iterator[pa.RecordBatch]:
    tiles_type = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
    for batch in batches:
        tilings, coverages = [], []
        for hashes, shared_seeds in zip(batch["hashes"], batch["shared"]):
            item = Tokens(
                np.arange(len(hashes)), hashes.values.to_numpy().view(np.uint64)
            )
            tiles = greedy_tiles(
                item,
                _reconstruct_shared_tokens(item, shared_seeds.values, min_match),
                min_match,
            )
            tilings.append(tiles)
            coverages.append(sum(tile.length for tile in tiles) / len(hashes))
        result_columns = {
            "coverage": pa.array(coverages, pa.float64()),
            "tiles": pa.array(tilings, tiles_type),
        }
        yield pa.record_batch(
            {"row_id": batch["row_id"], "item_id": batch["item_id"], **result_columns}
        )
