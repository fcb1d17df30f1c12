"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

The mapping from row number to shard and slot is invertible and depends only on the row count, shard count and
seed. A data loader can therefore resume at any slot, or look up any row, without storing the shuffle order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from tripflow.llm.batches import splitmix64, lengths_to_offsets
from tripflow.llm.tables import stored

SHARDS = 16
SEED = 42

_FEISTEL_ROUNDS = 8
# Number of low bits that monotonically_increasing_id uses for the row index. The upper bits hold the partition id.
_ROW_BITS = 33


@dataclass(frozen=True)
class ShardPermutation:
    """A bijection between row numbers in ``range(rows)`` and contiguous slots in ``shards`` balanced shards."""

    rows: int
    shards: int = SHARDS
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError(f"There must be at least one shard, not {self.shards}")

    def locate(self, row_numbers: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shards and slots for the given row numbers."""
        slots, shards = np.divmod(self._walk(row_numbers, self._encipher), self.shards)
        return shards, slots

    def rows_at(self, shard: int, slots: Sequence[int]) -> np.ndarray:
        """Return the row numbers at the given slots of a shard."""
        return self._walk(np.asarray(slots) * self.shards + shard, self._decipher)

    def _walk(
        self, values: Sequence[int], permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Apply ``permute`` until each value is in range (cycle walking), as the Feistel domain size is a power of four."""
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.rows).any():
            raise IndexError(f"There are only {self.rows} rows")
        pending_indices = np.arange(len(values))
        while len(pending_indices):
            values[pending_indices] = permute(values[pending_indices])
            pending_indices = pending_indices[values[pending_indices] >= self.rows]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys())

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        return self._network(values, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = splitmix64(np.array([self.seed % (1 << 64)], np.uint64))
        return splitmix64(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.rows - 1).bit_length() + 1) // 2
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right + key) & mask)
        return (right << half_bits) | left


def assign_shards(
    df: DataFrame, num_shards: int = SHARDS, seed: int = SEED, sort_key: str = "doc_id"
) -> DataFrame:
    """Add row_number (zero-based, ordered by ``sort_key``), shard and slot. Shard sizes differ by at most one row.

    The result is independent of input partitioning. Null keys sort first, ties are broken by a content hash, and
    duplicate rows each get their own slot. Input columns pass through unchanged, including nulls, except that
    existing row_number, shard and slot columns are overwritten. Empty input returns an empty DataFrame.
    """
    numbered_df, row_count = _add_row_numbers(
        df.drop("row_number", "shard", "slot"), sort_key
    )
    permutation = ShardPermutation(row_count, num_shards, seed)

    @arrow_udf("shard int, slot long")
    def locate(row_numbers: pa.Array) -> pa.Array:
        shard, slot = permutation.locate(row_numbers.to_numpy())
        return pa.StructArray.from_arrays(
            [shard.astype(np.int32), slot], ["shard", "slot"]
        )

    return numbered_df.withColumn("place", locate("row_number")).select(
        "row.*", "row_number", "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order.

    Large shards are written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _add_row_numbers(df: DataFrame, sort_key: str) -> tuple[DataFrame, int]:
    """Return a (row, row_number) DataFrame and its row count. Only per-partition counts are collected to the driver."""
    content_hash = xxhash64(struct("*").cast("string"))
    sorted_df = df.select(
        struct("*").alias("row"),
        col(sort_key).alias("key"),
        content_hash.alias("content"),
    )
    # The tiebreaker only orders identical rows, and avoids skew by letting them span multiple range partitions.
    sorted_df = sorted_df.withColumn("tie", monotonically_increasing_id()).orderBy(
        "key", "content", "tie"
    )
    sorted_df = stored(
        sorted_df.select("row", monotonically_increasing_id().alias("place")),
        "ordered-rows",
    )
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    partition_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [
                partition_counts.get(i, 0)
                for i in range(max(partition_counts, default=0) + 1)
            ]
        )
    )
    row_number = lit(partition_offsets)[partition_id] + col("place").bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    return sorted_df.select("row", row_number.alias("row_number")), int(
        partition_offsets[-1]
    )
