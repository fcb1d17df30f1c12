"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive values."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices whose total weight exceeds ``limit`` by less than their last item's weight."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(weights)])]


def split_texts_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Group whole texts into slices of about ``max_bytes`` to bound memory usage."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``max_bytes`` of ``column`` data."""
    for batch in batches:
        for chunk in split_texts_by_bytes(batch[column], max_bytes):
            yield batch[chunk]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the numeric ``keys``."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        last_group_start = int(
            run_starts(*(buffer[key].to_numpy() for key in keys))[-1]
        )
        if last_group_start:
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``values`` at the element ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def unpack_binary(array: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into values and element offsets. Inverse of ``pack_binary``."""
    array = array.cast(pa.binary())
    byte_offsets = lengths_to_offsets(pc.binary_length(array).to_numpy())
    if not byte_offsets[-1]:
        return np.empty(0, dtype), byte_offsets
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = byte_offsets // np.dtype(dtype).itemsize
    return (
        np.frombuffer(
            data_buffer,
            dtype,
            offsets[-1],
            np.frombuffer(offsets_buffer, np.int32)[array.offset],
        ),
        offsets,
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
