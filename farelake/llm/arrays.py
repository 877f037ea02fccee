"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Target bytes of text per batch. The arrays derived from it are tens of times larger.
BATCH_BYTES = 1 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[order]))
    mask = np.empty(len(values), bool)
    mask[order] = np.repeat(run_lengths > 1, run_lengths)
    return mask


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Return consecutive slices whose total size, excluding the last item, is under `budget`."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // budget).tolist()
    return (slice(start, end) for start, end in pairwise(boundaries))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = BATCH_BYTES
) -> Batches:
    """Split batches on row boundaries so that each has about `budget` bytes in `column`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        yield from (batch[chunk] for chunk in chunk_slices(sizes, budget))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array of `values[start:end]` for each pair of consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_blobs(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like `to_list_array`, but encode lists as raw bytes to avoid Spark's per-element overhead."""
    values = np.ascontiguousarray(values)
    byte_offsets = pa.array(offsets * values[:1].nbytes, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_blobs` back into offsets and values."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64)[blobs.offset :][: len(blobs) + 1]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return (offsets - offsets[0]) // values.itemsize, values


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair of values. `second` must already be hashed."""
    combined = first * 0x9E3779B97F4A7C15
    combined ^= combined >> 29
    combined += second
    return combined
