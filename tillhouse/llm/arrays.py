"""NumPy helpers for hashing, sliding windows and byte spans, shared by the tasks of several operators."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group ID and its index within that group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be numbered in order of first occurrence."""
    return np.flatnonzero(changes(np.maximum.accumulate(codes)))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    chunks = sliding_uint64(data)
    sizes = ends - starts
    hashes = (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.astype(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_span_ids = np.flatnonzero(sizes > 8)
    if len(long_span_ids):
        extra_chunk_counts = (sizes[long_span_ids] - 1) // 8
        span_ids, chunk_indices = expand_groups(extra_chunk_counts)
        span_ids = long_span_ids[span_ids]
        byte_offsets = 8 * (chunk_indices + 1)
        extra_chunks = (
            chunks[starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - byte_offsets, 8)]
        )
        chunk_hashes = mix64(
            extra_chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_span_ids] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunk_counts)[:-1]
        )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split spans into chunks of at most `max_length`. Return each chunk's source span index, start and end."""
    span_ids, chunk_indices = expand_groups(
        (ends - starts + max_length - 1) // max_length
    )
    starts = starts[span_ids] + chunk_indices * max_length
    return span_ids, starts, np.minimum(starts + max_length, ends[span_ids])


def span_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the bytes of each span into an Arrow binary array."""
    views = pa.LargeListViewArray.from_arrays(starts, ends - starts, pa.array(data))
    return binary_array(views.flatten().to_numpy(), sizes_to_offsets(ends - starts))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def array_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = combine_chunks(values.cast(pa.large_binary()))
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the values as a single contiguous Arrow array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def group_into_lists(
    values: pa.Array | np.ndarray, list_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group values into `num_lists` lists. `list_indices` maps each value to its list and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_indices, np.arange(num_lists + 1)), values
    )
