"""Vectorised NumPy helpers for processing batches of rows within Spark tasks."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Process texts in chunks of roughly this size to keep temporary arrays small.
CHUNK_BYTES = 1 << 20


class Texts(NamedTuple):
    """Concatenated byte strings, where string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def portions(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Self]:
        """Yield consecutive chunks of roughly ``chunk_bytes`` bytes without splitting any text."""
        for rows in split_by_weight(self.lengths, chunk_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield type(self)(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the given byte ranges of ``data`` as a binary column."""
        raw = self.data.tobytes()
        return pa.array(
            [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
        )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice into a binary value, which Spark transfers much faster than an array."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by ``to_binary`` into a flat array."""
    return Texts.of(column).data.view(dtype)


def to_lists(
    values: pa.Array | np.ndarray, row_ids: np.ndarray, row_count: int
) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row ID."""
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_structs(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct column from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_slice_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the slice containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_slice_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the slice containing each of the given positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    row_count = len(columns[0])
    is_boundary = np.zeros(row_count + 1, bool)
    is_boundary[[0, row_count]] = True
    for column in columns:
        is_boundary[1:row_count] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is much faster than ``np.unique`` here."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def split_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices. Only a slice's last row can exceed ``target_weight``."""
    bounds = find_run_offsets(
        lengths_to_offsets(weights)[:-1] // target_weight
    ).tolist()
    return map(slice, bounds, bounds[1:])


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table; return the matches' indices in ``keys`` and in ``table``."""
    positions = np.searchsorted(table, keys)
    in_bounds = np.flatnonzero(positions < len(table))
    matched = in_bounds[table[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each group and return them sorted."""
    if not len(groups):
        return groups, starts, ends
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order]
    ends = ends[order]
    # Shift each group past the previous one so a single running maximum works for all groups.
    shift = offsets_to_slice_ids(find_run_offsets(groups)) * (int(ends.max()) + 1)
    max_ends = np.maximum.accumulate(ends + shift)
    first_indices = np.flatnonzero(
        np.concatenate([[True], (starts + shift)[1:] > max_ends[:-1]])
    )
    return (
        groups[first_indices],
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
    )


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def valid_window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of start positions whose window of ``width`` elements fits in one slice."""
    starts = offsets[:-1]
    return spans_to_mask(
        starts, np.maximum(starts, offsets[1:] - width + 1), offsets[-1]
    )


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum, comparing only the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = hashes & ~index_mask
    minima |= np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    minima &= index_mask
    return minima.view(np.int64)


def range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. Ranges must be non-empty."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[:1] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(stops - starts)[1] - 1
    row_offsets = levels * np.int64(len(values))
    flat = table.ravel()
    return np.minimum(
        flat[row_offsets + starts], flat[row_offsets + stops - (1 << levels)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a little-endian integer.

    No window starts in the last seven bytes, so they should be padding.
    """
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    lengths = np.broadcast_to(lengths, starts.shape)
    block_counts = (lengths + 7) >> 3
    offsets = ranges(0, block_counts) << 3
    remaining = (np.repeat(lengths, block_counts) - offsets).view(np.uint64)
    blocks = sliding_uint64_view(np.pad(data, (0, 8)))[
        np.repeat(starts, block_counts) + offsets
    ]
    blocks <<= (8 - np.minimum(remaining, 8)) << 3
    return sum_slices(
        mix64(blocks + remaining * GOLDEN_RATIO_64), lengths_to_offsets(block_counts)
    )


def sum_slices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each slice of 64-bit integers. Empty slices sum to zero."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
