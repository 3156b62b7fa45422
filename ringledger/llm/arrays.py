"""NumPy and Arrow utilities shared by the executor-side code of several operators."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_COMPARISON_BATCH_SIZE = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each segment's start offset, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges, given by start and size, into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges into sorted, disjoint ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside any of the half-open ranges."""
    boundaries = np.concatenate(
        [[0], np.column_stack(merge_ranges(starts, ends)).ravel(), [size]]
    )
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `width` hashes by repeatedly doubling the window."""
    if len(hashes) < width:
        return hashes[:0]
    result, current_width = hashes, 1
    for bit in bin(width)[3:]:
        result = (
            result[:-current_width]
            * np.uint64(pow(int(ODD_MULTIPLIER), current_width, 1 << 64))
            + result[current_width:]
        )
        current_width *= 2
        if bit == "1":
            result = result[:-1] * ODD_MULTIPLIER + hashes[current_width:]
            current_width += 1
    return result


def rank_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Rank sliding windows of `width` symbols by prefix doubling. Windows share a rank if and only if they are equal."""
    ranks, current_width = symbols.astype(np.int64), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        current_width += step
    return ranks


def common_prefix_lengths(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray | int,
) -> np.ndarray:
    """Return the longest common prefix length for each pair of start positions, capped at `limits`."""
    lengths = np.minimum(limits, len(symbols) - np.maximum(left_starts, right_starts))
    active_pairs, num_compared = np.flatnonzero(lengths > 0), 0
    while len(active_pairs):
        # Most pairs mismatch immediately, so the stride starts at one symbol and then doubles.
        stride = max(1, min(num_compared, _COMPARISON_BATCH_SIZE // len(active_pairs)))
        offsets = np.arange(num_compared, num_compared + stride)[:, None]
        left, right = (
            symbols.take(starts[active_pairs] + offsets, mode="clip")
            for starts in (left_starts, right_starts)
        )
        is_mismatch = left != right
        mismatch_indices = np.flatnonzero(is_mismatch.any(axis=0))
        finished_pairs = active_pairs[mismatch_indices]
        first_mismatch = (
            is_mismatch[:, mismatch_indices].argmax(axis=0) if stride > 1 else 0
        )
        lengths[finished_pairs] = np.minimum(
            lengths[finished_pairs], num_compared + first_mismatch
        )
        num_compared += stride
        active_pairs = active_pairs[lengths[active_pairs] > num_compared]
    return lengths


class HashSet:
    """Sorted hashes with a prefilter on their leading bits that rejects most misses in a single lookup."""

    def __init__(self, hashes: np.ndarray):
        prefix_bits = len(hashes).bit_length() + 4
        self._hashes = hashes
        self._shift = 64 - prefix_bits
        self._used = np.zeros(1 << prefix_bits, bool)
        self._used[hashes >> self._shift] = True

    def find(self, query_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as parallel arrays of indices into `query_hashes` and into the stored hashes."""
        candidates = np.flatnonzero(
            self._used[(query_hashes >> self._shift).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._hashes, query_hashes[candidates], side)
            for side in ("left", "right")
        )
        candidate_indices, stored_indices = expand_ranges(starts, ends - starts)
        return candidates[candidate_indices], stored_indices


def list_column(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose rows are the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the named fields."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by a numeric `key` to about `target_bytes`, never splitting a key across batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_chunk = max(1, batch.num_rows * target_bytes // (8 * batch.nbytes + 1))
        for chunk in (
            batch.slice(start, rows_per_chunk)
            for start in range(0, batch.num_rows, rows_per_chunk)
        ):
            if buffered_bytes >= target_bytes:
                split_index = np.count_nonzero(
                    chunk[key].to_numpy() == buffer[-1][key][-1].as_py()
                )
                if split_index < chunk.num_rows:
                    yield pa.concat_batches([*buffer, chunk.slice(0, split_index)])
                    buffer = []
                    buffered_bytes = 0
                    chunk = chunk.slice(split_index)
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)
