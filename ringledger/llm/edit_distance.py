"""Vectorised edit distance threshold checks for batches of string pairs."""

import numpy as np

from ringledger.llm.arrays import common_prefix_lengths

# The band of 2 * MAX_EDITS + 1 diagonals must fit in a machine word.
MAX_EDITS = 31


def is_within_edit_distance(
    symbols: np.ndarray, longer: np.ndarray, shorter: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair's Levenshtein distance is at most its `max_edits`.

    `longer` and `shorter` hold the start (row 0) and end (row 1) offsets of the strings in `symbols`. A
    diagonal band of the distance matrix is encoded as bit vectors, one machine word per pair (Hyyro, "A
    bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003). Values never
    decrease along a diagonal, so a pair is pruned once it exceeds its threshold, and columns where all
    locally minimal diagonals match are skipped. The iteration count depends on `max_edits`, not on
    string length.
    """
    heights = longer[1] - longer[0]
    widths = shorter[1] - shorter[0]
    distances = heights - widths
    band_radius = int(max_edits.max(initial=0))
    band = np.arange(-band_radius, band_radius + 1)
    bits = np.uint64(1) << np.arange(len(band), dtype=np.uint64)
    # Vertical deltas in the first column are negative for rows above the matrix and positive within it.
    vert_neg = np.full(len(widths), (1 << band_radius) - 1, np.uint64)
    vert_pos = ~vert_neg
    pairs = np.arange(len(widths))
    columns = common_prefix_lengths(symbols, longer[0], shorter[0], widths)
    while (
        active := (columns < widths[pairs]) & (distances[pairs] <= max_edits[pairs])
    ).any():
        pairs = pairs[active]
        columns = columns[active]
        vert_pos = vert_pos[active]
        vert_neg = vert_neg[active]
        long_starts = longer[0, pairs]
        short_starts = shorter[0, pairs]
        rows = columns[:, None] + band
        is_equal = (
            symbols.take(long_starts[:, None] + rows, mode="clip")
            == symbols[short_starts + columns, None]
        )
        matches = (is_equal & (rows >= 0) & (rows < heights[pairs, None])) @ bits
        diag_zero = (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        vert_pos = horiz_neg | ~(diag_zero >> 1 | horiz_pos)
        vert_neg = diag_zero >> 1 & horiz_pos
        distances[pairs] += (
            diag_zero & bits[band_radius + heights[pairs] - widths[pairs]] == 0
        )
        columns = columns + 1

        # Only local minima limit the skip: a diagonal one greater than a neighbour is constant while that neighbour is.
        within_limit = distances[pairs, None] <= max_edits[pairs, None]
        pair_idx, min_diagonals = np.nonzero(
            ((vert_pos << 1 | vert_neg)[:, None] & bits == 0) & within_limit
        )
        rows = columns[pair_idx] + band[min_diagonals]
        skips = widths[pairs] - columns
        max_skips = np.minimum(heights[pairs[pair_idx]] - rows, skips[pair_idx])
        np.minimum.at(
            skips,
            pair_idx,
            common_prefix_lengths(
                symbols,
                long_starts[pair_idx] + rows,
                (short_starts + columns)[pair_idx],
                max_skips,
            ),
        )
        columns += np.maximum(skips, 0)
    return distances <= max_edits
