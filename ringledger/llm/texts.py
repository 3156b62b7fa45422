"""Vectorised text operations that pack a text column into one byte array to process thousands of documents at once."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringledger.llm.arrays import (
    ODD_MULTIPLIER,
    ranges_to_mask,
    expand_ranges,
    list_column,
    merge_ranges,
    mix64,
    sizes_to_offsets,
    chunk_by_size,
    struct_column,
)

# Words are delimited by ASCII whitespace. These patterns behave the same in Python, Spark and DuckDB.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
# Every non-alphanumeric ASCII character. The range includes A-Z, so lower-case the text first.
SPACE_OR_PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Tasks process texts in slices of this size so that the working arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with at most `max_bytes` of `text`. An oversized text gets its own slice."""
    for row_slice in chunk_by_size(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1, max_bytes
    ):
        yield batch[row_slice]


class TextBatch:
    """UTF-8 texts concatenated in `data`, each followed by a newline. Nulls are treated as empty texts.

    With `lower_case`, A-Z are lower-cased for every operation except `without`.
    """

    def __init__(self, column: pa.Array, lower_case: bool = False):
        texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
        self.sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.offsets = sizes_to_offsets(self.sizes + 1)
        self._original = b"\n".join([*texts, bytes(8)])
        self._bytes = self._original.lower() if lower_case else self._original
        self.data = np.frombuffer(self._bytes, np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.sizes)

    def matches(self, character_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match an ASCII regex character class."""
        lookup_table = np.zeros(256, bool)
        lookup_table[
            list(b"".join(re.findall(character_class.encode(), bytes(range(256)))))
        ] = True
        return np.frombuffer(
            self._bytes.translate(lookup_table.tobytes()), bool, len(self.data)
        )

    def leading_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pack up to eight leading bytes of each byte range into a uint64."""
        windows = np.ndarray(len(self.data) + 1, "<u8", self._bytes, strides=1)
        return windows[starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each byte range."""
        sizes = ends - starts
        hashes = mix64(self.leading_bytes(starts, sizes) + ODD_MULTIPLIER) + sizes.view(
            np.uint64
        )
        long_ranges = np.flatnonzero(sizes > 8)
        block_counts = (sizes[long_ranges] - 1) >> 3
        block_indices = expand_ranges(1, block_counts)[1]
        block_starts = np.repeat(starts[long_ranges], block_counts) + 8 * block_indices
        tail_blocks = self.leading_bytes(
            block_starts, np.repeat(ends[long_ranges], block_counts) - block_starts
        )
        tail_blocks += (block_indices.view(np.uint64) + 1) * ODD_MULTIPLIER
        hashes[long_ranges] += np.add.reduceat(
            mix64(tail_blocks), sizes_to_offsets(block_counts)[:-1]
        )
        return mix64(hashes)

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes in each range."""
        return pa.array(
            [
                self._bytes[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return each text with the given byte ranges removed. Ranges must not cross text boundaries."""
        starts, ends = merge_ranges(starts, ends)
        removed_mask = ranges_to_mask(len(self.data), starts, ends)
        removed_mask[self.offsets[1:] - 1] = True
        removed_before = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ] + np.arange(len(self) + 1)
        original = np.frombuffer(self._original, np.uint8, len(removed_mask))
        return binary_column(self.offsets - removed_before, original[~removed_mask])


class Units:
    """Base class for words or bytes indexed across a batch: text `i` has `counts[i]` units starting at `offsets[i]`."""

    texts: TextBatch
    offsets: np.ndarray
    counts: np.ndarray

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def window_counts(self, width: int) -> np.ndarray:
        """Count the sliding windows of `width` units in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent unit ranges without crossing text boundaries."""
        shifts = self.owners(starts)
        starts, ends = merge_ranges(starts + shifts, ends + shifts)
        shifts = (
            np.searchsorted(
                self.offsets + np.arange(len(self.offsets)), starts, "right"
            )
            - 1
        )
        return starts - shifts, ends - shifts

    def remove(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
        """Remove unit ranges and return each text's remaining content, removed unit count and merged removed spans."""
        starts, ends = self.merge(starts, ends)
        span_offsets = np.searchsorted(starts, self.offsets)
        text_starts = self.offsets[self.owners(starts)]
        spans = list_column(
            span_offsets,
            struct_column(start=starts - text_starts, end=ends - text_starts),
        )
        return (
            self._without(starts, ends),
            np.diff(sizes_to_offsets(ends - starts)[span_offsets]),
            spans,
        )

    def _without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        raise NotImplementedError


class Words(Units):
    """Word-level units: maximal runs of bytes that do not match `separators`."""

    def __init__(self, texts: TextBatch, separators: str = SPACE):
        self.texts = texts
        self._edges = np.flatnonzero(np.diff(texts.matches(separators), prepend=True))
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def spellings(self, indices: np.ndarray) -> pa.BinaryArray:
        """Return the words at the given indices."""
        return binary_column(
            np.append(self._edges, len(self.texts.data)), self.texts.data
        ).take(2 * indices)

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words, so that two words share an id only if they are equal."""
        return (
            self.spellings(np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the text covered by each range of words."""
        return self.texts.take(self.starts[starts], self.ends[ends - 1])

    def _without(self, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
        """Remove each span with the separators before it, or with those after it if the span starts its text."""
        text_indices = self.owners(starts)
        at_start = starts == self.offsets[text_indices]
        at_end = ends == self.offsets[text_indices + 1]
        byte_starts = np.where(at_start, self.starts[starts], self.ends[starts - 1])
        byte_ends = np.where(
            at_start & ~at_end, self.starts[ends - at_end], self.ends[ends - 1]
        )
        return self.texts.without(byte_starts, byte_ends).view(pa.string())


class Bytes(Units):
    """Byte-level units."""

    def __init__(self, texts: TextBatch):
        self.texts = texts
        self.offsets = texts.offsets
        self.counts = texts.sizes

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each byte."""
        return mix64(np.arange(1, 257, dtype=np.uint64)).take(self.texts.data)

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the bytes in each range."""
        return self.texts.take(starts, ends)

    def _without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return self.texts.without(starts, ends)


def binary_column(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary column from the bytes between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
