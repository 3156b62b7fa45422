"""Remove exact and near-duplicate lines using a partition-based edit distance join.

A line that allows k edits is split into k + 1 segments, one of which any near duplicate must contain
unchanged. Each line is indexed by its segments and length. For each possible match length, it probes
only the few substrings where such a segment could occur (Li, Deng, Wang and Feng, "Pass-Join",
VLDB 2011). Candidate pairs are verified by banded bit-parallel edit distance.

Exact duplicates are removed first, so boilerplate is joined once. A line is shuffled only to the
segments that it shares. Lines under a hot segment key, such as those from one template, are segmented
again so that their variation is spread evenly across the new segments. Any remaining hot keys are
split into tiles, and a tile returns lines, never pairs.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import (
    expand_ranges,
    mix64,
    chunk_by_size,
    find_run_boundaries,
    rebatch_by_key,
)
from ringledger.llm.corpus_counts import CountLookup, map_with_counts
from ringledger.llm.edit_distance import MAX_EDITS, is_within_edit_distance
from ringledger.llm.tables import (
    DOCUMENT_KEY,
    Documents,
    OperatorInput,
    make_batch_builder,
    evaluate_once,
    read_table,
)
from ringledger.llm.texts import WORD, TextBatch
from ringledger.operators.skew import lookup_join, shuffle_partitions
from ringledger.storage.workspace import Store, interim_tables, materialize

# A tile pairs two blocks of a segment's lines, and a block is replicated to each of its tiles. Once a segment has
# enough tiles to keep all tasks busy, its blocks therefore grow from BLOCK_LINES up to BLOCK_CHARACTERS.
BLOCK_LINES, BLOCK_CHARACTERS = 1024, 1 << 20

_PLACE = (*DOCUMENT_KEY, "number")
_PLACES = "doc long, variant long, number int"
_POSTINGS = (
    f"{_PLACES}, text string, segment long, length long, indexed boolean, crowd long"
)
# Block count above which a segment's lines are re-segmented, and the sample size for choosing new boundaries.
_CROWDED_BLOCKS, _SAMPLED_LINES = 4, 32
_VERIFIED_BYTES = 1 << 20
_PAIRS_AT_ONCE = 1 << 18
_LARGE_TILE = 256


class _EditTolerance(NamedTuple):
    max_edits: int
    characters_per_edit: int

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed between two lines, given the shorter line's length."""
        return np.minimum(lengths // self.characters_per_edit, self.max_edits)

    def probes(self) -> np.ndarray:
        """Return probe patterns as rows of (edits, length difference, segment index in the shorter line, shift).

        The first unchanged segment has no more edits than segments before it, and likewise after it.
        """
        return np.array(
            [
                (edits, length_diff, segment, shift)
                for edits in range(1, self.max_edits + 1)
                for length_diff in range(edits + 1)
                for segment in range(edits + 1)
                for shift in range(
                    max(-segment, length_diff - edits + segment),
                    min(segment, length_diff + edits - segment) + 1,
                )
            ]
        )


class _Probes(NamedTuple):
    """Per-probe arrays: line index, segment key, probed length, and whether the line is indexed under that key."""

    rows: np.ndarray
    keys: np.ndarray
    lengths: np.ndarray
    indexed: np.ndarray


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    characters_per_edit: int = 16,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove each line that is within the allowed edit distance of an earlier line in any document.

    Two lines may differ by one edit per `characters_per_edit` characters of the shorter line, up to
    `max_edits`, so very short lines must match exactly. Lines are ordered by `doc_id`, then by line
    number, and are compared with all earlier input lines, including removed ones. Text is split on
    line feeds, and lines without words are always kept. Adds `n_lines`, `n_removed`,
    `removed_lines` (zero-based) and `kept_text`.

    A null or empty text has no lines and produces an empty text. Duplicate rows count as one document
    and get the same result. Null ids sort last, and different texts with the same id are ordered by
    hash. Empty input returns no rows.
    """
    if not 0 <= max_edits <= MAX_EDITS or characters_per_edit < 2:
        raise ValueError(
            f"allow at most {MAX_EDITS} edits, and at most one for every two characters"
        )
    docs = Documents(documents)
    lines = docs.rows.select(
        *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    with interim_tables(documents.sparkSession) as store:
        lines_with_words = lines.filter(F.col("text").rlike(WORD))
        distinct_lines = store(
            lines_with_words.groupBy("text")
            .agg(F.min(F.struct(*_PLACE)).alias("first"))
            .select("first.*", "text")
        )
        retained_keys = distinct_lines.select(*_PLACE)
        if max_edits:
            near_duplicates = _find_near_duplicate_lines(
                distinct_lines,
                _EditTolerance(max_edits, characters_per_edit),
                block_lines,
                store,
            )
            retained_keys = retained_keys.join(
                store(near_duplicates), list(_PLACE), "anti"
            )
        retained_by_doc = materialize(
            retained_keys.groupBy(*DOCUMENT_KEY).agg(
                F.collect_list("number").alias("staying")
            )
        )

    split_docs = docs.joined(retained_by_doc).withColumn(
        "lines", F.coalesce(F.split(F.nullif("text", F.lit("")), "\n"), F.array())
    )
    line_numbers = F.transform("lines", lambda _, number: number)
    candidate_numbers = F.array_compact(
        F.transform("lines", lambda line, number: F.when(line.rlike(WORD), number))
    )
    annotated_docs = split_docs.withColumn(
        "removed_lines",
        F.array_except(candidate_numbers, F.coalesce("staying", F.array())),
    )
    retained_numbers = F.array_except(line_numbers, "removed_lines")
    retained_lines = evaluate_once(
        F.col("lines"),
        lambda doc_lines: F.transform(
            retained_numbers, lambda number: doc_lines[number]
        ),
    )
    return docs.result(
        annotated_docs,
        F.size("lines").cast("long").alias("n_lines"),
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        F.array_join(retained_lines, "\n").alias("kept_text"),
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Replace `text` with the output of `remove_repeated_lines`, updating `n_chars` if present.

    A document is dropped if all its lines containing words are removed. Documents with no removed
    lines, including null texts, are unchanged.
    """
    optional_columns = {"n_chars": "n_chars"} if "n_chars" in documents.columns else {}
    docs = OperatorInput(documents, doc_id="doc_id", text="text", **optional_columns)
    is_unchanged = F.col("n_removed") == 0
    cleaned = remove_repeated_lines(docs.rows).filter(
        is_unchanged | F.col("kept_text").rlike(WORD)
    )
    replacements = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    for name in ("text", *optional_columns):
        value = replacements[name].cast(docs.rows.schema[name].dataType)
        cleaned = cleaned.withColumn(
            name, F.when(is_unchanged, F.col(name)).otherwise(value)
        )
    return docs.result(cleaned)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line; return each document's cleaned text and removed line numbers."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


class _CodePointIndex:
    """Code point offsets for lines: character `i` starts at byte `starts[i]`, and a line at character `firsts[line]`."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch(column)
        self.starts = np.flatnonzero(self.texts.data.view(np.int8) >= -0x40)
        bounds = np.searchsorted(self.starts, self.texts.offsets)
        self.firsts = bounds[:-1]
        self.lengths = np.diff(bounds) - 1

    def symbols(self) -> np.ndarray:
        """Encode each character as an integer."""
        return self.texts.leading_bytes(
            self.starts, np.diff(self.starts, append=len(self.texts.data))
        )


def _find_near_duplicate_lines(
    lines: DataFrame, tolerance: _EditTolerance, block_lines: int, store: Store
) -> DataFrame:
    """Return the keys of distinct lines that are near duplicates of an earlier line. Keys may repeat."""
    postings = store(_build_postings(lines, _PLACE, _probe_equal_segments, tolerance))
    is_hot = F.col("crowd") > _CROWDED_BLOCKS * block_lines
    if not (hot_postings := postings.filter(is_hot)).isEmpty():
        with_boundaries = lookup_join(
            hot_postings,
            store(_choose_segment_boundaries(hot_postings, tolerance)),
            ["segment", "length"],
            "inner",
        )
        postings = postings.filter(~is_hot).union(
            _build_postings(
                with_boundaries,
                (*_PLACE, "segment"),
                _probe_adaptive_segments,
                tolerance,
            )
        )
    build_batch = make_batch_builder(_PLACES)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _VERIFIED_BYTES):
            yield build_batch(
                *tiles.select(_PLACE)
                .filter(_has_earlier_match(tiles, tolerance))
                .columns
            )

    return _tiles(postings, block_lines).mapInArrow(verify_candidates, _PLACES)


def _build_postings(
    lines: DataFrame,
    key_columns: Sequence[str],
    generate_probes: Callable[[pa.RecordBatch, _EditTolerance], _Probes],
    tolerance: _EditTolerance,
) -> DataFrame:
    """Build one posting per line and shared `segment`, with the segment's probe count as `crowd`."""
    build_batch = make_batch_builder(_POSTINGS)

    def extract_keys(part: pa.RecordBatch) -> np.ndarray:
        return generate_probes(part, tolerance).keys

    def emit_postings(
        part: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        rows, keys, lengths, indexed = generate_probes(part, tolerance)
        key_counts = lookup_counts(keys)
        selected = np.flatnonzero(key_counts > 1)
        # A periodic line can probe the same key repeatedly. Deduplicate by line and key, preferring the indexed probe.
        selected = selected[
            np.lexsort([~indexed[selected], keys[selected], rows[selected]])
        ]
        selected = selected[
            np.union1d(
                find_run_boundaries(keys[selected]), find_run_boundaries(rows[selected])
            )[:-1]
        ]
        selected_lines = part.select([*_PLACE, "text"]).take(rows[selected])
        return build_batch(
            *selected_lines.columns,
            keys[selected].view(np.int64),
            lengths[selected],
            indexed[selected],
            key_counts[selected],
        )

    return map_with_counts(
        lines,
        key_columns,
        extract_keys,
        emit_postings,
        _POSTINGS,
        bytes_per_key=256 / len(tolerance.probes()),
    )


def _probe_equal_segments(part: pa.RecordBatch, tolerance: _EditTolerance) -> _Probes:
    """Generate all probes for each line using equal-length segments."""
    lines = _CodePointIndex(part["text"])
    probes = tolerance.probes()
    rows, probe_indices = np.nonzero(
        tolerance.edits(lines.lengths[:, None] - probes[:, 1]) == probes[:, 0]
    )
    edits, length_diff, segment, shift = probes[probe_indices].T
    lengths = lines.lengths[rows] - length_diff
    base_offsets = lines.firsts[rows] + shift
    starts, ends = (
        lines.starts[base_offsets + boundary * lengths // (edits + 1)]
        for boundary in (segment, segment + 1)
    )
    keys = mix64(
        lines.texts.hashes(starts, ends) + (lengths << 8 | segment).view(np.uint64)
    )
    return _Probes(rows, keys, lengths, (length_diff == 0) & (shift == 0))


def _probe_adaptive_segments(
    part: pa.RecordBatch, tolerance: _EditTolerance
) -> _Probes:
    """Generate all probes for each posting, scoped to its hot key and using that key's segment boundaries (`cuts`)."""
    lines = _CodePointIndex(part["text"])
    probes = tolerance.probes()
    lengths = part["length"].to_numpy()
    edits = tolerance.edits(lengths)
    length_diff = lines.lengths - lengths
    rows, probe_indices = np.nonzero(
        (edits[:, None] == probes[:, 0]) & (length_diff[:, None] == probes[:, 1])
    )
    segment, shift = probes[probe_indices, 2:].T
    boundaries = part["cuts"].values.to_numpy()
    positions = part["cuts"].offsets.to_numpy()[rows] + segment
    starts, ends = (
        lines.starts[lines.firsts[rows] + shift + boundaries[pos]]
        for pos in (positions, positions + 1)
    )
    keys = mix64(
        lines.texts.hashes(starts, ends)
        + (part["segment"].to_numpy()[rows] + segment).view(np.uint64)
    )
    return _Probes(
        rows,
        keys,
        lengths[rows],
        part["indexed"].to_numpy(zero_copy_only=False)[rows] & (shift == 0),
    )


def _choose_segment_boundaries(
    hot_postings: DataFrame, tolerance: _EditTolerance
) -> DataFrame:
    """Choose new segment boundaries (`cuts`) for each hot key that has an indexed line.

    A near duplicate leaves one segment unchanged for any boundaries, so sampling affects only performance.
    """

    def compute_boundaries(sample: pa.Table) -> pa.Table:
        length = sample["length"][0].as_py()
        texts = sample.sort_by("draw")["text"]
        lines = (
            _CodePointIndex(texts[row : row + 1]).symbols()[:length]
            for row in range(len(texts))
        )
        match_counts = sum(
            (left == right for left, right in itertools.pairwise(lines)),
            np.ones(length),
        )
        information = np.cumsum(np.log(len(texts) / match_counts))
        ranks = np.arange(1, tolerance.edits(length) + 1)
        quantiles = (
            np.searchsorted(information, information[-1] * ranks / (len(ranks) + 1)) + 1
        )
        # No segment may be empty.
        boundaries = (
            np.maximum.accumulate(
                np.clip(quantiles - ranks, 0, length - len(ranks) - 1)
            )
            + ranks
        )
        return sample.select(["segment", "length"])[:1].append_column(
            "cuts", pa.array([[0, *boundaries.tolist(), length]])
        )

    sample_hash = F.xxhash64(*_PLACE)
    sample_buckets = hot_postings.filter("indexed").groupBy(
        "segment", "length", F.pmod(sample_hash, F.lit(_SAMPLED_LINES)).alias("draw")
    )
    samples = sample_buckets.agg(F.min_by("text", sample_hash).alias("text")).groupBy(
        "segment", "length"
    )
    return samples.applyInArrow(
        compute_boundaries, "segment long, length long, cuts array<long>"
    )


def _tiles(postings: DataFrame, block_lines: int) -> DataFrame:
    """Hash each segment's lines into blocks and replicate them to one `tile` per block pair, sorted by tile and line key."""
    num_partitions = shuffle_partitions(postings.sparkSession)
    blocks_by_lines = F.least(
        F.col("crowd") / block_lines, F.lit(math.sqrt(num_partitions))
    )
    blocks_by_size = F.col("crowd") * F.least(
        F.col("length") / BLOCK_CHARACTERS, F.lit(1)
    )
    num_blocks = F.ceil(F.greatest(blocks_by_lines, blocks_by_size))
    block_id = F.pmod(F.xxhash64(*_PLACE), num_blocks)
    replicated = postings.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_id = F.xxhash64(
        "segment", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    tiled = replicated.select(*_PLACE, "text", "indexed", tile_id.alias("tile"))
    return tiled.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile", *_PLACE
    )


def _has_earlier_match(tiles: pa.RecordBatch, tolerance: _EditTolerance) -> np.ndarray:
    """Return a mask of lines that match an earlier line in their tile. Rows must be sorted by tile, then line key."""
    lines = _CodePointIndex(tiles["text"])
    symbols = lines.symbols()
    allowed_edits = tolerance.edits(lines.lengths)
    spans = np.array([lines.firsts, lines.firsts + lines.lengths])
    # Each character bigram flips one bit of a line's signature, so an edit flips at most four bits.
    bigram_bits = np.uint64(1) << (mix64(symbols << 32 | np.roll(symbols, -1)) >> 58)
    bigram_bits[spans[1]] = 0
    signatures = np.bitwise_xor.reduceat(bigram_bits, lines.firsts)

    indexed = tiles["indexed"].to_numpy(zero_copy_only=False)
    is_duplicate = np.zeros(tiles.num_rows, bool)
    for earlier, later in _iter_candidate_pairs(
        find_run_boundaries(tiles["tile"].to_numpy()), indexed, is_duplicate
    ):
        is_candidate = (
            np.bitwise_count(signatures[earlier] ^ signatures[later])
            <= 4 * tolerance.max_edits
        )
        candidates = np.unravel_index(np.flatnonzero(is_candidate), is_candidate.shape)
        earlier, later = (
            side[candidates] for side in np.broadcast_arrays(earlier, later)
        )
        longer, shorter = np.where(
            lines.lengths[earlier] > lines.lengths[later],
            [earlier, later],
            [later, earlier],
        )
        longer, shorter, later = (
            side[indexed[shorter]] for side in (longer, shorter, later)
        )
        is_duplicate[
            later[
                is_within_edit_distance(
                    symbols, spans[:, longer], spans[:, shorter], allowed_edits[shorter]
                )
            ]
        ] = True
    return is_duplicate


def _iter_candidate_pairs(
    bounds: np.ndarray, indexed: np.ndarray, is_duplicate: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (earlier, later) row indices for tiles that contain an indexed line.

    In large tiles, a row is no longer checked once the caller flags it in `is_duplicate`.
    """
    sizes = np.diff(bounds) * np.logical_or.reduceat(indexed, bounds[:-1])
    tiles, rows = expand_ranges(bounds[:-1], np.where(sizes <= _LARGE_TILE, sizes, 0))
    predecessor_counts = rows - bounds[tiles]
    for chunk in chunk_by_size(predecessor_counts, _PAIRS_AT_ONCE):
        row_indices, earlier = expand_ranges(
            bounds[tiles[chunk]], predecessor_counts[chunk]
        )
        yield earlier, rows[chunk][row_indices]
    for tile in np.flatnonzero(sizes > _LARGE_TILE):
        start, end = bounds[tile], bounds[tile + 1]
        while len(later := start + 1 + np.flatnonzero(~is_duplicate[start + 1 : end])):
            earlier = np.arange(
                start, min(end, start + max(1, _PAIRS_AT_ONCE // len(later)))
            )
            start += len(earlier)
            # Within the chunk, clamp to each row's predecessor so it is never paired with itself or a later row.
            in_chunk = later[later < start, None]
            after_chunk = later[later >= start]
            yield np.minimum(earlier, in_chunk - 1), in_chunk
            yield earlier[:, None], after_chunk
