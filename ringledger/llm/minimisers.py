"""Co-locate identical text windows by partitioning on their minimisers.

A window's *minimiser* is the smallest hash among its n-grams. Identical windows have the same
minimiser, as do most adjacent windows. A run of windows with one minimiser is therefore shuffled as
a single string, a *super-k-mer* or *piece*, to the bucket that holds all its duplicates (Deorowicz
et al., "KMC 2", 2015). Hashes only determine the bucket; equality is checked on the text itself.

Three optimisations keep buckets small. Pieces with a unique minimiser are filtered out before the
shuffle. Identical pieces are deduplicated before bucketing. And if a minimiser has too many distinct
pieces, as with a line quoted by a third of all documents, they are repartitioned using longer
n-grams, and finally whole windows.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.llm.arrays import (
    mix64,
    find_run_boundaries,
    rebatch_by_key,
    compute_rolling_hashes,
)
from ringledger.llm.corpus_counts import CountLookup, map_with_counts
from ringledger.llm.tables import (
    DOCUMENT_KEY,
    Documents,
    make_batch_builder,
    with_computed_columns,
)
from ringledger.llm.texts import Bytes, TextBatch, Words
from ringledger.operators.relational import union_tables
from ringledger.operators.skew import shuffle_partitions
from ringledger.storage.workspace import Store, interim_tables, materialize

SHARD_BYTES = 4 << 20
MAX_BUCKET_BYTES = 16 << 20

# A bucket larger than the average shuffle partition is also split, provided it exceeds this many bytes.
_MIN_SPLIT_BYTES = 1 << 18

# Measured in window widths.
_MAX_RUN_LENGTH = 16

# Source location of a piece: the document key and the index of its first window in that document.
ORIGIN_COLUMNS = (*DOCUMENT_KEY, "start")

_RUNS_SCHEMA = "doc long, variant long, start long, windows long"
_PIECES_SCHEMA = f"{_RUNS_SCHEMA}, minimiser long, occurrences long, text binary"


class WindowDedupConfig(NamedTuple):
    """Settings for deduplicating windows of `width` consecutive `units`, each about `unit_bytes` bytes long.

    `choose` receives the distinct pieces of one or more complete buckets, both as units and as rows with
    their earliest origin (`ORIGIN_COLUMNS`) and number of `occurrences`. It returns the positions of the
    windows to retain at that origin. Unless `keeps_first` is set, buckets in which every piece occurs
    more than once are skipped.
    """

    units: type[Words] | type[Bytes]
    width: int
    unit_bytes: int
    choose: Callable[[Words | Bytes, pa.RecordBatch], np.ndarray]
    keeps_first: bool

    @property
    def stretches(self) -> list[int]:
        """The minimiser n-gram size for each pass. The first makes chance matches rare but still gives long runs."""
        return sorted({max(1, tenths * self.width // 10) for tenths in (4, 9, 10)})


def remove_duplicate_windows(
    docs: Documents, config: WindowDedupConfig, schema: str, max_bucket_bytes: int
) -> DataFrame:
    """Remove every duplicated window from the documents, except those retained by `config.choose`.

    `schema` names the four columns added to `docs.rows`: the number of units, the remaining text,
    the number of units removed, and the removed spans.
    """
    if config.width < 1:
        raise ValueError("a window cannot be empty")
    with interim_tables(docs.rows.sparkSession) as store:
        texts = docs.texts.withColumns({"start": F.lit(0), "occurrences": F.lit(1)})
        run_tables = _iter_duplicate_runs(texts, config, max_bucket_bytes, store)
        flagged_tables = [
            table.withColumn("stays", F.lit(is_retained))
            for table, is_retained in run_tables
        ]
        runs = F.collect_list(F.struct("start", "windows", "stays")).alias("runs")
        runs_by_doc = materialize(
            union_tables(flagged_tables, [*ORIGIN_COLUMNS, "windows", "stays"])
            .groupBy(*DOCUMENT_KEY)
            .agg(runs)
        )

    def remove_spans(batch: pa.RecordBatch) -> tuple:
        units = config.units(TextBatch(batch["text"]))
        runs = batch["runs"].flatten()
        starts = np.repeat(
            units.offsets[:-1], batch["runs"].value_lengths().fill_null(0)
        ) + runs.field("start")
        ends = starts + runs.field("windows")
        is_retained = runs.field("stays").to_numpy(zero_copy_only=False)
        # A retained run lies within a removed run, so it ends one removed span and starts another.
        starts, ends = np.sort(np.where(is_retained, ends, starts)), np.sort(
            np.where(is_retained, starts, ends)
        )
        return units.counts, *units.remove(
            starts[starts < ends], ends[starts < ends] + config.width - 1
        )

    return with_computed_columns(docs.joined(runs_by_doc), remove_spans, schema)


def minimiser_runs(
    units: Words | Bytes, width: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split all windows into runs and return each run's minimiser, first window and window count."""
    ngrams_per_window = width - ngram_size + 1
    ngram_hashes = min_hashes = compute_rolling_hashes(units.hashes(), ngram_size)
    span = 1
    while span < ngrams_per_window:
        step = min(span, ngrams_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span += step
    # A run also ends where its minimiser recurs, so a window repeated within one text falls in a separate run.
    breaks = (
        np.flatnonzero(
            (min_hashes[1:] != min_hashes[:-1])
            | (min_hashes[1:] == ngram_hashes[ngrams_per_window:])
        )
        + 1
    )
    window_limits = units.offsets[:-1] + units.window_counts(width)
    bounds = np.sort(np.concatenate([breaks, units.offsets, window_limits]))
    starts, sizes = bounds[:-1], np.diff(bounds)
    starts = starts[sizes > 0]
    sizes = sizes[sizes > 0]
    in_bounds = starts < window_limits[units.owners(starts)]
    return mix64(min_hashes[starts[in_bounds]]), starts[in_bounds], sizes[in_bounds]


def _iter_duplicate_runs(
    texts: DataFrame, config: WindowDedupConfig, max_bucket_bytes: int, store: Store
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield (window runs, is_retained) pairs. Each retained run cancels part of a run marked for removal."""
    non_skewed_tables = []
    for ngram_size in config.stretches:
        pieces = store(_find_candidate_pieces(texts, config, ngram_size))
        yield pieces, False
        distinct_pieces = store(
            pieces.groupBy("minimiser", "windows", "text")
            .agg(
                F.min(F.struct(*ORIGIN_COLUMNS)).alias("first"),
                F.sum("occurrences").alias("occurrences"),
            )
            .select(
                "first.*",
                "windows",
                "minimiser",
                "occurrences",
                "text",
                F.length("text").alias("bytes"),
            )
        )
        if (
            ngram_size == config.width
            or (
                hot_keys := store(
                    _find_hot_minimisers(distinct_pieces, max_bucket_bytes)
                )
            ).isEmpty()
        ):
            yield _select_retained_runs(
                union_tables(
                    [*non_skewed_tables, distinct_pieces], distinct_pieces.columns
                ),
                config,
            ), True
            return
        non_skewed_tables.append(distinct_pieces.join(hot_keys, "minimiser", "anti"))
        skewed_pieces = distinct_pieces.join(hot_keys, "minimiser", "semi")
        yield skewed_pieces, True
        texts = skewed_pieces.select(*ORIGIN_COLUMNS, "occurrences", "text")


def _find_candidate_pieces(
    texts: DataFrame, config: WindowDedupConfig, ngram_size: int
) -> DataFrame:
    """Return the pieces whose minimiser occurs more than once."""
    build_batch = make_batch_builder(_PIECES_SCHEMA)

    def extract_minimisers(batch: pa.RecordBatch) -> np.ndarray:
        return minimiser_runs(
            config.units(TextBatch(batch["text"])), config.width, ngram_size
        )[0]

    def build_pieces(
        batch: pa.RecordBatch, lookup_counts: CountLookup
    ) -> pa.RecordBatch:
        units = config.units(TextBatch(batch["text"]))
        minimisers, starts, sizes = minimiser_runs(units, config.width, ngram_size)
        row_indices = units.owners(starts)
        # Periodic text produces one run per period. Merge these runs, up to a bounded length.
        chunk_ids = row_indices << 32 | (starts - units.offsets[row_indices]) // (
            _MAX_RUN_LENGTH * config.width
        )
        merge_offsets = np.union1d(
            find_run_boundaries(minimisers), find_run_boundaries(chunk_ids)
        )[:-1]
        minimisers = minimisers[merge_offsets]
        starts = starts[merge_offsets]
        sizes = np.add.reduceat(sizes, merge_offsets)
        occurrences = (batch["copies"].to_numpy() * batch["occurrences"].to_numpy())[
            row_indices[merge_offsets]
        ]
        candidates = np.flatnonzero((lookup_counts(minimisers) > 1) | (occurrences > 1))
        starts = starts[candidates]
        sizes = sizes[candidates]
        pieces = units.take(starts, starts + sizes + config.width - 1)
        origins = _resolve_origins(batch, units, starts)
        return build_batch(
            *origins,
            sizes,
            minimisers[candidates].view(np.int64),
            occurrences[candidates],
            pieces,
        )

    bytes_per_run = config.unit_bytes * (config.width - ngram_size + 2) / 2
    return map_with_counts(
        texts,
        ORIGIN_COLUMNS,
        extract_minimisers,
        build_pieces,
        _PIECES_SCHEMA,
        bytes_per_run,
    )


def _find_hot_minimisers(pieces: DataFrame, max_bucket_bytes: int) -> DataFrame:
    avg_partition_bytes = (
        pieces.agg(F.sum("bytes")).first()[0] or 0
    ) / shuffle_partitions(pieces.sparkSession)
    bucket_sizes = pieces.groupBy("minimiser").agg(F.sum("bytes").alias("load"))
    return bucket_sizes.filter(
        F.col("load")
        > min(max_bucket_bytes, max(avg_partition_bytes, _MIN_SPLIT_BYTES))
    ).select("minimiser")


def _select_retained_runs(pieces: DataFrame, config: WindowDedupConfig) -> DataFrame:
    """Return the window runs to retain. Complete buckets are sorted together in shards of a few megabytes."""
    build_batch = make_batch_builder(_RUNS_SCHEMA)

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_key(batches, "minimiser", SHARD_BYTES):
            units = config.units(TextBatch(shard["text"]))
            positions = np.sort(config.choose(units, shard))
            run_bounds = find_run_boundaries(
                positions - np.arange(len(positions)) + units.owners(positions)
            )
            yield build_batch(
                *_resolve_origins(shard, units, positions[run_bounds[:-1]]),
                np.diff(run_bounds),
            )

    # Sorting is CPU-intensive for the data size, so fix the partition count to prevent AQE coalescing.
    buckets = pieces.repartition(shuffle_partitions(pieces.sparkSession), "minimiser")
    if not config.keeps_first:
        min_occurrences = F.min("occurrences").over(Window.partitionBy("minimiser"))
        buckets = buckets.withColumn("fewest", min_occurrences).filter("fewest = 1")
    return buckets.sortWithinPartitions("minimiser").mapInArrow(
        sort_shards, _RUNS_SCHEMA
    )


def _resolve_origins(
    texts: pa.RecordBatch, units: Words | Bytes, positions: np.ndarray
) -> tuple:
    """Map unit positions in a batch to source locations (`ORIGIN_COLUMNS`), offset by each text's own origin."""
    row_indices = units.owners(positions)
    starts = (
        texts["start"].to_numpy()[row_indices] + positions - units.offsets[row_indices]
    )
    return texts["doc"].take(row_indices), texts["variant"].take(row_indices), starts
