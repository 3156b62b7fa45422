"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are hashed and broadcast. Each task looks up its documents' n-grams in
that index and verifies every hash match against the actual words, so documents are never shuffled.
A benchmark too large for one broadcast is split into shards, with one scan per shard.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import (
    HashSet,
    expand_ranges,
    list_column,
    chunk_by_size,
    find_run_boundaries,
    rank_windows,
    compute_rolling_hashes,
)
from ringledger.llm.tables import (
    OperatorInput,
    broadcast,
    read_table,
    with_computed_columns,
)
from ringledger.llm.texts import SPACE_OR_PUNCTUATION, SPANS_TYPE, TextBatch, Words
from ringledger.storage.workspace import materialize

# Bytes of benchmark text per broadcast. The index uses about ten times as much memory.
SHARD_BYTES = 8 << 20

_CONTAMINATION_SCHEMA = f"n_words long, kept_text string, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
_PAIR_BATCH_SIZE = 1 << 20


class BenchmarkIndex:
    """Inverted index, sorted by hash, from each distinct n-gram to one occurrence and the items that contain it."""

    def __init__(self, items: pa.Table, ngram_size: int):
        self.item_ids = items["item_id"].combine_chunks()
        self._words = words = _normalised_words(items["text"])
        hashes, symbols = words.hashes(), words.symbols()
        sizes = np.minimum(words.counts, ngram_size)
        self._windows = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_rows, starts = expand_ranges(
                words.offsets[:-1],
                np.where(sizes == size, words.window_counts(size), 0),
            )
            keys = compute_rolling_hashes(hashes, size)[starts]
            ranks = rank_windows(symbols, size)[starts]
            order = np.lexsort([ranks, keys])
            offsets = find_run_boundaries(ranks[order])
            distinct = order[offsets[:-1]]
            self._windows[size] = (
                HashSet(keys[distinct]),
                starts[distinct],
                offsets,
                item_rows[order],
            )

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts and ends of verified matches, and their sorted distinct `text << 32 | item` pairs."""
        hashes = words.hashes()
        empty = np.empty(0, np.int64)
        starts, ends, pairs = [empty], [empty], empty
        for size, (hash_set, ngram_starts, offsets, item_rows) in self._windows.items():
            hits, ngram_ids = hash_set.find(compute_rolling_hashes(hashes, size))
            text_rows = words.owners(hits)
            is_match = hits + size <= words.offsets[text_rows + 1]
            for i in range(size if len(hits) else 0):
                words_equal = pc.equal(
                    words.spellings(hits + i),
                    self._words.spellings(ngram_starts[ngram_ids] + i),
                )
                is_match &= words_equal.to_numpy(zero_copy_only=False)
            starts.append(hits[is_match])
            ends.append(hits[is_match] + size)
            text_rows, ngram_ids = np.divmod(
                np.unique(text_rows[is_match] << 32 | ngram_ids[is_match]), 1 << 32
            )
            item_counts = offsets[ngram_ids + 1] - offsets[ngram_ids]
            for chunk in chunk_by_size(item_counts, _PAIR_BATCH_SIZE):
                match_indices, posting_indices = expand_ranges(
                    offsets[ngram_ids[chunk]], item_counts[chunk]
                )
                pairs = np.union1d(
                    pairs,
                    text_rows[chunk][match_indices] << 32 | item_rows[posting_indices],
                )
        return np.concatenate(starts), np.concatenate(ends), pairs


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find and remove n-grams of length `words` that each `text` shares with benchmark items (`item_id`, `text`).

    Matching ignores ASCII case and punctuation. An item shorter than `words` is a single n-gram. Adds
    `n_words`, `n_hit` (words covered by any match), `hit_spans` (zero-based word positions, end
    exclusive), `item_ids` (sorted strings), `contaminated`, and `kept_text` with the spans removed.

    Null text is treated as empty. Items without words match nothing. Items with a null id still match
    but are omitted from `item_ids`. Duplicate rows each get a result; duplicate items count once. An
    empty benchmark produces no matches, and an empty input table produces no rows.
    """
    if words < 1:
        raise ValueError("a window cannot be empty")
    operator_input = OperatorInput(documents_df, text="text")
    items_df = OperatorInput(benchmark_df, item_id="item_id", text="text").rows.select(
        F.col("item_id").cast("string"), "text"
    )
    empty_hit_columns = {
        "hit_spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }
    df = operator_input.rows.withColumns(empty_hit_columns)
    for shard_id, shard_df in enumerate(_shard_items(items_df.distinct(), shard_bytes)):
        df = _scan(
            materialize(df) if shard_id else df,
            BenchmarkIndex(shard_df.toArrow(), words),
        )
    contaminated = (F.col("n_hit") > 0).alias("contaminated")
    return operator_input.result(
        df, "n_words", "n_hit", "hit_spans", "item_ids", contaminated, "kept_text"
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, words: int = 10
) -> DataFrame:
    """Filter out documents flagged by `find_contamination` and return the rest unchanged."""
    operator_input = OperatorInput(documents_df, text="text")
    return operator_input.result(
        find_contamination(operator_input.rows, benchmark_df, words).filter(
            "NOT contaminated"
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    documents_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        documents_df, read_table(spark, data_dir, "benchmark"), words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _normalised_words(column: pa.Array) -> Words:
    return Words(TextBatch(column, lower_case=True), SPACE_OR_PUNCTUATION)


def _shard_items(items_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition items so that each shard's measured size, excluding its longest item, fits in `shard_bytes`."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_shards = 1
    while True:
        shard_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
        shard_sizes_df = items_df.groupBy(shard_expr).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        largest_shard_bytes = shard_sizes_df.agg(F.max("load")).first()[0] or 0
        if largest_shard_bytes <= shard_bytes:
            return [
                items_df.filter(shard_expr == shard_id)
                for shard_id in range(num_shards)
            ]
        num_shards = math.ceil(num_shards * largest_shard_bytes / shard_bytes)


def _scan(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Merge one shard's matches into `hit_spans` and `item_ids`, and recompute the other contamination columns."""
    broadcast_index = broadcast(df.sparkSession, index)

    def scan_batch(batch: pa.RecordBatch) -> tuple:
        words = _normalised_words(batch["text"])
        prev_spans = batch["earlier_spans"]
        starts, ends, pairs = broadcast_index.value.search(words)
        text_offsets = np.repeat(words.offsets[:-1], prev_spans.value_lengths())
        prev_starts, prev_ends = (
            text_offsets + field for field in prev_spans.flatten().flatten()
        )
        item_offsets = np.searchsorted(pairs >> 32, np.arange(len(words.offsets)))
        item_ids = list_column(
            item_offsets, broadcast_index.value.item_ids.take(pairs & 0xFFFFFFFF)
        )
        return (
            words.counts,
            *words.remove(np.append(starts, prev_starts), np.append(ends, prev_ends)),
            item_ids,
        )

    prev_df = df.drop("n_words", "kept_text", "n_hit").withColumnsRenamed(
        {"hit_spans": "earlier_spans", "item_ids": "earlier_ids"}
    )
    merged_ids = F.sort_array(F.array_compact(F.array_union("item_ids", "earlier_ids")))
    return (
        with_computed_columns(prev_df, scan_batch, _CONTAMINATION_SCHEMA)
        .withColumn("item_ids", merged_ids)
        .drop("earlier_spans", "earlier_ids")
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), words AS (
    SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT is_item, id, place,
           list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), wanted AS (
    SELECT id::VARCHAR AS item, words FROM windows WHERE is_item AND (len(words) = 10 OR place = 1)
), offered AS (
    SELECT id, place, words[:width] AS words
    FROM windows JOIN (SELECT DISTINCT len(words) AS width FROM wanted) ON width <= len(words) WHERE NOT is_item
), hits AS (
    SELECT id, item, unnest(range(place, place + len(words))) AS place FROM offered JOIN wanted USING (words)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
