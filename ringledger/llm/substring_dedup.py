"""Deduplicate repeated passages using super-k-mer partitioning, keeping the first occurrence.

Consecutive word windows that share a minimiser are packed into one string and shuffled to that minimiser's
bucket (see `minimisers`). Within each bucket, windows are sorted by content to find exact duplicates,
and the first occurrence of each is kept.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import expand_ranges, find_run_boundaries, rank_windows
from ringledger.llm.minimisers import (
    MAX_BUCKET_BYTES,
    ORIGIN_COLUMNS,
    WindowDedupConfig,
    remove_duplicate_windows,
)
from ringledger.llm.tables import Documents, read_table
from ringledger.llm.texts import SPACE, SPANS_TYPE, WORD, Words


def remove_repeated_passages(
    documents: DataFrame, words: int = 20, max_bucket_bytes: int = MAX_BUCKET_BYTES
) -> DataFrame:
    """Remove every word covered by a window of `words` words that duplicates an earlier window.

    Windows are ordered by `doc_id`, then by position in the document. Duplicates are detected on the
    original input, before any removal. Adds `n_words`, `n_removed`, `removed_spans` (zero-based word
    offsets, end exclusive) and `kept_text`, which preserves the whitespace of the remaining words.

    Null text is treated as empty, and text shorter than a window is unchanged. Duplicate rows count as one
    document and get the same result. Null IDs sort last, and different texts with
    the same ID are ordered by hash. Empty input returns no rows.
    """

    def find_first_occurrences(segments: Words, shard: pa.RecordBatch) -> np.ndarray:
        segment_indices, positions = expand_ranges(
            segments.offsets[:-1], segments.window_counts(words)
        )
        # A document's segments hold disjoint sets of windows, so ordering the segments also orders the windows.
        segment_ranks = np.argsort(
            np.lexsort([shard[name].to_numpy() for name in reversed(ORIGIN_COLUMNS)])
        )
        positions = positions[np.argsort(segment_ranks[segment_indices], kind="stable")]
        sorted_keys = np.sort(
            rank_windows(segments.symbols(), words)[positions] << 32
            | np.arange(len(positions))
        )
        return positions[
            sorted_keys[find_run_boundaries(sorted_keys >> 32)[:-1]] & 0xFFFFFFFF
        ]

    operator_input = Documents(documents)
    result_schema = (
        f"n_words long, kept_text string, n_removed long, removed_spans {SPANS_TYPE}"
    )
    config = WindowDedupConfig(
        Words, words, unit_bytes=6, choose=find_first_occurrences, keeps_first=True
    )
    deduplicated_df = remove_duplicate_windows(
        operator_input, config, result_schema, max_bucket_bytes
    )
    return operator_input.result(
        deduplicated_df, "n_words", "n_removed", "removed_spans", "kept_text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), words=20
    )
    kept_words = F.array_join(F.array_remove(F.split("kept_text", SPACE), ""), " ")
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = rf"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
    FROM (SELECT doc_id, regexp_extract_all(text, '{WORD}') AS words FROM documents)
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words QUALIFY place <= total - 19
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id
"""
