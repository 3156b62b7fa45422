"""Remove all occurrences of long duplicate byte strings using suffix arrays.

A single corpus-wide suffix array cannot be built in parallel tasks, and sharding by document
would miss duplicates across shards. The data is therefore partitioned by content, so all occurrences of a
string reach the same shard (see `minimisers`). Each shard's suffix and longest common prefix (LCP) arrays are
built by external induced sorting (see `induced_sort`). Adjacent suffixes with a long enough common prefix are
duplicates (Lee et al., "Deduplicating training data makes language models better", 2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.arrays import ranges_to_mask
from ringledger.llm.induced_sort import (
    MEMORY_BYTES,
    filter_suffix_blocks,
    iter_sorted_suffixes,
)
from ringledger.llm.minimisers import (
    MAX_BUCKET_BYTES,
    WindowDedupConfig,
    remove_duplicate_windows,
)
from ringledger.llm.tables import Documents, read_table
from ringledger.llm.texts import SPANS_TYPE, Bytes


def remove_repeated_bytes(
    documents: DataFrame,
    length: int = 200,
    memory_bytes: int = MEMORY_BYTES,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within one document. Substrings never
    span documents. Duplicates are detected on the original input, before any removal. Adds `n_bytes`,
    `n_removed`, the maximal `removed_spans` (zero-based byte offsets, end exclusive) and `kept_bytes`, which
    is binary because a removal may split a multi-byte character. `memory_bytes` is the spill threshold for
    each of the sorter's queues and arrays.

    Null text is treated as empty, and text shorter than `length` is unchanged. Duplicate rows match each
    other, so the text is removed from all of them. IDs may be null or non-unique. Empty input returns no rows.
    """

    def find_unique_windows(segments: Bytes, shard: pa.RecordBatch) -> np.ndarray:
        data = segments.texts.data
        starts = segments.offsets[:-1]
        ends = starts + segments.window_counts(length)
        occurs_once = shard["occurrences"].to_numpy() == 1
        is_window_start = ranges_to_mask(len(data), starts, ends)
        is_unique = ranges_to_mask(len(data), starts[occurs_once], ends[occurs_once])
        suffixes = iter_sorted_suffixes(data, length, memory_bytes)
        adjacent_positions = [0]
        for positions, lcps in filter_suffix_blocks(
            (positions, lcps, is_window_start[positions])
            for positions, lcps in suffixes
        ):
            adjacent_positions = np.append(adjacent_positions[-1], positions)
            match_indices = np.flatnonzero(lcps == length)
            is_unique[adjacent_positions[match_indices]] = is_unique[
                adjacent_positions[match_indices + 1]
            ] = False
        return np.flatnonzero(is_unique)

    operator_input = Documents(documents)
    result_schema = (
        f"n_bytes long, kept_bytes binary, n_removed long, removed_spans {SPANS_TYPE}"
    )
    config = WindowDedupConfig(
        Bytes, length, unit_bytes=1, choose=find_unique_windows, keeps_first=False
    )
    deduplicated_df = remove_duplicate_windows(
        operator_input, config, result_schema, max_bucket_bytes
    )
    return operator_input.result(
        deduplicated_df, "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return each document's removed byte count and a hash of the rest."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), length=200
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
