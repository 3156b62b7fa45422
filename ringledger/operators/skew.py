"""Hot key detection and salted joins for skewed data.

One gateway number or placeholder can account for a third of all calls. Adaptive query execution
handles such skew only when both join inputs come directly from a shuffle, which is not the case when
one was aggregated on the join key. These joins therefore salt hot keys explicitly, according to each
key's frequency. Which keys are classified as hot affects only the plan, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.text import quoted_name
from ringledger.storage.workspace import materialize

# Session config for the row count at which a key is hot. When it is unset, a key is hot if it
# exceeds the size of an average shuffle partition and has at least `MIN_HOT_ROWS` rows.
HOT_ROWS_SETTING = "spark.ringledger.hotKeyRows"
MIN_HOT_ROWS = 25_000

# The number of keys larger than an average partition cannot exceed the partition count. A fixed threshold
# may yield more; up to this many extra keys are salted, and the rest join unsalted with the same result.
SPARE_HOT_KEYS = 4_096

# Size of the `bloom_prefilter` filter in 64-bit words. False positives stay rare up to about ten keys per word.
BLOOM_WORDS = 1 << 21

# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_PROBES_PER_HOT_KEY = 100

# Skip sampling for inputs below this many bytes times the row threshold (2 MB by default), as they fit in one task.
_BYTES_PER_ROW = 80

_SALT = "_salt"


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's number of salt buckets (1 unless hot), or None if no key is hot.

    Triggers a small job that counts a sample of the key columns, unless the input is small.
    Null is treated as a key. Each bucket holds at most about half the hot key threshold.
    """
    spark = df.sparkSession
    configured_threshold = spark.conf.get(HOT_ROWS_SETTING, None)
    min_rows = int(configured_threshold or MIN_HOT_ROWS)
    num_partitions = shuffle_partitions(spark)
    keys_df = df.select(*keys)
    if estimated_bytes(keys_df) < min_rows * _BYTES_PER_ROW:
        return None

    fraction = min(1.0, _PROBES_PER_HOT_KEY / min_rows)
    sampled_hashes = keys_df.sample(fraction, seed=0).select(
        F.xxhash64(*keys).alias("key")
    )
    counts = (
        sampled_hashes.rollup("key")
        .count()
        .filter(F.col("count") >= min_rows * fraction)
    )
    top_counts = dict(
        counts.orderBy(F.desc("count"), "key").take(1 + num_partitions + SPARE_HOT_KEYS)
    )
    sample_size = top_counts.pop(None, 0)
    threshold = max(
        min_rows * fraction, 0 if configured_threshold else sample_size / num_partitions
    )
    hashes_by_salts = defaultdict(list)
    for key, count in top_counts.items():
        if count >= threshold:
            hashes_by_salts[
                min(2 << math.ceil(math.log2(count / threshold)), 4 * num_partitions)
            ].append(str(key))
    if not hashes_by_salts:
        return None
    key_hash = f"xxhash64({', '.join(map(quoted_name, keys))})"
    cases = (
        f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {salts}"
        for salts, hashes in hashes_by_salts.items()
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-null predicate matching the hot keys found by `estimate_salt_counts`, or None if there are none."""
    salt_counts = estimate_salt_counts(df, keys)
    return None if salt_counts is None else salt_counts > 1


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with few rows per key.

    `how` is `inner`, `left`, `semi` or `anti`. A lookup within the broadcast threshold is left for
    Spark to broadcast. If `df` is expensive to compute, pass the source table of its join keys as
    `keys_from` to detect hot keys there instead.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    salt_counts = (
        None
        if fits_broadcast(lookup)
        else estimate_salt_counts(df if keys_from is None else keys_from, on)
    )
    return salted_join(
        df, lookup, on, how, left_salts=salt_counts, by_value=keys_from is not None
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may both have duplicate and hot keys."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(on))
    return salted_join(
        left,
        right,
        on,
        "inner",
        estimate_salt_counts(left, on),
        estimate_salt_counts(right, on),
        by_value=True,
    )


def with_join_salts(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt both inputs for a `many_to_many_join` written in SQL. The query must also join on `_salt`."""
    if (
        fits_broadcast(left)
        or fits_broadcast(right)
        or not same_key_types(left, right, on)
    ):
        return _salt_both_sides(left, right, None, None, by_value=True)
    return _salt_both_sides(
        left,
        right,
        estimate_salt_counts(left, on),
        estimate_salt_counts(right, on),
        by_value=True,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    left_salts: Column | None = None,
    right_salts: Column | None = None,
    by_value: bool = False,
) -> DataFrame:
    """Join by salting each hot key on its more skewed side and replicating the other side's rows for every salt.

    `right_salts` is valid only for inner joins, since each replica of a left row could go unmatched.

    Salts are deterministic so that they are stable across retries. They derive from the partition ID,
    which suits evenly sized scan partitions and reads no columns. `by_value` also hashes the whole row,
    for inputs that have fanned out in a join or are about to.
    """
    if (left_salts is None and right_salts is None) or not same_key_types(
        left, right, on
    ):
        return left.join(right, list(on), how)
    salted_left, salted_right = _salt_both_sides(
        left, right, left_salts, right_salts, by_value
    )
    return salted_left.join(salted_right, [*on, _SALT], how).drop(_SALT)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter `df` to the keys in `keys_df` without shuffling it. A few false positives may remain.

    Broadcasts a Bloom filter of at most `BLOOM_WORDS` words, regardless of the number of keys.
    """
    if not same_key_types(df, keys_df, on):
        return df
    key_hash = f"xxhash64({', '.join(map(quoted_name, on))})"
    word_index = F.expr(f"pmod({key_hash}, {BLOOM_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def materialise_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is small enough to broadcast, to avoid recomputing it after hot key detection."""
    return df if fits_broadcast(df) else materialize(df)


def same_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the key types match on both sides. Equal values of different types hash differently."""
    return all(left.schema[key].dataType == right.schema[key].dataType for key in keys)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`, so that a join will not shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`. Unknown sizes are reported as very large."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _salt_both_sides(
    left: DataFrame,
    right: DataFrame,
    left_salts: Column | None,
    right_salts: Column | None,
    by_value: bool,
) -> tuple[DataFrame, DataFrame]:
    seed = F.hash("*", F.spark_partition_id()) if by_value else F.spark_partition_id()
    if left_salts is not None and right_salts is not None:
        left_is_more_skewed = left_salts >= right_salts
        left_salts = F.when(left_is_more_skewed, left_salts).otherwise(1)
        right_salts = F.when(left_is_more_skewed, 1).otherwise(right_salts)
    return _with_salt(left, seed, left_salts, right_salts), _with_salt(
        right, seed, right_salts, left_salts
    )


def _with_salt(
    df: DataFrame, seed: Column, num_salts: Column | None, num_replicas: Column | None
) -> DataFrame:
    salt = F.lit(0) if num_salts is None else F.pmod(seed, num_salts)
    salted = df.withColumn(_SALT, salt)
    if num_replicas is None:
        return salted
    return salted.withColumn(
        _SALT, F.explode(F.sequence(_SALT, F.col(_SALT) + num_replicas - 1))
    )
