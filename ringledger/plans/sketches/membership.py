"""Approximate membership test for new and known callers that avoids scanning the growing phone history tables.

Uses a split-block Bloom filter stored as a table with one row per block. Each phone hashes to one block
and sets one bit in each of its words. The filter is built with an aggregation and probed with a join,
so it does not need to fit in a single machine's memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators.relational import count_by, filter_not_null
from ringledger.sources.tables import read_tables
from ringledger.storage.tables import publish_table
from ringledger.storage.workspace import create_scratch_folder

# Eight 64-bit words for 32 phones is two bytes per phone, with a false positive rate of about 0.1%.
WORDS_PER_BLOCK = 8
PHONES_PER_BLOCK = 32


def build_bloom_filter(phone_history: DataFrame) -> DataFrame:
    """Build a Bloom filter of the phones in `phone_history`, sized by their approximate distinct count."""
    phones = filter_not_null(phone_history, "t1").selectExpr("t1 AS phonenumber")
    num_blocks = (
        phones.agg(F.approx_count_distinct("phonenumber")).first()[0]
        // PHONES_PER_BLOCK
        + 1
    )
    word_exprs = [
        F.expr(f"bit_or({_bit_mask_expr(i)}) AS word{i}")
        for i in range(WORDS_PER_BLOCK)
    ]
    return (
        phones.groupBy(_block_index(num_blocks))
        .agg(*word_exprs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(calls: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each phone's call count and a `maybe_known` flag, which allows false positives but no false negatives."""
    first_block = bloom_filter.select("blocks").first()
    callers = count_by(
        filter_not_null(calls, "phonenumber"), ["phonenumber"], "call_count"
    )
    with_blocks = callers.select(
        "*", _block_index(first_block.blocks if first_block else 1)
    ).join(bloom_filter, "block", "left")
    all_bits_set = " AND ".join(
        f"word{i} & {_bit_mask_expr(i)} != 0" for i in range(WORDS_PER_BLOCK)
    )
    return with_blocks.selectExpr(
        *callers.columns, f"({all_bits_set}) IS TRUE AS maybe_known"
    )


def approx_history_membership(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Publish a Bloom filter of the phone history and probe it for every caller."""
    calls, phone_history = read_tables(spark, data_dir, "calls", "phone_history")
    bloom_filter = publish_table(
        build_bloom_filter(phone_history),
        path or f"{create_scratch_folder(spark, 'history')}/summary",
    )
    return probe_bloom_filter(calls, bloom_filter)


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("phonenumber"), num_blocks).alias("block")


def _bit_mask_expr(word_index: int) -> str:
    return f"shiftleft(1L, int(xxhash64(phonenumber, {word_index}) & 63))"
