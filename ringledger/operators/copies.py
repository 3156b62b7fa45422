"""Represent duplicate rows as a single row with a copy count.

A join that only duplicates rows can count the duplicates instead, so that each row is shuffled, sorted
and formatted once and only exploded at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.operators.skew import shuffle_partitions

COPIES_PER_CHUNK = 100

# Maximum copies per shard when a row's copies are redistributed across tasks.
COPIES_PER_SHARD = 10_000


def split_copies(df: DataFrame, spread: bool = False) -> DataFrame:
    """Split each row's `copies` count into chunks of at most `COPIES_PER_CHUNK`.

    `copies_before` counts the copies in the row's preceding chunks. `spread` first repartitions the copies
    across all tasks, to avoid skew when a single row accounts for a large part of the output.
    """
    chunks = df.withColumn("copies_before", F.lit(0))
    if spread:
        chunks = _split_into_chunks(chunks, COPIES_PER_SHARD).repartition(
            shuffle_partitions(df.sparkSession)
        )
    return _split_into_chunks(chunks, COPIES_PER_CHUNK)


def explode_copies(chunks: DataFrame, position: str | None = None) -> DataFrame:
    """Explode the chunks from `split_copies` into one row per copy. `position` names a 1-based copy index column."""
    copies = chunks.withColumn("_copy", F.expr("explode(sequence(1, copies))"))
    if position:
        copies = copies.withColumn(position, F.expr("copies_before + _copy"))
    return copies.drop("copies", "copies_before", "_copy")


def _split_into_chunks(df: DataFrame, size: int) -> DataFrame:
    chunks = df.withColumn(
        "_start",
        F.expr(f"explode(if(copies > 0, sequence(0L, copies - 1, {size}), NULL))"),
    )
    chunk_columns = {
        "copies": F.expr(f"int(least(copies - _start, {size}))"),
        "copies_before": F.expr("copies_before + _start"),
    }
    return chunks.withColumns(chunk_columns).drop("_start")
