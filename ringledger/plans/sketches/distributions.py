"""Duration percentiles and heavy hitters, computed from fixed-size summaries to avoid shuffling every call."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import is_connected, is_inbound_or_outbound
from ringledger.operators.ordered import preceding_window
from ringledger.operators.relational import count_by, filter_not_null
from ringledger.sources.tables import read_table
from ringledger.storage.workspace import materialize

# The heavy-hitter threshold is this many times the call count of an average hash bucket.
BUCKETS_PER_HEAVY_HITTER = 16


def estimate_duration_percentiles(
    calls: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute duration percentiles of answered calls per campaign and direction.

    Durations are whole seconds, so each group reduces to a histogram that does not grow with call
    volume and gives exact percentiles.
    """
    group_keys = ["campid", "calltype"]
    histogram = count_by(
        calls.filter(is_inbound_or_outbound() & is_connected()),
        [*group_keys, "callduration"],
        "calls",
    )
    cumulative_calls = F.sum("calls").over(
        preceding_window(group_keys, ["callduration"])
    )
    total_calls = F.sum("calls").over(Window.partitionBy(*group_keys))
    percentile_exprs = (
        F.expr(
            f"min(if(100 * so_far >= {p} * total, callduration, NULL)) AS p{p}_seconds"
        )
        for p in percentiles
    )
    cumulative_histogram = histogram.withColumns(
        {"so_far": cumulative_calls, "total": total_calls}
    )
    return cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("calls").alias("call_count"), *percentile_exprs
    )


def find_heavy_hitters(calls: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find phones that account for at least `min_share` of the calls with a phone number, rounded down.

    Calls are first counted in a fixed number of hash buckets. A heavy hitter's bucket always meets the
    threshold, and at most `2 / min_share` buckets can, so those are broadcast. A second scan counts only
    the phones in those buckets, so the long tail is never shuffled.
    """
    bucket = F.pmod(
        F.xxhash64("phonenumber"), round(BUCKETS_PER_HEAVY_HITTER / min_share)
    )
    phones = filter_not_null(calls, "phonenumber").select(
        "phonenumber", bucket.alias("bucket")
    )
    bucket_counts = materialize(count_by(phones, ["bucket"], "estimated_calls"))
    meets_threshold = (
        F.col("estimated_calls")
        >= bucket_counts.agg(F.floor(F.sum("estimated_calls") * min_share)).scalar()
    )
    candidates = phones.join(
        F.broadcast(bucket_counts.filter(meets_threshold)), "bucket", "semi"
    )
    return count_by(candidates, ["phonenumber"], "estimated_calls").filter(
        meets_threshold
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail call durations per campaign and direction."""
    return estimate_duration_percentiles(read_table(spark, data_dir, "calls"))


def approx_heavy_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gateway and placeholder numbers that dominate traffic and would distort joins on phone number."""
    return find_heavy_hitters(read_table(spark, data_dir, "calls"))
