"""Reports on call volume, dispositions and transfers across campaigns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import (
    TRANSFER,
    call_day,
    call_type_label,
    is_conversation,
    talk_seconds,
)
from ringledger.functions.times import HOUR, floor_time, add_seconds, seconds_between
from ringledger.operators.lookups import (
    flag_success,
    lookup_campaign,
    lookup_disposition,
    deduplicate_lookup,
)
from ringledger.operators.ordered import (
    SUM,
    Timeline,
    as_of_join,
    with_running_aggregate,
)
from ringledger.operators.relational import count_by, filter_not_null
from ringledger.operators.skew import detect_hot_keys
from ringledger.sources.tables import read_table, read_tables
from ringledger.storage.workspace import materialize


def compute_disposition_mix(
    calls: DataFrame, campaigns: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Compute each disposition's share of a campaign's calls, and the `lift` over its share of all calls."""
    counts = materialize(count_by(calls, ["campid", "dispoid"], "call_count"))
    total_calls = counts.agg(F.sum("call_count")).scalar()
    campaign_share = F.col("call_count") / F.sum("call_count").over(
        Window.partitionBy("campid")
    )
    overall_share = (
        F.sum("call_count").over(Window.partitionBy("dispoid")) / total_calls
    )
    shares = counts.withColumns(
        {"campaign_share": campaign_share, "lift": campaign_share / overall_share}
    )
    enriched = lookup_campaign(shares, deduplicate_lookup(campaigns), counts)
    enriched = lookup_disposition(enriched, deduplicate_lookup(dispositions), counts)
    label_columns = "campaign_name", "disposition_type", "disposition_name"
    return enriched.select(
        "campid", "dispoid", *label_columns, "call_count", "campaign_share", "lift"
    )


def roll_up_volume(calls: DataFrame) -> DataFrame:
    """Roll up calls, talk time and distinct phones by day, call type, campaign and DNIS.

    `depth` is the number of dimensions that a row is grouped by.
    """
    dimensions = ["call_day", "call_type", "campid", "dnis"]
    labelled_calls = calls.select(
        "*", call_day(), call_type_label(F.col("calltype")).alias("call_type")
    )
    totals = labelled_calls.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count("*").alias("call_count"),
        F.sum(talk_seconds()).alias("talk_seconds"),
        F.expr("count(DISTINCT nullif(phonenumber, '')) AS phone_count"),
    )
    return totals.select(
        "depth", *dimensions, "call_count", "talk_seconds", "phone_count"
    )


def find_peak_concurrency(calls: DataFrame) -> DataFrame:
    """Find the peak number of concurrent calls per clock hour and when it was first reached.

    Calls are split at hour boundaries, so the sweep-line sum is partitioned by hour instead of
    running over a single global window.
    """
    conversations = filter_not_null(calls, "callstartdate").filter(is_conversation())
    call_start = F.col("callstartdate")
    hour_start = F.col("hour_start")
    intervals = conversations.distinct().select(
        call_start,
        add_seconds(call_start, F.col("callduration")).alias("ends"),
        floor_time(call_start, HOUR).alias("first_hour"),
    )
    offsets = F.sequence(
        F.lit(0), seconds_between(F.col("first_hour"), F.col("ends")), F.lit(HOUR)
    )
    start_end_events = F.stack(
        F.lit(2), F.greatest(call_start, hour_start), F.lit(1), "ends", F.lit(-1)
    ).alias("instant", "change")
    deltas = (
        intervals.withColumn("offset", F.explode(offsets))
        .withColumn("hour_start", add_seconds(F.col("first_hour"), F.col("offset")))
        .filter("hour_start < ends")
        .select(hour_start, start_end_events)
        .filter(F.col("instant") < add_seconds(hour_start, HOUR))
        .groupBy("hour_start", "instant")
        .agg(F.sum("change").alias("change"))
    )
    hot_keys = detect_hot_keys(
        conversations.select(floor_time(call_start, HOUR).alias("hour_start")),
        ["hour_start"],
    )
    concurrency = with_running_aggregate(
        deltas,
        Timeline(["hour_start"], "instant", hot_keys),
        "level",
        SUM,
        F.col("change"),
    )
    peaks = concurrency.groupBy("hour_start").agg(
        F.min(F.struct(-F.col("level"), "instant", "level")).alias("peak")
    )
    return peaks.selectExpr(
        "hour_start", "peak.level AS peak_calls", "peak.instant AS peak_at"
    )


def count_transfers(calls: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Count total and successful transfers by source campaign (previous leg) and target campaign (transfer leg)."""
    legs = filter_not_null(calls, "accountcode", "callstartdate", "campid")
    transfer_legs = legs.filter(F.col("calltype") == TRANSFER)
    transfers = transfer_legs.distinct().selectExpr(
        "accountcode", "callstartdate", "campid AS to_campid", "dispoid"
    )
    source_legs = legs.selectExpr(
        "accountcode", "callstartdate AS started", "campid AS from_campid"
    )
    with_previous_leg = as_of_join(
        transfers,
        source_legs,
        ["accountcode"],
        "callstartdate",
        "started",
        strict=True,
        keys_from=[legs],
    )
    return (
        flag_success(
            filter_not_null(with_previous_leg, "started"), dispositions, transfer_legs
        )
        .groupBy("from_campid", "to_campid")
        .agg(
            F.count("*").alias("transfers"), F.count_if("succeeded").alias("successes")
        )
        .withColumn(
            "from_share",
            F.col("transfers")
            / F.sum("transfers").over(Window.partitionBy("from_campid")),
        )
    )


def flag_volume_anomalies(
    calls: DataFrame, threshold_ratio: float = 2, min_difference: int = 5
) -> DataFrame:
    """Flag surges and drops in each campaign's daily call count, including days when it had no calls.

    The baseline is the campaign's median count over the other dates that fall on the same weekday.
    """
    valid_calls = filter_not_null(calls, "campid", "callstartdate")
    daily_counts = materialize(
        count_by(valid_calls, ["campid", call_day()], "call_count")
    )
    observed_days = daily_counts.agg(F.collect_set("call_day")).scalar()
    date_spine = (
        daily_counts.select("campid")
        .distinct()
        .withColumn("days", observed_days)
        .select("campid", F.explode("days"))
    )
    filled_counts = (
        date_spine.toDF("campid", "call_day")
        .join(daily_counts, ["campid", "call_day"], "left")
        .fillna(0, "call_count")
    )

    # Each window partition holds one count per week, so the collected list stays small.
    weekday_window = Window.partitionBy("campid", F.weekday("call_day"))
    with_weekday_counts = filled_counts.withColumn(
        "alike", F.sort_array(F.collect_list("call_count").over(weekday_window))
    )
    other_counts = F.expr(
        "filter(alike, (other, index) -> index + 1 != array_position(alike, call_count))"
    )
    median = F.expr(
        "(get(others, int((size(others) - 1) div 2)) + get(others, int(size(others) div 2))) / 2"
    )
    count = F.col("call_count")
    baseline = F.col("baseline")
    anomaly_label = (
        F.when(
            (count > baseline * threshold_ratio) & (count - baseline >= min_difference),
            "surge",
        )
        .when(
            (count < baseline / threshold_ratio) & (baseline - count >= min_difference),
            "drop",
        )
        .otherwise("normal")
    )
    with_baseline = with_weekday_counts.withColumn("others", other_counts).withColumn(
        "baseline", median
    )
    return with_baseline.select(
        *daily_counts.columns, baseline, anomaly_label.alias("verdict")
    )


def campaign_disposition_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's disposition mix with that of the whole call centre."""
    return compute_disposition_mix(
        *read_tables(spark, data_dir, "calls", "campaigns", "dispositions")
    )


def call_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report call volume by day, call type, campaign and DNIS, with subtotals."""
    return roll_up_volume(read_table(spark, data_dir, "calls"))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent calls per hour, for line and recorder capacity planning."""
    return find_peak_concurrency(read_table(spark, data_dir, "calls"))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of total and successful transfers between campaigns."""
    return count_transfers(*read_tables(spark, data_dir, "calls", "dispositions"))


def campaign_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a campaign's volume surged or dropped, which may indicate incidents or missing data."""
    return flag_volume_anomalies(read_table(spark, data_dir, "calls"))
