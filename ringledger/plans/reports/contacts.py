"""Customer contact reports based on each phone's call history.

A shared gateway number can account for a large share of all calls, so every time-ordered operation
per phone uses the skew-aware operators that split hot keys.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import (
    call_day,
    has_phone_and_start_time,
    is_inbound,
    is_missed,
    is_outbound,
)
from ringledger.functions.text import has_text
from ringledger.functions.times import HOUR, add_seconds, seconds_between
from ringledger.operators.copies import explode_copies, split_copies
from ringledger.operators.lookups import flag_success
from ringledger.operators.ordered import (
    MAX,
    SUM,
    Timeline,
    as_of_join,
    preceding_window,
    with_running_aggregate,
)
from ringledger.operators.relational import count_by, filter_not_null, sum_columns
from ringledger.operators.skew import detect_hot_keys
from ringledger.sources.tables import read_table, read_tables

_PHONE_KEY = ["phonenumber"]


def profile_languages(phone_history: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the most frequent language desk for each inbound caller found in `phone_history`."""
    valid_history = phone_history.filter(has_text("t1"))
    language_counts = count_by(
        valid_history, [F.col("t1").alias("phonenumber"), "src"], "history_rows"
    )
    profiles = language_counts.groupBy("phonenumber").agg(
        *sum_columns("history_rows"),
        F.count("*").cast("int").alias("language_count"),
        F.min(F.struct(-F.col("history_rows"), "src"))["src"].alias("main_src"),
        (F.max("history_rows") / F.sum("history_rows")).alias("main_share"),
    )
    return profiles.join(
        count_by(calls.filter(is_inbound()), _PHONE_KEY, "inbound_calls"), _PHONE_KEY
    )


def measure_repeat_calls(calls: DataFrame, within_hours: int = 72) -> DataFrame:
    """Compute the share of inbound contacts whose phone called again within `within_hours`, per campaign and day."""
    inbound = calls.filter(is_inbound() & has_phone_and_start_time()).select(
        "phonenumber", "callstartdate", "campid"
    )
    next_calls = inbound.selectExpr("phonenumber", "callstartdate AS next_start")
    contacts = as_of_join(
        inbound,
        next_calls,
        _PHONE_KEY,
        "callstartdate",
        "next_start",
        forward=True,
        strict=True,
    ).distinct()
    has_repeat_call = F.col("next_start") <= add_seconds(
        F.col("callstartdate"), within_hours * HOUR
    )
    return (
        contacts.groupBy("campid", call_day())
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(has_repeat_call).alias("repeated_contacts"),
        )
        .withColumn("repeat_rate", F.col("repeated_contacts") / F.col("contacts"))
    )


def find_callbacks(calls: DataFrame, within_hours: int = 24) -> DataFrame:
    """Match each missed inbound call to the first outbound call to that phone within `within_hours`, if any."""
    contacts = calls.filter(has_phone_and_start_time())
    missed = contacts.filter(is_missed()).selectExpr(
        "phonenumber", "callstartdate AS missed_at"
    )
    dials = contacts.filter(is_outbound()).select(
        "phonenumber", "callstartdate", "agentid"
    )
    joined = as_of_join(
        missed,
        dials,
        _PHONE_KEY,
        "missed_at",
        "callstartdate",
        forward=True,
        strict=True,
    ).distinct()
    missed_at = F.col("missed_at")
    dialled_at = F.col("callstartdate")
    is_callback = dialled_at <= add_seconds(missed_at, within_hours * HOUR)
    return joined.select(
        "phonenumber",
        "missed_at",
        F.when(is_callback, dialled_at).alias("callback_at"),
        F.when(is_callback, seconds_between(missed_at, dialled_at)).alias(
            "wait_seconds"
        ),
        F.when(is_callback, F.col("agentid")).alias("callback_agentid"),
    )


def measure_attempts(calls: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Count phones dialled and successes per campaign and attempt number, up to each phone's first success.

    Each phone is reduced to the length of its attempt sequence. A campaign has few distinct lengths, so
    running totals are computed over that histogram, which is then exploded to one row per attempt number.
    """
    partition_keys = ["campid", "phonenumber"]
    dials = filter_not_null(calls, "campid").filter(
        is_outbound() & has_phone_and_start_time()
    )
    dials = dials.select(*partition_keys, "callstartdate", "dispoid")
    attempts = flag_success(dials, dispositions).groupBy(
        *partition_keys, "callstartdate"
    )
    attempts = attempts.agg(F.bool_or("succeeded").alias("succeeded"))
    timeline = Timeline(
        partition_keys, "callstartdate", detect_hot_keys(dials, partition_keys)
    )
    length_histogram = (
        with_running_aggregate(
            attempts, timeline, "won_before", MAX, F.col("succeeded"), inclusive=False
        )
        .filter("won_before IS NOT TRUE")
        .groupBy(*partition_keys)
        .agg(F.count("*").alias("length"), F.bool_or("succeeded").alias("won"))
        .groupBy("campid", "length")
        .agg(F.count("*").alias("ended"), F.count_if("won").alias("won"))
    )
    shorter_lengths_window = preceding_window(["campid"], ["length"], inclusive=False)
    running_totals = length_histogram.withColumns(
        {
            "phones": F.sum("ended").over(Window.partitionBy("campid")),
            "last_length": F.max("length").over(shorter_lengths_window),
            "ended_before": F.sum("ended").over(shorter_lengths_window),
            "won_before": F.sum("won").over(shorter_lengths_window),
        }
    ).fillna(0)
    attempt_ranges = split_copies(
        running_totals.withColumn("copies", F.expr("length - last_length")),
        spread=timeline.hot is not None,
    )
    return (
        explode_copies(attempt_ranges, position="step")
        .withColumns(
            {
                "attempt_no": F.expr("last_length + step"),
                "phones_tried": F.expr("phones - ended_before"),
            }
        )
        .withColumn("phones_won", F.expr("if(attempt_no = length, won, 0)"))
        .selectExpr(
            "campid",
            "attempt_no",
            "phones_tried",
            "phones_won",
            "phones_won / phones_tried AS success_rate",
            "(won_before + phones_won) / phones AS cumulative_rate",
        )
    )


def find_breaches(
    calls: DataFrame, max_dials: int = 3, within_hours: int = 24
) -> DataFrame:
    """Count dials that exceed `max_dials` in a rolling window of `within_hours`, per phone and day.

    Each dial emits +1 when it starts and -1 when it leaves the window. Unlike a sliding window frame,
    a running sum of these deltas costs the same regardless of how many dials are in range.
    """
    outbound = calls.filter(is_outbound() & has_phone_and_start_time()).select(
        "phonenumber", "callstartdate"
    )
    expiry = add_seconds(F.col("callstartdate"), within_hours * HOUR)
    deltas = outbound.distinct().select(
        "phonenumber",
        F.stack(F.lit(2), "callstartdate", F.lit(1), expiry, F.lit(-1)).alias(
            "callstartdate", "change"
        ),
    )
    timeline = Timeline(
        _PHONE_KEY,
        "callstartdate",
        detect_hot_keys(outbound, _PHONE_KEY),
        ties=["change"],
    )
    return (
        with_running_aggregate(deltas, timeline, "load", SUM, F.col("change"))
        .filter((F.col("change") == 1) & (F.col("load") > max_dials))
        .groupBy("phonenumber", call_day())
        .agg(
            F.count("*").alias("breaching_dials"),
            F.max("load").alias("peak_load"),
            F.min("callstartdate").alias("first_breach"),
        )
    )


def caller_language_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each known caller's most frequent language desk, for call routing."""
    return profile_languages(*read_tables(spark, data_dir, "phone_history", "calls"))


def repeat_call_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often inbound callers call again within three days, as a measure of first-call resolution."""
    return measure_repeat_calls(read_table(spark, data_dir, "calls"))


def missed_call_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the callback, if any, and the wait time for each missed call."""
    return find_callbacks(read_table(spark, data_dir, "calls"))


def dial_attempts_to_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outbound success rates by campaign and attempt number."""
    return measure_attempts(*read_tables(spark, data_dir, "calls", "dispositions"))


def contact_frequency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phones dialled more than three times in any 24-hour window, across campaigns."""
    return find_breaches(read_table(spark, data_dir, "calls"))
