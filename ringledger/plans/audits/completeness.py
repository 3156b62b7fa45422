"""Completeness audits for manifest exclusions and recording coverage, outages and lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.functions.calls import call_day, is_connected, is_inbound_or_outbound
from ringledger.functions.text import base_name
from ringledger.functions.times import to_calendar_date, seconds_between
from ringledger.operators.matching import ACCOUNT_DAY_KEY, flag_matches, with_report_day
from ringledger.operators.ordered import (
    MIN,
    Timeline,
    as_of_join,
    preceding_window,
    with_running_aggregate,
    trailing_days_window,
)
from ringledger.operators.relational import filter_not_null, sum_columns
from ringledger.operators.skew import detect_hot_keys, lookup_join
from ringledger.sources.tables import read_tables


def build_exclusion_funnel(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Count each day's calls by their first manifest exclusion `reason`, or as `listed` if included."""
    exclusion_reason = (
        F.when(F.isnull("callstartdate"), "no_start")
        .when(~is_inbound_or_outbound().eqNullSafe(True), "other_type")
        .when(F.isnull("accountcode"), "no_accountcode")
    )
    classified = calls.select(
        "accountcode",
        call_day(),
        exclusion_reason.alias("reason"),
        F.lit(1).alias("call_count"),
    )
    recording_days = filter_not_null(recordings, "accountcode").select(
        "accountcode",
        to_calendar_date("eventdate").alias("call_day"),
        F.lit(True).alias("recorded"),
    )
    # Aggregate to one row per account code and day, so each window partition is bounded by the number of days.
    account_days = (
        classified.filter(F.isnull("reason"))
        .unionByName(recording_days, allowMissingColumns=True)
        .groupBy("accountcode", "call_day")
        .agg(*sum_columns("call_count"), F.bool_or("recorded").alias("recorded"))
    )
    recorded_any_day = F.bool_or("recorded").over(Window.partitionBy("accountcode"))
    reason = (
        F.when(F.col("recorded"), "listed")
        .when(recorded_any_day, "not_same_day")
        .otherwise("never_recorded")
    )
    eligible = account_days.select(
        "call_day", reason.alias("reason"), "call_count"
    ).filter("call_count > 0")
    excluded = filter_not_null(classified, "reason").drop("accountcode")
    return (
        eligible.unionByName(excluded)
        .groupBy("call_day", "reason")
        .agg(*sum_columns("call_count"))
    )


def find_orphans(recordings: DataFrame, calls: DataFrame) -> DataFrame:
    """Find recordings with no same-day call, adding the `reason` and the `nearest_start` for their account code.

    An orphan has no same-day call, so the nearest is the last call of an earlier day or the first of a
    later one. This needs only one row per account code and day, regardless of call volume.
    """
    dated_recordings = with_report_day(recordings, "eventdate")
    call_starts = filter_not_null(calls, "accountcode").select(
        "accountcode",
        to_calendar_date("callstartdate").alias("report_day"),
        "callstartdate",
        F.lit(True).alias("called"),
    )
    account_days = (
        call_starts.unionByName(
            dated_recordings.select(*ACCOUNT_DAY_KEY), allowMissingColumns=True
        )
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.min("callstartdate").alias("first"),
            F.max("callstartdate").alias("last"),
            F.bool_or("called").alias("called"),
        )
    )
    days_without_calls = account_days.withColumns(
        {
            "known": F.bool_or("called").over(Window.partitionBy("accountcode")),
            "before": F.max("last").over(
                preceding_window(["accountcode"], ["report_day"])
            ),
            "after": F.min("first").over(
                preceding_window(["accountcode"], [F.desc("report_day")])
            ),
        }
    ).filter(F.isnull("called"))
    unmatched = lookup_join(
        dated_recordings, days_without_calls, ACCOUNT_DAY_KEY, "inner"
    ).select(
        *recordings.columns,
        F.when(F.col("known"), "not_same_day")
        .otherwise("unknown_account")
        .alias("reason"),
        F.expr(
            "if(before IS NULL OR after - eventdate < eventdate - before, after, before) AS nearest_start"
        ),
    )
    incomplete = recordings.filter(
        "accountcode IS NULL OR eventdate IS NULL"
    ).withColumn(
        "reason",
        F.when(F.isnull("accountcode"), "no_accountcode").otherwise("no_eventdate"),
    )
    return unmatched.unionByName(incomplete, allowMissingColumns=True)


def measure_coverage(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Compute the daily and rolling 7-day share of connected calls with an audio file, per campaign."""
    connected = filter_not_null(calls, "callstartdate").filter(is_connected())
    audio_files = recordings.filter(base_name(F.col("recfilename")) != "")
    daily_counts = (
        flag_matches(
            connected.select("campid", call_day(), "accountcode"),
            audio_files,
            ["accountcode"],
            "recorded",
        )
        .groupBy("campid", "call_day")
        .agg(
            F.count("*").alias("connected_calls"),
            F.count_if("recorded").alias("recorded_calls"),
        )
    )
    window_7d = trailing_days_window(["campid"], "call_day", 7)
    return daily_counts.withColumns(
        {
            "coverage": F.col("recorded_calls") / F.col("connected_calls"),
            "coverage_7d": F.sum("recorded_calls").over(window_7d)
            / F.sum("connected_calls").over(window_7d),
        }
    )


def find_outages(
    calls: DataFrame, recordings: DataFrame, min_unrecorded_starts: int = 3
) -> DataFrame:
    """Find runs of consecutive connected calls with no recording, per campaign.

    All unrecorded starts in a run share the same next recorded start, which serves as the grouping key.
    """
    columns = "campid", "accountcode", "callstartdate"
    connected = filter_not_null(calls.filter(is_connected()), *columns).select(*columns)
    starts = (
        flag_matches(connected, recordings, ["accountcode"], "recorded")
        .groupBy("campid", "callstartdate")
        .agg(F.bool_or("recorded").alias("recorded"))
    )
    timeline = Timeline(
        ["campid"],
        "callstartdate",
        detect_hot_keys(connected, ["campid"]),
        latest_first=True,
    )
    return (
        with_running_aggregate(
            starts,
            timeline,
            "recovered_at",
            MIN,
            F.when(F.col("recorded"), F.col("callstartdate")),
        )
        .filter("NOT recorded")
        .groupBy("campid", "recovered_at")
        .agg(
            F.min("callstartdate").alias("first_start"),
            F.max("callstartdate").alias("last_start"),
            F.count("*").alias("silent_starts"),
        )
        .filter(F.col("silent_starts") >= min_unrecorded_starts)
        .select("campid", "first_start", "last_start", "silent_starts", "recovered_at")
    )


def measure_lags(
    recordings: DataFrame, calls: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact daily percentiles of the lag in seconds between a call's start and its recording being logged.

    Uses a histogram of whole seconds, whose size depends on the time range rather than the row count.
    """
    log_times = recordings.select("accountcode", "eventdate")
    call_starts = calls.select("accountcode", "callstartdate")
    matched = filter_not_null(
        as_of_join(
            log_times, call_starts, ["accountcode"], "eventdate", "callstartdate"
        ),
        "callstartdate",
    )
    lag_seconds = seconds_between(F.col("callstartdate"), F.col("eventdate"))
    histogram = matched.groupBy(call_day(), lag_seconds.alias("lag")).agg(
        F.count("*").alias("recording_count"),
        F.count_if(
            to_calendar_date("eventdate") > to_calendar_date("callstartdate")
        ).alias("after_midnight"),
    )
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("recording_count").over(
                preceding_window(["call_day"], ["lag"])
            ),
            "total": F.sum("recording_count").over(Window.partitionBy("call_day")),
        }
    )
    return cumulative_histogram.groupBy("call_day").agg(
        *sum_columns("recording_count"),
        *(
            F.expr(
                f"min(lag) FILTER (WHERE 100 * so_far >= {p} * total) AS p{p}_seconds"
            )
            for p in percentiles
        ),
        F.max("lag").alias("max_seconds"),
        *sum_columns("after_midnight"),
    )


def manifest_exclusion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of calls included in the inbound and outbound manifest or excluded, by reason."""
    return build_exclusion_funnel(*read_tables(spark, data_dir, "calls", "recordings"))


def orphan_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recordings that no manifest can include, with the reason and the nearest call."""
    return find_orphans(*read_tables(spark, data_dir, "recordings", "calls"))


def recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of connected calls that were recorded, per campaign and day."""
    return measure_coverage(*read_tables(spark, data_dir, "calls", "recordings"))


def recorder_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of three or more consecutive unrecorded call starts per campaign."""
    return find_outages(*read_tables(spark, data_dir, "calls", "recordings"))


def recording_lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long recordings take to be logged, to determine when a day is safe to export."""
    return measure_lags(*read_tables(spark, data_dir, "recordings", "calls"))
