"""Streaming call activity aggregates: traffic per campaign and contact sessions per phone number."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ringledger.functions.calls import (
    has_phone_and_start_time,
    is_inbound,
    is_missed,
    talk_seconds,
)
from ringledger.functions.times import (
    MINUTE,
    to_calendar_date,
    neighbouring_days,
    add_seconds,
)
from ringledger.operators.ordered import merge_spans
from ringledger.operators.relational import (
    collect_distinct_dates,
    filter_not_null,
    sum_columns,
)
from ringledger.operators.skew import lookup_join
from ringledger.schemas import BIGINT, CALLS, TEXT, TIME, schema_of
from ringledger.sources.streams import stream_table
from ringledger.storage.tables import DayPartitionedTable, KeyedTable
from ringledger.storage.workspace import create_scratch_folder
from ringledger.streaming.runner import start_job

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"
SESSION_GAP_SECONDS = 30 * MINUTE

TRAFFIC_SCHEMA = schema_of(
    campid=BIGINT,
    window_start=TIME,
    call_count=BIGINT,
    missed_calls=BIGINT,
    talk_seconds=BIGINT,
)
SESSIONS_SCHEMA = schema_of(
    phonenumber=TEXT,
    first_start=TIME,
    last_start=TIME,
    call_count=BIGINT,
    inbound_calls=BIGINT,
    talk_seconds=BIGINT,
)


def traffic_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of window totals that `start_traffic_board` maintains in `folder`."""
    return KeyedTable(
        spark,
        f"{folder}/traffic",
        TRAFFIC_SCHEMA,
        ["campid", "window_start"],
        "window_start",
    )


def session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table that `start_contact_sessions` maintains in `folder`, partitioned by session end date."""
    return KeyedTable(
        spark,
        f"{folder}/sessions",
        SESSIONS_SCHEMA,
        ["phonenumber", "last_start"],
        "last_start",
    )


def start_traffic_board(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain campaign totals over one-hour sliding windows. Duplicate calls are dropped however late they arrive."""
    seen_calls = DayPartitionedTable(
        calls.sparkSession, f"{folder}/seen", CALLS, "callstartdate"
    )
    traffic = traffic_table(calls.sparkSession, folder)

    def process_batch(batch: DataFrame, label: str) -> None:
        seen_calls.tidy(label)
        traffic.tidy(label)
        seen_calls.append(_deduplicate_batch(seen_calls, batch), label)
        increments = seen_calls.read_load(label).select(
            "campid",
            F.window("callstartdate", WINDOW_LENGTH, WINDOW_STEP)["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("call_count"),
            is_missed().eqNullSafe(True).cast("int").alias("missed_calls"),
            talk_seconds().alias("talk_seconds"),
            F.lit(True).alias("changed"),
        )
        # Calls just after midnight also fall in windows that started the previous day.
        stored = traffic.read(
            neighbouring_days(seen_calls.days(label), before=1, after=0),
            increments.select("window_start"),
        )
        windows = increments.unionByName(stored, allowMissingColumns=True).groupBy(
            "campid", "window_start"
        )
        totals = windows.agg(
            *sum_columns("call_count", "missed_calls", "talk_seconds"),
            F.bool_or("changed").alias("changed"),
        )
        traffic.upsert(totals.filter("changed"), label)

    return start_job(
        filter_not_null(calls, "callstartdate").select(*CALLS.names),
        folder,
        process_batch,
        every,
    )


def start_contact_sessions(
    calls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize calls by phone number, allowing at most 30 minutes between consecutive start times.

    Each new call becomes a single-call session and is merged with stored sessions within the session gap.
    A late call can therefore merge two existing sessions, and raw calls do not need to be stored.
    """
    sessions = session_table(calls.sparkSession, folder)
    metric_columns = ["call_count", "inbound_calls", "talk_seconds"]

    def process_batch(batch: DataFrame, label: str) -> None:
        sessions.tidy(label)
        mergeable_sessions = _find_mergeable_sessions(sessions, batch)
        spans = batch.unionByName(mergeable_sessions)
        merged = merge_spans(
            spans,
            ["phonenumber"],
            "first_start",
            "last_start",
            SESSION_GAP_SECONDS,
            metric_columns,
        )
        sessions.upsert(merged, label, replacing=mergeable_sessions)

    single_call_sessions = calls.filter(has_phone_and_start_time()).select(
        "phonenumber",
        F.col("callstartdate").alias("first_start"),
        F.col("callstartdate").alias("last_start"),
        F.lit(1).alias("call_count"),
        is_inbound().eqNullSafe(True).cast("int").alias("inbound_calls"),
        talk_seconds().alias("talk_seconds"),
    )
    return start_job(single_call_sessions, folder, process_batch, every)


def stream_campaign_traffic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available calls and return each campaign's totals over one-hour sliding windows."""
    folder = folder or create_scratch_folder(spark, "stream")
    start_traffic_board(
        stream_table(spark, data_dir, "calls"), folder
    ).awaitTermination()
    return traffic_table(spark, folder).read()


def stream_contact_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available calls and return the contact sessions per phone number, including open sessions."""
    folder = folder or create_scratch_folder(spark, "stream")
    start_contact_sessions(
        stream_table(spark, data_dir, "calls"), folder
    ).awaitTermination()
    return session_table(spark, folder).read()


def _deduplicate_batch(seen_calls: DayPartitionedTable, batch: DataFrame) -> DataFrame:
    """Return the batch's distinct new calls, comparing only against stored calls with the same start times."""
    if not seen_calls.days():
        return batch.distinct()
    start_times = batch.select("callstartdate").distinct()
    stored_calls = seen_calls.read(
        collect_distinct_dates(batch, "callstartdate"), start_times
    )
    return batch.subtract(
        lookup_join(stored_calls, start_times, ["callstartdate"], "semi").select(
            *batch.columns
        )
    )


def _find_mergeable_sessions(sessions: KeyedTable, batch: DataFrame) -> DataFrame:
    """Return stored sessions that overlap their phone number's time range in the batch, padded by the session gap."""
    stored_days = sessions.days()
    lower_bound = add_seconds(F.min("first_start"), -SESSION_GAP_SECONDS)
    min_epoch_day = (
        batch.agg(F.unix_date(to_calendar_date(lower_bound))).first()[0]
        if stored_days
        else None
    )
    if min_epoch_day is None:
        return sessions.read(days=[])
    upper_bound = add_seconds(F.max("last_start"), SESSION_GAP_SECONDS)
    bounds = batch.groupBy("phonenumber").agg(
        lower_bound.alias("since"), upper_bound.alias("till")
    )
    days = {
        day for day in stored_days if (day - date(1970, 1, 1)).days >= min_epoch_day
    }
    recent = sessions.read(days, batch.select("phonenumber"))
    overlapping = lookup_join(recent, bounds, ["phonenumber"], "inner").filter(
        "last_start >= since AND first_start <= till"
    )
    return overlapping.select(*SESSIONS_SCHEMA.names)
