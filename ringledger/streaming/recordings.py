"""Join the call and recording streams to produce the live manifest and alerts for unrecorded calls."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from ringledger.functions.calls import is_connected
from ringledger.functions.times import (
    HOUR,
    neighbouring_days,
    add_seconds,
    timestamp_ntz_literal,
)
from ringledger.operators.lookups import count_history_by_phone
from ringledger.operators.matching import MatchResult, with_report_day
from ringledger.operators.ordered import as_of_join
from ringledger.operators.relational import union_tables
from ringledger.plans.defaults import VENDOR
from ringledger.plans.exports.manifests import SAME_DAY, join_recordings_to_calls
from ringledger.schemas import CALLS, RECORDINGS, TEXT, TIME, schema_of
from ringledger.sources.streams import stream_table
from ringledger.sources.tables import ParquetSource, Reading, Source
from ringledger.storage.files import Location, literal_path
from ringledger.storage.tables import (
    DayPartitionedTable,
    KeyedTable,
    append_day_partitions,
)
from ringledger.storage.workspace import materialize, create_scratch_folder
from ringledger.streaming.runner import start_job

RECORDING_DEADLINE_SECONDS = 2 * HOUR

LIVE_MANIFEST_SCHEMA = schema_of(
    **dict.fromkeys(SAME_DAY.layout.columns, TEXT), report_day=DateType()
)
UNRECORDED_CALLS_SCHEMA = schema_of(accountcode=TEXT, callstartdate=TIME, deadline=TIME)


def read_live_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows appended so far by `start_live_manifest`, stored as plain Parquet partitioned by `report_day`."""
    return (
        spark.read.schema(LIVE_MANIFEST_SCHEMA)
        .parquet(literal_path(f"{folder}/manifest"))
        .select(*LIVE_MANIFEST_SCHEMA.names)
    )


def unrecorded_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of calls with no on-time recording that `start_recording_monitor` maintains in `folder`."""
    key_columns = ["accountcode", "callstartdate"]
    return KeyedTable(
        spark,
        f"{folder}/unrecorded",
        UNRECORDED_CALLS_SCHEMA,
        key_columns,
        "callstartdate",
    )


def start_live_manifest(
    recordings: DataFrame,
    calls: DataFrame,
    lookups: Source,
    vendor: str,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append same-day manifest rows for each call-recording pair in the micro-batch that completes the match.

    Lookup tables are read as of job start, and phone history counts are computed once at that point.
    """
    static_tables = {role: lookups.table(role) for role in SAME_DAY.lookups}
    lookups = Reading(
        lookups,
        static_tables
        | {
            "phone_history": materialize(
                count_history_by_phone(static_tables["phone_history"])
            )
        },
    )
    stream, arrivals = _union_input_streams(recordings, SAME_DAY.listed(calls), folder)
    manifest_path = f"{folder}/manifest"
    layout = SAME_DAY.printed(vendor)
    Location(stream.sparkSession, manifest_path).make_folder()

    def process_batch(batch: DataFrame, label: str) -> None:
        arrivals.tidy(label)
        arrivals.append(batch, label)
        new_rows = arrivals.read_load(label)
        prior_rows = arrivals.read_except(
            label, arrivals.days(label), new_rows.select("accountcode")
        )
        new_call_matches = join_recordings_to_calls(
            prior_rows.union(new_rows).select(*RECORDINGS.names),
            new_rows.select(*CALLS.names),
        )
        new_recording_matches = join_recordings_to_calls(
            new_rows.select(*RECORDINGS.names), prior_rows.select(*CALLS.names)
        )
        matches = MatchResult(
            *(
                left.union(right)
                for left, right in zip(new_call_matches, new_recording_matches)
            )
        )
        entries = SAME_DAY.enrich(matches, lookups)
        append_day_partitions(
            layout.project(entries, keep=["report_day"]),
            manifest_path,
            "report_day",
            label,
        )

    return start_job(stream, folder, process_batch, every)


def start_recording_monitor(
    recordings: DataFrame, calls: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of connected calls with no recording logged between their start time and deadline.

    A call is inserted if it has no matching recording on arrival, and deleted once a recording with an
    event time in that range arrives, so the result does not depend on arrival order.
    """
    connected_calls = calls.filter(is_connected()).select(
        "accountcode", "callstartdate"
    )
    stream, arrivals = _union_input_streams(
        recordings.select("accountcode", "eventdate"), connected_calls, folder
    )
    unrecorded = unrecorded_table(stream.sparkSession, folder)

    def process_batch(batch: DataFrame, label: str) -> None:
        unrecorded.tidy(label)
        arrivals.tidy(label)
        arrivals.append(batch, label)
        # The matching window can cross midnight, so include the previous and next day's partitions.
        days = neighbouring_days(arrivals.days(label), before=1, after=1)
        new_rows = arrivals.read_load(label)
        affected_keys = new_rows.select("accountcode")
        prior_rows = arrivals.read_except(label, days, affected_keys)
        pending_calls = unrecorded.read(days, affected_keys)
        calls_to_check = union_tables(
            [new_rows, pending_calls], ["accountcode", "callstartdate"]
        )
        recording_events = union_tables(
            [new_rows, prior_rows], ["accountcode", "eventdate"]
        )
        joined = as_of_join(
            calls_to_check,
            recording_events,
            ["accountcode"],
            "callstartdate",
            "eventdate",
            forward=True,
        )
        joined = joined.withColumn(
            "deadline", add_seconds(F.col("callstartdate"), RECORDING_DEADLINE_SECONDS)
        )
        unmatched_calls = (
            joined.filter("eventdate IS NULL OR eventdate > deadline")
            .drop("eventdate")
            .distinct()
        )
        unrecorded.upsert(unmatched_calls, label, replacing=pending_calls)

    return start_job(stream, folder, process_batch, every)


def get_overdue_calls(
    spark: SparkSession, folder: str, now: datetime | None = None
) -> DataFrame:
    """Return unrecorded calls with a deadline before `now`. Once the input has ended, omit `now` to return them all."""
    unrecorded = unrecorded_table(spark, folder).read()
    return (
        unrecorded
        if now is None
        else unrecorded.filter(F.col("deadline") < timestamp_ntz_literal(now))
    )


def stream_same_day_manifest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available calls and recordings and return the manifest rows for all days so far."""
    folder = folder or create_scratch_folder(spark, "stream")
    recordings, calls = (
        stream_table(spark, data_dir, role) for role in ("recordings", "calls")
    )
    start_live_manifest(
        recordings, calls, ParquetSource(spark, data_dir), VENDOR, folder
    ).awaitTermination()
    return read_live_manifest(spark, folder).drop("report_day")


def stream_unrecorded_call_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process all available calls and recordings and return connected calls with no recording within two hours."""
    folder = folder or create_scratch_folder(spark, "stream")
    recordings, calls = (
        stream_table(spark, data_dir, role) for role in ("recordings", "calls")
    )
    start_recording_monitor(recordings, calls, folder).awaitTermination()
    return get_overdue_calls(spark, folder)


def _union_input_streams(
    recordings: DataFrame, calls: DataFrame, folder: str
) -> tuple[DataFrame, DayPartitionedTable]:
    """Return the union of both streams, with missing columns set to null, and the table that stores its rows."""
    stream = with_report_day(calls, "callstartdate").unionByName(
        with_report_day(recordings, "eventdate"), allowMissingColumns=True
    )
    return stream, DayPartitionedTable(
        stream.sparkSession, f"{folder}/arrivals", stream.schema, "report_day"
    )
