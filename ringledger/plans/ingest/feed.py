"""Validate and upsert the feed of late and corrected calls, whose start times and durations arrive as strings."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringledger.functions.calls import is_inbound_or_outbound
from ringledger.functions.durations import (
    duration_elapsed,
    duration_elapsed_or_zero,
    duration_hms,
    parse_seconds,
    try_parse_seconds,
)
from ringledger.functions.text import has_text
from ringledger.functions.times import to_calendar_date, parse_timestamp
from ringledger.operators.matching import ACCOUNT_DAY_KEY, flag_matches, with_report_day
from ringledger.operators.relational import count_by, sum_columns, union_tables
from ringledger.operators.skew import lookup_join
from ringledger.schemas import BIGINT, CALL_FEED, CALLS, TEXT, schema_of
from ringledger.sources.tables import ParquetSource, Source, read_table, read_tables
from ringledger.storage.files import Location, literal_path
from ringledger.storage.tables import DayPartitionedTable
from ringledger.storage.workspace import materialize, create_scratch_folder

ACCEPTED_STATUSES = ("ok", "duration_zeroed")

# Each stored call tracks the `feedid` that last wrote it, so an older feed record never overwrites it.
STORED_CALLS_SCHEMA = StructType([*CALLS, *schema_of(feedid=BIGINT, merge_action=TEXT)])

log = logging.getLogger(__name__)


class FeedValidationResult(NamedTuple):
    """The accepted and quarantined tables written by validation, and the record count per status."""

    accepted: DataFrame
    quarantined: DataFrame
    counts: dict[str, int]


def validate(feed: DataFrame) -> DataFrame:
    """Add the parsed `started_at` and `seconds` columns and a validation `status`."""
    parsed = feed.withColumns(
        {
            "started_at": parse_timestamp(F.col("callstartdate")),
            "seconds": try_parse_seconds(F.col("callduration")),
        }
    )
    status = (
        F.when(~has_text("uniqueid"), "no_id")
        .when(F.isnull("started_at"), "bad_start")
        .when(F.isnull("seconds"), "duration_zeroed")
        .otherwise("ok")
    )
    return parsed.withColumns(
        {"status": status, "seconds": F.coalesce("seconds", F.lit(0))}
    )


def accepted_calls(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return accepted records in the `calls` schema, followed by `feedid`, `status` and the `keep` columns."""
    typed = validated.withColumns(
        {"callstartdate": F.col("started_at"), "callduration": F.col("seconds")}
    )
    return typed.filter(F.col("status").isin(*ACCEPTED_STATUSES)).select(
        *CALLS.names, "feedid", "status", *keep
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest accepted record for each call, with the `calls` columns and its `feedid`."""
    latest_record = F.max_by(F.struct(*CALLS.names, "feedid"), "feedid").alias("newest")
    return (
        accepted_calls(validate(feed))
        .groupBy("uniqueid")
        .agg(latest_record)
        .select("newest.*")
    )


def validate_and_split_feed(feed: DataFrame, folder: str) -> FeedValidationResult:
    """Deduplicate the feed and atomically write typed `accepted` and raw `quarantined` tables to a new folder."""
    spark = feed.sparkSession
    validated = materialize(validate(feed.distinct()))
    rejected = validated.filter(~F.col("status").isin(*ACCEPTED_STATUSES))
    tables = {
        "accepted": accepted_calls(validated),
        "quarantined": rejected.select(
            *CALL_FEED.names, "status", "started_at", "seconds"
        ),
    }
    target = Location(spark, folder)
    with target.parent.staging() as staging:
        for name, df in tables.items():
            df.write.parquet(str(staging / "screened" / name))
        (staging / "screened").move_to(target)
    status_counts = dict(validated.groupBy("status").count().collect())
    log.info("screened the call feed into %s: %s", folder, status_counts)
    written = (
        spark.read.schema(df.schema).parquet(literal_path(target / name))
        for name, df in tables.items()
    )
    return FeedValidationResult(*written, status_counts)


def open_call_table(
    spark: SparkSession, path: str, source: Source | None = None
) -> DayPartitionedTable:
    """Open the call table at `path`. If it is empty and `source` is given, seed it with the source's calls."""
    table = DayPartitionedTable(spark, path, STORED_CALLS_SCHEMA, "callstartdate")
    if source is not None and not table.days():
        table.append(
            source.table("calls").selectExpr(
                "*", "bigint(NULL) AS feedid", "'kept' AS merge_action"
            )
        )
    return table


def merge_feed(table: DayPartitionedTable, feed: DataFrame) -> None:
    """Upsert the latest accepted feed record for each call, replacing all of that call's stored rows.

    Only the affected day partitions are rewritten, in one atomic step. Records that are not newer than
    the stored version are ignored, so feeds can be replayed or merged out of order.
    """
    stored = table.read()
    latest_versions = materialize(get_latest_versions(feed))
    matched = lookup_join(
        stored.select("uniqueid", "callstartdate", "feedid"),
        latest_versions,
        ["uniqueid"],
        "semi",
    )
    stored_state = matched.groupBy("uniqueid").agg(
        F.max("feedid").alias("stored_feedid"),
        # Wrap the day in a struct because collect_set would otherwise drop nulls.
        F.collect_set(F.struct(to_calendar_date("callstartdate").alias("day"))).alias(
            "stored_days"
        ),
    )
    upserts = materialize(
        latest_versions.join(stored_state, "uniqueid", "left")
        .filter("stored_feedid IS NULL OR stored_feedid < feedid")
        .withColumn(
            "merge_action",
            F.when(F.isnull("stored_days"), "inserted").otherwise("updated"),
        )
    )
    affected_days = upserts.select(F.explode("stored_days.day")).union(
        upserts.select(to_calendar_date("callstartdate"))
    )
    days_to_rewrite = {day for (day,) in affected_days.distinct().collect()}
    if days_to_rewrite:
        unchanged = lookup_join(
            table.read(days_to_rewrite),
            upserts.select("uniqueid"),
            ["uniqueid"],
            "anti",
        )
        table.replace_days(
            unchanged.unionByName(upserts.select(*STORED_CALLS_SCHEMA.names)),
            days_to_rewrite,
        )


def restate_manifests(
    calls: DataFrame, feed: DataFrame, recordings: DataFrame
) -> DataFrame:
    """Count each day's manifest entries before and after applying the feed, and the entries added and removed.

    A call produces one entry per recording with the same account code and day. Calls are therefore
    compared first and weighted by the recording count, which avoids generating the individual entries.
    """
    latest_versions = materialize(get_latest_versions(feed))
    entry_keys = ["uniqueid", "calltype", "dispoid"]

    def select_manifest_calls(df: DataFrame) -> DataFrame:
        return with_report_day(
            df.filter(is_inbound_or_outbound()), "callstartdate"
        ).select(*ACCOUNT_DAY_KEY, *entry_keys)

    existing = flag_matches(
        select_manifest_calls(calls), latest_versions, ["uniqueid"], "replaced"
    )
    existing = existing.selectExpr(
        *ACCOUNT_DAY_KEY, *entry_keys, "1 AS before", "int(NOT replaced) AS after"
    )
    incoming = select_manifest_calls(latest_versions).selectExpr(
        "*", "0 AS before", "1 AS after"
    )
    recording_counts = count_by(
        with_report_day(recordings, "eventdate"), ACCOUNT_DAY_KEY, "files"
    )
    return (
        lookup_join(
            existing.union(incoming),
            recording_counts,
            ACCOUNT_DAY_KEY,
            "inner",
            keys_from=select_manifest_calls(calls).union(
                select_manifest_calls(latest_versions)
            ),
        )
        .groupBy(*ACCOUNT_DAY_KEY, *entry_keys, "files")
        .agg(*sum_columns("before", "after"))
        .groupBy("report_day")
        .agg(
            F.expr("sum(files * before) AS entries_before"),
            F.expr("sum(files * after) AS entries_after"),
            F.expr("sum(files * greatest(after - before, 0)) AS added"),
            F.expr("sum(files * greatest(before - after, 0)) AS removed"),
        )
    )


def format_durations(feed: DataFrame) -> DataFrame:
    """Return each feed record's duration in seconds and in each manifest format (null if the format rejects it)."""
    duration = F.col("callduration")
    return (
        feed.select("feedid", duration)
        .distinct()
        .withColumn("seconds", parse_seconds(duration))
        .select(
            "feedid",
            "seconds",
            duration_hms(F.col("seconds")).alias("prior_day_text"),
            duration_elapsed(duration, strict=False).alias("same_day_text"),
            duration_elapsed_or_zero(duration, strict=False).alias("merchant_text"),
        )
    )


def text_duration_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's duration strings in each of the three manifest formats."""
    return format_durations(read_table(spark, data_dir, "call_feed"))


def call_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into accepted and quarantined records, and return each record's status and parsed values."""
    result = validate_and_split_feed(
        read_table(spark, data_dir, "call_feed"),
        f"{create_scratch_folder(spark, 'feed')}/screened",
    )
    accepted = result.accepted.withColumnsRenamed(
        {"callstartdate": "started_at", "callduration": "seconds"}
    )
    return union_tables(
        [accepted, result.quarantined], ["feedid", "status", "started_at", "seconds"]
    )


def call_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calls into a table, upsert the feed, and return the full table with each row's `merge_action`."""
    source = ParquetSource(spark, data_dir)
    table = open_call_table(spark, create_scratch_folder(spark, "calls"), source)
    merge_feed(table, source.table("call_feed"))
    return table.read().drop("feedid")


def manifest_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how each day's manifest changes once late and corrected call records are applied."""
    return restate_manifests(
        *read_tables(spark, data_dir, "calls", "call_feed", "recordings")
    )
