"""Supplemental exports that cover recordings missing from or duplicated in the daily manifests."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import is_inbound_or_outbound
from ringledger.functions.text import base_name
from ringledger.functions.times import Period
from ringledger.operators.lookups import lookup_agent, deduplicate_lookup
from ringledger.operators.matching import ACCOUNT_DAY_KEY, flag_matches, with_report_day
from ringledger.operators.merchants import best_merchants
from ringledger.operators.ordered import as_of_join
from ringledger.operators.relational import (
    collect_distinct_dates,
    filter_not_null,
    filter_time_range,
)
from ringledger.operators.skew import (
    lookup_join,
    many_to_many_join,
    materialise_if_large,
)
from ringledger.plans.defaults import RUN_TIME
from ringledger.sources.tables import ParquetSource, Source, read_tables
from ringledger.storage.csv_files import Layout
from ringledger.storage.outbox import Delivery, Outbox, export_days
from ringledger.storage.workspace import materialize, create_scratch_folder

SUPPLEMENT_LAYOUT = Layout(
    [
        "report_day",
        "days_late",
        "accountcode",
        "file_name",
        "uniqueid",
        "phonenumber",
        "callstartdate",
        "eventdate",
    ],
    order_by=["callstartdate"],
)


def find_late_recordings(recordings: DataFrame, calls: DataFrame) -> DataFrame:
    """Join recordings that have no same-day call to the account's inbound and outbound calls from earlier days.

    Each recording is first expanded to the earlier days on which its account code has calls. This
    allows an equi-join on day and avoids generating pairs that would be filtered out afterwards.
    """
    dated_calls = with_report_day(calls, "callstartdate")
    call_days = dated_calls.groupBy("accountcode").agg(
        F.collect_set("report_day").alias("call_days")
    )
    dated_recordings = with_report_day(recordings, "eventdate").withColumnRenamed(
        "report_day", "log_day"
    )
    unmatched = lookup_join(
        dated_recordings, call_days, ["accountcode"], "inner"
    ).filter("NOT array_contains(call_days, log_day)")
    earlier_days = F.filter("call_days", lambda day: day < F.col("log_day"))
    late_recordings = materialize(
        unmatched.withColumn("report_day", F.explode(earlier_days)).drop("call_days")
    )
    joined = many_to_many_join(
        dated_calls.filter(is_inbound_or_outbound()), late_recordings, ACCOUNT_DAY_KEY
    )
    derived_columns = {
        "days_late": F.datediff("log_day", "report_day"),
        "file_name": base_name(F.col("recfilename")),
    }
    return materialize(
        joined.withColumns(derived_columns).select(*SUPPLEMENT_LAYOUT.columns)
    )


def load_late_recordings(source: Source, period: Period | None = None) -> DataFrame:
    """Return late recordings for the calls in `period`, or for all calls. Data before the period is not read."""
    read_period = period and Period(period.start, datetime.max)
    late_recordings = find_late_recordings(
        source.table("recordings", read_period), source.table("calls", read_period)
    )
    return (
        filter_time_range(late_recordings, "callstartdate", *period)
        if period
        else late_recordings
    )


def export_supplements(
    late_recordings: DataFrame, outbox: Outbox, run_time: time
) -> list[Delivery]:
    """Publish late recordings as one supplement per call day, replacing any previous supplement for that day."""
    return export_days(
        late_recordings,
        outbox,
        SUPPLEMENT_LAYOUT,
        collect_distinct_dates(late_recordings, "report_day"),
        run_time,
    )


def list_recordings_once(
    recordings: DataFrame,
    calls: DataFrame,
    agents: DataFrame,
    phone_history: DataFrame,
    merchant_history: DataFrame,
) -> DataFrame:
    """As-of join each distinct recording to the latest preceding call leg, and enrich it without join fan-out."""
    calls = materialise_if_large(
        calls.select(
            "accountcode", "callstartdate", "uniqueid", "phonenumber", "agentid"
        )
    )
    # The lookup columns come after the tie-breaking columns and are determined by them, so they never affect ties.
    with_agent = lookup_agent(calls, deduplicate_lookup(agents))
    flagged = flag_matches(
        with_agent,
        phone_history.selectExpr("t1 AS phonenumber"),
        ["phonenumber"],
        "in_history",
        calls,
    )
    legs = flagged.select(*calls.columns, "agent_name", "in_history")
    joined = as_of_join(
        recordings,
        legs,
        ["accountcode"],
        "eventdate",
        "callstartdate",
        keys_from=[recordings, calls],
    )
    # Deduplication and the merchant lookup reuse the shuffle by account code.
    joined = filter_not_null(joined, "callstartdate").distinct()
    joined = lookup_join(
        joined, best_merchants(merchant_history), ["accountcode"], keys_from=recordings
    )
    return joined.select(
        *recordings.columns,
        "uniqueid",
        "callstartdate",
        "phonenumber",
        "agent_name",
        "in_history",
        "merchantid"
    )


def late_recording_catchup(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Publish supplements for recordings logged on a later day than their call, and return their rows."""
    late_recordings = load_late_recordings(ParquetSource(spark, data_dir), period)
    export_supplements(
        late_recordings,
        Outbox(create_scratch_folder(spark, "outbox"), "supplement"),
        RUN_TIME,
    )
    return late_recordings


def one_row_per_recording_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per recording, with its call leg, agent, merchant and phone history match flag."""
    roles = "recordings", "calls", "agents", "phone_history", "merchant_history"
    return list_recordings_once(*read_tables(spark, data_dir, *roles))
