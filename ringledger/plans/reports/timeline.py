"""Timeline of call legs and recordings per account code, for investigating complaints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import talk_seconds
from ringledger.functions.times import seconds_between
from ringledger.operators.ordered import MAX, SUM, Timeline, with_running_aggregate
from ringledger.operators.relational import (
    distinct_on,
    filter_not_null,
    nulls_last_sort_key,
)
from ringledger.operators.skew import detect_hot_keys
from ringledger.sources.tables import read_tables
from ringledger.storage.workspace import materialize

_LEG_COLUMNS = [
    "uniqueid",
    "calltype",
    "callduration",
    "phonenumber",
    "agentid",
    "campid",
    "dispoid",
]
_MAX_TIMESTAMP_SENTINEL = "TIMESTAMP_NTZ '+200000-01-01'"


def build_timeline(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Number each account code's deduplicated legs and recordings by time, and compute the hold time between legs."""
    leg_entries = calls.selectExpr(
        "accountcode",
        "'leg' AS entry_kind",
        "callstartdate AS entry_time",
        *_LEG_COLUMNS,
    )
    recording_entries = recordings.selectExpr(
        "accountcode",
        "'recording' AS entry_kind",
        "eventdate AS entry_time",
        "recfilename",
    )
    all_entries = filter_not_null(
        leg_entries.unionByName(recording_entries, allowMissingColumns=True),
        "accountcode",
    )
    hot_keys = detect_hot_keys(all_entries, ["accountcode"])
    dedup_keys = ["accountcode", "entry_time", "entry_kind", "uniqueid", "recfilename"]
    # Without hot keys, deduplication and both windows can share a single shuffle on account code.
    partitioned = (
        all_entries.repartition("accountcode") if hot_keys is None else all_entries
    )
    entries = distinct_on(partitioned, dedup_keys, ["callduration", "dispoid"])
    entries = (entries if hot_keys is None else materialize(entries)).withColumns(
        {
            "at": F.coalesce("entry_time", F.expr(_MAX_TIMESTAMP_SENTINEL)),
            "tie": nulls_last_sort_key(*dedup_keys[2:]),
        }
    )
    timeline = Timeline(["accountcode"], "at", hot_keys, ["tie"])
    is_leg = F.col("entry_kind") == "leg"
    leg = F.when(is_leg, F.struct("at", "tie", talk_seconds().alias("seconds")))
    with_previous_leg = with_running_aggregate(
        entries, timeline, "previous", MAX, leg, inclusive=False
    )
    hold_seconds = seconds_between(F.col("previous.at"), F.col("entry_time")) - F.col(
        "previous.seconds"
    )
    return with_running_aggregate(
        with_previous_leg, timeline, "entry_no", SUM, F.lit(1)
    ).select(
        "accountcode",
        "entry_no",
        "entry_kind",
        "entry_time",
        *_LEG_COLUMNS,
        "recfilename",
        F.when(is_leg, hold_seconds).alias("hold_seconds"),
    )


def call_leg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account code's call legs and recordings in time order, with the hold time between legs."""
    return build_timeline(*read_tables(spark, data_dir, "calls", "recordings"))


CALL_LEG_TIMELINE_SQL = """
WITH legs AS (
    FROM calls QUALIFY row_number() OVER (
        PARTITION BY accountcode, callstartdate, uniqueid
        ORDER BY callduration, dispoid, calltype, phonenumber, agentid, campid) = 1
), entries AS (
    SELECT accountcode, 'leg' AS entry_kind, callstartdate AS entry_time, uniqueid, calltype, callduration, phonenumber,
           agentid, campid, dispoid, NULL::VARCHAR AS recfilename,
           (epoch_us(callstartdate) - epoch_us(lag(callstartdate) OVER account)) // 1000000
               - greatest(lag(callduration) OVER account, 0) AS hold_seconds
    FROM legs WINDOW account AS (PARTITION BY accountcode ORDER BY callstartdate, uniqueid)
    UNION ALL BY NAME
    SELECT DISTINCT accountcode, 'recording' AS entry_kind, eventdate AS entry_time, recfilename FROM recordings
)
SELECT accountcode,
       row_number() OVER (PARTITION BY accountcode ORDER BY entry_time, entry_kind, uniqueid, recfilename) AS entry_no,
       * EXCLUDE (accountcode)
FROM entries WHERE accountcode IS NOT NULL
"""
