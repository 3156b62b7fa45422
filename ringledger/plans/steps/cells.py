"""Manifest column transformations as standalone jobs, each returning the input column alongside its result.

The `*_SQL` constants are the equivalent DuckDB queries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions import calls, duckdb_sql, durations, text, times
from ringledger.operators.merchants import MERCHANT_TABLES
from ringledger.plans.steps.joins import LOOKUP_TICKET_SQL, lookup_ticket
from ringledger.sources.tables import read_table

FIRST_NON_NULL_SQL = """
SELECT accountcode, first(merchantid ORDER BY src, merchantid) FILTER (merchantid IS NOT NULL AND src BETWEEN 0 AND 9)
    AS merchantid
FROM merchant_history GROUP BY accountcode
"""


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account code's first non-null merchant id across the campaign history tables, in priority order."""
    merchant_id_exprs = [
        F.expr(f"min(merchantid) FILTER (WHERE src = {src})")
        for src in range(MERCHANT_TABLES)
    ]
    history = read_table(spark, data_dir, "merchant_history")
    return history.groupBy("accountcode").agg(
        text.first_non_null(*merchant_id_exprs).alias("merchantid")
    )


TICKET_FALLBACK_SQL = (
    f"SELECT *, ifnull(ticketid, uniqueid) AS result FROM ({LOOKUP_TICKET_SQL})"
)


def ticket_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call's CRM ticket id, falling back to its `uniqueid`."""
    result = text.coalesce_ticket_id(F.col("ticketid"), F.col("uniqueid"))
    return lookup_ticket(spark, data_dir).withColumn("result", result)


BLANK_LONG_NUMERIC_SQL = (
    r"SELECT uniqueid, regexp_replace(uniqueid, '^\d{10,}$', '') AS result FROM calls"
)


def blank_long_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace call ids that consist solely of ten or more ASCII digits with an empty string."""
    return _apply_column_step(
        spark, data_dir, "calls", "uniqueid", text.blank_long_numeric
    )


CLEAN_IDENTIFIER_SQL = f"SELECT ticketid, {duckdb_sql.clean_identifier_sql('ticketid')} AS result FROM crm_tickets"


def clean_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each CRM ticket id for the prior-day manifest."""
    return _apply_column_step(
        spark, data_dir, "crm_tickets", "ticketid", text.clean_identifier
    )


BASE_NAME_SQL = f"SELECT recfilename, {duckdb_sql.file_name('recfilename')} AS result FROM recordings"


def base_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from each recording's path."""
    return _apply_column_step(
        spark, data_dir, "recordings", "recfilename", text.base_name
    )


CALL_TYPE_LABEL_SQL = "SELECT calltype, calltype || if(calltype IN ('IN', 'OUT'), 'BOUND', '') AS result FROM calls"


def call_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each call's type to its manifest label."""
    return _apply_column_step(
        spark, data_dir, "calls", "calltype", calls.call_type_label
    )


DURATION_ELAPSED_SQL = f"SELECT callduration, {duckdb_sql.format_elapsed_sql('callduration')} AS result FROM calls"


def duration_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's duration for the same-day manifest."""
    return _apply_column_step(
        spark, data_dir, "calls", "callduration", durations.duration_elapsed
    )


DURATION_ELAPSED_OR_ZERO_SQL = f"""
SELECT callduration, {duckdb_sql.format_elapsed_sql("nullif(callduration, 0)")} AS result FROM calls
"""


def duration_elapsed_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's duration for the merchant manifest."""
    return _apply_column_step(
        spark, data_dir, "calls", "callduration", durations.duration_elapsed_or_zero
    )


PARSE_SECONDS_SQL = f"""
SELECT callduration, ifnull({duckdb_sql.parse_seconds_sql("callduration")}, 0) AS result FROM call_feed
"""


def parse_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each duration string in the call feed into whole seconds."""
    return _apply_column_step(
        spark, data_dir, "call_feed", "callduration", durations.parse_seconds
    )


DURATION_HMS_SQL = f"SELECT callduration, {duckdb_sql.format_hms_sql('callduration')} AS result FROM calls"


def duration_hms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's duration as hours, minutes and seconds."""
    return _apply_column_step(
        spark, data_dir, "calls", "callduration", durations.duration_hms
    )


FORMAT_TIMESTAMP_SQL = f"SELECT callstartdate, ifnull({duckdb_sql.format_timestamp_seconds_sql('callstartdate')}, '') AS result FROM calls"


def format_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's start time with second precision."""
    return _apply_column_step(
        spark, data_dir, "calls", "callstartdate", times.format_timestamp
    )


TIMESTAMP_TEXT_SQL = f"SELECT callstartdate, {duckdb_sql.format_timestamp_micros_sql('callstartdate')} AS result FROM calls"


def timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each call's start time, including fractional seconds if present."""
    return _apply_column_step(
        spark, data_dir, "calls", "callstartdate", times.timestamp_text
    )


DATE_KEY_SQL = (
    "SELECT eventdate, strftime(eventdate, '%Y%m%d') AS result FROM recordings"
)


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the `yyyyMMdd` date key under which each recording is listed."""
    return _apply_column_step(
        spark,
        data_dir,
        "recordings",
        "eventdate",
        lambda ts: times.date_key(times.to_calendar_date(ts)),
    )


REPORT_WINDOW_SQL = """
SELECT DISTINCT callstartdate::DATE AS as_of, as_of - 1 AS report_day,
       report_day::TIMESTAMP AS window_start, as_of::TIMESTAMP AS window_end
FROM calls
"""


def report_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prior-day reporting window as of each day that has calls."""
    days = (
        read_table(spark, data_dir, "calls")
        .select(times.to_calendar_date("callstartdate").alias("as_of"))
        .distinct()
    )
    return days.withColumn(
        "span", times.report_window(F.col("as_of"), days_back=1)
    ).select("as_of", "span.*")


BLANK_IF_MISSING_SQL = (
    "SELECT agentid, ifnull(agentid::VARCHAR, '') AS result FROM calls"
)


def blank_if_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each call's agent id to a string, replacing null with an empty string."""
    return _apply_column_step(
        spark, data_dir, "calls", "agentid", text.blank_if_missing
    )


def _apply_column_step(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    column: str,
    transform: Callable[[Column], Column],
) -> DataFrame:
    return read_table(spark, data_dir, table_name).select(
        column, transform(F.col(column)).alias("result")
    )
