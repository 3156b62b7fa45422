"""Manifest projections, filters and set operations as standalone jobs.

The `*_SQL` constants are the equivalent DuckDB queries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions.calls import INBOUND, OUTBOUND
from ringledger.functions.times import Period
from ringledger.operators import relational
from ringledger.plans.defaults import REPORT_DAY, VENDOR
from ringledger.sources.tables import read_table, read_tables

PROJECT_LAYOUT_SQL = """
SELECT ifnull(uniqueid, '') AS ticketId, ifnull(phonenumber, '') AS phonenumber,
       ifnull(accountcode, '') AS key1, ifnull(phonenumber, '') AS ANI
FROM calls
"""


def project_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project call identifiers to the downstream column names, mapping the phone number to two columns."""
    column_mapping = {
        "ticketId": "uniqueid",
        "phonenumber": "phonenumber",
        "key1": "accountcode",
        "ANI": "phonenumber",
    }
    calls = read_table(spark, data_dir, "calls")
    return relational.project_layout(
        calls, {target: F.col(source) for target, source in column_mapping.items()}
    )


WITH_CONSTANTS_SQL = (
    f"SELECT *, '{VENDOR}' AS vendor, '{REPORT_DAY:%Y%m%d}' AS ftpPath FROM recordings"
)


def with_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the vendor and the run's date key to each recording as constant columns."""
    constants = {"vendor": VENDOR, "ftpPath": f"{REPORT_DAY:%Y%m%d}"}
    return relational.with_constants(
        read_table(spark, data_dir, "recordings"), constants
    )


WITH_PLACEHOLDERS_SQL = "SELECT *, '' AS fileSize, '' AS midnumber FROM recordings"


def with_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the empty placeholder columns that downstream consumers expect to each recording."""
    return relational.with_placeholders(
        read_table(spark, data_dir, "recordings"), ["fileSize", "midnumber"]
    )


FILTER_ON_DAY_SQL = f"SELECT * FROM recordings WHERE eventdate::DATE = '{REPORT_DAY}'"


def filter_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recordings logged on the report day."""
    return relational.filter_on_day(
        read_table(spark, data_dir, "recordings"), "eventdate", REPORT_DAY
    )


FILTER_TIME_RANGE_SQL = (
    f"SELECT * FROM calls WHERE callstartdate::DATE = '{REPORT_DAY}'"
)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls that start between midnight on the report day (inclusive) and the next midnight (exclusive)."""
    calls = read_table(spark, data_dir, "calls")
    return relational.filter_time_range(
        calls, "callstartdate", *Period.of_days(REPORT_DAY)
    )


FILTER_IN_SQL = "SELECT * FROM calls WHERE calltype IN ('IN', 'OUT')"


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound calls, the types listed in the same-day and prior-day manifests."""
    return relational.filter_in(
        read_table(spark, data_dir, "calls"), "calltype", [INBOUND, OUTBOUND]
    )


FILTER_NOT_EQUAL_SQL = "SELECT * FROM calls WHERE calltype <> 'IN'"


def filter_not_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls with a non-null type other than inbound, the types listed in the merchant manifest."""
    return relational.filter_not_equal(
        read_table(spark, data_dir, "calls"), "calltype", INBOUND
    )


FILTER_NOT_NULL_SQL = "SELECT * FROM crm_tickets WHERE phone1 IS NOT NULL"


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM leads that have a non-null phone number to join on."""
    return relational.filter_not_null(
        read_table(spark, data_dir, "crm_tickets"), "phone1"
    )


DISTINCT_ON_SQL = f"SELECT DISTINCT ON (phone1) * FROM ({FILTER_NOT_NULL_SQL}) ORDER BY phone1, ticketid NULLS LAST"


def distinct_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate CRM leads by phone number, keeping the one with the smallest ticket id."""
    return relational.distinct_on(
        filter_not_null(spark, data_dir), ["phone1"], ["ticketid"]
    )


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM recordings"


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged recordings, including duplicates."""
    return relational.record_count(read_table(spark, data_dir, "recordings"))


SORT_BY_START_SQL = "SELECT uniqueid, accountcode, callstartdate FROM calls ORDER BY callstartdate NULLS LAST"


def sort_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort calls by start time with nulls last, as in the prior-day manifest."""
    calls = read_table(spark, data_dir, "calls")
    return relational.sort_by_start(
        calls.select("uniqueid", "accountcode", "callstartdate")
    )


UNION_TABLES_SQL = "SELECT 0 AS origin, t1 AS phone FROM phone_history UNION ALL SELECT 1, phone1 FROM crm_tickets"


def union_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the phones that calls can match, from the history (`origin` 0) and the CRM (1), keeping duplicates."""
    history, tickets = read_tables(spark, data_dir, "phone_history", "crm_tickets")
    sources = [
        history.withColumnRenamed("t1", "phone"),
        tickets.withColumnRenamed("phone1", "phone"),
    ]
    return relational.union_tables(sources, ["phone"], position="origin")
