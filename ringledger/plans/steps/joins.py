"""Manifest joins as standalone jobs over all days.

The `*_SQL` constants are the equivalent DuckDB queries.
"""

from pyspark.sql import DataFrame, SparkSession

from ringledger.operators import lookups, matching, merchants
from ringledger.sources.tables import read_tables

MATCH_RECORDINGS_SQL = """
SELECT callstartdate::DATE AS report_day, accountcode, uniqueid, callstartdate, recfilename, eventdate
FROM calls JOIN recordings USING (accountcode)
WHERE callstartdate::DATE = eventdate::DATE
"""


def match_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join recordings to calls on account code and day."""
    pairs = matching.match_recordings(
        *read_tables(spark, data_dir, "recordings", "calls")
    )
    return pairs.select(
        "report_day",
        "accountcode",
        "uniqueid",
        "callstartdate",
        "recfilename",
        "eventdate",
    )


LOOKUP_AGENT_SQL = "SELECT agentid, uniqueid, name AS agent_name FROM calls LEFT JOIN agents ON id = agentid"


def lookup_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the agent name for each call."""
    calls, agents = read_tables(spark, data_dir, "calls", "agents")
    return lookups.lookup_agent(calls.select("agentid", "uniqueid"), agents)


LOOKUP_CAMPAIGN_SQL = "SELECT campid, uniqueid, name AS campaign_name FROM calls LEFT JOIN campaigns ON id = campid"


def lookup_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the campaign name for each call."""
    calls, campaigns = read_tables(spark, data_dir, "calls", "campaigns")
    return lookups.lookup_campaign(calls.select("campid", "uniqueid"), campaigns)


LOOKUP_DISPOSITION_SQL = """
SELECT dispoid, uniqueid, type AS disposition_type, name AS disposition_name
FROM calls LEFT JOIN dispositions ON id = dispoid
"""


def lookup_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the disposition type and name for each call."""
    calls, dispositions = read_tables(spark, data_dir, "calls", "dispositions")
    return lookups.lookup_disposition(calls.select("dispoid", "uniqueid"), dispositions)


MATCH_PHONE_HISTORY_SQL = "SELECT phonenumber, uniqueid, t1 FROM calls LEFT JOIN phone_history ON t1 = phonenumber"


def match_phone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join calls to the phone history on phone number, repeating each call once per matching row."""
    calls, history = read_tables(spark, data_dir, "calls", "phone_history")
    return lookups.match_phone_history(calls.select("phonenumber", "uniqueid"), history)


LOOKUP_TICKET_SQL = """
SELECT phonenumber, uniqueid, (SELECT min(ticketid) FROM crm_tickets WHERE phone1 = phonenumber) AS ticketid FROM calls
"""


def lookup_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the smallest CRM ticket id for each call's phone number."""
    calls, tickets = read_tables(spark, data_dir, "calls", "crm_tickets")
    return lookups.lookup_ticket(calls.select("phonenumber", "uniqueid"), tickets)


PRIORITY_LOOKUP_SQL = """
WITH RECURSIVE combination AS (
    SELECT accountcode, uniqueid, NULL::VARCHAR AS merchantid, 0 AS next_src FROM calls
    UNION ALL
    SELECT c.accountcode, c.uniqueid, ifnull(c.merchantid, h.merchantid), next_src + 1
    FROM combination c LEFT JOIN merchant_history h ON h.accountcode = c.accountcode AND h.src = next_src
    WHERE next_src < 10
)
SELECT accountcode, uniqueid, merchantid FROM combination WHERE next_src = 10
"""


def priority_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each call's merchant by priority, with one row per combination of matching campaign history rows."""
    calls, history = read_tables(spark, data_dir, "calls", "merchant_history")
    return merchants.priority_lookup(calls.select("accountcode", "uniqueid"), history)
