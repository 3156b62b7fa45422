"""DuckDB reference queries that give the tests each streaming job's expected result after all input is processed."""

from ringledger.plans.exports.expected_sql import SAME_DAY_MANIFEST_ALL_DAYS_SQL

STREAM_SAME_DAY_MANIFEST_SQL = SAME_DAY_MANIFEST_ALL_DAYS_SQL

STREAM_MERCHANT_ASSIGNMENT_SQL = """
SELECT accountcode,
       first(h.merchantid ORDER BY h.src, h.merchantid) FILTER (h.merchantid IS NOT NULL) AS merchantid,
       min(h.src) FILTER (h.merchantid IS NOT NULL) AS src, count(*) AS history_rows
FROM merchant_history h WHERE accountcode IS NOT NULL GROUP BY accountcode
"""

STREAM_CALL_FEED_LATEST_SQL = """
SELECT DISTINCT ON (uniqueid) uniqueid, feedid, accountcode, calltype, callduration, callstartdate, dispoid,
       count(DISTINCT feedid) OVER one_call AS versions, min(receivedat) OVER one_call AS first_received
FROM call_feed WHERE uniqueid <> '' WINDOW one_call AS (PARTITION BY uniqueid) ORDER BY uniqueid, feedid DESC
"""

STREAM_UNRECORDED_CALL_ALERTS_SQL = """
SELECT DISTINCT accountcode, callstartdate, callstartdate + INTERVAL 2 HOUR AS deadline
FROM calls c
WHERE callduration > 0 AND accountcode IS NOT NULL AND callstartdate IS NOT NULL
  AND NOT EXISTS (
      FROM recordings r
      WHERE r.accountcode = c.accountcode AND eventdate BETWEEN callstartdate AND callstartdate + INTERVAL 2 HOUR
  )
"""

STREAM_CAMPAIGN_TRAFFIC_SQL = """
SELECT campid, window_start, count(*) AS call_count,
       count(*) FILTER (calltype = 'IN' AND agentid IS NULL) AS missed_calls,
       sum(greatest(callduration, 0))::BIGINT AS talk_seconds
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, callstartdate) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM calls WHERE callstartdate IS NOT NULL)
)
GROUP BY ALL
"""

STREAM_CONTACT_SESSIONS_SQL = """
WITH gaps AS (
    SELECT *, callstartdate - lag(callstartdate) OVER (PARTITION BY phonenumber ORDER BY callstartdate) AS gap
    FROM calls WHERE phonenumber <> '' AND callstartdate IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY phonenumber ORDER BY callstartdate) AS n
    FROM gaps
)
SELECT phonenumber, min(callstartdate) AS first_start, max(callstartdate) AS last_start, count(*) AS call_count,
       count(*) FILTER (calltype = 'IN') AS inbound_calls, sum(greatest(callduration, 0))::BIGINT AS talk_seconds
FROM numbered GROUP BY phonenumber, n
"""
