"""DuckDB reference queries that define the expected output of the ingest jobs in tests."""

from ringledger.functions.duckdb_sql import (
    format_elapsed_sql,
    format_hms_sql,
    parse_seconds_sql,
    parse_timestamp_sql,
    trim_ascii_sql,
)
from ringledger.schemas import CALLS

DAY_EXTRACT_SQL = """
SELECT * FROM recordings JOIN calls USING (accountcode)
WHERE eventdate::DATE = '2024-01-15' AND callstartdate::DATE = '2024-01-15'
"""

PARAMETERIZED_RECORDING_SEARCH_SQL = """
SELECT 'auditor''s pull; 100% -- ok?' AS request_label, accountcode, recfilename, eventdate,
       uniqueid, calltype, phonenumber, callstartdate
FROM recordings JOIN calls USING (accountcode)
WHERE calltype IN ('IN', 'TRANSFER')
  AND eventdate >= '2024-01-08 09:30:00' AND eventdate < '2024-01-22 18:00:00'
  AND callstartdate >= '2024-01-08 09:30:00' AND callstartdate < '2024-01-22 18:00:00'
"""

DATED_SOURCE_SNAPSHOT_SQL = """
SELECT source_table, moment::DATE AS stored_day, count(*) AS row_count, count(DISTINCT accountcode) AS account_count,
       min(moment) AS first_time, max(moment) AS last_time
FROM (
    SELECT 'calls' AS source_table, accountcode, callstartdate AS moment FROM calls
    UNION ALL SELECT 'recordings', accountcode, eventdate FROM recordings
)
GROUP BY ALL
"""

DEDUPLICATED_CALLS_SQL = """
SELECT calls.*, count(*) OVER (PARTITION BY uniqueid, if(uniqueid <> '', NULL, calls)) AS copies
FROM calls
QUALIFY row_number() OVER (
    PARTITION BY uniqueid, if(uniqueid <> '', NULL, calls)
    ORDER BY list_count([accountcode, calltype, phonenumber, dnis, callstartdate::VARCHAR])
                 + list_count([callduration, agentid, campid, dispoid]) DESC,
             accountcode, calltype, callduration, phonenumber, callstartdate, agentid, campid, dispoid, dnis
) = 1
"""

TEXT_DURATION_FORMATS_SQL = rf"""
SELECT feedid, seconds, {format_hms_sql("seconds")} AS prior_day_text,
       CASE WHEN callduration IS NULL THEN '00:00:00'
            WHEN regexp_full_match({trim_ascii_sql("callduration")}, '[+-]?\d{{1,13}}') THEN {format_elapsed_sql("seconds")}
       END AS same_day_text,
       if(callduration = '', '00:00:00', same_day_text) AS merchant_text
FROM (SELECT DISTINCT feedid, callduration, ifnull({parse_seconds_sql("callduration")}, 0) AS seconds FROM call_feed)
"""

CALL_FEED_VALIDATION_SQL = f"""
SELECT DISTINCT feedid,
       CASE WHEN ifnull(uniqueid, '') = '' THEN 'no_id' WHEN started_at IS NULL THEN 'bad_start'
            WHEN parsed IS NULL THEN 'duration_zeroed' ELSE 'ok' END AS status,
       started_at, ifnull(parsed, 0) AS seconds
FROM (SELECT *, {parse_timestamp_sql("callstartdate")} AS started_at, {parse_seconds_sql("callduration")} AS parsed FROM call_feed)
"""

CALL_FEED_UPSERT_SQL = f"""
WITH winners AS (
    SELECT DISTINCT ON (uniqueid) * EXCLUDE (feedid, receivedat) REPLACE (
        ifnull({parse_seconds_sql("callduration")}, 0) AS callduration, {parse_timestamp_sql("callstartdate")} AS callstartdate
    )
    FROM call_feed WHERE uniqueid <> '' AND {parse_timestamp_sql("call_feed.callstartdate")} IS NOT NULL
    ORDER BY uniqueid, feedid DESC
)
SELECT *, 'kept' AS merge_action FROM calls ANTI JOIN winners USING (uniqueid)
UNION ALL
SELECT *, if(uniqueid IN (SELECT uniqueid FROM calls), 'updated', 'inserted') FROM winners
"""

MANIFEST_RESTATEMENT_SQL = f"""
WITH versions AS (
    SELECT *, 'before' AS side FROM calls
    UNION ALL SELECT * REPLACE ('after' AS merge_action) FROM ({CALL_FEED_UPSERT_SQL})
), entries AS (
    SELECT eventdate::DATE AS report_day, uniqueid, accountcode, calltype, dispoid, recfilename,
           count(*) FILTER (side = 'before') AS was, count(*) FILTER (side = 'after') AS now
    FROM versions JOIN recordings USING (accountcode)
    WHERE calltype IN ('IN', 'OUT') AND callstartdate::DATE = eventdate::DATE
    GROUP BY ALL
)
SELECT report_day, sum(was)::BIGINT AS entries_before, sum(now)::BIGINT AS entries_after,
       sum(greatest(now - was, 0))::BIGINT AS added, sum(greatest(was - now, 0))::BIGINT AS removed
FROM entries GROUP BY ALL
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER trail, '{name}', NULL)"
    for name in CALLS.names[1:]
)

CALL_CORRECTION_HISTORY_SQL = f"""
WITH states AS (
    SELECT * EXCLUDE (copies) FROM ({DEDUPLICATED_CALLS_SQL})
    UNION ALL BY NAME
    SELECT DISTINCT * REPLACE (
        ifnull({parse_seconds_sql("callduration")}, 0) AS callduration, {parse_timestamp_sql("callstartdate")} AS callstartdate
    )
    FROM call_feed WHERE {parse_timestamp_sql("call_feed.callstartdate")} IS NOT NULL
), versions AS (
    SELECT *, if(row_number() OVER trail = 1, '', nullif(concat_ws(',', {_CHANGED_COLUMN_EXPRS}), '')) AS changed_columns
    FROM states WHERE uniqueid <> '' WINDOW trail AS (PARTITION BY uniqueid ORDER BY feedid NULLS FIRST)
)
SELECT uniqueid, row_number() OVER trail AS version_no, feedid, receivedat AS valid_from,
       lead(receivedat) OVER trail AS valid_to, changed_columns, {", ".join(CALLS.names[1:])}
FROM versions WHERE changed_columns IS NOT NULL WINDOW trail AS (PARTITION BY uniqueid ORDER BY feedid NULLS FIRST)
"""
