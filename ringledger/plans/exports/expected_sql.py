"""Reference DuckDB queries for the export jobs. Tests compare each job's output against them."""

from ringledger.functions.duckdb_sql import (
    quote_csv_field_sql,
    format_elapsed_sql,
    file_name,
    format_hms_sql,
    clean_identifier_sql,
    format_timestamp_micros_sql,
    format_timestamp_seconds_sql,
)

_MATCHED_PAIRS_SQL = """(
    SELECT *, callstartdate::DATE AS report_day FROM calls JOIN recordings USING (accountcode)
    WHERE callstartdate::DATE = eventdate::DATE
)"""

SAME_DAY_MANIFEST_ALL_DAYS_SQL = f"""
SELECT ifnull(uniqueid, '') AS ticketId, strftime(report_day, '%Y%m%d') AS ftpPath,
       {file_name("recfilename")} AS fileName, accountcode AS key1, 'ACME' AS vendor, calltype || 'BOUND' AS callType,
       {format_elapsed_sql("p.callduration")} AS callDuration, ifnull(phonenumber, '') AS ANI,
       {format_timestamp_micros_sql("callstartdate")} AS CREATED, ifnull(agents.name, '') AS agentID, ifnull(h.t1, '') AS T1,
       '' AS fileSize, ifnull(p.dnis, '') AS DNIS, ifnull(campaigns.name, '') AS campaign, '' AS midnumber
FROM {_MATCHED_PAIRS_SQL} p
LEFT JOIN agents ON agents.id = p.agentid
LEFT JOIN campaigns ON campaigns.id = campid
LEFT JOIN phone_history h ON h.t1 = phonenumber
WHERE p.calltype IN ('IN', 'OUT')
"""

SAME_DAY_MANIFEST_SQL = (
    f"SELECT * FROM ({SAME_DAY_MANIFEST_ALL_DAYS_SQL}) WHERE ftpPath = '20240115'"
)

MERCHANT_MANIFEST_BACKFILL_SQL = f"""
WITH RECURSIVE combination AS (
    SELECT DISTINCT accountcode, NULL::VARCHAR AS winner, 0 AS next_src FROM calls
    UNION ALL
    SELECT c.accountcode, ifnull(winner, merchantid), next_src + 1
    FROM combination c LEFT JOIN merchant_history h ON h.accountcode = c.accountcode AND src = next_src
    WHERE next_src < 10
)
SELECT ifnull(uniqueid, '') AS ticketId, ifnull(p.phonenumber, '') AS phonenumber,
       strftime(report_day, '%Y%m%d') AS ftpPath, {file_name("recfilename")} AS fileName, accountcode AS key1,
       'ACME' AS vendor, if(p.calltype = 'OUT', 'OUTBOUND', p.calltype) AS callType,
       {format_elapsed_sql("nullif(p.callduration, 0)")} AS callDuration, ifnull(p.phonenumber, '') AS ANI,
       {format_timestamp_seconds_sql("callstartdate")} AS CREATED, ifnull(name, '') AS agentID, '' AS fileSize, '' AS T1,
       ifnull(winner, '') AS merchantid
FROM {_MATCHED_PAIRS_SQL} p
JOIN combination USING (accountcode)
LEFT JOIN agents ON id = p.agentid
WHERE next_src = 10 AND p.calltype <> 'IN'
"""

MERCHANT_MANIFEST_SQL = (
    f"SELECT * FROM ({MERCHANT_MANIFEST_BACKFILL_SQL}) WHERE ftpPath = '20240115'"
)

PRIOR_DAY_MANIFEST_BACKFILL_SQL = f"""
SELECT {clean_identifier_sql("ifnull(ticket, uniqueid)")} AS ticketId, strftime(report_day, '%Y%m%d') AS ftpPath,
       {file_name("recfilename")} AS fileName, accountcode AS key1, 'ACME' AS vendor, calltype || 'BOUND' AS callType,
       {format_hms_sql("ifnull(p.callduration, 0)")} AS callDuration, ifnull(phonenumber, '') AS ANI,
       {format_timestamp_seconds_sql("callstartdate")} AS CREATED, ifnull(agents.name, '') AS agentID, ifnull(h.t1, '') AS T1,
       '' AS fileSize, ifnull(p.dnis, '') AS DNIS, ifnull(campaigns.name, '') AS campaign, '' AS midnumber,
       ifnull(type, '') AS disposition_type, ifnull(dispositions.name, '') AS disposition_name
FROM {_MATCHED_PAIRS_SQL} p
LEFT JOIN agents ON agents.id = p.agentid
LEFT JOIN campaigns ON campaigns.id = campid
LEFT JOIN dispositions ON dispositions.id = dispoid
LEFT JOIN phone_history h ON h.t1 = phonenumber
LEFT JOIN (SELECT phone1, min(ticketid) AS ticket FROM crm_tickets GROUP BY phone1) ON phone1 = phonenumber
WHERE p.calltype IN ('IN', 'OUT')
"""

PRIOR_DAY_MANIFEST_SQL = (
    f"SELECT * FROM ({PRIOR_DAY_MANIFEST_BACKFILL_SQL}) WHERE ftpPath = '20240115'"
)

DAILY_EXPORT_RUN_SQL = f"""
SELECT manifest, report_day, manifest || strftime(report_day, '_%Y%m%d_235930.csv') AS file_name, record_count
FROM (
    SELECT 'same_day' AS manifest, DATE '2024-01-16' AS report_day, count(*) AS record_count
    FROM ({SAME_DAY_MANIFEST_ALL_DAYS_SQL}) WHERE ftpPath = '20240116'
    UNION ALL
    SELECT 'merchant', DATE '2024-01-16', count(*) FROM ({MERCHANT_MANIFEST_BACKFILL_SQL}) WHERE ftpPath = '20240116'
    UNION ALL
    SELECT 'prior_day', DATE '2024-01-15', count(*) FROM ({PRIOR_DAY_MANIFEST_SQL})
)
"""

INTRADAY_MANIFEST_INCREMENTS_SQL = f"""
SELECT time_bucket(INTERVAL 6 HOUR, greatest(callstartdate, eventdate)) + INTERVAL 6 HOUR AS run_at, report_day,
       accountcode, {file_name("recfilename")} AS file_name, uniqueid, calltype, callstartdate, eventdate
FROM {_MATCHED_PAIRS_SQL} WHERE calltype IN ('IN', 'OUT')
"""

ORDERED_DAILY_FILES_SQL = f"""
SELECT report_day, row_number() OVER (PARTITION BY report_day ORDER BY callstartdate, record_text) AS record_no,
       record_text
FROM (
    SELECT report_day, callstartdate,
           concat_ws(',', {quote_csv_field_sql("accountcode")}, {quote_csv_field_sql(file_name("recfilename"))}, {quote_csv_field_sql("phonenumber")},
                     {format_timestamp_seconds_sql("callstartdate")}, {quote_csv_field_sql("name")}) AS record_text
    FROM {_MATCHED_PAIRS_SQL} LEFT JOIN agents ON id = agentid
    WHERE calltype IN ('IN', 'OUT')
)
"""

LATE_RECORDING_CATCHUP_SQL = f"""
SELECT callstartdate::DATE AS report_day, (eventdate::DATE - callstartdate::DATE)::INT AS days_late, accountcode,
       {file_name("recfilename")} AS file_name, uniqueid, phonenumber, callstartdate, eventdate
FROM recordings r JOIN calls USING (accountcode)
WHERE calltype IN ('IN', 'OUT') AND eventdate::DATE > callstartdate::DATE
  AND NOT EXISTS (FROM calls o WHERE o.accountcode = r.accountcode AND o.callstartdate::DATE = r.eventdate::DATE)
"""

ONE_ROW_PER_RECORDING_MANIFEST_SQL = """
WITH tied AS (
    SELECT * FROM (SELECT DISTINCT * FROM recordings) JOIN calls USING (accountcode)
    WHERE callstartdate <= eventdate
    QUALIFY row_number() OVER (
        PARTITION BY accountcode, recfilename, eventdate ORDER BY callstartdate DESC, uniqueid, phonenumber, agentid
    ) = 1
)
SELECT accountcode, recfilename, eventdate, uniqueid, callstartdate, phonenumber,
       (SELECT min(name) FROM agents WHERE id = agentid) AS agent_name,
       EXISTS (FROM phone_history WHERE t1 = phonenumber) AS in_history,
       (SELECT first(merchantid ORDER BY src, merchantid) FROM merchant_history h
        WHERE h.accountcode = tied.accountcode AND merchantid IS NOT NULL) AS merchantid
FROM tied
"""
