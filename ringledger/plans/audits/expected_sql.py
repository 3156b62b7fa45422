"""Reference DuckDB queries for the audit jobs. Tests compare each job's output against them."""

from ringledger.functions.duckdb_sql import file_name, format_hms_sql, strip_unicode_sql
from ringledger.plans.exports.expected_sql import PRIOR_DAY_MANIFEST_BACKFILL_SQL
from ringledger.schemas import MANIFEST_TABLES, SCHEMAS, TEXT

MANIFEST_EXCLUSION_FUNNEL_SQL = """
SELECT call_day, reason, count(*) AS call_count
FROM (
    SELECT callstartdate::DATE AS call_day,
           CASE WHEN callstartdate IS NULL THEN 'no_start'
                WHEN ifnull(calltype, '') NOT IN ('IN', 'OUT') THEN 'other_type'
                WHEN accountcode IS NULL THEN 'no_accountcode'
                WHEN NOT EXISTS (FROM recordings r WHERE r.accountcode = c.accountcode) THEN 'never_recorded'
                WHEN NOT EXISTS (
                    FROM recordings r WHERE r.accountcode = c.accountcode AND eventdate::DATE = callstartdate::DATE
                ) THEN 'not_same_day'
                ELSE 'listed' END AS reason
    FROM calls c
)
GROUP BY ALL
"""

ORPHAN_RECORDINGS_SQL = """
SELECT *,
       CASE WHEN accountcode IS NULL THEN 'no_accountcode'
            WHEN eventdate IS NULL THEN 'no_eventdate'
            WHEN NOT EXISTS (FROM calls c WHERE c.accountcode = r.accountcode) THEN 'unknown_account'
            ELSE 'not_same_day' END AS reason,
       (SELECT callstartdate FROM calls c
        WHERE c.accountcode = r.accountcode AND eventdate IS NOT NULL
        ORDER BY abs(epoch_us(callstartdate) - epoch_us(eventdate)), callstartdate LIMIT 1) AS nearest_start
FROM recordings r
WHERE NOT EXISTS (FROM calls c WHERE c.accountcode = r.accountcode AND callstartdate::DATE = eventdate::DATE)
"""

RECORDING_COVERAGE_SQL = """
WITH daily AS (
    SELECT campid, callstartdate::DATE AS call_day, count(*) AS connected_calls,
           count(*) FILTER (accountcode IN (
               SELECT accountcode FROM recordings WHERE recfilename <> '' AND NOT ends_with(recfilename, '/')
           )) AS recorded_calls
    FROM calls WHERE callduration > 0 AND callstartdate IS NOT NULL GROUP BY 1, 2
)
SELECT *, recorded_calls / connected_calls AS coverage,
       (SELECT sum(recorded_calls) / sum(connected_calls) FROM daily o
        WHERE o.campid IS NOT DISTINCT FROM d.campid AND d.call_day - o.call_day BETWEEN 0 AND 6) AS coverage_7d
FROM daily d
"""

RECORDER_OUTAGES_SQL = """
WITH starts AS (
    SELECT campid, callstartdate, count(*) FILTER (accountcode IN (SELECT accountcode FROM recordings)) = 0 AS silent
    FROM calls
    WHERE callduration > 0 AND campid IS NOT NULL AND accountcode IS NOT NULL AND callstartdate IS NOT NULL
    GROUP BY 1, 2
), runs AS (
    SELECT *, lead(callstartdate) OVER by_time AS next_start, count(*) FILTER (NOT silent) OVER by_time AS run
    FROM starts WINDOW by_time AS (PARTITION BY campid ORDER BY callstartdate)
)
SELECT campid, min(callstartdate) AS first_start, max(callstartdate) AS last_start, count(*) AS silent_starts,
       last(next_start ORDER BY callstartdate) AS recovered_at
FROM runs WHERE silent GROUP BY campid, run HAVING count(*) >= 3
"""

RECORDING_LAG_DISTRIBUTION_SQL = """
WITH tied AS (
    SELECT eventdate, (SELECT max(callstartdate) FROM calls c
                       WHERE c.accountcode = r.accountcode AND callstartdate <= eventdate) AS started
    FROM recordings r
), daily AS (
    SELECT started::DATE AS call_day, count(*) AS n, count(*) FILTER (eventdate::DATE > started::DATE) AS late,
           list_sort(list((epoch_us(eventdate) - epoch_us(started)) // 1000000)) AS lags
    FROM tied WHERE started IS NOT NULL GROUP BY ALL
)
SELECT call_day, n AS recording_count, lags[(n * 50 + 99) // 100] AS p50_seconds,
       lags[(n * 95 + 99) // 100] AS p95_seconds, lags[(n * 99 + 99) // 100] AS p99_seconds,
       lags[n] AS max_seconds, late AS after_midnight
FROM daily
"""

HISTORY_FANOUT_AUDIT_SQL = """
SELECT *, extra_rows / sum(extra_rows) OVER () AS extra_share
FROM (
    SELECT phonenumber, count(*) AS pair_count, history_rows, count(*) * (history_rows - 1) AS extra_rows
    FROM calls
    JOIN recordings USING (accountcode)
    JOIN (SELECT t1, count(*) AS history_rows FROM phone_history GROUP BY t1) ON t1 = phonenumber
    WHERE calltype IN ('IN', 'OUT') AND callstartdate::DATE = eventdate::DATE AND history_rows > 1
    GROUP BY phonenumber, history_rows
)
"""

MERCHANT_CONFLICTS_SQL = """
WITH RECURSIVE combination AS (
    SELECT DISTINCT accountcode, NULL::VARCHAR AS winner, 0 AS next_src FROM merchant_history
    UNION ALL
    SELECT c.accountcode, ifnull(winner, merchantid), next_src + 1
    FROM combination c LEFT JOIN merchant_history h ON h.accountcode = c.accountcode AND src = next_src
    WHERE next_src < 10
)
SELECT accountcode, winner AS merchantid, count(*) AS combinations,
       (sum(count(*)) OVER account)::BIGINT AS total_combinations, count(*) OVER account > 1 AS ambiguous
FROM combination WHERE next_src = 10 GROUP BY accountcode, winner
WINDOW account AS (PARTITION BY accountcode)
QUALIFY total_combinations > 1
"""

TICKET_ID_PROVENANCE_SQL = rf"""
WITH listed AS (
    SELECT callstartdate::DATE AS report_day, uniqueid,
           (SELECT min(ticketid) FROM crm_tickets WHERE phone1 = phonenumber) AS ticket
    FROM calls c
    WHERE calltype IN ('IN', 'OUT')
      AND EXISTS (FROM recordings r WHERE r.accountcode = c.accountcode AND eventdate::DATE = callstartdate::DATE)
)
SELECT report_day,
       CASE WHEN ticket IS NOT NULL THEN 'crm' WHEN uniqueid IS NOT NULL THEN 'call' ELSE 'none' END AS origin,
       CASE WHEN candidate = '' THEN 'empty' WHEN regexp_full_match(candidate, '\p{{Nd}}{{10,}}') THEN 'numeric'
            ELSE 'kept' END AS outcome,
       count(*) AS call_count
FROM (SELECT *, {strip_unicode_sql("ifnull(ticket, uniqueid)")} AS candidate FROM listed)
GROUP BY ALL
"""

FILE_NAME_COLLISIONS_SQL = f"""
SELECT eventdate::DATE AS log_day, {file_name("recfilename")} AS file_name,
       count(DISTINCT recfilename) AS path_count, count(DISTINCT accountcode) AS account_count,
       min(recfilename) AS first_path, max(recfilename) AS last_path
FROM recordings WHERE eventdate IS NOT NULL AND file_name <> '' GROUP BY ALL HAVING path_count > 1
"""

AMBIGUOUS_CRM_TICKETS_SQL = """
SELECT *, (SELECT count(*) FROM calls WHERE phonenumber = phone1 AND calltype IN ('IN', 'OUT')) AS affected_calls
FROM (
    SELECT phone1, count(*) AS crm_rows, count(DISTINCT [ticketid]) AS ticket_values,
           min(ticketid) AS first_ticket, max(ticketid) AS last_ticket
    FROM crm_tickets WHERE phone1 IS NOT NULL GROUP BY ALL HAVING ticket_values > 1
)
"""

DIMENSION_INTEGRITY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS lookup_table, id AS lookup_id, if(listed IS NULL, 'missing', 'repeated') AS problem,
           ifnull(listed, 0) AS lookup_rows, ifnull(used, 0) AS call_count, first_call, last_call
    FROM (SELECT id, count(*) AS listed FROM {table} GROUP BY id)
    FULL JOIN (
        SELECT {column} AS id, count(*) AS used, min(callstartdate) AS first_call, max(callstartdate) AS last_call
        FROM calls GROUP BY 1
    ) USING (id)
    WHERE id IS NOT NULL AND listed IS DISTINCT FROM 1
    """
    for table, column in [
        ("agents", "agentid"),
        ("campaigns", "campid"),
        ("dispositions", "dispoid"),
    ]
)

SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(*) FILTER (words = '') AS empty_count,
           count(DISTINCT cell) AS distinct_count, ifnull(max(copies), 0) AS top_count,
           max(length(words))::INT AS max_length
    FROM (
        SELECT {field.name} AS cell, {field.name if field.dataType == TEXT else "NULL::VARCHAR"} AS words,
               count({field.name}) OVER (PARTITION BY {field.name}) AS copies
        FROM {table}
    )
    """
    for table, schema in SCHEMAS.items()
    for field in schema
    if table in MANIFEST_TABLES
)

PHONE_FORMAT_MISMATCHES_SQL = r"""
WITH spellings AS (
    SELECT origin, phone, right(regexp_replace(phone, '\D', '', 'g'), 10) AS normal_form, count(*) AS n
    FROM (
        SELECT 'calls' AS origin, phonenumber AS phone FROM calls
        UNION ALL SELECT 'phone_history', t1 FROM phone_history
        UNION ALL SELECT 'crm_tickets', phone1 FROM crm_tickets
    )
    WHERE length(normal_form) = 10 GROUP BY ALL
)
SELECT c.phone AS phonenumber, o.origin AS source_table, normal_form,
       sum(if(o.phone = c.phone, 0, o.n))::BIGINT AS missed_rows,
       sum(if(o.phone = c.phone, o.n, 0))::BIGINT AS exact_rows, c.n AS call_count
FROM spellings c JOIN spellings o USING (normal_form)
WHERE c.origin = 'calls' AND o.origin <> 'calls'
GROUP BY ALL HAVING missed_rows > 0
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH latest AS (
    SELECT reportday AS report_day, max(deliveryid) AS deliveryid FROM deliveries GROUP BY ALL
), sent AS (
    SELECT report_day, created, {format_hms_sql("ifnull(seconds, 0)")}, [ifnull(cell, '') FOR cell IN
        [accountcode, filename, ticketid, direction, phonenumber, agent, t1, campaign, disposition]]
    FROM delivered_records JOIN latest USING (deliveryid)
), due AS (
    SELECT CREATED::DATE AS report_day, CREATED::TIMESTAMP, callDuration,
           [key1, fileName, ticketId, callType, ANI, agentID, T1, campaign, disposition_name]
    FROM ({PRIOR_DAY_MANIFEST_BACKFILL_SQL})
), days AS (
    SELECT report_day, deliveryid,
           (SELECT count(*) FROM sent r WHERE r.report_day = d.report_day) AS published_records,
           (SELECT count(*) FROM due r WHERE r.report_day = d.report_day) AS current_records,
           (SELECT count(*) FROM (FROM due EXCEPT ALL FROM sent) WHERE report_day = d.report_day) AS missing_records,
           (SELECT count(*) FROM (FROM sent EXCEPT ALL FROM due) r WHERE r.report_day = d.report_day) AS surplus_records
    FROM (FROM latest FULL JOIN (SELECT DISTINCT report_day FROM due) USING (report_day)) d
)
SELECT *, CASE WHEN deliveryid IS NULL THEN 'undelivered' WHEN missing_records + surplus_records = 0 THEN 'fresh'
               ELSE 'stale' END AS status
FROM days
"""
