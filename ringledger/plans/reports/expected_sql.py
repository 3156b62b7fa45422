"""Reference implementations of the reports in DuckDB SQL. Tests compare job output against these queries."""

_SUCCESS_PREDICATE = (
    "ifnull(dispoid IN (SELECT id FROM dispositions WHERE type = 'SUCCESS'), false)"
)
_CONTACTS_SUBQUERY = (
    "(FROM calls WHERE phonenumber <> '' AND callstartdate IS NOT NULL)"
)

CALLER_LANGUAGE_PROFILE_SQL = """
SELECT t1 AS phonenumber, sum(n)::BIGINT AS history_rows, count(*)::INT AS language_count,
       first(src ORDER BY n DESC, src) AS main_src, max(n) / sum(n) AS main_share, inbound_calls
FROM (SELECT t1, src, count(*) AS n FROM phone_history WHERE t1 <> '' GROUP BY ALL)
JOIN (SELECT phonenumber AS t1, count(*) AS inbound_calls FROM calls WHERE calltype = 'IN' GROUP BY ALL) USING (t1)
GROUP BY ALL
"""

REPEAT_CALL_RATE_SQL = f"""
WITH contact AS (SELECT DISTINCT phonenumber, callstartdate, campid FROM {_CONTACTS_SUBQUERY} WHERE calltype = 'IN')
SELECT campid, callstartdate::DATE AS call_day, count(*) AS contacts, count(*) FILTER (later > 0) AS repeated_contacts,
       repeated_contacts / contacts AS repeat_rate
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY phonenumber ORDER BY callstartdate
        RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 72 HOUR FOLLOWING
    ) AS later
    FROM contact
)
GROUP BY 1, 2
"""

MISSED_CALL_CALLBACKS_SQL = f"""
SELECT DISTINCT ON (m.phonenumber, m.callstartdate)
       m.phonenumber, m.callstartdate AS missed_at, o.callstartdate AS callback_at,
       (epoch_us(callback_at) - epoch_us(missed_at)) // 1000000 AS wait_seconds, o.agentid AS callback_agentid
FROM (FROM {_CONTACTS_SUBQUERY} WHERE calltype = 'IN' AND agentid IS NULL) m
LEFT JOIN (FROM calls WHERE calltype = 'OUT') o
  ON o.phonenumber = m.phonenumber
 AND o.callstartdate > m.callstartdate AND o.callstartdate <= m.callstartdate + INTERVAL 24 HOUR
ORDER BY m.phonenumber, m.callstartdate, o.callstartdate, o.agentid
"""

DIAL_ATTEMPTS_TO_SUCCESS_SQL = f"""
WITH attempts AS (
    SELECT campid, phonenumber, callstartdate, bool_or({_SUCCESS_PREDICATE}) AS won
    FROM {_CONTACTS_SUBQUERY} WHERE calltype = 'OUT' AND campid IS NOT NULL GROUP BY 1, 2, 3
), numbered AS (
    SELECT *, row_number() OVER series AS attempt_no, sum(won::INT) OVER series - won::INT AS earlier_wins
    FROM attempts WINDOW series AS (PARTITION BY campid, phonenumber ORDER BY callstartdate)
)
SELECT *, phones_won / phones_tried AS success_rate,
       sum(phones_won) OVER campaign / first(phones_tried) OVER campaign AS cumulative_rate
FROM (
    SELECT campid, attempt_no, count(*) AS phones_tried, count(*) FILTER (won) AS phones_won
    FROM numbered WHERE earlier_wins = 0 GROUP BY ALL
)
WINDOW campaign AS (PARTITION BY campid ORDER BY attempt_no)
"""

CONTACT_FREQUENCY_BREACHES_SQL = f"""
SELECT phonenumber, callstartdate::DATE AS call_day, count(*) AS breaching_dials, max(recent) AS peak_load,
       min(callstartdate) AS first_breach
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY phonenumber ORDER BY epoch_us(callstartdate) RANGE 86399999999 PRECEDING
    ) AS recent
    FROM (SELECT DISTINCT phonenumber, callstartdate FROM {_CONTACTS_SUBQUERY} WHERE calltype = 'OUT')
)
WHERE recent > 3 GROUP BY ALL
"""

AGENT_DAILY_SCORECARD_SQL = f"""
WITH handled AS (
    SELECT *, callstartdate::DATE AS call_day, {_SUCCESS_PREDICATE} AS won,
           (SELECT min(name) FROM agents WHERE id = agentid) AS agent_name,
           EXISTS (
               FROM recordings r WHERE r.accountcode = c.accountcode AND eventdate::DATE = callstartdate::DATE
           ) AS recorded
    FROM calls c WHERE agentid IS NOT NULL AND callstartdate IS NOT NULL
)
SELECT call_day, agentid, agent_name, count(*) AS call_count,
       count(*) FILTER (calltype = 'IN') AS inbound_calls, count(*) FILTER (calltype = 'OUT') AS outbound_calls,
       sum(greatest(callduration, 0))::BIGINT AS talk_seconds,
       avg(callduration) FILTER (callduration > 0) AS mean_talk_seconds,
       count(*) FILTER (won) AS successes, count(*) FILTER (recorded) AS recorded_calls,
       (rank() OVER (PARTITION BY call_day ORDER BY successes DESC))::INT AS day_rank
FROM handled GROUP BY 1, 2, 3
"""

AGENT_OCCUPANCY_SQL = """
WITH covered AS (
    SELECT DISTINCT agentid, callstartdate::DATE AS call_day,
           epoch(date_trunc('second', callstartdate))::BIGINT + unnest(range(callduration)) AS tick
    FROM calls WHERE agentid IS NOT NULL AND callstartdate IS NOT NULL AND callduration BETWEEN 1 AND 14400
)
SELECT agentid, call_day, count(*) AS busy_seconds, max(tick) + 1 - min(tick) AS span_seconds,
       ifnull(max(gap), 0) AS longest_idle_seconds, busy_seconds / span_seconds AS occupancy
FROM (SELECT *, tick - 1 - lag(tick) OVER (PARTITION BY agentid, call_day ORDER BY tick) AS gap FROM covered)
GROUP BY 1, 2
"""

REVIEW_POPULATION_SQL = """
SELECT DISTINCT agentid, callstartdate::DATE AS call_day, recfilename
FROM calls JOIN recordings USING (accountcode)
WHERE callstartdate::DATE = eventdate::DATE AND agentid IS NOT NULL AND calltype IN ('IN', 'OUT')
  AND callduration > 0 AND recfilename <> ''
"""

CAMPAIGN_DISPOSITION_MIX_SQL = """
SELECT campid, dispoid, (SELECT min(name) FROM campaigns c WHERE c.id = campid) AS campaign_name,
       type AS disposition_type, name AS disposition_name, call_count,
       call_count / sum(call_count) OVER (PARTITION BY campid) AS campaign_share,
       campaign_share / (sum(call_count) OVER (PARTITION BY dispoid) / sum(call_count) OVER ()) AS lift
FROM (SELECT campid, dispoid, count(*) AS call_count FROM calls GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT ON (id) * FROM dispositions ORDER BY id, type, name) ON id = dispoid
"""

CALL_VOLUME_ROLLUP_SQL = """
SELECT (4 - grouping(call_day) - grouping(call_type) - grouping(campid) - grouping(dnis))::INT AS depth,
       call_day, call_type, campid, dnis, count(*) AS call_count,
       sum(greatest(callduration, 0))::BIGINT AS talk_seconds, count(DISTINCT nullif(phonenumber, '')) AS phone_count
FROM (
    SELECT *, callstartdate::DATE AS call_day, calltype || if(calltype IN ('IN', 'OUT'), 'BOUND', '') AS call_type
    FROM calls
)
GROUP BY ROLLUP (call_day, call_type, campid, dnis) HAVING count(*) > 0
"""

PEAK_CONCURRENT_CALLS_SQL = """
WITH spans AS (
    SELECT callstartdate AS begins, callstartdate + to_seconds(callduration) AS ends
    FROM (SELECT DISTINCT * FROM calls) WHERE callstartdate IS NOT NULL AND callduration BETWEEN 1 AND 14400
), changes AS (
    SELECT begins AS instant, 1 AS change FROM spans
    UNION ALL SELECT ends, -1 FROM spans
    UNION ALL SELECT unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)), 0 FROM spans
)
SELECT date_trunc('hour', instant) AS hour_start, max(busy)::BIGINT AS peak_calls,
       first(instant ORDER BY busy DESC, instant) AS peak_at
FROM (SELECT instant, sum(sum(change)) OVER (ORDER BY instant) AS busy FROM changes GROUP BY instant)
WHERE busy > 0 GROUP BY ALL
"""

TRANSFER_FLOWS_SQL = f"""
WITH legs AS (
    SELECT DISTINCT * FROM calls WHERE accountcode IS NOT NULL AND callstartdate IS NOT NULL AND campid IS NOT NULL
), traced AS (
    SELECT (SELECT first(campid ORDER BY callstartdate DESC, campid) FROM legs p
            WHERE p.accountcode = t.accountcode AND p.callstartdate < t.callstartdate) AS from_campid,
           campid AS to_campid, {_SUCCESS_PREDICATE} AS won
    FROM legs t WHERE calltype = 'TRANSFER'
)
SELECT from_campid, to_campid, count(*) AS transfers, count(*) FILTER (won) AS successes,
       count(*) / sum(count(*)) OVER (PARTITION BY from_campid) AS from_share
FROM traced WHERE from_campid IS NOT NULL GROUP BY 1, 2
"""

CAMPAIGN_VOLUME_ANOMALIES_SQL = """
WITH daily AS (
    SELECT campid, callstartdate::DATE AS call_day, count(*) AS n
    FROM calls WHERE campid IS NOT NULL AND callstartdate IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT campid, call_day, ifnull(n, 0) AS call_count
    FROM (SELECT DISTINCT campid, unnest((SELECT list(DISTINCT call_day) FROM daily)) AS call_day FROM daily)
    LEFT JOIN daily USING (campid, call_day)
)
SELECT *, CASE WHEN call_count > 2 * baseline AND call_count - baseline >= 5 THEN 'surge'
               WHEN call_count < baseline / 2 AND baseline - call_count >= 5 THEN 'drop' ELSE 'normal' END AS verdict
FROM (
    SELECT *, (SELECT median(call_count) FROM grid o
               WHERE o.campid = g.campid AND o.call_day <> g.call_day AND isodow(o.call_day) = isodow(g.call_day)
              ) AS baseline
    FROM grid g
)
"""

MERCHANT_CONTACT_SUMMARY_SQL = """
SELECT merchantid, count(*) AS call_count, count(DISTINCT nullif(phonenumber, '')) AS phone_count,
       sum(greatest(callduration, 0))::BIGINT AS talk_seconds, min(callstartdate) AS first_call,
       max(callstartdate) AS last_call, first(dispoid ORDER BY callstartdate DESC, dispoid) AS last_dispoid
FROM calls
JOIN (
    SELECT DISTINCT ON (accountcode) * FROM merchant_history WHERE merchantid IS NOT NULL
    ORDER BY accountcode, src, merchantid
) USING (accountcode)
WHERE callstartdate IS NOT NULL AND merchantid <> '' GROUP BY ALL
"""

MERCHANT_PHONE_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT phonenumber, merchantid FROM calls JOIN merchant_history USING (accountcode)
    WHERE accountcode <> '' AND phonenumber <> '' AND merchantid <> ''
), own_lines AS (
    FROM links QUALIFY count(*) OVER (PARTITION BY phonenumber) <= 20
), reach AS (
    SELECT merchantid, merchantid AS reached FROM links
    UNION
    SELECT reach.merchantid, there.merchantid
    FROM reach JOIN own_lines here ON here.merchantid = reached JOIN own_lines there USING (phonenumber)
)
SELECT reach.merchantid, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_merchants,
       count(DISTINCT phonenumber) AS cluster_phones
FROM reach LEFT JOIN own_lines ON own_lines.merchantid = reached GROUP BY ALL
"""
