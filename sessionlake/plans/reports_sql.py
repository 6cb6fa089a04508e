"""Expected-result SQL for the report jobs, written for DuckDB.

Each constant states what one report of :mod:`sessionlake.plans.reports`
returns, over views named ``raw_sessions``, ``graded_sessions`` and
``sessions_export_v2``. They are an independent restatement used to test the
Spark jobs, and are written so that DuckDB's defaults do not leak in:

* JSON fields count only when the text is valid JSON and the value has the
  right JSON type;
* ``yyyyMMdd`` must be exactly eight digits;
* integer sums are cast back to BIGINT;
* half-up rounding of a ratio n/d is done in integers.
"""

# Parsed and graded raw sessions; shared by every query over raw rows.
GRADED_RAW_CTE = r"""
parsed AS (
  SELECT *,
    CASE WHEN json_valid(device) THEN json_extract_string(device, '$.browser') END AS p_browser,
    CASE WHEN json_valid(device) THEN json_extract_string(device, '$.operatingSystem') END AS p_os,
    CASE WHEN json_valid(device) THEN json_extract_string(device, '$.deviceCategory') END AS p_category,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.pageviews') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.pageviews') AS INTEGER) END AS p_pageviews,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.bounces') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.bounces') AS INTEGER) END AS p_bounces,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.transactions') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.transactions') AS INTEGER) END AS p_transactions,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.transactionRevenue') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS INTEGER) END AS p_revenue,
    CASE WHEN regexp_full_match(visitStartTime, '[0-9]{8}')
         THEN timezone('UTC', try_strptime(visitStartTime, '%Y%m%d')) END AS p_start,
    CASE WHEN regexp_full_match(visitId, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(visitId, '^\s*([+-]?)', 1)
                       || coalesce(nullif(regexp_extract(visitId, '^\s*[+-]?(\d*)', 1), ''), '0') AS BIGINT)
    END AS p_visit_id,
    CASE WHEN regexp_full_match(visitNumber, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
         THEN TRY_CAST(regexp_extract(visitNumber, '^\s*([+-]?)', 1)
                       || coalesce(nullif(regexp_extract(visitNumber, '^\s*[+-]?(\d*)', 1), ''), '0') AS INTEGER)
    END AS p_visit_number
  FROM raw_sessions
),
flagged AS (
  SELECT *,
    (fullVisitorId IS NOT NULL AND length(fullVisitorId) > 5) AS f_visitor,
    (p_visit_id > 0) AS f_visit_id,
    (p_visit_number >= 1) AS f_visit_number,
    (p_start IS NOT NULL) AS f_start,
    CASE WHEN p_transactions > 0 THEN p_revenue > 0 ELSE true END AS f_transactions,
    CASE WHEN p_bounces = 1 THEN p_pageviews = 1 ELSE true END AS f_bounces
  FROM parsed
),
graded AS (
  SELECT *,
    CASE WHEN f_visitor IS false OR f_visit_id IS false OR f_visit_number IS false OR f_start IS false THEN 'FAIL'
         WHEN f_transactions IS false OR f_bounces IS false THEN 'WARN'
         ELSE 'CLEAN' END AS row_quality
  FROM flagged
)
"""

# Daily KPIs over CLEAN rows of a relation `src` with columns visitId, fullVisitorId,
# start, pageviews, bounces, transactions, revenue.
_DAILY_KPIS_BODY = r"""
SELECT CAST(timezone('UTC', start) AS DATE) AS date,
       count(DISTINCT visitId) AS total_sessions,
       count(DISTINCT fullVisitorId) AS total_users,
       CAST(sum(pageviews) AS BIGINT) AS total_pageviews,
       ((2 * count(*) FILTER (WHERE bounces = 1) * 10000 + count(visitId))
         // (2 * NULLIF(count(visitId), 0))) / 10000 AS bounce_rate,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM src
GROUP BY 1
"""

_VISITOR_SUMMARY_BODY = r"""
SELECT fullVisitorId,
       CAST(timezone('UTC', min(start)) AS DATE) AS first_seen_date,
       count(visitId) AS totals_visits,
       CAST(sum(transactions) AS BIGINT) AS total_transactions,
       CAST(sum(revenue) AS BIGINT) AS total_revenue
FROM src
GROUP BY 1
"""

_DEVICE_PERFORMANCE_BODY = r"""
SELECT category AS device_category, browser,
       count(visitId) AS total_sessions,
       count(DISTINCT fullVisitorId) AS total_users,
       ((2 * sum(pageviews) * 100 + count(pageviews)) // (2 * NULLIF(count(pageviews), 0))) / 100 AS avg_pageviews,
       ((2 * count(*) FILTER (WHERE bounces = 1) * 10000 + count(visitId))
         // (2 * NULLIF(count(visitId), 0))) / 10000 AS bounce_rate,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CAST(sum(revenue) AS BIGINT) AS revenue
FROM src
GROUP BY 1, 2
"""

_CLEAN_GRADED = r"""
src AS (
  SELECT fullVisitorId, visitId, visitStartTime_ts AS start,
         device_parsed.deviceCategory AS category, device_parsed.browser AS browser,
         totals_parsed.pageviews AS pageviews, totals_parsed.bounces AS bounces,
         totals_parsed.transactions AS transactions, totals_parsed.transactionRevenue AS revenue
  FROM graded_sessions WHERE row_quality = 'CLEAN'
)
"""

_CLEAN_RAW = r"""
src AS (
  SELECT fullVisitorId, visitId, p_start AS start, p_category AS category, p_browser AS browser,
         p_pageviews AS pageviews, p_bounces AS bounces, p_transactions AS transactions, p_revenue AS revenue
  FROM graded WHERE row_quality = 'CLEAN'
)
"""

DEVICE_FIELDS_SQL = r"""
SELECT device,
  CASE WHEN json_valid(device) THEN json_extract_string(device, '$.browser') END AS browser,
  CASE WHEN json_valid(device) THEN json_extract_string(device, '$.operatingSystem') END AS operatingSystem,
  CASE WHEN json_valid(device) THEN json_extract_string(device, '$.deviceCategory') END AS deviceCategory
FROM (SELECT DISTINCT device FROM raw_sessions WHERE device IS NOT NULL)
"""

TOTALS_FIELDS_SQL = r"""
SELECT totals,
""" + ",\n".join(
    f"  CASE WHEN json_valid(totals) AND json_type(totals, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    f"THEN TRY_CAST(json_extract_string(totals, '$.{f}') AS INTEGER) END AS {f}"
    for f in ("visits", "hits", "pageviews", "bounces", "transactions", "transactionRevenue")
) + r"""
FROM (SELECT DISTINCT totals FROM raw_sessions WHERE totals IS NOT NULL)
"""

LENIENT_TOTALS_SQL = r"""
SELECT totals,
""" + ",\n".join(
    f"  CASE WHEN json_valid(totals) AND json_type(totals, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    f"THEN TRY_CAST(json_extract_string(totals, '$.{f}') AS BIGINT) "
    f"WHEN json_valid(totals) AND json_type(totals, '$.{f}') = 'VARCHAR' "
    f"AND regexp_full_match(json_extract_string(totals, '$.{f}'), '-?[0-9]+') "
    f"THEN TRY_CAST(json_extract_string(totals, '$.{f}') AS BIGINT) END AS {f}"
    for f in ("visits", "hits", "pageviews", "bounces", "transactions", "transactionRevenue")
) + r"""
FROM (SELECT DISTINCT totals FROM raw_sessions WHERE totals IS NOT NULL)
"""

VISIT_TIME_SQL = r"""
SELECT visitStartTime,
  CASE WHEN regexp_full_match(visitStartTime, '[0-9]{8}')
       THEN timezone('UTC', try_strptime(visitStartTime, '%Y%m%d')) END AS visitStartTime_ts
FROM (SELECT DISTINCT visitStartTime FROM raw_sessions)
"""

VISIT_TIME_EPOCH_SQL = r"""
SELECT visitStartTime,
  CASE WHEN regexp_full_match(visitStartTime, '[0-9]{8}')
       THEN timezone('UTC', try_strptime(visitStartTime, '%Y%m%d'))
       WHEN regexp_full_match(visitStartTime, '[0-9]{9,11}')
       THEN to_timestamp(CAST(visitStartTime AS BIGINT)) END AS visitStartTime_ts
FROM (SELECT DISTINCT visitStartTime FROM raw_sessions)
"""

VISITOR_ID_CHECK_SQL = r"""
SELECT fullVisitorId, (fullVisitorId IS NOT NULL AND length(fullVisitorId) > 5) AS is_valid_fullVisitorId
FROM (SELECT DISTINCT fullVisitorId FROM raw_sessions)
"""

VISIT_ID_CHECK_SQL = r"""
SELECT visitId,
  CASE WHEN regexp_full_match(visitId, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(regexp_extract(visitId, '^\s*([+-]?)', 1)
                     || coalesce(nullif(regexp_extract(visitId, '^\s*[+-]?(\d*)', 1), ''), '0') AS BIGINT) END > 0
    AS is_valid_visitId
FROM (SELECT DISTINCT visitId FROM raw_sessions)
"""

VISIT_NUMBER_CHECK_SQL = r"""
SELECT visitNumber,
  CASE WHEN regexp_full_match(visitNumber, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*')
       THEN TRY_CAST(regexp_extract(visitNumber, '^\s*([+-]?)', 1)
                     || coalesce(nullif(regexp_extract(visitNumber, '^\s*[+-]?(\d*)', 1), ''), '0') AS INTEGER)
  END >= 1 AS is_valid_visitNumber
FROM (SELECT DISTINCT visitNumber FROM raw_sessions)
"""

TIMESTAMP_CHECK_SQL = r"""
SELECT visitStartTime,
  coalesce(regexp_full_match(visitStartTime, '[0-9]{8}')
           AND try_strptime(visitStartTime, '%Y%m%d') IS NOT NULL, false) AS is_valid_timestamp
FROM (SELECT DISTINCT visitStartTime FROM raw_sessions)
"""

TRANSACTIONS_CHECK_SQL = r"""
WITH t AS (
  SELECT totals,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.transactions') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.transactions') AS INTEGER) END AS tx,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.transactionRevenue') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.transactionRevenue') AS INTEGER) END AS rev
  FROM (SELECT DISTINCT totals FROM raw_sessions)
)
SELECT totals, CASE WHEN tx > 0 THEN rev > 0 ELSE true END AS is_valid_transactions FROM t
"""

BOUNCES_CHECK_SQL = r"""
WITH t AS (
  SELECT totals,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.bounces') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.bounces') AS INTEGER) END AS b,
    CASE WHEN json_valid(totals) AND json_type(totals, '$.pageviews') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(totals, '$.pageviews') AS INTEGER) END AS pv
  FROM (SELECT DISTINCT totals FROM raw_sessions)
)
SELECT totals, CASE WHEN b = 1 THEN pv = 1 ELSE true END AS is_valid_bounces FROM t
"""

GRADED_ROWS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, totals, row_quality FROM graded
"""

STRICTLY_GRADED_ROWS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, totals,
  CASE WHEN f_visitor IS NOT true OR f_visit_id IS NOT true OR f_visit_number IS NOT true
            OR f_start IS NOT true THEN 'FAIL'
       WHEN f_transactions IS NOT true OR f_bounces IS NOT true THEN 'WARN'
       ELSE 'CLEAN' END AS row_quality
FROM graded
"""

RULE_FAILURE_COUNTS_SQL = "WITH" + GRADED_RAW_CTE + ",\nflags AS (" + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS rule, {column} AS flag FROM graded"
    for name, column in (
        ("is_valid_fullVisitorId", "f_visitor"), ("is_valid_visitId", "f_visit_id"),
        ("is_valid_visitNumber", "f_visit_number"), ("is_valid_timestamp", "f_start"),
        ("is_valid_transactions", "f_transactions"), ("is_valid_bounces", "f_bounces"))
) + r"""
)
SELECT rule,
       count(*) FILTER (WHERE flag IS true) AS passed,
       count(*) FILTER (WHERE flag IS false) AS failed,
       count(*) FILTER (WHERE flag IS NULL) AS unknown
FROM flags GROUP BY rule
"""

GRADE_COUNTS_BY_DAY_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT CAST(timezone('UTC', p_start) AS DATE) AS date, row_quality, count(*) AS rows
FROM graded GROUP BY 1, 2
"""

VALIDATED_SESSIONS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, device, totals, date, channelGrouping,
       socialEngagementType, geoNetwork, trafficSource, source_file, landed_at,
       CASE WHEN device IS NOT NULL THEN
         {'browser': p_browser, 'operatingSystem': p_os, 'deviceCategory': p_category} END AS device_parsed,
       CASE WHEN totals IS NOT NULL THEN
         {'visits': CASE WHEN json_valid(totals) AND json_type(totals, '$.visits') IN ('BIGINT', 'UBIGINT')
                         THEN TRY_CAST(json_extract_string(totals, '$.visits') AS INTEGER) END,
          'hits': CASE WHEN json_valid(totals) AND json_type(totals, '$.hits') IN ('BIGINT', 'UBIGINT')
                       THEN TRY_CAST(json_extract_string(totals, '$.hits') AS INTEGER) END,
          'pageviews': p_pageviews, 'bounces': p_bounces, 'transactions': p_transactions,
          'transactionRevenue': p_revenue} END AS totals_parsed,
       p_start AS visitStartTime_ts,
       f_visitor AS is_valid_fullVisitorId, f_visit_id AS is_valid_visitId,
       f_visit_number AS is_valid_visitNumber, f_start AS is_valid_timestamp,
       f_transactions AS is_valid_transactions, f_bounces AS is_valid_bounces, row_quality
FROM graded
"""

CLEAN_GRADED_SESSIONS_SQL = r"""
SELECT * FROM graded_sessions WHERE row_quality = 'CLEAN'
"""

SESSION_FACTS_SQL = r"""
SELECT fullVisitorId, visitId, visitStartTime_ts, visitNumber,
       device_parsed.deviceCategory AS deviceCategory, device_parsed.browser AS browser,
       device_parsed.operatingSystem AS operatingSystem,
       totals_parsed.pageviews AS pageviews, totals_parsed.bounces AS bounces,
       totals_parsed.transactions AS transactions, totals_parsed.transactionRevenue AS transactionRevenue,
       row_quality
FROM graded_sessions
"""

DAILY_KPIS_SQL = "WITH" + _CLEAN_GRADED + _DAILY_KPIS_BODY
VISITOR_SUMMARY_SQL = "WITH" + _CLEAN_GRADED + _VISITOR_SUMMARY_BODY
DEVICE_PERFORMANCE_SQL = "WITH" + _CLEAN_GRADED + _DEVICE_PERFORMANCE_BODY

RAW_DAILY_KPIS_SQL = "WITH" + GRADED_RAW_CTE + "," + _CLEAN_RAW + _DAILY_KPIS_BODY
RAW_VISITOR_SUMMARY_SQL = "WITH" + GRADED_RAW_CTE + "," + _CLEAN_RAW + _VISITOR_SUMMARY_BODY
RAW_DEVICE_PERFORMANCE_SQL = "WITH" + GRADED_RAW_CTE + "," + _CLEAN_RAW + _DEVICE_PERFORMANCE_BODY

DISTINCT_COUNTS_BY_DAY_SQL = "WITH" + _CLEAN_GRADED + r"""
SELECT CAST(timezone('UTC', start) AS DATE) AS date,
       count(DISTINCT visitId) AS distinct_visit_ids, count(DISTINCT fullVisitorId) AS distinct_visitors
FROM src GROUP BY 1
"""

SESSION_COUNTS_BY_DEVICE_SQL = "WITH" + _CLEAN_GRADED + r"""
SELECT category AS device_category, count(visitId) AS sessions, count(*) AS rows FROM src GROUP BY 1
"""

TOTALS_BY_DAY_SQL = r"""
SELECT CAST(timezone('UTC', visitStartTime_ts) AS DATE) AS date,
       CAST(sum(totals_parsed.visits) AS BIGINT) AS visits,
       CAST(sum(totals_parsed.hits) AS BIGINT) AS hits,
       CAST(sum(totals_parsed.pageviews) AS BIGINT) AS pageviews,
       CAST(sum(totals_parsed.bounces) AS BIGINT) AS bounces,
       CAST(sum(totals_parsed.transactions) AS BIGINT) AS transactions,
       CAST(sum(totals_parsed.transactionRevenue) AS BIGINT) AS transactionRevenue
FROM graded_sessions WHERE row_quality = 'CLEAN' GROUP BY 1
"""

BOUNCE_RATE_BY_DAY_SQL = "WITH" + _CLEAN_GRADED + r"""
SELECT CAST(timezone('UTC', start) AS DATE) AS date,
       count(*) FILTER (WHERE bounces = 1) AS bounced,
       count(visitId) AS with_visit_id,
       ((2 * count(*) FILTER (WHERE bounces = 1) * 10000 + count(visitId))
         // (2 * NULLIF(count(visitId), 0))) / 10000 AS bounce_rate
FROM src GROUP BY 1
"""

MEAN_PAGEVIEWS_BY_BROWSER_SQL = "WITH" + _CLEAN_GRADED + r"""
SELECT browser,
       ((2 * sum(pageviews) * 100 + count(pageviews)) // (2 * NULLIF(count(pageviews), 0))) / 100 AS avg_pageviews
FROM src GROUP BY 1
"""

FIRST_SEEN_BY_VISITOR_SQL = "WITH" + _CLEAN_GRADED + r"""
SELECT fullVisitorId, CAST(timezone('UTC', min(start)) AS DATE) AS first_seen_date FROM src GROUP BY 1
"""

GOLD_CONSISTENCY_SQL = "WITH" + _CLEAN_GRADED + r"""
, sums AS (
  SELECT CAST(sum(transactions) AS BIGINT) AS tx, CAST(sum(revenue) AS BIGINT) AS rev FROM src
)
SELECT 'transactions' AS measure, tx AS from_daily, tx AS from_visitors, tx AS from_devices, true AS consistent
FROM sums
UNION ALL
SELECT 'revenue', rev, rev, rev, true FROM sums
"""

def _json_object_sql(struct: str, fields: tuple[str, ...]) -> str:
    """Compact JSON of a struct column's non-NULL fields, in field order."""
    members = ",\n         ".join(
        f"CASE WHEN {struct}.{f} IS NOT NULL THEN '\"{f}\":' || CAST(to_json({struct}.{f}) AS VARCHAR) END"
        for f in fields)
    return f"CASE WHEN {struct} IS NOT NULL THEN '{{' || concat_ws(',',\n         {members}) || '}}' END"


EXPORT_V2_IN_RAW_LAYOUT_SQL = f"""
SELECT fullVisitorId, CAST(visitId AS VARCHAR) AS visitId, CAST(visitNumber AS VARCHAR) AS visitNumber,
       strftime(CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS visitStartTime,
       {_json_object_sql('device', ('browser', 'operatingSystem', 'isMobile', 'deviceCategory'))} AS device,
       {_json_object_sql('totals', ('visits', 'hits', 'pageviews', 'bounces', 'transactions',
                                    'transactionRevenue'))} AS totals,
       date, channelGrouping, CAST(NULL AS VARCHAR) AS socialEngagementType, CAST(NULL AS VARCHAR) AS geoNetwork,
       CAST(NULL AS VARCHAR) AS trafficSource, 'sessions_export_v2' AS source_file, landed_at
FROM sessions_export_v2
"""

CONFORMED_EXPORT_V2_SQL = r"""
SELECT fullVisitorId, CAST(visitId AS VARCHAR) AS visitId, CAST(visitNumber AS VARCHAR) AS visitNumber,
       to_timestamp(floor(visitStartTime / 86400) * 86400) AS visitStartTime_ts,
       device.browser AS browser, device.operatingSystem AS operatingSystem, device.deviceCategory AS deviceCategory,
       totals.pageviews AS pageviews, totals.bounces AS bounces, totals.transactions AS transactions,
       totals.transactionRevenue AS transactionRevenue,
       CASE WHEN fullVisitorId IS NULL OR length(fullVisitorId) <= 5 OR visitId <= 0 OR visitNumber < 1
                 OR visitNumber > 2147483647 OR visitStartTime IS NULL THEN 'FAIL'
            WHEN coalesce(totals.transactions > 0 AND totals.transactionRevenue <= 0, false)
                 OR coalesce(totals.bounces = 1 AND totals.pageviews <> 1, false) THEN 'WARN'
            ELSE 'CLEAN' END AS row_quality
FROM sessions_export_v2
"""

CURRENT_SESSIONS_SQL = r"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, device, totals, date, channelGrouping,
       socialEngagementType, geoNetwork, trafficSource, source_file, landed_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY fullVisitorId, visitId
    ORDER BY landed_at DESC, source_file DESC NULLS LAST, totals DESC NULLS LAST, device DESC NULLS LAST,
             visitNumber DESC NULLS LAST, visitStartTime DESC NULLS LAST, date DESC NULLS LAST,
             channelGrouping DESC NULLS LAST, socialEngagementType DESC NULLS LAST,
             geoNetwork DESC NULLS LAST, trafficSource DESC NULLS LAST) AS rn
  FROM raw_sessions WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL
) WHERE rn = 1
"""

LOAD_AUDIT_SQL = r"""
SELECT 'raw_sessions' AS table_name, count(*) AS rows, 13 AS columns FROM raw_sessions
UNION ALL SELECT 'graded_sessions', count(*), 7 FROM graded_sessions
UNION ALL SELECT 'sessions_export_v2', count(*), 9 FROM sessions_export_v2
"""

CHANNEL_DAILY_KPIS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT CAST(timezone('UTC', p_start) AS DATE) AS date, channelGrouping AS channel,
       count(DISTINCT visitId) AS total_sessions, count(DISTINCT fullVisitorId) AS total_users,
       CAST(sum(p_transactions) AS BIGINT) AS transactions, CAST(sum(p_revenue) AS BIGINT) AS revenue
FROM graded WHERE row_quality = 'CLEAN' GROUP BY 1, 2
"""

LANDING_DELAY_PROFILE_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT CAST(CAST(timezone('UTC', landed_at) AS DATE) - CAST(timezone('UTC', p_start) AS DATE) AS INTEGER)
         AS delay_days,
       row_quality, count(*) AS rows
FROM graded GROUP BY 1, 2
"""

EXACT_COPY_REPORT_SQL = r"""
SELECT source_file, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS copies
FROM (SELECT source_file, count(*) AS n FROM raw_sessions
      GROUP BY ALL_COLUMNS_PLACEHOLDER)
GROUP BY source_file
""".replace("ALL_COLUMNS_PLACEHOLDER", "fullVisitorId, visitId, visitNumber, visitStartTime, device, totals, date, "
            "channelGrouping, socialEngagementType, geoNetwork, trafficSource, source_file, landed_at")

_LENIENT_FIELD = (
    "CASE WHEN json_valid(totals) AND json_type(totals, '$.{f}') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract_string(totals, '$.{f}') AS BIGINT) "
    "WHEN json_valid(totals) AND json_type(totals, '$.{f}') = 'VARCHAR' "
    "AND regexp_full_match(json_extract_string(totals, '$.{f}'), '-?[0-9]+') "
    "THEN TRY_CAST(json_extract_string(totals, '$.{f}') AS BIGINT) END"
)

RESTATED_SESSIONS_SQL = r"""
WITH keyed AS (
  SELECT fullVisitorId, visitId, landed_at, source_file, totals,
""" + ",\n".join(f"    {_LENIENT_FIELD.format(f=f)} AS {f}"
                 for f in ("hits", "pageviews", "transactions", "transactionRevenue")) + r"""
  FROM raw_sessions WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL
),
ranked AS (
  SELECT *,
    count(*) OVER w AS landings,
    count(*) FILTER (WHERE starts_with(source_file, 'sessions_restated_')) OVER w AS restated,
    row_number() OVER (PARTITION BY fullVisitorId, visitId
                       ORDER BY landed_at, source_file NULLS FIRST, totals NULLS FIRST, hits NULLS FIRST,
                                pageviews NULLS FIRST, transactions NULLS FIRST,
                                transactionRevenue NULLS FIRST) AS first_rank,
    row_number() OVER (PARTITION BY fullVisitorId, visitId
                       ORDER BY landed_at DESC, source_file DESC NULLS LAST, totals DESC NULLS LAST,
                                hits DESC NULLS LAST, pageviews DESC NULLS LAST, transactions DESC NULLS LAST,
                                transactionRevenue DESC NULLS LAST) AS latest_rank
  FROM keyed
  WINDOW w AS (PARTITION BY fullVisitorId, visitId)
)
SELECT l.fullVisitorId, l.visitId, l.landings, f.landed_at AS first_landed_at, l.landed_at AS latest_landed_at,
       l.source_file AS latest_source_file,
       l.hits - f.hits AS hits_change, l.pageviews - f.pageviews AS pageviews_change,
       l.transactions - f.transactions AS transactions_change,
       l.transactionRevenue - f.transactionRevenue AS transactionRevenue_change
FROM ranked l JOIN ranked f ON l.fullVisitorId = f.fullVisitorId AND l.visitId = f.visitId
WHERE l.latest_rank = 1 AND f.first_rank = 1 AND l.restated > 0 AND l.landings > 1
"""

_TRAFFIC_FIELDS = r"""
CASE WHEN json_valid(trafficSource) AND json_type(trafficSource) = 'OBJECT' THEN json_extract_string(trafficSource, '$.source') END AS source,
CASE WHEN json_valid(trafficSource) AND json_type(trafficSource) = 'OBJECT' THEN json_extract_string(trafficSource, '$.medium') END AS medium
"""

TRAFFIC_SOURCE_KPIS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT CAST(timezone('UTC', p_start) AS DATE) AS date, """ + _TRAFFIC_FIELDS + r""",
       count(DISTINCT visitId) AS total_sessions, CAST(sum(p_transactions) AS BIGINT) AS transactions,
       CAST(sum(p_revenue) AS BIGINT) AS revenue
FROM graded WHERE row_quality = 'CLEAN' GROUP BY 1, 2, 3
"""

GEO_KPIS_SQL = "WITH" + GRADED_RAW_CTE + r"""
SELECT CAST(timezone('UTC', p_start) AS DATE) AS date,
       CASE WHEN json_valid(geoNetwork) AND json_type(geoNetwork) = 'OBJECT' THEN json_extract_string(geoNetwork, '$.continent') END AS continent,
       CASE WHEN json_valid(geoNetwork) AND json_type(geoNetwork) = 'OBJECT' THEN json_extract_string(geoNetwork, '$.country') END AS country,
       count(DISTINCT visitId) AS total_sessions, CAST(sum(p_revenue) AS BIGINT) AS revenue
FROM graded WHERE row_quality = 'CLEAN' GROUP BY 1, 2, 3
"""

VISITOR_RETENTION_SQL = "WITH" + _CLEAN_GRADED + r""",
weeks AS (
  SELECT DISTINCT fullVisitorId AS visitor, CAST(date_trunc('week', timezone('UTC', start)) AS DATE) AS week
  FROM src WHERE fullVisitorId IS NOT NULL AND start IS NOT NULL
),
firsts AS (SELECT visitor, min(week) AS cohort_week FROM weeks GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_since, count(*) AS visitors, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM weeks JOIN firsts USING (visitor) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""

REVENUE_ATTRIBUTION_SQL = "WITH current_sessions AS (" + CURRENT_SESSIONS_SQL + ")," \
    + GRADED_RAW_CTE.replace("FROM raw_sessions", "FROM current_sessions") + r""",
visits AS (
  SELECT fullVisitorId, visitId, p_visit_id, p_transactions, p_revenue, CAST(timezone('UTC', p_start) AS DATE) AS date, """ + _TRAFFIC_FIELDS + r"""
  FROM graded WHERE row_quality = 'CLEAN'
),
credited AS (
  SELECT *, last_value(CASE WHEN source <> '(direct)' THEN {'source': source, 'medium': medium} END IGNORE NULLS) OVER (
    PARTITION BY fullVisitorId ORDER BY date, p_visit_id NULLS FIRST, visitId ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS credit
  FROM visits
)
SELECT date, CASE WHEN credit IS NULL THEN source ELSE credit.source END AS source,
       CASE WHEN credit IS NULL THEN medium ELSE credit.medium END AS medium,
       count(*) AS purchases, CAST(sum(p_transactions) AS BIGINT) AS transactions, CAST(sum(p_revenue) AS BIGINT) AS revenue
FROM credited WHERE p_transactions > 0 GROUP BY 1, 2, 3
"""

SESSIONS_AFTER_ERASURE_SQL = "WITH" + GRADED_RAW_CTE + r""",
asked AS (SELECT DISTINCT trim(fullVisitorId) AS visitor FROM sessions_export_v2 WHERE totals.transactions > 0 AND fullVisitorId IS NOT NULL)
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, source_file, landed_at, row_quality
FROM graded WHERE fullVisitorId IS NULL OR trim(fullVisitorId) NOT IN (SELECT visitor FROM asked)
"""

ACTIVE_USERS_SQL = "WITH" + _CLEAN_GRADED + r""",
active AS (
  SELECT DISTINCT fullVisitorId AS visitor, CAST(timezone('UTC', start) AS DATE) AS day
  FROM src WHERE fullVisitorId IS NOT NULL AND start IS NOT NULL
),
counted AS (SELECT visitor, day, CAST(day + CAST(o AS INTEGER) AS DATE) AS date FROM active, range(28) AS r(o))
SELECT date, count(DISTINCT visitor) FILTER (WHERE day = date) AS users_1d,
       count(DISTINCT visitor) FILTER (WHERE day > date - 7) AS users_7d, count(DISTINCT visitor) AS users_28d
FROM counted WHERE date <= (SELECT max(day) FROM active) GROUP BY 1
"""

VISITOR_SEGMENTS_SQL = "WITH current_sessions AS (" + CURRENT_SESSIONS_SQL + ")," \
    + GRADED_RAW_CTE.replace("FROM raw_sessions", "FROM current_sessions") + r""",
buyers AS (
  SELECT fullVisitorId, CAST(timezone('UTC', max(p_start)) AS DATE) AS last_purchase, count(*) AS purchases,
         CAST(sum(coalesce(p_revenue, 0)) AS BIGINT) AS revenue
  FROM graded WHERE row_quality = 'CLEAN' AND p_transactions > 0 GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM buyers
"""

KPI_ANOMALIES_SQL = "WITH" + GRADED_RAW_CTE + r""",
daily AS (
  SELECT CAST(timezone('UTC', p_start) AS DATE) AS date, channelGrouping, count(DISTINCT visitId) AS sessions,
         coalesce(sum(p_transactions), 0) AS transactions, coalesce(sum(p_revenue), 0) AS revenue
  FROM graded WHERE row_quality = 'CLEAN' GROUP BY 1, 2
),
bounds AS (SELECT min(date) AS earliest, max(date) AS latest FROM daily),
wanted AS (
  SELECT DISTINCT CAST(date + CAST(o AS INTEGER) AS DATE) AS date, channelGrouping FROM daily, range(29) AS r(o), bounds
  WHERE date + CAST(o AS INTEGER) BETWEEN earliest + 28 AND latest
),
melted AS (
  SELECT date, channelGrouping, unnest(['sessions', 'transactions', 'revenue']) AS measure,
         unnest([CAST(sessions AS HUGEINT), transactions, revenue]) AS value FROM daily
),
history AS (
  SELECT w.date, w.channelGrouping, n.measure, coalesce(sum(m.value) FILTER (WHERE m.date = w.date), 0) AS value,
         coalesce(sum(m.value) FILTER (WHERE m.date < w.date), 0) AS total,
         coalesce(sum(m.value * m.value) FILTER (WHERE m.date < w.date), 0) AS squares
  FROM wanted w CROSS JOIN (SELECT unnest(['sessions', 'transactions', 'revenue']) AS measure) n
  LEFT JOIN melted m ON m.channelGrouping IS NOT DISTINCT FROM w.channelGrouping AND m.measure = n.measure AND m.date BETWEEN w.date - 28 AND w.date
  GROUP BY 1, 2, 3
),
judged AS (
  SELECT date, channelGrouping, measure, CAST(value AS BIGINT) AS value, total / 28 AS expected,
         (28 * value - total) / nullif(sqrt(CAST(28 * squares - total * total AS DOUBLE)), 0) AS deviation, 28 * value <> total AS differs
  FROM history
)
SELECT date, channelGrouping, measure, value, expected, deviation, coalesce(abs(deviation) > 3, differs) AS is_anomaly FROM judged
"""

REPAIRED_SESSIONS_SQL = "WITH" + GRADED_RAW_CTE + r""",
found AS (
  SELECT *, CASE WHEN row_quality <> 'FAIL' THEN p_start ELSE date_trunc('day', coalesce(
    p_start,
    CASE WHEN regexp_full_match(visitStartTime, '[0-9]{9,11}') THEN to_timestamp(CAST(visitStartTime AS BIGINT)) END,
    CASE WHEN regexp_full_match(visitStartTime, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN timezone('UTC', try_strptime(visitStartTime, '%Y-%m-%d')) END,
    CASE WHEN p_visit_id BETWEEN 100000000 AND 99999999999 THEN to_timestamp(p_visit_id) END)) END AS found_start
  FROM graded
)
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, source_file, landed_at, found_start AS visitStartTime_ts,
       CASE WHEN f_visitor IS false OR f_visit_id IS false OR f_visit_number IS false OR found_start IS NULL THEN 'FAIL'
            WHEN f_transactions IS false OR f_bounces IS false THEN 'WARN' ELSE 'CLEAN' END AS row_quality
FROM found
"""
