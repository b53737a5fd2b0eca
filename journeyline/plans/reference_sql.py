"""Reference SQL for the jobs, for checking them against an independent engine.

Each constant is a complete DuckDB query over the input tables registered as
views under their own names (``pixel_events``, ``campaign_groups``,
``merchants``, ``source_channels``, ``tenants``). The queries state the same
results as the Spark jobs in a deliberately different shape: plain per-order
windows where the jobs use bucketed prefix counts and aggregates, and joins
back to chosen rows where the jobs use ``min_by``. Times are compared in UTC.
"""

from __future__ import annotations

import re

# Shared building blocks --------------------------------------------------

CONVERSIONS = """
conv AS (
  SELECT * FROM pixel_events
  WHERE order_id IS NOT NULL AND page_path LIKE '%/thank_you'
)"""

STORE = "regexp_replace(shop_url, '^https?://|/$', '', 'g')"

FIRST_BY_PROCESSED = CONVERSIONS + """,
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY processed_at ASC NULLS FIRST, event_id ASC) AS rn
    FROM conv) WHERE rn = 1
),
firsts AS (
  SELECT order_id, """ + STORE + """ AS store,
         (processed_at AT TIME ZONE 'UTC')::DATE AS order_date, order_total
  FROM first_rows
)"""

UNIQUE_ORDERS = CONVERSIONS + """,
uo AS (
  SELECT order_id, epoch_ms(timestamp_ms) AS order_timestamp, timestamp_ms AS order_ms,
         processed_at AS order_datetime, order_total,
         strftime((processed_at AT TIME ZONE 'UTC')::DATE, '%Y-%m') AS order_month, ip, event_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY timestamp_ms ASC NULLS FIRST, event_id ASC) AS rn
    FROM conv WHERE (processed_at AT TIME ZONE 'UTC')::DATE >= DATE '2023-01-01') WHERE rn = 1
)"""

SOURCE = """coalesce(utm_source, CASE
    WHEN page_referrer IS NULL OR page_referrer = '' OR contains(page_referrer, 'larkfield.example') THEN 'direct'
    ELSE nullif(regexp_extract(regexp_extract(page_referrer, 'http[s]?://([^/]*)', 1), '([^.]+\\.[^.]+)$', 1), '')
  END)"""

JOURNEYS = UNIQUE_ORDERS + """,
ev AS (
  SELECT event_id, ip, timestamp_ms AS ts, session_id, """ + SOURCE + """ AS source
  FROM pixel_events WHERE ip IS NOT NULL AND timestamp_ms IS NOT NULL
),
touches AS (
  SELECT o.order_id, o.ip, o.order_total, o.order_month, o.order_timestamp, o.order_ms,
         e.event_id, e.ts, e.session_id, e.source
  FROM uo o JOIN ev e
    ON o.ip = e.ip AND e.ts >= o.order_ms - 2592000000 AND e.ts <= o.order_ms
),
bounded AS (
  SELECT *, lag(ts) OVER (PARTITION BY order_id ORDER BY ts, event_id) AS prev FROM touches
),
numbered AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev >= 1801000 THEN 1 ELSE 0 END) OVER (
      PARTITION BY order_id ORDER BY ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS session_number
  FROM bounded
),
entry AS (
  SELECT order_id, session_number, source AS session_source FROM (
    SELECT order_id, session_number, source,
           row_number() OVER (PARTITION BY order_id, session_number ORDER BY ts, event_id) AS rn
    FROM numbered) WHERE rn = 1
),
sessions AS (
  SELECT n.order_id, any_value(n.ip) AS ip, n.session_number, e.session_source,
         epoch_ms(min(n.ts)) AS session_start, epoch_ms(max(n.ts)) AS session_end,
         count(*) AS interactions_in_session,
         any_value(n.order_total) AS order_total, any_value(n.order_month) AS order_month
  FROM numbered n JOIN entry e ON n.order_id = e.order_id AND n.session_number = e.session_number
  GROUP BY n.order_id, n.session_number, e.session_source
),
counts AS (
  SELECT order_id, count(*) AS session_count FROM sessions GROUP BY order_id
),
ends AS (
  SELECT c.order_id, c.session_count, f.session_source AS first_touch_source, l.session_source AS last_touch_source
  FROM counts c
  JOIN sessions f ON f.order_id = c.order_id AND f.session_number = 1
  JOIN sessions l ON l.order_id = c.order_id AND l.session_number = c.session_count
),
weights AS (
  SELECT s.order_id, s.session_number, s.session_source, x.session_count,
         x.first_touch_source, x.last_touch_source,
         CASE
           WHEN x.session_count = 1 THEN 1.0
           WHEN s.session_source = x.first_touch_source AND s.session_source = x.last_touch_source THEN 0.8
           WHEN s.session_source = x.first_touch_source THEN 0.4
           WHEN s.session_source = x.last_touch_source THEN 0.4
           WHEN x.session_count > 2 THEN 0.2 / (x.session_count - 2)
           ELSE 0.0
         END::DOUBLE AS attribution_weight,
         s.order_total, s.order_month
  FROM sessions s JOIN ends x ON s.order_id = x.order_id
),
credits AS (
  SELECT w.*, w.attribution_weight / nullif(t.total_weight, 0) AS normalized_weight
  FROM weights w JOIN (SELECT order_id, sum(attribution_weight) AS total_weight FROM weights GROUP BY order_id) t
    ON w.order_id = t.order_id
),
by_source AS (
  SELECT session_source AS source,
         round(sum(normalized_weight * order_total)::DECIMAL(38,10), 2)::DOUBLE AS attributed_revenue
  FROM credits GROUP BY session_source
),
ranked AS (
  SELECT source, attributed_revenue,
         row_number() OVER (ORDER BY attributed_revenue DESC NULLS LAST, source ASC NULLS LAST)::INTEGER AS revenue_rank
  FROM by_source
)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip().rstrip(",") for b in blocks)


def _share(part: str, whole: str) -> str:
    """part / whole rounded half-up to 2 places, in whole numbers; for amounts of at least 0."""
    share = f"CASE WHEN {whole} != 0 THEN (200 * {part} + {whole}) // (2 * {whole}) / 100 END"
    return re.sub(r"cents\((\w+)\)", r"round(\1 * 100)::HUGEINT", share)


def _report(tail: str, with_share: bool) -> str:
    share = (
        ",\n       " + _share("sum(cents(attributed_revenue))", "sum(sum(cents(attributed_revenue))) OVER ()") + " AS percentage_total"
        if with_share
        else ""
    )
    return _with(JOURNEYS) + f"""
SELECT CASE WHEN revenue_rank <= 9 THEN source ELSE '{tail}' END AS source_group,
       sum(attributed_revenue::DECIMAL(38,2))::DOUBLE AS attributed_revenue{share}
FROM ranked
GROUP BY 1
ORDER BY (source_group IS NOT DISTINCT FROM '{tail}'), attributed_revenue DESC NULLS LAST, source_group NULLS LAST"""


# Orders ------------------------------------------------------------------

SCAN_PIXEL = "SELECT * FROM pixel_events"
SCAN_TENANTS = "SELECT * FROM tenants"

NORMALIZE_STORE = f"SELECT DISTINCT shop_url, {STORE} AS store FROM pixel_events"

ORDER_EVENTS = _with(CONVERSIONS) + f"""
SELECT event_id, {STORE} AS store, order_id,
       (processed_at AT TIME ZONE 'UTC')::DATE AS order_date,
       strftime((processed_at AT TIME ZONE 'UTC')::DATE, '%b %Y') AS order_month,
       order_total,
       row_number() OVER (PARTITION BY order_id ORDER BY processed_at ASC NULLS FIRST, event_id ASC)::INTEGER AS row_num
FROM conv"""

UNIQUE_ORDERS_SQL = _with(UNIQUE_ORDERS) + """
SELECT order_id, order_timestamp, order_datetime, order_total, order_month, ip, event_id FROM uo"""


# Mean order value rounded half-up to cents, in exact integer arithmetic.
HALF_UP_AVG = """(sign(sum(round(order_total * 100)::HUGEINT))
       * ((abs(sum(round(order_total * 100)::HUGEINT)) * 2 + count(*)) // (2 * nullif(count(*), 0)))
       / 100.0)::DOUBLE"""


def _monthly_sql(fmt: str, count: str) -> str:
    return _with(FIRST_BY_PROCESSED) + f"""
SELECT store, strftime(date_trunc('month', order_date), '{fmt}') AS order_month,
       {count} AS order_count,
       round(sum(order_total::DECIMAL(18,2)), 2)::DOUBLE AS total_revenue,
       """ + HALF_UP_AVG + """ AS avg_order_value
FROM firsts
GROUP BY store, date_trunc('month', order_date)
ORDER BY store NULLS FIRST, date_trunc('month', order_date) NULLS FIRST"""


MONTHLY_ORDERS = _monthly_sql("%b %y", "count(*)")
MONTHLY_ORDERS_REPORT = _monthly_sql("%b %Y", "count(DISTINCT order_id)")

MONTHLY_ORDERS_TOTALS = _with(FIRST_BY_PROCESSED) + """
SELECT store, strftime(date_trunc('month', order_date), '%b %Y') AS order_month,
       count(DISTINCT order_id) AS order_count,
       round(sum(order_total::DECIMAL(18,2)), 2)::DOUBLE AS total_revenue,
       """ + HALF_UP_AVG + """ AS avg_order_value,
       false AS is_total
FROM firsts GROUP BY store, date_trunc('month', order_date)
UNION ALL
SELECT NULL, NULL, count(*), round(sum(order_total::DECIMAL(18,2)), 2)::DOUBLE,
       """ + HALF_UP_AVG + """, true
FROM firsts"""

ORDER_DEDUP_DISAGREEMENT = _with(CONVERSIONS) + """,
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY processed_at ASC NULLS FIRST, event_id) rn FROM conv) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY timestamp_ms ASC NULLS FIRST, event_id) rn FROM conv) WHERE rn = 1)
SELECT p.order_id, p.event_id AS processed_first_event_id, e.event_id AS event_first_event_id,
       p.order_total AS processed_first_total, e.order_total AS event_first_total,
       p.processed_at AS processed_first_at, e.processed_at AS event_first_processed_at
FROM p JOIN e ON p.order_id = e.order_id
WHERE p.event_id <> e.event_id"""

ORDER_DUPLICATE_PROFILE = _with(CONVERSIONS) + """,
per_order AS (
  SELECT order_id, count(*) AS rows_per_order, count(DISTINCT order_total) AS totals FROM conv GROUP BY order_id
)
SELECT rows_per_order, count(*) AS orders, count(*) FILTER (WHERE totals > 1) AS distinct_totals_orders
FROM per_order GROUP BY rows_per_order ORDER BY rows_per_order"""

STORE_URL_VARIANTS = f"""
SELECT {STORE} AS store, count(DISTINCT shop_url) AS raw_variants, count(*) AS events,
       count(*) FILTER (WHERE order_id IS NOT NULL AND page_path LIKE '%/thank_you') AS conversion_rows
FROM pixel_events GROUP BY 1"""

# Events ------------------------------------------------------------------

REFERRER_DOMAIN = """
SELECT DISTINCT page_referrer,
       nullif(regexp_extract(regexp_extract(page_referrer, 'http[s]?://([^/]*)', 1), '([^.]+\\.[^.]+)$', 1), '') AS domain
FROM pixel_events WHERE page_referrer IS NOT NULL"""

TRAFFIC_SOURCE = f"SELECT event_id, utm_source, page_referrer, {SOURCE} AS source FROM pixel_events"

EVENT_LOG_SPAN = f"""
SELECT {STORE} AS store, epoch_ms(min(timestamp_ms)) AS first_event, epoch_ms(max(timestamp_ms)) AS last_event,
       count(*) AS events, count(DISTINCT ip) AS distinct_ips
FROM pixel_events GROUP BY 1"""

LATE_EVENT_AUDIT = """
SELECT epoch_ms(timestamp_ms)::DATE AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_ms(received_at) - timestamp_ms > 3600000) AS late_events,
       count(*) FILTER (WHERE epoch_ms(received_at) - timestamp_ms < 0) AS early_events,
       max(epoch_ms(received_at) - timestamp_ms) AS max_delay_ms
FROM pixel_events WHERE timestamp_ms IS NOT NULL
GROUP BY 1 ORDER BY 1"""

# Journeys ----------------------------------------------------------------

PRE_PURCHASE_EVENTS = _with(JOURNEYS) + """
SELECT order_id, order_timestamp, order_total, order_month, ip, event_id, epoch_ms(ts) AS event_ts, session_id, source
FROM touches"""

SESSION_BOUNDARIES = _with(JOURNEYS) + """
SELECT order_id, ip, event_id, epoch_ms(ts) AS event_ts, source, epoch_ms(prev) AS prev_ts,
       (CASE WHEN prev IS NULL OR ts - prev >= 1801000 THEN 1 ELSE 0 END)::INTEGER AS is_new_session
FROM bounded"""

SESSIONIZE = _with(JOURNEYS) + """
SELECT order_id, ip, event_id, epoch_ms(ts) AS event_ts, source, session_number::BIGINT AS session_number FROM numbered"""

SESSION_SUMMARY = _with(JOURNEYS) + """
SELECT order_id, ip, session_number::BIGINT AS session_number, session_source, session_start, session_end,
       interactions_in_session, order_total, order_month FROM sessions"""

SESSION_COUNTS = _with(JOURNEYS) + "\nSELECT order_id, session_count FROM counts"

JOURNEY_PATHS = _with(JOURNEYS) + """
SELECT order_id, count(*) AS session_count,
       string_agg(session_source, ' > ' ORDER BY session_number) AS source_path
FROM sessions GROUP BY order_id"""


def _distribution(scale: str) -> str:
    return _with(JOURNEYS) + f"""
SELECT CASE WHEN session_count >= 5 THEN '5+' ELSE session_count::VARCHAR END AS session_count_group,
       count(*) AS order_count,
       round(({scale} * count(*) / sum(count(*)) OVER ())::DECIMAL(38,12), 2)::DOUBLE AS percentage
FROM counts GROUP BY 1 ORDER BY min(least(session_count, 5))"""


SESSION_DISTRIBUTION = _distribution("1.0")
SESSION_DISTRIBUTION_PCT = _distribution("100.0")

SESSION_LABELS = _with(JOURNEYS) + """
SELECT (CASE WHEN session_count >= 5 THEN '5+' ELSE session_count::VARCHAR END) || ' session(s)' AS name,
       count(*) AS value
FROM counts GROUP BY 1 ORDER BY min(least(session_count, 5))"""

MULTI_SESSION_SHARE = _with(JOURNEYS) + """
SELECT count(*) AS orders, count(*) FILTER (WHERE session_count >= 2) AS multi_session_orders,
       (count(*) FILTER (WHERE session_count >= 2))::DOUBLE / nullif(count(*), 0) AS share
FROM counts"""

SESSION_ID_AUDIT = _with(JOURNEYS) + """,
per_session AS (SELECT order_id, session_number, count(DISTINCT session_id) AS ids FROM numbered GROUP BY 1, 2)
SELECT count(*) AS sessions, count(*) FILTER (WHERE ids >= 2) AS fragmented_sessions,
       (count(*) FILTER (WHERE ids >= 2))::DOUBLE / nullif(count(*), 0) AS share
FROM per_session"""

LOOKBACK_COVERAGE = _with(UNIQUE_ORDERS) + """,
log AS (SELECT epoch_ms(min(timestamp_ms)) AS log_start FROM pixel_events)
SELECT order_id, order_timestamp, order_timestamp - INTERVAL 30 DAY AS lookback_start, log_start,
       (order_timestamp - INTERVAL 30 DAY) >= log_start AS has_full_lookback
FROM uo, log"""

TIME_TO_PURCHASE = _with(JOURNEYS) + """
SELECT s.order_id, min(s.session_start) AS first_touch_ts, any_value(u.order_timestamp) AS order_timestamp,
       ((any_value(u.order_ms) - epoch_ms(min(s.session_start))) // 1000)::BIGINT AS seconds_to_purchase,
       count(*) AS session_count
FROM sessions s JOIN uo u ON s.order_id = u.order_id GROUP BY s.order_id"""

TOP_JOURNEY_PATHS = _with(JOURNEYS) + """,
paths AS (
  SELECT order_id, count(*) AS session_count, string_agg(session_source, ' > ' ORDER BY session_number) AS source_path
  FROM sessions GROUP BY order_id
),
grouped AS (
  SELECT p.source_path, count(*) AS orders, round(sum(u.order_total::DECIMAL(18,2)), 2)::DOUBLE AS revenue,
         avg(p.session_count)::DOUBLE AS avg_sessions
  FROM paths p JOIN uo u ON p.order_id = u.order_id GROUP BY p.source_path
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY orders DESC, source_path ASC NULLS LAST)::INTEGER AS path_rank,
         source_path, orders, revenue, avg_sessions FROM grouped)
WHERE path_rank <= 20 ORDER BY path_rank"""

SESSIONS_BY_SOURCE = _with(JOURNEYS) + """
SELECT session_source, count(*) AS sessions, count(DISTINCT order_id) AS orders,
       sum(interactions_in_session)::BIGINT AS interactions
FROM sessions GROUP BY session_source"""

SHARED_IP_AUDIT = _with(JOURNEYS) + """
SELECT o.ip, o.orders,
       (SELECT count(*) FROM pixel_events p WHERE p.ip = o.ip) AS events,
       (SELECT count(*) FROM touches t WHERE t.ip = o.ip) AS touches
FROM (SELECT ip, count(*) AS orders FROM uo WHERE ip IS NOT NULL GROUP BY ip) o"""

# Attribution -------------------------------------------------------------

FIRST_TOUCH = _with(JOURNEYS) + "\nSELECT order_id, first_touch_source FROM ends"
LAST_TOUCH = _with(JOURNEYS) + "\nSELECT order_id, last_touch_source FROM ends"

U_SHAPED_WEIGHTS = _with(JOURNEYS) + """
SELECT order_id, session_number::BIGINT AS session_number, session_source, session_count,
       first_touch_source, last_touch_source, attribution_weight FROM weights"""

U_SHAPED_POSITIONAL = _with(JOURNEYS) + """,
pos AS (
  SELECT s.order_id, s.session_number::BIGINT AS session_number, s.session_source, c.session_count,
         CASE WHEN c.session_count = 1 THEN 1.0
              WHEN s.session_number = 1 OR s.session_number = c.session_count THEN 0.4
              ELSE 0.2 / (c.session_count - 2) END::DOUBLE AS attribution_weight
  FROM sessions s JOIN counts c ON s.order_id = c.order_id
)
SELECT *, attribution_weight / sum(attribution_weight) OVER (PARTITION BY order_id) AS normalized_weight FROM pos"""

NORMALIZE_WEIGHTS = _with(JOURNEYS) + """
SELECT order_id, session_number::BIGINT AS session_number, session_source, attribution_weight,
       normalized_weight, order_total, order_month FROM credits"""

REVENUE_BY_SOURCE = _with(JOURNEYS) + "\nSELECT source, attributed_revenue FROM by_source"

RANK_SOURCES = _with(JOURNEYS) + "\nSELECT source, attributed_revenue, revenue_rank FROM ranked"

ATTRIBUTION_REPORT = _report("Others", True)
ATTRIBUTION_BY_STORE = _with(JOURNEYS) + f""",
store_of AS (
  SELECT order_id, {STORE} AS store
  FROM uo JOIN (SELECT DISTINCT event_id, shop_url FROM pixel_events) USING (event_id)
),
store_sources AS (
  SELECT store, session_source AS source,
         round(sum(normalized_weight * order_total)::DECIMAL(38,10), 2)::DOUBLE AS revenue
  FROM credits JOIN store_of USING (order_id) GROUP BY ALL
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY store ORDER BY revenue DESC NULLS LAST, source NULLS LAST) AS place
  FROM store_sources
)
SELECT store, CASE WHEN place <= 9 THEN source ELSE 'Others' END AS source_group,
       sum(revenue::DECIMAL(38,2))::DOUBLE AS attributed_revenue,
       {_share("sum(cents(revenue))", "sum(sum(cents(revenue))) OVER (PARTITION BY store)")} AS percentage_total
FROM places
GROUP BY 1, 2
ORDER BY store NULLS LAST, (source_group IS NOT DISTINCT FROM 'Others'), attributed_revenue DESC NULLS LAST, source_group NULLS LAST"""

ATTRIBUTION_REPORT_PLAIN = _report("10+ others", False)

ATTRIBUTION_TOTALS = (
    "WITH report AS (" + ATTRIBUTION_REPORT + """)
SELECT source_group, attributed_revenue, percentage_total, false AS is_total FROM report
UNION ALL
SELECT NULL, sum(attributed_revenue::DECIMAL(38,2))::DOUBLE, sum(percentage_total::DECIMAL(38,2))::DOUBLE, true FROM report"""
)

REPORT_VALUE_LOOKUP = (
    "WITH report AS (" + ATTRIBUTION_REPORT + """)
SELECT (row_number() OVER (ORDER BY (source_group IS NOT DISTINCT FROM 'Others'),
        attributed_revenue DESC NULLS LAST, source_group NULLS LAST) - 1)::INTEGER AS row_position,
       source_group, attributed_revenue, percentage_total
FROM report ORDER BY row_position"""
)


def _usd(x: str, digits: int) -> str:
    fmt = "{:,." + str(digits) + "f}"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || '$' || "
        f"format('{fmt}', round(abs({x}::DECIMAL(38,10)), {digits})::DOUBLE) END"
    )


FORMAT_REPORT_VALUES = (
    "WITH report AS (" + ATTRIBUTION_REPORT + ")\nSELECT source_group, "
    + _usd("attributed_revenue", 2) + " AS revenue_usd, "
    + _usd("attributed_revenue", 0) + " AS revenue_usd0, "
    + "CASE WHEN attributed_revenue IS NULL THEN NULL ELSE (CASE WHEN attributed_revenue < 0 THEN '-' ELSE '' END) || '$' || "
    + "format('{:,.0f}', round(abs(attributed_revenue::DECIMAL(38,10)) / 1000, 0)::DOUBLE) || 'k' END AS revenue_usd0k, "
    + "CASE WHEN percentage_total IS NULL THEN NULL ELSE format('{:,.1f}', round(percentage_total::DECIMAL(38,10) * 100, 1)::DOUBLE) || '%' END AS share_pct "
    + "FROM report"
)

ATTRIBUTION_RECONCILIATION = _with(JOURNEYS) + """
SELECT 'Total Revenue' AS metric, sum(order_total)::DOUBLE AS amount FROM uo
UNION ALL
SELECT 'Attributed Revenue', sum(normalized_weight * order_total)::DOUBLE FROM credits"""

UNATTRIBUTABLE_REVENUE = _with(JOURNEYS) + """,
per_order AS (SELECT order_id, sum(attribution_weight) AS w FROM weights GROUP BY order_id),
reasons AS (
  SELECT u.order_id, u.order_total,
         CASE WHEN u.ip IS NULL THEN 'null_ip' WHEN p.w IS NULL THEN 'no_touch' WHEN p.w = 0 THEN 'zero_weights' END AS reason
  FROM uo u LEFT JOIN per_order p ON u.order_id = p.order_id
)
SELECT reason, count(*) AS orders, sum(order_total)::DOUBLE AS revenue FROM reasons WHERE reason IS NOT NULL GROUP BY reason"""

DIRECT_TRAFFIC_SHARE = _with(JOURNEYS) + """,
agg AS (
  SELECT sum(attributed_revenue) FILTER (WHERE source = 'direct') AS direct_revenue,
         sum(attributed_revenue) AS total_revenue,
         max(attributed_revenue) FILTER (WHERE source IS DISTINCT FROM 'direct') AS top_other_revenue
  FROM by_source
)
SELECT direct_revenue, total_revenue, direct_revenue / nullif(total_revenue, 0) AS share,
       top_other_revenue, direct_revenue / nullif(top_other_revenue, 0) AS lead_ratio FROM agg"""

REVENUE_BY_CHANNEL = _with(JOURNEYS) + """
SELECT c.channel, count(*) AS sources, round(sum(b.attributed_revenue::DECIMAL(38,2)), 2)::DOUBLE AS attributed_revenue
FROM by_source b LEFT JOIN source_channels c ON b.source = c.source
GROUP BY c.channel ORDER BY attributed_revenue DESC NULLS LAST"""

ATTRIBUTION_BY_MONTH = _with(JOURNEYS) + """
SELECT order_month, session_source AS source,
       round(sum(normalized_weight * order_total)::DECIMAL(38,10), 2)::DOUBLE AS attributed_revenue,
       count(DISTINCT order_id) AS orders
FROM credits GROUP BY order_month, session_source
ORDER BY order_month NULLS FIRST, attributed_revenue DESC NULLS LAST"""

ATTRIBUTION_MODEL_COMPARISON = _with(JOURNEYS) + """,
srcs AS (SELECT DISTINCT session_source AS source FROM sessions),
ft AS (SELECT e.first_touch_source AS source, sum(u.order_total::DECIMAL(18,2)) AS rev FROM ends e JOIN uo u ON e.order_id = u.order_id GROUP BY 1),
lt AS (SELECT e.last_touch_source AS source, sum(u.order_total::DECIMAL(18,2)) AS rev FROM ends e JOIN uo u ON e.order_id = u.order_id GROUP BY 1)
SELECT s.source,
       coalesce(round(ft.rev, 2), 0)::DOUBLE AS first_touch_revenue,
       coalesce(round(lt.rev, 2), 0)::DOUBLE AS last_touch_revenue,
       b.attributed_revenue AS u_shaped_revenue
FROM srcs s
LEFT JOIN ft ON s.source IS NOT DISTINCT FROM ft.source
LEFT JOIN lt ON s.source IS NOT DISTINCT FROM lt.source
LEFT JOIN by_source b ON s.source IS NOT DISTINCT FROM b.source"""

# Campaigns and market ----------------------------------------------------


def _div(a: str, b: str) -> str:
    return f"({a})::DOUBLE / nullif(({b})::DOUBLE, 0)"


def _per_campaign(cols: str, sort: str, where: str = "") -> str:
    return f"""
SELECT {cols} FROM campaign_groups {where}
ORDER BY {sort} DESC NULLS LAST"""


VALUE_PER_COMPANY_TOUCHED = _per_campaign(
    "campaign_group AS campaign, pipeline_opp_amount_from_ob_all_time AS pipeline_value_created, "
    "nb_companies_touched AS companies_touched, "
    + _div("pipeline_opp_amount_from_ob_all_time", "nb_companies_touched")
    + " AS pipeline_value_per_company_touched",
    "pipeline_opp_amount_from_ob_all_time",
)
CAMPAIGN_WIN_RATE = _per_campaign(
    "campaign_group AS campaign, pipeline_opp_amount_from_ob_all_time AS pipeline_value_created, "
    "new_arr_from_ob_all_time AS arr_value_created, "
    + _div("new_arr_from_ob_all_time", "pipeline_opp_amount_from_ob_all_time")
    + " AS pipeline_revenue_win_rate",
    "pipeline_opp_amount_from_ob_all_time",
)
ARR_PER_COMPANY = _per_campaign(
    "campaign_group AS campaign, new_arr_from_ob_all_time AS arr_value_created, "
    "nb_companies_touched AS companies_touched, "
    + _div("new_arr_from_ob_all_time", "nb_companies_touched")
    + " AS arr_per_company_touched",
    "new_arr_from_ob_all_time",
)
ICP_TARGETING = _per_campaign(
    "campaign_group AS campaign, nb_companies_touched AS companies_touched, "
    "nb_companies_touched_icp AS icp_companies_touched, "
    + _div("nb_companies_touched_icp", "nb_companies_touched")
    + " AS icp_targeting_accuracy",
    "nb_companies_touched",
)
CAMPAIGN_MATRIX = _per_campaign(
    "campaign_group AS campaign, nb_companies_touched AS companies_touched, "
    "pipeline_opp_amount_from_ob_all_time AS pipeline_value_created, "
    + _div("pipeline_opp_amount_from_ob_all_time", "nb_companies_touched")
    + " AS pipeline_value_per_company",
    "nb_companies_touched",
)


def _cohort(names: list[str]) -> str:
    quoted = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    return _per_campaign(
        "campaign_group AS campaign, nb_companies_touched AS companies_touched, "
        "pipeline_opp_amount_from_ob_all_time AS pipeline_value_created, "
        + _div("pipeline_opp_amount_from_ob_all_time", "nb_companies_touched")
        + " AS pipeline_value_per_company, new_arr_from_ob_all_time AS arr_value_created, "
        "nb_customers_from_ob_all_time AS accounts_acquired, "
        + _div("new_arr_from_ob_all_time", "nb_customers_from_ob_all_time")
        + " AS avg_deal_size",
        "nb_companies_touched",
        f"WHERE campaign_group IN ({quoted})",
    )


COHORT_BEST = _cohort(["Spring reactivation", "Founder intro sequence"])
COHORT_GROWTH = _cohort(["Wholesale buyers", "Cafe owners pilot"])
COHORT_OPTIMIZATION = _cohort(["Mass retail blast", "Lookalike import"])
COHORT_RECONSIDER = _cohort(["Trade show follow-up", "Webinar attendees", "Cold list Q3", "Referral partners"])

CAMPAIGN_TOTALS = """
WITH s AS (
  SELECT count(*) AS campaigns,
         sum(nb_companies_touched)::BIGINT AS companies_touched,
         sum(pipeline_opp_amount_from_ob_all_time)::BIGINT AS pipeline_value_created,
         sum(new_arr_from_ob_all_time)::BIGINT AS arr_value_created,
         sum(nb_companies_touched_icp)::BIGINT AS icp_companies_touched,
         sum(nb_customers_from_ob_all_time)::BIGINT AS accounts_acquired,
         avg(nb_companies_touched)::DOUBLE AS mean_companies_touched
  FROM campaign_groups
)
SELECT campaigns, companies_touched, pipeline_value_created, arr_value_created, icp_companies_touched, accounts_acquired,
       """ + _div("pipeline_value_created", "companies_touched") + """ AS pipeline_per_company,
       """ + _div("arr_value_created", "pipeline_value_created") + """ AS win_rate,
       """ + _div("arr_value_created", "companies_touched") + """ AS arr_per_company,
       """ + _div("icp_companies_touched", "companies_touched") + """ AS icp_accuracy,
       mean_companies_touched
FROM s"""

_VALUE = _div("pipeline_opp_amount_from_ob_all_time", "nb_companies_touched")

CAMPAIGN_VS_AVERAGE = """
WITH g AS (
  SELECT avg(nb_companies_touched)::DOUBLE AS mean_companies,
         """ + _div("sum(pipeline_opp_amount_from_ob_all_time)", "sum(nb_companies_touched)") + """ AS blended_value
  FROM campaign_groups
)
SELECT campaign_group AS campaign, nb_companies_touched AS companies_touched, """ + _VALUE + """ AS value_per_company,
       mean_companies, blended_value,
       nb_companies_touched >= mean_companies AS above_avg_scale,
       """ + _VALUE + """ >= blended_value AS above_avg_efficiency
FROM campaign_groups, g"""

_ZONE = (
    "CASE "
    "WHEN nb_companies_touched BETWEEN 15000 AND 20000 AND " + _VALUE + " BETWEEN 3 AND 12 THEN 'Optimization Needed' "
    "WHEN nb_companies_touched BETWEEN 7000 AND 13000 AND " + _VALUE + " BETWEEN 12 AND 27 THEN 'Best Overall Performers' "
    "WHEN nb_companies_touched BETWEEN 1000 AND 6000 AND " + _VALUE + " BETWEEN 22 AND 30 THEN 'Growth Potential' "
    "WHEN nb_companies_touched BETWEEN 0 AND 5000 AND " + _VALUE + " BETWEEN 0 AND 15 THEN 'Reconsider' END"
)

CAMPAIGN_ZONES = (
    "SELECT campaign_group AS campaign, nb_companies_touched AS companies_touched, "
    + _VALUE + " AS value_per_company, " + _ZONE + " AS zone FROM campaign_groups"
)

ZONE_SUMMARY = (
    "SELECT zone, count(*) AS campaigns, sum(companies)::BIGINT AS companies_touched, "
    "sum(pipeline)::BIGINT AS pipeline_value_created, sum(arr)::BIGINT AS arr_value_created, "
    + _div("sum(pipeline)", "sum(companies)") + " AS value_per_company FROM ("
    "SELECT " + _ZONE + " AS zone, nb_companies_touched AS companies, "
    "pipeline_opp_amount_from_ob_all_time AS pipeline, new_arr_from_ob_all_time AS arr FROM campaign_groups) GROUP BY zone"
)

_TIER = """CASE
  WHEN gmv >= 1000000 AND gmv < 5000000 THEN '$1-5M'
  WHEN gmv >= 5000000 AND gmv < 10000000 THEN '$5-10M'
  WHEN gmv >= 10000000 AND gmv < 50000000 THEN '$10-50M'
  WHEN gmv >= 50000000 AND gmv < 100000000 THEN '$50-100M'
  WHEN gmv >= 100000000 AND gmv <= 500000000 THEN '$100-500M' END"""

MARKET_TIERS = f"""
WITH t AS (SELECT {_TIER} AS gmv_category, min(gmv) AS lo, count(*) AS merchants FROM merchants GROUP BY 1)
SELECT gmv_category, merchants, merchants::DOUBLE / sum(merchants) OVER () AS share
FROM t WHERE gmv_category IS NOT NULL ORDER BY lo"""

OPPORTUNITY_SIZING = f"""
WITH tam AS (SELECT count({_TIER}) AS tam FROM merchants),
b AS (
  SELECT {_div("sum(pipeline_opp_amount_from_ob_all_time)", "sum(nb_companies_touched)")} AS blended,
         {_div("sum(new_arr_from_ob_all_time)", "sum(pipeline_opp_amount_from_ob_all_time)")} AS win_rate
  FROM campaign_groups
),
s AS (
  SELECT 0 AS i, 'conservative' AS scenario, blended AS value_per_company FROM b
  UNION ALL SELECT 1, 'moderate', (blended + 17.0) / 2 FROM b
  UNION ALL SELECT 2, 'optimistic', 17.0::DOUBLE
)
SELECT s.scenario, tam.tam::BIGINT AS tam, s.value_per_company::DOUBLE AS value_per_company,
       tam.tam * s.value_per_company AS pipeline_value, b.win_rate,
       tam.tam * s.value_per_company * b.win_rate AS potential_arr
FROM s, tam, b ORDER BY s.i"""

SALES_CAPACITY = (
    "WITH o AS (" + OPPORTUNITY_SIZING + ")\nSELECT *, 4200000.0::DOUBLE AS capacity, potential_arr / 4200000.0 AS capacity_share FROM o"
)

GROWTH_GAP = (
    "WITH o AS (" + OPPORTUNITY_SIZING + ")\nSELECT scenario, potential_arr, 3000000.0::DOUBLE AS current_arr, "
    "10000000.0::DOUBLE AS target_arr, 7000000.0::DOUBLE AS required_arr, 7000000.0 - potential_arr AS remaining_gap FROM o"
)

# Every reference query, by the name of the job it checks.
# Landed events: every delivered row as it is, with the UTC date of its event time.
LANDED_EVENTS = "SELECT *, CAST(epoch_ms(timestamp_ms) AS DATE) AS event_date FROM pixel_events"

# Events keyed by id: one row per distinct event id (copies of an id are identical).
EVENTS_BY_ID = """
SELECT * FROM pixel_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
"""

UTM_SPELLINGS = _with(JOURNEYS) + """,
written AS (
  SELECT utm_source, lower(trim(utm_source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS tag, count(*) AS events
  FROM pixel_events WHERE utm_source IS NOT NULL GROUP BY utm_source
)
SELECT utm_source, tag, count(*) OVER (PARTITION BY tag) AS spellings, events, attributed_revenue
FROM written LEFT JOIN by_source ON source = utm_source"""

SHAPLEY_ATTRIBUTION = _with(JOURNEYS) + """,
parts AS (
  SELECT DISTINCT order_id, session_source AS source, order_total, sources FROM sessions JOIN (
    SELECT order_id, count(DISTINCT coalesce('=' || session_source, '')) AS sources FROM sessions GROUP BY order_id) USING (order_id)
)
SELECT source, count(*) AS orders, round(coalesce(sum(order_total / sources), 0)::DECIMAL(38,8), 2)::DOUBLE AS attributed_revenue
FROM parts GROUP BY source"""

VISIT_EVENTS = f"""
once AS (
  SELECT DISTINCT ON (event_id) *, {SOURCE} AS source
  FROM pixel_events WHERE ip IS NOT NULL AND timestamp_ms IS NOT NULL
),
spaced AS (
  SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY ip ORDER BY timestamp_ms, event_id) AS pause FROM once
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause >= 1801000) OVER (
      PARTITION BY ip ORDER BY timestamp_ms, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM spaced
)"""

VISITS = _with(VISIT_EVENTS) + """
SELECT ip, epoch_ms(min(timestamp_ms)) AS visit_start, epoch_ms(max(timestamp_ms)) AS visit_end,
       first(source ORDER BY timestamp_ms, event_id) AS source, first(page_path ORDER BY timestamp_ms, event_id) AS landing_page,
       count(*) AS events
FROM numbered GROUP BY ip, visit"""

VISIT_FUNNEL = _with(VISIT_EVENTS) + """,
placed AS (
  SELECT ip, visit, count(*) AS orders, sum(order_total::DECIMAL(38,10)) AS revenue FROM (
    SELECT DISTINCT ON (order_id) * FROM numbered
    WHERE order_id IS NOT NULL AND page_path LIKE '%/thank_you' ORDER BY order_id, timestamp_ms, event_id)
  GROUP BY ALL
),
visits AS (
  SELECT ip, visit, first(source ORDER BY timestamp_ms, event_id) AS source,
         bool_or(event_name = 'product_viewed') AS product, bool_or(event_name = 'cart_viewed') AS cart
  FROM numbered GROUP BY ALL
)
SELECT source, count(*) AS visits, count(*) FILTER (WHERE product) AS product_visits,
       count(*) FILTER (WHERE cart) AS cart_visits, count(orders) AS buying_visits,
       count(orders) / count(*) AS conversion_rate, coalesce(sum(orders), 0)::BIGINT AS orders,
       round(coalesce(sum(revenue), 0), 2)::DOUBLE AS revenue
FROM visits LEFT JOIN placed USING (ip, visit)
GROUP BY source"""

DIRECT_TRAFFIC_CAUSES = _with(JOURNEYS) + """,
entries AS (
  SELECT DISTINCT ON (order_id, session_number) order_id, session_number, utm_source, page_referrer AS referrer
  FROM numbered JOIN (SELECT DISTINCT event_id, utm_source, page_referrer FROM pixel_events) USING (event_id)
  ORDER BY order_id, session_number, ts, event_id
),
later AS (
  SELECT *, coalesce(bool_or(session_source IS DISTINCT FROM 'direct') OVER (
      PARTITION BY order_id ORDER BY session_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS follows
  FROM credits
)
SELECT CASE WHEN utm_source IS NOT NULL THEN 'tagged direct' WHEN coalesce(referrer, '') = '' THEN 'no referrer'
            WHEN regexp_matches(referrer, '^https?://([^/:?#]*[.])?larkfield[.]example([/:?#]|$)') THEN 'own site'
            ELSE 'other site' END AS cause,
       count(*) AS sessions, count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE follows) AS after_other_source,
       sum((normalized_weight * order_total)::DECIMAL(38,10))::DOUBLE AS attributed_revenue
FROM later JOIN entries USING (order_id, session_number)
WHERE session_source = 'direct' GROUP BY cause"""

REPEAT_PURCHASES = _with(CONVERSIONS) + """,
firsts AS (SELECT DISTINCT ON (order_id) * FROM conv ORDER BY order_id, processed_at NULLS FIRST, event_id),
bought AS (
  SELECT ip, order_total, date_trunc('month', processed_at) AS month,
         min(date_trunc('month', processed_at)) OVER (PARTITION BY ip) AS started
  FROM firsts WHERE ip IS NOT NULL AND processed_at IS NOT NULL
),
monthly AS (
  SELECT started, date_diff('month', started, month)::INTEGER AS months_later, count(DISTINCT ip) AS active_buyers,
         count(*) AS orders, coalesce(sum(order_total::DECIMAL(38,10)), 0) AS revenue
  FROM bought GROUP BY ALL
),
cohorts AS (SELECT started, count(DISTINCT ip) AS buyers FROM bought GROUP BY started)
SELECT strftime(started, '%Y-%m') AS cohort_month, months_later,
       buyers, active_buyers, orders,
       revenue::DOUBLE AS revenue,
       sum(revenue) OVER (PARTITION BY started ORDER BY months_later)::DOUBLE / buyers AS revenue_per_buyer
FROM monthly JOIN cohorts USING (started)"""

OUTREACH_PLAN = f"""WITH listed AS (
  SELECT *, lower(trim(store_domain, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')) AS domain FROM merchants
),
shops AS (
  SELECT domain AS store_domain, count(*) AS listings,
         first(gmv ORDER BY observed_at DESC, merchant_id DESC) FILTER (WHERE gmv IS NOT NULL) AS gmv,
         first(country ORDER BY observed_at DESC, merchant_id DESC) FILTER (WHERE country IS NOT NULL) AS country,
         first(category ORDER BY observed_at DESC, merchant_id DESC) FILTER (WHERE category IS NOT NULL) AS category
  FROM listed WHERE domain != '' GROUP BY domain
)
SELECT *, {_TIER} AS gmv_category, row_number() OVER (ORDER BY gmv DESC, store_domain) AS position,
       (position - 1) // 15000 + 1 AS wave
FROM shops WHERE gmv BETWEEN 1000000 AND 500000000"""

BY_NAME = {
    "scan_pixel": SCAN_PIXEL,
    "scan_tenants": SCAN_TENANTS,
    "normalize_store": NORMALIZE_STORE,
    "order_events": ORDER_EVENTS,
    "unique_orders": UNIQUE_ORDERS_SQL,
    "upsert_pixel_events": EVENTS_BY_ID,
    "monthly_orders": MONTHLY_ORDERS,
    "materialize_source": MONTHLY_ORDERS,
    "monthly_orders_report": MONTHLY_ORDERS_REPORT,
    "monthly_orders_totals": MONTHLY_ORDERS_TOTALS,
    "order_dedup_disagreement": ORDER_DEDUP_DISAGREEMENT,
    "order_duplicate_profile": ORDER_DUPLICATE_PROFILE,
    "store_url_variants": STORE_URL_VARIANTS,
    "referrer_domain": REFERRER_DOMAIN,
    "traffic_source": TRAFFIC_SOURCE,
    "event_log_span": EVENT_LOG_SPAN,
    "late_event_audit": LATE_EVENT_AUDIT,
    "pre_purchase_events": PRE_PURCHASE_EVENTS,
    "session_boundaries": SESSION_BOUNDARIES,
    "sessionize": SESSIONIZE,
    "session_summary": SESSION_SUMMARY,
    "session_counts": SESSION_COUNTS,
    "journey_paths": JOURNEY_PATHS,
    "session_distribution": SESSION_DISTRIBUTION,
    "session_distribution_pct": SESSION_DISTRIBUTION_PCT,
    "session_labels": SESSION_LABELS,
    "multi_session_share": MULTI_SESSION_SHARE,
    "session_id_audit": SESSION_ID_AUDIT,
    "lookback_coverage": LOOKBACK_COVERAGE,
    "time_to_purchase": TIME_TO_PURCHASE,
    "top_journey_paths": TOP_JOURNEY_PATHS,
    "sessions_by_source": SESSIONS_BY_SOURCE,
    "shared_ip_audit": SHARED_IP_AUDIT,
    "first_touch": FIRST_TOUCH,
    "last_touch": LAST_TOUCH,
    "u_shaped_weights": U_SHAPED_WEIGHTS,
    "u_shaped_positional": U_SHAPED_POSITIONAL,
    "normalize_weights": NORMALIZE_WEIGHTS,
    "revenue_by_source": REVENUE_BY_SOURCE,
    "rank_sources": RANK_SOURCES,
    "attribution_report": ATTRIBUTION_REPORT,
    "attribution_by_store": ATTRIBUTION_BY_STORE,
    "visit_funnel": VISIT_FUNNEL,
    "shapley_attribution": SHAPLEY_ATTRIBUTION,
    "utm_spellings": UTM_SPELLINGS,
    "direct_traffic_causes": DIRECT_TRAFFIC_CAUSES,
    "repeat_purchases": REPEAT_PURCHASES,
    "outreach_plan": OUTREACH_PLAN,
    "attribution_report_plain": ATTRIBUTION_REPORT_PLAIN,
    "attribution_totals": ATTRIBUTION_TOTALS,
    "report_value_lookup": REPORT_VALUE_LOOKUP,
    "format_report_values": FORMAT_REPORT_VALUES,
    "attribution_reconciliation": ATTRIBUTION_RECONCILIATION,
    "unattributable_revenue": UNATTRIBUTABLE_REVENUE,
    "direct_traffic_share": DIRECT_TRAFFIC_SHARE,
    "revenue_by_channel": REVENUE_BY_CHANNEL,
    "attribution_by_month": ATTRIBUTION_BY_MONTH,
    "attribution_model_comparison": ATTRIBUTION_MODEL_COMPARISON,
    "value_per_company_touched": VALUE_PER_COMPANY_TOUCHED,
    "campaign_win_rate": CAMPAIGN_WIN_RATE,
    "arr_per_company": ARR_PER_COMPANY,
    "icp_targeting": ICP_TARGETING,
    "campaign_matrix": CAMPAIGN_MATRIX,
    "cohort_best": COHORT_BEST,
    "cohort_growth": COHORT_GROWTH,
    "cohort_optimization": COHORT_OPTIMIZATION,
    "cohort_reconsider": COHORT_RECONSIDER,
    "campaign_totals": CAMPAIGN_TOTALS,
    "campaign_vs_average": CAMPAIGN_VS_AVERAGE,
    "campaign_zones": CAMPAIGN_ZONES,
    "zone_summary": ZONE_SUMMARY,
    "market_tiers": MARKET_TIERS,
    "opportunity_sizing": OPPORTUNITY_SIZING,
    "sales_capacity": SALES_CAPACITY,
    "growth_gap": GROWTH_GAP,
}
