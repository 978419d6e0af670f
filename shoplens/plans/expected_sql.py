"""Plain SQL (DuckDB dialect) stating what each job returns.

Each constant is a single statement over views named like the input tables
(user_visit_action, user_info, product_info, city_info, ad_log_records,
task_conditions). The test suite runs them in DuckDB and compares the result
with the Spark job as a multiset. They are deliberately written the direct
way -- per-row joins and window sums -- rather than the way the jobs are
planned, so the two agree only if the planning shortcuts are exact.
"""

# --- shared fragments ------------------------------------------------------

_KIND = (
    "CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click' "
    "WHEN order_category_ids IS NOT NULL AND order_category_ids <> '' THEN 'order' "
    "WHEN pay_category_ids IS NOT NULL AND pay_category_ids <> '' THEN 'pay' ELSE 'none' END"
)


def _ids(col: str) -> str:
    return (
        f"list_filter(list_transform(string_split({col}, ','), lambda t: CASE WHEN "
        f"regexp_full_match(trim(t), '[+-]?[0-9]+') THEN TRY_CAST(trim(t) AS BIGINT) END), "
        f"lambda v: v IS NOT NULL)"
    )


def _events(source: str, keep: str = "date, session_id") -> str:
    return f"""(SELECT {keep}, action, unnest(CASE action WHEN 'click' THEN [click_category_id]
        WHEN 'order' THEN {_ids('order_category_ids')} WHEN 'pay' THEN {_ids('pay_category_ids')}
        ELSE []::BIGINT[] END) AS category_id
      FROM (SELECT *, {_KIND} AS action FROM {source}))"""


_COUNTS = (
    "count(*) FILTER (WHERE action = 'click') AS click_count, "
    "count(*) FILTER (WHERE action = 'order') AS order_count, "
    "count(*) FILTER (WHERE action = 'pay') AS pay_count"
)

_CAT_ORDER = "click_count DESC, order_count DESC, pay_count DESC, category_id"

_COHORT = """(SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
  WHERE a.date >= '2026-03-03' AND a.date <= '2026-03-26' AND u.age >= 20 AND u.age <= 50)"""

_IS_CLICK = "click_category_id IS NOT NULL AND click_category_id <> -1"

_TASKS = """(SELECT task_id, start_date, end_date, start_age, end_age, error IS NULL AS valid, error
  FROM (SELECT *, CASE
      WHEN task_param IS NULL THEN 'task_param is null'
      WHEN j IS NULL THEN 'task_param is not a JSON object'
      WHEN r_sd IS NOT NULL AND start_date IS NULL THEN 'bad startDate'
      WHEN r_ed IS NOT NULL AND end_date IS NULL THEN 'bad endDate'
      WHEN r_sa IS NOT NULL AND start_age IS NULL THEN 'bad startAge'
      WHEN r_ea IS NOT NULL AND end_age IS NULL THEN 'bad endAge'
      WHEN start_date > end_date THEN 'startDate after endDate'
      WHEN start_age > end_age THEN 'startAge after endAge' END AS error
    FROM (SELECT *,
        CASE WHEN regexp_full_match(r_sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(r_sd, '%Y-%m-%d') AS DATE) END AS start_date,
        CASE WHEN regexp_full_match(r_ed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(r_ed, '%Y-%m-%d') AS DATE) END AS end_date,
        CASE WHEN regexp_full_match(r_sa, '[+-]?[0-9]+') THEN TRY_CAST(r_sa AS INTEGER) END AS start_age,
        CASE WHEN regexp_full_match(r_ea, '[+-]?[0-9]+') THEN TRY_CAST(r_ea AS INTEGER) END AS end_age
      FROM (SELECT task_id, task_param, j,
          NULLIF(trim(j ->> 'startDate'), '') AS r_sd, NULLIF(trim(j ->> 'endDate'), '') AS r_ed,
          NULLIF(trim(j ->> 'startAge'), '') AS r_sa, NULLIF(trim(j ->> 'endAge'), '') AS r_ea
        FROM (SELECT task_id, task_param,
            CASE WHEN json_valid(task_param) AND json_type(CAST(task_param AS JSON)) = 'OBJECT'
                 THEN CAST(task_param AS JSON) END AS j
          FROM task_conditions)))))"""

_TASK_COHORT = f"""(SELECT t.task_id, a.* FROM user_visit_action a
  JOIN user_info u ON a.user_id = u.user_id
  JOIN (SELECT * FROM {_TASKS} WHERE valid) t
    ON (t.start_date IS NULL OR a.date >= strftime(t.start_date, '%Y-%m-%d'))
   AND (t.end_date IS NULL OR a.date <= strftime(t.end_date, '%Y-%m-%d'))
   AND (t.start_age IS NULL OR u.age >= t.start_age)
   AND (t.end_age IS NULL OR u.age <= t.end_age))"""

# --- category reports --------------------------------------------------------

ACTION_CLASSIFY = f"SELECT *, {_KIND} AS action FROM user_visit_action"

CATEGORY_EVENTS = f"SELECT date, session_id, category_id, action FROM {_events('user_visit_action')}"

CATEGORY_ACTION_COUNTS = f"""SELECT category_id, action, count(*) AS count
FROM {_events('user_visit_action')} GROUP BY category_id, action"""

CATEGORY_COUNTS = f"""SELECT category_id, {_COUNTS}
FROM {_events('user_visit_action')} GROUP BY category_id"""

DAILY_CATEGORY_COUNTS = f"""SELECT date, category_id, {_COUNTS}
FROM {_events('user_visit_action')} GROUP BY date, category_id"""

CATEGORY_SESSION_CLICKS = f"""SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM user_visit_action WHERE {_IS_CLICK} GROUP BY 1, 2"""

FILTER_DATE_RANGE = "SELECT * FROM user_visit_action WHERE date >= '2026-03-03' AND date <= '2026-03-26'"

FILTER_AGE_RANGE = "SELECT * FROM user_info WHERE age >= 20 AND age <= 50"

COHORT_ACTIONS = f"SELECT * FROM {_COHORT}"

CATEGORY_TOP10 = f"""SELECT category_id, {_COUNTS} FROM {_events(_COHORT)}
GROUP BY category_id ORDER BY {_CAT_ORDER} LIMIT 10"""

CATEGORY_TOP10_SESSIONS = f"""WITH top AS ({CATEGORY_TOP10}),
s AS (SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM {_COHORT}
      WHERE {_IS_CLICK} AND click_category_id IN (SELECT category_id FROM top) GROUP BY 1, 2)
SELECT category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn FROM s)
WHERE rn <= 10"""

TOP_CATEGORY_CLICKS = f"""WITH top AS (
  SELECT category_id, {_COUNTS}
  FROM {_events('(SELECT a.* FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id)')}
  GROUP BY category_id ORDER BY {_CAT_ORDER} LIMIT 10)
SELECT * FROM user_visit_action WHERE {_IS_CLICK} AND click_category_id IN (SELECT category_id FROM top)"""

TASK_CONDITIONS_PARSE = f"SELECT * FROM {_TASKS}"

CATEGORY_TOP10_ALL_TASKS = f"""SELECT task_id, category_id, click_count, order_count, pay_count FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {_CAT_ORDER}) AS rn FROM (
    SELECT task_id, category_id, {_COUNTS} FROM {_events(_TASK_COHORT, 'task_id')}
    GROUP BY task_id, category_id))
WHERE rn <= 10"""

CATEGORY_TOP10_SESSIONS_ALL_TASKS = f"""WITH top AS ({CATEGORY_TOP10_ALL_TASKS}),
s AS (SELECT c.task_id, c.click_category_id AS category_id, c.session_id, count(*) AS click_count
      FROM {_TASK_COHORT} c JOIN top ON top.task_id = c.task_id AND top.category_id = c.click_category_id
      WHERE c.click_category_id IS NOT NULL AND c.click_category_id <> -1 GROUP BY 1, 2, 3)
SELECT task_id, category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id) AS rn
  FROM s) WHERE rn <= 10"""

OFFLINE_CATEGORY_REPORT = f"""SELECT 't-20260402-0001' AS task_id, * FROM ({CATEGORY_TOP10})"""

JDBC_TASK_RESULTS = f"""SELECT 't-20260402-0001' AS task_id, CAST(category_id AS VARCHAR) AS category_id,
  session_id, click_count FROM ({CATEGORY_TOP10_SESSIONS})"""

ACTIONS_TYPED = """SELECT *, CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) AS event_date,
  TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') AS event_ts
FROM user_visit_action
WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL
  AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

ACTIONS_QUARANTINE = """SELECT * FROM (
  SELECT *, CASE
      WHEN NOT (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(date, '%Y-%m-%d') IS NOT NULL)
        THEN 'bad date'
      WHEN NOT (regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                AND TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
        THEN 'bad action_time' END AS reason
  FROM user_visit_action) WHERE reason IS NOT NULL"""

DIMENSION_ORPHANS = """SELECT 'user' AS "check", count(*) AS rows, count(DISTINCT user_id) AS distinct_ids
FROM user_visit_action a WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.user_id = a.user_id)
UNION ALL
SELECT 'product', count(*), count(DISTINCT click_product_id) FROM user_visit_action a
WHERE a.click_product_id > 0 AND NOT EXISTS (SELECT 1 FROM product_info p WHERE p.product_id = a.click_product_id)
UNION ALL
SELECT 'city', count(*), count(DISTINCT city_id) FROM user_visit_action a
WHERE a.city_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city_info c WHERE c.city_id = a.city_id)"""

AREA_CATEGORY_COUNTS = f"""SELECT area, category_id, {_COUNTS} FROM {_events(
    '(SELECT a.*, c.area FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id)', 'area')}
GROUP BY area, category_id"""

LOAD_ACTION_TABLES = """SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM user_visit_action
UNION ALL SELECT 'user_info', count(*) FROM user_info
UNION ALL SELECT 'product_info', count(*) FROM product_info
UNION ALL SELECT 'city_info', count(*) FROM city_info"""

# --- area reports --------------------------------------------------------------

_CLICKS_CITY = """(SELECT a.date, a.user_id, a.session_id, a.click_product_id, a.city_id, c.city_name, c.area
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > 0)"""


def _shares(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""(SELECT cc.*, t.total_clicks,
    floor(cc.city_clicks / t.total_clicks * 1000 + 0.5) / 10 AS share
  FROM (SELECT {k}area, click_product_id AS product_id, coalesce(city_name, 'unknown') AS city_name,
               count(*) AS city_clicks FROM {source} GROUP BY ALL) cc
  JOIN (SELECT {k}area, click_product_id AS product_id, count(*) AS total_clicks
        FROM {source} GROUP BY ALL) t USING ({k}area, product_id))"""


def _remarks(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    return f"""(SELECT {k}area, product_id, max(total_clicks) AS clickcount,
    string_agg(city_name || ':' || printf('%.1f', share) || '%', ',' ORDER BY rn) FILTER (WHERE rn <= 2)
    || CASE WHEN max(ncity) > 2 THEN ',其他:' || printf('%.1f',
         floor((100 - sum(share) FILTER (WHERE rn = 1) - sum(share) FILTER (WHERE rn = 2)) * 10 + 0.5) / 10) || '%'
       ELSE '' END AS city_remark
  FROM (SELECT *, row_number() OVER (PARTITION BY {k}area, product_id ORDER BY share DESC, city_name) AS rn,
               count(*) OVER (PARTITION BY {k}area, product_id) AS ncity FROM {_shares(source, keys)})
  GROUP BY ALL)"""


def _top_products(source: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    on = " AND ".join(f"m.{c.strip()} = r.{c.strip()}" for c in [*(keys.split(",") if keys else []), "area", "product_id"])
    rk = ", ".join(f"r.{c.strip()}" for c in keys.split(",")) + ", " if keys else ""
    return f"""SELECT {rk}r.area, p.product_name, r.clickcount, m.city_remark FROM (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {k}area ORDER BY clickcount DESC, product_id) AS rn
                 FROM (SELECT {k}area, click_product_id AS product_id, count(*) AS clickcount FROM {source} GROUP BY ALL))
  WHERE rn <= 3) r
JOIN product_info p ON p.product_id = r.product_id
JOIN {_remarks(source, keys)} m ON {on}"""


CLICKS_WITH_CITY = f"SELECT * FROM {_CLICKS_CITY}"

AREA_PRODUCT_CLICKS = f"""SELECT area, click_product_id AS product_id, count(*) AS clickcount
FROM {_CLICKS_CITY} GROUP BY 1, 2"""

AREA_PRODUCT_RANK = f"""SELECT area, product_id, clickcount, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY clickcount DESC, product_id) AS INTEGER) AS rank
  FROM ({AREA_PRODUCT_CLICKS})) WHERE rank <= 3"""

CITY_SHARES = f"SELECT * FROM {_shares(_CLICKS_CITY)}"

CITY_REMARK = f"SELECT * FROM {_remarks(_CLICKS_CITY)}"

AREA_TOP3_PRODUCTS = _top_products(_CLICKS_CITY)

AREA_TOP3_PRODUCTS_DAILY = _top_products(_CLICKS_CITY, "date")

AREA_REPORT_APPEND = f"SELECT * FROM ({AREA_TOP3_PRODUCTS}) UNION ALL SELECT * FROM ({AREA_TOP3_PRODUCTS})"

_TASK_CLICKS_CITY = f"""(SELECT a.date, a.user_id, a.session_id, a.click_product_id, a.city_id, c.city_name, c.area
  FROM (SELECT * FROM {_TASK_COHORT} WHERE task_id = 't-20260402-0001') a
  JOIN city_info c ON a.city_id = c.city_id WHERE a.click_product_id > 0)"""

AREA_TOP3_PRODUCTS_COHORT = f"SELECT 't-20260402-0001' AS task_id, * FROM ({_top_products(_TASK_CLICKS_CITY)})"

# --- ad-click log ----------------------------------------------------------------

_PARSED = """(SELECT log_partition, log_offset, ingest_ts, ts,
    DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, area, city, user_id, ads_id
  FROM (SELECT log_partition, log_offset, ingest_ts, TRY_CAST(f[1] AS BIGINT) AS ts,
               f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ads_id
        FROM (SELECT *, string_split(line, ' ') AS f FROM ad_log_records)
        WHERE line IS NOT NULL AND len(f) >= 5 AND regexp_full_match(f[1], '[+-]?[0-9]+')
          AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL))"""

ADS_LOG_PARSE = f"SELECT ts, day, area, city, user_id, ads_id FROM {_PARSED}"

ADS_LOG_REJECTS = """SELECT log_partition, log_offset, line, CASE WHEN line IS NULL THEN 'null'
    WHEN len(string_split(line, ' ')) < 5 THEN 'short' ELSE 'bad_ts' END AS reason
FROM ad_log_records
WHERE line IS NULL OR len(string_split(line, ' ')) < 5
   OR NOT regexp_full_match(string_split(line, ' ')[1], '[+-]?[0-9]+')
   OR TRY_CAST(string_split(line, ' ')[1] AS BIGINT) IS NULL"""

ADS_LOG_ENCODE = f"""SELECT log_partition, log_offset,
  concat_ws(' ', CAST(ts AS VARCHAR), area, city, user_id, ads_id) AS line FROM {_PARSED}"""

USER_AD_DAILY_CLICKS = f"SELECT day, user_id, ads_id, count(*) AS clicks FROM {_PARSED} GROUP BY 1, 2, 3"

BLACKLIST_USERS = f"""SELECT user_id, min(day) AS first_day, max(clicks) AS max_clicks
FROM ({USER_AD_DAILY_CLICKS}) WHERE clicks >= 100 GROUP BY user_id"""

BLACKLIST_FILTER = f"""SELECT ts, day, area, city, user_id, ads_id FROM {_PARSED} c
WHERE NOT EXISTS (SELECT 1 FROM ({BLACKLIST_USERS}) b WHERE b.user_id = c.user_id)"""

AREA_CITY_AD_CLICKS = f"SELECT day, area, city, ads_id, count(*) AS clicks FROM {_PARSED} GROUP BY 1, 2, 3, 4"

AREA_AD_CLICKS = f"SELECT day, area, ads_id, count(*) AS clicks FROM {_PARSED} GROUP BY 1, 2, 3"


def _top_ads(totals: str) -> str:
    return f"""SELECT day, area, ads_id, clicks, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day, area ORDER BY clicks DESC, ads_id) AS INTEGER) AS rank
  FROM ({totals})) WHERE rank <= 3"""


def _top_ads_json(totals: str) -> str:
    return f"""SELECT day, area,
  '[' || string_agg('{{' || CAST(to_json(ads_id) AS VARCHAR) || ':' || CAST(clicks AS VARCHAR) || '}}', ',' ORDER BY rank) || ']' AS top3
FROM ({_top_ads(totals)}) GROUP BY day, area"""


AREA_TOP3_ADS = _top_ads(AREA_AD_CLICKS)

AREA_TOP3_ADS_JSON = _top_ads_json(AREA_AD_CLICKS)

AD_LOG_REDELIVERY = """SELECT log_partition, sum(copies) AS records, count(*) AS distinct_records,
  count(*) FILTER (WHERE copies > 1) AS redelivered, max(copies) AS max_copies
FROM (SELECT log_partition, log_offset, count(*) AS copies FROM ad_log_records GROUP BY 1, 2)
GROUP BY log_partition"""

STREAM_LATE_CLICKS = f"""SELECT day, count(*) AS clicks,
  count(*) FILTER (WHERE DATE '1970-01-01' + CAST(floor(epoch_us(ingest_ts) / 86400000000) AS INTEGER) > day) AS late_clicks,
  max(epoch_us(ingest_ts) // 1000 - ts) AS max_delay_ms
FROM {_PARSED} GROUP BY day"""


def _admitted(batch_expr: str, threshold: int = 100) -> str:
    """Admitted clicks under the blacklist rule, with batches given by ``batch_expr``."""
    return f"""(WITH c AS (SELECT *, {batch_expr} AS batch FROM {_PARSED}),
  per AS (SELECT user_id, day, ads_id, batch, count(*) AS n FROM c GROUP BY ALL),
  run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ads_id ORDER BY batch
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM per),
  bans AS (SELECT user_id, min(batch) AS ban_batch FROM run WHERE r >= {threshold} GROUP BY user_id)
  SELECT c.*, b.ban_batch FROM c LEFT JOIN bans b ON b.user_id = c.user_id
  WHERE b.ban_batch IS NULL OR c.batch <= b.ban_batch)"""


_INGEST_5S = "epoch_us(ingest_ts) // 5000000"
_ADMITTED = _admitted(_INGEST_5S)

STREAM_BLACKLIST = f"""WITH c AS (SELECT *, {_INGEST_5S} AS batch FROM {_PARSED}),
per AS (SELECT user_id, day, ads_id, batch, count(*) AS n FROM c GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ads_id ORDER BY batch
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r FROM per)
SELECT user_id, min(batch) AS ban_batch FROM run WHERE r >= 100 GROUP BY user_id"""

STREAM_ADMITTED_CLICKS = f"""SELECT log_partition, log_offset, batch, ts, day, area, city, user_id, ads_id
FROM {_ADMITTED}"""

STREAM_AREA_CITY_CLICKS = f"""SELECT day, area, city, ads_id, count(*) AS clicks FROM {_ADMITTED}
GROUP BY 1, 2, 3, 4"""

STREAM_AREA_DAILY_CLICKS = f"SELECT day, area, count(*) AS clicks FROM {_ADMITTED} GROUP BY 1, 2"

STREAM_USER_AD_COUNTERS = f"SELECT day, user_id, ads_id, count(*) AS clicks FROM {_ADMITTED} GROUP BY 1, 2, 3"

STREAM_AREA_TOP3_ADS = _top_ads_json(
    f"SELECT day, area, ads_id, count(*) AS clicks FROM {_ADMITTED} GROUP BY 1, 2, 3"
)

REALTIME_ADS_JOB = STREAM_AREA_CITY_CLICKS

STREAM_RESTART = STREAM_AREA_CITY_CLICKS

STREAM_ADS_INGEST = f"""SELECT log_partition, log_offset, ingest_ts, ts, area, city, user_id, ads_id
FROM {_PARSED}"""

STREAM_FILE_REPLAY = f"""SELECT day, area, city, ads_id, count(*) AS clicks
FROM {_admitted('epoch_us(ingest_ts) // 86400000000')} GROUP BY 1, 2, 3, 4"""

BLACKLIST_REPLAY = f"""SELECT day, area, ads_id, count(*) AS clicks,
  count(DISTINCT user_id) FILTER (WHERE ban_batch IS NOT NULL) AS banned_clickers
FROM {_ADMITTED} GROUP BY 1, 2, 3"""

KV_BLACKLIST = f"SELECT 'blacklist' AS kv_key, user_id AS member FROM ({STREAM_BLACKLIST})"

KV_USER_AD_CLICKS = f"""SELECT 'user_ads_click:' || strftime(day, '%Y-%m-%d') AS kv_key,
  user_id || '_' || ads_id AS kv_field, sum(clicks) AS value
FROM ({STREAM_USER_AD_COUNTERS}) GROUP BY 1, 2"""

KV_AREA_CITY_CLICKS = f"""SELECT kv_key, kv_field, value FROM (
  SELECT 'date:area:city:ads' AS kv_key,
    strftime(day, '%Y-%m-%d') || ':' || area || ':' || city || ':' || ads_id AS kv_field, clicks AS value,
    row_number() OVER (PARTITION BY strftime(day, '%Y-%m-%d') || ':' || area || ':' || city || ':' || ads_id
                       ORDER BY clicks DESC, area, city, ads_id) AS rn
  FROM ({STREAM_AREA_CITY_CLICKS})) WHERE rn = 1"""

KV_AREA_TOP3_ADS = f"""SELECT 'area_top3_ads:' || strftime(day, '%Y-%m-%d') AS kv_key, area AS kv_field,
  top3 AS value FROM ({STREAM_AREA_TOP3_ADS})"""

REALTIME_KV_STORE = f"""SELECT kv_key, kv_field, CAST(value AS VARCHAR) AS value FROM ({KV_AREA_CITY_CLICKS})
UNION ALL SELECT kv_key, kv_field, CAST(value AS VARCHAR) FROM ({KV_USER_AD_CLICKS})
UNION ALL SELECT kv_key, kv_field, CAST(value AS VARCHAR) FROM ({KV_AREA_TOP3_ADS})
UNION ALL SELECT kv_key, member, NULL FROM ({KV_BLACKLIST})"""

# --- visits ------------------------------------------------------------------

SESSION_FACTS = f"""SELECT session_id, count(DISTINCT user_id) AS users,
  min(event_ts) AT TIME ZONE 'UTC' AS start_time, max(event_ts) AT TIME ZONE 'UTC' AS end_time,
  date_diff('second', min(event_ts), max(event_ts)) AS duration_s, count(DISTINCT page_id) AS pages,
  count(*) AS actions, count(*) FILTER (WHERE {_KIND} = 'click') AS clicks,
  count(*) FILTER (WHERE {_KIND} = 'order') AS orders, count(*) FILTER (WHERE {_KIND} = 'pay') AS payments
FROM ({ACTIONS_TYPED}) GROUP BY session_id"""

PAGE_TRANSITIONS = """WITH steps AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
  FROM (SELECT DISTINCT session_id, action_time, page_id FROM user_visit_action WHERE page_id IS NOT NULL))
SELECT from_page, to_page, jumps, views, jumps / views AS rate
FROM (SELECT from_page, to_page, count(*) AS jumps FROM steps GROUP BY 1, 2)
JOIN (SELECT from_page, count(*) AS views FROM steps GROUP BY 1) USING (from_page)"""

PRODUCT_FUNNEL = f"""WITH clicked AS (
  SELECT user_id, click_product_id AS product_id, min(action_time) AS t FROM user_visit_action
  WHERE click_product_id > 0 GROUP BY 1, 2),
ordered AS (
  SELECT user_id, product_id, min(action_time) AS t
  FROM (SELECT user_id, action_time, unnest({_ids('order_product_ids')}) AS product_id FROM user_visit_action) a
  JOIN clicked c USING (user_id, product_id) WHERE a.action_time >= c.t GROUP BY 1, 2),
paid AS (
  SELECT DISTINCT user_id, product_id
  FROM (SELECT user_id, action_time, unnest({_ids('pay_product_ids')}) AS product_id FROM user_visit_action) a
  JOIN ordered o USING (user_id, product_id) WHERE a.action_time >= o.t)
SELECT product_id, count(*) AS clicked_users,
  count(*) FILTER (WHERE (user_id, product_id) IN (SELECT (user_id, product_id) FROM ordered)) AS ordered_users,
  count(*) FILTER (WHERE (user_id, product_id) IN (SELECT (user_id, product_id) FROM paid)) AS paid_users
FROM clicked GROUP BY product_id"""

RELATED_PRODUCTS = """WITH c AS (
  SELECT DISTINCT session_id, click_product_id AS p FROM user_visit_action WHERE click_product_id > 0)
SELECT product_id, related_id, sessions, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_id) AS rank
  FROM (SELECT a.p AS product_id, b.p AS related_id, count(*) AS sessions
        FROM c a JOIN c b ON a.session_id = b.session_id AND a.p <> b.p GROUP BY 1, 2)) WHERE rank <= 10"""

AD_ORDER_ATTRIBUTION = f"""WITH o AS (
  SELECT row_number() OVER () AS n, CAST(user_id AS VARCHAR) AS user_id,
    epoch_ms(TRY_STRPTIME(action_time, '%Y-%m-%d %H:%M:%S')) AS t
  FROM user_visit_action WHERE {_KIND} = 'order'),
credited AS (
  SELECT n, any_value(o.user_id) AS user_id, first(c.ads_id ORDER BY c.ts DESC, c.ads_id) AS ads_id
  FROM o LEFT JOIN {_PARSED} c ON c.user_id = o.user_id AND c.ts BETWEEN o.t - 86400000 AND o.t GROUP BY n),
ads AS (SELECT ads_id, count(*) AS clicks FROM {_PARSED} GROUP BY 1 UNION ALL SELECT NULL, 0)
SELECT ads.ads_id, clicks, count(n) AS orders, count(DISTINCT user_id) AS buyers
FROM ads LEFT JOIN credited c ON c.ads_id IS NOT DISTINCT FROM ads.ads_id GROUP BY 1, 2"""

CATALOG_REPORTS = f"""SELECT 'category_top10' AS report, NULL AS grp, CAST(category_id AS VARCHAR) AS item,
  click_count AS clicks FROM ({CATEGORY_TOP10})
UNION ALL SELECT 'category_top10_session_top10', CAST(category_id AS VARCHAR), session_id, click_count
FROM ({CATEGORY_TOP10_SESSIONS})
UNION ALL SELECT 'area_count_info', area, product_name, clickcount FROM ({AREA_TOP3_PRODUCTS})"""

STREAM_AREA_CITY_CLICKS_BY_HOUR = f"""SELECT day, CAST(((ts % 86400000) + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour,
  area, city, ads_id, count(*) AS clicks FROM {_ADMITTED} GROUP BY 1, 2, 3, 4, 5"""
