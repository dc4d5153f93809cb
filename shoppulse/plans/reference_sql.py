"""Reference SQL for DuckDB, one constant per query, used to test the Spark plans.

Each statement re-states a query's rules in plain SQL over the raw tables
registered as views ``app_logs``, ``change_entries`` and ``provinces``.  The
statements are written for clarity, not speed: windows are enumerated and
first rows picked with ``row_number``.  Queries whose result is an estimate
or a re-serialised JSON document have no statement here; their tests compare
parsed values instead.

A report date defaults, as in the plans, to the last UTC day with app logs, or
for reports on orders alone to the last day on which an order was created.
"""

_DEFAULT_DATE = ("(SELECT strftime(epoch_ms(max(epoch_ms(received_at))), '%Y-%m-%d') "
                 "FROM app_logs)")

_LOGS = """
logs AS (
    SELECT log_id, received_at, body, epoch_ms(received_at) AS ms,
           CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                THEN body::JSON END AS j
    FROM app_logs
),
parsed AS (
    SELECT log_id, received_at, body, j, ms,
           strftime(epoch_ms(ms), '%Y-%m-%d') AS log_date,
           strftime(epoch_ms(ms), '%H') AS log_hour,
           CASE WHEN j IS NULL THEN 'rejected'
                WHEN j->>'$.type' = 'startup' THEN 'startup'
                ELSE 'event' END AS topic,
           CASE WHEN json_type(j->'$.mid') = 'VARCHAR' AND j->>'$.mid' <> ''
                THEN j->>'$.mid' END AS mid,
           j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
           j->>'$.os' AS os, j->>'$.ch' AS ch, j->>'$.type' AS log_type, j->>'$.vs' AS vs,
           j->>'$.evid' AS evid, j->>'$.itemid' AS itemid
    FROM logs
),
startups AS (SELECT * FROM parsed WHERE topic = 'startup' AND mid IS NOT NULL),
events AS (
    SELECT DISTINCT log_id, ms, mid, uid, evid, itemid
    FROM parsed WHERE topic = 'event' AND mid IS NOT NULL
),
dau AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ms, log_id) AS rn
        FROM startups) WHERE rn = 1
),
params AS (SELECT {date} AS d)
""".replace("{date}", _DEFAULT_DATE)

_ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                 "order_status", "payment_way", "user_id", "img_url", "total_amount",
                 "expire_time", "delivery_address", "create_time", "operate_time",
                 "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
_DETAIL_FIELDS = ["id", "order_id", "sku_id", "sku_name", "sku_tm_id", "sku_price",
                  "sku_num", "create_time"]
_USER_FIELDS = ["id", "login_name", "user_gender", "user_age", "user_level",
                "create_time", "operate_time"]


def _pick(name: str) -> str:
    return f"list_filter(after, lambda p: p.name = '{name}')[1].value AS {name}"


def _picks(names) -> str:
    return ",\n           ".join(_pick(n) for n in names)


_CHANGES = """
kept AS (
    SELECT seq, exec_time, rows,
           CASE WHEN table_name = 'order_info' AND event_type = 'INSERT' THEN 'order'
                WHEN table_name = 'order_detail' AND event_type = 'INSERT' THEN 'order_detail'
                WHEN table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
           END AS topic
    FROM change_entries
    WHERE database = 'shop' AND entry_type = 'ROWDATA' AND rows IS NOT NULL AND len(rows) > 0
),
crow0 AS (
    SELECT DISTINCT seq, topic, pos,
           coalesce(rows[pos].after, []::STRUCT(name VARCHAR, value VARCHAR)[]) AS after
    FROM (SELECT seq, topic, rows, unnest(range(1, len(rows) + 1)) AS pos
          FROM kept WHERE topic IS NOT NULL)
),
crow AS (
    SELECT *, len(list_distinct(list_transform(after, lambda p: p.name)))
              <> len(after) AS repeated
    FROM crow0
),
omsg AS (
    SELECT seq, pos,
           {order_picks}
    FROM crow WHERE topic = 'order' AND NOT repeated
),
oacc AS (
    SELECT * FROM omsg
    WHERE id IS NOT NULL AND create_time IS NOT NULL AND position(' ' IN create_time) > 0
      AND position(':' IN substr(create_time, position(' ' IN create_time) + 1)) > 0
),
orders AS (
    SELECT id, province_id, consignee, order_comment,
           left(consignee_tel, 3) || '********' AS consignee_tel,
           order_status, payment_way, user_id, img_url,
           TRY_CAST(total_amount AS DECIMAL(18, 2)) AS total_amount,
           expire_time, delivery_address, create_time, operate_time, tracking_no,
           parent_order_id, out_trade_no, trade_body,
           split_part(create_time, ' ', 1) AS create_date,
           split_part(substr(create_time, position(' ' IN create_time) + 1), ':', 1)
               AS create_hour,
           'yes' AS is_first_order
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
          FROM oacc) WHERE rn = 1
),
otimes AS (
    SELECT *, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'),
                       try_strptime(create_time, '%Y/%m/%d %H:%M:%S')) AS t
    FROM orders
),
order_day AS (SELECT strftime(max(t), '%Y-%m-%d') AS d FROM otimes),
flags AS (
    SELECT id, user_id, create_time,
           CASE WHEN user_id IS NULL THEN NULL
                WHEN row_number() OVER (PARTITION BY user_id ORDER BY t NULLS LAST,
                     TRY_CAST(id AS DECIMAL(38, 0)) NULLS FIRST, id) = 1 THEN 'yes'
                ELSE 'no' END AS is_first_order
    FROM otimes
),
umsg AS (
    SELECT seq, pos,
           {user_picks}
    FROM crow WHERE topic = 'user' AND NOT repeated
),
users AS (
    SELECT id, login_name, user_gender, TRY_CAST(user_age AS INTEGER) AS user_age,
           TRY_CAST(user_level AS INTEGER) AS user_level, create_time, operate_time
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
          FROM umsg WHERE id IS NOT NULL) WHERE rn = 1
),
dmsg AS (
    SELECT seq, pos,
           {detail_picks}
    FROM crow WHERE topic = 'order_detail' AND NOT repeated
),
details AS (
    SELECT id AS order_detail_id, order_id, sku_id, sku_name, sku_tm_id,
           TRY_CAST(sku_price AS DECIMAL(18, 2)) AS sku_price,
           TRY_CAST(sku_num AS BIGINT) AS sku_num, seq
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) AS rn
          FROM dmsg WHERE id IS NOT NULL) WHERE rn = 1
),
lines AS (
    SELECT d.order_detail_id, d.order_id, d.sku_id, d.sku_name, d.sku_tm_id, d.sku_price,
           d.sku_num, o.user_id, o.province_id, o.create_date, o.create_hour
    FROM details d JOIN orders o ON d.order_id = o.id
),
sales AS (
    SELECT l.order_detail_id, l.order_id, l.user_id, l.sku_id, u.user_gender, u.user_age,
           u.user_level, l.sku_price, l.sku_name, l.sku_tm_id, l.create_date AS dt, l.sku_num,
           l.province_id
    FROM lines l LEFT JOIN users u ON l.user_id = u.id
)
""".replace("{order_picks}", _picks(_ORDER_FIELDS)).replace(
    "{user_picks}", _picks(_USER_FIELDS)).replace("{detail_picks}", _picks(_DETAIL_FIELDS))

_WINDOWS = """
wins AS (
    SELECT e.*, (e.ms // 5000 - k) * 5000 AS window_start FROM events e, range(60) AS r(k)
),
profiles AS (
    SELECT window_start, mid,
           coalesce(list_sort(list_distinct(list(uid) FILTER (WHERE evid = 'coupon'))), [])
               AS uids,
           coalesce(list_sort(list_distinct(list(itemid) FILTER (WHERE evid = 'coupon'))), [])
               AS item_ids,
           count(*) AS event_count,
           coalesce(bool_or(evid = 'clickItem'), false) AS clicked
    FROM wins GROUP BY window_start, mid
),
candidates AS (
    SELECT window_start, mid, mid || '_' || ((window_start + 299999) // 60000)::VARCHAR
               AS alert_id,
           window_start + 299999 AS ts, uids, item_ids
    FROM profiles WHERE len(uids) >= 3 AND NOT clicked
),
alerts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY window_start DESC) AS rn
        FROM candidates) WHERE rn = 1
)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


_HOURS = "hours AS (SELECT lpad(h::VARCHAR, 2, '0') AS hour FROM range(24) AS t(h))"

LOG_REJECTS = _with(_LOGS) + """
SELECT DISTINCT log_id, received_at,
       CASE WHEN j IS NULL THEN 'bad_json' ELSE 'no_mid' END AS reason, body
FROM parsed WHERE j IS NULL OR mid IS NULL
"""

LOG_ROUTING_AUDIT = _with(_LOGS) + """
SELECT log_date, topic, count(DISTINCT log_id) AS logs,
       count(*) - count(DISTINCT log_id) AS copies
FROM parsed GROUP BY log_date, topic
"""

CHANGE_ROUTING_AUDIT = """
WITH e AS (
    SELECT DISTINCT seq, database, entry_type, table_name, event_type,
           coalesce(len(rows), 0) AS n_rows,
           CASE WHEN database = 'shop' AND entry_type = 'ROWDATA' AND coalesce(len(rows), 0) > 0
                 AND ((table_name = 'order_info' AND event_type = 'INSERT')
                   OR (table_name = 'order_detail' AND event_type = 'INSERT')
                   OR (table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE')))
                THEN len(list_filter(rows, lambda r:
                         len(list_distinct(list_transform(coalesce(r.after, []),
                                                          lambda p: p.name)))
                         = len(coalesce(r.after, []))))
                ELSE 0 END AS n_msgs
    FROM change_entries
)
SELECT database, entry_type, table_name, event_type, count(*) AS entries,
       sum(n_rows) AS row_count, sum(n_msgs) AS messages
FROM e GROUP BY database, entry_type, table_name, event_type
"""

DUPLICATE_DELIVERY_REPORT = """
SELECT 'app_logs' AS source, strftime(epoch_ms(epoch_ms(received_at)), '%Y-%m-%d') AS day,
       count(*) AS delivered, count(DISTINCT log_id) AS distinct_keys,
       count(*) - count(DISTINCT log_id) AS repeated
FROM app_logs GROUP BY 2
UNION ALL
SELECT 'change_entries', strftime(epoch_ms(epoch_ms(exec_time)), '%Y-%m-%d'),
       count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq)
FROM change_entries GROUP BY 2
"""

LATE_LOG_REPORT = """
WITH d AS (SELECT log_id, max(epoch_ms(received_at)) AS ms FROM app_logs GROUP BY log_id),
l AS (
    SELECT ms, greatest(coalesce(max(ms) OVER (ORDER BY log_id ROWS BETWEEN UNBOUNDED PRECEDING
                                              AND 1 PRECEDING) - ms, 0), 0) AS late
    FROM d
)
SELECT strftime(epoch_ms(ms), '%Y-%m-%d') AS log_date, count(*) AS logs,
       count_if(late > 10000) AS late_10s, count_if(late > 172800000) AS late_48h,
       max(late) AS max_lateness_ms
FROM l GROUP BY 1
"""

DAILY_ACTIVE_DEVICES = _with(_LOGS) + """
SELECT mid, uid, appid, area, os, ch, log_type, vs, log_date, log_hour, ms AS ts FROM dau
"""

DEVICE_FIRST_SEEN = _with(_LOGS) + """
SELECT mid, arg_min(log_date, log_date) AS first_date, arg_min(ms, log_date) AS first_ts,
       arg_min(uid, log_date) AS first_uid, count(*) AS active_days
FROM dau GROUP BY mid
"""

NEW_DEVICES_ON_DAY = _with(_LOGS) + """
SELECT count(*) AS new_devices
FROM (SELECT mid, min(log_date) AS f FROM startups GROUP BY mid)
WHERE f = (SELECT d FROM params)
"""

NEW_USERS_ON_DAY = _with(_LOGS) + """
SELECT count(*) AS new_users
FROM (SELECT uid, min(log_date) AS f FROM startups WHERE uid IS NOT NULL GROUP BY uid)
WHERE f = (SELECT d FROM params)
"""

LAUNCH_ACTIVITY_BY_HOUR = _with(_LOGS) + """
SELECT log_hour AS hour, count(DISTINCT log_id) AS launches, count(DISTINCT mid) AS active
FROM startups WHERE log_date = (SELECT d FROM params) GROUP BY log_hour
"""

CUMULATIVE_DAU_BY_HOUR = _with(_LOGS, _HOURS) + """
SELECT h.hour, coalesce(c.ct, 0) AS ct,
       sum(coalesce(c.ct, 0)) OVER (ORDER BY h.hour) AS running
FROM hours h LEFT JOIN (
    SELECT log_hour, count(*) AS ct FROM dau WHERE log_date = (SELECT d FROM params)
    GROUP BY log_hour) c ON c.log_hour = h.hour
"""

HOURLY_DAU_ALL_DAYS = _with(_LOGS) + """
SELECT log_date, log_hour, count(*) AS ct FROM dau GROUP BY log_date, log_hour
"""

DAU_BY_DIMENSION = _with(_LOGS) + """
SELECT log_date, area, os, ch, vs, count(*) AS devices FROM dau GROUP BY ALL
"""

DAU_DAY_OVER_DAY = _with(_LOGS) + """, daily AS (SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date)
SELECT a.log_date, a.dau, b.dau AS prev_dau, 100.0 * (a.dau - b.dau) / b.dau AS pct_change
FROM daily a LEFT JOIN daily b
  ON b.log_date = strftime(a.log_date::DATE - INTERVAL 1 DAY, '%Y-%m-%d')
"""

STARTUP_DEDUP_COUNTS = _with(_LOGS) + """
SELECT s.log_date, s.startup_rows, f.first_launches, s.startup_rows - f.first_launches
       AS repeat_launches
FROM (SELECT log_date, count(DISTINCT log_id) AS startup_rows FROM startups GROUP BY 1) s
JOIN (SELECT log_date, count(*) AS first_launches FROM dau GROUP BY 1) f USING (log_date)
"""

_NEW_PER_DAY = """
newdev AS (SELECT f AS log_date, count(*) AS n FROM
           (SELECT mid, min(log_date) AS f FROM dau GROUP BY mid) GROUP BY f),
newusr AS (SELECT f AS log_date, count(*) AS n FROM
           (SELECT uid, min(log_date) AS f FROM startups WHERE uid IS NOT NULL GROUP BY uid)
           GROUP BY f),
history AS (
    SELECT d.log_date, d.dau, coalesce(nd.n, 0) AS new_devices, coalesce(nu.n, 0) AS new_users
    FROM (SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date) d
    LEFT JOIN newdev nd USING (log_date) LEFT JOIN newusr nu USING (log_date)
)
"""

DAU_HISTORY_BY_DAY = _with(_LOGS, _NEW_PER_DAY) + "SELECT * FROM history"

INGEST_ORDERS = _with(_LOGS, _CHANGES) + "SELECT * FROM orders"

ORDER_REJECTS = _with(_LOGS, _CHANGES) + """
SELECT seq, pos, reason FROM (
    SELECT seq, pos,
           CASE WHEN repeated THEN 'repeated_column'
                WHEN list_filter(after, lambda p: p.name = 'id')[1].value IS NULL THEN 'no_id'
                WHEN NOT coalesce(position(' ' IN ct) > 0
                                  AND position(':' IN substr(ct, position(' ' IN ct) + 1)) > 0,
                                  false) THEN 'bad_create_time'
           END AS reason
    FROM (SELECT *, list_filter(after, lambda p: p.name = 'create_time')[1].value AS ct
          FROM crow WHERE topic = 'order'))
WHERE reason IS NOT NULL
"""

FLAG_FIRST_ORDERS = _with(_LOGS, _CHANGES) + "SELECT * FROM flags"

BUYER_FIRST_ORDERS = _with(_LOGS, _CHANGES) + """
SELECT f.user_id, f.id AS first_order_id, f.create_time AS first_create_time, c.orders
FROM flags f JOIN (SELECT user_id, count(*) AS orders FROM orders GROUP BY user_id) c
  USING (user_id)
WHERE f.is_first_order = 'yes'
"""

MARK_KNOWN_BUYERS = _with(_LOGS, _CHANGES) + """
SELECT o.id, o.user_id,
       CASE WHEN EXISTS (SELECT 1 FROM otimes p WHERE p.user_id = o.user_id
                         AND p.t::DATE < (SELECT d FROM order_day)::DATE) THEN 'no' ELSE 'yes' END
           AS known_buyer
FROM otimes o WHERE o.t::DATE = (SELECT d FROM order_day)::DATE
"""

NEW_BUYER_REVENUE_BY_DAY = _with(_LOGS, _CHANGES) + """
SELECT o.create_date,
       count_if(f.is_first_order = 'yes') AS first_orders,
       count_if(f.is_first_order = 'no') AS repeat_orders,
       coalesce(sum(o.total_amount) FILTER (WHERE f.is_first_order = 'yes'), 0)::DECIMAL(38, 2)
           AS first_amount,
       coalesce(sum(o.total_amount) FILTER (WHERE f.is_first_order = 'no'), 0)::DECIMAL(38, 2)
           AS repeat_amount
FROM orders o JOIN flags f USING (id)
WHERE f.is_first_order IS NOT NULL
GROUP BY o.create_date
"""

ORDER_AMOUNT_HISTORY = _with(_LOGS, _CHANGES) + """
SELECT create_date, create_hour, count(*) AS orders,
       sum(total_amount)::DECIMAL(38, 2) AS order_amount
FROM orders GROUP BY create_date, create_hour
"""

ORDER_REVENUE_BY_PROVINCE_DAY = _with(_LOGS, _CHANGES) + """
SELECT o.create_date, o.province_id, p.name AS province_name, o.orders, o.amount
FROM (SELECT create_date, province_id, count(*) AS orders,
             sum(total_amount)::DECIMAL(38, 2) AS amount
      FROM orders GROUP BY create_date, province_id) o
LEFT JOIN provinces p ON o.province_id = p.province_id::VARCHAR
"""

LATEST_USERS = _with(_LOGS, _CHANGES) + "SELECT * FROM users"

ORDER_LINES = _with(_LOGS, _CHANGES) + "SELECT * FROM lines"

ORDER_DETAIL_ORPHANS = _with(_LOGS, _CHANGES) + """
SELECT d.order_detail_id, d.order_id, d.seq,
       CASE WHEN d.order_id IN (
                SELECT p.value FROM (SELECT unnest(after) AS p FROM crow WHERE topic = 'order')
                WHERE p.name = 'id' AND p.value IS NOT NULL)
            THEN 'order_rejected' ELSE 'order_missing' END AS reason
FROM details d WHERE d.order_id NOT IN (SELECT id FROM orders) OR d.order_id IS NULL
"""

SALE_DETAILS = _with(_LOGS, _CHANGES) + "SELECT * FROM sales"

_MATCHES = """
matches AS (
    SELECT * FROM sales
    WHERE dt = (SELECT d FROM order_day)
      AND list_has_all(
            coalesce(list_filter(regexp_split_to_array(lower(sku_name), '[ \\t\\r\\n]+'),
                                 lambda w: w <> ''), []),
            list_filter(regexp_split_to_array(lower({keyword}), '[ \\t\\r\\n]+'),
                        lambda w: w <> ''))
)
"""


def _matches(keyword: str = "") -> str:
    return _MATCHES.replace("{keyword}", "'" + keyword.replace("'", "''") + "'")


SALE_KEYWORD_MATCHES = _with(_LOGS, _CHANGES, _matches()) + "SELECT * FROM matches"

_FACETS = """
facets AS (
    SELECT 'total' AS facet, 'total' AS name, count(*) AS value FROM matches
    UNION ALL
    SELECT 'gender', coalesce(user_gender, 'unknown'), count(*) FROM matches GROUP BY 2
    UNION ALL
    SELECT 'age', CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN 'under 20'
                       WHEN user_age <= 30 THEN '20-30' ELSE 'over 30' END, count(*)
    FROM matches GROUP BY 2
)
"""

SALE_DETAIL_SEARCH = _with(_LOGS, _CHANGES, _matches(), _FACETS) + "SELECT * FROM facets"

FACET_SHARES = _with(_LOGS, _CHANGES, _matches(), _FACETS) + """
SELECT facet, name, value,
       CASE WHEN sum(value) OVER (PARTITION BY facet) = 0 THEN NULL
            ELSE 100.0 * value / sum(value) OVER (PARTITION BY facet) END AS pct
FROM facets
"""

PAGE_SALES = _with(_LOGS, _CHANGES, _matches()) + """
SELECT * FROM matches ORDER BY order_detail_id LIMIT 10 OFFSET 0
"""

PROVINCE_SALES_MAP = _with(_LOGS, _CHANGES) + """
SELECT p.province_id, p.name, coalesce(v.value, 0) AS value,
       1 + least(5, coalesce(v.value, 0) // 100) AS band
FROM provinces p LEFT JOIN (
    SELECT province_id, sum(sku_num) AS value FROM sales
    WHERE dt = (SELECT d FROM order_day) GROUP BY province_id) v
  ON v.province_id = p.province_id::VARCHAR
"""

USER_SKU_DAILY = _with(_LOGS, _CHANGES) + """
SELECT dt, user_id, sku_id, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
       sum(sku_price * sku_num)::DECIMAL(38, 2) AS order_amount
FROM sales GROUP BY dt, user_id, sku_id
"""

DEVICE_WINDOW_PROFILES = _with(_LOGS, _WINDOWS) + "SELECT * FROM profiles"

_EVENT_LISTS = """
listed AS (
    SELECT c.*, coalesce((SELECT list(e.evid ORDER BY e.ms, e.evid) FROM events e
                          WHERE e.mid = c.mid AND e.evid IS NOT NULL
                            AND e.ms >= c.window_start AND e.ms < c.window_start + 300000),
                         []) AS events
    FROM {source} c
)
"""

ALERT_CANDIDATE_WINDOWS = _with(_LOGS, _WINDOWS,
                                _EVENT_LISTS.replace("{source}", "candidates")) + """
SELECT window_start, mid, alert_id, ts, uids, item_ids, events FROM listed
"""

COUPON_ABUSE_ALERTS = _with(_LOGS, _WINDOWS, _EVENT_LISTS.replace("{source}", "alerts")) + """
SELECT alert_id, mid, uids, item_ids, events, ts FROM listed
"""

ALERTS_BY_DAY = _with(_LOGS, _WINDOWS) + """
, dated AS (SELECT *, strftime(epoch_ms(ts), '%Y-%m-%d') AS alert_date FROM alerts)
SELECT a.alert_date, a.alerts, a.devices, coalesce(u.accounts, 0) AS accounts
FROM (SELECT alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices
      FROM dated GROUP BY alert_date) a
LEFT JOIN (SELECT alert_date, count(DISTINCT uid) AS accounts
           FROM (SELECT alert_date, unnest(uids) AS uid FROM dated) GROUP BY alert_date) u
  USING (alert_date)
"""

ALERT_DEVICE_HISTORY = _with(_LOGS, _WINDOWS) + """
SELECT a.mid, count(*) AS alerts, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(b.uids) AS u FROM alerts b
        WHERE b.mid = a.mid)) AS accounts,
       (SELECT count(DISTINCT i) FROM (SELECT unnest(b.item_ids) AS i FROM alerts b
        WHERE b.mid = a.mid)) AS items
FROM alerts a GROUP BY a.mid
"""

ALERTED_ACCOUNT_ORDERS = _with(_LOGS, _WINDOWS, _CHANGES) + """
SELECT n.uid, n.alerts, n.devices, coalesce(o.orders, 0) AS orders, o.order_amount
FROM (SELECT uid, count(DISTINCT alert_id) AS alerts, count(DISTINCT mid) AS devices
      FROM (SELECT alert_id, mid, unnest(uids) AS uid FROM alerts) GROUP BY uid) n
LEFT JOIN (SELECT user_id, count(*) AS orders, sum(total_amount)::DECIMAL(38, 2) AS order_amount
           FROM orders GROUP BY user_id) o ON o.user_id = n.uid
"""

REALTIME_TOTALS = _with(_LOGS, _CHANGES) + """
SELECT 1 AS position, 'dau' AS id, '新增日活' AS name,
       (SELECT count(*) FROM dau WHERE log_date = (SELECT d FROM params))::DOUBLE AS value
UNION ALL
SELECT 2, 'new_mid', '新增设备',
       (SELECT count(*) FROM (SELECT mid, min(log_date) AS f FROM dau GROUP BY mid)
        WHERE f = (SELECT d FROM params))::DOUBLE
UNION ALL
SELECT 3, 'order_amount', '新增交易额',
       (SELECT sum(total_amount) FROM orders WHERE create_date = (SELECT d FROM params))::DOUBLE
"""

HOURLY_DAU_COMPARISON = _with(_LOGS, _HOURS) + """
SELECT h.hour,
       (SELECT count(*) FROM dau WHERE log_date = (SELECT d FROM params)
          AND log_hour = h.hour) AS today,
       (SELECT count(*) FROM dau
        WHERE log_date = strftime((SELECT d FROM params)::DATE - INTERVAL 1 DAY, '%Y-%m-%d')
          AND log_hour = h.hour) AS yesterday
FROM hours h
"""

HOURLY_ORDER_AMOUNT_COMPARISON = _with(_LOGS, _CHANGES, _HOURS) + """
SELECT h.hour,
       coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = (SELECT d FROM order_day)
                   AND create_hour = h.hour), 0)::DOUBLE AS today,
       coalesce((SELECT sum(total_amount) FROM orders
                 WHERE create_date = strftime((SELECT d FROM order_day)::DATE - INTERVAL 1 DAY,
                                              '%Y-%m-%d')
                   AND create_hour = h.hour), 0)::DOUBLE AS yesterday
FROM hours h
"""

DAILY_KPI_HISTORY = _with(_LOGS, _CHANGES, _WINDOWS, _NEW_PER_DAY) + """
, days AS (
    SELECT log_date AS day FROM dau UNION SELECT create_date FROM orders
    UNION SELECT strftime(epoch_ms(ts), '%Y-%m-%d') FROM alerts
)
SELECT d.day, coalesce(h.dau, 0) AS dau, coalesce(h.new_devices, 0) AS new_devices,
       (SELECT count(*) FROM orders o WHERE o.create_date = d.day) AS orders,
       (SELECT sum(total_amount)::DECIMAL(38, 2) FROM orders o WHERE o.create_date = d.day)
           AS order_amount,
       (SELECT count(*) FROM alerts a WHERE strftime(epoch_ms(a.ts), '%Y-%m-%d') = d.day)
           AS alerts
FROM days d LEFT JOIN history h ON h.log_date = d.day
"""

PROVINCE_ACTIVITY_BY_DAY = _with(_LOGS, _CHANGES) + """
, days AS (SELECT log_date AS day FROM dau UNION SELECT create_date FROM orders)
SELECT d.day, p.province_id, p.name,
       (SELECT count(*) FROM dau x WHERE x.log_date = d.day AND x.area = p.slug) AS dau,
       (SELECT count(*) FROM orders o WHERE o.create_date = d.day
          AND o.province_id = p.province_id::VARCHAR) AS orders,
       coalesce((SELECT sum(total_amount) FROM orders o WHERE o.create_date = d.day
                   AND o.province_id = p.province_id::VARCHAR), 0)::DECIMAL(38, 2) AS amount
FROM days d, provinces p
"""

# Query name -> reference statement.
BY_QUERY = {
    "log_rejects": LOG_REJECTS,
    "log_routing_audit": LOG_ROUTING_AUDIT,
    "change_routing_audit": CHANGE_ROUTING_AUDIT,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "late_log_report": LATE_LOG_REPORT,
    "ingest_orders": INGEST_ORDERS,
    "order_rejects": ORDER_REJECTS,
    "flag_first_orders": FLAG_FIRST_ORDERS,
    "buyer_first_orders": BUYER_FIRST_ORDERS,
    "mark_known_buyers": MARK_KNOWN_BUYERS,
    "new_buyer_revenue_by_day": NEW_BUYER_REVENUE_BY_DAY,
    "order_amount_history": ORDER_AMOUNT_HISTORY,
    "order_revenue_by_province_day": ORDER_REVENUE_BY_PROVINCE_DAY,
    "latest_users": LATEST_USERS,
    "order_lines": ORDER_LINES,
    "order_detail_orphans": ORDER_DETAIL_ORPHANS,
    "sale_details": SALE_DETAILS,
    "sale_keyword_matches": SALE_KEYWORD_MATCHES,
    "sale_detail_search": SALE_DETAIL_SEARCH,
    "facet_shares": FACET_SHARES,
    "page_sales": PAGE_SALES,
    "province_sales_map": PROVINCE_SALES_MAP,
    "user_sku_daily": USER_SKU_DAILY,
    "device_window_profiles": DEVICE_WINDOW_PROFILES,
    "alert_candidate_windows": ALERT_CANDIDATE_WINDOWS,
    "coupon_abuse_alerts": COUPON_ABUSE_ALERTS,
    "alerts_by_day": ALERTS_BY_DAY,
    "alert_device_history": ALERT_DEVICE_HISTORY,
    "alerted_account_orders": ALERTED_ACCOUNT_ORDERS,
    "realtime_totals": REALTIME_TOTALS,
    "hourly_dau_comparison": HOURLY_DAU_COMPARISON,
    "hourly_order_amount_comparison": HOURLY_ORDER_AMOUNT_COMPARISON,
    "daily_kpi_history": DAILY_KPI_HISTORY,
    "province_activity_by_day": PROVINCE_ACTIVITY_BY_DAY,
}

ROUTE_CHANGE_LOG = _with(_LOGS, _CHANGES) + """
SELECT seq, pos, topic,
       to_json(map_from_entries(list_transform(list_filter(after, lambda p: p.name IS NOT NULL),
                                               lambda p: {'k': p.name, 'v': p.value})))
           AS value
FROM crow WHERE NOT repeated
"""

EXPORT_DAU_DOCUMENTS = _with(_LOGS) + """
SELECT mid || '_' || log_date AS doc_id,
       to_json({'mid': mid, 'uid': uid, 'appid': appid, 'area': area, 'os': os, 'ch': ch,
                'log_type': log_type, 'vs': vs, 'log_date': log_date, 'log_hour': log_hour,
                'ts': ms}) AS doc
FROM dau
"""

BY_QUERY["route_change_log"] = ROUTE_CHANGE_LOG
BY_QUERY["export_dau_documents"] = EXPORT_DAU_DOCUMENTS
BY_QUERY["backfill_dau"] = DAILY_ACTIVE_DEVICES

COUPON_CLAIMS_BY_ITEM = _with(_LOGS) + """
SELECT strftime(epoch_ms(ms), '%Y-%m-%d') AS log_date, itemid AS item_id,
       count(DISTINCT log_id) AS claims, count(DISTINCT mid) AS devices,
       count(DISTINCT uid) AS accounts
FROM events WHERE evid = 'coupon' GROUP BY 1, 2
"""

BY_QUERY["coupon_claims_by_item"] = COUPON_CLAIMS_BY_ITEM

_ORDER_STATUS = """
images AS (
    SELECT DISTINCT seq, exec_time, event_type, pos,
           coalesce(rows[pos].after, []::STRUCT(name VARCHAR, value VARCHAR)[]) AS after
    FROM (SELECT *, unnest(range(1, len(rows) + 1)) AS pos FROM change_entries
          WHERE database = 'shop' AND entry_type = 'ROWDATA' AND table_name = 'order_info'
            AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND rows IS NOT NULL)
),
records AS (
    SELECT * EXCLUDE (order_status),
           CASE WHEN event_type = 'DELETE' THEN 'deleted' ELSE order_status END AS status
    FROM (SELECT seq, pos, exec_time, event_type, {picks} FROM images
          WHERE len(list_distinct(list_transform(after, lambda p: p.name))) = len(after))
    WHERE id IS NOT NULL
),
compared AS (
    SELECT *, row_number() OVER w AS place, lag(status) OVER w AS before
    FROM records WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
),
steps AS (
    SELECT id AS order_id, (row_number() OVER w)::INTEGER AS step, status, exec_time AS changed_at,
           lead(exec_time) OVER w AS ended_at
    FROM compared WHERE place = 1 OR status IS DISTINCT FROM before
    WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
)
""".replace("{picks}", _picks(["id", "order_status"]))

ORDER_STATUS_HISTORY = _with(_ORDER_STATUS) + "SELECT * FROM steps"

NET_REVENUE_BY_DAY = _with(_CHANGES, _ORDER_STATUS) + """
, judged AS (
    SELECT o.create_date, coalesce(o.total_amount, 0) AS amount,
           coalesce(s.status IN ('closed', 'deleted'), false) AS cancelled
    FROM orders o JOIN steps s ON o.id = s.order_id AND s.ended_at IS NULL
)
SELECT create_date, count(*) AS orders, sum(amount) AS gross_amount,
       count(*) FILTER (WHERE cancelled) AS cancelled_orders,
       coalesce(sum(amount) FILTER (WHERE cancelled), 0) AS cancelled_amount,
       coalesce(sum(amount) FILTER (WHERE NOT cancelled), 0) AS net_amount
FROM judged GROUP BY create_date
"""

PRODUCTS_BOUGHT_TOGETHER = _with(_CHANGES) + """
, baskets AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE sku_id IS NOT NULL),
sold AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.sku_id = sku_a JOIN sold b ON b.sku_id = sku_b
"""

DEVICE_RETENTION = _with(_LOGS) + """
, firsts AS (SELECT mid, min(log_date) AS first_date FROM dau GROUP BY mid),
sizes AS (SELECT first_date, count(*) AS devices FROM firsts GROUP BY first_date)
SELECT first_date, date_diff('day', first_date::DATE, log_date::DATE)::INTEGER AS days_later,
       any_value(devices) AS devices, count(*) AS returned, count(*) / any_value(devices) AS share
FROM dau JOIN firsts USING (mid) JOIN sizes USING (first_date) GROUP BY 1, 2
"""

LAUNCH_TO_CLAIM_FUNNEL = _with(_LOGS) + """
, launches AS (SELECT DISTINCT log_id, log_date, ch, mid, uid, ms FROM startups),
owned AS (
    SELECT e.evid, l.log_id FROM events e JOIN launches l ON e.mid = l.mid AND e.uid = l.uid AND l.ms <= e.ms
    WHERE e.evid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY e.log_id ORDER BY l.ms DESC, l.log_id DESC) = 1
),
flags AS (
    SELECT log_id, bool_or(evid = 'clickItem') AS clicked, bool_or(evid = 'addCart') AS carted,
           bool_or(evid = 'coupon') AS claimed FROM owned GROUP BY log_id
)
SELECT log_date, ch, count(*) AS launches, count(clicked) AS active, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE claimed) AS claimed,
       count(*) FILTER (WHERE claimed) / count(*) AS claim_rate
FROM launches LEFT JOIN flags USING (log_id) GROUP BY log_date, ch
"""

ALERT_PRECISION_BY_ACCOUNT = _with(_LOGS, _WINDOWS, _CHANGES) + """
, named AS (
    SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS alert_date, uid, min(ts) AS ts
    FROM (SELECT ts, unnest(uids) AS uid FROM alerts) GROUP BY 1, 2
)
SELECT alert_date, count(*) AS accounts, count(*) FILTER (WHERE later) AS ordered,
       count(*) FILTER (WHERE later) / count(*) AS share
FROM (SELECT alert_date, EXISTS (SELECT 1 FROM otimes o WHERE o.user_id = n.uid AND epoch_ms(o.t) > n.ts) AS later
      FROM named n) GROUP BY alert_date
"""

COUPON_ABUSE_RINGS = _with(_LOGS, _WINDOWS).replace("WITH", "WITH RECURSIVE", 1) + """
, named AS (SELECT DISTINCT mid, uid FROM (SELECT mid, unnest(uids) AS uid FROM alerts) WHERE uid <> ''),
reached AS (
    SELECT uid, uid AS other FROM named
    UNION
    SELECT r.uid, b.uid FROM reached r JOIN named a ON a.uid = r.other JOIN named b ON b.mid = a.mid
),
rings AS (SELECT uid, min(other) AS ring_id FROM reached GROUP BY uid),
devices AS (SELECT DISTINCT ring_id, mid FROM named JOIN rings USING (uid))
SELECT uid, ring_id, (SELECT count(*) FROM rings r WHERE r.ring_id = x.ring_id) AS ring_accounts,
       (SELECT count(*) FROM devices d WHERE d.ring_id = x.ring_id) AS ring_devices,
       (SELECT count(*) FROM devices d JOIN alerts USING (mid) WHERE d.ring_id = x.ring_id) AS ring_alerts
FROM rings x
"""

BY_QUERY |= {
    "order_status_history": ORDER_STATUS_HISTORY,
    "net_revenue_by_day": NET_REVENUE_BY_DAY,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "alert_precision_by_account": ALERT_PRECISION_BY_ACCOUNT,
    "coupon_abuse_rings": COUPON_ABUSE_RINGS,
}

LOAD_ACTIVE_DEVICES = _with(_LOGS) + """
, delivered AS (
    SELECT log_id, max(max(ms)) OVER (ORDER BY log_id) AS latest FROM parsed GROUP BY log_id
),
launches AS (
    SELECT DISTINCT s.log_id, s.log_date, s.mid, s.ms, strftime(epoch_ms(latest), '%Y-%m-%d %H') AS load_hour
    FROM startups s JOIN delivered USING (log_id)
),
seen AS (
    SELECT *, min(ms) OVER (PARTITION BY log_date, mid ORDER BY strptime(load_hour, '%Y-%m-%d %H')
                            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS seen_ms
    FROM launches
),
new AS (
    SELECT load_hour, log_date, count(*) AS new_devices
    FROM (SELECT mid, min((load_hour, log_date)) AS k, k[1] AS load_hour, k[2] AS log_date FROM launches GROUP BY mid)
    GROUP BY 1, 2
)
SELECT load_hour, log_date, count(*) AS before_skip, count(*) FILTER (WHERE seen_ms IS NULL OR ms < seen_ms) AS after_skip,
       count(DISTINCT mid) FILTER (WHERE seen_ms IS NULL) AS inserted,
       count(DISTINCT mid) FILTER (WHERE ms < seen_ms) AS moved, coalesce(any_value(new_devices), 0) AS new_devices
FROM seen LEFT JOIN new USING (load_hour, log_date) GROUP BY 1, 2
"""


def _sales_before(bound: str) -> str:
    """Sale rows from the entries committed before ``bound``."""
    known = _CHANGES.replace("WHERE database", f"WHERE exec_time < {bound} AND database", 1)
    return f"({_with(known)} SELECT * FROM sales)"


REFRESH_SALE_INDEX = _with(_CHANGES) + f"""
, day AS (SELECT d::TIMESTAMP AS d FROM order_day),
old AS {_sales_before("(SELECT d FROM day)")},
new AS {_sales_before("(SELECT d + INTERVAL 1 DAY FROM day)")}
SELECT coalesce(n.order_detail_id, o.order_detail_id) AS order_detail_id,
       CASE WHEN o.order_detail_id IS NULL THEN 'added' WHEN n.order_detail_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       n.* EXCLUDE (order_detail_id)
FROM old o FULL JOIN new n ON o.order_detail_id = n.order_detail_id WHERE o IS DISTINCT FROM n
"""

BY_QUERY |= {"load_active_devices": LOAD_ACTIVE_DEVICES, "refresh_sale_index": REFRESH_SALE_INDEX}

SALE_WORD_INDEX = _with(_CHANGES, """
words AS (
    SELECT DISTINCT dt, order_detail_id,
           unnest(list_filter(regexp_split_to_array(lower(sku_name), '[ \\t\\r\\n]+'), lambda w: w <> '')) AS word
    FROM sales)
""") + """
SELECT dt, word, count(*) AS lines, list_sort(list(order_detail_id)) AS order_detail_ids
FROM words GROUP BY dt, word
"""
BY_QUERY["sale_word_index"] = SALE_WORD_INDEX

USER_PROFILE_HISTORY = _with(_CHANGES, """
versions AS (
    SELECT DISTINCT u.seq, u.pos, u.id, login_name, user_gender, TRY_CAST(user_age AS INTEGER) AS user_age,
           TRY_CAST(user_level AS INTEGER) AS user_level, k.exec_time
    FROM umsg u JOIN (SELECT DISTINCT seq, exec_time FROM kept) k ON u.seq = k.seq WHERE u.id IS NOT NULL),
compared AS (
    SELECT *, (login_name, user_gender, user_age, user_level) IS DISTINCT FROM
              lag((login_name, user_gender, user_age, user_level)) OVER w OR row_number() OVER w = 1 AS is_new
    FROM versions WINDOW w AS (PARTITION BY id ORDER BY seq, pos))
""") + """
SELECT id, row_number() OVER w AS version, login_name, user_gender, user_age, user_level,
       exec_time AS valid_from, lead(exec_time) OVER w AS valid_to
FROM compared WHERE is_new WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
"""

BUYER_SEGMENTS = _with(_CHANGES, """
buyers AS (
    SELECT user_id, max(t) AS last_order, count(*) AS orders, coalesce(sum(total_amount), 0) AS amount
    FROM otimes WHERE user_id IS NOT NULL GROUP BY user_id)
""") + """
SELECT user_id, last_order, orders, amount,
       1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER (),
       1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ()
FROM buyers
"""

ORDER_AMOUNT_CHECK = _with(_CHANGES, """
sums AS (
    SELECT o.id AS order_id, any_value(o.total_amount) AS total_amount, count(l.order_detail_id) AS lines,
           CASE WHEN count(l.order_detail_id) = count(l.sku_price * l.sku_num) THEN sum(l.sku_price * l.sku_num) END AS lines_amount
    FROM orders o LEFT JOIN lines l ON l.order_id = o.id GROUP BY o.id)
""") + """
SELECT *, CASE WHEN lines = 0 THEN 'no_lines' WHEN total_amount IS NULL OR lines_amount IS NULL THEN 'unknown'
               WHEN total_amount = lines_amount THEN 'equal' ELSE 'different' END AS result
FROM sums
"""

APP_SESSIONS = _with(_LOGS, """
visible AS (SELECT DISTINCT log_id, mid, uid, ms, topic, evid FROM parsed WHERE topic <> 'rejected' AND mid IS NOT NULL),
gaps AS (
    SELECT *, coalesce(ms - lag(ms) OVER w > 1800000, true)::INTEGER AS starts
    FROM visible WINDOW w AS (PARTITION BY mid, uid ORDER BY ms, log_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY mid, uid ORDER BY ms, log_id) AS visit FROM gaps)
""") + """
SELECT mid, uid, epoch_ms(min(ms)) AS started_at, epoch_ms(max(ms)) AS ended_at,
       count(*) FILTER (topic = 'startup') AS launches, count(*) FILTER (topic = 'event') AS events,
       count(*) FILTER (topic = 'event' AND evid = 'coupon') AS claims,
       count(*) FILTER (topic = 'event' AND evid = 'clickItem') AS clicks
FROM numbered GROUP BY mid, uid, visit
"""

ORDER_REVENUE_BY_CHANNEL = _with(_LOGS, _CHANGES, """
launches AS (SELECT DISTINCT log_id, ms, uid, ch FROM startups WHERE uid IS NOT NULL),
credits AS (
    SELECT o.id, arg_max_null(l.ch, l.ms * 1000000000::HUGEINT + l.log_id) AS ch
    FROM otimes o JOIN launches l ON l.uid = o.user_id AND l.ms <= epoch_ms(o.t) GROUP BY o.id)
""") + """
SELECT o.create_date, c.id IS NOT NULL AS credited, c.ch, count(*) AS orders, count(DISTINCT o.user_id) AS buyers,
       coalesce(sum(o.total_amount), 0) AS amount
FROM otimes o LEFT JOIN credits c ON o.id = c.id GROUP BY o.create_date, c.id IS NOT NULL, c.ch
"""
BY_QUERY |= {"user_profile_history": USER_PROFILE_HISTORY, "buyer_segments": BUYER_SEGMENTS,
             "order_amount_check": ORDER_AMOUNT_CHECK, "app_sessions": APP_SESSIONS,
             "order_revenue_by_channel": ORDER_REVENUE_BY_CHANNEL}

RECOMMEND_PRODUCTS = _with(_CHANGES, """
bought AS (SELECT DISTINCT user_id, sku_id FROM lines WHERE user_id IS NOT NULL AND sku_id IS NOT NULL),
buyers AS (SELECT sku_id, count(*) AS n FROM bought GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS have, b.sku_id AS other, count(*) AS both_n
    FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id GROUP BY a.sku_id, b.sku_id),
candidates AS (
    SELECT u.user_id, p.other AS sku_id, p.have, p.both_n::DOUBLE / (x.n + y.n - p.both_n) AS score
    FROM bought u JOIN pairs p ON u.sku_id = p.have JOIN buyers x ON x.sku_id = p.have JOIN buyers y ON y.sku_id = p.other
    WHERE (u.user_id, p.other) NOT IN (SELECT (user_id, sku_id) FROM bought)),
best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY user_id, sku_id ORDER BY score DESC, have) = 1)
""") + """
SELECT user_id, row_number() OVER w AS rank, sku_id, score, have AS because_of
FROM best WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, sku_id) QUALIFY row_number() OVER w <= 10
"""
BY_QUERY["recommend_products"] = RECOMMEND_PRODUCTS
