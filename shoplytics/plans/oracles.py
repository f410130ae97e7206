"""Expected-result SQL (DuckDB dialect) stating what the named jobs return with default parameters.

Each constant is a complete query over the raw tables registered as views under their
own names. They are written independently of the Spark code (window functions and
JSON table functions instead of the Spark jobs' aggregations) and serve as the tests'
second opinion on results. Jobs whose output is approximate, iterative or open have no
SQL here.
"""

from __future__ import annotations

from shoplytics.functions.time import previous_day
from shoplytics.plans.common import DEFAULT_CUT, DEFAULT_DAY, DEFAULT_DEVICE, DEFAULT_FACET, DEFAULT_KEYWORD

_DAY = DEFAULT_DAY
_PREV = previous_day(DEFAULT_DAY)
_KW = DEFAULT_KEYWORD

# ---- collector bodies ---------------------------------------------------------------

_LOGS = r"""
raw AS (SELECT DISTINCT log_seq, received_at, body FROM app_log_raw),
decoded AS (
  SELECT log_seq, received_at, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
  FROM raw),
fields AS (
  SELECT log_seq, received_at, body, obj IS NOT NULL AS is_object,
         obj->>'$.type' AS log_type, obj->>'$.mid' AS mid, obj->>'$.uid' AS uid,
         obj->>'$.os' AS os, obj->>'$.appid' AS appid, obj->>'$.area' AS area,
         obj->>'$.ch' AS ch, obj->>'$.vs' AS vs, obj->>'$.evid' AS evid,
         CASE WHEN json_type(obj, '$.pgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(obj->>'$.pgid' AS INTEGER) END AS pgid,
         CASE WHEN json_type(obj, '$.npgid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(obj->>'$.npgid' AS INTEGER) END AS npgid,
         CASE WHEN json_type(obj, '$.itemid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(obj->>'$.itemid' AS INTEGER) END AS itemid,
         CASE WHEN regexp_full_match(obj->>'$.ts', '-?[0-9]+') THEN TRY_CAST(obj->>'$.ts' AS BIGINT) END AS ts_ms
  FROM decoded),
timed AS (SELECT *, COALESCE(ts_ms * 1000, epoch_us(received_at)) AS event_us FROM fields),
parts AS (
  SELECT *, make_timestamp(event_us) AS event_time,
         strftime(make_timestamp(event_us), '%Y-%m-%d') AS log_date,
         strftime(make_timestamp(event_us), '%H') AS log_hour,
         strftime(make_timestamp(event_us), '%H:%M') AS log_hour_minute,
         strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS received_date
  FROM timed),
launches AS (SELECT * FROM parts WHERE is_object AND log_type = 'startup' AND mid IS NOT NULL AND mid <> ''),
events AS (SELECT * FROM parts WHERE is_object AND log_type = 'event' AND mid IS NOT NULL AND mid <> ''),
first_launch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY event_us, log_seq) AS rn FROM launches)
  WHERE rn = 1)
"""

DAU_TOTAL_SQL = f"""WITH {_LOGS}
SELECT '{_DAY}' AS log_date, count(DISTINCT mid) AS dau FROM launches WHERE log_date = '{_DAY}'"""

DAU_TOTAL_EXCLUDING_SQL = f"""WITH {_LOGS}
SELECT '{_DAY}' AS log_date, count(DISTINCT mid) AS dau FROM launches
WHERE log_date = '{_DAY}' AND mid <> '{DEFAULT_DEVICE}'"""

DAU_HOURLY_SQL = f"""WITH {_LOGS}
SELECT log_hour, count(*) AS devices FROM first_launch WHERE log_date = '{_DAY}' GROUP BY log_hour"""

DAU_BY_MINUTE_SQL = f"""WITH {_LOGS}
SELECT log_hour_minute, count(*) AS devices FROM first_launch WHERE log_date = '{_DAY}' GROUP BY log_hour_minute"""

DAU_DAY_OVER_DAY_SQL = f"""WITH {_LOGS},
t AS (SELECT log_hour, count(*) AS n FROM first_launch WHERE log_date = '{_DAY}' GROUP BY 1),
y AS (SELECT log_hour, count(*) AS n FROM first_launch WHERE log_date = '{_PREV}' GROUP BY 1)
SELECT COALESCE(t.log_hour, y.log_hour) AS hour, t.n AS today, y.n AS yesterday
FROM t FULL OUTER JOIN y ON t.log_hour = y.log_hour"""

DAU_BY_TIME_SQL = f"""WITH {_LOGS}
SELECT row_number() OVER (ORDER BY event_us, mid) AS pos, mid, uid, event_time, log_seq
FROM first_launch WHERE log_date = '{_DAY}'"""

DAU_BY_AREA_SQL = f"""WITH {_LOGS}
SELECT log_date, area, count(DISTINCT mid) AS devices FROM launches GROUP BY log_date, area"""

VERSION_ADOPTION_SQL = f"""WITH {_LOGS},
d AS (SELECT log_date, count(DISTINCT mid) AS n FROM launches GROUP BY 1)
SELECT l.log_date, l.vs, count(DISTINCT l.mid) AS devices, count(DISTINCT l.mid) / max(d.n) AS share
FROM launches l JOIN d USING (log_date) GROUP BY l.log_date, l.vs"""

CHANNEL_NEW_DEVICES_SQL = f"""WITH {_LOGS},
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY event_us, log_seq) AS r FROM launches) WHERE r = 1)
SELECT log_date AS first_date, ch, count(*) AS new_devices FROM f GROUP BY 1, 2"""

NEW_DEVICES_SQL = f"""WITH {_LOGS},
f AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT '{_DAY}' AS log_date, count(*) FILTER (WHERE d = '{_DAY}') AS new_devices FROM f"""

DEVICE_RETENTION_SQL = f"""WITH {_LOGS},
c AS (SELECT mid, min(log_date) AS cohort_date FROM launches GROUP BY mid),
dd AS (SELECT DISTINCT log_date, mid FROM launches),
k AS (SELECT unnest([1, 7]) AS day_offset)
SELECT c.cohort_date, k.day_offset, count(DISTINCT c.mid) AS cohort_size,
       count(DISTINCT dd.mid) AS retained
FROM c CROSS JOIN k
LEFT JOIN dd ON dd.mid = c.mid AND CAST(dd.log_date AS DATE) = CAST(c.cohort_date AS DATE) + k.day_offset
GROUP BY c.cohort_date, k.day_offset"""

ROLLING_ACTIVE_DEVICES_SQL = f"""WITH {_LOGS},
dd AS (SELECT DISTINCT CAST(log_date AS DATE) AS d, mid FROM launches),
days AS (SELECT DISTINCT d FROM dd)
SELECT strftime(days.d, '%Y-%m-%d') AS log_date,
       count(DISTINCT dd.mid) FILTER (WHERE dd.d = days.d) AS dau,
       count(DISTINCT dd.mid) AS devices_7d
FROM days JOIN dd ON dd.d BETWEEN days.d - 6 AND days.d
GROUP BY days.d"""

HOURLY_ACTIVE_DEVICES_SQL = f"""WITH {_LOGS}
SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM launches GROUP BY 1, 2"""

LAUNCHES_PER_DEVICE_SQL = f"""WITH {_LOGS}
SELECT log_date, mid, count(DISTINCT log_seq) AS launches, min(event_time) AS first_time, max(event_time) AS last_time
FROM launches GROUP BY 1, 2"""

USER_DEVICE_COUNTS_SQL = f"""WITH {_LOGS}
SELECT log_date, uid, count(DISTINCT mid) AS devices, count(DISTINCT log_seq) AS launches
FROM launches WHERE uid IS NOT NULL GROUP BY 1, 2"""

_CUT_TS = f"TIMESTAMPTZ '{DEFAULT_CUT}+00'"

DEDUP_AUDIT_SQL = f"""WITH {_LOGS},
old AS (SELECT DISTINCT log_date, mid FROM launches WHERE received_at < {_CUT_TS}),
new AS (SELECT * FROM launches WHERE received_at >= {_CUT_TS})
SELECT n.log_date, count(DISTINCT n.log_seq) AS launches_in,
       count(DISTINCT n.log_seq) FILTER (WHERE o.mid IS NULL) AS launches_unseen,
       count(DISTINCT n.mid) FILTER (WHERE o.mid IS NULL) AS rows_written
FROM new n LEFT JOIN old o ON o.log_date = n.log_date AND o.mid = n.mid
GROUP BY n.log_date"""

LOG_REJECTS_REPORT_SQL = f"""WITH {_LOGS},
r AS (SELECT received_date, CASE WHEN NOT is_object THEN 'bad_json'
                                 WHEN mid IS NULL OR mid = '' THEN 'no_device'
                                 WHEN log_type IS NULL THEN 'no_type' END AS reason FROM parts)
SELECT received_date, reason, count(*) AS rejects FROM r WHERE reason IS NOT NULL GROUP BY 1, 2"""

LOG_ARRIVAL_DELAY_SQL = f"""WITH {_LOGS},
d AS (SELECT received_date, (epoch_us(received_at) - ts_ms * 1000) / 1e6 AS s FROM parts WHERE is_object AND ts_ms IS NOT NULL)
SELECT received_date,
       CASE WHEN s < 0 THEN 'early' WHEN s < 60 THEN 'under_1m' WHEN s < 3600 THEN '1m_to_1h'
            WHEN s < 93600 THEN '1h_to_26h' ELSE 'over_26h' END AS bucket,
       count(*) AS logs
FROM d GROUP BY 1, 2"""

EVENT_COUNTS_DAILY_SQL = f"""WITH {_LOGS}
SELECT log_date, evid, count(DISTINCT log_seq) AS events, count(DISTINCT mid) AS devices FROM events GROUP BY 1, 2"""

ITEM_ENGAGEMENT_TOPN_SQL = f"""WITH {_LOGS},
c AS (SELECT log_date, itemid, count(DISTINCT log_seq) AS clicks, count(DISTINCT mid) AS devices
      FROM events WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY log_date ORDER BY clicks DESC, itemid) AS INTEGER) AS rank FROM c)
SELECT log_date, rank, itemid, clicks, devices FROM r WHERE rank <= 5"""

ITEM_CLICK_HEAVY_HITTERS_SQL = f"""WITH {_LOGS},
c AS (SELECT log_date, itemid, count(DISTINCT log_seq) AS clicks
      FROM events WHERE evid = 'clickItem' AND itemid IS NOT NULL GROUP BY 1, 2),
t AS (SELECT log_date, sum(clicks) AS total FROM c GROUP BY 1)
SELECT c.log_date, c.itemid, c.clicks, CAST(t.total AS BIGINT) AS total
FROM c JOIN t USING (log_date) WHERE c.clicks >= 0.05 * t.total"""

PAGE_TRANSITION_COUNTS_SQL = f"""WITH {_LOGS}
SELECT pgid, npgid, count(DISTINCT log_seq) AS transitions, count(DISTINCT mid) AS devices
FROM events WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY 1, 2"""

DAU_BACKFILL_SQL = f"""WITH {_LOGS}
SELECT log_date, mid, uid, os, appid, area, ch, vs, event_time, log_hour, log_hour_minute, log_seq FROM first_launch"""

DAU_INCREMENTAL_LOAD_SQL = f"""WITH {_LOGS},
old AS (SELECT DISTINCT log_date, mid FROM launches WHERE received_at < {_CUT_TS}),
new AS (SELECT * FROM launches l WHERE received_at >= {_CUT_TS}
        AND NOT EXISTS (SELECT 1 FROM old o WHERE o.log_date = l.log_date AND o.mid = l.mid)),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY event_us, log_seq) AS r2 FROM new) WHERE r2 = 1)
SELECT log_date, mid, uid, os, appid, area, ch, vs, event_time, log_hour, log_hour_minute, log_seq FROM f"""

EVENT_STREAM_STORE_SQL = f"""WITH {_LOGS}
SELECT log_seq, log_date, event_time, log_type, mid, uid, evid, pgid, npgid, itemid
FROM parts WHERE is_object AND log_type IS DISTINCT FROM 'startup'"""

COLLECTOR_INGEST_SQL = f"""WITH {_LOGS}
SELECT log_seq, make_timestamp(epoch_us(received_at)) AS received_at, received_date,
       CASE WHEN NOT is_object THEN 'reject' WHEN log_type = 'startup' THEN 'startup' ELSE 'event' END AS route,
       body
FROM parts"""

NEW_DEVICES_STREAM_KEYS_SQL = f"""WITH {_LOGS}
SELECT DISTINCT mid FROM launches"""

# ---- order messages -----------------------------------------------------------------

_ORDER_FIELDS = (
    "area", "consignee", "order_comment", "consignee_tel", "operate_time", "order_status",
    "payment_way", "user_id", "img_url", "total_amount", "expire_time", "delivery_address",
    "create_time", "tracking_no", "parent_order_id", "out_trade_no", "id", "trade_body",
)
_FIELD_PICKS = ",\n         ".join(
    f"arg_min(v, pos) FILTER (WHERE k = '{f.replace('_', '')}' AND v IS NOT NULL) AS {f}" for f in _ORDER_FIELDS
)
_ORDERS = rf"""
msgs AS (SELECT DISTINCT msg_seq, topic_ts, value FROM order_messages),
objs AS (SELECT msg_seq, value FROM msgs WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
kv AS (SELECT o.msg_seq, lower(replace(je.key, '_', '')) AS k, je.value ->> '$' AS v, je.id AS pos
       FROM objs o, json_each(o.value) je),
ofields AS (
  SELECT msg_seq,
         {_FIELD_PICKS}
  FROM kv GROUP BY msg_seq),
valid AS (
  SELECT *, TRY_CAST(trim(total_amount) AS DECIMAL(18, 2)) AS amount,
         substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour,
         substr(create_time, 12, 5) AS create_hour_minute
  FROM ofields
  WHERE id IS NOT NULL AND id <> ''
    AND regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
"""

ORDER_AMOUNT_TOTAL_SQL = f"""WITH {_ORDERS}
SELECT '{_DAY}' AS create_date, COALESCE(CAST(sum(amount) FILTER (WHERE create_date = '{_DAY}') AS DOUBLE), 0.0) AS total_amount
FROM valid"""

ORDER_AMOUNT_HOURLY_SQL = f"""WITH {_ORDERS}
SELECT create_hour, CAST(sum(amount) AS DOUBLE) AS total_amount FROM valid WHERE create_date = '{_DAY}' GROUP BY 1"""

ORDER_AMOUNT_DAY_OVER_DAY_SQL = f"""WITH {_ORDERS},
t AS (SELECT create_hour, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS s FROM valid WHERE create_date = '{_DAY}' GROUP BY 1),
y AS (SELECT create_hour, CAST(COALESCE(sum(amount), 0) AS DOUBLE) AS s FROM valid WHERE create_date = '{_PREV}' GROUP BY 1)
SELECT COALESCE(t.create_hour, y.create_hour) AS hour, t.s AS today, y.s AS yesterday
FROM t FULL OUTER JOIN y ON t.create_hour = y.create_hour"""

ORDER_DAILY_SUMMARY_SQL = f"""WITH {_ORDERS}
SELECT create_date, count(*) AS orders, count(DISTINCT id) AS order_ids, count(DISTINCT user_id) AS buyers,
       CAST(sum(amount) AS DOUBLE) AS total_amount
FROM valid GROUP BY 1"""

ORDER_AMOUNT_BY_AREA_SQL = f"""WITH {_ORDERS}
SELECT create_date, area, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS total_amount FROM valid GROUP BY 1, 2"""

PAYMENT_WAY_SHARE_SQL = f"""WITH {_ORDERS},
w AS (SELECT create_date, payment_way, count(*) AS orders, sum(amount) AS s FROM valid GROUP BY 1, 2),
d AS (SELECT create_date, sum(s) AS t FROM w GROUP BY 1)
SELECT w.create_date, w.payment_way, w.orders, CAST(w.s AS DOUBLE) AS total_amount,
       COALESCE(CAST(w.s AS DOUBLE) / NULLIF(CAST(d.t AS DOUBLE), 0), 0.0) AS share
FROM w JOIN d USING (create_date)"""

FIRST_ORDER_FLAG_SQL = f"""WITH {_ORDERS}
SELECT msg_seq, id, user_id, create_time,
       row_number() OVER (PARTITION BY user_id ORDER BY create_time, msg_seq) = 1 AS is_first
FROM valid WHERE user_id IS NOT NULL"""

ORDER_DUPLICATE_IDS_SQL = f"""WITH {_ORDERS}
SELECT id, count(DISTINCT msg_seq) AS messages, min(msg_seq) AS first_seq, max(msg_seq) AS last_seq
FROM ofields WHERE id IS NOT NULL AND id <> '' GROUP BY id HAVING count(DISTINCT msg_seq) >= 2"""

_ORDER_TABLE = """msg_seq, area, consignee, order_comment,
       CASE WHEN consignee_tel IS NULL THEN NULL ELSE substr(consignee_tel, 1, 4) || '********' END AS consignee_tel,
       operate_time, order_status, payment_way, user_id, img_url, expire_time, delivery_address, create_time,
       tracking_no, parent_order_id, out_trade_no, id, trade_body, amount AS total_amount,
       create_date, create_hour, create_hour_minute"""

ORDER_BATCH_LOAD_SQL = f"""WITH {_ORDERS}
SELECT {_ORDER_TABLE} FROM valid"""

ORDER_AMOUNT_HOURLY_STREAM_SQL = f"""WITH {_ORDERS}
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS total_amount FROM valid GROUP BY 1, 2"""

DASHBOARD_TOTALS_SQL = f"""WITH {_LOGS}, {_ORDERS},
f AS (SELECT mid, min(log_date) AS d FROM launches GROUP BY mid)
SELECT 'dau' AS id, '新增日活' AS name,
       CAST((SELECT count(DISTINCT mid) FROM launches WHERE log_date = '{_DAY}') AS DOUBLE) AS value
UNION ALL
SELECT 'newMid', '新增设备', CAST((SELECT count(*) FROM f WHERE d = '{_DAY}') AS DOUBLE)
UNION ALL
SELECT 'totalAmount', '总交易额',
       COALESCE((SELECT CAST(sum(amount) AS DOUBLE) FROM valid WHERE create_date = '{_DAY}'), 0.0)"""

ACTIVE_USER_CONVERSION_SQL = f"""WITH {_LOGS}, {_ORDERS},
a AS (SELECT DISTINCT log_date AS day, uid AS u FROM launches WHERE uid IS NOT NULL),
b AS (SELECT DISTINCT create_date AS day, user_id AS u FROM valid WHERE user_id IS NOT NULL),
j AS (SELECT COALESCE(a.day, b.day) AS day, a.u AS au, b.u AS bu FROM a FULL OUTER JOIN b ON a.day = b.day AND a.u = b.u)
SELECT day, count(au) AS active_users, count(bu) AS buyers,
       count(*) FILTER (WHERE au IS NOT NULL AND bu IS NOT NULL) AS converted,
       CASE WHEN count(au) > 0 THEN count(*) FILTER (WHERE au IS NOT NULL AND bu IS NOT NULL) / count(au) END AS rate
FROM j GROUP BY day"""

# ---- change feed --------------------------------------------------------------------

_CHANGES = r"""
ents AS (SELECT entry_seq, received_at, entry, json_valid(entry) AS ok FROM order_change_log),
env AS (
  SELECT entry_seq, received_at, ok,
         CASE WHEN ok THEN entry->>'$.entry_type' END AS entry_type,
         CASE WHEN ok THEN entry->>'$.database_name' END AS database_name,
         CASE WHEN ok THEN entry->>'$.table_name' END AS table_name,
         CASE WHEN ok THEN entry->>'$.event_type' END AS event_type,
         CASE WHEN ok THEN TRY_CAST(entry->>'$.execute_time' AS BIGINT) END AS execute_time,
         CASE WHEN ok THEN json_extract(entry, '$.rows[*]') END AS rs
  FROM ents),
order_rows AS (
  SELECT entry_seq, execute_time, event_type, unnest(rs) AS r, generate_subscripts(rs, 1) - 1 AS row_no
  FROM env
  WHERE ok AND entry_type = 'ROWDATA' AND database_name = 'shop' AND table_name = 'order_info')
"""


def _image_value(image: str, name: str) -> str:
    return f"(list_filter(json_extract({image}, '$[*]'), lambda x: x->>'name' = '{name}')[1])->>'value'"


CDC_ENTRY_STATS_SQL = f"""WITH {_CHANGES}
SELECT strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d') AS day,
       CASE WHEN ok THEN entry_type ELSE 'undecodable' END AS entry_type,
       CASE WHEN ok THEN database_name ELSE 'undecodable' END AS database_name,
       CASE WHEN ok THEN table_name ELSE 'undecodable' END AS table_name,
       CASE WHEN ok THEN event_type ELSE 'undecodable' END AS event_type,
       count(*) AS entries,
       CAST(sum(CASE WHEN ok THEN COALESCE(len(rs), 0) ELSE 0 END) AS BIGINT) AS changed_rows
FROM env GROUP BY 1, 2, 3, 4, 5"""

_CAPTURE_COLUMNS = tuple(f for f in _ORDER_FIELDS if f != "total_amount") + ("total_amount",)

CDC_ORDER_CAPTURE_SQL = f"""WITH {_CHANGES},
a AS (SELECT entry_seq, row_no, r->'$.after' AS img FROM order_rows WHERE event_type = 'INSERT')
SELECT entry_seq, CAST(row_no AS INTEGER) AS row_no,
       {", ".join(f"{_image_value('img', c)} AS {c}" for c in _CAPTURE_COLUMNS)}
FROM a"""

_STATE = f"""
ev AS (
  SELECT CASE WHEN event_type = 'DELETE' THEN {_image_value("r->'$.before'", 'id')}
              ELSE {_image_value("r->'$.after'", 'id')} END AS id,
         event_type, execute_time, entry_seq, row_no, r->'$.after' AS img
  FROM order_rows WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE')),
last_ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY execute_time DESC NULLS LAST, entry_seq DESC, row_no DESC) AS k
    FROM ev WHERE id IS NOT NULL)
  WHERE k = 1 AND event_type <> 'DELETE')
"""

ORDER_STATE_MERGE_SQL = f"""WITH {_CHANGES}, {_STATE}
SELECT id, {", ".join(f"{_image_value('img', c)} AS {c}" for c in _CAPTURE_COLUMNS if c != "id")},
       entry_seq AS last_entry_seq
FROM last_ev"""

ORDER_STATUS_BREAKDOWN_SQL = f"""WITH {_CHANGES}, {_STATE},
cur AS (SELECT {_image_value('img', 'order_status')} AS order_status,
               TRY_CAST(trim({_image_value('img', 'total_amount')}) AS DECIMAL(18, 2)) AS amount FROM last_ev)
SELECT order_status, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS total_amount FROM cur GROUP BY 1"""

# ---- warehouse sales ----------------------------------------------------------------

_TOKEN_RE = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
_SALE_COLUMNS = (
    "user_id", "sku_id", "user_gender", "user_age", "user_level", "sku_price", "sku_name",
    "sku_tm_id", "sku_category1_id", "sku_category2_id", "sku_category3_id",
    "sku_category1_name", "sku_category2_name", "sku_category3_name", "spu_id", "sku_num",
    "order_count", "order_amount", "dt",
)
_TYPED = """user_id, sku_id, user_gender,
       CASE WHEN regexp_full_match(trim(user_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age) AS INTEGER) END AS user_age,
       user_level, TRY_CAST(trim(sku_price) AS DECIMAL(18, 2)) AS sku_price, sku_name, sku_tm_id,
       sku_category1_id, sku_category2_id, sku_category3_id, sku_category1_name, sku_category2_name,
       sku_category3_name, spu_id, sku_num,
       CASE WHEN regexp_full_match(trim(order_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(order_count) AS BIGINT) END AS order_count,
       TRY_CAST(trim(order_amount) AS DECIMAL(18, 2)) AS order_amount, dt"""


def _tokens(expr: str) -> str:
    return f"COALESCE(regexp_extract_all(lower({expr}), '{_TOKEN_RE}'), [])"


_SALES = f"""
kw AS (SELECT {_tokens(f"'{_KW}'")} AS q),
hits AS (
  SELECT s.* FROM sale_daycount s, kw
  WHERE s.dt = '{_DAY}' AND s.sku_name IS NOT NULL AND len(kw.q) > 0
    AND list_has_all({_tokens('s.sku_name')}, kw.q))
"""

SALE_SEARCH_SQL = f"""WITH {_SALES} SELECT {_TYPED} FROM hits"""

SALE_HIT_COUNT_SQL = f"""WITH {_SALES} SELECT '{_DAY}' AS dt, '{_KW}' AS keyword, count(*) AS hits FROM hits"""

SALE_FACET_SQL = f"""WITH {_SALES}
SELECT {DEFAULT_FACET} AS value, count(*) AS hits FROM hits WHERE {DEFAULT_FACET} IS NOT NULL GROUP BY 1"""

SALE_FACET_TOPN_SQL = f"""WITH {_SALES},
b AS (SELECT {DEFAULT_FACET} AS value, count(*) AS hits FROM hits WHERE {DEFAULT_FACET} IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY hits DESC, value) AS INTEGER) AS rank, value, hits FROM b)
WHERE rank <= 10"""

_PCT = "COALESCE(floor({n} * 1000.0 / NULLIF(count(*), 0) + 0.5) / 10.0, 0.0)"

SALE_GENDER_SHARE_SQL = f"""WITH {_SALES}
SELECT 'male' AS option, {_PCT.format(n="count(*) FILTER (WHERE user_gender = 'M')")} AS share FROM hits
UNION ALL
SELECT 'female', {_PCT.format(n="count(*) FILTER (WHERE user_gender = 'F')")} FROM hits"""

_AGE = "CASE WHEN regexp_full_match(trim(user_age), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_age) AS INTEGER) END"

SALE_AGE_SHARE_SQL = f"""WITH {_SALES}
SELECT 'under_20' AS option, {_PCT.format(n=f"count(*) FILTER (WHERE {_AGE} < 20)")} AS share FROM hits
UNION ALL
SELECT '20_to_30', {_PCT.format(n=f"count(*) FILTER (WHERE {_AGE} BETWEEN 20 AND 30)")} FROM hits
UNION ALL
SELECT 'over_30', {_PCT.format(n=f"count(*) FILTER (WHERE {_AGE} > 30)")} FROM hits"""

SALE_AGE_GENDER_MATRIX_SQL = f"""WITH {_SALES}
SELECT COALESCE(user_gender, 'unknown') AS gender,
       CASE WHEN {_AGE} < 20 THEN 'under_20' WHEN {_AGE} <= 30 THEN '20_to_30' WHEN {_AGE} > 30 THEN 'over_30'
            ELSE 'unknown' END AS band,
       count(*) AS hits
FROM hits GROUP BY 1, 2"""

_STORED_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ("user_id", "sku_id", *[c for c in _SALE_COLUMNS if c not in ("user_id", "sku_id")]))

SALE_PAGE_SQL = f"""WITH {_SALES},
p AS (SELECT row_number() OVER (ORDER BY {_STORED_ORDER}) AS pos, * FROM hits)
SELECT pos, {_TYPED} FROM p WHERE pos BETWEEN 1 AND 10"""

_LOOKUP_ORDER = ", ".join(
    f"{c} ASC NULLS FIRST" for c in ("dt", "user_id", "sku_id", *[c for c in _SALE_COLUMNS if c not in ("dt", "user_id", "sku_id")])
)

TERM_LOOKUP_SQL = f"""WITH p AS (
  SELECT row_number() OVER (ORDER BY {_LOOKUP_ORDER}) - 1 AS pos, {", ".join(_SALE_COLUMNS)}
  FROM sale_daycount WHERE {DEFAULT_FACET} = '1003')
SELECT * FROM p WHERE pos BETWEEN 0 AND 9"""

_MEASURES = f"SELECT {_TYPED} FROM sale_daycount"

SALE_DAILY_SUMMARY_SQL = f"""WITH t AS ({_MEASURES})
SELECT dt, count(*) AS sale_rows, count(DISTINCT user_id) AS buyers, count(DISTINCT sku_id) AS skus,
       CAST(sum(sku_num) AS BIGINT) AS units, CAST(sum(order_count) AS BIGINT) AS orders,
       CAST(sum(order_amount) AS DECIMAL(20, 2)) AS amount
FROM t GROUP BY dt"""

BUYER_SPEND_SUMMARY_SQL = f"""WITH t AS ({_MEASURES})
SELECT user_id, count(DISTINCT dt) AS days, count(DISTINCT sku_id) AS skus, CAST(sum(sku_num) AS BIGINT) AS units,
       CAST(sum(order_amount) AS DECIMAL(20, 2)) AS amount, min(dt) AS first_dt, max(dt) AS last_dt
FROM t GROUP BY user_id"""

SALE_KEYWORD_TREND_SQL = f"""WITH kw AS (SELECT {_tokens(f"'{_KW}'")} AS q),
h AS (SELECT s.* FROM sale_daycount s, kw WHERE s.sku_name IS NOT NULL AND len(kw.q) > 0
      AND list_has_all({_tokens('s.sku_name')}, kw.q))
SELECT dt, count(*) AS hits, count(DISTINCT user_id) AS buyers,
       CAST(sum(TRY_CAST(trim(order_amount) AS DECIMAL(18, 2))) AS DECIMAL(20, 2)) AS amount
FROM h GROUP BY dt"""

CATEGORY_SALES_ROLLUP_SQL = f"""WITH t AS ({_MEASURES})
SELECT dt, 3 AS level, sku_category1_id AS category1_id, sku_category2_id AS category2_id, sku_category3_id AS category3_id,
       CAST(sum(order_amount) AS DECIMAL(20, 2)) AS amount, CAST(sum(sku_num) AS BIGINT) AS units
FROM t GROUP BY 1, 3, 4, 5
UNION ALL
SELECT dt, 2, sku_category1_id, sku_category2_id, NULL, CAST(sum(order_amount) AS DECIMAL(20, 2)), CAST(sum(sku_num) AS BIGINT)
FROM t GROUP BY 1, 3, 4
UNION ALL
SELECT dt, 1, sku_category1_id, NULL, NULL, CAST(sum(order_amount) AS DECIMAL(20, 2)), CAST(sum(sku_num) AS BIGINT)
FROM t GROUP BY 1, 3
UNION ALL
SELECT dt, 0, NULL, NULL, NULL, CAST(sum(order_amount) AS DECIMAL(20, 2)), CAST(sum(sku_num) AS BIGINT)
FROM t GROUP BY 1"""

BRAND_TOPN_SQL = f"""WITH t AS ({_MEASURES}),
b AS (SELECT dt, sku_tm_id, CAST(sum(order_amount) AS DECIMAL(20, 2)) AS amount FROM t WHERE sku_tm_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY amount DESC NULLS LAST, sku_tm_id) AS INTEGER) AS rank FROM b)
SELECT dt, rank, sku_tm_id, amount FROM r WHERE rank <= 10"""

SKU_TOPN_SQL = """WITH b AS (SELECT dt, sku_id, CAST(sum(sku_num) AS BIGINT) AS units, count(DISTINCT user_id) AS buyers
           FROM sale_daycount GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dt ORDER BY units DESC NULLS LAST, sku_id) AS INTEGER) AS rank FROM b)
SELECT dt, rank, sku_id, units, buyers FROM r WHERE rank <= 10"""

CATEGORY_DAY_OVER_DAY_SQL = f"""WITH t AS ({_MEASURES}),
d AS (SELECT dt, sku_category1_id AS category1_id, CAST(sum(order_amount) AS DECIMAL(20, 2)) AS amount FROM t GROUP BY 1, 2)
SELECT a.dt, a.category1_id, a.amount, p.amount AS prev_amount
FROM d a LEFT JOIN d p
  ON CAST(p.dt AS DATE) = CAST(a.dt AS DATE) - 1 AND p.category1_id IS NOT DISTINCT FROM a.category1_id"""

SALE_EXPORT_SQL = f"""SELECT {_TYPED},
       {_tokens('sku_name')} AS name_tokens,
       list_concat({_tokens('sku_category1_name')}, {_tokens('sku_category2_name')}, {_tokens('sku_category3_name')}) AS category_tokens
FROM sale_daycount WHERE dt = '{_DAY}'"""

SALE_SEARCH_RANKED_SQL = f"""WITH {_SALES},
corpus AS (SELECT {_tokens('sku_name')} AS t FROM sale_daycount WHERE dt = '{_DAY}' AND sku_name IS NOT NULL),
terms AS (SELECT DISTINCT unnest(q) AS term FROM kw),
st AS (SELECT term, count(*) AS n_docs, avg(len(t)) AS avgdl, count(*) FILTER (WHERE list_contains(t, term)) AS df
       FROM corpus, terms GROUP BY term),
h AS (SELECT row_number() OVER () AS hid, *, {_tokens('sku_name')} AS t FROM hits),
sc AS (
  SELECT h.hid, sum(ln(1 + (st.n_docs - st.df + 0.5) / (st.df + 0.5))
            * len(list_filter(h.t, lambda x: x = st.term)) * 2.2
            / (len(list_filter(h.t, lambda x: x = st.term)) + 1.2 * (0.25 + 0.75 * len(h.t) / st.avgdl))) AS score
  FROM h, st GROUP BY h.hid),
j AS (SELECT round(sc.score, 6) AS score, h.* FROM h JOIN sc USING (hid))
SELECT row_number() OVER (ORDER BY score DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in ("user_id", "sku_id", *[c for c in _SALE_COLUMNS if c not in ("user_id", "sku_id")]))}) AS rank,
       score, user_id, sku_id, sku_name, order_amount
FROM j"""

ORDER_STATUS_CHANGES_SQL = f"""WITH {_CHANGES},
u AS (SELECT entry_seq, row_no, execute_time,
             {_image_value("r->'$.before'", 'order_status')} AS from_status,
             {_image_value("r->'$.after'", 'order_status')} AS to_status,
             {_image_value("r->'$.after'", 'id')} AS id
      FROM order_rows WHERE event_type = 'UPDATE')
SELECT id, entry_seq, CAST(row_no AS INTEGER) AS row_no, make_timestamp(execute_time * 1000) AS changed_at,
       from_status, to_status
FROM u WHERE from_status IS DISTINCT FROM to_status"""

# A create time is eight hours ahead of UTC.
_SHOP_SECONDS = "epoch(TRY_CAST(create_time AS TIMESTAMP)) - 28800"

EVENT_FUNNEL_DAILY_SQL = f"""WITH {_LOGS}, {_ORDERS},
st AS (
  SELECT strftime(make_timestamp(event_us + 28800000000), '%Y-%m-%d') AS day, uid AS u, event_us // 1000000 AS s,
         CASE WHEN log_type = 'startup' THEN 1 WHEN evid = 'clickItem' THEN 2 WHEN evid = 'addCart' THEN 3 END AS b
  FROM (SELECT * FROM launches UNION ALL SELECT * FROM events) WHERE uid IS NOT NULL
  UNION ALL SELECT create_date, user_id, {_SHOP_SECONDS}, 4 FROM valid WHERE user_id IS NOT NULL),
s1 AS (SELECT day, u, min(s) AS s FROM st WHERE b = 1 GROUP BY day, u),
s2 AS (SELECT day, u, min(st.s) AS s FROM st JOIN s1 USING (day, u) WHERE b = 2 AND st.s >= s1.s GROUP BY day, u),
s3 AS (SELECT day, u, min(st.s) AS s FROM st JOIN s2 USING (day, u) WHERE b = 3 AND st.s >= s2.s GROUP BY day, u),
s4 AS (SELECT day, u, min(st.s) AS s FROM st JOIN s3 USING (day, u) WHERE b = 4 AND st.s >= s3.s GROUP BY day, u)
SELECT day, count(s1.s) AS launched_users, count(s2.s) AS clicked_users, count(s3.s) AS carted_users, count(s4.s) AS ordered_users
FROM s1 LEFT JOIN s2 USING (day, u) LEFT JOIN s3 USING (day, u) LEFT JOIN s4 USING (day, u) GROUP BY day"""

ACTIVITY_SESSIONS_SQL = f"""WITH {_LOGS},
r AS (SELECT * FROM launches UNION ALL SELECT * FROM events),
g AS (SELECT *, event_us - lag(event_us) OVER (PARTITION BY mid ORDER BY event_us) AS gap FROM r),
n AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800000000)
             OVER (PARTITION BY mid ORDER BY event_us RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT mid, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) FILTER (WHERE log_type = 'startup') AS launches, count(*) FILTER (WHERE log_type = 'event') AS events,
       count(DISTINCT pgid) FILTER (WHERE log_type = 'event') AS pages
FROM n GROUP BY mid, session"""

ORDER_CHANNEL_ATTRIBUTION_SQL = f"""WITH {_LOGS}, {_ORDERS},
o AS (SELECT msg_seq, user_id, {_SHOP_SECONDS} AS s, amount FROM valid),
j AS (SELECT o.*, l.log_seq, l.event_time, l.mid, l.ch,
             row_number() OVER (PARTITION BY msg_seq ORDER BY l.event_us DESC NULLS LAST, l.log_seq DESC) AS k
      FROM o LEFT JOIN launches l ON l.uid = o.user_id AND l.event_us <= o.s * 1000000)
SELECT msg_seq, user_id, make_timestamp(CAST(s * 1000000 AS BIGINT)) AS order_time, amount AS total_amount,
       log_seq AS launch_seq, event_time AS launch_time, mid, ch
FROM j WHERE k = 1"""

ORDER_HISTORY_SQL = f"""WITH {_CHANGES}, {_STATE},
n AS (SELECT *, lead(entry_seq) OVER w AS following, lead(execute_time) OVER w AS ends
      FROM ev WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY execute_time, entry_seq, row_no))
SELECT id, row_number() OVER (PARTITION BY id ORDER BY execute_time, entry_seq, row_no) AS version,
       make_timestamp(execute_time * 1000) AS valid_from, make_timestamp(ends * 1000) AS valid_to,
       following IS NULL AS is_current, entry_seq,
       {", ".join(f"{_image_value('img', c)} AS {c}" for c in _ORDER_FIELDS if c != "id")}
FROM n WHERE event_type <> 'DELETE'"""

ALSO_BOUGHT_SQL = """WITH b AS (SELECT DISTINCT user_id, sku_id FROM sale_daycount),
p AS (SELECT x.sku_id, y.sku_id AS other_sku_id, count(*) AS buyers
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.sku_id <> y.sku_id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY sku_id ORDER BY buyers DESC, other_sku_id) AS INTEGER) AS rank FROM p)
SELECT sku_id, rank, other_sku_id, buyers, buyers / (SELECT count(*) FROM b WHERE b.sku_id = r.sku_id) AS share
FROM r WHERE rank <= 5"""

SALE_WAREHOUSE_LOAD_SQL = "SELECT * FROM sale_daycount"

ARCHIVE_COMPACT_SQL = f"WITH {_LOGS} SELECT log_seq, received_at, received_date, body FROM parts"

DAU_UNSEEN_SQL = f"""WITH {_LOGS},
old AS (SELECT DISTINCT log_date, mid FROM launches WHERE received_at < {_CUT_TS})
SELECT l.log_seq, l.log_date, l.mid, l.uid, l.event_time, make_timestamp(epoch_us(l.received_at)) AS received_at
FROM launches l
WHERE l.received_at >= {_CUT_TS} AND NOT EXISTS (SELECT 1 FROM old o WHERE o.log_date = l.log_date AND o.mid = l.mid)"""

SALE_PROJECT_SQL = f"""SELECT {_TYPED} FROM sale_daycount"""

ACTIVE_DEVICES_BY_RANGE_SQL = f"""WITH {_LOGS},
d AS (SELECT DISTINCT log_date, mid FROM launches), days AS (SELECT DISTINCT log_date FROM d)
SELECT a.log_date AS from_date, b.log_date AS to_date, count(DISTINCT d.mid) AS devices
FROM days a JOIN days b ON a.log_date <= b.log_date JOIN d ON d.log_date BETWEEN a.log_date AND b.log_date GROUP BY 1, 2"""

ABANDONED_CARTS_SQL = f"""WITH {_LOGS}, {_ORDERS},
c AS (SELECT uid, itemid, count(*) AS adds, max(event_us) AS t FROM parts
      WHERE is_object AND log_type = 'event' AND evid = 'addCart' AND uid IS NOT NULL AND itemid IS NOT NULL
        AND event_time <= TIMESTAMP '2024-03-14' GROUP BY 1, 2),
o AS (SELECT user_id, CAST(({_SHOP_SECONDS}) * 1000000 AS BIGINT) AS t FROM valid)
SELECT uid, itemid, adds, make_timestamp(t) AS last_added FROM c
WHERE t <= epoch_us(TIMESTAMP '2024-03-13')
  AND NOT EXISTS (SELECT 1 FROM o WHERE o.user_id = c.uid AND o.t BETWEEN c.t AND c.t + 86400000000)"""

COHORT_LIFETIME_VALUE_SQL = f"""WITH {_LOGS}, {_ORDERS},
u AS (SELECT uid, CAST(log_date AS DATE) AS c, ch FROM launches WHERE uid IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_us, log_seq) = 1),
o AS (SELECT user_id, COALESCE(amount, 0) AS amount,
             CAST(make_timestamp(CAST(({_SHOP_SECONDS}) * 1000000 AS BIGINT)) AS DATE) AS day
      FROM valid QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_seq) = 1),
k AS (SELECT c, ch, k, count(*) AS users FROM u, range(8) r(k) GROUP BY ALL),
s AS (SELECT c, ch, k, count(DISTINCT uid) AS buyers, sum(amount) AS revenue
      FROM u JOIN o ON user_id = uid JOIN range(8) r(k) ON day BETWEEN c AND c + CAST(k AS INTEGER) GROUP BY ALL)
SELECT CAST(k.c AS VARCHAR) AS cohort_date, k.ch, CAST(k.k AS INTEGER) AS day_offset, users, COALESCE(buyers, 0) AS buyers,
       CAST(COALESCE(revenue, 0) AS DECIMAL(20, 2)) AS revenue, CAST(COALESCE(revenue, 0) AS DOUBLE) / users AS revenue_per_user
FROM k LEFT JOIN s ON s.c = k.c AND s.k = k.k AND s.ch IS NOT DISTINCT FROM k.ch"""

SHARED_DEVICE_ALERTS_SQL = f"""WITH {_LOGS},
r AS (SELECT mid, uid, log_type, evid, event_us // 60000000 + k AS e
      FROM (SELECT * FROM launches UNION ALL SELECT * FROM events), range(1, 6) w(k))
SELECT mid, make_timestamp(e * 60000000) AS window_end, count(DISTINCT uid) FILTER (WHERE log_type = 'startup') AS users,
       count(*) FILTER (WHERE log_type = 'startup') AS launches
FROM r GROUP BY mid, e
HAVING users >= 3 AND count(*) FILTER (WHERE log_type = 'event' AND evid = 'clickItem') = 0"""

ORACLE_SQL = {
    "shared_device_alerts": SHARED_DEVICE_ALERTS_SQL,
    "active_devices_by_range": ACTIVE_DEVICES_BY_RANGE_SQL,
    "abandoned_carts": ABANDONED_CARTS_SQL,
    "cohort_lifetime_value": COHORT_LIFETIME_VALUE_SQL,
    "dau_total": DAU_TOTAL_SQL,
    "dau_total_excluding": DAU_TOTAL_EXCLUDING_SQL,
    "dau_hourly": DAU_HOURLY_SQL,
    "dau_by_minute": DAU_BY_MINUTE_SQL,
    "dau_day_over_day": DAU_DAY_OVER_DAY_SQL,
    "dau_by_time": DAU_BY_TIME_SQL,
    "dau_by_area": DAU_BY_AREA_SQL,
    "version_adoption": VERSION_ADOPTION_SQL,
    "channel_new_devices": CHANNEL_NEW_DEVICES_SQL,
    "new_devices": NEW_DEVICES_SQL,
    "device_retention": DEVICE_RETENTION_SQL,
    "rolling_active_devices": ROLLING_ACTIVE_DEVICES_SQL,
    "hourly_active_devices": HOURLY_ACTIVE_DEVICES_SQL,
    "launches_per_device": LAUNCHES_PER_DEVICE_SQL,
    "user_device_counts": USER_DEVICE_COUNTS_SQL,
    "dedup_audit": DEDUP_AUDIT_SQL,
    "log_rejects_report": LOG_REJECTS_REPORT_SQL,
    "log_arrival_delay": LOG_ARRIVAL_DELAY_SQL,
    "event_counts_daily": EVENT_COUNTS_DAILY_SQL,
    "item_engagement_topn": ITEM_ENGAGEMENT_TOPN_SQL,
    "item_click_heavy_hitters": ITEM_CLICK_HEAVY_HITTERS_SQL,
    "page_transition_counts": PAGE_TRANSITION_COUNTS_SQL,
    "dau_backfill": DAU_BACKFILL_SQL,
    "dau_incremental_load": DAU_INCREMENTAL_LOAD_SQL,
    "event_stream_store": EVENT_STREAM_STORE_SQL,
    "collector_ingest": COLLECTOR_INGEST_SQL,
    "order_amount_total": ORDER_AMOUNT_TOTAL_SQL,
    "order_amount_hourly": ORDER_AMOUNT_HOURLY_SQL,
    "order_amount_day_over_day": ORDER_AMOUNT_DAY_OVER_DAY_SQL,
    "order_daily_summary": ORDER_DAILY_SUMMARY_SQL,
    "order_amount_by_area": ORDER_AMOUNT_BY_AREA_SQL,
    "payment_way_share": PAYMENT_WAY_SHARE_SQL,
    "first_order_flag": FIRST_ORDER_FLAG_SQL,
    "order_duplicate_ids": ORDER_DUPLICATE_IDS_SQL,
    "order_batch_load": ORDER_BATCH_LOAD_SQL,
    "order_stream": ORDER_BATCH_LOAD_SQL,
    "order_amount_hourly_stream": ORDER_AMOUNT_HOURLY_STREAM_SQL,
    "dashboard_totals": DASHBOARD_TOTALS_SQL,
    "active_user_conversion": ACTIVE_USER_CONVERSION_SQL,
    "cdc_entry_stats": CDC_ENTRY_STATS_SQL,
    "cdc_order_capture": CDC_ORDER_CAPTURE_SQL,
    "order_state_merge": ORDER_STATE_MERGE_SQL,
    "order_status_breakdown": ORDER_STATUS_BREAKDOWN_SQL,
    "sale_search": SALE_SEARCH_SQL,
    "sale_hit_count": SALE_HIT_COUNT_SQL,
    "sale_facet": SALE_FACET_SQL,
    "sale_facet_topn": SALE_FACET_TOPN_SQL,
    "sale_gender_share": SALE_GENDER_SHARE_SQL,
    "sale_age_share": SALE_AGE_SHARE_SQL,
    "sale_age_gender_matrix": SALE_AGE_GENDER_MATRIX_SQL,
    "sale_page": SALE_PAGE_SQL,
    "sale_search_ranked": SALE_SEARCH_RANKED_SQL,
    "term_lookup": TERM_LOOKUP_SQL,
    "sale_daily_summary": SALE_DAILY_SUMMARY_SQL,
    "buyer_spend_summary": BUYER_SPEND_SUMMARY_SQL,
    "sale_keyword_trend": SALE_KEYWORD_TREND_SQL,
    "category_sales_rollup": CATEGORY_SALES_ROLLUP_SQL,
    "brand_topn": BRAND_TOPN_SQL,
    "sku_topn": SKU_TOPN_SQL,
    "category_day_over_day": CATEGORY_DAY_OVER_DAY_SQL,
    "sale_export": SALE_EXPORT_SQL,
    "dau_first_launch": DAU_BACKFILL_SQL,
    "dau_unseen": DAU_UNSEEN_SQL,
    "log_route": COLLECTOR_INGEST_SQL,
    "cdc_records": CDC_ORDER_CAPTURE_SQL,
    "order_table": ORDER_BATCH_LOAD_SQL,
    "sale_project": SALE_PROJECT_SQL,
    "order_status_changes": ORDER_STATUS_CHANGES_SQL,
    "event_funnel_daily": EVENT_FUNNEL_DAILY_SQL,
    "activity_sessions": ACTIVITY_SESSIONS_SQL,
    "order_channel_attribution": ORDER_CHANNEL_ATTRIBUTION_SQL,
    "order_history": ORDER_HISTORY_SQL,
    "also_bought": ALSO_BOUGHT_SQL,
    "sale_warehouse_load": SALE_WAREHOUSE_LOAD_SQL,
    "archive_compact": ARCHIVE_COMPACT_SQL,
}
