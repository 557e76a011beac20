"""Plain SQL statements of the visit and event reports, for checking the Spark plans in tests.

Written for DuckDB over views named ``ga_sessions``, ``transactions`` and ``product_catalog``.
They restate each report's definition directly (window dedupe, unnest, group by), without the
Spark plans' scale devices such as pre-dedupe features or chunked timelines.
"""

from visitflow.operators.tables_sql import FLAT_EVENTS_SQL, ORDERS_SQL, parse_number_sql, parse_time_sql

# Each visit once: the copy from the earliest shard (then start, number, hit count).
UNIQUE_VISITS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT g.*, coalesce(len(g.hits), 0) AS hit_count,
         row_number() OVER (PARTITION BY fullVisitorId, visitId
                            ORDER BY date, visitStartTime, visitNumber, coalesce(len(g.hits), 0)) AS rn,
         count(*) OVER (PARTITION BY fullVisitorId, visitId) AS copies
  FROM ga_sessions g
) WHERE rn = 1
"""

# Per unique visit: stage flags and cart revenue from its hits.
VISIT_FLAGS_SQL = f"""
WITH uv AS ({UNIQUE_VISITS_SQL}),
h AS (
  SELECT uv.fullVisitorId, uv.visitId, x.h
  FROM uv, LATERAL (SELECT unnest(uv.hits) AS h) x
),
f AS (
  SELECT fullVisitorId, visitId,
    bool_or(h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart') AS carted,
    bool_or(h.type = 'EVENT' AND h.eventInfo.eventAction = 'Quickview Click') AS viewed,
    bool_or(h.type = 'EVENT' AND h.eventInfo.eventAction = 'Product Click') AS clicked,
    bool_or(h.type = 'TRANSACTION') AS purchased,
    sum(CASE WHEN h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart'
             THEN coalesce(list_sum(list_transform(coalesce(h.product, []), lambda p: p.productPrice)), 0) ELSE 0 END) AS cart_revenue,
    count(*) FILTER (WHERE h.type = 'EXCEPTION') AS exceptions,
    count(*) FILTER (WHERE h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart') AS cart_hits
  FROM h GROUP BY ALL
)
SELECT uv.*, coalesce(f.carted, false) AS carted, coalesce(f.viewed, false) AS viewed,
       coalesce(f.clicked, false) AS clicked, coalesce(f.purchased, false) AS purchased,
       coalesce(f.cart_revenue, 0) AS cart_revenue, coalesce(f.exceptions, 0) AS exceptions,
       coalesce(f.cart_hits, 0) AS cart_hits
FROM uv LEFT JOIN f USING (fullVisitorId, visitId)
"""

SESSION_DEDUPE_SQL = f"""
SELECT fullVisitorId, visitId, visitNumber, visitStartTime, date, hit_count, copies
FROM ({UNIQUE_VISITS_SQL})
"""

CHANNEL_CONVERSION_SQL = f"""
SELECT trafficSource.source AS source, trafficSource.medium AS medium, count(*) AS visits,
       count(*) FILTER (WHERE carted) AS cart_visits,
       (count(*) FILTER (WHERE carted)) / count(*) AS rate,
       CAST(sum(cart_revenue) AS BIGINT) AS cart_revenue
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL
"""

DEVICE_COUNTRY_CONVERSION_SQL = f"""
SELECT device.deviceCategory AS device_category, geoNetwork.country AS country, count(*) AS visits,
       count(*) FILTER (WHERE carted) AS cart_visits, (count(*) FILTER (WHERE carted)) / count(*) AS rate
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL
"""

SEARCH_KEYWORD_SQL = f"""
SELECT trafficSource.medium AS medium, trafficSource.keyword AS keyword, count(*) AS visits,
       count(*) FILTER (WHERE carted) AS cart_visits, CAST(sum(cart_revenue) AS BIGINT) AS cart_revenue
FROM ({VISIT_FLAGS_SQL}) WHERE trafficSource.keyword IS NOT NULL GROUP BY ALL
"""

DAILY_FUNNEL_SQL = f"""
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS visits,
       count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE carted) AS carted, count(*) FILTER (WHERE purchased) AS purchased
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL
"""

CART_ABANDONMENT_SQL = f"""
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS carted,
       count(*) FILTER (WHERE purchased) AS purchased,
       count(*) - count(*) FILTER (WHERE purchased) AS abandoned,
       (count(*) - count(*) FILTER (WHERE purchased)) / count(*) AS abandonment_rate
FROM ({VISIT_FLAGS_SQL}) WHERE carted GROUP BY ALL
"""

NEW_VS_RETURNING_SQL = f"""
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN visitNumber = 1 THEN 'new' ELSE 'returning' END AS visitor_type,
       count(*) AS visits, count(*) FILTER (WHERE carted) AS cart_visits,
       (count(*) FILTER (WHERE carted)) / count(*) AS rate
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT CAST(((visitStartTime - 25200) // 3600) % 24 AS INTEGER) AS local_hour,
       device.deviceCategory AS device_category, count(*) AS visits,
       CAST(sum(hit_count) AS BIGINT) AS hits, sum(hit_count) / count(*) AS avg_hits
FROM ({UNIQUE_VISITS_SQL}) GROUP BY ALL
"""

EXCEPTION_RATE_SQL = f"""
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, device.browser AS browser,
       CAST(sum(hit_count) AS BIGINT) AS hits, CAST(sum(exceptions) AS BIGINT) AS exceptions,
       sum(exceptions) / sum(hit_count) AS rate
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL HAVING sum(hit_count) > 0
"""

CRAWLER_VISITORS_SQL = f"""
WITH v AS ({VISIT_FLAGS_SQL}),
d AS (SELECT fullVisitorId, CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n
      FROM v GROUP BY ALL),
p AS (SELECT fullVisitorId, count(*) AS visits, count(DISTINCT device.browser) AS browsers,
             CAST(sum(cart_hits) AS BIGINT) AS cart_hits FROM v GROUP BY ALL)
SELECT p.fullVisitorId AS user_id, p.visits, p.visits / (SELECT count(*) FROM v) AS share,
       (SELECT count(*) FROM d WHERE d.fullVisitorId = p.fullVisitorId) AS active_days,
       (SELECT max(n) FROM d WHERE d.fullVisitorId = p.fullVisitorId) AS max_daily_visits,
       p.cart_hits, p.browsers
FROM p WHERE p.visits >= 0.05 * (SELECT count(*) FROM v)
"""

CATEGORY_LEVELS_SQL = """
WITH p AS (
  SELECT unnest(h.product).v2ProductCategory AS category
  FROM (SELECT unnest(hits) AS h FROM ga_sessions)
)
SELECT category, string_split(category, '/')[1] AS l1, string_split(category, '/')[2] AS l2,
       string_split(category, '/')[3] AS l3, count(*) AS products
FROM p GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
WITH r AS (
  SELECT date, fullVisitorId, visitId,
         date_diff('day', CAST(to_timestamp(visitStartTime - 25200) AT TIME ZONE 'UTC' AS DATE),
                   strptime(date, '%Y%m%d')::DATE) AS lateness,
         min(date) OVER (PARTITION BY fullVisitorId, visitId) AS first_date
  FROM ga_sessions
)
SELECT date, count(*) AS total_rows, count(*) FILTER (WHERE lateness > 0) AS late_rows,
       CAST(greatest(coalesce(max(lateness), 0), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE date > first_date) AS reexported_rows,
       count(*) - count(DISTINCT (fullVisitorId, visitId)) AS repeats
FROM r GROUP BY ALL
"""

SHARD_RANGE_SQL = """
SELECT date, count(*) AS sessions, count(DISTINCT fullVisitorId) AS visitors,
       CAST(sum(coalesce(len(hits), 0)) AS BIGINT) AS hits,
       count(*) FILTER (WHERE strptime(date, '%Y%m%d')::DATE >
                        CAST(to_timestamp(visitStartTime - 25200) AT TIME ZONE 'UTC' AS DATE)) AS late_sessions
FROM ga_sessions WHERE date BETWEEN '20260801' AND '20260807' GROUP BY ALL
"""

VISIT_KEY_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT fullVisitorId AS user_id, CAST(visitId AS VARCHAR) AS order_id FROM ga_sessions),
r AS (SELECT DISTINCT visitor_id, visit_id FROM transactions)
SELECT l.user_id, l.order_id,
       EXISTS (SELECT 1 FROM r WHERE r.visitor_id = l.user_id AND r.visit_id = l.order_id) AS in_orders
FROM l
"""

# Event rows of visits counted once.
UNIQUE_EVENTS_SQL = FLAT_EVENTS_SQL.replace("FROM ga_sessions g", f"FROM ({UNIQUE_VISITS_SQL}) g")

_INTERACTION = "item_sku IS NOT NULL AND event_action IN ('Quickview Click', 'Product Click')"
_PURCHASE = "item_sku IS NOT NULL AND event_action = 'Add to Cart'"

SKU_CONVERSION_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
s AS (SELECT DISTINCT item_sku, visitor_id FROM e WHERE {_INTERACTION}),
b AS (SELECT DISTINCT item_sku, visitor_id FROM e WHERE {_PURCHASE})
SELECT s.item_sku, count(*) AS users, count(b.visitor_id) AS buyers, count(b.visitor_id) / count(*) AS rate
FROM s LEFT JOIN b USING (item_sku, visitor_id) GROUP BY ALL
"""

VIEWED_NOT_PURCHASED_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
s AS (SELECT item_sku, count(*) AS interactions, count(DISTINCT visitor_id) AS users FROM e
      WHERE {_INTERACTION} GROUP BY ALL),
k AS (SELECT * FROM s WHERE interactions >= 1
      AND item_sku NOT IN (SELECT item_sku FROM e WHERE {_PURCHASE}))
SELECT item_sku, interactions, users, CAST(rank() OVER (ORDER BY interactions DESC) AS INTEGER) AS rank FROM k
"""

RETARGETING_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
s AS (SELECT visitor_id AS user_id, item_sku, count(*) AS interactions, max(event_timestamp_utc) AS last_seen
      FROM e WHERE {_INTERACTION} GROUP BY ALL)
SELECT * FROM s WHERE interactions >= 2 AND NOT EXISTS (
  SELECT 1 FROM e WHERE {_PURCHASE} AND e.visitor_id = s.user_id AND e.item_sku = s.item_sku)
"""

REMOVE_FROM_CART_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL})
SELECT item_sku, count(*) FILTER (WHERE event_action = 'Add to Cart') AS adds,
       count(*) FILTER (WHERE event_action = 'Remove from Cart') AS removes,
       CASE WHEN count(*) FILTER (WHERE event_action = 'Add to Cart') > 0
            THEN (count(*) FILTER (WHERE event_action = 'Remove from Cart'))
                 / (count(*) FILTER (WHERE event_action = 'Add to Cart')) END AS remove_rate
FROM e WHERE item_sku IS NOT NULL AND event_action IN ('Add to Cart', 'Remove from Cart') GROUP BY ALL
"""

SKU_DAILY_ACTIVITY_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL})
SELECT CAST(event_timestamp_utc AS DATE) AS day, item_sku,
       count(*) FILTER (WHERE event_action = 'Quickview Click') AS views,
       count(*) FILTER (WHERE event_action = 'Product Click') AS clicks,
       count(*) FILTER (WHERE event_action = 'Add to Cart') AS carts,
       count(*) FILTER (WHERE event_action = 'Remove from Cart') AS removes,
       count(DISTINCT visitor_id) AS visitors
FROM e WHERE item_sku IS NOT NULL
  AND event_action IN ('Quickview Click', 'Product Click', 'Add to Cart', 'Remove from Cart')
GROUP BY ALL
"""

ROLLING_INTERACTIONS_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
d AS (SELECT item_sku, CAST(event_timestamp_utc AS DATE) AS day, count(*) AS interactions
      FROM e WHERE {_INTERACTION} GROUP BY ALL)
SELECT a.day, a.item_sku, a.interactions, CAST(sum(b.interactions) AS BIGINT) AS interactions_7d,
       CAST(count(*) AS INTEGER) AS active_days_7d
FROM d a JOIN d b ON a.item_sku = b.item_sku AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.item_sku, a.interactions
"""

TOP_PRODUCTS_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
c AS (SELECT item_category_l2 AS category, item_sku, count(*) AS interactions FROM e
      WHERE {_INTERACTION} AND item_category_l2 IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY interactions DESC, item_sku) AS INTEGER) AS rank FROM c)
SELECT category, rank, item_sku, interactions FROM r WHERE rank <= 5
"""

CATEGORY_CONVERSION_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}),
u AS (
  SELECT 1 AS level, item_category_l1 AS category, * FROM e UNION ALL
  SELECT 2, item_category_l2, * FROM e UNION ALL
  SELECT 3, item_category_l3, * FROM e
),
s AS (SELECT DISTINCT level, category, visitor_id FROM u WHERE category IS NOT NULL AND {_INTERACTION}),
b AS (SELECT DISTINCT level, category, visitor_id FROM u WHERE category IS NOT NULL AND {_PURCHASE})
SELECT CAST(s.level AS INTEGER) AS level, s.category, count(*) AS users, count(b.visitor_id) AS buyers,
       count(b.visitor_id) / count(*) AS rate
FROM s LEFT JOIN b USING (level, category, visitor_id) GROUP BY ALL
"""

BRAND_CONVERSION_SQL = f"""
WITH e AS (SELECT e.*, c.brand FROM ({UNIQUE_EVENTS_SQL}) e
           LEFT JOIN product_catalog c ON c.sku = e.item_sku),
s AS (SELECT DISTINCT brand, visitor_id FROM e WHERE {_INTERACTION}),
b AS (SELECT DISTINCT brand, visitor_id FROM e WHERE {_PURCHASE})
SELECT s.brand, count(*) AS users, count(b.visitor_id) AS buyers, count(b.visitor_id) / count(*) AS rate
FROM s LEFT JOIN b ON s.brand IS NOT DISTINCT FROM b.brand AND s.visitor_id = b.visitor_id GROUP BY ALL
"""

ORDER_SIDE_COVERAGE_SQL = f"""
WITH v AS (SELECT * FROM ({UNIQUE_VISITS_SQL}) WHERE len(list_filter(hits, lambda h: h.type = 'EVENT')) > 0),
t AS (SELECT DISTINCT visitor_id, {parse_number_sql('visit_id')} AS visit_id FROM transactions)
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS eligible,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.visitor_id = v.fullVisitorId AND t.visit_id = v.visitId)) AS covered,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.visitor_id = v.fullVisitorId AND t.visit_id = v.visitId))) / count(*) AS coverage
FROM v GROUP BY ALL
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH e AS (SELECT CAST(event_timestamp_utc AS DATE) AS day,
                  sum(CASE WHEN event_action = 'Add to Cart' THEN transaction_revenue_currency END) AS r
           FROM ({UNIQUE_EVENTS_SQL}) GROUP BY ALL),
o AS (SELECT order_date AS day, sum(revenue_sum) AS r FROM ({ORDERS_SQL}) WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(e.day, o.day) AS day, CAST(coalesce(e.r, 0) AS BIGINT) AS event_revenue,
       CAST(coalesce(o.r, 0) AS BIGINT) AS order_revenue,
       CAST(coalesce(e.r, 0) - coalesce(o.r, 0) AS BIGINT) AS diff
FROM e FULL JOIN o ON e.day = o.day
"""

# Orders of TRANSACTION hits, each with the visit holding it.
HIT_ORDERS_SQL = f"""
WITH t AS (
  SELECT uv.fullVisitorId, uv.visitId, uv.visitStartTime, uv.trafficSource.source AS source,
         uv.trafficSource.medium AS medium, x.h.hitNumber AS n, x.h.transaction.transactionId AS id,
         coalesce(x.h.transaction.transactionRevenue, 0) AS revenue
  FROM ({UNIQUE_VISITS_SQL}) uv, LATERAL (SELECT unnest(uv.hits) AS h) x
  WHERE x.h.type = 'TRANSACTION' AND x.h.transaction.transactionId IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY visitStartTime, visitId, n, revenue, fullVisitorId, source, medium) AS rn FROM t
) WHERE rn = 1
"""

DAILY_REVENUE_SQL = f"""
SELECT CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE) AS day, source, medium,
       count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue
FROM ({HIT_ORDERS_SQL}) GROUP BY ALL
"""

CUSTOMER_VALUE_SQL = f"""
SELECT fullVisitorId AS user_id, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue,
       make_timestamp(min(visitStartTime) * 1000000) AS first_order,
       make_timestamp(max(visitStartTime) * 1000000) AS last_order,
       CAST(floor((1790812800 - max(visitStartTime)) / 86400) AS INTEGER) AS recency_days
FROM ({HIT_ORDERS_SQL}) GROUP BY ALL
"""

COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT fullVisitorId,
                  date_trunc('week', CAST(to_timestamp(visitStartTime) AT TIME ZONE 'UTC' AS DATE))::DATE AS week
           FROM ({UNIQUE_VISITS_SQL})),
c AS (SELECT fullVisitorId, min(week) AS cohort FROM w GROUP BY ALL),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT c.cohort, CAST(date_diff('day', c.cohort, w.week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active, count(*) / s.cohort_size AS retention
FROM w JOIN c USING (fullVisitorId) JOIN s USING (cohort) GROUP BY 1, 2, 3
"""

LANDING_PAGE_SQL = f"""
SELECT split_part(list_filter(hits, lambda h: h.hitNumber = 1)[1].page.pagePath, '?', 1) AS landing_page,
       count(*) AS visits, count(*) FILTER (WHERE carted) AS cart_visits,
       (count(*) FILTER (WHERE carted)) / count(*) AS rate
FROM ({VISIT_FLAGS_SQL}) GROUP BY ALL
"""

PROMOTION_CLICK_THROUGH_SQL = f"""
WITH uv AS ({UNIQUE_VISITS_SQL}),
h AS (SELECT uv.fullVisitorId, uv.visitId, x.h FROM uv, LATERAL (SELECT unnest(uv.hits) AS h) x),
c AS (SELECT fullVisitorId, visitId, h.eventInfo.eventLabel AS promotion, count(*) AS clicks, min(h.hitNumber) AS first_click
      FROM h WHERE h.type = 'EVENT' AND h.eventInfo.eventAction = 'Promotion Click' GROUP BY ALL),
k AS (SELECT fullVisitorId, visitId, max(h.hitNumber) AS last_cart
      FROM h WHERE h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart' GROUP BY ALL)
SELECT promotion, CAST(sum(clicks) AS BIGINT) AS clicks, count(*) AS visits,
       count(*) FILTER (WHERE k.last_cart > c.first_click) AS carted_after,
       (count(*) FILTER (WHERE k.last_cart > c.first_click)) / count(*) AS rate
FROM c LEFT JOIN k USING (fullVisitorId, visitId) GROUP BY ALL
"""

TIME_TO_CART_SQL = f"""
WITH uv AS ({UNIQUE_VISITS_SQL}),
h AS (SELECT uv.fullVisitorId, uv.visitStartTime, x.h FROM uv, LATERAL (SELECT unnest(uv.hits) AS h) x
      WHERE x.h.type = 'EVENT' AND x.h.eventInfo.eventAction IN ('Quickview Click', 'Product Click', 'Add to Cart')),
p AS (SELECT fullVisitorId, visitStartTime * 1000000 + h.time * 1000 AS t_us,
             h.eventInfo.eventAction = 'Add to Cart' AS is_cart, unnest(h.product).productSKU AS item_sku FROM h),
f AS (SELECT fullVisitorId, item_sku, min(t_us) AS first_us FROM p
      WHERE NOT is_cart AND item_sku IS NOT NULL AND t_us IS NOT NULL GROUP BY ALL),
c AS (SELECT f.fullVisitorId, f.item_sku, f.first_us, min(p.t_us) AS cart_us
      FROM f JOIN p ON p.fullVisitorId = f.fullVisitorId AND p.item_sku = f.item_sku
      WHERE p.is_cart AND p.t_us >= f.first_us GROUP BY ALL)
SELECT fullVisitorId AS user_id, item_sku, make_timestamp(first_us) AS first_interaction,
       make_timestamp(cart_us) AS first_cart, (cart_us - first_us) / 1000000 AS seconds
FROM c
"""

PRICE_VARIANTS_SQL = f"""
WITH p AS (SELECT unnest(h.product) AS p FROM (SELECT unnest(hits) AS h FROM ({UNIQUE_VISITS_SQL}))),
x AS (SELECT p.productSKU AS item_sku, p.productPrice AS price, c.list_price_micros AS list_price
      FROM p LEFT JOIN product_catalog c ON c.sku = p.productSKU WHERE p.productSKU IS NOT NULL)
SELECT item_sku, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price,
       max(list_price) AS list_price,
       count(*) FILTER (WHERE price IS NOT NULL AND list_price IS NOT NULL AND price != list_price) AS off_list
FROM x GROUP BY ALL
"""

CATALOG_RECONCILIATION_SQL = """
WITH h AS (SELECT DISTINCT unnest(x.h.product).productSKU AS sku
           FROM (SELECT unnest(hits) AS h FROM ga_sessions) x),
hh AS (SELECT sku FROM h WHERE sku IS NOT NULL),
c AS (SELECT DISTINCT sku FROM product_catalog WHERE sku IS NOT NULL),
a AS (SELECT sku, sku IN (SELECT sku FROM hh) AS in_hits, sku IN (SELECT sku FROM c) AS in_catalog
      FROM (SELECT sku FROM hh UNION SELECT sku FROM c)),
m AS (SELECT upper(trim(sku)) AS norm, min(sku) AS match FROM c GROUP BY ALL)
SELECT a.sku, a.in_hits, a.in_catalog,
       CASE WHEN in_hits AND in_catalog THEN 'ok' WHEN in_catalog THEN 'never_seen'
            WHEN m.match IS NOT NULL THEN 'variant' ELSE 'unknown' END AS status,
       CASE WHEN in_catalog THEN a.sku ELSE m.match END AS canonical_sku
FROM a LEFT JOIN m ON m.norm = upper(trim(a.sku))
"""

_VISIT_SKU_SETS = """
SELECT DISTINCT visitor_id, visit_id, item_sku FROM e WHERE {cond}
"""

CO_VIEWED_PAIRS_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}), s AS ({_VISIT_SKU_SETS.format(cond=_INTERACTION)})
SELECT a.item_sku AS sku_a, b.item_sku AS sku_b, count(*) AS visits, count(DISTINCT a.visitor_id) AS users
FROM s a JOIN s b ON a.visitor_id = b.visitor_id AND a.visit_id = b.visit_id AND a.item_sku < b.item_sku
GROUP BY ALL HAVING count(*) >= 3
"""

BASKET_PAIRS_SQL = f"""
WITH e AS ({UNIQUE_EVENTS_SQL}), s AS ({_VISIT_SKU_SETS.format(cond=_PURCHASE)}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT visitor_id, visit_id FROM s)),
single AS (SELECT item_sku, count(*) AS k FROM s GROUP BY ALL),
pairs AS (SELECT a.item_sku AS antecedent, b.item_sku AS consequent, count(*) AS both
          FROM s a JOIN s b ON a.visitor_id = b.visitor_id AND a.visit_id = b.visit_id AND a.item_sku != b.item_sku
          GROUP BY ALL HAVING count(*) >= 3)
SELECT p.antecedent, p.consequent, p.both, p.both / sa.k AS confidence,
       (p.both / sa.k) / (sc.k / (SELECT n FROM n)) AS lift
FROM pairs p JOIN single sa ON sa.item_sku = p.antecedent JOIN single sc ON sc.item_sku = p.consequent
"""

ZONED_TIMES_SQL = f"""
SELECT ts_text, parsed, CAST(parsed AS DATE) AS utc_date FROM (
  SELECT ts_text, {parse_time_sql('ts_text')} AS parsed
  FROM (SELECT DISTINCT event_timestamp_utc AS ts_text FROM transactions WHERE event_timestamp_utc IS NOT NULL)
)
"""

RESESSIONIZE_SQL = f"""
WITH v AS (SELECT fullVisitorId, visitId, visitStartTime, hit_count,
                  visitStartTime + coalesce(floor(list_max(list_transform(hits, lambda h: h.time)) / 1000), 0) AS visit_end
           FROM ({UNIQUE_VISITS_SQL})),
p AS (SELECT *, max(visit_end) OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
s AS (SELECT *, CASE WHEN prev_end IS NULL OR visitStartTime > prev_end + 1800 THEN 1 ELSE 0 END AS starts FROM p),
n AS (SELECT *, sum(starts) OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_number FROM s)
SELECT fullVisitorId AS user_id, CAST(session_number AS INTEGER) AS session_number,
       make_timestamp(min(visitStartTime) * 1000000) AS session_start, count(*) AS visits,
       CAST(sum(hit_count) AS BIGINT) AS hits
FROM n GROUP BY 1, 2
"""

_TOUCHES = f"""
WITH o AS ({HIT_ORDERS_SQL}),
v AS (SELECT fullVisitorId, visitId, visitStartTime, trafficSource.source AS source, trafficSource.medium AS medium
      FROM ({UNIQUE_VISITS_SQL})),
t AS (SELECT o.id, o.revenue, o.source AS own_source, o.medium AS own_medium, v.*
      FROM o JOIN v ON v.fullVisitorId = o.fullVisitorId
       AND v.visitStartTime >= o.visitStartTime - 2592000
       AND (v.visitStartTime < o.visitStartTime OR (v.visitStartTime = o.visitStartTime AND v.visitId <= o.visitId)))
"""

FIRST_TOUCH_SQL = _TOUCHES + """
SELECT source, medium, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY visitStartTime, visitId) AS rn FROM t
) WHERE rn = 1 GROUP BY ALL
"""

LAST_TOUCH_SQL = _TOUCHES + """
, nd AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY visitStartTime DESC, visitId DESC) AS rn
         FROM t WHERE source IS DISTINCT FROM '(direct)'),
picked AS (SELECT o.id, o.revenue, lt.source, lt.medium FROM o
           LEFT JOIN (SELECT id, source, medium FROM nd WHERE rn = 1) lt ON lt.id = o.id
           WHERE lt.id IS NOT NULL
           UNION ALL
           SELECT o.id, o.revenue, o.source, o.medium FROM o WHERE o.id NOT IN (SELECT id FROM nd))
SELECT source, medium, count(*) AS orders, CAST(sum(revenue) AS BIGINT) AS revenue FROM picked GROUP BY ALL
"""

LINEAR_TOUCH_SQL = _TOUCHES + """
, n AS (SELECT id, count(*) AS n FROM t GROUP BY ALL)
SELECT source, medium, sum(1.0::DOUBLE / n.n) AS orders, sum(revenue::DOUBLE / n.n) AS revenue
FROM t JOIN n USING (id) GROUP BY ALL
"""

_EXPORT_COLUMNS = [
    "event_timestamp_utc", "event_category", "event_action", "event_label", "item_sku", "item_name",
    "item_category", "item_category_l1", "item_category_l2", "item_category_l3", "item_price",
    "item_quantity", "visitor_id", "visit_id", "traffic_source", "traffic_medium", "transaction_id",
    "transaction_revenue_currency", "user_country", "device_category",
]
_NUMBERS = ("item_price", "item_quantity", "transaction_revenue_currency", "visit_id")


def _typed(c: str) -> str:
    if c == "event_timestamp_utc":
        return f"{parse_time_sql(c)} AS {c}"
    if c in _NUMBERS:
        return f"{parse_number_sql(c)} AS {c}"
    return f"nullif({c}, '') AS {c}"


_FAILED_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND {c} != '' AND {parse_number_sql(c)} IS NULL)" for c in _NUMBERS
)

TYPED_EXPORT_SQL = f"""
SELECT {', '.join(_typed(c) for c in _EXPORT_COLUMNS)},
       NOT ({parse_time_sql('event_timestamp_utc')} IS NULL OR {parse_number_sql('visit_id')} IS NULL
            OR {_FAILED_NUMBER}) AS parse_ok
FROM transactions
"""

MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} = '') AS empties, count(*) AS total_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) > 0 AS any_missing FROM transactions"
    for c in _EXPORT_COLUMNS
)

_ORDER_EVENT_COLUMNS = [
    "event_timestamp_utc", "order_id", "user_id", "event_action", "item_sku", "item_price",
    "traffic_source", "user_country", "device_category", "is_purchase",
]


def _order_events_sql() -> str:
    from visitflow.operators.tables_sql import ORDER_EVENTS_SQL

    return ORDER_EVENTS_SQL


ORDER_EVENTS_TEXT_SQL = f"""
SELECT strftime(event_timestamp_utc, '%Y-%m-%d %H:%M:%S') AS event_timestamp_utc, order_id, user_id,
       event_action, item_sku, CAST(item_price AS VARCHAR) AS item_price, traffic_source, user_country,
       device_category, CAST(is_purchase AS VARCHAR) AS is_purchase
FROM ({_order_events_sql()})
"""

ORDER_EVENTS_BY_DAY_SQL = f"""
SELECT *, CAST(event_timestamp_utc AS DATE) AS load_date FROM ({_order_events_sql()})
"""

PREVIEW_SQL = f"""
SELECT * FROM ({_order_events_sql()})
ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in _ORDER_EVENT_COLUMNS)} LIMIT 5
"""

DUPLICATE_ROWS_SQL = f"""
SELECT 'events_unnest' AS table_name, (SELECT count(*) FROM ({FLAT_EVENTS_SQL})) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ({FLAT_EVENTS_SQL}))) AS distinct_rows,
       (SELECT count(*) FROM ({FLAT_EVENTS_SQL})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({FLAT_EVENTS_SQL}))) AS duplicated_rows
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM transactions), (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)),
       (SELECT count(*) FROM transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions))
UNION ALL
SELECT 'orders_items_events', (SELECT count(*) FROM ({_order_events_sql()})),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_order_events_sql()}))),
       (SELECT count(*) FROM ({_order_events_sql()})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_order_events_sql()})))
"""

ORDERS_TEXT_SQL = f"""
SELECT CAST(order_date AS VARCHAR) AS order_date, CAST(order_id AS VARCHAR) AS order_id, user_id,
       CAST(revenue_sum AS VARCHAR) AS revenue_sum
FROM ({ORDERS_SQL})
"""

HOURLY_INTERACTIONS_SQL = f"""
WITH h AS (SELECT uv.fullVisitorId, uv.visitStartTime, x.h FROM ({UNIQUE_VISITS_SQL}) uv,
           LATERAL (SELECT unnest(uv.hits) AS h) x
           WHERE x.h.type = 'EVENT' AND x.h.eventInfo.eventAction IN ('Quickview Click', 'Product Click')),
p AS (SELECT fullVisitorId, visitStartTime * 1000000 + h.time * 1000 AS t_us, unnest(h.product).productSKU AS item_sku FROM h)
SELECT make_timestamp((t_us // 3600000000) * 3600000000) AS window_start, item_sku,
       count(*) AS interactions, count(DISTINCT fullVisitorId) AS visitors
FROM p WHERE item_sku IS NOT NULL AND t_us IS NOT NULL GROUP BY ALL
"""

VISIT_RULES_SQL = """
WITH f AS (
  SELECT fullVisitorId AS user_id, visitId AS visit_id, date, [
    CASE WHEN coalesce(list_bool_or(list_transform(hits, lambda h:
        h.type = 'EVENT'
        AND NOT coalesce(h.eventInfo.eventAction IN ('Quickview Click', 'Product Click', 'Add to Cart',
                                                     'Remove from Cart', 'Promotion Click', 'Onsite Click'), false)
        AND coalesce(lower(trim(h.eventInfo.eventAction)) IN ('quickview click', 'product click', 'add to cart',
                                                             'remove from cart', 'promotion click', 'onsite click'), false))),
        false) THEN 'action_spelling' END,
    CASE WHEN coalesce(list_bool_or(list_transform(hits, lambda h, i: h.hitNumber IS DISTINCT FROM i)), false)
         THEN 'hit_order' END,
    CASE WHEN len(hits) = 0 THEN 'no_hits' END,
    CASE WHEN hits IS NULL THEN 'null_hits' END,
    CASE WHEN coalesce(list_bool_or(list_transform(hits, lambda h: list_bool_or(list_transform(h.product, lambda p:
        NOT coalesce(p.isImpression, false) AND p.productPrice IS NULL)))), false) THEN 'null_price' END,
    CASE WHEN coalesce(list_bool_or(list_transform(hits, lambda h: list_bool_or(list_transform(h.product, lambda p:
        p.productSKU != trim(p.productSKU) OR p.productSKU != upper(p.productSKU))))), false) THEN 'sku_spelling' END,
    CASE WHEN coalesce(list_bool_or(list_transform(hits, lambda h: h.type != upper(h.type))), false)
         THEN 'type_spelling' END
  ] AS r
  FROM ga_sessions
)
SELECT user_id, visit_id, date, list_filter(r, lambda x: x IS NOT NULL) AS rules
FROM f WHERE len(list_filter(r, lambda x: x IS NOT NULL)) > 0
"""


def _validation_sql() -> str:
    from visitflow.operators.tables_sql import ORDER_EVENTS_SQL

    required = ["order_id", "user_id", "item_sku", "event_timestamp_utc"]
    parts = [f"SELECT 'required:{c}' AS check, true AS passed, CAST(0 AS BIGINT) AS failed_rows" for c in required]
    parts += [
        f"SELECT 'missing:{c}', count(*) FILTER (WHERE {c} IS NULL) = 0, count(*) FILTER (WHERE {c} IS NULL) FROM e"
        for c in _ORDER_EVENT_COLUMNS
    ]
    checks = "\nUNION ALL\n".join(parts)
    return f"""
WITH e AS ({ORDER_EVENTS_SQL}), c AS ({checks})
SELECT * FROM c
UNION ALL
SELECT 'verdict', count(*) FILTER (WHERE NOT passed) = 0, count(*) FILTER (WHERE NOT passed) FROM c
"""


ORDER_EVENTS_VALIDATION_SQL = _validation_sql()

def _visit_join_sql() -> str:
    from visitflow.operators.tables_sql import ORDERS_ITEMS_ALL_SQL

    return f"""
WITH e AS ({FLAT_EVENTS_SQL}), o AS ({ORDERS_ITEMS_ALL_SQL})
SELECT CAST(e.visit_id AS VARCHAR) AS order_id, e.visitor_id AS user_id, e.item_sku AS item_sku_x,
       o.item_sku AS item_sku_y, e.event_action, o.item_price
FROM e JOIN o ON CAST(e.visit_id AS VARCHAR) IS NOT DISTINCT FROM CAST(o.order_id AS VARCHAR)
 AND e.visitor_id IS NOT DISTINCT FROM o.user_id
"""


VISIT_JOIN_SQL = _visit_join_sql()
