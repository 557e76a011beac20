"""Plain SQL statements of the journey reports, the key repair and the cart reminders.

Written for DuckDB over the raw tables, by direct joins, for comparison in tests.
"""

from visitflow.operators.tables_sql import parse_number_sql
from visitflow.plans.reports_sql import HIT_ORDERS_SQL, UNIQUE_VISITS_SQL

# One row per product entry with a SKU, over visits counted once; t is in microseconds.
_ENTRIES = f"""
WITH uv AS ({UNIQUE_VISITS_SQL}),
h AS (SELECT uv.*, x.h FROM uv, LATERAL (SELECT unnest(uv.hits) AS h) x),
p AS (
  SELECT h.fullVisitorId AS user_id, h.visitId AS visit_id, h.trafficSource.source AS source,
         h.trafficSource.medium AS medium, h.visitStartTime * 1000000 + coalesce(h.h.time, 0) * 1000 AS t,
         h.h.type AS type, h.h.eventInfo.eventAction AS action, h.h.transaction.transactionId AS tid, x.p
  FROM h, LATERAL (SELECT unnest(h.h.product) AS p) x
),
e AS (
  SELECT * EXCLUDE (p), p.productSKU AS sku, p.productPrice AS price,
         coalesce(type = 'EVENT' AND action IN ('Quickview Click', 'Product Click'), false) AS looked,
         coalesce(type = 'EVENT' AND action = 'Add to Cart', false) AS carted
  FROM p WHERE p.productSKU IS NOT NULL
)
"""

PRICE_DROPS_SQL = _ENTRIES + """
, now AS (SELECT sku, price FROM e WHERE price IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY sku ORDER BY t DESC, price) = 1),
seen AS (SELECT user_id, sku, t, price FROM e WHERE looked AND price IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY user_id, sku ORDER BY t DESC, price) = 1)
SELECT s.user_id, s.sku AS item_sku, make_timestamp(s.t) AS last_seen, s.price AS seen_price, now.price AS current_price
FROM seen s JOIN now USING (sku)
WHERE now.price < s.price AND NOT EXISTS (SELECT 1 FROM e WHERE e.carted AND e.user_id = s.user_id AND e.sku = s.sku)
"""

CHANNEL_LIFT_SQL = _ENTRIES + """
, last AS (SELECT user_id, sku, max(t) AS cart FROM e WHERE carted GROUP BY ALL),
looks AS (SELECT user_id, sku, source, medium, min(t) AS t FROM e WHERE looked GROUP BY ALL),
any_look AS (SELECT user_id, sku, min(t) AS t FROM looks GROUP BY ALL),
whole AS (SELECT sku, count(*) FILTER (WHERE cart >= t) / count(*) AS rate
          FROM any_look LEFT JOIN last USING (user_id, sku) GROUP BY ALL),
own AS (SELECT sku, source, medium, count(*) AS viewers, count(*) FILTER (WHERE cart >= t) AS buyers
        FROM looks LEFT JOIN last USING (user_id, sku) GROUP BY ALL)
SELECT sku AS item_sku, source, medium, viewers, buyers, buyers / viewers AS rate,
       CASE WHEN whole.rate > 0 THEN buyers / viewers / whole.rate END AS lift
FROM own JOIN whole USING (sku)
"""

PURCHASE_JOURNEYS_SQL = _ENTRIES + """
, o AS (SELECT user_id, tid, sku, min(t) AS t FROM e WHERE type = 'TRANSACTION' AND tid IS NOT NULL GROUP BY ALL)
SELECT o.user_id, o.tid AS transaction_id, o.sku AS item_sku, make_timestamp(o.t) AS order_time,
       count(*) FILTER (WHERE looked) AS interactions, count(DISTINCT e.visit_id) FILTER (WHERE looked) AS visits,
       make_timestamp(min(e.t) FILTER (WHERE looked)) AS first_interaction,
       (min({'t': e.t, 'v': e.visit_id, 's': e.source, 'm': e.medium}) FILTER (WHERE looked)).s AS first_source,
       (min({'t': e.t, 'v': e.visit_id, 's': e.source, 'm': e.medium}) FILTER (WHERE looked)).m AS first_medium,
       make_timestamp(min(e.t) FILTER (WHERE carted)) AS first_cart
FROM o LEFT JOIN e ON e.user_id = o.user_id AND e.sku = o.sku AND e.t <= o.t AND (looked OR carted)
GROUP BY o.user_id, o.tid, o.sku, o.t
"""

CAMPAIGN_VALUE_SQL = f"""
WITH o AS ({HIT_ORDERS_SQL}),
v AS (SELECT fullVisitorId, visitStartTime AS since, trafficSource.campaign AS campaign FROM ({UNIQUE_VISITS_SQL})
      QUALIFY row_number() OVER (PARTITION BY fullVisitorId ORDER BY visitStartTime, visitId) = 1),
w AS (SELECT v.*, CAST(week AS INTEGER) AS week FROM v, range(13) r(week) WHERE since + 604800 * (week + 1) <= 1790812800)
SELECT campaign, week, count(DISTINCT w.fullVisitorId) AS visitors, count(DISTINCT o.fullVisitorId) AS buyers,
       CAST(coalesce(sum(o.revenue), 0) AS BIGINT) AS revenue,
       coalesce(sum(o.revenue), 0) / count(DISTINCT w.fullVisitorId) AS revenue_per_visitor
FROM w LEFT JOIN o ON o.fullVisitorId = w.fullVisitorId AND o.visitStartTime >= since + 604800 * week
                  AND o.visitStartTime < since + 604800 * (week + 1)
GROUP BY campaign, week
"""

REPAIRED_EXPORT_SQL = f"""
WITH v AS (SELECT DISTINCT fullVisitorId AS id, visitId AS visit FROM ga_sessions),
t AS (SELECT *, {parse_number_sql('visit_id')} AS visit,
             CASE WHEN length(visitor_id) < 19 THEN lpad(visitor_id, 19, '0') END AS filled FROM transactions),
s AS (SELECT t.*, CASE WHEN a.id IS NOT NULL THEN 'ok' WHEN b.id IS NOT NULL THEN 'repaired' ELSE 'unmatched' END AS key_status
      FROM t LEFT JOIN v a ON a.id = t.visitor_id AND a.visit = t.visit LEFT JOIN v b ON b.id = t.filled AND b.visit = t.visit)
SELECT * EXCLUDE (visit, filled) REPLACE (CASE WHEN key_status = 'repaired' THEN filled ELSE visitor_id END AS visitor_id) FROM s
"""

CART_REMINDERS_SQL = """
WITH h AS (SELECT g.fullVisitorId AS user_id, g.visitId AS visit_id, x.h,
                  g.visitStartTime * 1000000 + coalesce(x.h.time, 0) * 1000 AS t
           FROM ga_sessions g, LATERAL (SELECT unnest(g.hits) AS h) x),
c AS (SELECT user_id, visit_id, max(t) AS t,
             len(list_distinct(flatten(list(coalesce(list_transform(h.product, lambda p: p.productSKU), []))))) AS items
      FROM h WHERE h.type = 'EVENT' AND h.eventInfo.eventAction = 'Add to Cart' GROUP BY ALL)
SELECT user_id, visit_id, make_timestamp(t) AS cart_time, CAST(items AS BIGINT) AS items FROM c
WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.user_id = c.user_id AND h.h.type = 'TRANSACTION'
                  AND h.t BETWEEN c.t AND c.t + 86400000000)
"""
