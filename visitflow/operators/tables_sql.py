"""Plain SQL statements of the core tables, for checking the Spark plans in tests.

Written for DuckDB over views named ``ga_sessions``, ``transactions`` and
``product_catalog``. Each is an independent statement of what the table holds, sharing only
the text-typing fragments below.
"""

# Zoned time text: wall time, optional 1-6 digit fraction, one space, a zone.
_TIME_RE = r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.(\d{1,6}))? (UTC|PDT|[+-]\d{2}:\d{2})"


def parse_time_sql(col: str) -> str:
    """DuckDB expression: zoned time text to a naive UTC timestamp, null when invalid."""
    zone = f"regexp_extract({col}, '^{_TIME_RE}$', 4)"
    normal = (
        f"regexp_extract({col}, '^{_TIME_RE}$', 1) || '.' || "
        f"rpad(regexp_extract({col}, '^{_TIME_RE}$', 3), 6, '0') || "
        f"CASE {zone} WHEN 'UTC' THEN '+00:00' WHEN 'PDT' THEN '-07:00' ELSE {zone} END"
    )
    return (
        f"(CASE WHEN regexp_full_match({col}, '{_TIME_RE}') "
        f"THEN timezone('UTC', try_strptime({normal}, '%Y-%m-%d %H:%M:%S.%f%z')) END)"
    )


def parse_number_sql(col: str) -> str:
    """DuckDB expression: integer text (trimmed, optional all-zero fraction) to BIGINT."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '-?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract(trim({col}), '^(-?[0-9]+)', 1) AS BIGINT) END)"
    )


FLAT_EVENTS_SQL = """
SELECT
  make_timestamp(s.visitStartTime * 1000000) AS event_timestamp_utc,
  s.hit.eventInfo.eventCategory AS event_category,
  s.hit.eventInfo.eventAction AS event_action,
  s.hit.eventInfo.eventLabel AS event_label,
  q.p.productSKU AS item_sku,
  q.p.v2ProductName AS item_name,
  q.p.v2ProductCategory AS item_category,
  string_split(q.p.v2ProductCategory, '/')[1] AS item_category_l1,
  string_split(q.p.v2ProductCategory, '/')[2] AS item_category_l2,
  string_split(q.p.v2ProductCategory, '/')[3] AS item_category_l3,
  q.p.productPrice AS item_price,
  q.p.productQuantity AS item_quantity,
  s.fullVisitorId AS visitor_id,
  s.visitId AS visit_id,
  s.trafficSource.source AS traffic_source,
  s.trafficSource.medium AS traffic_medium,
  s.hit.transaction.transactionId AS transaction_id,
  CASE WHEN s.hit.eventInfo.eventAction = 'Add to Cart' THEN q.p.productPrice
       ELSE s.hit.transaction.transactionRevenue END AS transaction_revenue_currency,
  s.geoNetwork.country AS user_country,
  s.device.deviceCategory AS device_category
FROM (SELECT g.*, unnest(g.hits) AS hit FROM ga_sessions g) s
LEFT JOIN LATERAL (SELECT unnest(s.hit.product) AS p) q ON TRUE
WHERE s.hit.type = 'EVENT'
"""

TYPED_TRANSACTIONS_SQL = f"""
SELECT
  {parse_time_sql('event_timestamp_utc')} AS ts,
  event_action, item_sku, item_name, item_category_l1, item_category_l2, item_category_l3,
  {parse_number_sql('item_price')} AS item_price,
  {parse_number_sql('transaction_revenue_currency')} AS revenue,
  {parse_number_sql('visit_id')} AS order_id,
  visitor_id AS user_id
FROM transactions
"""

ORDERS_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL})
SELECT CAST(ts AS DATE) AS order_date, order_id, user_id, SUM(revenue) AS revenue_sum
FROM t WHERE event_action = 'Add to Cart'
GROUP BY ALL
"""

ITEMS_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL})
SELECT DISTINCT item_sku, item_name, item_category_l1, item_category_l2, item_category_l3, item_price
FROM t
"""

ORDERS_ITEMS_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL})
SELECT DISTINCT CAST(ts AS DATE) AS order_date, order_id, user_id, item_sku
FROM t WHERE event_action = 'Add to Cart'
"""

ORDERS_ITEMS_ALL_SQL = f"""
WITH items AS ({ITEMS_SQL}), orders_items AS ({ORDERS_ITEMS_SQL})
SELECT DISTINCT o.order_date, o.order_id, o.user_id, i.item_sku, i.item_name,
       i.item_category_l1, i.item_category_l2, i.item_category_l3, i.item_price
FROM items i LEFT JOIN orders_items o ON i.item_sku = o.item_sku
WHERE i.item_category_l1 != ''
"""

FIRST_CATEGORY_SQL = f"""
WITH t AS ({TYPED_TRANSACTIONS_SQL}), k AS (SELECT * FROM t WHERE item_category_l1 != ''),
m AS (SELECT order_id, user_id, MIN(ts) AS mts FROM k GROUP BY ALL)
SELECT m.mts AS timestamp, m.order_id, m.user_id,
       MIN(k.item_category_l2 COLLATE "binary") AS item_category_l2
FROM m JOIN k ON m.order_id IS NOT DISTINCT FROM k.order_id AND m.user_id = k.user_id
   AND (k.ts = m.mts OR m.mts IS NULL)
GROUP BY ALL
"""

ORDER_EVENTS_SQL = f"""
WITH e AS ({FLAT_EVENTS_SQL}), o AS ({ORDERS_ITEMS_ALL_SQL})
SELECT e.event_timestamp_utc, CAST(e.visit_id AS VARCHAR) AS order_id, e.visitor_id AS user_id,
       e.event_action, e.item_sku, o.item_price, e.traffic_source, e.user_country,
       e.device_category,
       CASE WHEN e.event_action = 'Add to Cart' THEN 1 ELSE 0 END AS is_purchase
FROM e JOIN o
  ON CAST(e.visit_id AS VARCHAR) IS NOT DISTINCT FROM CAST(o.order_id AS VARCHAR)
 AND e.visitor_id IS NOT DISTINCT FROM o.user_id
 AND e.item_sku IS NOT DISTINCT FROM o.item_sku
"""

EVENT_EXTRACT_SQL = f"""
SELECT event_timestamp_utc, event_action, event_label, item_sku, visitor_id AS user_id,
       visit_id AS order_id, traffic_source, traffic_medium, user_country, device_category
FROM ({FLAT_EVENTS_SQL})
"""

FLAT_EVENTS_WITH_SHARD_SQL = FLAT_EVENTS_SQL.replace(
    "s.device.deviceCategory AS device_category",
    "s.device.deviceCategory AS device_category,\n  strptime(s.date, '%Y%m%d')::DATE AS shard_date",
)
