"""Each report against its plain-SQL statement (DuckDB) on the sf0.001 tables."""

import pytest

from helpers import assert_same_bag
from visitflow.operators import tables_sql as ts
from visitflow.plans import (
    conversion,
    exports,
    funnel,
    incremental,
    order_events,
    products,
    quality,
    reports_sql as rs,
    revenue,
    tables,
    traffic,
)
from visitflow.streaming import loads

CASES = {
    "flat_events": (tables.flat_event_table, ts.FLAT_EVENTS_SQL),
    "orders": (tables.orders_table, ts.ORDERS_SQL),
    "items": (tables.items_table, ts.ITEMS_SQL),
    "orders_items": (tables.orders_items_table, ts.ORDERS_ITEMS_SQL),
    "orders_items_all": (tables.orders_items_all_table, ts.ORDERS_ITEMS_ALL_SQL),
    "first_category": (tables.first_category, ts.FIRST_CATEGORY_SQL),
    "event_extract": (tables.event_side_extract, ts.EVENT_EXTRACT_SQL),
    "order_extract": (tables.order_side_extract, ts.ORDERS_ITEMS_ALL_SQL),
    "typed_export": (tables.typed_transactions, rs.TYPED_EXPORT_SQL),
    "order_events": (order_events.order_events_table, ts.ORDER_EVENTS_SQL),
    "order_events_text": (order_events.order_events_end_to_end, rs.ORDER_EVENTS_TEXT_SQL),
    "order_events_by_day": (order_events.order_events_daily_load, rs.ORDER_EVENTS_BY_DAY_SQL),
    "preview": (order_events.order_events_preview, rs.PREVIEW_SQL),
    "visit_join": (order_events.audited_visit_join, rs.VISIT_JOIN_SQL),
    "repeats": (quality.repeated_rows_report, rs.DUPLICATE_ROWS_SQL),
    "validation": (quality.order_events_validation, rs.ORDER_EVENTS_VALIDATION_SQL),
    "missing": (quality.export_missing_values, rs.MISSING_VALUES_SQL),
    "key_coverage": (quality.visit_key_coverage, rs.VISIT_KEY_COVERAGE_SQL),
    "zoned_times": (quality.zoned_time_texts, rs.ZONED_TIMES_SQL),
    "category_levels": (quality.category_path_levels, rs.CATEGORY_LEVELS_SQL),
    "visit_rules": (quality.visit_validation, rs.VISIT_RULES_SQL),
    "dedupe": (traffic.session_dedupe, rs.SESSION_DEDUPE_SQL),
    "hourly_traffic": (traffic.hourly_traffic_report, rs.HOURLY_TRAFFIC_SQL),
    "exceptions": (traffic.exception_rate_report, rs.EXCEPTION_RATE_SQL),
    "late_arrivals": (traffic.late_arrival_report, rs.LATE_ARRIVALS_SQL),
    "shard_range": (traffic.shard_range_report, rs.SHARD_RANGE_SQL),
    "crawlers": (traffic.crawler_report, rs.CRAWLER_VISITORS_SQL),
    "resessionize": (traffic.resessionize_report, rs.RESESSIONIZE_SQL),
    "cohorts": (traffic.weekly_retention_report, rs.COHORT_RETENTION_SQL),
    "time_to_cart": (traffic.time_to_cart_report, rs.TIME_TO_CART_SQL),
    "sku_conversion": (conversion.sku_conversion_report, rs.SKU_CONVERSION_SQL),
    "viewed_not_purchased": (conversion.viewed_not_purchased_report, rs.VIEWED_NOT_PURCHASED_SQL),
    "retargeting": (conversion.retargeting_report, rs.RETARGETING_SQL),
    "category_conversion": (conversion.category_conversion_report, rs.CATEGORY_CONVERSION_SQL),
    "channel_conversion": (conversion.channel_conversion_report, rs.CHANNEL_CONVERSION_SQL),
    "device_country": (conversion.device_country_report, rs.DEVICE_COUNTRY_CONVERSION_SQL),
    "landing_pages": (conversion.landing_page_report, rs.LANDING_PAGE_SQL),
    "search_keywords": (conversion.search_keyword_report, rs.SEARCH_KEYWORD_SQL),
    "brands": (conversion.brand_conversion_report, rs.BRAND_CONVERSION_SQL),
    "funnel": (funnel.daily_funnel_report, rs.DAILY_FUNNEL_SQL),
    "abandonment": (funnel.cart_abandonment_report, rs.CART_ABANDONMENT_SQL),
    "new_vs_returning": (funnel.new_vs_returning_report, rs.NEW_VS_RETURNING_SQL),
    "removals": (funnel.remove_from_cart_report, rs.REMOVE_FROM_CART_SQL),
    "promotions": (funnel.promotion_report, rs.PROMOTION_CLICK_THROUGH_SQL),
    "daily_revenue": (revenue.daily_revenue_report, rs.DAILY_REVENUE_SQL),
    "customer_value": (revenue.customer_value_report, rs.CUSTOMER_VALUE_SQL),
    "first_touch": (revenue.first_touch_report, rs.FIRST_TOUCH_SQL),
    "last_touch": (revenue.last_touch_report, rs.LAST_TOUCH_SQL),
    "linear_touch": (revenue.linear_touch_report, rs.LINEAR_TOUCH_SQL),
    "revenue_reconciliation": (revenue.revenue_reconciliation_report, rs.REVENUE_RECONCILIATION_SQL),
    "export_coverage": (revenue.order_side_coverage_report, rs.ORDER_SIDE_COVERAGE_SQL),
    "sku_daily": (products.sku_daily_activity_report, rs.SKU_DAILY_ACTIVITY_SQL),
    "rolling": (products.rolling_interactions_report, rs.ROLLING_INTERACTIONS_SQL),
    "top_products": (products.top_products_report, rs.TOP_PRODUCTS_SQL),
    "co_viewed": (products.co_viewed_report, rs.CO_VIEWED_PAIRS_SQL),
    "basket_pairs": (products.basket_pairs_report, rs.BASKET_PAIRS_SQL),
    "prices": (products.price_variants_report, rs.PRICE_VARIANTS_SQL),
    "catalog": (products.catalog_reconciliation_report, rs.CATALOG_RECONCILIATION_SQL),
    "items_merge": (incremental.incremental_items, ts.ITEMS_SQL),
    "orders_upsert": (incremental.incremental_orders, ts.ORDERS_SQL),
    "text_table": (exports.orders_text_table, rs.ORDERS_TEXT_SQL),
    "csv": (exports.order_events_csv_round_trip, rs.ORDER_EVENTS_TEXT_SQL),
    "stream_flatten": (loads.sessions_flatten_stream, ts.FLAT_EVENTS_WITH_SHARD_SQL),
    "stream_typed_export": (loads.transactions_load_stream, rs.TYPED_EXPORT_SQL),
    "stream_orders": (loads.cart_revenue_stream, ts.ORDERS_SQL),
    "stream_windows": (loads.hourly_interactions_stream, rs.HOURLY_INTERACTIONS_SQL),
    "stream_order_events": (loads.order_events_stream, ts.ORDER_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_statement(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, sf001), sql, sf001)


def test_stored_sql_file(spark, sf001):
    with open(exports.CART_ROWS_PER_VISITOR_SQL_FILE, encoding="utf-8") as f:
        sql = f.read().strip().rstrip(";")
    assert_same_bag(exports.stored_query(spark, sf001), sql, sf001)
