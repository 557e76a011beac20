"""Conversion reports: which interactions lead to carts, by SKU, category, channel and more.

An *interaction* is an event row on a SKU whose action is a quick view or a product click; a
*purchase* is a cart event on a SKU. Event rows come from visits counted once. Per-user
reports reduce the rows to one row per (key, user) with interaction and purchase flags in a
single map-side combined aggregation, so they read the events once, join nothing, and no
hot SKU gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.ranking import ranked
from visitflow.operators.visits import (
    CART_ACTION,
    INTERACTION_ACTIONS,
    cart_revenue,
    has_hit,
    is_event_hit,
    product_events_schema,
    unique_product_events,
    unique_visits,
    visit_schema,
)
from visitflow.sources.tables import Sources


def unique_events(spark: SparkSession, data_dir: str, category: bool = False) -> DataFrame:
    """Product events over visits counted once, with category levels only if asked for."""
    return unique_product_events(Sources(spark, data_dir).sessions(product_events_schema(category)), category)


def _user_conversion(events: DataFrame, key_cols: list, names: list[str]) -> DataFrame:
    """Per key: distinct interacting users, how many of them purchased under the same key.

    One pass: rows are reduced to one row per (key, visitor) carrying "interacted" and
    "purchased" flags, then counted per key. No join, and both steps are map-side combined,
    so a hot key never gathers its raw rows in one task. A null key is a group of its own.
    """
    inter = F.col("event_action").isin(*INTERACTION_ACTIONS)
    bought = F.col("event_action") == CART_ACTION
    per_user = (
        events.where(F.col("item_sku").isNotNull() & (inter | bought))
        .groupBy(*[c.alias(n) for c, n in zip(key_cols, names)], "visitor_id")
        .agg(F.max(inter.cast("int")).alias("interacted"), F.max(bought.cast("int")).alias("bought"))
    )
    return (
        per_user.where(F.col("interacted") == 1)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("users"), F.sum("bought").cast("bigint").alias("buyers"))
        .withColumn("rate", F.col("buyers") / F.col("users"))
    )


def sku_conversion(events: DataFrame) -> DataFrame:
    """Per SKU: users who interacted with it, how many of them ever carted it, and the rate."""
    return _user_conversion(events, [F.col("item_sku")], ["item_sku"])


def sku_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sku_conversion(unique_events(spark, data_dir))


def viewed_not_purchased(events: DataFrame, min_views: int = 1) -> DataFrame:
    """SKUs with at least ``min_views`` interaction rows and no purchase at all, ranked.

    One grouped pass per SKU gives interactions, distinct interacting users and whether any
    purchase exists. The rank is taken over that summary, range by range.
    """
    inter = F.col("event_action").isin(*INTERACTION_ACTIONS)
    rows = events.where(F.col("item_sku").isNotNull() & (inter | (F.col("event_action") == CART_ACTION)))
    per_sku = rows.groupBy("item_sku").agg(
        F.count_if(inter).alias("interactions"),
        F.count_distinct(F.when(inter, F.col("visitor_id"))).alias("users"),
        F.count_if(~inter).alias("purchases"),
    )
    never = per_sku.where((F.col("interactions") >= min_views) & (F.col("purchases") == 0)).drop("purchases")
    return ranked(never, [F.desc("interactions")], ties=True).withColumn("rank", F.col("rank").cast("int"))


def viewed_not_purchased_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return viewed_not_purchased(unique_events(spark, data_dir), min_views=1)


def retargeting_candidates(events: DataFrame, min_views: int = 2) -> DataFrame:
    """(visitor, SKU) pairs with repeated interactions that the visitor never carted.

    One grouped pass per (visitor, SKU) counts interactions, keeps the latest one and notes
    any purchase; no join with the purchases.
    """
    inter = F.col("event_action").isin(*INTERACTION_ACTIONS)
    rows = events.where(F.col("item_sku").isNotNull() & (inter | (F.col("event_action") == CART_ACTION)))
    per_pair = rows.groupBy(F.col("visitor_id").alias("user_id"), "item_sku").agg(
        F.count_if(inter).alias("interactions"),
        F.max(F.when(inter, F.col("event_timestamp_utc"))).alias("last_seen"),
        F.count_if(~inter).alias("purchases"),
    )
    return per_pair.where((F.col("interactions") >= min_views) & (F.col("purchases") == 0)).drop("purchases")


def retargeting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return retargeting_candidates(unique_events(spark, data_dir), min_views=2)


def category_conversion(events: DataFrame, levels: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per category at each level: interacting users and how many carted in that category.

    All levels are computed in one pass: each event row is unpivoted into one (level,
    category) row per level before the distinct and the join.
    """
    level_rows = F.explode(
        F.array(*[F.struct(F.lit(lv).alias("level"), F.col(f"item_category_l{lv}").alias("category")) for lv in levels])
    )
    unpivoted = events.select("item_sku", "event_action", "visitor_id", level_rows.alias("lc")).select(
        "item_sku", "event_action", "visitor_id", "lc.level", "lc.category"
    ).where(F.col("category").isNotNull())
    return _user_conversion(unpivoted, [F.col("level"), F.col("category")], ["level", "category"]).select(
        F.col("level").cast("int"), "category", "users", "buyers", "rate"
    )


def category_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_conversion(unique_events(spark, data_dir, category=True))


def _cart_visits(sessions: DataFrame, keep: list[str]) -> DataFrame:
    return unique_visits(
        sessions,
        {"has_cart": has_hit(lambda h: is_event_hit(h, CART_ACTION)), "cart_revenue": cart_revenue()},
        keep=keep,
    )


def _rate_by(visits: DataFrame, keys: list[str], revenue: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("visits"), F.count_if("has_cart").alias("cart_visits")]
    if revenue:
        aggs.append(F.sum("cart_revenue").cast("bigint").alias("cart_revenue"))
    out = visits.groupBy(*keys).agg(*aggs).withColumn("rate", F.col("cart_visits") / F.col("visits"))
    cols = [*keys, "visits", "cart_visits", "rate"] + (["cart_revenue"] if revenue else [])
    return out.select(*cols)


def _visit_sessions(spark: SparkSession, data_dir: str, extra: dict) -> DataFrame:
    return Sources(spark, data_dir).sessions(
        visit_schema({"hits": {"eventInfo": ["eventAction"], "product": ["productPrice"]}, **extra})
    )


def channel_conversion(sessions: DataFrame) -> DataFrame:
    """Per (source, medium): visits, carting visits, rate and cart revenue."""
    visits = _cart_visits(sessions, ["trafficSource.source", "trafficSource.medium"])
    return _rate_by(visits, ["source", "medium"], revenue=True)


def channel_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_conversion(_visit_sessions(spark, data_dir, {"trafficSource": ["source", "medium"]}))


def device_country_conversion(sessions: DataFrame) -> DataFrame:
    """Per (device category, country): visits, carting visits and rate."""
    visits = _cart_visits(sessions, ["device.deviceCategory", "geoNetwork.country"]).withColumnRenamed(
        "deviceCategory", "device_category"
    )
    return _rate_by(visits, ["device_category", "country"], revenue=False)


def device_country_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_country_conversion(
        _visit_sessions(spark, data_dir, {"device": ["deviceCategory"], "geoNetwork": ["country"]})
    )


def landing_page_conversion(sessions: DataFrame) -> DataFrame:
    """Per landing page (first hit's path, before any '?'): visits, carting visits, rate."""
    first = F.get(F.filter("hits", lambda h: h["hitNumber"] == 1), 0)
    landing = F.substring_index(first["page"]["pagePath"], "?", 1)
    visits = unique_visits(
        sessions,
        {"has_cart": has_hit(lambda h: is_event_hit(h, CART_ACTION)), "landing_page": landing},
    )
    return _rate_by(visits, ["landing_page"], revenue=False)


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(
        visit_schema({"hits": {"hitNumber": None, "eventInfo": ["eventAction"], "page": ["pagePath"]}})
    )
    return landing_page_conversion(sessions)


def search_keyword_performance(sessions: DataFrame) -> DataFrame:
    """Per (medium, keyword) with a keyword: visits, carting visits and cart revenue."""
    visits = _cart_visits(sessions, ["trafficSource.medium", "trafficSource.keyword"]).where(
        F.col("keyword").isNotNull()
    )
    return _rate_by(visits, ["medium", "keyword"], revenue=True).select(
        "medium", "keyword", "visits", "cart_visits", "cart_revenue"
    )


def search_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_keyword_performance(_visit_sessions(spark, data_dir, {"trafficSource": ["medium", "keyword"]}))


def brand_conversion(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog brand: interacting users and how many carted one of its products.

    The catalog is the product master, one row per SKU; Spark picks the join from its size.
    """
    brands = (
        catalog.select(F.col("sku").alias("item_sku"), "brand").where(F.col("item_sku").isNotNull())
    )
    tagged = events.where(F.col("item_sku").isNotNull()).join(brands, "item_sku", "left")
    return _user_conversion(tagged, [F.col("brand")], ["brand"])


def brand_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return brand_conversion(unique_events(spark, data_dir), src.catalog())
