"""Visit funnel reports: daily stages, cart abandonment, new versus returning, removals, promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions import utc_date_from_seconds
from visitflow.operators.visits import (
    CART_ACTION,
    PRODUCT_CLICK,
    PROMOTION_CLICK,
    QUICKVIEW,
    REMOVE_ACTION,
    has_hit,
    is_event_hit,
    unique_visits,
    visit_schema,
)
from visitflow.plans.conversion import unique_events
from visitflow.sources.tables import Sources


def _stage_flags() -> dict:
    return {
        "viewed": has_hit(lambda h: is_event_hit(h, QUICKVIEW)),
        "clicked": has_hit(lambda h: is_event_hit(h, PRODUCT_CLICK)),
        "carted": has_hit(lambda h: is_event_hit(h, CART_ACTION)),
        "purchased": has_hit(lambda h: F.coalesce(h["type"] == "TRANSACTION", F.lit(False))),
    }


def _funnel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).sessions(visit_schema({"hits": {"eventInfo": ["eventAction"]}}))


def daily_funnel(sessions: DataFrame) -> DataFrame:
    """Per UTC day: visits, and visits reaching a quick view, a click, a cart and a purchase."""
    visits = unique_visits(sessions, _stage_flags())
    return visits.groupBy(utc_date_from_seconds("visitStartTime").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("viewed").alias("viewed"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("carted").alias("carted"),
        F.count_if("purchased").alias("purchased"),
    )


def daily_funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_funnel(_funnel_sessions(spark, data_dir))


def cart_abandonment(sessions: DataFrame) -> DataFrame:
    """Per UTC day with a carting visit: carting visits, those that purchased, abandonment."""
    visits = unique_visits(sessions, _stage_flags()).where("carted")
    return (
        visits.groupBy(utc_date_from_seconds("visitStartTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("carted"), F.count_if("purchased").alias("purchased"))
        .withColumn("abandoned", F.col("carted") - F.col("purchased"))
        .withColumn("abandonment_rate", F.col("abandoned") / F.col("carted"))
    )


def cart_abandonment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_abandonment(_funnel_sessions(spark, data_dir))


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    """Per UTC day and visitor type ('new' for visit number 1): visits, carting visits, rate."""
    visits = unique_visits(sessions, {"carted": has_hit(lambda h: is_event_hit(h, CART_ACTION))})
    kind = F.when(F.col("visitNumber") == 1, F.lit("new")).otherwise(F.lit("returning"))
    return (
        visits.groupBy(utc_date_from_seconds("visitStartTime").alias("day"), kind.alias("visitor_type"))
        .agg(F.count(F.lit(1)).alias("visits"), F.count_if("carted").alias("cart_visits"))
        .withColumn("rate", F.col("cart_visits") / F.col("visits"))
    )


def new_vs_returning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_returning(_funnel_sessions(spark, data_dir))


def remove_from_cart_rate(events: DataFrame) -> DataFrame:
    """Per SKU with a cart or removal event: adds, removes and removes per add."""
    rows = events.where(F.col("item_sku").isNotNull() & F.col("event_action").isin(CART_ACTION, REMOVE_ACTION))
    counts = rows.groupBy("item_sku").agg(
        F.count_if(F.col("event_action") == CART_ACTION).alias("adds"),
        F.count_if(F.col("event_action") == REMOVE_ACTION).alias("removes"),
    )
    return counts.withColumn(
        "remove_rate", F.when(F.col("adds") > 0, F.col("removes") / F.col("adds"))
    )


def remove_from_cart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return remove_from_cart_rate(unique_events(spark, data_dir))


def promotion_click_through(sessions: DataFrame) -> DataFrame:
    """Per promotion (event label of promotion clicks): clicks, visits, and visits that carted
    after one of their clicks on it.

    Per visit, the clicks are reduced to (promotion, click count, first click's hit number)
    and compared with the visit's last cart hit number, all inside the row before the
    dedupe; the report then aggregates one small row per (visit, promotion).
    """
    clicks = F.transform(
        F.filter("hits", lambda h: is_event_hit(h, PROMOTION_CLICK)),
        lambda h: F.struct(h["eventInfo"]["eventLabel"].alias("promotion"), h["hitNumber"].alias("n")),
    )
    last_cart = F.array_max(
        F.transform(F.filter("hits", lambda h: is_event_hit(h, CART_ACTION)), lambda h: h["hitNumber"])
    )
    visits = unique_visits(sessions, {"clicks": clicks, "last_cart": last_cart})
    per_click = visits.select("fullVisitorId", "visitId", "last_cart", F.explode("clicks").alias("c"))
    per_visit = per_click.groupBy("fullVisitorId", "visitId", F.col("c.promotion").alias("promotion")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("c.n").alias("first_click"),
        F.first("last_cart").alias("last_cart"),
    )
    return (
        per_visit.groupBy("promotion")
        .agg(
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("last_cart") > F.col("first_click")).alias("carted_after"),
        )
        .withColumn("rate", F.col("carted_after") / F.col("visits"))
    )


def promotion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(
        visit_schema({"hits": {"hitNumber": None, "eventInfo": ["eventAction", "eventLabel"]}})
    )
    return promotion_click_through(sessions)

