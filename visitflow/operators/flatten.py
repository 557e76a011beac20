"""Nested visits to the flat event table, and the event side of the order join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions import category_level

CART_ACTION = "Add to Cart"


def flatten_sessions(
    sessions: DataFrame, hit_types: tuple[str, ...] = ("EVENT",), carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per product of each hit whose type is exactly one of ``hit_types``.

    A hit with an empty or null product list keeps one row with null item columns; a visit
    with no hits gives no rows. Both unnests are generators on the scanned rows, so the
    flatten never shuffles. Hits of other types are dropped inside the array before the
    product unnest, so no row is made for them at all.
    """
    types = list(hit_types)
    hits = sessions.select(
        F.timestamp_seconds("visitStartTime").alias("event_timestamp_utc"),
        F.col("fullVisitorId").alias("visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.col("trafficSource.source").alias("traffic_source"),
        F.col("trafficSource.medium").alias("traffic_medium"),
        F.col("geoNetwork.country").alias("user_country"),
        F.col("device.deviceCategory").alias("device_category"),
        *[F.col(c) for c in carry],
        F.explode(F.filter("hits", lambda h: h["type"].isin(types))).alias("hit"),
    )
    rows = hits.select("*", F.explode_outer("hit.product").alias("p"))
    action = F.col("hit.eventInfo.eventAction")
    return rows.select(
        "event_timestamp_utc",
        F.col("hit.eventInfo.eventCategory").alias("event_category"),
        action.alias("event_action"),
        F.col("hit.eventInfo.eventLabel").alias("event_label"),
        F.col("p.productSKU").alias("item_sku"),
        F.col("p.v2ProductName").alias("item_name"),
        F.col("p.v2ProductCategory").alias("item_category"),
        category_level("p.v2ProductCategory", 1).alias("item_category_l1"),
        category_level("p.v2ProductCategory", 2).alias("item_category_l2"),
        category_level("p.v2ProductCategory", 3).alias("item_category_l3"),
        F.col("p.productPrice").alias("item_price"),
        F.col("p.productQuantity").alias("item_quantity"),
        "visitor_id",
        "visit_id",
        "traffic_source",
        "traffic_medium",
        F.col("hit.transaction.transactionId").alias("transaction_id"),
        F.when(action == CART_ACTION, F.col("p.productPrice"))
        .otherwise(F.col("hit.transaction.transactionRevenue"))
        .alias("transaction_revenue_currency"),
        "user_country",
        "device_category",
        *carry,
    )


def event_extract(events: DataFrame) -> DataFrame:
    """The event-side columns the order join needs, with visit keys renamed."""
    return events.select(
        "event_timestamp_utc",
        "event_action",
        "event_label",
        "item_sku",
        F.col("visitor_id").alias("user_id"),
        F.col("visit_id").alias("order_id"),
        "traffic_source",
        "traffic_medium",
        "user_country",
        "device_category",
    )
