"""Shared definitions of the visit and event reports.

A report counts each visit once (see ``dedupe``). Visit-level reports first compute what
they need from each raw row's own hits with array functions, then drop the hits and dedupe
the narrow rows, so the only shuffle moves a few columns per visit. Event-level reports
do the same with the few product fields they use, and unnest them after the dedupe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import category_level
from visitflow.operators.dedupe import dedupe_visits, hit_count

# The tracking plan's action names.
QUICKVIEW = "Quickview Click"
PRODUCT_CLICK = "Product Click"
CART_ACTION = "Add to Cart"
REMOVE_ACTION = "Remove from Cart"
PROMOTION_CLICK = "Promotion Click"
INTERACTION_ACTIONS = (QUICKVIEW, PRODUCT_CLICK)

# Fields every visit-level report needs to dedupe.
VISIT_BASE = ["fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date"]


def visit_schema(extra: dict | None = None):
    """Read schema with the dedupe fields plus ``extra`` nested fields."""
    keep: dict = {k: None for k in VISIT_BASE}
    keep["hits"] = {"type": None}
    for k, v in (extra or {}).items():
        if k == "hits" and v is not None:
            merged = dict(keep["hits"])
            merged.update(v if isinstance(v, dict) else {x: None for x in v})
            keep["hits"] = merged
        else:
            keep[k] = v
    return schemas.narrow(schemas.SESSIONS, keep)


def is_event_hit(h: Column, action: str | None = None) -> Column:
    cond = h["type"] == "EVENT"
    if action is not None:
        cond = cond & (h["eventInfo"]["eventAction"] == action)
    return F.coalesce(cond, F.lit(False))


def has_hit(pred) -> Column:
    """True when some hit of the visit satisfies ``pred`` (false for no or null hits)."""
    return F.coalesce(F.exists("hits", pred), F.lit(False))


def count_hits(pred) -> Column:
    return F.coalesce(F.size(F.filter("hits", pred)), F.lit(0)).cast("bigint")


def cart_revenue() -> Column:
    """Sum of productPrice over all products of the visit's cart hits; nulls skipped, 0 if none."""
    prices = F.flatten(
        F.transform(
            F.filter("hits", lambda h: is_event_hit(h, CART_ACTION)),
            lambda h: F.transform(F.coalesce(h["product"], F.array()), lambda p: p["productPrice"]),
        )
    )
    return F.coalesce(
        F.aggregate(prices, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"),
    )


def unique_visits(sessions: DataFrame, features: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """One row per visit with per-visit ``features`` computed before the dedupe shuffle.

    ``keep`` lists further top-level columns (or nested paths) to carry, aliased by the last
    path part. The hits array itself is dropped before the shuffle.
    """
    cols = [F.col(c) for c in VISIT_BASE] + [hit_count().alias("hit_count")]
    for path in keep or []:
        cols.append(F.col(path).alias(path.split(".")[-1]))
    cols += [expr.alias(name) for name, expr in features.items()]
    return dedupe_visits(sessions.select(*cols))


PRODUCT_ACTIONS = (*INTERACTION_ACTIONS, CART_ACTION, REMOVE_ACTION)


def product_events_schema(category: bool = False):
    """Read schema of ``unique_product_events``."""
    product = ["productSKU", "v2ProductCategory"] if category else ["productSKU"]
    return visit_schema({"hits": {"eventInfo": ["eventAction"], "product": product}})


def unique_product_events(sessions: DataFrame, category: bool = False) -> DataFrame:
    """Views, clicks, carts and removals of products, over visits counted once.

    One row per (hit, product) with a SKU: event_timestamp_utc, visitor_id, visit_id, event_action,
    item_sku and, if asked for, the category's levels. Hits are reduced to these few fields inside
    each visit before the dedupe, so its shuffle moves nothing else.
    """

    def entry(h: Column, p: Column) -> Column:
        fields = [h["eventInfo"]["eventAction"].alias("event_action"), p["productSKU"].alias("item_sku")]
        return F.struct(*fields, *([p["v2ProductCategory"].alias("item_category")] if category else []))

    entries = F.flatten(
        F.transform(
            F.filter("hits", lambda h: is_event_hit(h) & h["eventInfo"]["eventAction"].isin(*PRODUCT_ACTIONS)),
            lambda h: F.transform(
                F.filter(F.coalesce(h["product"], F.array()), lambda p: p["productSKU"].isNotNull()),
                lambda p: entry(h, p),
            ),
        )
    )
    rows = unique_visits(sessions, {"entries": entries}).select(
        F.timestamp_seconds("visitStartTime").alias("event_timestamp_utc"),
        F.col("fullVisitorId").alias("visitor_id"),
        F.col("visitId").alias("visit_id"),
        F.explode("entries").alias("entry"),
    )
    rows = rows.select("event_timestamp_utc", "visitor_id", "visit_id", "entry.*")
    if category:
        levels = {f"item_category_l{n}": category_level("item_category", n) for n in (1, 2, 3)}
        rows = rows.withColumns(levels).drop("item_category")
    return rows


def interactions(events: DataFrame) -> DataFrame:
    return events.where(F.col("item_sku").isNotNull() & F.col("event_action").isin(*INTERACTION_ACTIONS))


def purchases(events: DataFrame) -> DataFrame:
    return events.where(F.col("item_sku").isNotNull() & (F.col("event_action") == CART_ACTION))
