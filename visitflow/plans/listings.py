"""How often visitors click a product that a page lists, given its place in the list."""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.operators.visits import PRODUCT_CLICK, is_event_hit, unique_visits, visit_schema
from visitflow.sources.tables import Sources

LISTING_VISITS = visit_schema({"hits": {"eventInfo": ["eventAction"], "product": ["productSKU", "isImpression"]}})


def listings(sessions: DataFrame) -> DataFrame:
    """(item_sku, position, clicked) of every SKU that a page of a visit lists.

    A SKU listed repeatedly on one page counts at its first place. It is clicked if the visit's next
    hit that lists or clicks it is a click. All this is settled inside the visit's row.
    """

    def products(h, at):
        clicks = is_event_hit(h, PRODUCT_CLICK)
        fits = lambda p: p["productSKU"].isNotNull() & (clicks | F.coalesce(p["isImpression"], F.lit(False)))
        placed = F.transform(
            F.coalesce(h["product"], F.array()),
            lambda p, i: F.when(
                fits(p),
                F.struct(
                    p["productSKU"].alias("item_sku"),
                    at.alias("hit"),
                    (i + 1).alias("position"),
                    clicks.alias("click"),
                ),
            ),
        )
        return F.when(clicks | F.coalesce(h["type"] == "PAGE", F.lit(False)), F.array_compact(placed)).otherwise(F.array())

    def same(a, b, *fields):
        return F.coalesce(functools.reduce(operator.and_, [a[f] == b[f] for f in fields]), F.lit(False))

    def before(i):
        return F.when(i > 0, F.get("entries", i - 1))

    def listing(e, i):
        after = F.get("entries", i + 1)
        clicked = same(e, after, "item_sku") & F.coalesce(after["click"], F.lit(False))
        fields = [e["item_sku"].alias("item_sku"), e["position"].alias("position"), clicked.cast("long").alias("clicked")]
        return F.when(~e["click"], F.struct(*fields))

    rows = sessions.withColumn("entries", F.array_sort(F.flatten(F.transform("hits", products))))
    rows = rows.withColumn("entries", F.filter("entries", lambda e, i: ~same(e, before(i), "item_sku", "hit")))
    rows = unique_visits(rows, {"listed": F.array_compact(F.transform("entries", listing))})
    return rows.select(F.explode("listed").alias("listed")).select("listed.*")


def listing_clicks(sessions: DataFrame) -> DataFrame:
    """Per SKU: listings, clicks, and the clicks that its places in the lists would suggest.

    A place suggests the share of all listings there that are clicked. ``click_index`` is above 1
    for products that draw more clicks than their places explain; it is null where none are expected.
    """
    places = listings(sessions).groupBy("item_sku", "position")
    places = places.agg(F.count("*").alias("listings"), F.sum("clicked").alias("clicks"))
    usual = places.groupBy("position").agg((F.sum("clicks") / F.sum("listings")).alias("usual"))
    totals = places.join(usual, "position").groupBy("item_sku").agg(
        F.sum("listings").alias("listings"),
        F.sum("clicks").alias("clicks"),
        F.sum(F.col("listings") * F.col("usual")).alias("expected_clicks"),
    )
    return totals.select(
        *["item_sku", "listings", "clicks"],
        (F.col("clicks") / F.col("listings")).alias("rate"),
        "expected_clicks",
        F.when(F.col("expected_clicks") > 0, F.col("clicks") / F.col("expected_clicks")).alias("click_index"),
    )


def listing_clicks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_clicks(Sources(spark, data_dir).sessions(LISTING_VISITS))
