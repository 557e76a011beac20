"""Reports that follow visitors and products over time: prices seen, channels, purchases, campaigns.

Hits are reduced to a few fields of their products inside each visit, before visits are counted
once. Rows are then summed per (visitor, SKU), so that neither a visitor nor a SKU with a large
share of all rows gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.operators.timeline import CHUNK_SECONDS, running
from visitflow.operators.visits import CART_ACTION, INTERACTION_ACTIONS, is_event_hit, unique_visits, visit_schema
from visitflow.plans.revenue import CHANNEL_FIELDS, RECENCY_AS_OF_SECONDS, channel_visits, hit_orders
from visitflow.sources.tables import Sources

INTERACTION, CART, ORDER, OTHER = "interaction", "cart", "order", "other"
WEEK_SECONDS = 7 * 86_400


def _kind(h: Column) -> Column:
    action = h["eventInfo"]["eventAction"]
    return (
        F.when(is_event_hit(h) & action.isin(*INTERACTION_ACTIONS), INTERACTION)
        .when(is_event_hit(h, CART_ACTION), CART)
        .when(h["type"] == "TRANSACTION", ORDER)
        .otherwise(OTHER)
    )


def product_entries(
    sessions: DataFrame, kinds: tuple[str, ...], fields: dict[str, tuple[str, ...]], keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per product with a SKU on hits of the given ``kinds``, over visits counted once.

    Columns: user_id, visit_id, the ``keep`` columns of the visit, kind, t_us (the hit's time in
    microseconds; a null offset counts as 0), item_sku, and ``fields``: names with their paths,
    which start at the hit or, after "product", at the product.
    """

    def value(h: Column, p: Column, path: tuple[str, ...]) -> Column:
        at, steps = (p, path[1:]) if path[0] == "product" else (h, path)
        for step in steps:
            at = at[step]
        return at

    def entry(h: Column, p: Column) -> Column:
        return F.struct(
            _kind(h).alias("kind"),
            F.coalesce(h["time"], F.lit(0)).alias("ms"),
            p["productSKU"].alias("item_sku"),
            *[value(h, p, path).alias(name) for name, path in fields.items()],
        )

    entries = F.flatten(
        F.transform(
            F.filter("hits", lambda h: _kind(h).isin(*kinds)),
            lambda h: F.transform(
                F.filter(F.coalesce(h["product"], F.array()), lambda p: p["productSKU"].isNotNull()),
                lambda p: entry(h, p),
            ),
        )
    )
    names = [path.split(".")[-1] for path in keep]
    rows = unique_visits(sessions, {"entries": entries}, list(keep)).select(
        F.col("fullVisitorId").alias("user_id"),
        F.col("visitId").alias("visit_id"),
        "visitStartTime",
        *names,
        F.explode("entries").alias("e"),
    )
    t_us = (F.col("visitStartTime") * 1_000_000 + F.col("e.ms") * 1000).alias("t_us")
    return rows.select("user_id", "visit_id", *names, "e.kind", t_us, "e.item_sku", *[f"e.{name}" for name in fields])


def price_drops(sessions: DataFrame) -> DataFrame:
    """(visitor, SKU) pairs whose price fell since the visitor last looked, never carted by them.

    The current price is the one of the SKU's latest product entry anywhere; of several at the
    same time the lowest counts, and the same holds for the price that the visitor saw.
    """
    rows = product_entries(sessions, (INTERACTION, CART, ORDER, OTHER), {"price": ("product", "productPrice")})
    priced = F.when(F.col("price").isNotNull(), F.struct("t_us", (-F.col("price")).alias("minus_price")))
    pairs = (
        rows.groupBy("user_id", "item_sku")
        .agg(
            F.max(priced).alias("latest"),
            F.max(F.when(F.col("kind") == INTERACTION, priced)).alias("seen"),
            F.count_if(F.col("kind") == CART).alias("carts"),
        )
        .checkpoint()
    )
    current = pairs.groupBy("item_sku").agg((-F.max("latest")["minus_price"]).alias("current_price"))
    return (
        pairs.where(F.col("seen").isNotNull() & (F.col("carts") == 0))
        .join(current, "item_sku")
        .select(
            "user_id",
            "item_sku",
            F.timestamp_micros("seen.t_us").alias("last_seen"),
            (-F.col("seen.minus_price")).alias("seen_price"),
            "current_price",
        )
        .where(F.col("current_price") < F.col("seen_price"))
    )


def price_drops_report(spark: SparkSession, data_dir: str) -> DataFrame:
    product = ["productSKU", "productPrice"]
    schema = visit_schema({"hits": {"time": None, "eventInfo": ["eventAction"], "product": product}})
    return price_drops(Sources(spark, data_dir).sessions(schema))


def channel_lift(sessions: DataFrame) -> DataFrame:
    """Per SKU and channel: visitors who looked at it there, how many later carted it, and the lift.

    A visitor is a buyer of a channel if they cart the SKU, through any channel, at or after their
    first look through this one. The lift compares the rate with the SKU's rate over all channels.
    """
    rows = product_entries(sessions, (INTERACTION, CART), {}, CHANNEL_FIELDS)
    by_channel = rows.groupBy("user_id", "item_sku", "source", "medium").agg(
        F.min(F.when(F.col("kind") == INTERACTION, F.col("t_us"))).alias("first_look"),
        F.max(F.when(F.col("kind") == CART, F.col("t_us"))).alias("last_cart"),
    )
    # A visitor's rows for one SKU are now one for each channel.
    pair = Window.partitionBy("user_id", "item_sku")
    earliest = pair.orderBy(F.col("first_look").asc_nulls_last(), "source", "medium")
    bought = F.coalesce(F.col("last_cart") >= F.col("first_look"), F.lit(False))
    looks = (
        by_channel.withColumn("last_cart", F.max("last_cart").over(pair))
        .withColumn("is_first", F.row_number().over(earliest) == 1)
        .where(F.col("first_look").isNotNull())
    )
    counts = looks.groupBy("item_sku", "source", "medium").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(bought).alias("buyers"),
        F.count_if("is_first").alias("first_viewers"),
        F.count_if(F.col("is_first") & bought).alias("first_buyers"),
    )
    sku = Window.partitionBy("item_sku")
    overall = F.sum("first_buyers").over(sku) / F.sum("first_viewers").over(sku)
    rate = F.col("buyers") / F.col("viewers")
    return counts.withColumn("overall", overall).select(
        "item_sku",
        "source",
        "medium",
        "viewers",
        "buyers",
        rate.alias("rate"),
        F.when(F.col("overall") > 0, rate / F.col("overall")).alias("lift"),
    )


def channel_lift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = {"time": None, "eventInfo": ["eventAction"], "product": ["productSKU"]}
    schema = visit_schema({"trafficSource": ["source", "medium"], "hits": hits})
    return channel_lift(Sources(spark, data_dir).sessions(schema))


def purchase_journeys(sessions: DataFrame) -> DataFrame:
    """Each purchased product with the visitor's looks and carts of it up to the order.

    Orders are placed on the timeline of their (visitor, SKU) pair, where running sums count the
    looks before them; no order is joined with every look.
    """
    fields = {"transaction_id": ("transaction", "transactionId")}
    rows = product_entries(sessions, (INTERACTION, CART, ORDER), fields, CHANNEL_FIELDS).checkpoint()
    pair = ["user_id", "item_sku"]
    orders = (
        rows.where((F.col("kind") == ORDER) & F.col("transaction_id").isNotNull())
        .groupBy(*pair, "transaction_id")
        .agg(F.min("t_us").alias("t_us"))
    )
    before = rows.where(F.col("kind") != ORDER).join(orders.select(*pair).distinct(), pair, "left_semi")
    look = F.when(F.col("kind") == INTERACTION, F.struct("t_us", "visit_id", "source", "medium"))
    firsts = before.groupBy(*pair).agg(
        F.min(look).alias("look"), F.min(F.when(F.col("kind") == CART, F.col("t_us"))).alias("cart")
    )
    looks = before.where(F.col("kind") == INTERACTION).groupBy(*pair, "visit_id", "t_us").agg(F.count(F.lit(1)).alias("looks"))
    opening = looks.groupBy(*pair, "visit_id").agg(F.min("t_us").alias("opening"))
    looks = looks.join(opening, [*pair, "visit_id"]).select(
        *pair, "t_us", "looks", (F.col("t_us") == F.col("opening")).cast("long").alias("visits"), F.lit(0).alias("is_order")
    )
    none = F.lit(0).cast("long")
    timeline = looks.withColumn("transaction_id", F.lit(None).cast("string")).unionByName(
        orders.select(*pair, "t_us", none.alias("looks"), none.alias("visits"), F.lit(1).alias("is_order"), "transaction_id")
    )
    timeline = timeline.withColumn("chunk", F.floor(F.col("t_us") / (CHUNK_SECONDS * 1_000_000))).checkpoint()
    for value, out in (("looks", "interactions"), ("visits", "visits_before")):
        timeline = running(timeline, pair, ["t_us", "is_order"], value, "sum", out, include_current=True)
    seen, carted = F.col("look.t_us") <= F.col("t_us"), F.col("cart") <= F.col("t_us")
    return (
        timeline.where(F.col("is_order") == 1)
        .join(firsts, pair, "left")
        .select(
            "user_id",
            "transaction_id",
            "item_sku",
            F.timestamp_micros("t_us").alias("order_time"),
            "interactions",
            F.col("visits_before").alias("visits"),
            F.when(seen, F.timestamp_micros("look.t_us")).alias("first_interaction"),
            F.when(seen, F.col("look.source")).alias("first_source"),
            F.when(seen, F.col("look.medium")).alias("first_medium"),
            F.when(carted, F.timestamp_micros("cart")).alias("first_cart"),
        )
    )


def purchase_journeys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = {
        "time": None,
        "eventInfo": ["eventAction"],
        "transaction": ["transactionId"],
        "product": ["productSKU"],
    }
    schema = visit_schema({"trafficSource": ["source", "medium"], "hits": hits})
    return purchase_journeys(Sources(spark, data_dir).sessions(schema))


def campaign_value(sessions: DataFrame, weeks: int = 13, end_seconds: int = RECENCY_AS_OF_SECONDS) -> DataFrame:
    """Per campaign and week after the first visit: what the visitors it brought in are worth.

    A visitor belongs to the campaign of their first visit. A week counts only those visitors
    for whom it is over by ``end_seconds``, so young visitors don't lower its value.
    """
    visits = channel_visits(sessions, (*CHANNEL_FIELDS, "trafficSource.campaign")).checkpoint()
    visitors = (
        visits.groupBy("fullVisitorId")
        .agg(F.min(F.struct("visitStartTime", "visitId", "campaign")).alias("first"))
        .select("fullVisitorId", F.col("first.visitStartTime").alias("since"), "first.campaign")
        .withColumn("over", F.least(F.floor((F.lit(end_seconds) - F.col("since")) / WEEK_SECONDS), F.lit(weeks)).cast("int"))
        .where(F.col("over") > 0)
    )
    nobody = F.lit(0).cast("long")
    sizes = (
        visitors.groupBy("campaign", "over")
        .agg(F.count(F.lit(1)).alias("visitors"))
        .select("campaign", F.explode(F.sequence(F.lit(0), F.col("over") - 1)).alias("week"), "visitors")
        .select("campaign", "week", "visitors", nobody.alias("buyers"), nobody.alias("revenue"))
    )
    week = F.floor((F.col("visitStartTime") - F.col("since")) / WEEK_SECONDS).cast("int")
    spent = (
        hit_orders(visits)
        .join(visitors, "fullVisitorId")
        .withColumn("week", week)
        .where(F.col("week") < F.col("over"))
        .groupBy("campaign", "week", "fullVisitorId")
        .agg(F.sum("revenue").alias("revenue"))
        .select("campaign", "week", nobody.alias("visitors"), F.lit(1).cast("long").alias("buyers"), "revenue")
    )
    totals = sizes.unionByName(spent).groupBy("campaign", "week")
    return totals.agg(*[F.sum(c).alias(c) for c in ("visitors", "buyers", "revenue")]).withColumn(
        "revenue_per_visitor", F.col("revenue") / F.col("visitors")
    )


def campaign_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = {"hitNumber": None, "transaction": ["transactionId", "transactionRevenue"]}
    schema = visit_schema({"trafficSource": ["source", "medium", "campaign"], "hits": hits})
    return campaign_value(Sources(spark, data_dir).sessions(schema))
