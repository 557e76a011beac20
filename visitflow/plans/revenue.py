"""Order revenue reports: daily revenue, customer value, attribution, reconciliation.

An *order* is a distinct transaction id of a TRANSACTION hit; it belongs to the visit holding
it (earliest start, then smaller visit id) and carries that hit's revenue (null as 0).

Attribution looks back 30 days from each order over the visitor's visits. Instead of pairing
every order with every visit of its visitor, each order becomes probe rows on the visitor's
timeline, and running aggregates (see ``timeline``) answer "first visit at or after the
window start", "latest non-direct visit up to the order" and "visits per channel inside the
window". The work per order is bounded by the visitor's channel count, not its visit count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions import utc_date_from_seconds
from visitflow.operators import orders as order_ops
from visitflow.operators.timeline import CHUNK_SECONDS, running
from visitflow.operators.visits import (
    cart_revenue,
    has_hit,
    is_event_hit,
    unique_visits,
    visit_schema,
)
from visitflow.sources.tables import Sources

LOOKBACK_SECONDS = 30 * 86_400
DIRECT_SOURCE = "(direct)"


def _order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir).sessions(
        visit_schema(
            {
                "trafficSource": ["source", "medium"],
                "hits": {"hitNumber": None, "transaction": ["transactionId", "transactionRevenue"]},
            }
        )
    )


CHANNEL_FIELDS = ("trafficSource.source", "trafficSource.medium")


def channel_visits(sessions: DataFrame, keep: tuple[str, ...] = CHANNEL_FIELDS) -> DataFrame:
    """Visits counted once with their transaction hits and the ``keep`` fields, the channel at least."""
    tx = F.transform(
        F.filter(
            "hits",
            lambda h: F.coalesce(h["type"] == "TRANSACTION", F.lit(False)) & h["transaction"]["transactionId"].isNotNull(),
        ),
        lambda h: F.struct(
            h["transaction"]["transactionId"].alias("id"),
            h["hitNumber"].alias("n"),
            F.coalesce(h["transaction"]["transactionRevenue"], F.lit(0).cast("bigint")).alias("revenue"),
        ),
    )
    return unique_visits(sessions, {"tx": tx}, keep=list(keep))


def hit_orders(visits: DataFrame) -> DataFrame:
    """One row per transaction id: its visit (earliest start, then smaller id), revenue, channel."""
    per_hit = visits.select(
        "fullVisitorId", "visitId", "visitStartTime", "source", "medium", F.explode("tx").alias("t")
    )
    pick = F.min(
        F.struct(
            F.col("visitStartTime").alias("vst"),
            F.col("visitId").alias("visit_id"),
            F.col("t.n").alias("n"),
            F.col("t.revenue").alias("revenue"),
            F.col("fullVisitorId").alias("visitor"),
            F.col("source").alias("source"),
            F.col("medium").alias("medium"),
        )
    )
    return per_hit.groupBy(F.col("t.id").alias("transaction_id")).agg(pick.alias("o")).select(
        "transaction_id",
        F.col("o.visitor").alias("fullVisitorId"),
        F.col("o.visit_id").alias("visitId"),
        F.col("o.vst").alias("visitStartTime"),
        F.col("o.revenue").alias("revenue"),
        F.col("o.source").alias("source"),
        F.col("o.medium").alias("medium"),
    )


def daily_revenue_by_channel(sessions: DataFrame) -> DataFrame:
    """Per UTC day of the order's visit and its channel: orders and revenue."""
    orders = hit_orders(channel_visits(sessions))
    return orders.groupBy(
        utc_date_from_seconds("visitStartTime").alias("day"), "source", "medium"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("bigint").alias("revenue"))


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_revenue_by_channel(_order_sessions(spark, data_dir))


# Recency is measured to the first moment after the reported quarter.
RECENCY_AS_OF_SECONDS = 1_790_812_800  # 2026-10-01 00:00:00 UTC


def customer_value(sessions: DataFrame, as_of_seconds: int = RECENCY_AS_OF_SECONDS) -> DataFrame:
    """Per buying visitor: orders, revenue, first and last order time, whole days since last."""
    orders = hit_orders(channel_visits(sessions))
    per = orders.groupBy(F.col("fullVisitorId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.min("visitStartTime").alias("first_s"),
        F.max("visitStartTime").alias("last_s"),
    )
    return per.select(
        "user_id",
        "orders",
        "revenue",
        F.timestamp_seconds("first_s").alias("first_order"),
        F.timestamp_seconds("last_s").alias("last_order"),
        F.floor((F.lit(as_of_seconds) - F.col("last_s")) / 86_400).cast("int").alias("recency_days"),
    )


def customer_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_value(_order_sessions(spark, data_dir))


def _visits_and_orders(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visits with their channel and the orders, each checkpointed once.

    The attribution plans read both several times; the checkpoint (in the shared
    ``spark.checkpoint.dir``) keeps the dedupe shuffle from running once per use and cuts
    the lineage that would otherwise be recomputed after a lost executor.
    """
    visits = channel_visits(sessions).checkpoint()
    return visits, hit_orders(visits).checkpoint()


def _touch_payload() -> F.Column:
    return F.struct(
        F.col("visitStartTime").alias("vst"),
        F.col("visitId").alias("visit_id"),
        F.col("source").alias("source"),
        F.col("medium").alias("medium"),
    )


def _buyer_visits(visits: DataFrame, orders: DataFrame) -> DataFrame:
    buyers = orders.select("fullVisitorId").distinct()
    return visits.join(buyers, "fullVisitorId", "left_semi").select(
        "fullVisitorId", "visitId", "visitStartTime", "source", "medium"
    )


def _credit(orders: DataFrame, source: str, medium: str) -> DataFrame:
    return orders.groupBy(F.col(source).alias("source"), F.col(medium).alias("medium")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("bigint").alias("revenue")
    )


def first_touch(sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Credit each order to the channel of the visitor's first visit in the lookback window."""
    visits, orders = _visits_and_orders(sessions)
    touches = _buyer_visits(visits, orders).select(
        "fullVisitorId",
        F.col("visitStartTime").alias("t"),
        F.lit(1).alias("kind"),
        F.col("visitId").alias("tie"),
        _touch_payload().alias("payload"),
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("bigint").alias("revenue"),
    )
    probes = orders.select(
        "fullVisitorId",
        (F.col("visitStartTime") - F.lit(lookback_seconds)).alias("t"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("tie"),
        F.lit(None).cast(touches.schema["payload"].dataType).alias("payload"),
        "transaction_id",
        "revenue",
    )
    timeline = touches.unionByName(probes).withColumn("chunk", F.floor(F.col("t") / CHUNK_SECONDS))
    # The earliest visit at or after each window start: a running minimum over later rows.
    found = running(
        timeline, ["fullVisitorId"], ["t", "kind", "tie"], "payload", "min", "first",
        include_current=True, reverse=True,
    ).where(F.col("kind") == 0)
    return _credit(found, "first.source", "first.medium")


def first_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_touch(_order_sessions(spark, data_dir))


def last_touch(sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Credit each order to the visitor's last non-direct visit in the window, else its own visit."""
    visits, orders = _visits_and_orders(sessions)
    touches = (
        _buyer_visits(visits, orders)
        .where(~F.coalesce(F.col("source") == DIRECT_SOURCE, F.lit(False)))
        .select(
            "fullVisitorId",
            F.col("visitStartTime").alias("t"),
            F.col("visitId").alias("tie"),
            F.lit(0).alias("kind"),
            _touch_payload().alias("payload"),
            F.lit(None).cast("string").alias("transaction_id"),
            F.lit(None).cast("bigint").alias("revenue"),
            F.lit(None).cast("string").alias("own_source"),
            F.lit(None).cast("string").alias("own_medium"),
        )
    )
    probes = orders.select(
        "fullVisitorId",
        F.col("visitStartTime").alias("t"),
        F.col("visitId").alias("tie"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(touches.schema["payload"].dataType).alias("payload"),
        "transaction_id",
        "revenue",
        F.col("source").alias("own_source"),
        F.col("medium").alias("own_medium"),
    )
    timeline = touches.unionByName(probes).withColumn("chunk", F.floor(F.col("t") / CHUNK_SECONDS))
    found = running(
        timeline, ["fullVisitorId"], ["t", "tie", "kind"], "payload", "max", "last", include_current=True
    ).where(F.col("kind") == 1)
    in_window = F.col("last").isNotNull() & (F.col("last.vst") >= F.col("t") - F.lit(lookback_seconds))
    credited = found.select(
        F.when(in_window, F.col("last.source")).otherwise(F.col("own_source")).alias("source"),
        F.when(in_window, F.col("last.medium")).otherwise(F.col("own_medium")).alias("medium"),
        "revenue",
    )
    return _credit(credited, "source", "medium")


def last_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_touch(_order_sessions(spark, data_dir))


def linear_touch(sessions: DataFrame, lookback_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Split each order evenly over the channels of the visitor's visits in the window.

    Per (visitor, channel) timeline, a running visit count at the window start and at the
    order gives that channel's touches; probes are made only for channels the visitor used.
    """
    visits, orders = _visits_and_orders(sessions)
    chan = F.to_json(F.struct("source", "medium"))
    buyer_visits = _buyer_visits(visits, orders).withColumn("channel", chan)
    channels = buyer_visits.select("fullVisitorId", "channel", "source", "medium").distinct()
    touches = buyer_visits.select(
        "fullVisitorId", "channel",
        F.col("visitStartTime").alias("t"), F.col("visitId").alias("tie"), F.lit(1).alias("kind"),
        F.lit(1).alias("one"),
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("string").alias("edge"),
    )
    per_channel = orders.select(
        "fullVisitorId", "transaction_id", "visitStartTime", "visitId"
    ).join(channels.select("fullVisitorId", "channel"), "fullVisitorId")
    starts = per_channel.select(
        "fullVisitorId", "channel",
        (F.col("visitStartTime") - F.lit(lookback_seconds)).alias("t"), F.lit(None).cast("bigint").alias("tie"),
        F.lit(0).alias("kind"), F.lit(0).alias("one"), "transaction_id", F.lit("start").alias("edge"),
    )
    ends = per_channel.select(
        "fullVisitorId", "channel",
        F.col("visitStartTime").alias("t"), F.col("visitId").alias("tie"),
        F.lit(2).alias("kind"), F.lit(0).alias("one"), "transaction_id", F.lit("end").alias("edge"),
    )
    timeline = touches.unionByName(starts).unionByName(ends).withColumn("chunk", F.floor(F.col("t") / CHUNK_SECONDS))
    counted = running(
        timeline, ["fullVisitorId", "channel"], ["t", "tie", "kind"], "one", "sum", "seen", include_current=True
    ).where(F.col("edge").isNotNull())
    per_order_channel = counted.groupBy("transaction_id", "fullVisitorId", "channel").agg(
        (
            F.sum(F.when(F.col("edge") == "end", F.coalesce("seen", F.lit(0))).otherwise(F.lit(0)))
            - F.sum(F.when(F.col("edge") == "start", F.coalesce("seen", F.lit(0))).otherwise(F.lit(0)))
        ).alias("touches")
    ).where(F.col("touches") > 0)
    totals = per_order_channel.groupBy("transaction_id").agg(F.sum("touches").alias("n"))
    shares = (
        per_order_channel.join(totals, "transaction_id")
        .join(orders.select("transaction_id", "revenue"), "transaction_id")
        .join(channels, ["fullVisitorId", "channel"])
        .groupBy("source", "medium", "n")
        .agg(
            F.sum("touches").alias("touches"),
            F.sum(F.col("touches").cast("decimal(20,0)") * F.col("revenue")).alias("revenue"),
        )
    )
    # Whole numbers are summed for each number of touches, and divided by it only then.
    return shares.groupBy("source", "medium").agg(
        F.sum(F.col("touches") / F.col("n")).alias("orders"),
        F.sum(F.col("revenue").cast("double") / F.col("n")).alias("revenue"),
    )


def linear_touch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_touch(_order_sessions(spark, data_dir))


def revenue_reconciliation(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Daily cart revenue on the event side against the order side's orders table."""
    visits = unique_visits(sessions, {"has_event": has_hit(lambda h: is_event_hit(h)), "revenue": cart_revenue()})
    event_side = (
        visits.where("has_event")
        .groupBy(utc_date_from_seconds("visitStartTime").alias("day"))
        .agg(F.sum("revenue").alias("event_revenue"))
    )
    order_side = (
        order_ops.build_orders(transactions)
        .where(F.col("order_date").isNotNull())
        .groupBy(F.col("order_date").alias("day"))
        .agg(F.sum("revenue_sum").alias("order_revenue"))
    )
    joined = event_side.join(order_side, "day", "full")
    return joined.select(
        "day",
        F.coalesce("event_revenue", F.lit(0)).cast("bigint").alias("event_revenue"),
        F.coalesce("order_revenue", F.lit(0)).cast("bigint").alias("order_revenue"),
    ).withColumn("diff", F.col("event_revenue") - F.col("order_revenue"))


def revenue_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    schema = visit_schema({"hits": {"eventInfo": ["eventAction"], "product": ["productPrice"]}})
    return revenue_reconciliation(src.sessions(schema), src.transactions())


def order_side_coverage(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per UTC day: visits with an event hit, how many reached the export, and the share."""
    visits = unique_visits(
        sessions, {"eligible": F.coalesce(F.exists("hits", lambda h: h["type"] == "EVENT"), F.lit(False))}
    ).where("eligible")
    exported = transactions.select(
        F.col("visitor_id").alias("fullVisitorId"), order_ops.parse_number("visit_id").alias("visitId")
    ).where(F.col("visitId").isNotNull()).distinct().withColumn("covered", F.lit(True))
    tagged = visits.join(exported, ["fullVisitorId", "visitId"], "left")
    return (
        tagged.groupBy(utc_date_from_seconds("visitStartTime").alias("day"))
        .agg(F.count(F.lit(1)).alias("eligible"), F.count("covered").alias("covered"))
        .withColumn("coverage", F.col("covered") / F.col("eligible"))
    )


def order_side_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    return order_side_coverage(src.sessions(visit_schema()), src.transactions())


QUANTILES = (0.5, 0.9, 0.99)


def revenue_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order revenue per channel.

    Uses Spark's mergeable quantile sketch, so each task keeps a bounded summary per channel;
    the rank error is at most 1/accuracy of the channel's orders.
    """
    orders = hit_orders(channel_visits(sessions))
    qs = orders.groupBy("source", "medium").agg(
        F.percentile_approx("revenue", list(QUANTILES), accuracy).alias("v")
    )
    return qs.select(
        "source",
        "medium",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("revenue"))).alias("z"),
    ).select("source", "medium", F.col("z.q").alias("q"), F.col("z.revenue").cast("bigint").alias("revenue"))


def revenue_quantiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_quantiles(_order_sessions(spark, data_dir))



def channel_path_lengths(sessions: DataFrame) -> DataFrame:
    """Per first channel: how many visits came before visitors' first orders, and how often.

    A visitor's first order lies in the first visit with a transaction hit that has an id.
    """
    ordered = has_hit(
        lambda h: F.coalesce((h["type"] == "TRANSACTION") & h["transaction"]["transactionId"].isNotNull(), F.lit(False))
    )
    place = F.struct("visitStartTime", "visitId")
    visits = unique_visits(sessions, {"ordered": ordered}, ["trafficSource.source", "trafficSource.medium"])
    visits = visits.select("fullVisitorId", "ordered", "source", "medium", place.alias("place"))
    buyers = (
        visits.groupBy(F.col("fullVisitorId").alias("buyer"))
        .agg(
            F.min(F.when(F.col("ordered"), F.col("place"))).alias("order_place"),
            F.min_by(F.struct("source", "medium"), "place").alias("first"),
        )
        .where(F.col("order_place").isNotNull())
    )
    counted = (
        visits.join(buyers, F.col("fullVisitorId").eqNullSafe(F.col("buyer")))
        .groupBy("buyer", "first")
        .agg(F.count_if(F.col("place") < F.col("order_place")).alias("visits_before"))
    )
    rows = counted.groupBy("first.source", "first.medium", "visits_before").agg(F.count(F.lit(1)).alias("visitors"))
    total = F.sum("visitors").over(Window.partitionBy("source", "medium"))
    return rows.withColumn("share", F.col("visitors") / total)


def channel_path_lengths_report(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = visit_schema({"hits": {"transaction": ["transactionId"]}, "trafficSource": ["source", "medium"]})
    return channel_path_lengths(Sources(spark, data_dir).sessions(schema))
