"""Traffic reports: dedupe, shards, lateness, hours, exceptions, crawlers, sessions, cohorts.

Per-visitor logic must survive a visitor that holds a large share of all rows (the shop's
crawler holds about a tenth). Reports aggregate to (visitor, day) or (visitor, week) rows
before anything keyed by visitor alone, and the resessionizer scans each visitor's timeline
in ten-minute chunks with a carry between chunks instead of one window over the whole visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import (
    local_date_from_seconds,
    local_hour_from_seconds,
    utc_date_from_seconds,
    week_start,
)
from visitflow.operators.dedupe import dedupe_report, dedupe_visits, hit_count
from visitflow.operators.visits import (
    CART_ACTION,
    INTERACTION_ACTIONS,
    count_hits,
    is_event_hit,
    unique_visits,
    visit_schema,
)
from visitflow.operators.timeline import CHUNK_SECONDS, running
from visitflow.sources.tables import Sources, read_shards
from visitflow.sources.workspace import Workspace


def session_dedupe(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Drop re-exported visit copies, keeping each visit's copy from its earliest shard.

    Writes the kept rows, every column unchanged, to ``sessions_unique``; returns one row per
    visit with its kept copy's keys, hit count and number of copies.
    """
    ws = workspace or Workspace.for_run(spark, "session_dedupe")
    sessions = Sources(spark, data_dir).sessions()
    kept = dedupe_visits(sessions).drop("hit_count")
    ws.replace("sessions_unique", kept)
    return dedupe_report(sessions)


def hourly_traffic(sessions: DataFrame) -> DataFrame:
    """Visits and hits by the shop's local (UTC-7) hour of day and device category."""
    visits = unique_visits(sessions, {}, keep=["device.deviceCategory"])
    return (
        visits.groupBy(
            local_hour_from_seconds("visitStartTime").alias("local_hour"),
            F.col("deviceCategory").alias("device_category"),
        )
        .agg(F.count(F.lit(1)).alias("visits"), F.sum("hit_count").cast("bigint").alias("hits"))
        .withColumn("avg_hits", F.col("hits") / F.col("visits"))
    )


def hourly_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_traffic(Sources(spark, data_dir).sessions(visit_schema({"device": ["deviceCategory"]})))


def exception_rate(sessions: DataFrame) -> DataFrame:
    """Per UTC day and browser with hits: hits, exception hits and their share."""
    visits = unique_visits(
        sessions,
        {"exceptions": count_hits(lambda h: F.coalesce(h["type"] == "EXCEPTION", F.lit(False)))},
        keep=["device.browser"],
    )
    return (
        visits.groupBy(utc_date_from_seconds("visitStartTime").alias("day"), "browser")
        .agg(F.sum("hit_count").cast("bigint").alias("hits"), F.sum("exceptions").cast("bigint").alias("exceptions"))
        .where(F.col("hits") > 0)
        .withColumn("rate", F.col("exceptions") / F.col("hits"))
    )


def exception_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return exception_rate(Sources(spark, data_dir).sessions(visit_schema({"device": ["browser"]})))


def _shard_day(date_col: str = "date"):
    return F.to_date(F.col(date_col), "yyyyMMdd")


def late_arrivals(sessions: DataFrame) -> DataFrame:
    """Per export shard: rows, late rows, the largest lateness, re-exported rows and repeats.

    Lateness is the shard day minus the visit's day in the shop's UTC-7 zone. Rows are first
    counted per (shard, visit) with a map-side partial aggregate, so even a visit exported a
    huge number of times reaches the window as at most one row per shard; the window over a
    visit's shards then finds its first shard.
    """
    rows = sessions.select(
        "fullVisitorId",
        "visitId",
        "date",
        F.datediff(_shard_day(), local_date_from_seconds("visitStartTime")).alias("lateness"),
    )
    per_visit = rows.groupBy("date", "fullVisitorId", "visitId").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lateness") > 0).alias("late"),
        F.max("lateness").alias("max_late"),
    )
    first = per_visit.withColumn("first_date", F.min("date").over(Window.partitionBy("fullVisitorId", "visitId")))
    return first.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.sum("late").cast("bigint").alias("late_rows"),
        F.greatest(F.coalesce(F.max("max_late"), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
        F.sum(F.when(F.col("date") > F.col("first_date"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(
            "reexported_rows"
        ),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeats"),
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(
        schemas.narrow(schemas.SESSIONS, ["fullVisitorId", "visitId", "visitStartTime", "date"])
    )
    return late_arrivals(sessions)


def shard_summary(sessions: DataFrame) -> DataFrame:
    """Per shard: rows, distinct visitors, hits and rows later than their visit's local day."""
    return sessions.groupBy("date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("fullVisitorId").alias("visitors"),
        F.sum(hit_count()).cast("bigint").alias("hits"),
        F.count_if(_shard_day() > local_date_from_seconds("visitStartTime")).alias("late_sessions"),
    )


def shard_range_report(
    spark: SparkSession, data_dir: str, first_day: str = "20260801", last_day: str = "20260807"
) -> DataFrame:
    """Summary of the shards from ``first_day`` to ``last_day`` ('YYYYMMDD', inclusive)."""
    path = Sources(spark, data_dir).path("ga_sessions")
    schema = schemas.narrow(schemas.SESSIONS, {"fullVisitorId": None, "visitStartTime": None, "date": None, "hits": ["type"]})
    return shard_summary(read_shards(spark, path, first_day, last_day, schema))



def crawler_visitors(sessions: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Visitors holding at least ``min_share`` of all visits, with their daily peak and carts.

    Visits are first counted per (visitor, day), so even a visitor with a third of all rows
    reaches the per-visitor step as at most one row per day.
    """
    visits = unique_visits(
        sessions,
        {"cart_hits": count_hits(lambda h: is_event_hit(h, CART_ACTION))},
        keep=["device.browser"],
    ).select(
        "fullVisitorId", utc_date_from_seconds("visitStartTime").alias("day"), "browser", "cart_hits"
    ).checkpoint()
    total = visits.count()
    daily = visits.groupBy("fullVisitorId", "day").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("cart_hits").alias("cart_hits")
    )
    per_visitor = daily.groupBy("fullVisitorId").agg(
        F.sum("visits").cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("active_days"),
        F.max("visits").cast("bigint").alias("max_daily_visits"),
        F.sum("cart_hits").cast("bigint").alias("cart_hits"),
    ).where(F.col("visits") >= F.lit(min_share * total))
    browsers = (
        visits.where(F.col("browser").isNotNull())
        .select("fullVisitorId", "browser")
        .distinct()
        .groupBy("fullVisitorId")
        .agg(F.count(F.lit(1)).alias("browsers"))
    )
    return per_visitor.join(browsers, "fullVisitorId", "left").select(
        F.col("fullVisitorId").alias("user_id"),
        "visits",
        (F.col("visits") / F.lit(total)).alias("share"),
        "active_days",
        "max_daily_visits",
        "cart_hits",
        F.coalesce("browsers", F.lit(0)).cast("bigint").alias("browsers"),
    )


def crawler_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(
        visit_schema({"device": ["browser"], "hits": {"eventInfo": ["eventAction"]}})
    )
    return crawler_visitors(sessions, min_share=0.05)


def resessionize(sessions: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Merge each visitor's visits into sessions split by more than ``gap_seconds`` of quiet.

    A visit starts a new session when it is the visitor's first, or starts more than the gap
    after the latest end among the visitor's earlier visits (ordered by start, then visitId).
    """
    last_time = F.array_max(F.transform("hits", lambda h: h["time"]))
    visits = unique_visits(sessions, {"last_ms": last_time}).select(
        "fullVisitorId",
        "visitId",
        "visitStartTime",
        "hit_count",
        (F.col("visitStartTime") + F.coalesce(F.floor(F.col("last_ms") / 1000), F.lit(0))).alias("visit_end"),
        F.floor(F.col("visitStartTime") / CHUNK_SECONDS).alias("chunk"),
    ).checkpoint()
    order = ["visitStartTime", "visitId"]
    with_prev = running(visits, ["fullVisitorId"], order, "visit_end", "max", "prev_end")
    starts = with_prev.withColumn(
        "starts",
        F.when(
            F.col("prev_end").isNull() | (F.col("visitStartTime") > F.col("prev_end") + F.lit(gap_seconds)), 1
        ).otherwise(0),
    ).checkpoint()
    numbered = running(starts, ["fullVisitorId"], order, "starts", "sum", "before")
    numbered = numbered.withColumn(
        "session_number", (F.coalesce("before", F.lit(0)) + F.col("starts")).cast("int")
    )
    return numbered.groupBy(F.col("fullVisitorId").alias("user_id"), "session_number").agg(
        F.timestamp_seconds(F.min("visitStartTime")).alias("session_start"),
        F.count(F.lit(1)).alias("visits"),
        F.sum("hit_count").cast("bigint").alias("hits"),
    )


def resessionize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return resessionize(Sources(spark, data_dir).sessions(visit_schema({"hits": {"time": None}})))


def weekly_retention(sessions: DataFrame) -> DataFrame:
    """Of the visitors first seen in a week, how many visit in each later week."""
    visits = unique_visits(sessions, {})
    weeks = visits.select(
        "fullVisitorId", week_start(utc_date_from_seconds("visitStartTime")).alias("week")
    ).distinct()
    cohorts = weeks.groupBy("fullVisitorId").agg(F.min("week").alias("cohort"))
    tagged = weeks.join(cohorts, "fullVisitorId")
    active = tagged.groupBy(
        "cohort", (F.datediff("week", "cohort") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "week_offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def weekly_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_retention(Sources(spark, data_dir).sessions(visit_schema()))


def first_interest(sessions: DataFrame, before: int | None = None, no_time: int | None = None) -> DataFrame:
    """(fullVisitorId, item_sku, first_us, cart_us) of every visitor and SKU with an interaction.

    ``first_us`` is the time of the first interaction, ``cart_us`` that of the first cart at or
    after it (null without one), in microseconds. Only hits ``before`` that epoch second count, if
    given. ``no_time`` stands for a null hit time; without it such hits are left out.
    """
    hit_rows = unique_visits(
        sessions,
        {
            "h": F.filter(
                "hits",
                lambda h: (h["type"] == "EVENT")
                & h["eventInfo"]["eventAction"].isin(*INTERACTION_ACTIONS, CART_ACTION),
            )
        },
    ).select("fullVisitorId", "visitStartTime", F.explode("h").alias("h"))
    hit_time = F.coalesce("h.time", F.lit(no_time).cast("long"))
    products = hit_rows.select(
        "fullVisitorId",
        (F.col("visitStartTime") * 1_000_000 + hit_time * 1000).alias("t_us"),
        (F.col("h.eventInfo.eventAction") == CART_ACTION).alias("is_cart"),
        F.explode("h.product.productSKU").alias("item_sku"),
    ).where(F.col("item_sku").isNotNull() & F.col("t_us").isNotNull())
    if before is not None:
        products = products.where(F.col("t_us") < before * 1_000_000)
    # A cart is at or after the first interaction exactly when some interaction comes at or
    # before it. A running maximum of "is an interaction" along each (visitor, SKU) timeline,
    # interactions ordered before carts at equal times, marks those carts; one grouped pass
    # then takes both minimums. No join pairs carts with interactions, and the chunked
    # running aggregate never gathers a hot visitor's rows in one task.
    timeline = products.select(
        "fullVisitorId",
        "item_sku",
        "t_us",
        F.col("is_cart").cast("int").alias("kind"),
        (~F.col("is_cart")).cast("int").alias("is_interaction"),
        F.floor(F.col("t_us") / F.lit(CHUNK_SECONDS * 1_000_000)).alias("chunk"),
    ).checkpoint()
    marked = running(
        timeline, ["fullVisitorId", "item_sku"], ["t_us", "kind"], "is_interaction", "max", "seen",
        include_current=True,
    )
    per_pair = marked.groupBy("fullVisitorId", "item_sku").agg(
        F.min(F.when(F.col("kind") == 0, F.col("t_us"))).alias("first_us"),
        F.min(F.when((F.col("kind") == 1) & (F.col("seen") == 1), F.col("t_us"))).alias("cart_us"),
    )
    return per_pair.where("first_us is not null")


def time_to_cart(sessions: DataFrame) -> DataFrame:
    """Per (visitor, SKU): first interaction, first cart at or after it, and the seconds between."""
    return first_interest(sessions).where("cart_us is not null").select(
        F.col("fullVisitorId").alias("user_id"),
        "item_sku",
        F.timestamp_micros("first_us").alias("first_interaction"),
        F.timestamp_micros("cart_us").alias("first_cart"),
        ((F.col("cart_us") - F.col("first_us")) / F.lit(1_000_000)).alias("seconds"),
    )


INTEREST_VISITS = visit_schema({"hits": {"time": None, "eventInfo": ["eventAction"], "product": ["productSKU"]}})


def time_to_cart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_cart(Sources(spark, data_dir).sessions(INTEREST_VISITS))
