"""How long interested visitors take to cart a product: Kaplan-Meier curves.

Visitors who have not carted yet still count for as long as they were watched. So products that were
first seen last week compare fairly with those known for months.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.functions.times import SECONDS_PER_DAY
from visitflow.plans.traffic import INTEREST_VISITS, first_interest
from visitflow.sources.tables import Sources

END_OF_THIRD_QUARTER_2026 = datetime(2026, 10, 1, tzinfo=timezone.utc)


def days_to_cart(sessions: DataFrame, end: datetime) -> DataFrame:
    """(item_sku, day, at_risk, carted, carted_share): the share of visitors that cart within so many days.

    Day 0 starts with a visitor's first interaction and lasts 24 hours. ``at_risk`` counts visitors
    who had not carted the SKU before the day and were watched to its end, ``carted`` those of them
    who carted on it. ``carted_share`` is the Kaplan-Meier estimate up to and with the day. Hits from
    ``end`` on don't count, and a hit without a time counts as the visit's start.
    """
    last = int(end.timestamp())
    pairs = first_interest(sessions, before=last, no_time=0)
    day = SECONDS_PER_DAY * 1_000_000
    watched = F.floor((F.lit(last * 1_000_000) - F.col("first_us")) / day)
    carted = F.floor((F.col("cart_us") - F.col("first_us")) / day)
    # A visitor is at risk on days 0 to days - 1, and carts on the last of them or not at all.
    pairs = pairs.select(
        "item_sku",
        F.least(watched, carted + 1).alias("days"),
        F.coalesce(carted < watched, F.lit(False)).cast("long").alias("carts"),
    )
    left = pairs.where("days > 0").groupBy("item_sku", (F.col("days") - 1).cast("int").alias("day"))
    left = left.agg(F.count("*").alias("leave"), F.sum("carts").alias("carted"))
    every = left.groupBy("item_sku").agg(F.max("day").alias("last"))
    every = every.select("item_sku", F.explode(F.sequence(F.lit(0), "last")).alias("day"))
    # From here on there is a row for each SKU and day, whatever the number of visitors.
    rows = every.join(left, ["item_sku", "day"], "left").na.fill(0, ["leave", "carted"])
    onward = Window.partitionBy("item_sku").orderBy(F.desc("day"))
    rows = rows.withColumn("at_risk", F.sum("leave").over(onward))
    so_far = Window.partitionBy("item_sku").orderBy("day")
    stay = F.product(1 - F.col("carted") / F.col("at_risk")).over(so_far)
    return rows.select("item_sku", "day", "at_risk", "carted", (1 - stay).alias("carted_share"))


def days_to_cart_report(
    spark: SparkSession, data_dir: str, end: datetime = END_OF_THIRD_QUARTER_2026
) -> DataFrame:
    return days_to_cart(Sources(spark, data_dir).sessions(INTEREST_VISITS), end)
