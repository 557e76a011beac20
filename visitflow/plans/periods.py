"""SKU conversion in any period, answered from stored daily summaries.

A summary holds two theta sketches for each day and SKU: of the visitors who interacted with it and
of those who carted it. Sketches of several days unite without counting anyone twice, and the
intersection of both unions holds the visitors who did both, on whatever days. So a question about a
further period reads a few rows per SKU and day, and no visits.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions import utc_date
from visitflow.operators.visits import CART_ACTION, INTERACTION_ACTIONS
from visitflow.plans.conversion import unique_events
from visitflow.sources.workspace import Workspace

# 2 ** 15 hashes a sketch: counts up to that are exact, larger ones have a standard error of 0.6%.
SKETCH_BITS = 15
SUMMARIES = "sku_daily_visitors"
THIRD_QUARTER_2026 = [
    (date(2026, 7, 1), date(2026, 7, 31)),
    (date(2026, 8, 1), date(2026, 8, 31)),
    (date(2026, 9, 1), date(2026, 9, 30)),
    (date(2026, 7, 1), date(2026, 9, 30)),
]


def daily_summaries(events: DataFrame) -> DataFrame:
    """(day, item_sku, interacted, carted): sketches of the visitors of each UTC day and SKU."""
    did = {"interacted": F.col("event_action").isin(*INTERACTION_ACTIONS), "carted": F.col("event_action") == CART_ACTION}
    rows = events.where(F.col("item_sku").isNotNull() & (did["interacted"] | did["carted"]))
    # One row for each visitor first: a sketch then sees nobody twice, however active.
    visitors = rows.groupBy(utc_date("event_timestamp_utc").alias("day"), "item_sku", "visitor_id").agg(
        *[F.max(flag).alias(name) for name, flag in did.items()]
    )
    return visitors.groupBy("day", "item_sku").agg(
        *[F.theta_sketch_agg(F.when(F.col(name), F.col("visitor_id")), SKETCH_BITS).alias(name) for name in did]
    )


def store_summaries(summaries: DataFrame, work: Workspace) -> DataFrame:
    """Store the summaries by day, replacing exactly the days they hold; return the whole table."""
    writer = summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(work.path(SUMMARIES))
    schema = "item_sku string, interacted binary, carted binary, day date"
    return work.spark.read.schema(schema).parquet(work.path(SUMMARIES))


def conversion_in_periods(summaries: DataFrame, periods: list[tuple[date, date]]) -> DataFrame:
    """Per period and SKU: about how many visitors interacted with it, and how many of them carted it.

    ``periods`` lists first and last days, both included; they may overlap.
    """
    asked = summaries.sparkSession.createDataFrame(sorted(set(periods)), "first_day date, last_day date")
    days = asked.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    united = summaries.join(F.broadcast(days), "day").groupBy("first_day", "last_day", "item_sku")
    united = united.agg(*[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in ("interacted", "carted")])
    both = F.theta_intersection("interacted", "carted")
    counts = united.select(
        *["first_day", "last_day", "item_sku"],
        F.theta_sketch_estimate("interacted").cast("double").alias("users"),
        F.theta_sketch_estimate(both).cast("double").alias("buyers"),
    )
    return counts.where("users > 0").withColumn("rate", F.col("buyers") / F.col("users"))


def sku_conversion_periods_report(
    spark: SparkSession,
    data_dir: str,
    periods: list[tuple[date, date]] | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Summarise the folder's visits by day, then answer ``periods`` from the stored summaries."""
    work = workspace or Workspace.for_run(spark, "sku_conversion_periods")
    summaries = store_summaries(daily_summaries(unique_events(spark, data_dir)), work)
    return conversion_in_periods(summaries, periods or THIRD_QUARTER_2026)
