"""A table of carts that no order followed, kept current while visits stream in.

Every batch stores its carts and order times in folders of its own, then works out again only the
days whose carts it may have changed. Results therefore depend on the rows alone, not on their
order, on repeats or on restarts, and a late order withdraws its reminder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow import schemas
from visitflow.operators.visits import CART_ACTION, is_event_hit
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace
from visitflow.streaming.loads import finish, read_sessions_stream

REMINDER_SCHEMA = schemas.narrow(
    schemas.SESSIONS,
    {
        "fullVisitorId": None,
        "visitId": None,
        "visitStartTime": None,
        "hits": {"time": None, "type": None, "eventInfo": ["eventAction"], "product": ["productSKU"]},
    },
)
TABLE = "cart_reminders"
TABLE_SCHEMA = "user_id string, visit_id bigint, cart_time timestamp, items bigint, withdrawn boolean, day bigint"


def _hits(batch: DataFrame, wanted) -> DataFrame:
    """(user_id, visit_id, t_us, skus) of the hits that satisfy ``wanted``."""
    rows = batch.select("fullVisitorId", "visitId", "visitStartTime", F.explode(F.filter("hits", wanted)).alias("h"))
    return rows.select(
        F.col("fullVisitorId").alias("user_id"),
        F.col("visitId").alias("visit_id"),
        (F.col("visitStartTime") * 1_000_000 + F.coalesce("h.time", F.lit(0)) * 1000).alias("t_us"),
        F.col("h.product.productSKU").alias("skus"),
    )


def batch_carts(batch: DataFrame, wait_us: int) -> DataFrame:
    """Per visit: its latest cart time, the distinct SKUs carted, and the period the time lies in.

    Visit ids are start times in seconds, so dividing the table by their day keeps all rows of a
    visit together, whatever day its copies arrive on.
    """
    carts = _hits(batch, lambda h: is_event_hit(h, CART_ACTION)).select(
        "user_id", "visit_id", "t_us", F.explode_outer("skus").alias("sku")
    )
    return (
        carts.groupBy("user_id", "visit_id")
        .agg(F.max("t_us").alias("cart_us"), F.collect_set("sku").alias("skus"))
        .withColumn("period", F.floor(F.col("cart_us") / wait_us))
        .withColumn("day", F.floor(F.col("visit_id") / 86_400))
    )


def batch_orders(batch: DataFrame, wait_us: int) -> DataFrame:
    """Per visitor and period of the waiting time's length: the first and last order time."""
    orders = _hits(batch, lambda h: F.coalesce(h["type"] == "TRANSACTION", F.lit(False)))
    return orders.groupBy("user_id", F.floor(F.col("t_us") / wait_us).alias("period")).agg(
        F.min("t_us").alias("first_us"), F.max("t_us").alias("last_us")
    )


def reminders(carts: DataFrame, orders: DataFrame, wait_us: int) -> DataFrame:
    """Every visit with a cart, and whether an order within the waiting time withdrew its reminder.

    Such an order lies in the cart's own period, not before the cart, or in the next one, not
    after the wait. The period's last or first order settles that, so a cart meets two rows at
    most, however many orders its visitor has.
    """
    visits = carts.groupBy("day", "user_id", "visit_id").agg(
        F.max("cart_us").alias("cart_us"), F.size(F.array_distinct(F.flatten(F.collect_list("skus")))).alias("items")
    )
    visits = visits.withColumn("period", F.floor(F.col("cart_us") / wait_us))
    orders = orders.groupBy("user_id", "period").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))
    same = orders.select("user_id", "period", "last_us")
    after = orders.select("user_id", (F.col("period") - 1).alias("period"), "first_us")
    met = (F.col("last_us") >= F.col("cart_us")) | (F.col("first_us") <= F.col("cart_us") + wait_us)
    return (
        visits.join(same, ["user_id", "period"], "left")
        .join(after, ["user_id", "period"], "left")
        .select(
            "day",
            "user_id",
            "visit_id",
            F.timestamp_micros("cart_us").alias("cart_time"),
            F.col("items").cast("long").alias("items"),
            F.coalesce(met, F.lit(False)).alias("withdrawn"),
        )
    )


def reminder_writer(ws: Workspace, wait_seconds: int):
    """A foreachBatch function that keeps the reminders current; replaying a batch changes nothing."""
    wait_us = wait_seconds * 1_000_000
    parts = {"carts": batch_carts, "orders": batch_orders}

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, new = batch.sparkSession, {}
        for name, build in parts.items():
            folder = f"{ws.path(name)}/batch_id={batch_id}"
            build(batch, wait_us).write.mode("overwrite").parquet(folder)
            new[name] = spark.read.parquet(folder)
        carts, orders = ws.read("carts"), ws.read("orders")
        before = F.explode(F.array(F.col("period"), F.col("period") - 1)).alias("period")
        ordered = new["orders"].select("user_id", before).distinct()
        touched = new["carts"].select("day").union(carts.join(ordered, ["user_id", "period"], "left_semi").select("day"))
        touched = ws.replace("touched_days", touched.distinct())
        (
            reminders(carts.join(touched, "day", "left_semi"), orders, wait_us)
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(ws.path(TABLE))
        )

    return write


def start_cart_reminders(
    spark: SparkSession, source: str, ws: Workspace, wait_seconds: int = 86_400, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep the table ``cart_reminders`` current as visit files arrive."""
    return (
        read_sessions_stream(spark, source, files_per_trigger, REMINDER_SCHEMA)
        .writeStream.foreachBatch(reminder_writer(ws, wait_seconds))
        .option("checkpointLocation", ws.path("_checkpoints/cart_reminders"))
        .trigger(availableNow=True)
        .start()
    )


def due_reminders(ws: Workspace) -> DataFrame:
    """Reminders that no order has withdrawn."""
    return ws.read(TABLE, TABLE_SCHEMA).where(~F.col("withdrawn")).select("user_id", "visit_id", "cart_time", "items")


def cart_reminders_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Stream every available visit file and return the reminders that are due."""
    ws = workspace or Workspace.for_run(spark, "cart_reminders")
    finish(start_cart_reminders(spark, Sources(spark, data_dir).path("ga_sessions"), ws))
    return due_reminders(ws)
