"""Streaming loads: visits and the export read as file streams, written exactly once.

Each stream keeps its progress in a checkpoint folder in the workspace, so a stopped job
restarts where it left off. File sinks are exactly-once through that checkpoint. Sinks written
with ``foreachBatch`` put each micro-batch in its own ``batch_id=N`` folder with overwrite, so
a batch replayed after a failure replaces its own output instead of adding to it.

The ``*_stream`` job functions run a stream over everything available (``availableNow``) and
return the resulting table, the way a scheduled incremental run uses them; ``start_*``
functions return the running query for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitflow import schemas
from visitflow.functions import utc_date
from visitflow.operators import orders as order_ops
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.operators.visits import CART_ACTION, INTERACTION_ACTIONS
from visitflow.plans.order_events import order_events, order_side_extract
from visitflow.sources.tables import Sources, stream_location
from visitflow.sources.workspace import Workspace

SESSIONS_STREAM_SCHEMA = schemas.narrow(schemas.SESSIONS, {**schemas.FLATTEN_FIELDS, "date": None})


def _file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int | None) -> DataFrame:
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def read_sessions_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Visits as a stream of arriving files, oldest first; ``files_per_trigger`` bounds a micro-batch if given."""
    return _file_stream(spark, path, schema or SESSIONS_STREAM_SCHEMA, files_per_trigger)


def read_transactions_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The order-side export as a stream of arriving files."""
    return _file_stream(spark, path, schemas.TRANSACTIONS, files_per_trigger)


def finish(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; raise if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def batch_writer(ws: Workspace, outputs: dict[str, Callable[[DataFrame], DataFrame]]):
    """A foreachBatch function writing each ``build(batch)`` to ``table/batch_id=N``.

    Overwriting the batch's own folder makes a replayed batch replace, not repeat, its rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for table, build in outputs.items():
            build(batch).write.mode("overwrite").parquet(f"{ws.path(table)}/batch_id={batch_id}")

    return write


def read_batches(ws: Workspace, table: str) -> DataFrame:
    """A table written by ``batch_writer``, without its batch column."""
    return ws.read(table).drop("batch_id")


def day_writer(
    ws: Workspace, table: str, day: str, build: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame]
):
    """A foreachBatch function that keeps ``table`` current, divided by its ``day`` column.

    A batch's partial rows go to a folder of their own, then only the days they touch are added
    up again and swapped in. A replayed batch overwrites both, so it changes nothing.
    """
    partials = ws.path(f"{table}_partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{partials}/batch_id={batch_id}"
        build(batch).write.mode("overwrite").parquet(own)
        spark = batch.sparkSession
        touched = spark.read.parquet(own).select(F.col(day).alias("touched")).distinct()
        rows = spark.read.parquet(partials).join(touched, F.col(day).eqNullSafe(F.col("touched")), "left_semi")
        (
            combine(rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(day)
            .parquet(ws.path(table))
        )

    return write


def _checkpoint(ws: Workspace, name: str) -> str:
    return ws.path(f"_checkpoints/{name}")


# ---------------------------------------------------------------- flatten


def flatten_with_shard(stream: DataFrame) -> DataFrame:
    """Flat event rows of arriving visits, each with the day of the shard it came in."""
    keyed = stream.withColumn("shard_date", F.to_date(F.col("date"), "yyyyMMdd"))
    return flatten_sessions(keyed, carry=("shard_date",))


def start_sessions_flatten(spark: SparkSession, source: str, ws: Workspace, table: str = "events_unnest") -> StreamingQuery:
    """Append flat event rows to ``table`` as visit files arrive (file sink, exactly once)."""
    rows = flatten_with_shard(read_sessions_stream(spark, source))
    return (
        rows.writeStream.format("parquet")
        .option("path", ws.path(table))
        .option("checkpointLocation", _checkpoint(ws, table))
        .trigger(availableNow=True)
        .start()
    )


def sessions_flatten_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Flatten every available visit file into events_unnest as a stream; return the table."""
    ws = workspace or Workspace.for_run(spark, "sessions_stream")
    finish(start_sessions_flatten(spark, Sources(spark, data_dir).path("ga_sessions"), ws))
    return ws.read("events_unnest")


# ---------------------------------------------------------------- typed export


def start_transactions_load(spark: SparkSession, source: str, ws: Workspace) -> StreamingQuery:
    """Type arriving export rows into ``transactions_typed``; failing rows, as text, to a quarantine."""
    writer = batch_writer(
        ws,
        {
            "transactions_typed": order_ops.load_transactions,
            "transactions_quarantine": order_ops.quarantine,
        },
    )
    return (
        read_transactions_stream(spark, source)
        .writeStream.foreachBatch(writer)
        .option("checkpointLocation", _checkpoint(ws, "transactions_load"))
        .trigger(availableNow=True)
        .start()
    )


def transactions_load_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Type and validate every available export file as a stream; return the typed table."""
    ws = workspace or Workspace.for_run(spark, "transactions_stream")
    finish(start_transactions_load(spark, Sources(spark, data_dir).path("transactions"), ws))
    return read_batches(ws, "transactions_typed")


# ---------------------------------------------------------------- orders


def cart_partials(batch: DataFrame) -> DataFrame:
    """Per-batch partial sums of cart revenue by (order_date, order_id, user_id)."""
    carts = batch.where(F.col("event_action") == CART_ACTION).select(
        utc_date(order_ops.parse_zoned_timestamp("event_timestamp_utc")).alias("order_date"),
        order_ops.parse_number("visit_id").alias("order_id"),
        F.col("visitor_id").alias("user_id"),
        order_ops.parse_number("transaction_revenue_currency").alias("revenue"),
    )
    return carts.groupBy("order_date", "order_id", "user_id").agg(
        F.sum("revenue").alias("revenue_sum"), F.count("revenue").alias("priced")
    )


def orders_from_partials(partials: DataFrame) -> DataFrame:
    """The orders table from cart partials: sums added up, null when no row had a price."""
    return partials.groupBy("order_date", "order_id", "user_id").agg(
        F.when(F.sum("priced") > 0, F.sum("revenue_sum")).cast("bigint").alias("revenue_sum")
    )


def start_cart_revenue(spark: SparkSession, source: str, ws: Workspace) -> StreamingQuery:
    """Keep the ``orders`` table current as export files arrive."""
    return (
        read_transactions_stream(spark, source)
        .writeStream.foreachBatch(day_writer(ws, "orders", "order_date", cart_partials, orders_from_partials))
        .option("checkpointLocation", _checkpoint(ws, "cart_revenue"))
        .trigger(availableNow=True)
        .start()
    )


def cart_revenue_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The orders table kept current from the streamed export."""
    ws = workspace or Workspace.for_run(spark, "cart_revenue_stream")
    finish(start_cart_revenue(spark, Sources(spark, data_dir).path("transactions"), ws))
    orders = ws.read("orders", "order_id bigint, user_id string, revenue_sum bigint, order_date date")
    return orders.select("order_date", "order_id", "user_id", "revenue_sum")


# ---------------------------------------------------------------- hourly interactions

INTERACTION_STREAM_SCHEMA = schemas.narrow(
    schemas.SESSIONS,
    {
        "fullVisitorId": None,
        "visitId": None,
        "visitStartTime": None,
        "hits": {"time": None, "type": None, "eventInfo": ["eventAction"], "product": ["productSKU"]},
    },
)


def interaction_partials(batch: DataFrame) -> DataFrame:
    """Per-batch interaction counts by (hour window, SKU, visitor)."""
    hits = batch.select(
        "fullVisitorId",
        "visitStartTime",
        F.explode(
            F.filter("hits", lambda h: (h["type"] == "EVENT") & h["eventInfo"]["eventAction"].isin(*INTERACTION_ACTIONS))
        ).alias("h"),
    )
    products = hits.select(
        "fullVisitorId",
        (F.col("visitStartTime") * 1_000_000 + F.col("h.time") * 1000).alias("t_us"),
        F.explode("h.product.productSKU").alias("item_sku"),
    ).where(F.col("item_sku").isNotNull() & F.col("t_us").isNotNull())
    hour_us = 3_600_000_000
    window = F.timestamp_micros(F.floor(F.col("t_us") / hour_us) * hour_us)
    counts = products.groupBy(window.alias("window_start"), "item_sku", "fullVisitorId").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("day", utc_date("window_start"))


def start_hourly_interactions(
    spark: SparkSession, source: str, ws: Workspace, lateness: str = "5 days"
) -> StreamingQuery:
    """Count interactions per hour window as visits arrive, each visit once.

    Re-exported copies of a visit are dropped by streaming deduplication on the visit key,
    with state kept for ``lateness`` of event time; copies and late rows arriving within that
    bound still count once.
    """
    stream = read_sessions_stream(spark, source, schema=INTERACTION_STREAM_SCHEMA)
    unique = (
        stream.withColumn("visit_ts", F.timestamp_seconds("visitStartTime"))
        .withWatermark("visit_ts", lateness)
        .dropDuplicatesWithinWatermark(["fullVisitorId", "visitId"])
    )
    return (
        unique.writeStream.foreachBatch(
            day_writer(ws, "hourly_interactions", "day", interaction_partials, hourly_interactions_from_partials)
        )
        .option("checkpointLocation", _checkpoint(ws, "hourly_interactions"))
        .trigger(availableNow=True)
        .start()
    )


def hourly_interactions_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("day", "window_start", "item_sku").agg(
        F.sum("n").cast("bigint").alias("interactions"), F.count_distinct("fullVisitorId").alias("visitors")
    )


def hourly_interactions_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Hourly interaction counts per SKU from the streamed visits."""
    ws = workspace or Workspace.for_run(spark, "hourly_interactions_stream")
    finish(start_hourly_interactions(spark, Sources(spark, data_dir).path("ga_sessions"), ws))
    schema = "window_start timestamp, item_sku string, interactions bigint, visitors bigint, day date"
    return ws.read("hourly_interactions", schema).drop("day")


# ---------------------------------------------------------------- order events


def start_order_events_join(
    spark: SparkSession, source: str, order_extract: DataFrame, ws: Workspace, table: str = "orders_items_events"
) -> StreamingQuery:
    """Join arriving visits' event rows with the order extract (a static table) continuously."""
    events = event_extract(flatten_sessions(read_sessions_stream(spark, source)))
    rows = order_events(events, order_extract)
    return (
        rows.writeStream.format("parquet")
        .option("path", ws.path(table))
        .option("checkpointLocation", _checkpoint(ws, table))
        .trigger(availableNow=True)
        .start()
    )


def order_events_stream(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Order-event rows produced from streamed visits against the order extract."""
    ws = workspace or Workspace.for_run(spark, "order_events_stream")
    src = Sources(spark, data_dir)
    extract = ws.replace("order_extract", order_side_extract(src.transactions()))
    finish(start_order_events_join(spark, src.path("ga_sessions"), extract, ws))
    return ws.read("orders_items_events")
