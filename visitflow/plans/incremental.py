"""Incremental maintenance of the items and orders tables, one export day at a time.

A batch is the export rows of one UTC day of their parsed time (rows whose time does not
parse form one more batch). Applying a batch is idempotent: applying it again, or again after
a stop part way, leaves the table as one clean application.

- items: a batch appends only the variants the table lacks, found with an anti-join on all
  six columns (nulls equal). A rerun finds nothing new and appends nothing.
- orders: the table is partitioned by ``order_date``. A batch's rows all share its day, so an
  upsert rewrites just that day's partition (kept rows of other keys plus the batch's rows)
  with dynamic partition overwrite; other days are never touched or read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.functions import parse_zoned_timestamp, utc_date
from visitflow.operators import orders as order_ops
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

ITEM_KEY = list(order_ops.ITEM_COLUMNS)
ORDER_KEY = list(order_ops.ORDER_KEY)


def with_batch_day(raw: DataFrame) -> DataFrame:
    """Export rows tagged with their batch: the UTC day of the parsed time, null when unparsed."""
    return raw.withColumn("batch_day", utc_date(parse_zoned_timestamp("event_timestamp_utc")))


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def merge_items(ws: Workspace, table: str, batch_rows: DataFrame) -> None:
    """Append the batch's item variants that the table lacks."""
    variants = order_ops.build_items(batch_rows)
    if not ws.exists(table):
        ws.append(table, variants)
        return
    current = ws.read(table)
    new = variants.join(current, _null_safe_on(variants, current, ITEM_KEY), "left_anti")
    ws.append(table, new)


def _partition_name(day) -> str:
    return "order_date=__HIVE_DEFAULT_PARTITION__" if day is None else f"order_date={day.isoformat()}"


def upsert_orders(ws: Workspace, table: str, batch_rows: DataFrame, day=None) -> None:
    """Replace or insert the batch's orders rows by (order_date, order_id, user_id).

    ``day`` names the batch's day (None for the batch of unparsed times); all of the batch's
    rows fall in that ``order_date`` partition. Only that partition is read and rewritten:
    when it does not exist yet the rows are written straight into it; otherwise the kept rows
    of other keys and the batch's rows are staged in the workspace first, so the overwrite
    never reads the files it replaces.
    """
    rows = order_ops.build_orders(batch_rows)
    if ws.exists(f"{table}/{_partition_name(day)}"):
        existing = ws.read(table)
        current = existing.where(
            existing["order_date"].isNull() if day is None else existing["order_date"] == F.lit(day)
        )
        kept = current.join(rows, _null_safe_on(current, rows, ORDER_KEY), "left_anti")
        merged = ws.replace(f"{table}__staged", kept.unionByName(rows.select(*kept.columns)))
    else:
        merged = rows
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("order_date")
        .parquet(ws.path(table))
    )


def _batches(raw: DataFrame) -> list:
    """The batch days present, in order (null last): one small row per day."""
    days = [r["batch_day"] for r in raw.select("batch_day").distinct().collect()]
    return sorted([d for d in days if d is not None]) + ([None] if None in days else [])


def _batch(raw: DataFrame, day) -> DataFrame:
    cond = F.col("batch_day").isNull() if day is None else F.col("batch_day") == F.lit(day)
    return raw.where(cond).drop("batch_day")


def _staged_export(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """The export written once, partitioned by batch day, so each batch reads only its day."""
    return ws.replace("export_by_day", with_batch_day(Sources(spark, data_dir).transactions()), ["batch_day"])


def incremental_items(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Build the items table by merging the export one day at a time."""
    ws = workspace or Workspace.for_run(spark, "items_incremental")
    raw = _staged_export(spark, data_dir, ws)
    for day in _batches(raw):
        merge_items(ws, "items", _batch(raw, day))
    return ws.read("items") if ws.exists("items") else order_ops.build_items(raw.drop("batch_day"))


def incremental_orders(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Build the orders table by upserting the export one day at a time."""
    ws = workspace or Workspace.for_run(spark, "orders_incremental")
    raw = _staged_export(spark, data_dir, ws)
    for day in _batches(raw):
        upsert_orders(ws, "orders", _batch(raw, day), day)
    if not ws.exists("orders"):
        return order_ops.build_orders(raw.drop("batch_day"))
    return ws.read("orders").select(*ORDER_KEY, "revenue_sum")
