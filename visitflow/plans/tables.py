"""Table-building jobs over a data folder: the event table and the order-side tables.

Each job takes a session and a folder of raw tables, writes what it rebuilds into a fresh
workspace under the shared checkpoint folder, and returns its rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.operators import orders as order_ops
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

log = logging.getLogger(__name__)


def flat_event_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild events_unnest from every shard of the nested visits and return its rows."""
    ws = workspace or Workspace.for_run(spark, "events_unnest")
    sessions = Sources(spark, data_dir).sessions(schemas.FLATTEN_SESSIONS)
    return ws.replace("events_unnest", flatten_sessions(sessions))


def typed_transactions(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Type the order-side export into a table and quarantine rows that fail its rules.

    Writes the typed rows (all of them, with ``parse_ok``) to ``transactions_typed`` and the
    failing rows, as their original text, to ``transactions_quarantine``; logs how many rows
    were read, loaded and quarantined.
    """
    ws = workspace or Workspace.for_run(spark, "transactions_load")
    raw = Sources(spark, data_dir).transactions()
    typed = ws.replace("transactions_typed", order_ops.load_transactions(raw))
    bad = ws.replace("transactions_quarantine", order_ops.quarantine(raw))
    counts = typed.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("parse_ok")).alias("bad")).first()
    log.info(
        "transactions: read %d, loaded %d, quarantined %d (table holds %d)",
        counts["n"], counts["n"], counts["bad"], bad.count(),
    )
    return typed


def orders_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the orders table: cart revenue per visit and UTC day."""
    ws = workspace or Workspace.for_run(spark, "orders")
    return ws.replace("orders", order_ops.build_orders(Sources(spark, data_dir).transactions()))


def items_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the items table: every distinct item variant in the export."""
    ws = workspace or Workspace.for_run(spark, "items")
    return ws.replace("items", order_ops.build_items(Sources(spark, data_dir).transactions()))


def orders_items_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild orders_items: the SKUs each carting visit added to cart."""
    ws = workspace or Workspace.for_run(spark, "orders_items")
    return ws.replace("orders_items", order_ops.build_orders_items(Sources(spark, data_dir).transactions()))


def orders_items_all_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild orders_items_all from freshly built items and orders_items tables."""
    ws = workspace or Workspace.for_run(spark, "orders_items_all")
    tx = Sources(spark, data_dir).transactions()
    items = ws.replace("items", order_ops.build_items(tx))
    orders_items = ws.replace("orders_items", order_ops.build_orders_items(tx))
    return ws.replace("orders_items_all", order_ops.build_orders_items_all(items, orders_items))


def first_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """One second-level category per visit, from its earliest categorised export row."""
    return order_ops.first_category_per_visit(Sources(spark, data_dir).transactions())


def event_side_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event-side input of the order join, from the flat event table."""
    sessions = Sources(spark, data_dir).sessions(schemas.FLATTEN_SESSIONS)
    return event_extract(flatten_sessions(sessions))


def order_side_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-side input of the order join, from orders_items_all."""
    tx = Sources(spark, data_dir).transactions()
    return order_ops.order_extract(
        order_ops.build_orders_items_all(order_ops.build_items(tx), order_ops.build_orders_items(tx))
    )
