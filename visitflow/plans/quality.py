"""Quality and audit reports over the raw tables and the order-events result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import key_text, parse_zoned_timestamp, utc_date
from visitflow.functions.text import category_level
from visitflow.functions.times import format_time
from visitflow.operators import quality as q
from visitflow.operators.flatten import flatten_sessions
from visitflow.plans.order_events import order_events_from_sources
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

log = logging.getLogger(__name__)


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows in the flat event table, the raw export and the order-events result."""
    src = Sources(spark, data_dir)
    sessions = src.sessions(schemas.FLATTEN_SESSIONS)
    tx = src.transactions()
    events = flatten_sessions(sessions)
    order_events = order_events_from_sources(sessions, tx)
    return (
        q.repeat_summary(events, "events_unnest")
        .unionByName(q.repeat_summary(tx, "transactions"))
        .unionByName(q.repeat_summary(order_events, "orders_items_events"))
    )


REQUIRED_ORDER_EVENT_COLUMNS = ["order_id", "user_id", "item_sku", "event_timestamp_utc"]


def order_events_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation checks and verdict of the order-events result before loading it."""
    src = Sources(spark, data_dir)
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions())
    return q.validate(events, REQUIRED_ORDER_EVENT_COLUMNS)


def export_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and empty values per column of the order-side export."""
    return q.missing_values(Sources(spark, data_dir).transactions())


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and logical size of the three raw tables."""
    src = Sources(spark, data_dir)
    return (
        q.profile(src.sessions(), "ga_sessions")
        .unionByName(q.profile(src.transactions(), "transactions"))
        .unionByName(q.profile(src.catalog(), "product_catalog"))
    )


def visit_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the event side and whether the export holds their key as exact text.

    The event side's numeric visit key is written in plain decimal; the export's keys are
    compared as written, so padded, '.0' or zero-stripped keys do not match.
    """
    src = Sources(spark, data_dir)
    left = (
        src.sessions(schemas.narrow(schemas.SESSIONS, ["fullVisitorId", "visitId"]))
        .select(F.col("fullVisitorId").alias("user_id"), key_text(F.col("visitId")).alias("order_id"))
        .distinct()
    )
    right = (
        src.transactions()
        .select(F.col("visitor_id").alias("user_id"), F.col("visit_id").alias("order_id"))
        .distinct()
        .withColumn("in_orders", F.lit(True))
    )
    return left.join(right, on=["user_id", "order_id"], how="left").select(
        "user_id", "order_id", F.coalesce("in_orders", F.lit(False)).alias("in_orders")
    )


def zoned_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct time text of the export, the UTC instant it parses to, and its UTC date."""
    texts = Sources(spark, data_dir).transactions().select(F.col("event_timestamp_utc").alias("ts_text"))
    return (
        texts.where(F.col("ts_text").isNotNull())
        .distinct()
        .select("ts_text", parse_zoned_timestamp("ts_text").alias("parsed"))
        .withColumn("utc_date", utc_date("parsed"))
    )


def category_path_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct product category path in hits, its first three levels and its entries."""
    sessions = Sources(spark, data_dir).sessions(
        schemas.narrow(schemas.SESSIONS, {"hits": {"product": ["v2ProductCategory"]}})
    )
    cats = sessions.select(F.explode("hits").alias("h")).select(F.explode("h.product").alias("p"))
    counted = cats.groupBy(F.col("p.v2ProductCategory").alias("category")).agg(
        F.count(F.lit(1)).alias("products")
    )
    return counted.select(
        "category",
        category_level("category", 1).alias("l1"),
        category_level("category", 2).alias("l2"),
        category_level("category", 3).alias("l3"),
        "products",
    )


def visit_validation(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Check every exported visit against structural rules and split clean from failing.

    Clean visits go unchanged to ``sessions_clean``; failing ones, unchanged plus their
    ``rules``, to ``sessions_quarantine``. Logs the count of visits breaking each rule.
    Returns one row per failing visit: user_id, visit_id, date and the sorted rule names.
    """
    ws = workspace or Workspace.for_run(spark, "sessions_validation")
    flagged = q.with_failed_rules(Sources(spark, data_dir).sessions())
    failing = F.size("rules") > 0
    ws.replace("sessions_clean", flagged.where(~failing).drop("rules"))
    quarantined = ws.replace("sessions_quarantine", flagged.where(failing))
    per_rule = (
        quarantined.select(F.explode("rules").alias("rule")).groupBy("rule").count().collect()
    )
    log.info("visits breaking each rule: %s", {r["rule"]: r["count"] for r in per_rule})
    return quarantined.select(
        F.col("fullVisitorId").alias("user_id"), F.col("visitId").alias("visit_id"), "date", "rules"
    )


def catalog_update_times(catalog: DataFrame, pattern: str = "dd/MM/yyyy HH:mm") -> DataFrame:
    """Each SKU's last change as text: in the default pattern, and in ``pattern`` from a time and a text."""
    text = F.concat(format_time("updated_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
    return catalog.select(
        "sku",
        format_time("updated_at").alias("default_text"),
        format_time("updated_at", pattern).alias("from_timestamp"),
        format_time(text, pattern).alias("from_text"),
    )


def catalog_update_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_update_times(Sources(spark, data_dir).catalog())
