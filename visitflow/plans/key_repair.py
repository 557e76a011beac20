"""Restore visitor keys of the order-side export that lost their leading zeros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions.parsing import parse_number
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

VISITOR_ID_LENGTH = 19


def _filled(visitor: str) -> Column:
    """The id with zeros on the left up to its full length; longer ids stay as they are."""
    return F.when(F.length(visitor) < VISITOR_ID_LENGTH, F.lpad(visitor, VISITOR_ID_LENGTH, "0")).otherwise(F.col(visitor))


def repair_visitor_keys(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """``transactions`` with repaired visitor ids and ``key_status``: ok, repaired or unmatched.

    Both sides meet once, on the filled id and the visit. Visits are reduced to one row for each
    such key first, so repeated visits never multiply rows and a hot key can be split.
    """
    visits = (
        sessions.select("fullVisitorId", _filled("fullVisitorId").alias("__filled"), F.col("visitId").alias("__visit"))
        .groupBy("__filled", "__visit")
        .agg(F.collect_set("fullVisitorId").alias("__known"))
    )
    rows = transactions.withColumns({"__filled": _filled("visitor_id"), "__visit": parse_number("visit_id")})
    status = (
        F.when(F.array_contains("__known", F.col("visitor_id")), "ok")
        .when(F.array_contains("__known", F.col("__filled")), "repaired")
        .otherwise("unmatched")
    )
    visitor = F.when(F.col("key_status") == "repaired", F.col("__filled")).otherwise(F.col("visitor_id"))
    return (
        rows.join(visits, ["__filled", "__visit"], "left")
        .withColumn("key_status", status)
        .withColumn("visitor_id", visitor)
        .select(*transactions.columns, "key_status")
    )


def repaired_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None, table: str = "transactions.parquet"
) -> DataFrame:
    """Write the repaired export to ``table`` and return it.

    Under its default name the order-side jobs can read it in place of the original, with the
    workspace's folder as their data folder.
    """
    ws = workspace or Workspace.for_run(spark, "repaired_export")
    src = Sources(spark, data_dir)
    visits = src.sessions(schemas.narrow(schemas.SESSIONS, ["fullVisitorId", "visitId"]))
    return ws.replace(table, repair_visitor_keys(src.transactions(), visits))
