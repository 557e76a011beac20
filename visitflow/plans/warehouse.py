"""The order-events job on tables known by name, in the catalog or in a database."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from visitflow.operators import audit as audit_ops
from visitflow.operators.joins import JoinAudit, check_inputs, full_join, project, repeated_join_rows
from visitflow.plans.order_events import (
    EVENT_SOURCE,
    JOIN_KEYS,
    ORDER_SOURCE,
    OUTPUT_COLUMNS,
    with_purchase_flag,
)
from visitflow.sources.named import NamedTable, StoredQuery
from visitflow.sources.workspace import Workspace, run_concurrently

EVENT_EXTRACT_SQL_FILE = str(Path(__file__).with_name("event_extract.sql"))
ORDER_EXTRACT_SQL_FILE = str(Path(__file__).with_name("order_extract.sql"))


def _read(spark: SparkSession, source: str, query: StoredQuery, work: Workspace, name: str) -> tuple[DataFrame, dict]:
    """Run a stored query once, into the workspace, and describe the read."""
    rows, statement = query.read(spark)
    return audit_ops.audited_read(source, statement, lambda: work.replace(name, rows))


def append_order_events(
    spark: SparkSession, events: StoredQuery, orders: StoredQuery, target: NamedTable, work: Workspace
) -> DataFrame:
    """Join what both stored queries return and append the order events to ``target``.

    The job reads each source once, keeping its rows in the workspace, and joins and flags them as
    the order-events job on files does. It logs one import row per source and one join row in the
    workspace. Every run appends all its rows. A missing table, a missing or empty statement and a
    failed write end the run with an error; nothing is appended then. Returns the typed rows.
    """
    (left, event_log), (right, order_log) = run_concurrently(
        lambda: _read(spark, EVENT_SOURCE, events, work, "event_side"),
        lambda: _read(spark, ORDER_SOURCE, orders, work, "order_side"),
    )
    audit_ops.append_import_logs(work, [event_log, order_log])
    check_inputs(left, right, JOIN_KEYS, OUTPUT_COLUMNS)
    rows = event_log["row_count"] + order_log["row_count"]
    full = work.replace("order_join_full", full_join(left, right, JOIN_KEYS, rows=rows))
    full_rows = full.count()
    audit = JoinAudit(
        df1_shape=(event_log["row_count"], len(left.columns)),
        df2_shape=(order_log["row_count"], len(right.columns)),
        join_columns=list(JOIN_KEYS),
        output_columns=list(OUTPUT_COLUMNS),
        result_shape=(full_rows, len(full.columns)),
        duplicated_rows=repeated_join_rows(left, right, JOIN_KEYS, full_rows, rows),
    )
    audit_ops.append_join_log(work, audit)
    result = with_purchase_flag(project(full, OUTPUT_COLUMNS))
    target.append(result)
    return result
