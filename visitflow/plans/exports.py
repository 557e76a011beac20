"""Export jobs: all-text table sink, CSV folders, stored SQL statements."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from visitflow import schemas
from visitflow.operators import audit as audit_ops
from visitflow.operators import orders as order_ops
from visitflow.plans.order_events import order_events_from_sources
from visitflow.sources.sinks import append_text_table, as_text, export_csv, read_csv_export
from visitflow.sources.sqlfile import run_sql_file
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace


def orders_text_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Write the orders table, under mixed-case names, to a new all-text table; return its rows."""
    ws = workspace or Workspace.for_run(spark, "string_table_sink")
    orders = order_ops.build_orders(Sources(spark, data_dir).transactions()).toDF(
        "Order_Date", "ORDER_ID", "User_Id", "Revenue_Sum"
    )
    append_text_table(ws, "orders_text", orders)
    return ws.read("orders_text")


def order_events_csv_round_trip(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Export the order-events rows as CSV (overwrite) and read them back as text."""
    ws = workspace or Workspace.for_run(spark, "csv_export")
    src = Sources(spark, data_dir)
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions())
    path = ws.path("orders_items_events_csv")
    export_csv(events, path, append=False)
    return read_csv_export(spark, path, as_text(events).columns)


# The stored statement the SQL-file job runs by default: cart rows per visitor in the export.
CART_ROWS_PER_VISITOR_SQL_FILE = str(Path(__file__).with_name("cart_rows_per_visitor.sql"))


def stored_query(spark: SparkSession, data_dir: str, sql_path: str = CART_ROWS_PER_VISITOR_SQL_FILE) -> DataFrame:
    """Run a stored SELECT from a file over the raw tables registered as views.

    Registers ga_sessions and transactions as views, runs the statement and appends an
    import-log row with the statement text to the run's workspace.
    """
    ws = Workspace.for_run(spark, "sql_file_query")
    src = Sources(spark, data_dir)
    src.sessions().createOrReplaceTempView("ga_sessions")
    src.transactions().createOrReplaceTempView("transactions")
    result, record = run_sql_file(spark, sql_path, source="order warehouse")
    audit_ops.append_import_logs(ws, [record])
    return result
