"""The order-events job: link each event on an item to the visit that carted that item.

Event side: the flat event table's extract. Order side: orders_items_all's extract. They are
joined on (order_id, user_id, item_sku) compared as text, null matching null; every pair of
rows with equal keys is kept, and ``is_purchase`` flags cart events. The full job rebuilds the
intermediate tables, audits its reads and the join, and appends the result to an all-text
target table.

Scale notes. The event side is the large one; the order side is only carted item variants.
The join key includes the visit, so a visitor with a tenth of all rows is spread over many
keys. Both sides shuffle once on the key, to more tasks the more rows they have; adaptive
execution turns the join into a broadcast at run time when the order side proves small. The
full-width join is written once to the run's workspace and both the audit and the output read
that table, so the join runs once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import utc_date
from visitflow.operators import audit as audit_ops
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.operators.joins import (
    JoinAudit,
    check_inputs,
    full_join,
    project,
    repeated_join_rows,
)
from visitflow.operators.orders import (
    build_items,
    build_orders,
    build_orders_items,
    build_orders_items_all,
    cart_rows,
    order_extract,
)
from visitflow.sources.sinks import append_text_table
from visitflow.sources.tables import Sources, read_sessions, read_transactions
from visitflow.sources.workspace import Workspace, run_concurrently

JOIN_KEYS = ["order_id", "user_id", "item_sku"]
OUTPUT_COLUMNS = [
    "event_timestamp_utc",
    "order_id",
    "user_id",
    "event_action",
    "item_sku",
    "item_price",
    "traffic_source",
    "user_country",
    "device_category",
]
CART_ACTION = "Add to Cart"
EVENT_SOURCE = "event warehouse"
ORDER_SOURCE = "order warehouse"


def with_purchase_flag(df: DataFrame, cart_action: str = CART_ACTION) -> DataFrame:
    """``is_purchase`` 1 for cart events, else 0 (null actions included)."""
    return df.withColumn(
        "is_purchase", F.when(F.col("event_action") == cart_action, F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def order_events(events_extract: DataFrame, orders_extract: DataFrame) -> DataFrame:
    """The order-events rows from the two extracts, without auditing or writing."""
    check_inputs(events_extract, orders_extract, JOIN_KEYS, OUTPUT_COLUMNS)
    full = full_join(events_extract, orders_extract, JOIN_KEYS)
    return with_purchase_flag(project(full, OUTPUT_COLUMNS))


def order_side_extract(transactions: DataFrame) -> DataFrame:
    """orders_items_all's extract straight from the export, without writing tables."""
    items = build_items(transactions)
    orders_items = build_orders_items(transactions)
    return order_extract(build_orders_items_all(items, orders_items))


def order_events_from_sources(sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """The order-events rows from raw visits and the raw export, as one lazy plan."""
    return order_events(event_extract(flatten_sessions(sessions)), order_side_extract(transactions))


def audit_sources(spark: SparkSession, sessions_path: str, transactions_path: str, workspace: Workspace) -> None:
    """Read both sources once and append a row for each to the import log."""
    reads = (
        (EVENT_SOURCE, sessions_path, lambda: read_sessions(spark, sessions_path)),
        (ORDER_SOURCE, transactions_path, lambda: read_transactions(spark, transactions_path)),
    )
    logs = run_concurrently(*[lambda r=r: audit_ops.audited_read(*r, path=r[1])[1] for r in reads])
    audit_ops.append_import_logs(workspace, logs)


@dataclass
class OrderEventsRun:
    events: DataFrame
    """Typed order-event rows, read from the run's full join table."""
    written: DataFrame
    """The all-text rows appended to the target."""
    workspace: Workspace
    join_audit: JoinAudit | None


def run_order_events(
    spark: SparkSession,
    sessions_path: str,
    transactions_path: str,
    workspace: Workspace,
    target: str = "orders_items_events",
    audit: bool = True,
) -> OrderEventsRun:
    """Run the whole job from raw visits and the export to the appended target table.

    Replaces events_unnest, orders, items, orders_items and orders_items_all in the
    workspace; creates the all-text target if absent and appends this run's rows by name;
    with ``audit`` on, appends one import-log row per source and one join-log row. Any read
    or write error propagates and fails the run.
    """
    if audit:
        audit_sources(spark, sessions_path, transactions_path, workspace)
    transactions = read_transactions(spark, transactions_path)
    # The audit describes the whole source; the flatten reads only the fields it uses.
    sessions = read_sessions(spark, sessions_path, schemas.FLATTEN_SESSIONS)

    built = workspace.replace_all(
        {
            "events_unnest": flatten_sessions(sessions),
            "orders": build_orders(transactions),
            "items": build_items(transactions),
            "orders_items": build_orders_items(transactions),
        }
    )
    orders_items_all = workspace.replace(
        "orders_items_all", build_orders_items_all(built["items"], built["orders_items"])
    )

    left = event_extract(built["events_unnest"])
    right = order_extract(orders_items_all)
    check_inputs(left, right, JOIN_KEYS, OUTPUT_COLUMNS)
    left_rows, right_rows = run_concurrently(left.count, right.count)
    joined = full_join(left, right, JOIN_KEYS, rows=left_rows + right_rows)
    # With auditing, the full-width join is written once and both the audit and the output
    # read it; without, the output is projected straight from the join.
    full = workspace.replace("order_join_full", joined) if audit else joined

    join_audit = None
    if audit:
        joined_at = datetime.now(timezone.utc)
        full_rows = full.count()
        join_audit = JoinAudit(
            df1_shape=(left_rows, len(left.columns)),
            df2_shape=(right_rows, len(right.columns)),
            join_columns=list(JOIN_KEYS),
            output_columns=list(OUTPUT_COLUMNS),
            result_shape=(full_rows, len(full.columns)),
            duplicated_rows=repeated_join_rows(left, right, JOIN_KEYS, full_rows, left_rows + right_rows),
        )
        audit_ops.append_join_log(workspace, join_audit, joined_at)

    result = with_purchase_flag(project(full, OUTPUT_COLUMNS))
    written = append_text_table(workspace, target, result)
    return OrderEventsRun(events=result, written=written, workspace=workspace, join_audit=join_audit)


def _run(
    spark: SparkSession, data_dir: str, job: str, workspace: Workspace | None = None, audit: bool = True
) -> OrderEventsRun:
    src = Sources(spark, data_dir)
    ws = workspace or Workspace.for_run(spark, job)
    return run_order_events(spark, src.path("ga_sessions"), src.path("transactions"), ws, audit=audit)


def order_events_table(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The order-events rows, typed, after appending them to the run's target table."""
    return _run(spark, data_dir, "order_events", workspace).events


def order_events_end_to_end(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The whole job; returns the all-text rows it appended to the target."""
    return _run(spark, data_dir, "order_events_end_to_end", workspace).written


def join_audit_log(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The join-log row of one audited run of the order-events job."""
    run = _run(spark, data_dir, "join_audit", workspace)
    return run.workspace.read(audit_ops.JOIN_LOGS)


def import_audit_log(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The import log after one read of each source; earlier rows of the workspace's log stay."""
    ws = workspace or Workspace.for_run(spark, "import_audit")
    src = Sources(spark, data_dir)
    audit_sources(spark, src.path("ga_sessions"), src.path("transactions"), ws)
    return ws.read(audit_ops.IMPORT_LOGS)


def audited_visit_join(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Event and order extracts joined on the visit alone, with suffixed SKU columns.

    Keys order_id and user_id are compared as text, null matching null; the SKU is on both
    sides, so it comes out as item_sku_x and item_sku_y. Appends one join-log row.
    """
    ws = workspace or Workspace.for_run(spark, "audited_join")
    src = Sources(spark, data_dir)
    left = event_extract(flatten_sessions(src.sessions(schemas.FLATTEN_SESSIONS)))
    right = order_side_extract(src.transactions())
    keys = ["order_id", "user_id"]
    output = ["order_id", "user_id", "item_sku_x", "item_sku_y", "event_action", "item_price"]
    check_inputs(left, right, keys, None)
    left, right = ws.replace_all({"event_extract": left, "order_extract": right}).values()
    left_rows, right_rows = left.count(), right.count()
    full = ws.replace("visit_join_full", full_join(left, right, keys, rows=left_rows + right_rows))
    result = project(full, output)
    full_rows = full.count()
    audit_ops.append_join_log(
        ws,
        JoinAudit(
            df1_shape=(left_rows, len(left.columns)),
            df2_shape=(right_rows, len(right.columns)),
            join_columns=keys,
            output_columns=output,
            result_shape=(full_rows, len(full.columns)),
            duplicated_rows=repeated_join_rows(left, right, keys, full_rows, left_rows + right_rows),
        ),
    )
    return result


PREVIEW_ORDER = OUTPUT_COLUMNS[:1] + ["order_id", "user_id", "item_sku", "event_action", "item_price",
                                      "traffic_source", "user_country", "device_category", "is_purchase"]


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order over every column, nulls first.

    Planned as a per-partition top-n followed by one merge, never a full sort.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def order_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five order-event rows in a repeatable order."""
    src = Sources(spark, data_dir)
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions())
    return preview(events.select(*PREVIEW_ORDER)).select(*events.columns)


# About as many rows as a task holds in memory at once when it writes days.
DAY_FILE_ROWS = 500_000


def load_by_day(events: DataFrame, workspace: Workspace, target: str) -> DataFrame:
    """Replace, in a target divided by ``load_date``, exactly the dates ``events`` produces.

    Uses dynamic partition overwrite: files are staged and the produced dates are swapped in
    when the write commits, so a run that stops part way changes nothing, a rerun completes
    every date, and no date keeps rows of two runs. Other dates are left alone.

    Rows are computed once, into a staging table. A task sorts its rows by date before it writes
    them, so the number of tasks grows with the rows: a small day is one file, and a large day is
    spread over as many files as its rows need.
    """
    staged = workspace.replace(f"{target}_staged", events.withColumn("load_date", utc_date("event_timestamp_utc")))
    files = F.ceil(F.count("*") / DAY_FILE_ROWS).alias("files")
    days = staged.groupBy(F.col("load_date").alias("day")).agg(files)
    file = F.pmod(F.xxhash64(*staged.columns), F.coalesce("files", F.lit(1)))
    spread = staged.join(F.broadcast(days), F.col("load_date") == F.col("day"), "left")
    (
        spread.repartition(1 + staged.count() // DAY_FILE_ROWS, "load_date", file)
        .select(*staged.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_date")
        .parquet(workspace.path(target))
    )
    produced = staged.select("load_date").distinct()
    loaded = workspace.read(target, staged.schema)
    return loaded.join(produced, on="load_date", how="left_semi").select(*staged.columns)


def order_events_daily_load(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load order events by visit day, idempotently; returns the target's produced dates."""
    src = Sources(spark, data_dir)
    ws = workspace or Workspace.for_run(spark, "order_events_daily")
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions())
    return load_by_day(events, ws, "orders_items_events_daily")


def daily_revenue_check(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Per day of the orders table: carted items and revenue that the order-events rows link to.

    An item is linked if a purchase row has its order, user and SKU; nulls link to nothing.
    """
    keys = ["order_id", "user_id", "item_sku"]
    linked = events.where("is_purchase = 1").select(F.col("order_id").cast("string"), "user_id", "item_sku")
    linked = linked.distinct().withColumn("linked", F.lit(1))
    carted = cart_rows(transactions).groupBy("order_date", *keys).agg(F.sum("revenue").alias("revenue"))
    tagged = carted.withColumn("order_id", F.col("order_id").cast("string")).join(linked, keys, "left")
    found = F.col("linked").isNotNull()
    days = tagged.groupBy(F.col("order_date").alias("day")).agg(
        F.count("*").alias("carted_items"),
        F.count("linked").alias("linked_items"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("order_revenue"),
        F.coalesce(F.sum(F.when(found, F.col("revenue"))), F.lit(0)).alias("linked_revenue"),
    )
    return days.withColumn("missing_revenue", F.col("order_revenue") - F.col("linked_revenue"))


def daily_revenue_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = Sources(spark, data_dir)
    transactions = src.transactions()
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), transactions)
    return daily_revenue_check(transactions, events)
