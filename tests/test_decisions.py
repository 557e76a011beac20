"""Behaviour decided for the edge cases of sources, sinks and logs."""

import pytest

from golden import golden_sessions, text_export
from visitflow.operators import audit as audit_ops
from visitflow.operators import orders as o
from visitflow.sources.sqlfile import read_sql_file


def test_missing_or_empty_sql_file_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sql_file(spark, str(tmp_path / "absent.sql"))
    empty = tmp_path / "empty.sql"
    empty.write_text("  \n")
    with pytest.raises(ValueError):
        read_sql_file(spark, str(empty))
    stored = tmp_path / "q.sql"
    stored.write_text("SELECT 1 AS one;\n")
    assert read_sql_file(spark, str(stored)) == "SELECT 1 AS one"


def test_rebuilding_a_table_twice_gives_the_same_rows(spark, workspace):
    tx = text_export(golden_sessions(spark))
    first = sorted(map(tuple, workspace.replace("orders", o.build_orders(tx)).collect()), key=str)
    second = sorted(map(tuple, workspace.replace("orders", o.build_orders(tx)).collect()), key=str)
    assert first == second and len(first) == 2


def test_import_log_schema_does_not_depend_on_read_order(spark, workspace):
    df = spark.createDataFrame([(1,)], "a long")
    _, a = audit_ops.audited_read("order warehouse", "q1", lambda: df)
    _, b = audit_ops.audited_read("event warehouse", "q2", lambda: df)
    audit_ops.append_import_logs(workspace, [a])
    audit_ops.append_import_logs(workspace, [b])
    logs = workspace.read("import_logs")
    assert logs.columns == ["source", "query", "row_count", "col_count", "data_mb", "time_sec", "timestamp"]
    assert {r.source for r in logs.collect()} == {"order warehouse", "event warehouse"}
    assert all(r.time_sec >= 0 and r.row_count == 1 for r in logs.collect())


def test_quarantine_keeps_original_text(spark):
    # made-up export rows: one good, one with a junk time, one with a bad number
    rows = [
        ("2026-07-01 08:00:00.000000 UTC", "10", "100"),
        ("junk", "10", "101"),
        ("2026-07-01 08:00:00.000000 UTC", "1.5", "102"),
    ]
    df = spark.createDataFrame(rows, "event_timestamp_utc string, item_price string, visit_id string")
    from pyspark.sql import functions as F
    from visitflow.schemas import EVENT_COLUMNS

    raw = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in EVENT_COLUMNS])
    typed = {r.visit_id: r.parse_ok for r in o.load_transactions(raw).collect()}
    assert typed == {100: True, 101: False, 102: False}
    bad = {r.visit_id: r.item_price for r in o.quarantine(raw).collect()}
    assert bad == {"101": "10", "102": "1.5"}


def test_generic_source_with_query(spark, sf001):
    import os

    from visitflow.sources.tables import read_source

    df = read_source(
        spark,
        "parquet",
        path=os.path.join(sf001, "transactions.parquet"),
        query="SELECT visitor_id, count(*) AS n FROM source WHERE event_action = 'Add to Cart' GROUP BY visitor_id",
    )
    assert df.columns == ["visitor_id", "n"] and df.count() > 0
