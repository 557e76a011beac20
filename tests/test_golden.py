import datetime as dt

import pytest
from pyspark.sql import functions as F

from golden import golden_sessions, text_export
from visitflow.operators import orders as o
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.operators.joins import duplicated_rows, full_join
from visitflow.plans import conversion
from visitflow.plans.order_events import JOIN_KEYS, order_events, order_side_extract, run_order_events


@pytest.fixture(scope="module")
def golden(spark):
    sessions = golden_sessions(spark)
    return sessions, text_export(sessions)


def test_flat_events(golden):
    sessions, _ = golden
    events = flatten_sessions(sessions)
    assert events.count() == 9
    revenues = sorted(r[0] for r in events.select("transaction_revenue_currency").collect() if r[0] is not None)
    assert revenues == [5, 10, 10, 99, 99]


def test_orders(golden):
    _, tx = golden
    rows = {tuple(r) for r in o.build_orders(tx).collect()}
    assert rows == {(dt.date(2017, 8, 1), 100, "001", 20), (dt.date(2017, 8, 1), 100, "002", 5)}


def test_items_and_orders_items(golden):
    _, tx = golden
    items = o.build_items(tx)
    assert items.count() == 5
    assert items.where(F.col("item_sku").isNull() & F.col("item_price").isNull()).count() == 1
    oi = {(r.order_id, r.user_id, r.item_sku) for r in o.build_orders_items(tx).collect()}
    assert oi == {(100, "001", "A"), (100, "002", "C")}


def test_orders_items_all_keeps_price_fan_out(golden):
    _, tx = golden
    all_ = o.build_orders_items_all(o.build_items(tx), o.build_orders_items(tx))
    rows = sorted(((r.order_id, r.user_id, r.item_sku, r.item_price) for r in all_.collect()), key=str)
    assert rows == sorted([(100, "001", "A", 10), (100, "001", "A", 8), (None, None, "B", 20)], key=str)


def test_first_category(golden):
    _, tx = golden
    rows = {(r.order_id, r.user_id, r.item_category_l2) for r in o.first_category_per_visit(tx).collect()}
    assert rows == {(100, "001", "Drinkware"), (100, "002", None), (200, "001", "Drinkware")}


def test_order_events_and_join_audit(golden):
    sessions, tx = golden
    events = order_events(event_extract(flatten_sessions(sessions)), order_side_extract(tx))
    assert events.count() == 6
    assert events.where("is_purchase = 1").count() == 4
    left, right = event_extract(flatten_sessions(sessions)), order_side_extract(tx)
    full = full_join(left, right, JOIN_KEYS)
    assert (left.count(), len(left.columns)) == (9, 10)
    assert (right.count(), len(right.columns)) == (3, 9)
    assert (full.count(), len(full.columns)) == (6, 16)
    assert duplicated_rows(full) == 2


def test_full_job_logs_and_appends(spark, golden, workspace, tmp_path):
    sessions, tx = golden
    sp, tp = str(tmp_path / "sessions"), str(tmp_path / "transactions")
    sessions.write.parquet(sp)
    tx.write.parquet(tp)
    run = run_order_events(spark, sp, tp, workspace)
    assert run.written.where("event_timestamp_utc = '2017-08-01 00:00:00'").count() == 6
    run_order_events(spark, sp, tp, workspace)
    assert workspace.read("orders_items_events").count() == 12
    assert all(t == "string" for _, t in workspace.read("orders_items_events").dtypes)
    logs = workspace.read("join_logs").collect()
    assert len(logs) == 2
    assert tuple(logs[0].result_shape) == (6, 16) and logs[0].duplicated_rows == 2
    imports = workspace.read("import_logs")
    assert imports.count() == 4
    assert {r.source for r in imports.collect()} == {"event warehouse", "order warehouse"}


def test_conversion_reports(golden):
    sessions, _ = golden
    events = flatten_sessions(sessions)
    rates = {(r.item_sku, r.users, r.buyers) for r in conversion.sku_conversion(events).collect()}
    assert rates == {("A", 1, 1), ("B", 2, 0)}
    never = [(r.item_sku, r.interactions, r.rank) for r in conversion.viewed_not_purchased(events).collect()]
    assert never == [("B", 3, 1)]
    retarget = [(r.user_id, r.item_sku, r.interactions) for r in conversion.retargeting_candidates(events).collect()]
    assert retarget == [("002", "B", 2)]
