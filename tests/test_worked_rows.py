"""Reports on a few made-up visits with results worked out by hand, and jobs that run more than once."""

import os

import pyarrow.parquet as pq
import pytest

import made_up
from helpers import bag
from made_up import DAY, hit
from visitflow.plans import order_events, revenue, traffic
from visitflow.sources.workspace import Workspace
from visitflow.streaming import loads

LOOK, CART = "Product Click", "Add to Cart"


def test_linear_shares_are_not_rounded(spark):
    look = [hit(1, LOOK, "x")]
    rows = [("v", 0, "a", look), ("v", DAY, "a", look), ("v", 2 * DAY, "b", [hit(1, "", "x", price=100, order="t")])]
    got = {r.source: (r.orders, r.revenue) for r in revenue.linear_touch(made_up.visits(spark, rows)).collect()}
    assert got["a"] == pytest.approx((2 / 3, 200 / 3), rel=1e-12)
    assert got["b"] == pytest.approx((1 / 3, 100 / 3), rel=1e-12)


def test_time_to_cart_skips_carts_before_the_first_look(spark):
    rows = [("v", 0, "a", [hit(1, CART, "x"), hit(5, LOOK, "x"), hit(9, LOOK, "x"), hit(12, CART, "x"), hit(13, LOOK, "y")])]
    got = traffic.time_to_cart(made_up.visits(spark, rows)).collect()
    assert [(r.user_id, r.item_sku, r.seconds) for r in got] == [("v", "x", 7.0)]


def test_weekly_retention(spark):
    rows = [("v", 0, "a", None), ("v", 7 * DAY, "a", []), ("w", 0, "a", None), ("w", 60, "a", None)]
    got = {r.week_offset: (r.cohort_size, r.active, r.retention) for r in traffic.weekly_retention(made_up.visits(spark, rows)).collect()}
    assert got == {0: (2, 2, 1.0), 1: (2, 1, 0.5)}


def test_daily_load_over_existing_dates_keeps_each_row_once(spark, sf001, workspace):
    first = bag(order_events.order_events_daily_load(spark, sf001, workspace).collect())
    assert bag(order_events.order_events_daily_load(spark, sf001, workspace).collect()) == first


def test_import_logs_accumulate_in_a_named_workspace(spark, sf001, workspace):
    once = order_events.import_audit_log(spark, sf001, workspace).count()
    assert order_events.import_audit_log(spark, sf001, workspace).count() == 2 * once


STREAMS = {
    "typed_export": (loads.transactions_load_stream, "transactions"),
    "windows": (loads.hourly_interactions_stream, "ga_sessions"),
    "order_events": (loads.order_events_stream, "ga_sessions"),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_resumes_after_a_stop(spark, sf001, tmp_path, name):
    """The second half of a table arrives after the first run ended; the result is that of one run."""
    job, table = STREAMS[name]
    landing = tmp_path / f"{table}.parquet"
    landing.mkdir()
    other = "transactions" if table == "ga_sessions" else "ga_sessions"
    os.symlink(os.path.join(sf001, f"{other}.parquet"), tmp_path / f"{other}.parquet")
    rows, ws = pq.read_table(os.path.join(sf001, f"{table}.parquet")), Workspace.for_run(spark, name)
    half = rows.num_rows // 2
    pq.write_table(rows[:half], landing / "0.parquet")
    part = job(spark, str(tmp_path), ws).count()
    pq.write_table(rows[half:], landing / "1.parquet")
    whole = job(spark, str(tmp_path), ws)
    assert bag(whole.collect()) == bag(job(spark, sf001).collect()) and whole.count() > part > 0
