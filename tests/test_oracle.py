"""The core tables against plain SQL statements of the same rules, run by DuckDB."""

import pytest

from helpers import assert_same_bag
from visitflow import schemas
from visitflow.operators import orders as o
from visitflow.operators import tables_sql as q
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.plans.order_events import order_events_from_sources
from visitflow.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, sf001):
    return Sources(spark, sf001)


def test_flat_events(src, sf001):
    assert_same_bag(flatten_sessions(src.sessions(schemas.FLATTEN_SESSIONS)), q.FLAT_EVENTS_SQL, sf001)
    assert_same_bag(event_extract(flatten_sessions(src.sessions())), q.EVENT_EXTRACT_SQL, sf001)


def test_order_side_tables(src, sf001):
    tx = src.transactions()
    assert_same_bag(o.build_orders(tx), q.ORDERS_SQL, sf001)
    assert_same_bag(o.build_items(tx), q.ITEMS_SQL, sf001)
    assert_same_bag(o.build_orders_items(tx), q.ORDERS_ITEMS_SQL, sf001)
    assert_same_bag(o.build_orders_items_all(o.build_items(tx), o.build_orders_items(tx)), q.ORDERS_ITEMS_ALL_SQL, sf001)
    assert_same_bag(o.first_category_per_visit(tx), q.FIRST_CATEGORY_SQL, sf001)


def test_order_events(src, sf001):
    events = order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), src.transactions())
    assert_same_bag(events, q.ORDER_EVENTS_SQL, sf001)


def test_odd_tables(spark):
    """The odd copy of the tables (nulls, repeats, repeated keys) runs through the same rules."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = Sources(spark, odd)
    tx = src.transactions()
    assert_same_bag(o.build_orders(tx), q.ORDERS_SQL, odd)
    assert_same_bag(o.first_category_per_visit(tx), q.FIRST_CATEGORY_SQL, odd)
    assert_same_bag(
        order_events_from_sources(src.sessions(schemas.FLATTEN_SESSIONS), tx), q.ORDER_EVENTS_SQL, odd
    )
