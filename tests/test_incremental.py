"""Incremental merges are idempotent and end equal to the full rebuild."""

import datetime as dt

from helpers import bag
from visitflow.operators import orders as o
from visitflow.plans import incremental as inc

ROWS = [
    # made-up export rows: two days, a repeated row, an unparseable time
    ("2026-07-01 08:00:00.000000 UTC", "Add to Cart", "A", "Mug", "Home", "Drinkware", "", "10", "001", "100", "10"),
    ("2026-07-01 08:00:00.000000 UTC", "Add to Cart", "A", "Mug", "Home", "Drinkware", "", "10", "001", "100", "10"),
    ("2026-07-02 01:00:00.000000 PDT", "Add to Cart", "B", "Cap", "Apparel", None, None, "20.0", "002", "200", "20.0"),
    ("N/A", "Add to Cart", "C", "Pen", "", None, None, " 5", "003", "300", " 5"),
    ("2026-07-02 09:00:00 +02:00", "Quickview Click", "A", "Mug", "Home", "Drinkware", "", "8", "002", "200", None),
]
COLS = ["event_timestamp_utc", "event_action", "item_sku", "item_name", "item_category_l1", "item_category_l2",
        "item_category_l3", "item_price", "visitor_id", "visit_id", "transaction_revenue_currency"]


def _export(spark):
    from visitflow.schemas import EVENT_COLUMNS
    from pyspark.sql import functions as F

    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in COLS))
    return df.select(*[F.col(c) if c in COLS else F.lit(None).cast("string").alias(c) for c in EVENT_COLUMNS])


def test_items_merge_is_idempotent(spark, workspace):
    raw = inc.with_batch_day(_export(spark))
    days = inc._batches(raw)
    assert days[-1] is None and len(days) == 3
    for day in days + days[:1]:
        inc.merge_items(workspace, "items", inc._batch(raw, day))
    assert bag(workspace.read("items").collect()) == bag(o.build_items(_export(spark)).collect())


def test_orders_upsert_is_idempotent(spark, workspace):
    raw = inc.with_batch_day(_export(spark))
    days = inc._batches(raw)
    for day in list(reversed(days)) + days:
        inc.upsert_orders(workspace, "orders", inc._batch(raw, day), day)
    got = workspace.read("orders").select(*inc.ORDER_KEY, "revenue_sum")
    want = o.build_orders(_export(spark))
    assert bag(got.collect()) == bag(want.collect())
    assert {r.order_date for r in got.collect()} == {dt.date(2026, 7, 1), dt.date(2026, 7, 2), None}
