"""Jobs that keep tables or fit models leave an empty result where a shop has no rows yet."""

import pytest

from visitflow import schemas
from visitflow.plans import drift, incremental, order_events, paths
from visitflow.streaming import loads, reminders


@pytest.fixture(scope="module")
def empty_shop(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    tables = {"ga_sessions": schemas.SESSIONS, "transactions": schemas.TRANSACTIONS, "product_catalog": schemas.CATALOG}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job",
    [
        loads.cart_revenue_stream,
        loads.hourly_interactions_stream,
        reminders.cart_reminders_stream,
        order_events.order_events_daily_load,
        incremental.incremental_items,
        incremental.incremental_orders,
        drift.export_drift_report,
        paths.paths_to_cart_report,
    ],
)
def test_no_rows(spark, empty_shop, job):
    assert job(spark, empty_shop).collect() == []
