"""The order-events job on tables known by name."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from helpers import bag
from visitflow.operators import audit
from visitflow.plans import order_events, tables, warehouse
from visitflow.sources.named import NamedTable, StoredQuery
from visitflow.sources.sinks import as_text
from visitflow.sources.tables import database_options


@pytest.fixture(scope="module")
def shop(spark, sf001, tmp_path_factory):
    """A catalog database with both source tables."""
    name = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path_factory.mktemp(name)}'")
    tables.flat_event_table(spark, sf001).write.saveAsTable(f"{name}.events")
    tables.orders_items_all_table(spark, sf001).write.saveAsTable(f"{name}.orders")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def queries(shop):
    events = StoredQuery(warehouse.EVENT_EXTRACT_SQL_FILE, {"events": f"{shop}.events"})
    return events, StoredQuery(warehouse.ORDER_EXTRACT_SQL_FILE, {"orders": f"{shop}.orders"})


def test_rows_are_appended_as_text(spark, sf001, shop, workspace):
    target = NamedTable(f"{shop}.first_target")
    want = bag(as_text(order_events.order_events_table(spark, sf001)).collect())
    warehouse.append_order_events(spark, *queries(shop), target, workspace)
    table = spark.table(target.name)
    assert {t for _, t in table.dtypes} == {"string"}
    assert bag(table.collect()) == want
    warehouse.append_order_events(spark, *queries(shop), target, workspace)
    assert bag(spark.table(target.name).collect()) == want + want
    assert workspace.read(audit.IMPORT_LOGS).count() == 4
    assert workspace.read(audit.JOIN_LOGS).count() == 2


def test_existing_rows_and_columns_stay(spark, shop):
    target = NamedTable(f"{shop}.older")
    spark.sql(f"CREATE TABLE {target.name} (note string, b string, a string) USING parquet")
    spark.sql(f"INSERT INTO {target.name} VALUES ('kept', '1', '2')")
    target.append(spark.createDataFrame([(3, None)], "A int, b double"))
    assert bag(spark.table(target.name).collect()) == bag([("kept", "1", "2"), (None, None, "3")])
    with pytest.raises(ValueError, match="no columns"):
        target.append(spark.createDataFrame([(1,)], "c int"))


def test_missing_inputs_end_the_run(spark, shop, workspace, tmp_path):
    events, orders = queries(shop)
    target = NamedTable(f"{shop}.never")
    with pytest.raises(AnalysisException):
        absent = StoredQuery(orders.path, {"orders": f"{shop}.absent"})
        warehouse.append_order_events(spark, events, absent, target, workspace)
    empty = tmp_path / "empty.sql"
    empty.write_text(" ;\n")
    with pytest.raises(ValueError, match="empty"):
        warehouse.append_order_events(spark, StoredQuery(str(empty)), orders, target, workspace)
    with pytest.raises(FileNotFoundError):
        warehouse.append_order_events(spark, StoredQuery(str(tmp_path / "no.sql")), orders, target, workspace)
    assert not spark.catalog.tableExists(target.name)


def test_database_options():
    """Options only: the address is made up, and no database is asked."""
    shop = {"url": "jdbc:postgresql://db.invalid/shop", "user": "reader"}
    assert database_options(shop, "SELECT 1") == {**shop, "query": "SELECT 1"}
    assert database_options({**shop, "dbtable": "orders"}, None) == {**shop, "dbtable": "orders"}
    split = {**shop, "partitionColumn": "id", "lowerBound": "0", "upperBound": "9", "numPartitions": "3"}
    assert database_options(split, "SELECT id FROM orders;\n") == {
        **split,
        "dbtable": "(SELECT id FROM orders) AS source",
    }
    assert NamedTable("events", shop).writer_options() == {**shop, "dbtable": "events"}
