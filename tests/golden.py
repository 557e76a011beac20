"""A small hand-made set of visits with known results (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.operators.flatten import flatten_sessions
from visitflow.schemas import EVENT_COLUMNS

PRODUCTS = {
    "A": ("A", "Mug", "Home/Drinkware/Mugs/", 10),
    "A8": ("A", "Mug", "Home/Drinkware/Mugs/", 8),
    "B": ("B", "Cap", "Apparel", 20),
    "C": ("C", "Pen", "", 5),
}
DAY1, DAY2 = 1501545600, 1501632000


def _product(key):
    sku, name, cat, price = PRODUCTS[key]
    return (sku, name, cat, price, 1, False)


def _hit(n, type_, action, label, revenue, products):
    tx = None if revenue is None else ("T1", revenue, None, "USD")
    return (n, 1000 * n, type_, ("/p", "shop"), ("Enhanced Ecommerce", action, label), tx, [_product(p) for p in products])


def _visit(visitor, visit, start, hits):
    return (
        visitor, visit, 1, start, "20170801" if start == DAY1 else "20170802",
        ("google", "organic", None, None), ("desktop", "Chrome", "Linux"), ("Japan", "Asia"), hits,
    )


def golden_sessions(spark: SparkSession) -> DataFrame:
    rows = [
        _visit("001", 100, DAY1, [
            _hit(1, "EVENT", "Quickview Click", "Mug", None, ["A"]),
            _hit(2, "EVENT", "Add to Cart", None, None, ["A"]),
            _hit(3, "EVENT", "Add to Cart", None, None, ["A"]),
            _hit(4, "PAGE", None, None, None, ["B"]),
        ]),
        _visit("002", 100, DAY1, [
            _hit(1, "EVENT", "Product Click", "Cap", None, ["B"]),
            _hit(2, "EVENT", "Quickview Click", "Cap", None, ["B"]),
            _hit(3, "EVENT", "Promotion Click", None, None, []),
            _hit(4, "EVENT", "Add to Cart", None, None, ["C"]),
        ]),
        _visit("001", 200, DAY2, [_hit(1, "EVENT", "Quickview Click", "Mug", 99, ["A8", "B"])]),
        _visit("003", 300, DAY2, []),
    ]
    return spark.createDataFrame(rows, schemas.SESSIONS)


def text_export(sessions: DataFrame) -> DataFrame:
    """The order-side export of visits: their flat event rows with every value as text."""
    flat = flatten_sessions(sessions)
    cols = []
    for c in EVENT_COLUMNS:
        if c == "event_timestamp_utc":
            cols.append(F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(".000000 UTC")).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return flat.select(*cols)
