"""Order-side tables built from the text export.

The export is a text copy of the flat event table. These functions type it and derive the
orders, items, orders_items and orders_items_all tables, the first category of each visit and
the order side of the order join. All are distinct-or-aggregate plans over one scan, with
map-side partial aggregation before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.functions import (
    NUMBER_COLUMNS,
    empty_to_null,
    number_failed,
    parse_number,
    parse_zoned_timestamp,
    utc_date,
)
from visitflow.schemas import EVENT_COLUMNS

CART_ACTION = "Add to Cart"
ITEM_COLUMNS = ("item_sku", "item_name", "item_category_l1", "item_category_l2", "item_category_l3", "item_price")
ORDER_KEY = ("order_date", "order_id", "user_id")


def load_transactions(raw: DataFrame) -> DataFrame:
    """Typed export rows with a ``parse_ok`` flag; one row per input row.

    Times and integer columns are parsed by the export's rules; in the other columns '' becomes
    null. ``parse_ok`` is false when the time or visit key does not parse, or when a present
    integer text is not an integer.
    """
    typed = []
    for name in EVENT_COLUMNS:
        if name == "event_timestamp_utc":
            typed.append(parse_zoned_timestamp(name).alias(name))
        elif name in NUMBER_COLUMNS:
            typed.append(parse_number(name).alias(name))
        else:
            typed.append(empty_to_null(name).alias(name))
    failed_number = F.lit(False)
    for name in NUMBER_COLUMNS:
        failed_number = failed_number | number_failed(name)
    ok = parse_zoned_timestamp("event_timestamp_utc").isNotNull() & parse_number("visit_id").isNotNull() & ~failed_number
    return raw.select(*typed, ok.alias("parse_ok"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Export rows, as their original text, that fail the parsing rules."""
    failed_number = F.lit(False)
    for name in NUMBER_COLUMNS:
        failed_number = failed_number | number_failed(name)
    bad = (
        parse_zoned_timestamp("event_timestamp_utc").isNull()
        | parse_number("visit_id").isNull()
        | failed_number
    )
    return raw.where(bad)


def _order_keys() -> list:
    return [
        utc_date(parse_zoned_timestamp("event_timestamp_utc")).alias("order_date"),
        parse_number("visit_id").alias("order_id"),
        F.col("visitor_id").alias("user_id"),
    ]


def cart_rows(raw: DataFrame, cart_action: str = CART_ACTION) -> DataFrame:
    """(order_date, order_id, user_id, item_sku, revenue) of the export's cart rows, repeats included."""
    revenue = parse_number("transaction_revenue_currency").alias("revenue")
    return raw.where(F.col("event_action") == cart_action).select(*_order_keys(), "item_sku", revenue)


def build_orders(raw: DataFrame, cart_action: str = CART_ACTION) -> DataFrame:
    """Cart revenue per (order_date, order_id, user_id): the orders table.

    Revenue is the parsed ``transaction_revenue_currency`` summed over the visit's cart rows,
    repeats included and quantity ignored; a group of only nulls sums to null.
    """
    return cart_rows(raw, cart_action).groupBy(*ORDER_KEY).agg(F.sum("revenue").alias("revenue_sum"))


def build_items(raw: DataFrame) -> DataFrame:
    """Every distinct item variant in the export: the items table.

    Text columns are kept as written ('' and null differ); the price is parsed.
    """
    return raw.select(
        "item_sku",
        "item_name",
        "item_category_l1",
        "item_category_l2",
        "item_category_l3",
        parse_number("item_price").alias("item_price"),
    ).distinct()


def build_orders_items(raw: DataFrame, cart_action: str = CART_ACTION) -> DataFrame:
    """Distinct (order_date, order_id, user_id, item_sku) over cart rows: orders_items."""
    return (
        raw.where(F.col("event_action") == cart_action)
        .select(*_order_keys(), "item_sku")
        .distinct()
    )


def build_orders_items_all(items: DataFrame, orders_items: DataFrame) -> DataFrame:
    """Every categorised item variant against each visit that carted its SKU.

    Item rows with a non-empty top-level category join orders_items on the exact SKU; an item
    with no carting visit keeps one row with null order columns. A SKU seen at two prices
    gives both prices against each visit, by design.
    """
    kept = items.where(F.col("item_category_l1") != "")
    # Written as inner join plus the unmatched items rather than one left join: a few SKUs
    # dominate carts, and adaptive execution can split a hot key's partition only on the
    # non-preserved side, which an inner join makes the large orders_items side.
    matched = orders_items.join(kept, on="item_sku", how="inner")
    carted = orders_items.select("item_sku").distinct()
    unmatched = kept.join(carted, on="item_sku", how="left_anti").select(
        F.lit(None).cast("date").alias("order_date"),
        F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("string").alias("user_id"),
        *ITEM_COLUMNS,
    )
    # Both inputs are distinct, so every (orders_items row, item row) pair is a distinct
    # output row, and the two parts cover disjoint SKU sets: the union needs no distinct.
    return matched.select(*ORDER_KEY, *ITEM_COLUMNS).unionByName(unmatched)


def first_category_per_visit(raw: DataFrame) -> DataFrame:
    """One second-level category per visit, from its earliest categorised export row.

    Among rows with a non-empty top-level category, the visit's time is the earliest parsed
    time; among rows at that time the smallest level-2 value wins (nulls last). Expressed as a
    grouped minimum over an ordered struct, so each task keeps one candidate per visit before
    the shuffle and no visit, however large, is sorted in one task.
    """
    kept = raw.where(F.col("item_category_l1") != "").select(
        parse_number("visit_id").alias("order_id"),
        F.col("visitor_id").alias("user_id"),
        parse_zoned_timestamp("event_timestamp_utc").alias("ts"),
        "item_category_l2",
    )
    pick = F.min(
        F.struct(
            F.col("ts").isNull().alias("no_ts"),
            F.col("ts").alias("ts"),
            F.col("item_category_l2").isNull().alias("no_l2"),
            F.col("item_category_l2").alias("l2"),
        )
    )
    return kept.groupBy("order_id", "user_id").agg(pick.alias("k")).select(
        F.col("k.ts").alias("timestamp"),
        "order_id",
        "user_id",
        F.col("k.l2").alias("item_category_l2"),
    )


def order_extract(orders_items_all: DataFrame) -> DataFrame:
    """The order-side columns of the order join: all nine orders_items_all columns."""
    return orders_items_all.select(*ORDER_KEY, *ITEM_COLUMNS)
