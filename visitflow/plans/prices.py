"""Order events with the price that was valid at their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import key_text, parse_number, parse_zoned_timestamp
from visitflow.functions.times import SECONDS_PER_DAY, epoch_seconds
from visitflow.operators.dedupe import dedupe_visits
from visitflow.operators.flatten import event_extract, flatten_sessions
from visitflow.operators.timeline import CHUNK_SECONDS, running
from visitflow.plans.order_events import JOIN_KEYS, OUTPUT_COLUMNS, order_side_extract, with_purchase_flag
from visitflow.sources.tables import Sources
from visitflow.sources.workspace import Workspace

# What the flatten and the removal of re-exported visits read.
EVENT_VISITS = schemas.narrow(schemas.SESSIONS, {**schemas.FLATTEN_FIELDS, "visitNumber": None, "date": None})


def price_history(transactions: DataFrame) -> DataFrame:
    """(item_sku, price, valid_from, valid_to): each price of a SKU until its next one.

    Every export row with a SKU, a time and a price counts, whatever its action. Of several prices
    at one time the lowest is valid. ``valid_to`` is null for a SKU's last price. The next price is
    looked up inside each (SKU, day) and then among the SKU's days, so a SKU with a large share of
    all rows is no single task's work.
    """
    rows = transactions.select(
        "item_sku",
        parse_zoned_timestamp("event_timestamp_utc").alias("valid_from"),
        parse_number("item_price").alias("price"),
    )
    prices = rows.where("item_sku is not null and valid_from is not null and price is not null")
    prices = prices.groupBy("item_sku", "valid_from").agg(F.min("price").alias("price"))
    prices = prices.withColumn("day", F.floor(epoch_seconds("valid_from") / SECONDS_PER_DAY))
    days = prices.groupBy("item_sku", "day").agg(F.min("valid_from").alias("first"))
    after = F.lead("first").over(Window.partitionBy("item_sku").orderBy("day"))
    days = days.select("item_sku", "day", after.alias("next_day_first"))
    later = F.lead("valid_from").over(Window.partitionBy("item_sku", "day").orderBy("valid_from"))
    prices = prices.withColumn("later", later).join(days, ["item_sku", "day"])
    return prices.select("item_sku", "price", "valid_from", F.coalesce("later", "next_day_first").alias("valid_to"))


def with_valid_price(events: DataFrame, history: DataFrame, work: Workspace) -> DataFrame:
    """``events`` with ``item_price``: the price of their SKU valid at event_timestamp_utc, or null.

    Prices and events of a SKU form one timeline, along which the latest price is carried. The work
    grows with the rows, however many prices and events a SKU has.
    """
    at = F.struct(F.col("valid_from").alias("since"), F.col("price").alias("price"))
    prices = history.select("item_sku", F.col("valid_from").alias("event_timestamp_utc"), at.alias("set"))
    timeline = events.drop("item_price").withColumn("is_event", F.lit(1))
    timeline = timeline.unionByName(prices.withColumn("is_event", F.lit(0)), allowMissingColumns=True)
    chunk = F.floor(epoch_seconds("event_timestamp_utc") / CHUNK_SECONDS)
    timeline = work.replace("price_timeline", timeline.withColumn("chunk", chunk))
    order = ["event_timestamp_utc", "is_event"]
    priced = running(timeline, ["item_sku"], order, "set", "max", "valid", include_current=True)
    # Events without a SKU have no timeline, and none without a time has a price.
    bare = timeline.where("item_sku is null or chunk is null").withColumn("valid", F.col("set"))
    priced = priced.where("item_sku is not null and chunk is not null").unionByName(bare)
    return priced.where("is_event = 1").withColumn("item_price", F.col("valid.price"))


def carted_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """The event rows that have an order row with the same keys, each once."""
    keys = [key_text(F.col(k), orders.schema[k].dataType).alias(f"__{k}") for k in JOIN_KEYS]
    carted = orders.select(*keys).distinct()
    same = None
    for k in JOIN_KEYS:
        equal = key_text(events[k], events.schema[k].dataType).eqNullSafe(carted[f"__{k}"])
        same = equal if same is None else same & equal
    return events.join(carted, same, "left_semi")


def order_events_priced_report(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Order events listed once each, with the price valid at their time; writes the price history."""
    work = workspace or Workspace.for_run(spark, "order_events_priced")
    source = Sources(spark, data_dir)
    transactions = source.transactions()
    history = work.replace("price_history", price_history(transactions))
    visits = dedupe_visits(source.sessions(EVENT_VISITS))
    events = carted_events(event_extract(flatten_sessions(visits)), order_side_extract(transactions))
    text = {k: key_text(F.col(k), events.schema[k].dataType) for k in JOIN_KEYS}
    priced = with_valid_price(events.withColumns(text), history, work)
    return with_purchase_flag(priced.select(*OUTPUT_COLUMNS))
