"""Jobs on large rows hold only a bounded part of them in memory at once."""

import pytest
from pyspark.sql import functions as F

import made_up
from helpers import bag
from made_up import hit
from visitflow import schemas
from visitflow.operators import dedupe
from visitflow.plans import order_events, prices


@pytest.fixture
def sorted_rows(monkeypatch):
    """Counts the rows that the search for first copies sorts."""
    counts, first_copies = [], dedupe._first_copies

    def counted(rows):
        counts.append(rows.count())
        return first_copies(rows)

    monkeypatch.setattr(dedupe, "_first_copies", counted)
    return counts


def exported_twice(spark):
    """200 visits with their hits; three of them, one without visit id, were exported again a day later."""
    visits = made_up.visits(spark, [(f"v{i}", i, "a", [hit(1, "Product Click", "x")]) for i in range(200)])
    visits = visits.withColumn("visitId", F.when(F.col("fullVisitorId") != "v7", F.col("visitId")))
    visits = visits.withColumn("date", F.lit("20260701"))
    again = visits.where("fullVisitorId in ('v7', 'v8', 'v9')").withColumn("date", F.lit("20260702"))
    return visits, again.unionByName(visits)


def test_only_repeated_visits_are_sorted_with_their_hits(spark, sorted_rows):
    once, exported = exported_twice(spark)
    kept = dedupe.dedupe_visits(exported).drop("hit_count")
    assert bag(kept.collect()) == bag(once.collect())
    assert 6 <= sum(sorted_rows) < 12


def test_pricing_events_sorts_only_repeated_visits(spark, sorted_rows, workspace, tmp_path):
    _, exported = exported_twice(spark)
    exported.write.parquet(f"{tmp_path}/ga_sessions.parquet")
    row = {
        "event_timestamp_utc": "2026-07-01 00:00:00.000000 UTC",
        "event_action": "Add to Cart",
        "item_sku": "x",
        "item_category_l1": "Home",
        "item_price": "7",
    }
    keys = exported.where("fullVisitorId in ('v8', 'v20')").select("fullVisitorId", "visitId").distinct()
    carts = [{**row, "visitor_id": k.fullVisitorId, "visit_id": str(k.visitId)} for k in keys.collect()]
    spark.createDataFrame(carts, schemas.TRANSACTIONS).write.parquet(f"{tmp_path}/transactions.parquet")
    priced = prices.order_events_priced_report(spark, str(tmp_path), workspace).collect()
    assert sorted((r.user_id, r.item_sku, r.item_price) for r in priced) == [("v20", "x", 7), ("v8", "x", 7)]
    assert 6 <= sum(sorted_rows) < 12


def test_a_large_day_is_written_in_several_files(spark, workspace, monkeypatch):
    monkeypatch.setattr(order_events, "DAY_FILE_ROWS", 100)
    # A day of 1,000 rows, one of 10 rows and 5 rows without a time.
    day = F.when(F.col("id") < 1000, "2026-07-01").when(F.col("id") < 1010, "2026-07-02")
    events = spark.range(1015).withColumn("event_timestamp_utc", day.cast("timestamp"))
    loaded = order_events.load_by_day(events, workspace, "daily")
    stored = workspace.read("daily").groupBy("load_date", F.input_file_name().alias("file")).count()
    files = {}
    for row in stored.collect():
        files.setdefault(str(row.load_date), []).append(row["count"])
    assert sorted(loaded.select("id").toPandas()["id"]) == list(range(1010))
    assert len(files["2026-07-01"]) > 4 and max(files["2026-07-01"]) < 500
    assert files["2026-07-02"] == [10] and files["None"] == [5]
