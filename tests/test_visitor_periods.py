"""Conversion in periods, prices valid at a time, days to cart and listing clicks, against plain versions."""

import collections
import datetime as dt
import os

import pytest

import brute
import made_up
from helpers import bag
from made_up import DAY, START, hit
from visitflow.operators.orders import load_transactions
from visitflow.plans import cart_curves, listings, order_events, periods, prices
from visitflow.sources.tables import Sources

LOOKS, CART = brute.INTERACTIONS, brute.CART


@pytest.fixture(scope="module")
def visits(sf001):
    return brute.unique_visits(brute.load_visits(os.path.join(sf001, "ga_sessions.parquet")))


def test_conversion_in_periods(spark, sf001, visits, workspace):
    asked = periods.THIRD_QUARTER_2026 + [(dt.date(2026, 7, 20), dt.date(2026, 8, 3))]
    got = periods.sku_conversion_periods_report(spark, sf001, asked, workspace).collect()
    want = {}
    for first, last in asked:
        inside = [v for v in visits if first <= dt.datetime.fromtimestamp(v["visitStartTime"], dt.UTC).date() <= last]
        for sku, (users, buyers) in brute.sku_conversion(brute.event_rows(inside)).items():
            want[first, last, sku] = (users, buyers, buyers / users)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want


def test_loading_a_day_again_changes_nothing(spark, workspace):
    rows = [("a", 0, "ads", [hit(1, LOOKS[0], "x")]), ("b", DAY, "ads", [hit(1, LOOKS[0], "x"), hit(2, CART, "x")])]

    def load(rows):
        from visitflow.operators.visits import unique_product_events

        return periods.store_summaries(periods.daily_summaries(unique_product_events(made_up.visits(spark, rows))), workspace)

    span = [(dt.date(2026, 7, 1), dt.date(2026, 8, 1))]
    first = bag(periods.conversion_in_periods(load(rows), span).collect())
    assert first == bag([(*span[0], "x", 2.0, 1.0, 0.5)])
    assert bag(periods.conversion_in_periods(load(rows[1:]), span).collect()) == first


def test_many_visitors_are_counted_within_three_percent(spark, workspace):
    visitors = spark.range(200_000).selectExpr(
        "timestamp_seconds(1784000000 + id % 5 * 86400) AS event_timestamp_utc",
        "cast(id % 150000 AS string) AS visitor_id",
        "'x' AS item_sku",
        f"if(id % 150000 % 4 = 0, '{CART}', '{LOOKS[0]}') AS event_action",
    )
    looked = visitors.selectExpr("event_timestamp_utc", "visitor_id", "item_sku", f"'{LOOKS[1]}' AS event_action")
    stored = periods.store_summaries(periods.daily_summaries(visitors.union(looked.select(visitors.columns))), workspace)
    (row,) = periods.conversion_in_periods(stored, [(dt.date(2026, 7, 1), dt.date(2026, 8, 1))]).collect()
    assert abs(row.users - 150_000) < 4_500
    assert abs(row.buyers - 37_500) < 4_500


def test_events_carry_the_price_valid_at_their_time(spark, sf001, workspace):
    source = Sources(spark, sf001)
    known = collections.defaultdict(dict)
    for r in load_transactions(source.transactions()).collect():
        if None not in (r.item_sku, r.event_timestamp_utc, r.item_price):
            at = known[r.item_sku]
            at[r.event_timestamp_utc] = min(r.item_price, at.get(r.event_timestamp_utc, r.item_price))
    keys = ["order_id", "user_id", "item_sku"]
    orders = {tuple(r) for r in order_events.order_side_extract(source.transactions()).select(*keys).collect()}
    visits = prices.dedupe_visits(source.sessions(prices.EVENT_VISITS))
    want = collections.Counter()
    for e in prices.event_extract(prices.flatten_sessions(visits)).collect():
        if (e.order_id, e.user_id, e.item_sku) in orders:
            at = max((t for t in known[e.item_sku] if t <= e.event_timestamp_utc), default=None)
            price = known[e.item_sku].get(at)
            row = (e.event_timestamp_utc, str(e.order_id), e.user_id, e.event_action, e.item_sku, price)
            want[(*row, e.traffic_source, e.user_country, e.device_category, int(e.event_action == CART))] += 1
    got = prices.order_events_priced_report(spark, sf001, workspace).collect()
    assert len(got) > 100
    assert collections.Counter(map(tuple, got)) == want
    history = workspace.read("price_history").collect()
    assert len(history) == sum(map(len, known.values()))
    for r in history:
        assert known[r.item_sku][r.valid_from] == r.price
        assert r.valid_to == min((t for t in known[r.item_sku] if t > r.valid_from), default=None)


def plain_curve(visits, end):
    """at_risk and carted of every SKU and day, visitor by visitor."""
    times = collections.defaultdict(lambda: ([], []))
    for v in visits:
        for h in v["hits"] or []:
            action = (h["eventInfo"] or {}).get("eventAction")
            at = v["visitStartTime"] * 1000 + (h["time"] or 0)
            if h["type"] == "EVENT" and at < end * 1000 and (action in LOOKS or action == CART):
                for p in h["product"] or []:
                    if p["productSKU"] is not None:
                        times[v["fullVisitorId"], p["productSKU"]][action == CART].append(at)
    out = collections.defaultdict(lambda: [0, 0])
    for (_, sku), (looks, carts) in times.items():
        if looks:
            first = min(looks)
            cart = min((c for c in carts if c >= first), default=None)
            day = 0
            while first + (day + 1) * DAY * 1000 <= end * 1000:
                out[sku, day][0] += 1
                if cart is not None and cart < first + (day + 1) * DAY * 1000:
                    out[sku, day][1] += 1
                    break
                day += 1
    return out


def test_days_to_cart(spark, sf001, visits):
    want = plain_curve(visits, int(cart_curves.END_OF_THIRD_QUARTER_2026.timestamp()))
    got = cart_curves.days_to_cart_report(spark, sf001).collect()
    assert {(r.item_sku, r.day): [r.at_risk, r.carted] for r in got} == want
    stay = {}
    for r in sorted(got, key=lambda r: (r.item_sku, r.day)):
        stay[r.item_sku] = stay.get(r.item_sku, 1) * (1 - r.carted / r.at_risk)
        assert r.carted_share == pytest.approx(1 - stay[r.item_sku])
    assert sum(r.carted for r in got) > 10


def test_days_to_cart_of_visitors_watched_for_different_times(spark):
    rows = [
        ("a", 0, "ads", [hit(0, LOOKS[0], "x"), hit(9, CART, "x")]),
        ("b", 0, "ads", [hit(0, LOOKS[0], "x")]),
        ("b", 2 * DAY, "ads", [hit(0, CART, "x")]),
        ("c", DAY, "ads", [hit(0, LOOKS[1], "x")]),
        ("d", 4 * DAY - 5, "ads", [hit(0, LOOKS[1], "x"), hit(1, CART, "x")]),  # no whole day watched
    ]
    end = dt.datetime.fromtimestamp(START + 4 * DAY, dt.UTC)
    got = cart_curves.days_to_cart(made_up.visits(spark, rows), end).orderBy("day").collect()
    shares = [("x", 0, 3, 1, 1 / 3), ("x", 1, 2, 0, 1 / 3), ("x", 2, 2, 1, 2 / 3)]
    assert bag(got) == bag(shares)


def test_listing_clicks(spark, sf001, visits):
    places, clicks = collections.Counter(), collections.Counter()
    for v in visits:
        open_at = {}
        for h in v["hits"] or []:
            skus = [(i, p) for i, p in enumerate(h["product"] or [], 1) if p["productSKU"] is not None]
            if h["type"] == "PAGE":
                seen = {}
                for i, p in skus:
                    if p["isImpression"]:
                        seen.setdefault(p["productSKU"], i)
                for place in seen.items():
                    places[place] += 1
                open_at.update(seen)
            elif h["type"] == "EVENT" and (h["eventInfo"] or {}).get("eventAction") == LOOKS[1]:
                for sku in {p["productSKU"] for _, p in skus}:
                    if sku in open_at:
                        clicks[sku, open_at.pop(sku)] += 1
    total, hits = collections.Counter(), collections.Counter()
    for (sku, i), n in places.items():
        total[i] += n
        hits[i] += clicks[sku, i]
    want = []
    for sku in {s for s, _ in places}:
        mine = {i: n for (s, i), n in places.items() if s == sku}
        n, c = sum(mine.values()), sum(clicks[sku, i] for i in mine)
        expected = sum(k * hits[i] / total[i] for i, k in mine.items())
        want.append((sku, n, c, c / n, expected, c / expected if expected else None))
    got = listings.listing_clicks_report(spark, sf001).collect()
    assert sum(clicks.values()) > 10
    assert bag(got) == bag(want)


def test_listings_are_settled_inside_a_visit(spark, sf001):
    plan = listings.listings(Sources(spark, sf001).sessions(listings.LISTING_VISITS))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 1 and "Aggregate" not in plan  # the window removes re-exported visits
