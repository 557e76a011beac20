"""Reports on the sf0.001 tables against plain-Python versions of the same definitions."""

import collections
import os

import pytest

import brute
from visitflow.operators.visits import product_events_schema, unique_product_events, visit_schema
from visitflow.plans import conversion, products, revenue, sampling, traffic
from visitflow.sources.tables import Sources


@pytest.fixture(scope="module")
def raw(sf001):
    return brute.load_visits(os.path.join(sf001, "ga_sessions.parquet"))


@pytest.fixture(scope="module")
def visits(raw):
    return brute.unique_visits(raw)


@pytest.fixture(scope="module")
def events_py(visits):
    return brute.event_rows(visits)


@pytest.fixture(scope="module")
def events(spark, sf001):
    return unique_product_events(Sources(spark, sf001).sessions(product_events_schema(True)), True).cache()


def test_dedupe(spark, sf001, raw, visits):
    got = traffic.session_dedupe(spark, sf001)
    assert got.count() == len(visits)
    copies = collections.Counter((v["fullVisitorId"], v["visitId"]) for v in raw)
    rows = {(r.fullVisitorId, r.visitId): (r.date, r.copies) for r in got.collect()}
    assert rows == {(v["fullVisitorId"], v["visitId"]): (v["date"], copies[(v["fullVisitorId"], v["visitId"])]) for v in visits}


def test_sku_conversion(events, events_py):
    got = {r.item_sku: (r.users, r.buyers) for r in conversion.sku_conversion(events).collect()}
    assert got == brute.sku_conversion(events_py)


def test_channel_conversion(spark, sf001, visits):
    got = {(r.source, r.medium): (r.visits, r.cart_visits, r.cart_revenue)
           for r in conversion.channel_conversion_report(spark, sf001).collect()}
    assert got == brute.channel_conversion(visits)


@pytest.mark.parametrize("model", ["first", "last", "linear"])
def test_attribution(spark, sf001, visits, model):
    report = {"first": revenue.first_touch_report, "last": revenue.last_touch_report,
              "linear": revenue.linear_touch_report}[model](spark, sf001)
    got = {(r.source, r.medium): (float(r.orders), float(r.revenue)) for r in report.collect()}
    want = brute.attribution(visits, model)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0], rel=1e-9)
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)
    orders = brute.orders(visits)
    assert sum(v[0] for v in got.values()) == pytest.approx(len(orders))
    assert sum(v[1] for v in got.values()) == pytest.approx(sum(o[3] for o in orders.values()))


def test_resessionize(spark, sf001, visits):
    got = {(r.user_id, r.session_number): (r.session_start, r.visits, r.hits)
           for r in traffic.resessionize_report(spark, sf001).collect()}
    assert got == brute.resessionize(visits)


def test_timeline_chunks_do_not_change_results(spark, sf001, visits, monkeypatch):
    monkeypatch.setattr(traffic, "CHUNK_SECONDS", 86400)
    got = {(r.user_id, r.session_number): (r.visits, r.hits) for r in traffic.resessionize_report(spark, sf001).collect()}
    assert got == {k: (v[1], v[2]) for k, v in brute.resessionize(visits).items()}


def test_co_viewed_and_bundles(spark, events, events_py, workspace):
    sets = brute.visit_sets(events_py, brute.INTERACTIONS)
    want = {k: n for k, n in brute.pair_counts(sets).items() if n >= 3}
    got = {(r.sku_a, r.sku_b): r.visits for r in products.co_viewed_pairs(events, 3).collect()}
    assert got == want
    carts = brute.visit_sets(events_py, (brute.CART,))
    links = [k for k, n in brute.pair_counts(carts).items() if n >= 3]
    got_b = {r.item_sku: (r.bundle, r.bundle_size) for r in products.basket_bundles(events, workspace, 3).collect()}
    assert got_b == brute.components(links)


def test_top_skus_bounds(spark, sf001, visits):
    entries = collections.Counter(
        p["productSKU"] for v in visits for h in (v["hits"] or []) for p in (h["product"] or []) if p["productSKU"] is not None
    )
    total = sum(entries.values())
    got = {r.item_sku: r.estimated_entries for r in products.top_skus_report(spark, sf001).collect()}
    for sku, n in entries.items():
        if n >= 0.01 * total:
            assert sku in got
        if n < 0.005 * total:
            assert sku not in got
    for sku, est in got.items():
        assert abs(est - entries[sku]) <= 0.005 * total


def test_unique_visitors_estimate(spark, sf001, raw):
    import datetime as dt

    exact = collections.defaultdict(set)
    for v in raw:
        exact[dt.datetime.fromtimestamp(v["visitStartTime"], dt.timezone.utc).date()].add(v["fullVisitorId"])
    got = {r.day: r.visitors_estimate for r in sampling.daily_unique_visitors_report(spark, sf001).collect()}
    for day, users in exact.items():
        assert abs(got[day] - len(users)) <= 0.03 * len(users)


def test_sample_is_repeatable(spark, sf001):
    sessions = Sources(spark, sf001).sessions(visit_schema({"trafficSource": ["source", "medium"]}))
    a = {tuple(r) for r in sampling.sample_visits_by_channel(sessions.repartition(3), 0.1, 7).collect()}
    b = {tuple(r) for r in sampling.sample_visits_by_channel(sessions.repartition(5), 0.1, 7).collect()}
    assert a == b and len(a) > 0


def _leaf_bytes(v, t) -> int:
    import pyarrow as pa

    if v is None:
        return 0
    if pa.types.is_string(t):
        return len(v.encode("utf-8"))
    if pa.types.is_int64(t) or pa.types.is_float64(t) or pa.types.is_timestamp(t):
        return 8
    if pa.types.is_int32(t) or pa.types.is_date32(t):
        return 4
    if pa.types.is_boolean(t):
        return 1
    if pa.types.is_struct(t):
        return sum(_leaf_bytes(v.get(f.name), f.type) for f in t)
    if pa.types.is_list(t):
        return sum(_leaf_bytes(x, t.value_type) for x in v)
    raise TypeError(t)


def test_table_profile_sizes(spark, sf001):
    import pyarrow.parquet as pq

    from visitflow.plans import quality

    got = {r.table_name: (r.rows, r.columns, r.data_bytes) for r in quality.raw_table_profile(spark, sf001).collect()}
    for name in ("ga_sessions", "transactions", "product_catalog"):
        table = pq.read_table(os.path.join(sf001, f"{name}.parquet"))
        size = sum(_leaf_bytes(v, f.type) for f in table.schema for v in table.column(f.name).to_pylist())
        assert got[name] == (table.num_rows, len(table.schema), size)


def test_revenue_quantiles_rank_bound(spark, sf001, visits):
    by_channel = collections.defaultdict(list)
    for _, _, _, rev, src, med in brute.orders(visits).values():
        by_channel[(src, med)].append(rev)
    got = revenue.revenue_quantiles_report(spark, sf001).collect()
    assert {(r.source, r.medium) for r in got} == set(by_channel)
    for r in got:
        values = sorted(by_channel[(r.source, r.medium)])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.revenue]
        assert ranks, (r, values)
        assert min(abs(k / n - r.q) for k in ranks) <= 0.01 + 1 / n


def test_sample_rate_bound_per_channel(spark, sf001, visits):
    import math

    sessions = Sources(spark, sf001).sessions(visit_schema({"trafficSource": ["source", "medium"]}))
    kept = collections.Counter((r.source, r.medium) for r in sampling.sample_visits_by_channel(sessions).collect())
    sizes = collections.Counter(
        ((v["trafficSource"] or {}).get("source"), (v["trafficSource"] or {}).get("medium")) for v in visits
    )
    for channel, n in sizes.items():
        assert abs(kept[channel] - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1
