"""Common paths to a cart and drift between export days, against plain versions."""

import bisect
import collections
import datetime as dt
import itertools
import os

import pytest

import brute
from made_up import DAY, hit, visits
from visitflow.plans import drift, paths


def plain_paths(rows):
    """{visitor: (has a cart, SKUs in order of first look before it)}"""
    out = {}
    for v in sorted(rows, key=lambda v: (v["visitStartTime"], v["visitId"])):
        carted, path = out.get(v["fullVisitorId"], (False, []))
        for h in v["hits"] or []:
            action = (h["eventInfo"] or {}).get("eventAction") if h["type"] == "EVENT" else None
            carted = carted or action == brute.CART
            if not carted and action in brute.INTERACTIONS:
                skus = [p["productSKU"] for p in h["product"] or [] if p["productSKU"] is not None]
                path = path + [s for s in dict.fromkeys(skus) if s not in path]
        out[v["fullVisitorId"]] = carted, path
    return out


def contains(path, steps):
    rest = iter(path)
    return all(s in rest for s in steps)


def test_paths_to_cart(spark, sf001, workspace):
    found = plain_paths(brute.unique_visits(brute.load_visits(os.path.join(sf001, "ga_sessions.parquet"))))
    got = {tuple(r.steps): r for r in paths.paths_to_cart_report(spark, sf001, workspace).collect()}
    buyers = [path for carted, path in found.values() if carted]
    least = max(5, len(buyers) / 1000)
    singles = {s for path in buyers for s in path if sum(s in p for p in buyers) >= least}
    pairs = itertools.permutations(singles, 2)
    want = {s for s in [(s,) for s in singles] + list(pairs) if sum(contains(p, s) for p in buyers) >= least}
    assert {s for s in got if len(s) < 3} == want
    for steps, r in got.items():
        assert r.buyers == sum(contains(p, steps) for p in buyers) >= least
        assert r.visitors == sum(contains(p, steps) for _, p in found.values())
        assert r.rate == r.buyers / r.visitors


def test_long_paths_and_looks_after_the_cart(spark, workspace):
    look = brute.INTERACTIONS[0]
    rows = []
    for i in range(12):
        hits = [hit(k, look, sku) for k, sku in enumerate("abac", 1)]
        rows.append((f"v{i}", i * DAY, "ads", hits + ([hit(8, brute.CART, "z")] if i < 6 else []) + [hit(9, look, "d")]))
    got = {"".join(r.steps): (r.buyers, r.visitors) for r in paths.paths_to_cart(visits(spark, rows), workspace).collect()}
    assert got == dict.fromkeys(["a", "b", "c", "ab", "ac", "bc", "abc"], (6, 12))


def plain_values(rows):
    out = collections.defaultdict(list)
    for v in rows:
        hits = v["hits"] or []
        products = [p for h in hits for p in h["product"] or []]
        out[v["date"], "hits"].append(len(hits))
        for h in hits:
            out[v["date"], "hit_time"].append(h["time"])
            out[v["date"], "revenue"].append((h["transaction"] or {}).get("transactionRevenue"))
        for p in products:
            out[v["date"], "price"].append(p["productPrice"])
            out[v["date"], "quantity"].append(p["productQuantity"])
    return out


def test_export_drift(spark, sf01):
    values = plain_values(brute.load_visits(os.path.join(sf01, "ga_sessions.parquet")))
    got = {(r.date, r.measure): r for r in drift.export_drift_report(spark, sf01).collect()}
    assert got.keys() == values.keys()
    for (date, measure), r in got.items():
        day = dt.datetime.strptime(date, "%Y%m%d")
        week = [(day - dt.timedelta(k)).strftime("%Y%m%d") for k in range(1, 8)]
        own, before = values[date, measure], [x for d in week for x in values.get((d, measure), [])]
        assert r.entries == len(own) and r.missing_share == own.count(None) / len(own)
        assert r.missing_before == (before.count(None) / len(before) if before else None)
        own, before = (sorted(x for x in xs if x is not None) for xs in (own, before))
        if not own or not before:
            assert r.distance is None
            continue
        gaps = (bisect.bisect_right(own, x) / len(own) - bisect.bisect_right(before, x) / len(before) for x in {*own, *before})
        assert r.distance == pytest.approx(max(map(abs, gaps)), abs=0.02)
