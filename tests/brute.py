"""Plain-Python versions of the reports over a small table, for checking the Spark plans."""

from __future__ import annotations

import collections
import datetime as dt

import pyarrow.parquet as pq

INTERACTIONS = ("Quickview Click", "Product Click")
CART = "Add to Cart"


def load_visits(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def unique_visits(visits: list[dict]) -> list[dict]:
    """The kept copy of each (fullVisitorId, visitId): smallest date, start, number, hit count."""
    best = {}
    for v in visits:
        key = (v["fullVisitorId"], v["visitId"])
        rank = (v["date"], v["visitStartTime"], v["visitNumber"], len(v["hits"] or []))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, v)
    return [v for _, v in best.values()]


def event_rows(visits: list[dict]) -> list[dict]:
    rows = []
    for v in visits:
        for h in v["hits"] or []:
            if h["type"] != "EVENT":
                continue
            action = (h["eventInfo"] or {}).get("eventAction")
            for p in (h["product"] or [None]):
                rows.append({
                    "visitor": v["fullVisitorId"], "visit": v["visitId"], "start": v["visitStartTime"],
                    "action": action, "sku": p["productSKU"] if p else None,
                    "source": (v["trafficSource"] or {}).get("source"),
                    "medium": (v["trafficSource"] or {}).get("medium"),
                })
    return rows


def sku_conversion(events: list[dict]) -> dict:
    seen, bought = collections.defaultdict(set), collections.defaultdict(set)
    for e in events:
        if e["sku"] is None:
            continue
        if e["action"] in INTERACTIONS:
            seen[e["sku"]].add(e["visitor"])
        elif e["action"] == CART:
            bought[e["sku"]].add(e["visitor"])
    return {s: (len(u), len(u & bought[s])) for s, u in seen.items()}


def channel_conversion(visits: list[dict]) -> dict:
    out = collections.defaultdict(lambda: [0, 0, 0])
    for v in visits:
        ts = v["trafficSource"] or {}
        key = (ts.get("source"), ts.get("medium"))
        carts = [h for h in (v["hits"] or []) if h["type"] == "EVENT" and (h["eventInfo"] or {}).get("eventAction") == CART]
        out[key][0] += 1
        out[key][1] += 1 if carts else 0
        out[key][2] += sum((p["productPrice"] or 0) for h in carts for p in (h["product"] or []))
    return {k: tuple(x) for k, x in out.items()}


def orders(visits: list[dict]) -> dict:
    """transactionId -> (visitor, start, visitId, revenue, source, medium)."""
    best = {}
    for v in visits:
        ts = v["trafficSource"] or {}
        for h in v["hits"] or []:
            t = h["transaction"]
            if h["type"] != "TRANSACTION" or not t or t["transactionId"] is None:
                continue
            rank = (v["visitStartTime"], v["visitId"], h["hitNumber"])
            rec = (v["fullVisitorId"], v["visitStartTime"], v["visitId"], t["transactionRevenue"] or 0,
                   ts.get("source"), ts.get("medium"))
            if t["transactionId"] not in best or rank < best[t["transactionId"]][0]:
                best[t["transactionId"]] = (rank, rec)
    return {k: r for k, (_, r) in best.items()}


def attribution(visits: list[dict], model: str, lookback: int = 30 * 86400) -> dict:
    by_visitor = collections.defaultdict(list)
    for v in visits:
        ts = v["trafficSource"] or {}
        by_visitor[v["fullVisitorId"]].append((v["visitStartTime"], v["visitId"], ts.get("source"), ts.get("medium")))
    credit = collections.defaultdict(lambda: [0.0, 0.0])
    for visitor, start, visit_id, revenue, src, med in orders(visits).values():
        touches = sorted(t for t in by_visitor[visitor] if t[0] >= start - lookback and (t[0], t[1]) <= (start, visit_id))
        if model == "first":
            picks = [(touches[0], 1.0)]
        elif model == "last":
            nd = [t for t in touches if t[2] != "(direct)"]
            picks = [(nd[-1] if nd else (start, visit_id, src, med), 1.0)]
        else:
            picks = [(t, 1.0 / len(touches)) for t in touches]
        for t, share in picks:
            credit[(t[2], t[3])][0] += share
            credit[(t[2], t[3])][1] += share * revenue
    return {k: tuple(x) for k, x in credit.items()}


def resessionize(visits: list[dict], gap: int = 1800) -> dict:
    by_visitor = collections.defaultdict(list)
    for v in visits:
        hits = v["hits"] or []
        times = [h["time"] for h in hits if h["time"] is not None]
        end = v["visitStartTime"] + (max(times) / 1000 if times else 0)
        by_visitor[v["fullVisitorId"]].append((v["visitStartTime"], v["visitId"], end, len(hits)))
    out = {}
    for visitor, vs in by_visitor.items():
        vs.sort()
        n, latest = 0, None
        for start, _, end, hits in vs:
            if latest is None or start > latest + gap:
                n += 1
                out[(visitor, n)] = [start, 0, 0]
            out[(visitor, n)][1] += 1
            out[(visitor, n)][2] += hits
            latest = end if latest is None else max(latest, end)
    return {k: (dt.datetime.fromtimestamp(s, dt.timezone.utc).replace(tzinfo=None), a, b) for k, (s, a, b) in out.items()}


def visit_sets(events: list[dict], actions) -> dict:
    sets = collections.defaultdict(set)
    for e in events:
        if e["sku"] is not None and e["action"] in actions:
            sets[(e["visitor"], e["visit"])].add(e["sku"])
    return sets


def pair_counts(sets: dict) -> collections.Counter:
    c = collections.Counter()
    for s in sets.values():
        items = sorted(s)
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                c[(items[i], items[j])] += 1
    return c


def components(edges) -> dict:
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}
