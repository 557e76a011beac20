import math
import random

import pytest
from pyspark.sql import functions as F

from visitflow.llm import vector_search

SCHEMA = "vec_id long, embedding array<double>, row string, cell int"


def plain(rows, step, k):
    """Every query against every other row."""
    fit = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None]
    out = []
    for a, (query, u) in enumerate(fit):
        if query % step == 0:
            pairs = [
                (-sum(x * y for x, y in zip(u, v)), other)
                for b, (other, v) in enumerate(fit)
                if a != b and len(u) == len(v)
            ]
            out += [(query, rank, other, -s) for rank, (s, other) in enumerate(sorted(pairs)[:k], 1)]
    return sorted(out)


def found(spark, rows, work, step=3, k=4):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, vector_search.nearest(table, F.col("vec_id") % step == 0, work, 4, k).collect()))


def cluster(seed, n, dims):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(dims)] for _ in range(5)]
    return [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)], "x", i) for i in range(n)]


@pytest.mark.parametrize("sizes", [(4096, 16384, 256, 16), (7, 10, 3, 2)])
def test_matches_all_pairs(spark, work, monkeypatch, sizes):
    for name, size in zip(("PACK", "BLOCK", "TILE", "GROUP"), sizes):
        monkeypatch.setattr(vector_search, name, size)
    rows = cluster(1, 150, 10)
    rows += [(1000 + i, [0.5] * 10, None, None) for i in range(12)]  # ties
    rows += [(3, rows[3][1], "again", 1), (6, [1.0, 2.0], "short", 1), (7, [3.0, -1.0], "short", 1), (9, [], "", 1)]
    assert found(spark, rows, work) == plain(rows, 3, 4)


def test_large_components_stay_exact(spark, work):
    rng = random.Random(2)
    for size in (300.0, 1e5, 1e6):
        rows = [(i, [rng.uniform(-size, size) for _ in range(6)], "x", 0) for i in range(40)]
        assert found(spark, rows, work) == plain(rows, 3, 4)
    rows = [(0, [1e300, 1.0], "x", 0), (1, [1e300, -1.0], "x", 0), (2, [-1e300, 1.0], "x", 0)]
    assert [r[2] for r in found(spark, rows, work)] == [1, 2]


def test_unfit_vectors_take_no_part(spark, work):
    good = cluster(3, 10, 4)
    bad = [(12, None, "x", 0), (15, [1.0, None, 1.0, 1.0], "x", 0), (18, [math.nan] * 4, "x", 0)]
    bad += [(21, [math.inf, 0.0, 0.0, 0.0], "x", 0), (None, [9.0] * 4, "x", 0)]
    assert found(spark, good + bad, work) == plain(good, 3, 4)
    assert found(spark, bad, work) == []
    assert found(spark, [], work) == []
