"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors are stored in packs of some thousand, one row for each dimension, so that a few dimensions
of all of them can be read alone. A search adds up scores one group of dimensions at a time. After
each group it knows what the remaining dimensions can still add at most (the product of the
remaining lengths), and it moves on with only those vectors that can still reach some query's best.

Queries are dealt into blocks and packs into slots. Each pair of block and slot is one unit of
work, whose task holds the block and streams the packs past it; so memory depends neither on the
number of vectors nor on that of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.sources.workspace import Workspace

PACK = 4096  # vectors in a pack
BLOCK = 16384  # queries held by a task
TILE = 256  # queries scored together
GROUP = 16  # dimensions added between two looks at the bounds

_PACKED = "dims int, slot long, kind string, n int, queries int, rows binary, ids binary, asked binary, units binary"


def _pack(scale: float):
    """Turn batches of (row, id, asked, vector) into packs of vectors of equal width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, key, asked, vector = batch.columns
            vector = vector.cast(pa.list_(pa.float64()))
            width = pc.fill_null(pc.list_value_length(vector), 0).to_numpy(zero_copy_only=False)
            values = pc.fill_null(vector.flatten(), math.nan).to_numpy(zero_copy_only=False)
            first = np.concatenate(([0], np.cumsum(width)))
            unfit = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
            fit = (unfit[first[1:]] == unfit[first[:-1]]) & pc.is_valid(vector).to_numpy(zero_copy_only=False)
            fit &= pc.is_valid(key).to_numpy(zero_copy_only=False)
            row, key = row.to_numpy(), pc.fill_null(key, 0).to_numpy(zero_copy_only=False)
            asked = pc.fill_null(asked, False).to_numpy(zero_copy_only=False)
            for dims in np.unique(width[fit]).tolist():
                same = np.flatnonzero(fit & (width == dims))
                for a in range(0, len(same), PACK):
                    at = same[a : a + PACK]
                    units = np.floor(values[first[at] + np.arange(dims)[:, None]] * scale)
                    yield _packed(dims, row[at], key[at], asked[at], _small(units, dims))

    return run


def _small(units: np.ndarray, dims: int) -> np.ndarray:
    """Whole numbers in the smallest type that holds them; scores of the largest still fit a long."""
    most = np.abs(units).max(initial=0)
    if most < 128:
        return units.astype(np.int8)
    if most < 32768:
        return units.astype(np.int16)
    limit = math.isqrt((2**63 - 1) // max(1, dims))
    return np.clip(units, -float(limit), float(limit)).astype(np.int64).clip(-limit, limit)


def _packed(dims: int, rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
    # Rows are numbered by partition and place: this sum deals packs out evenly.
    slot = (int(rows[0]) >> 33) + (int(rows[0]) & ((1 << 33) - 1)) // PACK if len(rows) else 0
    columns = {
        "dims": pa.array([dims], pa.int32()),
        "slot": pa.array([slot], pa.int64()),
        "kind": pa.array([units.dtype.str]),
        "n": pa.array([len(rows)], pa.int32()),
        "queries": pa.array([int(asked.sum())], pa.int32()),
    }
    for name, values in {"rows": rows, "ids": ids, "asked": asked, "units": units}.items():
        columns[name] = pa.array([np.ascontiguousarray(values).tobytes()], pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def _unpack(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, ...]:
    """Row numbers, ids, query flags and units (dimensions x vectors) of a pack."""
    field = {name: batch.column(name)[i].as_py() for name in ("dims", "kind", "n", "rows", "ids", "asked", "units")}
    units = np.frombuffer(field["units"], field["kind"]).reshape(field["dims"], field["n"])
    flat = (np.frombuffer(field[name], kind) for name, kind in (("rows", "i8"), ("ids", "i8"), ("asked", "?")))
    return *flat, units


def _only_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs that hold nothing but the queries of the given ones."""
    for batch in batches:
        for i in range(batch.num_rows):
            rows, ids, asked, units = _unpack(batch, i)
            yield _packed(len(units), rows[asked], ids[asked], asked[asked], units[:, asked])


def _remaining(units: np.ndarray) -> np.ndarray:
    """Length of each vector from every dimension on: row d leaves out the first d dimensions."""
    squares = np.square(units, dtype=np.float64)
    left = np.zeros((len(units) + 1, units.shape[1]))
    left[:-1] = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(left)


class _Block:
    """A block of queries with the best vectors that each has met so far."""

    def __init__(self, packs: list[tuple[np.ndarray, ...]], k: int):
        self.k = k
        rows, ids, _, units = zip(*packs)
        self.rows, self.ids, self.units = np.concatenate(rows), np.concatenate(ids), np.concatenate(units, axis=1)
        order = np.argsort(self.rows)
        self.rows, self.ids, self.units = self.rows[order], self.ids[order], self.units[:, order]
        self.left = _remaining(self.units)
        self.most = int(np.abs(self.units.astype(np.int64)).max(initial=0))
        n = len(self.rows)
        # One entry for each vector among the best of a query; sorted by query, then best first.
        self.owner, self.score, self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = np.full(n, -math.inf)  # the k-th best score of each query

    def meet(self, rows: np.ndarray, ids: np.ndarray, units: np.ndarray) -> None:
        """Score a pack of vectors against all queries."""
        left = _remaining(units)
        top = len(units) * self.most * int(np.abs(units.astype(np.int64)).max(initial=0))
        # Sums of whole numbers are exact in floats up to these sizes, and floats multiply fastest.
        kind = np.float32 if top < 2**24 else np.float64 if top < 2**53 else np.int64
        units = units.astype(kind)
        at = np.searchsorted(self.rows, rows).clip(max=len(self.rows) - 1)
        itself = np.full(len(self.rows), -1)
        mine = np.flatnonzero(self.rows[at] == rows)
        itself[at[mine]] = mine
        new = [self._tile(slice(a, a + TILE), units, left, itself, kind) for a in range(0, len(self.rows), TILE)]
        owner, place, score = (np.concatenate(part) for part in zip(*new))
        self._keep(owner, score, ids[place])

    def _tile(self, tile: slice, units: np.ndarray, left: np.ndarray, itself: np.ndarray, kind: type):
        """(query, place in the pack, score) of vectors that may be among the best of a query."""
        queries, rest, least = self.units[:, tile].T.astype(kind), self.left[:, tile], self.least[tile]
        alive = np.arange(units.shape[1])
        score = np.zeros((len(queries), len(alive)), kind)
        # Bounds are rounded: the slack keeps vectors that only rounding would exclude.
        safe = least - 1 - 1e-6 * rest[0] * left[0].max(initial=0)
        for d in range(0, len(units), GROUP):
            score += queries[:, d : d + GROUP] @ units[d : d + GROUP]
            end = min(d + GROUP, len(units))
            if end < len(units):
                reach = score + np.outer(rest[end], left[end]).astype(np.float32 if kind is np.float32 else np.float64)
                hopeful = (reach >= safe[:, None]).any(axis=0)
                if hopeful.mean() < 0.75:
                    alive, score = alive[hopeful], score[:, hopeful]
                    units, left = units[:, hopeful], left[:, hopeful]
        own = itself[tile]
        other = alive[None, :] != own[:, None]
        if len(alive) > self.k + 1:
            # At most one of the k + 1 best is the query itself.
            kth = np.partition(score, len(alive) - self.k - 1, axis=1)[:, -self.k - 1]
            least = np.maximum(least, kth)
        query, place = np.nonzero((score >= least[:, None]) & other)
        return query + tile.start, alive[place], score[query, place].astype(np.int64)

    def _keep(self, owner: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        owner, score = np.concatenate((self.owner, owner)), np.concatenate((self.score, score))
        found = np.concatenate((self.found, found))
        order = np.lexsort((found, -score, owner))
        owner = owner[order]
        rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
        order = order[rank < self.k]
        last = owner[rank == self.k - 1]
        self.owner, self.score, self.found = owner[rank < self.k], score[order], found[order]
        self.least[last] = self.score[np.searchsorted(self.owner, last, side="right") - 1]

    def best(self) -> pa.RecordBatch:
        """One row for each query that met a vector: its best, in order."""
        have, first = np.unique(self.owner, return_index=True)
        offsets = pa.array(np.append(first, len(self.owner)), pa.int32())
        near = pa.StructArray.from_arrays([pa.array(-self.score), pa.array(self.found)], ["away", "id"])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.rows[have]), pa.array(self.ids[have]), pa.ListArray.from_arrays(offsets, near)],
            names=["row", "query_id", "near"],
        )


def _search(k: int):
    """Stream sorted rows of (cell, dims, side, pack): a cell's queries come first, then its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, packs, block = None, [], None
        for batch in batches:
            keys = zip(*(batch.column(name).to_pylist() for name in ("cell", "dims", "side")))
            for i, (*place, side) in enumerate(keys):
                if place != cell:
                    if block:
                        yield block.best()
                    cell, packs, block = place, [], None
                if side == 0:
                    packs.append(_unpack(batch, i))
                elif packs:
                    block = block or _Block(packs, k)
                    rows, ids, _, units = _unpack(batch, i)
                    block.meet(rows, ids, units)
        if block:
            yield block.best()

    return run


def nearest(
    vectors: DataFrame,
    asked: Column,
    work: Workspace,
    parts: int,
    k: int = 20,
    scale: float = 64,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` vectors with the highest score for each query.

    Queries are the rows where ``asked`` holds; they are compared with all other rows. The score is
    the inner product of both vectors after each component x became floor(scale * x). Ties go to
    the smaller key. Rows with equal keys are different vectors, and each asks for itself.

    Vectors that are null or hold a null, NaN or infinite component take no part, nor do rows
    without a key. Vectors only meet others of the same length. Components so large that a score
    could leave the range of a long count as the largest that can't. An empty table, or one
    without queries, gives no rows. ``parts`` is the number of tasks to aim for.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(f"`{key}`").cast("long").alias("id"),
        asked.alias("asked"),
        F.col(f"`{vector}`").alias("vector"),
    )
    packs = work.replace("packs", rows.mapInArrow(_pack(scale), _PACKED))
    count, queries = packs.agg(F.count("*"), F.coalesce(F.sum("queries"), F.lit(0))).first()
    blocks = max(1, math.ceil(queries / BLOCK))
    slots = max(1, min(count, math.ceil(2 * parts / blocks)))
    block = F.pmod(F.xxhash64("rows"), F.lit(blocks))
    questions = packs.where("queries > 0").mapInArrow(_only_queries, _PACKED)
    questions = questions.select(
        F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("slot"), block.alias("block"), F.lit(0).alias("side"), *_BODY
    )
    others = packs.select(
        F.pmod("slot", F.lit(slots)).alias("slot"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(1).alias("side"),
        *_BODY,
    )
    cells = questions.unionByName(others).withColumn("cell", (F.col("block") * slots + F.col("slot")).cast("int"))
    cells = cells.repartitionById(min(parts, blocks * slots), F.pmod("cell", F.lit(min(parts, blocks * slots))))
    found = cells.sortWithinPartitions("cell", "dims", "side").mapInArrow(
        _search(k), "row long, query_id long, near array<struct<away: long, id: long>>"
    )
    # Each slot has sent its k best of a query: at most 2 * parts short lists meet here.
    best = found.groupBy("row", "query_id").agg(F.flatten(F.collect_list("near")).alias("near"))
    ranked = best.select("query_id", F.posexplode(F.slice(F.array_sort("near"), 1, k)).alias("place", "hit"))
    return ranked.select(
        "query_id",
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("hit.id").alias(key),
        (-F.col("hit.away")).alias("score"),
    )


_BODY = ["dims", "kind", "n", "rows", "ids", "asked", "units"]
