"""Link texts whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join partitions vertically: the order of all shingles is cut into fragments, each fragment
counts partial overlaps, and the counts are summed. It does so twice.

First for single texts. A text can only have a partner if at least three quarters of its shingles
occur in another text; summing each fragment's shared shingles settles most of an ordinary corpus
without looking at pairs. The test is repeated among the texts that are left.

Then for pairs. Texts left over meet if they share one of their rarest shingles, as partners must.
Each fragment counts its shingles and tells the sets how rare they are: were the order of rare ones
left to chance, ever more unrelated texts would meet as the corpus grows. The texts of a small group are compared in one block: fragment by fragment, a matrix product counts
the overlaps of all its pairs. Pairs never become rows; a block hands on only enough links to keep
its connected texts together. Texts with equal sets are one class from the start.

A large group first faces a sample of its own texts, the pivots. Texts that link with pivots of one
class need no comparison with each other, and as 1 - similarity is a metric, a text can only link
with them if it is near one of those pivots itself. Texts that link with no pivot go on as a smaller
group with new pivots. Only where most texts link with no pivot are all pairs compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.documents import apart
from visitflow.llm.fragments import deal, gather, runs, starts_group
from visitflow.llm.textbytes import BLOCK_BYTES, Texts, mix, pieces, shingles
from visitflow.operators.marks import marked
from visitflow.sources.workspace import Workspace

PERCENT = 75
NEAR_PERCENT = 2 * PERCENT - 100  # two texts that link with each other or a third are this similar
BLOCK_TEXTS = 1024
FRAGMENT_COLUMNS = 2048
DEALT = "fragment int, set_id binary, times binary, value binary"
_DEALT = {"set_id": np.int64, "times": np.uint32, "value": np.uint32}
RANKED = f"{DEALT}, rank binary, source int"
COUNTED = "fragment int, set_id binary, value binary"
_COUNTED = {"set_id": np.int64, "value": np.uint32}


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each set of hashes; equal sets have equal numbers, 0 is the empty set."""
    out = np.zeros(len(sets), dtype=np.uint64)
    for k, s in enumerate(sets):
        if len(s):
            out[k] = mix(s).sum() + np.uint64(len(s))
    return np.where(out > 0, mix(out) | np.uint64(1), 0).view(np.int64)


def _sets(texts: Texts) -> list[np.ndarray]:
    texts = texts.lowered()
    return shingles(texts, texts.words())


def _places(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """A shingle's fragment and its value there."""
    return (hashes >> np.uint64(32)) % np.uint64(parts), hashes.astype(np.uint32)


def _pack(part: np.ndarray, set_id: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part: the sets with values there, how many each has, and the values' columns.

    A set's values must follow each other.
    """
    order = np.argsort(part.astype(np.uint16), kind="stable")
    part, set_id = part[order], set_id[order]
    first = np.flatnonzero(starts_group(part, set_id))
    times = np.diff(np.append(first, len(part))).astype(np.uint32)
    heads = deal(part[first], {"set_id": set_id[first], "times": times})
    values = deal(part, {name: column[order] for name, column in columns.items()})
    names = ["fragment", "set_id", "times", *columns]
    return pa.RecordBatch.from_arrays([*heads.columns, *values.columns[1:]], names=names)


def _deal_sets(ids: np.ndarray, sets: list[np.ndarray], parts: int) -> pa.RecordBatch:
    _, one = np.unique(ids, return_index=True)
    one = one[ids[one] != 0]
    chosen = [sets[k] for k in one]
    fragment, value = _places(np.concatenate([np.zeros(0, np.uint64), *chosen]), parts)
    return _pack(fragment, np.repeat(ids[one], [len(s) for s in chosen]), {"value": value})


def _gather_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(set_id, value) of every value in a fragment."""
    set_id, times, value = gather(table, _DEALT)
    return np.repeat(set_id, times), value


def _count_shared(table: pa.Table, parts: int) -> pa.Table:
    """How many shingles of this fragment each set shares with any other set, packed by set."""
    ids, times, values = gather(table, _DEALT)
    owner = np.repeat(np.arange(len(ids), dtype=np.int32), times)
    found, shared = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for k in range(8):  # an eighth of the values at a time takes less memory
        here = (values >> np.uint32(29)) == k
        set_id, value = ids[owner[here]], values[here]
        order = np.lexsort((set_id, value))
        set_id, value = set_id[order], value[order]
        new = starts_group(value, set_id)
        set_id, value = set_id[new], value[new]
        group, sets = runs(starts_group(value))
        more, count = np.unique(set_id[sets[group] > 1], return_counts=True)
        found, at = np.unique(np.concatenate((found, more)), return_inverse=True)
        shared = np.bincount(at, np.concatenate((shared, count)), len(found)).astype(np.int64)
    part = found.view(np.uint64) % np.uint64(parts)
    return pa.Table.from_batches([deal(part, {"set_id": found, "value": shared.astype(np.uint32)})])


def _sum_shared(table: pa.Table) -> pa.Table:
    set_id, shared = gather(table, _COUNTED)
    found, at = np.unique(set_id, return_inverse=True)
    return pa.table({"set_id": found, "shared": np.bincount(at, shared).astype(np.int64)})


def _rank_values(table: pa.Table, parts: int) -> pa.Table:
    """The values of this fragment with their ranks, packed by set: 0 if no other set has the value.

    Ranks grow with the logarithm of the number of sets, so that one byte holds any number.
    """
    set_id, value = _gather_sets(table)
    order = np.lexsort((set_id, value))
    new = starts_group(value[order], set_id[order])
    set_id, value = set_id[order][new], value[order][new]
    group, sets = runs(starts_group(value))
    rank = np.rint(8 * np.log2(sets)).astype(np.uint8)[group]
    order = np.argsort(set_id, kind="stable")
    set_id = set_id[order]
    part = set_id.view(np.uint64) % np.uint64(parts)
    packed = pa.Table.from_batches([_pack(part, set_id, {"value": value[order], "rank": rank[order]})])
    source = pa.repeat(table.column("fragment")[0], len(packed))
    return packed.append_column("source", source)


def _rarest(table: pa.Table) -> pa.Table:
    """The rarest values of each set that may have a partner, back in their fragments.

    Partners share one of them: a set has at most ``spare`` values that its partner lacks. That is one
    more than the similarity allows, as a few shingles of a long text may have the same value.
    """
    set_id, value = _gather_sets(table)
    (rank,) = gather(table, {"rank": np.uint8})
    lengths = [len(r.as_buffer()) for r in table.column("rank")]
    source = np.repeat(table.column("source").to_numpy(), lengths)
    order = np.lexsort((value, source, rank, set_id))
    set_id, value, rank, source = set_id[order], value[order], rank[order], source[order]
    group, size = runs(starts_group(set_id))
    place = np.arange(len(group)) - (np.cumsum(size) - size)[group]
    spare = size * (100 - PERCENT) // 100 + 1
    alone = np.bincount(group, rank == 0, len(size))
    keep = (rank > 0) & (place <= spare[group]) & (alone <= spare)[group]
    return pa.Table.from_batches([_pack(source[keep], set_id[keep], {"value": value[keep]})])


def _with_partners(dealt: DataFrame, parts: int) -> DataFrame:
    """(__set, shared): the shingles that each set shares with others, summed over all fragments."""
    partial = dealt.groupBy("fragment").applyInArrow(lambda t: _count_shared(t, parts), COUNTED)
    total = partial.groupBy("fragment").applyInArrow(_sum_shared, "set_id long, shared long")
    return total.withColumnRenamed("set_id", "__set")


def _enough(shared: str, size: str) -> Column:
    return F.col(shared) * 100 >= F.col(size) * PERCENT


def _overlaps(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """How many hashes each set on the left shares with each on the right."""
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    group, times = runs(starts_group(flat[order]))
    keep = times[group] > 1
    owner, column = owner[order][keep], group[keep]
    column = runs(starts_group(column))[0] if len(column) else column
    places = np.arange(len(sets))
    overlap = np.zeros((len(places[left]), len(places[right])), dtype=np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + FRAGMENT_COLUMNS, FRAGMENT_COLUMNS))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        has = np.zeros((len(sets), FRAGMENT_COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - k * FRAGMENT_COLUMNS] = 1
        overlap += has[left] @ has[right].T
    return overlap


def _similar(overlap: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sets with these overlaps and sizes have a Jaccard similarity of ``percent``."""
    return overlap.astype(np.int64) * (100 + percent) >= percent * (left[:, None] + right[None, :])


def _link_block(sets: list[np.ndarray], split: int) -> list[tuple[int, int]]:
    """Links that connect the linked sets of a block, as pairs of positions.

    With a ``split``, only pairs across it are compared; without (0) all pairs are.
    """
    sizes = np.array([len(s) for s in sets])
    left, right = (slice(0, split), slice(split, None)) if split else (slice(None), slice(None))
    return _forest(_similar(_overlaps(sets, left, right), sizes[left], sizes[right], PERCENT), split)


def _forest(linked: np.ndarray, offset: int) -> list[tuple[int, int]]:
    """A spanning forest of the links in a matrix, by breadth-first search over whole rows."""
    if not offset:
        left, out = np.ones(len(linked), dtype=bool), []
        for root in range(len(linked)):
            if not left[root]:
                continue
            left[root] = False
            queue = [root]
            while queue:
                reached = np.flatnonzero(linked[queue.pop()] & left)
                left[reached] = False
                out += [(root, int(k)) for k in reached]
                queue += reached.tolist()
        return out
    rows, columns = np.ones(linked.shape[0], dtype=bool), np.ones(linked.shape[1], dtype=bool)
    out = []
    for root in range(len(linked)):
        if not rows[root]:
            continue
        rows[root] = False
        queue = [(root, True)]
        while queue:
            at, is_row = queue.pop()
            line, left, shift = (linked[at], columns, offset) if is_row else (linked[:, at], rows, 0)
            reached = np.flatnonzero(line & left)
            left[reached] = False
            out += [(root, int(k) + shift) for k in reached]
            queue += [(int(k), not is_row) for k in reached]
    return out


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell of sorted (cell, side, set_id, hashes) rows; side 2 meets side 1 only.

    One cell is held at a time.
    """
    cell, rows, links = None, [], []
    for batch in batches:
        keys = (batch.column(i).to_pylist() for i in range(3))
        for at, side, set_id, hashes in zip(*keys, batch.column(3)):
            if at != cell:
                links += _link_rows(rows)
                cell, rows = at, []
            rows.append((side, set_id, np.frombuffer(hashes.as_buffer(), np.uint64)))
        yield _link_batch(links)
        links = []
    yield _link_batch(_link_rows(rows))


def _link_rows(rows: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
    sides = [side for side, *_ in rows]
    split = sides.index(2) if 2 in sides else 0
    if len(rows) < 2 or not (split or sides[0] == 0):
        return []
    return [(rows[i][1], rows[j][1]) for i, j in _link_block([hashes for *_, hashes in rows], split)]


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(cells: DataFrame) -> DataFrame:
    """(a, b): the links that (cell, side, set_id, hashes) rows give, cell by cell."""
    tasks = 4 * int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = cells.select("cell", "side", "set_id", "hashes").repartition(tasks, "cell")
    return rows.sortWithinPartitions("cell", "side", "set_id").mapInArrow(_link_cells, "a long, b long")


def _face_pivots(table: pa.Table) -> pa.Table:
    """The classes of pivots (side 1) that each text of a block (side 2) links with or is near to.

    Pivots that links connect are one class, named by its smallest set. All blocks of a group see
    the same pivots, so they agree on the classes.
    """
    table = table.sort_by([("side", "ascending"), ("set_id", "ascending")])
    ids = table.column("set_id").to_numpy()
    sets = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist()]
    sizes, n = np.array([len(s) for s in sets]), int((table.column("side").to_numpy() == 1).sum())
    linked = near = np.zeros((0, len(sets) - n), dtype=bool)
    names = ids[:0]
    if n:
        overlap = _overlaps(sets, slice(0, n), slice(None))
        alike = _similar(overlap, sizes[:n], sizes, PERCENT)
        label = np.arange(n)
        for root, k in _forest(alike[:, :n], 0):
            label[k] = root
        order = np.argsort(label, kind="stable")
        first = np.flatnonzero(starts_group(label[order]))
        names = ids[label[order][first]]
        linked = np.logical_or.reduceat(alike[order, n:], first, axis=0)
        close = _similar(overlap[:, n:], sizes[:n], sizes[n:], NEAR_PERCENT)
        near = np.logical_or.reduceat(close[order], first, axis=0) & ~linked

    def lists(which: np.ndarray) -> pa.Array:
        ends = np.append(0, np.cumsum(which.sum(axis=0)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[np.nonzero(which.T)[1]], pa.int64()))

    group = table.column("component").slice(n)
    return pa.table({"set_id": ids[n:], "component": group, "linked": lists(linked), "near": lists(near)})


def _meet(table: pa.Table) -> pa.Table:
    """Ties every set to the smallest one with which it shares a value of this fragment."""
    set_id, value = _gather_sets(table)
    order = np.lexsort((set_id, value))
    set_id, value = set_id[order], value[order]
    first = starts_group(value)
    group, _ = runs(first)
    pairs = np.unique(np.stack((set_id[first][group], set_id), axis=1), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pa.table({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def link_similar(docs: DataFrame, work: Workspace, parts: int) -> DataFrame:
    """(row, doc_id, n_shingles, component_id, component) of every document.

    ``component_id`` is the smallest doc_id that links lead to. Null texts and texts without words
    have no shingles and link with nothing. ``row`` is a hash of id and text,
    ``component`` names the group without regard to ids (null without shingles).
    """
    source = docs.select("doc_id", _row_key().alias("row"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(2)):
                sets = _sets(texts)
                own = [batch.column(i).slice(at, len(texts)) for i in (0, 1)]
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([*own, sizes, pa.array(set_ids(sets))], names=["doc_id", "row", "size", "set_id"])

    def deal_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0), 4 * BLOCK_BYTES):
                sets = _sets(texts)
                yield _deal_sets(set_ids(sets), sets, parts)

    def deal_known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(h.as_buffer(), np.uint64) for h in batch.column(1)]
            yield _deal_sets(batch.column(0).to_numpy(), sets, parts)

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch.column(0)):
                sets = _sets(texts)
                hashes = pa.array([s.tobytes() for s in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(sets)), hashes], names=["set_id", "hashes"])

    known = work.replace("documents", source.mapInArrow(describe, "doc_id long, row long, size long, set_id long"))
    classes = known.where("set_id <> 0").groupBy("set_id").agg(F.min("row").alias("row"), F.first("size").alias("size"))
    dealt = source.select("text").mapInArrow(deal_texts, DEALT)
    left = classes.join(_with_partners(dealt, parts), F.col("set_id") == F.col("__set")).where(_enough("shared", "size"))
    left = work.replace("candidates", left.select("row"))
    texts = marked(source.select("row", "text"), "row", left).where("marked").join(left, "row").select("text")
    sets = work.replace("sets", texts.mapInArrow(spell_out, "set_id long, hashes binary"))

    ranked = sets.mapInArrow(deal_known, DEALT).groupBy("fragment").applyInArrow(lambda t: _rank_values(t, parts), RANKED)
    rarest = ranked.groupBy("fragment").applyInArrow(_rarest, DEALT)
    met = rarest.groupBy("fragment").applyInArrow(_meet, "a long, b long")
    groups = connected_components(met, work, "groups").withColumnRenamed("node", "set_id")

    links = _link_groups(sets.join(groups, "set_id").dropDuplicates(["set_id"]), work)
    linked = connected_components(links, work, "links").withColumnRenamed("node", "set_id")
    least = known.where("set_id <> 0").groupBy("set_id").agg(F.min("doc_id").alias("least"))
    least = least.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    names = work.replace("least", least)
    best = names.groupBy("component").agg(F.min("least").alias("component_id"))
    names = names.join(best, "component").select("set_id", "component", "component_id")
    return known.join(names, "set_id", "left").select(
        "row",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        "component",
    )


def _link_groups(sets: DataFrame, work: Workspace) -> DataFrame:
    """(a, b): enough links to connect all linked sets of each group (``component``)."""
    sets = work.replace("grouped", sets.select("set_id", "hashes", "component", F.lit(None).cast("long").alias("before")))
    links, step = [], 0
    while True:
        size = sets.groupBy("component").agg(F.count("*").alias("texts"), F.first("before").alias("before"))
        halved = F.coalesce("before", 2 * F.col("texts")) >= 2 * F.col("texts")
        size = size.where(F.col("texts") > BLOCK_TEXTS).select("component", "texts", halved.alias("halved"))
        large = work.replace(f"large_{step}", size)
        own = sets.drop("before").join(F.broadcast(large), "component", "left")  # a row for a thousand texts at most
        small = own.where("texts is null")
        links.append(_links(small.select(F.col("component").alias("cell"), F.lit(0).alias("side"), "set_id", "hashes")))
        if not large.where("not halved").isEmpty():
            rest = work.replace(f"rest_{step}", own.where("not halved").select("set_id", "hashes", "component"))
            links.append(_links(_cells(rest)))
        if large.where("halved").isEmpty():
            break
        own = own.where("halved")
        faced = own.select("component", "texts", "set_id", "hashes", F.explode(_facing(step)).alias("at"))
        faced = faced.select("component", "at.block", "at.side", "set_id", "hashes").groupBy("component", "block")
        kinds = "set_id long, component long, linked array<long>, near array<long>"
        faced = work.replace(f"faced_{step}", faced.applyInArrow(_face_pivots, kinds))
        links.append(faced.select(F.explode("linked").alias("a"), F.col("set_id").alias("b")))
        visits = _visits(faced, sets, work, step)
        links.append(_links(visits))
        free = faced.where(F.size("linked") == 0).select("set_id")
        free = own.join(free, "set_id").select("set_id", "hashes", "component", F.col("texts").alias("before"))
        step += 1
        sets = work.replace(f"free_{step}", free)
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def _facing(step: int) -> Column:
    """Where a set of a large group is compared: in its own block, and as a pivot in every block."""
    blocks = F.ceil(F.col("texts") / BLOCK_TEXTS)
    own = F.struct(F.pmod(F.xxhash64("set_id"), blocks).alias("block"), F.lit(2).alias("side"))
    pivot = F.pmod(F.xxhash64("set_id", F.lit(step)), 2 * blocks) == 0
    every = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda k: F.struct(k.alias("block"), F.lit(1).alias("side")))
    return F.when(pivot, F.concat(F.array(own), every)).otherwise(F.array(own))


def _visits(faced: DataFrame, sets: DataFrame, work: Workspace, step: int) -> DataFrame:
    """(cell, side, set_id, hashes): texts near a class of pivots meet the texts linked with it.

    Texts that links already lead between don't meet.
    """
    home = F.get("linked", F.lit(0))
    merged = faced.where(F.size("linked") > 1).select(home.alias("a"), F.explode("linked").alias("b"))
    merged = connected_components(merged, work, f"classes_{step}")
    visits = faced.select("set_id", home.alias("home"), F.explode("near").alias("target"))
    for c in ("home", "target"):
        visits = visits.join(merged.toDF(c, f"{c}_class"), c, "left")
        visits = visits.withColumn(f"{c}_class", F.coalesce(f"{c}_class", c))
    visits = visits.where("home is null or home_class > target_class").select("set_id", "target")
    visits = work.replace(f"visits_{step}", visits)
    members = faced.where(F.size("linked") > 0).select("set_id", home.alias("target"))
    blocks = F.ceil(F.count("*") / BLOCK_TEXTS)
    plan = visits.groupBy("target").agg(blocks.alias("guests")).join(members.groupBy("target").agg(blocks.alias("hosts")), "target")

    def place(rows: DataFrame, side: int, own: str, other: str) -> DataFrame:
        rows = rows.join(plan, "target").withColumn(own, F.pmod(F.xxhash64("set_id"), F.col(own)))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        return rows.select("set_id", F.lit(side).alias("side"), F.xxhash64("target", "hosts", "guests").alias("cell"))

    rows = place(members, 1, "hosts", "guests").union(place(visits, 2, "guests", "hosts"))
    return rows.join(sets, "set_id").select("cell", "side", "set_id", "hashes")


def _cells(own: DataFrame) -> DataFrame:
    """(cell, side, set_id, hashes): the blocks of large groups' sets to compare.

    Groups are cut by set size, as partners differ by a quarter at most, and by a hash of the set;
    every two blocks that may hold partners share a cell.
    """
    band = F.floor(F.log(F.octet_length("hashes") / 8) / F.log(F.lit(100 / PERCENT)) + 1e-9)
    own = own.withColumn("band", band)
    bands = own.groupBy("component", "band").count()
    blocks = F.ceil(F.col("count") / BLOCK_TEXTS)
    bands = bands.select("component", "band", blocks.alias("blocks"))
    after = bands.select("component", (F.col("band") - 1).alias("band"), F.col("blocks").alias("blocks_after"))
    before = bands.select("component", (F.col("band") + 1).alias("band"), F.col("blocks").alias("blocks_before"))
    plan = bands.join(after, ["component", "band"], "left").join(before, ["component", "band"], "left")
    rows = own.join(F.broadcast(plan), ["component", "band"]).withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))

    def cell(band: Column, one: Column, other: Column) -> Column:
        return F.xxhash64("component", band, one, other)

    def upto(n: Column) -> Column:
        return F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>"))

    def at(band: Column, side: Column, one: Column, other: Column) -> Column:
        return F.struct(cell(band, one, other).alias("cell"), side.cast("int").alias("side"))

    b, block = F.col("band"), F.col("block")
    same = F.transform(
        upto(F.col("blocks")),
        lambda k: at(b * 2, F.when(k == block, 0).when(k > block, 1).otherwise(2), F.least(k, block), F.greatest(k, block)),
    )
    upward = F.transform(upto(F.coalesce("blocks_after", F.lit(0))), lambda k: at(b * 2 + 1, F.lit(1), block, k))
    downward = F.transform(upto(F.coalesce("blocks_before", F.lit(0))), lambda k: at(b * 2 - 1, F.lit(2), k, block))
    cells = F.concat(same, upward, downward)
    return rows.select("set_id", "hashes", F.explode(cells).alias("at")).select("at.*", "set_id", "hashes")


def keep_one_of_each(docs: DataFrame, work: Workspace, parts: int) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest id.

    Documents without words all stay; rows equal in id and text count as one document.
    """
    steps = Workspace.for_run(docs.sparkSession, "links")
    linked = work.replace("linked", link_similar(docs, steps, parts).withColumn("group", F.coalesce("component", "row")))
    steps.delete()  # before whole texts are shuffled
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("best")
    groups = linked.groupBy("group").agg(best, F.count("*").alias("rows")).where("rows > 1")
    groups = work.replace("shared_groups", groups.select("group", F.col("best.row").alias("best")))
    crowd = linked.join(groups, "group").select("row")
    rows, back = apart(docs.withColumn("__row", _row_key()), "__row")
    names = ["__row", *rows.columns[:-1]]
    rows = marked(rows, "__row", crowd)
    alone = rows.where("not marked").select(*names)
    # A few documents of no group pass as marked, too: they are their own best.
    kept = linked.join(groups, "group", "left").where("best is null or best = row").select(F.col("row").alias("__row"))
    rows = rows.where("marked").select(*names).repartition(parts, "__row").join(kept.distinct(), "__row")
    rows = rows.dropDuplicates(["__row"])
    return alone.unionByName(rows).select(*back[:-1])
