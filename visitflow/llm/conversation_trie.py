"""Which conversations begin alike: the prefix trie of their turns.

Conversations are sorted by their turns and cut into shards of neighbours. A shard numbers its
conversations and indexes them vertically: for every position and turn, a bitset of those that have
this turn there. The trie unfolds depth first from the set of all: a node's children are the
intersections of its bitset with the postings at the next position.

Neighbours share prefixes, so nearly every node lies within one shard and is finished there. Only
nodes on the way to a shard's first or last conversation may go on next door. These few leave the
shard as pieces, under a digest of their prefix, and Spark adds them up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.sources.workspace import Workspace

CONVERSATIONS = 4096  # in a shard
TURNS = 1 << 16  # in a shard of more than one conversation
DIGEST = 32  # characters that stand for a turn

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = {
    "conv_id": pa.int64(),
    "depth": pa.int64(),
    "parent_conv_id": pa.int64(),
    **dict.fromkeys(COUNTS, pa.int64()),
    "ends_sha256": pa.string(),
    # Where a piece, or the piece above a finished node, lies: on the way to the first (0) or
    # last (1) conversation of the shard.
    "shard": pa.int64(),
    "side": pa.int32(),
    # Pieces only: the prefix, the prefix above, bytes of the last text, conversations that end.
    "key": pa.binary(),
    "parent_key": pa.binary(),
    "bytes": pa.int64(),
    "ends": pa.list_(pa.int64()),
}
_NODE_DDL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, shard long, side int, key binary, parent_key binary, "
    "bytes long, ends array<long>"
)


def gather_turns(conversations: DataFrame, *keys: str) -> DataFrame:
    """One row for each conversation: ``keys``, conv_id and its ``turns`` (role, text) in order.

    Rows are ordered by ``turn``, null first, and those of equal turn by role, then text. A null
    role or text becomes empty; rows without a conv_id are left out. ``keys`` are columns that are
    the same for all rows of a conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role, text)
    rows = conversations.where("conv_id is not null").groupBy(*keys, "conv_id").agg(F.collect_list(row).alias("rows"))
    turns = F.transform(F.sort_array("rows"), lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return rows.select(*keys, "conv_id", turns.alias("turns"))


def _members(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


def _keys(path: list[str]) -> list[bytes]:
    """A digest of every prefix of ``path``, the empty one first."""
    keys = [b""]
    for turn in path:
        keys.append(blake2b(keys[-1] + turn.encode(), digest_size=16).digest())
    return keys


def _unfold(paths: list[list[str]]) -> list[tuple[int, int, int, int]]:
    """(members, depth, parent's place in this list, those that end here) of every trie node."""
    postings, ended = defaultdict(int), defaultdict(int)
    for i, path in enumerate(paths):
        for place in enumerate(path):
            postings[place] |= 1 << i
        ended[len(path)] |= 1 << i
    nodes, stack = [], [((1 << len(paths)) - 1, 0, -1)]
    while stack:
        members, depth, parent = stack.pop()
        ends = members & ended.get(depth, 0)
        rest = members ^ ends
        while rest:
            one = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, paths[one][depth]]
            stack.append((child, depth + 1, len(nodes)))
            rest ^= child
        nodes.append((members, depth, parent, ends))
    return nodes


def _shard_nodes(shard: int, ids: list[int], paths: list[list[str]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Rows of _NODE: the shard's finished nodes, and its pieces of the others."""
    first, last = 1, 1 << (len(ids) - 1)
    keys = _keys(paths[0]), _keys(paths[-1])
    nodes = _unfold(paths)
    least = [min((ids[i] for i in _members(ends)), default=None) for *_, ends in nodes]
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for at in range(len(nodes) - 1, -1, -1):  # children before their parents
        members, depth, parent, _ = nodes[at]
        finished = not members & (first | last)
        if finished:
            leaves[at] += not children[at]
            saved[at] += (members.bit_count() - 1) * _last_bytes(sizes, members, depth)
        if parent >= 0:
            least[parent] = least[at] if least[parent] is None else min(least[parent], least[at])
            if finished:
                children[parent] += 1
                leaves[parent] += leaves[at]
                saved[parent] += saved[at]
    for at, (members, depth, parent, ends) in enumerate(nodes):
        counts = (members.bit_count(), children[at], leaves[at], saved[at])
        over = nodes[parent][0] if parent >= 0 else 0
        ending = [ids[i] for i in _members(ends)]
        if not members & (first | last):
            digest = sha256(",".join(map(str, sorted(ending))).encode()).hexdigest()
            place = (shard, 0 if over & first else 1) if over & (first | last) else (None, None)
            above = None if over & (first | last) else least[parent]
            yield least[at], depth, above, *counts, digest, *place, None, None, None, None
            continue
        side = 0 if members & first else 1
        prefix = keys[side][depth], keys[side][depth - 1] if depth else None, _last_bytes(sizes, members, depth)
        yield least[at], depth, None, *counts, None, shard, side, *prefix, ending
        if side == 0 and members & last and first != last:
            # Both ways share this node; it counts once, but what lies on the second adds to it.
            yield None, depth, None, 0, 0, 0, 0, None, shard, 1, *prefix, []


def _last_bytes(sizes: list[list[int]], members: int, depth: int) -> int:
    return sizes[(members & -members).bit_length() - 1][depth - 1] if depth else 0


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids, paths, sizes = (column.to_pylist() for column in batch.columns)
        paths = [[p[a : a + DIGEST] for a in range(0, len(p), DIGEST)] for p in paths]
        start = 0
        while start < len(ids):
            end, turns = start + 1, len(paths[start])
            while end < min(len(ids), start + CONVERSATIONS) and turns + len(paths[end]) <= TURNS:
                turns += len(paths[end])
                end += 1
            rows = _shard_nodes(number, ids[start:end], paths[start:end], sizes[start:end])
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), _NODE.values())]
            yield pa.RecordBatch.from_arrays(columns, names=list(_NODE))
            start, number = end, number + 1


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key of rows (key, ends) sorted by key, then ids."""
    current, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": pa.array([current], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for key, ends in zip(*(column.to_pylist() for column in batch.columns)):
            text = ",".join(map(str, ends)).encode()
            if key == current:
                digest.update(b"," + text)
                continue
            if digest:
                yield row()
            current, digest = key, sha256(text)
    if digest:
        yield row()


def _join_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes that several shards hold, and the smallest member at every piece's place."""
    place = ["shard", "side", "depth"]
    nodes = pieces.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.first("parent_key").alias("parent_key"),
        F.first("bytes").alias("bytes"),
        F.min(F.struct(*place)).alias("at"),
    )
    below = nodes.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    nodes = nodes.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # A node's own leaf and savings are booked at one of its pieces. Summed from the far end of each
    # way, and then over all pieces of a node, they reach every node above.
    own = nodes.select(
        *[F.col(f"at.{c}").alias(c) for c in place],
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saving"),
    )
    onward = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    sums = pieces.join(own, place, "left").select(
        "key",
        F.sum(F.col("n_leaves") + F.coalesce("leaf", F.lit(0))).over(onward).alias("n_leaves"),
        F.sum(F.col("saved_tokens") + F.coalesce("saving", F.lit(0))).over(onward).alias("saved_tokens"),
    )
    sums = sums.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    ends = pieces.where(F.size("ends") > 0).select("key", "ends")
    ends = ends.repartition("key").sortWithinPartitions("key", F.col("ends")[0])
    ends = ends.mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    above = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(sums, "key").join(ends, "key", "left").join(above, "parent_key", "left")
    whole = whole.withColumn("depth", F.col("at.depth"))
    whole = whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return whole, pieces.select("key", *place).join(nodes.select("key", "conv_id"), "key").drop("key")


def prefix_nodes(conversations: DataFrame, work: Workspace) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (conv_id, turns).

    A node is a distinct sequence of first turns; the root is the empty one. ``conv_id`` is the
    smallest of the conversations that begin with it, ``parent_conv_id`` that of the node one turn
    shorter, and ``n_convs`` their number. ``n_children`` counts the nodes one turn longer,
    ``n_leaves`` the childless nodes from this one on. ``saved_tokens`` is what sharing saves from
    this node on: for every node, the bytes of its last text once for each conversation after the
    first. ``ends_sha256`` is the SHA-256 of the ids, ascending and joined by commas, of the
    conversations that end here.

    Turns are equal if role and text are. A conversation without turns belongs to the root; without
    any conversation there is no node. A conversation is held whole, as some 100 bytes a turn. The
    ids that end at one node are hashed by one task, which streams them.
    """
    turn = F.transform(
        F.coalesce("turns", F.array()),
        lambda t: F.substring(F.sha2(F.concat_ws(":", F.length(t["role"]), t["role"], t["text"]), 256), 1, DIGEST),
    )
    paths = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.array_join(turn, "").alias("path"),
        F.transform(F.coalesce("turns", F.array()), lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"),
    )
    dealt = work.replace("paths", paths).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = work.replace("nodes", dealt.select("conv_id", "path", "sizes").mapInArrow(_shards, _NODE_DDL))
    whole, places = _join_pieces(nodes.where("key is not null"))
    above = places.select("shard", "side", (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("outer"))
    inner = nodes.where("key is null").join(above, ["shard", "side", "depth"], "left")
    inner = inner.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "outer"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    return inner.select(*columns).unionByName(whole.select(*columns))
