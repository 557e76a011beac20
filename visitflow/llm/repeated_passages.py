"""Remove passages of 200 or more bytes that occur anywhere else in the corpus.

Prefix-free parsing cuts texts into phrases where a rolling hash says so: each 200-byte string
points at its inner 100-byte string with the smallest hash, and neighbours that point at the same
place form one phrase. Equal strings lie in phrases with equal triggers wherever they occur, so
repeats are found in the dictionary of phrases instead of in the corpus:

- a phrase that occurs twice as a whole repeats all its strings;
- a trigger that occurs once has no repeats at all, which settles most of an ordinary corpus;
- phrases that share a trigger but differ compare their own 200-byte strings.

Only the last kind needs text again, and only the phrases' own. Their strings are hashed in chunks of
a few megabytes, and each chunk asks once for every hash whether another chunk has it too. So a passage
that many documents share, each with other text around it, is spread over all fragments.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.fragments import deal, gather, runs, starts_group
from visitflow.llm.textbytes import BLOCK_BYTES, Texts, mix, pieces, prefix_sums, range_hashes
from visitflow.sources.workspace import Workspace

LENGTH = 200
TRIGGER = 100
_CHOICES = LENGTH - TRIGGER + 1
_PLACE = np.uint64((1 << 24) - 1)
_PACKED = {"trigger": np.uint32, "phrase": np.uint64, "row": np.int64, "start": np.uint32, "count": np.uint8}
_CUT = {"row": np.int64, "start": np.uint32, "count": np.uint8, "role": np.uint8}
ALL, ASKS, ANSWERS = 1, 2, 3  # repeats as a whole; compares its strings; is only compared with


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def phrases(texts: Texts) -> tuple[np.ndarray, ...]:
    """Trigger and phrase hashes, text number, first string's start and number of strings."""
    found = []
    for base in range(0, len(texts.data), BLOCK_BYTES - LENGTH):
        data = texts.data[base : base + BLOCK_BYTES - 1]
        if len(data) < LENGTH:
            break
        sums, down = prefix_sums(data)
        inner = mix((sums[TRIGGER:] - sums[:-TRIGGER]) * down[: len(data) - TRIGGER + 1])
        place = _PLACE - np.arange(len(inner), dtype=np.uint64)
        best = _PLACE - (_smallest((inner & ~_PLACE) | place, _CHOICES) & _PLACE)
        best = best[: BLOCK_BYTES - LENGTH]
        ends = np.minimum(texts.offsets[1:] - base - LENGTH + 1, len(best))
        starts = np.clip(texts.offsets[:-1] - base, 0, None)
        whole = ends > starts
        inside = np.zeros(len(best) + 1, dtype=np.int64)
        inside[starts[whole]] += 1
        inside[ends[whole]] -= 1
        inside = np.cumsum(inside[:-1]) > 0
        change = np.append(True, best[1:] != best[:-1]) | np.append(True, inside[1:] != inside[:-1])
        first = np.flatnonzero(change)
        last = np.append(first[1:], len(best))[inside[first]]
        first = first[inside[first]]
        whole_phrase = (sums[last - 1 + LENGTH] - sums[first]) * down[first] + (last - first).astype(np.uint64)
        text = np.searchsorted(texts.offsets, first + base, side="right") - 1
        found.append((inner[best[first].astype(np.int64)], mix(whole_phrase), text, first + base - texts.offsets[text], last - first))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else tuple(np.zeros((5, 0), np.int64))


def _classify(table: pa.Table) -> pa.Table:
    """What each phrase of one fragment needs; phrases whose trigger is unique are left out."""
    trigger, phrase, row, start, count = gather(table, _PACKED)
    order = np.lexsort((start, row, phrase, trigger))
    trigger, phrase, row, start, count = (c[order] for c in (trigger, phrase, row, start, count))
    new_phrase, new_trigger = starts_group(trigger, phrase), starts_group(trigger)
    of_phrase, times = runs(new_phrase)
    of_trigger, _ = runs(new_trigger)
    variants = np.bincount(of_trigger[new_phrase], minlength=of_trigger[-1] + 1)[of_trigger] > 1
    again = times[of_phrase] > 1
    compared = np.flatnonzero(variants & new_phrase)
    at = np.concatenate((np.flatnonzero(again), compared))
    role = np.concatenate((np.full(again.sum(), ALL), np.where(again[compared], ANSWERS, ASKS)))
    columns = [row[at], start[at].astype(np.int64), count[at].astype(np.int32), role.astype(np.int32)]
    return pa.table(dict(zip(("row", "start", "count", "role"), map(pa.array, columns))))


def _strings(chunk: dict[str, pa.Scalar]) -> tuple[np.ndarray, ...]:
    """Hash, phrase number and place in its phrase of every 200-byte string of a chunk."""
    count = np.frombuffer(chunk["count"].as_buffer(), _CUT["count"]).astype(np.int64)
    owner = np.repeat(np.arange(len(count)), count)
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    size = count + LENGTH - 1
    at = (np.cumsum(size) - size)[owner] + shift
    return range_hashes(np.frombuffer(chunk["text"].as_buffer(), np.uint8), at, at + LENGTH), owner, shift


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for values in zip(*batch.columns):
            yield dict(zip(batch.schema.names, values))


def _deal_strings(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            hashes = np.unique(_strings(chunk)[0])
            dealt = deal((hashes >> np.uint64(32)) % np.uint64(parts), {"hashes": hashes})
            yield dealt.append_column("chunk", pa.array([chunk["chunk"].as_py()] * len(dealt), pa.int64()))

    return run


def _in_two_chunks(table: pa.Table) -> pa.Table:
    """The hashes of one fragment that several chunks have, for each of these chunks."""
    (hashes,) = gather(table, {"hashes": np.uint64})
    sizes = [len(h.as_buffer()) // 8 for h in table.column("hashes")]
    chunk = np.repeat(table.column("chunk").to_numpy(), sizes)
    order = np.argsort(hashes, kind="stable")
    group, times = runs(starts_group(hashes[order]))
    order = order[times[group] > 1]
    order = order[np.argsort(chunk[order], kind="stable")]
    hashes, chunk = hashes[order], chunk[order]
    first = np.flatnonzero(starts_group(chunk))
    shared = [hashes[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(chunk)))]
    return pa.table({"chunk": pa.array(chunk[first], pa.int64()), "shared": pa.array(shared, pa.binary())})


def _mark_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of a chunk that occur in another place, as runs."""
    for chunk in _chunks(batches):
        hashes, owner, shift = _strings(chunk)
        row, start, _, role = (np.frombuffer(chunk[c].as_buffer(), t) for c, t in _CUT.items())
        _, at, times = np.unique(hashes, return_inverse=True, return_counts=True)
        shared = np.frombuffer(b"".join(chunk["shared"].as_py() or []), np.uint64)
        again = (times[at] > 1) | np.isin(hashes, shared)
        hit = np.flatnonzero(again & (role[owner] == ASKS))
        first = np.ones(len(hit), dtype=bool)
        first[1:] = (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)
        _, length = runs(first)
        head = hit[first]
        columns = [row[owner[head]], start[owner[head]] + shift[head], length]
        arrays = [pa.array(c.astype(t)) for c, t in zip(columns, (np.int64, np.int64, np.int32))]
        yield pa.RecordBatch.from_arrays(arrays, names=["row", "start", "count"])


def _find_phrases(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for at, texts in pieces(batch.column(1), 4 * BLOCK_BYTES):
                trigger, phrase, text, start, count = phrases(texts)
                values = (trigger & np.uint64(0xFFFFFFFF), phrase, rows[at + text.astype(int)], start, count)
                packed = {name: v.astype(t) for (name, t), v in zip(_PACKED.items(), values)}
                yield deal((trigger >> np.uint64(32)) % np.uint64(parts), packed)

    return run


def _cut_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases that must be compared, from (row, text, phrases), packed into chunks."""

    def packed() -> pa.RecordBatch:
        columns = [np.array(c, t).tobytes() for c, t in zip(zip(*out), _CUT.values())]
        return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in (*columns, b"".join(cut))], [*_CUT, "text"])

    out, cut, size = [], [], 0
    for batch in batches:
        for row, text, wanted in zip(*batch.columns):
            data = text.as_buffer()
            for p in wanted.as_py():
                length = p["count"] - 1 + LENGTH
                cut.append(data.slice(p["start"], length).to_pybytes())
                out.append((row.as_py(), p["start"], p["count"], p["role"]))
                size += length
                if size >= 4 * BLOCK_BYTES:
                    yield packed()
                    out, cut, size = [], [], 0
    if out:
        yield packed()


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark and drop covered bytes, from (doc_id, text, spans)."""
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*batch.columns):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            edges = np.zeros(len(data) + 1, dtype=np.int64)
            found = spans.values.flatten() if spans.is_valid else ()
            if found:
                start, count = (c.to_numpy() for c in found)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count - 1 + LENGTH, -1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            kept = data[~gone].tobytes()
            out.append((doc_id.as_py(), len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def remove_repeats(docs: DataFrame, work: Workspace, parts: int) -> DataFrame:
    """Every document's sizes, removed runs and remaining bytes (``kept``, which may cut a character).

    A byte goes if any 200-byte string that covers it also starts elsewhere, in the same document
    or another one. Texts are compared as UTF-8; null and short texts lose nothing.
    """
    text = F.coalesce("text", F.lit(""))
    source = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), text.cast("binary").alias("text"))
    packed = "fragment int, " + ", ".join(f"{c} binary" for c in _PACKED)
    found = source.select("row", "text").mapInArrow(_find_phrases(parts), packed)
    spans = "row long, start long, count int"
    judged = found.groupBy("fragment").applyInArrow(_classify, f"{spans}, role int")
    judged = work.replace("phrases", judged)

    texts = source.repartition(parts, "row")  # shuffled once, read by both joins
    wanted = judged.where(F.col("role") != ALL).groupBy("row")
    wanted = wanted.agg(F.collect_list(F.struct("start", "count", "role")).alias("wanted"))
    cut = texts.join(wanted, "row").select("row", "text", "wanted")
    cut = cut.mapInArrow(_cut_phrases, ", ".join(f"{c} binary" for c in (*_CUT, "text")))
    cut = work.replace("chunks", cut.withColumn("chunk", F.monotonically_increasing_id()))
    dealt = cut.mapInArrow(_deal_strings(parts), "fragment int, hashes binary, chunk long").groupBy("fragment")
    shared = dealt.applyInArrow(_in_two_chunks, "chunk long, shared binary")
    shared = shared.groupBy("chunk").agg(F.collect_list("shared").alias("shared"))
    shared = cut.join(shared, "chunk", "left").mapInArrow(_mark_strings, spans)

    gone = judged.where(F.col("role") == ALL).select("row", "start", "count").unionByName(shared)
    gone = gone.groupBy("row").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return (
        texts.join(gone, "row", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(
            _remove,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
        )
    )
