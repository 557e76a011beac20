"""Document fingerprints: threshold-scaled sketches of character runs.

A sketch keeps every run's hash below a fixed fraction of the hash range, so its size follows the
text's. The sketch of two texts together is the union of their sketches, and the share of a small
text that a much larger one contains can be read off the two sketches. The smallest hash is kept
even when it lies above the threshold: no text with characters has an empty sketch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.documents import map_texts
from visitflow.llm.textbytes import Texts, code_points, pieces, range_hashes

RUN = 16  # characters
SCALE = 32  # one hash in so many is kept


def sketches(texts: Texts) -> list[np.ndarray]:
    """Sorted distinct 32-bit values of the kept hashes of each text.

    A text shorter than a run counts as one run. An empty text has an empty sketch.
    """
    points = np.flatnonzero(code_points(texts.data))
    first = np.searchsorted(points, texts.offsets)
    bounds = np.append(points, len(texts.data))
    size = np.minimum(np.diff(first), RUN)
    at = np.arange(len(points))
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    at = at[at + size[owner] <= first[1:][owner]]
    hashes = range_hashes(texts.data, bounds[at], bounds[at + size[owner[at]]])
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    edges = np.searchsorted(at, first)
    kept = np.flatnonzero(values < (1 << 32) // SCALE)
    kept_edges = np.searchsorted(kept, edges)
    out = []
    for k in range(len(texts)):
        own = values[kept[kept_edges[k] : kept_edges[k + 1]]]
        if not len(own) and edges[k + 1] > edges[k]:
            own = values[edges[k] : edges[k + 1]].min(keepdims=True)
        out.append(np.unique(own))
    return out


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts together."""
    both = np.union1d(a, b)
    below = both[both < (1 << 32) // SCALE]
    return below if len(below) else both[:1]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's runs that the larger one has, 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def to_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), dtype=">u4").astype(np.uint32)


def fingerprint_texts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns and each text's ``fingerprint``; null and empty texts have an empty one."""
    return map_texts(docs, "fingerprint string", lambda t: [pa.array([to_text(s) for s in sketches(t)])], keep)


def sketch_all(texts: list[str]) -> list[np.ndarray]:
    """The sketches of any number of texts."""
    return [s for _, run in pieces(pa.array(texts, pa.string())) for s in sketches(run)]


def spread_in_order(docs: DataFrame, parts: int) -> DataFrame:
    """(run, ghost, doc_id, text): documents in descending order of doc_id, cut into runs.

    Each partition holds whole runs in order. The document after a run's last one follows as a
    ghost; after the very last document comes the first. Rows with equal ids are ordered by a
    hash of their text, rows without an id come last.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5])).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<long>")
    own = F.when(F.col("doc_id").isNull(), F.size(cuts) + 1)
    own = own.otherwise(F.size(F.filter(cuts, lambda c: c > F.col("doc_id"))))
    order = F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), F.xxhash64("text"))
    rows = docs.withColumn("run", own).withColumn("place", order)
    heads = rows.groupBy("run").agg(F.min("place").alias("place")).orderBy("run").collect()
    before = [(h["place"], heads[i - 1]["run"]) for i, h in enumerate(heads)]
    if before:  # one row for each run
        ghosts = docs.sparkSession.createDataFrame(before, f"place {rows.schema['place'].dataType.simpleString()}, to int")
        ghosts = F.broadcast(ghosts.select(F.to_json("place", {"ignoreNullFields": "false"}).alias("key"), "to"))
        rows = rows.withColumn("key", F.to_json("place", {"ignoreNullFields": "false"})).join(ghosts, "key", "left")
    else:
        rows = rows.withColumn("to", F.lit(None).cast("int"))
    here = F.struct(F.col("run"), F.lit(False).alias("ghost"))
    there = F.struct(F.col("to").alias("run"), F.lit(True).alias("ghost"))
    copies = F.when(F.col("to").isNull(), F.array(here)).otherwise(F.array(here, there))
    rows = rows.select(F.explode(copies).alias("at"), "place", "doc_id", "text").select("at.*", "place", "doc_id", "text")
    rows = rows.repartition(parts, "run").sortWithinPartitions("run", "ghost", "place")
    return rows.select("run", "ghost", "doc_id", "text")


def compare_with_edits(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare.

    The edit replaces the last third of a text (rounded down) by as many first characters of the
    next document in descending order of doc_id. ``near_edited`` and ``near_next`` are the
    containments between the text and its edited version, and between the text and the next one.
    """

    def finish(pairs: list[tuple[int, str, str]]) -> pa.RecordBatch:
        edited = []
        for _, text, after in pairs:
            cut = len(text) // 3
            edited.append(text[: len(text) - cut] + after[:cut])
        texts = [text for _, text, _ in pairs]
        found = sketch_all([*texts, *edited, *[after for _, _, after in pairs]])
        n = len(pairs)
        own, changed, after = found[:n], found[n : 2 * n], found[2 * n :]
        columns = {
            "doc_id": pa.array([i for i, _, _ in pairs], pa.int64()),
            "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(map(to_text, own), pa.string()),
            "edited_fingerprint": pa.array(map(to_text, changed), pa.string()),
            "near_edited": pa.array(map(containment, own, changed), pa.float64()),
            "near_next": pa.array(map(containment, own, after), pa.float64()),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pairs, size = None, [], 0
        for batch in batches:
            for row in zip(*(c if i == 3 else c.to_pylist() for i, c in enumerate(batch.columns))):
                at, ghost, doc_id, text = row[0], row[1], row[2], row[3].as_py()
                if last is not None and last[0] == at:
                    pairs.append((last[1], last[2], text))
                    size += len(last[2])
                last = None if ghost else (at, doc_id, text)
                if size > 1 << 20:
                    yield finish(pairs)
                    pairs, size = [], 0
        if pairs:
            yield finish(pairs)

    return spread_in_order(docs, parts).mapInArrow(
        run,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
