"""Helpers shared by the text operators: bulk work on a text column, and labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.textbytes import BLOCK_BYTES, Texts, pieces

SAMPLE_BUCKETS = 1 << 20


def map_texts(
    docs: DataFrame,
    added: str,
    compute: Callable[[Texts], list],
    keep: list[str],
    text: str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``keep`` columns of every row plus the columns ``added`` (DDL) that ``compute`` returns.

    ``compute`` gets a run of whole texts and returns one array for each added column. A null
    text counts as empty.
    """
    extra = [] if text in keep else [text]
    place = [*keep, *extra].index(text)
    source = docs.select(*[F.col(f"`{c}`") for c in [*keep, *extra]])
    fields = T.StructType.fromDDL(added).fields
    names = [*keep, *[f.name for f in fields]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(place), max_bytes):
                new = [a if isinstance(a, pa.Array) else pa.array(a) for a in compute(texts)]
                old = [batch.column(i).slice(at, len(texts)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*old, *new], names=names)

    schema = T.StructType([*[source.schema[c] for c in keep], *fields])
    return source.mapInArrow(run, schema)


def apart(docs: DataFrame, *own: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``own`` renamed, so that new columns clash with none.

    Selecting the returned columns brings the old names back.
    """
    names = [c if c in own else f"__{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def remainder(doc_id: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a split that never changes."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None
) -> DataFrame:
    """Documents with a 0/1 ``label``, about ``rows`` of them at most, picked by a hash of the id.

    Only the sampled ids travel to the executors, so the broadcast holds about ``rows`` rows
    however large the corpus is. Of several labels for one id the largest counts; rows without
    id or label are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if where is not None:
        known = known.where(where)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("__label"))
    total = known.count()
    if total > rows:
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_BUCKETS))
        known = known.where(bucket < int(SAMPLE_BUCKETS * rows / total))
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows whose first column was already met in the same task."""
    seen = set()
    for batch in batches:
        fresh = []
        for key in batch.column(0).to_pylist():
            fresh.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(fresh))


SPAN = "struct<start: long, rank: int, kind: string, end: long>"


def span_text(spans: str | Column) -> Column:
    """Sorted spans as kind:start:end, joined by commas."""
    return F.concat_ws(
        ",",
        F.transform(
            F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        ),
    )


def count_spans(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
