"""Running aggregates along each key's timeline without one task per key.

A window partitioned by visitor puts all of a visitor's rows in one task, which fails when
one visitor holds a large share of the data. Here the timeline is cut into fixed chunks: the
running value is computed inside (key, chunk) partitions, the chunks' totals are carried
over by a second window that sees one row per (key, chunk), and the two are combined. Both
windows are bounded: by the rows of one key in one chunk, and by the chunks of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"max": F.max, "min": F.min, "sum": F.sum}

# Width of a timeline chunk, in seconds. Ten minutes bounds the rows one task sorts for any
# key, while a key still has at most one chunk row per ten minutes of data in the carry.
CHUNK_SECONDS = 600


def _combine(fn: str, local: Column, carry: Column) -> Column:
    if fn == "max":
        return F.greatest(local, carry)
    if fn == "min":
        return F.least(local, carry)
    return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
        F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    )


def running(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    fn: str,
    out: str,
    chunk: str = "chunk",
    include_current: bool = False,
    reverse: bool = False,
) -> DataFrame:
    """Add ``out``: ``fn`` ('max', 'min' or 'sum') of ``value`` over each key's earlier rows.

    Rows are ordered by ``order`` (ascending, or descending with ``reverse`` to aggregate over
    later rows); ``include_current`` adds the row itself. ``chunk`` must be a column that never
    decreases along ``order``, such as the hour of a timestamp.
    """
    agg = _AGGS[fn]
    ordering = [F.col(c).desc_nulls_last() if reverse else F.col(c).asc_nulls_first() for c in order]
    end = Window.currentRow if include_current else -1
    local = Window.partitionBy(*keys, chunk).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, end)
    with_local = rows.withColumn("__local", agg(value).over(local))
    totals = rows.groupBy(*keys, chunk).agg(agg(value).alias("__total"))
    chunk_order = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    carry = totals.withColumn(
        "__carry",
        agg("__total").over(
            Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("__total")
    joined = with_local.join(carry, on=[*keys, chunk], how="inner")
    return joined.withColumn(out, _combine(fn, F.col("__local"), F.col("__carry"))).drop("__local", "__carry")
