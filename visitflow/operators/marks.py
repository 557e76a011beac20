"""Tell rows that surely have no match from those that may have one, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = 1 << 24


def marked(rows: DataFrame, key: str, marks: DataFrame) -> DataFrame:
    """``rows`` with ``marked``: false where ``key`` is surely not among the keys (row) of ``marks``.

    MARKS bits stand for all keys, 64 to a row of the broadcast table. Rows that surely have no
    match need no shuffle; the more keys there are, the more rows pass as possible ones.
    """

    def word(key: str) -> Column:
        return F.shiftright(F.pmod(key, F.lit(MARKS)), 6)

    def bit(key: str) -> str:
        return f"shiftleft(1L, cast(pmod({key}, 64) as int))"

    bits = marks.groupBy(word("row").alias("__word")).agg(F.expr(f"bit_or({bit('row')})").alias("__bits"))
    rows = rows.withColumn("__word", word(key)).join(F.broadcast(bits), "__word", "left")
    return rows.withColumn("marked", F.expr(f"coalesce(__bits & {bit(key)}, 0) <> 0")).drop("__word", "__bits")
