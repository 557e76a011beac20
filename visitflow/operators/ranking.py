"""Ranks over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list[Column], name: str = "rank", ties: bool = False) -> DataFrame:
    """``df`` with each row's place in ``order``, from 1; with ``ties`` equal rows share a place.

    Rows are dealt out by ranges of the order and ranked inside each range; the sizes of the
    ranges before it, one number for each partition, are added. The dealt rows are checkpointed,
    so that places and sizes come from the same ranges.
    """
    dealt = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before, offsets = 0, []
    for r in dealt.groupBy("_range").count().orderBy("_range").collect():
        offsets += [F.lit(r["_range"]), F.lit(before)]
        before += r["count"]
    offset = F.create_map(*offsets)[F.col("_range")] if offsets else F.lit(0)
    place = (F.rank() if ties else F.row_number()).over(Window.partitionBy("_range").orderBy(*order))
    return dealt.withColumn(name, place + offset).drop("_range")
