"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.sources.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); the smallest node names it.

    Two star steps alternate: every node hands its larger neighbours, then its smaller ones, to
    the smallest node it knows. The number of rounds grows with the logarithm of a component's
    width, and each round's links are written out, so a lost executor costs one round at most.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = work.replace(f"{name}_0", links.distinct())
    step, before = 0, None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        step += 1
        links = work.replace(f"{name}_{step}", small.where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    own = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return own.union(links.select("b", "b").distinct())
