"""Mix sources to target weights by copying or dropping whole documents.

Each source has a word target. Its documents start with the same expected number of copies, and
dependent rounding turns these into whole numbers: two documents exchange expected words until
one of them holds a whole number of copies, the other goes on to the next partner. The source's
expected words never change on the way, so the mix misses a target by less than one document.

Rounding runs as a tree: groups of a few thousand documents leave one undecided document each,
these form the groups of the next level, and so on. Draws depend on hashes of the rows alone, so
reruns agree however the rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.documents import apart
from visitflow.sources.workspace import Workspace

WEIGHTS = (5, 2, 1)
GROUP_ROWS = 4096
MAX_TURNED = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, work: Workspace, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """(source, source_size, rows, target) for every source of ``sizes`` (source, size).

    In order of code points, null last, sources weigh ``weights`` in turn. Together they get
    ``share`` times all words. No target exceeds ``most`` times its source's size; what is cut
    off goes to the others by weight.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    order = [F.col("source").isNull(), F.col("source")]
    found = work.replace(
        "sources", found.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    )
    before, offset = 0, F.lit(0)
    for r in found.groupBy("part").count().orderBy("part").collect():
        offset = F.when(F.col("part") == r["part"], before).otherwise(offset)
        before += r["count"]
    rank = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1 + offset
    found = found.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), rank % len(weights) + 1))
    found = work.replace("weights", found)
    full = F.col("source_size") * most
    level, total = -1.0, None
    while True:
        at_limit = full <= F.col("weight") * level
        r = found.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(at_limit, full).otherwise(0)).alias("limited"),
            F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        total = share * (r["all"] or 0)
        next_level = (total - r["limited"]) / r["open"] if r["open"] else level
        if next_level <= level:
            break
        level = next_level
    target = F.least(full, F.col("weight") * max(level, 0.0)).cast("double")
    return found.select("source", "source_size", "rows", target.alias("target"))


def _round_group(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Whole copies for all rows of a group but at most one; ``last`` settles that one too.

    Settling it misses the target by a part of its words; the few rows whose change makes up for
    most of that are turned over.
    """
    rows = rows.sort_values(["draw", "size"], kind="stable", ignore_index=True)
    size, part = rows["size"].to_numpy(float), rows["part"].to_numpy(float).copy()
    chance = (rows["draw"].to_numpy(np.int64).astype(np.uint64) >> np.uint64(11)) / float(1 << 53)
    open_row = -1
    for i in range(len(rows)):
        if size[i] == 0 or part[i] in (0.0, 1.0):
            part[i] = float(chance[i] < part[i])
            continue
        if open_row >= 0:
            j, a, b = open_row, size[open_row], size[i]
            up = min(a * (1 - part[j]), b * part[i])  # words that j may take from i
            down = min(a * part[j], b * (1 - part[i]))
            words = up if chance[i] * (up + down) < down else -down
            part[j] += words / a
            part[i] -= words / b
            for k in (i, j):
                if min(part[k], 1 - part[k]) < 1e-9:
                    part[k] = round(part[k])
            if part[j] not in (0.0, 1.0):
                continue
        open_row = i if part[i] not in (0.0, 1.0) else -1
    if last and open_row >= 0:
        left = part[open_row]
        part[open_row] = float(chance[open_row] < left)
        extra = size[open_row] * (part[open_row] - left)  # words above the target, or below it
        for _ in range(MAX_TURNED):
            turned = np.where((part == 1) == (extra > 0), np.abs(np.abs(extra) - size), np.inf)
            best = int(np.argmin(turned))
            if turned[best] >= abs(extra):
                break
            extra += size[best] * (1 - 2 * part[best])
            part[best] = 1 - part[best]
    return rows.assign(part=part)


def _rounder(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    return lambda rows: _round_group(rows, last)


def draw_copies(
    rows: DataFrame, work: Workspace, keep: list[str], seed: int = 17, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """``keep``, source, size, source_size, target and ``copies`` (0 to 2) of every row.

    ``rows`` has source, size and the ``keep`` columns. Documents without words cannot help to
    reach a target; each draws its copies alone.
    """
    targets = source_targets(rows.select("source", "size"), work)
    known = targets.withColumnRenamed("source", "__source")
    most = targets.agg(F.max("rows")).first()[0] or 0
    wanted = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0))
    rows = (
        rows.select(*keep, "source", "size")
        .join(known, F.col("source").eqNullSafe(F.col("__source")))
        .drop("__source")
        .withColumn("draw", F.xxhash64(F.lit(seed), *keep, "size"))
        .withColumn("whole", F.floor(wanted))
        .withColumn("part", wanted - F.floor(wanted))
        .withColumn("group", F.pmod(F.xxhash64("draw"), F.ceil(F.col("rows") / group_rows)))
    )
    settled, level = [], 0
    while True:
        last = most <= group_rows
        done = rows.groupBy("source", "group").applyInPandas(_rounder(last), rows.schema)
        done = work.replace(f"level_{level}", done)
        whole = F.col("part").isin(0.0, 1.0)
        settled.append(done.where(whole))
        if last:
            break
        most, level = -(-most // group_rows), level + 1
        rows = done.where(~whole).withColumn("group", F.floor(F.col("group") / group_rows))
        rows = rows.withColumn("draw", F.xxhash64("draw"))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("int").alias("copies")
    return out.select(*keep, "source", "size", "source_size", "target", copies)


def mix_documents(docs: DataFrame, work: Workspace) -> DataFrame:
    """``docs`` with each row as often as the mix takes it: not at all, once or twice.

    Identical rows share one draw.
    """
    unit = F.xxhash64("doc_id", "source", "text")
    units = docs.select(unit.alias("unit"), "source", word_count().alias("size"))
    units = units.groupBy("unit", "source").agg(F.sum("size").alias("size"))
    copies = draw_copies(units, work, ["unit"]).where("copies > 0").select("unit", "copies")
    rows, back = apart(docs.withColumn("unit", unit), "unit")
    return rows.join(copies, "unit").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*back[:-1])
