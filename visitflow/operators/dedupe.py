"""Re-exported visit removal.

About one visit in a hundred is exported twice, sometimes again in a later shard. Every
visit-level report counts each (fullVisitorId, visitId) once, keeping the copy from the
earliest shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitflow.operators.marks import marked

VISIT_KEY = ("fullVisitorId", "visitId")


def hit_count(hits: str = "hits"):
    """Number of hits in a visit; 0 for an empty or null array."""
    return F.coalesce(F.size(F.col(hits)).cast("bigint"), F.lit(0)).cast("bigint")


def _keep_order():
    return [F.col("date"), F.col("visitStartTime"), F.col("visitNumber"), F.col("hit_count")]


def dedupe_visits(sessions: DataFrame) -> DataFrame:
    """One row per (fullVisitorId, visitId): the copy with the smallest shard ``date``.

    Ties go to the smaller visitStartTime, then visitNumber, then hit count. Callers should
    project the columns they need before calling this, so the one shuffle on the visit key
    moves narrow rows. Rows that still hold their ``hits`` are large: of these only visits with
    several copies are shuffled and sorted, and all others pass as they are.

    Adds ``hit_count`` unless the input already carries it (computed before narrowing away
    ``hits``).
    """
    if "hit_count" not in sessions.columns:
        sessions = sessions.withColumn("hit_count", hit_count())
    if "hits" not in sessions.columns:
        return _first_copies(sessions)
    visit = F.xxhash64(*VISIT_KEY)
    repeated = sessions.groupBy(visit.alias("row")).count().where(F.col("count") > 1)
    rows = marked(sessions.withColumn("__visit", visit), "__visit", repeated)
    alone = rows.where(~F.col("marked")).select(*sessions.columns)
    return alone.unionByName(_first_copies(rows.where("marked").select(*sessions.columns)))


def _first_copies(sessions: DataFrame) -> DataFrame:
    """The first copy of each visit.

    A visitor with a third of all rows is spread over many visit keys, and the top-1 filter is
    planned as a partial per-partition limit before the shuffle, so even a visit exported a huge
    number of times sends at most one row per map task.
    """
    w = Window.partitionBy(*VISIT_KEY).orderBy(*_keep_order())
    ranked = sessions.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def dedupe_report(sessions: DataFrame) -> DataFrame:
    """The kept copy of each visit, its hit count and how many copies the visit had.

    Uses a grouped minimum over the ordering columns, so duplicates collapse in the
    map-side partial aggregate before the shuffle.
    """
    narrow = sessions.select(
        *VISIT_KEY, "visitNumber", "visitStartTime", "date", hit_count().alias("hit_count")
    )
    kept = narrow.groupBy(*VISIT_KEY).agg(
        F.min(F.struct("date", "visitStartTime", "visitNumber", "hit_count")).alias("k"),
        F.count(F.lit(1)).alias("copies"),
    )
    return kept.select(
        *VISIT_KEY,
        F.col("k.visitNumber").alias("visitNumber"),
        F.col("k.visitStartTime").alias("visitStartTime"),
        F.col("k.date").alias("date"),
        F.col("k.hit_count").alias("hit_count"),
        "copies",
    )
