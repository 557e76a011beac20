"""Bounded-memory estimates and repeatable samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow import schemas
from visitflow.functions import utc_date_from_seconds
from visitflow.operators.visits import unique_visits, visit_schema
from visitflow.sources.tables import Sources


def daily_unique_visitors(sessions: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Per UTC day: exact rows and a HyperLogLog++ estimate of distinct visitors.

    Each task keeps one fixed-size sketch per day and sketches merge in the shuffle, so memory
    does not grow with the number of visitors.
    """
    return sessions.groupBy(utc_date_from_seconds("visitStartTime").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("fullVisitorId", relative_error).cast("double").alias("visitors_estimate"),
    )


def daily_unique_visitors_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(
        schemas.narrow(schemas.SESSIONS, ["fullVisitorId", "visitStartTime"])
    )
    return daily_unique_visitors(sessions)


def uniform_from_key(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) determined by the key and seed alone, whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def sample_visits_by_channel(sessions: DataFrame, rate: float = 0.1, seed: int = 42) -> DataFrame:
    """A repeatable sample: each visit kept with probability ``rate``, the same in every channel.

    The draw is a hash of (seed, visitor, visit), so the same seed and input give the same
    sample under any partitioning, and each channel is sampled at the same rate.
    """
    visits = unique_visits(sessions, {}, keep=["trafficSource.source", "trafficSource.medium"])
    kept = visits.where(uniform_from_key(seed, "fullVisitorId", "visitId") < F.lit(rate))
    return kept.select(
        F.col("fullVisitorId").alias("user_id"), F.col("visitId").alias("visit_id"), "source", "medium"
    )


def sample_visits_report(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = Sources(spark, data_dir).sessions(visit_schema({"trafficSource": ["source", "medium"]}))
    return sample_visits_by_channel(sessions, rate=0.1, seed=42)
