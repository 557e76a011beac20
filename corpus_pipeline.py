"""From raw documents to training tokens: filter, deduplicate, redact, mix, encode.

``STAGES`` lists the steps in order. Each takes (spark, documents, data_folder) and works on all
that its predecessor kept; ``run`` writes every step's result as Parquet and reads it back, so a
lost executor never repeats more than one step. A result is deleted once the next one is written.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import ngram_join, quality_rules, secret_ledger, source_mixing
from visitflow.llm.jobs import load_codec
from visitflow.llm.sentencepiece_codec import encode_texts
from visitflow.sources.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
SETTINGS = {
    # Spark counts rows only, and ten thousand long texts at once can fill an executor.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Else shuffled texts stay on disk until the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def within_bounds(stage: Stage) -> Stage:
    """``stage`` with rows handed to Python a few megabytes at a time, and shuffle files deleted after each query.

    The settings stay in the session, as results are computed later; those that the session already
    has are kept.
    """

    @functools.wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        for name, value in SETTINGS.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
        return stage(spark, docs, data_dir)

    return bounded


@within_bounds
def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, labels))


@within_bounds
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ngram_join.keep_one_of_each(docs, Workspace.for_run(spark, "near-copies"), parts)


@within_bounds
def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    clean = secret_ledger.redact_secrets(docs, Workspace.for_run(spark, "secrets"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


@within_bounds
def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return source_mixing.mix_documents(docs, Workspace.for_run(spark, "source-mix"))


@within_bounds
def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs, load_codec(), ["doc_id", "lang", "source"], decoded=False)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for number, (_, stage) in enumerate(STAGES):
        work = Workspace.for_run(spark, f"corpus-{number}")
        docs = work.replace("documents", stage(spark, docs, data_dir))
        if before:
            before.delete()
        before = work
    return docs
