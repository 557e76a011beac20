"""The text operators applied to whole tables of a data folder, one function for each job.

Most jobs take (spark, data_folder), read ``documents`` (doc_id, text, lang, source, n_chars) and
return one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitflow.llm import (
    fingerprints,
    ngram_join,
    periodic_runs,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_ledger,
    source_mixing,
    toxicity,
    vector_search,
)
from visitflow.llm.documents import count_spans, remainder, span_text
from visitflow.llm.sentencepiece_codec import SentencePieceCodec, encode_texts
from visitflow.sources.workspace import Workspace

LIKELY = 0.3
MODEL_FILE = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _scored(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= LIKELY).cast("int").alias("predicted"),
        *[c for c in scored.columns if c not in ("doc_id", "score")],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document; a quarter of the ids is held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = remainder("doc_id", 4) == 2
    tagger = toxicity.fit_tagger(docs, labels, where=~held_out)
    return _scored(toxicity.tag_toxic(docs, tagger, ["doc_id"]), held_out)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = remainder("doc_id", 5) == 0
    weights = quality_classifier.fit_quality(docs, labels, where=~held_out)
    return _scored(quality_classifier.score_quality(docs, weights, ["doc_id"]), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    rules = quality_rules.fit_rules(docs, labels)
    return quality_rules.judge_quality(docs, rules, ["doc_id"]).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        *["base_failed", "kept", "rule"],
    )


def fingerprint_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"), parts)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix at target source weights takes from every document."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select("doc_id", "source", source_mixing.word_count().alias("size"))
    drawn = source_mixing.draw_copies(rows, Workspace.for_run(spark, "source-mix"), ["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def secret_findings(spark: SparkSession, data_dir: str, ledger: Workspace | None = None) -> DataFrame:
    """Secrets in every document. Pass a ``ledger`` to scan only what earlier runs have not."""
    ledger = ledger or Workspace.for_run(spark, "secrets")
    found = secret_ledger.find_secrets(_table(spark, data_dir, "documents"), ledger, ["doc_id"])
    base = ("assign", "access", "hex")
    found = found.withColumn("base", F.filter("found", lambda s: s["kind"].isin(*base)))
    return found.select(
        "doc_id",
        *[count_spans("base", kind).alias(f"n_{kind}") for kind in base],
        F.sha2(span_text("base"), 256).alias("base_sha256"),
        span_text("found").alias("spans"),
    )


def load_codec(tokenizer_dir: str | None = None) -> SentencePieceCodec:
    """The codec of the model in ``tokenizer_dir``, or else in the environment's TOKENIZER_DIR."""
    return SentencePieceCodec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    encoded = encode_texts(_table(spark, data_dir, "documents"), load_codec(tokenizer_dir), ["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict formats, and what the trees add."""
    docs = _table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_detector(docs), ["doc_id"])
    return found.select(
        "doc_id",
        *[count_spans("strict", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(span_text("strict"), 256).alias("base_sha256"),
        span_text(F.concat("strict", "added")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = Workspace.for_run(spark, "repeated-passages")
    docs = _table(spark, data_dir, "documents")
    return repeated_passages.remove_repeats(docs, work, parts).drop("kept")


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles or more."""
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = Workspace.for_run(spark, "similar-groups")
    return ngram_join.link_similar(_table(spark, data_dir, "documents"), work, parts).drop("row", "component")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, searched exactly among all rows."""
    vectors = _table(spark, data_dir, "embeddings")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = Workspace.for_run(spark, "nearest-vectors")
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, work, parts)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of periodic runs, the longest one, and digests of runs and text."""
    found = periodic_runs.collapse_runs(docs, ["doc_id"])
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("less")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.less")).alias("period"),
        F.expr("1000 * longest.length div -longest.less").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
