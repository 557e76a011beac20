"""Secret scans that never look at the same text twice.

Every text is a blob addressed by its SHA-256. A ledger table records, for each blob, which rule
versions have scanned it and what they found. A scan reads the ledger first and runs only the
missing (blob, rule version) pairs; findings are then joined back to every document, path or
historical version that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.documents import SPAN, apart, first_of_each
from visitflow.sources.workspace import Workspace

LEDGER = "secret_ledger"
FINDING = SPAN.replace(">", ", rule: string>")


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; raise ``version`` whenever the pattern changes.

    ``hint`` is a cheap pattern without which a text cannot match.
    """

    kind: str
    pattern: str
    flags: int = 0
    hint: str = ""
    min_value: int = 0  # least length of the last group
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Key assignments, cloud access ids and long hexadecimal keys come first; then private keys,
#: signed web tokens and the token formats of code hosts and chat services.
RULES = (
    Rule(
        "assign",
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
        "[:=]",
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", hint="[0-9]|[a-f]{24}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", hint="-----BEGIN"),
    # A web token starts a word: trying every "eyJ" inside one would take quadratic time.
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", re.ASCII, "eyJ", version=2),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}", hint="gh[pousr]_|xox"),
)


@dataclass
class Scanner:
    """Compiled rules, in the order in which spans that start together are listed."""

    rules: tuple[Rule, ...] = RULES
    compiled: dict = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.compiled = {
            r.key: (i, r, re.compile(r.pattern, r.flags), re.compile(r.hint)) for i, r in enumerate(self.rules)
        }

    def scan(self, text: str, keys: list[str]) -> list[dict]:
        """Leftmost matches of the rules named by ``keys``, none overlapping another of its rule."""
        found = []
        for key in keys:
            rank, rule, pattern, hint = self.compiled[key]
            if not hint.search(text):
                continue
            for m in pattern.finditer(text):
                if rule.min_value and len(m[m.lastindex]) < rule.min_value:
                    continue
                found.append({"start": m.start(), "rank": rank, "kind": rule.kind, "end": m.end(), "rule": key})
        return found


def scan_blobs(todo: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, rules, found) of (blob, text, rules) rows: the spans that the named rules find in each blob.

    Copies of a blob in one task are scanned once. Dropping them and scanning is one step: two in a
    row would keep two Python processes alive for each core.
    """
    scanner = Scanner(rules)
    kind = pa.list_(
        pa.struct(
            [("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64()), ("rule", pa.string())]
        )
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in first_of_each(batches):
            blobs, texts, rules = batch.columns
            found = [scanner.scan(t.as_py(), r) for t, r in zip(texts, rules.to_pylist())]
            yield pa.RecordBatch.from_arrays([blobs, rules, pa.array(found, kind)], ["blob", "rules", "found"])

    return todo.mapInArrow(scan, f"blob binary, rules array<string>, found array<{FINDING}>")


def scan_new(docs: DataFrame, ledger: Workspace, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan every blob of ``docs`` with the rule versions it has not met, and add to the ledger.

    A null text counts as empty. Scanning the same documents again scans nothing.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select(F.unhex(F.sha2("text", 256)).alias("blob"), "text")
    texts = texts.mapInArrow(first_of_each, texts.schema).repartition("blob")
    wanted = F.array(*[F.lit(r.key) for r in rules])
    if ledger.exists(LEDGER):
        met = ledger.read(LEDGER).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("met"))
        texts = texts.join(met.hint("shuffle_hash"), "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("met", F.array().cast("array<string>")))
    todo = texts.select("blob", "text", wanted.alias("rules")).where(F.size("rules") > 0)
    ledger.append(LEDGER, scan_blobs(todo, rules))


def find_secrets(
    docs: DataFrame, ledger: Workspace, keep: list[str], rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``keep`` columns and ``found``, the secret spans of every document, from the ledger.

    Blobs that the ledger lacks are scanned first. Offsets are code points, end exclusive.
    """
    scan_new(docs, ledger, rules)
    hits = (
        ledger.read(LEDGER)
        .select("blob", F.explode("found").alias("hit"))
        .where(F.col("hit.rule").isin([r.key for r in rules]))
        .groupBy("blob")
        .agg(F.collect_set("hit").alias("found"))
    )
    blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    return (
        docs.select(*keep, blob.alias("__blob"))
        .join(hits.withColumnRenamed("blob", "__blob"), "__blob", "left")
        .select(*keep, F.coalesce("found", F.array().cast(f"array<{FINDING}>")).alias("found"))
    )


def _slice(start: Column, end: Column) -> Column:
    """Code points [start, end) of the text."""
    return F.substring("text", (start + 1).cast("int"), (end - start).cast("int"))


def redact_secrets(docs: DataFrame, ledger: Workspace, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret span replaced by ``mark``; other columns stay as they are."""
    rows, back = apart(docs, "text")
    found = find_secrets(rows, ledger, rows.columns)
    last = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))
    cut = F.aggregate(
        F.array_sort("found"),
        last,
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["done"])
            .otherwise(F.concat(a["done"], _slice(a["at"], s["start"]), F.lit(mark)))
            .alias("done"),
        ),
    )
    clean = F.concat(cut["done"], _slice(cut["at"], F.length("text")))
    text = F.when(F.size("found") > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(*back)
