"""Learned quality rules: an ordered list of threshold conjunctions over text statistics.

Sequential covering: grow one conjunction that separates bad texts from good ones, prune it on
rows kept aside, drop the rows it covers, and repeat. The list becomes one Spark conditional
expression, so applying it costs no more than any other column.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.documents import apart, labelled_sample, map_texts
from visitflow.llm.textbytes import (
    IS_SPACE,
    SHINGLE_WORDS,
    Texts,
    code_points,
    mix,
    per_text,
    range_hashes,
    window_hashes,
)

STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_upper long, n_marks long"
)
NAMES = [part.split()[0] for part in STATISTICS.split(", ")]


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[list(characters)] = True
    return out


_SYMBOLS, _MARKS = _table(b"#*$%&|<>"), _table(b"!?")
_UPPER = _table(bytes(range(65, 91)))
_NEWLINE = _table(b"\n")


def _repeated(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (hash, owner) pairs: which equal another one, and which equal an earlier one."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    either = later.copy()
    either[order[:-1][same]] = True
    return either, later


def text_statistics(texts: Texts) -> list[np.ndarray]:
    """The columns of STATISTICS for each text."""
    data, edges, words = texts.data, texts.offsets, texts.words()
    owner = np.repeat(np.arange(len(texts)), words.counts)
    lines = texts.words(_NEWLINE)
    line_owner = np.repeat(np.arange(len(texts)), lines.counts)
    worded = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    starts, ends, line_owner = lines.starts[worded], lines.ends[worded], line_owner[worded]
    _, later = _repeated(range_hashes(data, starts, ends), line_owner)

    runs = window_hashes(range_hashes(data, words.starts, words.ends), SHINGLE_WORDS)
    at = np.flatnonzero(owner[: len(runs)] == owner[len(owner) - len(runs) :])
    either, _ = _repeated(runs[at], owner[at])
    cover = np.zeros(len(owner) + 1, dtype=np.int64)
    np.add.at(cover, at[either], 1)
    np.add.at(cover, at[either] + SHINGLE_WORDS, -1)

    return [
        words.counts.astype(np.int64),
        per_text(code_points(data) & ~IS_SPACE[data], edges),
        per_text(_SYMBOLS[data], edges),
        np.bincount(line_owner[later], minlength=len(texts)).astype(np.int64),
        per_text(np.cumsum(cover[:-1]) > 0, words.first),
        np.bincount(line_owner, minlength=len(texts)).astype(np.int64),
        per_text(_UPPER[data], edges),
        per_text(_MARKS[data], edges),
    ]


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus STATISTICS of each whole text; a null text has no words."""
    return map_texts(docs, STATISTICS, text_statistics, keep)


#: What rules may test, as SQL over STATISTICS.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "upper_case": "n_upper / greatest(word_chars, 1)",
}
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.feature]
        return v > self.threshold if self.above else v <= self.threshold

    def sql(self) -> str:
        return f"({FEATURES[self.feature]}) {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; a text that one of them covers is rejected."""

    rules: tuple[tuple[Condition, ...], ...]

    def rule_number(self) -> Column:
        """1 for texts that the first rule covers, and so on; 0 where none does."""
        cases = " ".join(
            f"WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}"
            for i, rule in enumerate(self.rules, 1)
        )
        return F.expr(f"CASE {cases} ELSE 0 END" if cases else "0")


def _covered(rule: list[Condition], values: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    out = rows.copy()
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict, bad: np.ndarray, rows: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition with the largest information gain until only bad texts are left."""
    rule: list[Condition] = []
    while len(rule) < max_conditions and (rows & ~bad).any():
        p, n = (rows & bad).sum(), (rows & ~bad).sum()
        best, best_gain = None, 0.0
        for feature, v in values.items():
            for threshold in np.unique(np.quantile(v[rows], np.linspace(0, 1, 41)[1:-1])):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    left = rows & condition.holds(values)
                    q, m = (left & bad).sum(), (left & ~bad).sum()
                    gain = q * (np.log2(q / (q + m)) - np.log2(p / (p + n))) if q else 0.0
                    if gain > best_gain:
                        best, best_gain = condition, gain
        if best is None:
            break
        rule.append(best)
        rows = rows & best.holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray],
    bad: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 5,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Sequential covering over labelled statistics.

    Every third row prunes, the others grow. A rule is kept only if at least ``min_precision``
    of the texts it covers, among both kinds of rows, are bad; learning stops at the first rule
    that falls short.
    """
    prune = np.arange(len(bad)) % 3 == 2
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (left & bad & ~prune).sum() >= min_covered:
        rule = _grow(values, bad, left & ~prune, max_conditions)

        def worth(size: int) -> float:
            hit = _covered(rule[:size], values, left & prune)
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            return (p - n) / (p + n) if p + n else -1.0

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]
        hit = _covered(rule, values, left)
        if hit.sum() < min_covered or (hit & bad).sum() < min_precision * hit.sum():
            break
        rules.append(tuple(rule))
        left &= ~hit
    return DecisionList(tuple(rules))


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DecisionList:
    """Learn from at most about ``rows`` labelled documents; without labels the list is empty."""
    sample = labelled_sample(docs, labels, "quality", rows)
    table = (
        with_statistics(sample, ["doc_id", "__label"])
        .where(f"NOT ({BASE_FAILED})")
        .selectExpr("doc_id", "__label", *[f"CAST({sql} AS DOUBLE) AS {name}" for name, sql in FEATURES.items()])
        .toPandas()
        .sort_values(["doc_id", *FEATURES], ignore_index=True)
    )
    values = {name: table[name].to_numpy() for name in FEATURES}
    return learn_rules(values, table["__label"].to_numpy() == 0)


def judge_quality(docs: DataFrame, rules: DecisionList, keep: list[str]) -> DataFrame:
    """``keep`` columns, STATISTICS, ``base_failed``, ``rule`` and ``kept`` of every document.

    A text fails outright with fewer than ten words, or with over a fifth of its words in
    repeated five-word runs; null and empty texts therefore fail. Of the rest, those that a
    learned rule covers are rejected, and ``rule`` says by which.
    """
    return (
        with_statistics(docs, keep)
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("rule", rules.rule_number())
        .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
    )


def keep_good(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    rows, back = apart(docs, "text")
    return judge_quality(rows, rules, rows.columns).where("kept").select(*back)
