"""Personal data: many candidate spans, judged by gradient-boosted trees.

Strict formats (e-mail addresses, IP addresses, card and phone numbers) always count. Wide
generators propose more, overlapping spans: numbers that ran together, spelled-out addresses,
numbers without their usual signs. Boosted trees learn from the strict matches how such spans and
their surroundings look, also with a phone number's country code dropped. A threshold for each kind
is set on rows kept aside, and the best candidates that overlap nothing else are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitflow.llm.documents import SAMPLE_BUCKETS, SPAN

KINDS = ("email", "ip", "card", "phone")
# The first two read a run of characters only once, also where it is very long and no match follows.
_STRICT = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_SPELLED = re.compile(r"\x20?[(\[](at|dot)[)\]]\x20?", re.IGNORECASE)
_WIDE_EMAIL = re.compile(
    r"[\w.%+-]{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[\w-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]+)+", re.IGNORECASE
)
_WIDE_NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[\x20().-]{0,3}[0-9])+")
_COUNTRY = re.compile(r"\+[0-9]{1,3}(?:[\x20.-]+|(?=\())")
_NUMBER_PART = re.compile(r"[^\x20]+")
MAX_DIGITS = 19
FEATURES = 16


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return "@" in found
    if kind == "ip":
        parts = [p.lstrip("0") or "0" for p in found.split(".")]
        return all(len(p) <= 3 and int(p) <= 255 for p in parts)
    digits = _NOT_DIGITS.sub("", found)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's position in KINDS, end) of leftmost matches that pass their kind's check."""
    digits = _DIGIT.search(text) is not None
    return [
        (m.start(), rank, m.end())
        for rank, kind in enumerate(KINDS)
        if _HINTS[kind] in text and (digits or kind == "email")
        for m in _STRICT[kind].finditer(text)
        if _valid(kind, m[0])
    ]


def candidates(text: str) -> list[tuple[int, int, int]]:
    """Spans that might be personal data, as (start, kind's position, end); they may overlap."""
    found = set()
    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        found.update((m.start(), 0, m.end()) for m in _WIDE_EMAIL.finditer(text))
    if _DIGIT.search(text):
        for m in _WIDE_NUMBER.finditer(text):
            parts = [(m.start() + p.start(), m.start() + p.end()) for p in _NUMBER_PART.finditer(m[0])]
            for i, (start, _) in enumerate(parts):
                # Between two parts with digits stands one without at most.
                for _, end in parts[i : i + 2 * MAX_DIGITS]:
                    piece = text[start:end]
                    n = sum(c.isdigit() for c in piece)
                    if n > MAX_DIGITS:
                        break
                    if piece.count(".") == 3 and n <= 12:
                        found.add((start, 1, end))
                    if n >= 12:
                        found.add((start, 2, end))
                    if 7 <= n <= 15:
                        found.add((start, 3, end))
    return sorted(found)


def describe(text: str, start: int, rank: int, end: int) -> list[float]:
    """Format of a span and what stands next to it, as FEATURES numbers.

    Spelled-out signs of an address count as the signs themselves.
    """
    found = text[start:end]
    if rank == 0:
        found = _SPELLED.sub(lambda m: "@" if m[1].lower() == "at" else ".", found)
    groups = [g for g in _NOT_DIGITS.split(found) if g]
    digits = "".join(groups)
    sizes = [len(g) for g in groups] or [0]
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    return [
        rank,
        len(digits),
        len(found),
        len(groups),
        max(sizes),
        min(sizes),
        sizes[-1],
        bool(digits) and luhn(digits),
        bool(groups) and len(digits) <= 12 and all(int(g) <= 255 for g in groups),
        found.startswith("+"),
        found.count("(") == found.count(")"),
        "@" in found,
        found.count("."),
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:].isdigit() or (before[-1:] in "+(.-" and bool(before)),
        len(found.rpartition(".")[2]) if rank == 0 else 0,
    ]


def _covered(text: str, spans: list[tuple[int, int, int]]) -> bytearray:
    """1 for each character inside a span, otherwise 0."""
    out = bytearray(len(text))
    for start, _, end in spans:
        out[start:end] = b"\x01" * (end - start)
    return out


def _without_country(text: str, start: int, end: int) -> list[float] | None:
    """A phone number described as it would look here without its country code.

    None where the code can't be told from the number, or only a plain run of digits would be left.
    """
    code = _COUNTRY.match(text, start, end)
    rest = text[code.end() : end] if code else ""
    if not rest or rest.isdigit():
        return None
    before = text[max(0, start - 2) : start]
    span = (len(before), KINDS.index("phone"), len(before) + len(rest))
    changed = before + rest + text[end : end + 2]
    return describe(changed, *span) if span in candidates(changed) else None


def examples(text: str) -> Iterator[tuple[list[float], bool, bool]]:
    """Described candidates of a text, whether each is personal data, and whether it was rewritten.

    Strict matches are, and so are phone numbers rewritten without their country code. A candidate
    that has a strict format by itself, but failed because it ran into the next number, is no example
    of either kind, nor is a spelled-out address.
    """
    found = candidates(text)
    if not found:
        return
    strict = strict_spans(text)
    matches, covered = set(strict), _covered(text, strict)
    for start, rank, end in found:
        match = (start, rank, end) in matches
        if not match and rank == 0 and _SPELLED.search(text, start, end):
            continue
        if match or 1 in covered[start:end] or (0, rank, end - start) not in strict_spans(text[start:end]):
            yield describe(text, start, rank, end), match, False
    for start, rank, end in strict:
        changed = _without_country(text, start, end) if KINDS[rank] == "phone" else None
        if changed:
            yield changed, True, True


@dataclass
class BoostedTrees:
    """Additive logistic model of trees with three levels of threshold tests."""

    trees: list
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for features, thresholds, leaves in self.trees:
            at = np.zeros(len(x), dtype=int)
            for _ in range(3):
                at = 2 * at + 1 + (x[np.arange(len(x)), features[at]] > thresholds[at])
            total += leaves[at - 7]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3, l2: float = 1.0) -> BoostedTrees:
    """Second-order boosting on exact thresholds; every node takes the split of largest gain."""
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = BoostedTrees([], float(np.log(share / (1 - share))))
    cuts = [np.unique(column) for column in x.T]
    cuts = [c if len(c) <= 33 else np.unique(np.quantile(column, np.linspace(0, 1, 33))) for c, column in zip(cuts, x.T)]
    for _ in range(rounds):
        p = model.predict(x)
        g, h = y - p, p * (1 - p)
        features, thresholds = np.zeros(7, dtype=int), np.full(7, np.inf)
        rows = {0: np.ones(len(x), dtype=bool)}
        for node in range(7):
            own, best = rows[node], 1e-6
            whole = g[own].sum() ** 2 / (h[own].sum() + l2)
            for f, values in enumerate(cuts):
                for cut in values[:-1]:
                    right = own & (x[:, f] > cut)
                    gr, hr = g[right].sum(), h[right].sum()
                    gain = gr**2 / (hr + l2) + (g[own].sum() - gr) ** 2 / (h[own].sum() - hr + l2) - whole
                    if gain > best:
                        best, features[node], thresholds[node] = gain, f, cut
            above = x[:, features[node]] > thresholds[node]
            rows[2 * node + 1], rows[2 * node + 2] = own & ~above, own & above
        leaves = np.array([rate * g[rows[n]].sum() / (h[rows[n]].sum() + l2) for n in range(7, 15)])
        model.trees.append((features, thresholds, leaves))
    return model


@dataclass
class Detector:
    trees: BoostedTrees | None
    thresholds: np.ndarray

    def added(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """The likeliest candidates above their kind's threshold that overlap nothing taken."""
        found = candidates(text) if self.trees else []
        if not found:
            return []
        covered = _covered(text, taken)
        free = [c for c in found if 1 not in covered[c[0] : c[2]]]
        if not free:
            return []
        chance = self.trees.predict(np.array([describe(text, *c) for c in free], dtype=float))
        out: list[tuple[int, int, int]] = []
        for i in sorted(range(len(free)), key=lambda i: (-chance[i], free[i])):
            start, rank, end = free[i]
            if chance[i] >= self.thresholds[rank] and 1 not in covered[start:end]:
                out.append(free[i])
                covered[start:end] = b"\x01" * (end - start)
        return out


def fit_detector(
    docs: DataFrame, rows: int = 30_000, max_candidates: int = 8_000, precision: float = 0.98
) -> Detector:
    """Fit on the candidates of about ``rows`` documents, and on ``max_candidates`` at most.

    Strict matches and their rewritten forms are the positive examples. Other candidates that look
    just like a rewritten one, as the end of a longer phone number does, are left out. For each kind the threshold is the lowest one at
    which the share of strict matches among the fourth of candidates kept aside reaches
    ``precision``; a kind that never does adds nothing.
    """
    total = docs.count()
    share = int(SAMPLE_BUCKETS * min(1.0, rows / max(total, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for text in batch.column(0).to_pylist() for e in examples(text)]
            x = pa.array([[float(v) for v in row] for row, _, _ in found], pa.list_(pa.float64()))
            y, rewritten = (pa.array([e[k] for e in found], pa.bool_()) for k in (1, 2))
            yield pa.RecordBatch.from_arrays([x, y, rewritten], ["x", "y", "rewritten"])

    sample = docs.where(F.col("text").isNotNull())
    sample = sample.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_BUCKETS)) < share).select("text")
    found = sample.mapInArrow(run, "x array<double>, y boolean, rewritten boolean")
    found = found.orderBy(F.xxhash64("x"), "x", "y")
    own = found.where("not rewritten").limit(max_candidates).toPandas()
    table = pd.concat([own, found.where("rewritten").limit(max_candidates // 4).toPandas()], ignore_index=True)
    looks = table["x"].map(tuple)
    table = table[table["y"] | ~looks.isin(set(looks[table["rewritten"]]))]
    if table["y"].nunique() < 2:
        return Detector(None, np.full(len(KINDS), np.inf))
    x, y = np.stack(table["x"].to_list()), table["y"].to_numpy().astype(float)
    aside = np.arange(len(y)) % 4 == 3
    trees = fit_trees(x[~aside], y[~aside])
    chance, thresholds = trees.predict(x), np.full(len(KINDS), np.inf)
    for rank in range(len(KINDS)):
        own = aside & (x[:, 0] == rank)
        order = np.argsort(-chance[own], kind="stable")
        right = np.cumsum(y[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            thresholds[rank] = max(0.5, chance[own][order][good[-1]])
    return Detector(trees, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector, keep: list[str]) -> DataFrame:
    """``keep`` columns, the ``strict`` spans of every document, and those ``added`` by the trees.

    Offsets are code points, end exclusive. Null and empty texts have no spans.
    """
    source = docs.select(*keep, F.col("text").alias("__text"))
    kind = pa.list_(
        pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    )

    def spans(found: list[list[tuple[int, int, int]]]) -> pa.Array:
        rows = [[{"start": a, "rank": r, "kind": KINDS[r], "end": b} for a, r, b in own] for own in found]
        return pa.array(rows, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, added = [], []
            for value in batch.column(len(keep)):
                text = value.as_py() or ""
                strict.append(strict_spans(text))
                added.append(detector.added(text, strict[-1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], spans(strict), spans(added)], names=[*keep, "strict", "added"]
            )

    new = T.StructType.fromDDL(f"strict array<{SPAN}>, added array<{SPAN}>").fields
    return source.mapInArrow(run, T.StructType([*[source.schema[c] for c in keep], *new]))
