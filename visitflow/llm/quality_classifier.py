"""Quality scores from logistic regression on hashed word n-grams, trained online.

Each word counts twice: as itself, and as its shape (kinds of its first and last characters and
whether it repeats the word before), so that words never seen in training still carry signal.
Single words and pairs of both are hashed into one weight table. Training follows the
regularised leader (FTRL-proximal): sparse steps with a learning rate for each weight, which
leaves the weights of uninformative n-grams at exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.documents import labelled_sample, map_texts
from visitflow.llm.textbytes import Texts, mix, range_hashes

BITS = 18
_KIND = np.full(256, 3, dtype=np.uint64)  # 3: other ASCII signs
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 4


def ngram_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and where each text's n-grams begin in them."""
    words = texts.words()
    if not len(words.starts):
        return np.zeros(0, dtype=np.int64), np.zeros(len(texts) + 1, dtype=np.int64)
    itself = range_hashes(texts.data, words.starts, words.ends)
    begins = np.zeros(len(itself), dtype=bool)
    begins[words.first[:-1][words.counts > 0]] = True
    before = np.roll(itself, 1)
    before[begins] = 0
    shape = _KIND[texts.data[words.starts]] * np.uint64(8) + _KIND[texts.data[words.ends - 1]]
    shape = shape * np.uint64(2) + (before == itself) + np.uint64(1)
    shape_before = np.roll(shape, 1)
    shape_before[begins] = 0
    grams = np.stack(
        [
            itself,
            mix(before) + itself * np.uint64(3),
            shape * np.uint64(0x9E3779B97F4A7C15),
            (shape * np.uint64(256) + shape_before) * np.uint64(0xD6E8FEB86659FD93),
        ],
        axis=1,
    )
    return (mix(grams.ravel()) >> np.uint64(64 - BITS)).astype(np.int64), words.first * 4


@dataclass
class Ftrl:
    """Logistic regression whose weights follow the regularised leader."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0

    def __post_init__(self) -> None:
        self.z = np.zeros((1 << BITS) + 1)
        self.n = np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        step = (self.beta + np.sqrt(n)) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / step)

    def update(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
        g = (p - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = 6_000,
    epochs: int = 4,
    where: Column | None = None,
) -> np.ndarray:
    """Weights (the last one is the intercept) from about ``rows`` labelled documents at most.

    ``where`` selects the labels that may be used. Documents are visited in a fixed shuffled
    order, so reruns give the same weights. Without labels every weight is zero.
    """

    def features(texts: Texts) -> list:
        grams, edges = ngram_features(texts)
        found = [np.unique(grams[a:b], return_counts=True) for a, b in zip(edges[:-1], edges[1:])]
        return [
            pa.array([at.astype(np.int32).tobytes() for at, _ in found], pa.binary()),
            pa.array([n.astype(np.float32).tobytes() for _, n in found], pa.binary()),
        ]

    sample = labelled_sample(docs, labels, "quality", rows, where)
    found = map_texts(sample, "grams binary, counts binary", features, ["doc_id", "__label"])
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "grams", "counts").toArrow()
    model, intercept = Ftrl(), np.array([1 << BITS])
    examples = list(zip(*(found[c].to_pylist() for c in ("grams", "counts", "__label"))))
    for _ in range(epochs):
        for grams, counts, label in examples:
            x = np.frombuffer(counts, np.float32).astype(float)
            x /= max(1.0, np.sqrt(x.sum()))
            at = np.frombuffer(grams, np.int32)
            model.update(np.concatenate((at, intercept)), np.append(x, 1.0), label)
    return model.weights().astype(np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``score``: the chance that a text is good, 0 to 1.

    Each score is one sparse dot product. Null and empty texts get the intercept's score.
    """

    def scores(texts: Texts) -> list:
        grams, edges = ngram_features(texts)
        counts = np.diff(edges)
        total = np.zeros(len(grams) + 1)
        np.cumsum(weights[grams], dtype=float, out=total[1:])
        logit = np.diff(total[edges]) / np.sqrt(np.maximum(counts, 1)) + weights[-1]
        return [1 / (1 + np.exp(-np.clip(logit, -35, 35)))]

    return map_texts(docs, "score double", scores, keep)
