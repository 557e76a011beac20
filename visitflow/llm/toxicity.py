"""Toxic spans from a linear-chain conditional random field.

The chain tags each word as toxic or not. Training labels for words come from labelled
documents: words that occur far more often in toxic documents than in others are evidence, and
mark toxic words inside toxic documents. Forward-backward marginals give each word's chance of
being toxic; a document's score combines them, and words above one half form its spans.

Nearly all words of a text carry no evidence and share one transition matrix. Runs of such words
are crossed with a power of that matrix, so exact marginals cost a few steps per evidence word
instead of one per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.llm.documents import labelled_sample, map_texts
from visitflow.llm.textbytes import Texts, Words, code_points, range_hashes

#: Words are runs of letters, digits and non-ASCII characters; all other signs separate them.
SEPARATORS = np.ones(256, dtype=bool)
SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
WINDOW = 24
MAX_POWER = 256


def _word_ids(texts: Texts) -> tuple[Words, np.ndarray]:
    words = texts.words(SEPARATORS)
    hashes = range_hashes(texts.lowered().data, words.starts, words.ends)
    return words, hashes.view(np.int64)


def evidence_words(
    sample: DataFrame, min_documents: int = 4, min_ratio: float = 4.0, min_z: float = 4.0
) -> np.ndarray:
    """Sorted hashes of the words that mark toxic documents, from document counts by label."""

    def distinct(texts: Texts) -> list:
        words, ids = _word_ids(texts)
        found = [np.unique(ids[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]
        return [pa.array(found, pa.list_(pa.int64()))]

    by_label = dict(sample.groupBy("__label").count().collect())
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    if not toxic or not clean:
        return np.zeros(0, dtype=np.int64)
    counts = (
        map_texts(sample, "words array<long>", distinct, ["__label"])
        .select("__label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("__label").alias("t"), F.sum(1 - F.col("__label")).alias("c"))
        .where(F.col("t") >= min_documents)
    )
    rate = (F.col("t") + F.col("c")) / (toxic + clean)
    z = (F.col("t") - toxic * rate) / F.sqrt(toxic * rate * (1 - rate) + 1e-9)
    ratio = (F.col("t") / toxic) / ((F.col("c") + 0.5) / clean)
    found = counts.where((z >= min_z) & (ratio >= min_ratio)).select("word").collect()
    return np.sort(np.array([r.word for r in found], dtype=np.int64))


@dataclass
class Tagger:
    """A fitted chain: evidence words, their weights, transitions, and the score's calibration."""

    words: np.ndarray  # sorted hashes
    weights: np.ndarray  # log-potential of "toxic" for other words, then for each evidence word
    moves: np.ndarray  # log-potentials of (state, next state)
    calibration: np.ndarray

    def codes(self, ids: np.ndarray) -> np.ndarray:
        """0 for words without evidence, else one more than the position in ``words``."""
        if not len(self.words):
            return np.zeros(len(ids), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, ids), len(self.words) - 1)
        return np.where(self.words[at] == ids, at + 1, 0)


def _marginals(codes: np.ndarray, weights: np.ndarray, moves: np.ndarray) -> tuple:
    """Word and transition marginals of equally long chains, one in each row of ``codes``."""
    rows, length = codes.shape
    emit = np.stack([np.ones(codes.shape), np.exp(weights[codes])], axis=2)
    move = np.exp(moves)
    forward, backward = np.empty((length, rows, 2)), np.ones((length, rows, 2))
    state = emit[:, 0]
    for t in range(length):
        state = state if t == 0 else (state @ move) * emit[:, t]
        state = forward[t] = state / state.sum(axis=1, keepdims=True)
    for t in range(length - 2, -1, -1):
        back = (backward[t + 1] * emit[:, t + 1]) @ move.T
        backward[t] = back / back.sum(axis=1, keepdims=True)
    word = forward * backward
    word /= word.sum(axis=2, keepdims=True)
    pair = forward[:-1, :, :, None] * move * (backward[1:] * emit.transpose(1, 0, 2)[1:])[:, :, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return word[:, :, 1].T, pair.sum(axis=(0, 1))


def fit_chain(
    codes: np.ndarray, tags: np.ndarray, n_words: int, steps: int = 150, l2: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the tags' conditional likelihood by adaptive gradient steps."""
    weights, moves = np.zeros(n_words + 1), np.zeros((2, 2))
    seen = np.bincount(codes.ravel(), tags.ravel(), minlength=n_words + 1)
    seen_moves = np.zeros((2, 2))
    np.add.at(seen_moves, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), 1)
    sizes = np.zeros(n_words + 5)
    for _ in range(steps):
        word, pair = _marginals(codes, weights, moves)
        expected = np.bincount(codes.ravel(), word.ravel(), minlength=n_words + 1)
        slope = np.concatenate((seen - expected - l2 * weights, (seen_moves - pair - l2 * moves).ravel()))
        sizes += slope**2
        step = 0.5 * slope / np.sqrt(sizes + 1e-12)
        weights, moves = weights + step[:-4], moves + step[-4:].reshape(2, 2)
    return weights, moves


def _chain_marginals(at: list[int], codes: list[int], length: int, tagger: Tagger, powers: np.ndarray) -> list:
    """Exact chance of "toxic" at the evidence words ``at`` of a chain of ``length`` words."""
    emit = np.exp(tagger.weights[codes])
    move = np.exp(tagger.moves)
    steps = [powers[min(b - a - 1, MAX_POWER)] @ move for a, b in zip(at[:-1], at[1:])]
    if at[0]:
        start = np.array([1.0, np.exp(tagger.weights[0])]) @ powers[min(at[0] - 1, MAX_POWER)] @ move
    else:
        start = np.ones(2)
    forward = []
    for k, e in enumerate(emit):
        start = start if k == 0 else start @ steps[k - 1]
        start = start * (1.0, e)
        start = start / start.sum()
        forward.append(start)
    back = powers[min(length - 1 - at[-1], MAX_POWER)] @ np.ones(2)
    out = []
    for k in range(len(at) - 1, -1, -1):
        both = forward[k] * back
        out.append(float(both[1] / both.sum()))
        if k:
            back = steps[k - 1] @ (back * (1.0, emit[k]))
            back = back / back.sum()
    return out[::-1]


def _tagged(texts: Texts, tagger: Tagger, powers: np.ndarray):
    """For each text: its words' count, and evidence words with their marginals."""
    words, ids = _word_ids(texts)
    codes = tagger.codes(ids)
    hits = np.flatnonzero(codes)
    edges = np.searchsorted(hits, words.first)
    for k in range(len(texts)):
        found = hits[edges[k] : edges[k + 1]]
        first, length = int(words.first[k]), int(words.first[k + 1] - words.first[k])
        chances = []
        if len(found):
            chances = _chain_marginals((found - first).tolist(), codes[found].tolist(), length, tagger, powers)
        yield words, found, chances, length


def _summary(chances: list[float], length: int) -> list[float]:
    """What the score is computed from: any toxic word, how many, and how long the text is."""
    none = float(np.prod(1 - np.array(chances))) if chances else 1.0
    return [1.0, 1 - none, float(np.log1p(sum(chances))), float(np.log1p(length)) / 10]


def _powers(weights: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Normalised powers 0 to MAX_POWER of the step over a word without evidence."""
    step = np.exp(moves) * (1.0, np.exp(weights[0]))
    out = [np.eye(2)]
    for _ in range(MAX_POWER):
        out.append(out[-1] @ step / (out[-1] @ step).sum())
    return np.array(out)


def _logistic(x: np.ndarray, y: np.ndarray, l2: float = 1e-2) -> np.ndarray:
    """Newton's method for a handful of coefficients."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + l2 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - l2 * w)
    return w


def fit_tagger(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = 20_000,
    windows: int = 4_000,
    where: Column | None = None,
) -> Tagger:
    """Fit on about ``rows`` labelled documents and ``windows`` stretches of their words at most.

    ``where`` selects the labels that may be used. Without labels of both kinds nothing is
    evidence and every text scores 0.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, where)
    words = evidence_words(sample)
    blank = Tagger(words, np.zeros(len(words) + 1), np.zeros((2, 2)), np.array([-30.0, 0, 0, 0]))
    if not len(words):
        return blank

    def stretches(texts: Texts) -> list:
        """The stretch around each text's middle evidence word, or at its start."""
        found, ids = _word_ids(texts)
        codes = blank.codes(ids)
        out = []
        for a, b in zip(found.first[:-1], found.first[1:]):
            hits = np.flatnonzero(codes[a:b])
            middle = hits[len(hits) // 2] if len(hits) else 0
            start = max(0, min(int(middle) - WINDOW // 2, int(b - a) - WINDOW))
            out.append(codes[a + start : min(b, a + start + WINDOW)])
        return [pa.array(out, pa.list_(pa.int64()))]

    picked = map_texts(sample, "codes array<long>", stretches, ["doc_id", "__label"])
    picked = picked.where(F.size("codes") == WINDOW)
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "codes").limit(windows).toPandas()
    if not len(picked):
        return blank
    codes = np.stack(picked["codes"].to_list())
    tags = ((codes > 0) & (picked["__label"].to_numpy() == 1)[:, None]).astype(np.int64)
    weights, moves = fit_chain(codes, tags, len(words))
    tagger = Tagger(words, weights, moves, blank.calibration)
    powers = _powers(weights, moves)

    def summaries(texts: Texts) -> list:
        rows = [_summary(chances, length) for _, _, chances, length in _tagged(texts, tagger, powers)]
        return [pa.array(rows, pa.list_(pa.float64()))]

    table = map_texts(sample, "x array<double>", summaries, ["doc_id", "__label"]).toPandas()
    table = table.sort_values("doc_id")
    tagger.calibration = _logistic(np.stack(table["x"].to_list()), table["__label"].to_numpy())
    return tagger


def tag_toxic(docs: DataFrame, tagger: Tagger, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``score`` (0 to 1) and ``spans`` of every document.

    ``spans`` lists [start, end) code-point offsets of words more likely toxic than not, with
    neighbours joined. Null and empty texts have no spans and a low score.
    """
    powers = _powers(tagger.weights, tagger.moves)

    def tag(texts: Texts) -> list:
        scores, spans = [], []
        before = np.concatenate(([0], np.cumsum(code_points(texts.data))))
        for k, (words, found, chances, length) in enumerate(_tagged(texts, tagger, powers)):
            logit = float(np.dot(_summary(chances, length), tagger.calibration))
            scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
            own, last = [], None
            for word, chance in zip(found.tolist(), chances):
                if chance > 0.5:
                    start, end = before[[words.starts[word], words.ends[word]]] - before[texts.offsets[k]]
                    if last == word - 1:
                        own[-1]["end"] = int(end)
                    else:
                        own.append({"start": int(start), "end": int(end)})
                    last = word
            spans.append(own)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array(scores, pa.float64()), pa.array(spans, kind)]

    return map_texts(docs, "score double, spans array<struct<start: long, end: long>>", tag, keep)
