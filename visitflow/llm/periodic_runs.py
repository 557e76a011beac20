"""Stretches of text that repeat the same few words over and over: periodic runs.

A run is a stretch of words with period q (words q apart are equal) that is at least four periods
long. Long periods are found by minimizers on several scales. The scale w, a power of two, takes
periods from w / 2 to w. Every w consecutive words get a hash, and a position is a minimizer if its
hash is the least in some window of w / 2 positions. Inside a run, the w words from a position on
recur exactly one period later and not before, and so does the window that made it a minimizer. Two
neighbouring minimizers of equal hash are thus a seed, which is extended word by word to the whole
run. Periods too short for that are found by comparing all words with those 1 to 4 places on.

All texts of a block are searched as one sequence, parted by values that occur once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from visitflow.llm.documents import map_texts
from visitflow.llm.textbytes import Texts, Words, mix, range_hashes

SHORT = 4  # periods up to this are found by direct comparison
PERIODS = 4  # a run is at least so many periods long ...
LEAST_WORDS = 6  # ... and has at least so many words

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of True."""
    edges = np.diff(np.concatenate(([0], flags.view(np.int8), [0])))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _window_least(values: np.ndarray, size: int, least: np.ufunc = np.minimum) -> np.ndarray:
    """The least (or, with np.maximum, the largest) of every ``size`` consecutive values.

    Values are cut into blocks of ``size``: a window is the end of one and the start of the next.
    """
    n = len(values) - size + 1
    blocks = np.append(values, np.full(-len(values) % size, values[-1])).reshape(-1, size)
    to_end = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = least.accumulate(blocks, axis=1).ravel()
    return least(to_end[:n], from_start[size - 1 : size - 1 + n])


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the least of some window that holds them."""
    least = _window_least(hashes, window)
    # A position lies in the windows that start up to window - 1 places before it.
    around = np.concatenate((np.zeros(window - 1, least.dtype), least, np.zeros(window - 1, least.dtype)))
    return np.flatnonzero(_window_least(around, window, np.maximum) == hashes)


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their start on."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def _seeded(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, end, period) of the repetitions with a period over SHORT."""
    found, scale, hashes = [], 1, words
    while PERIODS * (scale // 2 + 1) <= longest:
        if scale > SHORT:
            at = _minimizers(hashes, scale // 2)
            at = at[np.argsort(hashes[at], kind="stable")]
            lag = np.diff(at)
            seed = (hashes[at[1:]] == hashes[at[:-1]]) & (lag > scale // 2) & (lag <= scale)
            at, lag = at[:-1][seed], lag[seed]
            order = np.lexsort((at, lag))
            period = end = 0
            for p, q in zip(at[order].tolist(), lag[order].tolist()):
                if q == period and p + q < end:
                    continue  # inside the run that an earlier seed gave
                start = p - _equal_words(words[:p][::-1], words[: p + q][::-1])
                period, end = q, p + q + _equal_words(words[p:], words[p + q :])
                found.append((start, end, q))
        if len(hashes) <= 2 * scale:
            break
        hashes = mix(hashes[:-scale] * np.uint64(0x9E3779B97F4A7C15) + hashes[scale:])
        scale *= 2
    return found


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, end, period) of all runs in a sequence of word hashes, by start, then period.

    ``longest`` bounds the length of a run.
    """
    found = [np.array(_seeded(words, longest), dtype=np.int64).reshape(-1, 3)]
    for q in range(1, min(SHORT, len(words) - 1) + 1):
        start, end = _stretches(words[:-q] == words[q:])
        found.append(np.stack((start, end + q, np.full(len(start), q)), axis=1))
    runs = np.concatenate(found)
    length = runs[:, 1] - runs[:, 0]
    runs = runs[length >= np.maximum(LEAST_WORDS, PERIODS * runs[:, 2])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also shows at multiples of its period, over the very same words: the least counts.
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate(([True], ~again))] if len(runs) else runs
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_text(texts: Texts, words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words joined by single spaces."""
    owner = np.repeat(np.arange(len(texts)), words.counts)[kept]
    starts, ends = words.starts[kept], words.ends[kept]
    edges = np.zeros(len(texts.data) + 1, np.int8)
    edges[starts] += 1
    np.subtract.at(edges, ends, 1)
    stay = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    # The byte before a word is white space, and parts it from the kept word before it.
    gaps = starts[1:][owner[1:] == owner[:-1]] - 1
    stay[gaps] = True
    data = texts.data.copy()
    data[gaps] = 32
    before = np.concatenate(([0], np.cumsum(stay)))
    offsets = pa.py_buffer(before[texts.offsets].astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(data[stay])])


def _search(texts: Texts) -> list[pa.Array]:
    words = texts.words()
    hashes = range_hashes(texts.data, words.starts, words.ends)
    # Text k's words move k places on; the places between texts hold values of their own.
    shift = np.repeat(np.arange(len(texts)), words.counts)
    line = mix(np.arange(len(hashes) + len(texts), dtype=np.uint64) + np.uint64(1 << 40))
    line[np.arange(len(hashes)) + shift] = hashes
    runs = find_runs(line, int(words.counts.max(initial=0)))
    first = words.first[:-1] + np.arange(len(texts))
    owner = np.searchsorted(first, runs[:, 0], side="right") - 1
    start, end, period = runs.T
    repeats = np.zeros(len(line) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.subtract.at(repeats, end, 1)
    kept = np.cumsum(repeats)[np.arange(len(hashes)) + shift] == 0
    struct = pa.StructArray.from_arrays(
        [pa.array(start - first[owner]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
    )
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    text = _kept_text(texts, words, kept)
    return [pa.ListArray.from_arrays(pa.array(offsets), struct), text.cast(pa.string())]


def collapse_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of every row plus its periodic ``runs`` and its ``collapsed`` text.

    ``runs`` lists (start, length, period) in words, by start, then period: every stretch whose
    smallest period is ``period``, of four periods and six words at least, that no neighbouring
    word extends. ``collapsed`` holds the words that are left, joined by single spaces, when each
    run keeps its first period only. Words are parted by ASCII white space and compared exactly.

    A null or empty text has no runs and collapses to an empty one. Other columns of ``docs`` may
    have any name. A text is searched whole, in memory of about 100 bytes for each of its words.
    """
    return map_texts(docs, f"{RUNS}, collapsed string", _search, keep, text)
