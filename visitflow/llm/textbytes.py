"""Words, ranges and shingles of whole texts, hashed in bulk on their UTF-8 bytes.

Arrow hands a column of texts over as one buffer of bytes plus offsets. Splitting and hashing
that buffer with numpy handles a hundred million words in seconds, without a Python object per
word. White space is ASCII only (space and the controls tab to carriage return), so a word is
what the pattern ``[^\\x20\\x09-\\x0D]+`` matches.

A range of bytes is hashed from prefix sums of ``value[byte] * ODD ** position`` modulo 2 ** 64:
the difference of two sums, moved back to position zero, depends on the range's bytes alone.
Such hashes collide by construction on certain ranges of a thousand bytes and more, so ranges of
over LONG_RANGE bytes get a BLAKE2 digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
LONG_RANGE = 256
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(step: int) -> np.ndarray:
        out = np.full(n, step, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(_ODD), run(pow(_ODD, -1, 1 << 64))


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of the bytes' weighted values, and the factors that move a range to zero."""
    size = BLOCK_BYTES + 1 if len(data) <= BLOCK_BYTES else len(data) + 1
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each range; starts and ends must not decrease."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        sums, down = prefix_sums(data[base : int(ends[j - 1])])
        s = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[s]) * down[s]
        i = j
    out = mix(out + (ends - starts).astype(np.uint64))
    for k in np.flatnonzero(ends - starts > LONG_RANGE).tolist():
        digest = blake2b(data[starts[k] : ends[k]], digest_size=8).digest()
        out[k] = int.from_bytes(digest, "little")
    return out


@dataclass
class Words:
    """Words of a few texts: byte ranges, and where each text's words begin in them."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text k has words first[k] to first[k + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


@dataclass
class Texts:
    """Texts as one array of bytes; text k is data[offsets[k]:offsets[k + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def words(self, is_space: np.ndarray = IS_SPACE) -> Words:
        inside = np.zeros(len(self.data) + 2, dtype=bool)
        inside[1:-1] = ~is_space[self.data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[cuts] = inside[cuts + 1]
        last = self.offsets[1:][np.diff(self.offsets) > 0] - 1
        stops[last] = inside[last + 1]
        starts = np.flatnonzero(begins)
        return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, self.offsets))


def pieces(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut an Arrow text column into runs of whole texts of about ``max_bytes`` each.

    Yields the first row's position with the texts. A null counts as an empty text; a text
    longer than ``max_bytes`` comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1)
        j = min(j, len(column))
        yield i, Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    n = max(0, len(word_hashes) - size + 1)
    out = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        out = out * np.uint64(_ODD) + word_hashes[k : k + n]
    return mix(out)


def shingles(texts: Texts, words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words gives its whole sequence as one; without words it gives none.
    """
    hashes = range_hashes(texts.data, words.starts, words.ends)
    runs = window_hashes(hashes, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            run = np.sort(runs[a : b - size + 1])
            out.append(run[np.concatenate(([True], run[1:] != run[:-1]))])
        else:
            out.append(window_hashes(hashes[a:b], b - a) if b > a else runs[:0])
    return out


def code_points(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each code point."""
    return (data & 0xC0) != 0x80


def per_text(counts: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum ``counts`` over [edges[k], edges[k + 1]) for each k."""
    total = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=total[1:])
    return np.diff(total[edges])
