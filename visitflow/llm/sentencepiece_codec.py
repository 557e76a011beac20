"""Byte-pair encoding with a SentencePiece model, from a table of each prefix's last token.

Every prefix of a text has one encoding, so it has one last token. Among the vocabulary entries
that end at a position, the last token is the one whose neighbour (the last token of the prefix
before it) is compatible: encoding the two side by side gives just the two. Filling that table
from left to right and reading it backwards gives the same ids as merging pairs by priority.

No entry continues past a space, so texts are cut before each run of spaces and each distinct
piece is encoded once, as long as a bounded memory of them lasts. All distinct pieces are encoded side by side in numpy.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from visitflow.llm.documents import map_texts
from visitflow.llm.textbytes import Texts, range_hashes

SPACE_SIGN = "▁"
NEVER = np.iinfo(np.int64).max
MAX_REMEMBERED = 700_000
PIECE_BYTES = 1 << 20


def _merge_tree(surface: str, rank: dict[str, int]) -> dict[str, tuple[str, str]] | None:
    """How priority merges build ``surface`` from its characters: each part's two halves.

    None if the merges end in more than one token.
    """
    parts, tree = list(surface), {}
    while len(parts) > 1:
        best, at = min((rank.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == NEVER:
            return None
        joined = parts[at] + parts[at + 1]
        tree[joined] = (parts[at], parts[at + 1])
        parts[at : at + 2] = [joined]
    return tree


def _gather(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the runs [first, first + count), one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(firsts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


class SentencePieceCodec:
    """Encodes and decodes like the model's own library, for models of the BPE type with byte fallback.

    Tables are built once from the model file and travel with the tasks; the automaton that
    finds vocabulary entries is built where it is used.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.key = hashlib.sha256(model.serialized_model_proto()).hexdigest()
        size = self.unknown = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        surfaces = [b""] * size
        for b, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([b])
        text = {i: model.id_to_piece(i).replace(SPACE_SIGN, " ") for i in plain}
        for i, piece in text.items():
            surfaces[i] = piece.encode()
        if any(" " in piece.lstrip(" ") for piece in text.values()):
            raise ValueError("vocabulary entries that continue past a space are not supported")
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)
        self.surface_first = np.concatenate(([0], np.cumsum([len(s) for s in surfaces])))

        order = sorted((i for i in plain if len(text[i]) > 1), key=lambda i: -model.get_score(i))
        rank = {text[i]: r for r, i in enumerate(order)}
        number = {piece: i for i, piece in text.items()}
        self.rank = np.full(size + 1, -1, dtype=np.int64)
        self.left, self.right = np.full((2, size + 1), size, dtype=np.int64)
        self.length = np.ones(size + 1, dtype=np.int64)
        self.entries: list[tuple[str, int]] = []
        for i, piece in text.items():
            tree = _merge_tree(piece, rank)
            if tree is None:
                continue
            self.entries.append((piece, i))
            self.length[i] = len(piece)
            if tree:
                self.rank[i] = rank[piece]
                self.left[i], self.right[i] = (number[half] for half in tree[piece])
                if any(rank.get(half, -1) > rank[whole] for whole, halves in tree.items() for half in halves):
                    raise ValueError("vocabulary entries must come after the entries they are built from")
        joins = {
            (number[piece[:cut]] * (size + 1) + number[piece[cut:]]): r
            for piece, r in rank.items()
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        }
        self.join_keys = np.array(sorted(joins), dtype=np.int64)
        self.join_ranks = np.array([joins[k] for k in self.join_keys.tolist()], dtype=np.int64)
        singles = {piece for piece in number if len(piece) == 1}
        self.alone = np.array([b < 128 and chr(b) not in singles for b in range(256)])
        self.separator = int(np.flatnonzero(self.alone)[-1])
        self._forget()

    def __reduce__(self) -> tuple:
        skip = ("automaton", "known", "known_first", "known_count", "known_ids", "pair_keys", "pair_fits")
        return _arrived, (self.key, {k: v for k, v in self.__dict__.items() if k not in skip})

    def _forget_pieces(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.known_first = self.known_count = np.zeros(0, dtype=np.int64)
        self.known_ids = np.zeros(0, dtype=np.int32)

    def _forget(self) -> None:
        self._forget_pieces()
        self.automaton = None
        self.pair_keys = np.full(1 << 18, -1, dtype=np.int64)
        self.pair_fits = np.zeros(1 << 18, dtype=bool)

    def _test_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether tokens a and b stay apart when their characters are merged together.

        Merges are undone from the last one back. The tokens fail if, at some point, the parts
        that touch would have merged before either was used up inside its own token.
        """
        fits = np.ones(len(a), dtype=bool)
        at = np.arange(len(a))
        used_a = used_b = np.full(len(a), NEVER)
        while len(at):
            key = a * (self.unknown + 1) + b
            found = np.minimum(np.searchsorted(self.join_keys, key), len(self.join_keys) - 1)
            joined = np.where(self.join_keys[found] == key, self.join_ranks[found], NEVER)
            clash = (joined < used_a) & (joined <= used_b) & (joined != NEVER)
            fits[at[clash]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            go = ~clash & (np.maximum(rank_a, rank_b) >= 0)
            used_a, used_b = np.where(undo_a, rank_a, used_a)[go], np.where(undo_a, used_b, rank_b)[go]
            a, b = np.where(undo_a, self.right[a], a)[go], np.where(undo_a, b, self.left[b])[go]
            at = at[go]
        return fits

    def _compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pair tests, remembered in a table of fixed size."""
        key = a * (self.unknown + 1) + b
        slot = (key * 0x9E3779B1 >> 13) & (len(self.pair_keys) - 1)
        new = self.pair_keys[slot] != key
        out = self.pair_fits[slot]
        if new.any():
            keys, back = np.unique(key[new], return_inverse=True)
            tested = self._test_pairs(*np.divmod(keys, self.unknown + 1))
            out[new] = tested[back]
            slots = (keys * 0x9E3779B1 >> 13) & (len(self.pair_keys) - 1)
            slots, one = np.unique(slots, return_index=True)
            self.pair_keys[slots], self.pair_fits[slots] = keys[one], tested[one]
        return out

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after the other, and the number of ids of each."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton()
            for entry in self.entries:
                self.automaton.add_word(*entry)
            self.automaton.make_automaton()
        end = bytes([self.separator])
        raw = end.join([b"", *pieces, b""])
        text = raw.decode()
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.flatnonzero(points == self.separator)
        starts, sizes = bounds[:-1] + 1, np.diff(bounds) - 1

        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), dtype=np.int64).reshape(-1, 2)
        ends, tokens = found[:, 0], found[:, 1]
        covered = np.zeros(len(points), dtype=bool)
        covered[ends[self.length[tokens] == 1]] = True
        missing = np.flatnonzero(~covered & (points != self.separator))
        if len(missing):
            ends = np.concatenate((ends, missing))
            order = np.argsort(ends, kind="stable")
            tokens = np.concatenate((tokens, np.full(len(missing), self.unknown)))[order]
            ends = ends[order]
        first = np.searchsorted(ends, np.arange(len(points)))

        last = np.full(len(points), -1, dtype=np.int64)
        longest = np.argsort(-sizes, kind="stable")
        begin, size = starts[longest], sizes[longest]
        for depth in range(int(size[0]) if len(size) else 0):
            origin = begin[: np.searchsorted(-size, -depth, side="left")]
            at = origin + depth
            candidate = first[at]
            while len(at):
                token = tokens[candidate]
                before = at - self.length[token]
                fits = before < origin
                rest = np.flatnonzero(~fits)
                fits[rest] = self._compatible(last[before[rest]], token[rest])
                last[at[fits]] = token[fits]
                at, origin, candidate = at[~fits], origin[~fits], candidate[~fits] + 1

        ids, places, owners = [], [], []
        at, owner = starts + sizes - 1, np.arange(len(starts))
        while len(at):
            go = at >= starts[owner]
            at, owner = at[go], owner[go]
            ids.append(last[at])
            places.append(at)
            owners.append(owner)
            at = at - self.length[last[at]]
        ids, places, owners = (np.concatenate(x) for x in (ids, places, owners))
        order = np.argsort(places, kind="stable")
        ids, places, owners = ids[order], places[order], owners[order]
        if (ids == self.unknown).any():
            width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64)
            byte_at = np.cumsum(width) - width
            count = np.where(ids == self.unknown, width[places], 1)
            value = np.frombuffer(raw, np.uint8)[_gather(byte_at[places], count)]
            ids, owners = np.repeat(ids, count), np.repeat(owners, count)
            ids = np.where(ids == self.unknown, self.byte_ids[value], ids)
        return ids.astype(np.int32), np.bincount(owners, minlength=len(pieces))

    def _remember(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode pieces that were not seen before."""
        alone = (ends - starts == 1) & self.alone[data[starts]]
        count = np.ones(len(hashes), dtype=np.int64)
        pieces = [data[a:b].tobytes() for a, b in zip(starts[~alone], ends[~alone])]
        ids, count[~alone] = self._encode_pieces(pieces)
        flat = np.empty(count.sum(), dtype=np.int32)
        first = np.cumsum(count) - count
        flat[first[alone]] = self.byte_ids[data[starts[alone]]]
        flat[_gather(first[~alone], count[~alone])] = ids
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.known_first = np.insert(self.known_first, at, first + len(self.known_ids))
        self.known_count = np.insert(self.known_count, at, count)
        self.known_ids = np.concatenate((self.known_ids, flat))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin."""
        sign = SPACE_SIGN.encode()
        if sign in texts.data.tobytes():
            plain = [
                texts.data[a:b].tobytes().replace(sign, b" ")
                for a, b in zip(texts.offsets[:-1], texts.offsets[1:])
            ]
            texts = Texts(
                np.frombuffer(b"".join(plain), np.uint8),
                np.concatenate(([0], np.cumsum([len(t) for t in plain]))),
            )
        filled = np.diff(texts.offsets) > 0
        if not filled.any():
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        data = np.insert(texts.data, texts.offsets[:-1][filled], 32)
        offsets = texts.offsets + np.concatenate(([0], np.cumsum(filled)))
        space, alone = data == 32, self.alone[data]
        cut = alone.copy()
        cut[1:] |= alone[:-1] | (space[1:] & ~space[:-1])
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        hashes, one, back = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~self._is_known(hashes)
        if new.any():
            if len(self.known) + new.sum() > MAX_REMEMBERED:
                self._forget_pieces()
                new[:] = True
            self._remember(hashes[new], data, starts[one[new]], ends[one[new]])
        slot = np.searchsorted(self.known, hashes)[back]
        count = self.known_count[slot]
        ids = self.known_ids[_gather(self.known_first[slot], count)]
        total = np.concatenate(([0], np.cumsum(count)))
        return ids, total[np.searchsorted(starts, offsets)]

    def _is_known(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros(len(hashes), dtype=bool)
        return self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] == hashes

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts one after the other, and where each text's bytes begin."""
        count = np.diff(self.surface_first)[ids]
        total = np.concatenate(([0], np.cumsum(count)))
        data = self.surface_bytes[_gather(self.surface_first[ids], count)]
        offsets = total[edges]
        extra = np.zeros(len(data), dtype=bool)  # the space that encoding puts first
        heads = offsets[:-1][np.diff(offsets) > 0]
        extra[heads[data[heads] == 32]] = True
        return data[~extra], offsets - np.concatenate(([0], np.cumsum(extra)))[offsets]


@lru_cache(maxsize=1)
def _codec(key: str) -> SentencePieceCodec:
    return SentencePieceCodec.__new__(SentencePieceCodec)


def _arrived(key: str, state: dict) -> SentencePieceCodec:
    """The codec of this Python process: what one task has encoded serves the next ones too."""
    codec = _codec(key)
    if not codec.__dict__:
        codec.__dict__.update(state)
        codec._forget()
    return codec


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))
    )


def encode_texts(
    docs: DataFrame, codec: SentencePieceCodec, keep: list[str], decoded: bool = True
) -> DataFrame:
    """``keep`` columns, the text's token ``ids``, and the text ``decoded`` from those ids if wanted.

    Null and empty texts have no ids and decode to an empty text.
    """

    def run(texts: Texts) -> list:
        ids, edges = codec.encode(texts)
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
        return [lists, _strings(*codec.decode(ids, edges))] if decoded else [lists]

    added = "ids array<int>" + ", decoded string" * decoded
    return map_texts(docs, added, run, keep, max_bytes=PIECE_BYTES)
