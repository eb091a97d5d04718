"""SentencePiece encoding by suffix array, and decoding.

The new words of a batch are laid end to end and indexed by a suffix array.
A binary search finds the range of suffixes that begin with each vocabulary
piece, which gives every match at once. The matches are edges of a lattice;
sorted by where they end within their word, they are relaxed step by step for
all words together. Words repeat, so their pieces are remembered. An encoder
lives as long as its process, so what it remembers has a fixed limit, and new
words are indexed a few at a time.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqueue.llm.pieces import SPACE, Pieces, default_model, pieces
from catqueue.llm.shingles import mixed, slices

REMEMBERED = 300_000
WIDEST = 16  # characters of a suffix that are sorted; no longer piece is searched
LEARNED_BYTES = 1 << 16  # new words that are indexed at once
_ANSWERS = 1 << 21


class Encoder:
    def __init__(self, vocabulary: Pieces):
        self.vocabulary = vocabulary
        self.code = np.zeros(0x110000, dtype=np.uint64)
        self.code[[ord(c) for c in SPACE + vocabulary.letters]] = np.arange(1, len(vocabulary.letters) + 2, dtype=np.uint64)
        self.searched = np.array(vocabulary.reachable, dtype=np.int64)
        texts = [vocabulary.texts[i] for i in self.searched]
        if max(map(len, texts)) > WIDEST:
            raise ValueError(f"the model has pieces of more than {WIDEST} characters")
        self.lengths = np.array([len(t) for t in texts])
        codes = np.zeros((len(texts), WIDEST), dtype=np.uint64)
        for row, text in zip(codes, texts, strict=True):
            row[: len(text)] = self.code[[ord(c) for c in text]]
        padding = np.arange(WIDEST) >= self.lengths[:, None]
        self.first = _sortable(_packed(codes))
        self.beyond = _sortable(_packed(np.where(padding, np.uint64(0xFFFF), codes)))
        self.asked = np.full(_ANSWERS, -1, dtype=np.int64)
        self.answer = np.zeros(_ANSWERS, dtype=bool)
        self.bytes = [t.replace(SPACE, " ").encode() for t in vocabulary.texts]
        for value, i in vocabulary.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.index: dict[str, int] = {}
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep the half that was met first, which holds the common words."""
        kept = REMEMBERED // 2
        self.index = dict(itertools.islice(self.index.items(), kept))
        self.ends = self.ends[: kept + 1].copy()
        self.flat = self.flat[: self.ends[-1]].copy()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, and the offset at which each text's begin."""
        units = [self.vocabulary.units(t) for t in texts]
        if len(self.index) > REMEMBERED:
            self._forget()
        new = list(dict.fromkeys(u for own in units for u in own if u not in self.index))
        for a, b in slices(pa.array(new, pa.string()), LEARNED_BYTES):
            self._learn(new[a:b])
        rows = np.fromiter((self.index[u] for own in units for u in own), dtype=np.int64)
        sizes = self.ends[rows + 1] - self.ends[rows]
        after = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.flat[np.repeat(self.ends[rows] - after[:-1], sizes) + np.arange(after[-1])]
        return ids, after[np.concatenate(([0], np.cumsum([len(own) for own in units], dtype=np.int64)))]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of piece ids, without the space that encoding puts in front."""
        return b"".join([self.bytes[i] for i in ids]).decode(errors="replace").removeprefix(" ")

    def _learn(self, units: list[str]) -> None:
        parts = dict(zip(units, map(self.vocabulary.split, units), strict=True))
        words = list(dict.fromkeys(word for _, word in parts.values() if word))
        ids, sizes = self._lattice(words) if words else (self.flat[:0], self.ends[:0])
        plain = [word for word in words if word not in self.index]
        others: dict[str, list[int]] = {}
        cuts = np.concatenate(([0], np.cumsum(sizes)))
        place = dict(zip(words, range(len(words)), strict=True)) if any(unit != word for unit, (_, word) in parts.items()) else {}
        for unit, (spaces, word) in parts.items():
            if not word:
                others[unit] = self.vocabulary.spaces(spaces) if spaces else self.vocabulary.merged(unit)
            elif spaces:
                own = place[word]
                others[unit] = self.vocabulary.apart(spaces, ids[cuts[own] : cuts[own + 1]].tolist())
        if len(plain) < len(words):  # a word known already that now stands after more spaces
            fresh = np.array([word not in self.index for word in words])
            ids, sizes = ids[np.repeat(fresh, sizes)], sizes[fresh]
        for unit in (*plain, *others):
            self.index[unit] = len(self.index)
        self.flat = np.concatenate((self.flat, ids, np.array([i for own in others.values() for i in own], dtype=np.int32)))
        more = np.concatenate((sizes, np.array([len(own) for own in others.values()], dtype=np.int64)))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(more)))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, one after the other, and their number by word."""
        codes = self.code[np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), dtype=np.uint32)]
        stops = np.flatnonzero(codes == 0)
        begins = np.concatenate(([0], stops[:-1] + 1))
        begin = np.repeat(begins, stops - begins + 1)
        start, end, piece = self._edges(codes)
        reach = end - begin[start]
        order = np.argsort(reach.astype(np.uint16) if reach.max() < 1 << 16 else reach, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        steps = np.concatenate(([0], np.cumsum(np.bincount(reach))))
        last, origin = np.full(len(codes) + 1, -1, dtype=np.int64), np.zeros(len(codes) + 1, dtype=np.int64)
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            if a < b:
                s, p = start[a:b], piece[a:b]
                stands = begin[s] == s
                inner = np.flatnonzero(~stands)
                stands[inner] = self._follows(last[s[inner]], p[inner])
                last[end[a:b][stands]], origin[end[a:b][stands]] = p[stands], s[stands]
        taken, at = np.zeros(len(codes) + 1, dtype=bool), stops
        while len(at):
            taken[at] = True
            at = origin[at]
            at = at[at > begin[at]]
        path = np.flatnonzero(taken)
        return last[path].astype(np.int32), np.bincount(np.searchsorted(stops, path), minlength=len(words))

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every match in the coded text."""
        windows = np.lib.stride_tricks.sliding_window_view(np.concatenate((codes, np.zeros(WIDEST - 1, np.uint64))), WIDEST)
        keys = _packed(windows)
        suffixes = np.lexsort(keys.T[::-1])
        ordered = _sortable(keys[suffixes])
        low, high = np.searchsorted(ordered, self.first, "left"), np.searchsorted(ordered, self.beyond, "right")
        found = high - low
        before = np.cumsum(found) - found
        start = suffixes[np.repeat(low - before, found) + np.arange(found.sum())]
        return start, start + np.repeat(self.lengths, found), np.repeat(self.searched, found)

    def _follows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``Pieces.stands`` for many pairs, through a table of earlier answers."""
        pairs = left << 32 | right
        slots = (mixed(pairs.view(np.uint64)) % np.uint64(_ANSWERS)).astype(np.int64)
        result, unknown = self.answer[slots], np.flatnonzero(self.asked[slots] != pairs)
        if len(unknown):
            distinct, first, back = np.unique(pairs[unknown], return_index=True, return_inverse=True)
            answers = np.array([self.vocabulary.stands(p >> 32, p & 0xFFFFFFFF) for p in distinct.tolist()])
            where = slots[unknown][first]
            self.asked[where], self.answer[where] = distinct, answers
            result[unknown] = answers[back]
        return result


def _packed(codes: np.ndarray) -> np.ndarray:
    """Rows of 16-bit codes as rows of 64-bit numbers in the same order."""
    quads = codes.reshape(len(codes), -1, 4)
    return quads[:, :, 0] << np.uint64(48) | quads[:, :, 1] << np.uint64(32) | quads[:, :, 2] << np.uint64(16) | quads[:, :, 3]


def _sortable(keys: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that compare like them."""
    return np.ascontiguousarray(keys.astype(">u8")).view(f"S{keys.shape[1] * 8}").ravel()


@functools.cache
def _encoder(path: str) -> Encoder:
    return Encoder(pieces(path))


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id``, the ``pieces`` of the whole text, their number, and
    ``restored``: whether decoding them gives the text back.

    ``model`` is a SentencePiece BPE model file that every executor can open,
    by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. A null or
    empty text has no pieces and counts as restored. The model writes a space
    as U+2581, so a text that has this character itself comes back with a
    space there and is not restored. Rows with a null or repeated id are
    encoded like any other. Other columns are ignored; an empty table gives
    an empty result.
    """
    path = model or default_model()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for a, b in slices(batch.column(1)):
                texts = [t or "" for t in batch.column(1)[a:b].to_pylist()]
                ids, cuts = encoder.encode(texts)
                restored = [encoder.decode(ids[c:d].tolist()) == t for t, c, d in zip(texts, cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.ListArray.from_arrays(cuts.astype(np.int32), ids), pa.array(np.diff(cuts)), pa.array(restored)],
                    names=["doc_id", "pieces", "n_pieces", "restored"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, restored boolean")
