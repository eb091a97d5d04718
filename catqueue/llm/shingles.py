"""Word-shingle sets of whole texts as sorted 64-bit hashes, many texts at once.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
A-Z counts as a-z. Hashing works on the bytes of an Arrow string column, so
no Python object is made per word. Memory follows ``SLICE_BYTES`` or the
longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_WORD_FACTOR = 0xD6E8FEB86659FD93

_rng = np.random.Generator(np.random.PCG64(20240201))
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums and products of
    hashes do not carry over the linear structure of their parts."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the factor and of its inverse modulo 2**64."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text, or one long text."""
    ends = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield at, to
        at = to


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (n + 1 values)."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    cuts = offsets - offsets[0]
    inside = ~_SPACE[raw]
    breaks = np.zeros(len(raw) + 1, dtype=bool)
    breaks[cuts] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (breaks[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = _power_tables(len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[raw] * up[: len(raw)], dtype=np.uint64)))
    return mixed((total[ends] - total[starts]) * down[starts]), np.searchsorted(starts, cuts)


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """For each text, its distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words gives one hash of its whole word sequence; a null
    text or one without words gives an empty set.
    """
    words, first = _words(texts)
    if not len(words):
        return [words] * len(texts)
    counts = np.diff(first)
    last = np.repeat(first[1:], counts)
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for step in range(width):
        reach = at + step
        total += np.where(reach < last, words[np.minimum(reach, len(words) - 1)] * np.uint64(pow(_WORD_FACTOR, step, 2**64)), np.uint64(0))
    total = mixed(total)
    size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    return [np.unique(total[a : a + n]) for a, n in zip(first[:-1], size, strict=True)]
