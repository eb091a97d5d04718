"""Count a text's SentencePiece tokens without writing them down.

An Aho-Corasick automaton lists every vocabulary match of a word, and dynamic
programming keeps for each position the one piece that can end there and the
number of pieces up to it. Words repeat, so their counts are remembered.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catqueue.llm.pieces import Pieces, default_model, pieces

REMEMBERED = 600_000


class Counter(dict):
    """Piece counts by unit; a missing one is worked out. Forgets half when full."""

    def __init__(self, vocabulary: Pieces):
        self.vocabulary = vocabulary
        self.matches = ahocorasick.Automaton()
        for i in vocabulary.reachable:
            self.matches.add_word(vocabulary.texts[i], (i, len(vocabulary.texts[i])))
        self.matches.make_automaton()

    def __missing__(self, unit: str) -> int:
        if len(self) >= REMEMBERED:  # the words met first are the common ones
            common = dict(itertools.islice(self.items(), REMEMBERED // 2))
            self.clear()
            self.update(common)
        spaces, word = self.vocabulary.split(unit)
        if not word:
            count = len(self.vocabulary.spaces(spaces) if spaces else self.vocabulary.merged(unit))
        else:
            first, count = self._along(word)
            if spaces:
                count += len(self.vocabulary.apart(spaces, [first])) - 1
        self[unit] = count
        return count

    def _along(self, word: str) -> tuple[int, int]:
        """The first piece of a word and the number of its pieces."""
        follows = self.vocabulary.follows
        last, count, first = [-1] * (len(word) + 1), [0] * (len(word) + 1), [-1] * (len(word) + 1)
        for at, (piece, length) in self.matches.iter(word):
            start = at + 1 - length
            if not start or follows(last[start], piece):
                last[at + 1], count[at + 1], first[at + 1] = piece, count[start] + 1, first[start] if start else piece
        return first[-1], count[-1]

    def tokens(self, text: str | None) -> int:
        return sum(map(self.__getitem__, self.vocabulary.units(text))) if text else 0


@functools.cache
def _counter(path: str) -> Counter:
    return Counter(pieces(path))


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every document's whole text.

    ``model`` is a SentencePiece BPE model file that every executor can open,
    by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. A null or
    empty text has 0 tokens. Rows with a null or repeated id are counted like
    any other. Other columns are ignored; an empty table gives an empty result.
    """
    path = model or default_model()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            counts = pa.array([counter.tokens(text.as_py()) for text in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")
