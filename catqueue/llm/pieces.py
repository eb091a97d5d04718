"""The vocabulary of a SentencePiece BPE model and the rule that ties its pieces.

BPE merges neighbours by rank, so its segmentation is not the one with the
best sum of scores. It can still be found by walking a lattice of vocabulary
matches: of the pieces that end at a position, exactly one can follow the
last piece before it, namely the one that merging would leave standing beside
it. ``follows`` answers that for a pair of pieces.
"""

from __future__ import annotations

import functools
import os
import re

import sentencepiece

SPACE = "\u2581"
NEVER = -float("inf")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Pieces of the model file at ``path``; no piece has a space after another character."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = len(self.model)
        self.byte_ids = {}
        self.texts: list[str] = [""] * size
        for i in range(size):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i)):
                self.texts[i] = piece
        self.ids = {text: i for i, text in enumerate(self.texts) if text}
        self.scores = {text: self.model.get_score(i) for text, i in self.ids.items()}
        letters = "".join(sorted(text for text in self.ids if len(text) == 1 and text != SPACE))
        self.letters = letters
        self._units = re.compile(f"{SPACE}*[{re.escape(letters)}]+|{SPACE}+|.", re.DOTALL)
        self._widest = max(text.count(SPACE) for text in self.texts)
        self._pairs: dict[int, bool] = {}

    def units(self, text: str) -> list[str]:
        """The normalized text in parts that no merge crosses: words with the
        spaces before them, other spaces, and characters without a piece."""
        return self._units.findall(self.model.normalize(text))

    def split(self, unit: str) -> tuple[int, str]:
        """The number of spaces that stand apart before a word, and the word
        with its own space; no word for spaces alone and unknown characters."""
        word = unit.lstrip(SPACE)
        spaces = len(unit) - len(word)
        if not word or word[0] not in self.ids:
            return spaces, ""
        return max(spaces - 1, 0), SPACE + word if spaces else word

    def spaces(self, number: int) -> list[int]:
        """Pieces of a run of spaces: merging fills the widest piece from the left."""
        full, rest = divmod(number, self._widest)
        return self.merged(SPACE * self._widest) * full + (self.merged(SPACE * rest) if rest else [])

    def apart(self, spaces: int, word: list[int]) -> list[int]:
        """A word's pieces after further spaces. Runs of spaces merge last, and
        then take in the word's own space if no piece of the word has."""
        if word[0] == self.ids[SPACE]:
            spaces, word = spaces + 1, word[1:]
        return self.spaces(spaces) + word

    def merged(self, unit: str) -> list[int]:
        """Merge neighbours, best score first and leftmost first among equals;
        characters without a piece become their UTF-8 bytes."""
        parts, score = list(unit), self.scores.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while scores and (best := max(scores)) > NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], NEVER)
        return [i for p in parts for i in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])]

    def stands(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' text gives these two pieces again."""
        return self.merged(self.texts[left] + self.texts[right]) == [left, right]

    def follows(self, left: int, right: int) -> bool:
        """``stands``, with the answers remembered."""
        pair = left << 32 | right
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) > 2_000_000:
                self._pairs.clear()
            known = self._pairs[pair] = self.stands(left, right)
        return known

    @functools.cached_property
    def reachable(self) -> list[int]:
        """Pieces of words that merging their own text gives back."""
        return [i for text, i in self.ids.items() if (text == SPACE or text.count(SPACE) < 2) and self.merged(text) == [i]]


@functools.cache
def pieces(path: str) -> Pieces:
    """The model at ``path``, loaded once per process."""
    return Pieces(path)
