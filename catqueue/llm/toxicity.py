"""Score texts for toxicity with a weighted finite-state pattern grammar.

Words become symbols: insult, threat, target (someone addressed), negation,
report (someone else is quoted), or any other. Five transducers rewrite a
clause's symbols one after the other: reported speech and negation mark the
insults and threats in their reach, the target transducer those of a clause
that addresses someone, and the last two turn what is left into weighted
patterns. They are composed into one machine. A text's score is a logistic
function of the patterns its clauses match, so a word alone never decides; what
surrounds it does.

Insults are learned from labelled texts as words and word beginnings that
toxic texts have in changing surroundings (copies of one text count once) and
clean texts lack. Pattern weights are learned from other labelled texts and
fall back on ``EXPECTED`` where these have too few examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.workspace import stored

#: Labelled texts of each class that are learned from, at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 3000, 6000
LEAST_SETTINGS = 5   # different surroundings an insult must have been seen in
LEAST_LOG_ODDS = 3.5
REMEMBERED = 100_000

# Words of the grammar in English, German, French and Spanish.
THREATS = "kill hurt shoot stab strangle beat murder töten umbringen schlagen tuer frapper égorger matar golpear disparar"
TARGETS = "you your yours u him her them du dich dir dein euch ihr tu toi te ton vous votre tú ti usted ustedes vosotros"
NEGATIONS = "not no never without isn aren wasn don doesn nicht kein keine nie ohne ne pas jamais sans nunca sin tampoco"
REPORTS = "said says say wrote writes called calls quoted claims sagte sagt schrieb nannte dit écrit appelé dijo dice escribió llamó"

PATTERNS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat", "negated threat", "reported threat")
#: What each pattern is worth, in log-odds, unless labels say otherwise; first the bias.
EXPECTED = np.array([-3.0, 4.0, 5.0, 0.5, 0.5, 1.0, 5.0, 0.0, 0.5])
_INSULT, _THREAT, _TARGET, _NEGATION, _REPORT, _OTHER, _STOP = "ihtnr |"
_WORDS = _INSULT + _THREAT + _TARGET + _NEGATION + _REPORT + _OTHER
#: Insults and threats after a transducer marked them, in the order of PATTERNS.
_AIMED, _NEGATED, _REPORTED = "IH", "ab", "cd"
_FOUND = [marks[k] for k in (0, 1) for marks in (_INSULT + _THREAT, _AIMED, _NEGATED, _REPORTED)]
_TOKENS = re.compile(r"\w+|[.!?;:\n]")
_SCOPE = 4  # words that a negation or a report reaches forward

Arc = tuple[object, float, object]  # output (None for none), weight, next state


@dataclass(frozen=True)
class Transducer:
    """States connected by arcs; a path from ``start`` to a final state turns symbols into others."""

    start: object
    arcs: Mapping[tuple[object, object], list[Arc]]
    final: frozenset

    def then(self, other: Transducer) -> Transducer:
        """The composition: what this one puts out, the other one reads."""
        start = (self.start, other.start)
        arcs: dict[tuple[object, object], list[Arc]] = {}
        known, front = {start}, [start]
        own = {}
        for (state, symbol), ways in self.arcs.items():
            own.setdefault(state, []).append((symbol, ways))
        while front:
            state = front.pop()
            for symbol, ways in own.get(state[0], ()):
                for middle, weight, to in ways:
                    # no output leaves the other one where it is
                    others = [(None, 0.0, state[1])] if middle is None else other.arcs.get((state[1], middle), [])
                    for output, more, to_other in others:
                        arcs.setdefault((state, symbol), []).append((output, weight + more, (to, to_other)))
                        if (to, to_other) not in known:
                            known.add((to, to_other))
                            front.append((to, to_other))
        return Transducer(start, arcs, frozenset(k for k in known if k[0] in self.final and k[1] in other.final))

    def best(self, symbols: Iterable) -> tuple[float, tuple] | None:
        """Weight and outputs of the heaviest path that reads all symbols, if there is one."""
        paths = {self.start: (0.0, ())}
        for symbol in symbols:
            reached: dict[object, tuple[float, tuple]] = {}
            for state, (total, outputs) in paths.items():
                for output, weight, to in self.arcs.get((state, symbol), ()):
                    path = total + weight, outputs if output is None else (*outputs, output)
                    if to not in reached or path > reached[to]:
                        reached[to] = path
            paths = reached
        return max((path for state, path in paths.items() if state in self.final), default=None)


def _reach(trigger: str, marks: str, alphabet: str) -> Transducer:
    """Marks insults and threats up to _SCOPE words after a trigger. The state counts the words left."""
    marked = dict(zip(_INSULT + _THREAT, marks, strict=True))
    arcs = {
        (left, symbol): [(marked.get(symbol, symbol) if left else symbol, 0.0, _SCOPE if symbol == trigger else max(left - 1, 0))]
        for left in range(_SCOPE + 1) for symbol in alphabet
    }
    return Transducer(0, arcs, frozenset(range(_SCOPE + 1)))


def _target(alphabet: str) -> Transducer:
    """Marks the insults and threats of a clause that has a target, which may
    follow them: one path expects it and ends only if it came, the other one
    ends only if it did not."""
    aimed = dict(zip(_INSULT + _THREAT, _AIMED, strict=True))
    arcs: dict[tuple[object, object], list[Arc]] = {}
    for symbol in alphabet:
        expecting = (aimed.get(symbol, symbol), 0.0, "came" if symbol == _TARGET else "expected")
        without = [] if symbol == _TARGET else [(symbol, 0.0, "none")]
        arcs |= {("start", symbol): [expecting, *without], ("expected", symbol): [expecting], ("none", symbol): without}
        arcs["came", symbol] = [(expecting[0], 0.0, "came")]
    return Transducer("start", arcs, frozenset(("start", "came", "none")))


def _patterns(found: dict[str, int], weights: np.ndarray, passing: str) -> Transducer:
    """Turns marked symbols into numbers of PATTERNS, which weigh what they are
    worth; hands on the symbols in ``passing`` and swallows the others."""
    arcs = {(0, s): [(s if s in passing else None, 0.0, 0)] for s in _WORDS + _AIMED + _NEGATED + _REPORTED}
    return Transducer(0, arcs | {(0, s): [(k, float(weights[k + 1]), 0)] for s, k in found.items()} | {(0, k): [(k, 0.0, 0)] for k in range(len(PATTERNS))}, frozenset([0]))


def compose(weights: np.ndarray) -> Transducer:
    """Reported speech, negation, target, insult and threat as one machine."""
    kinds = {s: k for k, s in enumerate(_FOUND)}
    insults, threats = ({s: k for s, k in kinds.items() if (k < 4) == first} for first in (True, False))
    marks = _reach(_REPORT, _REPORTED, _WORDS).then(_reach(_NEGATION, _NEGATED, _WORDS + _REPORTED)).then(_target(_WORDS + _REPORTED + _NEGATED))
    return marks.then(_patterns(insults, weights, "".join(threats))).then(_patterns(threats, weights, ""))


def _beginnings(word: str) -> list[str]:
    """The word itself, then its beginnings from long to short, marked by a star."""
    return [word, *(word[:n] + "*" for n in range(min(len(word), 8), 3, -1))]


class Grammar:
    """The composed transducers with the words they know."""

    def __init__(self, insults: frozenset[str], weights: np.ndarray = EXPECTED):
        self.insults, self.weights, self.machine = insults, weights, compose(weights)
        self._symbols: dict[str, str] = {}
        self._clauses: dict[str, np.ndarray] = {}

    def __getstate__(self):
        return self.__dict__ | {"_symbols": {}, "_clauses": {}}

    def _symbol(self, word: str) -> str:
        if len(self._symbols) >= REMEMBERED or not self._symbols:
            self._symbols.clear()
            for words, symbol in ((THREATS, _THREAT), (TARGETS, _TARGET), (NEGATIONS, _NEGATION), (REPORTS, _REPORT), (". ! ? ; : \n", _STOP)):
                self._symbols.update(dict.fromkeys(words.split(" "), symbol))
        if word not in self._symbols:
            self._symbols[word] = _INSULT if any(k in self.insults for k in _beginnings(word)) else _OTHER
        return self._symbols[word]

    def _clause(self, symbols: str) -> np.ndarray:
        if symbols not in self._clauses:
            if len(self._clauses) >= REMEMBERED:
                self._clauses.clear()
            self._clauses[symbols] = np.bincount(self.machine.best(symbols)[1], minlength=len(PATTERNS))
        return self._clauses[symbols]

    def patterns(self, text: str | None) -> np.ndarray:
        """How often the text's clauses match each of ``PATTERNS``."""
        counts = np.zeros(len(PATTERNS))
        tokens = _TOKENS.findall(text.lower()) if text else []
        symbols = "".join([self._symbols.get(t) or self._symbol(t) for t in tokens])
        if _INSULT in symbols or _THREAT in symbols:
            for clause in symbols.split(_STOP):
                if _INSULT in clause or _THREAT in clause:
                    counts += self._clause(clause)
        return counts

    def score(self, text: str | None) -> float:
        """The chance that a reader would label the text toxic, from 0 to 1."""
        return float(_logistic(self.weights[0] + np.log1p(self.patterns(text)) @ self.weights[1:]))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_weights(patterns: np.ndarray, toxic: np.ndarray, steps: int = 25, pull: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton's method, pulled towards ``EXPECTED``."""
    inputs = np.column_stack([np.ones(len(patterns)), np.log1p(patterns)])
    weights = EXPECTED.copy()
    for _ in range(steps):
        chance = _logistic(inputs @ weights)
        slope = inputs.T @ (chance - toxic) + pull * (weights - EXPECTED)
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + pull * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def learn_insults(texts: DataFrame) -> frozenset[str]:
    """Words and word beginnings (``abcd*``) that mark toxic texts, from a table
    of ``toxic`` (1 or 0) and ``text``. Only these are fetched, not the texts."""
    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                found = _TOKENS.findall(text.lower())
                yield pd.DataFrame({"toxic": toxic, "word": found, "before": ["", *found][: len(found)]})

    seen = stored(texts.mapInPandas(words, "toxic int, word string, before string").groupBy("toxic", "word", "before").count(), "labelled-words")
    long = F.least(F.length("word"), F.lit(8))
    starts = F.when(long > 3, F.transform(F.sequence(F.lit(4), F.greatest(long, F.lit(4))), lambda n: F.concat(F.substring("word", F.lit(1), n), F.lit("*"))))
    keys = seen.select("toxic", "count", F.explode(F.concat(F.array("word"), F.coalesce(starts, F.array().cast("array<string>")))).alias("key"))
    toxic, clean = F.col("toxic") == 1, F.col("toxic") == 0
    # a word counts once for each setting in toxic texts, and each time in clean ones
    both = keys.groupBy("key").agg(F.count_if(toxic).alias("seen"), F.coalesce(F.sum(F.when(clean, F.col("count"))), F.lit(0)).alias("clean"))
    total = seen.agg(F.count_if(toxic).alias("seen"), F.coalesce(F.sum(F.when(clean, F.col("count"))), F.lit(0)).alias("clean")).first()
    odds = F.log((F.col("seen") + 0.5) / (F.col("clean") + 0.5) * (total["clean"] + 1) / (total["seen"] + 1))
    marking = both.where((F.col("seen") >= LEAST_SETTINGS) & (odds >= LEAST_LOG_ODDS) & F.col("key").rlike(r"^\p{L}"))
    return frozenset(r["key"] for r in marking.select("key").collect())


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """Learn from at most TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null rows are skipped).
    The sample is chosen by a hash of the id. A quarter of its texts, chosen by
    their hash, is kept for the weights. Without labels of both kinds the
    grammar has no insults and the expected weights.
    """
    sizes = ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))
    known = labels.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int").alias("toxic")).distinct()
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("labelled"), "labelled").limit(n) for kind, n in sizes]
    sample = stored(chosen[0].union(chosen[1]), "labelled-sample")
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text IS NOT NULL").join(F.broadcast(sample), F.col("id") == F.col("labelled"))
    texts = stored(texts.select("toxic", "text", (F.pmod(F.xxhash64("text"), F.lit(4)) == 0).alias("for_weights")), "labelled-texts")
    if texts.select("toxic").distinct().count() < 2:
        return Grammar(frozenset())
    grammar = Grammar(learn_insults(texts.where("NOT for_weights").select("toxic", "text")))
    others = texts.where("for_weights").select("toxic", _counted(grammar)("text").alias("patterns")).collect()
    if not others:
        return grammar
    return Grammar(grammar.insults, fit_weights(np.array([r["patterns"] for r in others]), np.array([r["toxic"] for r in others])))


def _counted(grammar: Grammar):
    @F.arrow_udf("array<double>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.patterns(text.as_py()) for text in texts], pa.list_(pa.float64()))
    return count


def toxicity(grammar: Grammar, text: Column | str = "text") -> Column:
    """The grammar's score of a text column; null and empty texts get that of no pattern."""
    # one text at a time becomes a Python string, not a whole batch
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([grammar.score(text.as_py()) for text in texts], pa.float64())
    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without texts that score ``least`` or more. Null texts stay; an
    empty table stays empty; other columns pass through."""
    return docs.where(toxicity(learn_grammar(docs, labels)) < least)
