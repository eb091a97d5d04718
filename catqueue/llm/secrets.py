"""Find credentials in whole texts: known forms, and strings that look random.

A tokenizer's vocabulary holds the fragments that people write, so ordinary
words take few tokens. A random string has no such fragments and falls apart
into tokens of one to three characters. Strings with fewer characters per
token than ``DENSE`` are reported, except digests, UUIDs and numbers. In names
and paths the separators cost tokens too, so one of their long parts must also
look random by itself.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
DENSE = 2.2
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
HARMLESS = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"  # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # UUIDs
    r"|[0-9+/_=-]+"  # numbers and dates
)
NAME = re.compile(r"[+/_-]*(?:[A-Za-z]+[0-9]{0,4}|[0-9]+)(?:[+/_-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]+))*[+/_=-]*")
PART = re.compile(r"[A-Za-z0-9]+")
LONG_PART = 8  # shorter parts of a name are too short to tell
#: How the rank files of byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]
_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_spans(text: str) -> list[Span]:
    """(start, kind, end) of assigned secrets, access keys and long hex strings,
    found from the left without overlap within a kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12] if ":" in text or "=" in text else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _looks_random(string: str, tokens: Callable[[str], list[int]]) -> bool:
    if HARMLESS.fullmatch(string) or len(string) >= DENSE * len(tokens(string)):
        return False
    if not NAME.fullmatch(string):
        return True
    parts = (part for part in PART.findall(string) if len(part) >= LONG_PART and not part.isdigit())
    return any(len(part) < DENSE * len(tokens(part)) for part in parts)


def random_spans(text: str, known: list[Span], tokens: Callable[[str], list[int]]) -> list[Span]:
    """Strings outside the known spans that take many tokens for their length."""
    found, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        start, end = m.start(), m.end()
        # known spans are sorted by their start: of those that begin before this string ends, one reaches into it or none
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][2])
            at += 1
        if reach <= start and _looks_random(m[0], tokens):
            found.append((start, 3, end))
    return found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document with its spans as ``kind:start:end`` (code points,
    end exclusive), counts by kind, and a digest of the known-form spans.

    ``vocabulary`` is a tiktoken rank file that every executor can open; the
    default is ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR. A null
    text has no spans. Rows with a null or repeated id are scanned like any
    other. Other columns are ignored; an empty table gives an empty result.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoding(path).encode_ordinary
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                known = known_spans(text)
                extra = random_spans(text, known, tokens)
                counts = [sum(s[1] == kind for s in (*known, *extra)) for kind in range(4)]
                digest = hashlib.sha256(_written(known).encode()).hexdigest()
                rows.append((doc_id, *counts, digest, _written(sorted([*known, *extra]))))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = [pa.int64()] * 5 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[c.split()[0] for c in _SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _SCHEMA)
