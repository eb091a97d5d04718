"""Document fingerprints that say where two versions differ.

A text is a tree: empty lines part it into sections, line ends into
paragraphs, and the ends of sentences into leaves of at most 98 characters.
Every node is named by a hash of its children, so equal roots mean equal
texts, and a change renames one branch only.

A fingerprint is written as ``root|section/paragraph.leaf.leaf/paragraph.leaf``.
A leaf carries its length, so positions follow from the fingerprint alone and
no text is needed to tell what was edited. It takes about a third of the
text's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_END = ".!?。！？"
# A sentence, or 80 characters of a longer one. Lengths have two digits.
_LEAF = rf"[^{_END}]{{1,80}}[{_END}]{{0,9}}\s{{0,9}}|[{_END}]{{1,90}}"
_PRINTED_LEAF = r"\.([0-9A-F]{8}[0-9]{2})"
_PRINTED_NODE = r"[|/.][0-9A-F]{8}(?:[0-9]{2})?"
_ROOT = 32


def _hash(value: Column) -> Column:
    return F.substring(F.lpad(F.hex(F.xxhash64(value)), 16, "0"), 1, 8)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _node(mark: str, children: Column) -> Column:
    return _let(F.array_join(children, ""), lambda c: F.concat(F.lit(mark), _hash(c), c))


def _leaf(text: Column) -> Column:
    return F.concat(F.lit("."), _hash(text), F.lpad(F.length(text).cast("string"), 2, "0"))


def _paragraph(text: Column) -> Column:
    return _node("/", F.transform(F.regexp_extract_all(text, F.lit(_LEAF), F.lit(0)), _leaf))


def _section(text: Column) -> Column:
    return _node("|", F.transform(F.split(text, "\n"), _paragraph))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column. A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    sections = F.array_join(F.transform(F.split(text, "\n\n"), _section), "")
    # nodes have short hashes; one of the whole text keeps roots apart where two of those are equal
    root = lambda s: F.substring(F.sha2(F.concat(s, F.hex(F.xxhash64(text))), 256), 1, _ROOT)
    return _let(sections, lambda s: F.concat(root(s), s))


def _leaves(fingerprint: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(fingerprint, F.lit(_PRINTED_LEAF), F.lit(1)))


def _chars(leaves: Column) -> Column:
    return F.aggregate(leaves, F.lit(0), lambda n, leaf: n + F.substring(leaf, 9, 2).cast("int"))


def same_root(a: Column | str, b: Column | str) -> Column:
    """Whether two fingerprints are those of one text."""
    return F.substring(a, 1, _ROOT) == F.substring(b, 1, _ROOT)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprints have in common, from 0 to 1; null if one is null.

    1 for equal texts, else the share of characters in leaves that both have,
    each leaf counting once.
    """
    leaves = F.struct(_leaves(F.col(a) if isinstance(a, str) else a).alias("a"), _leaves(F.col(b) if isinstance(b, str) else b).alias("b"))
    share = _let(leaves, lambda x: 2.0 * _chars(F.array_intersect(x["a"], x["b"])) / F.greatest(_chars(x["a"]) + _chars(x["b"]), F.lit(1)))
    return F.when(same_root(a, b), F.lit(1.0)).otherwise(share)


def edits(versions: DataFrame, before: str = "before", after: str = "after", id_col: str = "doc_id") -> DataFrame:
    """Where two versions of a document differ: a row for each leaf that only one has.

    ``versions`` has an id and the fingerprints of both versions. The result
    has the id, ``side`` (``before`` or ``after``), ``start`` and ``end`` in
    code points of that version's text. Equal versions, and rows with a null
    fingerprint, give no rows; a leaf that only moved gives none either. Rows
    that repeat an id are compared each by itself, equal ones once.
    """
    pairs = versions.select(F.col(id_col).alias("id"), F.col(before).alias("a"), F.col(after).alias("b")).where(~same_root("a", "b"))
    pairs = pairs.distinct().withColumn("pair", F.xxhash64("id", "a", "b"))
    sides = F.explode(F.array(*(F.struct(F.lit(name).alias("side"), F.col(c).alias("print")) for name, c in (("before", "a"), ("after", "b")))))
    nodes = pairs.select("id", "pair", sides.alias("s")).select(
        "id", "pair", "s.side", F.posexplode(F.regexp_extract_all("s.print", F.lit(_PRINTED_NODE), F.lit(0))).alias("at", "node"))
    # a paragraph stands for the line end before it, a section for the second one; the first of both for none
    leaf = F.col("node").startswith(".")
    nodes = nodes.withColumn("chars", F.when(leaf, F.substring("node", 10, 2).cast("long")).otherwise(1))
    so_far = Window.partitionBy("id", "pair", "side").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    leaves = nodes.withColumn("end", F.sum("chars").over(so_far) - 2).where(leaf)
    sides_with = F.size(F.collect_set("side").over(Window.partitionBy("id", "pair", "node")))
    return leaves.withColumn("sides", sides_with).where("sides = 1").select(
        F.col("id").alias(id_col), "side", (F.col("end") - F.col("chars")).alias("start"), "end")
