"""Read MARCXML documents as nested columns, wherever the record stands in them.

Spark's ``from_xml`` maps elements by their place under the root and drops
namespaces, so it cannot find a record inside a search-response wrapper or tell
a MARC leader from another one. Bodies are therefore read in Arrow batches by
Python's XML parser, which is linear in the size of a body and decides whether
it is well-formed. Elements count by name and namespace at any depth; comments
and CDATA do no harm.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MARC_NAMESPACE = "http://www.loc.gov/MARC21/slim"
LEADER, CONTROLFIELD, DATAFIELD, SUBFIELD = (f"{{{MARC_NAMESPACE}}}{name}" for name in ("leader", "controlfield", "datafield", "subfield"))

RECORD = (
    "struct<leader:string,controlfields:array<struct<tag:string,value:string>>,"
    "datafields:array<struct<tag:string,ind1:string,ind2:string,subfields:array<struct<code:string,value:string>>>>>"
)
DOCUMENT = f"struct<root:string,well_formed:boolean,marc:{RECORD}>"


def _text(element: ET.Element) -> str:
    return "".join(element.itertext()) if len(element) else element.text or ""


def _parsed(body: str | None) -> ET.Element | None:
    """The root element, or None for a body that is not one well-formed document."""
    if not body:
        return None
    try:
        return ET.fromstring(body)
    except (ET.ParseError, ValueError):
        return None


def _lists(sizes: Iterable[int], values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, *accumulate(sizes)], pa.int32()), values)


def _structs(names: tuple[str, ...], columns: Iterable[list | pa.Array]) -> pa.Array:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, pa.string()) for c in columns]
    return pa.StructArray.from_arrays(arrays, names=list(names))


def read_documents(bodies: Iterable[str | None], tags: tuple[str, ...] | None = None) -> pa.Array:
    """One DOCUMENT for each body; ``tags`` keeps only data fields whose tag starts with one of them."""
    roots, leaders = [], []
    control, fields, subfields = ([], []), ([], [], []), ([], [])
    in_record, in_field, of_controls = [], [], []
    for body in bodies:
        root = _parsed(body)
        roots.append(None if root is None else root.tag.rpartition("}")[2])
        found = () if root is None else root.iter(LEADER)
        leaders.append(next((_text(e) for e in found), None))
        before = len(control[0]), len(fields[0])
        if leaders[-1] is not None:
            for e in root.iter(CONTROLFIELD):
                control[0].append(e.get("tag"))
                control[1].append(_text(e))
            for e in root.iter(DATAFIELD):
                if tags is not None and not e.get("tag", "").startswith(tags):
                    continue
                for column, name in zip(fields, ("tag", "ind1", "ind2"), strict=True):
                    column.append(e.get(name))
                codes = len(subfields[0])
                for s in e.iter(SUBFIELD):
                    subfields[0].append(s.get("code"))
                    subfields[1].append(_text(s))
                in_field.append(len(subfields[0]) - codes)
        of_controls.append(len(control[0]) - before[0])
        in_record.append(len(fields[0]) - before[1])
    datafields = _structs(("tag", "ind1", "ind2", "subfields"), [*fields, _lists(in_field, _structs(("code", "value"), subfields))])
    record = _structs(("leader", "controlfields", "datafields"), [
        leaders, _lists(of_controls, _structs(("tag", "value"), control)), _lists(in_record, datafields)])
    return _structs(("root", "well_formed", "marc"), [roots, pa.array([r is not None for r in roots]), record])


def marcxml(body: Column | str, tags: tuple[str, ...] | None = None) -> Column:
    """A column of bodies as ``root`` (the root element's local name),
    ``well_formed`` and ``marc``: the first leader, and all control and data
    fields of the document in order (arrays are empty, never null).

    A body that is null, empty or not well-formed has a null root and no
    record; so has a document without a leader in the MARC21 slim namespace.
    """
    @F.arrow_udf(DOCUMENT)
    def read(bodies: pa.Array) -> pa.Array:
        return read_documents((b.as_py() for b in bodies), tags)
    return read(body)
