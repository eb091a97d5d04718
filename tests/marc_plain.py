"""A plain-Python, namespace-aware reading of lookup responses.

Written independently of the Spark expressions (ElementTree, any depth, exact
namespace), it states per response what the library must compute: outcome,
malformed reason and the facts of a found record.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

NS = "{http://www.loc.gov/MARC21/slim}"
SUBJECTS = {"600", "610", "611", "650", "651", "654", "655", "656", "658", "677"}


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def analyze(status, body, subjects=SUBJECTS) -> dict:
    out = {"outcome": None, "reason": None}
    if status != 200:
        out["outcome"] = "failed"
        return out
    root = None
    if body:
        try:
            root = ET.fromstring(body)
        except ET.ParseError:
            root = None
    if root is not None and _local(root.tag) == "diagnostics":
        out["outcome"] = "not_found"
        return out
    out["outcome"] = "malformed"
    if root is None:
        out["reason"] = "not_xml"
        return out
    leaders = list(root.iter(NS + "leader"))
    if not leaders:
        out["reason"] = "no_leader"
        return out
    leader = leaders[0].text or ""
    if len(leader) < 18:
        out["reason"] = "short_leader"
        return out
    cfs = [(c.get("tag"), c.text or "") for c in root.iter(NS + "controlfield")]
    f001 = next((v for t, v in cfs if t == "001"), None)
    f008 = next((v for t, v in cfs if t == "008"), None)
    if f001 is None:
        out["reason"] = "no_001"
        return out
    if f008 is None or len(f008) < 34:
        out["reason"] = "bad_008"
        return out
    out["outcome"] = "found"
    dfs = [
        (d.get("tag"), d.get("ind1"), d.get("ind2"),
         [(s.get("code"), s.text or "") for s in d.findall(NS + "subfield")])
        for d in root.iter(NS + "datafield")
    ]

    def sub(tag, code):
        return [v for t, _, _, ss in dfs if t == tag for c, v in ss if c == code and v != ""]

    def pos(tag, i):
        return [ss[i][1] for t, _, _, ss in dfs if t == tag and len(ss) > i and ss[i][1] != ""]

    has050 = any(t == "050" for t, *_ in dfs)
    has090 = any(t == "090" for t, *_ in dfs)
    v050 = sub("050", "a") + sub("050", "b")
    v090 = pos("090", 0) + pos("090", 1)
    usable050 = has050 and (not v050 or bool(re.search("[0-9]", v050[0])))
    usable090 = has090 and (not v090 or bool(re.search("[0-9]", v090[0])))
    has_subject = any(t in subjects for t, *_ in dfs)
    has_lcsh = any((t or "").startswith("6") and i2 == "0" for t, _, i2, _ in dfs)
    lit, form = f008[33], f008[23]
    a042 = sub("042", "a")
    standard = (usable050 or usable090) and (has_subject or lit not in ("0", " ")) and form not in ("s", "o")
    out.update(
        elvi=leader[17], record_type=leader[6], form_of_item=form, lit_form=lit,
        rec_lang=f008[35:38], oclcnum=f001,
        callno="|".join(sub("050", "a") + sub("090", "a")),
        cat_lang=", ".join(sub("040", "b")),
        pcc="042 pcc" if a042 and a042[-1].strip().lower() == "pcc" else "no",
        lc_copy="050 00" if any(t == "050" and i1 == "0" for t, i1, _, _ in dfs)
        and any(t == "050" and i2 == "0" for t, _, i2, _ in dfs) else "no",
        has_050=has050, usable_050=usable050, has_090=has090, usable_090=usable090,
        has_subject=has_subject, has_lcsh=has_lcsh,
        subject_fields=list(dict.fromkeys(t for t, *_ in dfs if (t or "").startswith("6"))),
        member_standard=standard,
        member_dvd=(has_subject and has_lcsh) or standard,
        member_recap=(not has050) and (not has090) and has_subject and has_lcsh,
    )
    return out
