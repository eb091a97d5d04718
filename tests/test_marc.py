"""Response outcomes and record facts against a plain-Python reading, plus
hand-built records for each branch of the member rules."""

from __future__ import annotations

import datetime as dt
import glob

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from catqueue.sources import responses as resp
from tests.conftest import data_dir
from tests.marc_plain import analyze

FACTS = [
    "outcome", "reason", "elvi", "record_type", "form_of_item", "lit_form", "rec_lang", "oclcnum",
    "callno", "cat_lang", "pcc", "lc_copy", "has_050", "usable_050", "has_090", "usable_090",
    "has_subject", "has_lcsh", "member_standard", "member_dvd", "member_recap",
]


def expected_facts(folder: str) -> dict:
    df = pd.read_parquet(f"{data_dir(folder)}/lookup_response.parquet")
    df = df.drop_duplicates(["id_type", "id", "fetched_at"])
    out = {}
    for r in df.itertuples(index=False):
        a = analyze(r.status, r.body)
        key = (r.id_type, r.id, pd.Timestamp(r.fetched_at).to_pydatetime())
        out[key] = tuple(a.get(c) for c in FACTS)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_response_facts_match_plain_reading(spark, folder):
    facts = resp.with_members(resp.response_facts(resp.read_responses(
        spark, f"{data_dir(folder)}/lookup_response.parquet")))
    got = {(r.id_type, r.id, r.fetched_at): tuple(r[c] for c in FACTS)
           for r in facts.select("id_type", "id", "fetched_at", *FACTS).collect()}
    want = expected_facts(folder)
    assert got.keys() == want.keys()
    diff = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not diff, diff[:3]


def _record(fields: str, lit: str = "0", form: str = " ", leader_level: str = " ") -> str:
    f008 = list("240101s2024    xx            000 0 eng d")
    f008[33], f008[23] = lit, form
    leader = f"00000nam a22000007{leader_level}4500"
    leader = leader[:17] + leader_level + leader[18:]
    parts = [f'<record xmlns="http://www.loc.gov/MARC21/slim"><leader>{leader}</leader>',
             '<controlfield tag="001">1</controlfield>',
             f'<controlfield tag="008">{"".join(f008)}</controlfield>']
    for f in fields.split(";"):
        f = f.strip()
        if not f:
            continue
        tag, ind, *subs = f.split(" ")
        i1, i2 = ind[0].replace("_", " "), ind[1].replace("_", " ")
        sx = "".join(f'<subfield code="{s[0]}">{s[1:]}</subfield>' for s in subs)
        parts.append(f'<datafield tag="{tag}" ind1="{i1}" ind2="{i2}">{sx}</datafield>')
    return "".join(parts) + "</record>"


# Each record: fields, literary form, form of item, expected standard, dvd, recap.
RULE_CASES = [
    ("050 00 $aPQ1; 650 _0 $aX", "0", " ", True, True, False),
    ("050 00 $aMLCS; 650 _0 $aX", "0", " ", False, True, False),
    ("650 _0 $aX", "0", " ", False, True, True),
    ("090 __ $aZ1", "1", " ", True, True, False),
    ("050 00 $aPQ1; 650 _0 $aX", "0", "o", False, True, False),
    ("050 00 $aPQ1; 653 _0 $aX", "0", " ", False, False, False),
    ("650 _7 $aX; 653 _0 $aX", "0", " ", False, True, True),
    ("050 00 $aPQ1; 657 _7 $aX", "0", " ", False, False, False),
    ("050 00 $aPQ1; 677 _7 $aX", "0", " ", True, True, False),
    ("050 00; 650 _7 $aX", "0", " ", True, True, False),
    ("050 00 $bB2; 650 _7 $aX", "0", " ", True, True, False),
    ("050 00 $aMLCS; 050 00 $aPQ1; 650 _7 $aX", "0", " ", False, False, False),
    ("090 __ $bx $aZ1; 650 _7 $aX", "0", " ", False, False, False),
    ("090 __ $aZ1", " ", " ", False, False, False),
]


def test_member_rules_on_hand_built_records(spark):
    rows = []
    for i, (fields, lit, form, *_exp) in enumerate(RULE_CASES):
        body = _record(fields.replace("$", ""), lit, form)
        rows.append(("isbn", str(i), 200, body, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, resp.schemas.LOOKUP_RESPONSE)
    facts = resp.with_members(resp.response_facts(df)).orderBy(F.col("id").cast("int")).collect()
    for r, (fields, lit, form, std, dvd, recap) in zip(facts, RULE_CASES):
        assert r.outcome == "found", fields
        assert (r.member_standard, r.member_dvd, r.member_recap) == (std, dvd, recap), fields


def test_pcc_uses_last_042a_and_lc_copy_combines_fields(spark):
    cases = [
        ("042 __ $apcc $alccopycat", "no", "no"),
        ("042 __ $alccopycat $aPCC", "042 pcc", "no"),
        ("050 04 $aA1; 050 10 $aB1", "no", "050 00"),
    ]
    rows = []
    for i, (fields, *_e) in enumerate(cases):
        body = _record(fields.replace("$", "")).replace('code="a">PCC<', 'code="a"> PCC <')
        rows.append(("isbn", str(i), 200, body, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)))
    df = spark.createDataFrame(rows, resp.schemas.LOOKUP_RESPONSE)
    got = resp.response_facts(df).orderBy("id").collect()
    for r, (fields, pcc, lc) in zip(got, cases):
        assert (r.pcc, r.lc_copy) == (pcc, lc), fields


def test_outcomes_of_damaged_bodies(spark):
    ok = _record("050 00 $aPQ1".replace("$", ""))
    bodies = {
        "cut": (200, ok[:-20], "malformed", "not_xml"),
        "empty": (200, "", "malformed", "not_xml"),
        "null": (200, None, "malformed", "not_xml"),
        "html": (200, "<html><body>Error</body></html>", "malformed", "no_leader"),
        "diag_ns": (200, '<diagnostics xmlns="http://www.loc.gov/zing/srw/"><x/></diagnostics>', "not_found", None),
        "diag_decl": (200, '<?xml version="1.0"?>\n<diagnostics>No record</diagnostics>', "not_found", None),
        "prefixed": (200, ok.replace("<", "<marc:").replace("<marc:/", "</marc:")
                     .replace('xmlns=', 'xmlns:marc='), "found", None),
        "wrapped": (200, '<collection xmlns="http://www.loc.gov/MARC21/slim">' + ok.replace(
            ' xmlns="http://www.loc.gov/MARC21/slim"', "") + "</collection>", "found", None),
        "short_leader": (200, ok.replace("00000nam a2200000", "00000nam"), "malformed", "short_leader"),
        "no_001": (200, ok.replace('<controlfield tag="001">1</controlfield>', ""), "malformed", "no_001"),
        "server": (503, "<html>busy</html>", "failed", None),
    }
    rows = [("isbn", k, s, b, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for k, (s, b, _, _) in bodies.items()]
    df = spark.createDataFrame(rows, resp.schemas.LOOKUP_RESPONSE)
    got = {r.id: (r.outcome, r.reason) for r in resp.response_facts(df).collect()}
    for k, (_s, b, outcome, reason) in bodies.items():
        assert got[k] == (outcome, reason), k
        assert analyze(_s, b)["outcome"] == outcome, k


MARC = 'xmlns="http://www.loc.gov/MARC21/slim"'
FIELDS = (
    "<leader>00000cam a2200000 a 4500</leader><controlfield tag='001'>ocm1</controlfield>"
    "<controlfield tag='008'>" + "x" * 40 + "</controlfield>"
    "<datafield tag='050' ind1=' ' ind2='0'><subfield code='a'> </subfield><subfield code='b'>.A1</subfield></datafield>"
)
RECORD = f"<record {MARC}>{FIELDS}</record>"
# Bodies made up for the test: what surrounds a record decides whether it counts.
SURROUNDED = {
    f"{RECORD}<!-- end --> ": "found",
    f"{RECORD}{' ' * 10_000}text after many blanks": "malformed",
    f"{RECORD}{chr(10) * 10_000}": "found",
    f"{RECORD}text after it": "malformed",
    f"{RECORD}<record/>": "malformed",
    f"<record {MARC}><!-- </record> -->{FIELDS}<note><![CDATA[</record>]]></note></record>": "found",
    f"<a:response xmlns:a='urn:a'><a:records><a:record><a:data>{RECORD}</a:data></a:record></a:records></a:response>": "found",
    f"<record>{RECORD}</record>": "found",
    f"<record xmlns='urn:other' xmlns:m='http://www.loc.gov/MARC21/slim'>{FIELDS}</record>": "malformed",
    f"<record {MARC}>{FIELDS.replace('<controlfield', '<controlfield xmlns=" + '"urn:other"' + "')}</record>": "malformed",
    f"<collection xmlns='urn:other'>{RECORD}</collection>": "found",
    "<!DOCTYPE diagnostics><?note a?><!-- b --><diagnostics><message/></diagnostics>": "not_found",
    f"<!DOCTYPE r [<!ENTITY a 'x'><!ENTITY b '{'&a;' * 1000}'><!ENTITY c '{'&b;' * 1000}'><!ENTITY d '{'&c;' * 1000}'>]><r>&d;</r>": "malformed",
}


def test_what_surrounds_a_record_decides_its_outcome(spark):
    rows = [(str(i), 200, body) for i, body in enumerate(SURROUNDED)]
    parsed = resp.parsed_responses(spark.createDataFrame(rows, "id string, status int, body string"))
    assert {r.body: r.outcome for r in parsed.collect()} == SURROUNDED


def _read(spark, body, tags=None):
    return resp.parsed_responses(spark.createDataFrame([(200, body)], "status int, body string"), tags).first().marc


def test_text_of_blanks_is_kept(spark):
    assert [s.value for s in _read(spark, RECORD).datafields[0].subfields] == [" ", ".A1"]


def test_fields_of_all_records_are_read_in_order(spark):
    other = RECORD.replace("ocm1", "ocm<!-- two -->2").replace("'050'", "'650'").replace("'a'>", "'a' >&amp;")
    record = _read(spark, f"<c>{RECORD}<d>{other}</d></c>")
    assert [c.value for c in record.controlfields if c.tag == "001"] == ["ocm1", "ocm2"]
    assert [(d.tag, d.ind1, d.ind2, [tuple(s) for s in d.subfields]) for d in record.datafields] == [
        ("050", " ", "0", [("a", " "), ("b", ".A1")]), ("650", " ", "0", [("a", "& "), ("b", ".A1")])]
    assert [d.tag for d in _read(spark, f"<c>{RECORD}{other}</c>", ("6",)).datafields] == ["650"]


def test_landed_files_are_read_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(resp, "ROW_GROUP_BYTES", 1 << 16)
    landed = spark.range(3000).select(
        F.lit("isbn").alias("id_type"), F.col("id").cast("string"), F.lit(200).alias("status"), F.sha2(F.col("id").cast("string").cast("binary"), 512).alias("body"),
        F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")).alias("fetched_at"), F.to_timestamp_ntz(F.lit("2024-01-01 00:00:00")).alias("landed_at"))
    resp.land_responses(landed.coalesce(1), f"{scratch}/landing")
    back = resp.read_responses(spark, f"{scratch}/landing")
    assert back.count() == 3000
    groups = [pq.ParquetFile(f).num_row_groups for f in glob.glob(f"{scratch}/landing/part-*")]
    assert len(groups) == 1 and groups[0] > 3
    assert "Exchange" not in resp.parsed_responses(back)._jdf.queryExecution().executedPlan().toString()
