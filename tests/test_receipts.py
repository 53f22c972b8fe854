"""Receipt payload parsing on small hand-built scans.

The payloads imitate machine receipts; they are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from canvass.operators import receipts as rc
from canvass.schemas import RECEIPT_SCANS

PAYLOADS = {
    1: "NATIONAL\n00391000:2=0|3=0|7=4|8=9",
    2: "15,20340056,MARK-A,MARK-B,RV=815|CB=4",
    3: "smudged receipt",
    4: "{}",
    5: "PARTY LIST 1199000:2=7",
    6: "00399000:1=5",
    7: "NATIONAL\n00399000:1=0",
    8: "NATIONAL\n00399000:1=4\n01199000:1=9",
    9: "NATIONAL\n00399000:x=3|2=abc|3=-1",
    10: "7,20000001,AB,CD,RV=10|RV=20|VT=1.5%",
    11: "7,20000001",
    12: '{"contest_code":801010,"candidates":[{"name":"A","votes":"0"}]}',
    13: '[{"contest_code":"1","candidates":[{"name":"A","votes":4}]}, null, '
        '{"contest_code":"2","candidates":[]}]',
    14: "null",
    15: '{"contest_code": 5, "candidates": [{"name": "B"}]} junk',
    16: '{"contest_code": "7", "candidates": "oops"}',
    17: "  NATIONAL\n00390000:1=5|2=6\n  ",
    19: '{"contest_code": 5, "candidates": [{"name": "B"}]} {"x": 1}',
    20: '{"contest_code": 5, "contest_code": 6, "candidates": [{"name": "B", "votes": 2}]}',
    21: '{"contest_code": 5, "candidates": [{"name": "B"}]} see [1]}',
    18: "12,00550012,a1b2,C3D4,rv=1|CB=2",
}


@pytest.fixture(scope="module")
def scans(spark):
    t = dt.datetime(2028, 5, 9, 8, 0, 0)
    rows = [(k, "auto-detect", v, None, None, "vol-test", t) for k, v in PAYLOADS.items()]
    # One scan with repeated and empty payloads.
    rows.append((100, "", "", "NATIONAL\n00390000:1=5", "NATIONAL\n00390000:1=5", "vol-test", t))
    rows.append((101, "00550012", "junk", "junk", "PARTY LIST\n01190000:1=1", "vol-test", t))
    return spark.createDataFrame(rows, RECEIPT_SCANS)


def _contests(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["scan_id"], []).append(r)
    return out


def test_tally_payloads(scans):
    c = _contests(rc.parse_receipts(scans))
    (one,) = c[1]
    assert one["contest_code"] == "00391000" and one["contest_name"] == "NATIONAL"
    assert [(e["candidate"], e["votes"], e["position"]) for e in one["candidates"]] == [
        ("Position 7", 4, 7), ("Position 8", 9, 8)]
    (five,) = c[5]
    assert (five["contest_code"], five["contest_name"], five["category"]) == (
        "01199000", "PARTY LIST", "Party List")
    assert [(e["votes"], e["position"]) for e in five["candidates"]] == [(7, 2)]
    (seven,) = c[7]
    assert seven["contest_code"] == "00399000" and seven["candidates"] == []
    (eight,) = c[8]
    assert eight["contest_code"] == "00399000"
    (nine,) = c[9]
    assert [(e["candidate"], e["votes"], e["position"]) for e in nine["candidates"]] == [
        ("Position x", 3, None)]
    (seventeen,) = c[17]
    assert [e["votes"] for e in seventeen["candidates"]] == [5, 6]


def test_raw_and_json_payloads(scans):
    c = _contests(rc.parse_receipts(scans))
    assert [r["contest_code"] for r in c[3]] == ["RAW"]
    assert c[3][0]["candidates"][0]["candidate"] == "smudged receipt"
    assert 4 not in c
    assert [r["contest_code"] for r in c[6]] == ["RAW"]
    assert [r["contest_code"] for r in c[11]] == ["RAW"]
    (twelve,) = c[12]
    assert (twelve["contest_code"], twelve["contest_name"], twelve["category"]) == (
        "00801010", "801010", "Unknown")
    assert [(e["candidate"], e["party"], e["votes"]) for e in twelve["candidates"]] == [("A", "", 0)]
    thirteen = sorted(c[13], key=lambda r: r["item"])
    assert [(r["item"], r["contest_code"]) for r in thirteen] == [(1, "00000001"), (2, "RAW")]
    assert [r["contest_code"] for r in c[14]] == ["RAW"]
    assert [r["contest_code"] for r in c[15]] == ["RAW"]
    assert [r["contest_code"] for r in c[16]] == ["RAW"]
    assert 2 not in c and 10 not in c


def test_metadata(scans):
    m = {r["scan_id"]: r for r in rc.receipt_metadata(scans).collect()}
    two = m[2]
    assert (two["precinct_id"], two["registered_voters"], two["cast_ballots"],
            two["remaining_ballots"], two["voter_turnout_pct"]) == ("20340056", 815.0, 4.0, 0.0, 0.0)
    ten = m[10]
    assert ten["registered_voters"] == 20.0 and ten["voter_turnout_pct"] == 1.5
    assert 11 not in m
    # Keys are exact case: rv= is not RV.
    assert m[18]["registered_voters"] == 0.0 and m[18]["cast_ballots"] == 2.0


def test_classification(scans):
    cls = {(r["scan_id"], r["slot"]): r["class"] for r in rc.classify_payloads(scans).collect()}
    assert cls[(1, 1)] == "NATIONAL"
    assert cls[(5, 1)] == "PARTY LIST"
    assert cls[(2, 1)] is None  # hashes are not hexadecimal
    assert cls[(18, 1)] == "Metadata"
    assert cls[(17, 1)] == "NATIONAL"


def test_dedupe_and_completeness(scans):
    kept = {(r["scan_id"], r["slot"]) for r in rc.dedupe_payloads(scans).collect()}
    assert (100, 2) in kept and (100, 3) not in kept and (100, 1) not in kept
    assert (101, 1) in kept and (101, 2) not in kept and (101, 3) in kept
    done = {r["scan_id"]: r for r in rc.scan_completeness(scans).collect()}
    assert done[100]["payloads"] == 1 and done[100]["has_national"] and not done[100]["complete"]
    assert done[4]["payloads"] == 1 and not done[4]["has_metadata"]


def test_detect_precinct(scans):
    d = {r["scan_id"]: r for r in rc.detect_precinct(scans).collect()}
    assert (d[2]["precinct_id"], d[2]["detected"]) == ("20340056", True)
    assert d[11]["precinct_id"] == "20000001"
    assert d[3]["precinct_id"] == "unknown" and d[3]["warning"].startswith("Could not auto-detect")
    assert d[100]["precinct_id"] == "unknown"
    assert (d[101]["precinct_id"], d[101]["detected"], d[101]["warning"]) == ("00550012", False, None)


def test_json_payloads_hold_one_value_and_nothing_else(scans):
    c = _contests(rc.parse_receipts(scans))
    assert [r["contest_code"] for r in c[19] + c[21]] == ["RAW", "RAW"]
    assert [r["contest_code"] for r in c[20]] == ["00000006"]
