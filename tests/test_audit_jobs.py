"""The receipt audit from scans to history, by value. Machines, votes and receipts are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from canvass.plans import audit
from canvass.schemas import TABLES
from canvass.sources.tables import table_path

T0 = dt.datetime(2028, 5, 9, 8)
HALL, SCHOOL = ("R", "P", "M", "B1", "HALL"), ("R", "P", "M", "B2", "SCHOOL")


def _vote(machine, name, votes):
    return (machine, "390000", name, "9", votes, 1, 500, 0, 0, "05-08-2028:20:00:00", "f", 1)


@pytest.fixture(scope="module")
def base(spark):
    folder = tempfile.mkdtemp()
    tables = {
        # Two machines share the hall, so its official votes are theirs together.
        "precincts": [("00000001", *HALL, "00000001", 500), ("00000002", *HALL, "00000002", 500),
                      ("00000003", *SCHOOL, "00000003", 500), ("00000004", "R", "P", "M", "B2", None, "00000004", 500)],
        "vote_returns": [_vote("1", "ANN", 5), _vote("2", "ANN", 2), _vote("1", "BEN", 4), _vote("3", "ANN", 9)],
        "candidates": [("00390000", "10", "ANN", "9"), ("00390000", "20", "BEN", "9")],
        "contests": [("00390000", "SENATOR", 1)],
        "receipt_scans": [
            (1, "00000001", "NATIONAL\n00390000:1=7|2=4", None, None, "vol-1", T0),
            (2, "", "5,00000003,AB,CD,RV=10", "NATIONAL\n00390000:1=8", None, "", T0 + dt.timedelta(hours=1)),
            (3, "00000003", "smudged", None, None, "vol-2", T0 + dt.timedelta(hours=1)),
            (4, "nowhere", "NATIONAL\n00390000:1=8", None, None, "vol-2", T0 - dt.timedelta(hours=1))],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).write.parquet(table_path(folder, name))
    return folder


def test_scans_are_located_and_get_the_votes_of_their_polling_place(spark, base):
    places = {r["scan_id"]: tuple(r)[1:] for r in audit.locate_scans(spark, base).collect()}
    assert places == {1: ("00000001", *HALL), 2: ("00000003", *SCHOOL), 3: ("00000003", *SCHOOL), 4: ("nowhere", *[None] * 5)}
    official = {(r["scan_id"], r["candidate_name"]): r["votes"] for r in audit.official_for_scans(spark, base).collect()}
    assert official == {(1, "ANN"): 7, (1, "BEN"): 4, (2, "ANN"): 9, (3, "ANN"): 9}


def test_positions_become_names(spark, base):
    named = {(r["scan_id"], r["candidate"]): r["votes"] for r in audit.resolve_positions(spark, base).collect()
             if r["contest_code"] == "00390000"}
    assert named == {(1, "ANN"): 7, (1, "BEN"): 4, (2, "ANN"): 8, (4, "ANN"): 8}


def test_verdicts_log_and_history(spark, base):
    verdicts = {r["scan_id"]: (r["receipt_contests"], r["official_contests"], r["discrepancies"], r["status"])
                for r in audit.compare_scans(spark, base).collect()}
    assert verdicts[1] == (1, 1, 0, "match") and verdicts[2] == (1, 1, 1, "mismatch")
    assert verdicts[3][0] == 0 and verdicts[4][1] == 0
    machine = {r["scan_id"] for r in audit.compare_scans_machine_grain(spark, base).collect()}
    assert {1, 2} <= machine  # machine 1 alone has fewer votes than its hall
    ids = [{r["scan_id"]: r["id"] for r in audit.record_scan_audits(spark, base).collect()} for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0].values())) == 4
    log = spark.read.parquet(audit._audit_log(spark, base))
    assert log.count() == 8 and log.select("audit_run").distinct().count() == 2
    history = audit.scan_history(spark, base, "2").collect()
    assert [(r["rank"], r["scan_id"], r["has_discrepancy"], r["scanned_by"]) for r in history] == [
        (1, 2, True, None), (2, 3, verdicts[3][2] > 0, "vol-2")]
    assert log.count() == 8 and audit.scan_history(spark, base, -1).count() == 4
