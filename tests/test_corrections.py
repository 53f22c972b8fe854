"""Corrections, histories and published totals against plain Python, on made-up returns."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from canvass.schemas import PRECINCTS, UPLOAD_BATCHES, VOTE_RETURNS
from canvass.sources.served import ServedTotals

T0 = dt.datetime(2028, 5, 8, 20)
AREAS = [(f"0000000{m}", "R", f"P{m % 2}", "M", None if m == 3 else "B", "S", f"0000000{m}", 500) for m in range(1, 6)]


def made_up_imports(seed: int, listed: int = 9):
    """(feed rows, batches): machines sent again and again, one file sent twice, one batch not listed."""
    draw = random.Random(seed)
    feed, batches = [], []
    for batch in range(1, 11):
        file = "f2" if batch == 6 else f"f{batch}"
        if batch <= listed:
            status = "failed" if batch == 4 else "completed"
            batches.append((batch, file, "e", "web", status, "vol", T0 + dt.timedelta(hours=draw.randrange(4)), None))
        for machine in draw.sample(range(1, 7), 3):
            for contest in draw.sample(["390000", "00390000", "8001"], 2):
                for name in draw.sample("ABCD", 3):
                    votes = draw.choice([None, 0, 5, draw.randrange(50)])
                    feed.append((str(machine).zfill(draw.choice([1, 8])), contest, name, draw.choice([None, "9"]), votes, 1,
                                 500, 1, None, "05-08-2028:20:00:00", file, batch))
    return feed, batches


def returns_in_order(feed, batches):
    """Returns by batch order: (machine, batch) -> rows, with re-sent files left out."""
    at = {b[0]: b[6] for b in batches}
    order = {b: (at.get(b) is not None, at.get(b) or T0, b) for b in {r[11] for r in feed}}
    first = {}
    for b in sorted(order, key=order.get):
        first.setdefault(next(r[10] for r in feed if r[11] == b), b)
    found = defaultdict(list)
    for r in feed:
        if first[r[10]] == r[11]:
            found[r[0].zfill(8), r[11]].append(r)
    return sorted(found.items(), key=lambda item: order[item[0][1]])


def votes_of(rows):
    sums = Counter()
    for r in rows:
        sums[r[1].zfill(8), r[2], r[3]] += r[4] or 0
    return dict(sums)


@pytest.fixture(params=[1, 2])
def imports(spark, request):
    feed, batches = made_up_imports(request.param)
    return feed, batches, spark.createDataFrame(feed, VOTE_RETURNS), spark.createDataFrame(batches, UPLOAD_BATCHES)


def _levels(df):
    return Counter(tuple(r) for r in df.collect())


def test_untouched_contests_stay_where_they_are(spark):
    rows = [(str(m), c, "A", None, 5, 1, 500, 0, 0, None, "f", m) for m, c in ((1, "1"), (2, "2"), (3, "2"))]
    feed = spark.createDataFrame(rows, VOTE_RETURNS).selectExpr("*", "0L AS part")
    served = ServedTotals(tempfile.mkdtemp(), "totals", spark.createDataFrame(AREAS, PRECINCTS))
    returns = feed.selectExpr("lpad(precinct_code, 8, '0') AS precinct_code", "batch_id", "part")

    def versions():
        return {r["contest_code"]: r["version"] for r in served.manifest(spark).collect()}

    assert served.refresh(feed, returns.where("batch_id < 3")) and not served.refresh(feed, returns.where("batch_id < 3"))
    first = versions()
    assert served.refresh(feed, returns) and served.remove_unserved(spark) == []
    assert versions()["00000001"] == first["00000001"] and versions()["00000002"] != first["00000002"]
    assert served.refresh(feed, returns.where("batch_id = 3")) and served.remove_unserved(spark)
    assert set(versions()) == {"00000002"}
