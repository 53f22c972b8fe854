"""Packed shuffles: no row is lost or changed, and the feed's jobs use them. All rows are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from canvass.functions.packs import pack, unpack
from canvass.operators import tabulate as tb
from canvass.sources.tables import read_table
from tests.conftest import data_dir
from tests.test_plans import plan


def test_packs_hold_every_row_once(spark):
    rows = [(k, b, v, None if v == 3 else f"n{v}") for v in range(7) for k in ("x", None, "") for b in (1, None)]
    rows += rows[:5]
    frame = spark.createDataFrame(rows, "k string, b bigint, v int, name string").coalesce(1)
    packs = pack(frame, ["k", "b"])
    assert packs.count() == 6
    assert Counter(map(tuple, unpack(packs, ["v", "name"]).collect())) == Counter(rows)
    assert unpack(pack(frame.limit(0), ["k"]), ["b", "v", "name"]).count() == 0


@pytest.mark.parametrize("job, other", [
    (tb.attach_geography, "precincts"), (tb.tabulate_all_levels, "precincts"),
    
    (lambda feed, _: tb.tally_precincts(feed), "precincts"),
])
def test_the_feed_is_shuffled_in_packs(spark, job, other):
    base = data_dir("sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(job(read_table(spark, base, "vote_returns"), read_table(spark, base, other)))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "MapInArrow" in p


def test_levels_add_and_subtract_packed_rows(spark):
    """Made-up returns: one is taken back, and a machine is not in the directory."""
    feed = spark.createDataFrame(
        [("1", "390000", "A", "P", 7, None, 0, 1), ("1", "390000", "A", "P", 3, None, 0, -1), ("2", "390000", "A", "P", 5, 1, 0, 1)],
        "precinct_code string, contest_code string, candidate_name string, party_code string, votes_amount int, "
        "under_votes int, over_votes int, sign int")
    precincts = spark.createDataFrame(
        [("00000001", "R", "V", "M", "B", "S")],
        "clustered_prec string, reg_name string, prv_name string, mun_name string, brgy_name string, pollplace string")
    placed = tb.place_packs(tb.pack_feed(feed, "sign"), precincts)
    levels = tb.sum_levels(placed, {"votes": F.col("votes_amount") * F.col("sign"), "rows": F.col("sign")})
    found = sorted((r["level"], r["reg_name"] or "", r["votes"], r["rows"]) for r in levels.collect())
    areas = ["barangay", "municipality", "pollplace", "province", "region"]
    assert found == sorted([("national", "", 9, 1)] + [row for a in areas for row in ((a, "R", 4, 0), (a, "", 5, 1))])
