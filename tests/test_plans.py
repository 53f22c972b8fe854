"""Physical-plan checks: the plans Spark picks are the ones the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from canvass.operators import tabulate as tb
from canvass.plans import audit, receipts, tabulation
from canvass.sources.tables import read_table
from tests.conftest import data_dir

SLOW_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
                  "CartesianProduct"]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_six_levels_two_shuffles_with_broadcast_directory(spark):
    base = data_dir("sf0.001")
    levels = tb.tabulate_all_levels(read_table(spark, base, "vote_returns"), read_table(spark, base, "precincts"))
    levels.collect()
    p = plan(levels)
    assert "BroadcastHashJoin LeftOuter" in p
    assert "Generate (" in p
    # The plan as it ran: the feed is shuffled once, in packs, then the provinces' sums.
    tree = p.split("\n\n")[0].split("== Initial Plan ==")[0]
    assert tree.count("- Exchange (") == 2 and tree.count("BroadcastExchange (") == 1
    assert tree.count("ReusedExchange (") == 1
    assert "ReadSchema: struct<precinct_code:string,contest_code:string,candidate_name:string," \
           "party_code:string,votes_amount:int,under_votes:int,over_votes:int>" in p


@pytest.mark.parametrize("job", [
    tabulation.tabulate_all_levels, receipts.parse_receipts, audit.compare_scans,
    
])
def test_no_python_udfs_or_nested_loops(spark, job):
    p = plan(job(spark, data_dir("sf0.001")))
    for op in SLOW_OPERATORS:
        assert op not in p, op
