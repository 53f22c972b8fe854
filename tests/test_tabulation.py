"""Tabulation laws: sampling, CSV binding by name, partitioned tally output."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from canvass.operators import tabulate as tb
from canvass.plans import tabulation
from canvass.sources import levels as lv
from canvass.sources.tables import read_results_csv, read_table
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sample_is_exact_and_repeatable(spark):
    base = data_dir("sf0.001")
    feed = tb.with_row_identity(read_table(spark, base, "vote_returns"))
    n_all = feed.count()
    for n in [1, 17, 1000]:
        a = tb.sample_rows(feed, n, seed=7, id_cols=tb.FEED_ID_COLUMNS)
        assert a.count() == n
        b = tb.sample_rows(feed, n, seed=7, id_cols=tb.FEED_ID_COLUMNS)
        assert _rows(a.select("_file", "_row")) == _rows(b.select("_file", "_row"))
    assert tb.sample_rows(feed, n_all + 5, seed=7, id_cols=tb.FEED_ID_COLUMNS).count() == n_all
    assert tb.sample_rows(feed, 0, seed=7, id_cols=tb.FEED_ID_COLUMNS).count() == 0


def test_sampled_tabulation_laws(spark):
    base = data_dir("sf0.001")
    full = tabulation.tabulate_all_levels(spark, base)
    whole = tabulation.sampled_tabulation(spark, base, n=10**9, seed=3)
    assert _rows(whole) == _rows(full)
    assert tabulation.sampled_tabulation(spark, base, n=0).count() == 0
    part = tabulation.sampled_tabulation(spark, base, n=500, seed=3)
    sums = {r["level"]: r["s"] for r in part.groupBy("level").agg(F.sum("total_votes").alias("s"))
            .collect()}
    assert len(set(sums.values())) == 1 and len(sums) == 6
    keys = ["level", "contest_code", "reg_name", "prv_name", "mun_name", "brgy_name",
            "pollplace", "candidate_name", "party_code"]
    missing = part.select(*keys).join(full.select(*keys), [part[k].eqNullSafe(full[k]) for k in keys],
                                      "left_anti")
    assert missing.count() == 0


def test_csv_binds_by_header_name(spark):
    d = tempfile.mkdtemp()
    # Made-up rows; columns in another order and upper case, values quoted.
    with open(os.path.join(d, "feed.csv"), "w") as f:
        f.write('"OVER_VOTES","UNDER_VOTES","PRECINCT_CODE","CONTEST_CODE","CANDIDATE_NAME",'
                '"PARTY_CODE","VOTES_AMOUNT"\n')
        f.write('"1","4","77-B","2020020","REYES, ""TOTO"" M.","31","260"\n')
    df = read_results_csv(spark, d)
    (r,) = df.collect()
    assert (r["precinct_code"], r["contest_code"], r["candidate_name"]) == ("77-B", "2020020",
                                                                           'REYES, "TOTO" M.')
    assert (r["votes_amount"], r["under_votes"], r["over_votes"]) == (260, 4, 1)
    e = tempfile.mkdtemp()
    with open(os.path.join(e, "empty.csv"), "w") as f:
        f.write('"PRECINCT_CODE","CONTEST_CODE","CANDIDATE_NAME","PARTY_CODE","VOTES_AMOUNT"\n')
    assert read_results_csv(spark, e).count() == 0


def test_precinct_tally_written_by_contest(spark):
    base = data_dir("sf0.001")
    tally = tb.tally_precincts(read_table(spark, base, "vote_returns"))
    out = os.path.join(tempfile.mkdtemp(), "tally")
    files = lv.write_precinct_tally(tally, out)
    assert files == sorted(files) and all("contest_code=" in f for f in files)
    back = lv.read_precinct_tally(spark, out)
    assert back.where(~F.col("contest_code").rlike("^[0-9]{8,}$")).count() == 0
    assert _rows(back) == _rows(tally.select(*back.columns))
    empty = os.path.join(tempfile.mkdtemp(), "empty")
    assert lv.write_precinct_tally(tally.limit(0), empty) == []
