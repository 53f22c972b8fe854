"""Stored totals follow the files they were made from."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from canvass.plans import  tabulation
from canvass.schemas import TABLES
from canvass.sources.tables import read_results_csv, table_path


def _add(spark, base, table, *rows):
    spark.createDataFrame(list(rows), TABLES[table]).coalesce(1).write.mode("append").parquet(table_path(base, table))


def _return(precinct, votes, batch):
    """One made-up return of one candidate."""
    return {"precinct_code": precinct, "contest_code": "00390000", "candidate_name": "A", "party_code": "P",
            "votes_amount": votes, "under_votes": 0, "over_votes": 0, "reception_date": "2028-05-08 20:00:00",
            "upload_file": f"f{batch}", "batch_id": batch}


def _batch(batch):
    return {"batch_id": batch, "upload_file": f"f{batch}", "election_id": "e", "source": "web",
            "status": "completed", "created_at": dt.datetime(2028, 5, 8 + batch)}


def _votes(df):
    return [r["total_votes"] for r in df.where("level = 'national'").collect()]


def test_queries_store_one_dataset_a_level_and_a_tally_without_contest_folders(spark):
    base = tempfile.mkdtemp()
    _add(spark, base, "precincts", {"acm_id": "00000001", "clustered_prec": "00000001", "reg_name": "R"})
    rows = [_return("1", 10, 1) | {"contest_code": code} for code in ("00390000", "390001")]
    _add(spark, base, "vote_returns", *rows)

    def stored(df):
        return sum("contest_code=" in f for f in df.inputFiles()), sorted(map(tuple, df.collect()), key=repr)

    plain = [stored(tabulation.all_levels(spark, base)), stored(tabulation.precinct_tally(spark, base))]
    assert [folders for folders, _ in plain] == [0, 0]
    by_contest = [stored(tabulation.tabulate_all_levels(spark, base)), stored(tabulation.tabulate_precincts(spark, base))]
    assert [folders for folders, _ in by_contest] == [12, 2]
    assert [rows for _, rows in plain] == [rows for _, rows in by_contest]


def test_csv_files_give_the_same_totals_and_must_name_their_columns(spark):
    root = tempfile.mkdtemp()
    with open(f"{root}/results.csv", "w") as f:
        f.write("VOTES_AMOUNT,PRECINCT_CODE,CONTEST_CODE,CANDIDATE_NAME,PARTY_CODE,UNDER_VOTES,OVER_VOTES\n"
                "7,1,390000,A,P,0,0\n8,2,390000,A,P,0,0\n")
    with open(f"{root}/precincts.csv", "w") as f:
        f.write("ACM_ID,REG_NAME,PRV_NAME,MUN_NAME,BRGY_NAME,POLLPLACE,CLUSTERED_PREC\n1,R,P,M,B,S,1\n")
    with open(f"{root}/short.csv", "w") as f:
        f.write("PRECINCT_CODE,CONTEST_CODE\n1,390000\n")
    levels = tabulation.tabulate_csv(spark, f"{root}/results.csv", f"{root}/precincts.csv", f"{root}/levels")
    assert _votes(levels) == [15]
    assert {r["reg_name"]: r["total_votes"] for r in levels.where("level = 'region'").collect()} == {"R": 7, None: 8}
    with pytest.raises(ValueError, match="votes_amount"):
        read_results_csv(spark, f"{root}/short.csv")
