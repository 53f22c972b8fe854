"""Import of uploaded CSV files against a plain Python reader. All small files are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import re
import tempfile
from collections import Counter

import duckdb
import pytest

from canvass.operators import uploads as up
from canvass.plans import uploads as jobs
from canvass.schemas import REQUIRED_UPLOAD_COLUMNS, UPLOAD_FILES, VOTE_RETURNS
from canvass.streaming import csv_uploads
from tests.conftest import data_dir

NUMBERS = {f.name for f in VOTE_RETURNS.fields if f.dataType.simpleString() == "int"}
COLUMNS = up.UPLOAD_ROW[:-2]


def read_file(content: str) -> tuple[list[tuple], int]:
    """Feed rows of one file, and how many lines cannot be read."""
    lines = content.removeprefix("﻿").split("\n")
    names = [n.strip().strip('"').strip().lower() for n in lines[0].split(",")]
    rows, bad = [], 0
    for line in filter(None, (x.removesuffix("\r") for x in lines[1:])):
        values = next(csv.reader([line]))
        given = dict(zip(names, values))
        numbers = [given[c] for c in NUMBERS & given.keys() if given[c]]
        if len(values) != len(names) or not all(
                re.fullmatch("-?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in numbers):
            bad += 1
            continue
        rows.append(tuple((0 if c in up.ZERO_IF_ABSENT else None) if c not in given else None if given[c] == ""
                          else int(given[c]) if c in NUMBERS else given[c] for c in COLUMNS))
    return rows, bad


def expected(files: list[tuple]) -> tuple[Counter, dict[int, list[str]], int]:
    """Rows of admitted files, the reasons against each file, and the number of unreadable lines."""
    rows, reasons, seen, bad = Counter(), {}, set(), 0
    for file_id, key, content, declared, _, at in sorted(files, key=lambda f: (f[5], f[0])):
        content, declared = content or "", (declared or "").strip().lower()
        header = content.removeprefix("﻿").split("\n")[0]
        names = {n.strip().strip('"').strip().lower() for n in header.split(",")}
        reasons[file_id] = [r for r, true in (
            ("bad_checksum", declared and declared != hashlib.sha256(content.encode()).hexdigest()),
            ("missing_column", set(REQUIRED_UPLOAD_COLUMNS) - names), ("repeated_key", key in seen)) if true]
        if not reasons[file_id]:
            seen.add(key)
            read, unreadable = read_file(content)
            rows.update((*r, key, file_id) for r in read)
            bad += unreadable
    return rows, reasons, bad


HEADER = '"PRECINCT_CODE","CONTEST_CODE","CANDIDATE_NAME","PARTY_CODE","VOTES_AMOUNT"'
CONTENTS = [
    HEADER + '\n"1","390000","ZO, ""RI"" R.","9","12"\n\n"1","390000","ANN","","-3"\n1,390000,BEN,9,1.5\n1,390000,CUT',
    "﻿votes_amount, Party_Code ,extra,CONTEST_CODE,precinct_code,candidate_name,over_votes\r\n7,,x,1,2,ANN,\r\n",
    HEADER + '\n2,1,ANN,9,99999999999\n2,1,ANN,9,5\n2,1,ANN,9,5\n,,,,\n"unclosed,1,ANN,9,5\n',
    HEADER.replace("VOTES", "VOTE") + "\n1,2,ANN,9,5\n", HEADER, "", None,
]


def made_up_files() -> list[tuple]:
    at = dt.datetime(2028, 5, 9)
    files = [(i, f"f{i}.csv", c, None, "vol-1", at + dt.timedelta(minutes=i)) for i, c in enumerate(CONTENTS)]
    sha = hashlib.sha256(CONTENTS[0].encode()).hexdigest()
    return files + [(20, "f3.csv", CONTENTS[0], f"{sha.upper()} ", "vol-2", at + dt.timedelta(hours=1)),
                    (21, "f0.csv", CONTENTS[2], "", "vol-2", at + dt.timedelta(hours=2)),
                    (22, "f9.csv", CONTENTS[0], "00" * 32, "vol-3", at + dt.timedelta(hours=3)),
                    # Sent first, but it arrives last.
                    (23, "f2.csv", CONTENTS[0], None, "vol-3", at - dt.timedelta(hours=3))]


def test_stream_reads_files_like_a_csv_reader_whatever_stops_or_repeats_it(spark):
    files, root = made_up_files(), tempfile.mkdtemp()
    rows, reasons, _ = expected(files)
    handler = csv_uploads.CsvImport(f"{root}/import")
    for part in (files[:6], files[6:]):  # the stream stops in between
        spark.createDataFrame(part, UPLOAD_FILES).coalesce(1).write.mode("append").parquet(f"{root}/inbox")
        csv_uploads.start_import(spark, f"{root}/inbox", f"{root}/checkpoint", handler).awaitTermination()
    assert Counter(map(tuple, handler.rows(spark).collect())) == rows
    bad = Counter((r["file_id"], r["problem"]) for r in handler.quarantined(spark).collect())
    assert bad == {(0, "not_a_number"): 1, (0, "field_count"): 1, (20, "not_a_number"): 1, (20, "field_count"): 1,
                   (23, "not_a_number"): 1, (23, "field_count"): 1}
    handler(spark.createDataFrame(files[6:], UPLOAD_FILES), 1)  # a replay changes nothing
    assert Counter(map(tuple, handler.rows(spark).collect())) == rows
    rejected = {r["file_id"]: r["reasons"] for r in handler.rejected(spark).collect()}
    assert rejected == {i: r for i, r in reasons.items() if r and i != 2}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_import_of_all_uploaded_files(spark, tables):
    base = data_dir(tables)
    files = duckdb.sql(f"SELECT file_id, upload_file, content, declared_sha256, uploaded_by, uploaded_at "
                       f"FROM '{base}/upload_files.parquet'").fetchall()
    rows, reasons, bad = expected(files)
    assert Counter(map(tuple, jobs.ingest_csv_uploads(spark, base).collect())) == rows
    assert jobs.quarantined_lines(spark, base).count() == bad
    for _ in range(2):
        decided = jobs.validate_uploads(spark, base).collect()
        assert {r["file_id"]: r["reasons"] for r in decided} == reasons
        assert jobs.validation_log(spark, base).count() == len(files)
    votes = sum(r[4] * n for r, n in rows.items() if r[4])
    national = jobs.tabulate_csv_uploads(spark, base).where("level = 'national'")
    assert national.agg({"total_votes": "sum"}).first()[0] >= votes > 0


def test_files_of_a_folder(spark):
    root = tempfile.mkdtemp()
    spark.createDataFrame([(CONTENTS[1],)], "value string").coalesce(1).write.text(f"{root}/inbox")
    files = up.files_in_folder(spark, f"{root}/inbox")
    assert files.columns == [f.name for f in UPLOAD_FILES.fields]
    assert [r["votes_amount"] for r in up.admitted_rows(files).collect()] == [7]
