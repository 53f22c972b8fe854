"""Fixed schemas of the input tables and the stored outputs.

Nothing is inferred: CSV inference drops leading zeros from codes, and a
positional CSV schema could silently swap under_votes and over_votes.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VOTE_RETURNS = _schema(
    ("precinct_code", S), ("contest_code", S), ("candidate_name", S), ("party_code", S),
    ("votes_amount", I), ("totalization_order", I), ("number_voters", I),
    ("under_votes", I), ("over_votes", I), ("reception_date", S),
    ("upload_file", S), ("batch_id", L),
)
FEED_COLUMNS = [f.name for f in VOTE_RETURNS.fields]
# Columns every uploaded results file must carry.
REQUIRED_UPLOAD_COLUMNS = ["precinct_code", "contest_code", "candidate_name", "party_code", "votes_amount"]

PRECINCTS = _schema(
    ("acm_id", S), ("reg_name", S), ("prv_name", S), ("mun_name", S), ("brgy_name", S),
    ("pollplace", S), ("clustered_prec", S), ("registered_voters", I),
)
CONTESTS = _schema(("contest_code", S), ("contest_name", S), ("line_no", L))
CANDIDATES = _schema(
    ("contest_code", S), ("candidate_code", S), ("candidate_name", S), ("parties_code", S),
)
PARTIES = _schema(("parties_code", S), ("parties_name", S), ("parties_alias", S))
RECEIPT_SCANS = _schema(
    ("scan_id", L), ("precinct_id", S), ("qr_raw_1", S), ("qr_raw_2", S), ("qr_raw_3", S),
    ("scanned_by", S), ("scanned_at", T.TimestampType()),
)
CODED_RETURNS = _schema(
    ("acm_id", S), ("contest_code", S), ("candidate_code", S), ("vote_count", I),
)
UPLOAD_BATCHES = _schema(
    ("batch_id", L), ("upload_file", S), ("election_id", S), ("source", S), ("status", S),
    ("uploaded_by", S), ("created_at", T.TimestampType()), ("declared_sha256", S),
)
UPLOAD_FILES = _schema(
    ("file_id", L), ("upload_file", S), ("content", S), ("declared_sha256", S), ("uploaded_by", S),
    ("uploaded_at", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "vote_returns": VOTE_RETURNS,
    "precincts": PRECINCTS,
    "contests": CONTESTS,
    "candidates": CANDIDATES,
    "parties": PARTIES,
    "receipt_scans": RECEIPT_SCANS,
    "coded_returns": CODED_RETURNS,
    "upload_batches": UPLOAD_BATCHES,
    "upload_files": UPLOAD_FILES,
}

# Geography from coarsest to finest, and the six tabulation levels.
GEO = ["reg_name", "prv_name", "mun_name", "brgy_name", "pollplace"]
KEY = ["contest_code", "candidate_name", "party_code"]
SUMS = ["total_votes", "total_over_votes", "total_under_votes"]
LEVELS = ["national", "region", "province", "municipality", "barangay", "pollplace"]
LEVEL_GEO: dict[str, list[str]] = {lvl: GEO[:i] for i, lvl in enumerate(LEVELS)}

LEVEL_TABLE = _schema(
    ("contest_code", S), *[(g, S) for g in GEO], ("candidate_name", S), ("party_code", S),
    ("total_votes", L), ("total_over_votes", L), ("total_under_votes", L),
)
LEVEL_COLUMNS = ["level"] + [f.name for f in LEVEL_TABLE.fields]

ENTRY = T.StructType([
    T.StructField("candidate", S), T.StructField("party", S),
    T.StructField("votes", L), T.StructField("position", I),
])
ENTRIES = T.ArrayType(ENTRY)
