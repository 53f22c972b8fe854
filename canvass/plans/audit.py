"""Receipt audit jobs: all scans compared with the official totals in one job."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import audit as au
from canvass.operators import receipts as rc
from canvass.operators.dimensions import ballot_positions
from canvass.operators.returns import latest_returns
from canvass.plans.tabulation import level, precinct_tally
from canvass.session import store_root, work_dir
from canvass.sources import store
from canvass.sources.tables import read_table, table_path


@dataclass
class AuditInputs:
    """The intermediate frames of one audit run, shared by the audit jobs."""
    scans: DataFrame
    detected: DataFrame
    located: DataFrame
    contests: DataFrame
    resolved: DataFrame
    official: DataFrame


def _stored(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Compute rows once: write them to the shared working folder and read them back."""
    path = f"{work_dir(spark)}/audit-work/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def audit_inputs(spark: SparkSession, tables_dir: str, grain: str = "pollplace",
                 materialize: bool = True) -> AuditInputs:
    """Parse, locate and resolve every scan; fetch official entries at ``grain``.

    ``pollplace`` compares a receipt with its machine's whole polling place;
    ``machine`` compares it with the machine's own precinct tally.
    """
    scans = read_table(spark, tables_dir, "receipt_scans")
    precincts = read_table(spark, tables_dir, "precincts")
    detected = rc.detect_precinct(scans)
    located = au.locate_scans(detected, precincts)
    contests = rc.parse_receipts(scans)
    positions = ballot_positions(read_table(spark, tables_dir, "candidates"))
    resolved = au.resolve_positions(contests, positions)
    if grain == "pollplace":
        official = au.official_for_scans(located, level(spark, tables_dir, "pollplace"))
    elif grain == "machine":
        official = au.official_for_machines(detected, precincts,
                                            precinct_tally(spark, tables_dir))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    if materialize:
        # The parsed contests and the official entries feed several joins each.
        # Stored, they are computed once, and Spark knows their sizes.
        contests, official = _stored(spark, contests), _stored(spark, official)
        resolved = au.resolve_positions(contests, positions)
    return AuditInputs(scans, detected, located, contests, resolved, official)


def locate_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = read_table(spark, tables_dir, "receipt_scans")
    return au.locate_scans(rc.detect_precinct(scans), read_table(spark, tables_dir, "precincts"))


def official_for_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_inputs(spark, tables_dir, materialize=False).official


def resolve_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    scans = read_table(spark, tables_dir, "receipt_scans")
    positions = ballot_positions(read_table(spark, tables_dir, "candidates"))
    return au.resolve_positions(rc.parse_receipts(scans), positions).drop("contest_name")


def find_discrepancies(spark: SparkSession, tables_dir: str, grain: str = "pollplace") -> DataFrame:
    a = audit_inputs(spark, tables_dir, grain)
    return au.find_discrepancies(a.contests, a.resolved, a.official)


def compare_scans_machine_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_discrepancies(spark, tables_dir, grain="machine")


def _verdicts(a: AuditInputs) -> tuple[DataFrame, DataFrame]:
    disc = au.find_discrepancies(a.contests, a.resolved, a.official)
    return au.compare_scans(a.scans, a.detected, a.located, a.contests, a.official, disc), disc


def compare_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _verdicts(audit_inputs(spark, tables_dir))[0]


def scan_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts with each scan's nested receipt, metadata, official and discrepancy lists."""
    a = audit_inputs(spark, tables_dir)
    verdicts, disc = _verdicts(a)
    return au.scan_records(verdicts, rc.receipt_metadata(a.scans), a.contests, a.official, disc)


def contest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = audit_inputs(spark, tables_dir)
    return au.contest_coverage(a.contests, a.official)


def flag_discrepant_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    a = audit_inputs(spark, tables_dir)
    disc = au.find_discrepancies(a.contests, a.resolved, a.official)
    return au.flag_discrepant(a.resolved, a.official, disc)


def record_scan_audits(spark: SparkSession, tables_dir: str, log_path: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Append one audit record per scan to the append-only log and return them."""
    a = audit_inputs(spark, tables_dir)
    verdicts, disc = _verdicts(a)
    records = au.scan_records(verdicts, rc.receipt_metadata(a.scans), a.contests, a.official,
                              disc)
    rows = au.audit_records(a.scans, records)
    run_id = run_id or uuid.uuid4().hex
    back = au.append_scan_records(rows, log_path or _audit_log(spark, tables_dir), run_id)
    if log_path is None:
        store.publish(spark, store_root(spark, tables_dir), "scan_audit_run", run_id, _audited(spark, tables_dir))
    return back.select(*AUDIT_COLUMNS)


def _audit_log(spark: SparkSession, tables_dir: str) -> str:
    return f"{store_root(spark, tables_dir)}/scan_audit_log"


def _audited(spark: SparkSession, tables_dir: str) -> str:
    """Fingerprint of all that an audit reads."""
    tables = ("receipt_scans", "precincts", "vote_returns", "candidates", "contests")
    return store.fingerprint(spark, *(table_path(tables_dir, t) for t in tables))


# Flat columns of an audit record; the nested receipt, official and
# discrepancy lists stay in the stored log.
AUDIT_COLUMNS = ["id", "scan_id", "precinct_id", "region", "province", "municipality", "barangay",
                 "qr_raw_1", "qr_raw_2", "qr_raw_3", "has_discrepancy", "discrepancies",
                 "scanned_by", "scanned_at"]


def scan_history(spark: SparkSession, tables_dir: str, limit: object = 50) -> DataFrame:
    """Newest records of the audit log, most recent first; scans are audited only if that is still to be done."""
    root, inputs = store_root(spark, tables_dir), _audited(spark, tables_dir)
    run = store.current(spark, root, "scan_audit_run", inputs)
    if run is None:
        return au.scan_history(record_scan_audits(spark, tables_dir), limit)
    return au.scan_history(spark.read.parquet(f"{_audit_log(spark, tables_dir)}/audit_run={run}"), limit)


def verification_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how far the scanned receipts confirm the machines' latest counts."""
    t = {n: read_table(spark, tables_dir, n)
         for n in ["receipt_scans", "precincts", "candidates", "vote_returns", "upload_batches"]}
    contests = rc.parse_receipts(t["receipt_scans"])
    entries = au.resolve_positions(contests, ballot_positions(t["candidates"]))
    counts = t["vote_returns"].select("precinct_code", "contest_code", "candidate_name", "votes_amount", "upload_file", "batch_id")
    return au.verification_coverage(rc.detect_precinct(t["receipt_scans"]), contests, entries, t["precincts"],
                                    latest_returns(counts, t["upload_batches"]))
