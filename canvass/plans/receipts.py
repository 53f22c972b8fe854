"""Receipt parsing jobs over the table of scanned receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import receipts as rc
from canvass.sources.tables import read_table


def _scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_scans")


def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.classify_payloads(_scans(spark, tables_dir))


def dedupe_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.dedupe_payloads(_scans(spark, tables_dir))


def scan_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.scan_completeness(_scans(spark, tables_dir))


def receipt_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.receipt_metadata(_scans(spark, tables_dir))


def parse_tally_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.parse_tally_payloads(_scans(spark, tables_dir))


def parse_json_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.parse_json_payloads(_scans(spark, tables_dir))


def unparsed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.unparsed_payloads(_scans(spark, tables_dir))


def parse_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.parse_receipts(_scans(spark, tables_dir))


def detect_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.detect_precinct(_scans(spark, tables_dir))
