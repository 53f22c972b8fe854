"""Jobs over uploaded CSV files: check them, import them, and tabulate them."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.operators import tabulate as tb
from canvass.operators import uploads as up
from canvass.session import store_root
from canvass.sources import levels as lv
from canvass.sources import store
from canvass.sources.tables import read_table, table_path
from canvass.streaming import csv_uploads

LOG = ("file_id bigint, upload_file string, checksum string, missing_columns array<string>, reasons array<string>, "
       "admitted boolean, uploaded_by string, uploaded_at timestamp")


def check_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each uploaded file by the columns its header names."""
    checked = up.check_files(read_table(spark, tables_dir, "upload_files"))
    return checked.select("file_id", "upload_file", "missing_columns",
                          (F.size("missing_columns") == 0).alias("accepted"))


def validation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decision about an uploaded file made so far."""
    try:
        return spark.read.schema(LOG).parquet(f"{store_root(spark, tables_dir)}/validation_log")
    except AnalysisException:  # nothing logged yet
        return spark.createDataFrame([], LOG)


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for each uploaded file whether it may be imported, and log files not logged before."""
    decided = up.decide(up.check_files(read_table(spark, tables_dir, "upload_files")))
    columns = [field.split()[0] for field in LOG.split(", ")]
    new = decided.select(columns).join(validation_log(spark, tables_dir).select("file_id"), "file_id", "left_anti")
    new.select(columns).write.mode("append").parquet(f"{store_root(spark, tables_dir)}/validation_log")
    return decided.select(columns[:6])


def verify_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell for each uploaded file whether it arrived as its uploader sent it; the decisions are logged."""
    validate_uploads(spark, tables_dir)
    content, declared = F.col("content"), F.col("declared_sha256")
    return read_table(spark, tables_dir, "upload_files").select(
        "file_id", "upload_file", up.content_sha256(content).alias("sha256"),
        up.checksum_status(content, declared).alias("status"))


def csv_import(spark: SparkSession, tables_dir: str) -> csv_uploads.CsvImport:
    """Bring the import of the uploaded files up to date and return its handler.

    A run that stopped is resumed from its checkpoint. Other file contents under
    the same path start an import of their own.
    """
    inbox = table_path(tables_dir, "upload_files")
    inputs = hashlib.sha256(store.fingerprint(spark, inbox).encode()).hexdigest()[:16]
    root = f"{store_root(spark, tables_dir)}/csv_uploads/{inputs}"
    handler = csv_uploads.CsvImport(root)
    # A stream takes a folder or a pattern; as a pattern the table may also be a single file.
    pattern = inbox.removesuffix(".parquet") + "[.]parquet"
    csv_uploads.start_import(spark, pattern, f"{root}/checkpoint", handler).awaitTermination()
    return handler


def ingest_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the uploaded files as a stream and return all their feed rows."""
    return csv_import(spark, tables_dir).rows(spark)


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of imported files that could not be read, with the reason."""
    return csv_import(spark, tables_dir).quarantined(spark)


def tabulate_csv_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total the uploaded files at six geographic levels; write one dataset per level, with its stats."""
    rows = up.admitted_rows(read_table(spark, tables_dir, "upload_files"))
    levels = tb.tabulate_all_levels(rows, read_table(spark, tables_dir, "precincts"))
    path = store.new_version(store_root(spark, tables_dir), "csv_levels")
    lv.write_levels(levels, path, by_contest=False)
    store.publish(spark, store_root(spark, tables_dir), "csv_levels", path)
    return lv.read_levels(spark, path)
