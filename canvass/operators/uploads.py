"""Uploaded CSV files: whether they may be imported, and the feed rows they hold.

A file is one row with its whole text in ``content``. Its own header says
which value belongs to which column, so files with reordered, further or
missing optional columns are read alike. A line that cannot be read is kept
with the reason instead of failing the import.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.functions.text import trim_ws
from canvass.schemas import FEED_COLUMNS, REQUIRED_UPLOAD_COLUMNS, VOTE_RETURNS

# Counts that a file may leave out altogether.
ZERO_IF_ABSENT = ("under_votes", "over_votes")
# A comma and the field after it, quoted or not.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def files_in_folder(spark: SparkSession, inbox: str) -> DataFrame:
    """The CSV files below a folder as ``upload_files`` rows, keyed by path and numbered by time."""
    files = spark.read.option("recursiveFileLookup", "true").text(inbox, wholetext=True)
    return files.select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias("file_id"),
        F.col("_metadata.file_path").alias("upload_file"), F.col("value").alias("content"),
        F.lit(None).cast("string").alias("declared_sha256"), F.lit(None).cast("string").alias("uploaded_by"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"))


def _fields(line: Column) -> Column:
    """The raw fields of one CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _unquoted(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"((?:[^"]|"")*)"$', 1)
    return F.when(field.rlike(r'^"(?:[^"]|"")*"$'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _text(content: Column) -> Column:
    return F.regexp_replace(F.coalesce(content, F.lit("")), r"^\x{FEFF}", "")


def header_names(content: Column) -> Column:
    """Column names of a file's first line: no quotes, surrounding white space or capitals."""
    fields = _fields(trim_ws(F.substring_index(_text(content), "\n", 1)))
    return F.transform(fields, lambda f: F.lower(trim_ws(F.regexp_replace(trim_ws(f), '^"|"$', ""))))


def checksum_status(content: Column, declared: Column) -> Column:
    """``verified``, ``mismatch``, or ``unverified`` when no checksum was declared."""
    declared = F.coalesce(F.lower(trim_ws(declared)), F.lit(""))
    return (F.when(declared == "", "unverified").when(declared == content_sha256(content), "verified")
            .otherwise("mismatch"))


def content_sha256(content: Column) -> Column:
    """SHA-256 of a file's text in UTF-8; missing content counts as no bytes."""
    return F.sha2(F.coalesce(content, F.lit("")).cast("binary"), 256)


def check_files(files: DataFrame) -> DataFrame:
    """Each file's checksum status and missing required columns, without its content."""
    required = F.array(*map(F.lit, REQUIRED_UPLOAD_COLUMNS))
    return files.select("file_id", "upload_file", "uploaded_by", "uploaded_at",
                        checksum_status(F.col("content"), F.col("declared_sha256")).alias("checksum"),
                        F.array_except(required, header_names(F.col("content"))).alias("missing_columns"))


def decide(checked: DataFrame, admitted: DataFrame | None = None) -> DataFrame:
    """Add ``reasons`` against each checked file, sorted, and whether it is ``admitted``.

    Of the files without faults that share an ``upload_file``, the first by
    ``uploaded_at`` and ``file_id`` is admitted. ``admitted`` has such files of
    earlier imports. The rule is decided on one row per file key.
    """
    place = F.struct("uploaded_at", "file_id")
    good = (F.col("checksum") != "mismatch") & (F.size("missing_columns") == 0)
    able = checked.where(good).select("upload_file", place.alias("place"))
    if admitted is not None:
        able = able.unionByName(admitted.select("upload_file", place.alias("place")))
    first = able.groupBy("upload_file").agg(F.min("place").alias("_first"))
    reasons = F.array_compact(F.array(
        F.when(F.col("checksum") == "mismatch", "bad_checksum"),
        F.when(F.size("missing_columns") > 0, "missing_column"),
        F.when(F.col("_first") < place, "repeated_key")))
    return (checked.join(first, "upload_file", "left").withColumn("reasons", reasons)
            .withColumn("admitted", F.size("reasons") == 0).drop("_first"))


def read_lines(files: DataFrame) -> DataFrame:
    """Every line after the header as a feed row, with ``problem`` where it cannot be read.

    Values go to columns by header name; unknown columns are dropped and empty
    fields are NULL. A column that the header lacks is NULL, or 0 for
    undervotes and overvotes. ``problem`` is ``field_count`` when a line has more
    or fewer fields than the header, and ``not_a_number`` when a count is no
    whole number that fits an int. Empty lines are skipped.
    """
    # A generator's output is computed once a file; as plain columns, Spark would work out the header for every line.
    parsed = F.struct(header_names(F.col("content")).alias("_names"), F.split(_text(F.col("content")), "\n").alias("_lines"))
    lines = (files.select("file_id", "upload_file", F.inline(F.array(parsed)))
             .select("file_id", "upload_file", "_names", F.posexplode("_lines").alias("line_no", "_line")))
    lines = (lines.where("line_no > 0").withColumn("line", F.regexp_replace("_line", "\r$", "")).where("line != ''")
             .withColumn("_values", F.transform(_fields(F.col("line")), _unquoted)))
    values, bad = {}, F.lit(False)
    for field in VOTE_RETURNS.fields:
        if field.name in ("upload_file", "batch_id"):
            continue
        at = F.array_position("_names", F.lit(field.name)).cast("int")
        value = F.nullif(F.get("_values", at - 1), F.lit(""))
        if field.dataType.simpleString() == "int":
            number = F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("int"))
            bad = bad | (value.isNotNull() & number.isNull())
            value = F.when(at == 0, F.lit(0)).otherwise(number) if field.name in ZERO_IF_ABSENT else number
        values[field.name] = value
    problem = (F.when(F.size("_values") != F.size("_names"), "field_count").when(bad, "not_a_number"))
    return lines.select(*(v.alias(c) for c, v in values.items()), "upload_file", "file_id",
                        (F.col("line_no") + 1).alias("line_no"), "line", problem.alias("problem"))


UPLOAD_ROW = [c for c in FEED_COLUMNS if c != "batch_id"] + ["file_id"]


def admitted_rows(files: DataFrame) -> DataFrame:
    """The feed rows of all admitted files, with the file they came in."""
    admitted = decide(check_files(files)).where("admitted").select("file_id")
    return read_lines(files.join(admitted, "file_id", "left_semi")).where("problem IS NULL").select(UPLOAD_ROW)
