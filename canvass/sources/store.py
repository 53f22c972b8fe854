"""Published outputs: write a refresh into its own folder, then point to it.

A reader never sees a half-written refresh: the pointer (a one-row dataset) is
written only after the data, so it is the completion mark. It also holds a
fingerprint of the input files, by which a reader sees that they have changed
since. Earlier versions stay in place for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

POINTER = "target string, inputs string"


def new_version(root: str, name: str) -> str:
    """A fresh folder name for one refresh of ``name`` under ``root``."""
    return f"{root}/{name}/v-{uuid.uuid4().hex}"


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files of some datasets.

    The files are listed and summed up by Spark; their contents are not read.
    """
    parts = []
    for path in paths:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
        parts.append(f"{row[0]}:{row[1]}")
    return ",".join(parts)


def publish(spark: SparkSession, root: str, name: str, target: str, inputs: str = "") -> None:
    """Mark ``target`` as the current, complete version of ``name``, made from ``inputs``."""
    (spark.createDataFrame([(target, inputs)], POINTER).coalesce(1)
     .write.mode("overwrite").json(f"{root}/{name}/_current"))


def current(spark: SparkSession, root: str, name: str, inputs: str | None = None) -> str | None:
    """Folder of the published version of ``name``, or None if none is published.

    With ``inputs``, a version made from other inputs does not count.
    """
    try:
        rows = spark.read.schema(POINTER).json(f"{root}/{name}/_current").collect()
    except AnalysisException:
        return None
    if not rows or inputs not in (None, rows[0]["inputs"]):
        return None
    return rows[0]["target"]
