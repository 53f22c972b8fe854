"""The shared working folder of a session."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stores, archives and stream checkpoints.

    Taken from ``spark.checkpoint.dir``. When it is unset and the session runs
    in local mode (tests, a laptop), a fresh temporary folder is created and
    set; on a cluster an unset value is an error, because a machine-local
    folder is not visible to the executors.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if d:
        d = d.rstrip("/")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(f"{d}/rdd-checkpoints")
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
    d = tempfile.mkdtemp(prefix="canvass-")
    spark.conf.set(CHECKPOINT_CONF, d)
    spark.sparkContext.setCheckpointDir(os.path.join(d, "rdd-checkpoints"))
    return d


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder under the working folder that holds everything derived from ``tables_dir``.

    Keyed by the library version too, so a store laid out by another version
    is never read back.
    """
    from canvass import __version__
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha256(place.encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/canvass-store/{__version__}/{key}"
