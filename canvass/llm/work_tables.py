"""Intermediate tables in the cluster's shared working folder.

Multi-step operators write what they use more than once as Parquet, so a lost
executor costs a re-read and never an earlier step. A table that no later step
reads is dropped at once; one that the returned DataFrame still reads stays
under ``<spark.checkpoint.dir>/corpus-work`` for the caller to clear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from canvass.session import work_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class WorkTables:
    """Tables that one run of an operator writes and drops."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{work_dir(spark)}/corpus-work/{uuid.uuid4().hex}"
        self._written: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, once: bool = False) -> DataFrame:
        """Compute ``df`` once and return it as read from its stored copy.

        With ``once``, nothing else computes what leads to ``df``, so its shuffle
        files go as soon as it is stored.
        """
        path = f"{self.root}/{len(self._written)}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        try:
            self.spark.conf.set(FREE_SHUFFLES, "true" if once else before)
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._written.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables written by this run that nothing will read again."""
        for table, path in self._written:
            if any(table is t for t in tables):
                target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                conf = self.spark._jsc.hadoopConfiguration()
                target.getFileSystem(conf).delete(target, True)
