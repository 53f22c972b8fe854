"""Served six-level totals that are kept up by differences.

A refresh is told which returns count now. It compares them with those that
counted before, subtracts what no longer counts, adds what is new, and writes
only the contests that this touches. A manifest names, for every contest and
level, the folder that holds its present totals, so untouched contests stay
where they are. The manifest is published last: readers see the old version
or the new one, never a mixture, and a refresh without changes writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.packs import pack, unpack
from canvass.operators import tabulate as tb
from canvass.schemas import GEO, KEY, LEVEL_COLUMNS, LEVEL_TABLE, SUMS
from canvass.sources import levels as lv
from canvass.sources import store

RETURN = ["precinct_code", "batch_id", "part"]
RETURNS = "precinct_code string, batch_id bigint, part bigint"
MANIFEST = "level string, contest_code string, version string, row_count bigint, total_votes bigint"
# Beside each sum: how many values it has, as a sum of NULLs alone is NULL, and how many rows its group has.
COUNTS = [f"{c}_values" for c in SUMS] + ["feed_rows"]
_ROWS = T.StructType([*LEVEL_TABLE.fields, *(T.StructField(c, T.LongType()) for c in COUNTS),
                      T.StructField("version", T.StringType()), T.StructField("level", T.StringType())])


def _measures() -> dict[str, Column]:
    """Sums and counts of rows to add (``sign`` 1) and to subtract (-1)."""
    sign = F.col("sign")
    sums = {total: F.coalesce(c, F.lit(0)) * sign for total, c in zip(SUMS, tb.MEASURES)}
    counts = {n: F.when(F.col(c).isNotNull(), sign).otherwise(0) for n, c in zip(COUNTS, tb.MEASURES)}
    return sums | counts | {COUNTS[-1]: sign}


class ServedTotals:
    """The published totals ``name`` under ``root``."""

    def __init__(self, root: str, name: str, precincts: DataFrame):
        self.root, self.name, self.precincts = root, name, precincts
        self.rows_path = f"{root}/{name}/rows"
        self._made: dict[str, str] = {}

    def _manifest(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        """What is served, and the returns that it counts."""
        path = store.current(spark, self.root, self.name)
        if path is None:
            return spark.createDataFrame([], MANIFEST), spark.createDataFrame([], RETURNS)
        return (spark.read.schema(MANIFEST).parquet(f"{path}/contests"),
                spark.read.schema(RETURNS).parquet(f"{path}/returns"))

    def manifest(self, spark: SparkSession) -> DataFrame:
        """One row per level and contest served: its folder, row count and votes."""
        return self._manifest(spark)[0]

    def _rows(self, spark: SparkSession, manifest: DataFrame) -> DataFrame:
        versions = [r["version"] for r in manifest.select("version").distinct().collect()]
        if not versions:
            return spark.createDataFrame([], _ROWS)
        # Folders that no contest is read from any more are not even listed.
        rows = (spark.read.schema(_ROWS).option("basePath", self.rows_path)
                .parquet(*(f"{self.rows_path}/version={v}" for v in versions)))
        return rows.join(manifest.select("level", "contest_code", "version"), ["level", "contest_code", "version"],
                         "left_semi")

    def read(self, spark: SparkSession) -> DataFrame:
        """The six levels as they are served."""
        rows = self._rows(spark, self.manifest(spark))
        return rows.withColumns({c: F.when(F.col(f"{c}_values") > 0, F.col(c)) for c in SUMS}).select(*LEVEL_COLUMNS)

    def refresh(self, archive: DataFrame, returns: DataFrame) -> bool:
        """Serve exactly ``returns`` (``precinct_code, batch_id, part``); true if anything changed.

        ``archive`` has the feed rows of all of them and of those served before, with ``part``.
        """
        spark = archive.sparkSession
        served, before = self._manifest(spark)
        sign = [returns.select(RETURN).withColumn("_new", F.lit(1)), before.withColumn("_old", F.lit(1))]
        changed = sign[0].join(sign[1], RETURN, "full").where("_new IS NULL OR _old IS NULL")
        changed = changed.select(*RETURN, F.when(F.col("_new") == 1, 1).otherwise(-1).alias("sign")).persist()
        try:
            if changed.isEmpty():
                return False
            packs = tb.pack_feed(archive, "batch_id", "part").join(changed, RETURN)
            change = tb.sum_levels(tb.place_packs(packs, self.precincts), _measures()).persist()
            touched = change.where("level = 'national'").select("contest_code").distinct()
            old = self._rows(spark, served).join(touched, "contest_code", "left_semi").select(*change.columns)
            # An area's totals of one contest are brought together in packs and summed where they are.
            area, parts = ["contest_code", "level", *GEO], int(spark.conf.get("spark.sql.shuffle.partitions"))
            packs = pack(old.unionByName(change), area).repartition(parts, *area)
            total = (unpack(packs, [c for c in packs.columns if c not in area]).groupBy("level", *KEY, *GEO)
                     .agg(*(F.sum(c).alias(c) for c in SUMS + COUNTS)).where("feed_rows > 0"))
            version = uuid.uuid4().hex
            target = f"{self.rows_path}/version={version}"
            total.sortWithinPartitions("level", "contest_code", *GEO).write.partitionBy(
                "level").parquet(target)
            fresh = spark.read.schema(_ROWS).option("basePath", self.rows_path).parquet(target)
            fresh = fresh.groupBy("level", "contest_code", "version").agg(
                F.count("*").alias("row_count"), F.sum("total_votes").alias("total_votes"))
            path = store.new_version(self.root, self.name)
            columns = [field.split()[0] for field in MANIFEST.split(", ")]
            (served.join(touched, "contest_code", "left_anti").select(columns).unionByName(fresh.select(columns))
             .coalesce(1).write.parquet(f"{path}/contests"))
            returns.select(RETURN).write.parquet(f"{path}/returns")
            store.publish(spark, self.root, self.name, path)
            self._made[version] = target
            change.unpersist()
            return True
        finally:
            changed.unpersist()

    def remove_unserved(self, spark: SparkSession) -> list[str]:
        """Delete folders that this object wrote and no contest is served from any more."""
        served = {r["version"] for r in self.manifest(spark).select("version").distinct().collect()}
        gone = [v for v in self._made if v not in served]
        for version in gone:
            path = spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(version))
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return gone


def served_level(spark: SparkSession, root: str, name: str, level: str) -> DataFrame:
    """One level of published totals, shaped like a stored level."""
    return lv.level_frame(ServedTotals(root, name, None).read(spark), level)
