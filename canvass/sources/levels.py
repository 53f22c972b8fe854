"""Storage of the six tabulation levels and the precinct tally.

Levels are written in one pass as ``{base}/level={name}``, each a Parquet
dataset of its own. It can be partitioned by contest; the contest code then
lives only in the folder name. Reads take either layout. They pass the schema explicitly
so codes keep their leading zeros (partition inference would read
``00390000`` as a number).
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.functions.packs import pack, unpack
from canvass.schemas import GEO, LEVEL_COLUMNS, LEVEL_GEO, LEVEL_TABLE, LEVELS

PRECINCT_TALLY = T.StructType([
    T.StructField("precinct_code", T.StringType()),
    T.StructField("candidate_name", T.StringType()),
    T.StructField("party_code", T.StringType()),
    T.StructField("total_votes", T.LongType()),
    T.StructField("total_over_votes", T.LongType()),
    T.StructField("total_under_votes", T.LongType()),
    T.StructField("contest_code", T.StringType()),
])


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _listing_sized_to_cluster(spark: SparkSession):
    """List a many-folder dataset with at most one task per core.

    The file index is built when the read is declared, so the setting only
    needs to hold for that call. Without it Spark may start up to 10,000
    listing tasks for the contest folders, each paying task start-up.
    """
    old = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(max(1, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, old)


def check_level(level: str) -> str:
    if level not in LEVELS:
        raise ValueError(f"unknown level {level!r}; expected one of {LEVELS}")
    return level


STATS_DIR = "_level_stats"


def _stats_metrics() -> list:
    """Per-level row count and sums, as plain aggregates usable by ``observe``."""
    out = []
    for lvl in LEVELS:
        here = F.col("level") == lvl
        out.append(F.count_if(here).alias(f"{lvl}|row_count"))
        for c in ["total_votes", "total_over_votes", "total_under_votes"]:
            out.append(F.coalesce(F.sum(F.when(here, F.col(c))), F.lit(0)).cast("bigint")
                       .alias(f"{lvl}|{c}"))
    return out


def write_levels(levels: DataFrame, base: str, by_contest: bool = True) -> None:
    """Replace everything under ``base`` with the six levels, and record their stats.

    Each level is one dataset, with a folder for each contest unless
    ``by_contest`` is false, which saves writing many small files.

    Static overwrite removes earlier output first, so no stale contest
    survives. Rows are written where they are: tabulated levels already lie
    together by contest and province. They are sorted by area within files so
    readers can skip row groups.
    Row counts and grand totals per level are observed while the rows are
    written (no second pass) and saved under ``_level_stats``. They are taken
    after the shuffle, where a task that runs again is counted once.
    """
    spark = levels.sparkSession
    obs = Observation("level_stats")
    folders = ["level", "contest_code"] if by_contest else ["level"]
    (levels.select(*LEVEL_COLUMNS)
     .observe(obs, *_stats_metrics())
     .sortWithinPartitions("level", "contest_code", *GEO)
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*folders).parquet(base))
    got = obs.get
    rows = [(lvl, int(got[f"{lvl}|row_count"]), int(got[f"{lvl}|total_votes"]),
             int(got[f"{lvl}|total_over_votes"]), int(got[f"{lvl}|total_under_votes"]))
            for lvl in LEVELS]
    (spark.createDataFrame(rows, STATS_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{base}/{STATS_DIR}"))


STATS_SCHEMA = ("level string, row_count bigint, total_votes bigint, "
                "total_over_votes bigint, total_under_votes bigint")


def read_level_stats(spark: SparkSession, base: str) -> DataFrame | None:
    """Stats recorded when the levels under ``base`` were written, if any."""
    try:
        return spark.read.schema(STATS_SCHEMA).parquet(f"{base}/{STATS_DIR}")
    except AnalysisException:
        return None


def read_level(spark: SparkSession, base: str, level: str) -> DataFrame:
    """Scan one level, with only its own area columns and the padded contest code."""
    check_level(level)
    path = f"{base}/level={level}"
    try:
        with _listing_sized_to_cluster(spark):
            df = spark.read.schema(LEVEL_TABLE).option("basePath", path).parquet(path)
    except AnalysisException:
        # An empty tabulation writes no folder for the level.
        df = spark.createDataFrame([], LEVEL_TABLE)
    return df.select("contest_code", *LEVEL_GEO[level], "candidate_name", "party_code",
                     "total_votes", "total_over_votes", "total_under_votes")


def read_levels(spark: SparkSession, base: str) -> DataFrame:
    """All six levels as one frame with a ``level`` column."""
    schema = T.StructType(LEVEL_TABLE.fields + [T.StructField("level", T.StringType())])
    try:
        with _listing_sized_to_cluster(spark):
            return spark.read.schema(schema).parquet(base).select(*LEVEL_COLUMNS)
    except AnalysisException:
        return empty_levels(spark)


def write_precinct_tally(tally: DataFrame, path: str, by_contest: bool = True) -> list[str]:
    """Write the precinct tally, partitioned by contest if ``by_contest``; return the sorted file list.

    An empty tally writes no data files by contest.
    """
    if by_contest:
        place = ["contest_code", "precinct_code"]
        packs = pack(tally, place).hint("rebalance", "contest_code")
        (unpack(packs, [c for c in tally.columns if c not in place])
         .write.mode("overwrite").partitionBy("contest_code").parquet(path))
    else:
        tally.write.mode("overwrite").parquet(path)
    return sorted(read_precinct_tally(tally.sparkSession, path).inputFiles())


def read_precinct_tally(spark: SparkSession, path: str) -> DataFrame:
    try:
        with _listing_sized_to_cluster(spark):
            df = spark.read.schema(PRECINCT_TALLY).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], PRECINCT_TALLY)
    return (df
            .select("precinct_code", "contest_code", "candidate_name", "party_code",
                    "total_votes", "total_over_votes", "total_under_votes"))


def empty_levels(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField("level", T.StringType())] + LEVEL_TABLE.fields)
    return spark.createDataFrame([], schema).select(*LEVEL_COLUMNS)


def level_frame(levels: DataFrame, level: str) -> DataFrame:
    """One level of an in-memory six-level frame, shaped like ``read_level``."""
    check_level(level)
    return (levels.where(F.col("level") == level)
            .select("contest_code", *LEVEL_GEO[level], "candidate_name", "party_code",
                    "total_votes", "total_over_votes", "total_under_votes"))
