"""Reference tables: loading, constraint checks, contest names, ballot order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.functions.codes import category_of, display_order_of, pad_code
from canvass.functions.text import trim_ws
from canvass.schemas import TABLES

DIMENSIONS = ["parties", "contests", "precincts", "candidates"]

# Primary key of each dimension table.
PRIMARY_KEYS = {
    "parties": ["parties_code"],
    "contests": ["contest_code"],
    "precincts": ["acm_id"],
    "candidates": ["contest_code", "candidate_code"],
}

# Columns that must not be NULL besides the key columns.
REQUIRED = {
    "parties": ["parties_name"],
    "contests": ["contest_name"],
    "precincts": [],
    "candidates": ["candidate_name"],
}


def null_blank_party(candidates: DataFrame) -> DataFrame:
    """Candidates with an empty or white-space-only party code read as NULL."""
    return candidates.withColumn(
        "parties_code",
        F.when(trim_ws("parties_code") != "", F.col("parties_code")))


def key_of(table: str) -> F.Column:
    cols = PRIMARY_KEYS[table]
    if len(cols) == 1:
        return F.col(cols[0])
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def load_dimensions(spark: SparkSession, sources: dict[str, DataFrame], store: str,
                    fresh: bool = False) -> DataFrame:
    """Store the four reference tables under ``store`` and report their row counts.

    Rows and columns are copied unchanged, except blank candidate party codes,
    which become NULL. When the stored parties table already has rows and
    ``fresh`` is false, nothing is written and the stored counts are reported.
    """
    stored = read_stored_dimensions(spark, store)
    already = stored["parties"].limit(1).count() > 0
    if fresh or not already:
        for name in DIMENSIONS:
            df = sources[name]
            if name == "candidates":
                df = null_blank_party(df)
            df.write.mode("overwrite").parquet(f"{store}/{name}")
        stored = read_stored_dimensions(spark, store)
    counts = None
    for i, name in enumerate(DIMENSIONS):
        c = stored[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(i).alias("_order"))
        counts = c if counts is None else counts.unionByName(c)
    return counts.orderBy("_order").drop("_order")


def read_stored_dimensions(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    from pyspark.errors import AnalysisException
    out = {}
    for name in DIMENSIONS:
        try:
            out[name] = spark.read.schema(TABLES[name]).parquet(f"{store}/{name}")
        except AnalysisException:
            out[name] = spark.createDataFrame([], TABLES[name])
    return out


def dimension_violations(parties: DataFrame, contests: DataFrame, precincts: DataFrame,
                         candidates: DataFrame) -> DataFrame:
    """Rows the database constraints would reject, one row per table, rule and key.

    Rules: duplicate_key, missing_value (NULL key or required column),
    unknown_contest and unknown_party (candidates' references), and
    shared_clustered_prec (a padded cluster code on several machines).
    ``rows`` counts the source rows involved.
    """
    candidates = null_blank_party(candidates)
    tables = {"parties": parties, "contests": contests, "precincts": precincts,
              "candidates": candidates}
    parts = []
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        parts.append(
            df.where(F.greatest(*[F.col(c).isNotNull() for c in keys]) if len(keys) > 1
                     else F.col(keys[0]).isNotNull())
            .groupBy(key_of(name).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("rule"),
                    "key_value", "rows"))
        missing = None
        for c in keys + REQUIRED[name]:
            cond = F.col(c).isNull()
            missing = cond if missing is None else (missing | cond)
        parts.append(
            df.where(missing).groupBy(key_of(name).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit("missing_value").alias("rule"),
                    "key_value", "rows"))
    contest_keys = contests.select(F.col("contest_code").alias("_c")).distinct()
    parts.append(
        candidates.join(contest_keys, candidates["contest_code"].eqNullSafe(contest_keys["_c"]),
                        "left_anti")
        .groupBy(key_of("candidates").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("candidates").alias("table_name"), F.lit("unknown_contest").alias("rule"),
                "key_value", "rows"))
    party_keys = parties.select(F.col("parties_code").alias("_p")).distinct()
    parts.append(
        candidates.where(F.col("parties_code").isNotNull())
        .join(party_keys, candidates["parties_code"] == party_keys["_p"], "left_anti")
        .groupBy(key_of("candidates").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("candidates").alias("table_name"), F.lit("unknown_party").alias("rule"),
                "key_value", "rows"))
    parts.append(
        precincts.where(F.col("clustered_prec").isNotNull())
        .groupBy(pad_code("clustered_prec").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        .select(F.lit("precincts").alias("table_name"),
                F.lit("shared_clustered_prec").alias("rule"), "key_value", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rule", "key_value", F.col("rows").cast("bigint"))


def contest_names(contests: DataFrame) -> DataFrame:
    """Code-to-name lookup: both trimmed, blanks dropped, the last line wins."""
    trimmed = contests.select(trim_ws("contest_code").alias("contest_code"),
                              trim_ws("contest_name").alias("contest_name"), "line_no")
    return (trimmed.where((F.col("contest_code") != "") & (F.col("contest_name") != ""))
            .groupBy("contest_code")
            .agg(F.max_by("contest_name", "line_no").alias("contest_name")))


def write_contest_names(names: DataFrame, path: str) -> None:
    """Save the lookup as one JSON object from code to name.

    An election has some thousand contests, whatever its number of machines.
    """
    entries = F.sort_array(F.collect_list(F.struct("contest_code", "contest_name")))
    (names.agg(F.to_json(F.map_from_entries(entries)).alias("value")).coalesce(1)
     .write.mode("overwrite").text(path))


def read_contest_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved lookup back as ``(contest_code, contest_name)`` rows."""
    return (spark.read.text(path)
            .select(F.explode(F.from_json("value", "map<string,string>")))
            .select(F.col("key").alias("contest_code"), F.col("value").alias("contest_name")))


def categorize_contests(contests: DataFrame) -> DataFrame:
    """Category and display order of each distinct contest code, as given."""
    return (contests.select("contest_code").where(F.col("contest_code").isNotNull()).distinct()
            .select("contest_code", category_of("contest_code").alias("category"),
                    display_order_of("contest_code").alias("display_order")))


def ballot_positions(candidates: DataFrame) -> DataFrame:
    """Number each contest's candidates from 1 by candidate code compared as text.

    Exact repeated rows count once. The window holds one contest's candidates,
    which the ballot bounds.
    """
    distinct = candidates.select("contest_code", "candidate_code", "candidate_name").distinct()
    w = Window.partitionBy("contest_code").orderBy("candidate_code", "candidate_name")
    return distinct.withColumn("position", F.row_number().over(w).cast("int"))
