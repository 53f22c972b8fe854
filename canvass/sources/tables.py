"""Read the input tables with fixed schemas.

Parquet tables bind columns by name. The results-feed CSV is read as text
columns by header name and then cast, so a file whose columns come in another
order (or in upper case) still lands in the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canvass.schemas import GEO, KEY, TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table from ``{base}/{name}.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   required: list[str]) -> DataFrame:
    """Read a quoted, headered CSV and cast it to ``schema`` by column name.

    Every field is read as text first; names match the header ignoring case. A
    missing column is an error if ``required`` and NULL otherwise.
    A header-only file gives zero rows. A count that is not a number fails the
    job (ANSI cast), as a malformed feed should.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("enforceSchema", False).option("inferSchema", False).csv(path))
    by_lower = {c.lower(): c for c in raw.columns}
    missing = [c for c in required if c not in by_lower]
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        c = F.col(f"`{src}`") if src is not None else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """The results feed from CSV, in the same shape as ``vote_returns``."""
    return read_csv_table(spark, path, TABLES["vote_returns"], ["precinct_code", *KEY, "votes_amount"])


def read_precincts_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_table(spark, path, TABLES["precincts"], ["acm_id", *GEO, "clustered_prec"])
