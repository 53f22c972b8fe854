"""Reference-table jobs: load, check, contest names, categories, ballot order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import dimensions as dm
from canvass.session import store_root
from canvass.sources import store
from canvass.sources.tables import read_table


def load_dimensions(spark: SparkSession, tables_dir: str, fresh: bool = False) -> DataFrame:
    """Store the four reference tables and report their row counts (skip if loaded)."""
    sources = {name: read_table(spark, tables_dir, name) for name in dm.DIMENSIONS}
    return dm.load_dimensions(spark, sources, f"{store_root(spark, tables_dir)}/dimensions",
                              fresh)


def dimension_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = {name: read_table(spark, tables_dir, name) for name in dm.DIMENSIONS}
    return dm.dimension_violations(t["parties"], t["contests"], t["precincts"], t["candidates"])


def contest_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the code-to-name lookup, save it as JSON and return it as read back."""
    root = store_root(spark, tables_dir)
    path = store.new_version(root, "contest_names")
    dm.write_contest_names(dm.contest_names(read_table(spark, tables_dir, "contests")), path)
    store.publish(spark, root, "contest_names", path)
    return dm.read_contest_names(spark, path)


def categorize_contests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.categorize_contests(read_table(spark, tables_dir, "contests"))


def ballot_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dm.ballot_positions(read_table(spark, tables_dir, "candidates"))
