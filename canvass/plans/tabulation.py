"""Tabulation jobs: normalize, tally, six levels, stats and the sampled preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canvass.operators import tabulate as tb
from canvass.session import store_root
from canvass.sources import levels as lv
from canvass.sources import store
from canvass.sources.served import served_level
from canvass.sources.tables import read_precincts_csv, read_results_csv, read_table, table_path

# The stored totals that results can be read from: tabulated from the feed,
# rebuilt from the raw archive, or kept up by the upload stream.
STORED_TOTALS = ("levels", "served_levels", "live_levels")


def normalize_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed with padded codes and a parsed reception time."""
    return tb.normalize_returns(read_table(spark, tables_dir, "vote_returns"))


def tabulate_precincts(spark: SparkSession, tables_dir: str, by_contest: bool = True) -> DataFrame:
    """Precinct tally written as Parquet, with a folder for each contest if ``by_contest``, returned as read back."""
    path = store.new_version(store_root(spark, tables_dir), "precinct_tally")
    inputs = store.fingerprint(spark, table_path(tables_dir, "vote_returns"))
    tally = tb.tally_precincts(read_table(spark, tables_dir, "vote_returns"))
    lv.write_precinct_tally(tally, path, by_contest)
    store.publish(spark, store_root(spark, tables_dir), "precinct_tally", path, inputs)
    return lv.read_precinct_tally(spark, path)


def precinct_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published precinct tally, building it first if there is none of the present feed."""
    inputs = store.fingerprint(spark, table_path(tables_dir, "vote_returns"))
    path = store.current(spark, store_root(spark, tables_dir), "precinct_tally", inputs)
    if path is None:
        return tabulate_precincts(spark, tables_dir, by_contest=False)
    return lv.read_precinct_tally(spark, path)


def tally_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.tally_summary(read_table(spark, tables_dir, "vote_returns"))


def attach_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tb.attach_geography(read_table(spark, tables_dir, "vote_returns"),
                               read_table(spark, tables_dir, "precincts"))


def _level_inputs(spark: SparkSession, tables_dir: str) -> str:
    return store.fingerprint(spark, *(table_path(tables_dir, t) for t in ("vote_returns", "precincts")))


def build_levels(spark: SparkSession, tables_dir: str, by_contest: bool = False) -> str:
    """Tabulate all six levels, write them as a new version and publish it.

    See ``write_levels`` for ``by_contest``.
    """
    root = store_root(spark, tables_dir)
    path = store.new_version(root, "levels")
    inputs = _level_inputs(spark, tables_dir)
    levels = tb.tabulate_all_levels(read_table(spark, tables_dir, "vote_returns"),
                                    read_table(spark, tables_dir, "precincts"))
    lv.write_levels(levels, path, by_contest)
    store.publish(spark, root, "levels", path, inputs)
    return path


def levels_path(spark: SparkSession, tables_dir: str, totals: str = "levels") -> str:
    """Folder of six published levels.

    ``levels`` are tabulated anew when the feed or the precincts have changed,
    as one dataset for each level: a folder for each contest, which
    ``tabulate_all_levels`` makes, takes far longer to write than to search.
    ``served_levels`` and ``live_levels`` are read as they were last published.
    """
    if totals not in STORED_TOTALS:
        raise ValueError(f"unknown totals {totals!r}; expected one of {STORED_TOTALS}")
    inputs = _level_inputs(spark, tables_dir) if totals == "levels" else None
    path = store.current(spark, store_root(spark, tables_dir), totals, inputs)
    if path is None and totals != "levels":
        raise ValueError(f"no {totals} have been published for {tables_dir}")
    return path if path is not None else build_levels(spark, tables_dir)


def tabulate_csv(spark: SparkSession, results_csv: str, precincts_csv: str, target: str) -> DataFrame:
    """Tabulate a results feed and a precinct list kept as CSV; write the six levels to ``target``."""
    levels = tb.tabulate_all_levels(read_results_csv(spark, results_csv), read_precincts_csv(spark, precincts_csv))
    lv.write_levels(levels, target)
    return lv.read_levels(spark, target)


def tabulate_all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the six stored levels, with a folder for each contest, and return them as read back."""
    return lv.read_levels(spark, build_levels(spark, tables_dir, by_contest=True))


def level(spark: SparkSession, tables_dir: str, name: str, totals: str = "levels") -> DataFrame:
    """One stored level (only its own area columns) of the chosen totals."""
    if totals == "live_levels":
        levels_path(spark, tables_dir, totals)
        return served_level(spark, store_root(spark, tables_dir), totals, lv.check_level(name))
    return lv.read_level(spark, levels_path(spark, tables_dir, totals), name)


def all_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lv.read_levels(spark, levels_path(spark, tables_dir))


def level_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and grand totals per level, as recorded when the levels were written."""
    path = levels_path(spark, tables_dir)
    recorded = lv.read_level_stats(spark, path)
    if recorded is None:
        return tb.level_stats(lv.read_levels(spark, path))
    return tb.level_stats_order(recorded)


def sampled_tabulation(spark: SparkSession, tables_dir: str, n: int = 100_000,
                       seed: int = 42) -> DataFrame:
    """Six-level totals over one fixed-size sample of feed rows, drawn before the join."""
    feed = tb.with_row_identity(read_table(spark, tables_dir, "vote_returns"))
    sample = tb.sample_rows(feed, n, seed, tb.FEED_ID_COLUMNS)
    return tb.tabulate_all_levels(sample, read_table(spark, tables_dir, "precincts"))
