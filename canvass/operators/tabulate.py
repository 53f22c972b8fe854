"""Tabulation: precinct tallies and totals at six geographic levels.

The feed is joined once to the precinct directory, in packs of one precinct and
contest, and summed at the finest (polling-place) grain. The coarser levels are
made from those sums. Packs go to tasks by contest and province, which keeps
the two nationwide contests, present in every precinct, from piling onto one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.functions.codes import pad_code
from canvass.functions.packs import pack, unpack
from canvass.functions.times import parse_reception_time
from canvass.schemas import FEED_COLUMNS, GEO, KEY, LEVEL_GEO, LEVELS, SUMS

# grouping_id() of each level when the grouping columns are KEY then GEO:
# the bits of the area columns a level lacks are set.
LEVEL_GROUPING_ID = {lvl: (1 << (len(GEO) - i)) - 1 for i, lvl in enumerate(LEVELS)}

MEASURES = ["votes_amount", "over_votes", "under_votes"]
# What the feed's packs hold as lists: all but the precinct and the contest.
PACKED = ["candidate_name", "party_code", *MEASURES]


def normalize_returns(raw: DataFrame) -> DataFrame:
    """Pad precinct and contest codes and parse the reception time.

    One row per input row; text is neither trimmed nor re-cased.
    """
    return raw.select(
        pad_code("precinct_code").alias("precinct_code"),
        pad_code("contest_code").alias("contest_code"),
        "candidate_name", "party_code", "votes_amount", "totalization_order",
        "number_voters", "under_votes", "over_votes",
        parse_reception_time("reception_date").alias("reception_time"),
        "upload_file", "batch_id",
    )


def tally_precincts(results: DataFrame) -> DataFrame:
    """Sum votes, overvotes and undervotes per precinct, contest, candidate, party.

    The precinct code is kept as given; the contest code is padded. Repeated
    rows add up, and a group of only NULLs sums to NULL. Rows of one precinct
    and contest are brought together in packs.
    """
    place = ["contest_code", "precinct_code"]
    parts = int(results.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packs = pack(results.select("precinct_code", pad_code("contest_code").alias("contest_code"), *PACKED), place)
    return (unpack(packs.repartition(parts, *place), PACKED)
            .groupBy("precinct_code", "contest_code", "candidate_name", "party_code")
            .agg(F.sum("votes_amount").alias("total_votes"),
                 F.sum("over_votes").alias("total_over_votes"),
                 F.sum("under_votes").alias("total_under_votes")))


def tally_summary(results: DataFrame) -> DataFrame:
    """Distinct precincts (as given), distinct padded contests and total votes.

    Always one row; an empty feed gives zeros.
    """
    return results.agg(
        F.count_distinct("precinct_code").alias("precincts"),
        F.count_distinct(pad_code("contest_code")).alias("contests"),
        F.coalesce(F.sum("votes_amount"), F.lit(0)).cast("bigint").alias("total_votes"),
    )


def directory_by_cluster(precincts: DataFrame) -> DataFrame:
    """Precinct directory keyed by padded ``clustered_prec``, with the five area names."""
    return precincts.select(pad_code("clustered_prec").alias("_cluster"), *GEO)


def pack_feed(results: DataFrame, *keys: str) -> DataFrame:
    """The feed packed by precinct and contest (codes padded), and by ``keys``."""
    return pack(results.select(
        pad_code("precinct_code").alias("precinct_code"),
        pad_code("contest_code").alias("contest_code"), *keys, *PACKED), ["contest_code", "precinct_code", *keys])


def place_packs(packs: DataFrame, precincts: DataFrame) -> DataFrame:
    """Packs of ``pack_feed`` with the five area names."""
    directory = directory_by_cluster(precincts)
    return (packs.join(directory, packs["precinct_code"] == directory["_cluster"], "left")
            .drop("_cluster"))


def attach_geography(results: DataFrame, precincts: DataFrame) -> DataFrame:
    """Left-join feed rows to the directory on padded codes.

    A feed row appears once per directory row sharing its padded
    ``clustered_prec`` (a repeated cluster code multiplies it) and once with
    NULL areas when nothing matches. Rows are joined in packs.
    """
    return unpack(place_packs(pack_feed(results), precincts), PACKED).select(
        "precinct_code", "contest_code", *PACKED, *GEO)


def _sums(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in measures))


def _area_levels(rows: DataFrame, levels: list[str], apart: int, measures: list[str]) -> DataFrame:
    """Sums of ``rows`` for each of ``levels``, which share the first ``apart`` area columns.

    Those columns stay as they are, so rows that lie together by contest and
    by these areas are summed where they are.
    """
    finer = GEO[apart:]
    names = [F.struct(F.lit(level).alias("level"), *(
        (F.col(g) if g in LEVEL_GEO[level] else F.lit(None).cast("string")).alias(f"_{g}") for g in finer))
        for level in levels]
    expanded = rows.select(*KEY, *GEO[:apart], *measures, F.inline(F.array(*names)))
    return _sums(expanded, [*KEY, *GEO[:apart], "level", *(f"_{g}" for g in finer)], measures).withColumnsRenamed(
        {f"_{g}": g for g in finer})


def sum_levels(placed: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures`` over the feed rows in ``placed`` packs, at all six levels.

    The packs are brought together by contest and province. There the rows are
    summed at the polling-place grain, and those sums (NULL only when every
    input is NULL) make the levels from province down without another shuffle.
    Region and national totals come from those of the provinces. So a contest's
    rows of one province also lie in one task when they are written.
    """
    names = list(measures)
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packs = placed.repartition(parts, "contest_code", *GEO[:2])
    rows = unpack(packs, PACKED).select(*KEY, *GEO, *(value.alias(name) for name, value in measures.items()))
    fine = _area_levels(_sums(rows, [*KEY, *GEO], names), LEVELS[2:], 2, names)
    provinces = fine.where(F.col("level") == "province").drop("level").repartition("contest_code")
    coarse = _area_levels(provinces, LEVELS[:2], 0, names)
    return fine.unionByName(coarse).select("level", "contest_code", *GEO, *KEY[1:], *names)


def tabulate_all_levels(results: DataFrame, precincts: DataFrame) -> DataFrame:
    """Six-level totals of the feed joined to the directory."""
    return sum_levels(place_packs(pack_feed(results), precincts), dict(zip(SUMS, map(F.col, MEASURES))))


def level_stats(levels: DataFrame) -> DataFrame:
    """Row count and grand totals per level; all six levels, zeros when empty."""
    spark = levels.sparkSession
    names = spark.createDataFrame([(lvl, i) for i, lvl in enumerate(LEVELS)],
                                  "level string, _order int")
    stats = levels.groupBy("level").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("total_votes").alias("total_votes"),
        F.sum("total_over_votes").alias("total_over_votes"),
        F.sum("total_under_votes").alias("total_under_votes"))
    out = F.broadcast(names).join(stats, "level", "left")
    return out.select(
        "level",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["row_count", "total_votes", "total_over_votes", "total_under_votes"]],
        "_order").orderBy("_order").drop("_order")


def level_stats_order(stats: DataFrame) -> DataFrame:
    """Recorded per-level stats in level order, national first."""
    order = F.array_position(F.array(*[F.lit(lv) for lv in LEVELS]), F.col("level"))
    return stats.orderBy(order).select("level", "row_count", "total_votes",
                                       "total_over_votes", "total_under_votes")


def sample_rows(df: DataFrame, n: int, seed: int, id_cols: list[str],
                buckets: int = 1 << 16) -> DataFrame:
    """Exactly ``min(n, N)`` rows of ``df``, the same for the same n, seed and input.

    Each row gets a seeded 64-bit hash of ``id_cols`` (which must identify
    rows, e.g. file path and row index, so repeated rows are separate draws).
    The sample is the n rows with the smallest hashes. Rather than sorting
    everything into one task, rows are counted per hash bucket (a bounded
    table of at most ``buckets`` rows), every bucket below the cut is taken
    whole, and only the cut bucket is ordered to take its remainder.
    """
    if n <= 0:
        return df.limit(0)
    shift = 64 - max(1, (buckets - 1).bit_length())
    keyed = (df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols]))
             .withColumn("_b", F.shiftright(F.col("_h"), shift)))
    counts = sorted((r["_b"], r["count"]) for r in keyed.groupBy("_b").count().collect())
    taken, cut, need = 0, None, 0
    for b, c in counts:
        if taken + c >= n:
            cut, need = b, n - taken
            break
        taken += c
    if cut is None:
        return df
    below = keyed.where(F.col("_b") < cut)
    edge = keyed.where(F.col("_b") == cut).orderBy("_h", *id_cols).limit(need)
    return below.unionByName(edge).drop("_h", "_b")


FEED_ID_COLUMNS = ["_file", "_row"]


def with_row_identity(feed: DataFrame) -> DataFrame:
    """Add the source file and row index of each feed row (file sources only)."""
    return feed.select(*FEED_COLUMNS,
                       F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_row"))
