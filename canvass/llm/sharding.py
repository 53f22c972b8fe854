"""Cut a corpus into contiguous shards whose largest one is as small as possible.

Equal texts form one atomic group. Groups stand in the order of their text's
SHA-256, and a shard is a run of neighbouring groups. A binary search finds the
smallest capacity for which filling shard after shard greedily needs no more
than the shards allowed, and the cuts are those of that filling. A group larger
than a fair share would leave other shards empty, so it first gets a shard of
its own and the rest is cut for the shards that remain.

The driver never holds the groups. It sees a digest prefix tree whose nodes
carry sums: a node is opened, by one aggregation for all nodes needed at a
time, only when a cut falls inside it and the answer depends on where.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.work_tables import WorkTables

ROW_BYTES = 16
# Hex digits of the tree's first level (65,536 nodes) and of each further one.
FIRST_DIGITS = 4
MORE_DIGITS = 2
ROWS_PER_SLOT_BLOCK = 1024


class _Node(NamedTuple):
    """Groups whose digest starts with ``prefix``."""

    prefix: str
    size: int
    groups: int


class _Tree:
    """Running totals over the ordered groups, refined where asked."""

    def __init__(self, groups: DataFrame):
        self.groups = groups
        self._set(self._sums(groups, FIRST_DIGITS))

    @staticmethod
    def _sums(groups: DataFrame, digits: int) -> list[_Node]:
        rows = (groups.groupBy(F.substring("digest", 1, digits).alias("prefix"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("groups")).collect())
        return [_Node(*r) for r in rows]

    def _set(self, nodes: list[_Node]) -> None:
        self.nodes = sorted(nodes)
        self.total = np.concatenate(([0], np.cumsum([n.size for n in self.nodes], dtype=np.int64)))

    def open(self, wanted: set[int]) -> None:
        """Replace nodes by their children, all nodes of one depth in one job."""
        gone = [self.nodes[i] for i in wanted]
        made: list[_Node] = []
        for digits in {len(n.prefix) for n in gone}:
            prefixes = [n.prefix for n in gone if len(n.prefix) == digits]
            inside = self.groups.where(F.substring("digest", 1, digits).isin(prefixes))
            made += self._sums(inside, digits + MORE_DIGITS)
        self._set([n for i, n in enumerate(self.nodes) if i not in wanted] + made)

    def fill(self, capacity: int, shards: int) -> tuple[list[tuple[int, int]], set[int]]:
        """Fill greedily: after each shard, the least and the most that may be placed by then,
        and the nodes to open to know it better."""
        least = most = 0
        ends, unclear = [], set()
        for _ in range(shards):
            low, high = least + capacity, most + capacity
            i = int(np.searchsorted(self.total, low, "right")) - 1
            j = int(np.searchsorted(self.total, high, "right")) - 1
            least = max(least, int(self.total[i]))
            inside = j < len(self.nodes) and self.nodes[j].groups > 1
            most = high if inside else int(self.total[j])
            unclear.update(k for k in range(i, min(j + 1, len(self.nodes))) if self.nodes[k].groups > 1)
            ends.append((least, most))
        return ends, unclear


def smallest_capacity_cuts(groups: DataFrame, shards: int) -> list[str]:
    """First digest prefix of each shard after the first, for groups (digest, size)."""
    tree = _Tree(groups)
    everything = int(tree.total[-1])
    if not everything or shards < 2:
        return []
    low, high = -(-everything // shards), everything
    while low < high:
        middle = (low + high) // 2
        if low == -(-everything // shards):
            # The first trials go near the fair share, where the answer nearly always is.
            middle = min(middle, low + max(1, (high - low) // 1024))
        ends, unclear = tree.fill(middle, shards)
        if ends[-1][0] >= everything:
            high = middle
        elif ends[-1][1] < everything:
            low = middle + 1
        else:
            tree.open(unclear)
    while True:
        ends, unclear = tree.fill(low, shards)
        if all(a == b for a, b in ends):
            at = np.searchsorted(tree.total, [a for a, _ in ends if a < everything])
            return [tree.nodes[i].prefix for i in at]
        tree.open(unclear)


def assign_shards(documents: DataFrame, shards: int, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Place every row into one of ``shards`` shards of nearly equal bytes.

    Returns ``id``, ``size`` (UTF-8 bytes of the text plus 16), ``text_crc32``,
    ``shard`` and ``slot``, which counts a shard's rows from 0 without gaps.
    Rows with equal texts share a shard; null texts count as one text of no
    bytes. With fewer groups than shards some shards stay empty. Null ids and
    repeated rows are placed like any other row; other columns are ignored.
    """
    tables = WorkTables(documents.sparkSession)
    text = F.col(text_column)
    rows = tables.write(documents.select(
        F.col(id_column).alias("id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.sha2(text.cast("binary"), 256), F.lit("")).alias("digest")))
    groups = tables.write(rows.groupBy("digest").agg(F.sum("size").alias("size")))

    own: list[str] = []
    left = groups.agg(F.sum("size")).first()[0] or 0
    for digest, size in groups.orderBy(F.desc("size"), "digest").limit(shards - 1).collect():
        if size * (shards - len(own)) <= left:
            break
        own.append(digest)
        left -= size
    cuts = smallest_capacity_cuts(groups.where(~F.col("digest").isin(own)), shards - len(own))
    tables.drop(groups)

    shard = F.lit(len(own))
    if cuts:
        shard = shard + F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("digest")))
    for i, digest in enumerate(own):
        shard = F.when(F.col("digest") == digest, i).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int"))

    # Rows are numbered in blocks of a bounded size, which start where earlier blocks end.
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    blocks = F.element_at(F.array(*(F.lit(1 + counts.get(s, 0) // ROWS_PER_SLOT_BLOCK) for s in range(shards))),
                          F.col("shard") + 1)
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id", "digest"), blocks))
    starts = placed.groupBy("shard", "block").count()
    starts = starts.selectExpr("shard", "block", "sum(count) OVER (PARTITION BY shard ORDER BY block) - count AS start")
    numbered = placed.selectExpr(
        "*", "row_number() OVER (PARTITION BY shard, block ORDER BY id, digest) - 1 AS place")
    return (numbered.join(starts, ["shard", "block"])
            .select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
