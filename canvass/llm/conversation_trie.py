"""A prefix trie over conversations: which openings are shared, and by how many.

Conversations are sorted as sequences of turns. How many turns two neighbours
share says where they part, so the edges between neighbours, taken from the
deepest to the shallowest, join conversations into larger and larger groups
(union-find); every joining point is a branching node of the trie.

The sorted conversations are split into ranges, and each range builds its own
forest. Only nodes on the way to a range's first or last conversation can
continue in a neighbouring range. Those partial nodes carry a key, and one
aggregation merges them; counts are kept such that parts simply add up.

Texts never take part: a turn is a 64-bit hash of role and text plus the
length of the text, so a conversation takes 12 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm.work_tables import WorkTables

NODES = ("node_key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")
PATHS = "keys array<bigint>, sizes array<bigint>, n_convs bigint, conv_id bigint, ends_sha256 string"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each a struct of ``key`` and ``size``.

    Turns are ordered by ``turn``, null first; rows with the same number follow
    the order of their hashes. A null role or text counts as empty, and rows
    without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("key"), F.length(text).cast("long").alias("size"))
    ordered = (conversations.where("conv_id IS NOT NULL").groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["size"])).alias("turns"))


def _distinct_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring rows with equal keys, hashing the ids as they pass by."""
    schema = pa.schema([("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n_convs", pa.int64()),
                        ("conv_id", pa.int64()), ("ends_sha256", pa.string())])
    path, sizes, n, first, digest = None, None, 0, None, None
    for batch in batches:
        closed = []
        for conv, keys, lengths in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "keys", "sizes"))):
            if keys != path:
                if path is not None:
                    closed.append((path, sizes, n, first, digest.hexdigest()))
                path, sizes, n, first, digest = keys, lengths, 0, conv, hashlib.sha256()
            digest.update(b",%d" % conv if n else b"%d" % conv)
            n += 1
        if closed:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*closed), schema)], schema=schema)
    if path is not None:
        last = (path, sizes, n, first, digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(last, schema)], schema=schema)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading turns two sequences share."""
    n = min(len(a), len(b))
    parted = np.flatnonzero(a[:n] != b[:n])
    return int(parted[0]) if len(parted) else n


class _Group:
    """Neighbouring conversations joined so far, and the node that they have in common."""

    __slots__ = ("row", "depth", "n", "first", "leaves", "saved", "children", "ends", "below")

    def __init__(self, row: int, depth: int, n: int, first: int, leaf: bool, ends: str):
        self.row, self.depth, self.n, self.first, self.ends = row, depth, n, first, ends
        self.leaves, self.saved, self.children = int(leaf), 0, 0
        self.below: list[int] = []

    def join(self, other: _Group) -> None:
        """Take in another group that has risen to the same node."""
        self.n += other.n
        self.first = min(self.first, other.first)
        self.leaves += other.leaves
        self.saved += other.saved
        self.children += other.children
        self.ends = self.ends or other.ends
        if len(self.below) < len(other.below):
            self.below, other.below = other.below, self.below
        self.below += other.below


class _Forest:
    """The trie of one range of sorted, different sequences."""

    def __init__(self, before: np.ndarray | None, after: np.ndarray | None, rows: list[tuple]):
        self.paths, self.rows = [np.asarray(r[0], np.int64) for r in rows], rows
        edges = [_common(a, b) for a, b in zip(self.paths, self.paths[1:])]
        self.edges = edges
        left = -1 if before is None else _common(before, self.paths[0])
        right = -1 if after is None else _common(self.paths[-1], after)
        # Down to which depth a row's nodes continue in the range before or after.
        self.left = np.minimum.accumulate([min(left, len(self.paths[0])), *edges])
        self.right = np.minimum.accumulate([min(right, len(self.paths[-1])), *edges[::-1]])[::-1]
        self.reach = [*edges, right]
        self.nodes: list[list] = []

    def _key(self, row: int, depth: int) -> bytes | None:
        """The name of a node that other ranges have too, else None."""
        if depth < 0 or depth > max(self.left[row], self.right[row]):
            return None
        return hashlib.blake2b(self.paths[row][:depth].tobytes(), digest_size=16).digest()

    def _rise(self, group: _Group, depth: int) -> None:
        """Write the group's nodes below ``depth``, deepest first."""
        row, sizes = group.row, self.rows[group.row][1]
        while group.depth > depth:
            at = group.depth
            begun = self.left[row] >= at
            if at:
                group.saved += (group.n - (not begun)) * sizes[at - 1]
            for child in group.below:
                self.nodes[child][4] = group.first
            group.below = [len(self.nodes)]
            self.nodes.append([self._key(row, at), self._key(row, at - 1), group.first, at, None, group.n,
                               group.children, group.leaves, group.saved, group.ends])
            group.depth, group.children, group.ends = at - 1, int(not begun), None

    def build(self) -> list[list]:
        """All nodes of the range; partial ones have a key."""
        groups = [_Group(i, len(path), row[2], row[3], self.reach[i] < len(path), row[4])
                  for i, (path, row) in enumerate(zip(self.paths, self.rows))]
        parent = list(range(len(groups)))

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in sorted(range(len(self.edges)), key=self.edges.__getitem__, reverse=True):
            a, b = root(i), root(i + 1)
            self._rise(groups[a], self.edges[i])
            self._rise(groups[b], self.edges[i])
            groups[a].join(groups[b])
            parent[b] = a
        self._rise(groups[root(0)], -1)
        for node in self.nodes:
            if node[1] is not None:
                node[4] = None
        return self.nodes


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build the forest of every range; a range's rows come together, its neighbours' edge rows first and last."""
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 7, pa.string()]
    names = [field.split()[0] for field in NODES.split(", ")]

    def closed(before, after, rows):
        nodes = _Forest(before, after, rows).build()
        for at in range(0, len(nodes), 1 << 16):
            columns = zip(*nodes[at:at + (1 << 16)])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    part, before, rows = None, None, []
    for batch in batches:
        columns = [batch.column(c).to_pylist()
                   for c in ("part", "side", "keys", "sizes", "n_convs", "conv_id", "ends_sha256")]
        for at, side, *row in zip(*columns):
            if at != part:
                if rows:
                    yield from closed(before, None, rows)
                part, before, rows = at, None, []
            if side < 0:
                before = np.asarray(row[0], np.int64)
            elif side == 0:
                rows.append(row)
            elif rows:
                yield from closed(before, np.asarray(row[0], np.int64), rows)
                rows = []
    if rows:
        yield from closed(before, None, rows)


def build_trie(sequences: DataFrame) -> DataFrame:
    """Every node of the prefix trie of ``sequences`` (``conv_id, turns`` as ``turn_sequences`` gives them).

    A node is a sequence of first turns; its members are the conversations that
    start with it. The root is the empty sequence, so a conversation without
    turns (or with null) belongs to it alone. One row per node: ``conv_id``, the smallest
    member, whose first ``depth`` turns spell the node; ``parent_conv_id``;
    ``n_convs`` members; ``n_children``; ``n_leaves`` below or at it;
    ``saved_tokens``, the characters that need not be stored or computed again
    in its subtree, as each node's last text is shared by its members;
    ``ends_sha256``, the SHA-256 of the comma-joined, ascending ids of the
    conversations that end there. No conversations give no rows. A repeated
    ``conv_id`` counts as often as it occurs.
    """
    tables = WorkTables(sequences.sparkSession)
    turns = F.coalesce("turns", F.array().cast("array<struct<key:bigint,size:bigint>>"))
    paths = (sequences.select("conv_id", turns["key"].alias("keys"), turns["size"].alias("sizes"))
             .repartition("keys").sortWithinPartitions("keys", "conv_id").mapInArrow(_distinct_paths, PATHS))
    ranges = tables.write(paths.repartitionByRange("keys").sortWithinPartitions("keys")
                          .withColumn("part", F.spark_partition_id()))

    # One row per range: where it begins and ends, for the ranges beside it.
    ends = ranges.groupBy("part").agg(F.min("keys").alias("first"), F.max("keys").alias("last"))
    order = Window.orderBy("part")
    ends = ends.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    beside = ends.select("part", F.explode(F.array(F.struct(F.lit(-1).alias("side"), F.col("before").alias("keys")),
                                                   F.struct(F.lit(1).alias("side"), F.col("after").alias("keys")))))
    rows = ranges.withColumn("side", F.lit(0)).unionByName(
        beside.select("part", "col.*").where("keys IS NOT NULL"), allowMissingColumns=True)
    nodes = tables.write(rows.repartition("part").sortWithinPartitions("part", "side", "keys")
                         .mapInArrow(_build_forests, NODES))
    tables.drop(ranges)

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = (nodes.where("node_key IS NOT NULL").groupBy("node_key", "depth")
              .agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                   *(F.sum(c).alias(c) for c in counts), F.max("ends_sha256").alias("ends_sha256")))
    parents = merged.select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    inside = nodes.where("node_key IS NULL")
    below = (inside.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged)
             .join(parents, "parent_key", "left"))
    found = inside.where("parent_key IS NULL").select(columns).unionByName(below.select(columns))
    return found.withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())))
