"""Near-duplicate documents by similarity sketches, confirmed on whole shingle sets.

A document's set holds its distinct runs of five words. Fast similarity
sketching fills 384 bins per set: in each round every element is thrown into
one hashed bin, and a bin keeps the earliest round's smallest hash; from round
384 on, round by round, every element goes to one fixed bin, so that each bin
fills for certain. Two sets agree in a bin with a chance equal to their Jaccard
similarity, concentrated like independent samples. Bands of six bins propose
candidates (a pair at similarity 0.75 is missed with a chance under 1e-5), and
a pair is linked only if its full sets confirm it.

Groups of any size stay cheap. Equal sets are one class. Each bucket is first
compared with its smallest document only, which joins large groups of near
copies. Overlapping buckets then form a family, whose documents are dealt into
blocks; a task compares the sketches of two blocks, and two blocks of one
component never meet. So every candidate across components is judged, and no
group's pairs are ever listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.words import hash_windows, hash_words, mix, row_bounds, slices
from canvass.llm.work_tables import WorkTables

SHINGLE_WORDS = 5
BINS = 384
BAND_BINS = 6
SIMILARITY_PERCENT = 75
# Pairs whose sketches agree in fewer bins are not compared in full. At similarity 0.75 the
# share of equal bins stays above this with a chance of all but 1e-6.
LEAST_EQUAL_BINS = int(0.64 * BINS)
BLOCK_CLASSES = 256

_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
# A bin holds the round in its upper bits and the hash below.
_HASH_BITS = np.uint64(54)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; one for a text of fewer than five words."""
    words = hash_words(texts)
    bounds = row_bounds(words.row, len(texts)).tolist()
    windows = hash_windows(words.hash, SHINGLE_WORDS)
    sets = []
    for at, to in zip(bounds, bounds[1:]):
        if to - at >= SHINGLE_WORDS:
            found = np.sort(windows[at:to - SHINGLE_WORDS + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(hash_windows(words.hash[at:to], to - at) if to > at else windows[:0])
    return sets


def sketch(elements: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes."""
    bins = np.full(BINS, _EMPTY)
    # So many rounds at once usually fill every bin; later rounds never replace earlier ones.
    step = max(1, 3000 // len(elements))
    for first in range(0, BINS, step):
        rounds = np.arange(first, min(first + step, BINS), dtype=np.uint64)
        thrown = mix(elements[None, :] ^ _SEEDS[rounds][:, None])
        value = (thrown >> (np.uint64(64) - _HASH_BITS)) | (rounds << _HASH_BITS)[:, None]
        np.minimum.at(bins, (thrown % np.uint64(BINS)).ravel().astype(np.int64), value.ravel())
        if bins.max() != _EMPTY:
            return bins
    for b in np.flatnonzero(bins == _EMPTY):
        least = mix(elements ^ _SEEDS[BINS + b]).min()
        bins[b] = (least >> (np.uint64(64) - _HASH_BITS)) | np.uint64(BINS) << _HASH_BITS
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of neighbouring bins."""
    bands = bins.reshape(-1, BAND_BINS)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = mix(keys ^ bands[:, k]) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            bins = [sketch(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "id": part.column("id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None
                                     for s in sets], pa.binary()),
                "bands": pa.array([band_keys(b) if b is not None else None for b in bins], pa.list_(pa.int64())),
                # Eight bits of a bin tell different values apart all but once in 256 times.
                "bins": pa.array([b.astype(np.uint8).tobytes() if b is not None else None for b in bins], pa.binary()),
            })


def is_linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two non-empty sorted shingle sets are similar enough, counted exactly."""
    both = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
    return 100 * both >= SIMILARITY_PERCENT * (len(a) + len(b) - both)


def _confirm_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_b"):
            # A leader's text comes in many neighbouring rows: make its set once.
            texts = part.column("text_a").dictionary_encode()
            leaders = shingle_sets(texts.dictionary)
            linked = [is_linked(leaders[a], b)
                      for a, b in zip(texts.indices.to_pylist(), shingle_sets(part.column("text_b")))]
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    Each step points every neighbour of a node at the smallest node around it
    (first the larger neighbours, then the smaller ones) until nothing changes.
    """
    edges = tables.write(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.unionByName(least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
        following = tables.write(small)
        now = following.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        tables.drop(edges)
        edges = following
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now


def _bins(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS)


def _alike_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs with both sketches, those that may be linked."""
    for batch in batches:
        if batch.num_rows:
            equal = (_bins(batch.column("bins_a")) == _bins(batch.column("bins_b"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(equal >= LEAST_EQUAL_BINS))


def _linked_across(table: pa.Table) -> pa.Table:
    """Links between different components of two blocks (or within one).

    Sketches tell which pairs to compare; those are confirmed on the texts at hand.
    """
    table = table.combine_chunks()
    node, component, size, side = (table.column(c).to_numpy() for c in ("node", "component", "size", "side"))
    bins = _bins(table.column("bins"))
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    pairs = []
    for i in left:
        others = right[(component[right] != component[i]) & (node[right] > node[i] if side[i] == 2 else True)]
        others = others[100 * np.minimum(size[others], size[i]) >= SIMILARITY_PERCENT * np.maximum(size[others], size[i])]
        alike = others[(bins[others] == bins[i]).sum(axis=1) >= LEAST_EQUAL_BINS]
        pairs += [(i, j) for j in alike.tolist()]
    used = sorted({i for pair in pairs for i in pair})
    sets = dict(zip(used, shingle_sets(table.column("text").take(pa.array(used, pa.int64())).combine_chunks())))
    links = [(node[i], node[j]) for i, j in pairs if is_linked(sets[i], sets[j])]
    return pa.table({"a": pa.array([min(p) for p in links], pa.int64()), "b": pa.array([max(p) for p in links], pa.int64())})


def _links_by_blocks(classes: DataFrame, texts: DataFrame, families: DataFrame, components: DataFrame,
                     tables: WorkTables) -> DataFrame:
    """Links (a, b) between different components of one family.

    A component that fills blocks has them to itself; the others share blocks.
    """
    members = (families.withColumnRenamed("component", "family").join(components, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    parts = members.groupBy("family", "component").agg(F.count("*").alias("n"))
    small = (parts.where(F.col("n") < BLOCK_CLASSES).groupBy("family").agg(F.sum("n").alias("shared")))
    large = F.col("n") >= BLOCK_CLASSES
    blocks = F.ceil(F.when(large, F.col("n")).otherwise(F.col("shared")) / BLOCK_CLASSES)
    placed = tables.write(
        members.join(parts, ["family", "component"]).join(small, "family", "left")
        .select("family", "node", "component", F.when(large, F.col("component")).otherwise(-1).alias("owner"),
                F.pmod(F.xxhash64("node"), blocks).alias("block")))
    every = placed.select("family", "owner", "block").distinct()
    one, two = F.struct("owner", "block"), F.struct(F.col("owner_b").alias("owner"), F.col("block_b").alias("block"))
    meetings = (every.join(every.toDF("family", "owner_b", "block_b"), "family")
                .where((one <= two) & ((F.col("owner") != F.col("owner_b")) | (F.col("owner") == -1)))
                .select("family", one.alias("one"), two.alias("two")))
    # Side 2 marks a block that meets itself.
    sides = (meetings.select("family", "one", "two", F.explode(F.when(
        F.col("one") == F.col("two"), F.array(F.lit(2))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("side"))
        .withColumn("own", F.when(F.col("side") == 1, F.col("two")).otherwise(F.col("one")))
        .select("family", "side", "own.owner", "own.block", F.xxhash64("family", "one", "two").alias("meeting")))
    return (placed.join(sides, ["family", "owner", "block"]).join(classes.select("node", "size", "bins"), "node")
            .join(texts.toDF("node", "text"), "node")
            .select("meeting", "side", "node", "component", "size", "bins", "text")
            .groupBy("meeting").applyInArrow(_linked_across, "a long, b long"))


def link_components(documents: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Link near-equal texts and name each document's component.

    Returns one row per input row: ``id``, ``n_shingles``, ``component`` (the
    smallest id reachable over links, its own included) and ``kept`` (true for
    that smallest id). Two texts are linked when their sets of five-word runs
    have a Jaccard similarity of at least 0.75; a text of one to four words has
    its whole word sequence as the only member. Null, empty and white-space
    texts have no shingles and are linked with nothing. A row without an id
    cannot stand for a component: it is linked with nothing and kept. Rows that
    repeat an id are taken as copies of one document. Other columns are ignored.
    """
    tables = WorkTables(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    by_id = texts.where("id IS NOT NULL")
    sketches = tables.write(texts.mapInArrow(
        _sketch_batches, "id long, n_shingles long, set_key binary, bands array<long>, bins binary"))
    classes = tables.write(
        sketches.where("id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min("id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"),
             F.first("bins").alias("bins")))

    spread = classes.select("node", F.explode("bands").alias("band"))
    leaders = spread.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    near = tables.write(spread.join(leaders, "band").where("a != node").select("a", F.col("node").alias("b")).distinct())
    bins = [classes.select(F.col("node").alias(c), F.col("bins").alias(f"bins_{c}")) for c in "ab"]
    alike = near.join(bins[1], "b").join(bins[0], "a").mapInArrow(_alike_batches, "a long, b long")
    links = tables.write(
        alike.join(by_id.toDF("b", "text_b"), "b").join(by_id.toDF("a", "text_a"), "a")
        .mapInArrow(_confirm_batches, "a long, b long"))
    components = connected_components(links, tables)
    families = connected_components(near, tables)
    # Each smallest member stands for itself in the tables of components.
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    more = tables.write(_links_by_blocks(classes, by_id, families, components, tables))
    components = connected_components(links.unionByName(more), tables)

    places = classes.select("set_key", "node").join(components, "node", "left")
    places = places.select("set_key", F.coalesce("component", "node").alias("component"))
    return (sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_key")).alias("set_key"))
            .join(places, "set_key", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The documents without near copies: of each component, the one with the smallest id stays.

    Columns and their order stay as they are. See :func:`link_components` for odd rows.
    """
    dropped = (link_components(documents, id_column, text_column).where("NOT kept")
               .select(F.col("id").alias(id_column)).distinct())
    return documents.join(dropped, id_column, "left_anti").select(documents.columns)
