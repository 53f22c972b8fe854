"""Exact removal of long byte strings that occur more than once in a corpus.

Every suffix of every text would have to be sorted to see which ones begin
alike; a difference cover makes that affordable. It is a small set of
residues such that any two positions reach a covered position at the same
distance, less than one period away. Two equal passages therefore also hold
equal, shorter strings that begin at covered positions, so it is enough to
sort 8% of all suffixes first:

1. Covered suffixes are sorted into buckets of equal first bytes. Those alone
   in their bucket take no further part, and neither do texts without others.
2. A bucket whose suffixes also have equal surroundings lies well inside longer
   copies: every passage around it is repeated, and nothing is left to compare.
3. Other buckets lie near the ends of a repeat. All passages around their
   suffixes are sorted in full, which gives the exact ends.

Suffixes are named by a 64-bit hash of the bytes compared, as only equality
matters here and not their alphabetical order. A task first settles what
repeats among its own texts and sends one suffix of each such group on, so a
passage that a third of all texts share does not gather in one bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.llm import words
from canvass.llm.work_tables import WorkTables

# Perfect difference sets: each distance modulo the period occurs exactly once.
COVERS = {
    7: [0, 1, 3],
    31: [0, 1, 3, 8, 12, 18],
    57: [0, 1, 3, 13, 32, 36, 43, 52],
    133: [0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109],
    183: [0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175],
}
# Gives the positions to look at in a text of some length, from what is already known of it.
Picker = Callable[..., np.ndarray]
SUFFIXES = "key bigint, doc bigint, at int, settled binary"
SURROUNDED = "key bigint, around bigint, doc bigint, at int, settled binary, open binary"
FOUND = "text_key bigint, spans array<struct<start:bigint,end:bigint>>, kept binary, kept_sha256 string"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(400).integers(1, 2**63, 256, dtype=np.uint64)
_CHUNK = 1 << 19
# Suffixes that a task compares among themselves before it sends them on: about 100 MB.
_BLOCK = 1 << 21


def text_key() -> F.Column:
    """The key by which results belong to a row: equal ids and texts have equal keys."""
    return F.xxhash64("doc_id", "text")


def cover_for(size: int) -> int:
    """The longest period that leaves at least half of a passage to compare."""
    return max((v for v in COVERS if 2 * v <= size + 1), default=7)


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def _hashes(data: np.ndarray, at: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Hash of the ``size`` bytes from each of the ascending positions ``at``."""
    out = np.empty(len(at), np.uint64)
    sizes = np.broadcast_to(size, len(at))
    reach = _CHUNK + (int(sizes.max()) if len(at) else 0)
    for begin in range(0, len(data), _CHUNK):
        i, j = np.searchsorted(at, [begin, begin + _CHUNK])
        if i == j:
            continue
        piece = data[begin:begin + reach]
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE[piece] * _powers(_BASE, reach)[:len(piece)], out=total[1:])
        start = at[i:j] - begin
        out[i:j] = (total[start + sizes[i:j]] - total[start]) * _powers(_INVERSE, reach)[start]
    return words.mix(out + sizes.astype(np.uint64))


def _per_text(docs: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Positions of neighbouring rows packed into one value for each text."""
    cuts = np.flatnonzero(np.diff(docs)) + 1
    return docs[np.r_[0, cuts]], [p.astype(np.int32).tobytes() for p in np.split(at, cuts)]


def _batches(schema: str, n: int, **columns) -> Iterator[pa.RecordBatch]:
    """``n`` rows in batches of bounded size; columns that are not given are null."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    for i in range(0, n, 1 << 16):
        to = min(n, i + (1 << 16))
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[name][i:to], kinds[kind]) if name in columns else pa.nulls(to - i, kinds[kind])
             for name, kind in fields], names=[name for name, _ in fields])


def _send_suffixes(docs: np.ndarray, at: np.ndarray, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Settle repeats among these suffixes, and send on the others and one of each group."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    firsts = order[np.r_[True, ~same]]
    firsts, single = firsts[repeated[firsts]], ~repeated
    keys = keys.view(np.int64)
    yield from _batches(SUFFIXES, int(single.sum()), key=keys[single], doc=docs[single], at=at[single].astype(np.int32))
    yield from _batches(SUFFIXES, len(firsts), key=keys[firsts])
    if repeated.any():
        owners, places = _per_text(docs[repeated], at[repeated])
        yield from _batches(SUFFIXES, len(owners), key=owners, doc=owners, settled=places)


def _send_surrounded(docs: np.ndarray, at: np.ndarray, keys: np.ndarray, around: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Send on, of each bucket, one suffix if all have equal surroundings here, else two that differ."""
    order = np.lexsort((around, keys))
    new_key = np.r_[True, keys[order[1:]] != keys[order[:-1]]]
    new = new_key | np.r_[True, around[order[1:]] != around[order[:-1]]]
    bucket = np.cumsum(new_key) - 1
    mixed = (np.bincount(bucket[new]) > 1)[bucket]
    # The first of each kind of surroundings speaks for the others, which are repeated by it.
    settled, opened, asking = np.zeros((3, len(keys)), bool)
    settled[order[~new]] = True
    opened[order[new & mixed]] = True
    asking[order[new & ~mixed]] = True
    last = np.r_[new_key[1:], True]
    witnesses = order[mixed & (new_key | last)]
    keys, around = keys.view(np.int64), around.view(np.int64)
    yield from _batches(SURROUNDED, int(asking.sum()), key=keys[asking], around=around[asking], doc=docs[asking],
                        at=at[asking].astype(np.int32))
    yield from _batches(SURROUNDED, len(witnesses), key=keys[witnesses], around=around[witnesses])
    for name, which in (("settled", settled), ("open", opened)):
        if which.any():
            owners, places = _per_text(docs[which], at[which])
            yield from _batches(SURROUNDED, len(owners), key=owners, doc=owners, **{name: places})


def _suffixes(pick: Picker, send: Callable, *sizes: Callable) -> Callable:
    """An Arrow function that hashes the picked suffixes of all texts and sends them on block by block.

    Each of ``sizes`` turns positions and text lengths into the starts and lengths of the bytes to hash.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            data, bounds = words.buffers(batch.column("text"))
            marks = [batch.column(c).to_pylist() for c in batch.schema.names if c not in ("doc", "text")]
            lengths = np.diff(bounds)
            picked = [pick(int(n), *row) for n, *row in zip(lengths, *marks)]
            numbers = [len(p) for p in picked]
            if not sum(numbers):
                continue
            at, begin, length = np.concatenate(picked), np.repeat(bounds[:-1], numbers), np.repeat(lengths, numbers)
            spans = [size(at, length) for size in sizes]
            held.append((np.repeat(batch.column("doc").to_numpy(zero_copy_only=False), numbers), at,
                         *(_hashes(data, begin + start, size) for start, size in spans)))
            count += len(at)
            if count >= _BLOCK:
                yield from send(*map(np.concatenate, zip(*held)))
                held, count = [], 0
        if held:
            yield from send(*map(np.concatenate, zip(*held)))
    return run


def _repeated(texts: DataFrame, pick: Picker, size: int, name: str) -> DataFrame:
    """``doc`` with, as ``name``, those of the positions picked in each text whose next ``size`` bytes recur."""
    sent = texts.mapInArrow(_suffixes(pick, _send_suffixes, lambda at, _: (at, size)), SUFFIXES)
    shared = F.count("*").over(Window.partitionBy("key")) > 1
    return (sent.withColumn("_shared", shared).where("doc IS NOT NULL AND (_shared OR settled IS NOT NULL)")
            .groupBy("doc").agg(F.struct(F.collect_list("at").alias("at"), F.collect_list("settled").alias("packed"))
                                .alias(name)))


def _positions(marks: dict | None) -> np.ndarray:
    """The positions noted for one text, ascending."""
    if marks is None:
        return np.empty(0, np.int64)
    parts = [np.asarray(marks["at"], np.int64), *(np.frombuffer(p, np.int32) for p in marks["packed"])]
    return np.unique(np.concatenate(parts)).astype(np.int64)


def _union(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in any of the given ranges."""
    change = np.zeros(length + 1, np.int32)
    np.add.at(change, starts, 1)
    np.subtract.at(change, ends, 1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(documents: DataFrame, size: int = 400) -> DataFrame:
    """Where texts hold byte strings of ``size`` bytes that also begin anywhere else in the corpus.

    ``documents`` has ``doc_id`` and ``text``; passages never cross texts, and a
    text may repeat itself. Every occurrence counts, the first one too, and all
    are judged on the texts as they came. One row per different text and id that
    holds repeats: ``text_key`` (see the function of that name), ``spans`` in
    bytes of the UTF-8 text, ``kept``, the bytes outside them, and their SHA-256.
    Texts that are null or shorter than ``size`` have none. Repeated rows repeat
    each other's text. ``size`` is 14 at least.
    """
    period = cover_for(size)
    cover, prefix = np.asarray(COVERS[period]), size - period + 1
    tables = WorkTables(documents.sparkSession)

    def covered(length: int) -> np.ndarray:
        at = (np.arange(0, length, period)[:, None] + cover).ravel()
        return at[:np.searchsorted(at, length - prefix, "right")]

    def surroundings(at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # All passages that hold the suffix's first bytes; near an end of the text there are fewer.
        start = np.maximum(at - period + 1, 0)
        return start, np.minimum(at + size, length) - start

    def passages(at: np.ndarray, length: int) -> np.ndarray:
        """Where the passages around suffixes begin."""
        return np.flatnonzero(_union(np.maximum(at - period + 1, 0), at + 1, length)[:length - size + 1])

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, bounds = words.buffers(batch.column("text"))
            rows = {"text_key": [], "spans": [], "kept": [], "kept_sha256": []}
            marks = (batch.column(c).to_pylist() for c in ("doc", "settled", "exact"))
            for doc, settled, exact, begin, end in zip(*marks, bounds, bounds[1:]):
                text = data[begin:end]
                starts = np.union1d(passages(_positions(settled), len(text)), _positions(exact))
                if not len(starts):
                    continue
                gone = _union(starts, starts + size, len(text))
                edges = np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)
                rows["text_key"].append(doc)
                rows["spans"].append([{"start": int(a), "end": int(b)} for a, b in edges])
                rows["kept"].append(text[~gone].tobytes())
                rows["kept_sha256"].append(hashlib.sha256(rows["kept"][-1]).hexdigest())
            types = [pa.int64(), span, pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows.values(), types)], names=list(rows))

    texts = documents.where(F.octet_length("text") >= size).select(text_key().alias("doc"), "text")
    buckets = tables.write(texts.join(_repeated(texts, covered, prefix, "shared"), "doc"), once=True)

    sent = buckets.mapInArrow(_suffixes(lambda _, shared: _positions(shared), _send_surrounded,
                                        lambda at, _: (at, prefix), surroundings), SURROUNDED)
    bucket = Window.partitionBy("key")
    mixed = F.min("around").over(bucket) != F.max("around").over(bucket)

    def marks(at: F.Column, packed: str) -> F.Column:
        return F.struct(F.collect_list(at).alias("at"), F.collect_list(packed).alias("packed")).alias(packed)

    judged = (sent.withColumn("_mixed", mixed).where("doc IS NOT NULL").groupBy("doc")
              .agg(marks(F.when(~F.col("_mixed"), F.col("at")), "settled"), marks(F.when(F.col("_mixed"), F.col("at")), "open")))
    judged = tables.write(buckets.select("doc", "text").join(judged, "doc"), once=True)
    tables.drop(buckets)

    exact = _repeated(judged.select("doc", "text", "open"), lambda n, at: passages(_positions(at), n), size, "exact")
    found = judged.select("doc", "text", "settled").join(exact, "doc", "left").mapInArrow(spans, FOUND)
    return found.dropDuplicates(["text_key"])
