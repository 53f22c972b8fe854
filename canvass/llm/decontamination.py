"""Find benchmark passages in a corpus with suffix arrays of the corpus.

Every task sorts the suffixes (as word sequences) of the documents it holds
into a suffix array and looks up each benchmark suffix by binary search.
Suffixes whose first words no benchmark window begins with cannot match and are
left out of the array. Matches on one diagonal are joined, which gives the
longest verbatim matches and where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.llm.words import NOT_ALPHANUMERIC, hash_windows, hash_words, row_bounds, slices

WINDOW_WORDS = 13
# Leading words by which hopeless suffixes are left out of the array.
PREFIX_WORDS = 4
SHARD_BYTES = 1 << 22
# Benchmarks are searched in blocks of at most this many characters, one pass per block.
BLOCK_CHARS = 1 << 24

MATCHES = "array<struct<item_id:string,start:bigint,end:bigint>>"


class _Windows(NamedTuple):
    """All windows of one length: their words, and the item and first word of each."""

    words: np.ndarray
    item: np.ndarray
    start: np.ndarray


class Benchmark:
    """The windows that count as a passage: 13 words, or all words of a shorter item."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids = [item_id for item_id, _ in items]
        words = hash_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC)
        bounds = row_bounds(words.row, len(items))
        found: dict[int, list[tuple[int, int]]] = {}
        for item, (at, to) in enumerate(zip(bounds.tolist(), bounds.tolist()[1:])):
            size = min(WINDOW_WORDS, to - at)
            if size:
                found.setdefault(size, []).extend((item, p) for p in range(at, to - size + 1))
        self.windows = []
        for size, places in found.items():
            item, start = np.array(places).T
            self.windows.append(_Windows(words.hash[start[:, None] + np.arange(size)], item, start - bounds[item]))
        self.prefix = min([PREFIX_WORDS, *found])
        self.prefixes = np.unique(np.concatenate(
            [hash_windows(w, self.prefix)[:1] for group in self.windows for w in group.words]
            or [np.empty(0, np.uint64)]))


def suffix_array(words: np.ndarray, ends: np.ndarray, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``positions`` by their first 13 words; a suffix ends with its document.

    Returns the sorted positions and the words they are sorted by, 0 past the end.
    """
    at = positions[:, None] + np.arange(WINDOW_WORDS)
    heads = np.where(at < ends[positions][:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0))
    order = np.lexsort(heads.T[::-1])
    return positions[order], heads[order]


def _search(heads: np.ndarray, wanted: np.ndarray, after_equal: bool) -> np.ndarray:
    """Binary search of all wanted word sequences at once; the first place not before (or after) each."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(heads))
    each = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        rows = heads[np.minimum(middle, len(heads) - 1), :wanted.shape[1]]
        differ = rows != wanted
        first = differ.argmax(axis=1)
        before = np.where(differ[each, first], rows[each, first] < wanted[each, first], after_equal)
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def find_matches(texts: pa.Array, benchmark: Benchmark) -> tuple[np.ndarray, list[list[tuple[str, int, int]]]]:
    """Each text's number of words and its longest verbatim matches (item, first word, end)."""
    words = hash_words(texts, NOT_ALPHANUMERIC)
    bounds = row_bounds(words.row, len(texts))
    matches: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
    heads = hash_windows(words.hash, benchmark.prefix)
    if not len(benchmark.prefixes) or not len(heads):
        return np.diff(bounds), matches
    at = np.minimum(np.searchsorted(benchmark.prefixes, heads), len(benchmark.prefixes) - 1)
    positions = np.flatnonzero(benchmark.prefixes[at] == heads)
    if not len(positions):
        return np.diff(bounds), matches
    positions, heads = suffix_array(words.hash, bounds[words.row + 1], positions)
    for windows in benchmark.windows:
        first = _search(heads, windows.words, False)
        count = _search(heads, windows.words, True) - first
        window = np.repeat(np.arange(len(first)), count)
        place = positions[np.arange(len(window)) + np.repeat(first - (np.cumsum(count) - count), count)]
        item, diagonal = windows.item[window], place - windows.start[window]
        # Neighbouring windows of one item on one diagonal are one longer match.
        order = np.lexsort((place, diagonal, item))
        item, diagonal, place = item[order], diagonal[order], place[order]
        row = words.row[place]
        begins = np.ones(len(place), bool)
        begins[1:] = ((item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (place[1:] != place[:-1] + 1)
                      | (row[1:] != row[:-1]))
        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(place)) - 1 if len(start) else start
        for i, a, b, r in zip(item[start].tolist(), place[start].tolist(), place[end].tolist(), row[start].tolist()):
            matches[r].append((benchmark.ids[i], a - int(bounds[r]), b - int(bounds[r]) + windows.words.shape[1]))
    return np.diff(bounds), matches


def covered_words(matches: list[tuple[str, int, int]]) -> int:
    """Words inside any match."""
    covered = until = 0
    for start, end in sorted((start, end) for _, start, end in matches):
        covered += max(0, end - max(start, until))
        until = max(until, end)
    return covered


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_contamination(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``matches`` and ``contaminated`` to every row of ``documents``.

    ``matches`` lists the longest verbatim matches as benchmark item, first
    word and end; ``n_hit`` counts words inside any of them. A row is
    contaminated when at least one in twenty of its words is hit. Null and
    empty texts have no words. Benchmark rows without id or words are skipped;
    repeated ones match alike. Input columns with one of these names are
    replaced.
    """
    added = ("n_words", "n_hit", "matches")
    result = documents.select([c for c in documents.columns if c not in (*added, "contaminated")])
    result = result.select("*", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                           F.array().cast(MATCHES).alias("matches"))
    schema = result.schema
    items = (benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column))
             .dropna().distinct())
    for block in _blocks(items):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = Benchmark(shared.value)
            for batch in batches:
                for part in slices(batch, text_column, SHARD_BYTES):
                    sizes, found = find_matches(part.column(text_column), known)
                    for matches, earlier in zip(found, part.column("matches").to_pylist()):
                        matches += [(m["item_id"], m["start"], m["end"]) for m in earlier]
                        matches.sort(key=lambda m: (m[1], m[2], m[0]))
                    hit = [covered_words(matches) for matches in found]
                    spans = [[dict(zip(("item_id", "start", "end"), m)) for m in matches] for matches in found]
                    kept = part.select([c for c in part.schema.names if c not in added])
                    yield pa.RecordBatch.from_arrays(
                        [*kept.columns, pa.array(sizes, pa.int64()), pa.array(hit, pa.int64()),
                         pa.array(spans, part.schema.field("matches").type)], names=[*kept.schema.names, *added])

        result = result.mapInArrow(run, schema)
    return result.withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
