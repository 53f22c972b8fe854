"""Byte-level BPE encoding and decoding with a public vocabulary file.

A text is split into short pieces by the vocabulary's pattern. Each piece is a
contiguous array of parts with the rank of every neighbouring pair: the pair of
least rank is found by a scan, its boundary is deleted, and the ranks beside it
are refreshed, until no pair can merge. Pieces of one length are the rows of
one matrix, so numpy does each step for all of them at once, and a worker
remembers what it has encoded.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.columns import schema_with

# The pattern that byte-level tokenizer files of this kind imply.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Longer pieces merge all places of the least pair in one step instead of one place.
LONG_PIECE = 128
STRETCHES = re.compile(r" (?=\S)")
# Memory for the stretches that a worker remembers before it starts anew, and what Python adds to each.
# Workers live on after a task, so this stays taken while other steps run.
KNOWN_BYTES = 64 << 20
ENTRY_BYTES = 240
# Texts decoded before they are handed on.
DECODED_ROWS = 512
_NEVER = np.int32(2**31 - 1)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoding:
    """A vocabulary with its merges; ``encode`` and ``decode`` are exact inverses."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        symbols = _byte_symbols()
        vocab = file["model"]["vocab"]
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        tokens = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        tokens |= {i: token.encode() for token, i in special.items()}
        self.sizes = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        self.special = special
        self.split_special = (regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
                                            + ")") if special else None)
        self.first = np.array([vocab[c] for c, _ in sorted(symbols.items(), key=lambda s: s[1])], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[order], np.int64(2**63 - 1))
        self.ranks = np.append(order.astype(np.int32), _NEVER)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], _NEVER)

    def _merge_short(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces of one length; gives (row numbers, their final parts)."""
        rows = np.arange(len(parts))
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(ranks)), at]
            done = least == _NEVER
            if done.any():
                yield rows[done], parts[done]
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
                if not len(rows):
                    return
            n, width = parts.shape
            each = np.arange(n)
            parts[each, at] = self.merged[least]
            parts = parts[np.arange(width) != (at + 1)[:, None]].reshape(n, width - 1)
            ranks = ranks[np.arange(width - 1) != at[:, None]].reshape(n, width - 2)
            left, right = at > 0, at < width - 2
            ranks[each[left], at[left] - 1] = self._rank(parts[each[left], at[left] - 1], parts[each[left], at[left]])
            ranks[each[right], at[right]] = self._rank(parts[each[right], at[right]], parts[each[right], at[right] + 1])
        yield rows, parts

    def _merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long piece; all places of a pair merge before any pair made from them can."""
        while len(parts) > 1:
            ranks = self._rank(parts[:-1], parts[1:])
            least = ranks.min()
            if least == _NEVER:
                break
            places = np.flatnonzero(ranks == least)
            # In a run of overlapping places (a a a), every other one counts from the left.
            run = np.concatenate(([True], np.diff(places) > 1))
            begin = np.maximum.accumulate(np.where(run, places, 0))
            places = places[(places - begin) % 2 == 0]
            parts[places] = self.merged[least]
            parts = np.delete(parts, places + 1)
        return parts

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of each piece, as bytes of int32."""
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            by_length.setdefault(len(raw), []).append((piece, raw))
        found = {}
        for length, group in by_length.items():
            parts = self.first[np.frombuffer(b"".join(raw for _, raw in group), np.uint8)].reshape(-1, length)
            if length > LONG_PIECE:
                for (piece, _), row in zip(group, parts):
                    found[piece] = self._merge_long(row.copy()).astype(np.int32).tobytes()
                continue
            for rows, merged in self._merge_short(parts):
                raw, step = merged.astype(np.int32).tobytes(), 4 * merged.shape[1]
                for i, row in enumerate(rows.tolist()):
                    found[group[row][0]] = raw[i * step:(i + 1) * step]
        return found

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text.

        A space before another character always begins a piece, so texts are
        cut there first and each different stretch is split and merged once.
        """
        cut, new = [], set()
        for text in texts:
            parts = self.split_special.split(text) if self.special else [text]
            for i in range(0, len(parts), 2):
                first, *rest = STRETCHES.split(parts[i])
                # The first stretch has no space before it. A space marks it: the others never start with one.
                parts[i] = [" " + first, *rest]
                new.update(parts[i])
            cut.append(parts)
        known = self.known
        pieces = {s: PIECES.findall(s[1:] if s[:1] == " " else " " + s) for s in new if s not in known}
        ids = self.encode_pieces(set(chain.from_iterable(pieces.values())))
        for stretch, own in pieces.items():
            known[stretch] = merged = b"".join(map(ids.__getitem__, own))
            self.known_bytes += ENTRY_BYTES + len(stretch) + len(merged)
        encoded = []
        for parts in cut:
            raw = [b"".join(map(known.__getitem__, p)) if i % 2 == 0 else np.int32(self.special[p]).tobytes()
                   for i, p in enumerate(parts)]
            encoded.append(np.frombuffer(b"".join(raw), np.int32))
        if self.known_bytes > KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        return encoded

    def decode(self, ids: np.ndarray) -> str:
        """The text of an array of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.content[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoding(definition: str) -> BytePairEncoding:
    return BytePairEncoding(definition)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The text of a vocabulary file, read on the driver from a local path or through Spark."""
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def _batches(texts: pa.Array, limit: int = 1 << 20) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    yield group


def encode_documents(documents: DataFrame, vocabulary: str, text_column: str = "text",
                     ids_column: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as ``ids_column`` (array of int).

    ``vocabulary`` is the content of a byte-level BPE file (see
    :func:`read_vocabulary`). The strings of special tokens get their own ids.
    Null and empty texts have no ids. A column of that name is replaced.
    """
    kept = documents.select([c for c in documents.columns if c != ids_column])
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            at = 0
            for texts in _batches(batch.column(text_column)):
                ids = encoding.encode_batch(texts)
                part = batch.slice(at, len(texts))
                at += len(texts)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.list_(pa.int32()))],
                                                 names=[*part.schema.names, ids_column])

    return kept.mapInArrow(run, schema_with(kept, f"`{ids_column}` array<int>"))


def decode_documents(encoded: DataFrame, vocabulary: str, ids_column: str = "token_ids",
                     text_column: str = "decoded_text") -> DataFrame:
    """Add the text that ``ids_column`` stands for. Null ids give an empty text."""
    kept = encoded.select([c for c in encoded.columns if c != text_column])
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DECODED_ROWS):
                part = batch.slice(at, DECODED_ROWS)
                texts = [encoding.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in part.column(ids_column)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[*part.schema.names, text_column])

    return kept.mapInArrow(run, schema_with(kept, f"`{text_column}` string"))


def ids_digest(ids_column: str) -> F.Column:
    """Lowercase hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids_column).cast("array<string>")).cast("binary"), 256)
