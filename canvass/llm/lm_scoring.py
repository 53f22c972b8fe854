"""Score texts with a bigram model whose estimates are mixed by deleted interpolation.

A word's probability mixes its share after the word before it, its share of all
tokens, and a uniform one. The mixture weights depend on how often the word
before was seen, in buckets by powers of two. Expectation-maximisation learns
them on a held-out fold of the training texts, each of whose tokens is deleted
from the counts before they predict it.

The vocabulary and the pairs grow with the corpus, so no task and not the
driver ever holds them all. Texts are packed into blocks; a block sends each
distinct word and pair it holds once, with its own training count, to the part
of the key space that sums it, and gets the corpus count back in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.words import hash_words, mix, slices
from canvass.llm.work_tables import WorkTables

BLOCK_BYTES = 12 << 20
# Text whose keys one task sums.
PART_BYTES = 16 << 20
CONTEXT_BUCKETS = 48
EM_STEPS = 100
# Held-out tokens are counted by bucket and by the two estimates in quarter powers of two.
_STEPS = 4
_NONE = 255

_END = mix(np.array([101], np.uint64))[0]
_START = mix(np.array([102], np.uint64))[0]
_PAIR = np.uint64(1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts, compressed; held-out training texts get blocks of their own."""
    blocks = 0
    held: dict[bool, list[pa.RecordBatch]] = {True: [], False: []}
    sizes = {True: 0, False: 0}

    def block(deleted: bool) -> pa.RecordBatch:
        nonlocal blocks
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[deleted][0].schema,
                               options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            for part in held[deleted]:
                writer.write_batch(part)
        blocks += 1
        made = pa.RecordBatch.from_pydict({
            "block": [TaskContext.get().partitionId() << 24 | blocks], "deleted": [deleted],
            "size": [sizes[deleted]], "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
        held[deleted], sizes[deleted] = [], 0
        return made

    for batch in batches:
        for part in slices(batch, "text"):
            for deleted in (True, False):
                rows = part.filter(pa.compute.equal(part.column("deleted"), deleted)).drop_columns("deleted")
                if rows.num_rows:
                    held[deleted].append(rows)
                    sizes[deleted] += rows.nbytes
                    if sizes[deleted] >= BLOCK_BYTES:
                        yield block(deleted)
    for deleted in (True, False):
        if held[deleted]:
            yield block(deleted)


class _Tokens:
    """The tokens of a block: each text's words and one end."""

    def __init__(self, texts: bytes):
        ids, trained, words, before, row, rows = [], [], [], [], [], 0
        for batch in pa.ipc.open_stream(texts):
            found = hash_words(batch.column("text"))
            n = batch.num_rows
            last = np.searchsorted(found.row, np.arange(n), "right")
            tokens = np.insert(found.hash | _PAIR, last, _END | _PAIR) ^ _PAIR
            own = np.insert(found.row, last, np.arange(n))
            previous = np.concatenate(([_START], tokens[:-1]))
            previous[np.concatenate(([True], own[1:] != own[:-1]))] = _START & ~_PAIR
            ids.append(batch.column("id"))
            trained.append(batch.column("trained").to_numpy(zero_copy_only=False))
            words.append(tokens)
            before.append(previous)
            row.append(own + rows)
            rows += n
        self.ids = pa.concat_arrays(ids)
        self.trained = np.concatenate(trained)
        self.words, self.before, self.row = map(np.concatenate, (words, before, row))
        # Words have even keys, pairs odd ones.
        self.pairs = mix(mix(self.before.copy()) + self.words) | _PAIR
        self.keys = np.unique(np.concatenate((self.words, self.pairs, [_START & ~_PAIR])))

    def training_counts(self) -> np.ndarray:
        """How often each key occurs in this block's training texts."""
        mine = self.trained[self.row]
        used = np.concatenate((self.words[mine], self.pairs[mine],
                               np.full(np.count_nonzero(self.trained), _START & ~_PAIR)))
        return np.bincount(np.searchsorted(self.keys, used), minlength=len(self.keys))


def _packed_numbers(values: np.ndarray) -> bytes:
    """Compress integers by their byte planes; sorted keys should come as differences."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def _numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _part_bounds(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the key space that sorted keys fall in, and where each begins."""
    part = keys >> np.uint64(64 - bits)
    begin = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
    return part[begin].astype(np.int64), np.append(begin, len(keys))


def _send_counts(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                tokens = _Tokens(texts.as_py())
                counts = tokens.training_counts()
                parts, begin = _part_bounds(tokens.keys, bits)
                spans = list(zip(begin.tolist(), begin.tolist()[1:]))
                yield pa.RecordBatch.from_pydict({
                    "part": parts, "block": np.full(len(parts), block),
                    "keys": pa.array([_packed_numbers(np.diff(tokens.keys[a:b], prepend=np.uint64(0)))
                                      for a, b in spans], pa.binary()),
                    "counts": pa.array([_packed_numbers(counts[a:b]) for a, b in spans], pa.binary())})
    return run


def _sum_counts(table: pa.Table) -> pa.Table:
    """Add up one part of the key space and answer each block in the order of its keys."""
    keys = [np.cumsum(_numbers(k.as_py()), dtype=np.uint64) for k in table.column("keys")]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = np.concatenate([_numbers(c.as_py()) for c in table.column("counts")])
    total = np.bincount(place, counts, len(every)).astype(np.int64)
    answers = np.split(total[place], np.cumsum([len(k) for k in keys])[:-1])
    words = total[(every & _PAIR == 0) & (every != _START & ~_PAIR)]
    n = table.num_rows
    return pa.table({
        "block": table.column("block"), "part": table.column("part"),
        "counts": pa.array([_packed_numbers(a) for a in answers], pa.binary()),
        # Told once per part, so that sums over all rows are those of the corpus.
        "tokens": pa.array([int(words.sum())] + [0] * (n - 1), pa.int64()),
        "vocabulary": pa.array([int(np.count_nonzero(words))] + [0] * (n - 1), pa.int64())})


def _counted(texts: pa.Table, answers: pa.Table) -> tuple[_Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """A block's tokens with the corpus counts of each word, of the word before, and of the pair."""
    tokens = _Tokens(texts.column("texts")[0].as_py())
    answers = answers.sort_by("part")
    counts = np.concatenate([_numbers(c.as_py()) for c in answers.column("counts")]).astype(np.int64)
    word = counts[np.searchsorted(tokens.keys, tokens.words)]
    # The word before is the previous token, or the start of the text.
    before = np.concatenate(([0], word[:-1]))
    starts = np.flatnonzero(tokens.before == _START & ~_PAIR)
    before[starts] = counts[np.searchsorted(tokens.keys, _START & ~_PAIR)]
    return tokens, word, before, counts[np.searchsorted(tokens.keys, tokens.pairs)]


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), word / max(total, 1)


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(before + 1).astype(np.int64), CONTEXT_BUCKETS - 1)


def learn_weights(held_out: list[tuple[int, int, int, int]], vocabulary: int) -> np.ndarray:
    """Mixture weights (pair, word, uniform) of each context bucket by expectation-maximisation.

    ``held_out`` has (bucket, pair estimate, word estimate, tokens), the
    estimates as negative quarter powers of two, 255 for zero. A bucket without
    held-out tokens trusts the words alone.
    """
    weights = np.tile([0.0, 0.9, 0.1], (CONTEXT_BUCKETS, 1))
    if not held_out:
        return weights
    bucket, pair, word, n = np.array(held_out, np.int64).T
    weights[np.unique(bucket)] = 1 / 3
    chances = np.column_stack([np.where(q == _NONE, 0, 2.0 ** (-q / _STEPS)) for q in (pair, word)]
                              + [np.full(len(n), 1 / (vocabulary + 1))])
    for _ in range(EM_STEPS):
        share = weights[bucket] * chances
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.column_stack([np.bincount(bucket, s, CONTEXT_BUCKETS) for s in share.T])
        seen = sums.sum(axis=1) > 0
        weights[seen] = sums[seen] / sums[seen].sum(axis=1, keepdims=True)
    # A text must keep some chance whatever words it has.
    weights = np.maximum(weights, [0, 0, 1e-6])
    return weights / weights.sum(axis=1, keepdims=True)


def score_texts(documents: DataFrame, trained: Column, deleted: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Learn from the rows where ``trained`` holds and score every row's whole text.

    ``deleted`` marks the training rows that teach the mixture weights. Words
    are what white space separates, A-Z in lower case; each text ends with one
    end token. Returns per row ``id``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 likelihood under counts
    plus one) and ``score`` (log10 probability of the text under the model).
    Null texts count as empty, which is one end token. Null ids and repeated
    rows are scored like others; other columns are ignored.
    """
    tables = WorkTables(documents.sparkSession)
    trained = F.coalesce(trained, F.lit(False))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            trained.alias("trained"), (trained & F.coalesce(deleted, F.lit(False))).alias("deleted"))
    blocks = tables.write(rows.mapInArrow(_pack, "block long, deleted boolean, size long, texts binary"))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(4, (size // PART_BYTES).bit_length())
    sent = blocks.select("block", "texts").mapInArrow(
        _send_counts(bits), "part long, block long, keys binary, counts binary")
    answers = tables.write(sent.groupBy("part").applyInArrow(
        _sum_counts, "block long, part long, counts binary, tokens long, vocabulary long"))
    total, vocabulary = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("vocabulary")).first())
    answers = answers.select("block", "part", "counts")

    def held_out(texts: pa.Table, counts: pa.Table) -> pa.Table:
        _, word, before, pair = _counted(texts, counts)
        estimates = _estimates(word - 1, before - 1, pair - 1, total - 1)
        with np.errstate(divide="ignore"):
            steps = [np.where(e > 0, np.minimum(np.rint(-_STEPS * np.log2(e)), _NONE - 1), _NONE) for e in estimates]
        kinds, n = np.unique((_bucket(before - 1) * 256 + steps[0]) * 256 + steps[1], return_counts=True)
        kinds = kinds.astype(np.int64)
        return pa.table({"bucket": kinds >> 16, "pair": kinds >> 8 & 255, "word": kinds & 255, "n": n})

    marked = blocks.where("deleted").select("block", "texts")
    seen = (marked.groupBy("block").cogroup(answers.join(marked.select("block"), "block", "left_semi").groupBy("block"))
            .applyInArrow(held_out, "bucket long, pair long, word long, n long")
            .groupBy("bucket", "pair", "word").agg(F.sum("n")))
    weights = learn_weights([tuple(r) for r in seen.collect()], vocabulary)

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, word, before, pair = _counted(texts, counts)
        by_pair, by_word = _estimates(word, before, pair, total)
        mixed = weights[_bucket(before)]
        chance = mixed[:, 0] * by_pair + mixed[:, 1] * by_word + mixed[:, 2] / (vocabulary + 1)
        n = len(tokens.ids)
        base = np.log10((word + 1) / (total + vocabulary + 1))
        return pa.table({
            "id": tokens.ids, "n_tokens": np.bincount(tokens.row, minlength=n),
            "n_known": np.bincount(tokens.row[word > 0], minlength=n), "train_tokens": np.full(n, total),
            "base_score": np.bincount(tokens.row, base, n), "score": np.bincount(tokens.row, np.log10(chance), n)})

    kind = rows.schema["id"].dataType.simpleString()
    return (blocks.select("block", "texts").groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(score, f"id {kind}, n_tokens long, n_known long, train_tokens long, "
                                 "base_score double, score double"))
