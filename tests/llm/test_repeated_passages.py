"""Repeated passages against a comparison of all substrings, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from canvass.llm import repeated_passages as rp


def expected(texts: list[str | None], size: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + size] for d in data for p in range(len(d) - size + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for p in range(len(d) - size + 1):
            if seen[d[p:p + size]] > 1:
                gone[p:p + size] = [True] * size
        edges = [i for i in range(len(d) + 1) if (i < len(d) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts(size: int, seed: int) -> list[str | None]:
    """Random texts that share passages of about ``size`` bytes, some a little too short to count."""
    draw = random.Random(seed)

    def letters(n: int) -> str:
        return "".join(draw.choices("abcdeé ", k=n))

    shared = [letters(size + d) for d in (-6, -2, 0, 1, 5, size, 4 * size)]
    texts = [letters(draw.randrange(3 * size)) + draw.choice(shared) + letters(draw.randrange(size))
             + draw.choice(shared) for _ in range(60)]
    changed = [t[:len(t) // 2] + "#" + t[len(t) // 2 + 1:] for t in texts[:20]]
    return texts + changed + [None, "", "a" * (3 * size), "a" * (size - 1), "ab" * size, texts[0], texts[0]]


@pytest.mark.parametrize("size", [14, 63, 400])
def test_repeats_equal_comparison_of_all_substrings(spark, size):
    texts = made_up_texts(size, size)
    rows = [(i, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    keys = {r["k"]: r["doc_id"] for r in documents.select("doc_id", rp.text_key().alias("k")).collect()}
    found = {keys[r["text_key"]]: r for r in rp.find_repeats(documents, size).collect()}
    for i, (spans, kept) in enumerate(expected(texts, size)):
        row = found.get(i)
        assert [(s["start"], s["end"]) for s in row["spans"]] == spans if row else not spans, texts[i]
        if row:
            assert bytes(row["kept"]) == kept and row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_repeated_rows_repeat_each_other(spark):
    text = "".join(random.Random(1).choices("abcdefgh", k=50))
    documents = spark.createDataFrame([(1, text), (1, text), (2, "x" * 13)], "doc_id long, text string")
    assert [r["kept"] for r in rp.find_repeats(documents, 20).collect()] == [b""]


def test_no_documents_have_no_repeats(spark):
    assert rp.find_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_covers_hold_every_distance():
    for period, cover in rp.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
