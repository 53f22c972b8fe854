"""Whitening against numpy, on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from canvass.llm import whitening


def test_whitened_rows_equal_numpy(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(3000, 5)) @ draw.normal(size=(5, 5)) + 1e5
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(x)], "_row int, whitened string, v array<double>")
    white = whitening.whiten(table.repartition(7), "v", 3)
    got = {r["_row"]: r for r in white.collect()}
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = np.array([got[i]["whitened"] for i in range(len(x))])
    assert np.allclose(np.abs((found * want).mean(0)), 1) and np.allclose(np.abs(found), np.abs(want), atol=1e-6)
    assert np.allclose(got[0]["explained"], values[::-1][:3] / values.sum())
    assert whitening.identity_error(white) < 1e-9 and white.columns == ["_row", "v", "whitened", "explained"]


def test_unusable_vectors_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (2, [2.0, 1.0]), (3, None), (4, [None, 1.0]), (5, [math.nan, 1.0]),
            (6, [math.inf, 0.0]), (7, []), (8, [1.0])]
    white = whitening.whiten(spark.createDataFrame(rows, "id int, embedding array<float>"))
    assert sorted(r["id"] for r in white.collect()) == [1, 2, 2]
    # All variance lies on one line, so the second component has none.
    assert {r["whitened"][1] for r in white.collect()} == {None}
    assert white.first()["explained"] == pytest.approx([1, 0])


def test_equal_rows_and_no_rows(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "id int, embedding array<double>"))
    assert [r["whitened"] for r in same.collect()] == [[None, None]] * 3
    assert whitening.identity_error(same) is None
    none = whitening.whiten(same.select("id", "embedding").limit(0))
    assert none.count() == 0 and none.columns == ["id", "embedding", "whitened", "explained"]
    assert whitening.identity_error(none) is None
