"""Whitening against numpy's eigenvectors, on small rows made up for these tests."""

from __future__ import annotations

import numpy as np

from tabforge.llm import whitening

SCHEMA = "id long, v array<float>, whitened string"


def test_components_equal_those_of_the_covariance(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 5).astype(np.float32)
    odd = [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0], [1e30] * 6]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = whitening.fit_whitening(df, "v", components=4)
    got = {r.id: r for r in whitening.whiten(df, model, "v", keep=["id"]).collect()}
    assert set(got) == set(range(301)) and model.n == 301

    grid = np.floor(64 * np.r_[vectors, vectors[:1]].astype(float)).astype(int) + 1_000_000
    far = grid - grid.mean(axis=0)
    values, turns = np.linalg.eigh(far.T @ far / 301)
    want = (far @ turns / np.sqrt(values))[:, ::-1][:, :4]
    found = np.array([got[i].whitened for i in range(301)])
    assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
    assert np.allclose(found.T @ found / 301, np.eye(4), atol=1e-9) and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum())
    exact = [sum((301 * int(x) - int(s)) ** 2 for x, s in zip(row, grid.sum(axis=0))) for row in grid]
    assert [got[i].deviation for i in range(301)] == exact


def test_dimensions_without_variance_of_their_own(spark):
    base = np.random.default_rng(1).integers(0, 50, size=(80, 2))
    rows = [(i, [float(a), float(a) * 2, float(b), 7.0], "") for i, (a, b) in enumerate(base)]
    model = whitening.fit_whitening(spark.createDataFrame(rows, SCHEMA), "v")
    assert model.turn.shape == (4, 2) and model.identity_error < 1e-6


def test_nothing_to_fit(spark):
    for rows in ([], [(1, None, "")], [(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")]):
        df = spark.createDataFrame(rows, SCHEMA)
        model = whitening.fit_whitening(df, "v")
        found = whitening.whiten(df, model, "v").collect()
        assert model.explained == [] and all(r.whitened == [] for r in found) and len(found) == model.n
