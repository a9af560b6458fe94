"""Whitening against a plain eigendecomposition, on small made-up vectors with odd ones among them."""

import os

import numpy as np
import pytest

from headway.llm import singular, whitening


@pytest.mark.parametrize("kind", ["random", "ties", "no variance", "unit", "one"])
def test_singular_vectors(kind):
    rng = np.random.default_rng(7)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    matrix = {
        "random": rng.normal(size=(24, 24)), "ties": turn @ np.diag([5.0] * 3 + [4.0] * 9 + [1.0] * 12) @ turn.T,
        "no variance": np.outer(rng.normal(size=24), rng.normal(size=24)), "unit": np.eye(24), "one": np.array([[-3.0]]),
    }[kind]
    values, vectors = singular.right_vectors(matrix, 8)
    expected = np.linalg.svd(matrix, compute_uv=False)[:8] ** 2
    assert np.allclose(values, expected, atol=1e-12 * expected[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
    assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-11 * expected[0])


def test_whitened_rows(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    rng = np.random.default_rng(8)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 1e5
    points[:, 5] = 7.0
    odd = [None, [], [1.0] * 5, [1.0, None, *[2.0] * 4], [float("nan")] + [1.0] * 5, [float("inf")] + [1.0] * 5]
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)] + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, [float(x) for x in points[0]], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(7)
    model = whitening.fit_whitening(vectors, components=8)
    out = whitening.whiten(vectors, model)
    got = {r.vec_id: r.whitened for r in out.collect()}
    kept = np.concatenate([points, points[:1]])
    centred = kept - kept.mean(axis=0)
    values, directions = (x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred / len(kept)))
    expected = (points - kept.mean(axis=0)) @ directions[:, :5] / np.sqrt(values[:5])
    found = np.array([got[i][:5] for i in range(300)])
    assert set(got) == {*range(300), None} and all(v[5] is None for v in got.values())
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(model.explained, values / values.sum(), atol=1e-10) and whitening.identity_error(out, model) < 1e-8
    empty = vectors.limit(0)
    nothing = whitening.fit_whitening(empty)
    assert whitening.whiten(vectors, nothing).count() == 0 and whitening.identity_error(whitening.whiten(empty, nothing), nothing) == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_embeddings(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    x = np.floor(1024 * np.array([r.embedding for r in rows], float)).astype(np.int64) + 100_000
    n = len(x)
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    out = whitening.whiten_embeddings(spark, folder).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation) for r in out) == sorted(
        (r.vec_id, k + 1, n, d) for r, d in zip(rows, deviation.tolist(), strict=True) for k in range(8)
    )
    centred = (n * x - x.sum(axis=0)) / n
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    assert np.allclose(sorted({r.explained for r in out}, reverse=True), values[:8] / values.sum()) and out[0].identity_error < 1e-9
