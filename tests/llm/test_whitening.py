"""Whitening against exact integers and numpy's own decomposition.  All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np

from shopline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def frame(spark, vectors, extra=()):
    rows = [(i, [float(x) for x in v], "other") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *extra], SCHEMA).repartition(5)


def grid(vectors):
    return np.floor(64 * np.asarray(vectors, np.float32).astype(float)).astype(int) + 1_000_000


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(700, 10)) @ np.diag(10.0 ** -np.arange(0, 2, 0.2)) + 3
    vectors[:, 7] = vectors[:, 2]  # one direction less
    odd = [(900, None, None), (901, [1.0] * 9 + [None], None), (902, [float("nan")] * 10, None),
           (903, [float("inf")] * 10, None), (904, [1.0, 2.0], None), (905, [], None)]
    got = whitening.whiten(frame(spark, vectors, odd), 32).toPandas()
    x = grid(vectors)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted(got.component.unique()) == list(range(1, 10)) and len(got) == 700 * 9
    exact = [sum((700 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    for c in range(1, 10):
        own = got[got.component == c].sort_values("vec_id")
        want = (x - x.mean(axis=0)) @ directions[:, -c] / np.sqrt(values[-c])
        assert min(abs(own.whitened - want).max(), abs(own.whitened + want).max()) < 1e-8
        assert np.allclose(own.explained, values[-c] / values.sum(), rtol=1e-9) and own.deviation.tolist() == exact
    assert got.n.unique().tolist() == [700] and got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9


def test_vectors_that_do_not_vary_have_no_components(spark):
    for vectors in ([], [[1, 2, 3]], [[1, 2, 3]] * 4):
        assert whitening.whiten(frame(spark, vectors)).count() == 0


def test_jacobi_rotations_keep_the_product():
    rng = np.random.default_rng(1)
    a = rng.normal(size=(65, 65)) * 10.0 ** -rng.uniform(0, 4, 65)
    factor = whitening.pivoted_cholesky(a @ a.T)
    rotated = whitening.orthogonal_columns(factor)
    assert np.allclose(rotated @ rotated.T, a @ a.T)
    lengths = np.linalg.norm(rotated, axis=0)
    assert np.abs((rotated / lengths).T @ (rotated / lengths) - np.eye(65)).max() < 1e-12
    assert np.allclose(sorted(lengths), sorted(np.linalg.svd(a)[1]), rtol=1e-6)
