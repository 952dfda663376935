"""Exact covariances by polarisation, against Python's own fractions and NumPy."""

from fractions import Fraction

import numpy as np
import pytest

from gavel.llm.whitening import LARGEST, fit, on_grid, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int, whitened string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    mixed = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) / 4 + rng.normal(size=5)
    return mixed.astype("float32").astype(float).tolist()


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "extra") for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_components_equal_a_plain_computation(spark, vectors):
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] + [0.0] * 4, [LARGEST] * 5, [1.0, 2.0], vectors[0]]
    got = whiten_embeddings(table(spark, vectors + odd), max_components=4).collect()
    kept = vectors + [vectors[0]]
    ids = [*range(300), 307]
    x = [[int(np.floor(1024 * c)) + 100_000 for c in v] for v in kept]
    n = len(x)
    sums = [sum(column) for column in zip(*x, strict=True)]
    exact = [[sum((n * r[i] - sums[i]) * (n * r[j] - sums[j]) for r in x) for j in range(5)] for i in range(5)]
    v = np.array([[float(Fraction(c, n**3)) for c in row] for row in exact])
    values, units = np.linalg.eigh(v)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-9
    deviations = {i: sum((n * c - s) ** 2 for c, s in zip(r, sums, strict=True)) for i, r in zip(ids, x, strict=True)}
    assert all(r.deviation == deviations[r.vec_id] for r in got)
    for k in range(4):
        mine = {r.vec_id: r.whitened for r in got if r.component == k + 1}
        want = (np.array(x) - np.array(sums) / n) @ units[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(want[0] * mine[0])
        assert np.allclose([mine[i] for i in ids], sign * want, atol=1e-9)
        assert np.isclose([r.explained for r in got if r.component == k + 1][0], values[-1 - k] / np.trace(v))


def test_large_entries_stay_exact(spark, vectors):
    large = [[c * 2.0**36 for c in v] for v in vectors[:20]]
    model = fit(on_grid(table(spark, large)))
    x = [[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in v] for v in large]
    assert model.sums == [sum(column) for column in zip(*x, strict=True)]
    assert np.allclose(np.cov(np.array(x, float).T, bias=True) @ model.vectors, model.vectors * model.variances, rtol=1e-6, atol=1e-9 * model.variances[0])
    assert all(r.deviation is None or r.deviation >= 0 for r in whiten_embeddings(table(spark, large)).collect())


def test_tables_without_variance_give_no_rows(spark):
    assert whiten_embeddings(table(spark, [])).collect() == []
    assert whiten_embeddings(table(spark, [None, []])).collect() == []
    assert whiten_embeddings(table(spark, [[1.0, 2.0]] * 3)).collect() == []
