"""Whitening against a whole eigendecomposition in double precision, on made-up vectors."""

import numpy as np
import pytest

from patternworks.llm import whitening


def _spread(values, seed=1):
    """A symmetric matrix with these eigenvalues."""
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize(
    "values",
    [
        np.geomspace(1, 1e-6, 40),
        np.array([5.0, 5.0, 5.0, 1.0, 1.0, 0.5]),
        np.array([3, 3 * (1 - 1e-9), 3 * (1 - 2e-9), 2, 1e-3, 0]),
        np.ones(20),
        np.zeros(4),
    ],
    ids=["apart", "equal", "clustered", "all equal", "zero"],
)
def test_components_are_exact_to_double_precision(values):
    a = _spread(values)
    found, vectors = whitening.principal_components(a)
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-14 * max(values.max(), 1), rtol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.abs(a @ vectors - vectors * found).max() <= 1e-13 * max(values.max(), 1)


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 12)) * np.geomspace(100, 0.1, 12) + 1e6
    vectors[:50] = vectors[0]
    odd = [(400, None), (401, []), (402, [None] * 12), (403, [float("nan")] * 12), (404, [float("inf")] + [0.0] * 11)]
    rows = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(vectors)), *odd], "row long, vector array<double>").repartition(5)
    rows = whitening.complete(rows, "vector").where("size(vector) = 12")
    model = whitening.fit(rows, components=8)
    found = whitening.whiten(rows, model)
    assert whitening.identity_error(found, model) < 1e-6
    got = np.array([r.whitened for r in sorted(found.collect(), key=lambda r: r.row.row)])
    e, x = np.linalg.eigh(np.cov(vectors.T, bias=True))
    wanted = (vectors - vectors.mean(axis=0)) @ x[:, ::-1][:, :8] / np.sqrt(e[::-1][:8])
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-5)


def test_whole_numbers_are_summed_exactly(spark):
    rows = spark.createDataFrame([([2**53 + 1, 0],), ([2**53 + 2, 1],)], "vector array<long>")
    assert whitening.fit(rows).sums.tolist() == [2**54 + 3, 1]


def test_without_spread_there_are_no_components(spark):
    for vectors in ([], [([1.0, 2.0],)] * 3):
        rows = spark.createDataFrame(vectors, "vector array<double>")
        model = whitening.fit(rows)
        assert model.kept == 0
        found = whitening.whiten(rows, model)
        assert [r.whitened for r in found.collect()] == [[]] * len(vectors)
        assert whitening.identity_error(found, model) == 0
