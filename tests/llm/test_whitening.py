import numpy as np
import pytest

from cardlane.llm.whitening import whiten_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string"


def table(spark, vectors):
    """Vectors beside columns whose names the operator uses for its own."""
    return spark.createDataFrame([(i, v, "own", "own") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors, k):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-variance)[:k]
    return n, np.square(n * x - sums).sum(1), (x - sums / n) @ directions[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


def test_components_equal_the_eigenvectors_of_the_covariance(spark):
    r = np.random.default_rng(2)
    vectors = (r.standard_normal((700, 24)) * np.geomspace(3, 0.1, 24) @ r.standard_normal((24, 24)) * 0.3 + 5).tolist()
    vectors += [vectors[0]] * 300 + [None, [], [None] * 24, [float("nan")] * 24, [float("inf")] * 24]
    rows = sorted(whiten_embeddings(table(spark, vectors)).collect())
    sound = vectors[:1000]
    n, deviation, whitened, explained = plain(sound, 16)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(1000) for c in range(1, 17)]
    assert {r.n for r in rows} == {n} and [r.deviation for r in rows[::16]] == deviation.tolist()
    got = np.array([r.whitened for r in rows]).reshape(-1, 16)
    assert np.abs(got * np.sign((got * whitened).sum(0)) - whitened).max() < 1e-9
    assert np.allclose([r.explained for r in rows[:16]], explained, rtol=1e-10) and rows[0].identity_error < 1e-10


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([None], 0), ([[0.0, 1.0], [1.0, 1.0]], 1), ([[1.0], [2.0], [4.0]], 1), ([[float(i), float(i), 2.0 * i] for i in range(9)], 1)])
def test_directions_without_variance_are_no_components(spark, vectors, components):
    rows = whiten_embeddings(table(spark, vectors)).collect()
    assert len(rows) == components * len(vectors)
    if components:
        assert np.isclose(np.std([r.whitened for r in rows]), 1) and np.isclose(rows[0].explained, 1)
