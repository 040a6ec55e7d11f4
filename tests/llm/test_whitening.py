import numpy as np
import pytest

from ledgerloom.llm.whitening import components, embeddings_whitened, polar_factor, whiten

VECTORS = "vec_id bigint, embedding array<float>, white string"


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return (q * values) @ q.T


def test_polar_factor_holds_the_signs():
    a = symmetric([5, 1e-9, -2, -1e-3, 7])
    signs = polar_factor(a)
    values, vectors = np.linalg.eigh(a)
    assert np.allclose(signs, (vectors * np.sign(values)) @ vectors.T, atol=1e-6)
    assert np.allclose(signs @ signs, np.eye(5), atol=1e-13)


@pytest.mark.parametrize("a", [
    symmetric(np.geomspace(1, 1e-8, 60)), symmetric([3, 3, 3, 1, 1, 0, 0, 0]), np.diag([1.0, 2, 3]), np.diag([0.0] * 4),
    np.eye(6), np.array([[1, 0.5], [0.5, 1]]), np.array([[2.0]]), symmetric(np.r_[1000, np.linspace(1, 2, 200)]),
], ids=str)
def test_components_are_the_largest_eigenvalues_and_their_vectors(a):
    for most in (1, 3, len(a)):
        values, vectors = components(a, most)
        expected = np.linalg.eigvalsh(a)[::-1][:most]
        assert values == pytest.approx(expected, abs=1e-13 * max(1, np.linalg.norm(a)))
        assert np.allclose(vectors.T @ vectors, np.eye(len(expected)), atol=1e-13)
        assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * max(1, np.linalg.norm(a)))


def brute_force(vectors):
    """Plain arithmetic over all distinct vectors at once."""
    fit = sorted({tuple(int(np.floor(64 * float(c))) + 1000000 for c in v) for v in vectors})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    spread = np.cov(np.array(fit).T, bias=True)
    values, components = np.linalg.eigh(spread)
    return n, sums, values[::-1], components[:, ::-1], np.trace(spread)


def test_whitened_vectors_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((400, 20)) * np.linspace(0.2, 3, 20)).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20, [1.0, 2.0]]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(good)] + [(1000 + k, v, None) for k, v in enumerate(odd)] + [(0, good[0].tolist(), "x")]
    found = whiten(spark.createDataFrame(rows, VECTORS).repartition(5), most=16, name="w").collect()
    assert len(found) == len(rows) and all((row.w is None) == (row.vec_id >= 1000) for row in found)
    n, sums, values, vectors, trace = brute_force(good)
    assert n == 399
    signs = None
    for row in found:
        if row.w is not None:
            x = [int(np.floor(64 * float(c))) + 1000000 for c in row.embedding]
            assert row.w.n == n and row.w.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums))
            expected = (np.array(x) - np.array(sums) / n) @ vectors[:, :16] / np.sqrt(values[:16])
            signs = np.sign(expected * row.w.whitened) if signs is None else signs
            assert np.allclose(np.array(row.w.whitened) * signs, expected, atol=1e-7)
            assert np.allclose(row.w.explained, values[:16] / trace) and row.w.identity_error < 1e-9


@pytest.mark.parametrize("vectors, kept", [([], 0), ([None], 0), ([[1.0, 2.0]] * 3, 0), ([[0.0, 1.0], [1.0, 1.0]], 1),
                                           ([[1e4, 0.0], [-1e4, 1.0], [0.0, 5.0]], 2),
                                           ([[1e12, 0.0], [-1e12, 1.0], [0.0, 5.0]], 1)], ids=str)
def test_small_tables(spark, vectors, kept):
    rows = whiten(spark.createDataFrame([(1, v, None) for v in vectors], VECTORS)).collect()
    assert len(rows) == len(vectors)
    assert all(row[-1] is None or len(row[-1].whitened) == len(row[-1].explained) == kept for row in rows)


def test_query_returns_a_row_per_vector_and_component(spark, odd):
    found = embeddings_whitened(spark, odd).toPandas()
    assert sorted(found["component"].unique()) == list(range(1, 17)) and found["identity_error"].max() < 1e-9
    usable = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").count()
    assert len(found) == 16 * usable and not found.isna().any(axis=None)
