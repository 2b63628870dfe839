"""Whitening against NumPy's eigenvalue decomposition on small made-up vectors."""
import numpy as np
import pytest

from quarry.llm.whitening import leading_components, whiten_vectors

KIND = "vec_id bigint, embedding array<double>, n int, x string"


def expected(vectors, count=4):
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, turn = np.linalg.eigh(np.cov((fitted - sums / n).T, bias=True))
    variances, turn = variances[::-1], turn[:, ::-1]
    white = (x - sums / n) @ turn[:, :count] / np.sqrt(variances[:count])
    return n, ((n * x - sums) ** 2).sum(axis=1), white, variances[:count] / variances.sum()


def check(rows, ids, vectors, count=4):
    n, deviation, white, explained = expected(vectors, count)
    assert len(rows) == len(ids) * white.shape[1]
    for k in range(white.shape[1]):
        own = sorted((r for r in rows if r["component"] == k + 1), key=lambda r: r["vec_id"])
        got = np.array([r["whitened"] for r in own])
        want = white[np.argsort(ids, kind="stable"), k]
        assert np.allclose(got * np.sign(got @ want), want, atol=1e-9)
        assert [r["deviation"] for r in own] == deviation[np.argsort(ids, kind="stable")].tolist()
        assert {r["n"] for r in own} == {n} and np.allclose([r["explained"] for r in own], explained[k], rtol=1e-9)
    assert max(r["identity_error"] for r in rows) < 1e-9


def test_vectors_of_two_lengths_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    long = (rng.normal(size=(300, 12)) * np.linspace(3, 1, 12)).tolist()
    long += [long[0]] * 40
    short = rng.normal(size=(50, 3)).tolist()
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    rows = [(i, v, 1, "x") for i, v in enumerate(long + short + odd)]
    found = whiten_vectors(spark.createDataFrame(rows, KIND)).collect()
    check([r for r in found if r["vec_id"] < len(long)], np.arange(len(long)), long)
    check([r for r in found if r["vec_id"] >= len(long)], np.arange(len(short)) + len(long), short)


def test_tables_without_directions(spark):
    assert whiten_vectors(spark.createDataFrame([], KIND)).count() == 0
    assert whiten_vectors(spark.createDataFrame([(1, [1.0, 2.0], 1, "x")] * 3, KIND)).count() == 0
    line = [(i, [float(i), 2.0 * i, 5.0], 1, "x") for i in range(9)]
    found = whiten_vectors(spark.createDataFrame(line, KIND)).collect()
    assert {r["component"] for r in found} == {1} and len(found) == 9
    assert found[0]["explained"] == pytest.approx(1)


@pytest.mark.parametrize("deviations", [np.logspace(0, -3, 40), [5, 5, 3, 3, 1, 1, 1, 1], [2] * 6, [7, 0, 0, 0, 0], [4, 4, 4, 0, 0, 0]])
def test_components_equal_decomposition(deviations):
    rng, width = np.random.default_rng(1), len(deviations)
    x = np.linalg.qr(rng.normal(size=(90, width)))[0] * deviations @ np.linalg.qr(rng.normal(size=(width, width)))[0]
    found, directions = leading_components(lambda q: x.T @ (x @ q), width, 4)
    assert np.allclose(found, sorted(deviations, reverse=True)[:4], atol=1e-6)
    assert np.allclose(directions.T @ directions, np.eye(4), atol=1e-9)
    assert np.allclose(np.linalg.norm(x @ directions, axis=0), found, atol=1e-6)
