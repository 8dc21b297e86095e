"""Whitened components against floating-point eigenvectors, and exact polynomials."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tillwright.llm.whitening import ROOT_BITS, characteristic_polynomial, cross_products, largest_roots, whiten


def _polynomial(matrix):
    """By the trace recurrence of Faddeev and LeVerrier, in fractions."""
    size = len(matrix)
    found, m = [Fraction(1)], np.zeros((size, size), object)
    for k in range(1, size + 1):
        m = matrix @ m + found[-1] * np.eye(size, dtype=int).astype(object)
        found.append(-sum((matrix @ m).diagonal()) / Fraction(k))
    return [int(c) for c in found]


def test_polynomial_and_roots(spark):
    rng = np.random.default_rng(3)
    for size, rank in ((1, 1), (4, 4), (7, 3), (9, 9)):
        x = rng.integers(-(10**6), 10**6, (rank, size))
        matrix = cross_products(x).astype(object)
        coefficients = characteristic_polynomial(spark, matrix)
        assert coefficients == _polynomial(matrix)
        roots = [r / 2**ROOT_BITS for r in largest_roots(coefficients, size)]
        assert len(roots) == rank
        assert roots == pytest.approx(sorted(np.linalg.eigvalsh(matrix.astype(float)))[::-1][:rank], rel=1e-9)
    # Equal roots count as often as they occur; a root may be a whole number.
    assert largest_roots(_polynomial(np.diag([5, 5, 0, 2]).astype(object)), 4) == [5 << ROOT_BITS, 5 << ROOT_BITS, 2 << ROOT_BITS]


def test_sums_stay_exact():
    for scale in (1, 10**7, 10**12):
        x = np.array([[3, -5], [7, 11]], np.int64) * scale
        assert (cross_products(x).astype(object) == x.astype(object).T @ x.astype(object)).all()


def _expected(vectors, most):
    x = np.floor(np.array(vectors, float) * 1024)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:most]
    return centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum(), x


def test_components_match_eigenvectors(spark):
    rng = np.random.default_rng(11)
    vectors = (rng.normal(size=(300, 10)) * np.linspace(0.1, 2, 10)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 9 + [None], [float("nan")] * 10, [float("inf")] * 10, [1.0, 2.0]]
    rows = [(k, v, "x") for k, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").repartition(5)
    found = whiten(table).collect()
    expected, explained, x = _expected(vectors, 8)
    assert len(found) == 300 * 8 and {r.vec_id for r in found} == set(range(300))
    got = np.zeros((300, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 300 and 0 <= r.identity_error < 1e-9
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
    signs = np.sign((got * expected).sum(axis=0))
    assert np.abs(got * signs - expected).max() < 1e-8
    whole = x.astype(int).astype(object) + 100000
    deviation = ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert all(deviation[r.vec_id] == r.deviation for r in found)


def test_equal_variances_and_copies(spark):
    # The corners of a cube have the same variance in every direction.
    corners = [[float(a), float(b), float(c)] for a in (0, 1) for b in (0, 1) for c in (0, 1)] * 2
    table = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in whiten(table).collect():
        found[r.vec_id][r.component] = r.whitened
        assert r.explained == pytest.approx(1 / 3) and r.identity_error < 1e-9
    assert len(found) == 16 and all(found[k] == found[k + 8] for k in range(8))


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema)).count() == 0
