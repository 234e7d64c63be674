import math
from fractions import Fraction

import numpy as np
import pytest

from lakemill.llm import whitening
from lakemill.llm.spectral import components


def same_components(matrix):
    values, axes = components(matrix)
    size = max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-13 * size
    assert np.abs(matrix @ axes - axes * values).max() < 1e-13 * size
    assert np.abs(axes.T @ axes - np.eye(len(matrix))).max() < 1e-13


@pytest.mark.parametrize("values", [[1.0], [1, 2, 3], [5] * 9 + [1] * 6 + [0] * 3, [0] * 4, [1e8, 1, 1e-3, 1e-3], list(range(60))])
def test_components_solve_the_eigenvalue_equation(values):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    turned = turn @ np.diag(np.array(values, float)) @ turn.T
    same_components((turned + turned.T) / 2)
    same_components(np.diag(np.array(values, float)))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    made = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * [1, 1, .5, .2, 3, .1]).tolist()
    odd = [None, [], [1.0] * 5, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf, *[0.0] * 5], [1e30] * 6]
    return [(i % 290, v, f"x{i}") for i, v in enumerate(made + made[:20] + odd)], 320


def test_matches_a_plain_computation(spark, vectors):
    rows, n = vectors
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(7)
    got = whitening.whiten(table.withColumn("name", table.n), most=4).collect()
    assert len(got) == n and got[0].asDict().keys() == {"vec_id", "name", "whitened", "explained", "n", "deviation", "identity_error"}
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for _, v, _ in rows[:n]])
    apart = x - x.mean(0)
    covariance = apart.T @ apart / n
    values, axes = np.linalg.eigh(covariance)
    want = apart @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    by_name = {r.name: r for r in got}
    found = np.array([by_name[f"x{i}"].whitened for i in range(n)])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert np.abs(found.T @ found / n - np.eye(4)).max() < 1e-9
    assert np.allclose(got[0].explained, values[:1:-1] / np.trace(covariance))
    assert {r.n for r in got} == {n} and 0 <= got[0].identity_error < 1e-9
    sums = x.sum(0)
    assert all(by_name[f"x{i}"].deviation == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) for i in range(n))


def test_deviation_is_exact_beyond_64_bits():
    x, n = np.array([[1_000_003, 999_990], [1_000_000, 1 << 40]]), 10 ** 10
    sums = np.array([1_000_001 * n + 7, 1_000_000 * n - 3])
    want = [sum((n * (Fraction(int(c)) - Fraction(int(s), n))) ** 2 for c, s in zip(row, sums)) for row in x]
    assert whitening.Centre(n, sums).deviation(x) == want


def test_constant_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same).collect()] == [([], 0)] * 3
    assert whitening.whiten(same.where("vec_id < 0")).count() == 0
    assert whitening.whiten(same.selectExpr("vec_id", "null as embedding")).count() == 0
