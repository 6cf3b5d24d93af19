"""Rank-one updates and whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from sondage.llm.whitening import Spectrum, secular_roots, whiten


def test_secular_roots_solve_the_equation():
    draw = np.random.default_rng(1)
    poles = np.sort(draw.pareto(0.5, 40))
    weights = draw.pareto(0.3, 40) * 1e-3
    roots = np.linalg.eigvalsh(np.diag(poles) + np.sqrt(np.outer(weights, weights)))
    assert np.allclose(poles - np.diag(secular_roots(poles, weights)), roots, rtol=1e-9)


@pytest.mark.parametrize("size, n", [(1, 5), (6, 4), (20, 300)])
def test_updates_and_merges_equal_a_dense_decomposition(size, n):
    draw = np.random.default_rng(size)
    rows = np.floor(64 * draw.normal(size=(n, size)) * np.linspace(0, 2, size))  # one direction without variance
    rows[: n // 3] = rows[0]
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    whole, parts = Spectrum(size), [Spectrum(size) for _ in range(3)]
    for k, x in enumerate(rows):
        whole.add(x)
        parts[k % 2].add(x)
    merged = Spectrum.from_row(parts[2].merge(parts[0]).merge(parts[1]).to_row())
    for s in (whole, merged):
        assert s.n == n and np.allclose(s.mean, rows.mean(0)) and np.allclose(s.vectors.T @ s.vectors, np.eye(size), atol=1e-9)
        assert np.allclose(s.vectors * s.values @ s.vectors.T, scatter, atol=1e-7 * max(scatter.max(), 1))


def test_whitened_vectors(spark):
    draw = np.random.default_rng(7)
    rows = draw.normal(size=(400, 20)) @ draw.normal(size=(20, 20))
    rows[50:90] = rows[50]
    table = [(k, x.tolist(), 0.5) for k, x in enumerate(rows)]
    odd = [(-1, None, 1.0), (-2, [None] * 20, 1.0), (-3, [float("nan")] * 20, None), (-4, [float("inf")] * 20, 1.0), (-5, [], 1.0), (-6, [1.0], 1.0)]
    vectors = spark.createDataFrame(table + odd, "id int, embedding array<double>, n double").repartition(5)
    out = whiten(vectors).collect()
    grid = np.floor(64 * rows).astype(int)
    fit = np.unique(grid, axis=0)
    n, total = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(out) == 400 * 16 and {r.n for r in out} == {n} and out[0].identity_error < 1e-9
    for r in out:
        k, direction = r["row"].id, directions[:, -r.component]
        assert int(r.deviation) == sum(int(d) ** 2 for d in n * grid[k] - total)
        assert np.isclose(abs(r.whitened), abs((grid[k] - total / n) @ direction) / np.sqrt(values[-r.component]), atol=1e-7)
        assert np.isclose(r.explained, values[-r.component] / values.sum())
    signs = {(r.component, np.sign(r.whitened * ((grid[r["row"].id] - total / n) @ directions[:, -r.component]))) for r in out if abs(r.whitened) > 1e-6}
    assert len(signs) == 16  # one sign for all rows of a component


def test_nothing_to_whiten(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "id int, v array<float>")
    assert whiten(same, "v").collect() == [] and whiten(same.limit(0), "v").collect() == []
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [1.0, 5.0])], "id int, v array<float>")
    assert {(r["row"].id, r.component) for r in whiten(line, "v").collect()} == {(1, 1), (2, 1), (3, 1)}
