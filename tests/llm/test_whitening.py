import math
import random

import numpy as np
import pytest

from cohort_stats.llm import whitening as wh

SCHEMA = "key bigint, embedding array<float>, x string, n int"


def result(spark, rows):
    counted = wh.counted(spark.createDataFrame([(k, v, "clash", 1) for k, v in rows], SCHEMA).repartition(3))
    return wh.whiten(counted, wh.fit_whitening(counted), keep=["key"]).collect()


def test_equals_plain_eigenvectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(10 * j, 1 + j) for j in range(7)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies count once in the fit
    bad = [(2000, None), (2001, [None] * 7), (2002, [math.nan] * 7), (2003, [1.0] * 6 + [-math.inf])]
    found = result(spark, rows + bad)

    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] for _, v in rows], np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    whitened = (x - sums / n) @ vectors / np.sqrt(values)
    total = np.trace(np.cov(fit.T, bias=True))
    by_key = {(r.key, r.component): r for r in found}
    assert len(found) == len(by_key) == 4 * len(rows)
    signs = [math.copysign(1, by_key[0, c + 1].whitened * whitened[0, c]) for c in range(4)]
    for at, (key, _) in enumerate(rows):
        for c in range(4):
            r = by_key[key, c + 1]
            assert r.n == n and r.deviation == ((n * x[at] - sums) ** 2).sum()
            assert r.whitened * signs[c] == pytest.approx(whitened[at, c], abs=1e-9)
            assert r.explained == pytest.approx(values[c] / total, rel=1e-9)
            assert r.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(1, [1e6, 3.0]), (2, [-1e6, 3.5]), (3, [2e6, 0.25]), (4, [1e12, 0.0])]
    x = [[math.floor(256 * float(np.float32(c))) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x)]
    exact = [sum((4 * c - s) ** 2 for c, s in zip(v, sums)) for v in x]
    found = {r.key: r.deviation for r in result(spark, rows)}
    assert found == {k: e if e < 2**63 else None for k, e in zip((1, 2, 3, 4), exact)}


def test_fewer_components_and_no_rows(spark):
    assert {r.component for r in result(spark, [(1, [1.0, 5.0]), (2, [2.0, 5.0])])} == {1}
    assert result(spark, [(1, [1.0, 5.0]), (2, [1.0, 5.0])]) == []
    assert result(spark, [(1, []), (2, None)]) == []
    assert result(spark, []) == []


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 1], [9, 4, 4, 4, 4, 0], [1e8, 1, 1e-2, 1e-6, 1e-7], [3], [0, 0]])
def test_clustered_spread_and_missing_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, vectors = wh.largest_eigenpairs((matrix + matrix.T) / 2, 4)
    expected = [v for v in sorted(values, reverse=True)[:4] if v > 1e-11 * max(values)]
    assert found == pytest.approx(expected, rel=1e-4)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12 * max(values))
