"""Whitened vectors against exact fractions and numpy's covariance."""

from __future__ import annotations

from fractions import Fraction
from math import floor, inf, nan

import numpy as np
import pytest

from fsledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def grid(vector) -> tuple[int, ...]:
    return tuple(floor(256 * float(np.float32(c))) for c in vector)


def test_components_of_correlated_vectors(spark):
    random = np.random.default_rng(4)
    mixed = random.normal(size=(700, 7)) @ random.normal(size=(7, 7)) + np.arange(7)
    vectors = [v.astype(np.float32).tolist() for v in mixed]
    vectors += [vectors[0]] * 300  # copies count once
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(-1, None, None), (-2, [1.0] * 6 + [None], ""), (-3, [nan] * 7, ""), (-4, [inf] + [0.0] * 6, "")]
    got = whitening.by_component(spark.createDataFrame(rows, SCHEMA), ["vec_id", "x"]).collect()
    assert len(got) == 4 * 1000

    distinct = sorted({grid(v) for v in vectors})
    n, sums = len(distinct), [sum(c) for c in zip(*distinct)]
    covariance = np.array([[float(sum(Fraction(n * a[i] - sums[i]) * (n * a[j] - sums[j]) for a in distinct) / n**3) for j in range(7)] for i in range(7)])
    variances, axes = (a[..., ::-1] for a in np.linalg.eigh(covariance))
    for r in got[::7]:
        x, k = grid(vectors[r.row.vec_id]), r.component - 1
        assert (r.n, r.deviation) == (n, sum((n * a - s) ** 2 for a, s in zip(x, sums)))
        assert abs(r.whitened) == pytest.approx(abs((np.array(x) - np.array(sums) / n) @ axes[:, k] / variances[k] ** 0.5), abs=1e-9)
        assert r.explained == pytest.approx(variances[k] / variances.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = [[2.0**31, 1.0, 0.0], [-(2.0**31), 0.0, 1.0], [3.0, 2.0**20, 7.0], [5.0, 5.0, 5.0]]
    got = whitening.by_component(spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>"), ["vec_id"], components=1).collect()
    exact = [[int(256 * c) for c in v] for v in vectors]
    sums = [sum(c) for c in zip(*exact)]
    assert {r.row.vec_id: int(r.deviation) for r in got} == {i: sum((4 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(exact)}


def test_odd_vectors(spark):
    found = lambda rows: whitening.by_component(spark.createDataFrame(rows, SCHEMA), ["vec_id"]).collect()
    assert found([]) == []
    assert found([(1, None, None), (2, [], None)]) == []
    assert len(found([(1, [3e38, 0.0], None), (2, [-3e38, 1.0], None)])) == 4
    equal = found([(1, [0.5, 1.0], None), (None, [0.5, 1.0], None)])
    assert [(r.component, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in equal] == [(1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    line = found([(1, [0.5, 1.0], None), (2, [1.0], None), (3, [0.0, 2.0], None)])  # the second is filled up: all on one line
    assert [r.whitened is None for r in sorted(line, key=lambda r: (r.component, r.row.vec_id))] == [False] * 3 + [True] * 3
