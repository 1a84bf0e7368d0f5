"""Whitened vectors against numpy over all rows at once."""

import random

import numpy as np
import pytest

from ledgerscope.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, n string"


@pytest.mark.parametrize("count_copies", [True, False])
def test_matches_plain_covariance(spark, count_copies):
    rng = np.random.default_rng(4)
    vectors = [[float(c) for c in v] for v in rng.normal(size=(200, 5)) * [1, 3, 2, 0.5, 0] + 0.3]
    # A third of all rows holds the same vector.
    rows = [(i, v, None, "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[0], 1, None) for i in range(100)]
    odd = [(1, None, 1, "x"), (2, [1.0, None, 1.0, 1.0, 1.0], 1, "x"), (3, [float("inf")] * 5, 1, "x"), (None, vectors[1], 1, "x")]
    rows += [rows[7], odd[3]]
    got = whitening.whiten(spark.createDataFrame(rows + odd[:3], SCHEMA), components=3, count_copies=count_copies).collect()
    assert len(got) == len(rows)
    x = np.floor(64 * np.float32([r[1] for r in rows]).astype(float)).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    y = fit - fit.mean(axis=0)
    variances = np.sort(np.linalg.eigvalsh(y.T @ y / len(fit)))[::-1]
    places = {}
    for r, row in zip(x.tolist(), rows):
        places.setdefault(row[0], set()).add(sum((len(fit) * c - int(s)) ** 2 for c, s in zip(r, fit.sum(axis=0))))
    for r in got:
        assert r.n == len(fit) and int(r.deviation) in places[r.vec_id] and r.identity_error < 1e-9
        assert r.explained == pytest.approx(variances[:3] / variances.sum())
    white = np.array([r.whitened for r in sorted(got, key=lambda r: (r.vec_id is None, r.vec_id))])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0]))
    # Distances between rows do not depend on the axes' signs.
    _, axes = np.linalg.eigh(y.T @ y / len(fit))
    plain = (x[order] - fit.mean(axis=0)) @ (axes[:, ::-1][:, :3] / np.sqrt(variances[:3]))
    assert np.abs(white) == pytest.approx(np.abs(plain), abs=1e-6)


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(1, [0.5, 0.25], 1, "x"), (2, [0.5, 0.25], 1, "x")], SCHEMA)
    assert [(r.whitened, int(r.deviation), r.n) for r in whitening.whiten(table).collect()] == [([], 0, 2)] * 2
    assert whitening.whiten(table.limit(0)).count() == 0
    assert [len(r.whitened) for r in whitening.whiten(table.union(spark.createDataFrame(
        [(3, [0.5], 1, "x"), (4, [], 1, "x")], SCHEMA))).collect()] == [2] * 4
