"""Hard negatives against a plain search, and exact matrix products."""

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerscope.llm import hard_negatives
from ledgerscope.llm.strassen import multiply

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, x int"


def test_products():
    rng = np.random.default_rng(1)
    for shape in [(1, 1, 1), (3, 0, 2), (0, 4, 5), (40, 70, 33), (65, 64, 129), (5, 200, 90), (130, 130, 130)]:
        m, k, n = shape
        a, b = rng.integers(-2**28, 2**28, (m, k)), rng.integers(-2**28, 2**28, (k, n))
        assert np.array_equal(multiply(a, b, leaf=8), a @ b), shape


def plain_negatives(rows, is_anchor):
    best = {}
    for r in sorted((r for r in rows if None not in r[:3] and None not in r[1] and np.isfinite(r[1]).all()),
                    key=lambda r: (r[2], np.floor(np.float64(r[1]) * 256).tolist())):
        best.setdefault(r[0], (r[2], [int(np.floor(256 * float(np.float32(c)))) for c in r[1]]))

    def ranked(anchor, wanted):
        return sorted((-sum(p * q for p, q in zip(best[anchor][1], x)), i) for i, (label, x) in best.items()
                      if i != anchor and wanted(label))

    out = set()
    for anchor in filter(is_anchor, best):
        label = best[anchor][0]
        negatives = ranked(anchor, lambda other: other != label)
        for p, positive in ranked(anchor, lambda other: other == label)[:5]:
            window = [(i, -s) for s, i in negatives if 80 * -p <= 100 * -s <= 100 * -p][:5]
            out |= {(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(window, 1)}
    return out


def test_matches_plain_search(spark, monkeypatch):
    random.seed(3)
    # Few distinct components, so that many scores are equal.
    rows = [(i, [random.choice([-0.5, 0.25, 0.5, 0.123]) for _ in range(6)], random.randrange(3), "x", 1) for i in range(-5, 300)]
    rows += [(7, rows[0][1], 2, "x", 1), rows[20], (None, [1.0] * 6, 1, "x", 1), (900, None, 1, "x", 1),
             (910, [1.0, None], 1, "x", 1), (920, [float("nan")] * 6, 1, "x", 1), (930, [float("inf")] * 6, 1, "x", 1),
             (940, [1.0] * 6, None, "x", 1), (950, [], 1, "x", 1), (960, [0.5, 0.5], 1, None, None),
             (970, [0.5] * 6, 77, None, None)]
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 8)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 64)
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    want = plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 200 and sorted(map(tuple, got.collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0
