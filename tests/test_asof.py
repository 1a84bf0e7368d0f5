"""The as-of join against a plain search."""

import random

from ledgerscope.operators import asof, components


def test_matches_plain_search(spark, monkeypatch):
    random.seed(8)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(i, random.choice(keys), random.choice([None, *range(12)]), "x") for i in range(400)]
    rows += rows[:5]
    events = [(random.choice(keys), random.choice([None, *range(12)]), random.randrange(4), random.randrange(3)) for _ in range(30)]
    table = spark.createDataFrame(rows, "id int, k string, t int, event string")
    known = spark.createDataFrame(events, "k string, t int, v int, w int")

    def latest(k, t):
        before = [(-e[1], e[2], e[3]) for e in events if e[0] == k and e[1] is not None and e[1] < t]
        return (-min(before)[0], *min(before)[1:]) if before else (None, None, None)

    want = sorted(((*r, *latest(r[1], r[2])) for r in rows if r[1] is not None and r[2] is not None), key=repr)
    assert any(r[-1] is None for r in want)
    # Also with keys and steps that are looked up by broadcast because they hold many rows.
    for hub_rows in (5_000, 3):
        monkeypatch.setattr(components.with_key_value, "__defaults__", (components.HUB_SHARE, hub_rows))
        got = asof.join_latest_before(table, known, "k", "t", ["v", "w"])
        assert got.columns == ["id", "k", "t", "event", "event_step", "v", "w"]
        assert sorted((tuple(r) for r in got.collect()), key=repr) == want
    assert asof.join_latest_before(table.limit(0), known, "k", "t", ["v"]).count() == 0
    assert asof.join_latest_before(table, known.limit(0), "k", "t", ["v"]).filter("v is null").count() == len(want)
