"""Connected components against a union-find, on chains and around a hub."""

import random

import pytest

from ledgerscope.operators import components


def plain(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("hub_rows", [5, 5000])
def test_components(spark, monkeypatch, hub_rows):
    monkeypatch.setattr(components.with_key_value, "__defaults__", (0.001, hub_rows))
    random.seed(hub_rows)
    chain = [(f"n{250 - i:03d}", f"n{249 - i:03d}") for i in range(250)]
    links = chain + [("hub", f"h{i}") for i in range(100)] + [(None, "x"), ("self", "self")]
    links += [(f"r{random.randrange(200)}", f"r{random.randrange(200)}") for _ in range(90)]
    got = components.connected_components(spark.createDataFrame(links, "src string, dst string"), "src", "dst")
    assert {r.node: r.component for r in got.collect()} == plain(links)
