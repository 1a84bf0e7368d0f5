"""Cohorts, statements, lifetimes, report lags, refreshed figures and traced money."""

import random

import pytest

from ledgerscope import queries
from ledgerscope.plans import contracts, scams, trace


def _chains(payments, scam):
    """Every chain by plain search: first and last payment and the fewest payments between them."""
    found = {}
    for first in payments:
        waiting, seen = [(first, 1)], {first}
        for last, hops in waiting:
            found[first, last] = min(hops, found.get((first, last), hops))
            for nxt in payments:
                if nxt[0] == last[1] and nxt[2:] > last[2:] and nxt not in seen:
                    seen.add(nxt)
                    waiting.append((nxt, hops + 1))
    out = {}
    for (first, last), hops in found.items():
        if last[1] in scam and first[0] not in scam:
            old = out.get(("to_scam", first[0]), (hops, first[2]))
            out["to_scam", first[0]] = min(hops, old[0]), max(first[2], old[1])
        if first[0] in scam and last[1] not in scam:
            old = out.get(("from_scam", last[1]), (hops, last[2]))
            out["from_scam", last[1]] = min(hops, old[0]), min(last[2], old[1])
    return {(*key, *value) for key, value in out.items()}


def test_trace_matches_plain_search(spark):
    draw = random.Random(5)
    payments = [(f"a{draw.randrange(14)}", f"a{draw.randrange(14)}", draw.randrange(25), draw.randrange(3))
                for _ in range(45)] + [(f"c{i}", f"c{i + 1}", 100 + i, 0) for i in range(6)]
    rows = [(*p, "5") for p in payments * 2] + [("a1", "zero", 3, 0, "0"), ("a1", None, 3, 0, "7"), ("a1", "b", 3, 0, "x")]
    tx = spark.createDataFrame(rows, "from_address string, to_address string, block_number bigint, "
                                     "transaction_index bigint, value string")
    listed = spark.createDataFrame([("1", "a1"), ("01", "a2"), ("2", "c3"), ("id", "a5"), ("3", None)],
                                   "id string, address string")
    got = [tuple(row) for row in trace.scam_money_trace(tx, listed).collect()]
    assert len(got) == len(set(got)) and set(got) == _chains(payments, {"a1", "a2", "c3"})
    assert trace.scam_money_trace(tx.limit(0), listed).count() == 0
