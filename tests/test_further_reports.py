"""Enclosed calls, fee pressure and the address directory against SQL and a plain search."""

import random

import pytest

from ledgerscope import queries
from ledgerscope.plans import blocks, directory, frontrunning, release
from ledgerscope.schemas import CONTRACTS, TRANSACTIONS


def test_enclosed_calls(spark):
    random.seed(14)
    # Calls share indices here, so that equal ones on either side are looked past.
    calls = [(f"h{i:03}", random.choice("abcd"), random.choice("xyz"), random.randrange(2), random.randrange(9)) for i in range(120)]
    rows = [{"hash": h, "from_address": a, "to_address": c, "block_number": b, "transaction_index": at} for h, a, c, b, at in calls]
    tx = spark.createDataFrame([tuple(r.get(n) for n in TRANSACTIONS.names) for r in rows + rows[:9]], TRANSACTIONS)
    deployed = spark.createDataFrame([(c, "60", [], None, None, 1) for c in "xxy"], CONTRACTS)
    want = set()
    for h, victim, c, b, at in calls:
        for attacker in "abcd":
            own = [(i, x) for x, a, to, block, i in calls if (a, to, block) == (attacker, c, b)]
            before, after = [s for s in own if s[0] < at], [s for s in own if s[0] > at]
            if c != "z" and attacker != victim and before and after:
                front = min(x for i, x in before if i == max(before)[0])
                want.add((h, attacker, victim, b, c, front, min(after)[1]))
    got = [tuple(r) for r in frontrunning.sandwiched_transactions(tx, deployed).collect()]
    assert set(got) == want and len(got) == len(want) > 50
