"""Medians, shared senders, subtotals and contract sets against SQL and plain searches."""

import itertools
import random
from collections import Counter

import pytest

from ledgerscope import queries
from ledgerscope.operators import medians
from ledgerscope.plans import activity, approx, contracts
from ledgerscope.schemas import CONTRACTS, TRANSACTIONS
from tests.compare import assert_same, duck

CASES = [
    (queries.monthly_exact_medians, activity.MONTHLY_EXACT_MEDIANS_SQL),
    (queries.returning_senders_matrix, approx.RETURNING_SENDERS_MATRIX_SQL),
    (queries.activity_cube, contracts.ACTIVITY_CUBE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), duck(root), sql)


def test_medians_of_large_groups(spark):
    random.seed(12)
    # Numbers that differ only beyond a double's digits, and a group in which two numbers fill almost every row.
    groups = {"wide": [random.randrange(-10**37, 10**37) for _ in range(3000)],
              "close": [10**30 + random.randrange(5000) for _ in range(2001)],
              "two": [1] * 1000 + [2] * 1000 + [3], "skewed": [int(10 ** random.uniform(0, 30)) for _ in range(2500)],
              "one": [7], "equal": [5] * 1500, None: [4, 1, 3]}
    rows = [(g, str(v)) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v string").selectExpr("g", "cast(v as decimal(38,0)) v")
    for few in (50, 1_000_000):
        got = {r.g: int(r.v) for r in medians.exact_medians(table, ["g"], "v", few=few).collect()}
        assert got == {g: sorted(values)[(len(values) - 1) // 2] for g, values in groups.items()}
    assert medians.exact_medians(table.limit(0), ["g"], "v").count() == 0


def transactions(spark, rows):
    """Transactions of one wei from (sender, recipient, time)."""
    known = ({"hash": str(i), "from_address": a, "to_address": b, "value": "1", "block_timestamp": str(t)} for i, (a, b, t) in enumerate(rows))
    return spark.createDataFrame([tuple(r.get(n) for n in TRANSACTIONS.names) for r in known], TRANSACTIONS)


def test_shared_senders_beyond_the_sketch(spark):
    month = 31 * 86_400
    ranges = [(0, range(0, 20_000)), (1, range(15_000, 30_000)), (2, range(5))]
    tx = transactions(spark, [(str(i), "x", m * month) for m, senders in ranges for i in senders])
    got = [r.shared_senders for r in approx.returning_senders_matrix(tx, lg_entries=12).orderBy("month_a", "month_b").collect()]
    assert got[0] == pytest.approx(5_000, abs=4 * 30_000 / 2**6) and got[0] != 5_000
    assert got[1] <= 50 and got[2] == 0


def plain_sets(users, percent):
    needed = len(users) * percent
    out, size = {}, 2
    while True:
        counts = Counter(s for used in users.values() for s in itertools.combinations(sorted(used), size))
        found = {s: n for s, n in counts.items() if 100 * n >= needed}
        if not found:
            return out
        out |= found
        size += 1


def test_contract_sets(spark, sf001):
    random.seed(13)
    users = {f"s{i}": set(random.choices("abcdefgh", weights=[40, 30, 20, 10, 5, 2, 1, 1], k=random.randrange(1, 6))) for i in range(150)}
    rows = [(s, c, 1) for s, used in users.items() for c in used] * 2 + [("s1", "wallet", 1), ("other", "wallet", 1), ("s2", None, 1)]
    deployed = spark.createDataFrame([(c, "60", [], None, None, 1) for c in "abcdefghi"] * 2, CONTRACTS)
    for percent in (1, 10, 100):
        got = contracts.contracts_used_together(transactions(spark, rows), deployed, percent).collect()
        want = plain_sets(users, percent)
        assert {tuple(r.contracts): r.senders for r in got} == want and len(got) == len(want)
        assert all(r.share == r.senders / len(users) for r in got)
    assert contracts.contracts_used_together(transactions(spark, rows[:0]), deployed).count() == 0
    used = {}
    for sender, contract in duck(sf001).execute(f"""SELECT DISTINCT from_address, to_address FROM {activity.valid_tx('v', 'epoch')}
            WHERE to_address IN (SELECT address FROM contracts)""").fetchall():
        used.setdefault(sender, set()).add(contract)
    found = {tuple(r.contracts): r.senders for r in queries.contracts_used_together(spark, sf001).collect()}
    pairs = {s: n for s, n in found.items() if len(s) == 2}
    counts = Counter(p for c in used.values() for p in itertools.combinations(sorted(c), 2))
    assert pairs == {p: n for p, n in counts.items() if 100 * n >= len(used)}
