"""Families of nearly equal bytecodes against all pairs."""

import random

import pytest

from ledgerscope import queries
from ledgerscope.plans import clones
from ledgerscope.schemas import CONTRACTS


def plain_families(codes):
    """Families over all pairs of (address, bytecode)."""
    parts = {a: {c[i:i + 16] for i in range(max(1, len(c) - 15))} for a, c in codes.items()}
    family = {a: a for a in codes}
    for a in sorted(codes):
        for b in codes:
            if family[a] != family[b] and 10 * len(parts[a] & parts[b]) >= 9 * len(parts[a] | parts[b]):
                low, high = sorted((family[a], family[b]))
                family = {k: low if f == high else f for k, f in family.items()}
    sizes = {f: list(family.values()).count(f) for f in family.values()}
    return {(a, f, sizes[f]) for a, f in family.items() if sizes[f] > 1}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_tables(spark, request, tables):
    root = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{root}/contracts.parquet").select("address", "bytecode").distinct().collect()
    assert {tuple(r) for r in queries.bytecode_near_clones(spark, root).collect()} == plain_families(dict(map(tuple, rows)))


def test_chains_and_crowded_buckets(spark, monkeypatch):
    random.seed(9)
    codes = {"0x00": "", "0x01": "60", "0x02": "60", "0x03": "é" * 16, "0x04": "é" * 17}
    for family in range(6):
        code = random.choices("0123456789abcdef", k=1500)
        # Each version changes a place of the one before, so the first and the last are not alike.
        for version in range(12):
            codes[f"0xf{family}{version:02}"] = "".join(code)
            code[random.randrange(len(code))] = "x"
            code[random.randrange(len(code))] = "y"
    rows = [(a, c, None, None, None, 1) for a, c in codes.items()]
    table = spark.createDataFrame(rows + rows[:9], CONTRACTS)
    want = plain_families(codes)
    for bucket_rows in (20_000, 5):
        monkeypatch.setattr(clones, "BUCKET_ROWS", bucket_rows)
        assert {tuple(r) for r in clones.bytecode_near_clones(table).collect()} == want
    assert len(want) > 60 and clones.bytecode_near_clones(table.limit(0)).count() == 0


def test_few_texts_of_a_family_are_compared(spark, monkeypatch):
    random.seed(5)
    code, codes, compared = random.choices("0123456789abcdef", k=1500), [], []
    for i in range(80):
        changed = list(code)
        changed[random.randrange(len(code))] = "x"
        codes.append((f"0x{i:02}", "".join(changed), None, None, None, 1))
    alike = clones._alike

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return alike(pairs, *rest)

    monkeypatch.setattr(clones, "_alike", counted)
    found = clones.bytecode_near_clones(spark.createDataFrame(codes, CONTRACTS)).collect()
    assert {tuple(r) for r in found} == {(c[0], "0x00", 80) for c in codes}
    assert sum(compared) < 5 * len(codes)
