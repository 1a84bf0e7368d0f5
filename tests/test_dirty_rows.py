"""Core reports on small hand-made tables with dirty rows, against plain Python."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from ledgerscope.plans import activity, blocks, contracts, scams
from ledgerscope.schemas import BLOCKS, CONTRACTS, SCAMS, TRANSACTIONS
from ledgerscope.sources.delimited import EXPORT_LINE_FIELDS_SQL, export_line_fields
from tests.compare import assert_same, duck

A, B, C = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
A_MIXED = "0x" + "A" * 40
JAN_END, FEB_START = 1517443199, 1517443200  # last second of 2018-01, first second of 2018-02 (UTC)


def _tx(i, to, value, gas="21000", price="20", ts=str(JAN_END)):
    row = dict.fromkeys([f.name for f in TRANSACTIONS.fields])
    row.update(hash=f"0x{i:064x}", nonce=i, block_hash="0x" + "0" * 64, block_number=i, transaction_index=0,
               from_address=C, to_address=to, value=value, gas=gas, gas_price=price, input="0x",
               block_timestamp=ts, transaction_type=0)
    return row


# Dirty values as the export delivers them: padding, signs, decimals, exponents, hex, empty, null, too long.
ROWS = [
    _tx(1, A, "10"), _tx(2, A, " 7 "), _tx(3, A, "-7"), _tx(4, A, "1.5"), _tx(5, A, "1e21"),
    _tx(6, A, ""), _tx(7, A, None), _tx(8, A, "9" * 41), _tx(9, A_MIXED, "100"), _tx(10, B, "5", ts=str(FEB_START)),
    _tx(11, B, "5", gas="0x5208"), _tx(12, B, "3", price="20.5"), _tx(13, None, "4"),
    _tx(14, B, str(2 ** 70), ts="2018-01-31 23:59:59 UTC"), _tx(15, C, "12", ts=str(FEB_START)),
]
ROWS.append(dict(ROWS[0]))  # an exact repeat counts twice

CONTRACT_ROWS = [
    {"address": A, "bytecode": "0x60", "function_sighashes": [], "is_erc20": True, "is_erc721": None, "block_number": 1},
    {"address": A, "bytecode": "0x60", "function_sighashes": [], "is_erc20": True, "is_erc721": None, "block_number": 1},
    {"address": B, "bytecode": "0x61", "function_sighashes": ["0x12345678"], "is_erc20": False, "is_erc721": False,
     "block_number": 2},
]

SCAM_ROWS = [
    {"id": "id", "name": "name", "url": "url", "coin": "coin", "category": "category", "subcategory": None,
     "address": "addresses", "status": "status"},
    {"id": "0012", "name": "x", "url": "http://example.test", "coin": "ETH", "category": "Phishing",
     "subcategory": None, "address": A, "status": "Active"},
    {"id": "12", "name": "x", "url": "http://example.test", "coin": "ETH", "category": "Phishing",
     "subcategory": None, "address": B, "status": "Active"},
    {"id": "13", "name": "y", "url": "http://example.test", "coin": "ETH", "category": "phishing ",
     "subcategory": None, "address": B, "status": None},
]


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(ROWS, TRANSACTIONS), spark.createDataFrame(CONTRACT_ROWS, CONTRACTS),
            spark.createDataFrame(SCAM_ROWS, SCAMS))


def _valid_value_rows():
    # Rows whose value and timestamp are integer text, by the rule stated in plain Python.
    out = []
    for r in ROWS:
        v, t = (r["value"] or "").strip(), (r["block_timestamp"] or "").strip()
        if v.lstrip("+-").isdigit() and len(v.lstrip("+-")) <= 38 and v.count("-") + v.count("+") <= 1 \
                and t.isdigit():
            out.append((r, int(v), int(t)))
    return out


def test_monthly_counts_and_means(tables):
    tx, _, _ = tables
    rows = _valid_value_rows()
    months = Counter(date(2018, 1, 1) if t <= JAN_END else date(2018, 2, 1) for _, _, t in rows)
    got = {r.month: r.tx_count for r in activity.monthly_tx_count(tx).collect()}
    assert got == dict(months)
    sums = defaultdict(int)
    for _, v, t in rows:
        sums[date(2018, 1, 1) if t <= JAN_END else date(2018, 2, 1)] += v
    means = {r.month: r.avg_value for r in activity.monthly_avg_value(tx).collect()}
    assert means == {m: sums[m] / months[m] for m in months}


def test_top_contracts_doubles_repeated_contract_rows(tables):
    tx, con, _ = tables
    totals = defaultdict(int)
    for r, v, _ in _valid_value_rows():
        copies = sum(1 for c in CONTRACT_ROWS if c["address"] == r["to_address"])
        totals[r["to_address"]] += v * copies
    want = sorted(((a, t) for a, t in totals.items() if any(c["address"] == a for c in CONTRACT_ROWS)),
                  key=lambda x: (-x[1], x[0]))
    got = [(r.address, int(r.total_value)) for r in contracts.top_contracts(tx, con).collect()]
    assert got == want
    assert A_MIXED not in dict(got)


def test_scam_ids_compare_as_integers(tables):
    tx, _, sc = tables
    got = {r.scam_id: r.total_value for r in scams.top_scam_ids(tx, sc).collect()}
    assert set(got) == {12, 13}
    categories = {r.category for r in scams.top_scam_categories(tx, sc).collect()}
    assert categories == {"Phishing", "phishing "}
    assert [r.total_value for r in scams.monthly_category_value(tx, sc, "Phishing").collect()] == [
        Decimal(10 + 7 - 7 + 10 + 3), Decimal(5)]  # A in January (repeat included), B's 3 with a bad price


def test_top_miners_sizes(spark):
    rows = []
    for i, (miner, size) in enumerate([("m1", "100"), ("m1", " 50 "), ("m2", "NaN"), ("m2", "123.0"), ("m2", ""),
                                        ("m3", "150"), ("m4", "150")]):
        r = dict.fromkeys([f.name for f in BLOCKS.fields])
        r.update(number=i, hash=f"0x{i:064x}", miner=miner, size=size, timestamp=JAN_END, gas_limit=1, gas_used=1,
                 transaction_count=0)
        rows.append(r)
    got = [(r.rank, r.miner, r.total_size) for r in blocks.top_miners(spark.createDataFrame(rows, BLOCKS)).collect()]
    assert got == [(1, "m1", 150), (2, "m3", 150), (3, "m4", 150)]


def test_export_line_fields_matches_sql(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/tx_export_lines.parquet")
    assert_same(export_line_fields(lines), duck(sf001), EXPORT_LINE_FIELDS_SQL)
