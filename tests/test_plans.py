"""Plan checks: reports stay in the JVM, read only the columns they use and push filters down."""

import contextlib
import io

import pytest

from ledgerscope import queries


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", ["monthly_tx_count", "top_contracts", "monthly_avg_gas_price", "top_scam_ids"])
def test_transactions_scan_is_pruned(spark, sf001, name):
    plan = _plan(getattr(queries, name)(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transactions" in line]
    assert scans
    for line in scans:
        assert "input" not in line.split("ReadSchema:")[1]
        assert "from_address" not in line.split("ReadSchema:")[1]


def test_recipient_filter_reaches_scan(spark, sf001):
    plan = _plan(queries.top_contracts(spark, sf001))
    assert "PushedFilters: [IsNotNull(to_address)]" in plan
