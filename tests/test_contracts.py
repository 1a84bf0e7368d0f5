"""Contract reports against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.plans import contracts as C
from tests.compare import assert_same, duck

CASES = [
    (queries.contract_value_totals, C.CONTRACT_VALUE_TOTALS_SQL),
    (queries.top_contracts, C.TOP_CONTRACTS_SQL),
    (queries.monthly_contract_gas, C.MONTHLY_CONTRACT_GAS_SQL),
    (queries.monthly_top_contract_gas, C.MONTHLY_TOP_CONTRACT_GAS_SQL),
    (queries.contract_payments, C.CONTRACT_PAYMENTS_SQL),
    (queries.monthly_top_contracts_rank, C.MONTHLY_TOP_CONTRACTS_RANK_SQL),
    (queries.contract_vs_wallet_monthly, C.CONTRACT_VS_WALLET_MONTHLY_SQL),
    (queries.token_contract_activity_monthly, C.TOKEN_CONTRACT_ACTIVITY_MONTHLY_SQL),
    (queries.contract_deployments_monthly, C.CONTRACT_DEPLOYMENTS_MONTHLY_SQL),
    (queries.bytecode_clone_groups, C.BYTECODE_CLONE_GROUPS_SQL),
    (queries.function_selector_popularity, C.FUNCTION_SELECTOR_POPULARITY_SQL),
    (queries.top_contract_gas_by_address, C.TOP_CONTRACT_GAS_BY_ADDRESS_SQL),
    (queries.listed_address_transactions, C.LISTED_ADDRESS_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), duck(root), sql)


def test_listed_addresses_match_gas_series(spark, sf001):
    listed = queries.listed_address_transactions(spark, sf001)
    top = {r["address"] for r in queries.top_contracts(spark, sf001).collect()}
    assert listed.count() > 0
    assert {r["to_address"] for r in listed.select("to_address").distinct().collect()} <= top


def test_top_ten_equals_head_of_totals(spark, sf001):
    totals = queries.contract_value_totals(spark, sf001).orderBy(
        F.col("total_value").desc(), "address").limit(10)
    top = queries.top_contracts(spark, sf001)
    assert [(r.address, r.total_value) for r in totals.collect()] == [
        (r.address, r.total_value) for r in top.collect()]


def test_split_series_pools_back(spark, sf001):
    split = queries.top_contract_gas_by_address(spark, sf001).collect()
    pooled = {r.month: r.avg_gas for r in queries.monthly_top_contract_gas(spark, sf001).collect()}
    by_month = {}
    for r in split:
        n, g = by_month.get(r.month, (0, 0.0))
        by_month[r.month] = (n + r.pairs, g + r.avg_gas * r.pairs)
    assert set(by_month) == set(pooled)
    for m, (n, g) in by_month.items():
        assert abs(g / n - pooled[m]) <= 1e-9 * pooled[m]
