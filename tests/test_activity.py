"""Transaction activity reports against their SQL statements, on two table sets."""

import pytest

from ledgerscope import queries
from ledgerscope.plans import activity as A
from tests.compare import assert_same, duck

CASES = [
    (queries.monthly_tx_count, A.MONTHLY_TX_COUNT_SQL),
    (queries.monthly_avg_value, A.MONTHLY_AVG_VALUE_SQL),
    (queries.monthly_value_and_count, A.MONTHLY_VALUE_AND_COUNT_SQL),
    (queries.monthly_avg_gas_price, A.MONTHLY_AVG_GAS_PRICE_SQL),
    (queries.daily_tx_count, A.DAILY_TX_COUNT_SQL),
    (queries.monthly_fee_ceiling, A.MONTHLY_FEE_CEILING_SQL),
    (queries.hourly_weekday_activity, A.HOURLY_WEEKDAY_ACTIVITY_SQL),
    (queries.rolling_30day_tx_count, A.ROLLING_30DAY_TX_COUNT_SQL),
    (queries.whale_transfers, A.WHALE_TRANSFERS_SQL),
    (queries.monthly_distinct_senders, A.MONTHLY_DISTINCT_SENDERS_SQL),
    (queries.top_senders_by_value, A.TOP_SENDERS_BY_VALUE_SQL),
    (queries.top_recipients_by_count, A.TOP_RECIPIENTS_BY_COUNT_SQL),
    (queries.sender_nonce_gaps, A.SENDER_NONCE_GAPS_SQL),
    (queries.monthly_new_addresses, A.MONTHLY_NEW_ADDRESSES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), duck(root), sql)


def test_monthly_pair_agrees(spark, sf001):
    pair = queries.monthly_value_and_count(spark, sf001)
    counts = queries.monthly_tx_count(spark, sf001)
    assert sorted(pair.select("month", "tx_count").collect()) == sorted(counts.collect())
