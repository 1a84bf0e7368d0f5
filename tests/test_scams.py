"""Scam reports against their SQL statements, and their mutual invariants."""

import pytest

from ledgerscope import queries
from ledgerscope.plans import scams as S
from tests.compare import assert_same, duck

CASES = [
    (queries.scam_payments, S.SCAM_PAYMENTS_SQL),
    (queries.top_scam_ids, S.TOP_SCAM_IDS_SQL),
    (queries.top_scam_categories, S.TOP_SCAM_CATEGORIES_SQL),
    (queries.monthly_scamming_value, S.MONTHLY_SCAMMING_VALUE_SQL),
    (queries.monthly_phishing_value, S.MONTHLY_PHISHING_VALUE_SQL),
    (queries.monthly_fake_ico_value, S.MONTHLY_FAKE_ICO_VALUE_SQL),
    (queries.scam_category_month_matrix, S.SCAM_CATEGORY_MONTH_MATRIX_SQL),
    (queries.scam_victim_counts, S.SCAM_VICTIM_COUNTS_SQL),
    (queries.scam_activity_span, S.SCAM_ACTIVITY_SPAN_SQL),
    (queries.scam_status_proceeds, S.SCAM_STATUS_PROCEEDS_SQL),
    (queries.shared_scam_addresses, S.SHARED_SCAM_ADDRESSES_SQL),
    (queries.scam_outflows, S.SCAM_OUTFLOWS_SQL),
    (queries.payments_after_report, S.PAYMENTS_AFTER_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), duck(root), sql)


def test_series_sum_to_category_totals(spark, sf001):
    totals = {r.category: r.total_value for r in queries.scam_category_month_matrix(spark, sf001)
              .groupBy("category").sum("total_value").withColumnRenamed("sum(total_value)", "total_value")
              .collect()}
    for name, query in [("Scamming", queries.monthly_scamming_value),
                        ("Phishing", queries.monthly_phishing_value),
                        ("Fake ICO", queries.monthly_fake_ico_value)]:
        series = sum(r.total_value for r in query(spark, sf001).collect())
        assert series == totals.get(name, 0)
