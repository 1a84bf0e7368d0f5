"""Block reports against their SQL statements."""

import pytest

from ledgerscope import queries
from ledgerscope.plans import blocks as B
from tests.compare import assert_same, duck

CASES = [
    (queries.top_miners, B.TOP_MINERS_SQL),
    (queries.miner_size_ranking, B.MINER_SIZE_RANKING_SQL),
    (queries.miner_block_counts, B.MINER_BLOCK_COUNTS_SQL),
    (queries.monthly_miner_share, B.MONTHLY_MINER_SHARE_SQL),
    (queries.block_fullness_monthly, B.BLOCK_FULLNESS_MONTHLY_SQL),
    (queries.block_interval_stats, B.BLOCK_INTERVAL_STATS_SQL),
    (queries.uncle_rate_by_miner, B.UNCLE_RATE_BY_MINER_SQL),
    (queries.logs_bloom_fill_monthly, B.LOGS_BLOOM_FILL_MONTHLY_SQL),
    (queries.overhead_bits, B.OVERHEAD_BITS_SQL),
    (queries.sha3_uncles_overhead, B.SHA3_UNCLES_OVERHEAD_SQL),
    (queries.logs_bloom_overhead, B.LOGS_BLOOM_OVERHEAD_SQL),
    (queries.duplicate_block_rows, B.DUPLICATE_BLOCK_ROWS_SQL),
    (queries.chain_continuity_check, B.CHAIN_CONTINUITY_CHECK_SQL),
    (queries.block_size_monthly, B.BLOCK_SIZE_MONTHLY_SQL),
    (queries.miner_monthly_size_share, B.MINER_MONTHLY_SIZE_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables, query, sql):
    root = request.getfixturevalue(tables)
    assert_same(query(spark, root), duck(root), sql)


def test_overhead_agrees_with_field_reports(spark, sf001):
    bits = {r.column_name: r for r in queries.overhead_bits(spark, sf001).collect()}
    sha3 = queries.sha3_uncles_overhead(spark, sf001).first()
    assert bits["sha3_uncles"].hex_chars == sha3.hex_chars
    assert bits["sha3_uncles"].bits == 4 * sha3.hex_chars
