"""Graph, approximate and sampling reports against brute-force versions in Python."""

import collections

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.plans import approx as AP
from ledgerscope.plans import graph as G
from ledgerscope.schemas import TRANSACTIONS
from tests.compare import assert_same, duck

INT = r"^\s*([+-]?[0-9]{1,38})\s*$"


def _valid_rows(root, fields, extra=""):
    cond = " AND ".join(f"regexp_matches(coalesce({f}, ''), '{INT}')" for f in fields)
    return duckdb.sql(f"SELECT * FROM read_parquet('{root}/transactions.parquet') WHERE {cond} {extra}").fetchall()


def _edges(root, fields):
    con = duckdb.connect()
    cond = " AND ".join(f"regexp_matches(coalesce({f}, ''), '{INT}')" for f in fields)
    return con.sql(f"SELECT DISTINCT from_address, to_address FROM read_parquet('{root}/transactions.parquet') "
                   f"WHERE {cond} AND to_address IS NOT NULL AND from_address IS NOT NULL").fetchall()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_degree_distribution_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(queries.address_degree_distribution(spark, root), duck(root), G.ADDRESS_DEGREE_DISTRIBUTION_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_gas_price_outliers_match_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(queries.gas_price_outliers(spark, root), duck(root), AP.GAS_PRICE_OUTLIERS_SQL)


def test_pagerank_against_power_iteration(spark, odd):
    edges = _edges(odd, ["value", "block_timestamp"])
    nodes = sorted({a for e in edges for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    out = collections.defaultdict(list)
    for s, d in edges:
        out[idx[s]].append(idx[d])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nr = np.full(n, 0.15 / n)
        dangling = sum(r[i] for i in range(n) if not out[i])
        nr += 0.85 * dangling / n
        for s, ds in out.items():
            for d in ds:
                nr[d] += 0.85 * r[s] / len(ds)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    got = {row.address: row.rank for row in queries.address_pagerank(spark, odd).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    worst = max(abs(got[a] - r[i]) / r[i] for a, i in idx.items())
    assert worst <= 1e-4, worst


def test_wallet_clusters_against_union_find(spark, odd):
    edges = _edges(odd, ["block_timestamp"])
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for a in list(parent):
        members[find(a)].append(a)
    want = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r.address: (r.cluster, r.cluster_size) for r in queries.wallet_clusters(spark, odd).collect()}
    assert got == want


def test_distinct_senders_within_bounds(spark, sf001):
    exact = {r.month: (r.senders, r.receivers) for r in queries.monthly_distinct_senders(spark, sf001).collect()}
    got = {r.month: (r.senders_est, r.receivers_est)
           for r in queries.monthly_distinct_senders_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, (s, r) in exact.items():
        for e, a in [(s, got[m][0]), (r, got[m][1])]:
            assert (a == e) if e < 1000 else abs(a - e) <= 0.05 * e


def test_quantiles_rank_within_one_percent(spark, sf001):
    rows = _valid_rows(sf001, ["gas_price", "block_timestamp"])
    con = duckdb.connect()
    by_month = collections.defaultdict(list)
    for r in con.execute(f"""
        SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(CAST(trim(block_timestamp) AS BIGINT)
               / 86400) AS INTEGER)) AS DATE) AS m, CAST(trim(gas_price) AS DECIMAL(38,0))
        FROM read_parquet('{sf001}/transactions.parquet')
        WHERE regexp_matches(coalesce(gas_price,''), '{INT}') AND regexp_matches(coalesce(block_timestamp,''), '{INT}')
    """).fetchall():
        by_month[r[0]].append(r[1])
    assert rows
    for r in queries.monthly_gas_price_quantiles_approx(spark, sf001).collect():
        values = sorted(by_month[r.month])
        assert r.n == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 0.01 * len(values) + 1


def test_heavy_hitters_against_exact_counts(spark, sf001):
    rows = _valid_rows(sf001, ["value", "gas", "gas_price", "block_timestamp"])
    total = len(rows)
    counts = collections.Counter(r[6] for r in rows if r[6] is not None)
    got = {r.to_address: r.tx_count_est for r in queries.heavy_hitter_recipients_approx(spark, sf001).collect()}
    for a, c in counts.items():
        if c >= 0.01 * total:
            assert a in got
        if c < 0.009 * total:
            assert a not in got
    for a, est in got.items():
        assert abs(est - counts[a]) <= 0.001 * total


def test_sample_is_stable_and_sized(spark, sf001):
    valid = len(_valid_rows(sf001, ["value", "gas", "gas_price", "block_timestamp"]))
    first = queries.transactions_sample(spark, sf001).collect()
    again = queries.transactions_sample(spark, sf001).collect()
    assert first == again
    p = 0.01
    assert abs(len(first) - p * valid) <= 5 * (valid * p * (1 - p)) ** 0.5


def test_sample_of_a_table_with_equal_file_names(spark, scratch):
    # Spark names the files of all month folders alike.
    rows = [{"hash": f"{i}-{m}", "value": "1", "gas": "1", "gas_price": "1", "block_timestamp": "1"} for m in range(40) for i in range(100)]
    table = spark.createDataFrame([tuple(r.get(n) for n in TRANSACTIONS.names) for r in rows], TRANSACTIONS)
    table.withColumn("part", F.split("hash", "-")[1]).coalesce(1).sortWithinPartitions("part", "hash").write.partitionBy("part").parquet(scratch + "/t")
    drawn = [r.hash.split("-")[0] for r in AP.transactions_sample(spark.read.parquet(scratch + "/t"), 0.1).collect()]
    assert abs(len(drawn) - 400) < 100 and len(set(drawn)) > 90
