"""Operators on small hand-made rows, odd cases included."""

from pyspark.sql import functions as F

from ledgerscope.operators.dedup import first_per_key, row_versions
from ledgerscope.operators.joins import hot_keys, pairing_join, salted_join
from ledgerscope.operators.ranking import top_k, top_k_per_group
from tests.compare import spark_rows


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_salted_join_equals_plain_join(spark):
    # One hot key holding most rows, repeated identical rows, a null key and keys without partners.
    big_rows = [("hot", i % 3) for i in range(3000)] + [("warm", 1)] * 40 + [("cold", 2), (None, 3), ("lonely", 4)]
    small_rows = [("hot", "a"), ("hot", "b"), ("warm", "c"), ("cold", "d"), ("cold", "d"), (None, "e")]
    big = spark.createDataFrame(big_rows, "k string, v int")
    small = spark.createDataFrame(small_rows, "key string, tag string")
    plain = big.join(small, big["k"] == small["key"])
    salted = salted_join(big, small, "k", "key", buckets=8, min_share=0.01)
    assert salted.columns == plain.columns
    assert _sorted(salted) == _sorted(plain)
    forced = pairing_join(big, small, "k", "key", max_broadcast_rows=0)
    assert _sorted(forced) == _sorted(plain)


def test_hot_keys_bound(spark):
    rows = [("a",)] * 500 + [("b",)] * 50 + [(str(i),) for i in range(450)]
    hot = {r._hot for r in hot_keys(spark.createDataFrame(rows, "k string"), "k", 0.02).collect()}
    assert hot == {"a", "b"}


def test_first_per_key_and_versions(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", "y"), (1, "a", "y"), (2, "c", None), (2, "c", None)],
                               "n long, h string, v string")
    assert sorted(map(tuple, first_per_key(df, ["n"], ["h"]).collect())) == [(1, "a", "y"), (2, "c", None)]
    assert sorted(map(tuple, row_versions(df, "n").collect())) == [(1, 3, 2), (2, 2, 1)]


def test_top_k_ties_and_groups(spark):
    df = spark.createDataFrame([("g", "b", 5), ("g", "a", 5), ("g", "c", 9), ("h", "z", 1)], "g string, k string, v int")
    top = top_k(df, 2, [F.col("v").desc(), F.col("k").asc()]).collect()
    assert [(r.rank, r.k) for r in top] == [(1, "c"), (2, "a")]
    per = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 2, spread_key="k", spread=4)
    assert sorted((r.g, r.rank, r.k) for r in per.collect()) == [("g", 1, "c"), ("g", 2, "a"), ("h", 1, "z")]


def test_top_k_per_group_against_sorting(spark):
    import random

    rng = random.Random(5)
    # Made-up groups with many ties, one group much larger than the others.
    rows = [("big", f"k{i:04d}", rng.randint(0, 20)) for i in range(2000)]
    rows += [(f"g{g}", f"k{i:03d}", rng.randint(0, 3)) for g in range(5) for i in range(rng.randint(1, 12))]
    df = spark.createDataFrame(rows, "g string, k string, v int")
    got = sorted((r.g, r.rank, r.k) for r in top_k_per_group(
        df, ["g"], [F.col("v").desc(), F.col("k").asc()], 5, spread_key="k", spread=16).collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
    assert got == sorted(want)
