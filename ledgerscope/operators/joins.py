"""Pairing joins between transactions and the address lists.

Recipients are heavily skewed (one contract can receive a tenth of all
transactions, or more), so reports that only need totals aggregate the
transactions by address first and join the aggregate: partial aggregation
collapses a hot address on the map side and the join then sees one row per
address.  A contract row listed twice doubles its pairs, so the address
lists are reduced to ``(address, copies)`` and the totals multiplied.

Row-level pairings (one output row per pair) use ``pairing_join``: it
broadcasts the address list when a row count check proves it small, which
makes the join map-side and immune to recipient skew.  Larger lists fall
back to ``salted_join``: keys holding a noticeable share of the transactions
are found with a frequent-items sketch, their transactions are spread over
several salt buckets and the matching list rows are copied to every bucket,
so no join task receives a whole hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Largest address list (rows) broadcast to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The count is distributed: every task sends one number.
    """
    return df.count() <= max_rows


def address_copies(listing: DataFrame, address: str = "address", *extra: str) -> DataFrame:
    """Rows of an address list reduced to ``(address, *extra, copies)``.

    Null addresses match nothing and are left out.
    """
    return (
        listing.filter(F.col(address).isNotNull())
        .groupBy(address, *extra)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def frequent_items(df: DataFrame, key: str, min_share: float, tracked: int = 16384,
                   buckets: int = 120) -> DataFrame:
    """Values of ``key`` with an estimated count of at least ``min_share`` of all rows.

    Columns: ``item``, ``estimate`` (estimated rows) and ``total`` (all rows,
    nulls included).  The rows are first split into ``buckets`` by a hash of
    the key and a frequent-items sketch is aggregated per bucket, so the
    sketches are merged by ``buckets`` tasks instead of one (beyond 127 groups,
    Spark would by default sort the rows before it sketches them), and each key's
    estimate comes from the only bucket that holds it.  The estimate is
    within about ``3.5 / tracked`` of the bucket's rows of the exact count.
    """
    k = int(1 / min_share) + 1
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    sketches = df.groupBy(bucket.alias("_b")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("_top"))
    with_total = sketches.withColumn("total", F.sum("_n").over(Window.partitionBy()))
    items = with_total.select("total", F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias("item"), F.col("_t.count").alias("estimate"), "total")
    return items.filter(F.col("item").isNotNull() & (F.col("estimate") >= F.col("total") * min_share))


def hot_keys(df: DataFrame, key: str, min_share: float = 0.001, tracked: int = 16384) -> DataFrame:
    """Values of ``key`` held by at least ``min_share`` of the rows (column ``_hot``).

    At most ``1 / min_share`` values qualify, so the result can always be
    broadcast.
    """
    return frequent_items(df, key, min_share, tracked).select(F.col("item").alias("_hot"))


def salted_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, buckets: int = 32,
                min_share: float = 0.001, seed: int = 17) -> DataFrame:
    """Inner equi-join that spreads the hot keys of ``big`` over ``buckets`` tasks.

    Rows of ``big`` whose key is hot get a random salt in [0, buckets); the
    ``small`` rows of hot keys are copied once per salt; all other rows use
    salt 0.  The result is the plain inner join, row for row.
    """
    hot = F.broadcast(hot_keys(big, big_key, min_share))
    left = big.join(hot, big[big_key] == hot["_hot"], "left").withColumn(
        "_salt", F.when(F.col("_hot").isNotNull(), F.floor(F.rand(seed) * buckets).cast("int"))
        .otherwise(F.lit(0))).drop("_hot")
    right = small.join(hot, small[small_key] == hot["_hot"], "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot").isNotNull(), F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .otherwise(F.array(F.lit(0))))).drop("_hot")
    joined = left.join(right, (left[big_key] == right[small_key]) & (left["_salt"] == right["_salt"]), "inner")
    return joined.drop(left["_salt"]).drop(right["_salt"])


def pairing_join(tx: DataFrame, listing: DataFrame, tx_key: str, list_key: str,
                 max_broadcast_rows: int = BROADCAST_ROW_LIMIT, bound: DataFrame | None = None) -> DataFrame:
    """Inner join of transactions with every matching list row (many to many).

    The list side is broadcast when its row count is proved small; above the
    limit the join is salted on the hot keys (see the module docstring).
    ``bound`` may name the raw table the list is filtered, projected or
    aggregated from: it has at least as many rows, and counting it needs no
    shuffle.
    """
    if fits_broadcast(listing if bound is None else bound, max_broadcast_rows):
        right = F.broadcast(listing)
        return tx.join(right, tx[tx_key] == right[list_key], "inner")
    return salted_join(tx, listing, tx_key, list_key)
