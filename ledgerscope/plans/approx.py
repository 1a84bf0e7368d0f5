"""Approximate reports for dashboards at full scale, and sampling.

They use mergeable sketches that Spark aggregates partially on the map side:
HyperLogLog for distinct counts, Greenwald-Khanna for quantiles and a
frequent-items sketch for heavy hitters (split over hash buckets of the key,
so no single task merges every partial sketch).  Where a small count must be exact,
a second, exact pass runs only over the groups the sketch found small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import frequent_items
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.activity import ALL_FIELDS, UNDATED_FIELDS
from ledgerscope.plans.sql_common import valid_tx

#: log2 of the HyperLogLog register count (relative error about 0.8%).
HLL_LG_K = 14

#: log2 of the theta sketches' entries (error about 0.3% of the senders compared).
SHARED_LG_ENTRIES = 17

#: Estimates below this are replaced by exact counts.
EXACT_BELOW = 2000


def monthly_distinct_senders_approx(tx: DataFrame) -> DataFrame:
    """Estimated distinct senders and receivers per UTC month.

    HyperLogLog sketches per month; months whose estimate is small (and so
    cheap to count exactly) are counted exactly in a second pass restricted
    to those months by a broadcast semi-join (one row per month).
    """
    valid = valid_transactions(tx, *ALL_FIELDS).select("month", "from_address", "to_address")
    est = valid.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("from_address", HLL_LG_K)).alias("_s"),
        F.hll_sketch_estimate(F.hll_sketch_agg("to_address", HLL_LG_K)).alias("_r"))
    small = est.filter((F.col("_s") < EXACT_BELOW) | (F.col("_r") < EXACT_BELOW)).select("month")
    exact = valid.join(F.broadcast(small), "month", "left_semi").groupBy("month").agg(
        F.countDistinct("from_address").alias("_se"), F.countDistinct("to_address").alias("_re"))
    joined = est.join(exact, "month", "left")
    return joined.select(
        "month",
        F.coalesce("_se", "_s").cast("double").alias("senders_est"),
        F.coalesce("_re", "_r").cast("double").alias("receivers_est"))


def returning_senders_matrix(tx: DataFrame, lg_entries: int = SHARED_LG_ENTRIES) -> DataFrame:
    """Estimated number of senders that any two months have in common.

    Every month gets one theta sketch, and each pair of sketches is
    intersected.  The error is about the number of senders in either month,
    divided by the square root of the sketch's entries; months with fewer
    senders than entries are exact.  Sketches are first built over disjoint
    parts of the addresses, so no task merges all partial sketches of a month.
    """
    valid = valid_transactions(tx, "value", "block_timestamp")
    parts = valid.groupBy("month", F.pmod(F.xxhash64("from_address"), F.lit(64)).alias("_part")).agg(
        F.theta_sketch_agg("from_address", lg_entries).alias("_sketch"))
    months = saved(parts.groupBy("month").agg(F.theta_union_agg("_sketch", lg_entries).alias("_sketch")), "sender-sketches")
    earlier = months.select(F.col("month").alias("month_a"), F.col("_sketch").alias("_a"))
    # As many rows as there are calendar months, of at most 16 bytes an entry.
    later = F.broadcast(months.select(F.col("month").alias("month_b"), F.col("_sketch").alias("_b")))
    return earlier.join(later, F.col("month_a") < F.col("month_b")).select(
        "month_a", "month_b", F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("bigint").alias("shared_senders"))


def monthly_gas_price_quantiles_approx(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gas price per UTC month.

    Each returned value is a gas price of the month whose rank is within
    n / ``accuracy`` of the exact rank.
    """
    valid = valid_transactions(tx, "gas_price", "block_timestamp")
    names = ["p50", "p90", "p99"]
    q = valid.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("gas_price").cast("double"), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    # The sketch works on doubles; a second look at the month finds the price each one stands for.
    near = valid.join(F.broadcast(q), "month").filter(F.array_contains("_q", F.col("gas_price").cast("double")))
    return near.groupBy("month", "n").agg(*(
        F.min(F.when(F.col("_q")[i] == F.col("gas_price").cast("double"), F.col("gas_price"))).alias(name)
        for i, name in enumerate(names)))


def heavy_hitter_recipients_approx(tx: DataFrame, min_share: float = 0.01,
                                   tracked: int = 16384) -> DataFrame:
    """Recipients of at least ``min_share`` of valid rows, with estimated counts.

    One pass of hash-bucketed frequent-items sketches (see
    ``operators.joins.frequent_items``); items are kept when their estimate
    reaches 95% of the threshold, which admits every address at the
    threshold and none far below it.  Rows without a recipient count in the
    total only.
    """
    valid = valid_transactions(tx, *UNDATED_FIELDS).select("to_address")
    items = frequent_items(valid, "to_address", 0.95 * min_share, tracked)
    return items.select(F.col("item").alias("to_address"), F.col("estimate").cast("double").alias("tx_count_est"),
                        (F.col("estimate") / F.col("total")).alias("share_est"))


def transactions_sample(tx: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of valid transactions: each row kept with probability ``fraction``.

    A row is drawn by a seeded hash of its file, partition folders included, and
    its place in it, so the sample does not depend on how the files are split
    into tasks.  ``tx`` must be read from Parquet files.
    """
    file = F.regexp_extract("_metadata.file_path", "([^/]+=[^/]+/)*[^/]+$", 0)
    drawn = F.pmod(F.xxhash64(F.lit(seed), file, "_metadata.row_index"), F.lit(1 << 40))
    return valid_transactions(tx.filter(drawn < int(fraction * (1 << 40))), *UNDATED_FIELDS).select(
        "hash", "from_address", "to_address", "value", F.col("gas_long").alias("gas"), "gas_price",
        "block_time")


def gas_price_outliers(tx: DataFrame, z_limit: float = 5.0) -> DataFrame:
    """Valid transactions whose gas price exceeds the month mean by more than ``z_limit`` deviations.

    Month statistics are one row per month, joined back to the rows.
    """
    valid = valid_transactions(tx, "gas_price", "block_timestamp").withColumn(
        "_gp", F.col("gas_price").cast("double"))
    stats = valid.groupBy("month").agg(F.avg("_gp").alias("_mean"), F.stddev_pop("_gp").alias("_sd"))
    joined = valid.join(F.broadcast(stats), "month")
    z = (F.col("_gp") - F.col("_mean")) / F.col("_sd")
    return joined.filter((F.col("_sd") > 0) & (z > z_limit)).select("hash", "month", "gas_price",
                                                                      z.alias("z"))


# DuckDB statement of the outlier report ------------------------------------------------------

GAS_PRICE_OUTLIERS_SQL = f"""
WITH t AS (SELECT hash, month, gp, CAST(gp AS DOUBLE) AS x FROM {valid_tx('gp', 'epoch')}),
     s AS (SELECT month, avg(x) AS m, stddev_pop(x) AS sd FROM t GROUP BY month)
SELECT t.hash, t.month, t.gp AS gas_price, (t.x - s.m) / s.sd AS z
FROM t JOIN s ON t.month = s.month WHERE s.sd > 0 AND (t.x - s.m) / s.sd > 5
"""

#: Exact figures, which the estimates meet while months have few senders.
RETURNING_SENDERS_MATRIX_SQL = f"""
WITH s AS (SELECT DISTINCT month, from_address FROM {valid_tx('v', 'epoch')}),
     m AS (SELECT DISTINCT month FROM s),
     p AS (SELECT a.month AS month_a, b.month AS month_b, count(*) AS n
           FROM s a JOIN s b ON a.from_address = b.from_address AND a.month < b.month GROUP BY 1, 2)
SELECT a.month AS month_a, b.month AS month_b, coalesce(n, 0) AS shared_senders
FROM m a JOIN m b ON a.month < b.month LEFT JOIN p ON p.month_a = a.month AND p.month_b = b.month
"""
