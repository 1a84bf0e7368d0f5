"""Block reports: miners, block fullness and timing, uncles, blooms, storage overhead.

Blocks exported twice are copies; reports that count blocks keep one row per
number (the one with the smallest hash text) via an aggregate, so copies are
combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.hexdata import (
    EMPTY_UNCLES_HASH,
    LOGS_BLOOM_WIDTH,
    SHA3_UNCLES_WIDTH,
    bloom_bits_set,
    hex_payload_length,
    is_full_bloom,
)
from ledgerscope.functions.parsing import MAX_EPOCH, MIN_EPOCH, epoch_month, parse_decimal
from ledgerscope.operators.dedup import first_per_key, row_digest, row_versions, unique_blocks
from ledgerscope.operators.ranking import rank_all, top_k
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_blocks_by_size
from ledgerscope.plans.sql_common import big, dec, month_of

#: Hex fields whose storage the overhead reports measure, with their full widths.
OVERHEAD_FIELDS = (("sha3_uncles", SHA3_UNCLES_WIDTH), ("logs_bloom", LOGS_BLOOM_WIDTH))


def _size_by_miner(blocks: DataFrame) -> DataFrame:
    return valid_blocks_by_size(blocks).groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("total_size"))


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the largest total block size in bytes, ties by miner."""
    ranked = top_k(_size_by_miner(blocks), k, [F.col("total_size").desc(), F.col("miner").asc()])
    return ranked.select("rank", "miner", "total_size")


def miner_size_ranking(blocks: DataFrame) -> DataFrame:
    """Every miner ranked by total size of its valid blocks (gapless ranks)."""
    ranked = rank_all(_size_by_miner(blocks), [F.col("total_size").desc(), F.col("miner").asc()])
    return ranked.select("rank", "miner", "blocks", "total_size")


def miner_block_counts(blocks: DataFrame) -> DataFrame:
    """Per miner: blocks, transactions, gas used and the first and last block number."""
    return unique_blocks(blocks, "miner", "transaction_count", "gas_used").groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("transaction_count").alias("transactions"),
        F.sum("gas_used").alias("gas_used"), F.min("number").alias("first_block"),
        F.max("number").alias("last_block"))


def monthly_miner_share(blocks: DataFrame) -> DataFrame:
    """Per UTC month and miner: blocks mined and share of the month's blocks."""
    per_miner = unique_blocks(blocks, "miner", "timestamp").groupBy(epoch_month("timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("blocks"))
    month_total = F.sum("blocks").over(Window.partitionBy("month"))
    return per_miner.withColumn("share", F.col("blocks") / month_total)


def block_fullness_monthly(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks, mean gas used / gas limit, mean transactions, empty blocks."""
    b = unique_blocks(blocks, "timestamp", "gas_limit", "gas_used", "transaction_count").filter(F.col("gas_limit") != 0)
    return b.groupBy(epoch_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.avg(F.col("gas_used") / F.col("gas_limit")).alias("avg_fullness"),
        F.avg("transaction_count").alias("avg_tx"),
        F.sum((F.col("transaction_count") == 0).cast("long")).alias("empty_blocks"))


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC month of the later block: seconds between consecutive block numbers.

    The previous block is found by an equi-join on ``number - 1`` rather than
    a window over the whole chain, so the work spreads over all tasks.
    """
    b = unique_blocks(blocks, "timestamp").select("number", "timestamp")
    prev = b.select((F.col("number") + 1).alias("number"), F.col("timestamp").alias("_prev"))
    gaps = b.join(prev, "number").select(epoch_month("timestamp").alias("month"),
                                         (F.col("timestamp") - F.col("_prev")).alias("interval"))
    return gaps.groupBy("month").agg(
        F.count(F.lit(1)).alias("intervals"), F.avg("interval").alias("avg_seconds"),
        F.min("interval").alias("min_seconds"), F.max("interval").alias("max_seconds"))


def uncle_rate_by_miner(blocks: DataFrame) -> DataFrame:
    """Per miner: blocks, blocks including uncles, and their ratio."""
    with_uncles = F.coalesce(F.col("sha3_uncles") != F.lit(EMPTY_UNCLES_HASH), F.lit(False))
    per_miner = unique_blocks(blocks, "miner", "sha3_uncles").groupBy("miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum(with_uncles.cast("long")).alias("with_uncles"))
    return per_miner.withColumn("uncle_rate", F.col("with_uncles") / F.col("blocks"))


def logs_bloom_fill_monthly(blocks: DataFrame) -> DataFrame:
    """Per UTC month: readable logs blooms, mean bits set, and all-zero blooms."""
    b = unique_blocks(blocks, "timestamp", "logs_bloom").filter(is_full_bloom("logs_bloom")).select(
        epoch_month("timestamp").alias("month"), bloom_bits_set("logs_bloom").alias("bits"))
    return b.groupBy("month").agg(F.count(F.lit(1)).alias("blooms"), F.avg("bits").alias("avg_bits_set"),
                                  F.sum((F.col("bits") == 0).cast("long")).alias("zero_blooms"))


def overhead_bits(blocks: DataFrame, fields: Sequence[tuple[str, int]] = OVERHEAD_FIELDS) -> DataFrame:
    """Storage of the sha3_uncles and logs_bloom fields, from one pass over blocks.

    Per field: hex characters after the 2-character prefix, rows counted
    (nulls skipped), bits (4 per hex character), the characters a full-width
    field would take, and the rows whose width is not full.
    """
    aggs = []
    for name, width in fields:
        aggs += [
            F.coalesce(F.sum(hex_payload_length(name)), F.lit(0)).cast("long").alias(f"{name}_chars"),
            F.count(name).alias(f"{name}_rows"),
            F.sum((F.length(name) != width + 2).cast("long")).alias(f"{name}_short"),
        ]
    totals = blocks.agg(*aggs)
    parts = ", ".join(f"'{n}', {n}_chars, {n}_rows, {w}, coalesce({n}_short, 0)" for n, w in fields)
    rows = totals.selectExpr(
        f"stack({len(fields)}, {parts}) AS (column_name, hex_chars, block_rows, width, short_rows)")
    return rows.select(
        "column_name", "hex_chars", "block_rows", (F.col("hex_chars") * 4).alias("bits"),
        (F.col("block_rows") * F.col("width")).cast("long").alias("expected_chars"),
        F.col("short_rows").cast("long").alias("short_rows"))


def field_overhead(blocks: DataFrame, name: str) -> DataFrame:
    """Hex characters and rows of one overhead field, as a one-row report."""
    return overhead_bits(blocks, [field for field in OVERHEAD_FIELDS if field[0] == name]).select(
        "column_name", "hex_chars", "block_rows")


def sha3_uncles_overhead(blocks: DataFrame) -> DataFrame:
    """Hex characters (after the two-character prefix) and rows of the sha3_uncles field."""
    return field_overhead(blocks, "sha3_uncles")


def logs_bloom_overhead(blocks: DataFrame) -> DataFrame:
    """Hex characters (after the two-character prefix) and rows of the logs_bloom field."""
    return field_overhead(blocks, "logs_bloom")


def duplicate_block_rows(blocks: DataFrame) -> DataFrame:
    """Block numbers exported more than once: copies and distinct versions."""
    return row_versions(blocks.filter(F.col("number").isNotNull()), "number").filter(F.col("copies") > 1)


def chain_continuity_check(blocks: DataFrame) -> DataFrame:
    """Missing block numbers, parent-hash breaks and conflicting copies.

    The blocks are read once, into a narrow table of numbers, hashes and the
    smallest and largest row digest; copies differ where these two do.
    Missing numbers come from an anti join of the full number range (a
    distributed ``spark.range`` between the smallest and largest number)
    against the numbers present.
    """
    spark = blocks.sparkSession
    rows = blocks.withColumn("_digest", row_digest(blocks)).filter(F.col("number").isNotNull())
    versions = saved(rows.groupBy("number", "hash", "parent_hash").agg(
        F.min("_digest").alias("_least"), F.max("_digest").alias("_most")), "block-versions")
    conflict = (versions.groupBy("number").agg(F.min("_least").alias("_least"), F.max("_most").alias("_most"))
                .filter(F.col("_least") != F.col("_most")).select("number", F.lit("conflict").alias("issue")))
    prev = versions.select((F.col("number") + 1).alias("number"), F.col("hash").alias("_prev_hash"))
    parent = (versions.select("number", "parent_hash").join(prev, "number")
              .filter(~F.col("parent_hash").eqNullSafe(F.col("_prev_hash")))
              .select("number", F.lit("parent").alias("issue")).distinct())
    bounds = versions.agg(F.min("number").alias("lo"), F.max("number").alias("hi")).first()
    issues = conflict.unionByName(parent)
    if bounds is not None and bounds["lo"] is not None:
        present = versions.select("number").distinct()
        every = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "number")
        missing = every.join(present, "number", "left_anti").select(
            "number", F.lit("missing").alias("issue"))
        issues = issues.unionByName(missing)
    return issues


def fee_pressure_monthly(blocks: DataFrame, tx: DataFrame) -> DataFrame:
    """Per UTC month: how closely the mean gas price of a block follows its fullness.

    ``correlation`` is Pearson's over the month's blocks, null where fullness
    or price never varies.  Blocks without a gas limit or a priced transaction
    are left out; each block number and each hash counts once.
    """
    priced = first_per_key(tx.select("hash", "block_number", parse_decimal("gas_price").alias("price")).filter("price is not null"),
                           ["hash"], ["block_number"])
    prices = priced.groupBy(F.col("block_number").alias("number")).agg(
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("price"))
    full = unique_blocks(blocks, "gas_used", "gas_limit", "timestamp").filter(
        (F.col("gas_limit") != 0) & F.col("timestamp").between(MIN_EPOCH, MAX_EPOCH)).select(
        "number", epoch_month("timestamp").alias("month"), (F.col("gas_used") / F.col("gas_limit")).alias("fullness"))
    varies = (F.min("fullness") < F.max("fullness")) & (F.min("price") < F.max("price"))
    return full.join(prices, "number").groupBy("month").agg(
        F.count(F.lit(1)).alias("blocks"), F.when(varies, F.corr("fullness", "price")).alias("correlation"))


# DuckDB statements of the same reports -------------------------------------------------------

_UNIQUE_BLOCKS = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY number ORDER BY hash) AS _rn
                    FROM blocks WHERE number IS NOT NULL) WHERE _rn = 1)"""

_SIZE_BY_MINER = f"""(SELECT miner, count(*) AS blocks, sum(s) AS total_size
   FROM (SELECT miner, {big('size')} AS s FROM blocks) WHERE s IS NOT NULL GROUP BY miner)"""

TOP_MINERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_size DESC, miner) AS INTEGER) AS rank, miner,
       CAST(total_size AS BIGINT) AS total_size
FROM {_SIZE_BY_MINER} ORDER BY total_size DESC, miner LIMIT 10
"""

MINER_SIZE_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY total_size DESC, miner) AS rank, miner, blocks,
       CAST(total_size AS BIGINT) AS total_size
FROM {_SIZE_BY_MINER}
"""

MINER_BLOCK_COUNTS_SQL = f"""
SELECT miner, count(*) AS blocks, sum(transaction_count) AS transactions, sum(gas_used) AS gas_used,
       min(number) AS first_block, max(number) AS last_block
FROM {_UNIQUE_BLOCKS} GROUP BY miner
"""

MONTHLY_MINER_SHARE_SQL = f"""
SELECT month, miner, blocks, CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month) AS share
FROM (SELECT {month_of('timestamp')} AS month, miner, count(*) AS blocks FROM {_UNIQUE_BLOCKS} GROUP BY 1, 2)
"""

BLOCK_FULLNESS_MONTHLY_SQL = f"""
SELECT {month_of('timestamp')} AS month, count(*) AS blocks,
       avg(CAST(gas_used AS DOUBLE) / gas_limit) AS avg_fullness, avg(transaction_count) AS avg_tx,
       sum(CASE WHEN transaction_count = 0 THEN 1 ELSE 0 END) AS empty_blocks
FROM {_UNIQUE_BLOCKS} WHERE gas_limit <> 0 GROUP BY 1
"""

BLOCK_INTERVAL_STATS_SQL = f"""
SELECT {month_of('b.timestamp')} AS month, count(*) AS intervals, avg(b.timestamp - p.timestamp) AS avg_seconds,
       min(b.timestamp - p.timestamp) AS min_seconds, max(b.timestamp - p.timestamp) AS max_seconds
FROM {_UNIQUE_BLOCKS} b JOIN {_UNIQUE_BLOCKS} p ON p.number = b.number - 1 GROUP BY 1
"""

UNCLE_RATE_BY_MINER_SQL = f"""
SELECT miner, count(*) AS blocks,
       sum(CASE WHEN coalesce(sha3_uncles <> '{EMPTY_UNCLES_HASH}', false) THEN 1 ELSE 0 END) AS with_uncles,
       CAST(sum(CASE WHEN coalesce(sha3_uncles <> '{EMPTY_UNCLES_HASH}', false) THEN 1 ELSE 0 END) AS DOUBLE)
         / count(*) AS uncle_rate
FROM {_UNIQUE_BLOCKS} GROUP BY miner
"""

LOGS_BLOOM_FILL_MONTHLY_SQL = f"""
WITH b AS (SELECT {month_of('timestamp')} AS month, logs_bloom FROM {_UNIQUE_BLOCKS}
           WHERE regexp_full_match(logs_bloom, '0x[0-9a-fA-F]{{512}}')),
     bits AS (SELECT month, (SELECT sum(bit_count(CAST(('0x' || substr(logs_bloom, 3 + 2 * i, 2)) AS UTINYINT)))
                              FROM range(256) t(i)) AS bits FROM b)
SELECT month, count(*) AS blooms, avg(bits) AS avg_bits_set,
       sum(CASE WHEN bits = 0 THEN 1 ELSE 0 END) AS zero_blooms FROM bits GROUP BY month
"""

OVERHEAD_BITS_SQL = """
SELECT 'sha3_uncles' AS column_name, CAST(coalesce(sum(length(sha3_uncles) - 2), 0) AS BIGINT) AS hex_chars,
       count(sha3_uncles) AS block_rows, CAST(coalesce(sum(length(sha3_uncles) - 2), 0) * 4 AS BIGINT) AS bits,
       count(sha3_uncles) * 64 AS expected_chars,
       CAST(count(*) FILTER (WHERE length(sha3_uncles) <> 66) AS BIGINT) AS short_rows FROM blocks
UNION ALL
SELECT 'logs_bloom', CAST(coalesce(sum(length(logs_bloom) - 2), 0) AS BIGINT), count(logs_bloom),
       CAST(coalesce(sum(length(logs_bloom) - 2), 0) * 4 AS BIGINT), count(logs_bloom) * 512,
       CAST(count(*) FILTER (WHERE length(logs_bloom) <> 514) AS BIGINT) FROM blocks
"""

SHA3_UNCLES_OVERHEAD_SQL = """
SELECT 'sha3_uncles' AS column_name, CAST(coalesce(sum(length(sha3_uncles) - 2), 0) AS BIGINT) AS hex_chars,
       count(sha3_uncles) AS block_rows FROM blocks
"""

LOGS_BLOOM_OVERHEAD_SQL = """
SELECT 'logs_bloom' AS column_name, CAST(coalesce(sum(length(logs_bloom) - 2), 0) AS BIGINT) AS hex_chars,
       count(logs_bloom) AS block_rows FROM blocks
"""

DUPLICATE_BLOCK_ROWS_SQL = """
SELECT number, count(*) AS copies, count(DISTINCT blocks) AS versions
FROM blocks WHERE number IS NOT NULL GROUP BY number HAVING count(*) > 1
"""

CHAIN_CONTINUITY_CHECK_SQL = """
WITH v AS (SELECT DISTINCT * FROM blocks WHERE number IS NOT NULL),
     n AS (SELECT DISTINCT number FROM v)
SELECT number, 'conflict' AS issue FROM v GROUP BY number HAVING count(*) > 1
UNION ALL
SELECT DISTINCT b.number, 'parent' FROM v b JOIN v p ON p.number = b.number - 1
WHERE b.parent_hash IS DISTINCT FROM p.hash
UNION ALL
SELECT r.number, 'missing' FROM (SELECT unnest(range((SELECT min(number) FROM n), (SELECT max(number) FROM n) + 1)) AS number) r
WHERE r.number NOT IN (SELECT number FROM n)
"""


def block_size_monthly(blocks: DataFrame) -> DataFrame:
    """Per UTC month: blocks with a valid size, their mean, largest and total size in bytes.

    Blocks exported twice count once (the row with the smallest hash), so
    repeated exports do not inflate the month.
    """
    b = valid_blocks_by_size(unique_blocks(blocks, "timestamp", "miner", "size"))
    return b.groupBy(epoch_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("blocks"), F.avg("size").alias("avg_size"),
        F.max("size").alias("max_size"), F.sum("size").alias("total_size"))


BLOCK_SIZE_MONTHLY_SQL = f"""
SELECT {month_of('timestamp')} AS month, count(*) AS blocks, avg(s) AS avg_size, max(s) AS max_size,
       CAST(sum(s) AS BIGINT) AS total_size
FROM (SELECT timestamp, {big('size')} AS s FROM {_UNIQUE_BLOCKS}) WHERE s IS NOT NULL GROUP BY 1
"""


def miner_monthly_size_share(blocks: DataFrame) -> DataFrame:
    """Per UTC month and miner: bytes mined and share of the month's bytes, next to the block share.

    Unique blocks with a valid size only.  The month totals are a window over
    the (month, miner) aggregate, one row per miner and month.
    """
    b = valid_blocks_by_size(unique_blocks(blocks, "timestamp", "miner", "size"))
    per_miner = b.groupBy(epoch_month("timestamp").alias("month"), "miner").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("total_size"))
    month = Window.partitionBy("month")
    return per_miner.select(
        "month", "miner", "blocks", "total_size",
        (F.col("total_size") / F.sum("total_size").over(month)).alias("size_share"),
        (F.col("blocks") / F.sum("blocks").over(month)).alias("block_share"))


MINER_MONTHLY_SIZE_SHARE_SQL = f"""
WITH m AS (SELECT {month_of('timestamp')} AS month, miner, count(*) AS blocks, CAST(sum(s) AS BIGINT) AS total_size
           FROM (SELECT timestamp, miner, {big('size')} AS s FROM {_UNIQUE_BLOCKS}) WHERE s IS NOT NULL
           GROUP BY 1, 2)
SELECT month, miner, blocks, total_size,
       CAST(total_size AS DOUBLE) / sum(total_size) OVER (PARTITION BY month) AS size_share,
       CAST(blocks AS DOUBLE) / sum(blocks) OVER (PARTITION BY month) AS block_share
FROM m
"""

FEE_PRESSURE_MONTHLY_SQL = f"""
WITH p AS (SELECT block_number AS number, CAST(sum(gp) AS DOUBLE) / count(*) AS price
           FROM (SELECT DISTINCT hash, block_number, {dec('gas_price')} AS gp FROM transactions) WHERE gp IS NOT NULL GROUP BY 1),
     b AS (SELECT DISTINCT ON (number) number, {month_of('timestamp')} AS month, gas_used / gas_limit AS fullness
           FROM blocks WHERE gas_limit <> 0 ORDER BY number, hash)
SELECT month, count(*) AS blocks,
       CASE WHEN min(fullness) < max(fullness) AND min(price) < max(price) THEN corr(fullness, price) END AS correlation
FROM b JOIN p USING (number) GROUP BY month
"""
