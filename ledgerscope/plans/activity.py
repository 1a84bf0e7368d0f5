"""Transaction activity reports: counts, values, gas prices and fees over time.

All of them group valid transactions by a calendar bucket (UTC month, day,
weekday and hour) or by address.  Partial aggregation on the map side keeps
the shuffle to one row per bucket and task, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import epoch_day
from ledgerscope.operators.dedup import first_per_key
from ledgerscope.operators.medians import exact_medians
from ledgerscope.operators.ranking import top_k
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.sql_common import day_of, valid_tx

ALL_FIELDS = ("value", "gas", "gas_price", "block_timestamp")
#: The same for reports that need no month.
UNDATED_FIELDS = ("value", "gas", "gas_price", "timed")


def monthly_value_and_count(tx: DataFrame) -> DataFrame:
    """Per UTC month: valid rows, exact total value and mean value."""
    valid = valid_transactions(tx, "value", "block_timestamp")
    return (
        valid.groupBy("month")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value"))
        .withColumn("avg_value", F.col("total_value").cast("double") / F.col("tx_count"))
    )


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """Number of valid transactions (value and time are integers) per UTC month."""
    valid = valid_transactions(tx, "value", "block_timestamp")
    return valid.groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"))


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """Mean value in wei per UTC month: exact sum over rows, divided as a double."""
    valid = valid_transactions(tx, "value", "block_timestamp")
    return valid.groupBy("month").agg(
        (F.sum("value").cast("double") / F.count(F.lit(1))).alias("avg_value"))


def monthly_avg_gas_price(tx: DataFrame) -> DataFrame:
    """Unweighted mean gas price per UTC month."""
    valid = valid_transactions(tx, "gas_price", "block_timestamp")
    return valid.groupBy("month").agg(
        (F.sum("gas_price").cast("double") / F.count(F.lit(1))).alias("avg_gas_price"))


def daily_tx_count(tx: DataFrame) -> DataFrame:
    """Valid transactions and exact total value per UTC day."""
    valid = valid_transactions(tx, *ALL_FIELDS).withColumn("day", epoch_day("epoch"))
    return valid.groupBy("day").agg(F.count(F.lit(1)).alias("tx_count"),
                                    F.sum("value").alias("total_value"))


def monthly_fee_ceiling(tx: DataFrame) -> DataFrame:
    """Per UTC month, the exact sum of gas limit times gas price (an upper bound on fees)."""
    valid = valid_transactions(tx, *ALL_FIELDS)
    return valid.groupBy("month").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum(F.col("gas") * F.col("gas_price")).cast("decimal(38,0)").alias("fee_ceiling"))


def hourly_weekday_activity(tx: DataFrame) -> DataFrame:
    """Valid transaction counts and mean gas price by UTC weekday (1 = Monday) and hour."""
    valid = valid_transactions(tx, *ALL_FIELDS)
    bucketed = valid.select(
        (F.weekday(epoch_day("epoch")) + 1).cast("int").alias("weekday"),
        F.floor(F.pmod(F.col("epoch"), F.lit(86400)) / 3600).cast("int").alias("hour"),
        "gas_price")
    return bucketed.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("tx_count"),
        (F.sum("gas_price").cast("double") / F.count(F.lit(1))).alias("avg_gas_price"))


def rolling_30day_tx_count(tx: DataFrame) -> DataFrame:
    """Per UTC day with transactions: that day's rows and rows of the 30 days ending on it.

    The window runs over the daily aggregate (one row per calendar day), not
    over transactions.
    """
    valid = valid_transactions(tx, *ALL_FIELDS)
    daily = valid.groupBy(epoch_day("epoch").alias("day")).agg(F.count(F.lit(1)).alias("day_count"))
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-29, 0)
    return daily.withColumn("rolling_count", F.sum("day_count").over(w))


def whale_transfers(tx: DataFrame, threshold_wei: int = 10**21) -> DataFrame:
    """Valid transactions moving at least ``threshold_wei`` (default 1,000 ether).

    ``block_time`` is null for times outside the calendar.
    """
    valid = valid_transactions(tx, *UNDATED_FIELDS)
    return valid.filter(F.col("value") >= F.lit(str(threshold_wei)).cast("decimal(38,0)")).select(
        "hash", "from_address", "to_address", "value", "block_time")


def monthly_distinct_senders(tx: DataFrame) -> DataFrame:
    """Exact distinct senders and non-null receivers per UTC month (case-sensitive)."""
    valid = valid_transactions(tx, *ALL_FIELDS)
    return valid.groupBy("month").agg(F.countDistinct("from_address").alias("senders"),
                                      F.countDistinct("to_address").alias("receivers"))


def top_senders_by_value(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` senders moving the most value, ties by address."""
    valid = valid_transactions(tx, *UNDATED_FIELDS)
    totals = valid.groupBy("from_address").agg(F.sum("value").alias("total_value"),
                                               F.count(F.lit(1)).alias("tx_count"))
    ranked = top_k(totals, k, [F.col("total_value").desc(), F.col("from_address").asc()])
    return ranked.select("rank", "from_address", "total_value", "tx_count")


def top_recipients_by_count(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` recipients of the most valid rows and their share of all valid rows.

    Contract creations (null recipient) count in the total only.  The total
    is a scalar subquery, evaluated once and inlined into the projection.
    """
    valid = valid_transactions(tx, *UNDATED_FIELDS)
    total = valid.agg(F.count(F.lit(1))).scalar()
    counts = valid.filter(F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.count(F.lit(1)).alias("tx_count"))
    ranked = top_k(counts, k, [F.col("tx_count").desc(), F.col("to_address").asc()])
    return ranked.select("rank", "to_address", "tx_count",
                         (F.col("tx_count") / total).cast("double").alias("share"))


def sender_nonce_gaps(tx: DataFrame) -> DataFrame:
    """Senders whose nonces skip values, with the number of unused nonces.

    Rows sharing a hash are copies and count once.  Distinct nonces and
    hashes per sender are exact (two-phase distinct aggregation).
    """
    per_hash = tx.filter(F.col("hash").isNotNull()).groupBy("hash").agg(
        F.min(F.struct("from_address", "nonce")).alias("r"))
    rows = per_hash.select("hash", F.col("r.from_address").alias("from_address"),
                           F.col("r.nonce").alias("nonce"))
    stats = rows.filter(F.col("nonce").isNotNull()).groupBy("from_address").agg(
        F.min("nonce").alias("min_nonce"), F.max("nonce").alias("max_nonce"),
        F.count(F.lit(1)).alias("tx_count"), F.countDistinct("nonce").alias("_nonces"))
    return (stats.withColumn("gaps", F.col("max_nonce") - F.col("min_nonce") + 1 - F.col("_nonces"))
            .filter(F.col("gaps") > 0).drop("_nonces"))


def monthly_new_addresses(tx: DataFrame) -> DataFrame:
    """Per UTC month: addresses seen for the first time, and the running total.

    First months are found with one aggregate per address; the running total
    is a window over the per-month table (one row per month).
    """
    valid = valid_transactions(tx, "block_timestamp")
    seen = valid.select(F.explode(F.array("from_address", "to_address")).alias("address"), "month")
    first = (seen.filter(F.col("address").isNotNull()).groupBy("address")
             .agg(F.min("month").alias("month")))
    new = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_addresses"))
    months = valid.select("month").distinct()
    joined = months.join(new, "month", "left").fillna(0, ["new_addresses"])
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("cumulative_addresses", F.sum("new_addresses").over(w))


def sender_retention_cohorts(tx: DataFrame) -> DataFrame:
    """Per first active month of a sender and later month: how many of those senders are active again.

    Both windows run over months: those of one sender, and those of one cohort.
    """
    active = valid_transactions(tx, "value", "block_timestamp").filter(
        F.col("from_address").isNotNull()).select("from_address", "month").distinct()
    cohorts = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("from_address"))).groupBy(
        "cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("months_since", months.cast("int")).withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def address_monthly_statements(tx: DataFrame) -> DataFrame:
    """Per address and UTC month: value received and sent, payments each way, and the running balance.

    Copies of a transaction count once.  An address has one row per month, so
    the running balance never sorts more rows than there are months.
    """
    valid = valid_transactions(tx, "value", "block_timestamp").select(
        "hash", "from_address", "to_address", "value", "month")
    payments = first_per_key(valid, ["hash"], ["month"])
    none, one = F.lit(0).cast("decimal(38,0)"), F.lit(1)
    debit = F.struct(F.col("from_address").alias("address"), none.alias("received"), F.col("value").alias("sent"),
                     F.lit(0).alias("in"), one.alias("out"))
    credit = F.struct(F.col("to_address").alias("address"), F.col("value").alias("received"), none.alias("sent"),
                      one.alias("in"), F.lit(0).alias("out"))
    entries = payments.select("month", F.inline(F.array(debit, credit))).filter(F.col("address").isNotNull())
    months = entries.groupBy("address", "month").agg(
        F.sum("received").alias("received"), F.sum("sent").alias("sent"),
        F.sum("in").alias("payments_in"), F.sum("out").alias("payments_out"))
    so_far = Window.partitionBy("address").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("balance", (F.sum("received").over(so_far) - F.sum("sent").over(so_far)).cast("decimal(38,0)"))


def monthly_exact_medians(tx: DataFrame) -> DataFrame:
    """Exact median value and gas price per UTC month, each over its own valid numbers.

    With an even number of rows, the lower one of the two in the middle.
    """
    measures = ("value", "gas_price")
    numbers = valid_transactions(tx, "block_timestamp").select("month", F.inline(F.array(*(
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("number")) for name in measures))))
    found = exact_medians(saved(numbers.filter("number is not null"), "monthly-numbers"), ["month", "measure"], "number")
    return found.groupBy("month").agg(*(
        F.max(F.when(F.col("measure") == name, F.col("number"))).alias(f"median_{name}") for name in measures))


# DuckDB statements of the same reports -------------------------------------------------------

MONTHLY_TX_COUNT_SQL = f"""
SELECT month, count(*) AS tx_count FROM {valid_tx('v', 'epoch')} GROUP BY month
"""

MONTHLY_AVG_VALUE_SQL = f"""
SELECT month, CAST(sum(v) AS DOUBLE) / count(*) AS avg_value FROM {valid_tx('v', 'epoch')} GROUP BY month
"""

MONTHLY_VALUE_AND_COUNT_SQL = f"""
SELECT month, count(*) AS tx_count, sum(v) AS total_value, CAST(sum(v) AS DOUBLE) / count(*) AS avg_value
FROM {valid_tx('v', 'epoch')} GROUP BY month
"""

MONTHLY_AVG_GAS_PRICE_SQL = f"""
SELECT month, CAST(sum(gp) AS DOUBLE) / count(*) AS avg_gas_price FROM {valid_tx('gp', 'epoch')} GROUP BY month
"""

DAILY_TX_COUNT_SQL = f"""
SELECT {day_of('epoch')} AS day, count(*) AS tx_count, sum(v) AS total_value
FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY 1
"""

MONTHLY_FEE_CEILING_SQL = f"""
SELECT month, count(*) AS tx_count, CAST(sum(g * gp) AS DECIMAL(38,0)) AS fee_ceiling
FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY month
"""

HOURLY_WEEKDAY_ACTIVITY_SQL = f"""
SELECT CAST(isodow({day_of('epoch')}) AS INTEGER) AS weekday,
       CAST(floor((epoch % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS hour,
       count(*) AS tx_count, CAST(sum(gp) AS DOUBLE) / count(*) AS avg_gas_price
FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY 1, 2
"""

ROLLING_30DAY_TX_COUNT_SQL = f"""
WITH d AS (SELECT {day_of('epoch')} AS day, count(*) AS day_count
           FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY 1)
SELECT a.day, a.day_count, sum(b.day_count) AS rolling_count
FROM d a JOIN d b ON b.day BETWEEN a.day - 29 AND a.day GROUP BY a.day, a.day_count
"""

WHALE_TRANSFERS_SQL = f"""
SELECT hash, from_address, to_address, v AS value, block_time
FROM {valid_tx('v', 'g', 'gp', 'epoch')} WHERE v >= CAST('1000000000000000000000' AS DECIMAL(38,0))
"""

MONTHLY_DISTINCT_SENDERS_SQL = f"""
SELECT month, count(DISTINCT from_address) AS senders, count(DISTINCT to_address) AS receivers
FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY month
"""

TOP_SENDERS_BY_VALUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, from_address) AS INTEGER) AS rank, *
FROM (SELECT from_address, sum(v) AS total_value, count(*) AS tx_count
      FROM {valid_tx('v', 'g', 'gp', 'epoch')} GROUP BY from_address)
ORDER BY total_value DESC, from_address LIMIT 20
"""

TOP_RECIPIENTS_BY_COUNT_SQL = f"""
WITH t AS (SELECT * FROM {valid_tx('v', 'g', 'gp', 'epoch')})
SELECT CAST(row_number() OVER (ORDER BY tx_count DESC, to_address) AS INTEGER) AS rank,
       to_address, tx_count, CAST(tx_count AS DOUBLE) / (SELECT count(*) FROM t) AS share
FROM (SELECT to_address, count(*) AS tx_count FROM t WHERE to_address IS NOT NULL GROUP BY 1)
ORDER BY tx_count DESC, to_address LIMIT 20
"""

SENDER_NONCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT hash, from_address, nonce FROM transactions WHERE hash IS NOT NULL)
SELECT from_address, min(nonce) AS min_nonce, max(nonce) AS max_nonce, count(DISTINCT hash) AS tx_count,
       max(nonce) - min(nonce) + 1 - count(DISTINCT nonce) AS gaps
FROM s WHERE nonce IS NOT NULL GROUP BY from_address HAVING gaps > 0
"""

MONTHLY_NEW_ADDRESSES_SQL = f"""
WITH t AS (SELECT * FROM {valid_tx('epoch')}),
     a AS (SELECT from_address AS address, month FROM t UNION ALL
           SELECT to_address, month FROM t WHERE to_address IS NOT NULL),
     f AS (SELECT address, min(month) AS month FROM a WHERE address IS NOT NULL GROUP BY address),
     m AS (SELECT DISTINCT month FROM t)
SELECT m.month, count(f.address) AS new_addresses,
       sum(count(f.address)) OVER (ORDER BY m.month) AS cumulative_addresses
FROM m LEFT JOIN f ON f.month = m.month GROUP BY m.month
"""

SENDER_RETENTION_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT from_address, month FROM {valid_tx('v', 'epoch')} WHERE from_address IS NOT NULL),
     c AS (SELECT from_address, min(month) AS cohort_month FROM a GROUP BY from_address),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active, CAST(count(*) AS DOUBLE) / cohort_size AS retention
FROM a JOIN c USING (from_address) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

ADDRESS_MONTHLY_STATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address, to_address, v, month FROM {valid_tx('v', 'epoch')}),
     e AS (SELECT from_address AS address, month, 0 AS r, v AS s, 0 AS i, 1 AS o FROM t UNION ALL
           SELECT to_address, month, v, 0, 1, 0 FROM t WHERE to_address IS NOT NULL),
     m AS (SELECT address, month, sum(r) AS received, sum(s) AS sent, sum(i) AS payments_in, sum(o) AS payments_out
           FROM e GROUP BY address, month)
SELECT *, sum(received - sent) OVER (PARTITION BY address ORDER BY month) AS balance FROM m
"""

MONTHLY_EXACT_MEDIANS_SQL = f"""
WITH t AS (SELECT month, v, gp FROM {valid_tx('epoch')})
SELECT month, list_sort(list(v) FILTER (v IS NOT NULL))[(count(v) + 1) // 2] AS median_value,
       list_sort(list(gp) FILTER (gp IS NOT NULL))[(count(gp) + 1) // 2] AS median_gas_price
FROM t GROUP BY month HAVING count(v) + count(gp) > 0
"""
