"""One scan of transactions for all standard reports.

Every standard transaction report is a sum or a count over valid rows,
grouped by month, by recipient, or by recipient after pairing with an
address list.  They differ only in which integer fields must parse.  The
rollup aggregates the transactions once per (recipient, month) with one
conditional sum and count per validity rule; the reports are then small
aggregations of the rollup.  Publishing all reports therefore scans the
transaction table once instead of once per report, and the rollup (one row
per recipient and month) is what the joins with the contract and scam
lists see.

Sums of exact decimals and counts regroup without loss, so every report
computed here equals its direct plan row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import address_copies, fits_broadcast
from ledgerscope.operators.ranking import top_k
from ledgerscope.operators.validate import typed, valid_scams

DEC = "decimal(38,0)"


def recipient_month_rollup(tx: DataFrame) -> DataFrame:
    """Per (to_address, month) of rows with an integer time: conditional counts and exact sums.

    Times outside the calendar count under a null month.

    ``v_*`` cover rows whose value parses, ``gp_*`` rows whose gas price
    parses, ``g_*`` rows whose gas parses and ``vg_*`` rows whose value and
    gas both parse.  The null recipient is kept as its own group.
    """
    rows = typed(tx).filter("timed")
    value_and_gas = F.col("value").isNotNull() & F.col("gas").isNotNull()
    return rows.groupBy("to_address", "month").agg(
        F.count("value").alias("v_rows"), F.sum("value").alias("v_sum"),
        F.count("gas_price").alias("gp_rows"), F.sum("gas_price").alias("gp_sum"),
        F.count("gas").alias("g_rows"), F.sum("gas").alias("g_sum"),
        F.sum(value_and_gas.cast("long")).alias("vg_rows"),
        F.sum(F.when(value_and_gas, F.col("value"))).alias("vg_sum"))


def _dated(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("month").isNotNull())


def monthly_value_and_count(rollup: DataFrame) -> DataFrame:
    by_month = _dated(rollup).groupBy("month").agg(F.sum("v_rows").alias("tx_count"),
                                           F.sum("v_sum").cast(DEC).alias("total_value"))
    return by_month.filter(F.col("tx_count") > 0).withColumn(
        "avg_value", F.col("total_value").cast("double") / F.col("tx_count"))


def monthly_tx_count(rollup: DataFrame) -> DataFrame:
    return monthly_value_and_count(rollup).select("month", "tx_count")


def monthly_avg_value(rollup: DataFrame) -> DataFrame:
    return monthly_value_and_count(rollup).select("month", "avg_value")


def monthly_avg_gas_price(rollup: DataFrame) -> DataFrame:
    by_month = _dated(rollup).groupBy("month").agg(F.sum("gp_rows").alias("_n"), F.sum("gp_sum").alias("_s"))
    return by_month.filter(F.col("_n") > 0).select(
        "month", (F.col("_s").cast("double") / F.col("_n")).alias("avg_gas_price"))


def _paired(rollup: DataFrame, contracts: DataFrame) -> DataFrame:
    copies = address_copies(contracts.select("address"))
    return rollup.join(copies, rollup["to_address"] == copies["address"])


def contract_value_totals(rollup: DataFrame, contracts: DataFrame) -> DataFrame:
    totals = _paired(rollup, contracts).groupBy("address").agg(
        F.sum(F.col("v_rows") * F.col("copies")).alias("pairs"),
        F.sum(F.col("v_sum") * F.col("copies").cast(DEC)).cast(DEC).alias("total_value"))
    return totals.filter(F.col("pairs") > 0)


def top_contracts(rollup: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(contract_value_totals(rollup, contracts), k,
                   [F.col("total_value").desc(), F.col("address").asc()])
    return ranked.select("rank", "address", "total_value")


def _gas_by_month(paired: DataFrame) -> DataFrame:
    by_month = _dated(paired).groupBy("month").agg(
        F.sum(F.col("g_rows") * F.col("copies")).alias("_n"),
        F.sum(F.col("g_sum") * F.col("copies").cast(DEC)).alias("_s"))
    return by_month.filter(F.col("_n") > 0).select(
        "month", (F.col("_s").cast("double") / F.col("_n")).alias("avg_gas"))


def monthly_contract_gas(rollup: DataFrame, contracts: DataFrame) -> DataFrame:
    return _gas_by_month(_paired(rollup, contracts))


def monthly_top_contract_gas(rollup: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    listed = F.broadcast(top_contracts(rollup, contracts, k).select(F.col("address").alias("_listed")))
    paired = _paired(rollup, contracts)
    return _gas_by_month(paired.join(listed, paired["address"] == listed["_listed"], "left_semi"))


def scam_pairs(rollup: DataFrame, scams: DataFrame) -> DataFrame:
    """(month, scam_id, category, value) per rollup group paired with scam rows, weighted by copies."""
    listing = address_copies(valid_scams(scams), "address", "scam_id", "category")
    if fits_broadcast(scams):
        listing = F.broadcast(listing)
    paired = rollup.filter(F.col("vg_rows") > 0).join(listing, rollup["to_address"] == listing["address"])
    return paired.select("month", "scam_id", "category",
                         (F.col("vg_sum") * F.col("copies").cast(DEC)).cast(DEC).alias("_value"))


def top_scam_ids(pairs: DataFrame, k: int = 5) -> DataFrame:
    totals = pairs.groupBy("scam_id").agg(F.sum("_value").alias("total_value"))
    return top_k(totals, k, [F.col("total_value").desc(), F.col("scam_id").asc()]).select(
        "rank", "scam_id", "total_value")


def top_scam_categories(pairs: DataFrame, k: int = 5) -> DataFrame:
    totals = pairs.groupBy("category").agg(F.sum("_value").alias("total_value"))
    return top_k(totals, k, [F.col("total_value").desc(), F.col("category").asc()]).select(
        "rank", "category", "total_value")


def monthly_category_value(pairs: DataFrame, category: str) -> DataFrame:
    return (_dated(pairs).filter(F.col("category") == F.lit(category)).groupBy("month")
            .agg(F.sum("_value").alias("total_value")).orderBy("month"))
