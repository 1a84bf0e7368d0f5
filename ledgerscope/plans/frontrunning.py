"""Contract calls that another sender enclosed between two calls of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.dedup import first_per_key
from ledgerscope.operators.joins import pairing_join


def sandwiched_transactions(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every call of a contract with a call of another sender before and after it in the same block.

    One row per call and such sender: ``hash`` and ``victim``, ``attacker``,
    and the attacker's nearest calls on both sides, ``front_hash`` and
    ``back_hash``.  The attacker's calls are reduced to gaps between
    neighbouring ones, so each call meets an attacker once, however often it
    called.  Blocks are bounded by their gas limit, so no join key is hot.
    """
    deployed = contracts.filter(F.col("address").isNotNull()).select("address").distinct()
    calls = pairing_join(tx.filter(F.col("to_address").isNotNull()).select(
        "hash", "from_address", "to_address", "block_number", "transaction_index"), deployed, "to_address", "address", bound=contracts)
    calls = first_per_key(calls.drop("address"), ["hash"], ["block_number", "transaction_index"])

    own = Window.partitionBy("to_address", "block_number", "attacker").orderBy("at")
    steps = calls.groupBy("to_address", "block_number", F.col("from_address").alias("attacker"), F.col("transaction_index").alias("at")
                          ).agg(F.min("hash").alias("_hash"))
    here = F.struct("at", F.col("_hash").alias("hash"))
    around = steps.select("*", here.alias("here"), F.lag(here).over(own).alias("before"), F.lead(here).over(own).alias("after"))
    # Calls between two steps of the attacker, and calls that share a step's index and so look past it.
    gaps = around.filter("after is not null").select("to_address", "block_number", "attacker", F.explode(F.array(
        F.struct(F.col("here").alias("front"), F.col("after").alias("back"), F.lit(None).cast("bigint").alias("only")),
        F.struct(F.col("before").alias("front"), F.col("after").alias("back"), F.col("at").alias("only")))).alias("gap")).filter(
        "gap.front is not null")
    index = F.col("transaction_index")
    enclosed = F.when(F.col("gap.only").isNull(), (index > F.col("gap.front.at")) & (index < F.col("gap.back.at"))).otherwise(
        index == F.col("gap.only"))
    return calls.join(gaps, ["to_address", "block_number"]).filter(enclosed & (F.col("attacker") != F.col("from_address"))).select(
        "hash", "attacker", F.col("from_address").alias("victim"), "block_number", "to_address",
        F.col("gap.front.hash").alias("front_hash"), F.col("gap.back.hash").alias("back_hash"))


SANDWICHED_TRANSACTIONS_SQL = """
WITH c AS (SELECT DISTINCT hash, from_address, to_address, block_number, transaction_index FROM transactions
           WHERE to_address IN (SELECT address FROM contracts))
SELECT v.hash, a.from_address AS attacker, v.from_address AS victim, v.block_number, v.to_address,
       arg_max(a.hash, (a.transaction_index, a.hash)) FILTER (a.transaction_index < v.transaction_index AND a.hash = a.least)
           AS front_hash,
       arg_min(a.hash, (a.transaction_index, a.hash)) FILTER (a.transaction_index > v.transaction_index) AS back_hash
FROM c v JOIN (SELECT *, min(hash) OVER (PARTITION BY from_address, to_address, block_number, transaction_index) AS least FROM c) a
  ON v.to_address = a.to_address AND v.block_number = a.block_number AND v.from_address <> a.from_address
GROUP BY ALL HAVING front_hash IS NOT NULL AND back_hash IS NOT NULL
"""
