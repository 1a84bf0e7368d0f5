"""One wide table of all transactions, so that analyses need no further joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import parse_decimal
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.dedup import first_per_key, unique_blocks
from ledgerscope.plans.ingest import MERGE_EXPORT_LINES_SQL, write_table
from ledgerscope.plans.sql_common import dec

COLUMNS = ["hash", "from_address", "to_address", "value", "gas", "gas_price", "block_number", "block_time", "month",
           "miner", "kind", "is_erc20", "deployed_block", "scam_ids"]


def enriched_transactions(merged: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """Typed transactions with their block's miner and what is known of the recipient.

    One row per row of ``merged``, which is read twice, so pass a table.  What
    is known of an address is gathered once per recipient; recipients of many
    transactions are then looked up by broadcast, all others by a join.
    """
    deployed = first_per_key(contracts.filter(F.col("address").isNotNull()).select(
        F.col("address").alias("to_address"), "block_number", "is_erc20"), ["to_address"], ["block_number"])
    reported = scams.withColumn("id", parse_decimal("id")).filter(F.col("id").isNotNull()).groupBy(
        F.col("address").alias("to_address")).agg(F.array_sort(F.collect_set("id")).alias("scam_ids"))
    recipients = merged.filter(F.col("to_address").isNotNull()).groupBy("to_address").agg(F.count(F.lit(1)).alias("n"))
    none = F.array().cast("array<decimal(38,0)>")
    known = recipients.join(deployed, "to_address", "left").join(reported, "to_address", "left").select(
        "to_address", "n", F.struct(
            F.when(F.col("block_number").isNull(), "transfer").otherwise("contract").alias("kind"), "is_erc20",
            F.col("block_number").alias("deployed_block"), F.coalesce("scam_ids", none).alias("scam_ids")).alias("known"))
    sent = with_key_value(merged.filter(F.col("to_address").isNotNull()), known, "to_address", "known", merged.count())
    creations = merged.filter(F.col("to_address").isNull()).withColumn("known", F.struct(
        F.lit("creation").alias("kind"), F.lit(None).cast("boolean").alias("is_erc20"),
        F.lit(None).cast("bigint").alias("deployed_block"), none.alias("scam_ids")))
    rows = sent.unionByName(creations).select("*", "known.*")
    miners = unique_blocks(blocks, "miner").select(F.col("number").alias("block_number"), "miner")
    return rows.join(miners, "block_number", "left").select(*COLUMNS)


def enriched_transactions_build(merged: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame, path: str) -> DataFrame:
    """Write the wide table by month, replacing the one before, and read it back."""
    found = enriched_transactions(merged, blocks, contracts, scams)
    write_table(found, path)
    return merged.sparkSession.read.schema(found.schema).parquet(path).select(*COLUMNS)


ENRICHED_TRANSACTIONS_SQL = f"""
WITH b AS (SELECT DISTINCT ON (number) number, miner FROM blocks ORDER BY number, hash),
     c AS (SELECT DISTINCT ON (address) address, is_erc20, block_number AS deployed_block FROM contracts ORDER BY address),
     s AS (SELECT address, list_sort(list(DISTINCT {dec('id')})) AS scam_ids FROM scams WHERE {dec('id')} IS NOT NULL GROUP BY address)
SELECT hash, from_address, to_address, value, gas, gas_price, block_number, block_time, month, miner,
       CASE WHEN to_address IS NULL THEN 'creation' WHEN c.address IS NULL THEN 'transfer' ELSE 'contract' END AS kind,
       is_erc20, deployed_block, coalesce(scam_ids, []) AS scam_ids
FROM ({MERGE_EXPORT_LINES_SQL}) m LEFT JOIN b ON m.block_number = b.number LEFT JOIN c ON m.to_address = c.address
     LEFT JOIN s ON m.to_address = s.address
"""
