"""One profile per address from all ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import MAX_EPOCH, MIN_EPOCH, epoch_time, parse_decimal
from ledgerscope.operators.dedup import first_per_key, unique_blocks
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.ingest import write_table
from ledgerscope.plans.sql_common import dec, ts_of, valid_tx

DEC = "decimal(38,0)"
FIGURES = {"payments_in": "bigint", "received": DEC, "payments_out": "bigint", "sent": DEC, "blocks_mined": "bigint"}
FLAGS = ["is_contract", "is_miner", "is_scam"]


def address_directory(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> DataFrame:
    """What every address is, when it was active, and what it paid, received and mined.

    Addresses are the senders and recipients of valid transactions, contracts,
    miners and reported scam addresses, as exact text.  Each hash and each
    block number counts once.  Every source is totalled per address on its own,
    so the final grouping sees a few rows for each.
    """
    def profile(rows: DataFrame, address: str, **values: F.Column) -> DataFrame:
        rows = rows.filter(F.col(address).isNotNull())
        figures = [F.sum(values.get(name, F.lit(0)).cast(kind)).cast(kind).alias(name) for name, kind in FIGURES.items()]
        flags = [F.bool_or(values.get(name, F.lit(False))).alias(name) for name in FLAGS]
        epoch = values.get("epoch", F.lit(None).cast("bigint"))
        return rows.groupBy(F.col(address).alias("address")).agg(*figures, *flags, F.min(epoch).alias("first"), F.max(epoch).alias("last"))

    paid = first_per_key(valid_transactions(tx, "value", "block_timestamp").select(
        "hash", "from_address", "to_address", "value", "epoch"), ["hash"], ["epoch"])
    mined = unique_blocks(blocks, "miner", "timestamp")
    one, yes, value = F.lit(1), F.lit(True), F.col("value")
    in_calendar = F.when(F.col("timestamp").between(MIN_EPOCH, MAX_EPOCH), F.col("timestamp"))
    parts = [
        profile(paid, "to_address", payments_in=one, received=value, epoch=F.col("epoch")),
        profile(paid, "from_address", payments_out=one, sent=value, epoch=F.col("epoch")),
        profile(mined, "miner", blocks_mined=one, is_miner=yes, epoch=in_calendar),
        profile(contracts, "address", is_contract=yes),
        profile(scams.filter(parse_decimal("id").isNotNull()), "address", is_scam=yes),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("address").agg(
        *(F.bool_or(name).alias(name) for name in FLAGS), *(F.sum(name).cast(kind).alias(name) for name, kind in FIGURES.items()),
        epoch_time(F.min("first")).alias("first_seen"), epoch_time(F.max("last")).alias("last_seen"))


def address_directory_build(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame, path: str) -> DataFrame:
    """Write the directory as a table, replacing the one before, and read it back."""
    found = address_directory(tx, blocks, contracts, scams)
    write_table(found, path, partition_by=None)
    return tx.sparkSession.read.schema(found.schema).parquet(path)


ADDRESS_DIRECTORY_SQL = f"""
WITH t AS (SELECT DISTINCT hash, from_address, to_address, v, epoch FROM {valid_tx('v', 'epoch')}),
     b AS (SELECT DISTINCT ON (number) number, miner, timestamp FROM blocks ORDER BY number, hash),
     s AS (SELECT DISTINCT address FROM scams WHERE {dec('id')} IS NOT NULL),
     e AS (SELECT to_address AS address, v AS i, NULL AS o, NULL AS m, epoch FROM t
           UNION ALL SELECT from_address, NULL, v, NULL, epoch FROM t
           UNION ALL SELECT miner, NULL, NULL, 1, timestamp FROM b
           UNION ALL SELECT address, NULL, NULL, NULL, NULL FROM contracts
           UNION ALL SELECT address, NULL, NULL, NULL, NULL FROM s)
SELECT address, address IN (SELECT address FROM contracts) AS is_contract, count(m) > 0 AS is_miner,
       address IN (SELECT address FROM s) AS is_scam, count(i) AS payments_in, coalesce(sum(i), 0) AS received,
       count(o) AS payments_out, coalesce(sum(o), 0) AS sent, count(m) AS blocks_mined,
       {ts_of('min(epoch)')} AS first_seen, {ts_of('max(epoch)')} AS last_seen
FROM e WHERE address IS NOT NULL GROUP BY address
"""
