"""Reports pairing transactions with the contracts table.

A transaction pairs with every contracts row whose address equals its
recipient exactly; a contract row exported twice doubles its pairs.  Totals
are therefore computed as: aggregate the transactions per recipient (and
month), join the ``(address, copies)`` list, multiply.  The aggregate removes
the recipient skew before the join and keeps the shuffle to one row per
address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import epoch_month
from ledgerscope.operators.joins import address_copies, fits_broadcast, pairing_join
from ledgerscope.operators.ranking import top_k, top_k_per_group
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.sql_common import month_of, valid_tx

DEC = "decimal(38,0)"


def _value_by_recipient(tx: DataFrame, *group: str) -> DataFrame:
    time = "block_timestamp" if group else "timed"
    valid = valid_transactions(tx, "value", time).filter(F.col("to_address").isNotNull())
    return valid.groupBy("to_address", *group).agg(F.sum("value").alias("_value"),
                                                   F.count(F.lit(1)).alias("_rows"))


def contract_value_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract address: pairs with valid transactions and the exact value received."""
    per_address = _value_by_recipient(tx)
    copies = address_copies(contracts.select("address"))
    joined = per_address.join(copies, per_address["to_address"] == copies["address"])
    return joined.select(
        "address",
        (F.col("_rows") * F.col("copies")).alias("pairs"),
        (F.col("_value") * F.col("copies").cast(DEC)).cast(DEC).alias("total_value"))


def top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract addresses that received the most value, ties by address."""
    totals = contract_value_totals(tx, contracts)
    ranked = top_k(totals, k, [F.col("total_value").desc(), F.col("address").asc()])
    return ranked.select("rank", "address", "total_value")


def _gas_pairs_by_month(tx: DataFrame, contracts: DataFrame, listed: DataFrame | None) -> DataFrame:
    valid = valid_transactions(tx, "gas", "block_timestamp").filter(F.col("to_address").isNotNull())
    if listed is not None:
        valid = valid.join(listed, valid["to_address"] == listed["_listed"], "left_semi")
    per_address = valid.groupBy("to_address", "month").agg(F.sum("gas").alias("_gas"),
                                                           F.count(F.lit(1)).alias("_rows"))
    copies = address_copies(contracts.select("address"))
    joined = per_address.join(copies, per_address["to_address"] == copies["address"])
    return joined.groupBy("month").agg(
        (F.sum(F.col("_gas") * F.col("copies").cast(DEC)).cast("double")
         / F.sum(F.col("_rows") * F.col("copies"))).alias("avg_gas"))


def monthly_contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Mean gas per UTC month over (valid transaction, contract row) pairs."""
    return _gas_pairs_by_month(tx, contracts, None)


def _address_list(spark, addresses: Sequence[str]) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(a,) for a in addresses], "_listed string"))


def monthly_top_contract_gas(tx: DataFrame, contracts: DataFrame,
                             addresses: Sequence[str] | None = None, k: int = 10) -> DataFrame:
    """Mean gas per UTC month of transactions to listed contracts, pooled.

    By default the list is the ``k`` top-value contracts computed from the
    same tables; the list has at most ``k`` rows, so it is broadcast.
    """
    if addresses is None:
        listed = F.broadcast(top_contracts(tx, contracts, k).select(F.col("address").alias("_listed")))
    else:
        listed = _address_list(tx.sparkSession, addresses)
    return _gas_pairs_by_month(tx, contracts, listed)


def listed_address_transactions(tx: DataFrame, addresses: Sequence[str]) -> DataFrame:
    """Valid transactions (gas and time) sent to one of ``addresses`` (exact text)."""
    valid = valid_transactions(tx, "gas", "block_timestamp")
    return valid.filter(F.col("to_address").isin(list(addresses))).select(
        "hash", "to_address", F.col("gas").try_cast("long").alias("gas"), "block_time", "month")


def contract_payments(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every (valid transaction, matching contracts row) pair, one row per pair."""
    valid = valid_transactions(tx, "value", "gas", "timed").filter(
        F.col("to_address").isNotNull())
    listing = contracts.filter(F.col("address").isNotNull()).select(
        "address", F.col("block_number").alias("deployed_block"))
    paired = pairing_join(valid, listing, "to_address", "address", bound=contracts)
    return paired.select("hash", "to_address", "value", F.col("gas").try_cast("long").alias("gas"),
                         "block_time", "deployed_block")


def monthly_top_contracts_rank(tx: DataFrame, contracts: DataFrame, k: int = 5) -> DataFrame:
    """For every UTC month, the ``k`` contracts that received the most value that month."""
    per_address = _value_by_recipient(tx, "month")
    copies = address_copies(contracts.select("address"))
    joined = per_address.join(copies, per_address["to_address"] == copies["address"]).select(
        "month", "address", (F.col("_value") * F.col("copies").cast(DEC)).cast(DEC).alias("total_value"))
    ranked = top_k_per_group(joined, ["month"], [F.col("total_value").desc(), F.col("address").asc()],
                             k, spread_key="address")
    return ranked.select("month", "rank", "address", "total_value")


def contract_vs_wallet_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month and kind (contract call, creation, transfer): rows and exact value."""
    valid = valid_transactions(tx, "value", "block_timestamp")
    per_address = valid.groupBy("to_address", "month").agg(F.count(F.lit(1)).alias("_rows"),
                                                           F.sum("value").alias("_value"))
    known = contracts.filter(F.col("address").isNotNull()).select("address").distinct()
    joined = per_address.join(known, per_address["to_address"] == known["address"], "left")
    kind = (F.when(F.col("to_address").isNull(), "creation")
            .when(F.col("address").isNotNull(), "contract").otherwise("transfer"))
    return joined.groupBy("month", kind.alias("kind")).agg(
        F.sum("_rows").alias("tx_count"), F.sum("_value").cast(DEC).alias("total_value"))


def token_contract_activity_monthly(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per UTC month: valid transactions, distinct senders and value sent to ERC20 contracts.

    The token address list is broadcast when a row count proves it small, so
    the semi join runs map-side even when one token receives a large share
    of all transactions.
    """
    tokens = contracts.filter(F.col("is_erc20") & F.col("address").isNotNull()).select(
        F.col("address").alias("_token")).distinct()
    if fits_broadcast(contracts):
        tokens = F.broadcast(tokens)
    valid = valid_transactions(tx, "value", "block_timestamp")
    to_tokens = valid.join(tokens, valid["to_address"] == tokens["_token"], "left_semi")
    return to_tokens.groupBy("month").agg(F.count(F.lit(1)).alias("tx_count"),
                                          F.countDistinct("from_address").alias("senders"),
                                          F.sum("value").alias("total_value"))


def unique_contracts(contracts: DataFrame) -> DataFrame:
    """One row per address: smallest block_number, flags true when any row has them."""
    return contracts.filter(F.col("address").isNotNull()).groupBy("address").agg(
        F.min("block_number").alias("block_number"),
        F.coalesce(F.bool_or("is_erc20"), F.lit(False)).alias("is_erc20"),
        F.coalesce(F.bool_or("is_erc721"), F.lit(False)).alias("is_erc721"))


def contract_deployments_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per UTC month of the deployment block: contracts deployed, ERC20 and ERC721 counts.

    Contracts whose block is not in the blocks table count under a null month.
    """
    deployed = unique_contracts(contracts)
    block_time = blocks.filter(F.col("number").isNotNull()).groupBy("number").agg(
        F.min("timestamp").alias("_ts"))
    joined = deployed.join(block_time, deployed["block_number"] == block_time["number"], "left")
    return joined.groupBy(epoch_month("_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("deployed"),
        F.sum(F.col("is_erc20").cast("long")).alias("erc20"),
        F.sum(F.col("is_erc721").cast("long")).alias("erc721"))


def bytecode_clone_groups(contracts: DataFrame) -> DataFrame:
    """Bytecodes deployed at two or more distinct addresses, largest groups first.

    Grouping is on the SHA-256 of the code and its length rather than on the
    code text itself, so the shuffle carries 64 characters per contract
    instead of thousands.
    """
    per_address = contracts.filter(F.col("address").isNotNull() & F.col("bytecode").isNotNull()).select(
        "address", "block_number", F.sha2("bytecode", 256).alias("code_hash"),
        F.length("bytecode").alias("code_length"))
    groups = per_address.groupBy("code_hash", "code_length").agg(
        F.countDistinct("address").alias("contracts"), F.min("block_number").alias("first_block"))
    return (groups.filter(F.col("contracts") >= 2)
            .select("code_hash", "contracts", "first_block", F.col("code_length").cast("int"))
            .orderBy(F.col("contracts").desc(), "code_hash"))


def function_selector_popularity(contracts: DataFrame) -> DataFrame:
    """Per 4-byte selector: distinct contracts listing it and how many of them are ERC20."""
    per_address = contracts.filter(F.col("address").isNotNull()).groupBy("address").agg(
        F.coalesce(F.bool_or("is_erc20"), F.lit(False)).alias("erc20"),
        F.array_distinct(F.flatten(F.collect_list(F.coalesce("function_sighashes", F.array())))).alias("sel"))
    exploded = per_address.select("address", "erc20", F.explode("sel").alias("selector")).filter(
        F.col("selector").isNotNull())
    return exploded.groupBy("selector").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(F.col("erc20").cast("long")).alias("erc20_contracts"))


def contract_lifetime_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract address: first and last month with a payment to it, and the number of such months."""
    months = valid_transactions(tx, "value", "block_timestamp").filter(F.col("to_address").isNotNull()).groupBy(
        F.col("to_address").alias("address")).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.countDistinct("month").alias("active_months"))
    return contracts.select("address").distinct().join(months, "address", "left").fillna(0, ["active_months"])


def activity_cube(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Rows and value by month, kind of recipient and ERC20 flag, with every subtotal.

    A null stands for all values of its column.  Transactions are first
    totalled per recipient and month, so the contracts meet one row for each.
    """
    flags = contracts.filter(F.col("address").isNotNull()).groupBy("address").agg(
        F.coalesce(F.bool_or("is_erc20"), F.lit(False)).alias("_token"))
    totals = valid_transactions(tx, "value", "block_timestamp").groupBy("month", "to_address").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("value").alias("_value"))
    kind = F.when(F.col("to_address").isNull(), "creation").when(F.col("_token").isNotNull(), "contract").otherwise("transfer")
    marked = totals.join(flags, totals["to_address"] == flags["address"], "left").select(
        "month", kind.alias("kind"), F.coalesce("_token", F.lit(False)).alias("is_token"), "_rows", "_value")
    return marked.cube("month", "kind", "is_token").agg(
        F.sum("_rows").alias("tx_count"), F.sum("_value").cast(DEC).alias("total_value"))


def contracts_used_together(tx: DataFrame, contracts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of two or more contracts that at least ``min_percent`` percent of contract users all use.

    Columns: ``contracts`` (ascending), ``senders`` and ``share``.  Contracts
    that too few senders use can be in no such set and are dropped first, so
    a sender that uses everything has a short list all the same.
    """
    pairs = valid_transactions(tx, "value", "block_timestamp").filter(
        F.col("from_address").isNotNull() & F.col("to_address").isNotNull()).select("from_address", "to_address").distinct()
    used = saved(pairing_join(pairs, contracts.select("address").distinct(), "to_address", "address", bound=contracts).select(
        "from_address", "address"), "contract-users")
    users = used.agg(F.count_distinct("from_address")).first()[0]
    popular = used.groupBy("address").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * 100 >= users * min_percent)
    baskets = saved(used.join(popular.select("address"), "address").groupBy("from_address").agg(
        F.collect_set("address").alias("items")).filter(F.size("items") > 1).select("items"), "contract-sets")
    rows, needed = baskets.count(), -(-users * min_percent // 100)
    if rows < max(needed, 1):
        return tx.sparkSession.createDataFrame([], "contracts array<string>, senders bigint, share double")
    # Half a row below the limit, so that rounding can't raise it.
    sets = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / rows).fit(baskets).freqItemsets
    return sets.filter(F.size("items") > 1).select(
        F.array_sort("items").alias("contracts"), F.col("freq").alias("senders"), (F.col("freq") / users).alias("share"))


# DuckDB statements of the same reports -------------------------------------------------------

_COPIES = "(SELECT address, count(*) AS copies FROM contracts WHERE address IS NOT NULL GROUP BY address)"

CONTRACT_VALUE_TOTALS_SQL = f"""
SELECT c.address, count(*) AS pairs, CAST(sum(t.v) AS DECIMAL(38,0)) AS total_value
FROM {valid_tx('v', 'epoch')} t JOIN contracts c ON t.to_address = c.address GROUP BY c.address
"""

TOP_CONTRACTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank, address, total_value
FROM ({CONTRACT_VALUE_TOTALS_SQL}) ORDER BY total_value DESC, address LIMIT 10
"""

MONTHLY_CONTRACT_GAS_SQL = f"""
SELECT t.month, CAST(sum(t.g) AS DOUBLE) / count(*) AS avg_gas
FROM {valid_tx('g', 'epoch')} t JOIN contracts c ON t.to_address = c.address GROUP BY t.month
"""

MONTHLY_TOP_CONTRACT_GAS_SQL = f"""
WITH top AS (SELECT address FROM ({TOP_CONTRACTS_SQL}))
SELECT t.month, CAST(sum(t.g) AS DOUBLE) / count(*) AS avg_gas
FROM {valid_tx('g', 'epoch')} t JOIN contracts c ON t.to_address = c.address
WHERE t.to_address IN (SELECT address FROM top) GROUP BY t.month
"""

CONTRACT_PAYMENTS_SQL = f"""
SELECT t.hash, t.to_address, t.v AS value, TRY_CAST(t.g AS BIGINT) AS gas, t.block_time,
       c.block_number AS deployed_block
FROM {valid_tx('v', 'g', 'epoch')} t JOIN contracts c ON t.to_address = c.address
"""

MONTHLY_TOP_CONTRACTS_RANK_SQL = f"""
SELECT month, CAST(rank AS INTEGER) AS rank, address, total_value FROM (
  SELECT month, address, total_value,
         row_number() OVER (PARTITION BY month ORDER BY total_value DESC, address) AS rank
  FROM (SELECT t.month, c.address, CAST(sum(t.v) AS DECIMAL(38,0)) AS total_value
        FROM {valid_tx('v', 'epoch')} t JOIN contracts c ON t.to_address = c.address
        GROUP BY t.month, c.address))
WHERE rank <= 5
"""

CONTRACT_VS_WALLET_MONTHLY_SQL = f"""
SELECT month, CASE WHEN to_address IS NULL THEN 'creation'
                   WHEN to_address IN (SELECT address FROM contracts) THEN 'contract'
                   ELSE 'transfer' END AS kind,
       count(*) AS tx_count, CAST(sum(v) AS DECIMAL(38,0)) AS total_value
FROM {valid_tx('v', 'epoch')} GROUP BY 1, 2
"""

TOKEN_CONTRACT_ACTIVITY_MONTHLY_SQL = f"""
SELECT month, count(*) AS tx_count, count(DISTINCT from_address) AS senders, sum(v) AS total_value
FROM {valid_tx('v', 'epoch')}
WHERE to_address IN (SELECT address FROM contracts WHERE is_erc20) GROUP BY month
"""

CONTRACT_DEPLOYMENTS_MONTHLY_SQL = f"""
WITH c AS (SELECT address, min(block_number) AS block_number, coalesce(bool_or(is_erc20), false) AS e20,
                  coalesce(bool_or(is_erc721), false) AS e721
           FROM contracts WHERE address IS NOT NULL GROUP BY address),
     b AS (SELECT number, min(timestamp) AS ts FROM blocks GROUP BY number)
SELECT {month_of('b.ts')} AS month, count(*) AS deployed, sum(CAST(e20 AS BIGINT)) AS erc20,
       sum(CAST(e721 AS BIGINT)) AS erc721
FROM c LEFT JOIN b ON c.block_number = b.number GROUP BY 1
"""

BYTECODE_CLONE_GROUPS_SQL = """
SELECT sha256(bytecode) AS code_hash, count(DISTINCT address) AS contracts, min(block_number) AS first_block,
       CAST(length(bytecode) AS INTEGER) AS code_length
FROM contracts WHERE address IS NOT NULL AND bytecode IS NOT NULL
GROUP BY bytecode HAVING count(DISTINCT address) >= 2
"""

FUNCTION_SELECTOR_POPULARITY_SQL = """
WITH c AS (SELECT address, coalesce(bool_or(is_erc20), false) AS erc20 FROM contracts
           WHERE address IS NOT NULL GROUP BY address),
     s AS (SELECT DISTINCT address, unnest(function_sighashes) AS selector FROM contracts
           WHERE address IS NOT NULL)
SELECT s.selector, count(*) AS contracts, sum(CAST(c.erc20 AS BIGINT)) AS erc20_contracts
FROM s JOIN c USING (address) WHERE s.selector IS NOT NULL GROUP BY s.selector
"""

LISTED_ADDRESS_TRANSACTIONS_SQL = f"""
SELECT hash, to_address, TRY_CAST(g AS BIGINT) AS gas, block_time, month FROM {valid_tx('g', 'epoch')}
WHERE to_address IN (SELECT address FROM ({TOP_CONTRACTS_SQL}))
"""


def top_contract_gas_by_address(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The pooled top-contract gas series split per address: pairs and mean gas per month.

    Shows which of the ``k`` top-value contracts drives a month of the pooled
    series; the pair counts of a month sum to the pooled series' pairs.
    """
    listed = F.broadcast(top_contracts(tx, contracts, k).select(F.col("address").alias("_listed")))
    valid = valid_transactions(tx, "gas", "block_timestamp")
    valid = valid.join(listed, valid["to_address"] == listed["_listed"], "left_semi")
    per_address = valid.groupBy("to_address", "month").agg(F.sum("gas").alias("_gas"),
                                                           F.count(F.lit(1)).alias("_rows"))
    copies = address_copies(contracts.select("address"))
    joined = per_address.join(copies, per_address["to_address"] == copies["address"])
    return joined.select(
        "month", "address", (F.col("_rows") * F.col("copies")).alias("pairs"),
        (F.col("_gas").cast("double") / F.col("_rows")).alias("avg_gas"))


TOP_CONTRACT_GAS_BY_ADDRESS_SQL = f"""
WITH top AS (SELECT address FROM ({TOP_CONTRACTS_SQL}))
SELECT t.month, c.address, count(*) AS pairs, CAST(sum(t.g) AS DOUBLE) / count(*) AS avg_gas
FROM {valid_tx('g', 'epoch')} t JOIN contracts c ON t.to_address = c.address
WHERE t.to_address IN (SELECT address FROM top) GROUP BY t.month, c.address
"""

CONTRACT_LIFETIME_ACTIVITY_SQL = f"""
SELECT c.address, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS active_months
FROM (SELECT DISTINCT address FROM contracts) c LEFT JOIN {valid_tx('v', 'epoch')} t ON t.to_address = c.address
GROUP BY c.address
"""

ACTIVITY_CUBE_SQL = f"""
WITH c AS (SELECT address, coalesce(bool_or(is_erc20), FALSE) AS token FROM contracts GROUP BY address),
     t AS (SELECT month, CASE WHEN to_address IS NULL THEN 'creation' WHEN address IS NULL THEN 'transfer' ELSE 'contract' END
                  AS kind, coalesce(token, FALSE) AS is_token, v
           FROM {valid_tx('v', 'epoch')} x LEFT JOIN c ON x.to_address = c.address)
SELECT month, kind, is_token, count(*) AS tx_count, sum(v) AS total_value FROM t GROUP BY CUBE (month, kind, is_token)
"""
