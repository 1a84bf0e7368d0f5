"""Table-level entry points: every report as a function of (spark, root).

``root`` is the folder holding the ledger tables as ``<name>.parquet``.  Each
function reads what it needs and returns the report as a lazy DataFrame;
nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.models import anomaly, gas_forecast, scam_classifier
from ledgerscope.plans import (activity, approx, blocks, clones, contracts, directory, enrich, frontrunning, graph,
                               jobs, refresh, release, scams, trace)
from ledgerscope.session import scratch_root, shared_folder
from ledgerscope.sources import delimited
from ledgerscope.sources.tables import Ledger
from ledgerscope.streaming import bursts
from ledgerscope.streaming import jobs as sjobs
from ledgerscope.streaming.sources import stream_table


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).transactions


# Transaction activity ------------------------------------------------------------------------

def monthly_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of valid transactions (value and time are integers) per UTC month."""
    return activity.monthly_tx_count(_tx(spark, root))


def monthly_avg_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean value in wei per UTC month: exact sum over rows, divided as a double."""
    return activity.monthly_avg_value(_tx(spark, root))


def monthly_value_and_count(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: valid rows, exact total value and mean value."""
    return activity.monthly_value_and_count(_tx(spark, root))


def monthly_avg_gas_price(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean gas price per UTC month."""
    return activity.monthly_avg_gas_price(_tx(spark, root))


def daily_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions and exact total value per UTC day."""
    return activity.daily_tx_count(_tx(spark, root))


def monthly_fee_ceiling(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month, the exact sum of gas limit times gas price (an upper bound on fees)."""
    return activity.monthly_fee_ceiling(_tx(spark, root))


def hourly_weekday_activity(spark: SparkSession, root: str) -> DataFrame:
    """Valid transaction counts and mean gas price by UTC weekday (1 = Monday) and hour."""
    return activity.hourly_weekday_activity(_tx(spark, root))


def rolling_30day_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day with transactions: that day's rows and rows of the 30 days ending on it."""
    return activity.rolling_30day_tx_count(_tx(spark, root))


def whale_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions moving at least ``threshold_wei`` (default 1,000 ether)."""
    return activity.whale_transfers(_tx(spark, root))


def monthly_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct senders and non-null receivers per UTC month (case-sensitive)."""
    return activity.monthly_distinct_senders(_tx(spark, root))


def top_senders_by_value(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` senders moving the most value, ties by address."""
    return activity.top_senders_by_value(_tx(spark, root))


def top_recipients_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` recipients of the most valid rows and their share of all valid rows."""
    return activity.top_recipients_by_count(_tx(spark, root))


def sender_nonce_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Senders whose nonces skip values, with the number of unused nonces."""
    return activity.sender_nonce_gaps(_tx(spark, root))


def monthly_new_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: addresses seen for the first time, and the running total."""
    return activity.monthly_new_addresses(_tx(spark, root))


# Contracts -----------------------------------------------------------------------------------

def _tx_contracts(spark: SparkSession, root: str):
    ledger = Ledger(spark, root)
    return ledger.transactions, ledger.contracts


def top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` contract addresses that received the most value, ties by address."""
    return contracts.top_contracts(*_tx_contracts(spark, root))


def contract_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per contract address: pairs with valid transactions and the exact value received."""
    return contracts.contract_value_totals(*_tx_contracts(spark, root))


def monthly_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas per UTC month over (valid transaction, contract row) pairs."""
    return contracts.monthly_contract_gas(*_tx_contracts(spark, root))


def monthly_top_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas per UTC month of transactions to listed contracts, pooled."""
    return contracts.monthly_top_contract_gas(*_tx_contracts(spark, root))


def listed_address_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions to the top-value contracts (the list the gas series uses).

    The list is computed by Spark from the same tables and passed on as
    plain addresses, as a caller with its own list would.
    """
    tx, con = _tx_contracts(spark, root)
    listed = [r["address"] for r in contracts.top_contracts(tx, con).collect()]
    return contracts.listed_address_transactions(tx, listed)


def contract_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every (valid transaction, matching contracts row) pair, one row per pair."""
    return contracts.contract_payments(*_tx_contracts(spark, root))


def monthly_top_contracts_rank(spark: SparkSession, root: str) -> DataFrame:
    """For every UTC month, the ``k`` contracts that received the most value that month."""
    return contracts.monthly_top_contracts_rank(*_tx_contracts(spark, root))


def contract_vs_wallet_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and kind (contract call, creation, transfer): rows and exact value."""
    return contracts.contract_vs_wallet_monthly(*_tx_contracts(spark, root))


def token_contract_activity_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: valid transactions, distinct senders and value sent to ERC20 contracts."""
    return contracts.token_contract_activity_monthly(*_tx_contracts(spark, root))


def contract_deployments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of the deployment block: contracts deployed, ERC20 and ERC721 counts."""
    ledger = Ledger(spark, root)
    return contracts.contract_deployments_monthly(ledger.contracts, ledger.blocks)


def bytecode_clone_groups(spark: SparkSession, root: str) -> DataFrame:
    """Bytecodes deployed at two or more distinct addresses, largest groups first."""
    return contracts.bytecode_clone_groups(Ledger(spark, root).contracts)


def function_selector_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Per 4-byte selector: distinct contracts listing it and how many of them are ERC20."""
    return contracts.function_selector_popularity(Ledger(spark, root).contracts)


# Blocks --------------------------------------------------------------------------------------

def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, root).blocks


def top_miners(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` miners with the largest total block size in bytes, ties by miner."""
    return blocks.top_miners(_blocks(spark, root))


def miner_size_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every miner ranked by total size of its valid blocks (gapless ranks)."""
    return blocks.miner_size_ranking(_blocks(spark, root))


def miner_block_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per miner: blocks, transactions, gas used and the first and last block number."""
    return blocks.miner_block_counts(_blocks(spark, root))


def monthly_miner_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and miner: blocks mined and share of the month's blocks."""
    return blocks.monthly_miner_share(_blocks(spark, root))


def block_fullness_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: blocks, mean gas used / gas limit, mean transactions, empty blocks."""
    return blocks.block_fullness_monthly(_blocks(spark, root))


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month of the later block: seconds between consecutive block numbers."""
    return blocks.block_interval_stats(_blocks(spark, root))


def uncle_rate_by_miner(spark: SparkSession, root: str) -> DataFrame:
    """Per miner: blocks, blocks including uncles, and their ratio."""
    return blocks.uncle_rate_by_miner(_blocks(spark, root))


def logs_bloom_fill_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: readable logs blooms, mean bits set, and all-zero blooms."""
    return blocks.logs_bloom_fill_monthly(_blocks(spark, root))


def overhead_bits(spark: SparkSession, root: str) -> DataFrame:
    """Storage of the sha3_uncles and logs_bloom fields, from one pass over blocks."""
    return blocks.overhead_bits(_blocks(spark, root))


def sha3_uncles_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Hex characters (after the two-character prefix) and rows of the sha3_uncles field."""
    return blocks.sha3_uncles_overhead(_blocks(spark, root))


def logs_bloom_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Hex characters (after the two-character prefix) and rows of the logs_bloom field."""
    return blocks.logs_bloom_overhead(_blocks(spark, root))


def duplicate_block_rows(spark: SparkSession, root: str) -> DataFrame:
    """Block numbers exported more than once: copies and distinct versions."""
    return blocks.duplicate_block_rows(_blocks(spark, root))


def chain_continuity_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing block numbers, parent-hash breaks and conflicting copies."""
    return blocks.chain_continuity_check(_blocks(spark, root))


# Scams ---------------------------------------------------------------------------------------

def _tx_scams(spark: SparkSession, root: str):
    ledger = Ledger(spark, root)
    return ledger.transactions, ledger.scams


def scam_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every (valid transaction, valid scams row) pair with the scam's id and category."""
    return scams.scam_payments(*_tx_scams(spark, root))


def top_scam_ids(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` scam ids whose addresses received the most value, ties by id."""
    return scams.top_scam_ids(*_tx_scams(spark, root))


def top_scam_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` category texts whose addresses received the most value, ties by text."""
    return scams.top_scam_categories(*_tx_scams(spark, root))


def monthly_scamming_value(spark: SparkSession, root: str) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Scamming'."""
    return scams.monthly_scamming_value(*_tx_scams(spark, root))


def monthly_phishing_value(spark: SparkSession, root: str) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Phishing'."""
    return scams.monthly_phishing_value(*_tx_scams(spark, root))


def monthly_fake_ico_value(spark: SparkSession, root: str) -> DataFrame:
    """Value paid per UTC month to scams whose category is exactly 'Fake ICO'."""
    return scams.monthly_fake_ico_value(*_tx_scams(spark, root))


def scam_category_month_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Value paid per category text and UTC month, every category at once."""
    return scams.scam_category_month_matrix(*_tx_scams(spark, root))


def scam_victim_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per category text: distinct paying senders, distinct payments and their value."""
    return scams.scam_victim_counts(*_tx_scams(spark, root))


def scam_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per scam id: first and last payment, payments, paid addresses and value."""
    return scams.scam_activity_span(*_tx_scams(spark, root))


def scam_status_proceeds(spark: SparkSession, root: str) -> DataFrame:
    """Per reported status (null is its own group): scams paid, payments and value."""
    return scams.scam_status_proceeds(*_tx_scams(spark, root))


def shared_scam_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses listed under two or more scam ids, with the sorted ids and categories."""
    return scams.shared_scam_addresses(Ledger(spark, root).scams)


def scam_outflows(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of value sent from reported scam addresses (each hash once)."""
    return scams.scam_outflows(*_tx_scams(spark, root))


# Ingestion and data quality ------------------------------------------------------------------


# Approximate reports, sampling and outliers ---------------------------------------------------

def monthly_distinct_senders_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders and receivers per UTC month."""
    return approx.monthly_distinct_senders_approx(_tx(spark, root))


def monthly_gas_price_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gas price per UTC month."""
    return approx.monthly_gas_price_quantiles_approx(_tx(spark, root))


def heavy_hitter_recipients_approx(spark: SparkSession, root: str) -> DataFrame:
    """Recipients of at least ``min_share`` of valid rows, with estimated counts."""
    return approx.heavy_hitter_recipients_approx(_tx(spark, root))


def transactions_sample(spark: SparkSession, root: str) -> DataFrame:
    """Bernoulli sample of valid transactions: each row kept with probability ``fraction``."""
    return approx.transactions_sample(_tx(spark, root))


def gas_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions whose gas price exceeds the month mean by more than ``z_limit`` deviations."""
    return approx.gas_price_outliers(_tx(spark, root))


# Address graph -------------------------------------------------------------------------------

def address_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of addresses in the distinct, unweighted payment graph."""
    return graph.address_pagerank(_tx(spark, root))


def wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of addresses linked by valid transactions, direction ignored."""
    return graph.wallet_clusters(_tx(spark, root))


def address_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many addresses have each number of distinct recipients ('out') or senders ('in')."""
    return graph.address_degree_distribution(_tx(spark, root))


# Published jobs ------------------------------------------------------------------------------
# These write their reports under the session's shared checkpoint folder; call the functions of
# ledgerscope.plans.jobs directly to choose the output folder.

def _reports_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/ledgerscope/reports"


def monthly_activity_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transaction counts and mean values, published as two reports in one folder."""
    return jobs.monthly_activity_job(spark, root, _reports_root(spark))


def top_contracts_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten contracts receiving most value, published as [address, total] pairs."""
    return jobs.top_contracts_job(spark, root, _reports_root(spark))


def top_miners_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten miners with the largest total block size, published as [miner, total] pairs."""
    return jobs.top_miners_job(spark, root, _reports_root(spark))


def gas_price_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas price per UTC month, published as ['MM yyyy', mean] pairs."""
    return jobs.gas_price_trend_job(spark, root, _reports_root(spark))


def contract_gas_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas of transactions to contracts per UTC month, published as ['MM yy', mean] pairs."""
    return jobs.contract_gas_trend_job(spark, root, _reports_root(spark))


def top_contract_gas_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean gas per UTC month to the ten top-value contracts (or ``addresses``), one pooled series."""
    return jobs.top_contract_gas_trend_job(spark, root, _reports_root(spark))


def scam_proceeds_job(spark: SparkSession, root: str) -> DataFrame:
    """Top five scam ids and three monthly category series, published as four reports."""
    return jobs.scam_proceeds_job(spark, root, _reports_root(spark))


def scam_category_job(spark: SparkSession, root: str) -> DataFrame:
    """The five scam categories receiving most value, published as [category, total] pairs."""
    return jobs.scam_category_job(spark, root, _reports_root(spark))


def block_overhead_job(spark: SparkSession, root: str) -> DataFrame:
    """Storage of sha3_uncles and logs_bloom from one pass, published as two reports."""
    return jobs.block_overhead_job(spark, root, _reports_root(spark))


def all_reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Publish the fourteen standard reports into one run folder; resumable."""
    return jobs.all_reports_run(spark, root, _reports_root(spark))


def json_report_export(spark: SparkSession, root: str) -> DataFrame:
    """Publish every standard report into a new run folder; one row per file written."""
    return jobs.json_report_export(spark, root, _reports_root(spark))


# Streaming jobs, run over the whole table until every row has arrived -------------------------

def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_root(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_export_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Parse streamed export lines; append transactions and quarantined lines per batch."""
    out, checkpoint = _stream_folders(spark, "export-ingest")
    lines = stream_table(spark, root, "tx_export_lines")
    sjobs.start_export_ingest(lines, f"{out}/table", f"{out}/quarantine", checkpoint,
                              available_now=True).awaitTermination()
    return sjobs.read_ingested(spark, f"{out}/table")


def streaming_monthly_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts of valid transactions (value and time), updated as rows arrive."""
    out, checkpoint = _stream_folders(spark, "monthly-count")
    sjobs.start_monthly_tx_count(stream_table(spark, root, "transactions"), out, checkpoint,
                                 available_now=True).awaitTermination()
    return sjobs.read_monthly_tx_count(spark, out)


def streaming_scam_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for valid transactions paying listed scam addresses, once per (hash, scam id)."""
    out, checkpoint = _stream_folders(spark, "scam-alerts")
    sjobs.start_scam_alerts(stream_table(spark, root, "transactions"), Ledger(spark, root).scams, out,
                            checkpoint, available_now=True).awaitTermination()
    return sjobs.read_scam_alerts(spark, out)


def streaming_miner_hourly_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Distinct blocks and gas used per miner and UTC hour, updated as blocks arrive."""
    out, checkpoint = _stream_folders(spark, "miner-hourly")
    sjobs.start_miner_hourly_blocks(stream_table(spark, root, "blocks"), out, checkpoint,
                                    available_now=True).awaitTermination()
    return sjobs.read_miner_hourly_blocks(spark, out)


# Models --------------------------------------------------------------------------------------

def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Scam probability for every address, from a model fitted on the training split."""
    ledger = Ledger(spark, root)
    return scam_classifier.scam_address_classifier(ledger.transactions, ledger.scams, ledger.contracts)


def gas_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per month: the mean gas price (null for the month after the last) and its forecast."""
    return gas_forecast.gas_price_forecast(_tx(spark, root))


def tx_value_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Per valid transaction: the anomaly score and whether it is flagged."""
    return anomaly.tx_value_anomaly_model(_tx(spark, root))


# Further reports -----------------------------------------------------------------------------

def block_size_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: blocks with a valid size, their mean, largest and total size in bytes."""
    return blocks.block_size_monthly(_blocks(spark, root))


def top_contract_gas_by_address(spark: SparkSession, root: str) -> DataFrame:
    """The pooled top-contract gas series split per address: pairs and mean gas per month."""
    return contracts.top_contract_gas_by_address(*_tx_contracts(spark, root))


def scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Export lines read as comma-separated text: the fifteen named fields of each fifteen-field line."""
    return delimited.export_line_fields(Ledger(spark, root).tx_export_lines)


def miner_monthly_size_share(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month and miner: bytes mined and share of the month's bytes, next to the block share."""
    return blocks.miner_monthly_size_share(_blocks(spark, root))


def sender_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Per first active month of a sender and later month: how many of those senders are active again."""
    return activity.sender_retention_cohorts(_tx(spark, root))


def address_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Per address and UTC month: value received and sent, payments each way, and the running balance."""
    return activity.address_monthly_statements(_tx(spark, root))


def contract_lifetime_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per contract address: first and last month with a payment to it, and the number of such months."""
    return contracts.contract_lifetime_activity(*_tx_contracts(spark, root))


def scam_first_payment_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per scam id: days from its first payment to its first report."""
    return scams.scam_first_payment_lag(*_tx_scams(spark, root), Ledger(spark, root).table("scam_reports"))


def scam_money_trace(spark: SparkSession, root: str) -> DataFrame:
    """Addresses whose money ended at reported scam addresses, and those that money from there reached."""
    return trace.scam_money_trace(*_tx_scams(spark, root))


def payments_after_report(spark: SparkSession, root: str) -> DataFrame:
    """Per payment to a scam address: the latest report of the address before it, if any had warned."""
    return scams.payments_after_report(*_tx_scams(spark, root), Ledger(spark, root).table("scam_reports"))


def sender_session_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Per sender: runs of payments at most a day apart, kept up to date over streamed transactions."""
    out, checkpoint = _stream_folders(spark, "sender-bursts")
    bursts.start_sender_bursts(stream_table(spark, root, "transactions"), out, checkpoint, available_now=True).awaitTermination()
    return bursts.read_sender_bursts(spark, out)


def bytecode_near_clones(spark: SparkSession, root: str) -> DataFrame:
    """Per contract with nearly equal bytecode elsewhere: its family and the family's size."""
    return clones.bytecode_near_clones(Ledger(spark, root).contracts)


def monthly_exact_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median value and gas price per UTC month."""
    return activity.monthly_exact_medians(_tx(spark, root))


def returning_senders_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of senders that any two months have in common."""
    return approx.returning_senders_matrix(_tx(spark, root))


def activity_cube(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and value by month, kind of recipient and token flag, with every subtotal."""
    return contracts.activity_cube(*_tx_contracts(spark, root))


def contracts_used_together(spark: SparkSession, root: str) -> DataFrame:
    """Sets of contracts that at least one percent of all contract users use together."""
    return contracts.contracts_used_together(*_tx_contracts(spark, root))


def sandwiched_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Contract calls that another sender enclosed between two of its own in the same block."""
    return frontrunning.sandwiched_transactions(*_tx_contracts(spark, root))


def fee_pressure_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month: how closely the gas price of a block follows its fullness."""
    return blocks.fee_pressure_monthly(_blocks(spark, root), _tx(spark, root))


def address_directory_build(spark: SparkSession, root: str) -> DataFrame:
    """Write one profile per address from all tables: what it is, when it was active, what it paid and mined."""
    ledger = Ledger(spark, root)
    return directory.address_directory_build(ledger.transactions, ledger.blocks, ledger.contracts, ledger.scams,
                                             scratch_root(spark, "address-directory"))
