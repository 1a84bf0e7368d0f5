"""Explicit schemas of the ledger tables.

The export tool delivers the fields that reports validate (value, gas,
gas_price, block_timestamp, size, scam id) as raw text, so those columns are
strings here and are parsed by ``ledgerscope.functions.parsing``.  Reading with
an explicit schema avoids schema inference and fixes the types a report sees.
"""

from pyspark.sql import types as T

S, L, B = T.StringType(), T.LongType(), T.BooleanType()

BLOCKS = T.StructType([
    T.StructField("number", L), T.StructField("hash", S), T.StructField("parent_hash", S),
    T.StructField("nonce", S), T.StructField("sha3_uncles", S), T.StructField("logs_bloom", S),
    T.StructField("transactions_root", S), T.StructField("state_root", S),
    T.StructField("receipts_root", S), T.StructField("miner", S), T.StructField("difficulty", L),
    T.StructField("total_difficulty", S), T.StructField("size", S), T.StructField("extra_data", S),
    T.StructField("gas_limit", L), T.StructField("gas_used", L), T.StructField("timestamp", L),
    T.StructField("transaction_count", L), T.StructField("base_fee_per_gas", L),
])

TRANSACTIONS = T.StructType([
    T.StructField("hash", S), T.StructField("nonce", L), T.StructField("block_hash", S),
    T.StructField("block_number", L), T.StructField("transaction_index", L),
    T.StructField("from_address", S), T.StructField("to_address", S), T.StructField("value", S),
    T.StructField("gas", S), T.StructField("gas_price", S), T.StructField("input", S),
    T.StructField("block_timestamp", S), T.StructField("max_fee_per_gas", S),
    T.StructField("max_priority_fee_per_gas", S), T.StructField("transaction_type", L),
])

#: Field order of one comma-separated transactions export line.
TRANSACTION_FIELDS = [f.name for f in TRANSACTIONS.fields]

CONTRACTS = T.StructType([
    T.StructField("address", S), T.StructField("bytecode", S),
    T.StructField("function_sighashes", T.ArrayType(S)), T.StructField("is_erc20", B),
    T.StructField("is_erc721", B), T.StructField("block_number", L),
])

SCAMS = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("url", S),
    T.StructField("coin", S), T.StructField("category", S), T.StructField("subcategory", S),
    T.StructField("address", S), T.StructField("status", S),
])

SCAM_REPORTS = T.StructType([
    T.StructField("id", S), T.StructField("address", S), T.StructField("reported_on", T.DateType()),
])

TX_EXPORT_LINES = T.StructType([
    T.StructField("file_name", S), T.StructField("line_no", L), T.StructField("line", S),
    T.StructField("received_at", T.TimestampType()),
])

#: Typed transactions: valid rows with parsed integers and UTC time.
TYPED_TRANSACTIONS = T.StructType([
    T.StructField("hash", S), T.StructField("nonce", L), T.StructField("block_number", L),
    T.StructField("transaction_index", L), T.StructField("from_address", S),
    T.StructField("to_address", S), T.StructField("value", T.DecimalType(38, 0)),
    T.StructField("gas", L), T.StructField("gas_price", T.DecimalType(38, 0)),
    T.StructField("block_time", T.TimestampType()), T.StructField("month", T.DateType()),
])

TABLES = {
    "blocks": BLOCKS,
    "transactions": TRANSACTIONS,
    "contracts": CONTRACTS,
    "scams": SCAMS,
    "scam_reports": SCAM_REPORTS,
    "tx_export_lines": TX_EXPORT_LINES,
}
