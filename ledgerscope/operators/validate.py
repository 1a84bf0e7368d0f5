"""Validation of raw ledger rows.

The export delivers value, gas, gas_price and block_timestamp of a
transaction, and the size of a block, as text.  Each report states which of
them must be integers; rows failing that are dropped by that report only.
``typed`` parses every field once in a projection (Catalyst removes the
parses a report does not use) and ``require`` keeps the rows whose named
fields parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import (
    epoch_month,
    epoch_time,
    is_integer_text,
    parse_decimal,
    parse_epoch,
    parse_long,
)

#: Raw transaction fields that hold integers as text.
TRANSACTION_INTEGER_FIELDS = ("value", "gas", "gas_price", "block_timestamp")


def typed(tx: DataFrame) -> DataFrame:
    """Transactions with parsed integer fields.

    value, gas and gas_price become decimal(38,0) (null when not integer
    text), gas_long the gas when it also fits 64 bits, epoch the
    block_timestamp in seconds, block_time its timestamp and month the first
    day of its UTC month.  All three are null for times outside the calendar,
    such as milliseconds; timed is only null where the text is no integer.
    """
    epoch = parse_epoch("block_timestamp")
    parsed = {
        "value": parse_decimal("value"),
        "gas": parse_decimal("gas"),
        "gas_price": parse_decimal("gas_price"),
    }
    columns = [parsed[c].alias(c) if c in parsed else F.col(c) for c in tx.columns]
    return tx.select(*columns, epoch.alias("epoch"), parse_long("gas").alias("gas_long"),
                     epoch_time(epoch).alias("block_time"), epoch_month(epoch).alias("month"),
                     F.when(is_integer_text("block_timestamp"), True).alias("timed"))


def require(df: DataFrame, *fields: str) -> DataFrame:
    """Keep rows whose parsed fields are all present.

    ``block_timestamp`` stands for its parsed form ``epoch``.  Reports that
    need no month name ``timed`` instead, and so keep rows with any integer time.
    """
    cond = F.lit(True)
    for name in fields:
        column = "epoch" if name == "block_timestamp" else name
        cond = cond & F.col(column).isNotNull()
    return df.filter(cond)


def valid_transactions(tx: DataFrame, *fields: str) -> DataFrame:
    """Typed transactions whose named integer fields all parse."""
    return require(typed(tx), *fields)


def valid_blocks_by_size(blocks: DataFrame) -> DataFrame:
    """Blocks whose size is integer text, with size as bigint."""
    return blocks.withColumn("size", parse_long("size")).filter(F.col("size").isNotNull())


def valid_scams(scams: DataFrame) -> DataFrame:
    """Scam rows whose id is integer text, with the id as bigint ``scam_id``.

    This drops the header-like row the export repeats at the top.
    """
    return scams.withColumn("scam_id", parse_long("id")).filter(F.col("scam_id").isNotNull())
