"""One row per key, chosen deterministically, as an aggregate.

Exported tables repeat rows.  Picking one row per key with ``min(struct)``
is an aggregate, so Spark combines copies on the map side before the shuffle
and a key holding a third of all rows costs no more than any other.  A window
``row_number`` would instead sort the whole key group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: list[str], by: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``by`` values.

    Remaining columns break further ties, so the choice is deterministic.
    """
    rest = [c for c in df.columns if c not in key and c not in by]
    picked = df.groupBy(*key).agg(F.min(F.struct(*by, *rest)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in by + rest]).select(*df.columns)


def unique_blocks(blocks: DataFrame, *columns: str) -> DataFrame:
    """One row per block number, the one with the smallest hash text, with the named columns only."""
    return first_per_key(blocks.filter(F.col("number").isNotNull()).select("number", "hash", *columns),
                         ["number"], ["hash"])


def row_digest(df: DataFrame):
    """SHA-256 of a row's JSON text: equal for equal rows (nulls equal), distinct otherwise."""
    return F.sha2(F.to_json(F.struct(*df.columns)), 256)


def row_versions(df: DataFrame, key: str) -> DataFrame:
    """Per key: ``copies`` (rows) and ``versions`` (distinct rows, nulls equal).

    Rows are compared through their SHA-256 digest, so the shuffle carries
    32 bytes per distinct row instead of the row itself (transaction input
    data can be thousands of characters).  Identical rows are combined on
    the map side first, so repeated copies are cheap; the second aggregate
    counts the distinct digests of each key.
    """
    distinct_rows = df.groupBy(key, row_digest(df).alias("_d")).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
