"""Sorting, top-k and ranks with deterministic tie breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own k best rows and only those reach the final merge.  The rank is then
    numbered over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    return ranked.orderBy("rank")


def rank_all(df: DataFrame, order: list[Column], rank_type: str = "long") -> DataFrame:
    """Every row with a gapless 1-based rank by ``order``.

    The numbering runs in one task, so use it on aggregated tables (one row
    per miner, per category) rather than on raw rows.
    """
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread_key: str | None = None, spread: int = 64,
                    rank_type: str = "int") -> DataFrame:
    """The ``k`` best rows of every group, ranked 1..k.

    When ``spread_key`` is given the selection runs in two rounds: first per
    group and hash bucket of ``spread_key``, keeping k rows per bucket, then
    per group over the survivors.  No task then has to sort a whole large
    group, only ``spread * k`` rows of it.
    """
    work = df
    if spread_key is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_key)), F.lit(spread))
        first = Window.partitionBy(*group, bucket).orderBy(*order)
        work = work.withColumn("_pre", F.row_number().over(first)).filter(F.col("_pre") <= k).drop("_pre")
    final = Window.partitionBy(*group).orderBy(*order)
    return work.withColumn("rank", F.row_number().over(final).cast(rank_type)).filter(F.col("rank") <= k)
