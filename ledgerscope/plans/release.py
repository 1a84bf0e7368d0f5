"""Monthly figures, published only for months whose blocks have been delivered in full."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import MAX_EPOCH, MIN_EPOCH, epoch_month
from ledgerscope.operators.dedup import unique_blocks
from ledgerscope.operators.rounds import saved
from ledgerscope.plans.ingest import MERGE_EXPORT_LINES_SQL, write_table
from ledgerscope.plans.quality import BLOCK_TX_COUNT_CHECK_SQL, block_tx_count_check
from ledgerscope.plans.refresh import monthly_figures
from ledgerscope.plans.sql_common import month_of


def verified_months_release(blocks: DataFrame, tx: DataFrame, lines: DataFrame, merged: DataFrame, path: str) -> DataFrame:
    """Publish the figures of complete months at ``path`` and return every month's state.

    A block is complete when as many transactions as it states have been
    delivered, in ``tx`` and ``lines`` together; a month is released when all
    its blocks are.  ``merged`` holds the typed transactions of both.
    ``<path>/figures`` has the released months, and ``<path>/incomplete_blocks``
    the blocks that hold the others back.  Both are replaced by each run, so a
    later run releases the months completed since.
    """
    dated = unique_blocks(blocks, "timestamp").filter(F.col("timestamp").between(MIN_EPOCH, MAX_EPOCH)).select(
        F.col("number").alias("block_number"), epoch_month("timestamp").alias("month"))
    wrong = block_tx_count_check(blocks, tx, lines).filter("stated is not null")
    checked = saved(dated.join(wrong, "block_number", "left"), "checked-blocks")
    incomplete = checked.filter("stated is not null")
    months = checked.groupBy("month").agg(F.count(F.lit(1)).alias("blocks"), F.count("stated").alias("incomplete_blocks"))
    figures = monthly_figures(merged).select("month", "tx_count", "avg_value")
    released = F.col("incomplete_blocks") == 0
    states = saved(months.join(figures, "month", "left").select(
        "month", "blocks", "incomplete_blocks", released.alias("released"),
        F.when(released, F.coalesce("tx_count", F.lit(0))).alias("tx_count"), F.when(released, F.col("avg_value")).alias("avg_value")),
        "month-states")
    write_table(incomplete, f"{path}/incomplete_blocks", partition_by=None)
    write_table(states.filter("released").select("month", "tx_count", "avg_value"), f"{path}/figures", partition_by=None)
    return states


VERIFIED_MONTHS_RELEASE_SQL = f"""
WITH b AS (SELECT DISTINCT ON (number) number, {month_of('timestamp')} AS month FROM blocks ORDER BY number, hash),
     w AS (SELECT block_number FROM ({BLOCK_TX_COUNT_CHECK_SQL}) WHERE stated IS NOT NULL),
     m AS (SELECT month, count(*) AS blocks, count(block_number) AS incomplete_blocks
           FROM b LEFT JOIN w ON b.number = w.block_number GROUP BY month),
     f AS (SELECT month, count(*) AS c, CAST(sum(value) AS DOUBLE) / count(*) AS a FROM ({MERGE_EXPORT_LINES_SQL}) GROUP BY month)
SELECT m.month, blocks, incomplete_blocks, incomplete_blocks = 0 AS released,
       CASE WHEN incomplete_blocks = 0 THEN coalesce(c, 0) END AS tx_count, CASE WHEN incomplete_blocks = 0 THEN a END AS avg_value
FROM m LEFT JOIN f ON m.month = f.month
"""
