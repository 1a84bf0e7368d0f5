"""Following money over chains of payments, however long.

A chain's payments follow one another in time, each sent by the receiver of
the one before.  For every address only its earliest arrival matters: whatever
a later arrival can pay on, the earliest can too.  So each round extends the
addresses whose arrival improved in the last one, until none does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions.parsing import parse_decimal
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import RoundStore, saved

#: Chain position of a payment: its block number times this, plus its index in the block.
BLOCK_STEP = 10**19
#: Before every position.
START = -(10**38 - 1)


def _position(value: int) -> F.Column:
    return F.lit(str(value)).cast("decimal(38,0)")


def earliest_arrivals(payments: DataFrame, starts: DataFrame) -> DataFrame:
    """Addresses that chains from ``starts`` (column ``node``) reach.

    ``payments`` has the columns ``src``, ``dst`` and ``at``.  Returns
    ``node``, ``at`` (the earliest arrival) and ``hops`` (payments of the
    shortest chain), the starts themselves included with no hops.
    """
    store = RoundStore(payments.sparkSession, "arrivals")
    sent = saved(payments.groupBy("src").agg(F.count(F.lit(1)).alias("n")), "payments-sent")
    total = sent.agg(F.sum("n")).first()[0] or 0
    reached = store.save(starts.select("node", _position(START).alias("at"), F.lit(0).cast("bigint").alias("hops"),
                                       F.lit(True).alias("moved")))
    hops = 0
    while reached.filter("moved").limit(1).count():
        hops += 1
        heads = reached.filter("moved").select(F.col("node").alias("src"), F.col("at").alias("since")).join(sent, "src")
        arrivals = with_key_value(payments, heads, "src", "since", total).filter(F.col("at") > F.col("since")).groupBy(
            F.col("dst").alias("node")).agg(F.min("at").alias("new"))
        better = F.col("new").isNotNull() & (F.col("at").isNull() | (F.col("new") < F.col("at")))
        reached = store.save(reached.drop("moved").join(arrivals, "node", "full").select(
            "node", F.least("at", "new").alias("at"), F.coalesce("hops", F.lit(hops)).alias("hops"),
            better.alias("moved")))
    return reached.drop("moved")


def scam_money_trace(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Addresses whose money ended at reported scam addresses, and those that money from there reached.

    ``block_number`` is the last block in which an address started a chain to
    a scam, or the first in which one from a scam reached it.
    """
    at = F.col("block_number").cast("decimal(19,0)") * _position(BLOCK_STEP).cast("decimal(20,0)") + F.col(
        "transaction_index")
    payments = saved(tx.filter((parse_decimal("value") > 0) & F.col("to_address").isNotNull()
                               & (F.col("from_address") != F.col("to_address"))).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst"),
        at.cast("decimal(38,0)").alias("at")).distinct(), "payments")
    starts = scams.filter(parse_decimal("id").isNotNull() & F.col("address").isNotNull()).select(
        F.col("address").alias("node")).distinct()
    # Backwards in time, the senders are what a chain reaches.
    backwards = payments.select(F.col("dst").alias("src"), F.col("src").alias("dst"), (-F.col("at")).alias("at"))
    found = [earliest_arrivals(rows, starts).filter(F.col("hops") > 0).select(
        F.lit(direction).alias("direction"), F.col("node").alias("address"), "hops",
        F.expr(f"abs(at) div {BLOCK_STEP}").alias("block_number"))
        for direction, rows in (("to_scam", backwards), ("from_scam", payments))]
    return found[0].unionByName(found[1])
