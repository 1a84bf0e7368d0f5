"""Bursts of payments per sender, kept up to date while transactions stream in.

A burst is a run of payments with at most a given time between neighbours.
Each micro-batch is first reduced to one interval per sender and day, which
cannot be torn apart.  The intervals are then merged with the bursts that the
table already holds for these senders.  A late payment may lengthen a burst or
join two; the bursts that vanish are written with no payments.

A sender therefore has as many rows in a task as days and bursts, however many
payments it makes.  The only lasting state is the list of transaction hashes
already counted: since rows count however late they come, it has no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions.parsing import epoch_time
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.sql_common import ts_of, valid_tx
from ledgerscope.streaming.sinks import batch_writer, latest_rows, run_stream

#: Longest time between two payments of one burst, in seconds.  At least a day, the length of a first interval.
LONGEST_PAUSE = 86_400

DAY = 86_400
KEY, VALUES = ["from_address", "start"], ["end", "payments", "total_value"]
SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in zip(
    KEY + VALUES, [T.StringType(), T.LongType(), T.LongType(), T.LongType(), T.DecimalType(38, 0)])])


def _intervals(payments: DataFrame) -> DataFrame:
    """Payments (``from_address``, ``epoch``, ``value``) as one interval per sender and UTC day."""
    return payments.groupBy("from_address", F.floor(F.col("epoch") / DAY).alias("_day")).agg(
        F.min("epoch").alias("start"), F.max("epoch").alias("end"), F.count(F.lit(1)).alias("payments"),
        F.sum("value").cast("decimal(38,0)").alias("total_value")).drop("_day")


def merge_bursts(known: DataFrame, fresh: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """The bursts that change when the intervals ``fresh`` join the bursts ``known``.

    Bursts that now belong to an earlier one come with 0 payments.
    """
    both = known.withColumn("_fresh", F.lit(False)).unionByName(fresh.withColumn("_fresh", F.lit(True)))
    by_start = Window.partitionBy("from_address").orderBy("start", "end")
    before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = both.withColumn("_apart", F.coalesce(F.col("start") - before > pause, F.lit(True)).cast("int"))
    merged = apart.withColumn("_burst", F.sum("_apart").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "from_address", "_burst").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("payments").alias("payments"),
        F.sum("total_value").cast("decimal(38,0)").alias("total_value"), F.bool_or("_fresh").alias("_fresh"),
        F.collect_set(F.when(~F.col("_fresh"), F.col("start"))).alias("_known")).filter("_fresh")
    gone = F.transform(F.array_remove("_known", F.col("start")), lambda start: F.struct(
        start.alias("start"), start.alias("end"), F.lit(0).cast("bigint").alias("payments"),
        F.lit(0).cast("decimal(38,0)").alias("total_value")))
    return merged.select("from_address", F.inline(F.concat(F.array(F.struct("start", *VALUES)), gone)))


def start_sender_bursts(tx: DataFrame, out_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the burst table at ``out_path`` up to date with the streamed transactions.

    A batch that runs again after a failure reads the table as the batches
    before it left it, so no payment is counted twice.
    """
    payments = valid_transactions(tx, "value", "block_timestamp").select("hash", "from_address", "epoch", "value").dropDuplicates(
        ["hash"])

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = _intervals(batch).persist()
        try:
            known = latest_rows(batch.sparkSession, out_path, KEY, KEY + VALUES, SCHEMA, before=batch_id).filter("payments > 0")
            senders = fresh.select(F.col("from_address").alias("sender")).distinct()
            known = known.join(senders, F.col("from_address").eqNullSafe(F.col("sender")), "left_semi")
            batch_writer(out_path)(merge_bursts(known, fresh), batch_id)
        finally:
            fresh.unpersist()

    return run_stream(payments.writeStream.outputMode("append").foreachBatch(write), checkpoint, available_now)


def read_sender_bursts(spark: SparkSession, out_path: str) -> DataFrame:
    """The bursts found so far, single payments included."""
    return latest_rows(spark, out_path, KEY, KEY + VALUES, SCHEMA).filter("payments > 0").select(
        "from_address", epoch_time("start").alias("burst_start"), epoch_time("end").alias("burst_end"), "payments", "total_value")


SENDER_SESSION_BURSTS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (hash) hash, from_address, epoch, v FROM {valid_tx('v', 'epoch')} t ORDER BY hash, epoch),
     b AS (SELECT *, coalesce(epoch - lag(epoch) OVER w > 86400, TRUE) AS apart FROM p
           WINDOW w AS (PARTITION BY from_address ORDER BY epoch)),
     n AS (SELECT *, sum(apart::INT) OVER (PARTITION BY from_address ORDER BY epoch) AS burst FROM b)
SELECT from_address, {ts_of('min(epoch)')} AS burst_start, {ts_of('max(epoch)')} AS burst_end, count(*) AS payments,
       sum(v) AS total_value
FROM n GROUP BY from_address, burst
"""
