"""Idempotent micro-batch sinks and the readers of what they wrote.

``batch_writer`` writes each micro-batch into ``<path>/batch_id=<n>``,
replacing that folder when the batch is replayed.  An append-only result is
the union of all batch folders.  For an updated result (streaming
aggregations in update mode) each batch holds the rows that changed, and
``latest_rows`` keeps, per key, the row of the highest batch id, which is
an aggregate, not a sort of the whole log.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerscope.sources.json_report import filesystem_of


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                 partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own replaceable folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        writer = out.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def _written(spark: SparkSession, path: str) -> bool:
    fs, hpath = filesystem_of(spark, path)
    return bool(fs.exists(hpath))


def _read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The batch folders under ``path`` read with the explicit schema plus ``batch_id``."""
    return spark.read.schema(StructType(schema.fields + [StructField("batch_id", LongType())])).parquet(path)


def appended_rows(spark: SparkSession, path: str, columns: Sequence[str], schema: StructType) -> DataFrame:
    """All rows written by an append-only stream (``schema`` when nothing was written yet)."""
    if not _written(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return _read_log(spark, path, schema).select(*columns)


def latest_rows(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str],
                schema: StructType, before: int | None = None) -> DataFrame:
    """Per key, the row from the latest batch of an update-mode stream, or the latest one ``before`` a batch."""
    if not _written(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    log = _read_log(spark, path, schema)
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    values = [c for c in columns if c not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def run_stream(stream_writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start the stream: over what is there now, or every 30 seconds."""
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
