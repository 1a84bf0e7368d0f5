"""The streaming jobs.

* ``export_ingest`` parses raw export lines as files arrive and appends
  typed transactions and rejected lines.
* ``monthly_tx_count_stream`` keeps monthly counts of valid transactions,
  late rows included (no watermark: the state is one row per month).
* ``scam_alert_stream`` emits one alert per (transaction hash, scam id).
* ``miner_hourly_blocks_stream`` counts distinct blocks and gas per miner
  and UTC hour.

Each ``start_*`` function returns the running ``StreamingQuery``; each
``read_*`` function reads the result the query has written so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions.parsing import epoch_hour
from ledgerscope.operators.joins import fits_broadcast
from ledgerscope.operators.validate import valid_scams, valid_transactions
from ledgerscope.plans.activity import MONTHLY_TX_COUNT_SQL
from ledgerscope.plans.ingest import PARSE_EXPORT_LINES_SQL, parse_export_lines, rejected_export_lines
from ledgerscope.schemas import TABLES
from ledgerscope.streaming.sinks import appended_rows, batch_writer, latest_rows, run_stream

PARSED_COLUMNS = ["file_name", "line_no", "hash", "nonce", "block_number", "transaction_index", "from_address",
                  "to_address", "value", "gas", "gas_price", "block_time", "month"]
REJECTED_COLUMNS = ["file_name", "line_no", "reason", "field_count"]
ALERT_COLUMNS = ["hash", "scam_id", "to_address", "value", "block_time", "category"]


def start_export_ingest(lines: DataFrame, table_path: str, quarantine_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Parse streamed export lines; append transactions and quarantined lines per batch.

    The typed rows of each batch are written partitioned by month.  The
    batch is persisted while both outputs are written, so the lines are read
    from the source once per batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_writer(table_path, parse_export_lines, partition_by=["month"])(batch, batch_id)
            batch_writer(quarantine_path, rejected_export_lines)(batch, batch_id)
        finally:
            batch.unpersist()

    return run_stream(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def _empty_schema(spark: SparkSession, build, *tables: str):
    return build(*[spark.createDataFrame([], TABLES[t]) for t in tables]).schema


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    return appended_rows(spark, table_path, PARSED_COLUMNS,
                         _empty_schema(spark, parse_export_lines, "tx_export_lines"))


def read_quarantined(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return appended_rows(spark, quarantine_path, REJECTED_COLUMNS,
                         _empty_schema(spark, rejected_export_lines, "tx_export_lines"))


def start_monthly_tx_count(tx: DataFrame, out_path: str, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Monthly counts of valid transactions (value and time), updated as rows arrive."""
    counts = _monthly_counts(tx)
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(batch_writer(out_path)),
                checkpoint, available_now)


def _monthly_counts(tx: DataFrame) -> DataFrame:
    return valid_transactions(tx, "value", "block_timestamp").groupBy("month").agg(
        F.count(F.lit(1)).alias("tx_count"))


def read_monthly_tx_count(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_rows(spark, out_path, ["month"], ["month", "tx_count"],
                       _empty_schema(spark, _monthly_counts, "transactions"))


def scam_alert_list(scams: DataFrame) -> DataFrame:
    """Valid scam rows as (address, scam_id, category), category the smallest text of the id."""
    valid = valid_scams(scams)
    category = valid.groupBy("scam_id").agg(F.min("category").alias("category"))
    return valid.select("address", "scam_id").distinct().join(category, "scam_id")


def start_scam_alerts(tx: DataFrame, scams: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Alerts for valid transactions paying listed scam addresses, once per (hash, scam id).

    The scam list is a bounded static table, broadcast after a row count
    check; the de-duplication state holds one key per alert emitted.
    """
    unique = _alerts(tx, scams).dropDuplicates(["hash", "scam_id"])
    return run_stream(unique.writeStream.outputMode("append").foreachBatch(batch_writer(out_path)),
                checkpoint, available_now)


def _alerts(tx: DataFrame, scams: DataFrame) -> DataFrame:
    paying = valid_transactions(tx, "value", "gas", "block_timestamp").filter(F.col("to_address").isNotNull())
    listing = scam_alert_list(scams)
    if fits_broadcast(scams):
        listing = F.broadcast(listing)
    return paying.join(listing, paying["to_address"] == listing["address"]).select(*ALERT_COLUMNS)


def read_scam_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return appended_rows(spark, out_path, ALERT_COLUMNS, _empty_schema(spark, _alerts, "transactions", "scams"))


def start_miner_hourly_blocks(blocks: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Distinct blocks and gas used per miner and UTC hour, updated as blocks arrive."""
    hourly = _hourly(blocks.filter(F.col("number").isNotNull()).dropDuplicates(["number"]))
    return run_stream(hourly.writeStream.outputMode("update").foreachBatch(batch_writer(out_path)),
                checkpoint, available_now)


def _hourly(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("miner", epoch_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("gas_used").alias("total_gas_used"))


def read_miner_hourly_blocks(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_rows(spark, out_path, ["miner", "hour"], ["miner", "hour", "blocks", "total_gas_used"],
                       _empty_schema(spark, _hourly, "blocks"))


# DuckDB statements of the final results ------------------------------------------------------

STREAMING_MONTHLY_TX_COUNT_SQL = MONTHLY_TX_COUNT_SQL

STREAMING_EXPORT_INGEST_SQL = PARSE_EXPORT_LINES_SQL

STREAMING_MINER_HOURLY_BLOCKS_SQL = """
WITH b AS (SELECT DISTINCT ON (number) number, miner, timestamp, gas_used FROM blocks WHERE number IS NOT NULL)
SELECT miner, TIMESTAMP '1970-01-01' + to_seconds(timestamp - ((timestamp % 3600) + 3600) % 3600) AS hour,
       count(*) AS blocks, sum(gas_used) AS total_gas_used FROM b GROUP BY 1, 2
"""

STREAMING_SCAM_ALERTS_SQL = """
WITH t AS (SELECT hash, to_address, TRY_CAST(trim(value) AS DECIMAL(38,0)) AS value,
                  TIMESTAMP '1970-01-01' + to_seconds(CAST(trim(block_timestamp) AS BIGINT)) AS block_time
           FROM transactions
           WHERE regexp_matches(coalesce(value,''), '^\\s*[+-]?[0-9]{1,38}\\s*$')
             AND regexp_matches(coalesce(gas,''), '^\\s*[+-]?[0-9]{1,38}\\s*$')
             AND regexp_matches(coalesce(block_timestamp,''), '^\\s*[+-]?[0-9]{1,38}\\s*$')),
     s AS (SELECT address, CAST(trim(id) AS BIGINT) AS scam_id, category FROM scams
           WHERE regexp_matches(coalesce(id,''), '^\\s*[+-]?[0-9]{1,38}\\s*$')),
     c AS (SELECT scam_id, min(category) AS category FROM s GROUP BY scam_id)
SELECT DISTINCT t.hash, s.scam_id, t.to_address, t.value, t.block_time, c.category
FROM t JOIN s ON t.to_address = s.address JOIN c ON c.scam_id = s.scam_id
"""
