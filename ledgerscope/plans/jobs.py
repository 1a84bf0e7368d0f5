"""Whole jobs: compute reports and publish them as JSON files in a run folder.

Each job reads the tables, computes its report(s) with the plans of this
package, writes one ``<report>.txt`` per report into a run folder named by
the run's start time, and returns the report as a DataFrame.  A report is
computed once: its bounded rows (one per month, or a top-k list) are fetched
and both the file and any companion file are written from them.

``all_reports_run`` publishes the fourteen standard reports into one folder,
computing the transaction reports from one shared scan (see
``ledgerscope.plans.rollup``), and can resume an interrupted run: files already present were written
atomically and are kept, missing ones are computed, and a ``_SUCCESS``
marker closes the folder.
"""

from __future__ import annotations

import hashlib
import json
import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions.hexdata import LOGS_BLOOM_WIDTH, SHA3_UNCLES_WIDTH
from ledgerscope.functions.parsing import month_label
from ledgerscope.operators.ranking import top_k
from ledgerscope.plans import activity, blocks, contracts, rollup, scams
from ledgerscope.plans.sql_common import valid_tx
from ledgerscope.sources.object_store import configure_object_store
from ledgerscope.sources.json_report import (
    filesystem_of,
    file_exists,
    is_running,
    new_run_folder,
    publish_report,
    read_text_file,
    running,
    write_text_file,
)
from ledgerscope.session import scratch_root
from ledgerscope.sources.tables import Ledger, table_path

T = TypeVar("T")

LONG_MONTH = "MM yyyy"
SHORT_MONTH = "MM yy"


class ReportSuite:
    """The inputs the standard reports are computed from, each built once.

    Transactions are scanned once into the recipient-month rollup, which is
    written to the shared scratch folder; the transaction reports read it.
    """

    def __init__(self, ledger: Ledger):
        self.ledger = ledger
        self._rollup: DataFrame | None = None
        self._rollup_path: str | None = None
        self._scam_pairs: DataFrame | None = None

    @property
    def rollup(self) -> DataFrame:
        if self._rollup is None:
            spark = self.ledger.spark
            self._rollup_path = scratch_root(spark, "rollup")
            rollup.recipient_month_rollup(self.ledger.transactions).write.parquet(self._rollup_path)
            self._rollup = spark.read.parquet(self._rollup_path)
        return self._rollup

    def prepare(self) -> None:
        """Build the shared inputs now (before reports are computed from several threads)."""
        _ = self.scam_pairs

    def release(self) -> None:
        """Delete the rollup folder this suite wrote (once every report has been fetched)."""
        if self._rollup_path is not None:
            fs, path = filesystem_of(self.ledger.spark, self._rollup_path)
            fs.delete(path, True)
            self._rollup, self._rollup_path, self._scam_pairs = None, None, None

    @property
    def scam_pairs(self) -> DataFrame:
        if self._scam_pairs is None:
            self._scam_pairs = rollup.scam_pairs(self.rollup, self.ledger.scams)
        return self._scam_pairs


@dataclass(frozen=True)
class Published:
    """How one report is computed and turned into [label, value] pairs."""

    build: Callable[[ReportSuite], DataFrame]
    label: Callable[[], Column]
    value: Callable[[], Column]
    order: Sequence[str]


def _month(pattern: str) -> Callable[[], Column]:
    return lambda: month_label("month", pattern)


def _overhead_value() -> Column:
    return F.array("hex_chars", "block_rows")


#: The fourteen standard reports, in publication order.
STANDARD_REPORTS: dict[str, Published] = {
    "monthly_tx_count": Published(lambda s: rollup.monthly_tx_count(s.rollup),
                                  _month(LONG_MONTH), lambda: F.col("tx_count"), ["month"]),
    "monthly_avg_value": Published(lambda s: rollup.monthly_avg_value(s.rollup),
                                   _month(LONG_MONTH), lambda: F.col("avg_value"), ["month"]),
    "top_contracts": Published(lambda s: rollup.top_contracts(s.rollup, s.ledger.contracts),
                               lambda: F.col("address"), lambda: F.col("total_value"), ["rank"]),
    "top_miners": Published(lambda s: blocks.top_miners(s.ledger.blocks),
                            lambda: F.col("miner"), lambda: F.col("total_size"), ["rank"]),
    "monthly_avg_gas_price": Published(lambda s: rollup.monthly_avg_gas_price(s.rollup),
                                       _month(LONG_MONTH), lambda: F.col("avg_gas_price"), ["month"]),
    "monthly_contract_gas": Published(lambda s: rollup.monthly_contract_gas(s.rollup, s.ledger.contracts),
                                      _month(SHORT_MONTH), lambda: F.col("avg_gas"), ["month"]),
    "monthly_top_contract_gas": Published(
        lambda s: rollup.monthly_top_contract_gas(s.rollup, s.ledger.contracts),
        _month(SHORT_MONTH), lambda: F.col("avg_gas"), ["month"]),
    "top_scam_ids": Published(lambda s: rollup.top_scam_ids(s.scam_pairs),
                              lambda: F.col("scam_id"), lambda: F.col("total_value"), ["rank"]),
    "top_scam_categories": Published(lambda s: rollup.top_scam_categories(s.scam_pairs),
                                     lambda: F.col("category"), lambda: F.col("total_value"), ["rank"]),
    "monthly_scamming_value": Published(lambda s: rollup.monthly_category_value(s.scam_pairs, "Scamming"),
                                        _month(SHORT_MONTH), lambda: F.col("total_value"), ["month"]),
    "monthly_phishing_value": Published(lambda s: rollup.monthly_category_value(s.scam_pairs, "Phishing"),
                                        _month(SHORT_MONTH), lambda: F.col("total_value"), ["month"]),
    "monthly_fake_ico_value": Published(lambda s: rollup.monthly_category_value(s.scam_pairs, "Fake ICO"),
                                        _month(SHORT_MONTH), lambda: F.col("total_value"), ["month"]),
    "sha3_uncles_overhead": Published(lambda s: blocks.sha3_uncles_overhead(s.ledger.blocks),
                                      lambda: F.col("column_name"), _overhead_value, ["column_name"]),
    "logs_bloom_overhead": Published(lambda s: blocks.logs_bloom_overhead(s.ledger.blocks),
                                     lambda: F.col("column_name"), _overhead_value, ["column_name"]),
}


def report_rows(suite: ReportSuite, name: str) -> list[Row]:
    """The rows of a standard report in publication order, with ``label`` and ``value`` of its pairs."""
    spec = STANDARD_REPORTS[name]
    return spec.build(suite).orderBy(*spec.order).select(
        "*", spec.label().alias("label"), spec.value().alias("value")).collect()


def report_pairs(suite: ReportSuite, name: str) -> list:
    """The [label, value] pairs of a standard report, in publication order."""
    return _pairs_from(report_rows(suite, name), "label", "value")


def _ledger(spark: SparkSession, root: str, delimited: bool = False) -> Ledger:
    """The tables of a job, with the object store's endpoint and keys from the environment."""
    configure_object_store(spark)
    return Ledger(spark, root, delimited)


def _run_folder(spark: SparkSession, out_root: str, run_folder: str | None) -> str:
    """The named run folder, or a new one that no other run has."""
    return f"{out_root.rstrip('/')}/{run_folder or new_run_folder(spark, out_root)}"


def _fetched(report: DataFrame) -> tuple[list[Row], DataFrame]:
    """The rows of a bounded report, and a table of them that computes nothing again."""
    rows = report.collect()
    return rows, report.sparkSession.createDataFrame(rows, report.schema)


def _pairs_from(rows, label: str, value: str) -> list:
    return [[r[label], r[value]] for r in rows]


# Single-purpose jobs -------------------------------------------------------------------------

def monthly_activity_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """Monthly transaction counts and mean values, published as two reports in one folder."""
    folder = _run_folder(spark, out_root, run_folder)
    report = activity.monthly_value_and_count(_ledger(spark, root).transactions).select(
        "month", month_label("month", LONG_MONTH).alias("label"), "tx_count", "avg_value")
    rows, report = _fetched(report.orderBy("month"))
    publish_report(spark, folder, "monthly_tx_count", _pairs_from(rows, "label", "tx_count"))
    publish_report(spark, folder, "monthly_avg_value", _pairs_from(rows, "label", "avg_value"))
    return report


def top_contracts_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """The ten contracts receiving most value, published as [address, total] pairs."""
    ledger = _ledger(spark, root)
    report = contracts.top_contracts(ledger.transactions, ledger.contracts)
    rows, report = _fetched(report)
    publish_report(spark, _run_folder(spark, out_root, run_folder), "top_contracts",
                   _pairs_from(rows, "address", "total_value"))
    return report


def top_miners_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """The ten miners with the largest total block size, published as [miner, total] pairs."""
    report = blocks.top_miners(_ledger(spark, root).blocks)
    rows, report = _fetched(report)
    publish_report(spark, _run_folder(spark, out_root, run_folder), "top_miners",
                   _pairs_from(rows, "miner", "total_size"))
    return report


def gas_price_trend_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """Mean gas price per UTC month, published as ['MM yyyy', mean] pairs."""
    report = activity.monthly_avg_gas_price(_ledger(spark, root).transactions).select(
        "month", month_label("month", LONG_MONTH).alias("label"), "avg_gas_price")
    rows, report = _fetched(report.orderBy("month"))
    publish_report(spark, _run_folder(spark, out_root, run_folder), "monthly_avg_gas_price",
                   _pairs_from(rows, "label", "avg_gas_price"))
    return report


def contract_gas_trend_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """Mean gas of transactions to contracts per UTC month, published as ['MM yy', mean] pairs."""
    ledger = _ledger(spark, root)
    report = contracts.monthly_contract_gas(ledger.transactions, ledger.contracts).select(
        "month", month_label("month", SHORT_MONTH).alias("label"), "avg_gas")
    rows, report = _fetched(report.orderBy("month"))
    publish_report(spark, _run_folder(spark, out_root, run_folder), "monthly_contract_gas",
                   _pairs_from(rows, "label", "avg_gas"))
    return report


def top_contract_gas_trend_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None,
                               addresses: Sequence[str] | None = None) -> DataFrame:
    """Mean gas per UTC month to the ten top-value contracts (or ``addresses``), one pooled series."""
    ledger = _ledger(spark, root)
    report = contracts.monthly_top_contract_gas(ledger.transactions, ledger.contracts, addresses).select(
        "month", month_label("month", SHORT_MONTH).alias("label"), "avg_gas")
    rows, report = _fetched(report.orderBy("month"))
    publish_report(spark, _run_folder(spark, out_root, run_folder), "monthly_top_contract_gas",
                   _pairs_from(rows, "label", "avg_gas"))
    return report


def scam_proceeds_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """Top five scam ids and three monthly category series, published as four reports.

    The transaction/scam pairing is aggregated once per (scam id, category,
    month); the four reports are read off that small table.
    """
    ledger = _ledger(spark, root)
    pairs = scams.weighted_pairs(ledger.transactions, ledger.scams).groupBy(
        "scam_id", "category", "month").agg(F.sum("_value").alias("_value"))
    ids = top_k(pairs.groupBy("scam_id").agg(F.sum("_value").alias("total_value")), 5,
                      [F.col("total_value").desc(), F.col("scam_id").asc()])
    ids_part = ids.select(F.lit("ids").alias("report"), F.col("scam_id").cast("string").alias("item"),
                          "total_value", F.col("rank").cast("long").alias("_order"))
    series = (pairs.filter(F.col("category").isin(*scams.SERIES_CATEGORIES) & F.col("month").isNotNull())
              .groupBy("category", "month").agg(F.sum("_value").alias("total_value"))
              .select(F.col("category").alias("report"), F.date_format("month", "yyyy-MM").alias("item"),
                      "total_value", F.unix_date("month").cast("long").alias("_order")))
    report = ids_part.unionByName(series)
    rows, report = _fetched(report.orderBy("report", "_order"))
    folder = _run_folder(spark, out_root, run_folder)
    publish_report(spark, folder, "top_scam_ids",
                   [[int(r["item"]), r["total_value"]] for r in rows if r["report"] == "ids"])
    files = {"Scamming": "monthly_scamming_value", "Phishing": "monthly_phishing_value",
             "Fake ICO": "monthly_fake_ico_value"}
    for category, name in files.items():
        publish_report(spark, folder, name,
                       [[f"{r['item'][5:7]} {r['item'][2:4]}", r["total_value"]]
                        for r in rows if r["report"] == category])
    return report.drop("_order")


def scam_category_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """The five scam categories receiving most value, published as [category, total] pairs."""
    ledger = _ledger(spark, root)
    report = scams.top_scam_categories(ledger.transactions, ledger.scams)
    rows, report = _fetched(report)
    publish_report(spark, _run_folder(spark, out_root, run_folder), "top_scam_categories",
                   _pairs_from(rows, "category", "total_value"))
    return report


def block_overhead_job(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None) -> DataFrame:
    """Storage of sha3_uncles and logs_bloom from one pass, published as two reports."""
    widths = {"sha3_uncles": SHA3_UNCLES_WIDTH, "logs_bloom": LOGS_BLOOM_WIDTH}
    width = F.when(F.col("column_name") == "sha3_uncles", widths["sha3_uncles"]).otherwise(widths["logs_bloom"])
    report = blocks.overhead_bits(_ledger(spark, root).blocks).select(
        "column_name", "hex_chars", "block_rows", "bits",
        (F.col("hex_chars") == F.col("block_rows") * width).alias("full_width"))
    rows, report = _fetched(report)
    folder = _run_folder(spark, out_root, run_folder)
    for r in rows:
        publish_report(spark, folder, f"{r['column_name']}_overhead",
                       [[r["column_name"], [r["hex_chars"], r["block_rows"]]]])
    return report


# Whole runs ----------------------------------------------------------------------------------

#: File of a run folder that names the tables the run reads, with a line for each of their files.
TABLES_FILE = "TABLES"

#: Reports computed at the same time; each is a small job once the shared rollup exists.
PARALLEL_REPORTS = 4


def _in_parallel(suite: ReportSuite, publish: Callable[[str], T]) -> list[tuple[str, T]]:
    """Run ``publish`` for every standard report, several Spark jobs at a time.

    The shared inputs are built first, so the threads only submit the small
    per-report jobs; results keep the publication order.
    """
    suite.prepare()
    names = list(STANDARD_REPORTS)
    with ThreadPoolExecutor(max_workers=PARALLEL_REPORTS) as pool:
        return list(zip(names, pool.map(publish, names)))


def _table_files(ledger: Ledger) -> str:
    """The tables' folder and a checksum of their files' names, sizes and times: changes when a table does."""
    marks = []
    for name in ("transactions", "contracts", "blocks", "scams"):
        fs, path = filesystem_of(ledger.spark, table_path(ledger.root, name))
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            marks.append(f"{name}/{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return f"{ledger.root}\n{hashlib.sha256(chr(10).join(sorted(marks)).encode()).hexdigest()}"


def _unfinished_run(spark: SparkSession, tables: str, out_root: str) -> str | None:
    """The latest run over the same ``tables`` that was stopped before its end and isn't going on."""
    fs, runs = filesystem_of(spark, out_root)
    if not fs.exists(runs):
        return None
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    open_runs = [(s.getModificationTime(), s.getPath().getName()) for s in fs.listStatus(runs)
                 if s.isDirectory() and not fs.exists(marker(s.getPath(), "_SUCCESS"))
                 and fs.exists(marker(s.getPath(), TABLES_FILE)) and not is_running(spark, s.getPath().toString())
                 and read_text_file(spark, marker(s.getPath(), TABLES_FILE).toString()) == tables]
    return max(open_runs)[1] if open_runs else None


def all_reports_run(spark: SparkSession, root: str, out_root: str, run_folder: str | None = None,
                    resume: bool = True) -> DataFrame:
    """Publish the fourteen standard reports into one run folder; resumable.

    With ``resume`` an unfinished run over the same, unchanged tables (a folder
    under ``out_root`` that names them and has no ``_SUCCESS``) is completed
    instead of starting a new one.  A run that is still going is left alone;
    one whose process was killed counts as going for five more minutes.
    Returns one row per report with the number of pairs its file holds.
    """
    ledger = _ledger(spark, root)
    tables = _table_files(ledger)
    if run_folder is None and resume:
        run_folder = _unfinished_run(spark, tables, out_root)
    folder = _run_folder(spark, out_root, run_folder)
    suite = ReportSuite(ledger)

    def publish_missing(name: str) -> int:
        path = f"{folder}/{name}.txt"
        if file_exists(spark, path):
            return len(json.loads(read_text_file(spark, path)))
        return publish_report(spark, folder, name, report_pairs(suite, name))

    with running(spark, folder):
        if not file_exists(spark, f"{folder}/{TABLES_FILE}"):
            write_text_file(spark, f"{folder}/{TABLES_FILE}", tables)
        try:
            counts = _in_parallel(suite, publish_missing)
        finally:
            suite.release()
        write_text_file(spark, f"{folder}/_SUCCESS", "")
    return spark.createDataFrame(counts, "report string, rows_written long")


def json_report_export(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Publish every standard report into a new run folder; one row per file written."""
    folder = _run_folder(spark, out_root, None)
    suite = ReportSuite(_ledger(spark, root))
    try:
        counts = _in_parallel(suite, lambda name: publish_report(spark, folder, name, report_pairs(suite, name)))
    finally:
        suite.release()
    files = [(name, f"{name}.txt", count) for name, count in counts]
    write_text_file(spark, f"{folder}/_SUCCESS", "")
    return spark.createDataFrame(files, "report string, file_name string, pairs long")


def _first_of(row: Row, *names: str):
    return next((row[name] for name in names if name in row), None)


def delimited_reports_run(spark: SparkSession, root: str | None = None, out_root: str | None = None) -> DataFrame:
    """Publish the standard reports over comma-separated tables into a new run folder, and return all their rows.

    The folders default to the environment's ``LEDGER_TABLES`` and
    ``LEDGER_REPORTS``; the object store's endpoint and keys come from there
    too.  Each report has a row per month or a fixed number of rows.
    """
    folder = _run_folder(spark, out_root or os.environ["LEDGER_REPORTS"], None)
    suite = ReportSuite(_ledger(spark, root or os.environ["LEDGER_TABLES"], delimited=True))

    def publish(name: str) -> list[Row]:
        rows = report_rows(suite, name)
        publish_report(spark, folder, name, _pairs_from(rows, "label", "value"))
        return rows

    try:
        reports = _in_parallel(suite, publish)
    finally:
        suite.release()
    write_text_file(spark, f"{folder}/_SUCCESS", "")
    listing = []
    for name, rows in reports:
        for row in rows:
            total = _first_of(row, "tx_count", "total_value", "total_size", "hex_chars")
            item = f"{row.month:%Y-%m}" if "month" in row else str(row.label)
            listing.append((name, item, None if total is None else Decimal(total),
                            _first_of(row, "avg_value", "avg_gas_price", "avg_gas"), _first_of(row, "block_rows")))
    return spark.createDataFrame(listing, "report string, item string, total decimal(38,0), mean double, "
                                          "block_rows bigint")


# DuckDB statements of the job results --------------------------------------------------------

MONTHLY_ACTIVITY_JOB_SQL = f"""
SELECT month, strftime(month, '%m %Y') AS label, count(*) AS tx_count, CAST(sum(v) AS DOUBLE) / count(*) AS avg_value
FROM {valid_tx('v', 'epoch')} GROUP BY month
"""

TOP_CONTRACTS_JOB_SQL = contracts.TOP_CONTRACTS_SQL

TOP_MINERS_JOB_SQL = blocks.TOP_MINERS_SQL

GAS_PRICE_TREND_JOB_SQL = f"""
SELECT month, strftime(month, '%m %Y') AS label, CAST(sum(gp) AS DOUBLE) / count(*) AS avg_gas_price
FROM {valid_tx('gp', 'epoch')} GROUP BY month
"""

CONTRACT_GAS_TREND_JOB_SQL = f"""
SELECT month, strftime(month, '%m %y') AS label, avg_gas FROM ({contracts.MONTHLY_CONTRACT_GAS_SQL})
"""

TOP_CONTRACT_GAS_TREND_JOB_SQL = f"""
SELECT month, strftime(month, '%m %y') AS label, avg_gas FROM ({contracts.MONTHLY_TOP_CONTRACT_GAS_SQL})
"""

SCAM_CATEGORY_JOB_SQL = scams.TOP_SCAM_CATEGORIES_SQL

SCAM_PROCEEDS_JOB_SQL = f"""
SELECT 'ids' AS report, CAST(scam_id AS VARCHAR) AS item, total_value FROM ({scams.TOP_SCAM_IDS_SQL})
UNION ALL
SELECT category, strftime(month, '%Y-%m'), total_value FROM ({scams.SCAM_CATEGORY_MONTH_MATRIX_SQL})
WHERE category IN ('Scamming', 'Phishing', 'Fake ICO')
"""

BLOCK_OVERHEAD_JOB_SQL = f"""
SELECT column_name, hex_chars, block_rows, bits,
       hex_chars = block_rows * CASE WHEN column_name = 'sha3_uncles' THEN 64 ELSE 512 END AS full_width
FROM ({blocks.OVERHEAD_BITS_SQL})
"""

_REPORT_SQL = {
    "monthly_tx_count": activity.MONTHLY_TX_COUNT_SQL,
    "monthly_avg_value": activity.MONTHLY_AVG_VALUE_SQL,
    "top_contracts": contracts.TOP_CONTRACTS_SQL,
    "top_miners": blocks.TOP_MINERS_SQL,
    "monthly_avg_gas_price": activity.MONTHLY_AVG_GAS_PRICE_SQL,
    "monthly_contract_gas": contracts.MONTHLY_CONTRACT_GAS_SQL,
    "monthly_top_contract_gas": contracts.MONTHLY_TOP_CONTRACT_GAS_SQL,
    "top_scam_ids": scams.TOP_SCAM_IDS_SQL,
    "top_scam_categories": scams.TOP_SCAM_CATEGORIES_SQL,
    "monthly_scamming_value": scams.MONTHLY_SCAMMING_VALUE_SQL,
    "monthly_phishing_value": scams.MONTHLY_PHISHING_VALUE_SQL,
    "monthly_fake_ico_value": scams.MONTHLY_FAKE_ICO_VALUE_SQL,
    "sha3_uncles_overhead": blocks.SHA3_UNCLES_OVERHEAD_SQL,
    "logs_bloom_overhead": blocks.LOGS_BLOOM_OVERHEAD_SQL,
}

ALL_REPORTS_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows_written FROM ({sql})"
    for name, sql in _REPORT_SQL.items())

JSON_REPORT_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, '{name}.txt' AS file_name, CAST(count(*) AS BIGINT) AS pairs FROM ({sql})"
    for name, sql in _REPORT_SQL.items())
