"""Published jobs, the JSON report sink, delimited text and object-store settings."""

import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.plans import jobs
from ledgerscope.schemas import TRANSACTION_FIELDS
from ledgerscope.sources.delimited import read_delimited, write_delimited
from ledgerscope.sources.json_report import new_run_folder, running
from ledgerscope.sources.tables import Ledger
from tests.compare import assert_same, duck, spark_rows


def _files(folder):
    return {f: open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".txt")}


def test_monthly_activity_job_publishes_both_reports(spark, sf001, scratch):
    df = jobs.monthly_activity_job(spark, sf001, scratch, run_folder="run")
    rows = df.orderBy("month").collect()
    files = _files(os.path.join(scratch, "run"))
    counts = json.loads(files["monthly_tx_count.txt"])
    means = json.loads(files["monthly_avg_value.txt"])
    assert counts == [[r.label, r.tx_count] for r in rows]
    assert [m[0] for m in means] == [r.label for r in rows]
    assert all(abs(m[1] - r.avg_value) <= 1e-9 * abs(r.avg_value) for m, r in zip(means, rows))
    assert rows[0].label == rows[0].month.strftime("%m %Y")


def test_scam_proceeds_job_matches_single_reports(spark, sf001, scratch):
    jobs.scam_proceeds_job(spark, sf001, scratch, run_folder="run")
    files = _files(os.path.join(scratch, "run"))
    ids = queries.top_scam_ids(spark, sf001).collect()
    assert json.loads(files["top_scam_ids.txt"]) == [[r.scam_id, int(r.total_value)] for r in ids]
    series = queries.monthly_phishing_value(spark, sf001).collect()
    assert json.loads(files["monthly_phishing_value.txt"]) == [
        [r.month.strftime("%m %y"), int(r.total_value)] for r in series]


def test_block_overhead_job(spark, sf001, scratch):
    df = jobs.block_overhead_job(spark, sf001, scratch, run_folder="run")
    rows = {r.column_name: r for r in df.collect()}
    files = _files(os.path.join(scratch, "run"))
    assert json.loads(files["sha3_uncles_overhead.txt"]) == [
        ["sha3_uncles", [rows["sha3_uncles"].hex_chars, rows["sha3_uncles"].block_rows]]]
    assert rows["logs_bloom"].bits == 4 * rows["logs_bloom"].hex_chars


def test_all_reports_run_resumes_after_stop(spark, sf001, scratch, monkeypatch):
    whole = jobs.all_reports_run(spark, sf001, os.path.join(scratch, "a"), run_folder="r")
    assert whole.count() == 14
    original = dict(jobs.STANDARD_REPORTS)
    partial = dict(list(original.items())[:5])

    class Stop(Exception):
        pass

    def failing(suite, name):
        if name not in partial:
            raise Stop()
        return real(suite, name)

    real = jobs.report_pairs
    monkeypatch.setattr(jobs, "report_pairs", failing)
    with pytest.raises(Stop):
        jobs.all_reports_run(spark, sf001, os.path.join(scratch, "b"))
    monkeypatch.setattr(jobs, "report_pairs", real)
    tables = jobs._table_files(Ledger(spark, sf001))
    assert jobs._unfinished_run(spark, tables, os.path.join(scratch, "b")) is not None
    assert jobs._unfinished_run(spark, "/other/tables", os.path.join(scratch, "b")) is None
    resumed = jobs.all_reports_run(spark, sf001, os.path.join(scratch, "b"))
    runs = os.listdir(os.path.join(scratch, "b"))
    assert len(runs) == 1
    assert _files(os.path.join(scratch, "b", runs[0])) == _files(os.path.join(scratch, "a", "r"))
    assert sorted(resumed.collect()) == sorted(whole.collect())


def test_json_export_counts_pairs(spark, sf001, scratch):
    out = jobs.json_report_export(spark, sf001, scratch).collect()
    assert len(out) == 14
    (folder,) = os.listdir(scratch)
    files = _files(os.path.join(scratch, folder))
    for r in out:
        assert len(json.loads(files[r.file_name])) == r.pairs
    for _, total in json.loads(files["top_contracts.txt"]):
        assert isinstance(total, int)


def test_delimited_round_trip(spark, odd, scratch):
    tx = spark.read.parquet(f"{odd}/transactions.parquet")
    path = os.path.join(scratch, "csv")
    write_delimited(tx, path)
    back = read_delimited(spark, path)
    clean = tx.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in TRANSACTION_FIELDS])
    no_commas = clean.filter(~F.concat_ws("", *[F.coalesce(c, F.lit("")) for c in TRANSACTION_FIELDS])
                             .contains(","))
    assert sorted(back.collect()) == sorted(no_commas.collect())


JOB_CASES = [
    (queries.monthly_activity_job, jobs.MONTHLY_ACTIVITY_JOB_SQL),
    (queries.top_contracts_job, jobs.TOP_CONTRACTS_JOB_SQL),
    (queries.top_miners_job, jobs.TOP_MINERS_JOB_SQL),
    (queries.gas_price_trend_job, jobs.GAS_PRICE_TREND_JOB_SQL),
    (queries.contract_gas_trend_job, jobs.CONTRACT_GAS_TREND_JOB_SQL),
    (queries.top_contract_gas_trend_job, jobs.TOP_CONTRACT_GAS_TREND_JOB_SQL),
    (queries.scam_proceeds_job, jobs.SCAM_PROCEEDS_JOB_SQL),
    (queries.scam_category_job, jobs.SCAM_CATEGORY_JOB_SQL),
    (queries.block_overhead_job, jobs.BLOCK_OVERHEAD_JOB_SQL),
    (queries.all_reports_run, jobs.ALL_REPORTS_RUN_SQL),
    (queries.json_report_export, jobs.JSON_REPORT_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[q.__name__ for q, _ in JOB_CASES])
def test_job_results_match_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_shared_scan_reports_equal_direct_plans(spark, request, tables):
    root = request.getfixturevalue(tables)
    suite = jobs.ReportSuite(Ledger(spark, root))
    for name in jobs.STANDARD_REPORTS:
        direct = getattr(queries, name)(spark, root)
        assert sorted(spark_rows(jobs.STANDARD_REPORTS[name].build(suite)), key=repr) == sorted(
            spark_rows(direct), key=repr), name


def test_command_line_report(spark, sf001, scratch):
    from ledgerscope.__main__ import main, parser

    assert "top_contracts" in parser()._actions[1].choices["report"]._actions[1].choices
    out = os.path.join(scratch, "top")
    main(["report", "top_contracts", sf001, out])
    assert sorted(spark.read.parquet(out).collect()) == sorted(queries.top_contracts(spark, sf001).collect())


JOBS = [jobs.monthly_activity_job, jobs.top_contracts_job, jobs.top_miners_job, jobs.gas_price_trend_job, jobs.contract_gas_trend_job,
        jobs.top_contract_gas_trend_job, jobs.scam_proceeds_job, jobs.scam_category_job, jobs.block_overhead_job,
        jobs.all_reports_run, jobs.json_report_export, jobs.delimited_reports_run]


def test_run_folders_are_not_shared(spark, scratch):
    names = [new_run_folder(spark, scratch) for _ in range(4)]
    assert len(set(names)) == 4


def test_run_that_is_going_on_is_not_taken_over(spark, sf001, scratch):
    out = os.path.join(scratch, "out")
    jobs.all_reports_run(spark, sf001, out)
    first = os.path.join(out, os.listdir(out)[0])
    os.remove(os.path.join(first, "_SUCCESS"))
    with running(spark, first):
        jobs.all_reports_run(spark, sf001, out)
        assert len(os.listdir(out)) == 2 and not os.path.exists(os.path.join(first, "_SUCCESS"))
    jobs.all_reports_run(spark, sf001, out)
    assert len(os.listdir(out)) == 2 and os.path.exists(os.path.join(first, "_SUCCESS"))
