"""Tables written as comma-separated text and read back into their types."""

import pytest

from ledgerscope import queries
from ledgerscope.plans import jobs
from ledgerscope.sources.delimited import read_delimited_table, to_lines
from ledgerscope.schemas import CONTRACTS
from ledgerscope.sources.tables import Ledger


def test_round_trip_and_dirty_lines(spark, scratch):
    rows = [("0xa", "0x60", ["0x01", "0x02"], True, None, 5), ("0xb", None, None, False, True, None)]
    lines = [row.value for row in to_lines(spark.createDataFrame(rows, CONTRACTS), CONTRACTS.names).collect()]
    assert lines[0] == "0xa,0x60,0x01 0x02,true,,5"
    text = ["address,bytecode,function_sighashes,is_erc20,is_erc721,block_number", *lines,
            "0xc,0x60,,true", "", "0xd,a,b,true,true,1,", "0xe,,,maybe,,x"]
    with open(f"{scratch}/contracts.csv", "w", newline="") as file:
        file.write("\r\n".join(text[:3]) + "\r" + "\n".join(text[3:]))
    got = read_delimited_table(spark, f"{scratch}/contracts.csv", CONTRACTS)
    assert got.dtypes == spark.createDataFrame([], CONTRACTS).dtypes
    assert sorted(map(tuple, got.collect())) == sorted([*rows, ("0xe", None, None, None, None, None)])
    assert Ledger(spark, scratch, delimited=True).contracts.count() == 3


def test_published_job_returns_what_it_wrote(spark, sf001, scratch):
    report = jobs.top_contracts_job(spark, sf001, scratch)
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" not in plan.lower()
    assert report.collect() == queries.top_contracts(spark, sf001).collect()


def test_folders_come_from_the_environment(spark, monkeypatch):
    monkeypatch.delenv("LEDGER_REPORTS", raising=False)
    with pytest.raises(KeyError, match="LEDGER_REPORTS"):
        jobs.delimited_reports_run(spark)
