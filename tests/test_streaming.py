"""Streaming jobs: final results equal the batch reports, across stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.streaming import jobs as S
from tests.compare import assert_same, duck, spark_rows

def _rows(df):
    return sorted(spark_rows(df), key=repr)


def test_monthly_count_stream_equals_batch(spark, sf001):
    assert _rows(queries.streaming_monthly_tx_count(spark, sf001)) == _rows(queries.monthly_tx_count(spark, sf001))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_scam_alerts(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(queries.streaming_scam_alerts(spark, root), duck(root), S.STREAMING_SCAM_ALERTS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_miner_hourly_blocks(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(queries.streaming_miner_hourly_blocks(spark, root), duck(root), S.STREAMING_MINER_HOURLY_BLOCKS_SQL)


def _split_into_files(spark, src, dest, parts):
    df = spark.read.parquet(src).withColumn("_part", F.pmod(F.xxhash64("file_name", "line_no"), F.lit(parts)))
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(dest, f"p{i}"))
    return sorted(os.path.join(dest, f"p{i}") for i in range(parts))
