"""Bursts of payments: the streamed table against SQL, with late rows, repeated rows and a batch that runs twice."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.schemas import TRANSACTIONS
from ledgerscope.streaming import bursts
from ledgerscope.streaming.sources import stream_table
from tests.compare import assert_same, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_same(queries.sender_session_bursts(spark, root), duck(root), bursts.SENDER_SESSION_BURSTS_SQL)


def test_late_rows_and_restarts(spark, scratch, monkeypatch):
    random.seed(6)
    day = 86_400
    # Sender "a" pays about daily, so that late rows join bursts; single pauses are exactly a day or a second more.
    times = {"a": random.sample(range(0, 90 * day, day // 2), 120), "b": [5, 5 + day, 6 + 2 * day], "c": [-7, -7]}
    rows = [{"hash": f"{who}{i}", "from_address": who, "value": str(i), "block_timestamp": str(at)}
            for who, when in times.items() for i, at in enumerate(when)]
    random.shuffle(rows)
    rows += rows[:20]
    inbox = os.path.join(scratch, "in", "transactions.parquet")
    table = spark.createDataFrame([tuple(r.get(n) for n in TRANSACTIONS.names) for r in rows], TRANSACTIONS)
    table.repartition(6).write.parquet(inbox)

    real, calls = bursts.batch_writer, []

    def fails_once(path):
        def write(batch, batch_id):
            real(path)(batch, batch_id)
            calls.append(batch_id)
            if len(calls) == 3:
                raise RuntimeError("lost after writing")
        return write

    monkeypatch.setattr(bursts, "batch_writer", fails_once)
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "checkpoint")

    def run():
        stream = stream_table(spark, os.path.join(scratch, "in"), "transactions", max_files_per_trigger=1)
        bursts.start_sender_bursts(stream, out, checkpoint, available_now=True).awaitTermination()

    with pytest.raises(Exception):
        run()
    run()
    assert len(calls) == 7 and calls[2] == calls[3]
    want = {}
    for who, when in times.items():
        start = None
        for at, value in sorted((at, i) for i, at in enumerate(when)):
            if start is None or at - want[who, start][0] > day:
                start = at
            _, n, total = want.get((who, start), (0, 0, 0))
            want[who, start] = (at, n + 1, total + value)
    got = bursts.read_sender_bursts(spark, out).select(
        "from_address", F.unix_seconds("burst_start"), F.unix_seconds("burst_end"), "payments", "total_value").collect()
    assert {(r[0], r[1]): (r[2], r[3], int(r[4])) for r in got} == want and len(got) == len(want) > 5
