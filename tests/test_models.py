"""Models: held-out accuracy of the scam classifier and sanity of the others."""


import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgerscope import queries
from ledgerscope.models.anomaly import tx_value_anomaly_model


def test_scam_classifier_held_out_auc(spark, sf001):
    scored = queries.scam_address_classifier(spark, sf001)
    test = scored.filter(F.col("split") == "test")
    assert test.filter(F.col("label") == 1).count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(test)
    assert auc > 0.75
    assert scored.count() == scored.select("address").distinct().count()


def test_gas_price_forecast_walk_forward(spark, sf001):
    rows = queries.gas_price_forecast(spark, sf001).orderBy("month").collect()
    series = [(r.month, r.avg_gas_price) for r in queries.monthly_avg_gas_price(spark, sf001).orderBy("month").collect()]
    assert len(rows) == len(series)
    assert rows[-1].avg_gas_price is None
    logs = [math.log(p) for _, p in series]
    for i, r in enumerate(rows):
        past = logs[: i + 1]
        pairs = list(zip(past[:-1], past[1:]))
        if len(pairs) >= 3:
            slope, intercept = np.polyfit([p[0] for p in pairs], [p[1] for p in pairs], 1)
            want = math.exp(intercept + slope * past[-1])
            assert r.method == "ar1"
        else:
            want = math.exp(past[-1])
            assert r.method == "previous"
        assert abs(r.forecast - want) <= 1e-6 * want


def test_anomaly_flags_injected_outliers(spark, odd):
    base = spark.read.parquet(f"{odd}/transactions.parquet")
    sample = base.filter(F.col("value").rlike("^[0-9]+$") & F.col("gas").rlike("^[0-9]+$")
                         & F.col("gas_price").rlike("^[0-9]+$") & F.col("block_timestamp").rlike("^[0-9]+$")
                         & F.col("to_address").isNotNull()).limit(1).collect()[0].asDict()
    injected = []
    for i in range(3):
        # Made-up transactions with absurd value and gas, for the test.
        row = dict(sample)
        row.update(hash=f"0xinjected{i}", value=str(10 ** 35), gas=str(10 ** 15),
                   gas_price=str(10 ** 25), from_address=f"0xmadeupsender{i}", to_address=f"0xmadeuprecipient{i}")
        injected.append(row)
    tx = base.unionByName(spark.createDataFrame(injected, base.schema))
    scored = tx_value_anomaly_model(tx)
    top = [r.hash for r in scored.orderBy(F.col("score").desc()).limit(3).collect()]
    assert sorted(top) == ["0xinjected0", "0xinjected1", "0xinjected2"]
    flagged = {r.hash for r in scored.filter("is_anomaly").collect()}
    assert {"0xinjected0", "0xinjected1", "0xinjected2"} <= flagged
