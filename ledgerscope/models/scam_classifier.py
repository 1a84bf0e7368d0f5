"""Flagging likely scam addresses from their transaction behaviour.

Labels are the addresses on the reported-scam list (valid ids).  Addresses
are split into training and held-out sets by a hash of the address, so the
split is stable across runs and needs no shuffle.  A logistic regression on
standardised behaviour features, with class weights balancing the rare
positive label, scores every address.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.models.features import FEATURES, address_features
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_scams

#: One address in this many is held out from training.
HOLDOUT_EVERY = 5


def labelled_addresses(tx: DataFrame, scams: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Address features with ``label`` (1 for listed scam addresses) and ``split``."""
    listed = valid_scams(scams).select("address").distinct().withColumn("_scam", F.lit(1.0))
    feats = address_features(tx, contracts).join(listed, "address", "left")
    held_out = F.pmod(F.xxhash64("address"), F.lit(HOLDOUT_EVERY)) == 0
    return feats.select("*", F.coalesce("_scam", F.lit(0.0)).alias("label"),
                        F.when(held_out, "test").otherwise("train").alias("split")).drop("_scam")


def scam_address_classifier(tx: DataFrame, scams: DataFrame, contracts: DataFrame | None = None) -> DataFrame:
    """Scam probability for every address, from a model fitted on the training split.

    Columns: address, label, split, probability, prediction.
    """
    # The base rate, the fit and the scores all read the features.
    data = saved(labelled_addresses(tx, scams, contracts), "labelled-addresses")
    train = data.filter(F.col("split") == "train")
    rate = train.agg(F.avg("label")).first()[0]
    if rate is None or rate in (0.0, 1.0):
        # Nothing to learn from (no addresses, or a single class): every address gets the base rate.
        return data.select("address", "label", "split", F.lit(float(rate or 0.0)).alias("probability"),
                           F.lit(float(rate or 0.0)).alias("prediction"))
    weighted = train.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / rate)).otherwise(F.lit(0.5 / (1 - rate))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01,
                           maxIter=100),
    ])
    model = pipeline.fit(weighted)
    scored = model.transform(data)
    return scored.select("address", "label", "split",
                         vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction"))
