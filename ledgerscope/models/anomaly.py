"""Scoring how unusual each transaction is.

The model of normal behaviour is robust location and scale (median and
interquartile range, from approximate quantiles in one pass) of the log
value, log gas and log gas price of all valid transactions, plus two
counterparty measures: how many transactions the sender has sent to this
recipient (a first payment is rarer) and how many distinct senders the
recipient has.  The score is the root of the summed squared robust
z-scores; rows above the 99.9th percentile of scores are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved
from ledgerscope.operators.validate import valid_transactions
from ledgerscope.plans.activity import ALL_FIELDS

MEASURES = ["lv", "lg", "lp", "lpair", "lfan"]

#: Smallest spread (in log10 units) a measure is scaled by.
MIN_SCALE = 0.05


def tx_value_anomaly_model(tx: DataFrame, flag_quantile: float = 0.999) -> DataFrame:
    """Per valid transaction: the anomaly score and whether it is flagged.

    Columns: hash, month, value, gas, gas_price, score, is_anomaly.
    """
    valid = valid_transactions(tx, *ALL_FIELDS).filter(F.col("to_address").isNotNull())
    valid = valid.filter(F.col("from_address").isNotNull())
    pairs = saved(valid.groupBy("from_address", "to_address").agg(F.count(F.lit(1)).alias("_pair")), "payment-pairs")
    n_pairs, n_rows = pairs.agg(F.count(F.lit(1)), F.coalesce(F.sum("_pair"), F.lit(0))).first()
    fan_in = pairs.groupBy("to_address").agg(F.count(F.lit(1)).alias("_fan")).withColumn("n", F.col("_fan"))
    payment = F.struct("from_address", "to_address").alias("payment")
    counts = with_key_value(pairs, fan_in, "to_address", "_fan", n_pairs).select(
        payment, F.struct("_pair", "_fan").alias("counts"), F.col("_pair").alias("n"))
    rows = (with_key_value(valid.select("hash", "month", "value", "gas", "gas_price", payment), counts,
                           "payment", "counts", n_rows)
            .select("hash", "month", "value", "gas", "gas_price",
                    F.log10(F.greatest(F.col("value").cast("double"), F.lit(0.0)) + 1).alias("lv"),
                    F.log10(F.greatest(F.col("gas").cast("double"), F.lit(0.0)) + 1).alias("lg"),
                    F.log10(F.greatest(F.col("gas_price").cast("double"), F.lit(0.0)) + 1).alias("lp"),
                    (-F.log10(F.col("counts._pair").cast("double"))).alias("lpair"),
                    (-F.log10(F.col("counts._fan").cast("double"))).alias("lfan")))
    # The quartiles, the cut-off and the result all read the measures.
    rows = saved(rows, "payment-measures")
    quartiles = rows.agg(F.struct(*[F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m)
                                    for m in MEASURES])).scalar()
    z2 = F.lit(0.0)
    for m in MEASURES:
        q = quartiles.getField(m)
        scale = F.greatest((q[2] - q[0]) / 1.349, F.lit(MIN_SCALE))
        z2 = z2 + F.pow((F.col(m) - q[1]) / scale, 2)
    scored = rows.select("hash", "month", "value", "gas", "gas_price", F.sqrt(z2).alias("score"))
    cut = scored.agg(F.percentile_approx("score", flag_quantile, 10000)).scalar()
    return scored.withColumn("is_anomaly", F.col("score") > cut)
