"""Forecasting the next month's mean gas price from the monthly series.

The monthly means come from the gas price report (one row per month).  Each
month is forecast only from the months before it (walk-forward, so every
forecast is out of sample): an autoregression of order one on the log mean,
``log p[t] = a + b * log p[t-1]``, is fitted by least squares to all earlier
consecutive pairs.  Running sums over the month-ordered series give the fit
for every month in one window pass.  With fewer than three earlier pairs the
forecast is the previous month's mean.  The month after the last one gets a
forecast too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.plans.activity import monthly_avg_gas_price

#: Earlier (previous, current) month pairs needed before the regression is used.
MIN_PAIRS = 3


def gas_price_forecast(tx: DataFrame) -> DataFrame:
    """Per month: the mean gas price (null for the month after the last) and its forecast.

    Columns: month, avg_gas_price, forecast, method ('ar1' or 'previous').
    The first month has no earlier data and no row.
    """
    series = monthly_avg_gas_price(tx)
    future = series.agg(F.add_months(F.max("month"), 1).alias("month")).withColumn(
        "avg_gas_price", F.lit(None).cast("double"))
    months = series.unionByName(future).filter(F.col("month").isNotNull())
    order = Window.orderBy("month")
    y = months.withColumn("y", F.log("avg_gas_price")).withColumn("x", F.lag("y").over(order))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    pair = F.col("x").isNotNull() & F.col("y").isNotNull()
    sums = y.select(
        "month", "avg_gas_price", "x",
        F.sum(F.when(pair, 1).otherwise(0)).over(earlier).alias("n"),
        F.sum(F.when(pair, F.col("x"))).over(earlier).alias("sx"),
        F.sum(F.when(pair, F.col("y"))).over(earlier).alias("sy"),
        F.sum(F.when(pair, F.col("x") * F.col("x"))).over(earlier).alias("sxx"),
        F.sum(F.when(pair, F.col("x") * F.col("y"))).over(earlier).alias("sxy"))
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    use_fit = (F.col("n") >= MIN_PAIRS) & (spread > 1e-12)
    return sums.filter(F.col("x").isNotNull()).select(
        "month", "avg_gas_price",
        F.exp(F.when(use_fit, intercept + slope * F.col("x")).otherwise(F.col("x"))).alias("forecast"),
        F.when(use_fit, F.lit("ar1")).otherwise(F.lit("previous")).alias("method"))
