"""Exact medians of groups of any size, without sorting a group.

Each round looks up two approximate quantiles on either side of the wanted
place, counts the values below, on, between and above them, and goes on with
the part that holds the place.  That is a thirtieth of the values or a single
value, so a few rounds leave few enough to count value by value.  Approximate quantiles
only steer the search: counts decide, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.rounds import RoundStore

#: Values of a group that are counted one by one in the end.
FEW_VALUES = 1_000_000
#: Distance between the approximate quantiles, as a share, and their accuracy.
MARGIN, ACCURACY = 0.01, 1000


def exact_medians(rows: DataFrame, groups: Sequence[str], value: str, few: int = FEW_VALUES) -> DataFrame:
    """Columns ``groups`` and ``value``: of n values, the one at place (n + 1) / 2, rounded down.

    Null values don't count, and groups without others are left out.  The
    number of groups should be small, as for months.  ``rows`` is read twice a
    round, so pass a table.
    """
    store = RoundStore(rows.sparkSession, "median-round")
    # Rounding to a double keeps the order, so it can split the values; only the last step compares them exactly.
    near = rows.filter(F.col(value).isNotNull()).select(*groups, value, F.col(value).cast("double").alias("_d"))
    same = [F.col(f"_g.{g}").eqNullSafe(F.col(g)) for g in groups]

    def inside(state: DataFrame) -> DataFrame:
        """The values of every group between its bounds, with the group's state."""
        named = F.broadcast(state.select(F.struct(*groups).alias("_g"), "low", "high", "place", "n"))
        on = (F.col("_d") >= F.col("low")) & (F.col("_d") <= F.col("high"))
        for match in same:
            on = on & match
        return near.join(named, on).drop("_g")

    state = store.save(near.groupBy(*groups).agg(
        F.min("_d").alias("low"), F.max("_d").alias("high"), F.count(F.lit(1)).alias("n")).withColumn(
        "place", F.expr("(n + 1) div 2")))
    wide = (F.col("n") > few) & (F.col("low") < F.col("high"))
    while state.filter(wide).limit(1).count():
        open_rows = inside(state.filter(wide))
        steps = F.array(*(F.lit(i * MARGIN) for i in range(round(1 / MARGIN) + 1)))
        at = F.col("place") / F.col("n") / MARGIN
        bounds = open_rows.groupBy(*groups, "place", "n").agg(F.percentile_approx("_d", steps, ACCURACY).alias("q")).select(
            F.struct(*groups).alias("_b"), F.get("q", F.greatest(F.floor(at) - 1, F.lit(0)).cast("int")).alias("left"),
            F.get("q", F.least(F.ceil(at) + 1, F.size("q") - 1).cast("int")).alias("right"))
        on = F.lit(True)
        for g in groups:
            on = on & F.col(f"_b.{g}").eqNullSafe(F.col(g))
        part = F.when(F.col("_d") < F.col("left"), 0).when(F.col("_d") == F.col("left"), 1).when(
            F.col("_d") < F.col("right"), 2).when(F.col("_d") == F.col("right"), 3).otherwise(4)
        counted = open_rows.join(F.broadcast(bounds), on).groupBy(*groups, "place", part.alias("part")).agg(
            F.min("_d").alias("low"), F.max("_d").alias("high"), F.count(F.lit(1)).alias("n"))
        before = F.coalesce(F.sum("n").over(Window.partitionBy(*groups).orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))
        narrowed = counted.withColumn("place", F.col("place") - before).filter("place > 0 and place <= n")
        state = store.save(state.filter(~wide).unionByName(narrowed.select(state.columns)))

    counts = inside(state).groupBy(*groups, "place", value).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    return counts.withColumn("upto", upto).filter(F.col("upto") >= F.col("place")).groupBy(*groups).agg(F.min(value).alias(value))
