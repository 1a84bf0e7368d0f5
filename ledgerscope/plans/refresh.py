"""Published monthly figures, brought up to date where late lines change them.

The figures are a table with one folder per month.  A refresh finds the months
that the new lines touch, reads only those from the merged transactions and
replaces only their folders.  It derives everything from the tables before and
after the merge, so running it again, also after a stop, gives the same figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.plans.ingest import MERGE_EXPORT_LINES_SQL, TYPED_TRANSACTIONS_SQL, parse_export_lines

FIGURES = ("tx_count bigint, total_value decimal(38,0), avg_value double, avg_gas_price double, added bigint, "
           "month date")


def monthly_figures(rows: DataFrame) -> DataFrame:
    """Per month of typed transactions: their number, total value, mean value and mean gas price."""
    count = F.count(F.lit(1))
    return rows.groupBy("month").agg(
        count.alias("tx_count"), F.sum("value").alias("total_value"),
        (F.sum("value").cast("double") / count).alias("avg_value"),
        (F.sum("gas_price").cast("double") / count).alias("avg_gas_price"))


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FIGURES).parquet(path).select(
        "month", "tx_count", "total_value", "avg_value", "avg_gas_price", "added")


def _write(figures: DataFrame, path: str) -> None:
    figures.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month").parquet(path)


def publish_figures(typed: DataFrame, path: str) -> None:
    """Write the figures of all months of ``typed``."""
    _write(monthly_figures(typed).withColumn("added", F.lit(0).cast("bigint")), path)


def touched_months(typed: DataFrame, lines: DataFrame) -> list:
    """Months in which merging ``lines`` into ``typed`` can add, change or remove a row.

    These are the months of the lines, of the rows they replace, and of rows
    that share their hash with another row, of which the merge keeps one.
    """
    rows = typed.select("hash", "month", F.lit(False).alias("late")).unionByName(
        parse_export_lines(lines).select("hash", "month", F.lit(True).alias("late")))
    months = rows.groupBy("hash").agg(F.collect_set("month").alias("months"), F.count(F.lit(1)).alias("n"),
                                      F.max("late").alias("late"))
    changed = months.filter(F.col("late") | (F.col("n") > 1) | F.col("hash").isNull())
    return [row.month for row in changed.select(F.explode("months").alias("month")).distinct().collect()]


def refresh_figures(path: str, typed: DataFrame, merged: DataFrame, lines: DataFrame) -> DataFrame:
    """Bring the figures at ``path`` from the rows of ``typed`` to those of ``merged``, and return them.

    ``added`` says by how many rows a month grew.  A month that lost all its
    rows stays, with none.
    """
    touched = F.col("month").isin(touched_months(typed, lines))
    before = typed.filter(touched).groupBy("month").agg(F.count(F.lit(1)).alias("before"))
    after = monthly_figures(merged.filter(touched)).join(before, "month", "full")
    _write(after.fillna(0, ["tx_count", "total_value", "before"]).withColumn(
        "added", F.col("tx_count") - F.col("before")).drop("before"), path)
    return read_figures(typed.sparkSession, path)


#: DuckDB statement of the refreshed figures.
MONTHLY_REPORTS_REFRESH_SQL = f"""
WITH b AS (SELECT month, count(*) AS n FROM ({TYPED_TRANSACTIONS_SQL}) GROUP BY month),
     a AS (SELECT month, count(*) AS c, sum(value) AS v, sum(gas_price) AS g FROM ({MERGE_EXPORT_LINES_SQL}) GROUP BY month)
SELECT coalesce(a.month, b.month) AS month, coalesce(c, 0) AS tx_count, coalesce(v, 0) AS total_value,
       CAST(v AS DOUBLE) / c AS avg_value, CAST(g AS DOUBLE) / c AS avg_gas_price, coalesce(c, 0) - coalesce(n, 0) AS added
FROM a FULL JOIN b ON a.month = b.month
"""
