"""Round state of iterative jobs, kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.session import scratch_root


class RoundStore:
    """Folders in the shared scratch space that iteration rounds alternate between.

    Writing a round's result as Parquet and reading it back cuts the plan and
    the lineage with a single job: an executor lost later costs a re-read, not
    a replay of earlier rounds.  A round may still read the round before it;
    the folder of the round before that is free to be replaced.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = scratch_root(spark, purpose)
        self.turn = 0

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/round-{self.turn % 2}"
        self.turn += 1
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh folder of the shared scratch space and read back."""
    return RoundStore(df.sparkSession, purpose).save(df)
