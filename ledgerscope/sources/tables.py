"""Reading the ledger tables.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of part files).  Reading with the explicit schema keeps column pruning
and filter pushdown intact: a report that needs two columns reads two.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.schemas import TABLES
from ledgerscope.sources.delimited import read_delimited_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


@dataclass
class Ledger:
    """The ledger tables under one root folder, read lazily on first use.

    With ``delimited`` they are comma-separated text, ``<root>/<name>.csv``.
    """

    spark: SparkSession
    root: str
    delimited: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.delimited:
                path = f"{self.root.rstrip('/')}/{name}.csv"
                self._cache[name] = read_delimited_table(self.spark, path, TABLES[name])
            else:
                self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @property
    def blocks(self) -> DataFrame:
        return self.table("blocks")

    @property
    def contracts(self) -> DataFrame:
        return self.table("contracts")

    @property
    def scams(self) -> DataFrame:
        return self.table("scams")

    @property
    def tx_export_lines(self) -> DataFrame:
        return self.table("tx_export_lines")
