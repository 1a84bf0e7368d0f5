"""Ledger tables read as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscope.schemas import TABLES
from ledgerscope.sources.json_report import filesystem_of
from ledgerscope.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` as they arrive.

    ``<root>/<name>.parquet`` may be a folder that files are added to, or a
    single file (then the folder holding it is watched for that name).
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = filesystem_of(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
