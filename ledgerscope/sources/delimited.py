"""Comma-separated ledger exports without quoting, read as text and split.

The export tool writes fields joined by commas with no quoting, so a field
holding a comma changes the field count; such lines, blank lines and lines
with a missing or extra field are dropped by the arity check, and a header
line fails the integer checks later.  Reading with ``spark.read.text`` and
``split`` keeps that rule exact (a CSV reader would honour quotes, and its
malformed-row handling depends on which columns a query prunes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgerscope.schemas import TRANSACTION_FIELDS


def split_lines(lines: DataFrame, fields: Sequence[str], column: str = "value") -> DataFrame:
    """Lines with exactly ``len(fields)`` comma-separated fields, as named string columns.

    Empty fields become null, as the export writes nulls as empty text.
    """
    parts = F.split(F.col(column), ",", -1)
    kept = lines.withColumn("_f", parts).filter(F.size("_f") == len(fields))
    return kept.select(*[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(name) for i, name in enumerate(fields)])


def read_delimited(spark: SparkSession, path: str, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Read comma-separated text files at ``path`` into string columns named ``fields``."""
    return split_lines(spark.read.text(path), fields)


def read_delimited_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read comma-separated text files that start with a header line into the columns of ``schema``.

    List elements are parted by spaces.  A field that is no value of its
    column's type becomes null.
    """
    lines = spark.read.text(path).filter(F.col("value") != ",".join(schema.names))
    return split_lines(lines, schema.names).select(*[
        (F.split(field.name, " ") if isinstance(field.dataType, ArrayType)
         else F.col(field.name).try_cast(field.dataType)).alias(field.name) for field in schema])


def to_lines(df: DataFrame, fields: Sequence[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Rows as export lines: fields joined by commas, nulls as empty text, list elements joined by spaces."""
    texts = [F.concat_ws(" ", f) if isinstance(df.schema[f].dataType, ArrayType) else F.col(f).cast("string")
             for f in fields]
    return df.select(F.concat_ws(",", *[F.coalesce(text, F.lit("")) for text in texts]).alias("value"))


def write_delimited(df: DataFrame, path: str, fields: Sequence[str] = TRANSACTION_FIELDS) -> None:
    """Write rows as comma-separated text (no header, no quoting), replacing the folder."""
    to_lines(df, fields).write.mode("overwrite").text(path)


def export_line_fields(lines: DataFrame) -> DataFrame:
    """Raw export lines with exactly fifteen fields, split into the named transaction fields.

    Keeps ``file_name`` and ``line_no`` so every row points back to its line;
    no field is validated (a header line passes, as it has fifteen fields).
    """
    parts = F.split(F.col("line"), ",", -1)
    kept = lines.withColumn("_f", parts).filter(F.size("_f") == len(TRANSACTION_FIELDS))
    return kept.select("file_name", "line_no", *[F.nullif(F.get(F.col("_f"), i), F.lit("")).alias(name)
                                                 for i, name in enumerate(TRANSACTION_FIELDS)])


#: DuckDB statement of ``export_line_fields`` over the tx_export_lines table.
EXPORT_LINE_FIELDS_SQL = "SELECT file_name, line_no, " + ", ".join(
    f"nullif(string_split(line, ',')[{i + 1}], '') AS {name}" for i, name in enumerate(TRANSACTION_FIELDS)
) + " FROM tx_export_lines WHERE len(string_split(line, ',')) = 15"
