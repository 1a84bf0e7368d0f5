"""Running a function over text columns batch by batch, as one map over Arrow data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Texts handed over at once; small, so that a few very long texts fit a worker's memory.
CHUNK_ROWS = 512


def map_rows(df: DataFrame, columns: list[str], schema: str,
             function: Callable[..., Iterable], with_row: bool = False, chunk_rows: int = CHUNK_ROWS,
             chunk_bytes: int | None = None) -> DataFrame:
    """Apply ``function`` to lists of the named columns and return a table of ``schema``.

    ``function`` gets one list per column, in order, and returns one sequence
    (or Arrow array) per column of ``schema``.  Only the named columns are
    sent to Python; the rows keep their partitioning.  ``with_row`` adds the
    input row as the struct column ``row``, so that a filter on the result
    needs no join back to the texts.  At most ``chunk_rows`` rows are handed
    over at once, and with ``chunk_bytes`` fewer where the named columns take
    more bytes, down to single rows.
    """
    fields = _parse_datatype_string(schema)
    chosen = df.select(*columns)
    if with_row:
        chosen = df.select(*columns, F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"))
        fields = StructType([*fields, chosen.schema["row"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(fields)
        def chunks(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            if chunk_bytes and rows.num_rows > 1 and sum(c.nbytes for c in rows.columns[:len(columns)]) > chunk_bytes:
                half = rows.num_rows // 2
                yield from chunks(rows.slice(0, half))
                yield from chunks(rows.slice(half))
            else:
                yield rows

        for batch in batches:
            for part in (c for start in range(0, batch.num_rows, chunk_rows) for c in chunks(batch.slice(start, chunk_rows))):
                out = function(*(column.to_pylist() for column in part.columns[:len(columns)]))
                arrays = [pa.array(values, type=kind.type) for values, kind in zip(out, arrow)]
                yield pa.RecordBatch.from_arrays(arrays + part.columns[len(columns):], schema=arrow)

    return chosen.mapInArrow(run, fields)
