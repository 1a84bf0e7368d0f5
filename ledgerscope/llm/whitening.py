"""Whitening of embeddings: principal components scaled to unit variance.

Equal vectors are grouped first, and each distinct vector is centred,
multiplied and projected once, weighted by the number of its copies.  Vectors
are integers, so sums and distances from the mean are exact; only centred
values, which are small, become floating-point numbers.  The covariance comes
from one weighted matrix product per partition, and all that reaches the
driver is of the size of the covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.vectors import integer_vectors, matrix
from ledgerscope.operators.components import with_key_value
from ledgerscope.operators.rounds import saved

#: Vectors multiplied at once.
BLOCK_ROWS = 4096


def _weighted_covariance(rows: DataFrame, column: str, centre: Callable[[pa.Array], np.ndarray], width: int, n: int) -> np.ndarray:
    """Sum of the outer products of the centred rows, each times its ``weight``, divided by ``n``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                y = centre(part.column(0))
                total += (y * part.column(1).to_numpy(zero_copy_only=False)[:, None]).T @ y
        yield pa.RecordBatch.from_pydict({"i": np.repeat(np.arange(width), width), "j": np.tile(np.arange(width), width),
                                          "v": total.ravel()})

    parts = rows.select(column, "weight").mapInArrow(products, "i bigint, j bigint, v double")
    out = np.zeros((width, width))
    for i, j, v in parts.groupBy("i", "j").agg(F.sum("v")).collect():
        out[i, j] = v / n
    return out


def whiten(vectors: DataFrame, components: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding",
           scale: int = 64, offset: int = 1_000_000, count_copies: bool = True) -> DataFrame:
    """Whitened coordinates of every row with a usable vector.

    Components become integers, ``floor(scale * component) + offset``.  The
    covariance is fitted over all usable vectors, or over the distinct ones
    without ``count_copies``.  Columns: ``id_col``, ``n`` (vectors in the
    fit), ``deviation`` (squared distance from the mean times ``n`` squared,
    exact, as decimal), ``whitened`` (one value per principal component, by
    falling variance, ``components`` at most), ``explained`` (each one's share
    of the total variance) and ``identity_error`` (largest difference between
    the covariance of the whitened vectors and the identity matrix).

    Rows with a null vector or with null or non-finite components have no
    result; shorter vectors end in zeros.  Components in which the vectors do
    not vary are left out, so a table of equal vectors gives empty arrays.
    Repeated ids and rows stay repeated.
    """
    usable = vectors.select(F.col(id_col).alias("id"), integer_vectors(F.col(vector_col), scale).alias("x")).dropna(subset=["x"])
    width = usable.agg(F.max(F.size("x"))).first()[0] or 0
    missing = F.array_repeat(F.lit(0).cast("bigint"), F.lit(width) - F.size("x"))
    usable = usable.select("id", F.transform(F.concat("x", missing), lambda c: c + offset).alias("x"))
    distinct = saved(usable.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn(
        "weight", F.col("copies") if count_copies else F.lit(1).cast("bigint")), "distinct-vectors")
    rows, n = distinct.agg(F.sum("copies"), F.sum("weight")).first()
    sums = [0] * width
    for at, total in distinct.select("weight", F.posexplode("x").alias("at", "c")).groupBy("at").agg(
            F.sum(F.col("c").cast("decimal(19,0)") * F.col("weight"))).collect():
        sums[at] = int(total)
    n = n or 1
    # The mean in two parts, a whole number and a rest below 1, keeps centred values exact to the last digit.
    whole, rest = np.array([s // n for s in sums], dtype=np.int64), np.array([s % n for s in sums], dtype=np.int64)

    def centred(x: pa.ListArray) -> np.ndarray:
        return (matrix(x) - whole) - rest / n

    variances, axes = np.linalg.eigh(_weighted_covariance(distinct, "x", centred, width, n))
    falling = np.argsort(-variances, kind="stable")
    varied = falling[variances[falling] > width * np.finfo(float).eps * variances.max(initial=0)][:components]
    projection, explained = axes[:, varied] / np.sqrt(variances[varied]), variances[varied] / variances.sum()
    rests = sum(int(r) ** 2 for r in rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"]
            y = matrix(x) - whole
            # Sum of (n * y - rest)^2, multiplied out so that only its parts must fit 64 bits.
            deviation = [Decimal(n * n * int(a) - 2 * n * int(b) + rests) for a, b in zip((y * y).sum(axis=1), y @ rest)]
            whitened = centred(x) @ projection
            ends = np.arange(len(y) + 1, dtype=np.int32) * len(varied)
            yield pa.RecordBatch.from_arrays(
                [x, batch["n"], batch["weight"], pa.array(deviation, pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(ends, whitened.ravel())], names=["x", "n", "weight", "deviation", "whitened"])

    projected = saved(distinct.withColumnRenamed("copies", "n").select("x", "n", "weight").mapInArrow(
        project, "x array<bigint>, n bigint, weight bigint, deviation decimal(38,0), whitened array<double>"), "whitened-vectors")
    spread = _weighted_covariance(projected, "whitened", matrix, len(varied), n)
    error = float(np.abs(spread - np.eye(len(varied))).max(initial=0))
    values = projected.select("x", "n", F.struct("deviation", "whitened").alias("found"))
    return with_key_value(usable, values, "x", "found", rows or 0).select(
        F.col("id").alias(id_col), F.lit(n).cast("bigint").alias("n"), "found.deviation", "found.whitened",
        F.lit(explained.tolist()).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"))
