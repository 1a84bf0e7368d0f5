"""Hard negatives for contrastive training, by exact scores of anchors against all vectors.

Vectors are dealt into tiles of bounded size, and every tile of anchors meets
every tile of candidates in one task, which multiplies the two as integer
matrices.  A tile keeps a heap of the best candidates for each anchor; heaps
of different tiles merge by keeping the best of both.  The first pass finds
the positives.  Their scores bound the windows from which the second pass
takes the negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.strassen import multiply
from ledgerscope.llm.vectors import integer_vectors, matrix
from ledgerscope.operators.dedup import first_per_key
from ledgerscope.operators.ranking import top_k_per_group
from ledgerscope.operators.rounds import saved

#: Rows in a tile of anchors and in a tile of candidates.
ANCHOR_TILE, CANDIDATE_TILE = 1024, 8192


def _scores(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
    """The tile's scores, with labels and ids as arrays."""
    a, b = matrix(anchors["x"].combine_chunks()), matrix(rows["x"].combine_chunks())
    width = min(a.shape[1], b.shape[1])
    product = multiply(a[:, :width], b[:, :width].T)
    return product, *(t[c].to_numpy() for c in ("label", "id") for t in (anchors, rows))


def _heap(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, equal ones by smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= limit)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*parts) if parts else ([np.empty(0, dtype=np.int64)] for _ in names)
    return pa.table({name: np.concatenate(list(column)) for name, column in zip(names, columns)})


def _positive_heaps(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    scores, labels, row_labels, ids, row_ids = _scores(anchors, rows)
    parts = []
    for i, anchor in enumerate(ids):
        same = np.flatnonzero((row_labels == labels[i]) & (row_ids != anchor))
        best = same[_heap(scores[i, same], row_ids[same], k)]
        parts.append((np.full(len(best), anchor), row_ids[best], scores[i, best]))
    return _table(parts, ["anchor_id", "positive_id", "positive_score"])


def _window_heaps(anchors: pa.Table, rows: pa.Table, k: int, low: int) -> pa.Table:
    scores, labels, row_labels, ids, row_ids = _scores(anchors, rows)
    parts = []
    for i, (anchor, bounds) in enumerate(zip(ids, anchors["bounds"].to_pylist())):
        open_rows = np.flatnonzero((row_labels != labels[i]) & (scores[i] <= max(bounds))
                                   & (100 * scores[i] >= low * min(bounds)))
        order = open_rows[np.lexsort((row_ids[open_rows], -scores[i, open_rows]))]
        falling = scores[i, order]
        for bound in sorted(set(bounds)):
            start = np.searchsorted(-falling, -bound)
            best = order[start:start + k]
            best = best[100 * scores[i, best] >= low * bound]
            parts.append((np.full(len(best), anchor), np.full(len(best), bound), row_ids[best], scores[i, best]))
    return _table(parts, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _over_tiles(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, schema: str, function) -> DataFrame:
    """Apply ``function`` to every pair of an anchor tile and a candidate tile."""
    tall, wide = -(-max(n_anchors, 1) // ANCHOR_TILE), -(-max(n_rows, 1) // CANDIDATE_TILE)
    names = [field.split()[0] for field in schema.split(", ")]

    def dealt(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        # New column identities, since both sides stem from one table.
        tile = F.pmod(F.xxhash64("id"), F.lit(own_tiles)).cast("int")
        return df.select(*(F.col(name).alias(name) for name in df.columns), tile.alias(own)).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))))

    left = dealt(anchors, "_tall", tall, "_wide", wide).groupBy("_tall", "_wide")
    right = dealt(rows, "_wide", wide, "_tall", tall).groupBy("_tall", "_wide")

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        return function(a, b) if a.num_rows and b.num_rows else _table([], names)

    return left.cogroup(right).applyInArrow(run, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, scale: int = 256,
                        low_percent: int = 80) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    Scores are inner products of the vectors as integers (``floor(scale *
    component)``).  An anchor's positives are the ``positives`` best other
    rows of its label; for each of them the ``negatives`` best rows of other
    labels follow that score at least ``low_percent`` percent of the positive
    and no more than it.  Equal scores go by smaller id.  Columns:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; positives without a negative
    in their window have no row.

    Rows with a null id, label or vector, or with null or non-finite
    components, take no part.  Of rows sharing an id, the one with the
    smallest label and vector counts.  Shorter vectors end in zeros.
    ``is_anchor`` is a condition on the columns of ``vectors``.
    """
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                            integer_vectors(F.col(vector_col), scale).alias("x"), is_anchor.alias("anchor")
                            ).dropna(subset=["id", "label", "x"])
    rows = saved(first_per_key(usable, ["id"], ["label", "x"]), "integer-vectors")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("anchor"), 1))).first()
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    found = _over_tiles(anchors, rows, n_anchors, n_rows, "anchor_id bigint, positive_id bigint, positive_score bigint",
                        lambda a, b: _positive_heaps(a, b, positives))
    best = saved(top_k_per_group(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
                 .drop("rank"), "positives")
    bounds = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("bounds"))
    windows = _over_tiles(anchors.join(bounds, "id"), rows, n_anchors, n_rows,
                          "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
                          lambda a, b: _window_heaps(a, b, negatives, low_percent))
    ranked = top_k_per_group(windows, ["anchor_id", "positive_score"],
                             [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return best.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
