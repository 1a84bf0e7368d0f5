"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint has one bit per hash bit: set when more than half of the
document's word shingles have it set.  Documents whose fingerprints differ in
few bits are linked, and every connected group is a class of near copies.

Finding the links is a metric search, done with vantage-point trees at two
levels:

* Shards.  The 64 bits are cut into ``max_bits + AGREEING`` segments.  Two
  close fingerprints differ in at most ``max_bits`` segments, so they are at
  distance zero on ``AGREEING`` of them, and one tree is kept for each choice
  of that many segments.  Within a tree, fingerprints equal on its segments
  share a vantage point (their common bits, zeros elsewhere) and are cut into
  rings by their distance to it.  By the triangle inequality a partner lies at
  most ``max_bits`` further out, so a fingerprint lives in one shard and is
  also asked for in the next ring when that boundary is near enough.
* Inside a shard, a vantage-point tree splits the members at the median
  distance and skips each half that the triangle bounds rule out; the members
  left in a leaf are compared exactly.

Every pair within the distance is therefore compared at least once, at any
table size.  Equal fingerprints are merged before the search, and a shard
returns each member's class representative instead of its pairs, so a large
group of copies stays linear in output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import map_rows
from ledgerscope.operators.components import connected_components, with_key_value
from ledgerscope.operators.rounds import saved

HASH_SEED = 42
#: Segments on which the fingerprints of one shard agree.
AGREEING = 2
#: Members of a vantage-point leaf that are compared directly.
LEAF = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) word shingles of ``text``, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 4) -> DataFrame:
    """``id_col`` and ``fp``, the signed 64-bit fingerprint of every row."""
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(docs, [id_col, text_col], f"id {kind}, fp bigint",
                    lambda ids, texts: (ids, [fingerprint(text, shingle_words) for text in texts])
                    ).withColumnRenamed("id", id_col)


def _trees(max_bits: int) -> list[int]:
    """The bits (as signed masks) on which the shards of each tree agree."""
    count = max_bits + AGREEING
    edges = [64 * i // count for i in range(count + 1)]
    segments = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(segments, AGREEING)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _shards(classes: DataFrame, max_bits: int) -> DataFrame:
    """Columns ``shard``, ``home``, ``fp``, ``first``: each fingerprint where it lives and where it asks."""
    width = max_bits + 1
    placed = classes.select("fp", "first", F.explode(F.array(*(
        F.struct(F.lit(tree).alias("tree"), F.col("fp").bitwiseAND(F.lit(mask)).alias("vantage"))
        for tree, mask in enumerate(_trees(max_bits))))).alias("at"))
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("at.vantage")))
    ring = F.floor(distance / width).cast("int")
    visits = F.when(distance % width > 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return placed.select("fp", "first", "at", ring.alias("ring"), F.explode(visits).alias("step")).select(
        F.xxhash64("at.tree", "at.vantage", F.col("ring") + F.col("step")).alias("shard"),
        (F.col("step") == 0).alias("home"), "fp", "first")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _close_pairs(points: np.ndarray, askers: np.ndarray, fps: np.ndarray,
                 max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (asker, point) within ``max_bits``, found by a vantage-point tree over ``points``."""
    if not len(points) or not len(askers):
        return
    if len(points) > LEAF:
        vantage = fps[points[len(points) // 2]]
        to_points = _distance(fps[points], vantage)
        radius = int(np.median(to_points))
        inner = to_points <= radius
        if not inner.all():
            to_askers = _distance(fps[askers], vantage).astype(int)
            yield from _close_pairs(points[inner], askers[to_askers <= radius + max_bits], fps, max_bits)
            yield from _close_pairs(points[~inner], askers[to_askers > radius - max_bits], fps, max_bits)
            return
    step = max(1, 1_000_000 // len(points))
    for start in range(0, len(askers), step):
        block = askers[start:start + step]
        asker, point = np.nonzero(_distance(fps[block][:, None], fps[points][None, :]) <= max_bits)
        yield block[asker], points[point]


def _representatives(fps: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """For each member of a shard, the index of the representative of its class."""
    parent = np.arange(len(fps))
    for a, b in _close_pairs(np.nonzero(home)[0], parent.copy(), fps, max_bits):
        while True:
            root_a, root_b = parent[a], parent[b]
            apart = root_a != root_b
            if not apart.any():
                break
            a, b, root_a, root_b = a[apart], b[apart], root_a[apart], root_b[apart]
            parent[np.maximum(root_a, root_b)] = np.minimum(root_a, root_b)
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent


def _link_shards(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shards arrive sorted; the last one of a batch waits for its rest."""
        waiting: list[pa.RecordBatch] = []

        def linked(table: pa.Table) -> pa.RecordBatch:
            shard, first = table["shard"].to_numpy(), table["first"].to_numpy()
            fps = table["fp"].to_numpy().view(np.uint64)  # NumPy counts a negative number's bits by its magnitude
            home = table["home"].to_numpy()
            starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
            ends = np.r_[starts[1:], len(shard)]
            a, b = [], []
            for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
                part = slice(start, end)
                parent = _representatives(fps[part], home[part], max_bits)
                member = np.flatnonzero(parent != np.arange(end - start))
                a.append(first[part][member])
                b.append(first[part][parent[member]])
            none = np.empty(0, np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([none, *side]), pa.int64()) for side in (a, b)], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = batch["shard"][batch.num_rows - 1]
            if waiting and waiting[0]["shard"][0] == last:
                waiting.append(batch)
                continue
            begins = int(np.searchsorted(batch["shard"].to_numpy(), last.as_py()))
            waiting.append(batch.slice(0, begins))
            yield linked(pa.Table.from_batches(waiting))
            waiting = [batch.slice(begins)]
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id among all documents reachable over
    links of at most ``max_bits`` differing bits, the document's own id when
    it has no link.  Null, empty and wordless texts have fingerprint zero and
    are linked like any other.  Repeated rows stay repeated; rows without an
    id keep their fingerprint and belong to no class (null).  Ids are integers.
    """
    rows = saved(fingerprints(docs.withColumn(id_col, F.col(id_col).cast("bigint")), id_col, text_col,
                              shingle_words).select(F.col(id_col).alias("id"), "fp"), "fingerprints")
    known = rows.filter(F.col("id").isNotNull())
    classes = saved(known.groupBy("fp").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")),
                    "fingerprint-classes")
    links = _shards(classes, max_bits).repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _link_shards(max_bits), "a bigint, b bigint")
    components = connected_components(links)
    labelled = classes.join(components, classes["first"] == components["node"], "left").select(
        "fp", "n", F.coalesce("component", "first").alias("component_id"))
    found = with_key_value(known, labelled, "fp", "component_id", known.count())
    return found.unionByName(rows.filter(F.col("id").isNull()), allowMissingColumns=True).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
