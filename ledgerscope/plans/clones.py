"""Families of contracts with nearly equal bytecode.

Equal bytecodes are grouped by their checksum first.  Each distinct one gets a
MinHash signature of its parts (substrings of a fixed length), and bytecodes
that agree on a whole band of the signature become neighbours in that band's
bucket.  Only neighbours are compared, by the exact share of common parts, so
a large family costs as many comparisons as it has members, not as many as it
has pairs.  The first look takes the neighbours of a few bands.  Two more, at
all bands and then at more neighbours, compare only bytecodes that are still in
different families, as comparing whole texts is what costs most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.components import connected_components, with_key_value
from ledgerscope.operators.dedup import first_per_key
from ledgerscope.operators.rounds import saved

#: Bands of a signature and hashes in a band: two bytecodes 90% alike miss each other once in 8,000 times.
BANDS, BAND_HASHES = 16, 8
#: Bands of the first look, which joins most of a family.
FIRST_BANDS = 3
#: Buckets are dealt into groups of about so many members before neighbours are looked for.
BUCKET_ROWS = 20_000

_RANDOM = np.random.default_rng(2018)
_FACTORS, _OFFSETS = (_RANDOM.integers(1, 2**63, BANDS * BAND_HASHES, dtype=np.uint64) for _ in range(2))


def part_hashes(text: str, length: int) -> np.ndarray:
    """Hashes of the distinct substrings of ``length`` characters; a shorter text is its only part."""
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    count = max(len(chars) - length + 1, 1)
    out = np.full(count, min(len(chars), length), dtype=np.uint64)
    for i in range(min(length, len(chars))):
        out = (out ^ chars[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return _distinct(np.sort(out))


def _distinct(ordered: np.ndarray) -> np.ndarray:
    return ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))]


def _band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band, from the smallest value of each of its hash functions."""
    least = np.array([(hashes * (f | np.uint64(1)) + o).min() for f, o in zip(_FACTORS, _OFFSETS)])
    out = np.zeros(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, BAND_HASHES).T:
        out = (out ^ column) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out.view(np.int64)


def _with_bands(codes: DataFrame, length: int) -> DataFrame:
    """(``code``, ``band``, ``key``) for every bytecode of the table (``code``, ``bytecode``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_band_keys(part_hashes(text.as_py(), length)).tolist() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], names=["code", "keys"])

    signed = codes.select("code", "bytecode").mapInArrow(run, "code string, keys array<bigint>")
    return signed.select("code", F.posexplode("keys").alias("band", "key"))


def _neighbours(entries: DataFrame, reach: int) -> DataFrame:
    """Pairs (``a``, ``b``) of bytecodes at most ``reach`` places apart in a group of a bucket.

    The first members of a bucket's groups are neighbours as well.
    """
    def pairs(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.xxhash64("band", "code"), "code")
        after = F.array(*(F.lead("code", i).over(order) for i in range(1, reach + 1)))
        return rows.select("code", after.alias("after")).select(
            F.col("code").alias("a"), F.explode("after").alias("b")).filter("b is not null")

    heads = entries.groupBy("bucket", "band", "part").agg(F.min("code").alias("code"))
    near = pairs(entries, "bucket", "part").union(pairs(heads, "bucket"))
    return near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _alike(pairs: DataFrame, codes: DataFrame, length: int, min_share: float) -> DataFrame:
    """The pairs whose common parts are at least ``min_share`` of the distinct parts of both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pairs arrive ordered by one of their texts, and large families have many pairs of few texts.
        parts = lru_cache(maxsize=256)(part_hashes)
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = parts(left.as_py(), length), parts(right.as_py(), length)
                # A stable sort merges two ordered runs in one pass.
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= min_share * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    texts = pairs.join(codes.select(F.col("code").alias("a"), F.col("bytecode").alias("left")), "a").join(
        codes.select(F.col("code").alias("b"), F.col("bytecode").alias("right")), "b")
    return texts.select("a", "b", "left", "right").mapInArrow(run, "a string, b string")


def bytecode_near_clones(contracts: DataFrame, part_length: int = 16, min_share: float = 0.9, reach: int = 12) -> DataFrame:
    """Addresses of contracts linked by chains of nearly equal bytecodes.

    Columns: ``address``, ``family`` (its smallest address) and
    ``family_size``.  Contracts without a relative are left out, and rows
    sharing an address count once.  Contracts are never put together without a
    chain of exact comparisons; one can be missed if no comparison was made.
    """
    deployed = contracts.filter(F.col("address").isNotNull() & F.col("bytecode").isNotNull())
    listed = saved(deployed.groupBy("address").agg(F.min(F.sha2("bytecode", 256)).alias("digest")), "bytecode-digests")
    groups = saved(listed.groupBy("digest").agg(F.min("address").alias("code"), F.count(F.lit(1)).alias("n")), "bytecodes")
    chosen = groups.select(F.col("code").alias("address"), "digest")
    texts = deployed.select("address", "bytecode", F.sha2("bytecode", 256).alias("digest")).join(chosen, ["address", "digest"])
    codes = saved(first_per_key(texts, ["address"], ["digest"]).select(F.col("address").alias("code"), "bytecode"), "distinct-bytecodes")

    entries = saved(_with_bands(codes, part_length).withColumn("bucket", F.struct("band", "key")), "signature-bands")
    sizes = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn(
        "parts", F.floor(F.col("n") / BUCKET_ROWS) + 1)
    crowded = saved(with_key_value(entries, sizes, "bucket", "parts", entries.count()).withColumn(
        "part", F.pmod(F.xxhash64("code"), "parts")), "signature-buckets")
    links = saved(_alike(_neighbours(crowded.filter(F.col("band") < FIRST_BANDS), 1), codes, part_length, min_share), "clone-links")
    for places in (1, reach):
        joined = saved(connected_components(links), "clone-families")
        family = codes.select("code").join(joined.withColumnRenamed("node", "code"), "code", "left").select(
            "code", F.coalesce("component", "code").alias("family"))
        apart = _neighbours(crowded, places).join(family.select(F.col("code").alias("a"), F.col("family").alias("x")), "a").join(
            family.select(F.col("code").alias("b"), F.col("family").alias("y")), "b").filter("x != y").select("a", "b")
        links = links.union(saved(_alike(apart, codes, part_length, min_share), "clone-links"))
    families = connected_components(links)

    placed = saved(groups.join(families.withColumnRenamed("node", "code"), "code", "left").withColumn(
        "family", F.coalesce("component", "code")), "placed-bytecodes")
    members = placed.groupBy("family").agg(F.sum("n").alias("family_size"), F.count(F.lit(1)).alias("n")).filter("family_size > 1")
    found = with_key_value(placed.select("digest", "family", F.col("n").alias("copies")), members, "family", "family_size", groups.count())
    values = found.select("digest", F.struct("family", "family_size").alias("found"), F.col("copies").alias("n"))
    return with_key_value(listed, values, "digest", "found", listed.count()).select("address", "found.family", "found.family_size")
