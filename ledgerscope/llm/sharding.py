"""Shuffling a corpus into shards of equal row counts, as a two-pass external shuffle.

The first pass scatters the rows uniformly into buckets by a seeded hash of
their id and text; there are as many buckets as keep each one within a task's memory.
The second pass puts a bucket's rows into one array, runs a seeded
Fisher-Yates shuffle over it and writes the rows in that order.  Buckets
follow one another, so a row's place in the whole is its bucket's offset plus
its place in the bucket, and each shard takes one stretch of places.

The order depends on ids, texts, seed and bucket count only: a task that runs again
writes the same rows in the same order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import scratch_root

#: Text bytes that one bucket should hold; raise it with the executors' memory for very large tables.
BUCKET_BYTES = 16 * 2**20


def shuffled_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` in random order, with the columns ``shard`` and ``slot``.

    Shards are numbered from 0 and differ by one row at most; the slots of a
    shard are 0, 1, 2 and so on.  Input columns of these names are replaced.
    Rows with null ids or texts are kept like any other.  Only rows equal in
    both id and text share a bucket.
    """
    kept = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("shard", "slot")]
    size, rows = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 64), F.count(F.lit(1))).first()
    buckets = int((size or 0) // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(buckets)).cast("int")
    # One row per bucket: as many as there are tasks in the second pass.
    offsets = docs.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_bucket", (F.sum("_rows").over(Window.orderBy("_bucket")) - F.col("_rows")).alias("_offset"))
    key = F.struct(F.col(id_col).alias("id"), F.crc32(F.coalesce(text_col, F.lit(""))).alias("sum"))
    # One partition per bucket: the shuffle's random numbers depend on the seed and the partition.
    scattered = docs.select(bucket.alias("_bucket"), F.struct(key.alias("key"), F.struct(*kept).alias("row")).alias("_item")
                            ).repartitionById(buckets, F.col("_bucket"))
    ordered = scattered.groupBy("_bucket").agg(F.collect_list("_item").alias("_items")).select("_bucket", F.shuffle(
        F.array_sort("_items", lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)),
        seed).alias("_items"))
    placed = ordered.join(F.broadcast(offsets), "_bucket").select("_offset", F.posexplode("_items").alias("_at", "_item"))
    # Shard s takes the places from s * rows / shards on, rounded down.
    dealt = placed.select("_item", (F.col("_offset") + F.col("_at")).alias("_place"), F.expr(
        f"int(((_offset + _at + 1) * {shards} - 1) div {max(rows, 1)})").alias("shard"))
    return dealt.select("_item.row.*", "shard", F.expr(
        f"_place - (shard * {rows}L) div {shards}").alias("slot"))


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write ``shuffled_shards`` as Parquet folders ``shard=0``, ``shard=1`` ... and read them back."""
    rows = shuffled_shards(docs, **options)
    rows.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def shard_listing(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the shards to the shared folder and list where every row went.

    Columns: ``id_col``, ``size`` (UTF-8 bytes of the text plus 1),
    ``text_crc32``, ``law`` ("rows": counts at most one apart), ``shard``,
    ``slot`` and ``grown_shard`` (null: rows move when shards are added).
    """
    written = write_shards(docs.select(id_col, text_col), scratch_root(docs.sparkSession, "shards"),
                           shards=shards, id_col=id_col, text_col=text_col)
    text = F.coalesce(text_col, F.lit(""))
    return written.select(id_col, (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                          F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
