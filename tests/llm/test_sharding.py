"""Every row in one place, equal shards, and an order that only the seed changes."""

import zlib

from pyspark.sql import functions as F

from ledgerscope.llm import sharding

SCHEMA = "doc_id bigint, text string, slot string"


def test_listing(spark):
    texts = [None, "", "é", "same", "same"] + [f"text {i} " * (i % 50) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = sharding.shard_listing(docs).collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32) for r in rows) == [
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)]
    counts = [sorted(r.slot for r in rows if r.shard == s) for s in range(16)]
    assert all(slots == list(range(len(slots))) for slots in counts)
    assert {len(slots) for slots in counts} <= {len(texts) // 16, len(texts) // 16 + 1}
    assert sharding.shard_listing(docs.limit(0)).count() == 0


def test_order_depends_on_the_seed_alone(spark):
    docs = spark.createDataFrame([(i, "x" * 50, None) for i in range(400)], SCHEMA)

    def order(df, seed):
        rows = sharding.shuffled_shards(df, 3, seed=seed, bucket_bytes=4000).collect()
        return [r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]

    first = order(docs, 1)
    assert first == order(docs.repartition(7), 1) and first != order(docs, 2)
    assert sorted(first) == list(range(400))
    neighbours = sum(abs(a - b) == 1 for a, b in zip(first, first[1:]))
    assert neighbours < 12


def test_rows_without_ids_are_spread(spark):
    docs = spark.createDataFrame([(None if i % 3 == 0 else i, f"text {i}", None) for i in range(3000)], SCHEMA)
    rows = sharding.shuffled_shards(docs, 4, bucket_bytes=4000)
    sizes = [r.n for r in rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n")).collect()]
    assert max(sizes) < 3000 / 5 and sum(sizes) == rows.select("text").distinct().count() == 3000
