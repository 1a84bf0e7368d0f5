"""Graph reports over the who-paid-whom graph of addresses.

Edges come from valid transactions with a recipient.  The iterative
algorithms (PageRank and connected components) keep their state as
DataFrames and cut the lineage by checkpointing into the session's shared
checkpoint folder, so an executor lost late in the loop does not replay it
from the start.  Aggregations by node are partial on the map side, so a hub
address touching a large share of edges does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.components import connected_components, with_key_value
from ledgerscope.operators.numbered import HeldLinks, numbered
from ledgerscope.operators.rounds import RoundStore, saved
from ledgerscope.operators.validate import valid_transactions


def payment_edges(tx: DataFrame, *fields: str) -> DataFrame:
    """Distinct (src, dst) pairs of valid transactions with a recipient."""
    valid = valid_transactions(tx, *fields).filter(
        F.col("to_address").isNotNull() & F.col("from_address").isNotNull())
    return valid.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).distinct()


def address_degree_distribution(tx: DataFrame) -> DataFrame:
    """How many addresses have each number of distinct recipients ('out') or senders ('in')."""
    edges = payment_edges(tx, "timed")
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree")).groupBy("degree").agg(
        F.count(F.lit(1)).alias("addresses")).withColumn("direction", F.lit("out"))
    inn = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("degree")).groupBy("degree").agg(
        F.count(F.lit(1)).alias("addresses")).withColumn("direction", F.lit("in"))
    return out.unionByName(inn).select("direction", "degree", "addresses")


def address_pagerank(tx: DataFrame, damping: float = 0.85, tol: float = 2e-6,
                     max_iter: int = 300) -> DataFrame:
    """PageRank of addresses in the distinct, unweighted payment graph.

    A node spreads its rank evenly over its out-edges; nodes without
    out-edges spread theirs over all nodes; every node also receives
    (1 - damping) / N.  Iterates until the largest relative change of a rank
    is below ``tol`` (the distance to the fixpoint is then below about
    ``tol * damping / (1 - damping)``), and fails if ``max_iter`` rounds don't
    get there.  Edges stay where they are; only ranks and shares move, under
    numbers in place of addresses.  Each round writes the new ranks to
    the shared scratch folder and reads back the round's largest change and
    the mass of nodes without out-edges, which the next round spreads
    evenly; plans and lineage therefore stay one round long.
    """
    spark = tx.sparkSession
    store = RoundStore(spark, "pagerank")
    edges, names = numbered(saved(payment_edges(tx, "value", "timed"), "payment-edges"), "src", "dst")
    n = names.count()
    if n == 0:
        return names.select(F.col("name").alias("address"), F.lit(0.0).alias("rank"))
    ranks = names.select("node", F.col("a_links").alias("outdeg"), F.lit(1.0 / n).alias("rank"))
    dangling = ranks.agg(F.count_if(F.col("outdeg") == 0) / n).first()[0]
    metrics = [F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("_old")).alias("change"),
               F.sum(F.when(F.col("outdeg") == 0, F.col("rank")).otherwise(0.0)).alias("dangling")]
    with HeldLinks(edges, "src") as held:
        for _ in range(max_iter):
            shares = ranks.filter(F.col("outdeg") > 0).select(
                F.col("node").alias("src"), (F.col("rank") / F.col("outdeg")).alias("share"))
            contrib = held.with_values(shares).groupBy(F.col("dst").alias("node")).agg(F.sum("share").alias("contrib"))
            base = (1 - damping) / n + damping * dangling / n
            new = store.save(ranks.select("node", "outdeg", F.col("rank").alias("_old")).join(contrib, "node", "left").select(
                "node", "outdeg", "_old",
                (F.lit(base) + F.lit(damping) * F.coalesce("contrib", F.lit(0.0))).alias("rank")))
            stats = new.agg(*metrics).first()
            ranks = new.drop("_old")
            dangling = stats["dangling"] or 0.0
            if stats["change"] is None or stats["change"] < tol:
                return names.join(ranks, "node").select(F.col("name").alias("address"), "rank")
    raise RuntimeError(f"ranks still changed by {stats['change']:.1e} after {max_iter} rounds")


def wallet_clusters(tx: DataFrame) -> DataFrame:
    """Connected components of addresses linked by valid transactions, direction ignored.

    The cluster is the smallest address of the component; an address that
    only pays itself is a cluster of its own.
    """
    edges = saved(payment_edges(tx, "timed"), "payment-edges")
    components = connected_components(edges, "src", "dst")
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    labels = saved(nodes.join(components, "node", "left").select(
        F.col("node").alias("address"), F.coalesce("component", "node").alias("cluster")), "clusters")
    sizes = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).withColumn("cluster_size", F.col("n"))
    return with_key_value(labels, sizes, "cluster", "cluster_size", labels.count()).select(
        "address", "cluster", "cluster_size")


# DuckDB statement of the degree report -------------------------------------------------------

ADDRESS_DEGREE_DISTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT from_address AS src, to_address AS dst FROM transactions
           WHERE regexp_matches(block_timestamp, '^\\s*([+-]?[0-9]{1,38})\\s*$')
             AND TRY_CAST(regexp_extract(block_timestamp, '^\\s*([+-]?[0-9]{1,38})\\s*$', 1) AS BIGINT) IS NOT NULL
             AND to_address IS NOT NULL AND from_address IS NOT NULL)
SELECT 'out' AS direction, degree, count(*) AS addresses FROM (SELECT src, count(*) AS degree FROM t GROUP BY src)
GROUP BY degree
UNION ALL
SELECT 'in', degree, count(*) FROM (SELECT dst, count(*) AS degree FROM t GROUP BY dst) GROUP BY degree
"""
