"""Connected components of a graph given as a table of links.

Two steps alternate until nothing changes.  In the first, every node hands
the smallest node it knows to its larger neighbours; in the second, to its
smaller neighbours and itself.  Links only ever move towards the smallest
node of their component, so a chain shrinks by a constant factor per round
and the number of rounds grows with the logarithm of its length.  The final
links are stars whose centre is the smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.rounds import RoundStore

#: A node with more links than this share of all links counts as a hub (at most 1 / share do).
HUB_SHARE = 0.001
#: Nodes with fewer links than this are never treated as hubs.
HUB_LINKS = 5_000


def with_key_value(rows: DataFrame, values: DataFrame, key: str, value: str, total_rows: int,
                   hub_share: float = HUB_SHARE, hub_rows: int = HUB_LINKS) -> DataFrame:
    """Inner join of ``rows`` with one ``value`` per ``key``, safe for keys holding many rows.

    ``values`` has the columns ``key``, ``value`` and ``n``, the number of
    rows of the key; ``total_rows`` is the sum of ``n``.  Keys with at least
    ``hub_share`` of all rows, which are ``1 / hub_share`` keys at most, are
    broadcast, so their rows stay where they are; all others meet in a
    shuffle join.
    """
    limit = max(hub_rows, int(total_rows * hub_share))
    if total_rows < limit:
        return rows.join(values.select(key, value), key)
    hubs = F.broadcast(values.filter(F.col("n") >= limit).select(key, value))
    marked = rows.join(hubs, key, "left")
    rest = marked.filter(F.col(value).isNull()).drop(value)
    return marked.filter(F.col(value).isNotNull()).unionByName(
        rest.join(values.filter(F.col("n") < limit).select(key, value), key))


def _to_larger(links: DataFrame, count: int) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n")).withColumn(
        "m", F.least("a", "m"))
    return with_key_value(both, least, "a", "m", 2 * count).filter(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _to_smaller(links: DataFrame, count: int) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = with_key_value(links, least, "a", "m", count).filter(F.col("b") != F.col("m")).select(
        F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``node`` and ``component``: the smallest node reachable over the links.

    Only nodes with a link to another node are returned; null ends, self
    links and repeated links are ignored.  Nodes can be of any type Spark can
    order.  Every round is written to the session's shared folder.
    """
    store, half = (RoundStore(links.sparkSession, f"components-{part}") for part in ("round", "half"))
    figures = (F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    real = links.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    now = store.save(real.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = tuple(now.agg(*figures).first())
    while state[0]:
        larger = half.save(_to_larger(now, state[0]))
        now = store.save(_to_smaller(larger, state[0]))
        before, state = state, tuple(now.agg(*figures).first())
        if state == before:
            break
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
