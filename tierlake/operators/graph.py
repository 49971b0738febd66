"""Graph algorithms over edge DataFrames, iterated with DataFrame joins.

Edges are aggregated before iterating (one row per distinct pair), so a
hub node with a large share of the trips contributes one row per
neighbour, not one per trip.  Each iteration is a join and a group-by; the
lineage is cut with ``checkpoint()`` (reliable storage under
``spark.checkpoint.dir``) in every iteration, so plans do not grow and a
lost executor recomputes from the last checkpoint, not from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGES_PER_PARTITION = 10_000


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(nodes: DataFrame, edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Smallest node id reachable from each node (min-label propagation).

    ``nodes``: column ``id``.  ``edges``: columns ``src``, ``dst`` (undirected).
    Returns ``id``, ``component``.  Converges in at most diameter + 1 rounds.
    Only nodes with edges take part in the rounds, in partitions sized by the
    number of edges: a small graph does not pay for many nearly empty files.
    """
    und = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).filter(F.col("src") != F.col("dst")).distinct()
    und = _checkpoint(und)
    parts = und.count() // EDGES_PER_PARTITION + 1
    und = und.coalesce(parts)
    labels = und.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("component"))
    labels = _checkpoint(labels.select("id", F.least("id", "component").alias("component")).coalesce(parts))
    for _ in range(max_iter):
        offered = und.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "component", F.lit(None).alias("old"))
        own = labels.select("id", "component", F.col("component").alias("old"))
        new = own.unionByName(offered).groupBy("id").agg(
            F.min("component").alias("component"), F.max("old").alias("old"))
        new = _checkpoint(new.coalesce(parts))
        labels = new.select("id", "component")
        if new.filter(F.col("component") < F.col("old")).isEmpty():
            return nodes.select("id").distinct().join(labels, "id", "left").select(
                "id", F.coalesce("component", "id").alias("component"))
    raise RuntimeError("connected components did not converge")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes``: column ``id``.  ``edges``: ``src``, ``dst``, ``weight`` (self
    loops excluded by the caller if unwanted).  Iterates
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N)`` until the largest
    change is below ``tol``; the distance to the fixed point is then at most
    ``tol * d / (1 - d)`` relative.  Returns ``id``, ``rank`` (ranks sum to 1).
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = _checkpoint(edges.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    ranks = _checkpoint(nodes.select("id").distinct().join(has_out, "id", "left").select(
        "id", F.coalesce("has_out", F.lit(False)).alias("has_out"), F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        dangling = ranks.filter(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0)))
        contrib = links.join(ranks.select(F.col("id").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        new = ranks.select("id", "has_out", F.col("rank").alias("old")).join(contrib, "id", "left").select(
            "id", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling.scalar() / n)).alias("rank"),
            "old",
        )
        new = _checkpoint(new)
        delta = new.select(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        ranks = new.drop("old")
        if delta < tol:
            return ranks.select("id", "rank")
    raise RuntimeError("PageRank did not converge")
