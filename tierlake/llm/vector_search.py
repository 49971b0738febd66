"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards of bounded size.  Each shard is a KD-tree:
points are split at the median of the widest dimension, and every leaf keeps
a tight bounding box.  A block of queries visits a shard's leaves in order of
the largest inner product their boxes allow, and stops where no leaf can reach
the k-th best score found so far.  That score starts from one shard per query
and travels with the query to all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
LEAF_ROWS = 64
LOWEST = np.iinfo(np.int64).min
_TREE = "dims int, shard int, ids binary, points binary, leaves binary"
_FOUND = "query_id long, vec_id long, score long"


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Point indexes of each leaf of a KD-tree with median splits."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        rows = todo.pop()
        extent = np.ptp(points[rows], axis=0)
        if len(rows) <= LEAF_ROWS or not extent.any():
            leaves.append(rows)
            continue
        order = np.argsort(points[rows, extent.argmax()], kind="stable")
        half = len(rows) // 2
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def _build(table: pa.Table) -> pa.Table:
    order = np.argsort(table.column("vec_id").to_numpy(), kind="stable")
    ids = table.column("vec_id").to_numpy()[order]
    dims = table.column("dims")[0].as_py()
    points = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), dims)[order]
    leaves = _leaves(points)
    rows = np.concatenate(leaves)
    sizes = np.array([len(x) for x in leaves], dtype=np.int64)
    # Points stand leaf by leaf; ``rows`` leads back to their place by id.
    shard = {"dims": [dims], "shard": [table.column("shard")[0].as_py()], "ids": [ids.tobytes() + rows.tobytes()], "points": [points[rows].tobytes()], "leaves": [sizes.tobytes()]}
    return pa.table(shard, schema=pa.schema([("dims", pa.int32()), ("shard", pa.int32()), ("ids", pa.binary()), ("points", pa.binary()), ("leaves", pa.binary())]))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of the rows; floating point serves where it holds every sum."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64) if most < 1 << 53 else a @ b.T


def search_shard(ids: np.ndarray, rows: np.ndarray, points: np.ndarray, sizes: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, vector id and score of each query's best ``k`` points of a shard scoring ``least`` or more.

    ``ids`` ascend; ``rows`` gives each of the leaf-ordered ``points`` its
    place among them.  Equal scores go to the smaller id.
    """
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    low = np.minimum.reduceat(points, bounds[:-1], axis=0)
    high = np.maximum.reduceat(points, bounds[:-1], axis=0)
    reach = _product(np.maximum(queries, 0), high) + _product(np.minimum(queries, 0), low)
    visits = np.argsort(-reach, axis=1, kind="stable")
    # Best places so far, worst first, by score and then by smaller id.
    scores = np.full((len(queries), k), LOWEST)
    places = np.full((len(queries), k), len(ids))
    floor = least.copy()
    active = np.arange(len(queries))
    for step in range(len(sizes)):
        leaf = visits[active, step]
        active = active[reach[active, leaf] >= floor[active]]
        if not len(active):
            break
        leaf = visits[active, step]
        order = np.argsort(leaf, kind="stable")
        cuts = np.flatnonzero(np.diff(leaf[order])) + 1
        for group in np.split(active[order], cuts):
            one = visits[group[0], step]
            own = slice(bounds[one], bounds[one + 1])
            new = _product(queries[group], points[own])
            place = np.broadcast_to(rows[own], new.shape)
            new = np.where(ids[place] == query_ids[group][:, None], LOWEST, new)
            all_scores = np.concatenate([scores[group], new], axis=1)
            all_places = np.concatenate([places[group], place], axis=1)
            best = np.lexsort((-all_places, all_scores), axis=1)[:, -k:]
            scores[group] = np.take_along_axis(all_scores, best, axis=1)
            places[group] = np.take_along_axis(all_places, best, axis=1)
            floor[group] = np.maximum(floor[group], scores[group, 0])
    query, column = np.nonzero((scores >= least[:, None]) & (scores > LOWEST))
    return query, ids[places[query, column]], scores[query, column]


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows = np.frombuffer(row["ids"], dtype=np.int64).reshape(2, -1)
                points = np.frombuffer(row["points"], dtype=np.int64).reshape(-1, row["dims"])
                sizes = np.frombuffer(row["leaves"], dtype=np.int64)
                query_ids, least = np.array(row["query_ids"]), np.array(row["least"])
                queries = np.array(row["queries"], dtype=np.int64).reshape(-1, row["dims"])
                query, found, scores = search_shard(ids, rows, points, sizes, query_ids, queries, least, k)
                yield pa.record_batch([pa.array(query_ids[query]), pa.array(found), pa.array(scores)], ["query_id", "vec_id", "score"])

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest integer inner products, itself excluded.

    Both tables have ``vec_id`` and ``vector array<long>`` without nulls; only
    vectors of the query's length count.  Returns ``query_id, rank, vec_id,
    score``; equal scores go to the smaller ``vec_id``, and a query with fewer
    candidates has fewer rows.
    """
    n = vectors.count()
    shards = -(-n // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    dealt = vectors.select("vec_id", "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    trees = dealt.filter("dims > 0").groupBy("dims", "shard").applyInArrow(_build, _TREE).checkpoint()

    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("dims"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"))

    def visit(blocked: DataFrame) -> DataFrame:
        members = F.collect_list(F.struct("query_id", "least", "vector")).alias("members")
        packed = blocked.groupBy("dims", "shard", "block").agg(members)
        rows = packed.select("dims", "shard", F.col("members.query_id").alias("query_ids"), F.col("members.least").alias("least"), F.flatten("members.vector").alias("queries"))
        return rows.join(trees, ["dims", "shard"]).mapInArrow(_search(k), _FOUND)

    first = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    seeds = visit(asked.withColumn("shard", first).withColumn("least", F.lit(int(LOWEST))))
    floors = seeds.groupBy("query_id").agg(F.min("score").alias("score"), F.count("*").alias("n")).filter(F.col("n") >= k)
    bounded = asked.join(floors.drop("n"), "query_id", "left").withColumn("least", F.coalesce("score", F.lit(int(LOWEST)))).drop("score")
    found = visit(bounded.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component as ``floor(scale * x)``; vectors with null or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every embedding whose id is divisible by 20."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
