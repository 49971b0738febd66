"""Hard negatives: for an anchor and one of its matches, the closest vectors of other labels within a score window.

Anchors and rows meet in cells of bounded size.  A cell joins them above a
threshold with an inverted index: for each dimension, the rows that have a
part there.  The weakest dimensions of a row are left out while their norm is
too small to reach the threshold alone.  Partial scores add up from the
strongest dimensions on, and a row is dropped once the norms of what remains
can't lift it over any threshold.  Thresholds start high and fall until every
window of an anchor is full or searched to its lower end.

One cell for each anchor comes first: what fills its windows there is a lower
limit for all other cells.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_ROWS = 8192
CELL_ANCHORS = 2048
#: Dimensions whose partial scores are added before rows are dropped again.
STEP = 8
#: How far a threshold falls, as shares of the way from the best possible score to the lowest one wanted.
LEVELS = (0.25, 0.5, 1.0)
_HIGHEST = np.iinfo(np.int64).max
_FOUND = "anchor_id long, window_id long, vec_id long, score long"


class SuffixIndex:
    """An inverted index of vectors for joins with scores of at least ``ratio`` times the query's norm."""

    def __init__(self, points: np.ndarray, ratio: float) -> None:
        # Weak dimensions first: they are the ones left out.
        self._order = np.argsort((points.astype(np.float64) ** 2).sum(axis=0), kind="stable")
        values = points[:, self._order]
        norms = np.sqrt(np.cumsum(values.astype(np.float64) ** 2, axis=1))
        left_out = (norms < ratio).sum(axis=1)
        # Rows with less left out stand first, so each dimension's list is a beginning of ``rows``.
        self.rows = np.argsort(left_out, kind="stable")
        self._left_out = left_out[self.rows]
        self._norms = np.concatenate([np.zeros((len(points), 1)), norms], axis=1)[self.rows]
        self._values = values[self.rows]
        self._listed = np.searchsorted(self._left_out, np.arange(points.shape[1]), side="right")

    def join(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes of the rows that may reach some query's ``least`` score, and their exact scores by query."""
        dims = queries.shape[1]
        queries = queries[:, self._order]
        exact = int(np.abs(queries).max(initial=0)) * int(np.abs(self._values).max(initial=0)) * dims < 1 << 53
        kind = np.float64 if exact else np.int64
        queries, norms = queries.astype(kind), np.sqrt(np.cumsum(queries.astype(np.float64) ** 2, axis=1))
        norms = np.concatenate([np.zeros((len(queries), 1)), norms], axis=1)
        alive = np.arange(self._listed[-1] if dims else 0)
        scores = np.zeros((len(queries), len(alive)), dtype=kind)
        for end in range(dims, 0, -STEP):
            start = max(end - STEP, 0)
            listed = np.searchsorted(alive, self._listed[end - 1])
            part = self._values[alive[:listed], start:end].astype(kind)
            part[np.arange(start, end) < self._left_out[alive[:listed], None]] = 0
            scores[:, :listed] += queries[:, start:end] @ part.T
            remaining = np.maximum(start, self._left_out[alive])
            reach = scores + norms[:, remaining] * self._norms[alive, remaining]
            kept = (reach * (1 + np.sign(reach) * 1e-9) + 0.5 >= least[:, None]).any(axis=0)
            alive, scores = alive[kept], scores[:, kept]
        rest = self._values[alive].astype(kind)
        rest[np.arange(dims) >= self._left_out[alive, None]] = 0
        return self.rows[alive], (scores + queries @ rest.T).astype(np.int64)


def fill_windows(points: np.ndarray, ids: np.ndarray, queries: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray], windows: list[list[tuple[int, int]]], k: int, levels: tuple[float, ...] = LEVELS) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """The ``k`` best rows of each window ``(low, high)`` of scores: query, window, ids and scores.

    ``ids`` ascend, and equal scores go to the smaller one.  ``allowed(query,
    rows)`` tells which rows a query may take.
    """
    largest = np.sqrt((points.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)
    sizes = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    limit = np.ceil(sizes * largest * (1 + 1e-9)) + 1
    top = np.array([min(max((high for _, high in w), default=0), m) for w, m in zip(windows, limit)], dtype=np.float64)
    bottom = np.array([max(min((low for low, _ in w), default=0), -m) for w, m in zip(windows, limit)], dtype=np.float64)
    found = []
    todo = np.flatnonzero((top >= bottom) & np.array([bool(w) for w in windows], dtype=bool))
    for level in levels:
        if not len(todo):
            break
        least = np.floor(top[todo] - (top[todo] - bottom[todo]) * level)
        ratio = (least / np.maximum(sizes[todo], 1e-300)).min()
        rows, scores = SuffixIndex(points, max(ratio * (1 - 1e-9), 0.0)).join(queries[todo], least)
        by_id = np.argsort(rows)
        rows, scores = rows[by_id], scores[:, by_id]
        again = []
        for place, query in enumerate(todo):
            usable = np.flatnonzero((scores[place] >= least[place]) & allowed(query, rows))
            usable = usable[np.argsort(-scores[place, usable], kind="stable")]
            own = scores[place, usable]
            taken = []
            for window, (low, high) in enumerate(windows[query]):
                first = np.searchsorted(-own, -high)
                last = min(first + k, np.searchsorted(-own, -low, side="right"))
                taken.append((query, window, ids[rows[usable[first:last]]], own[first:last]))
            if level < levels[-1] and any(len(t[2]) < k and windows[query][t[1]][0] < least[place] for t in taken):
                again.append(query)
            else:
                found += taken
        todo = np.array(again, dtype=np.int64)
    return found


def _search_cell(k: int, same_label: bool, levels: tuple[float, ...]):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        empty = pa.table({n: pa.array([], pa.int64()) for n in ("anchor_id", "window_id", "vec_id", "score")})
        if not len(rows) or not len(anchors):
            return empty
        ids = rows.column("vec_id").to_numpy()
        order = np.argsort(ids)
        dims = len(rows.column("vector")[0])
        points = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)[order]
        ids, labels = ids[order], rows.column("label").to_numpy()[order]
        anchor_ids, anchor_labels = anchors.column("anchor_id").to_numpy(), anchors.column("label").to_numpy()
        queries = anchors.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        given = anchors.column("windows").to_pylist()
        windows = [[(w["low"], w["high"]) for w in own] for own in given]

        def allowed(query: int, chosen: np.ndarray) -> np.ndarray:
            return ((labels[chosen] == anchor_labels[query]) == same_label) & (ids[chosen] != anchor_ids[query])

        found = [f for f in fill_windows(points, ids, queries, allowed, windows, k, levels) if len(f[2])]
        if not found:
            return empty
        counts = [len(f[2]) for f in found]
        columns = {
            "anchor_id": np.repeat([anchor_ids[f[0]] for f in found], counts),
            "window_id": np.repeat([given[f[0]][f[1]]["window_id"] for f in found], counts),
            "vec_id": np.concatenate([f[2] for f in found]),
            "score": np.concatenate([f[3] for f in found]),
        }
        return pa.table({name: pa.array(values, pa.int64()) for name, values in columns.items()})

    return search


def _dealt(key: str, size: int, count: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(-(-count // size) or 1)).cast("int")


def best_in_windows(vectors: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, window_id, vec_id, score, rank``: the ``k`` best rows, of the anchor's label or of others, in each window.

    ``vectors``: ``vec_id, label, vector``.  ``anchors``: ``anchor_id, label,
    vector, windows array<struct<window_id, low, high>>``.  Rows go to cells by
    their id, each cell to every block of anchors.
    """
    n_rows, n_anchors = vectors.count(), anchors.count()
    shards, blocks = -(-n_rows // CELL_ROWS) or 1, -(-n_anchors // CELL_ANCHORS) or 1
    rows = vectors.withColumn("dims", F.size("vector")).withColumn("shard", _dealt("vec_id", CELL_ROWS, n_rows, 0))
    rows = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = anchors.withColumn("dims", F.size("vector")).withColumn("block", _dealt("anchor_id", CELL_ANCHORS, n_anchors, 1))
    cell = ["dims", "shard", "block"]

    def visit(some: DataFrame, levels: tuple[float, ...]) -> DataFrame:
        return rows.groupBy(cell).cogroup(some.groupBy(cell)).applyInArrow(_search_cell(k, same_label, levels), _FOUND)

    own = F.pmod(F.col("block"), F.lit(shards)).cast("int")
    first = visit(asked.withColumn("shard", own), LEVELS).checkpoint()
    full = first.groupBy("anchor_id", "window_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).filter(F.col("n") >= k)
    full = full.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("window_id", "least"))).alias("full"))
    raised = F.expr("transform(windows, w -> named_struct('window_id', w.window_id, 'low', greatest(w.low, full[w.window_id]), 'high', w.high))")
    rest = asked.join(full, "anchor_id", "left").withColumn("windows", raised).drop("full")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != own)
    found = first.unionByName(visit(rest.withColumn("shard", F.explode(others)), (1.0,)))
    order = Window.partitionBy("anchor_id", "window_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _one_each(table: DataFrame) -> DataFrame:
    row = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row")
    return table.filter(F.size("vector") > 0).groupBy("vec_id").agg(row).select("vec_id", "row.*")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives`` of the same label, the best ``negatives`` of other labels.

    Both tables have ``vec_id``, ``label`` and ``vector array<long>`` without
    nulls; only vectors of the anchor's length count, and an anchor is a row of
    its own label.  A negative's score is between ``low`` and ``high`` percent of the
    positive's.  Equal scores go to the smaller id, anchors with fewer matches
    have fewer rows, and of rows with one id the first by label and vector
    counts.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    vectors = _one_each(vectors).checkpoint()
    anchors = _one_each(anchors).withColumnRenamed("vec_id", "anchor_id").checkpoint()
    window = "array(named_struct('window_id', 0L, 'low', -{0}L, 'high', {0}L))".format(_HIGHEST)
    matches = best_in_windows(vectors, anchors.withColumn("windows", F.expr(window)), positives, same_label=True)
    matches = matches.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    bounds = F.expr(f"named_struct('window_id', positive_id, 'low', cast(ceil({low}bd * positive_score / 100bd) as long), 'high', cast(floor({high}bd * positive_score / 100bd) as long))")
    windows = matches.filter("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(bounds).alias("windows"))
    found = best_in_windows(vectors, anchors.join(windows, "anchor_id"), negatives, same_label=False)
    found = found.select("anchor_id", F.col("window_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(matches, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def labelled_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector``, each component as ``floor(scale * x)``; rows with null or non-finite parts are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return kept.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten hard negatives for each of the five best matches of every embedding whose id is divisible by 100.

    Where an id is divisible by 7, the next label stands for the row's own.
    """
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").withColumn("label", label)
    vectors = labelled_vectors(embeddings, scale=256)
    return hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))
