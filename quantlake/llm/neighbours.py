"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are grown on a bounded sample of the vectors: each inner node splits
its part of the sample at the median of a random direction.  Then every vector
is filed under its leaf in every tree.  A query walks all trees through one
shared priority queue: it always follows the branch, of whichever tree, whose
split planes lie closest, until it has visited enough leaves.  Every vector in
these leaves is compared exactly, in double precision, and the best are kept.
The first leaf of each tree on average already gives good ones; the other leaves
then only report vectors that are no worse.

How many leaves are enough depends on the data: tight clusters need few, vectors
without structure need many.  So the true neighbours of a few queries are found
by comparing them with all vectors, and the number is the least that finds the
wanted share of these.

The number of leaves grows with the number of vectors, so leaves stay small.
Equal vectors are filed once, with as many of their ids as a result can hold.
Vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite components take no part.  Scores are inner products, which for vectors of one length order
neighbours as angles do; ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quantlake.session import cut_lineage

NEIGHBOURS = 20
TREES = 8
RECALL = 0.95
LEAF_SIZE = 1600
SAMPLE_ROWS = 50_000
TRIAL_QUERIES = 64
SEED = 11


class Tree:
    """Split planes of one tree.  Node i has children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, depth: int, rng: np.random.Generator):
        n = (1 << depth) - 1
        self.depth, self.planes, self.cuts = depth, np.zeros((n, sample.shape[1])), np.zeros(n)
        parts = [sample]
        for node in range(n):
            part = parts[node]
            parts[node] = None
            self.planes[node] = self._direction(part, rng, sample.shape[1])
            side = part @ self.planes[node]
            self.cuts[node] = np.median(side) if len(side) else 0.0
            parts += [part[side <= self.cuts[node]], part[side > self.cuts[node]]]

    @staticmethod
    def _direction(part: np.ndarray, rng: np.random.Generator, width: int) -> np.ndarray:
        """From one random vector of the part to another, or any direction."""
        step = np.subtract(*part[rng.integers(0, len(part), 2)]) if len(part) else np.zeros(width)
        if not step.any():
            step = rng.normal(size=width)
        return step / np.linalg.norm(step)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", vectors, self.planes[node]) > self.cuts[node]
            node = 2 * node + 1 + side
        return node


def nearest_leaves(trees: list[Tree], query: np.ndarray) -> Iterator[tuple[int, int]]:
    """Tree and node of all leaves, by distance to the farthest split plane
    between them and the query."""
    margins = [tree.planes @ query - tree.cuts for tree in trees]
    queue = [(0.0, t, 0) for t in range(len(trees))]
    while queue:
        bound, t, node = heapq.heappop(queue)
        while node < len(trees[t].cuts):
            margin = float(margins[t][node])
            near = 2 * node + (2 if margin > 0 else 1)
            heapq.heappush(queue, (max(bound, abs(margin)), t, 4 * node + 3 - near))
            node = near
        yield t, node


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def top(scores: np.ndarray, k: int) -> np.ndarray:
    """For each row, the columns of its ``k`` highest scores and any equal to the last."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    return scores >= np.partition(scores, -k, axis=1)[:, -k, None]


def enough_leaves(distinct: DataFrame, queries: np.ndarray, trees: list[Tree], k: int, recall: float) -> int:
    """The least number of leaves that finds ``recall`` of the true neighbours of ``queries``."""

    def compare(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("v"))
                scores = queries @ points.T
                apart = (queries**2).sum(1)[:, None] + (points**2).sum(1) - 2 * scores
                scores[apart < 1e-12] = -np.inf
                query, point = np.nonzero(top(scores, k) & np.isfinite(scores))
                leaves = np.stack([t.leaves(points) for t in trees], axis=1)[point]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), pa.array(scores[query, point]), pa.array(list(leaves), pa.list_(pa.int64()))],
                    ["query", "score", "leaves"])

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (distinct.select("v").mapInArrow(compare, "query long, score double, leaves array<long>")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas())
    needed = []
    for query, rows in true.groupby("query"):
        missing = [set(enumerate(leaves)) for leaves in rows["leaves"]]
        for visited, leaf in enumerate(nearest_leaves(trees, queries[query]), 1):
            still = [m for m in missing if leaf not in m]
            needed += [visited] * (len(missing) - len(still))
            missing = still
            if not missing:
                break
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, trees: int = TREES, recall: float = RECALL,
            leaf_size: int = LEAF_SIZE, sample_rows: int = SAMPLE_ROWS, seed: int = SEED,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest
    rows found for every row for which ``is_query`` holds, itself left out."""
    given = vectors.select(vectors[key].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("v"),
                           is_query.alias("is_query"))
    sound = given.where("vec_id is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                        " and exists(v, x -> x != 0)").withColumn("width", F.size("v"))
    widths = sound.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if widths is None:
        return empty
    sound = sound.where(F.col("width") == widths["width"]).drop("width")

    # A result holds at most k ids of one vector, besides the query's own.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("vec_id"))
    distinct = cut_lineage(sound.withColumn("copy", copy).where(F.col("copy") <= k + 1)
                           .groupBy("v").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    n = distinct.count()
    sample = distinct.orderBy(F.xxhash64("v", F.lit(seed))).limit(sample_rows).select("v").toArrow()["v"].combine_chunks()
    depth = max(0, int(np.ceil(np.log2(max(1, n) / leaf_size))))
    rng = np.random.default_rng(seed)
    grown = [Tree(_matrix(sample), depth, rng) for _ in range(trees)]
    trial = sound.where("is_query").orderBy(F.xxhash64("vec_id", F.lit(seed))).limit(TRIAL_QUERIES).select("v").toArrow()
    if not trial.num_rows:
        return empty
    probes = enough_leaves(distinct, _matrix(trial["v"].combine_chunks()), grown, k, recall)
    forest = vectors.sparkSession.sparkContext.broadcast(grown)

    def file(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("v"))
                for t, tree in enumerate(forest.value):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(points), t, np.int32)), pa.array(tree.leaves(points)), *batch.columns],
                        ["tree", "leaf", "v", "ids"])

    def probe(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [list(islice(nearest_leaves(forest.value, q), probes)) for q in _matrix(batch.column("v"))]
                row = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
                visit = np.concatenate([np.arange(len(f)) for f in found])
                places = np.array([x for f in found for x in f], np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[:, 0].astype(np.int32)), pa.array(places[:, 1]),
                     pa.array(visit), batch.column("vec_id").take(row), batch.column("v").take(row)],
                    ["tree", "leaf", "visit", "query_id", "q"])

    filed = distinct.mapInArrow(file, "tree int, leaf long, v array<double>, ids array<long>")
    asked = (sound.where("is_query").select("vec_id", "v")
             .mapInArrow(probe, "tree int, leaf long, visit long, query_id long, q array<double>"))

    def compare(asking: pd.DataFrame, filed_here: pd.DataFrame) -> pd.DataFrame:
        """The best k of one leaf, if at least as good as ``bound``, for each query that visits it."""
        if not len(asking) or not len(filed_here):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        points, queries = np.stack(filed_here["v"].to_numpy()), np.stack(asking["q"].to_numpy())
        ids, query_ids, out = filed_here["ids"].to_numpy(), asking["query_id"].to_numpy(), []
        bound = asking["bound"].fillna(-np.inf).to_numpy() - 1e-9
        for a in range(0, len(queries), 256):
            scores = queries[a:a + 256] @ points.T
            query, point = np.nonzero(top(scores, k + 1) & (scores >= bound[a:a + 256, None]))
            if not len(query):
                continue
            copies = np.array([len(x) for x in ids[point]])
            out.append((np.repeat(query_ids[a + query], copies), np.concatenate(ids[point]),
                        np.repeat((queries[a + query] * points[point]).sum(axis=1), copies)))
        if not out:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query, found, score = map(np.concatenate, zip(*out, strict=True))
        return pd.DataFrame({"query_id": query, "vec_id": found, "score": score})[query != found]

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    def visit(asking: DataFrame) -> DataFrame:
        return asking.groupBy("tree", "leaf").cogroup(filed.groupBy("tree", "leaf")).applyInPandas(
            compare, "query_id long, vec_id long, score double")

    first = cut_lineage(best(visit(asked.where(F.col("visit") < trees).withColumn("bound", F.lit(None).cast("double")))))
    bounds = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("bound"))
    rest = visit(asked.where(F.col("visit") >= trees).join(bounds, "query_id", "left"))
    return best(first.drop("rank").union(rest))


def neighbours_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one among all others."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.vec_id % 20 == 0)
