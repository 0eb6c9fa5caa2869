"""Nearest neighbours by inner product, from a forest of random-projection trees.

The trees are grown on a bounded sample and every vector is filed under a leaf
of each.  A query walks all trees at once: one priority queue holds the branches
not taken, nearest to the query first, until enough leaves are opened; their
vectors are then ranked by the exact inner product.  So that near means a large
product, vectors get one more component that makes them all equally long.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanpulse.lake import checkpoint_root
from urbanpulse.llm.texts import read_table

NEAREST = 20
TREES = 8
# Distinct vectors that the trees are grown on, at most.
SAMPLE = 50_000
LEAF_VECTORS = 500
# Share of the sampled vectors that a query looks at, and how many at least; both count a vector once a tree.
SEARCH_SHARE = 0.13
SEARCH_LEAST = 3_000
# Vectors of one leaf that one task ranks; a fuller leaf is dealt into blocks.
BLOCK_VECTORS = 20_000


@dataclass
class Forest:
    """Inner nodes of all trees by number; a child below 0 is the leaf ``-1 - child``."""

    normals: np.ndarray
    limits: np.ndarray
    children: np.ndarray
    roots: list[int]
    sizes: np.ndarray
    longest: float

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector in each tree."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1, keepdims=True), 0))
        vectors = np.hstack([vectors, rest])
        at = np.tile(np.array(self.roots), (len(vectors), 1))
        while (inner := at >= 0).any():
            row, tree = np.nonzero(inner)
            node = at[row, tree]
            right = np.einsum("ij,ij->i", vectors[row], self.normals[node]) > self.limits[node]
            at[row, tree] = self.children[node, right.astype(int)]
        return -1 - at

    def search(self, query: np.ndarray) -> list[int]:
        """Leaves to open for a query, nearest first."""
        wanted = len(self.roots) * max(SEARCH_SHARE * self.sizes.sum() / len(self.roots), min(SEARCH_LEAST, self.sizes.sum() / len(self.roots)))
        length = np.sqrt((query**2).sum())
        margins = (self.normals[:, :-1] @ (query * (self.longest / length)) - self.limits).tolist() if len(self.normals) else []
        queue = [(-np.inf, root) for root in self.roots]
        found, seen = [], 0
        while queue and seen < wanted:
            far, node = heapq.heappop(queue)
            while node >= 0:
                right = margins[node] > 0
                heapq.heappush(queue, (max(far, abs(margins[node])), int(self.children[node, 1 - right])))
                node = int(self.children[node, int(right)])
            found.append(-1 - node)
            seen += self.sizes[-1 - node]
        return found


def grow_forest(sample: np.ndarray, longest: float, seed: int = 11) -> Forest:
    rng = np.random.default_rng(seed)
    vectors = np.hstack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(axis=1, keepdims=True), 0))])
    normals, limits, children, sizes, roots = [], [], [], [], []

    def grow(members: np.ndarray) -> int:
        if len(members) > LEAF_VECTORS:
            normal = rng.normal(size=vectors.shape[1])
            a, b = vectors[rng.choice(members, 2, replace=False)]
            normal = (a - b) / (np.linalg.norm(a - b) + 1e-12) + 0.3 * normal / np.linalg.norm(normal)
            normal /= np.linalg.norm(normal)
            along = vectors[members] @ normal
            limit = np.median(along)
            right = along > limit
            if 0 < right.sum() < len(members):
                node = len(normals)
                normals.append(normal), limits.append(limit), children.append([0, 0])
                children[node] = [grow(members[~right]), grow(members[right])]
                return node
        sizes.append(len(members))
        return -len(sizes)

    for _ in range(TREES):
        roots.append(grow(np.arange(len(vectors))))
    return Forest(np.array(normals).reshape(-1, vectors.shape[1]), np.array(limits), np.array(children, int).reshape(-1, 2), roots, np.array(sizes), longest)


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_in_leaf(queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The best vectors of one block for each query that opens its leaf."""
    if not queries.num_rows or not rows.num_rows:
        return pa.table({"query": pa.array([], pa.int64()), "best": pa.array([], BEST)})
    ids = rows["ids"].to_pylist()
    lowest = np.array([own[0] for own in ids])
    vectors, asked = matrix(rows["vector"]), matrix(queries["asked"])
    out = []
    for start in range(0, len(asked), 256):
        scores = asked[start : start + 256] @ vectors.T
        for query, row in zip(asked[start : start + 256], scores, strict=True):
            some = np.flatnonzero(row >= np.partition(row, -NEAREST - 1)[-NEAREST - 1]) if len(row) > NEAREST + 1 else np.arange(len(row))
            some = some[np.lexsort((lowest[some], -row[some]))][: NEAREST + 1]
            # Summed anew: a matrix product's last digits depend on the block, and every leaf must give a pair one score.
            exact = (vectors[some] * query).sum(axis=1).tolist()
            out.append(sorted((-score, one) for k, score in zip(some.tolist(), exact, strict=True) for one in ids[k])[: NEAREST + 1])
    return pa.table({"query": queries["query"], "best": pa.array([[{"far": a, "vec_id": b} for a, b in best] for best in out], BEST)})


BEST = pa.list_(pa.struct([("far", pa.float64()), ("vec_id", pa.int64())]))


def nearest(vectors: DataFrame, is_query) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest vectors found for every row where ``is_query`` holds.

    ``vectors`` has (vec_id, embedding), all of one length.  A vector that is
    null or zero, or has null or non-finite components, takes no part.  Equal
    vectors are filed once, with the lowest of their ids, which are the only
    ones that can be among the nearest; ties go to the lower id.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.where("vec_id is not null and embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)).withColumn("class", F.xxhash64("vector"))
    order = Window.partitionBy("class").orderBy("vec_id")
    classes = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= NEAREST + 1)
    classes = classes.groupBy("class").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids")).checkpoint()
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    many, longest = classes.agg(F.count("*"), F.max(size)).first()
    if not many:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = int(min(1.0, SAMPLE / many) * 1_000_000)
    sample = classes.where(F.pmod(F.xxhash64("class"), F.lit(1_000_000)) < share).select("vector").toArrow()
    forest = grow_forest(matrix(sample["vector"]), longest)

    file = F.arrow_udf(lambda column: pa.array(list(forest.leaves_of(matrix(column))), pa.list_(pa.int64())), "array<long>").asNondeterministic()
    look = F.arrow_udf(lambda column: pa.array([forest.search(v) for v in matrix(column)], pa.list_(pa.int64())), "array<long>").asNondeterministic()
    filed = classes.select("class", "vector", "ids", F.explode(file("vector")).alias("leaf"))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "class")
    asked = classes.join(queries.select("class").distinct(), "class", "left_semi").select("class", "vector", F.explode(look("vector")).alias("leaf"))
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    filed = filed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("class", "leaf"), "blocks"))
    asked = asked.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    asked = asked.select(*(F.col(old).alias(new) for old, new in (("class", "query"), ("vector", "asked"), ("leaf", "open"), ("block", "piece"))))
    found = asked.groupBy("open", "piece").cogroup(filed.groupBy("leaf", "block")).applyInArrow(best_in_leaf, "query long, best array<struct<far: double, vec_id: long>>")
    every = found.groupBy("query").agg(F.array_sort(F.flatten(F.collect_list("best"))).alias("every"))
    new = F.filter("every", lambda one, at: (at == 0) | (one != F.get("every", at - 1)))
    best = every.select("query", F.slice(new, 1, NEAREST + 1).alias("best"))
    ranked = queries.join(best, queries["class"] == best["query"]).select("query_id", F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, NEAREST).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "one")).select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.far")).alias("score"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, among all others."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)
