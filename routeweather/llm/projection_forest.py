"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree halves the space again and again by a plane between two random
vectors.  A query walks all trees at once through one priority queue, always
continuing at the node whose planes it is farthest on the right side of, and
so visits the most promising leaves of the whole forest first.  The vectors in
those leaves are compared with the query exactly.

The planes are fitted on a bounded sample, every vector is indexed.  Leaves are
spread over the cluster by a shuffle, and one that would be too large for a task
is split.  A task holds one piece of a leaf and streams the queries past it, so
every vector is sent once a tree, however many queries there are.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeweather.llm.corpus import read_table
from routeweather.llm.word_arrays import mix
from routeweather.workspace import fresh_dir

TREES = 4
# Share of all leaves that a query visits.  The vectors of different trees' leaves overlap.
VISITED_SHARE = 0.45
SAMPLE_ROWS = 20_000
# Vector components that a task holds of a leaf.
LEAF_NUMBERS = 1 << 22
# The sample has about 40 vectors for each of the most leaves; larger tables split their leaves.
MIN_DEPTH, MAX_DEPTH = 5, 9


@dataclass
class Forest:
    """Planes of all trees: `normals[t, node]` and `offsets[t, node]`, node 1 being the root."""

    normals: np.ndarray
    offsets: np.ndarray
    depth: int
    largest_norm: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Indexed vectors with one more coordinate that gives all the same norm.

        The largest inner product with a query is then the smallest distance.
        """
        rest = self.largest_norm**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree (a column each)."""
        lifted = self.lift(vectors)
        node = np.ones((len(vectors), len(self.normals)), np.int64)
        for _ in range(self.depth):
            for t in range(len(self.normals)):
                planes = self.normals[t, node[:, t]]
                side = np.einsum("ij,ij->i", lifted, planes) > self.offsets[t, node[:, t]]
                node[:, t] = 2 * node[:, t] + side
        return node - (1 << self.depth)

    def search(self, query: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
        """The (tree, leaf) pairs to visit, most promising first."""
        size = np.linalg.norm(query)
        point = np.append(query * (self.largest_norm / size), 0.0)
        margins = self.normals @ point - self.offsets
        queue = [(-np.inf, t, 1) for t in range(len(self.normals))]
        found, first_leaf = [], 1 << self.depth
        while queue and len(found) < n_leaves:
            worst, t, node = heapq.heappop(queue)
            if node >= first_leaf:
                found.append((t, node - first_leaf))
                continue
            margin = margins[t, node]
            heapq.heappush(queue, (max(worst, -margin), t, 2 * node + 1))
            heapq.heappush(queue, (max(worst, margin), t, 2 * node))
        return found


def fit_forest(sample: np.ndarray, largest_norm: float, depth: int, trees: int = TREES, seed: int = 0) -> Forest:
    """Fit the planes to a sample of vectors; each plane halves what its node holds of it."""
    random = np.random.default_rng(seed)
    dim = sample.shape[1] + 1
    forest = Forest(np.zeros((trees, 1 << depth, dim)), np.zeros((trees, 1 << depth)), depth, largest_norm)
    lifted = forest.lift(sample)
    for t in range(trees):
        held = {1: np.arange(len(lifted))}
        for node in range(1, 1 << depth):
            rows = held.pop(node)
            normal = np.zeros(dim)
            if len(rows) > 1:
                a, b = lifted[random.choice(rows, 2, replace=False)]
                normal = a - b
            if not normal.any():
                normal = random.normal(size=dim)
            normal /= np.linalg.norm(normal)
            along = lifted[rows] @ normal
            forest.normals[t, node] = normal
            forest.offsets[t, node] = np.median(along) if len(rows) else 0.0
            side = along > forest.offsets[t, node]
            held[2 * node], held[2 * node + 1] = rows[~side], rows[side]
    return forest


def best_rows(asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[list, list]:
    """The ids and inner products of the `k` best vectors for each query; `ids` ascend, and ties go to the smaller."""
    found, k = ([], []), min(k, len(ids))
    for start in range(0, len(asking), 64):
        # Not a matrix product: equal vectors must get exactly equal scores.
        scores = np.einsum("ij,kj->ik", asking[start : start + 64], vectors)
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        for row, limit in zip(scores, least, strict=True):
            at = np.flatnonzero(row >= limit)
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            found[0].append(ids[at])
            found[1].append(row[at])
    return found


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, vector (doubles) of the rows that can be compared, equal rows once.

    Left out are NULL ids and vectors, zero vectors, and vectors with a NULL or
    non-finite component or not of the table's most frequent length.
    """
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (lengths["n"] if lengths else 0))


def nearest(
    table: DataFrame,
    is_query,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    visited_share: float = VISITED_SHARE,
    trees: int = TREES,
    leaf_numbers: int = LEAF_NUMBERS,
) -> DataFrame:
    """query_id, rank, vec_id, score: the `k` rows of largest inner product found for each query row.

    `is_query` is a condition on the column `id`.  A row is no candidate for
    itself; ties go to the smaller id.  Equal vectors are searched once, and
    only the k + 1 smallest ids among them can be anyone's nearest, so a vector
    that many rows share costs no more than others.  Without usable vectors the
    result is empty.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, "vectors")
    usable_vectors(table, id_col, vector_col).write.parquet(path)
    rows = spark.read.parquet(path)
    same = Window.partitionBy("vector").orderBy("id")
    distinct = rows.dropDuplicates(["id", "vector"])
    indexed = distinct.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1).drop("_n")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n_rows, largest = rows.agg(F.count(F.lit(1)), F.max(squares)).first()
    if not n_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    leaf_rows = max(1, leaf_numbers // rows.select(F.size("vector")).first()[0])
    depth = int(np.clip(np.ceil(np.log2(n_rows / leaf_rows)), MIN_DEPTH, MAX_DEPTH))
    pieces = -(-n_rows // (leaf_rows << depth))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    forest = spark.sparkContext.broadcast(fit_forest(np.stack(sample), float(np.sqrt(largest)), depth, trees))
    asked = rows.where(is_query)
    searched = asked.groupBy("vector").agg(F.min("id").alias("query"))
    n_leaves = int(np.ceil(visited_share * trees * (1 << depth)))

    def place(tree, leaf, piece):
        return ((tree << depth) + leaf) * pieces + piece

    def index(batches):
        for rows in batches:
            if len(rows):
                leaf = forest.value.leaves(np.stack(rows["vector"]))
                piece = (mix(rows["id"].to_numpy(np.int64).view(np.uint64)) % np.uint64(pieces)).astype(np.int64)
                for t in range(trees):
                    yield rows.assign(asks=False, place=place(t, leaf[:, t], piece))

    def route(batches):
        for rows in batches:
            for start in range(0, len(rows), 256):
                some = rows.iloc[start : start + 256]
                visits = [forest.value.search(np.asarray(v), n_leaves) for v in some["vector"]]
                places = [[place(t, leaf, piece) for t, leaf in v for piece in range(pieces)] for v in visits]
                yield some.assign(asks=True, place=places).explode("place")

    def compare(batches):
        # The rows of a place come before its queries.
        here, held = None, []
        for rows in batches:
            for at, group in rows.groupby("place"):
                if at != here:
                    here, held = at, []
                own, asking = group[~group["asks"]], group[group["asks"]]
                if len(own):
                    held.append((own["id"].to_numpy(), np.stack(own["vector"])))
                if len(asking) and held:
                    held = [tuple(map(np.concatenate, zip(*held, strict=True)))] if len(held) > 1 else held
                    ids, scores = best_rows(np.stack(asking["vector"]), *held[0], k + 1)
                    yield pd.DataFrame({"query": asking["id"].to_numpy(), "ids": ids, "scores": scores})

    placed = "id long, vector array<double>, asks boolean, place long"
    leaves = indexed.mapInPandas(index, placed)
    visits = searched.select(F.col("query").alias("id"), "vector").mapInPandas(route, placed)
    met = leaves.unionByName(visits).repartition("place").sortWithinPartitions("place", "asks", "id")
    compared = met.mapInPandas(compare, "query long, ids array<long>, scores array<double>")
    pairs = compared.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    # A vector that several trees found has the same score each time.
    pairs = pairs.groupBy("query", F.col("hit.ids").alias("vec_id")).agg(F.max("hit.scores").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = pairs.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k + 1)
    answers = best.groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("hits")
    )
    # Every query row gets its vector's answer, without itself.
    own = F.slice(F.filter("hits", lambda h: h["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.dropDuplicates(["id", "vector"])
        .withColumnRenamed("id", "query_id")
        .join(searched, "vector")
        .join(answers, "query")
        .select("query_id", F.posexplode(own).alias("_at", "hit"))
        .select("query_id", (F.col("_at") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every embedding whose id is divisible by 20."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)
