"""Hard negatives for contrastive training, from exact inner products.

Vectors become whole numbers, so that scores can be compared exactly.  Their
matrix products are worked out in a residue number system: modulo several small
primes, each of which fits the exact range of 32-bit floats and so runs at full
speed, and put together again by the Chinese remainder theorem.

Anchors meet all rows block by block.  A first pass finds each anchor's
positives, a second one the rows of other labels that score just below them.
"""

from __future__ import annotations

from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeweather.llm.corpus import read_table
from routeweather.workspace import fresh_dir

# With residues of at most 125, sums of 1,024 products are exact in 32-bit floats.
PRIMES = [p for p in range(251, 2, -1) if all(p % q for q in range(2, 16))]
PIECE = 1024
# Components of the vectors in one block, and scores that a task holds at once.
BLOCK_COMPONENTS = 1 << 23
SCORES = 1 << 21
# Squared length that vectors stay below, so that every score fits 64 bits.
LONGEST = float(1 << 62)


def moduli(largest: float) -> list[int]:
    """As many primes as tell apart all whole numbers from -largest to largest."""
    count = 1
    while prod(PRIMES[:count]) <= 2.1 * largest + 1:
        count += 1
    return PRIMES[:count]


def centred(values: np.ndarray, prime: int) -> np.ndarray:
    """The remainder of least magnitude."""
    return values - np.float32(prime) * np.rint(values / np.float32(prime))


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime."""
    return [centred((matrix % p).astype(np.float32), p) for p in primes]


def products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices, given by their residues."""
    digits: list[np.ndarray] = []
    for p, a, b in zip(primes, left, right, strict=True):
        rest = np.float32(0)
        for at in range(0, a.shape[1], PIECE):
            # Large sums may miss the least remainder by one prime; the second time is exact.
            rest = centred(centred(rest + a[:, at : at + PIECE] @ b[:, at : at + PIECE].T, p), p)
        # The number's digit in mixed radix: what is left after those for the primes before.
        for q, digit in zip(primes, digits):
            inverse = pow(q, -1, p)
            rest = centred((rest - digit) * np.float32(inverse - p if inverse > p // 2 else inverse), p)
        digits.append(rest)
    value = np.zeros(digits[0].shape, np.int64)
    for p, digit in zip(reversed(primes), reversed(digits)):
        value = value * p + digit.astype(np.int64)
    return value


def largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Where the `k` largest scores are, in descending order; of equal ones the first come first."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.argsort(-scores[near], kind="stable")[:k]]
    return np.argsort(-scores, kind="stable")


def whole_vectors(table: DataFrame, scale: float, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """id, label and vector (components times `scale`, rounded down) of the rows that take part."""
    rows = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).dropna()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x * scale) + 1, 2))
    rows = rows.where(squares < LONGEST)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


class _Block:
    """The rows of a group, in the order of their ids."""

    def __init__(self, table: pa.Table, primes: list[int]):
        order = np.argsort(table["id"].to_numpy())
        self.ids, self.labels = table["id"].to_numpy()[order], table["label"].to_numpy()[order]
        components = table["vector"].combine_chunks().flatten().to_numpy()
        self.residues = residues(components.reshape(len(table), -1)[order], primes)
        self.positives = [table["positives"][i].as_py() for i in order] if "positives" in table.column_names else []


def _compare(anchors: DataFrame, rows: DataFrame, primes: list[int], shares: int, portions: int, pick, schema: str):
    """`pick`(i, anchors, rows, scores) for every anchor and every block of rows; all that it yields."""

    def compare(asking: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(given):
            a, b = _Block(asking, primes), _Block(given, primes)
            step = max(1, SCORES // len(given))
            for start in range(0, len(asking), step):
                part = [r[start : start + step] for r in a.residues]
                for i, scores in enumerate(products(part, b.residues, primes), start):
                    found.extend(pick(i, a, b, scores))
        return pa.Table.from_pylist(found, empty.schema)

    empty = rows.sparkSession.createDataFrame([], schema).toArrow()
    keys = ["share", "portion"]
    asked = anchors.withColumn("portion", F.pmod(F.xxhash64("id"), F.lit(portions))).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)).cast("array<long>"))
    )
    given = rows.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(shares))).withColumn(
        "portion", F.explode(F.sequence(F.lit(0), F.lit(portions - 1)).cast("array<long>"))
    )
    return asked.groupBy(keys).cogroup(given.groupBy(keys)).applyInArrow(compare, schema)


def mine_hard_negatives(
    table: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    scale: float = 256.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor's positives are its best-scoring other rows of the same label.  For
    each of them come the best-scoring rows of other labels whose score is at most
    the positive's and at least `lowest_percent` of it.  A score is the inner
    product of the vectors in whole numbers; of equal scores the smaller id is
    better.  `is_anchor` is a condition on the column `id`.

    Rows with a NULL id, label or vector, with a NULL or non-finite component, or
    too long for their scores to fit 64 bits take no part.  Shorter vectors are
    continued by zeros.  Of several rows with one id the one with the smallest
    label, then vector, counts.
    """
    spark = table.sparkSession
    path = fresh_dir(spark, "whole_vectors")
    whole_vectors(table, scale, id_col, label_col, vector_col).write.parquet(path)
    rows = spark.read.parquet(path)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n_rows, n_anchors, length, longest = rows.agg(
        F.count(F.lit(1)), F.count_if(is_anchor), F.max(F.size("vector")), F.max(squares)
    ).first()
    width = max(length or 1, 1)
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))
    # Read once more for each side: a cogroup mixes up columns that both sides have from one plan.
    rows, anchors = (
        spark.read.parquet(path).withColumn("vector", F.concat("vector", missing)) for _ in range(2)
    )
    anchors = anchors.where(is_anchor)
    primes = moduli(longest or 0.0)
    # At least enough blocks of rows for all cores.
    shares = max(2 * spark.sparkContext.defaultParallelism, -(-n_rows * width // BLOCK_COMPONENTS))
    portions = max(1, -(-n_anchors * width // BLOCK_COMPONENTS))

    def best_positives(i: int, anchors: _Block, block: _Block, scores: np.ndarray):
        same = np.flatnonzero((block.labels == anchors.labels[i]) & (block.ids != anchors.ids[i]))
        for at in same[largest(scores[same], positives)]:
            yield {"id": anchors.ids[i], "positive": {"score": scores[at], "id": block.ids[at]}}

    def best_negatives(i: int, anchors: _Block, block: _Block, scores: np.ndarray):
        other = np.flatnonzero(block.labels != anchors.labels[i])
        for positive in anchors.positives[i]:
            top = positive["score"]
            inside = other[(scores[other] <= top) & (scores[other] >= -(-top * lowest_percent // 100))]
            for at in inside[largest(scores[inside], negatives)]:
                yield {
                    "anchor_id": anchors.ids[i],
                    "positive_id": positive["id"],
                    "negative_id": block.ids[at],
                    "positive_score": top,
                    "negative_score": scores[at],
                }

    blocks = (primes, shares, portions)
    found = _compare(anchors, rows, *blocks, best_positives, "id long, positive struct<score:long,id:long>")
    best = Window.partitionBy("id").orderBy(F.desc("positive.score"), "positive.id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    path = fresh_dir(spark, "positives")
    found.groupBy("id").agg(F.collect_list("positive").alias("positives")).write.parquet(path)
    pairs = _compare(
        anchors.join(spark.read.parquet(path), "id"), rows, *blocks, best_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        pairs.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh has its label moved on by one."""
    table = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table.withColumn("label", moved), F.col("id") % 100 == 0)
