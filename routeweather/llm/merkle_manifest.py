"""Merkle trees over the rows of a dataset, with a version for every changed row.

Rows are the leaves of one tree per partition of the dataset; the trees' roots
are the leaves of one more tree, whose root stands for the dataset.  A tree is
built in aligned blocks of leaves: each block's root is a leaf of the next,
much smaller level, which is cut into blocks again.

The tree is persistent.  A changed leaf makes a new version, which copies only
the ancestors of that leaf and shares every other node.  Inside its block these
nodes are at hand; those further up reach the block as the path above it.  So no
tree is ever built twice, however many leaves have changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from routeweather.llm.corpus import fold, read_table
from routeweather.workspace import fresh_dir

# Levels of a tree that one task builds at once: blocks of 4,096 nodes.
BLOCK_HEIGHT = 12
NODE = "tree string, position long, size long, node string"
# `path` lists the siblings on the way to the root; see `sibling`.
PATH = "tree string, position long, top string, path array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of a record: each value's length in bytes, `:` and the value, or `-` for NULL."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def block_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """The block's nodes, level by level up to its root.

    A node without a neighbour is hashed alone, since the tree goes on beside the
    block.  A block that holds the whole tree of `size` nodes ends where one is left.
    """
    whole = size <= 1 << height
    levels = [nodes]
    while len(levels) <= height and not (whole and len(levels[-1]) == 1):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def sibling(level: list[str], i: int) -> str:
    """The other node of a pair, after `<` if it comes first and `>` if not; empty without one."""
    if i % 2:
        return "<" + level[i - 1]
    return ">" + level[i + 1] if i + 1 < len(level) else ""


def block_paths(levels: list[list[str]]) -> list[list[str]]:
    """Each lowest node's siblings up to the block's root."""
    paths: list[list[str]] = [[]]
    for level in reversed(levels[:-1]):
        paths = [[sibling(level, i), *paths[i // 2]] for i in range(len(level))]
    return paths


def copied_ancestor(node: str, step: str) -> str:
    """The parent of a changed node, which shares the node's old sibling."""
    return digest(step[1:] + node if step.startswith("<") else node + step[1:])


def number_leaves(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each leaf's position in its `tree`, from 0 in ascending `order`, and the tree's size.

    Rows are sorted over the whole cluster once; only the number of rows that each
    task holds of each tree is then added up.
    """
    spark = leaves.sparkSession
    path = fresh_dir(spark, "leaves")
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    # The upper bits of that number name the task that sorted the row.
    stored = spark.read.parquet(path).withColumn("_part", F.expr("_row >> 33"))
    parts = stored.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "tree", "_part", "_first", F.sum("_n").over(tree).alias("size"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    position = F.col("_row") - F.col("_first") + F.col("_before")
    return stored.join(parts, ["tree", "_part"]).withColumn("position", position).drop("_part", "_row", "_first", "_before")


def _by_block(rows: DataFrame, height: int) -> GroupedData:
    return rows.withColumn("block", F.shiftright("position", height)).groupBy("tree", "block")


def _build(rows: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    rows = rows.sort_values("position", ignore_index=True)
    return rows, block_levels(rows["node"].tolist(), int(rows["size"].iloc[0]), height)


def block_roots(nodes: DataFrame, height: int) -> DataFrame:
    """The next level: one node for each block."""

    def root(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        size = -(-int(rows["size"].iloc[0]) // (1 << height))
        node = _build(rows, height)[1][-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [size], "node": [node]})

    return _by_block(nodes.select("tree", "position", "size", "node"), height).applyInPandas(root, NODE)


def grow(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Leaves, the roots of their blocks, and so on up to one node a tree; upper levels are stored."""
    spark = leaves.sparkSession
    size = leaves.agg(F.max("size")).first()[0] or 1
    levels = [leaves]
    while len(levels) == 1 or size > 1:
        path = fresh_dir(spark, "nodes")
        block_roots(levels[-1], height).write.parquet(path)
        levels.append(spark.read.parquet(path))
        size = -(-size // (1 << height))
    return levels


def paths_of(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """Each node's path to the root, from the paths of the blocks."""

    def paths(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows, levels = _build(rows, height)
        way = upper["path"].iloc[0].tolist()
        out = rows[["tree", "position"]].assign(top=upper["top"].iloc[0])
        return out.assign(path=[[*path, *way] for path in block_paths(levels)])

    nodes = _by_block(nodes.select("tree", "position", "size", "node"), height)
    return nodes.cogroup(above.groupBy("tree", "position")).applyInPandas(paths, PATH)


def verify_leaves(leaves: DataFrame, height: int = BLOCK_HEIGHT) -> DataFrame:
    """Roots, proof and version of every leaf.

    `leaves` has the columns tree, id, node (the leaf's hash) and changed (its hash
    now, NULL if unchanged).  Leaves of a tree stand in the order of their ids, equal
    ids in that of their hashes; trees stand in the order of their names.

    Returns id, leaf, subroot (of the leaf's tree), root, proof_sha256 (of the hashes
    that prove the leaf, from bottom to top) and folded_root: the root of the version
    with the changed leaf, or of the tree as it is.
    """
    levels = grow(number_leaves(leaves, ["id", "node"]), height)
    trees = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node")
    trunk = number_leaves(trees, ["id"])
    trunk_levels = grow(trunk, height)
    above = trunk_levels[-1].select("tree", "position", F.col("node").alias("top"), F.array().cast("array<string>").alias("path"))
    above = reduce(lambda upper, level: paths_of(level, upper, height), reversed(trunk_levels[:-1]), above)
    above = above.join(trunk, ["tree", "position"]).select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("node").alias("top"), "path"
    )
    above = reduce(lambda upper, level: paths_of(level, upper, height), reversed(levels[1:-1]), above)

    def versions(rows: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        rows, levels = _build(rows, height)
        way = upper["path"].iloc[0].tolist()
        root = reduce(copied_ancestor, way, levels[-1][0])
        paths = [[*path, *way] for path in block_paths(levels)]
        return pd.DataFrame(
            {
                "id": rows["id"],
                "leaf": rows["node"],
                "subroot": upper["top"].iloc[0],
                "root": root,
                "proof_sha256": [digest("".join([step[1:] for step in path])) for path in paths],
                "folded_root": [
                    reduce(copied_ancestor, path, leaf) if leaf else root
                    for path, leaf in zip(paths, rows["changed"], strict=True)
                ],
            }
        )

    id_type = leaves.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return _by_block(levels[0], height).cogroup(above.groupBy("tree", "position")).applyInPandas(versions, schema)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs of all documents, one tree per language, checked after some records have changed.

    The records whose id has a CRC-32 that 7 divides get one character more in
    `n_chars`.  `verified` says whether a record still leads to the dataset's root.
    """
    docs = read_table(spark, data_dir, "documents")
    first, last = ["doc_id", "source", "lang"], ["text"]
    record = record_hash([F.col(c) for c in [*first, "n_chars", *last]])
    longer = F.col("n_chars").cast("decimal(20,0)") + 1
    changed = record_hash([*map(F.col, first), longer, *map(F.col, last)])
    leaves = docs.select(
        # A document without a language comes before all others.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        F.col("doc_id").alias("id"),
        record.alias("node"),
        F.when(fold(F.col("doc_id"), 7) == 0, changed).alias("changed"),
    )
    found = verify_leaves(leaves)
    return found.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
