"""Near duplicates: texts whose sets of word n-grams have a high Jaccard similarity.

N-grams are hashed into groups, and a text becomes the point whose coordinates
count its n-grams in each group.  Two texts share at most the sum of their
points' coordinate minima, so an R-tree over the points finds all texts that
can be similar enough, and only those are compared exactly.

To spread the search over a cluster, texts are first gathered in clusters:
texts with an equal minhash signature in any of many bands come together.  The
bands are so many that a pair at the threshold is missed with a probability
below `MISS`.  Equal sets are one text from the start, and links within what is
already one class are not looked for, so large groups of copies cost no more
than their size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.components import connected_components
from routeweather.llm.corpus import WORD_SEPARATORS, read_table, slices
from routeweather.llm.word_arrays import mix, spread, text_bytes, word_hashes, word_spans
from routeweather.workspace import fresh_dir

MISS = 1e-10
BAND_ROWS = 5
# Texts of one cluster that a task holds; larger clusters are compared tile by tile.
TILE_TEXTS = 2_000
FANOUT = 16

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SECOND = np.uint64(0x5851F42D4C957F2D)


def n_bands(threshold: float) -> int:
    """How many bands miss a pair of that similarity with a probability below `MISS`."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold**BAND_ROWS))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word n-gram hashes of each text, in ascending order, and where each text's begin.

    A text with fewer than `words` words has one n-gram of all of them; one
    without words has none.  Letters A to Z count as lower case.
    """
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    starts, lengths, first = word_spans(data, bounds, WORD_SEPARATORS)
    hashes = word_hashes(data, starts, lengths)
    n = np.diff(first)
    grams = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    at = spread(first[:-1], grams)
    owner = np.repeat(np.arange(len(n)), grams)
    value, end = np.zeros(len(at), np.uint64), first[1:][owner]
    for step in range(words):
        there = at + step < end
        value[there] = mix(value[there] * np.uint64(3) ^ hashes[at[there] + step])
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(n) + 1))


def band_keys(values: np.ndarray, bounds: np.ndarray, bands: int) -> np.ndarray:
    """The minhash signature of each band for every non-empty set, a row each."""
    random = np.random.default_rng(7)
    factors = random.integers(0, 1 << 31, (bands, BAND_ROWS), np.uint32) * np.uint32(2) + np.uint32(1)
    terms = random.integers(0, 1 << 32, (bands, BAND_ROWS), np.uint32)
    first = bounds[:-1][np.diff(bounds) > 0]
    short = (values >> np.uint64(32)).astype(np.uint32)
    keys = np.empty((len(first), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(first), band + 1, np.uint64)
        for factor, term in zip(factors[band], terms[band], strict=True):
            key = mix(key ^ np.minimum.reduceat(short * factor + term, first)) if len(first) else key
        keys[:, band] = key
    return keys


def signatures(docs: DataFrame, words: int, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """id, n_shingles, set_a, set_b (together they stand for the set) and bands of each text."""
    bands = n_bands(threshold)
    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))

    def run(batches):
        for rows in slices(batches):
            values, bounds = shingle_sets(rows.column(1), words)
            sizes = np.diff(bounds)
            some = sizes > 0
            sums = np.zeros((2, len(sizes)), np.uint64)
            if some.any():
                for row, salt in zip(sums, (np.uint64(0), _SECOND), strict=True):
                    row[some] = np.add.reduceat(mix(values ^ salt), bounds[:-1][some])
            keys = band_keys(values, bounds, bands)
            edges = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.ravel().view(np.int64))),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return chosen.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>")


class CountTree:
    """An R-tree over points of counts; every node keeps the largest coordinates below it."""

    def __init__(self, points: np.ndarray):
        self.levels = [points]
        while len(self.levels[-1]) > FANOUT:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), FANOUT), axis=0))

    def search(self, point: np.ndarray, least: float) -> np.ndarray:
        """The points whose coordinate minima with `point` add up to `least` or more, in ascending order."""
        at = np.arange(len(self.levels[-1]))
        for level in reversed(self.levels):
            at = at[at < len(level)]
            at = at[np.minimum(level[at], point).sum(axis=1, dtype=np.int64) >= least]
            if level is not self.levels[0]:
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        return at


def similar_classes(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """A label for each set; sets have the same one if links of `percent` similarity connect them."""
    sizes = np.diff(bounds)
    order = np.argsort(sizes, kind="stable")
    label = np.arange(len(sizes))
    # With about four n-grams to a group, the bound tells unrelated texts apart.
    groups = 1 << int(np.clip(np.log2(max(np.median(sizes), 1) / 4), 4, 10))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(owner * groups + (values & np.uint64(groups - 1)).astype(np.int64), minlength=len(sizes) * groups)
    points = counts.reshape(-1, groups).astype(np.int32)[order]
    tree, by_size = CountTree(points), sizes[order]
    for i in range(1, len(order)):
        # Of equal size at most, and at least the share of it that the similarity asks for.
        smallest = np.searchsorted(by_size, -(-percent * int(by_size[i]) // 100))
        if smallest >= i:
            continue
        share = percent / (100 + percent)
        near = tree.search(points[i], share * (by_size[i] + by_size[smallest]) - 1e-6)
        near = near[(near >= smallest) & (near < i)]
        own = values[bounds[order[i]] : bounds[order[i] + 1]]
        for j in near[::-1]:
            a, b = order[i], order[j]
            if label[a] == label[b]:
                continue
            other = values[bounds[b] : bounds[b + 1]]
            # Both are sorted: a value of one is in the other if it stands where it would go.
            place = np.searchsorted(own, other).clip(max=len(own) - 1)
            shared = int((own[place] == other).sum())
            if 100 * shared >= percent * (len(own) + len(other) - shared):
                label[label == label[b]] = label[a]
    return label


def similar_texts(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, n_shingles, component_id for every row.

    Texts are linked if their sets of `words`-word n-grams share at least
    `percent` of their union; `component_id` is the smallest id that links
    lead to.  Texts without words (NULL, empty) are linked with nothing, rows
    without an id neither, and their component is their own id.  Other columns
    are not read.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "signatures")
    signatures(docs, words, percent / 100, id_col, text_col).write.parquet(path)
    signed = spark.read.parquet(path)
    usable = signed.where("id IS NOT NULL AND n_shingles > 0")
    same_set = ["n_shingles", "set_a", "set_b"]
    # One text stands for all that have the same set.
    path = fresh_dir(spark, "sets")
    usable.groupBy(same_set).agg(F.min("id").alias("node")).write.parquet(path)
    sets = spark.read.parquet(path)
    bands = usable.join(sets, same_set).where("id = node").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("_last")).where("b < _last")
    together = bands.join(shared, "band").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    path = fresh_dir(spark, "clusters")
    connected_components(together).withColumnRenamed("component", "cluster").write.parquet(path)
    clusters = spark.read.parquet(path)
    n_tiles = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / TILE_TEXTS).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), "tiles").cast("int")
    # A text meets every other tile once; which of the two comes first doesn't matter.
    met = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    placed = clusters.join(n_tiles, "cluster").withColumn("tile", tile).select("node", "cluster", "tile", met.alias("other"))
    placed = placed.select("node", "cluster", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy(np.int64)
        label = similar_classes(*shingle_sets(pa.array(rows["text"], pa.string()), words), percent)
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, label, nodes)
        linked = nodes != least[label]
        return pd.DataFrame({"a": nodes[linked], "b": least[label][linked]})

    # Without the hint a small input would be broadcast, and its plan say nothing about a large one.
    links = texts.join(placed.hint("merge"), "node").groupBy("cluster", "i", "j").applyInPandas(link, "a long, b long")
    classes = sets.join(connected_components(links), "node", "left").select(
        *same_set, F.coalesce("component", "node").alias("component")
    )
    found = signed.select("id", *same_set).join(classes, same_set, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))


def drop_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents, all columns as they are, of which each class of similar texts keeps the smallest doc_id."""
    found = similar_texts(docs, words, percent)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document under links of 85 % similarity of four-word n-grams."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)
