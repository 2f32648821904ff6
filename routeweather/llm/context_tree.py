"""Language-model scoring by context-tree weighting.

A text is coded byte by byte up to its end, and every byte is decided bit by
bit.  For each bit there is a tree of contexts: the bytes before it in the
text, from none up to `DEPTH`, across the borders of words.  Every node has a
Krichevsky-Trofimov estimate of the bit from all training texts, and the
weighting mixes the estimates of all depths by how well each of them would have
coded those texts.

No context is dropped, however rare.  The counts are dealt out by the last
`SHARED` bytes of the context, so that each part holds whole subtrees.  Only
the few levels above them, whose size the alphabet bounds, are known
everywhere.  Each block of texts sends its distinct grams to the parts and gets
their probabilities back, so shuffles carry no texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.corpus import WORD_SEPARATORS, fold, read_table, slices
from routeweather.llm.word_arrays import mix, text_bytes, word_hashes, word_spans
from routeweather.workspace import fresh_dir

DEPTH = 5
# Grams with the same last bytes of context are counted together.
SHARED = 3
BLOCK_BYTES = 8 << 20
# Text for which there is one part of the counts, so that parts don't grow with the corpus.
PART_BYTES = 16 << 20

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Closes each text; no UTF-8 text has this byte.
_TEXT_END = 0xFF
BLOCK_SCHEMA = "block string, ids array<long>, held_out array<boolean>, lengths array<long>, text binary"
DEALT_SCHEMA = "block string, part int, keys binary, counts binary"
ANSWER_SCHEMA = "block string, kind string, keys binary, found binary"


def squeeze(numbers: np.ndarray) -> bytes:
    """Whole numbers of 0 to 2**63 as compressed bytes, the low bytes of all before the next ones."""
    planes = np.ascontiguousarray(numbers.astype("<i8").reshape(-1).view(np.uint8).reshape(-1, 8).T)
    return len(numbers.reshape(-1)).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unsqueeze(raw: bytes) -> np.ndarray:
    """The numbers that `squeeze` has packed."""
    n = int.from_bytes(raw[:8], "little")
    planes = np.frombuffer(pa.decompress(raw[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<i8").reshape(-1)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series."""
    shift, x = np.zeros_like(x), x.astype(float)
    for _ in range(7):
        small = x < 7
        shift[small] -= np.log(x[small])
        x = x + small
    return shift + (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def kt_block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The log probability that the Krichevsky-Trofimov estimator gives such a row of bits."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - np.log(np.pi) - log_gamma(zeros + ones + 1.0)


def pack_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as compressed bytes."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(raw: bytes) -> np.ndarray:
    """The keys that `pack_keys` has packed."""
    return np.cumsum(unsqueeze(raw).view(np.uint64), dtype=np.uint64)


def mask(n_bytes: int) -> np.uint64:
    return np.uint64((1 << 8 * n_bytes) - 1)


def spell(data: np.ndarray, bounds: np.ndarray, depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and end of the texts, and how many each text has.

    A gram is a byte, as the lowest byte of a number, with up to six bytes before it, the
    nearest one next.  Each text is preceded by an end and, before that, zeros.
    """
    sizes = np.diff(bounds) + 1
    closed = np.insert(data[: bounds[-1]], bounds[1:], _TEXT_END)
    closed = np.concatenate([np.array([0] * 6 + [_TEXT_END], np.uint8), closed])
    grams = np.ndarray(len(closed) - 7, ">u8", buffer=closed, strides=(1,)).astype(np.uint64)
    starts = np.cumsum(sizes) - sizes
    for place in range(6):
        grams[starts[sizes > place] + place] &= mask(place + 2)
    grams &= mask(depth + 1)
    return grams, sizes


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and, as 0, end of the texts, and how many each text has."""
    starts, lengths, first = word_spans(data, bounds, WORD_SEPARATORS)
    return np.insert(word_hashes(data, starts, lengths), first[1:], 0), np.diff(first) + 1


@dataclass
class Level:
    """The nodes of one depth: the context above the lowest byte, in which the bits decided so far follow a 1."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    # The log probability of what a node has seen, and the part of it that is the node's own estimate.
    weighted: np.ndarray
    share: np.ndarray


def deepest_level(grams: np.ndarray, counts: np.ndarray) -> Level:
    """The nodes of distinct grams, each counted so many times."""
    byte, context = grams & np.uint64(255), grams & ~np.uint64(255)
    key = [context | (np.uint64(1) << np.uint64(b)) | (byte >> np.uint64(8 - b)) for b in range(8)]
    bit = np.concatenate([(byte >> np.uint64(7 - b)) & np.uint64(1) for b in range(8)]) == 1
    keys, at = np.unique(np.concatenate(key), return_inverse=True)
    n = np.tile(counts.astype(float), 8)
    zeros, ones = np.bincount(at, n * ~bit, len(keys)), np.bincount(at, n * bit, len(keys))
    return Level(keys, zeros, ones, kt_block(zeros, ones), np.ones(len(keys)))


def level_above(below: Level, depth: int) -> Level:
    """The nodes of `depth`, from all of those one byte deeper."""
    keys, at = np.unique(below.keys & mask(depth + 1), return_inverse=True)
    zeros, ones, split = (np.bincount(at, n, len(keys)) for n in (below.zeros, below.ones, below.weighted))
    alone = kt_block(zeros, ones)
    weighted = np.logaddexp(alone, split) - np.log(2)
    return Level(keys, zeros, ones, weighted, np.exp(alone - np.log(2) - weighted))


def levels_up(level: Level, depth: int, top: int) -> list[Level]:
    """The levels from `top` down to `level`, which is that of `depth`."""
    levels = [level]
    for d in range(depth - 1, top - 1, -1):
        levels.insert(0, level_above(levels[0], d))
    return levels


@dataclass
class ContextTree:
    """For each depth the nodes in ascending order, and the mixed probability of a 1 at each.

    `passed` and `left` are, for the last depth, the mixture of the estimates
    down to there and the weight that is left to deeper ones.
    """

    keys: list[np.ndarray]
    ones: list[np.ndarray]
    passed: np.ndarray
    left: np.ndarray

    def deepen(self, levels: list[Level]) -> ContextTree:
        """This tree with further levels; it must hold the nodes above theirs."""
        keys, mixed, passed, left = [*self.keys], [*self.ones], self.passed, self.left
        for level in levels:
            if keys:
                parent = np.searchsorted(keys[-1], level.keys & mask(len(keys)))
                passed, left = passed[parent], left[parent]
            else:
                passed, left = np.zeros(len(level.keys)), np.ones(len(level.keys))
            estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
            keys.append(level.keys)
            mixed.append(passed + left * estimate)
            passed, left = passed + left * level.share * estimate, left * (1 - level.share)
        return ContextTree(keys, mixed, passed, left)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each gram's last byte after the bytes before it.

        The deepest node that training texts reached speaks for itself and all
        nodes above it.  A bit without any node is even.
        """
        total = np.zeros(len(grams))
        contexts, byte = grams & ~np.uint64(255), grams & np.uint64(255)
        for bit in range(8):
            nodes = contexts | (np.uint64(1) << np.uint64(bit)) | (byte >> np.uint64(8 - bit))
            one = np.full(len(grams), 0.5)
            open_ = np.arange(len(grams))
            for depth in range(len(self.keys) - 1, -1, -1):
                known = self.keys[depth]
                if len(known):
                    asked = nodes[open_] & mask(depth + 1)
                    at = np.searchsorted(known, asked).clip(max=len(known) - 1)
                    hit = known[at] == asked
                    one[open_[hit]] = self.ones[depth][at[hit]]
                    open_ = open_[~hit]
            total += np.log10(np.where(byte >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
        return total


NO_TREE = ContextTree([], [], np.zeros(0), np.zeros(0))


def fit_tree(grams: np.ndarray, counts: np.ndarray, depth: int = DEPTH) -> ContextTree:
    """The weighted tree of distinct grams, each of `depth` context bytes and the next byte."""
    return NO_TREE.deepen(levels_up(deepest_level(grams, counts), depth, 0))


def text_blocks(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Blocks of whole texts, one row a block (see `BLOCK_SCHEMA`).  Letters A to Z become lower case."""
    chosen = docs.select(F.col(id_col).cast("long"), held_out, F.col(text_col).cast("string"), F.spark_partition_id())

    def pack(rows: pa.Table, name: str) -> pa.RecordBatch:
        data, bounds = text_bytes(rows.column(2).combine_chunks())
        columns = [
            pa.array([name]),
            pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
            pa.array([rows.column(1).to_pylist()], pa.list_(pa.bool_())),
            pa.array([np.diff(bounds)], pa.list_(pa.int64())),
            pa.array([pa.compress(_LOWER[data].tobytes(), "zstd", asbytes=True)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

    def run(batches):
        held, size, number, part = [], 0, 0, 0
        for rows in slices(batches):
            part = rows.column(3)[0].as_py()
            held.append(rows)
            size += rows.column(2).nbytes
            if size >= BLOCK_BYTES:
                yield pack(pa.Table.from_batches(held), f"{part}-{number}")
                held, size, number = [], 0, number + 1
        if held:
            yield pack(pa.Table.from_batches(held), f"{part}-{number}")

    return chosen.toDF("id", "held_out", "text", "part").mapInArrow(run, BLOCK_SCHEMA)


def unpack(text: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a block's texts, followed by eight zeros, and where each begins and the last ends."""
    bounds = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return np.frombuffer(pa.decompress(text, int(bounds[-1]) + 8, "zstd"), np.uint8), bounds


def deal(blocks: DataFrame, keys_of: Callable, part_by: Callable, n_parts: int) -> DataFrame:
    """The distinct keys of each block by part, and how often each occurs in the block's training texts."""

    def run(batches):
        for rows in batches:
            for block, held_out, lengths, text in rows.itertuples(index=False):
                keys, sizes = keys_of(*unpack(text, lengths))
                held = np.sort(keys[np.repeat(np.asarray(held_out, bool), sizes)])
                keys.sort()
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                counts = np.diff(first, append=len(keys))
                keys = keys[first]
                counts -= np.searchsorted(held, keys, "right") - np.searchsorted(held, keys, "left")
                part = (mix(part_by(keys)) % np.uint64(n_parts)).astype(int)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(n_parts + 1))
                dealt = [(p, order[edges[p] : edges[p + 1]]) for p in range(n_parts) if edges[p] < edges[p + 1]]
                yield pd.DataFrame(
                    {
                        "block": block,
                        "part": [p for p, _ in dealt],
                        "keys": [pack_keys(keys[at]) for _, at in dealt],
                        "counts": [squeeze(counts[at]) for _, at in dealt],
                    }
                )

    return blocks.select("block", "held_out", "lengths", "text").mapInPandas(run, DEALT_SCHEMA)


def add_up(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all blocks in a part that training texts have, and how often."""
    keys = np.concatenate([unpack_keys(k) for k in rows["keys"]])
    counts = np.concatenate([unsqueeze(c) for c in rows["counts"]])
    keys, at = np.unique(keys[counts > 0], return_inverse=True)
    return keys, np.bincount(at, counts[counts > 0], len(keys)).astype(np.int64)


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, other: float = 0) -> np.ndarray:
    """The value of each key, or `other` where it isn't known."""
    at = pc.index_in(pa.array(keys), value_set=pa.array(known)).fill_null(len(known)).to_numpy()
    return np.append(values, np.array(other, values.dtype))[at]


def count_words(blocks: DataFrame, n_parts: int) -> DataFrame:
    """How often the words of each block occur in all training texts.

    One row of each part also has what the part adds to the corpus: `n_words`,
    its distinct words, and `n_tokens`.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        known, counts = add_up(rows)
        first = np.arange(len(rows)) == 0
        return pd.DataFrame(
            {
                "block": rows["block"],
                "kind": "word",
                "keys": rows["keys"],
                "found": [squeeze(look_up(unpack_keys(k), known, counts)) for k in rows["keys"]],
                "n_words": np.where(first, len(known), 0),
                "n_tokens": np.where(first, counts.sum(), 0),
            }
        )

    dealt = deal(blocks, token_hashes, lambda keys: keys, n_parts)
    return dealt.groupBy("part").applyInPandas(run, ANSWER_SCHEMA + ", n_words long, n_tokens long")


def count_grams(blocks: DataFrame, n_parts: int) -> DataFrame:
    """All grams of the training texts with their counts, one row a part.

    `blocks` and `asked` are the blocks with grams in the part, and which.
    `roots` are the topmost nodes of the part's subtrees.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        grams, counts = add_up(rows)
        root = levels_up(deepest_level(grams, counts), DEPTH, SHARED)[0]
        return pd.DataFrame(
            {
                "grams": [pack_keys(grams)],
                "counts": [squeeze(counts)],
                "blocks": [rows["block"].tolist()],
                "asked": [rows["keys"].tolist()],
                "roots": [[a.tobytes() for a in (root.keys, root.zeros, root.ones, root.weighted)]],
            }
        )

    dealt = deal(blocks, spell, lambda grams: (grams >> np.uint64(8)) & mask(SHARED), n_parts)
    return dealt.groupBy("part").applyInPandas(
        run, "grams binary, counts binary, blocks array<string>, asked array<binary>, roots array<binary>"
    )


def top_of_tree(grams: DataFrame) -> ContextTree:
    """The levels above the parts' subtrees."""

    def run(batches):
        # Nodes one byte above the roots are in many parts; what each part adds to them is summed here.
        for rows in batches:
            for (roots,) in rows.itertuples(index=False):
                keys, *sums = (np.frombuffer(r, t) for r, t in zip(roots, ("u8", "f8", "f8", "f8"), strict=True))
                keys, at = np.unique(keys & mask(SHARED), return_inverse=True)
                zeros, ones, weighted = (np.bincount(at, s, len(keys)) for s in sums)
                yield pd.DataFrame({"key": keys.view(np.int64), "zeros": zeros, "ones": ones, "weighted": weighted})

    parts = grams.select("roots").mapInPandas(run, "key long, zeros double, ones double, weighted double")
    nodes = parts.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "weighted"))).toPandas()
    # All nodes are their own only child here, so the level above takes them as they are.
    keys = nodes["key"].to_numpy(np.int64).view(np.uint64)
    sums = (nodes[c].to_numpy(float) for c in ("zeros", "ones", "weighted"))
    below = Level(keys, *sums, np.ones(len(nodes)))
    return NO_TREE.deepen(levels_up(level_above(below, SHARED - 1), SHARED - 1, 0))


def gram_scores(grams: DataFrame, top: ContextTree) -> DataFrame:
    """The log10 probability of every gram of each block."""
    top = grams.sparkSession.sparkContext.broadcast(top)

    def run(batches):
        for rows in batches:
            for raw, counts, blocks, asked in rows.itertuples(index=False):
                known = unpack_keys(raw)
                tree = top.value.deepen(levels_up(deepest_level(known, unsqueeze(counts)), DEPTH, SHARED))
                scores = tree.log10(known)
                for block, keys in zip(blocks, asked, strict=True):
                    own = unpack_keys(keys)
                    found = look_up(own, known, scores, np.nan)
                    new = np.isnan(found)
                    found[new] = tree.log10(own[new])
                    yield pd.DataFrame(
                        {"block": [block], "kind": "gram", "keys": [keys], "found": [found.astype("<f4").tobytes()]}
                    )

    return grams.select("grams", "counts", "blocks", "asked").mapInPandas(run, ANSWER_SCHEMA)


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Score every whole text with models learned from those that are not `held_out`.

    Returns id, held_out, n_tokens (words and one end), n_known (those that the
    training texts have), train_tokens, base_score (log10 probability by word
    frequencies, one added to each), score (log10 probability of all bytes and
    the end by the context tree) and bits_per_byte.  A NULL text counts as empty
    and consists of its end.  Rows map one to one; other columns are not read.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "blocks")
    text_blocks(docs, F.coalesce(held_out, F.lit(False)), id_col, text_col).write.parquet(path)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    size = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // part_bytes))
    path = fresh_dir(spark, "grams")
    count_grams(blocks, n_parts).write.parquet(path)
    grams = spark.read.parquet(path)
    path = fresh_dir(spark, "words")
    count_words(blocks, n_parts).write.parquet(path)
    words = spark.read.parquet(path)
    n_words, train_tokens = (n or 0 for n in words.agg(F.sum("n_words"), F.sum("n_tokens")).first())
    answers = words.drop("n_words", "n_tokens").unionByName(gram_scores(grams, top_of_tree(grams)))

    def score(block: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        data, bounds = unpack(row["text"], row["lengths"])

        def values(kind: str, keys: np.ndarray, read: Callable) -> np.ndarray:
            own = parts[parts["kind"] == kind]
            known = np.concatenate([unpack_keys(k) for k in own["keys"]])
            return look_up(keys, known, np.concatenate([read(f) for f in own["found"]]))

        tokens, n_tokens = token_hashes(data, bounds)
        seen = values("word", tokens, unsqueeze)
        first = np.cumsum(n_tokens) - n_tokens
        base = np.log10((seen + 1) / (train_tokens + n_words + 1))
        spelled, sizes = spell(data, bounds)
        coded = values("gram", spelled, lambda raw: np.frombuffer(raw, "<f4"))
        total = np.add.reduceat(coded, np.cumsum(sizes) - sizes, dtype=float)
        return pd.DataFrame(
            {
                "id": pd.array(row["ids"], "Int64"),
                "held_out": row["held_out"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat((seen > 0).astype(np.int64), first),
                "train_tokens": train_tokens,
                "base_score": np.add.reduceat(base, first),
                "score": total,
                "bits_per_byte": -total * np.log2(10) / sizes,
            }
        )

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score,
        "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double",
    )
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code lengths of all documents; a seventh of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, fold(F.col("doc_id"), 7) == 2)
