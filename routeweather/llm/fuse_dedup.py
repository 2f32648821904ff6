"""Exact de-duplication of incoming texts against an immutable snapshot.

A snapshot of the corpus never changes once written, so its text digests are
put into static binary fuse filters: about nine bits a text, no false
negatives, one false positive in 256.  An incoming digest that its filter
rejects is new for certain and never meets the snapshot again.  Only the rest
is joined with the snapshot's buckets, where full digests and byte lengths are
compared.  Duplicates within the incoming batch are grouped by themselves.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routeweather.llm.corpus import read_table, slices
from routeweather.llm.word_arrays import mix
from routeweather.workspace import fresh_dir

# Digests in one filter, on average; a filter is built by one task.
KEYS_PER_FILTER = 200_000


class BinaryFuseFilter:
    """A static set of 64-bit keys that answers "surely not" or "probably"."""

    def __init__(self, seed: int, segment: int, prints: np.ndarray):
        self.seed, self.segment, self.prints = seed, segment, prints

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, n_segments: int) -> tuple[np.ndarray, np.ndarray]:
        """Three slots in neighbouring segments for each key, and its fingerprint."""
        hashed = mix(keys + np.uint64(seed))
        first = ((hashed >> np.uint64(32)) * np.uint64(n_segments - 2) >> np.uint64(32)).astype(np.int64)
        other = mix(hashed)
        inside = [(other >> np.uint64(shift)) & np.uint64(segment - 1) for shift in (0, 20, 40)]
        slots = np.stack([(first + i) * segment + p.astype(np.int64) for i, p in enumerate(inside)])
        return slots, (hashed & np.uint64(0xFF)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        """The filter of distinct unsigned 64-bit keys."""
        n = len(keys)
        segment = 1 << int(np.clip(np.log(max(n, 2)) / np.log(3.33) + 2.25, 2, 18))
        room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2))) + 8
        n_segments = int(np.ceil(room / segment)) + 2
        for seed in range(1, 1000):
            slots, prints = cls._places(keys, seed, segment, n_segments)
            order = cls._peel(slots, n_segments * segment)
            if order is not None:
                table = np.zeros(n_segments * segment, np.uint8)
                for which, own in reversed(order):
                    # The key's own slot is still 0, so all three make up its fingerprint.
                    table[own] = prints[which] ^ np.bitwise_xor.reduce(table[slots[:, which]], axis=0)
                return cls(seed, segment, table)
            # Too dense for this many keys: more room with every other attempt.
            n_segments += seed % 2
        raise ValueError("the keys are not distinct")

    @staticmethod
    def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Take away, wave by wave, the keys that have a slot to themselves: those keys and slots."""
        load = np.bincount(slots.ravel(), minlength=size)
        # The sum of the key numbers in a slot is the number of the one key that is left there.
        held = np.zeros(size, np.int64)
        numbers = np.arange(slots.shape[1])
        for row in slots:
            np.add.at(held, row, numbers)
        order, left = [], slots.shape[1]
        alone = np.flatnonzero(load == 1)
        while len(alone):
            which, at = np.unique(held[alone], return_index=True)
            order.append((which, alone[at]))
            left -= len(which)
            touched = slots[:, which]
            for row in touched:
                np.subtract.at(load, row, 1)
                np.subtract.at(held, row, which)
            touched = np.unique(touched)
            alone = touched[load[touched] == 1]
        return None if left else order

    def contains(self, keys: np.ndarray) -> np.ndarray:
        slots, prints = self._places(keys, self.seed, self.segment, len(self.prints) // self.segment)
        return np.bitwise_xor.reduce(self.prints[slots], axis=0) == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], "<u8").tobytes() + self.prints.tobytes()

    @classmethod
    def from_bytes(cls, raw: bytes) -> BinaryFuseFilter:
        seed, segment = np.frombuffer(raw, "<u8", 2)
        return cls(int(seed), int(segment), np.frombuffer(raw, np.uint8, offset=16))


def digest(text: bytes) -> bytes:
    """SHA-256 of a UTF-8 text whose letters A to Z are lower-cased; `bytes.lower` touches no others."""
    return hashlib.sha256(text.lower()).digest()


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, digest (SHA-256), n_bytes and key (the digest's first 64 bits) of each text.

    Letters A to Z count as lower case; a NULL text counts as empty.
    """
    chosen = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("_text"))
    key_type = chosen.schema[0].dataType.simpleString()

    def run(batches):
        for rows in slices(batches):
            texts = rows.column(1).to_pylist()
            digests = [digest(text) for text in texts]
            keys = np.frombuffer(b"".join(d[:8] for d in digests), "<i8")
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array(digests, pa.binary()),
                    pa.array([len(text) for text in texts], pa.int64()),
                    pa.array(keys),
                ],
                names=[id_col, "digest", "n_bytes", "key"],
            )

    return chosen.mapInArrow(run, f"`{id_col}` {key_type}, digest binary, n_bytes long, key long")


def buckets(digests: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """digest, n_bytes, key, keep_id (largest id) and group_size of each distinct text."""
    return digests.groupBy("digest", "n_bytes", "key").agg(
        F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )


def build_filters(snapshot: DataFrame, n_filters: int) -> DataFrame:
    """part, filter: the fuse filters over a snapshot's buckets; write them beside the snapshot."""

    def build(part: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(rows["key"].to_numpy(np.int64).view(np.uint64))
        return pd.DataFrame({"part": [part[0]], "filter": [BinaryFuseFilter.build(keys).to_bytes()]})

    parts = snapshot.select(F.pmod("key", F.lit(n_filters)).cast("int").alias("part"), "key")
    return parts.groupBy("part").applyInPandas(build, "part int, filter binary")


def screen(batch: DataFrame, filters: DataFrame, n_filters: int) -> DataFrame:
    """The batch's buckets with `maybe_known`: whether the snapshot's filter lets them pass."""
    schema = T.StructType([*batch.schema, T.StructField("maybe_known", T.BooleanType())])

    def ask(rows: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy(np.int64).view(np.uint64)
        known = np.zeros(len(rows), bool)
        if len(own):
            known = BinaryFuseFilter.from_bytes(own["filter"].iloc[0]).contains(keys)
        return rows.drop(columns="part").assign(maybe_known=known)

    parts = batch.withColumn("part", F.pmod("key", F.lit(n_filters)).cast("int"))
    return parts.groupBy("part").cogroup(filters.groupBy("part")).applyInPandas(ask, schema)


def merge_batch(snapshot: DataFrame, batch: DataFrame, keys_per_filter: int = KEYS_PER_FILTER) -> DataFrame:
    """The buckets of snapshot and batch together, each distinct text once.

    Both are tables as `buckets` makes them.  Only texts of the batch that
    pass the snapshot's filters are joined with it.
    """
    # At least enough filters for all cores.
    n_filters = max(2 * snapshot.sparkSession.sparkContext.defaultParallelism, -(-snapshot.count() // keys_per_filter))
    screened = screen(batch, build_filters(snapshot, n_filters), n_filters)
    columns = ["digest", "n_bytes", "key", "keep_id", "group_size"]
    known = screened.where("maybe_known").select(
        "digest", "n_bytes", F.col("keep_id").alias("_keep"), F.col("group_size").alias("_size")
    )
    # Snapshot texts without a match, matched ones, and false positives of the filters.
    joined = snapshot.join(known, ["digest", "n_bytes"], "full").select(
        "digest",
        "n_bytes",
        "key",
        F.greatest("keep_id", "_keep").alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("_size", F.lit(0))).alias("group_size"),
    )
    return joined.unionByName(screened.where(~F.col("maybe_known")).select(columns))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, keep_id, group_size, kept, digest for every row: of equal texts the largest id stays.

    About half of the rows, by the hash of their ids, is taken as the snapshot, the
    other as the incoming batch; the result doesn't depend on how they are
    divided.  Ids may be of any type that can be compared; NULL stays only if no
    equal text has an id.  If one row is there several times with the id that stays, all
    its copies are marked as kept; `drop_duplicates` keeps one.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "digests")
    text_digests(docs, id_col, text_col).write.parquet(path)
    digests = spark.read.parquet(path)
    new = F.xxhash64(id_col) % 2 == 0
    path = fresh_dir(spark, "snapshot")
    buckets(digests.where(~new), id_col).write.parquet(path)
    merged = merge_batch(spark.read.parquet(path), buckets(digests.where(new), id_col))
    # Between two stored tables Spark can split the rows of a text that very many documents have.
    path = fresh_dir(spark, "classes")
    merged.write.parquet(path)
    classes = spark.read.parquet(path).select("digest", "n_bytes", "keep_id", "group_size")
    joined = digests.select(id_col, "digest", "n_bytes").join(classes, ["digest", "n_bytes"])
    kept = F.col(id_col).eqNullSafe(F.col("keep_id"))
    return joined.select(id_col, "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without those whose text one with a larger doc_id has.

    Of a row that is there several times, one stays.
    """
    names = docs.columns
    at, own = names.index("text"), f"c{names.index('doc_id')}"
    # Numbered columns, so that none can clash with those added here.
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    schema = T.StructType([*rows.schema, T.StructField("digest", T.BinaryType())])

    def run(batches):
        for rows in batches:
            texts = rows.column(at).cast(pa.binary()).fill_null(b"")
            digests = pa.array([digest(text.as_py()) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns, digests], names=schema.names)

    kept = deduplicate(docs).where("kept").select(F.col("doc_id").alias("id"), F.col("digest").alias("kept"))
    stays = F.col(own).eqNullSafe(F.col("id")) & (F.col("digest") == F.col("kept"))
    rows = rows.mapInArrow(run, schema).join(kept.distinct(), stays, "left_semi")
    return rows.dropDuplicates([own, "digest"]).drop("digest").toDF(*names)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the one that stays of its equal texts, how many there are, and whether it is the one."""
    found = deduplicate(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
