"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the full sequence length as fit, then the binary digits of the rest,
longest first.  Each piece is a sequence by itself, and sequences of equal
length form a bucket from which a trainer draws its batches.  So no sequence
crosses documents, none is padded, and no shuffle is needed.
"""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.boundary_bpe import encoder, vocabulary_path
from routeweather.llm.corpus import read_table, slices

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 2


def piece_lengths(n_tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The lengths, all powers of two up to `longest`, that `n_tokens` is cut into."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1
    ]


def pack_documents(
    docs: DataFrame,
    path: str | None = None,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    `ids` (little-endian unsigned 32-bit integers) are the piece's tokens,
    `start` the document's tokens before it, `doc_tokens` all of them with the
    closing `end_id`.  `length` is also the piece's bucket.  A NULL or empty
    text gives one piece that holds only `end_id`.  `longest` must be a power
    of two.  Repeated rows are packed as often as they occur.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    path = vocabulary_path(path)
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    key_type = chosen.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {key_type}, start long, length long, ids binary, doc_tokens long"

    def run(batches):
        bpe, closing = encoder(path), end_id.to_bytes(4, "little")
        for rows in slices(batches):
            ids, bounds = bpe.encode(rows.column(1))
            at, starts, lengths, pieces, totals = [], [], [], [], []
            for i, (begin, end) in enumerate(pairwise(bounds.tolist())):
                tokens = ids[begin:end].tobytes() + closing
                start, total = 0, end - begin + 1
                for length in piece_lengths(total, longest):
                    at.append(i)
                    starts.append(start)
                    lengths.append(length)
                    pieces.append(tokens[4 * start : 4 * (start + length)])
                    totals.append(total)
                    start += length
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0).take(pa.array(at, pa.int64())),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(pieces, pa.binary()),
                    pa.array(totals, pa.int64()),
                ],
                names=[id_col, "start", "length", "ids", "doc_tokens"],
            )

    pieces = chosen.mapInArrow(run, schema)
    return pieces.select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write packed pieces as Parquet, one folder per sequence length."""
    packed.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with the CRC-32 of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
