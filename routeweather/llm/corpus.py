"""Reading the corpus tables and small pieces the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# What separates words: the space and the control characters tab to carriage return.
WORD_SEPARATORS = b" \t\n\v\f\r"
# Texts, and bytes of them, that a Python task handles at once; an Arrow batch may hold many more.
SLICE_ROWS = 500
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, modulus: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `modulus` (a NULL id: fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % modulus, F.lit(0))


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces small enough that work on their bytes needs little memory.

    A text is never cut, so one that is longer than `SLICE_BYTES` comes alone.
    """
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            size = SLICE_ROWS
            while size > 1 and batch.slice(start, size).nbytes > SLICE_BYTES:
                size //= 2
            yield batch.slice(start, size)
            start += size
        # What Arrow keeps for later counts against the executor's memory.
        pa.default_memory_pool().release_unused()
