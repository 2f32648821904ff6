"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents a classifier is fitted on at most.
MAX_TRAINING_ROWS = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """text, label (0 or 1) of at most about `max_rows` documents that carry the label.

    Which ones is decided by a hash of the id, so the sample is the same on
    every run.  A document labelled twice counts as 1 if any label is 1; rows
    without an id or a label are left out.  The labels of the sample, ids and
    numbers of a known maximum, are broadcast; no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("_label"))
    there = docs.select("doc_id").distinct()
    chosen = known.join(there, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("_label").alias("label")
    )
