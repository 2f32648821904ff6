"""Preparation of a document table for language-model training.

Toxic documents go, then exact copies, then near copies; personal values in
what is left are replaced by pseudonyms, and the texts are packed into training
sequences.  Every stage takes all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.binary_packing import pack_documents
from routeweather.llm.corpus import read_table
from routeweather.llm.fuse_dedup import drop_duplicates
from routeweather.llm.overlap_join import drop_similar
from routeweather.llm.pseudonyms import KEY_SETTING, UNSET_KEY, pseudonymise_documents
from routeweather.llm.toxicity import drop_toxic, fit_toxicity
from routeweather.workspace import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier fitted on the labelled ones rejects."""
    return drop_toxic(docs, *fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of texts that share 80 % of their five-word n-grams."""
    return drop_similar(docs)


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values; the number of characters follows the new text."""
    replaced = pseudonymise_documents(docs, spark.conf.get(KEY_SETTING, UNSET_KEY), spans_col=None)
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the tokens of all documents into sequences of power-of-two lengths."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
