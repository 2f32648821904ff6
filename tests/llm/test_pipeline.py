"""The corpus pipeline from made-up documents to packed sequences."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from routeweather.llm import fuse_dedup

WORDS = [a + b for a in ("ka", "lo", "mi", "ter", "sun", "vel") for b in ("ra", "do", "nix", "pel", "gor", "ta", "shu")]
# Columns that the operators could want for themselves.
CLASHING = ("_id", "_digest", "_kept", "pseudonyms", "digest", "key", "keep_id", "c0")


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents: clean, toxic, exact and near copies, one with an address, an empty one."""
    rng = random.Random(11)
    texts = [prose(rng, 60) for _ in range(120)]
    toxic = [prose(rng, 10) + " zorgh blarkh snikh " + prose(rng, 10) for _ in range(60)]
    near = texts[0].split()
    texts += [*toxic, texts[1].upper(), " ".join(["other", *near[1:]]), "Write to made.up@example.com at 10.20.30.40 " + prose(rng, 20), None]
    rows = [(i, text, "en", "web", len(text or ""), *CLASHING) for i, text in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(120 <= i < 180)) for i in range(len(texts) - 4)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/out"
        out.write.parquet(path)
        docs = spark.read.parquet(path)
        left[name] = {r.doc_id for r in docs.collect()}
    clean = set(range(120)) | {180, 181, 182, 183}
    assert left["toxicity"] == clean
    assert left["exact_dedup"] == clean - {1}
    assert len(left["near_dedup"] & {0, 181}) == 1 and left["near_dedup"] | {0, 181} == clean - {1}
    rows = {r.doc_id: r for r in docs.collect()}
    assert "made.up@example.com" not in rows[182].text and "10.20.30.40" not in rows[182].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) and [r[c] for c in CLASHING] == list(CLASHING) for r in rows.values())


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.count() > 0


def test_exact_dedup_of_text_ids(spark):
    rows = [("a", "One"), ("c", "one"), ("b", "ONE"), ("d", "two"), (None, "one"), (None, None)]
    found = fuse_dedup.deduplicate(spark.createDataFrame(rows, "doc_id string, text string"))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == {
        (None, None, 1, True), (None, "c", 4, False), ("a", "c", 4, False), ("b", "c", 4, False), ("c", "c", 4, True), ("d", "d", 1, True)
    }
    assert fuse_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).where(F.col("text") == "one").count() == 1
