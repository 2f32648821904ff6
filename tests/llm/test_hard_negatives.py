"""Hard negatives against a brute-force search with whole numbers of any size."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from routeweather.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, share int"


@pytest.mark.parametrize(("top", "length"), [(3, 1), (300, 64), (1 << 27, 2500)])
def test_products_are_exact(top, length):
    rng = np.random.default_rng(7)
    a, b = rng.integers(-top, top + 1, (7, length)), rng.integers(-top, top + 1, (9, length))
    a[0] = b[0] = top
    primes = hard_negatives.moduli(float(length) * top * top)
    got = hard_negatives.products(
        hard_negatives.residues(a, primes), hard_negatives.residues(b, primes), primes
    )
    assert (got == a @ b.T).all()


def expected(rows, scale=256):
    held = {}
    for own, vector, label, *_ in rows:
        if own is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(scale * float(np.float32(x))) for x in vector])
        held[own] = min(held.get(own, row), row)
    out = []
    for anchor in (i for i in held if i % 10 == 0):
        label, vector = held[anchor]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in held.items()}
        order = sorted(held, key=lambda i: (-score[i], i))
        for positive in [i for i in order if held[i][0] == label and i != anchor][:5]:
            top = score[positive]
            near = [i for i in order if held[i][0] != label and 80 * top <= 100 * score[i] <= 100 * top]
            out += [(anchor, positive, n, i, top, score[i]) for n, i in enumerate(near[:5], 1)]
    return sorted(out)


def vectors():
    """Made-up vectors: several classes, a third of all rows the same vector, and unusable rows."""
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 0.5, -0.25], i % 4, "x", "y", 1) for i in range(100)]
    rows += [(i, [float(x) for x in rng.normal(size=3)], i % 4, "x", "y", 1) for i in range(100, 290)]
    rows += [rows[105], (105, [9.0, 9.0, 9.0], 3, None, None, None), (110, [1.0], 0, None, None, None)]
    rows += [
        (300, None, 1, None, None, None), (310, [1.0, None, 1.0], 1, None, None, None),
        (320, [float("nan"), 1.0, 1.0], 1, None, None, None), (330, [float("inf"), 1.0, 1.0], 1, None, None, None),
        (340, [1.0, 1.0, 1.0], None, None, None, None), (None, [1.0, 1.0, 1.0], 1, None, None, None),
        (350, [0.0, 0.0, 0.0], 1, None, None, None), (360, [2.0], 2, None, None, None), (370, [], 2, None, None, None),
    ]
    return rows


def test_equals_brute_force(spark, monkeypatch):
    rows = vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)
    # The same from many small blocks of anchors and rows.
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 30)
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_scores_too_large_for_64_bits_take_no_part(spark):
    rows = [(0, [1e30], 1, None, None, None), *((i, [1.0], i % 2, None, None, None) for i in (10, 11, 12))]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0).collect()
    assert [tuple(r) for r in found] == [(10, 12, 1, 11, 65536, 65536)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0).count() == 0


def test_job_moves_labels_of_every_seventh_row(spark, sf0001):
    rows = [
        (r.vec_id, r.embedding, (r.label + 1) % 10 if r.label is not None and r.vec_id % 7 == 0 else r.label)
        for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()
    ]
    want = [row for row in expected(rows) if row[0] % 100 == 0]
    assert sorted(map(tuple, hard_negatives.embedding_hard_negatives(spark, sf0001).collect())) == want
