"""Merkle trees in blocks against trees built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from routeweather.llm import merkle_manifest


def h(text):
    return sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of a tree, and each leaf's siblings with whether they come first."""
    siblings, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for own, i in zip(siblings, at):
            if (i ^ 1) < len(leaves):
                own.append((bool(i % 2), leaves[i ^ 1]))
            else:
                own.append((False, ""))
        leaves = [h("".join(leaves[i : i + 2])) for i in range(0, len(leaves), 2)]
        at = [i // 2 for i in at]
    return leaves[0], siblings


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(row[0], []).append(row)
    built = {name: tree([r[2] for r in members]) for name, members in trees.items()}
    root, upper = tree([built[name][0] for name in trees])
    out = []
    for (name, members), above in zip(trees.items(), upper):
        subroot, siblings = built[name]
        for (_, own, leaf, changed), below in zip(members, siblings):
            path, folded = below + above, changed or leaf
            for first, other in path:
                folded = h(other + folded if first else folded + other)
            out.append((own, leaf, subroot, root, h("".join(s for _, s in path)), folded))
    return sorted(out, key=str)


# Trees of 1, 2, 5, 64, 65 and 200 leaves; the last two take several blocks of 4 and of 64.
SIZES = {"": 1, "=a": 2, "=b": 5, "=c": 64, "=é": 65, "=z": 200}


@pytest.mark.parametrize("height", [2, 6, merkle_manifest.BLOCK_HEIGHT])
def test_versions_equal_whole_trees(spark, height):
    rows = [
        (name, i, h(f"{name}{i}"), h("changed") if i % 3 == 0 else None)
        for name, size in SIZES.items() for i in range(size)
    ]
    # A repeated row, and one without an id.
    rows += [rows[3], ("=b", None, h("none"), None)]
    leaves = spark.createDataFrame(rows, "tree string, id long, node string, changed string")
    got = merkle_manifest.verify_leaves(leaves.repartition(3), height).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table(spark):
    leaves = spark.createDataFrame([], "tree string, id long, node string, changed string")
    assert merkle_manifest.verify_leaves(leaves).count() == 0


def test_record_hash_tells_null_from_text(spark):
    rows = spark.createDataFrame([(1, "é", None), (1, "é", "-"), (1, None, "")], "a int, b string, c string")
    got = [r[0] for r in rows.select(merkle_manifest.record_hash([F.col(c) for c in rows.columns])).collect()]
    assert got == [h("1:12:é-"), h("1:12:é1:-"), h("1:1-0:")]


def test_job_finds_exactly_the_changed_records(spark, sf0001):
    rows = merkle_manifest.document_manifest(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    want = {r[0] for r in docs.where(changed & F.col("n_chars").isNotNull()).select("doc_id").collect()}
    found = rows.collect()
    assert {r.doc_id for r in found if not r.verified} == want and want
    assert len(found) == docs.count() and len({r.root for r in found}) == 1
