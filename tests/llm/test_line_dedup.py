"""Repeated lines against a brute-force version, on texts made up for the test."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from routeweather.llm import line_dedup

LICENSE = "Permission to copy this made-up text is granted to all"
ACCENTS = "Ünder the same ÄCCENTS but other case of letters A-Z, again"
TEXTS = [
    None,
    "",
    f"first\n{LICENSE}\nlast",
    f"  {LICENSE.upper()}\t\r\n\n{ACCENTS}",
    f"{LICENSE}\n{LICENSE}\nshort\n{ACCENTS.replace('AGAIN', 'again')}",
    f"{ACCENTS.lower()}\nshort",
    LICENSE,
    f"{ACCENTS}\nshort\n",
    "\n".join(f"{i % 70} is the number of this line, which is a long one" for i in range(1000)),
    "\n".join(f"{i} is the number of this line, which is a long one" for i in range(130)) + f"\n{LICENSE}",
    "short\n" * 3,
]
SCHEMA = "doc_id long, text string, keep string, id string, line string"


def documents(spark):
    rows = [(i, text, "k", "i", "l") for i, text in enumerate(TEXTS)]
    # A repeated row, another text under the same id, and a row without an id.
    rows += [rows[4], (6, f"other\n{LICENSE}", None, None, None), (None, f"none\n{LICENSE}", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            holders[key(line)].add(-1 if row.doc_id is None else row.doc_id)
    out = []
    for row in rows:
        own = -1 if row.doc_id is None else row.doc_id
        lines = (row.text or "").split("\n")
        kept = [
            line for line in lines
            if len(key(line)) < min_chars or len(holders[key(line)]) < min_docs or max(holders[key(line)]) == own
        ]
        out.append((own, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("hot_lines", [1, line_dedup.HOT_LINES])
def test_equals_brute_force(spark, monkeypatch, hot_lines):
    # Lines counted before the shuffle and others must be treated alike.
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    docs = documents(spark)
    for min_chars, min_docs in ((40, 5), (40, 2), (5, 3)):
        got = line_dedup.drop_repeated_lines(docs, min_chars, min_docs).collect()
        rows = sorted((-1 if r.doc_id is None else r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got)
        assert rows == expected(docs.collect(), min_chars, min_docs)


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark).limit(0)).count() == 0


def test_job_keeps_every_document(spark, sf0001):
    rows = line_dedup.deduplicated_lines(spark, sf0001).collect()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    want = {own: (n, dropped) for own, n, dropped, _ in expected(docs, 40, 5)}
    assert {r.doc_id: (r.n_lines, r.n_dropped) for r in rows} == want
    assert any(r.n_dropped for r in rows)
