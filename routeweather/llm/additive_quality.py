"""Quality classifier: an additive model with pairwise interactions.

Every text is described by a few measures of its layout and wording.  Boosted
shallow trees, fitted to one measure after the other in many small rounds, add
up to one lookup table per measure; further ones over two measures add up to
tables of interactions.  A text's score is the sum of the entries its binned
measures pick, so each measure's effect can be read from its table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.corpus import WORD_SEPARATORS, fold, read_table, slices
from routeweather.llm.labels import MAX_TRAINING_ROWS, labelled_sample
from routeweather.llm.word_arrays import byte_set, text_bytes, word_hashes, word_spans

THRESHOLD = 0.3
BINS = 32
PAIR_BINS = 8

MEASURES = (
    "log_words",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "exclamation_marks",
    "bars",
    "other_marks",
    "beyond_ascii",
    "lines_per_word",
    "short_words",
    "word_said_twice",
    "distinct_words",
    "repeated_lines",
)
_BYTES = np.stack(
    [
        byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        byte_set(b"0123456789"),
        byte_set(b".,;:?"),
        byte_set(b"!"),
        byte_set(b"|"),
        byte_set(b"#$%&*<>=+@^_~{}[]\\/`"),
        byte_set(bytes(range(128, 256))),
    ],
    axis=1,
).astype(float)


def _distinct(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many different hashes each owner has."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return np.bincount(owner[new], minlength=n)


def measure(texts: pa.Array) -> np.ndarray:
    """The measures of each whole text, a row each; all 0 for a NULL or empty text."""
    n = len(texts)
    data, bounds = text_bytes(texts)
    size = np.maximum(np.diff(bounds), 1)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    kinds = np.bincount(owner * 256 + data[:-8], minlength=n * 256).reshape(n, 256) @ _BYTES
    starts, lengths, first = word_spans(data, bounds, WORD_SEPARATORS)
    words = np.diff(first)
    some = np.maximum(words, 1)
    of = np.repeat(np.arange(n), words)
    hashes = word_hashes(data, starts, lengths)
    twice = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    line_starts, line_lengths, line_first = word_spans(data, bounds, b"\n")
    lines = np.diff(line_first)
    line_of = np.repeat(np.arange(n), lines)
    different = _distinct(line_of, word_hashes(data, line_starts, line_lengths), n)
    return np.column_stack(
        [
            np.log1p(words),
            np.bincount(of, lengths, n) / some,
            kinds / size[:, None],
            lines / some,
            np.bincount(of, lengths <= 3, n) / some,
            np.bincount(of[1:], twice, n) / some,
            _distinct(of, hashes, n) / some,
            1 - different / np.maximum(lines, 1),
        ]
    )


def _halves(gain: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and how much it improves the loss."""
    left_g, left_h = np.cumsum(gain)[:-1], np.cumsum(curve)[:-1]
    all_g, all_h = gain.sum(), curve.sum()
    better = (
        left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
    )
    cut = int(better.argmax())
    return float(better[cut]), cut + 1


def _tree(gain: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """The steps that a tree of `depth` cuts of the bins gives each bin."""
    if depth and len(gain) > 1:
        better, cut = _halves(gain, curve)
        if better > 1e-9:
            return np.concatenate(
                [_tree(gain[:cut], curve[:cut], depth - 1), _tree(gain[cut:], curve[cut:], depth - 1)]
            )
    return np.full(len(gain), gain.sum() / (curve.sum() + 1))


def _pair_tree(gain: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first measure once and then, on each side, the second; and its improvement.

    All first cuts are tried, as two measures may only tell something together.
    """
    best = -1.0, np.zeros_like(gain)
    for cut in range(1, len(gain)):
        steps = np.empty_like(gain)
        for side in (slice(None, cut), slice(cut, None)):
            steps[side] = _tree(gain[side].sum(axis=0), curve[side].sum(axis=0), 1)
        best = max(best, (float((steps * gain).sum()), steps), key=lambda found: found[0])
    return best


@dataclass
class AdditiveModel:
    """Bin edges and tables of a fitted model."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    intercept: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        total = np.full(len(x), self.intercept)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j])]
        for (i, j), table in self.pairs.items():
            total += table[
                np.searchsorted(self.pair_edges[i], x[:, i]), np.searchsorted(self.pair_edges[j], x[:, j])
            ]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.arange(1, bins) / bins)) if len(column) else np.zeros(0)


def fit_additive(
    x: np.ndarray, label: np.ndarray, rounds: int = 150, pair_rounds: int = 60, n_pairs: int = 6, rate: float = 0.1
) -> AdditiveModel:
    """Fit the tables by cyclic boosting: all single measures first, then the most useful pairs.

    With no rows, or rows of one label only, all tables are zero and the
    intercept is the smoothed share of label 1.
    """
    n_measures = x.shape[1]
    edges = [_edges(x[:, j], BINS) for j in range(n_measures)]
    pair_edges = [_edges(x[:, j], PAIR_BINS) for j in range(n_measures)]
    share = (label.sum() + 0.5) / (len(label) + 1)
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(edges, pair_edges, tables, {}, float(np.log(share / (1 - share))))
    if not 0 < label.sum() < len(label):
        return model
    binned = [np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]
    total = np.full(len(x), model.intercept)

    def slopes(bins: np.ndarray, n_bins: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(bins, label - p, n_bins), np.bincount(bins, p * (1 - p), n_bins)

    for _ in range(rounds):
        for j, bins in enumerate(binned):
            steps = rate * _tree(*slopes(bins, len(tables[j])), depth=2)
            tables[j] += steps
            total += steps[bins]
    coarse = [np.searchsorted(e, x[:, j]) for j, e in enumerate(pair_edges)]

    def pair_slopes(i: int, j: int):
        shape = len(pair_edges[i]) + 1, len(pair_edges[j]) + 1
        gain, curve = slopes(coarse[i] * shape[1] + coarse[j], shape[0] * shape[1])
        return gain.reshape(shape), curve.reshape(shape)

    usable = [j for j in range(n_measures) if len(pair_edges[j])]
    ranked = sorted(combinations(usable, 2), key=lambda ij: -_pair_tree(*pair_slopes(*ij))[0])
    for i, j in ranked[:n_pairs]:
        model.pairs[i, j] = np.zeros((len(pair_edges[i]) + 1, len(pair_edges[j]) + 1))
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            steps = rate * _pair_tree(*pair_slopes(i, j))[1]
            table += steps
            total += steps[coarse[i], coarse[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit the model on at most `max_rows` labelled documents (doc_id, text; doc_id, quality).

    Texts are measured on the executors; the driver gets only the measures.
    """

    def run(batches):
        for rows in slices(batches):
            columns = [pa.array(c) for c in measure(rows.column(0)).T]
            yield pa.RecordBatch.from_arrays([*columns, rows.column(1)], names=[*MEASURES, "label"])

    sample = labelled_sample(docs, labels, "quality", max_rows)
    schema = ", ".join(f"{m} double" for m in MEASURES) + ", label int"
    found = sample.mapInArrow(run, schema).toPandas()
    return fit_additive(found[list(MEASURES)].to_numpy(float), found["label"].to_numpy(float))


def score_quality(
    docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, score: how likely each whole text is of good quality, from 0 to 1.

    NULL and empty texts are scored as texts whose measures are all 0.  Rows
    map one to one, and other columns are not read.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    key_type = chosen.schema[0].dataType.simpleString()

    def run(batches):
        for rows in slices(batches):
            score = pa.array(model.score(measure(rows.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([rows.column(0), score], names=[id_col, "score"])

    return chosen.mapInArrow(run, f"`{id_col}` {key_type}, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document; a fifth of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_quality(docs, fit_quality(docs.where(~held_out), read_table(spark, data_dir, "labels")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
