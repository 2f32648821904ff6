"""Toxicity classifier that is fair to identity terms by counterfactual training.

A logistic model over the words of a text.  For training texts that mention a
group of people, a copy with the term swapped for another of the same kind is
scored as well, and the loss penalises any difference between the two scores.
So the model does not learn that naming a group is itself toxic, even if such
mentions are more frequent in toxic training texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.corpus import fold, read_table, slices
from routeweather.llm.labels import MAX_TRAINING_ROWS, labelled_sample
from routeweather.llm.word_arrays import text_bytes, word_hashes, word_spans

THRESHOLD = 0.3
# Standard deviations by which a word must be more frequent in toxic texts to enter the model.
MIN_Z = 5.0

# Terms of one group can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("men", "women"),
    ("man", "woman"),
    ("gay", "lesbian", "straight", "bisexual"),
    ("black", "white", "asian", "latino"),
    ("christian", "jewish", "muslim", "hindu", "buddhist", "atheist"),
    ("christians", "jews", "muslims", "hindus", "buddhists", "atheists"),
    ("american", "mexican", "chinese", "indian", "african", "european"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young"),
    ("blind", "deaf", "disabled"),
)

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of the distinct words of each text, case and punctuation aside."""
    data, bounds = text_bytes(texts)
    data = _LOWER[data]
    starts, lengths, first = word_spans(data, bounds, _NOT_LETTERS)
    hashes = word_hashes(data, starts, lengths)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def term_hashes(terms) -> np.ndarray:
    """The hash of each single-word term."""
    return distinct_words(pa.array(terms, pa.string()))[1]


def telling_words(sample: DataFrame) -> np.ndarray:
    """Hashes of all words that are clearly more frequent in toxic texts, in no order."""

    def run(batches):
        for rows in slices(batches):
            owner, hashes = distinct_words(rows.column(0))
            toxic = rows.column(1).to_numpy()[owner]
            words, at, n = np.unique(hashes, return_inverse=True, return_counts=True)
            n_toxic = np.bincount(at, toxic, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(n), pa.array(n_toxic)], names=["word", "n", "n_toxic"]
            )

    rate = sample.agg(F.avg("label")).first()[0]
    if not rate or rate == 1:
        return np.zeros(0, np.uint64)
    counted = sample.mapInArrow(run, "word long, n long, n_toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    z = (F.col("n_toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    return counted.where(z >= MIN_Z).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)


def fit_logistic(
    row: np.ndarray, feature: np.ndarray, label: np.ndarray, pairs: np.ndarray, n_features: int,
    fairness: float = 10.0, ridge: float = 1.0, steps: int = 400,
) -> np.ndarray:
    """Weights and, last, the intercept of the penalised logistic model.

    Row `row[i]` has feature `feature[i]`.  Each of `pairs` is a feature that
    a text has and the one that its counterfactual has instead; the squared
    difference of their scores is penalised by `fairness`.
    """
    n = len(label)
    weights = np.zeros(n_features + 1)
    momentum, size = weights.copy(), np.bincount(feature, minlength=n_features) + 1.0
    swapped = np.bincount(pairs.ravel(), minlength=n_features) if len(pairs) else np.zeros(n_features)
    # A step for each weight by a bound of its curvature; texts hold several features at once.
    together = max(1, np.bincount(row, minlength=1).max() + 1) if len(row) else 1
    scale = 1 / np.append((size / 4 + 2 * fairness * swapped) * together + ridge, n * together / 4 + 1e-9)
    for step in range(steps):
        ahead = weights + step / (step + 3) * (weights - momentum)
        momentum = weights
        score = np.bincount(row, ahead[feature], n) + ahead[-1]
        error = 1 / (1 + np.exp(-score)) - label
        slope = np.append(np.bincount(feature, error[row], n_features) + ridge * ahead[:-1], error.sum())
        if len(pairs):
            gap = fairness * (ahead[pairs[:, 0]] - ahead[pairs[:, 1]])
            slope[:-1] += np.bincount(pairs[:, 0], gap, n_features) - np.bincount(pairs[:, 1], gap, n_features)
        weights = ahead - scale * slope
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, identity_terms=IDENTITY_TERMS
) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes in ascending order, and their weights followed by the intercept.

    Fitted on at most `max_rows` labelled documents (columns doc_id, text;
    doc_id, toxic).  Without labelled documents of both kinds the model has no
    words, and its intercept is the smoothed share of toxic ones.
    """
    sample = labelled_sample(docs, labels, "toxic", max_rows).persist()
    try:
        groups = [term_hashes(group) for group in identity_terms]
        # Each term's counterfactual is the next one of its group.
        swap = {int(a): int(b) for g in groups for a, b in zip(g, np.roll(g, -1), strict=True) if a != b}
        words = np.unique(np.concatenate([telling_words(sample), np.array(list(swap), np.uint64)]))

        def run(batches):
            for batch in batches:
                owner, hashes = distinct_words(batch.column(0))
                at = np.searchsorted(words, hashes).clip(max=len(words) - 1)
                hit = words[at] == hashes
                owner, at = owner[hit], at[hit]
                edges = np.searchsorted(owner, np.arange(batch.num_rows + 1))
                features = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(at, pa.int32()))
                yield pa.RecordBatch.from_arrays([features, batch.column(1)], names=["features", "label"])

        found = sample.mapInArrow(run, "features array<int>, label int").toPandas()
    finally:
        sample.unpersist()
    label = found["label"].to_numpy(float)
    row = np.repeat(np.arange(len(found)), found["features"].str.len().fillna(0).astype(int)) if len(found) else np.zeros(0, int)
    feature = np.concatenate([*found["features"], np.zeros(0, int)]).astype(int)
    if not 0 < label.sum() < len(label):
        rate = (label.sum() + 0.5) / (len(label) + 1)
        return words, np.append(np.zeros(len(words)), np.log(rate / (1 - rate)))
    position = {int(word): i for i, word in enumerate(words)}
    other = np.array([position[swap[int(w)]] if int(w) in swap else -1 for w in words])
    mentioned = feature[other[feature] >= 0]
    return words, fit_logistic(row, feature, label, np.stack([mentioned, other[mentioned]], axis=1), len(words))


def text_scores(texts: pa.Array, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How likely each text is toxic, from 0 to 1; a NULL or empty text scores like one without telling words."""
    total = np.full(len(texts), weights[-1])
    if len(words):
        owner, hashes = distinct_words(texts)
        at = np.searchsorted(words, hashes).clip(max=len(words) - 1)
        total += np.bincount(owner, np.where(words[at] == hashes, weights[at], 0), len(texts))
    return 1 / (1 + np.exp(-total))


def score_toxicity(
    docs: DataFrame, words: np.ndarray, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, score of each whole text.  Rows map one to one, and other columns are not read."""
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    key_type = chosen.schema[0].dataType.simpleString()

    def run(batches):
        for rows in slices(batches):
            score = pa.array(text_scores(rows.column(1), words, weights), pa.float64())
            yield pa.RecordBatch.from_arrays([rows.column(0), score], names=[id_col, "score"])

    return chosen.mapInArrow(run, f"`{id_col}` {key_type}, score double")


def drop_toxic(
    docs: DataFrame, words: np.ndarray, weights: np.ndarray, threshold: float = THRESHOLD, text_col: str = "text"
) -> DataFrame:
    """The rows, all columns as they are, whose text scores below the threshold."""
    at = docs.columns.index(text_col)

    def run(batches):
        for rows in slices(batches):
            yield rows.filter(pa.array(text_scores(rows.column(at), words, weights) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    words, weights = fit_toxicity(docs.where(~held_out), read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, words, weights)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
