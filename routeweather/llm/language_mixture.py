"""Language identification as inference of a mixture.

Each document is taken as a mixture of languages.  Per-language likelihoods of
letter trigrams are learned from documents with a known language; expectation
maximisation then estimates every document's language proportions, and the set
of languages it is given is the one with the best penalised likelihood.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.corpus import fold, read_table, slices
from routeweather.llm.word_arrays import text_bytes

UNDETERMINED = "und"
GRAM_BITS = 16
# Likelihood (natural log) a further language must add, in units of half the log of the length.
PENALTY = 8.0
EM_STEPS = 8

# Letters keep their lower-case bytes; everything else in ASCII becomes one blank.
_FOLDED = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32
)


def trigrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bucket of the trigram that starts at each byte of the texts; two blanks follow every text."""
    x = _FOLDED[data]
    second, third = x[1:-7].copy(), x[2:-6].copy()
    ends = bounds[1:][np.diff(bounds) > 0]
    second[ends - 1] = third[ends - 1] = third[np.maximum(ends - 2, 0)] = 32
    gram = (x[:-8] << np.uint32(16)) | (second << np.uint32(8)) | third
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def gram_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """lang, gram, n: how often each trigram bucket occurs in each language's texts."""
    chosen = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")
    )

    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for rows in slices(batches):
            data, bounds = text_bytes(rows.column(1))
            grams = trigrams(data, bounds)
            codes = rows.column(0).dictionary_encode()
            code = np.repeat(codes.indices.to_numpy(), np.diff(bounds))
            size = 1 << GRAM_BITS
            counts = np.bincount(code * size + grams, minlength=len(codes.dictionary) * size)
            for i, lang in enumerate(codes.dictionary.to_pylist()):
                totals[lang] = totals.get(lang, 0) + counts[i * size : (i + 1) * size]
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
                names=["lang", "gram", "n"],
            )

    counted = chosen.mapInArrow(run, "lang string, gram int, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text"):
    """The learned languages in alphabetical order and, for each bucket, its likelihood in each.

    What reaches the driver is at most 65,536 numbers a language.
    """
    counts = gram_counts(docs, lang_col, text_col).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((1 << GRAM_BITS, len(langs)), 0.5)
    for i, lang in enumerate(langs):
        own = counts[counts["lang"] == lang]
        table[own["gram"], i] += own["n"]
    return langs, (table / table.sum(axis=0)).astype(np.float32)


def infer_mixtures(
    likelihood: np.ndarray, doc: np.ndarray, gram: np.ndarray, count: np.ndarray, n_docs: int
) -> np.ndarray:
    """Language proportions of each document, from its distinct trigrams and their counts.

    `doc` ascends from 0 and names no document without trigrams.  Starts with
    all languages and drops each document's weakest one as long as that
    improves its penalised likelihood.
    """
    n_langs = likelihood.shape[1]
    mixtures = np.full((n_docs, n_langs), 1.0 / n_langs, np.float32)
    best, best_score = mixtures.copy(), np.full(n_docs, -np.inf)
    if not len(doc):
        return best
    first = np.flatnonzero(np.diff(doc, prepend=-1))
    there = doc[first]
    given = likelihood[gram]
    weight = count.astype(np.float32)
    length = np.add.reduceat(weight, first)
    for n_set in range(n_langs, 0, -1):
        for _ in range(EM_STEPS if n_set > 1 else 1):
            joint = given * mixtures[doc]
            total = joint.sum(axis=1)
            joint *= (weight / total)[:, None]
            mixtures[there] = np.add.reduceat(joint, first, axis=0) / length[:, None]
        total = np.einsum("ij,ij->i", given, mixtures[doc])
        score = np.add.reduceat(weight * np.log(total), first) - PENALTY * n_set * np.log(length + 1) / 2
        better = score > best_score[there]
        best[there[better]] = mixtures[there[better]]
        best_score[there[better]] = score[better]
        # The weakest language leaves; languages that left before stay at zero.
        weakest = np.where(mixtures > 0, mixtures, np.inf).argmin(axis=1)
        mixtures[np.arange(n_docs), weakest] = 0
        rest = mixtures.sum(axis=1, keepdims=True)
        mixtures = np.where(rest > 0, mixtures / np.where(rest > 0, rest, 1), mixtures)
    return best


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text holds a letter of any alphabet."""
    return np.array([any(map(str.isalpha, t)) if t else False for t in texts.to_pylist()], dtype=bool)


def identify_languages(
    docs: DataFrame, langs: list[str], likelihood: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, lang_pred, score, mixture: the main language of each text and its proportion.

    `mixture` maps each language of the chosen set to its proportion.  A text
    that is NULL or has no letter, and every text if no language was learned,
    gets `und`, score 0 and an empty mixture.  Of equal proportions the
    alphabetically first language wins.  Rows map one to one.
    """
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    key_type = chosen.schema[0].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(likelihood)
    mixture_type = pa.map_(pa.string(), pa.float64())

    def run(batches):
        for rows in slices(batches):
            n, known = rows.num_rows, has_letter(rows.column(1)) & bool(langs)
            data, bounds = text_bytes(rows.column(1))
            owner = np.repeat(np.arange(n), np.diff(bounds))
            keys, counts = np.unique((owner << GRAM_BITS) | trigrams(data, bounds), return_counts=True)
            doc, gram = keys >> GRAM_BITS, keys & ((1 << GRAM_BITS) - 1)
            shares = infer_mixtures(model.value, doc, gram, counts, n) if langs else np.zeros((n, 1))
            top = shares.argmax(axis=1)
            score = np.where(known, np.clip(shares[np.arange(n), top], 0, 1), 0.0)
            mixtures = [
                [(langs[j], float(row[j])) for j in np.flatnonzero(row)] if ok else []
                for ok, row in zip(known, shares, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([langs[t] if ok else UNDETERMINED for t, ok in zip(top, known, strict=True)], pa.string()),
                    pa.array(score, pa.float64()),
                    pa.array(mixtures, mixture_type),
                ],
                names=[id_col, "lang_pred", "score", "mixture"],
            )

    return chosen.mapInArrow(
        run, f"`{id_col}` {key_type}, lang_pred string, score double, mixture map<string,double>"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of the documents is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, *fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")
