"""De-duplication of lines that many documents share.

Only hashes of lines are shuffled, never the lines.  They are partitioned by
ranges and sorted by document and position, so that a line's first occurrence
comes first and the others follow it in one pass.  The result is a bitmap per
document that says which lines stay; it is applied to the texts where they are.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routeweather.llm.corpus import WORD_SEPARATORS, read_table
from routeweather.workspace import fresh_dir

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Lines with the most occurrences, counted before the shuffle, and the counters used to find them.
# A line that is not among them makes up at most about a ten-thousandth of all lines.
HOT_LINES, COUNTERS = 10_000, 100_000
# Lines whose bits share one number of a bitmap.
WORD = 64


def bare_line(line: Column) -> Column:
    """The line without white space at its ends."""
    return F.btrim(line, F.lit(WORD_SEPARATORS.decode()))


def line_key(line: Column) -> Column:
    """The bare line with letters A to Z in lower case."""
    bare = bare_line(line)
    # `lower` changes letters of all alphabets, so it is right only for ASCII text.
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, LETTERS, LETTERS.lower()))


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n")


def _text_hash(text_col: str) -> Column:
    """Tells apart rows that have the same id."""
    return F.xxhash64(text_col)


def hash_lines(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, body (hash of the text), pos, h1 and h2 (96 bits of hash) of each line of at least `min_chars`."""
    lines = docs.select(
        F.col(id_col).alias("id"), _text_hash(text_col).alias("body"), F.posexplode(_lines(text_col)).alias("pos", "line")
    )
    key = line_key(F.col("line"))
    return lines.where(F.char_length(bare_line(F.col("line"))) >= min_chars).select(
        "id", "body", "pos", F.xxhash64(key).alias("h1"), F.hash(key).alias("h2")
    )


def _repeats_of_hot_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences to drop of lines so frequent that counting them comes before any shuffle."""
    first = (
        lines.groupBy("h1", "h2")
        .agg(F.max("id").alias("keep"), F.count_distinct("id").alias("docs"))
        .where(F.col("docs") >= min_docs)
    )
    # At most one row for each hot line.
    return lines.join(F.broadcast(first), ["h1", "h2"]).where(~F.col("id").eqNullSafe(F.col("keep")))


def _repeats(lines: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences to drop, from one pass over ranges of hashes sorted by document and position."""
    same = Window.partitionBy("h1", "h2")
    ordered = same.orderBy(F.desc_nulls_last("id"), "pos")
    documents = same.orderBy(F.desc_nulls_last("id"))
    return (
        lines.repartitionByRange("h1", "h2")
        .withColumn("keep", F.first("id").over(ordered))
        .withColumn("nth", F.dense_rank().over(documents))
        .withColumn("docs", F.max("nth").over(same))
        .where((F.col("docs") >= min_docs) & ~F.col("id").eqNullSafe(F.col("keep")))
    )


def keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, body, n_dropped, keep: which lines stay, for the documents that lose some.

    A line of at least `min_chars` characters that occurs in `min_docs`
    documents or more stays only in the one with the largest id, there as often
    as it occurs.  White space at its ends and the case of A to Z don't count.

    Bit i % 64 of number i / 64 of `keep` says whether line i stays; lines
    beyond the last number stay.  `body` is the hash of the text: rows with the
    same id count as one document, but each has its own bitmap.  A NULL id is
    smaller than any other.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "line_hashes")
    hash_lines(docs, min_chars, id_col, text_col).write.parquet(path)
    lines = spark.read.parquet(path)
    frequent = lines.agg(F.expr(f"approx_top_k(h1, {HOT_LINES}, {COUNTERS})").alias("top"))
    hot = F.broadcast(frequent.select(F.explode("top.item").alias("h1")))
    dropped = _repeats_of_hot_lines(lines.join(hot, "h1", "left_semi"), min_docs).select("id", "body", "pos").unionByName(
        _repeats(lines.join(hot, "h1", "left_anti"), min_docs).select("id", "body", "pos")
    )
    bit = F.expr(f"shiftleft(1L, pos % {WORD})")
    words = dropped.groupBy("id", "body", F.expr(f"pos div {WORD}").cast("int").alias("word")).agg(
        F.bit_or(bit).alias("bits")
    )
    found = words.groupBy("id", "body").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"),
        F.max("word").alias("last"),
    )
    keep = F.transform(
        F.sequence(F.lit(0), F.col("last")),
        lambda word: F.bitwise_not(F.coalesce(F.try_element_at("bits", word), F.lit(0).cast("long"))),
    )
    return found.select("id", "body", "n_dropped", keep.alias("keep"))


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """id, n_lines, n_dropped and the text without the lines that `keep_bitmaps` drops, one row per row.

    Texts are split at line feeds; a NULL text counts as empty and has one empty
    line.  Of a document that loses all lines, empty text is left.  Other columns
    are not read.
    """
    bitmaps = keep_bitmaps(docs, min_chars, min_docs, id_col, text_col).withColumnRenamed("id", "_id")
    texts = docs.select(
        F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"), _text_hash(text_col).alias("_body")
    )
    same = texts[id_col].eqNullSafe(bitmaps["_id"]) & (texts["_body"] == bitmaps["body"])
    left = F.filter(
        _lines("text"),
        lambda _, i: F.coalesce(
            F.getbit(F.get("keep", F.floor(i / WORD).cast("int")), i % WORD) == 1, F.lit(True)
        ),
    )
    return texts.join(bitmaps, same, "left").select(
        F.col(id_col),
        F.size(_lines("text")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those it loses because other documents have them, and SHA-256 of the rest."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
