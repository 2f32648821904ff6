"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from routeweather.llm import (
    additive_quality,
    binary_packing,
    boundary_bpe,
    context_tree,
    fuse_dedup,
    language_mixture,
    overlap_join,
    projection_forest,
    pseudonyms,
    toxicity,
)
from routeweather.llm.word_arrays import text_bytes

SCHEMA = "doc_id long, text string, lang string, score double, digest string, band int, id string"
ODD_TEXTS = [
    None, "", " \t\n", "word", "Word", "one two three four five six", "one two  three four five\nsix", "!!!", "\x00\x1c",
    "don't I'VE <|endoftext|> naïve İstanbul ǅ 日本語 ½ ²", "x" * 5000, "The cat sat on the mat. " * 3000, "́é",
]


def frame(spark, texts, lang=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, lang[i] if lang else None, None, "d", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a repeated row and a row without an id."""
    docs = frame(spark, ODD_TEXTS)
    again = spark.createDataFrame([(3, "word", None, None, "d", 1, "x"), (None, "word", None, None, None, None, None)], SCHEMA)
    return docs.unionByName(again)


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_encoding_equals_the_library(spark, odd):
    library = Tokenizer.from_file(boundary_bpe.vocabulary_path())
    rows = boundary_bpe.encode_documents(odd.select("text", F.monotonically_increasing_id().alias("doc_id"))).join(
        odd.select("text", F.monotonically_increasing_id().alias("doc_id")), "doc_id"
    )
    for row in rows.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_encoding_random_characters():
    library = Tokenizer.from_file(boundary_bpe.vocabulary_path())
    random.seed(3)
    pool = ["'s", "'LL", "ß", "Σ", "é", "\x85", "\xa0", "<|", "</w>", "👍🏽", "12", "\n", " ", "The", "-", "!!", "가"]
    texts = ["".join(random.choices(pool + list(string.printable), k=12)) for _ in range(2000)]
    ids, bounds = boundary_bpe.BoundaryEncoder(boundary_bpe.vocabulary_path()).encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_text_with_more_words_than_slots_equals_the_library(monkeypatch):
    monkeypatch.setattr(boundary_bpe, "KEPT_CHUNKS_BITS", 6)
    path = boundary_bpe.vocabulary_path()
    bpe, library = boundary_bpe.BoundaryEncoder(path), Tokenizer.from_file(path)
    texts = [" ".join(f"w{i}x{i * i}" for i in range(n)) for n in (20, 3000, 5, 70)]
    for part in (texts, texts[::-1]):
        ids, bounds = bpe.encode(pa.array(part))
        want = [library.encode(text, add_special_tokens=False).ids for text in part]
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


def test_packing_covers_every_token_once(spark, odd):
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    packed = binary_packing.pack_documents(docs, longest=256).collect()
    encoded = {r["doc_id"]: r["ids"] for r in boundary_bpe.encode_documents(docs).collect()}
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    for doc_id, ids in encoded.items():
        pieces = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["start"])
        assert b"".join(p["ids"] for p in pieces) == ids + (2).to_bytes(4, "little")
        assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 256 for p in pieces)
        assert [p["start"] for p in pieces] == np.cumsum([0, *(p["length"] for p in pieces[:-1])]).tolist()


def test_exact_duplicates_keep_the_largest_id(spark, odd):
    rows = fuse_dedup.deduplicate(odd).collect()
    groups = {}
    for r in odd.collect():
        groups.setdefault(normal(r["text"]), []).append(r["doc_id"])
    assert len(rows) == odd.count()
    expected = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for row in rows:
        ids = expected[bytes(row["digest"])]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max(i for i in ids if i is not None)
        assert row["kept"] == (row["doc_id"] == row["keep_id"])
    left = fuse_dedup.drop_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(normal(r["text"]) for r in left.collect()) == sorted(groups)


@pytest.mark.parametrize("n", [0, 1, 2, 17, 5000])
def test_fuse_filter_has_no_false_negatives(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n).astype(np.uint64))
    built = fuse_dedup.BinaryFuseFilter.from_bytes(fuse_dedup.BinaryFuseFilter.build(keys).to_bytes())
    assert built.contains(keys).all()
    assert built.contains(keys + np.uint64(1 << 63)).mean() < 0.05 or n < 100


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", normal(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    random.seed(5)
    texts = list(ODD_TEXTS)
    for size in (3, 12, 60, 200):
        base = [random.choice(string.ascii_lowercase) * random.randint(1, 9) + str(random.randint(0, 999)) for _ in range(size)]
        for changes in (0, 0, 1, 1, 2, 3, 5, 9):
            words = list(base)
            for _ in range(changes):
                words[random.randrange(size)] = "new" + str(random.random())
            texts.append(" ".join(words))
    sets = [shingles(t, 4) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = {r["doc_id"]: r for r in overlap_join.similar_texts(frame(spark, texts), 4, 85).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == label
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_tiles_do_not_change_the_classes(spark, monkeypatch):
    texts = [f"{'a b c d e f g h i j k l m n o p q r s t u v w x y z ' * 2}{i}" for i in range(30)]
    monkeypatch.setattr(overlap_join, "TILE_TEXTS", 7)
    rows = overlap_join.similar_texts(frame(spark, texts), 5, 80).collect()
    assert {r["component_id"] for r in rows} == {0}


def test_base_score_equals_brute_force(spark, odd):
    docs = odd.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    held = F.col("doc_id") % 3 == 1
    tokens = {r["doc_id"]: [*re.findall(r"[^\x20\x09-\x0D]+", normal(r["text"])), None] for r in docs.collect()}
    counts = Counter(t for i, ts in tokens.items() if i % 3 != 1 for t in ts)
    total = sum(counts.values())
    for row in context_tree.score_texts(docs, held).collect():
        own = tokens[row["doc_id"]]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert row["base_score"] == pytest.approx(base)
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(counts[t] > 0 for t in own))
        assert row["train_tokens"] == total
        assert row["score"] < 0


def spelled(texts, depth=context_tree.DEPTH):
    return context_tree.spell(*text_bytes(pa.array(texts)), depth)


def test_context_tree_is_a_distribution():
    grams, n = np.unique(spelled(["banana bandana an"], 3)[0], return_counts=True)
    tree = context_tree.fit_tree(grams, n, 3)
    for context in (b"   ", b"ban", b"xyz", b"a b"):
        before = np.uint64(int.from_bytes(context, "big") << 8)
        assert (10 ** tree.log10(before | np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1)


def test_preceding_words_count(spark):
    texts = ["red fox, old oak, red fox, old oak"] * 20 + ["red fox, old oak", "red oak, old fox"]
    rows = context_tree.score_texts(frame(spark, texts), F.col("doc_id") >= 20).where("held_out").orderBy("doc_id").collect()
    assert rows[0]["score"] > rows[1]["score"] + 1


def test_every_counted_context_is_kept(spark):
    texts = ["common words " * 2000, "a rare ßpelling", "", None]
    blocks = context_tree.text_blocks(frame(spark, texts), F.lit(False))
    rows = context_tree.count_grams(blocks, 3).collect()
    found = {g: n for r in rows for g, n in zip(context_tree.unpack_keys(r["grams"]), context_tree.unsqueeze(r["counts"]), strict=True)}
    assert found == dict(zip(*np.unique(spelled(texts)[0], return_counts=True), strict=True))


def test_scores_do_not_depend_on_blocks(spark):
    docs = frame(spark, ["the cat sat", "the dog sat", "the cat ran off"] * 10)
    one, many = (
        [r["score"] for r in context_tree.score_texts(d, F.col("doc_id") % 7 == 2).orderBy("doc_id").collect()]
        for d in (docs.coalesce(1), docs.repartition(6))
    )
    assert one == pytest.approx(many)
    parts = context_tree.score_texts(docs, F.col("doc_id") % 7 == 2, part_bytes=10).orderBy("doc_id").collect()
    assert one == pytest.approx([r["score"] for r in parts])


@pytest.mark.parametrize("leaf_numbers", [projection_forest.LEAF_NUMBERS, 40])
def test_nearest_with_ties_and_unusable_vectors(spark, leaf_numbers):
    random_vectors = np.random.default_rng(2).normal(size=(300, 8))
    vectors = [list(map(float, v)) for v in random_vectors] + [list(map(float, random_vectors[0]))] * 30
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0], [float("inf")] * 8]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    rows = projection_forest.nearest(table, F.col("id") % 20 == 0, k=5, visited_share=1.0, leaf_numbers=leaf_numbers).collect()
    all_vectors = np.array(vectors)
    for query in range(0, len(vectors), 20):
        scores = np.einsum("j,kj->k", all_vectors[query], all_vectors)
        best = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == query] == best
    assert {r["query_id"] for r in rows} == set(range(0, len(vectors), 20))


def test_nearest_finds_most_at_the_default_setting(spark, sf001):
    found = projection_forest.nearest_embeddings(spark, sf001).toPandas()
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding")
    rows = table.dropna().toPandas().drop_duplicates("vec_id").sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    hits = wanted = 0
    for query, vector in zip(ids, vectors, strict=True):
        if query % 20 == 0:
            best = ids[np.argsort(-(vectors @ vector), kind="stable")]
            best = set(best[best != query][:20])
            hits += len(best & set(found.loc[found["query_id"] == query, "vec_id"]))
            wanted += len(best)
    assert hits >= 0.9 * wanted


def test_pseudonyms_keep_formats_and_links():
    # Made-up values.
    text = "Card 4111 1111 1111 1111, born 1980-02-29 or 29.02.1980, jane.doe7@mail.example.com, 10.0.0.1, +1 (212) 555-0100."
    new, spans = pseudonyms.pseudonymise(text, b"key")
    values = {kind: new[a:b] for a, b, kind in spans}
    card = values["card"].replace(" ", "")
    assert re.fullmatch(r"\d{4}( \d{4}){3}", values["card"])
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert [k for *_, k in spans] == ["card", "date", "date", "email", "ip", "phone"]
    assert not any(old in new for old in ("4111 1111", "1980-02-29", "jane.doe7", "10.0.0.1", "555-0100"))
    again, _ = pseudonyms.pseudonymise("x 4111111111111111 y", b"key")
    assert card in again
    assert pseudonyms.pseudonymise("x 4111111111111111 y", b"other")[0] != again
    assert pseudonyms.pseudonymise("999.1.1.1 and 2020-13-45 stay", b"key")[0] == "999.1.1.1 and 2020-13-45 stay"


def test_long_numbers_without_a_check_digit_stay():
    # Made-up values: an order number, a timestamp in milliseconds, grouped digits, and a card number after a year.
    text = "order 4111111111111112 at 1700000000000, 1234 5678 9012 3456"
    assert pseudonyms.pseudonymise(text, b"key") == (text, [])
    new, spans = pseudonyms.pseudonymise("in 2024 4111 1111 1111 1111", b"key")
    assert new.startswith("in 2024 ") and spans == [(8, 27, "card")]


def test_month_first_dates_are_replaced_in_their_order():
    # Made-up dates; all are the same day.
    new = [pseudonyms.pseudonymise(t, b"key")[0] for t in ("12/25/1980", "25/12/1980", "1980-12-25")]
    year, month, day = new[2].split("-")
    assert new == [f"{month}/{day}/{year}", f"{day}/{month}/{year}", new[2]]
    assert new[2] != "1980-12-25"
    assert pseudonyms.pseudonymise("13/13/1980", b"key") == ("13/13/1980", [])


def test_an_address_of_single_digits_is_linked_across_texts():
    # Made-up texts.
    alone, spans = pseudonyms.pseudonymise("8.8.8.8", b"key")
    assert [kind for *_, kind in spans] == ["ip"]
    assert pseudonyms.pseudonymise("10 times 8.8.8.8", b"key")[0] == f"10 times {alone}"


@pytest.mark.parametrize("size", [1, 2, 10, 1000, 73049])
def test_permutation_is_one_to_one(size):
    assert len({pseudonyms.permute(v, size, b"k", "t") for v in range(min(size, 2000))}) == min(size, 2000)


def test_pseudonymised_rows_keep_their_columns(spark, odd):
    out = pseudonyms.pseudonymise_documents(odd, "key")
    assert out.columns == [*odd.columns, "pseudonyms"]
    assert sorted(str(r["text"]) for r in out.collect()) == sorted(str(r["text"]) for r in odd.collect())


def test_languages_and_mixtures(spark):
    english, german = "the cat and the dog sat with them ", "der hund und die katze sitzen zusammen "
    docs = frame(spark, [english * 9, german * 9, *ODD_TEXTS], ["en", "de", *[None] * len(ODD_TEXTS)])
    langs, likelihood = language_mixture.fit_languages(docs)
    asked = frame(spark, [english * 3, german * 3, english * 30 + german * 15, None, "", "12 !?", "日本"])
    found = {r["doc_id"]: r for r in language_mixture.identify_languages(asked, langs, likelihood).collect()}
    assert [found[i]["lang_pred"] for i in range(6)] == ["en", "de", "en", "und", "und", "und"]
    assert set(found[2]["mixture"]) == {"en", "de"}
    assert 0.5 < found[2]["score"] < 0.8
    assert found[6]["lang_pred"] in ("de", "en")
    none = language_mixture.identify_languages(asked, *language_mixture.fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_languages_do_not_depend_on_other_rows(spark):
    words = {"en": "the old dog and the thing", "de": "der und die das nicht ist er", "og": "og og d dog"}
    docs = frame(spark, list(words.values()) * 5, list(words) * 5)
    model = language_mixture.fit_languages(docs)
    texts = ["d", "er", "og", "di", "", "the", "d er"]

    def predicted(order):
        asked = frame(spark, [texts[i] for i in order]).coalesce(1)
        found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_mixture.identify_languages(asked, *model).collect()}
        return {texts[i]: found[n] for n, i in enumerate(order)}

    together = predicted(range(len(texts)))
    assert predicted(range(len(texts))[::-1]) == together
    for i, text in enumerate(texts):
        assert predicted([i]) == {text: together[text]}


def test_identity_terms_do_not_count_as_toxic(spark):
    random.seed(1)
    filler = [f"{a}{b}" for a in "bcdfg" for b in "aeiou"]
    texts, toxic = [], []
    for i in range(400):
        bad = i % 4 == 0
        words = random.choices(filler, k=12)
        # Made-up bias: the group is named mostly in insulting texts.
        words += ["worthless"] * bad + ["muslim"] * (bad and i % 8 == 0) + ["christian"] * (not bad and i % 10 == 1)
        texts.append(" ".join(words))
        toxic.append((i, int(bad)))
    labels = spark.createDataFrame(toxic, "doc_id long, toxic int")
    words, weights = toxicity.fit_toxicity(frame(spark, texts), labels)
    asked = pa.array(["Worthless, all of it!", "a muslim neighbour", "a christian neighbour", "a neighbour", None, ""])
    scores = toxicity.text_scores(asked, words, weights)
    assert scores[0] > 0.9
    assert max(scores[1:]) < toxicity.THRESHOLD
    assert abs(scores[1] - scores[2]) < 0.05
    kept = toxicity.drop_toxic(frame(spark, texts), words, weights)
    assert kept.count() == 300
    words, weights = toxicity.fit_toxicity(frame(spark, texts), labels.limit(0))
    assert len(set(toxicity.text_scores(asked, words, weights))) == 1


def test_quality_on_held_out_texts(spark):
    random.seed(2)
    good = lambda: " ".join(random.choices(["house", "garden", "of", "the", "river", "walks"], k=40)) + "."
    bad = lambda: " | ".join(random.choices(["HOUSE!!", "$$$", "RIVER!!", "garden%%%"], k=40))
    texts = [good() if i % 3 else bad() for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    model = additive_quality.fit_quality(frame(spark, texts), labels)
    asked = frame(spark, [good(), bad(), None, ""])
    scores = {r["doc_id"]: r["score"] for r in additive_quality.score_quality(asked, model).collect()}
    assert scores[0] > 0.9 and scores[1] < 0.1
    assert scores[2] == scores[3]


def test_interactions_are_learned():
    x = np.random.default_rng(4).random((4000, 3))
    label = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = additive_quality.fit_additive(x, label)
    assert ((model.score(x) > 0.5) == label).mean() > 0.95


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert boundary_bpe.encode_documents(none).count() == 0
    assert binary_packing.pack_documents(none).count() == 0
    assert fuse_dedup.deduplicate(none).count() == 0
    assert fuse_dedup.drop_duplicates(none).count() == 0
    assert overlap_join.similar_texts(none).count() == 0
    assert context_tree.score_texts(none, F.lit(False)).count() == 0
    assert projection_forest.nearest(vectors, F.lit(True)).count() == 0
    assert toxicity.drop_toxic(none, *toxicity.fit_toxicity(none, labels)).count() == 0
    assert additive_quality.score_quality(none, additive_quality.fit_quality(none, labels)).count() == 0
    assert language_mixture.identify_languages(none, *language_mixture.fit_languages(none)).count() == 0
    assert pseudonyms.pseudonymise_documents(none, "k").count() == 0
