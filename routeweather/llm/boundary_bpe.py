"""BPE encoding by forced boundaries, and decoding.

A merge can only join two symbols if the joined text is a vocabulary token.
So two neighbouring bytes that never stand side by side inside any token can
never end up in one token: the place between them is a certain cut.  Words are
cut there, the fragments are encoded independently, and the ids are
concatenated; the result equals encoding the word whole.  Fragments and whole
chunks recur all over a corpus, so each Python worker keeps what it has
encoded in memory of bounded size.

Works with the vocabularies whose tokens carry a word-end mark and drop white
space (the `tokenizers` library's JSON format with `end_of_word_suffix`).
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeweather.llm.corpus import read_table, slices
from routeweather.llm.word_arrays import HashIndex, spread, text_bytes, word_hashes, word_spans

VOCABULARY = "word_bpe_49k.json"
# Encoded words, and slots for encoded chunks, that a worker keeps; when full, it starts afresh
# with the next texts.  One text with more chunks than that gets all the slots it needs.
KEPT_WORDS = 150_000
KEPT_CHUNKS_BITS = 21

# Latin letters, digits and marks on which the file's normaliser and splitter act as the
# pattern below does; chunks with any other character go through the library's own steps.
_LETTERS = "a-zªµºß-öø-ÿ"
_DIGITS = "0-9²³¹¼½¾"
_PLAIN = re.compile("[!-~¡-ÿ]*")
_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+"
)
_PLAIN_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def vocabulary_path(path: str | None = None) -> str:
    """`path`, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_char(byte: int) -> str:
    """The visible character that byte-level vocabularies write for a byte."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return chr(byte if byte in visible else 256 + sum(b not in visible for b in range(byte)))


class GrowingArray:
    """An array that is appended to; `values` is what it holds."""

    def __init__(self, dtype):
        self._room, self._used = np.empty(1024, dtype), 0

    def __len__(self) -> int:
        return self._used

    @property
    def values(self) -> np.ndarray:
        return self._room[: self._used]

    def append(self, more: np.ndarray) -> None:
        need = self._used + len(more)
        if need > len(self._room):
            room = np.empty(max(need, 2 * len(self._room)), self._room.dtype)
            room[: self._used] = self.values
            self._room = room
        self._room[self._used : need] = more
        self._used = need


class BoundaryEncoder:
    """Encodes texts to ids and decodes ids, both exactly as the library does."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, models

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._end = model["end_of_word_suffix"]
        if not self._end:
            raise ValueError("the vocabulary has no word-end mark")
        whole = Tokenizer.from_file(path)
        self._normalizer, self._splitter = whole.normalizer, whole.pre_tokenizer
        self._plain_split = _PLAIN_SPLIT in json.dumps(spec["pre_tokenizer"]).replace("\\\\", "\\")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        # One tokeniser for fragments that end a word and one for those that don't; both
        # take ready fragments, without normalising or splitting them again.
        self._last = Tokenizer(whole.model)
        self._inner = models.BPE(model["vocab"], merges)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [""] * (1 + max([*model["vocab"].values(), *self._special.values()]))
        for token, number in {**model["vocab"], **self._special}.items():
            self.pieces[number] = token
        self._ends_word = np.array([p.endswith(self._end) for p in self.pieces])
        self._byte_chars = "".join(map(byte_char, range(256)))
        self._cut = self._certain_cuts(model["vocab"])
        self._forget()
        self._forget_chunks()

    def _certain_cuts(self, vocabulary: dict[str, int]) -> np.ndarray:
        """For each pair of bytes, whether it occurs inside no token."""
        number = {char: byte for byte, char in enumerate(self._byte_chars)}
        cut = np.ones((256, 256), dtype=bool)
        for token in vocabulary:
            body = [number[char] for char in token.removesuffix(self._end)]
            cut[body[:-1], body[1:]] = False
        return cut

    def fragments(self, words: list[str]) -> list[list[str]]:
        """Each word cut at its certain boundaries, written in byte characters."""
        # The bytes FE and FF occur in no UTF-8 text: they mark word ends and cuts.
        text = np.frombuffer("\0".join(words).encode(), dtype=np.uint8).copy()
        lengths = np.array([len(w.encode()) for w in words])
        text[np.cumsum(lengths + 1)[:-1] - 1] = 0xFE
        beside_end = (text[:-1] == 0xFE) | (text[1:] == 0xFE)
        cuts = np.flatnonzero(self._cut[text[:-1], text[1:]] & ~beside_end) + 1
        marked = np.insert(text, cuts, 0xFF).tobytes().decode("latin-1").translate(self._byte_chars)
        return [word.split("\xff") for word in marked.split("\xfe")]

    def _learn_words(self, words: list[str]) -> None:
        """Encode words that are not yet known, each distinct fragment once."""
        cut = self.fragments(words)
        known = self._fragments
        # A fragment that ends its word is kept under its text and the end mark.
        final = list({parts[-1] for parts in cut if parts[-1] + self._end not in known})
        if final:
            ids = np.array(
                self._last.encode_batch_fast([final], is_pretokenized=True, add_special_tokens=False)[0].ids,
                dtype="<u4",
            )
            stops = 4 * (np.flatnonzero(self._ends_word[ids]) + 1)
            raw, start = ids.tobytes(), 0
            for text, stop in zip(final, stops.tolist(), strict=True):
                known[text + self._end] = raw[start:stop]
                start = stop
        for word, (*inner, last) in zip(words, cut, strict=True):
            ids = known[last + self._end]
            if inner:
                ids = b"".join(map(self._inner_ids, inner)) + ids
            self._words[word] = ids

    def _inner_ids(self, text: str) -> bytes:
        """Ids of a fragment after which its word goes on."""
        key = text + "\xff"
        if (ids := self._fragments.get(key)) is None:
            ids = b"".join(t.id.to_bytes(4, "little") for t in self._inner.tokenize(text))
            self._fragments[key] = ids
        return ids

    def _split(self, chunk: str) -> list[str]:
        """The words of a chunk, normalised."""
        if self._plain_split and _PLAIN.fullmatch(chunk):
            return _WORDS.findall(chunk.lower())
        text = self._normalizer.normalize_str(chunk)
        return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]

    def _learn_chunks(self, chunks: list[str]) -> None:
        """Append the ids of new chunks to the arrays that hold all known ones."""
        special = self._special
        split = [[chunk] if chunk in special else self._split(chunk) for chunk in chunks]
        words = {w for parts in split for w in parts if w not in self._words}
        if words:
            self._learn_words(list(words))
        known = self._words
        ids = [b"".join([known[w] for w in parts]) for parts in split]
        self._chunk_ids.append(np.frombuffer(b"".join(ids), "<u4"))
        self._chunk_tokens.append(np.array([len(i) // 4 for i in ids], np.int64))

    def _forget(self) -> None:
        self._fragments: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {t: i.to_bytes(4, "little") for t, i in self._special.items()}

    def _forget_chunks(self) -> None:
        self._chunks = HashIndex(KEPT_CHUNKS_BITS)
        self._chunk_ids, self._chunk_tokens = GrowingArray("<u4"), GrowingArray(np.int64)
        self._chunk_starts = GrowingArray(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and the last end.

        A NULL text counts as empty.
        """
        if len(self._words) > KEPT_WORDS or len(self._fragments) > KEPT_WORDS:
            self._forget()
        if self._chunks.size > (1 << KEPT_CHUNKS_BITS) // 2:
            self._forget_chunks()
        for token in self._special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        data, bounds = text_bytes(texts)
        starts, lengths, first = word_spans(data, bounds, b" \n")
        hashes = word_hashes(data, starts, lengths)
        number = self._chunks.find(hashes)
        missing = np.flatnonzero(number < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            at = missing[at]
            raw = data.tobytes()
            spans = zip(starts[at].tolist(), (starts[at] + lengths[at]).tolist(), strict=True)
            used = len(self._chunk_ids)
            self._learn_chunks([raw[a:b].decode() for a, b in spans])
            tokens = self._chunk_tokens.values[-len(new) :]
            self._chunk_starts.append(used + np.cumsum(tokens) - tokens)
            self._chunks.add(new)
            number[missing] = self._chunks.find(hashes[missing])
        tokens = self._chunk_tokens.values[number]
        ids = self._chunk_ids.values[spread(self._chunk_starts.values[number], tokens)]
        return ids, np.concatenate([[0], np.cumsum(tokens)])[first]

    def decode(self, ids: np.ndarray) -> str:
        """The text of `ids`, special tokens included.

        The vocabulary file has no decoder, so tokens keep their word-end mark
        and are joined by single spaces.
        """
        return " ".join(map(self.pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> BoundaryEncoder:
    """The encoder of a vocabulary file, one per Python worker."""
    return BoundaryEncoder(path)


def encode_documents(
    docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode every whole text: id, ids (binary), decoded.

    `ids` holds little-endian unsigned 32-bit integers.  A NULL or empty text
    has no ids and decodes to empty text.  A very long text is encoded whole, in
    memory that grows with its distinct words.  Rows map one to one, so repeated
    rows and NULL ids come back as they are; other columns are not read.
    """
    path = vocabulary_path(path)
    chosen = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = f"`{id_col}` {chosen.schema[0].dataType.simpleString()}, ids binary, decoded string"

    def run(batches):
        bpe = encoder(path)
        for rows in slices(batches):
            ids, bounds = bpe.encode(rows.column(1))
            per_text = [ids[a:b] for a, b in pairwise(bounds.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    pa.array([i.tobytes() for i in per_text], pa.binary()),
                    pa.array(map(bpe.decode, per_text), pa.string()),
                ],
                names=[id_col, "ids", "decoded"],
            )

    return chosen.mapInArrow(run, schema)


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 of its ids and of their decoded text."""
    encoded = encode_documents(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
