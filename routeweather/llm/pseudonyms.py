"""Personal numbers, dates and addresses replaced by format-preserving pseudonyms.

A value found in a text is checked, written as a number within its format's
range, and moved to another number of that range by a keyed Feistel network.
The result has the same format (a card number keeps its valid check digit, a
date stays a date), nobody without the key can go back, and equal values get
equal pseudonyms in all documents, so records stay linked.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from routeweather.llm.corpus import read_table, slices

# The session setting that names the secret key, and the key used where it is not set.
KEY_SETTING = "spark.routeweather.pseudonymKey"
UNSET_KEY = "no key was set"

ROUNDS = 8
FIRST_DAY = dt.date(1900, 1, 1).toordinal()
DAYS = dt.date(2100, 1, 1).toordinal() - FIRST_DAY
# Characters that stand in for each other; all others stay.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")

SPANS = T.ArrayType(
    T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())])
)

EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(
    r"""(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d))
    |(?<!\d)(?:
      (?P<ip>(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d))
      |(?P<date>\d{4}-\d\d-\d\d(?!\d)|\d\d?([./])\d\d?\4\d{4}(?!\d))
      |(?P<ssn>\d{3}-\d\d-\d{4}(?![\d-]))
      |(?P<card>\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{13,19}(?!\d))
      |(?P<local>\(\d{3}\)[ ]?\d{3}-\d{4}(?!\d)|\d{3}-\d{3}-\d{4}(?!\d))
    )""",
    re.VERBOSE,
)
SECRET = re.compile(r"(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?=\d*[a-fA-F])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])")
_HAS_DIGIT = re.compile(r"\d")


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """Where a keyed permutation of 0 .. size-1 takes `value`; `label` selects the permutation."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, half + 7 >> 3
    while True:  # leave the power of two that holds the range only by coming back into it
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            word = label.encode() + bytes([0, turn]) + right.to_bytes(width, "big")
            digest = hashlib.shake_256(len(key).to_bytes(2, "big") + key + word).digest(width)
            left, right = right, left ^ (int.from_bytes(digest, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(payload: str) -> str:
    """The check digit that makes `payload` a valid card number."""
    total = 0
    for i, char in enumerate(reversed(payload)):
        digit = int(char) * (2 - i % 2)
        total += digit - 9 * (digit > 9)
    return str(-total % 10)


def _digits(number: str, key: bytes, label: str) -> str:
    return str(permute(int(number), 10 ** len(number), key, f"{label}{len(number)}")).zfill(len(number))


def _refill(shape: str, digits: str) -> str:
    """`shape` with its digits replaced by `digits`, one after the other."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in shape)


def _characters(text: str, key: bytes, label: str) -> str:
    """Letters and digits exchanged within their alphabets; case and all else stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    spots = [(i, a) for i, c in enumerate(low) for a in ALPHABETS if c in a]
    value, size = 0, 1
    for i, alphabet in spots:
        value = value * len(alphabet) + alphabet.index(low[i])
        size *= len(alphabet)
    value = permute(value, size, key, label + "".join(str(len(a)) for _, a in spots))
    out = list(text)
    for i, alphabet in reversed(spots):
        value, at = divmod(value, len(alphabet))
        out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
    return "".join(out)


def _date(text: str, key: bytes) -> str | None:
    """Another date in the same notation; None if it is no date from 1900 to 2099.

    A date that ends with its year is read day first, or else month first.
    """
    parts = re.split(r"[./-]", text)
    orders = (("day", "month", "year"), ("month", "day", "year")) if len(parts[0]) < 3 else (("year", "month", "day"),)
    for order in orders:
        try:
            day = dt.date(**dict(zip(order, map(int, parts), strict=True))).toordinal() - FIRST_DAY
            break
        except ValueError:
            continue
    else:
        return None
    if not 0 <= day < DAYS:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, "date"))
    mark = text[len(parts[0])]
    fields = [getattr(new, field) for field in order]
    # Days and months are written in two digits unless the original used one.
    return mark.join(str(f).zfill(min(len(p), 2) if f < 100 else 4) for f, p in zip(fields, parts, strict=True))


@lru_cache(maxsize=100_000)
def pseudonym(text: str, kind: str, key: bytes) -> str | None:
    """The pseudonym of a value found in a text; None if it fails its check."""
    if kind in ("email", "secret"):
        name, dot, end = text.rpartition(".") if kind == "email" else (text, "", "")
        if kind == "secret":
            number = permute(int(text, 16), 16 ** len(text), key, f"secret{len(text)}")
            out = f"{number:0{len(text)}x}"
            return out.upper() if text.upper() == text else out
        return _characters(name, key, "email") + dot + end
    if kind == "date":
        return _date(text, key)
    if kind == "ip":
        octets = [int(o) for o in text.split(".")]
        if max(octets) > 255:
            return None
        new = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "ip")
        return ".".join(map(str, new.to_bytes(4, "big")))
    number = "".join(c for c in text if c.isdigit())
    if kind == "card":
        if luhn_digit(number[:-1]) != number[-1]:
            return None
        payload = _digits(number[:-1], key, "card")
        return _refill(text, payload + luhn_digit(payload))
    return _refill(text, _digits(number, key, "phone" if kind == "local" else kind))


def _numbers(text: str, key: bytes) -> Iterator[tuple[int, int, str]]:
    """Where numbers stand that pass their check; one that fails may still overlap one that passes."""
    at = 0
    while m := NUMBER.search(text, at):
        if pseudonym(m[0], m.lastgroup, key) is None:
            at = m.start() + 1
        else:
            yield m.start(), m.end(), m.lastgroup
            at = m.end()


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with all personal values replaced, and where in it the pseudonyms stand."""
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), "email") for m in EMAIL.finditer(text)]
    if _HAS_DIGIT.search(text):
        found += [(m.start(), m.end(), "secret") for m in SECRET.finditer(text)]
        found += _numbers(text, key)
    out, spans, at, length = [], [], 0, 0
    for start, end, kind in sorted(found, key=lambda f: (f[0], -f[1])):
        if start < at or (new := pseudonym(text[start:end], kind, key)) is None:
            continue
        out += [text[at:start], new]
        length += start - at
        spans.append((length, length + len(new), kind))
        length += len(new)
        at = end
    return ("".join([*out, text[at:]]), spans) if out else (text, spans)


def pseudonymise_documents(
    docs: DataFrame, key: str, text_col: str = "text", spans_col: str | None = "pseudonyms"
) -> DataFrame:
    """The same rows with personal values in `text_col` replaced, and in `spans_col` their start, end and kind.

    All other columns stay as they are; one that is called like `spans_col` is
    replaced.  Without a name for it, that column is not added.  Positions count characters of the new text.  A NULL text stays
    NULL, an empty one stays empty.
    """
    docs = docs.drop(spans_col) if spans_col else docs
    at, secret = docs.columns.index(text_col), key.encode()
    schema = T.StructType([*docs.schema, *([T.StructField(spans_col, SPANS)] if spans_col else [])])
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches):
        for rows in slices(batches):
            done = [(None, []) if t is None else pseudonymise(t, secret) for t in rows.column(at).to_pylist()]
            columns = rows.columns
            if spans_col:
                columns.append(pa.array([[*map(_named, s)] for _, s in done], span))
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)


def _named(span: tuple[int, int, str]) -> dict:
    return dict(zip(("start", "end", "kind"), span, strict=True))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text, pseudonyms: every document without its personal values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise_documents(docs, spark.conf.get(KEY_SETTING, UNSET_KEY))
