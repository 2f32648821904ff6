"""Airport codes inside station identifier lists.

A station's identifiers are strings of the form "<id> <type>"; type 3 is the
airport (FAA) code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The loose rule: a word of ASCII letters, digits or underscores followed by
# white space and the character 3, anywhere in the joined identifier text.
LOOSE_FAA_PATTERN = r"([A-Za-z0-9_]+)(?=\s+3)"


def join_identifiers(sids: Column, sep: str = ", ") -> Column:
    """Identifiers joined into one string; a NULL list gives ''."""
    return F.concat_ws(sep, sids)


def exact_pattern(type_code: str) -> str:
    """Pattern of an identifier "<id> <type_code>" with exactly that type."""
    return rf"^[^ ]+ {re.escape(type_code)}$"


def _exact_ids(sids: Column, type_code: str) -> Column:
    pattern = exact_pattern(type_code)
    return F.filter(sids, lambda s: s.rlike(pattern))


def extract_faa(sids: Column, type_code: str = "3") -> Column:
    """Id of the first identifier whose type is exactly `type_code`, else NULL.

    A type of 32 does not match type 3.
    """
    first = F.get(_exact_ids(sids, type_code), 0)
    return F.substring_index(first, " ", 1)


def exact_code_count(sids: Column, type_code: str = "3") -> Column:
    """Number of identifiers whose type is exactly `type_code`."""
    return F.coalesce(F.array_size(_exact_ids(sids, type_code)), F.lit(0))


def station_codes(sids: Column, type_code: str = "3") -> Column:
    """All ids of identifiers of type exactly `type_code`, as an array."""
    return F.transform(_exact_ids(sids, type_code), lambda s: F.substring_index(s, " ", 1))


def extract_faa_loose(sids: Column) -> Column:
    """The first word followed by white space and '3' in the joined list.

    This also accepts type-32 identifiers ("HX1 32" gives "HX1") and returns
    '' when nothing matches.
    """
    return F.regexp_extract(join_identifiers(sids), LOOSE_FAA_PATTERN, 1)
