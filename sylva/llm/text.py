"""Word rules shared by the text operators.

Only A-Z are lower-cased. ``bytes.lower`` and ``bytes.split`` touch ASCII alone, so working on the
UTF-8 bytes gives these rules at C speed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: What stands between words after lower-casing: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: White space in the Unicode standard, for use inside a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD_BYTES = re.compile(rb"[0-9a-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation; none for null."""
    return _WORD_BYTES.findall(text.encode().lower()) if text else []


def spaced_tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space, punctuation kept; none for null."""
    return text.encode().lower().split() if text else []


def word_array(text: Column | str) -> Column:
    """The words of :func:`words_of` as a string array, without Python; empty for null."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")
