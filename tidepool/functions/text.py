"""Tokenizers for word counts, as built-in Spark expressions.

The default tokenizer lower-cases ASCII letters only and takes words as the
maximal runs of ASCII letters, digits and underscore; every other character,
accented and CJK letters included, separates words.  The Unicode tokenizer
lower-cases with full Unicode case mapping and keeps runs of letters,
combining marks, decimal digits and underscore whole.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = "[a-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z mapped to a-z and every other character unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_words(text: Column) -> Column:
    """The array of ASCII words of a line (never empty pieces)."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(ASCII_WORD), 0)


def words(text: Column, pattern: str | None = None) -> Column:
    """Words of ``text``: the ASCII default, or runs matching ``pattern``."""
    if pattern is None:
        return ascii_words(text)
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)
