"""Tokenising text into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters, digits and underscore; every other
# character, non-ASCII letters included, separates words.  Case is kept.
WORD_PATTERN = "[A-Za-z0-9_]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; null text gives an empty array."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                      F.array().cast("array<string>"))
