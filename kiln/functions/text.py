"""Text cleaning and tokenising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not an ASCII letter or digit separates words.
ASCII_WORD_SEPARATORS = "[^A-Za-z0-9]+"
# A word: a maximal run of ASCII letters and digits.
ASCII_WORD = "[A-Za-z0-9]+"
# Characters kept from Chinese review text: the CJK Unified Ideographs U+4E00 to U+9FA5.
HAN_CHARACTERS = "一-龥"
# Unicode White_Space at either end of a string (space, tab, ideographic space, ...).
EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def clean_text(col: Column) -> Column:
    """Replace each run of non-alphanumeric characters by one space, lowercase, trim.

    Non-ASCII characters are removed before lowercasing, so characters whose
    lower case is ASCII (the Kelvin sign, dotted capital I) never create words.
    """
    return F.trim(F.lower(F.regexp_replace(col, ASCII_WORD_SEPARATORS, " ")))


def ascii_words(col: Column) -> Column:
    """The maximal runs of ASCII letters and digits, as an array, case kept.

    Extracting the runs is several times faster than splitting on the
    separators over long lines; callers lowercase each word afterwards,
    which is safe because the words are ASCII.
    """
    return F.regexp_extract_all(col, F.lit(ASCII_WORD), 0)


def keep_han(col: Column) -> Column:
    """Delete every character outside U+4E00..U+9FA5, joining words across punctuation."""
    return F.regexp_replace(col, f"[^{HAN_CHARACTERS}]", "")


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, EDGE_WHITE_SPACE, "")


def letter_shard(word: Column) -> Column:
    """Shard 0-25 by first letter a-z in either case; anything else is 25, empty or null 0."""
    code = F.ascii(F.lower(F.substring(word, 1, 1)))
    return (
        F.when(word.isNull() | (word == ""), F.lit(0))
        .when(code.between(97, 122), code - 97)
        .otherwise(F.lit(25))
        .cast("int")
    )
