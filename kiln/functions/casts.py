"""Strict and lenient casts from text.

ANSI mode makes a plain ``cast`` throw on bad input; these helpers return
null instead, each with the exact acceptance rule its caller documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and ASCII digits, nothing else.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# One to nineteen ASCII digits, nothing else.
UNSIGNED_DIGITS_19 = r"^[0-9]{1,19}\z"
# A hyphenated year-month-day date with one- or two-digit month and day.
HYPHEN_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def strict_long(text: Column) -> Column:
    """BIGINT from text that is exactly an optional minus and digits within range; else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """INT from text that is exactly an optional minus and digits within range; else null."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int"))


def unsigned_long19(text: Column) -> Column:
    """BIGINT from 1 to 19 ASCII digits within range; else null.  Never passes through a double."""
    return F.when(text.rlike(UNSIGNED_DIGITS_19), text.try_cast("bigint"))


def truncated_int(text: Column) -> Column:
    """A decimal number without surrounding spaces, truncated to INT; null if not a number or out of range.

    ``4.7`` gives 4.  The value goes through DECIMAL(38,18) because a cast
    straight to INT rejects a fraction and a bare DECIMAL would round it.
    """
    return F.trim(text).try_cast("decimal(38,18)").try_cast("int")


def hyphen_date(text: Column) -> Column:
    """DATE from ``yyyy-M-d`` text (month and day with one or two digits); else null."""
    return F.when(text.rlike(HYPHEN_DATE), F.try_to_date(text, "yyyy-M-d"))
