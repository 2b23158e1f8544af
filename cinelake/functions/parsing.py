"""Lenient parsing of raw text fields into typed values.

Raw inputs are untyped text. Spark runs with ANSI mode on, so a plain ``cast`` of a
bad value raises; every rule here returns null instead, and each rule states exactly
which texts it accepts so that other engines can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding white space that the numeric rules ignore.
_WS = r"[ \t\r\n]*"

# An optionally signed run of ASCII digits, nothing else but surrounding white space.
WHOLE_NUMBER_PATTERN = rf"^{_WS}([+-]?[0-9]+){_WS}\z"

# A rating: a whole number, optionally followed by a decimal part that is dropped
# ('4.5' -> 4, '4.0' -> 4, '4.' -> 4); '.5' has no integer part and is rejected.
RATING_PATTERN = rf"^{_WS}([+-]?[0-9]+)(\.[0-9]*)?{_WS}\z"

# A calendar date written exactly yyyy-MM-dd, with nothing before or after it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_or_null(digits: Column) -> Column:
    # regexp_extract yields '' when the pattern does not match; '' and out-of-range
    # numbers become null.
    return F.nullif(digits, F.lit("")).try_cast("int")


def whole_number(c: Column | str) -> Column:
    """The text read as a 32-bit integer, or null ('007' -> 7, '4.0' -> null)."""
    return _int_or_null(F.regexp_extract(_col(c), WHOLE_NUMBER_PATTERN, 1))


def rating_value(c: Column | str) -> Column:
    """A star rating: integer part of a number, white space ignored, else null."""
    return _int_or_null(F.regexp_extract(_col(c), RATING_PATTERN, 1))


def strict_date(c: Column | str) -> Column:
    """A valid calendar date written yyyy-MM-dd, else null ('2005-02-30' -> null)."""
    c = _col(c)
    # The pattern fixes the layout; the cast then rejects impossible calendar dates.
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def is_header(value: Column | str) -> Column:
    """A block header line ends with a colon; nothing is trimmed first."""
    return _col(value).endswith(":")


def movie_id_of_header(header: Column | str) -> Column:
    """The movie id text of a header: every colon removed ('003:' -> '003')."""
    return F.regexp_replace(_col(header), ":", "")
