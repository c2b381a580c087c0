"""Strict text-to-number parsing and small normalisations, as Column expressions.

Landed files are headerless text.  A field counts as an integer only when it is
an optional sign followed by ASCII digits (leading zeros allowed) whose value
fits in a signed 64-bit integer; white space anywhere makes it malformed.  The
regular expression enforces the shape and ``try_cast`` enforces the range, so
everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shape of an integer field: optional sign, then ASCII digits.  (``$`` would also
# match before a line end.)
BIGINT_TEXT = r"\A[+-]?[0-9]+\z"
# Text shape of a decimal field: optional sign, digits, optional fraction, optional exponent.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The value files use for "no distance" (the largest signed 64-bit integer).
UNREACHABLE = 9223372036854775807


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_bigint_text(c) -> Column:
    """True when the text has the integer shape (range is not checked)."""
    return _col(c).rlike(BIGINT_TEXT)


def parse_bigint(c) -> Column:
    """The BIGINT value of a well-formed integer field, else NULL (also on overflow)."""
    c = _col(c)
    return F.when(c.rlike(BIGINT_TEXT), c.try_cast("bigint"))


def parse_decimal(c) -> Column:
    """The DOUBLE value of a well-formed decimal field, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def split_fields(c, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(_col(c), sep, -1)


def normalized_action(c) -> Column:
    """'follow' or 'unfollow' after trimming and lower-casing, else NULL."""
    a = F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(a.isin("follow", "unfollow"), a)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """The start of the UTC hour holding a timestamp, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / hour) * hour)
