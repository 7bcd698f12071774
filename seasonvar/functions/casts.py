"""Lenient rules that turn raw text into dates and numbers.

Every column of the delivered tables is text. These rules type it the same way whether the
session runs with ANSI mode on or off: text that does not fit a rule becomes NULL instead of
failing the query, and whole numbers are truncated, never rounded. They are plain Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted by the numeric rules: optional sign, then digits with an optional point and
# digits, or a point and digits, with white space around it. The lookahead (a digit, or a point
# and a digit, comes next) states the two forms without an alternation, which is cheaper.
PLAIN_DECIMAL = r"^\s*[+-]?(?=\.?\d)\d*\.?\d*\s*\z"

# Leading calendar part of a date text: 'YYYY', 'YYYY-M' or 'YYYY-M-D' with one- or two-digit
# month and day, after white space and followed by the end of the text, 'T' or a space.
# Possessive quantifiers: giving a digit back can never lead to a match, so none is tried.
CALENDAR_PREFIX = r"^\s*+(\d{4}(?:-\d{1,2}+(?:-\d{1,2}+)?+)?+)(?:[T ]|\s*+\z)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(c: Column | str) -> Column:
    """True where the text is a plain decimal number (no exponent, no thousands mark)."""
    return _col(c).rlike(PLAIN_DECIMAL)


def to_int_truncated(c: Column | str) -> Column:
    """The whole number a text stands for, truncated toward zero.

    ``'285.95'`` gives 285, ``'-3.7'`` gives -3, ``'.5'`` gives 0 and ``' 12 '`` gives 12.
    Text that is not a plain decimal (``'2A004'``, ``'1e2'``, ``'12,5'``, ``''``, ``'.'``) and
    values outside the 32-bit range give NULL.
    """
    c = _col(c)
    # The whole number is the text before the point, cast as an integer (the cast ignores
    # surrounding white space). Cutting the text keeps long inputs exact, where going through
    # a double would round them across an integer boundary. When no digit stands before the
    # point ('.5', '-.5') the value is zero.
    point = F.instr(c, ".")
    digit_before_point = F.substring(c, point - 1, 1).between("0", "9")
    whole = F.substring_index(c, ".", 1).try_cast("int")
    value = F.when((point > 0) & ~digit_before_point, F.lit(0)).otherwise(whole)
    return F.when(is_plain_decimal(c), value)


def to_plain_double(c: Column | str) -> Column:
    """The decimal value of a plain decimal text, not truncated; other text gives NULL."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def to_calendar_date(c: Column | str) -> Column:
    """The calendar date a reading's time text stands for.

    Only the leading 'YYYY[-M[-D]]' part counts, with missing parts taken as 1, so the time of
    day and the UTC offset never move the date: ``'2015-03-31T23:00:00-04:00'`` is 31 March.
    Other layouts (``'31/03/2015'``) and impossible days (``'2015-02-30'``) give NULL.
    """
    prefix = F.regexp_extract(_col(c), CALENDAR_PREFIX, 1)
    return prefix.try_cast("date")


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a date, NULL when the date is."""
    return F.year(_col(c))


def calendar_month(c: Column | str) -> Column:
    """Calendar month (1 to 12) of a date, NULL when the date is."""
    return F.month(_col(c))


# A complete local time with its offset from UTC, as in '2015-03-31T23:00:00+02:00'.
FULL_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d\z"


def to_instant(c: Column | str) -> Column:
    """The instant a complete reading time stands for, in seconds since 1970 in UTC.

    White space around it is ignored. Text without seconds or offset, impossible times and offsets
    beyond 18 hours give NULL. The session's time zone doesn't matter.
    """
    text = F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
    return F.when(text.rlike(FULL_TIME), F.unix_seconds(text.try_cast("timestamp")))


def instant_year(seconds: Column | str) -> Column:
    """The calendar year of an instant, in UTC."""
    return F.year(F.date_from_unix_date(F.floor(_col(seconds) / 86_400).cast("int")))
