"""Parsing raw integer text and turning epoch seconds into calendar buckets.

A raw field is an integer when it is optional white space, an optional sign
and 1 to 38 digits, then optional white space.  Decimal points, exponents,
hex and empty text are not integers.  Parsing keeps the exact value as
``decimal(38,0)`` (amounts in wei exceed 64 bits) or as ``bigint`` where the
value must fit 64 bits; anything else becomes null, so validation is
``isNotNull`` on the parsed column.

Calendar buckets are computed from epoch seconds with integer arithmetic, so
they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Integer text: optional surrounding white space, optional sign, 1-38 digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]{1,38})\s*$"

#: Epoch seconds accepted as times: years 0001 to 9999.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799

DECIMAL = T.DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_chars_only(c) -> Column:
    """Guard that, followed by a cast, accepts exactly the texts matching ``INTEGER_TEXT``.

    Texts of at most 38 characters only need to be ASCII without a decimal
    point or exponent: the cast itself rejects anything else that is not an
    optionally signed, space-padded integer.  Longer texts (rare: padding or
    leading zeros) are checked with the regular expression.  Substring tests
    and a cast are cheaper than a regular expression on every value.
    """
    c = _col(c)
    plain = ~(c.contains(".") | c.contains("e") | c.contains("E")) & (F.length(c) == F.octet_length(c))
    return F.when(F.length(c) <= 38, plain).otherwise(c.rlike(INTEGER_TEXT))


def is_integer_text(c) -> Column:
    """True when the text is an integer (null text is not)."""
    return F.coalesce(integer_chars_only(c) & parse_decimal(c).isNotNull(), F.lit(False))


def parse_decimal(c) -> Column:
    """Exact integer value of the text as decimal(38,0), or null."""
    return F.when(integer_chars_only(c), _col(c).try_cast(DECIMAL))


def parse_long(c) -> Column:
    """Integer value of the text when it fits 64 bits, or null."""
    return F.when(integer_chars_only(c), _col(c).try_cast(T.LongType()))


def parse_epoch(c) -> Column:
    """Epoch seconds of integer text, null when not an integer or out of the calendar."""
    seconds = parse_long(c)
    return F.when(seconds.between(MIN_EPOCH, MAX_EPOCH), seconds)


def epoch_time(seconds) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(seconds))


def epoch_day(seconds) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_month(seconds) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    return F.trunc(epoch_day(seconds), "month")


def epoch_hour(seconds) -> Column:
    """Start of the UTC hour of epoch seconds, as a timestamp."""
    s = _col(seconds)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))


def month_label(month, pattern: str = "MM yyyy") -> Column:
    """Month as report text: 'MM yyyy' (e.g. '01 2018') or 'MM yy' (e.g. '01 18')."""
    return F.date_format(_col(month), pattern)
