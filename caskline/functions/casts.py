"""Lenient casts from raw feed text.

The feed sends every value as text, and bad values ('n/a', 'NaN', '12.0' for a
count, '2025-02-30') must become NULL without dropping the row.  Spark's own
casts accept more than we want ('NaN' as a double, '2025' as a date), so each
cast first checks the text's shape with a regex and only then converts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: Column | str) -> Column:
    """bigint when the text is an optionally signed integer, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_double(c: Column | str) -> Column:
    """double when the text is a finite decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def to_iso_day(c: Column | str) -> Column:
    """The first ten characters read as an ISO calendar day, else NULL."""
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(ISO_DAY_TEXT), head.try_cast("date"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Division that gives NULL for a NULL side or a zero divisor, never infinity."""
    return F.try_divide(_col(numerator), _col(denominator))
