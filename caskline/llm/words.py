"""Words, word counts and windows of words as column expressions.

A word is a run of characters other than the space and the control characters
tab to carriage return; no other Unicode space ends a word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BREAKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def word_count(text: Column) -> Column:
    """How many words a text has (bigint); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def windows(items: Column, size: int, of: Callable[[Column], Column]) -> Column:
    """``of(start)`` for the 0-based start of every ``size``-item window of an array column."""
    return F.when(F.size(items) >= size,
                  F.transform(F.sequence(F.lit(0), F.size(items) - size), of)).otherwise(
                      F.array().cast("array<bigint>"))
