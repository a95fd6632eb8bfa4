"""Newest-version-per-key selection.

A line can be landed several times, and one key (or one group of exact copies)
may hold a large share of all rows.  ``row_number() == 1`` over a window is
planned by Spark as a partial ``WindowGroupLimit`` before the shuffle, so each
map task keeps only its best row per key and a hot key never sends more than
one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_newest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (give descending columns for newest)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_pick", F.row_number().over(window))
              .where(F.col("_pick") == 1)
              .drop("_pick"))


def newest_landed(df: DataFrame, key: str = "invoice_line_no") -> DataFrame:
    """Newest landed version of each line: greatest load_id (text order), then row_id."""
    return keep_newest(df, [key], [F.col("load_id").desc(), F.col("row_id").desc()])
