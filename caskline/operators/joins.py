"""Join helpers: a measured broadcast, and a shuffle join that common keys don't unbalance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables up to this many rows and bytes are shipped to every executor;
# beyond either the join shuffles both sides.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

# The most common keys that a shuffle join splits; any other key holds less than a hundredth of the rows.
SPLIT_KEYS = 100
PART = "_join_part"


def _bytes(field: T.StructField) -> Column:
    """About how many bytes a value takes in a broadcast table."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(column.cast("string")), F.lit(0)) + 8
    return F.lit(8)


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                   max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether a table is small enough, in rows and in bytes, to ship to every executor."""
    size = sum((_bytes(f) for f in lookup.schema), F.lit(0)).cast("bigint")
    # Measuring stops after max_rows + 1 rows, so a large lookup is never read in full.
    found = (lookup.select(size.alias("size")).limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first())
    return found["rows"] <= max_rows and found["bytes"] <= max_bytes


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Join a lookup table, broadcasting it only when its measured size is within both limits."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows, max_bytes) else lookup
    return df.join(side, on=on, how=how)


def balanced_join(df: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """A left or inner shuffle join whose tasks stay even when few keys, or NULL, hold most rows of ``df``.

    Rows with one of the commonest keys or none are spread by their other values over many parts, and
    the lookup's entries for those keys are copied to each part.  The split follows from the row's values
    alone, so a task that runs again sends its rows to the same place.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"not a join that keeps one side whole: {how}")
    common = [r[on] for r in df.where(F.col(on).isNotNull()).groupBy(on).count()
              .orderBy(F.desc("count"), on).limit(SPLIT_KEYS).collect()]
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.AtomicType)]
    is_common = F.col(on).isin(common)
    part = F.when(F.col(on).isNull() | is_common, F.pmod(F.xxhash64(*values), F.lit(parts))).otherwise(0)
    copies = F.when(is_common, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    return (df.withColumn(PART, part.cast("int"))
            .join(lookup.withColumn(PART, F.explode(copies)), [on, PART], how)
            .drop(PART))
