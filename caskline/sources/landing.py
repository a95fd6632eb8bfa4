"""Landing raw invoice lines as a year/month-partitioned Parquet table.

The landed table keeps every raw column as text and holds one row per
invoice line: the newest landed version (greatest load_id, then row_id).
Lines go to the folder of their own sale month, so late lines land in old
months.  Landing the same batch twice changes nothing, and a line whose new
version moved to another month leaves no stale copy behind.

``land_months`` lands a large input month by month and records each finished
month, so a stopped run restarts at the first unfinished month, clearing its
half-written folder, and ends equal to one uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from caskline.functions.casts import to_iso_day
from caskline.operators.compaction import compact
from caskline.operators.dedup import newest_landed
from caskline.operators.incremental import (is_keyed, is_missing_path, merge_partitions, newest_by_partition, note_keys,
                                            partition_predicate, put_partition, small_splits)
from caskline.operators.materialize import materialize
from caskline.sources.tables import RAW_COLUMNS

PARTITIONS = ["year", "month"]


def newest_first():
    """Order of landed versions of one line: greatest load_id, then row_id."""
    return [F.col("load_id").desc(), F.col("row_id").desc()]


def with_month_folders(df: DataFrame) -> DataFrame:
    """Add year and month ints read from characters 1-4 and 6-7 of the raw date text."""
    return df.withColumns({
        "year": F.substring("date", 1, 4).try_cast("int"),
        "month": F.substring("date", 6, 2).try_cast("int"),
    })


def stamp_batch(df: DataFrame, load_id: str) -> DataFrame:
    """Stamp feed records with the batch's load id and a 14-character row id.

    The row id is derived from the line id and load id, so re-landing the same
    batch stamps the same ids.
    """
    return df.withColumns({
        "row_id": F.substring(F.sha2(F.concat_ws("|", "invoice_line_no", F.lit(load_id)), 256), 1, 14),
        "load_id": F.lit(load_id),
    })


def landed_rows(batch: DataFrame) -> DataFrame:
    """Newest version per line of a batch, with its month folder columns."""
    return with_month_folders(newest_landed(batch.select(*RAW_COLUMNS)))


def land_batch(spark: SparkSession, batch: DataFrame, target: str) -> list:
    """Merge a batch of raw lines into the landed table; returns the rewritten folders."""
    return merge_partitions(spark, target, with_month_folders(batch.select(*RAW_COLUMNS)), "invoice_line_no", PARTITIONS,
                            newest=newest_first(), sort_cols=["invoice_line_no"])


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed raw table: 24 text columns plus the year and month folder numbers."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS] +
                          [T.StructField("year", T.IntegerType()),
                           T.StructField("month", T.IntegerType())])
    return spark.read.schema(schema).parquet(target)


# About how many lines of a load go to one file per month; a load is not shuffled for fewer files.
LOAD_ROWS = 50_000


def append_load(batch: DataFrame, target: str) -> None:
    """Add a load to the landed table as it is, in files of its own: cheap, but to be compacted now and then."""
    (with_month_folders(batch.select(*RAW_COLUMNS)).coalesce(max(1, -(-batch.count() // LOAD_ROWS)))
     .write.mode("append").partitionBy(*PARTITIONS).parquet(target))


def compact_loads(spark: SparkSession, target: str) -> DataFrame:
    """Join the files of a landed table and drop superseded line versions; rows and files per month folder."""
    report = compact(spark, target, read_landed(spark, target).schema, "invoice_line_no", PARTITIONS,
                     ["load_id", "row_id"])
    return spark.createDataFrame(report, "year int, month int, rows_before bigint, rows_after bigint, "
                                         "files_before bigint, files_after bigint")


def _done_folders(spark: SparkSession, progress: str) -> set[tuple]:
    try:
        return {(r["year"], r["month"]) for r in
                spark.read.schema("year int, month int").json(progress).distinct().collect()}
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return set()


def land_months(spark: SparkSession, raw: DataFrame, target: str, progress: str,
                months: Sequence[tuple] | None = None) -> list[tuple]:
    """Land ``raw`` one (year, month) folder at a time, recording finished folders.

    Folders already recorded in ``progress`` are skipped before any line is read in full; the
    first unfinished one is overwritten whole, which clears a half-written folder.  Lines without
    a readable year or month have a folder too.  ``months`` limits this call to some folders.
    Returns the folders landed by this call.
    """
    folders = [tuple(r) for r in with_month_folders(raw.select("date")).select(*PARTITIONS).distinct().collect()]
    folders.sort(key=lambda f: tuple((v is None, v or 0) for v in f))
    done = _done_folders(spark, progress)
    todo = [f for f in folders if f not in done and (months is None or f in set(months))]
    if not todo:
        return []
    with small_splits(raw.sparkSession):
        rows = materialize(newest_by_partition(with_month_folders(raw.select(*RAW_COLUMNS)), "invoice_line_no", PARTITIONS,
                                               newest_first(), only=[Row(**dict(zip(PARTITIONS, f))) for f in todo]))
    keyed = is_keyed(spark, target)         # a table that batches are merged into keeps note of its keys
    for folder in todo:
        row = Row(**dict(zip(PARTITIONS, folder)))
        lines = rows.where(partition_predicate(PARTITIONS, [row]))
        if keyed:
            note_keys(target, lines, "invoice_line_no", PARTITIONS)
        put_partition(lines, target, PARTITIONS, row)
        (spark.createDataFrame([folder], "year int, month int").coalesce(1)
         .write.mode("append").option("ignoreNullFields", False).json(progress))
    return todo


def month_slice(raw: DataFrame, year: int, month: int, col: str = "date") -> DataFrame:
    """Raw lines of one calendar month (December rolls into the next year).

    A text-range filter on the raw date is pushed down to Parquet; the exact
    test then reads the first ten characters as a real calendar day.
    """
    start = f"{year:04d}-{month:02d}-01"
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    end = f"{ny:04d}-{nm:02d}-01"
    day = to_iso_day(col)
    return (raw.where((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))
               .where((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))))


def cursor_extract(raw: DataFrame, cursor: str, col: str = "date") -> DataFrame:
    """Raw lines dated on or after the cursor day (inclusive); bad dates are dropped."""
    day = to_iso_day(col)
    return (raw.where(F.col(col) >= F.lit(cursor))
               .where(day >= F.lit(cursor).cast("date")))


def union_batches(landed: DataFrame, parsed: DataFrame) -> DataFrame:
    """All landed rows followed by all parsed feed records, matched by column name."""
    return landed.unionByName(parsed, allowMissingColumns=True)
