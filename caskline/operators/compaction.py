"""Joining the small files of a partitioned table and dropping superseded rows.

Landing load by load leaves one file per load and partition, and older versions of keys that were
landed again.  Compaction rewrites the partitions that have either.

The rows to keep are stored beside the table, and noted, before a partition is replaced.  A run that
was stopped while replacing is finished from that copy by the next one, so no row is ever lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.operators.dedup import keep_newest
from caskline.operators.incremental import (DEALT_ROWS, clear_partitions, newest_by_partition, partition_predicate,
                                            put_partition, read_watermark, record_watermark, write_partitioned)

FILE_BYTES = 128 * 1024 * 1024


def partition_files(table: DataFrame, partition_cols: Sequence[str]) -> dict[tuple, Row]:
    """Rows, files that hold rows, and bytes of every partition with rows."""
    files = (table.select(*partition_cols, "_metadata.file_path", "_metadata.file_size")
             .groupBy(*partition_cols, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows")))
    found = files.groupBy(*partition_cols).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                               F.sum("file_size").alias("bytes")).collect()
    return {tuple(r[c] for c in partition_cols): r for r in found}


def _put_in_place(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
                  run: str, file_bytes: int) -> None:
    """Replace the partitions of a run by its stored rows, and note that it is done.

    The rows were stored in files that a task can sort in memory; here these are only joined.
    """
    copy = f"{path}/_compaction/{run}"
    touched = spark.read.schema(T.StructType([schema[c] for c in partition_cols])).parquet(f"{copy}/partitions").collect()
    rows = spark.read.schema(schema).parquet(f"{copy}/rows")
    present = partition_files(rows, partition_cols)
    for place in touched:
        if tuple(place) in present:
            joined = rows.where(partition_predicate(partition_cols, [place])).coalesce(-(-present[tuple(place)]["bytes"] // file_bytes))
            put_partition(joined, path, partition_cols, place)
    clear_partitions(spark, path, schema, partition_cols, [r for r in touched if tuple(r) not in present])
    record_watermark(spark, path, "compacted", run)


def compact(spark: SparkSession, path: str, schema: T.StructType, key: str, partition_cols: Sequence[str],
            version_cols: Sequence[str], file_bytes: int = FILE_BYTES) -> list[tuple]:
    """Leave the newest row per ``key`` (greatest ``version_cols``) in as few files as ``file_bytes`` allows.

    Returns ``(*partition, rows_before, rows_after, files_before, files_after)`` per partition; files
    without rows don't count.  Partitions that are compact already are not rewritten.
    """
    started, finished = (read_watermark(spark, path, name) for name in ("compacting", "compacted"))
    if started != finished:
        _put_in_place(spark, path, schema, partition_cols, started, file_bytes)
    table = spark.read.schema(schema).parquet(path)
    newest = [F.col(c).desc() for c in version_cols]
    # Narrow rows tell which partition holds the newest version of a key.
    winners = keep_newest(table.select(key, *partition_cols, *version_cols), [key], newest)
    kept = {tuple(r)[:-1]: r["count"] for r in winners.groupBy(*partition_cols).count().collect()}
    before = partition_files(table, partition_cols)
    wanted = {place: -(-r["bytes"] // file_bytes) for place, r in before.items()}
    loose = [Row(**dict(zip(partition_cols, place))) for place, r in before.items()
             if kept.get(place, 0) != r["rows"] or r["files"] > wanted[place]]
    if loose:
        run = f"{int(finished or 0) + 1:08d}"
        rows = newest_by_partition(table, key, partition_cols, newest, only=loose,
                                   files={tuple(row): -(-before[tuple(row)]["rows"] // DEALT_ROWS) for row in loose})
        write_partitioned(rows, f"{path}/_compaction/{run}/rows", partition_cols, dynamic=False, dealt=True)
        spark.createDataFrame(loose, T.StructType([schema[c] for c in partition_cols])) \
            .write.mode("overwrite").parquet(f"{path}/_compaction/{run}/partitions")
        record_watermark(spark, path, "compacting", run)
        _put_in_place(spark, path, schema, partition_cols, run, file_bytes)
    after = partition_files(spark.read.schema(schema).parquet(path), partition_cols) if loose else before
    count = lambda side, place, what: side[place][what] if place in side else 0
    return [(*place, r["rows"], count(after, place, "rows"), r["files"], count(after, place, "files"))
            for place, r in before.items()]
