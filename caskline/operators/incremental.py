"""Incremental maintenance of partitioned Parquet tables.

Plain Parquet has no MERGE, so a merge rewrites whole partitions: only the
partitions that receive an update, plus the partitions that still hold an
older copy of an updated key (a key can move to another month), are read,
merged and overwritten with dynamic partition overwrite.  Untouched
partitions are never read or rewritten.  A partition left without rows is
overwritten with an empty file so no stale copy survives.

Which partitions hold a key is noted in a narrow table of its own beside the
data, ``<path>/_keys``.  Neighbouring ids share a block of it, so a batch reads
the few blocks of its own ids instead of the ids of all history.  Entries are
only ever added, before the data is written: a stopped merge leaves one too
many, never one too few, and each hint is checked against the partition itself.

Merges are idempotent: applying the same updates twice gives the same table,
which makes reruns and replayed streaming micro-batches safe.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from caskline.operators.dedup import keep_newest
from caskline.operators.joins import fits_broadcast
from caskline.operators.materialize import materialize, scalar, temporary_copies

def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing was ever written at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def read_table_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path`` with ``schema``, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def _partition_dir(values: Sequence) -> str:
    return "/".join(values)


def _partition_path(cols: Sequence[str], row) -> str:
    parts = []
    for c in cols:
        v = row[c]
        if v is None:
            text = HIVE_NULL
        elif isinstance(v, (dt.date, dt.datetime)):
            text = v.isoformat()
        else:
            text = str(v)
        parts.append(f"{c}={text}")
    return _partition_dir(parts)


# A task that writes more partitions than this sorts the rows of the others by partition.
OPEN_FILES = 100


# A task reads at most this much of a stored table whose whole rows are shuffled.  Rows take some fifteen
# times as much once read, and a shuffle into more than 200 parts keeps all rows of a task in memory or spills.
SPLIT_BYTES = 32 * 1024 * 1024


@contextmanager
def _setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside the block read tables in splits small enough for their tasks to keep the rows in memory."""
    setting = "spark.sql.files.maxPartitionBytes"
    now = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))
    with _setting(spark, setting, min(now, SPLIT_BYTES)):
        yield


def _open_files(spark: SparkSession, number: int):
    """Let each task keep this many partitions' files open, instead of sorting its rows by partition."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    return _setting(spark, setting, number or spark.conf.get(setting))


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      sort_cols: Sequence[str] = (), dynamic: bool = True, dealt: bool = False) -> None:
    """Write ``df`` partitioned by ``partition_cols``, rows sorted within files so Parquet
    statistics can skip data.

    The ``rebalance`` hint lets adaptive execution size the write tasks: a
    month holding a third of all rows is split over several files, small
    months are packed together.  With ``dynamic`` only the partitions present
    in ``df`` are replaced; otherwise the whole table is.  Rows that are ``dealt``,
    such as those of ``newest_by_partition`` or of a table with like partitions,
    lie together already and are written in the order they have: neither shuffled
    nor sorted again, as a task that reads a whole file may have more rows than it can sort in memory.
    """
    out = df if dealt else df.hint("rebalance", *partition_cols)
    if sort_cols and not dealt:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    # Stated either way: a session may default to dynamic, which would keep old partitions.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    with _open_files(df.sparkSession, OPEN_FILES if dealt else 0), small_splits(df.sparkSession):
        writer.partitionBy(*partition_cols).parquet(path)


# About how many rows a task of newest_by_partition gets, and from how many versions on a key is crowded.
DEALT_ROWS = 250_000
CROWDED = 1000


def newest_by_partition(rows: DataFrame, key: str, partition_cols: Sequence[str], newest: Sequence[Column],
                        only: Sequence | None = None, files: Mapping[tuple, int] | None = None) -> DataFrame:
    """The first row by ``newest`` of every key, dealt to tasks by partition: whole rows are shuffled once.

    Nearly every key has its few versions in one partition, so they meet where the partition is written.
    A pass over the keys alone finds the others, whose versions lie in several partitions or are so many
    that one task should not get them all; these are compared before the rest is dealt.  ``only`` limits
    the result to some partitions, and ``files`` tells over how many tasks to deal each.
    """
    place = F.xxhash64(*[part for c in partition_cols for part in (F.col(c), F.col(c).isNull())])
    keys = rows.select(F.xxhash64(key).alias("_key"), place.alias("_place")).groupBy("_key").agg(
        F.min("_place").alias("_low"), F.max("_place").alias("_high"), F.count(F.lit(1)).alias("_versions"))
    with small_splits(rows.sparkSession):
        spread = materialize(keys.where((F.col("_low") != F.col("_high")) | (F.col("_versions") > CROWDED)).select("_key"))
    dealt = rows
    if not spread.isEmpty():
        if fits_broadcast(spread):
            keyed = rows.withColumn("_key", F.xxhash64(key))
            compared = keep_newest(keyed.join(F.broadcast(spread), "_key", "left_semi"), [key], newest)
            dealt = keyed.join(F.broadcast(spread), "_key", "left_anti").unionByName(compared).drop("_key")
        else:
            dealt = keep_newest(rows, [key], newest)
    if only is not None:
        dealt = in_partitions(dealt, only, partition_cols)
    if files is None:
        files = {tuple(r)[:-1]: -(-r["count"] // DEALT_ROWS) for r in rows.groupBy(*partition_cols).count().collect()}
    sizes: dict[int, list] = {}
    for place, number in files.items():
        sizes.setdefault(number, []).append(Row(**dict(zip(partition_cols, place))))
    tasks = F.lit(1)
    for number, parts in sizes.items():
        if number > 1:
            tasks = F.when(partition_predicate(partition_cols, parts), number).otherwise(tasks)
    dealt = dealt.withColumn("_task", F.pmod(F.xxhash64(key), tasks).cast("int"))
    # With fewer shuffle partitions than this, too many tasks' rows would fall together.
    room = 2 * sum(files.values())
    few = room > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) and room > 2 * len(files)
    dealt = dealt.repartition(*([room] if few else []), *partition_cols, "_task")
    return keep_newest(dealt, [*partition_cols, "_task", key], newest).drop("_task")


# Blocks of the key table, and how many last characters of an id its neighbours may differ in.
KEY_BLOCKS = 4096
NEIGHBOUR_CHARACTERS = 6


def _key_block(key: str) -> Column:
    text = F.col(key).cast("string")
    start = F.left(text, F.greatest(F.length(text) - NEIGHBOUR_CHARACTERS, F.lit(0)))
    return F.pmod(F.xxhash64(start), F.lit(KEY_BLOCKS)).cast("int")


def note_keys(path: str, rows: DataFrame, key: str, partition_cols: Sequence[str]) -> None:
    """Add to the key table of the table at ``path`` that these keys are in these partitions."""
    (rows.select(key, *partition_cols, _key_block(key).alias("block")).hint("rebalance", "block")
     .write.mode("append").partitionBy("block").parquet(f"{path}/_keys"))


def is_keyed(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a key table, to which every new place of a key must be added."""
    return read_watermark(spark, path, "keyed") is not None


def _key_hints(spark: SparkSession, path: str, existing: DataFrame, keys: DataFrame, key: str,
               partition_cols: Sequence[str]) -> list:
    """Partitions in which some of ``keys`` may be; every partition that holds one is among them."""
    if not is_keyed(spark, path):
        # A table written in another way gets its key table with the first merge into it.
        note_keys(path, existing, key, partition_cols)
        record_watermark(spark, path, "keyed", True)
    schema = T.StructType([existing.schema[c] for c in (key, *partition_cols)] + [T.StructField("block", T.IntegerType())])
    blocks = [r[0] for r in keys.select(_key_block(key)).distinct().collect()]
    noted = spark.read.schema(schema).parquet(f"{path}/_keys").where(F.col("block").isin(blocks))
    return noted.join(keys, key, "left_semi").select(*partition_cols).distinct().collect()


def stored_copies(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str,
                  partition_cols: Sequence[str]) -> DataFrame | None:
    """The rows stored at ``path`` under any of ``keys``, read from their partitions alone; None without a table."""
    existing = read_table_or_none(spark, path, schema)
    if existing is None:
        return None
    hints = _key_hints(spark, path, existing, keys, key, partition_cols)
    return in_partitions(existing, hints, partition_cols).join(keys.select(key), key, "left_semi")


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, key: str,
                     partition_cols: Sequence[str], newest: Sequence[Column] | None = None,
                     sort_cols: Sequence[str] = (), removed: DataFrame | None = None, dealt: bool = False) -> list:
    """Merge ``updates`` into the partitioned table at ``path`` by ``key``; deletes only the keys in ``removed``.

    With ``newest`` the row that orders first by it wins among the old and the
    new versions of a key (late or replayed rows cannot overwrite newer ones),
    and ``updates`` may hold several; without it every update replaces its key.
    ``dealt`` updates have one row per key and lie together by partition, as in a
    table with like partitions.  Returns the rewritten partitions as rows of the
    partition columns.
    """
    with temporary_copies(spark), small_splits(updates.sparkSession):
        return _merge(spark, path, updates, key, partition_cols, newest, sort_cols, removed, dealt)


def _merge(spark: SparkSession, path: str, updates: DataFrame, key: str, partition_cols: Sequence[str],
           newest: Sequence[Column] | None, sort_cols: Sequence[str], removed: DataFrame | None, dealt: bool) -> list:
    schema = updates.schema
    in_order = newest is not None and not dealt       # newest_by_partition leaves each task's rows sorted by key
    if in_order:
        updates, dealt = newest_by_partition(updates, key, partition_cols, newest), True
    existing = read_table_or_none(spark, path, schema)
    if existing is None:            # also without a row: readers then find an empty table instead of no table
        write_partitioned(updates, path, partition_cols, sort_cols=() if in_order else sort_cols, dealt=dealt)
        return spark.read.schema(schema).parquet(path).select(*partition_cols).distinct().collect()
    updates = materialize(updates)
    keys = updates.select(key) if removed is None else materialize(updates.select(key).union(removed.select(key)))
    new_parts = updates.select(*partition_cols).distinct().collect()
    hints = _key_hints(spark, path, existing, keys, key, partition_cols)
    found = (in_partitions(existing, hints, partition_cols).select(key, *partition_cols)
             .join(keys.distinct().withColumn("_old", F.lit(True)), key, "left")
             .groupBy(*partition_cols).agg(F.count("_old").alias("_old"), F.count(F.lit(1)).alias("_all"))
             .where("_old > 0").collect() if hints else [])
    touched = list({*new_parts, *[Row(**{c: r[c] for c in partition_cols}) for r in found]})
    if not touched:
        return []
    note_keys(path, updates, key, partition_cols)
    in_touched = in_partitions(existing, touched, partition_cols)
    if newest is not None:
        merged = newest_by_partition(in_touched.unionByName(updates), key, partition_cols, newest)
        merged = merged if removed is None else merged.join(removed.select(key), key, "left_anti")
    else:
        merged = in_touched.join(keys, key, "left_anti").unionByName(updates)
    merged = merged.select(*schema.names)
    dealt = newest is not None and removed is None
    sort_cols = () if dealt else sort_cols
    if any(r["_old"] == r["_all"] for r in found):      # this partition may end up without rows
        replace_partitions(spark, path, materialize(merged), partition_cols, touched, sort_cols, dealt=dealt)
    else:
        # A dynamic overwrite replaces files only once all are written, so it may read what it replaces.
        write_partitioned(merged, path, partition_cols, sort_cols=sort_cols, dealt=dealt)
    return touched


def replace_partitions(spark: SparkSession, path: str, rows: DataFrame,
                       partition_cols: Sequence[str], touched: Sequence, sort_cols: Sequence[str] = (),
                       dealt: bool = False) -> None:
    """Overwrite the ``touched`` partitions with ``rows``; a touched partition without rows is
    overwritten with an empty file."""
    write_partitioned(rows, path, partition_cols, sort_cols=sort_cols, dealt=dealt)
    present = {tuple(r) for r in rows.select(*partition_cols).distinct().collect()}
    clear_partitions(spark, path, rows.schema, partition_cols, [row for row in touched if tuple(row) not in present])


def put_partition(rows: DataFrame, path: str, partition_cols: Sequence[str], place) -> None:
    """Overwrite one partition with ``rows``, all of which belong there, in the order and the tasks they are in."""
    rows.drop(*partition_cols).write.mode("overwrite").parquet(f"{path}/{_partition_path(partition_cols, place)}")


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str],
                     parts: Sequence) -> None:
    """Overwrite each of the partitions with an empty file."""
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name not in partition_cols]))
    for row in parts:
        empty.write.mode("overwrite").parquet(f"{path}/{_partition_path(partition_cols, row)}")


# Up to this many partitions are selected with a literal predicate, which Spark
# prunes at planning time; longer lists use a NULL-safe semi-join.
LITERAL_PARTITION_LIMIT = 1000


def partition_predicate(partition_cols: Sequence[str], rows: Sequence) -> Column:
    """True for rows in one of the listed partitions (NULL partition values match)."""
    cond = F.lit(False)
    for row in rows:
        one = F.lit(True)
        for c in partition_cols:
            one = one & F.col(c).eqNullSafe(F.lit(row[c]))
        cond = cond | one
    return cond


def in_partitions(df: DataFrame, parts: Sequence, partition_cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` in the listed partitions; NULL partition values match (NULL-safe)."""
    if len(parts) <= LITERAL_PARTITION_LIMIT:
        return df.where(partition_predicate(partition_cols, parts))
    kinds = T.StructType([T.StructField(f"_p_{c}", df.schema[c].dataType) for c in partition_cols])
    side = df.sparkSession.createDataFrame([tuple(r[c] for c in partition_cols) for r in parts], kinds)
    same = reduce(and_, [df[c].eqNullSafe(side[f"_p_{c}"]) for c in partition_cols])
    return df.join(F.broadcast(side), same, "left_semi")


def read_watermark(spark: SparkSession, path: str, name: str) -> str | None:
    """Greatest value recorded under ``name`` for the table at ``path``; None if never recorded.

    Watermarks live in ``<path>/_<name>``, which table reads skip (a leading
    underscore hides a folder from Spark's file listing).  Each successful
    refresh appends one record, so a refresh that stopped before recording
    leaves the previous watermark in force and a rerun repeats it safely.
    """
    try:
        return scalar(spark.read.schema("value string").json(f"{path}/_{name}"), F.max("value"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def record_watermark(spark: SparkSession, path: str, name: str, value) -> None:
    """Append a watermark record after a refresh has been written."""
    spark.range(1, numPartitions=1).select(F.lit(str(value)).alias("value")).write.mode("append").json(f"{path}/_{name}")


def new_loads(raw: DataFrame, last_load_id: str | None, col: str = "load_id") -> DataFrame:
    """Rows of loads strictly after ``last_load_id`` (text order); all rows on a first load."""
    if last_load_id is None:
        return raw
    return raw.where(F.col(col) > F.lit(last_load_id))


def lookback_window(df: DataFrame, last_date, days: int = 10,
                    col: str = "transaction_date") -> DataFrame:
    """Rows dated on or after ``last_date`` minus ``days``; all rows on a first load."""
    if last_date is None:
        return df
    return df.where(F.col(col) >= F.date_sub(F.lit(last_date), days))
