"""Structured Streaming jobs over landed lines and fetched feed pages.

Each job reads its source as a file stream and applies every micro-batch with
``foreachBatch`` to partitioned Parquet state.  The merges are idempotent, so
a micro-batch replayed after a failure (the checkpoint records only committed
batches) changes nothing twice.  Nothing is dropped by a watermark: late and
corrected lines update old months whenever they arrive.  With
``trigger(availableNow=True)`` a run processes everything new and stops,
which suits scheduled runs; a long-running trigger works the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pyspark.sql.utils import AnalysisException

from caskline.functions.casts import DECIMAL_TEXT, to_iso_day
from caskline.operators.dedup import keep_newest
from caskline.operators.incremental import is_missing_path, read_table_or_none, replace_partitions, stored_copies
from caskline.operators.materialize import materialize, scalar, temporary_copies
from caskline.sources import feed
from caskline.sources.landing import PARTITIONS, land_batch, landed_rows, newest_first, read_landed
from caskline.sources.tables import FEED_FIELDS, FEED_PAGE_SCHEMA

KEY = "invoice_line_no"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over the files of ``folder`` (optionally only those matching
    ``file_pattern``) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- landing -------------------------------------------------------------------------

def stream_land_lines(spark: SparkSession, lines: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of raw lines into the landed table (newest version wins)."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        land_batch(spark, batch, target)
    return _run(lines, handle, checkpoint, available_now)


# --- daily revenue -----------------------------------------------------------------------

# Exact type for revenue deltas: sums and differences of the feed's decimal text never drift.
EXACT_MONEY = "decimal(38,10)"
DAILY_SCHEMA = T.StructType([
    T.StructField("transaction_date", T.DateType()),
    T.StructField("revenue", T.DecimalType(38, 10)),
    T.StructField("lines", T.LongType()),
])


# What the deltas read of a line version.
DELTA_COLUMNS = [KEY, "date", "sale_dollars", "row_id", "load_id"]


def _exact_revenue(c: str):
    return F.when(F.col(c).rlike(DECIMAL_TEXT), F.col(c).try_cast(EXACT_MONEY))


def day_contributions(lines: DataFrame, sign: int) -> DataFrame:
    """Per staged sale day: signed exact revenue and line count of raw line versions."""
    days = lines.select(to_iso_day("date").alias("transaction_date"),
                        _exact_revenue("sale_dollars").alias("revenue"))
    return (days.where(F.col("transaction_date").isNotNull())
            .groupBy("transaction_date")
            .agg((F.coalesce(F.sum("revenue"), F.lit(0).cast(EXACT_MONEY)) * sign)
                 .cast(EXACT_MONEY).alias("revenue"),
                 (F.count(F.lit(1)) * sign).alias("lines")))


def _last_epoch(spark: SparkSession, daily: str) -> int:
    """The newest batch applied, -1 before the first; batches are numbered and applied in order."""
    try:
        last = scalar(spark.read.schema("epoch long").json(f"{daily}/_applied"), F.max("epoch"))
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        last = None
    return -1 if last is None else last


def _daily_version(spark: SparkSession, daily: str, epoch: int) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{daily}/epoch={epoch}")


def record_daily_delta(spark: SparkSession, batch: DataFrame, epoch_id: int, latest_lines: str,
                       daily: str) -> bool:
    """Write the daily table version of batch ``epoch_id`` and log it as applied.

    The version adds the staged revenue of line versions that win (are newer
    than what is landed) and subtracts the versions they replace.  Returns
    False, changing nothing, when the batch was already applied.
    """
    last = _last_epoch(spark, daily)
    if epoch_id <= last:
        return False
    new = materialize(landed_rows(batch).select(*DELTA_COLUMNS, *PARTITIONS))
    landed = stored_copies(spark, latest_lines, new.schema, new.select(KEY), KEY, PARTITIONS)
    old = materialize(landed) if landed is not None else new.where(F.lit(False))
    versions = new.withColumn("_new", F.lit(True)).unionByName(old.withColumn("_new", F.lit(False)))
    won = keep_newest(versions, [KEY], newest_first()).where("_new").select(KEY)
    delta = (day_contributions(new.join(won, KEY, "left_semi"), 1)
             .unionByName(day_contributions(old.join(won, KEY, "left_semi"), -1)))
    if last >= 0:
        delta = delta.unionByName(_daily_version(spark, daily, last))
    current = (delta.groupBy("transaction_date")
               .agg(F.sum("revenue").cast(EXACT_MONEY).alias("revenue"),
                    F.sum("lines").alias("lines"))
               .where(F.col("lines") != 0))
    current.coalesce(1).write.mode("overwrite").parquet(f"{daily}/epoch={epoch_id}")
    (spark.createDataFrame([(epoch_id,)], "epoch long").coalesce(1)
          .write.mode("append").json(f"{daily}/_applied"))
    return True


def apply_daily_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, latest_lines: str,
                      daily: str) -> None:
    """One micro-batch: record its daily delta (once), then merge its lines (idempotent)."""
    with temporary_copies(spark):
        record_daily_delta(spark, batch, epoch_id, latest_lines, daily)
    land_batch(spark, batch, latest_lines)


def stream_daily_revenue(spark: SparkSession, lines: DataFrame, latest_lines: str, daily: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep daily net revenue and line counts current from a stream of raw lines.

    The work per micro-batch grows with the batch, not with the history: only
    the landed versions of the batch's lines are read, and the small daily
    table gets a new version per batch.  A batch replayed after a failure
    finds itself logged as applied and only repeats the idempotent line merge.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_daily_batch(spark, batch, epoch_id, latest_lines, daily)
    return _run(lines, handle, checkpoint, available_now)


def read_daily(spark: SparkSession, daily: str) -> DataFrame:
    """The latest applied version of the daily table."""
    last = _last_epoch(spark, daily)
    if last < 0:
        return spark.createDataFrame([], "transaction_date date, daily_revenue double, lines bigint")
    return _daily_version(spark, daily, last).select(
        "transaction_date", F.col("revenue").cast("double").alias("daily_revenue"), "lines")


# --- feed pages ------------------------------------------------------------------------------

PAGE_STATE_SCHEMA = T.StructType(
    [T.StructField("page_number", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampType()),
     T.StructField("page_id", T.LongType()),
     T.StructField("pos", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in FEED_FIELDS]
    + [T.StructField("month", T.StringType())])


def _page_rows(chosen: DataFrame) -> DataFrame:
    return (chosen.select("month", "page_number", "fetched_at", "page_id",
                          F.posexplode_outer("records").alias("pos", "r"))
                  .select("page_number", "fetched_at", "page_id", "pos",
                          *[F.col(f"r.{c}").alias(c) for c in FEED_FIELDS], "month"))


def stream_feed_pages(spark: SparkSession, pages: DataFrame, page_state: str, seen: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep, per page, the records of its latest usable attempt, whatever the arrival order.

    State is one folder per month holding the chosen attempt's records of each
    page (an empty page keeps one marker row with NULL fields); every page
    ever attempted is logged to ``seen`` for gap reports.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        with temporary_copies(spark):
            keep_latest(batch)

    def keep_latest(batch: DataFrame) -> None:
        batch.select(*feed.PAGE_KEYS).distinct().write.mode("append").parquet(seen)
        best = materialize(_page_rows(feed.chosen_pages(batch)))
        if best.isEmpty():
            return
        months = [r["month"] for r in best.select("month").distinct().collect()]
        existing = read_table_or_none(spark, page_state, PAGE_STATE_SCHEMA)
        rows = best
        if existing is not None:
            rows = existing.where(F.col("month").isin(months)).unionByName(best)
        page = Window.partitionBy(*feed.PAGE_KEYS)
        attempt = F.struct("fetched_at", "page_id")
        winners = (rows.withColumn("_best", F.max(attempt).over(page))
                       .where(attempt == F.col("_best")).drop("_best")
                       .dropDuplicates(["month", "page_number", "page_id", "pos"]))
        merged = materialize(winners.select(*PAGE_STATE_SCHEMA.names))
        touched = spark.createDataFrame([(m,) for m in months], "month string").collect()
        replace_partitions(spark, page_state, merged, ["month"], touched)
    return _run(pages, handle, checkpoint, available_now)


def read_feed_lines(spark: SparkSession, page_state: str) -> DataFrame:
    """Current raw lines from the page state: latest page, then highest page_id, last position."""
    state = spark.read.schema(PAGE_STATE_SCHEMA).parquet(page_state)
    return feed.latest_records(state)


def read_missing_pages(spark: SparkSession, page_state: str, seen: str) -> DataFrame:
    """Pages attempted but never usably fetched."""
    keys = T.StructType([T.StructField("month", T.StringType()),
                         T.StructField("page_number", T.IntegerType())])
    attempted = spark.read.schema(keys).parquet(seen).distinct()
    state = spark.read.schema(PAGE_STATE_SCHEMA).parquet(page_state).select(*feed.PAGE_KEYS)
    return attempted.join(state.distinct(), feed.PAGE_KEYS, "left_anti")


__all__ = ["FEED_PAGE_SCHEMA", "apply_daily_batch", "file_stream", "record_daily_delta", "read_daily", "read_feed_lines", "read_landed",
           "read_missing_pages", "stream_daily_revenue", "stream_feed_pages", "stream_land_lines"]
