"""Fetching the feed's pages from a paged source, with retries.

A source is a function ``source(pages, attempt)``: given pages (``month``, ``page_number``) and
the number of the attempt, it returns their answers with ``page_id``, ``fetched_at``, ``http_status``
and ``body``, as ``feed`` reads them.  It leaves out pages for which it has no further answer.
``live_source`` asks a server from the executors, ``recorded_source`` replays attempts that were
stored earlier, ``latest_source`` answers from the newest of them.

Every answer is stored as it comes in.  A fetch that was stopped goes on from its store and asks
only for the pages that it still lacks.
"""

from __future__ import annotations

import datetime as dt
import random
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.operators.dedup import keep_newest
from caskline.operators.incremental import read_table_or_none
from caskline.operators.materialize import materialize
from caskline.session import new_work_dir
from caskline.sources.feed import PAGE_KEYS, is_complete_array, latest_attempt_order

Source = Callable[[DataFrame, int], DataFrame]


def is_fetched() -> Column:
    """Whether an answer holds a whole page."""
    return F.coalesce((F.col("http_status") == 200) & is_complete_array("body"), F.lit(False))


def recorded_source(attempts: DataFrame) -> Source:
    """Answers the n-th attempt at a page with the page's n-th stored attempt."""
    in_order = Window.partitionBy(*PAGE_KEYS).orderBy("fetched_at", "page_id")
    place = [*PAGE_KEYS, "fetched_at", "page_id"]
    numbered = materialize(attempts.select(*place, F.row_number().over(in_order).alias("_attempt")))     # without bodies

    def answer(pages: DataFrame, attempt: int) -> DataFrame:
        asked = numbered.where(F.col("_attempt") == attempt).join(pages, PAGE_KEYS, "left_semi")
        return attempts.join(asked.select(*place), place, "left_semi")
    return answer


def latest_source(attempts: DataFrame) -> Source:
    """Answers once per page: with its latest complete stored attempt or, if there is none, its latest one."""
    order = [is_fetched().desc(), *latest_attempt_order()]
    return lambda pages, attempt: keep_newest(attempts.where(F.lit(attempt == 1)).join(pages, PAGE_KEYS, "left_semi"),
                                              PAGE_KEYS, order)


def live_source(fetch: Callable[[str, int], tuple[int, str | None]], connections: int = 16,
                wait: tuple[float, float] = (2.0, 10.0)) -> Source:
    """Asks ``fetch(month, page_number)`` for each page's status and body, over at most ``connections`` tasks.

    Before every repeated request it waits a random time within ``wait`` seconds.  A connection that
    fails (``OSError``) is an attempt without a status.
    """
    schema = pa.schema([("month", pa.string()), ("page_number", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")),
                        ("http_status", pa.int32()), ("body", pa.string())])

    def ask(pages: DataFrame, attempt: int) -> DataFrame:
        def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for page in batch.to_pylist():
                    if attempt > 1:
                        time.sleep(random.uniform(*wait))
                    try:
                        status, body = fetch(page["month"], page["page_number"])
                    except OSError:
                        status, body = None, None
                    now = dt.datetime.now(dt.timezone.utc)
                    yield pa.RecordBatch.from_pylist([{**page, "fetched_at": now, "http_status": status, "body": body}],
                                                     schema)
        answers = (pages.select(*PAGE_KEYS).repartition(connections, *PAGE_KEYS)
                   .mapInArrow(answer, "month string, page_number int, fetched_at timestamp, http_status int, body string"))
        return answers.withColumn("page_id", F.xxhash64(*PAGE_KEYS, "fetched_at"))
    return ask


ANSWERS = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("page_number", T.IntegerType()),
    T.StructField("attempts", T.LongType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched", T.BooleanType()), T.StructField("body", T.StringType()),
    T.StructField("page_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())])


def fetch_pages(pages: DataFrame, source: Source, max_attempts: int = 3, store: str | None = None,
                pages_per_step: int = 10_000) -> DataFrame:
    """One row per page with its last answer; pages that fail are asked for again, the others are not.

    Answers are stored in the folder ``store`` after every ``pages_per_step`` pages.  Called again with
    the same folder, it asks only for pages that are neither stored nor out of attempts.  The rows have
    all that ``feed.ingest_feed_pages`` needs.
    """
    spark = pages.sparkSession
    store = store or new_work_dir(spark, "fetched-pages")
    wanted = materialize(pages.select(*PAGE_KEYS).distinct())
    steps = max(1, -(-wanted.count() // pages_per_step))
    for attempt in range(1, max_attempts + 1):
        for step in range(steps):
            missing = wanted.where(F.pmod(F.xxhash64(*PAGE_KEYS), F.lit(steps)) == step)
            answered = read_table_or_none(spark, store, ANSWERS)
            if answered is not None:
                settled = answered.where(F.col("fetched") | (F.col("attempts") >= attempt)).select(*PAGE_KEYS)
                missing = missing.join(settled, PAGE_KEYS, "left_anti")
            if not missing.isEmpty():
                answers = source(missing, attempt).withColumns({"attempts": F.lit(attempt).cast("bigint"), "fetched": is_fetched()})
                answers.select(*ANSWERS.names).write.mode("append").parquet(store)
    return read_fetched(spark, store)


def read_fetched(spark: SparkSession, store: str) -> DataFrame:
    """The last answer to every page in a fetch's store; ``body`` and ``records`` are NULL for a page not fetched."""
    answered = read_table_or_none(spark, store, ANSWERS)
    answered = spark.createDataFrame([], ANSWERS) if answered is None else answered
    last = keep_newest(answered, PAGE_KEYS, [F.col("attempts").desc(), F.col("fetched").desc()])
    body = F.when(F.col("fetched"), F.col("body"))
    return last.select(*PAGE_KEYS, "attempts", "http_status", "fetched",
                       F.json_array_length(body).cast("bigint").alias("records"), body.alias("body"), "page_id", "fetched_at")
