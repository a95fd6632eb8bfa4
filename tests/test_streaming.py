"""Streaming jobs: any arrival order and a restart give the batch result."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from builders import raw_lines
from caskline.operators import staging
from caskline.sources import feed, landing, tables
from caskline.streaming import jobs as streaming
from compare import assert_same_rows, spark_rows


def _split_into_files(df, folder, pieces, seed):
    """Write ``df`` as ``pieces`` Parquet files in a shuffled row order."""
    shuffled = df.withColumn("_piece", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(pieces)))
    for i in range(pieces):
        shuffled.where(F.col("_piece") == i).drop("_piece").coalesce(1) \
            .write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def test_stream_landing_restart_equals_batch(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    staging_dir = f"{scratch_dir}/incoming"
    _split_into_files(raw, f"{scratch_dir}/all", 6, 7)
    work = f"{scratch_dir}/work"
    # First run sees three files, then stops; the restart sees all six.
    for i in range(3):
        spark.read.parquet(f"{scratch_dir}/all/part-{i:03d}").write.mode("overwrite") \
            .parquet(f"{staging_dir}/part-{i:03d}")
    lines = streaming.file_stream(spark, f"{staging_dir}/*", tables.RAW_SCHEMA,
                                  max_files_per_trigger=1)
    streaming.stream_land_lines(spark, lines, f"{work}/landed", f"{work}/ck").awaitTermination()
    for i in range(3, 6):
        spark.read.parquet(f"{scratch_dir}/all/part-{i:03d}").write.mode("overwrite") \
            .parquet(f"{staging_dir}/part-{i:03d}")
    lines = streaming.file_stream(spark, f"{staging_dir}/*", tables.RAW_SCHEMA,
                                  max_files_per_trigger=2)
    streaming.stream_land_lines(spark, lines, f"{work}/landed", f"{work}/ck").awaitTermination()
    assert_same_rows(spark_rows(landing.read_landed(spark, f"{work}/landed")),
                     spark_rows(landing.landed_rows(raw)))


def test_stream_daily_revenue_equals_batch(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    _split_into_files(raw, f"{scratch_dir}/in", 4, 11)
    work = f"{scratch_dir}/work"
    lines = streaming.file_stream(spark, f"{scratch_dir}/in/*", tables.RAW_SCHEMA,
                                  max_files_per_trigger=1)
    streaming.stream_daily_revenue(spark, lines, f"{work}/latest", f"{work}/daily",
                                   f"{work}/ck").awaitTermination()
    staged = staging.stage_sales(raw).where(F.col("transaction_date").isNotNull())
    expected = staged.groupBy("transaction_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue"),
        F.count(F.lit(1)).alias("lines"))
    assert_same_rows(spark_rows(streaming.read_daily(spark, f"{work}/daily")),
                     spark_rows(expected))


def test_stream_feed_pages_any_order_equals_batch(spark, data_root, scratch_dir):
    pages = tables.feed_pages(spark, str(data_root / "odd"))
    # Latest attempts first, so retries arrive before the failures they replace.
    ordered = pages.orderBy(F.col("fetched_at").desc()).collect()
    work = f"{scratch_dir}/work"
    for i, row in enumerate(ordered):
        spark.createDataFrame([row], tables.FEED_PAGE_SCHEMA).coalesce(1).write \
            .mode("overwrite").parquet(f"{scratch_dir}/in/p{i:03d}")
    stream = streaming.file_stream(spark, f"{scratch_dir}/in/*", tables.FEED_PAGE_SCHEMA,
                                   max_files_per_trigger=2)
    streaming.stream_feed_pages(spark, stream, f"{work}/pages", f"{work}/seen",
                                f"{work}/ck").awaitTermination()
    assert_same_rows(spark_rows(streaming.read_feed_lines(spark, f"{work}/pages")),
                     spark_rows(feed.ingest_feed_pages(pages)))
    assert_same_rows(spark_rows(streaming.read_missing_pages(spark, f"{work}/pages", f"{work}/seen")),
                     spark_rows(feed.missing_pages(pages)))


def test_daily_batch_replay_does_not_double_count(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    first = raw.where(F.col("load_id") <= loads[10])
    second = raw.where(F.col("load_id") > loads[10])
    latest, daily = f"{scratch_dir}/latest", f"{scratch_dir}/daily"
    streaming.apply_daily_batch(spark, first, 0, latest, daily)
    # A failure after the daily version of batch 1 was logged, before its lines were merged.
    assert streaming.record_daily_delta(spark, second, 1, latest, daily)
    streaming.apply_daily_batch(spark, second, 1, latest, daily)
    streaming.apply_daily_batch(spark, second, 1, latest, daily)
    # Re-sending old lines as a new batch changes nothing: they are not newer than what is landed.
    streaming.apply_daily_batch(spark, first, 2, latest, daily)
    staged = staging.stage_sales(raw).where(F.col("transaction_date").isNotNull())
    expected = staged.groupBy("transaction_date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue"),
        F.count(F.lit(1)).alias("lines"))
    assert_same_rows(spark_rows(streaming.read_daily(spark, daily)), spark_rows(expected))


def test_batches_leave_no_copies_behind(spark, scratch_dir, monkeypatch):
    stored = Path(scratch_dir) / "ck"
    monkeypatch.setattr("caskline.operators.materialize.checkpoint_dir", lambda _: str(stored))
    for epoch in range(2):
        streaming.apply_daily_batch(spark, raw_lines(spark, [{"load_id": f"{epoch}"}]), epoch, f"{scratch_dir}/lines", f"{scratch_dir}/daily")
    assert streaming.read_daily(spark, f"{scratch_dir}/daily").first()["lines"] == 1
    assert list(stored.glob("caskline-work/*")) == []
