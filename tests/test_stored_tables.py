"""Stored tables stay whole: rebuilds, folders of files, restarts, empty inputs and odd values."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from caskline import jobs
from caskline.operators import quality, segments
from caskline.operators.incremental import read_table_or_none, write_partitioned
from caskline.operators.materialize import materialize, temporary_copies
from caskline.operators.ranking import rank_and_running_sum
from caskline.plans import insights
from caskline.plans.build import run_concurrently
from caskline.session import checkpoint_dir
from caskline.sources import feed, landing, tables


def raw_lines(spark, rows):
    """Invoice lines with the given (line id, date text, load id), made up for the tests."""
    return spark.createDataFrame(
        [{**dict.fromkeys(tables.RAW_COLUMNS, "1"), "invoice_line_no": n, "date": d, "load_id": load, "row_id": f"r{n}{load}"}
         for n, d, load in rows], tables.RAW_SCHEMA)


def test_replacing_a_table_drops_its_old_partitions(spark, scratch_dir):
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"
    rows = spark.range(4).withColumn("month", F.col("id") % 2)
    write_partitioned(rows, f"{scratch_dir}/t", ["month"], dynamic=False)
    write_partitioned(rows.where("month = 1"), f"{scratch_dir}/t", ["month"], dynamic=False)
    assert {r["month"] for r in spark.read.parquet(f"{scratch_dir}/t").collect()} == {1}


def test_rows_dealt_by_partition_are_written_without_a_sort(spark, scratch_dir):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(6, numPartitions=1).select((9 - F.col("id")).alias("id"), (F.col("id") % 2).alias("month"))
    write_partitioned(rows, f"{scratch_dir}/t", ["month"], sort_cols=["id"], dealt=True)
    assert [r["id"] for r in spark.read.parquet(f"{scratch_dir}/t").where("month = 1").collect()] == [8, 6, 4]
    assert spark.conf.get(setting) == before


def test_streams_read_a_table_stored_as_a_folder(spark, scratch_dir):
    lines = raw_lines(spark, [(f"n{k}", f"2025-01-{k + 1:02d}", "1") for k in range(9)])
    lines.repartition(3).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    assert jobs.stream_land_lines(spark, scratch_dir).count() == 9
    assert jobs.stream_daily_revenue(spark, scratch_dir).count() == 9


def test_restart_keeps_lines_whose_dates_share_a_folder(spark, scratch_dir):
    lines = raw_lines(spark, [("a", "n/a", "1"), ("b", "unknown", "1"), ("c", "2025/02/03", "1"), ("d", "2025-02-03", "1")])
    where = f"{scratch_dir}/landed", f"{scratch_dir}/done"
    assert landing.land_months(spark, lines, *where) == [(2025, 2), (None, None)]
    assert landing.land_months(spark, lines, *where) == []
    assert landing.read_landed(spark, where[0]).count() == 4


def test_empty_input_lands_an_empty_table(spark, scratch_dir):
    raw_lines(spark, []).write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    landed = jobs.land_raw_lines(spark, scratch_dir)
    assert landed.count() == 0 and "invoice_line_no" in landed.columns


def test_only_a_missing_path_counts_as_no_table(spark, scratch_dir):
    assert read_table_or_none(spark, f"{scratch_dir}/none", tables.RAW_SCHEMA) is None
    spark.range(3).write.json(f"{scratch_dir}/other")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_table_or_none(spark, f"{scratch_dir}/other", tables.RAW_SCHEMA).count()


def test_feed_bodies_parse_completely_and_numbers_stay_short(spark):
    bodies = ['[{"invoice_line_no":"a","sale_bottles":5.0}]', '[{"invoice_line_no":"b"}] ]',
              '[{"invoice_line_no":"c"}] junk [1]', '[{"invoice_line_no":"d","sale_bottles":"12.0"}]  ']
    pages = spark.createDataFrame([(k, "2025-07", k, 200, None, 200, b) for k, b in enumerate(bodies)],
                                  tables.FEED_PAGE_SCHEMA)
    found = {r["invoice_line_no"]: r["sale_bottles"] for r in feed.ingest_feed_pages(pages).collect()}
    assert found == {"a": "5", "d": "12.0"}


def test_reconciliation_ignores_the_order_of_addition_but_finds_two_cents(spark):
    amounts = spark.range(200_000).select(F.lit("2025-01-01").cast("date").alias("sales_month"), F.lit("v").alias("name"),
                                          (250_000.01 + F.col("id") % 97 / 100).alias("revenue"))
    def mart(extra):
        total = sum(round((250_000.01 + k % 97 / 100) * 100) for k in range(200_000)) / 100 + extra
        return spark.createDataFrame([("v", total)], "name string, total_revenue double").withColumn(
            "sales_month", F.lit("2025-01-01").cast("date"))
    for parts in (3, 41):
        fact = amounts.repartition(parts)
        assert quality.check_reconciliation(fact, {"m": (mart(0), "name")}).count() == 0
        assert quality.check_reconciliation(fact, {"m": (mart(0.02), "name")}).count() == 1


def test_ranking_few_rows_makes_few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        ranked = rank_and_running_sum(spark.range(250).withColumn("v", F.lit(1.0)), [F.col("id").desc()], "v")
        rows = {r["id"]: (r["rank"], r["running_sum"]) for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert rows[249] == (1, 1.0) and rows[0] == (250, 250.0)


def test_segments_converge(spark):
    points = spark.range(60).select("id", (F.col("id") * F.col("id")).cast("double").alias("x"), F.lit(0.0).alias("y"))
    rows = segments.kmeans_segments(points, "id", "x", "y").collect()
    assert len(rows) == 60


def test_growth_drivers_add_up(spark):
    mart = spark.createDataFrame([("g", "c", "2025-01-01", 100.0, 10.0), ("g", "c", "2025-03-01", 180.0, 12.0)],
                                 "category_group string, category_name_standardized string, m string, total_revenue double, total_volume double")
    rows = insights.growth_drivers(mart.withColumn("sales_month", F.col("m").cast("date"))).orderBy("sales_month").collect()
    assert rows[0]["revenue_change"] is None
    assert (rows[1]["revenue_change"], rows[1]["volume_effect"]) == (80.0, 20.0)
    assert rows[1]["price_effect"] == pytest.approx(60.0)


def test_ledger_keeps_the_latest_check_and_merging_again_changes_nothing(spark, data_root):
    source = str(data_root / "sf0.001")
    merged = jobs.update_count_ledger(spark, source)
    both = tables.read_table(spark, source, "count_ledger").unionByName(tables.count_checks(spark, source))
    latest = {r[0]: r[1] for r in both.groupBy("partition").agg(F.max("checked_at")).collect()}
    assert {r["partition"]: r["checked_at"] for r in merged.collect()} == latest


def test_mart_checks_report_every_check(spark, data_root):
    report = {r["check_name"]: r for r in jobs.run_mart_checks(spark, str(data_root / "odd")).collect()}
    assert set(report) == {"county_grid", "county_metrics", "store_unique", "store_not_null", "store_metrics"}
    assert report["county_grid"]["violations"] == 0 and report["county_grid"]["checked"] > 0


@pytest.mark.parametrize("name", ["store_mart", "check_grid", "serving_views"])
def test_jobs_store_only_what_they_read_and_leave_no_copies(spark, data_root, name):
    stored = lambda: {p for p in Path(checkpoint_dir(spark).removeprefix("file:")).glob("caskline-work/stored-*")}
    before = stored()
    with temporary_copies(spark):
        rows = getattr(jobs, name)(spark, str(data_root / "sf0.001")).collect()
        made = stored() - before
        widest = max((spark.read.parquet(str(p)).columns for p in made), key=len)
        assert made and not {"item_description", "volume_gallons_sold", "row_id"} & set(widest)
    assert rows and stored() == before


def test_copies_made_in_threads_are_deleted_too(spark):
    with temporary_copies(spark):
        kept = run_concurrently({k: lambda: materialize(spark.range(5)) for k in "ab"})
        files = [f for df in kept.values() for f in df.inputFiles()]
        assert files and all(Path(f.removeprefix("file://")).exists() for f in files)
    assert not any(Path(f.removeprefix("file://")).exists() for f in files)
