"""Builds whose output is a report: the tables they store must equal the individual jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from caskline import jobs
from caskline.plans import build
from caskline.plans import fact as fact_plan
from caskline.sources import feed, tables
from builders import partitions_read, raw_lines
from compare import assert_same_rows, spark_rows


def test_full_refresh_build_stores_the_same_tables(spark, data_root, scratch_dir):
    source = str(data_root / "odd")
    out = f"{scratch_dir}/build"
    report = build.full_refresh_build(
        spark, tables.invoice_lines(spark, source), tables.vendor_aliases(spark, source),
        tables.category_aliases(spark, source), tables.store_versions(spark, source), out,
        jobs.SNAPSHOT_RUN_AT)
    paths = {r["table"]: r["path"] for r in report.collect()}
    assert set(paths) >= {"staged_sales", "fact_sales", "vendor_mart", "county_mart",
                          "category_mart", "store_mart", "dim_store", "quality_summary"}
    for table, job in [("fact_sales", jobs.build_fact_sales), ("vendor_mart", jobs.vendor_mart),
                       ("county_mart", jobs.county_mart), ("category_mart", jobs.category_mart),
                       ("store_mart", jobs.store_mart), ("dim_store", jobs.dim_store)]:
        expected = job(spark, source)
        stored = spark.read.parquet(paths[table]).select(*expected.columns)
        assert_same_rows(spark_rows(stored), spark_rows(expected))
    stored_tables = build.load_build(spark, out)
    assert stored_tables["fact_sales"].count() == jobs.build_fact_sales(spark, source).count()
    summary = {r["check_name"]: r["violations"] for r in spark.read.parquet(paths["quality_summary"]).collect()}
    suite = {r["check_name"]: r["violations"] for r in jobs.run_quality_suite(spark, source).collect()}
    assert {k: summary[k] for k in suite} == suite
    assert summary["staged_unique_invoice_id"] == 0


def test_monthly_close_lands_and_carries_the_new_month(spark, data_root):
    source = str(data_root / "sf0.001")
    report = {r["step"]: r for r in jobs.monthly_close(spark, source).collect()}
    assert list(report) == ["parse_pages", "land_batch", "count_ledger", "refresh_staged",
                            "refresh_fact", "snapshot_stores", "rebuild_marts", "run_checks"]
    pages = tables.feed_pages(spark, source)
    month = pages.agg(F.max("month")).first()[0]
    new_lines = feed.ingest_feed_pages(pages.where(F.col("month") == month))
    assert report["parse_pages"]["rows"] == new_lines.count()
    # After the close the fact holds every line of the history and of the new pages.
    raw = tables.invoice_lines(spark, source)
    all_ids = raw.select("invoice_line_no").unionByName(new_lines.select("invoice_line_no")).distinct()
    assert report["refresh_staged"]["rows"] == all_ids.count()
    assert report["refresh_fact"]["rows"] <= report["refresh_staged"]["rows"]


def test_lookback_refresh_equals_rebuild_when_changes_are_recent(spark, data_root, scratch_dir):
    source = str(data_root / "sf0.001")
    raw = tables.invoice_lines(spark, source)
    aliases = (tables.vendor_aliases(spark, source), tables.category_aliases(spark, source))
    last_load = raw.agg(F.max("load_id")).first()[0]
    staged, target = f"{scratch_dir}/staged", f"{scratch_dir}/fact"
    for loads, days in ((raw.where(F.col("load_id") < last_load), 10), (raw, 100000)):
        build.refresh_staged(spark, loads, staged)
        build.refresh_fact(spark, staged, target, lambda lines: fact_plan.fact_from_staged(lines, *aliases), days)
    full = fact_plan.build_fact(raw, *aliases)
    assert_same_rows(spark_rows(build.read_fact(spark, target, full.schema)), spark_rows(full))


def test_refresh_reads_only_the_staged_months_of_its_window(spark, scratch_dir):
    lines = raw_lines(spark, [{"date": f"2025-{month:02d}-15"} for month in range(1, 7)])
    staged, target = f"{scratch_dir}/staged", f"{scratch_dir}/fact"
    none = spark.createDataFrame([], tables.VENDOR_ALIAS_SCHEMA), spark.createDataFrame([], tables.CATEGORY_ALIAS_SCHEMA)
    read = []

    def to_fact(window):
        read.append(partitions_read(window))
        return fact_plan.fact_from_staged(window, *none)
    build.refresh_staged(spark, lines, staged)
    build.refresh_fact(spark, staged, target, to_fact)
    build.refresh_fact(spark, staged, target, to_fact)
    assert read == [6, 1]                      # 15 June less ten days is still June


def test_serving_views_expose_fixed_columns(spark, data_root):
    source = str(data_root / "sf0.001")
    report = {r["view_name"]: r for r in jobs.serving_views(spark, source).collect()}
    assert set(report) == {"sales_fct", "store_view", "category_view", "vendor_view", "county_view"}
    assert spark.table("vendor_view").columns == ["vendor_name_standardized", "total_revenue",
                                                  "revenue_share"]
    assert spark.table("sales_fct").count() == report["sales_fct"]["rows"]
    assert report["sales_fct"]["rows"] == jobs.build_fact_sales(spark, source).count()
