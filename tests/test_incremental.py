"""Landing, merges and incremental refreshes against whole rebuilds."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from builders import fact_rows, partitions_read, raw_lines
from caskline import jobs
from caskline.operators import staging
from caskline.operators.incremental import lookback_window, merge_partitions, read_watermark, stored_copies
from caskline.plans import build
from caskline.plans import fact as fact_plan
from caskline.operators.incremental import write_partitioned
from caskline.sources import landing, tables
from compare import assert_same_rows, spark_rows


def test_key_moving_month_leaves_no_stale_copy(spark, scratch_dir):
    target = f"{scratch_dir}/landed"
    first = raw_lines(spark, [{"invoice_line_no": "K", "date": "2025-01-10T00:00:00.000",
                               "load_id": "1700000000.000000"}])
    landing.land_batch(spark, first, target)
    moved = raw_lines(spark, [{"invoice_line_no": "K", "date": "2025-02-10T00:00:00.000",
                               "load_id": "1700000900.000000"}])
    landing.land_batch(spark, moved, target)
    rows = landing.read_landed(spark, target).collect()
    assert [(r["invoice_line_no"], r["month"]) for r in rows] == [("K", 2)]
    assert landing.read_landed(spark, target).where("month = 1").count() == 0


def test_landing_is_idempotent_and_ignores_older_versions(spark, scratch_dir):
    target = f"{scratch_dir}/landed"
    batch = raw_lines(spark, [
        {"invoice_line_no": "A", "load_id": "1700000500.000000", "sale_dollars": "2"},
        {"invoice_line_no": "B", "date": "2023-12-30T00:00:00.000"},
        {"invoice_line_no": "B", "date": "2023-12-30T00:00:00.000"},
    ])
    landing.land_batch(spark, batch, target)
    before = sorted(tuple(r) for r in landing.read_landed(spark, target).collect())
    landing.land_batch(spark, batch, target)
    late_old = raw_lines(spark, [{"invoice_line_no": "A", "load_id": "1700000000.000000",
                                  "sale_dollars": "1"}])
    landing.land_batch(spark, late_old, target)
    after = sorted(tuple(r) for r in landing.read_landed(spark, target).collect())
    assert before == after
    assert {r["invoice_line_no"]: r["sale_dollars"] for r in
            landing.read_landed(spark, target).collect()}["A"] == "2"


def test_merge_empties_a_partition(spark, scratch_dir):
    target = f"{scratch_dir}/fact"
    jan = fact_rows(spark, [{"invoice_id": "only", "transaction_date": dt.date(2025, 1, 5),
                             "revenue": 1.0}])
    merge_partitions(spark, target, jan, "invoice_id", ["sales_month"])
    feb = fact_rows(spark, [{"invoice_id": "only", "transaction_date": dt.date(2025, 2, 5),
                             "revenue": 2.0}])
    merge_partitions(spark, target, feb, "invoice_id", ["sales_month"])
    rows = spark.read.parquet(target).collect()
    assert [(r["invoice_id"], r["sales_month"]) for r in rows] == [("only", dt.date(2025, 2, 1))]


def test_lookback_keeps_only_recent_rows(spark):
    fact = fact_rows(spark, [{"transaction_date": dt.date(2025, 3, 9), "revenue": 1.0},
                             {"transaction_date": dt.date(2025, 3, 10), "revenue": 1.0}])
    kept = lookback_window(fact, dt.date(2025, 3, 20), 10).collect()
    assert [r["transaction_date"] for r in kept] == [dt.date(2025, 3, 10)]


def test_incremental_staging_equals_full_rebuild(spark, data_root):
    source = str(data_root / "odd")
    actual = spark_rows(jobs.incremental_stage_sales(spark, source))
    expected = spark_rows(jobs.stage_sales(spark, source))
    assert_same_rows(actual, expected)


def test_incremental_staging_rerun_changes_nothing(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "sf0.001"))
    target = f"{scratch_dir}/staged"
    build.refresh_staged(spark, raw, target)
    files = sorted(os.listdir(target))
    assert build.refresh_staged(spark, raw, target) == []
    assert sorted(os.listdir(target)) == files


def test_incremental_fact_matches_brute_force(spark, data_root):
    source = str(data_root / "odd")
    raw = tables.invoice_lines(spark, source)
    aliases = (tables.vendor_aliases(spark, source), tables.category_aliases(spark, source))
    first = fact_plan.build_fact(raw.where(raw.load_id < jobs.FIRST_RUN_BEFORE_LOAD), *aliases)
    last_day = first.agg(F.max("transaction_date")).first()[0]
    full = fact_plan.build_fact(raw, *aliases)
    updates = full.where(F.col("transaction_date") >= F.date_sub(F.lit(last_day), 10))
    expected = first.join(updates.select("invoice_id"), "invoice_id", "left_anti") \
        .unionByName(updates)
    assert_same_rows(spark_rows(jobs.incremental_fact_refresh(spark, source)),
                     spark_rows(expected.select(*fact_plan.FACT_COLUMNS)))


def test_landing_by_month_restarts_after_a_stop(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "sf0.001"))
    target, progress = f"{scratch_dir}/landed", f"{scratch_dir}/progress"
    months = sorted(tuple(r) for r in landing.with_month_folders(raw.select("date"))
                    .select(*landing.PARTITIONS).distinct().collect())
    landing.land_months(spark, raw, target, progress, months=months[:3])
    # A crash while writing the fourth month leaves all its raw rows, copies included.
    dirty = landing.with_month_folders(raw.select(*tables.RAW_COLUMNS)) \
        .where((F.col("year") == months[3][0]) & (F.col("month") == months[3][1]))
    write_partitioned(dirty, target, landing.PARTITIONS)
    assert landing.land_months(spark, raw, target, progress)[0] == months[3]
    assert landing.land_months(spark, raw, target, progress) == []
    expected = landing.landed_rows(raw)
    assert_same_rows(spark_rows(landing.read_landed(spark, target)), spark_rows(expected))


def test_staging_does_not_depend_on_batching(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    target = f"{scratch_dir}/staged"
    loads = sorted(r[0] for r in raw.select("load_id").distinct().collect())
    for cut in (loads[5], loads[17], loads[-1]):
        build.refresh_staged(spark, raw.where(F.col("load_id") <= cut), target)
    assert_same_rows(spark_rows(build.read_staged(spark, target)),
                     spark_rows(staging.stage_sales(raw)))


def test_staging_rerun_after_a_stop_before_the_watermark(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    target = f"{scratch_dir}/staged"
    cut = jobs.FIRST_RUN_BEFORE_LOAD
    build.refresh_staged(spark, raw.where(F.col("load_id") < cut), target)
    # A second run that wrote its merge but stopped before recording its watermark.
    later = build.with_staged_partition(staging.stage_sales(raw.where(F.col("load_id") >= cut)))
    merge_partitions(spark, target, later, "invoice_id", [build.STAGED_PARTITION],
                     newest=[F.col("load_id").desc(), F.col("row_id").desc()])
    build.refresh_staged(spark, raw, target)
    assert_same_rows(spark_rows(build.read_staged(spark, target)),
                     spark_rows(staging.stage_sales(raw)))


def test_watermark_is_the_newest_load_after_each_refresh(spark, data_root, scratch_dir):
    raw = tables.invoice_lines(spark, str(data_root / "odd"))
    target = f"{scratch_dir}/staged"
    for batch in (raw.where(F.col("load_id") < jobs.FIRST_RUN_BEFORE_LOAD), raw):
        build.refresh_staged(spark, batch, target)
        newest = build.read_staged(spark, target).agg(F.max("load_id")).first()[0]
        assert read_watermark(spark, target, "last_load_id") == newest


def test_calendar_needs_no_stored_copy_of_the_fact(spark, data_root, monkeypatch):
    def refuse(_):
        raise AssertionError("stored a copy")
    monkeypatch.setattr(jobs, "materialize", refuse)
    assert jobs.dim_date(spark, str(data_root / "sf0.001")).count() >= 365


def lines_at(spark, places, load):
    """Fact rows, made up, with the given (id, month) and a revenue that tells the load."""
    return fact_rows(spark, [{"invoice_id": n, "transaction_date": dt.date(2025, m, 3), "revenue": float(load)} for n, m in places])


def test_a_batch_of_old_lines_reads_only_the_months_that_hold_them(spark, scratch_dir):
    target, merge = f"{scratch_dir}/fact", (["sales_month"],)
    places = [(f"INV-{500_000 * k:011d}", k % 12 + 1) for k in range(120)]
    merge_partitions(spark, target, lines_at(spark, places, 1), "invoice_id", *merge)
    files = set(spark.read.parquet(target).inputFiles())
    old = [places[0], places[24], places[100]]                     # January and May
    corrected = lines_at(spark, old, 2)
    touched = merge_partitions(spark, target, corrected, "invoice_id", *merge)
    assert {r["sales_month"].month for r in touched} == {m for _, m in old} == {1, 5}
    assert len(files - set(spark.read.parquet(target).inputFiles())) == 2
    copies = stored_copies(spark, target, corrected.schema, corrected.select("invoice_id"), "invoice_id", *merge)
    assert partitions_read(copies) == 2 and {r["revenue"] for r in copies.collect()} == {2.0}
    assert spark.read.parquet(target).count() == len(places)


def test_merge_finds_lines_that_moved_twice_and_removes_others(spark, scratch_dir):
    target, args = f"{scratch_dir}/fact", ("invoice_id", ["sales_month"])
    for load, places in enumerate([[("a", 1), ("b", 1), ("c", 2)], [("a", 2)], [("a", 3), ("d", 3)]]):
        merge_partitions(spark, target, lines_at(spark, places, load), *args)
    merge_partitions(spark, target, lines_at(spark, [("e", 5)], 3), *args,
                     removed=spark.createDataFrame([("c",), ("d",), ("never landed",)], "invoice_id string"))
    rows = spark.read.parquet(target).collect()
    assert sorted((r["invoice_id"], r["sales_month"].month) for r in rows) == [("a", 3), ("b", 1), ("e", 5)]


def test_months_landed_again_stay_known_to_later_batches(spark, scratch_dir):
    target = f"{scratch_dir}/landed"
    line = {"invoice_line_no": "late", "date": "2025-01-10"}
    landing.land_batch(spark, raw_lines(spark, [{"invoice_line_no": "x"}]), target)
    landing.land_batch(spark, raw_lines(spark, [{"invoice_line_no": "x"}]), target)       # notes all keys
    landing.land_months(spark, raw_lines(spark, [line, {"invoice_line_no": "x"}]), target, f"{scratch_dir}/progress")
    landing.land_batch(spark, raw_lines(spark, [{**line, "date": "2025-06-10", "load_id": "1800000000.000000"}]), target)
    found = landing.read_landed(spark, target).where("invoice_line_no = 'late'").collect()
    assert [r["month"] for r in found] == [6]
