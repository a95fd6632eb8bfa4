"""Repairs of a stored fact, corrected revenue, anomalies, and checks that must find planted faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import fact_rows, raw_lines
from caskline import jobs
from caskline.operators import quality, staging
from caskline.plans import build, fact, insights, marts, refetch, repairs, revisions
from caskline.sources import landing, tables
from compare import assert_same_rows, spark_rows


def no_aliases(spark):
    return spark.createDataFrame([], tables.VENDOR_ALIAS_SCHEMA), spark.createDataFrame([], tables.CATEGORY_ALIAS_SCHEMA)


def test_repair_mends_missing_and_outdated_lines_only_once(spark, scratch_dir):
    lines = raw_lines(spark, [{"date": "2025-01-05"}, {"date": "2025-02-05"}, {"date": "n/a"}, {"date": "2025-03-05"}])
    right = fact.build_fact(lines, *no_aliases(spark))
    wrong = (right.where("invoice_id != 'INV-00000000001'")
             .withColumn("revenue", F.when(F.col("transaction_date").isNull(), 1.0).otherwise(F.col("revenue"))))
    target = f"{scratch_dir}/fact"
    build.save_table(wrong, target, ["sales_month"])
    march = {f for f in spark.read.parquet(target).inputFiles() if "2025-03-01" in f}
    found = repairs.repair_fact(spark, target, right).orderBy("invoice_id").collect()
    assert [tuple(r) for r in found] == [
        ("INV-00000000001", "MISSING", dt.date(2025, 2, 1), None, 15.0), ("INV-00000000002", "OUTDATED", None, 1.0, 15.0)]
    assert_same_rows(spark_rows(build.read_fact(spark, target, right.schema)), spark_rows(right))
    assert march and march <= set(spark.read.parquet(target).inputFiles())
    assert repairs.repair_fact(spark, target, right).count() == 0


def test_repair_job_finds_what_the_lookback_left(spark, data_root):
    source = str(data_root / "odd")
    stored = {r["invoice_id"]: tuple(r) for r in jobs.incremental_fact_refresh(spark, source).collect()}
    right = {r["invoice_id"]: tuple(r) for r in jobs.build_fact_sales(spark, source).collect()}
    expected = {k: "OUTDATED" if k in stored else "MISSING" for k, row in right.items() if stored.get(k) != row}
    assert {r["invoice_id"]: r["problem"] for r in jobs.repair_fact(spark, source).collect()} == expected


def test_new_aliases_rename_stored_lines_only_once(spark, scratch_dir):
    lines = raw_lines(spark, [{"vendor_name": "Oak  Inc"}, {"vendor_name": "ELM"}, {"vendor_name": None}])
    old, categories = no_aliases(spark)
    new = spark.createDataFrame([("OAK INC", "OAK", None), ("ELM", "ELM", None)], tables.VENDOR_ALIAS_SCHEMA)
    before, after = fact.build_fact(lines, old, categories), fact.build_fact(lines, new, categories)
    target, staged = f"{scratch_dir}/fact", jobs.staging.stage_sales(lines)
    build.save_table(before, target, ["sales_month"])
    edit = (spark, target, staged, before.schema, old, new)
    assert [tuple(r) for r in repairs.restandardize_vendors(*edit).collect()] == [
        (dt.date(2025, 1, 1), "OAK  INC", "OAK", 1, 15.0)]
    assert_same_rows(spark_rows(build.read_fact(spark, target, before.schema)), spark_rows(after))
    assert repairs.restandardize_vendors(*edit).count() == 0


def test_a_line_moved_to_another_month_leaves_its_first_one(spark):
    line = {"invoice_line_no": "A"}
    lines = raw_lines(spark, [{**line, "load_id": "1", "date": "2025-01-05", "sale_dollars": "10"},
                              {**line, "load_id": "2", "date": "2025-01-05", "sale_dollars": "99"},
                              {**line, "load_id": "3", "date": "2025-02-05", "sale_dollars": "12"},
                              {"invoice_line_no": "B", "date": "2025-02-01", "sale_dollars": "n/a"}])
    assert [tuple(r) for r in revisions.restated_revenue(lines).orderBy("sales_month").collect()] == [
        (dt.date(2025, 1, 1), 10.0, 0.0, -10.0, 0), (dt.date(2025, 2, 1), 0.0, 12.0, 12.0, 1)]


def test_anomalies_stand_out_from_trend_and_shared_season(spark):
    # Five steady categories double every sixth month together; one of them jumps once on its own.
    rows = []
    for k in range(5):
        for at in range(18):
            revenue = 1000.0 * (k + 1) * (2 if at % 6 == 5 else 1) * (4 if (k, at) == (2, 8) else 1)
            rows.append({"category_name_standardized": f"C{k}", "revenue": revenue,
                         "transaction_date": dt.date(2024 + at // 12, at % 12 + 1, 10)})
    found = insights.anomaly_report(marts.category_mart(fact_rows(spark, rows))).collect()
    assert [(r["category_name_standardized"], r["sales_month"]) for r in found] == [("C2", dt.date(2024, 9, 1))]


def test_store_checks_find_planted_faults(spark):
    # One store of the dimension is missing from the mart; another has a wrong stage and a future purchase.
    dim = spark.createDataFrame([("1", True), ("2", True), ("3", False)], "store_id string, is_current boolean")
    mart = spark.createDataFrame([("1", -2, "Churned", dt.date(2025, 1, 1))],
                                 "store_id string, inactivity_days int, churn_status string, last_purchase_date date")
    assert [r["store_id"] for r in quality.check_coverage(dim, mart).collect()] == ["2"]
    assert [r["store_id"] for r in quality.check_churn(mart).collect()] == ["1"]
    assert [r["store_id"] for r in quality.check_inactivity(mart).collect()] == ["1"]


def test_refetched_months_replace_their_lines_everywhere(spark, scratch_dir):
    landed, staged, facts = paths = [f"{scratch_dir}/{name}" for name in ("landed", "staged", "fact")]
    line = lambda n, day, dollars="15.0": {"invoice_line_no": n, "date": day, "sale_dollars": dollars}
    landing.land_batch(spark, raw_lines(spark, [line("same", "2025-01-05"), line("gone", "2025-01-06"), line("fixed", "2025-01-07"),
                                                line("moves", "2025-01-08"), line("february", "2025-02-01")]), landed)
    to_fact = lambda lines: fact.fact_from_staged(lines, *no_aliases(spark))
    build.refresh_staged(spark, landing.read_landed(spark, landed), staged)
    build.refresh_fact(spark, staged, facts, to_fact)
    # January arrives whole; a page of February is missing, so its absent line may still be valid.
    records = raw_lines(spark, [line("same", "2025-01-05"), line("fixed", "2025-01-07", "20.0"), line("moves", "2025-02-08"),
                                line("new", "2025-02-02")]).select(*tables.FEED_FIELDS)

    def run(load_id):
        changes = refetch.apply_refetch(spark, records, ["2025-01"], load_id, *paths, to_fact)
        return {r["invoice_line_no"]: tuple(r)[1:] for r in changes.collect()}
    assert run("1800000000.000000") == {
        "gone": ("WITHDRAWN", "2025-01-06", "15.0", None, None), "fixed": ("CHANGED", "2025-01-07", "15.0", "2025-01-07", "20.0"),
        "moves": ("CHANGED", "2025-01-08", "15.0", "2025-02-08", "15.0"), "new": ("ADDED", None, None, "2025-02-02", "15.0")}
    lines = landing.read_landed(spark, landed)
    assert {r["invoice_line_no"]: r["month"] for r in lines.collect()} == {"same": 1, "fixed": 1, "moves": 2, "february": 2, "new": 2}
    assert_same_rows(spark_rows(build.read_staged(spark, staged)), spark_rows(staging.stage_sales(lines)))
    right = to_fact(staging.stage_sales(lines))
    assert_same_rows(spark_rows(build.read_fact(spark, facts, right.schema)), spark_rows(right))
    files = [sorted(spark.read.parquet(path).inputFiles()) for path in paths]
    assert run("1900000000.000000") == {}
    assert [sorted(spark.read.parquet(path).inputFiles()) for path in paths] == files


def test_mart_checks_find_planted_faults(spark, scratch_dir):
    lines = fact_rows(spark, [{"transaction_date": dt.date(2025, m, 1), "revenue": 1.0, "county": c}
                              for m, c in ((1, "NORTH"), (2, "SOUTH"))])
    # South lacks January in the grid, north February; one cell has no revenue.
    county = spark.createDataFrame([("NORTH", dt.date(2025, 1, 1), 1.0, 1.0), ("SOUTH", dt.date(2025, 2, 1), None, 1.0)],
                                   "county string, sales_month date, total_revenue double, total_volume double")
    store = spark.createDataFrame([("1", 1.0, 1), ("1", 2.0, 1), (None, 1.0, 1), ("2", None, None)],
                                  "store_id string, total_revenue double, total_transactions bigint")
    report = build.run_mart_checks(lines, county, store, scratch_dir).collect()
    assert {r["check_name"]: (r["checked"], r["violations"], r["status"]) for r in report} == {
        "county_grid": (4, 2, "FAIL"), "county_metrics": (2, 1, "FAIL"), "store_unique": (4, 2, "FAIL"),
        "store_not_null": (4, 1, "FAIL"), "store_metrics": (4, 1, "FAIL")}
    missing = spark.read.parquet(f"{scratch_dir}/county_grid").collect()
    assert {(r["county"], r["sales_month"].month) for r in missing} == {("NORTH", 2), ("SOUTH", 1)}
