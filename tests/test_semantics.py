"""Hand-computed cases for the pipeline's semantic traps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import fact_rows, month, raw_lines, series
from caskline.functions import text
from caskline.operators import history, quality, staging, standardize
from caskline.operators.profiling import correlation_matrix
from caskline.plans import insights, marts


def by(rows, key):
    return {r[key]: r for r in rows}


def test_staging_casts_leniently_and_keeps_rows(spark):
    raw = raw_lines(spark, [{"name": "  shop ", "sale_dollars": "n/a", "pack": "12.0",
                             "date": "2025-02-30"},
                            {"sale_liters": "NaN", "sale_bottles": "-3", "date": "2025-02-03"}])
    rows = staging.stage_sales(raw).orderBy("invoice_id").collect()
    assert len(rows) == 2
    assert rows[0]["store_name"] == "SHOP"
    assert rows[0]["revenue"] is None and rows[0]["pack_size"] is None
    assert rows[0]["transaction_date"] is None
    assert rows[1]["volume_liters_sold"] is None and rows[1]["bottles_sold"] == -3
    assert rows[1]["transaction_date"] == dt.date(2025, 2, 3)


def test_newest_version_wins(spark):
    raw = raw_lines(spark, [
        {"invoice_line_no": "X", "load_id": "1700000000.000000", "sale_dollars": "1"},
        {"invoice_line_no": "X", "load_id": "1700000500.000000", "sale_dollars": "2"},
        {"invoice_line_no": "X", "load_id": "1700000500.000000", "sale_dollars": "2",
         "row_id": "R0000000000001"},
    ])
    rows = staging.stage_sales(raw).collect()
    assert len(rows) == 1 and rows[0]["revenue"] == 2.0


def test_geography_fill_and_return_classes(spark):
    raw = raw_lines(spark, [{"city": None, "county": ""}, {"sale_dollars": "-5"},
                            {"sale_dollars": "0"}, {"sale_dollars": "5"}, {"sale_dollars": None}])
    core = staging.core_sales(staging.stage_sales(raw)).orderBy("invoice_id").collect()
    assert core[0]["city"] == "UNASSIGNED" and core[0]["county"] == ""
    assert [r["transaction_type"] for r in core[1:]] == ["RETURN", "RETURN", "SALE", "SALE"]
    assert [r["is_return"] for r in core[1:]] == [True, True, False, False]
    blank = quality.check_not_empty(staging.core_sales(staging.stage_sales(raw)),
                                    ["city", "county"], "invoice_id").collect()
    assert [r["invoice_id"] for r in blank] == [core[0]["invoice_id"]]


@pytest.mark.parametrize("raw_name, cleaned", [
    ("Acme Spirits, LLC", "ACME SPIRITS"),
    ("Acme Inc Imports", "ACME IMPORTS"),
    ("Zinc Co", "ZINC CO"),
    ("Crane Gate Beverage, Inc.", "CRANE GATE BEVERAGE"),
    ("Oak Corporation", "OAK"),
])
def test_strip_legal_suffix(spark, raw_name, cleaned):
    out = spark.createDataFrame([(raw_name,)], "v string").select(text.strip_legal_suffix("v"))
    assert out.first()[0] == cleaned


def test_primary_vendor(spark):
    df = spark.createDataFrame([("Acme Corp. / Beta Ltd",), ("Gamma LLC; Delta",), ("Solo Inc",)],
                               "v string")
    assert [r[0] for r in df.select(text.primary_vendor("v")).collect()] == ["ACME", "GAMMA", "SOLO"]


def test_churn_stages(spark):
    df = spark.createDataFrame([(v,) for v in [0, 30, 31, 60, 61, 90, 91, None]],
                               "inactivity_days bigint")
    out = df.withColumns(marts.churn_columns(F.col("inactivity_days"))).collect()
    assert [r["churn_stage"] for r in out] == [1, 1, 2, 2, 3, 3, 4, 0]
    assert out[-1]["churn_status"] == "NO_ACTIVITY"
    assert quality.check_churn(df.withColumns(marts.churn_columns(F.col("inactivity_days")))
                               .withColumn("store_id", F.lit("s"))).count() == 0


def test_repeated_alias_rows_do_not_multiply_sales(spark):
    raw = raw_lines(spark, [{"vendor_name": "Acme  llc"}])
    vendors = spark.createDataFrame([("ACME LLC", "ACME", None), ("ACME LLC", "ACME", None),
                                     ("acme llc", " ACME", "n")], standardize.VENDOR_ALIAS_COLS)
    cats = spark.createDataFrame([("GRAIN VODKAS", "VODKA", "VODKA", None)],
                                 standardize.CATEGORY_ALIAS_COLS)
    std = standardize.standardize_sales(staging.core_sales(staging.stage_sales(raw)), vendors, cats)
    rows = std.collect()
    assert len(rows) == 1
    assert rows[0]["vendor_name_standardized"] == "ACME"
    assert rows[0]["category_group"] == "VODKA" and rows[0]["spirit_type"] == "OTHER"
    conflicts = standardize.mapping_conflicts(vendors).collect()
    assert len(conflicts) == 1 and conflicts[0]["entries"] == 3 and conflicts[0]["padded"]


def test_conflicting_alias_takes_smallest_name(spark):
    raw = raw_lines(spark, [{"vendor_name": "Two Names"}])
    vendors = spark.createDataFrame([("TWO NAMES", "ZULU", None), ("two names", "ALPHA", None)],
                                    standardize.VENDOR_ALIAS_COLS)
    cats = spark.createDataFrame([], standardize.CATEGORY_ALIAS_COLS)
    std = standardize.standardize_sales(staging.core_sales(staging.stage_sales(raw)), vendors, cats)
    row = std.first()
    assert row["vendor_name_standardized"] == "ALPHA"
    assert row["category_mapping_match"] is None and row["category_group"] == "OTHER"


def test_vendor_mart_grid_shares_and_hhi(spark):
    mart = marts.vendor_mart(series(spark, "vendor_name_standardized"))
    a = sorted((r for r in mart.collect() if r["vendor_name_standardized"] == "A"),
               key=lambda r: r["sales_month"])
    assert [r["total_revenue"] for r in a] == [100, 0, 150]
    assert [r["mom_growth_pct"] for r in a] == [None, -1, None]
    assert [r["revenue_share"] for r in a] == pytest.approx([0.5, 0, 0.75])
    assert [r["hhi_index"] for r in a] == pytest.approx([0.5, 1, 0.625])
    assert [r["transaction_count"] for r in a] == [1, 0, 1]


def test_category_mart_trend_season_residual(spark):
    mart = marts.category_mart(series(spark, "category_name_standardized"))
    a = sorted((r for r in mart.collect() if r["category_name_standardized"] == "A"),
               key=lambda r: r["sales_month"])
    assert len(a) == 2
    assert a[0]["mom_growth_pct"] is None and a[1]["mom_growth_pct"] == pytest.approx(0.5)
    assert [r["trend_revenue"] for r in a] == pytest.approx([100, 125])
    assert [r["seasonal_index"] for r in a] == pytest.approx([0.8, 1.2])
    assert [r["residual_revenue"] for r in a] == pytest.approx([20, 0])


def test_county_pooled_seasonality(spark):
    mart = marts.county_mart(series(spark, "county")).collect()
    got = {(r["county"], r["sales_month"].month): r["seasonality_index"] for r in mart}
    assert [got[("A", m)] for m in (1, 2, 3)] == pytest.approx([1, 0, 1.5])
    assert [got[("B", m)] for m in (1, 2, 3)] == pytest.approx([1, 2, 0.5])
    stores = {(r["county"], r["sales_month"].month): r["active_stores"] for r in mart}
    assert stores[("A", 2)] == 0 and stores[("A", 1)] == 1


def test_overall_hhi_and_pareto(spark):
    mart = marts.vendor_mart(series(spark, "vendor_name_standardized"))
    assert insights.overall_hhi(mart).first()["hhi"] == pytest.approx(0.506173, abs=1e-6)
    pareto = insights.vendor_pareto(mart).orderBy("rank").collect()
    assert [r["vendor_name_standardized"] for r in pareto] == ["A", "B"]
    assert [r["cum_pct"] for r in pareto] == pytest.approx([0.555556, 1.0], abs=1e-6)


def test_moving_average_counts_observed_days(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4, 5, 8, 9, 10)]
    fact = fact_rows(spark, [{"transaction_date": d, "revenue": float(i + 1)}
                             for i, d in enumerate(days)])
    out = insights.daily_moving_average(fact).orderBy("transaction_date").collect()
    assert [r["moving_avg_7"] for r in out] == [None] * 6 + [4.0, 5.0]


def test_revenue_risk_threshold_is_strict(spark):
    stores = spark.createDataFrame([("a", 10000.0), ("b", 30000.0), ("c", 50000.0)],
                                   "store_id string, total_revenue double") \
        .withColumns({"store_name": F.lit("n"), "county": F.lit("c")})
    assert insights.revenue_risk(stores).count() == 0


def test_county_kpis(spark):
    mart = spark.createDataFrame([("X", 60.0), ("Y", 30.0), ("UNASSIGNED", 10.0)],
                                 "county string, total_revenue double")
    row = insights.county_kpis(mart).first()
    assert (row["leading_county"], row["counties_covered"]) == ("X", 2)
    assert row["leakage"] == pytest.approx(0.1)


def test_snapshot_history_two_runs(spark):
    t1, t2 = "2025-01-01 00:00:00", "2025-02-01 00:00:00"
    empty = spark.createDataFrame([], history_schema())
    cur1 = spark.createDataFrame([("1", "A", "C", "K"), ("2", "B", "C", "K")],
                                 "store_id string, store_name string, city string, county string")
    h1 = history.snapshot_history(empty, cur1, t1)
    cur2 = spark.createDataFrame([("1", "A2", "C", "K"), ("3", "C", "C", "K")],
                                 "store_id string, store_name string, city string, county string")
    h2 = history.snapshot_history(h1, cur2, t2)
    got = sorted((r["store_id"], r["store_name"], str(r["valid_from"]), str(r["valid_to"]))
                 for r in h2.collect())
    assert got == [("1", "A", "2025-01-01 00:00:00", "2025-02-01 00:00:00"),
                   ("1", "A2", "2025-02-01 00:00:00", "None"),
                   ("2", "B", "2025-01-01 00:00:00", "None"),
                   ("3", "C", "2025-02-01 00:00:00", "None")]
    again = history.snapshot_history(h2, cur2, t2)
    assert again.count() == 4
    dim = history.dim_store(h2).collect()
    assert len({r["store_sk"] for r in dim}) == 4
    assert sum(r["is_current"] for r in dim) == 3


def history_schema():
    from caskline.operators.history import HISTORY_COLUMNS
    types = {"updated_at": "timestamp", "valid_from": "timestamp", "valid_to": "timestamp"}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in HISTORY_COLUMNS)


def test_reconciliation_threshold(spark):
    fact = fact_rows(spark, [{"transaction_date": dt.date(2025, 1, 5), "revenue": 100.0,
                              "vendor_name_standardized": v} for v in ("P", "Q", "R")])
    mart = spark.createDataFrame([(month(2025, 1), "P", 100.005), (month(2025, 1), "Q", 100.02)],
                                 "sales_month date, vendor_name_standardized string, total_revenue double")
    out = quality.check_reconciliation(fact, {"vendor_mart": (mart, "vendor_name_standardized")}).collect()
    assert [(r["entity"], r["test_type"]) for r in out] == [("Q", "VALUE_MISMATCH")]


def test_constant_column_correlation_is_null(spark):
    raw = raw_lines(spark, [{"state_bottle_cost": "5", "sale_dollars": str(v)} for v in (1, 2, 3)])
    cells = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(raw).collect()}
    assert len(cells) == 25
    assert cells[("state_bottle_cost", "sale_dollars")] is None
    assert cells[("state_bottle_cost", "state_bottle_cost")] is None
    assert cells[("sale_dollars", "sale_dollars")] == 1.0


def test_grid_check_reports_null_vendor(spark):
    fact = fact_rows(spark, [{"transaction_date": dt.date(2025, 1, 5), "revenue": 1.0,
                              "vendor_name_standardized": None},
                             {"transaction_date": dt.date(2025, 2, 5), "revenue": 1.0}])
    out = quality.check_grid(fact, marts.vendor_mart(fact), "vendor_name_standardized").collect()
    assert sorted(r["sales_month"] for r in out) == [month(2025, 1), month(2025, 2)]
    assert all(r["vendor_name_standardized"] is None for r in out)


def test_calendar_weeks(spark):
    from caskline.plans.calendar import dim_date, dim_month
    fact = fact_rows(spark, [{"transaction_date": dt.date(2021, 3, 1), "revenue": 1.0},
                             {"transaction_date": dt.date(2025, 6, 1), "revenue": 1.0}])
    days = dim_date(fact)
    got = {r["date_day"]: (r["day_of_week"], r["week_of_year"], r["iso_week"])
           for r in days.where(F.col("date_day").isin(
               dt.date(2025, 1, 1), dt.date(2025, 1, 5), dt.date(2021, 1, 1))).collect()}
    assert got == {dt.date(2025, 1, 1): (4, 0, 1), dt.date(2025, 1, 5): (1, 1, 1),
                   dt.date(2021, 1, 1): (6, 0, 53)}
    assert days.count() == 365 * 5 + 1
    q_end = days.where("is_quarter_end").select("date_day").orderBy("date_day").first()[0]
    assert q_end == dt.date(2021, 3, 31)
    months = dim_month(days).collect()
    assert len(months) == 60 and months[0]["year_month_string"] == "2021-01"


def test_strict_reconciliation_reports_missing_rows(spark):
    fact = fact_rows(spark, [{"transaction_date": dt.date(2025, 1, 5), "revenue": 100.0,
                              "vendor_name_standardized": v} for v in ("P", None)])
    mart = spark.createDataFrame(
        [(month(2025, 2), "Z", 5.0, 1), (month(2025, 3), "Z", 0.0, 0)],
        "sales_month date, vendor_name_standardized string, total_revenue double, transaction_count bigint")
    lenient = quality.check_reconciliation(fact, {"vendor_mart": (mart, "vendor_name_standardized")})
    assert lenient.count() == 0
    strict = quality.check_reconciliation(
        fact, {"vendor_mart": (mart, "vendor_name_standardized")}, strict=True).collect()
    got = sorted((r["entity"] or "", r["test_type"]) for r in strict)
    assert got == [("", "MISSING_IN_GOLD"), ("P", "MISSING_IN_GOLD"), ("Z", "MISSING_IN_FACT")]


def test_primary_vendor_fallback_is_opt_in(spark):
    raw = raw_lines(spark, [{"vendor_name": "Acme Corp. / Beta Ltd"}])
    core = staging.core_sales(staging.stage_sales(raw))
    no_aliases = spark.createDataFrame([], standardize.VENDOR_ALIAS_COLS)
    cats = spark.createDataFrame([], standardize.CATEGORY_ALIAS_COLS)
    plain = standardize.standardize_sales(core, no_aliases, cats).first()
    assert plain["vendor_name_standardized"] == "ACME CORP. / BETA LTD"
    primary = standardize.standardize_sales(core, no_aliases, cats, vendor_fallback="primary").first()
    assert primary["vendor_name_standardized"] == "ACME"
    assert primary["vendor_mapping_match"] is None


def test_dense_category_growth_uses_calendar_months(spark):
    cells = series(spark, "category_name_standardized")
    sparse = {r["sales_month"].month: r["mom_growth_pct"] for r in marts.category_mart(cells).collect()
              if r["category_name_standardized"] == "A"}
    dense = {r["sales_month"].month: r["mom_growth_pct"]
             for r in marts.category_mart(cells, dense=True).collect()
             if r["category_name_standardized"] == "A"}
    assert sparse == {1: None, 3: pytest.approx(0.5)}
    assert dense == {1: None, 3: None}


def test_hot_store_and_piles_of_copies(spark):
    # Made-up skewed input: one store holds a third of the lines and one line has 600 copies.
    rows = [{"invoice_line_no": "HOT", "row_id": "R-HOT", "store": "70001",
             "load_id": "1700000100.000000"} for _ in range(600)]
    rows += [{"invoice_line_no": "HOT", "row_id": "R-NEW", "store": "70001",
              "load_id": "1700000200.000000", "sale_dollars": "99"}]
    rows += [{"store": "70001" if i % 3 == 0 else str(i % 17), "load_id": "1700000000.000000"}
             for i in range(1200)]
    raw = raw_lines(spark, rows).repartition(8)
    staged = staging.stage_sales(raw)
    assert staged.count() == 1201
    hot = staged.where("invoice_id = 'HOT'").collect()
    assert len(hot) == 1 and hot[0]["revenue"] == 99.0
    stores = staging.latest_store(staged).collect()
    assert len(stores) == len({r["store_id"] for r in staged.select("store_id").collect()})
    assert quality.check_unique(raw, "invoice_line_no").where("invoice_line_no = 'HOT'") \
        .first()["occurrences"] == 601


def test_lookup_join_falls_back_to_a_shuffle_join(spark):
    from caskline.operators.joins import lookup_join
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    lookup = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, name string")
    small = lookup_join(df, lookup, "k").orderBy("k").collect()
    big = lookup_join(df, lookup, "k", max_rows=1)
    assert "BroadcastHashJoin" not in big._jdf.queryExecution().sparkPlan().toString()
    assert big.orderBy("k").collect() == small


def test_a_lookup_of_few_long_rows_is_not_broadcast(spark):
    from caskline.operators.joins import fits_broadcast
    lookup = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("name"))
    assert fits_broadcast(lookup, max_bytes=11_000)
    assert not fits_broadcast(lookup, max_bytes=9_000)


def test_long_alias_lists_with_one_dominant_vendor_make_no_outsized_task(spark):
    # Made-up lines: three fifths from one vendor, a fifth without any.
    names = F.when(F.col("id") % 5 < 3, F.lit("GIANT LLC")).when(F.col("id") % 5 == 3, F.concat(F.lit("V"), "id"))
    core = spark.range(20_000).select(F.col("id").cast("string").alias("invoice_id"), names.alias("vendor_name"),
                                      F.lit("RUM").alias("category_name"))
    vendors = spark.createDataFrame([("giant  llc", "GIANT", None), ("V8", "EIGHT", None), ("V13", "MORE", None)],
                                    standardize.VENDOR_ALIAS_COLS)
    categories = spark.createDataFrame([("Rum", "RUM", "CANE", None), ("Gin", "GIN", "GRAIN", None)],
                                       standardize.CATEGORY_ALIAS_COLS)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for_all = standardize.standardize_sales(core, vendors, categories)
        shuffled = standardize.standardize_sales(core, vendors, categories, max_alias_rows=1)
        sizes = [r["count"] for r in shuffled.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 20_000 * 0.4
        assert shuffled.exceptAll(for_all).count() == 0 and for_all.exceptAll(shuffled).count() == 0
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_forecast_is_trend_times_season_with_the_error_of_past_forecasts(spark):
    months = [(2024, m) for m in range(1, 13)] + [(2025, 1)]
    lines = [{"transaction_date": dt.date(y, m, 3), "revenue": 300.0 if m == 1 else 100.0} for y, m in months]
    rows = insights.forecast_categories(marts.category_mart(fact_rows(spark, lines))).orderBy("sales_month").collect()
    assert [r["sales_month"] for r in rows] == [dt.date(2025, m, 1) for m in (2, 3, 4)]
    trend, mean = (100 + 100 + 300) / 3, (2 * 300 + 11 * 100) / 13
    assert rows[0]["forecast_revenue"] == pytest.approx(trend * 100 / mean)
    # Only January 2025 has an earlier month of its kind: trend 100, season 300 over the mean of 2024.
    assert rows[0]["typical_error"] == pytest.approx(abs(300 - 100 * 300 / (1400 / 12)))


def test_forecast_without_a_season_or_past_is_null(spark):
    lines = [{"transaction_date": dt.date(2025, 6, 3), "revenue": 50.0, "category_name_standardized": None}]
    mart = marts.category_mart(fact_rows(spark, lines))
    rows = insights.forecast_categories(mart).collect()
    assert len(rows) == 3
    assert all(r["forecast_revenue"] is None and r["typical_error"] is None for r in rows)
    assert insights.forecast_categories(mart.where("false")).collect() == []


def test_rebuilt_history_dates_versions_by_sale_day(spark):
    def line(day, name="A", city="TOWN", **more):
        return {"date": f"2025-05-{day:02d}", "name": name, "city": city, **more}
    raw = raw_lines(spark, [
        line(1), line(3), line(3, name="OLD", invoice_line_no="INV-0"), line(9, name="B"), line(12), line(13, city=None),
        line(14, name=" "), line(15, name=None), line(4, store="2", city=None, county=""), line(5, store="2", name="C", city=""),
    ])
    rows = history.rebuild_history(staging.stage_sales(raw)).orderBy("store_id", "valid_from").collect()
    day = lambda d: dt.date(2025, 5, d)
    assert [tuple(r) for r in rows] == [
        ("1", "A", "TOWN", "NORTH", day(1), day(9)), ("1", "B", "TOWN", "NORTH", day(9), day(12)),
        ("1", "A", "TOWN", "NORTH", day(12), None),
        ("2", "A", "UNASSIGNED", "UNASSIGNED", day(4), day(5)), ("2", "C", "UNASSIGNED", "NORTH", day(5), None)]


def test_suggested_aliases_map_every_name_with_a_proposal(spark):
    from caskline.operators.audits import suggest_vendor_aliases
    raw = raw_lines(spark, [
        {"vendor_name": "Known Ltd", "vendor_no": "1"}, {"vendor_name": "known  west", "vendor_no": "1", "sale_dollars": "n/a"},
        {"vendor_name": "KNOWN WEST", "vendor_no": ""}, {"vendor_name": "New Corp. / Other", "vendor_no": ""},
        {"vendor_name": "LLC", "vendor_no": None}, {"vendor_name": None, "vendor_no": "1"}])
    aliases = spark.createDataFrame([("KNOWN LTD", "KNOWN", None)], standardize.VENDOR_ALIAS_COLS)
    none = spark.createDataFrame([], standardize.CATEGORY_ALIAS_COLS)
    core = staging.core_sales(staging.stage_sales(raw))
    proposed = suggest_vendor_aliases(standardize.standardize_sales(core, aliases, none))
    assert {tuple(r) for r in proposed.collect()} == {
        ("KNOWN WEST", "KNOWN", "NUMBER", 2, 15.0), ("NEW CORP. / OTHER", "NEW", "CLEANED", 1, 15.0),
        ("LLC", None, None, 1, 15.0)}
    longer = aliases.unionByName(proposed.select("raw_vendor_name", "canonical_vendor_name", F.lit(None).cast("string").alias("notes")))
    left = suggest_vendor_aliases(standardize.standardize_sales(core, longer, none))
    assert [r["raw_vendor_name"] for r in left.collect()] == ["LLC"]
