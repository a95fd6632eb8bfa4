"""Build orchestration: full refresh, incremental refreshes, checks and serving views.

Every step writes its table under an output folder and the next step reads
it back, so each table is computed once and a failure restarts from stored
tables rather than from raw lines.  Checks report and never abort a build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.operators import history, quality, staging, standardize
from caskline.operators.incremental import (
    lookback_window,
    merge_partitions,
    new_loads,
    newest_by_partition,
    read_watermark,
    record_watermark,
    write_partitioned,
)
from caskline.operators.materialize import scalar
from caskline.plans import fact as fact_plan
from caskline.plans import marts
from caskline.sources.landing import newest_first
from caskline.sources.tables import RAW_SCHEMA

T = TypeVar("T")

LOOKBACK_DAYS = 10
STORE_METRICS = ("total_revenue", "total_transactions", "total_bottles_sold",
                 "total_volume_liters")
CORE_REQUIRED = ("transaction_date", "city", "revenue", "bottles_sold")


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Write a table (replacing it whole) and return the stored copy; ``dealt`` rows lie together by partition."""
    spark = df.sparkSession
    if partition_by:
        write_partitioned(df, path, partition_by, dynamic=False, dealt=dealt)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def run_concurrently(tasks: Mapping[str, Callable[[], T]], workers: int = 4) -> dict[str, T]:
    """Run independent Spark jobs from a small thread pool; the scheduler interleaves their
    stages so small jobs fill idle executors.  Results keep the order of ``tasks``."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(copy_context().run, task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}


# --- incremental refreshes -------------------------------------------------------

# The staged table is partitioned by the month of its transaction date: daily
# folders would hold too little data per file at any realistic volume.
STAGED_PARTITION = "transaction_month"


def with_staged_partition(staged: DataFrame) -> DataFrame:
    """Staged lines with their partition column, the month of the transaction date."""
    return staged.withColumn(STAGED_PARTITION, F.trunc("transaction_date", "month"))


def stage_by_month(raw: DataFrame) -> DataFrame:
    """Staged sales with their partition column, each month's lines together."""
    return newest_by_partition(with_staged_partition(staging.stage_columns(raw)), "invoice_id", [STAGED_PARTITION], newest_first())


def refresh_staged(spark: SparkSession, raw: DataFrame, target: str, landed: bool = False) -> list:
    """Stage only loads newer than the last recorded load and merge them by invoice_id.

    Lines of a ``landed`` table have one version each and lie by month already.

    The last load id is recorded after each merge (load ids are fixed-width
    text, so text order is load order); with no record, every row is staged.
    """
    last = read_watermark(spark, target, "last_load_id")
    fresh = new_loads(raw, last)
    newest = scalar(fresh, F.max("load_id"))
    if newest is None and last is not None:
        return []
    touched = merge_partitions(spark, target, with_staged_partition(staging.stage_columns(fresh)), "invoice_id",
                               [STAGED_PARTITION], newest=newest_first(), sort_cols=["invoice_id"], dealt=landed)
    if newest is not None:
        record_watermark(spark, target, "last_load_id", newest)
    return touched


def read_staged(spark: SparkSession, target: str, from_day: dt.date | None = None) -> DataFrame:
    """The stored staged table with the staged columns; with ``from_day`` only that day's month and later ones."""
    schema = with_staged_partition(staging.stage_sales(spark.createDataFrame([], RAW_SCHEMA))).schema
    stored = spark.read.schema(schema).parquet(target)
    if from_day is not None:
        stored = stored.where(F.col(STAGED_PARTITION) >= F.lit(from_day.replace(day=1)))
    return stored.select(*staging.STAGED_COLUMNS)


def refresh_fact(spark: SparkSession, staged_path: str, target: str, to_fact: Callable[[DataFrame], DataFrame],
                 lookback_days: int = LOOKBACK_DAYS) -> list:
    """Merge the staged lines dated within ``lookback_days`` of the target's last day into the fact by
    invoice_id (all lines on a first load), rewriting only the months that change.

    ``to_fact`` turns staged lines into fact rows.  It gets the lines of the window alone, so a refresh
    costs as much as the window, however long the history.  The last day is recorded after each merge,
    so a refresh stopped midway reruns with the same window.
    """
    recorded = read_watermark(spark, target, "last_day")
    last_day = dt.date.fromisoformat(recorded) if recorded else None
    months = read_staged(spark, staged_path, last_day and last_day - dt.timedelta(days=lookback_days))
    updates = to_fact(lookback_window(months, last_day, lookback_days))
    touched = merge_partitions(spark, target, updates, "invoice_id", ["sales_month"], sort_cols=["invoice_id"], dealt=True)
    months = [r["sales_month"] for r in touched if r["sales_month"] is not None]
    if months:
        latest = read_fact(spark, target, updates.schema).where(F.col("sales_month") == F.lit(max(months)))
        newest = scalar(latest, F.max("transaction_date"))
        if newest is not None:
            record_watermark(spark, target, "last_day", newest.isoformat())
    return touched


def read_fact(spark: SparkSession, target: str, schema) -> DataFrame:
    """The stored fact table with the fact columns."""
    return spark.read.schema(schema).parquet(target).select(*fact_plan.FACT_COLUMNS)


# --- checks ------------------------------------------------------------------------

def quality_checks(raw: DataFrame, core: DataFrame, fact: DataFrame, vendor_mart: DataFrame,
                   county_mart: DataFrame, category_mart: DataFrame, dim_store: DataFrame,
                   store_mart: DataFrame) -> dict[str, DataFrame]:
    """All data checks of a build, by name."""
    return {
        "check_unique": quality.check_unique(raw, "invoice_line_no"),
        "check_not_null": quality.check_not_null(core, CORE_REQUIRED, "invoice_id"),
        "check_not_empty": quality.check_not_empty(core, ["city", "county"], "invoice_id"),
        "check_between": quality.check_between(core, "revenue", "invoice_id"),
        "check_non_negative": quality.check_non_negative(store_mart, STORE_METRICS, "store_id"),
        "check_reconciliation": quality.check_reconciliation(fact, {
            "vendor_mart": (vendor_mart, marts.VENDOR),
            "county_mart": (county_mart, "county"),
            "category_mart": (category_mart, "category_name_standardized"),
        }),
        "check_grid": quality.check_grid(fact, vendor_mart, marts.VENDOR),
        "check_coverage": quality.check_coverage(dim_store, store_mart),
        "check_churn": quality.check_churn(store_mart),
        "check_inactivity": quality.check_inactivity(store_mart),
    }


def run_mart_checks(fact: DataFrame, county_mart: DataFrame, store_mart: DataFrame, out_dir: str) -> DataFrame:
    """Checks of the county grid and of the county and store marts, one row each.

    Every check's violating rows are stored under ``out_dir`` by its name.
    """
    pairs = quality.grid_pairs(fact, "county")
    grid = county_mart.select(F.col("county").alias("_county"), F.col("sales_month").alias("_month"))
    same = F.col("county").eqNullSafe(F.col("_county")) & (F.col("sales_month") == F.col("_month"))
    repeated = (store_mart.where(F.col("store_id").isNotNull()).groupBy("store_id").count()
                .where(F.col("count") > 1).select("store_id"))
    missing = lambda *columns: reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    checks = {
        "county_grid": (pairs, pairs.join(grid, same, "left_anti")),
        "county_metrics": (county_mart, county_mart.where(missing("total_revenue", "total_volume"))),
        "store_unique": (store_mart, store_mart.join(repeated, "store_id", "left_semi")),
        "store_not_null": (store_mart, store_mart.where(missing("store_id"))),
        "store_metrics": (store_mart, store_mart.where(missing("total_revenue", "total_transactions"))),
    }
    rows = []
    for name, (examined, violating) in checks.items():
        violations = save_table(violating, f"{out_dir}/{name}").count()
        rows.append((name, examined.count(), violations, "FAIL" if violations else "PASS"))
    return fact.sparkSession.createDataFrame(
        rows, "check_name string, checked bigint, violations bigint, status string")


def staged_checks(staged: DataFrame) -> dict[str, DataFrame]:
    """Checks of the staged table: required values and unique line and row ids."""
    return {
        "staged_not_null": quality.check_not_null(
            staged, ["transaction_date", "store_id", "bottles_sold", "revenue"], "invoice_id"),
        "staged_unique_invoice_id": quality.check_unique(staged, "invoice_id"),
        "staged_unique_row_id": quality.check_unique(staged, "row_id"),
    }


def run_quality_suite(checks: Mapping[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Violation count and status per check; with ``out_dir`` each check's rows are written
    to ``out_dir/<check>`` and the summary to ``out_dir/summary``."""
    if out_dir is None:
        return quality.quality_summary(checks)
    stored = run_concurrently({name: (lambda df=df, name=name: save_table(df, f"{out_dir}/{name}"))
                               for name, df in checks.items()})
    return save_table(quality.quality_summary(stored), f"{out_dir}/summary")


# --- full refresh ------------------------------------------------------------------

def full_refresh_build(spark: SparkSession, raw: DataFrame, vendor_aliases: DataFrame,
                       category_aliases: DataFrame, store_history: DataFrame, out_dir: str,
                       as_of: str) -> DataFrame:
    """Rebuild every table from raw lines in dependency order; returns (table, rows, path)."""
    written: list[tuple[str, str]] = []

    def keep(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{out_dir}/{name}"
        written.append((name, path))
        return save_table(df, path, partition_by, dealt=True)      # every table follows the staged one's months

    staged = keep("staged_sales", stage_by_month(raw), [STAGED_PARTITION]).select(*staging.STAGED_COLUMNS)
    core = keep("core_sales", staging.core_sales(staged))
    std = keep("standardized_sales",
               standardize.standardize_sales(core, vendor_aliases, category_aliases))
    snapshot = keep("store_history",
                    history.snapshot_history(store_history, staging.latest_store(staged), as_of))
    dim = keep("dim_store", history.dim_store(snapshot))
    fact = keep("fact_sales", fact_plan.fact_sales(std), ["sales_month"])
    built = run_concurrently({
        "vendor_mart": lambda: keep("vendor_mart", marts.vendor_mart(fact)),
        "county_mart": lambda: keep("county_mart", marts.county_mart(fact)),
        "category_mart": lambda: keep("category_mart", marts.category_mart(fact)),
        "store_mart": lambda: keep("store_mart", marts.store_mart(fact, dim)),
    })
    vendor, county, category, store = (built[n] for n in
                                       ("vendor_mart", "county_mart", "category_mart", "store_mart"))
    checks = {**staged_checks(staged),
              **quality_checks(raw, core, fact, vendor, county, category, dim, store)}
    summary = run_quality_suite(checks, f"{out_dir}/checks")
    written.append(("quality_summary", f"{out_dir}/checks/summary"))
    mart_summary = keep("mart_checks", run_mart_checks(fact, county, store, f"{out_dir}/checks"))
    keep("alias_conflicts", standardize.mapping_conflicts(vendor_aliases).unionByName(standardize.mapping_conflicts(
        category_aliases, "raw_category_name", "canonical_category")).where("is_conflict"))
    failed = summary.select("status").union(mart_summary.select("status")).where(F.col("status") == "FAIL").count()
    counts = run_concurrently({name: (lambda path=path: spark.read.parquet(path).count())
                               for name, path in written})
    rows = [(name, counts[name], path) for name, path in sorted(written, key=lambda w: w[1])]
    report = spark.createDataFrame(rows, "table string, rows bigint, path string")
    return report.withColumn("failed_checks", F.lit(failed).cast("bigint"))


BUILT_TABLES = ("staged_sales", "core_sales", "standardized_sales", "store_history", "dim_store",
                "fact_sales", "vendor_mart", "county_mart", "category_mart", "store_mart")


def load_build(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of a finished full build, for analyses that should not recompute them."""
    return {name: spark.read.parquet(f"{out_dir}/{name}") for name in BUILT_TABLES}


def serving_views(fact: DataFrame, store_mart: DataFrame, category_mart: DataFrame,
                  vendor_mart: DataFrame, county_mart: DataFrame) -> dict[str, DataFrame]:
    """The five column subsets the dashboards read, registered as temporary views."""
    views = {
        "sales_fct": fact.select("transaction_date", "store_id", "category_name_standardized",
                                 "vendor_name_standardized", "revenue", "volume_liters_sold",
                                 "avg_unit_price"),
        "store_view": store_mart.select("store_id", "store_name", "total_revenue",
                                        "total_volume_liters"),
        "category_view": category_mart.select("sales_month", "category_name_standardized",
                                              "total_revenue", "mom_growth_pct"),
        "vendor_view": vendor_mart.select("vendor_name_standardized", "total_revenue",
                                          "revenue_share"),
        "county_view": county_mart.select("sales_month", "county", "total_revenue",
                                          "active_stores", "revenue_share"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


__all__ = [
    "full_refresh_build", "load_build", "quality_checks", "save_table", "read_fact", "read_staged", "refresh_fact",
    "refresh_staged", "run_quality_suite", "serving_views", "staged_checks",
]
