"""The monthly close: one month's feed pages through landing, refreshes, marts and checks.

Steps, each reading what the previous one stored:

1. parse the month's fetched pages (latest usable attempt per page) and list
   pages that never arrived;
2. stamp the records with a load id later than every landed load and merge
   them into the landed table (newest version per line wins);
3. merge the new checks into the stored count ledger and compare it with the landed lines;
4. stage only the new load and merge it by invoice_id;
5. refresh the fact with the ten-day lookback;
6. snapshot store history at the run time (taken from the fetch times, never
   the clock) into a fresh folder;
7. rebuild the four marts and run every check, reporting failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.operators import history, staging
from caskline.operators.materialize import materialize, scalar
from caskline.plans import build, marts
from caskline.plans import fact as fact_plan
from caskline.sources import feed, landing, ledger


def load_id_after(pages: DataFrame, landed: DataFrame):
    """A fixed-width load id for the batch: the last fetch time as epoch seconds with
    microseconds, moved past the greatest landed load id if needed."""
    micros = scalar(pages, F.max(F.unix_micros("fetched_at")))
    last = scalar(landed, F.max("load_id"))
    candidate = f"{micros // 1_000_000:010d}.{micros % 1_000_000:06d}"
    if last is not None and candidate <= last:
        secs, frac = last.split(".")
        bumped = int(secs) * 1_000_000 + int(frac) + 1
        candidate = f"{bumped // 1_000_000:010d}.{bumped % 1_000_000:06d}"
    return candidate


def monthly_close(spark: SparkSession, month: str, pages: DataFrame, landed_path: str,
                  staged_path: str, fact_path: str, vendor_aliases: DataFrame,
                  category_aliases: DataFrame, store_history: DataFrame, count_ledger: DataFrame,
                  checks: DataFrame, out_dir: str) -> DataFrame:
    """Run the monthly close for ``month`` (``YYYY-MM``); returns one report row per step."""
    report: list[tuple[str, str, int]] = []
    month_pages = materialize(pages.where(F.col("month") == month))
    records = materialize(feed.ingest_feed_pages(month_pages))
    gaps = feed.missing_pages(month_pages).count()
    report.append(("parse_pages", f"{month}: {gaps} pages without a usable attempt",
                   records.count()))

    landed = landing.read_landed(spark, landed_path)
    load_id = load_id_after(month_pages, landed)
    batch = landing.stamp_batch(records.drop("month"), load_id)
    touched = landing.land_batch(spark, batch, landed_path)
    report.append(("land_batch", f"load {load_id}, {len(touched)} folders rewritten",
                   batch.count()))
    landed = landing.read_landed(spark, landed_path)

    expected = build.save_table(ledger.update_count_ledger(count_ledger, checks), f"{out_dir}/count_ledger")
    counts = build.save_table(ledger.expected_count_ledger(expected, landed), f"{out_dir}/count_differences")
    report.append(("count_ledger", "months with a source count", counts.count()))

    touched = build.refresh_staged(spark, landed, staged_path, landed=True)
    staged = build.read_staged(spark, staged_path)
    report.append(("refresh_staged", f"{len(touched)} months rewritten", staged.count()))

    def to_fact(lines: DataFrame) -> DataFrame:
        return fact_plan.fact_from_staged(lines, vendor_aliases, category_aliases)

    touched = build.refresh_fact(spark, staged_path, fact_path, to_fact)
    fact = build.read_fact(spark, fact_path, to_fact(staged).schema)
    report.append(("refresh_fact", f"{len(touched)} months rewritten", fact.count()))

    run_at = scalar(month_pages, F.max("fetched_at"))
    snapshot = build.save_table(history.snapshot_history(store_history, staging.latest_store(staged),
                                                    run_at), f"{out_dir}/store_history")
    dim = build.save_table(history.dim_store(snapshot), f"{out_dir}/dim_store")
    report.append(("snapshot_stores", f"run at {run_at}", snapshot.count()))

    vendor = build.save_table(marts.vendor_mart(fact), f"{out_dir}/vendor_mart")
    county = build.save_table(marts.county_mart(fact), f"{out_dir}/county_mart")
    category = build.save_table(marts.category_mart(fact), f"{out_dir}/category_mart")
    store = build.save_table(marts.store_mart(fact, dim), f"{out_dir}/store_mart")
    report.append(("rebuild_marts", "vendor, county, category and store marts",
                   vendor.count() + county.count() + category.count() + store.count()))

    core = staging.core_sales(staged)
    summary = build.run_quality_suite(
        build.quality_checks(landed.drop("year", "month"), core, fact, vendor, county, category,
                             dim, store), f"{out_dir}/checks")
    failed = summary.where(F.col("status") == "FAIL").count()
    report.append(("run_checks", f"{failed} checks report violations", summary.count()))
    return spark.createDataFrame(report, "step string, detail string, rows bigint")
