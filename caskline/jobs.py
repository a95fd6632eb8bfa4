"""Named jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the raw tables as ``<name>.parquet``
(invoice_lines, vendor_aliases, category_aliases, store_versions, feed_pages,
count_checks).  Every job reads the whole tables; nothing is sampled or capped
except where a top-k is the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.operators import audits, history, profiling, quality, segments, staging, standardize
from caskline.operators.incremental import small_splits
from caskline.operators.materialize import materialize
from caskline.plans import fact as fact_plan
from caskline.plans import build, calendar, insights, landing_reviews, mart_refresh, marts, monthly, refetch, repairs, revisions
from caskline.session import new_work_dir
from caskline.sources import aliases, feed, fetching, landing, ledger, tables
from caskline.streaming import jobs as streaming

def stream_path(source_dir: str, name: str) -> str:
    """A pattern that a file stream follows alike for a table in one file and in a folder of files."""
    return tables.table_path(source_dir, name)[:-1] + "[t]"


# What the store history and the marts read of the staged lines.
MART_LINE_COLUMNS = ["invoice_id", "store_id", "transaction_date", "store_name", "city", "county", "category_name",
                     "vendor_name", "bottles_sold", "revenue", "volume_liters_sold", "load_id"]
# What the vendor, county and category marts read of the fact.
MART_FACT_COLUMNS = ["invoice_id", "transaction_date", "sales_month", "vendor_name_standardized",
                     "category_name_standardized", "category_group", "county", "store_id", "revenue", "volume_liters_sold"]
# Run time of the store snapshot applied by the store jobs.
SNAPSHOT_RUN_AT = "2025-07-04 06:30:00+00:00"


# --- staging and the fact -------------------------------------------------

def stage_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines: newest landed version per line, renamed ids, cleaned text, lenient casts."""
    return staging.stage_sales(tables.invoice_lines(spark, source_dir))


def core_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines with missing geography filled and sales told from returns."""
    return staging.core_sales(stage_sales(spark, source_dir))


def standardize_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core lines with canonical vendor and category names from the alias lists."""
    return standardize.standardize_sales(core_sales(spark, source_dir),
                                         tables.vendor_aliases(spark, source_dir),
                                         tables.category_aliases(spark, source_dir))


def build_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line-grain sales fact: calendar parts and price per litre and per bottle."""
    return fact_plan.fact_sales(standardize_sales(spark, source_dir))


def mapping_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor alias keys with repeated entries, padded or conflicting canonical names."""
    return standardize.mapping_conflicts(tables.vendor_aliases(spark, source_dir))


# --- store history --------------------------------------------------------

def latest_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's attributes from its newest staged line, input to the store history."""
    return staging.latest_store(stage_sales(spark, source_dir))


def _snapshot(spark: SparkSession, source_dir: str, staged: DataFrame,
              as_of: str = SNAPSHOT_RUN_AT) -> DataFrame:
    return history.snapshot_history(tables.store_versions(spark, source_dir),
                                    staging.latest_store(staged), as_of)


def snapshot_store_history(spark: SparkSession, source_dir: str,
                           as_of: str = SNAPSHOT_RUN_AT) -> DataFrame:
    """The saved store history after one type-2 snapshot run at ``as_of``."""
    return _snapshot(spark, source_dir, stage_sales(spark, source_dir), as_of)


def dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension: one row per version with a surrogate key and a current flag."""
    return history.dim_store(snapshot_store_history(spark, source_dir))


# --- marts ----------------------------------------------------------------

def vendor_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor x month grid: revenue, volume, market share, growth and monthly HHI."""
    return marts.vendor_mart(build_fact_sales(spark, source_dir))


def category_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed category months: growth, rolling trend, seasonal index, decomposition."""
    return marts.category_mart(build_fact_sales(spark, source_dir))


def county_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """County x month grid: active stores, share, growth, pooled seasonality and HHI."""
    return marts.county_mart(build_fact_sales(spark, source_dir))


def _fact_from_staged(spark: SparkSession, source_dir: str, staged: DataFrame) -> DataFrame:
    return fact_plan.fact_sales(standardize.standardize_sales(
        staging.core_sales(staged), tables.vendor_aliases(spark, source_dir),
        tables.category_aliases(spark, source_dir)))


def _staged_for_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines stored once for the store history and the marts; columns that neither reads are NULL."""
    staged = stage_sales(spark, source_dir)
    kept = materialize(staged.select(*MART_LINE_COLUMNS))
    return kept.select(*[F.col(f.name) if f.name in MART_LINE_COLUMNS else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in staged.schema])


def store_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stores with lifetime sales, activity, diversity, inactivity and churn stage."""
    staged = _staged_for_marts(spark, source_dir)
    dim = history.dim_store(_snapshot(spark, source_dir, staged))
    return marts.store_mart(_fact_from_staged(spark, source_dir, staged), dim)


def store_version_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of each store version, before and after a rename or move."""
    return marts.store_version_sales(dim_store(spark, source_dir), build_fact_sales(spark, source_dir))


# --- executive, category and vendor analyses -------------------------------

def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period net revenue, litres and the mean line unit price."""
    return insights.executive_kpis(build_fact_sales(spark, source_dir))


def daily_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue with its mean over seven observed days."""
    return insights.daily_moving_average(build_fact_sales(spark, source_dir))


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period revenue per category, largest first."""
    return insights.category_revenue(category_mart(spark, source_dir))


def category_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top category by revenue and the mean month-over-month growth of all rows."""
    return insights.category_kpis(category_mart(spark, source_dir))


def category_momentum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean month-over-month growth per category, ranked."""
    return insights.category_momentum(category_mart(spark, source_dir))


def category_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue of the first month's five leading categories."""
    return insights.category_trends(materialize(category_mart(spark, source_dir)))


def growth_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category x month mean growth in long form for the momentum heatmap."""
    return insights.growth_matrix(category_mart(spark, source_dir))


def overall_vendor_hhi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period vendor concentration (HHI, 0-1)."""
    return insights.overall_hhi(vendor_mart(spark, source_dir))


def top_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vendors with the largest whole-period revenue."""
    return insights.top_vendors(vendor_mart(spark, source_dir))


def vendor_pareto(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendors by revenue with their cumulative share, for the Pareto curve."""
    return insights.vendor_pareto(vendor_mart(spark, source_dir))


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vendor: revenue, rank, cumulative share, mean share, active months, latest growth."""
    return insights.vendor_scorecard(materialize(vendor_mart(spark, source_dir)))


# --- county and store analyses ------------------------------------------------

def county_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading county, counties covered and the share of revenue without a county."""
    return insights.county_kpis(county_mart(spark, source_dir))


def county_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period revenue per county with a known location."""
    return insights.county_revenue(county_mart(spark, source_dir))


def approx_active_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct active stores per county and month."""
    return insights.approx_active_stores(build_fact_sales(spark, source_dir))


def store_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of stores and mean store revenue."""
    return insights.store_kpis(store_mart(spark, source_dir))


def top_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten stores with the largest lifetime revenue."""
    return insights.top_stores(store_mart(spark, source_dir))


def store_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per litre per store and the unweighted mean of the ratios."""
    return insights.store_efficiency(store_mart(spark, source_dir))


def top_efficient_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten stores with the highest revenue per litre."""
    return insights.top_efficient_stores(store_mart(spark, source_dir))


def revenue_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores more than 20,000 below the mean store revenue."""
    return insights.revenue_risk(store_mart(spark, source_dir))


def store_health_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store: revenue, churn stage, revenue risk flag and efficiency."""
    return insights.store_health_report(store_mart(spark, source_dir))


def segment_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three store segments by lifetime revenue and litres (k-means)."""
    return segments.segment_stores(store_mart(spark, source_dir))


# --- dashboard filters ----------------------------------------------------------

# Filter choices of the sales explorer page.
FILTER_START, FILTER_END = "2024-11-01", "2025-02-28"
FILTER_CATEGORIES = ("VODKA", "RUM")


def filter_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines passing the explorer page's date-range and category filters."""
    return insights.filter_sales(build_fact_sales(spark, source_dir), FILTER_START, FILTER_END,
                                 list(FILTER_CATEGORIES), [])


def filter_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date range and sorted category and vendor lists offered by the filters."""
    fact = materialize(build_fact_sales(spark, source_dir).select(*MART_FACT_COLUMNS))
    return insights.filter_domains(fact, marts.category_mart(fact), marts.vendor_mart(fact))


# --- audits, cleaning and profiling ---------------------------------------------

# Word searched by the vendor-variant lookup.
VARIANT_NEEDLE = "SPIRITS"


def audit_unmapped_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category names the alias list misses, with line counts and revenue."""
    return audits.audit_unmapped_categories(standardize_sales(spark, source_dir))


def audit_unmapped_vendors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top twenty unmapped vendor names by revenue and their share of the pool."""
    return audits.audit_unmapped_vendors(standardize_sales(spark, source_dir))


def strip_legal_suffix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw vendor spelling without legal-form words."""
    return audits.cleaned_vendor_names(tables.invoice_lines(spark, source_dir))


def primary_vendor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw vendor spelling reduced to its first named firm."""
    return audits.primary_vendor_names(tables.invoice_lines(spark, source_dir))


def find_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw vendor spellings containing a word, with their line counts."""
    return audits.find_variants(tables.invoice_lines(spark, source_dir), VARIANT_NEEDLE)


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: type, filled and NULL counts, distinct values."""
    return profiling.profile_columns(tables.invoice_lines(spark, source_dir))


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent raw vendor spellings."""
    return profiling.value_counts(tables.invoice_lines(spark, source_dir), "vendor_name")


def missing_county_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """City, address and zip code values of lines without a county."""
    return profiling.missing_value_context(tables.invoice_lines(spark, source_dir), "county",
                                           ["city", "address", "zipcode"])


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations among cost, price, bottles, dollars and litres."""
    return profiling.correlation_matrix(tables.invoice_lines(spark, source_dir))


def correlation_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of litres with dollars for sales and for returns."""
    return profiling.correlation_by_type(tables.invoice_lines(spark, source_dir))


# --- data-quality checks ----------------------------------------------------------

CORE_REQUIRED = ("transaction_date", "city", "revenue", "bottles_sold")
STORE_METRICS = ("total_revenue", "total_transactions", "total_bottles_sold",
                 "total_volume_liters")


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw line ids occurring more than once."""
    return quality.check_unique(tables.invoice_lines(spark, source_dir), "invoice_line_no")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core lines missing date, city, revenue or bottles."""
    return quality.check_not_null(core_sales(spark, source_dir), CORE_REQUIRED, "invoice_id")


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core lines whose city or county is blank."""
    return quality.check_not_empty(core_sales(spark, source_dir), ["city", "county"], "invoice_id")


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core lines with revenue outside the accepted range."""
    return quality.check_between(core_sales(spark, source_dir), "revenue", "invoice_id")


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with a negative lifetime metric."""
    return quality.check_non_negative(store_mart(spark, source_dir), STORE_METRICS, "store_id")


def _reconciliation_inputs(fact: DataFrame) -> dict:
    return {
        "vendor_mart": (marts.vendor_mart(fact), marts.VENDOR),
        "county_mart": (marts.county_mart(fact), "county"),
        "category_mart": (marts.category_mart(fact), "category_name_standardized"),
    }


def check_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mart revenue that differs from the fact's by more than a cent."""
    fact = materialize(build_fact_sales(spark, source_dir).select(*MART_FACT_COLUMNS))
    return quality.check_reconciliation(fact, _reconciliation_inputs(fact))


def check_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact vendor-month pairs missing from the vendor mart's grid."""
    fact = materialize(build_fact_sales(spark, source_dir).select(*MART_FACT_COLUMNS))
    return quality.check_grid(fact, marts.vendor_mart(fact), marts.VENDOR)


def check_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current stores of the dimension missing from the store mart."""
    staged = _staged_for_marts(spark, source_dir)
    dim = materialize(history.dim_store(_snapshot(spark, source_dir, staged)))
    return quality.check_coverage(
        dim, marts.store_mart(_fact_from_staged(spark, source_dir, staged), dim))


def check_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores whose churn status disagrees with their inactivity band."""
    return quality.check_churn(store_mart(spark, source_dir))


def check_inactivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores with negative inactivity, beside the latest purchase date."""
    return quality.check_inactivity(materialize(store_mart(spark, source_dir)))


def staged_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the staged table: missing date, store, bottles or revenue; repeated ids."""
    return quality.quality_summary(build.staged_checks(stage_sales(spark, source_dir)))


def run_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every check after a build: violations written, one summary row per check."""
    raw = tables.invoice_lines(spark, source_dir)
    staged = _staged_for_marts(spark, source_dir)
    core = staging.core_sales(staged)
    fact = materialize(_fact_from_staged(spark, source_dir, staged).select(*MART_FACT_COLUMNS, "bottles_sold"))
    dim = materialize(history.dim_store(_snapshot(spark, source_dir, staged)))
    vendor = materialize(marts.vendor_mart(fact))
    county = materialize(marts.county_mart(fact))
    category = materialize(marts.category_mart(fact))
    store = materialize(marts.store_mart(fact, dim))
    checks = build.quality_checks(raw, core, fact, vendor, county, category, dim, store)
    return build.run_quality_suite(checks, new_work_dir(spark, "quality"))


# --- landing, feed pages and the count ledger ---------------------------------------

# Sale month selected by the month slice, and the cursor day of the incremental extract.
SLICE_YEAR, SLICE_MONTH = 2024, 12
EXTRACT_CURSOR = "2025-03-01"


def ingest_feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines parsed from fetched feed pages, one per line id."""
    return feed.ingest_feed_pages(tables.feed_pages(spark, source_dir))


def fetch_feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page of the feed with its body, asked for up to three times; stored attempts answer for the server."""
    pages = tables.feed_pages(spark, source_dir)
    return fetching.fetch_pages(pages, fetching.recorded_source(pages)).drop("page_id", "fetched_at")


def load_alias_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both alias lists, kept as CSV files, as one lookup table; unusable entries are stored apart."""
    folder, entries = new_work_dir(spark, "aliases"), []
    for alias_list, canonical in (("vendor", "canonical_vendor_name"), ("category", "canonical_category")):
        table = tables.read_table(spark, source_dir, f"{alias_list}_aliases")
        aliases.write_alias_csv(table, f"{folder}/{alias_list}")
        stored = aliases.read_alias_csv(spark, f"{folder}/{alias_list}", table.schema)
        entries.append(aliases.alias_entries(stored, alias_list, f"raw_{alias_list}_name", canonical))
    both = entries[0].unionByName(entries[1])
    both.where(~F.col("is_usable")).drop("is_usable").write.parquet(f"{folder}/set_aside")
    return aliases.alias_lookup(both)


def feed_page_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages (month, page_number) attempted but never fetched usably, to plan re-fetches."""
    return feed.missing_pages(tables.feed_pages(spark, source_dir))


def land_raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed raw table after landing all lines: newest version per line."""
    target = new_work_dir(spark, "landed")
    landing.land_batch(spark, tables.invoice_lines(spark, source_dir), target)
    return landing.read_landed(spark, target)


def month_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of one calendar month."""
    return landing.month_slice(tables.invoice_lines(spark, source_dir), SLICE_YEAR, SLICE_MONTH)


def cursor_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines dated on or after the extract cursor."""
    return landing.cursor_extract(tables.invoice_lines(spark, source_dir), EXTRACT_CURSOR)


def union_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines followed by lines parsed from feed pages."""
    return landing.union_batches(tables.invoice_lines(spark, source_dir),
                                 ingest_feed_pages(spark, source_dir))


def expected_count_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest expected source count per month beside the landed lines."""
    return ledger.expected_count_ledger(tables.count_checks(spark, source_dir),
                                        tables.invoice_lines(spark, source_dir))


# --- incremental refreshes ------------------------------------------------------------

# Loads before this id form the first run of the incremental jobs; later loads the second.
FIRST_RUN_BEFORE_LOAD = "1743465600"


def incremental_stage_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged table built in two incremental runs by load id; equals a rebuild."""
    raw = tables.invoice_lines(spark, source_dir)
    target = new_work_dir(spark, "staged")
    build.refresh_staged(spark, raw.where(raw.load_id < FIRST_RUN_BEFORE_LOAD), target)
    build.refresh_staged(spark, raw, target)
    return build.read_staged(spark, target)


def _to_fact(spark: SparkSession, source_dir: str):
    lists = tables.vendor_aliases(spark, source_dir), tables.category_aliases(spark, source_dir)
    return lambda staged: fact_plan.fact_from_staged(staged, *lists)


def _refreshed_fact(spark: SparkSession, source_dir: str) -> tuple[str, str]:
    """Paths of the staged table and the fact after two incremental runs."""
    raw, work = tables.invoice_lines(spark, source_dir), new_work_dir(spark, "refreshes")
    staged, fact = f"{work}/staged", f"{work}/fact"
    for loads in (raw.where(raw.load_id < FIRST_RUN_BEFORE_LOAD), raw):
        build.refresh_staged(spark, loads, staged)
        build.refresh_fact(spark, staged, fact, _to_fact(spark, source_dir))
    return staged, fact


def incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact refreshed from new loads with the ten-day lookback merge."""
    staged, fact = _refreshed_fact(spark, source_dir)
    return build.read_fact(spark, fact, _to_fact(spark, source_dir)(build.read_staged(spark, staged)).schema)


def repair_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that the ten-day lookback left missing or outdated in the stored fact, which is mended."""
    staged, fact = _refreshed_fact(spark, source_dir)
    # The first run built the whole fact, so only lines landed since can be wrong.
    landed_since = build.read_staged(spark, staged).where(F.col("load_id") >= FIRST_RUN_BEFORE_LOAD)
    return repairs.repair_fact(spark, fact, _to_fact(spark, source_dir)(landed_since))


def restandardize_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue that moves between vendors when the spacing entries join the alias list; the stored fact follows."""
    new = tables.vendor_aliases(spark, source_dir)
    old = new.where(~F.col("notes").eqNullSafe("Spacing"))
    with small_splits(spark):
        staged = materialize(build.stage_by_month(tables.invoice_lines(spark, source_dir)).select(*staging.STAGED_COLUMNS))
    fact = fact_plan.fact_sales(standardize.standardize_sales(
        staging.core_sales(staged), old, tables.category_aliases(spark, source_dir)))
    target = new_work_dir(spark, "fact")
    build.save_table(fact, target, ["sales_month"], dealt=True)
    return repairs.restandardize_vendors(spark, target, staged, fact.schema, old, new)


def restated_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's revenue as first landed and after corrections."""
    return revisions.restated_revenue(tables.invoice_lines(spark, source_dir))


def lookback_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and corrected lines that an incremental refresh misses with each length of lookback."""
    return landing_reviews.lookback_coverage(tables.invoice_lines(spark, source_dir))


def lost_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that staging cannot read, with the lines that lose them."""
    return landing_reviews.lost_values(tables.invoice_lines(spark, source_dir))


def _landed_history(spark: SparkSession, source_dir: str, work: str) -> tuple[str, str, str]:
    """Paths of the landed table, the staged table and the fact, with all invoice lines in them."""
    landed, staged, fact = f"{work}/landed", f"{work}/staged", f"{work}/fact"
    landing.land_batch(spark, tables.invoice_lines(spark, source_dir), landed)
    build.refresh_staged(spark, landing.read_landed(spark, landed), staged, landed=True)
    build.refresh_fact(spark, staged, fact, _to_fact(spark, source_dir))
    return landed, staged, fact


def refetch_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines added, corrected or withdrawn by months that are fetched again; all stored tables follow."""
    work, pages = new_work_dir(spark, "refetch"), tables.feed_pages(spark, source_dir)
    stored = _landed_history(spark, source_dir, work)
    fetched = fetching.fetch_pages(pages, fetching.latest_source(pages), store=f"{work}/pages")
    months = build.save_table(refetch.month_states(fetched), f"{work}/months")        # reports incomplete months
    complete = [r["month"] for r in months.where("missing_pages = 0").collect()]
    load_id = monthly.load_id_after(pages, landing.read_landed(spark, stored[0]))
    return refetch.apply_refetch(spark, feed.ingest_feed_pages(fetched), complete, load_id, *stored,
                                 _to_fact(spark, source_dir))


def refresh_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month of the four marts moved when new, late and corrected loads came in."""
    raw, folder = tables.invoice_lines(spark, source_dir), new_work_dir(spark, "marts")
    versions = [mart_refresh.refresh_marts(spark, loads, folder, _to_fact(spark, source_dir),
                                           tables.store_versions(spark, source_dir), SNAPSHOT_RUN_AT)
                for loads in (raw.where(raw.load_id < FIRST_RUN_BEFORE_LOAD), raw)]
    return mart_refresh.mart_movements(*[mart_refresh.read_marts(spark, folder, v) for v in versions])


# --- builds ---------------------------------------------------------------------------------

def full_refresh_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table rebuilt from raw lines in dependency order, with all checks."""
    return build.full_refresh_build(
        spark, tables.invoice_lines(spark, source_dir), tables.vendor_aliases(spark, source_dir),
        tables.category_aliases(spark, source_dir), tables.store_versions(spark, source_dir),
        new_work_dir(spark, "build"), SNAPSHOT_RUN_AT)


def serving_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five column subsets the dashboards read, as temporary views."""
    staged = _staged_for_marts(spark, source_dir)
    fact = _fact_from_staged(spark, source_dir, staged)
    dim = history.dim_store(_snapshot(spark, source_dir, staged))
    views = build.serving_views(fact, materialize(marts.store_mart(fact, dim)),
                                marts.category_mart(fact), marts.vendor_mart(fact),
                                marts.county_mart(fact))
    rows = None
    for name, view in views.items():
        one = view.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), F.lit(", ".join(view.columns)).alias("columns"), "rows")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def update_count_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored count ledger after a new round of checks: each month keeps only its latest check."""
    merged = ledger.update_count_ledger(tables.read_table(spark, source_dir, "count_ledger"),
                                        tables.count_checks(spark, source_dir))
    return build.save_table(merged, f"{new_work_dir(spark, 'ledger')}/count_ledger")


def growth_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's monthly revenue change, split into a volume part and a price part."""
    return insights.growth_drivers(category_mart(spark, source_dir))


def anomaly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category months whose revenue departs unusually far from trend and season."""
    return insights.anomaly_report(materialize(category_mart(spark, source_dir)))


def forecast_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's revenue for the coming three months, with the typical error of past forecasts."""
    return insights.forecast_categories(materialize(category_mart(spark, source_dir)))


def rebuild_store_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store versions dated by sale day, with the changes that monthly snapshots miss or date late."""
    return history.rebuild_history(stage_sales(spark, source_dir))


def suggest_vendor_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed alias-list entry for every vendor name that the list fails to map."""
    return audits.suggest_vendor_aliases(standardize_sales(spark, source_dir))


def run_mart_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violation counts of the county and store mart checks; the violating rows are stored."""
    fact = materialize(build_fact_sales(spark, source_dir).select(
        "invoice_id", "store_id", "county", "sales_month", "revenue", "volume_liters_sold"))
    return build.run_mart_checks(fact, marts.county_mart(fact), materialize(store_mart(spark, source_dir)),
                                 new_work_dir(spark, "mart-checks"))


# --- streaming -------------------------------------------------------------------------------

def stream_land_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines landed continuously from a file stream."""
    work = new_work_dir(spark, "stream-landing")
    lines = streaming.file_stream(spark, stream_path(source_dir, "invoice_lines"), tables.RAW_SCHEMA)
    with small_splits(spark):       # a stream reads its files by the settings of the session it was defined in
        streaming.stream_land_lines(spark, lines, f"{work}/landed", f"{work}/_checkpoint").awaitTermination()
    return landing.read_landed(spark, f"{work}/landed")


def stream_feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed pages parsed continuously; current raw lines per line id."""
    work = new_work_dir(spark, "stream-feed")
    pages = streaming.file_stream(spark, stream_path(source_dir, "feed_pages"), tables.FEED_PAGE_SCHEMA)
    streaming.stream_feed_pages(spark, pages, f"{work}/pages", f"{work}/seen",
                                f"{work}/_checkpoint").awaitTermination()
    return streaming.read_feed_lines(spark, f"{work}/pages")


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily net revenue and line counts kept current from a stream of lines."""
    work = new_work_dir(spark, "stream-daily")
    lines = streaming.file_stream(spark, stream_path(source_dir, "invoice_lines"), tables.RAW_SCHEMA)
    with small_splits(spark):
        streaming.stream_daily_revenue(spark, lines, f"{work}/latest", f"{work}/daily",
                                       f"{work}/_checkpoint").awaitTermination()
    return streaming.read_daily(spark, f"{work}/daily")


# --- calendars and the monthly close ----------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar over the whole years spanned by the sale days."""
    return calendar.dim_date(build_fact_sales(spark, source_dir))


def dim_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month calendar derived from the day calendar."""
    return calendar.dim_month(dim_date(spark, source_dir))


def monthly_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close the latest fetched month on top of the landed history."""
    pages = tables.feed_pages(spark, source_dir)
    work = new_work_dir(spark, "monthly-close")
    landed, staged, fact = _landed_history(spark, source_dir, work)
    month = pages.agg(F.max("month")).first()[0]
    fetched = fetching.fetch_pages(pages.where(F.col("month") == month), fetching.latest_source(pages), store=f"{work}/pages")
    return monthly.monthly_close(
        spark, month, fetched, landed, staged, fact, tables.vendor_aliases(spark, source_dir),
        tables.category_aliases(spark, source_dir), tables.store_versions(spark, source_dir),
        tables.read_table(spark, source_dir, "count_ledger"), tables.count_checks(spark, source_dir), f"{work}/close")
