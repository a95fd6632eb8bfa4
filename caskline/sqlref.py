"""Reference SQL for testing the jobs against an independent engine.

Each job that can be stated in plain SQL has a ``<job>.sql`` file in the
``sql`` folder beside its code.  A file is one SELECT over the raw tables and
over upstream jobs by name; ``reference_sql`` inlines the upstream jobs as
CTEs so the result runs standalone on any engine where the raw tables are
registered as views (the files use DuckDB's dialect).
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent

# Upstream jobs each reference query reads by name.
DEPENDS: dict[str, list[str]] = {
    "stage_sales": [],
    "core_sales": ["stage_sales"],
    "standardize_sales": ["core_sales"],
    "build_fact_sales": ["standardize_sales"],
    "mapping_conflicts": [],
    "latest_store": ["stage_sales"],
    "snapshot_store_history": ["latest_store"],
    "dim_store": ["snapshot_store_history"],
    "vendor_mart": ["build_fact_sales"],
    "county_mart": ["build_fact_sales"],
    "category_mart": ["build_fact_sales"],
    "store_mart": ["build_fact_sales", "dim_store"],
    "executive_kpis": ["build_fact_sales"],
    "daily_moving_average": ["build_fact_sales"],
    "category_revenue": ["category_mart"],
    "category_kpis": ["category_mart"],
    "category_momentum": ["category_mart"],
    "category_trends": ["category_mart"],
    "growth_matrix": ["category_mart"],
    "overall_vendor_hhi": ["vendor_mart"],
    "top_vendors": ["vendor_mart"],
    "vendor_pareto": ["vendor_mart"],
    "vendor_scorecard": ["vendor_mart"],
    "county_kpis": ["county_mart"],
    "county_revenue": ["county_mart"],
    "store_kpis": ["store_mart"],
    "top_stores": ["store_mart"],
    "store_efficiency": ["store_mart"],
    "top_efficient_stores": ["store_mart"],
    "revenue_risk": ["store_mart"],
    "store_health_report": ["store_mart"],
    "filter_sales": ["build_fact_sales"],
    "filter_domains": ["build_fact_sales", "category_mart", "vendor_mart"],
    "audit_unmapped_categories": ["standardize_sales"],
    "audit_unmapped_vendors": ["standardize_sales"],
    "strip_legal_suffix": [],
    "primary_vendor": [],
    "find_variants": [],
    "profile_columns": [],
    "value_counts": [],
    "missing_county_context": [],
    "correlation_by_type": [],
    "correlation_matrix": [],
    "check_unique": [],
    "check_not_null": ["core_sales"],
    "check_not_empty": ["core_sales"],
    "check_between": ["core_sales"],
    "check_non_negative": ["store_mart"],
    "check_grid": ["build_fact_sales", "vendor_mart"],
    "check_coverage": ["dim_store", "store_mart"],
    "check_churn": ["store_mart"],
    "check_inactivity": ["store_mart"],
    "check_reconciliation": ["build_fact_sales", "vendor_mart", "county_mart", "category_mart"],
    "staged_quality_checks": ["stage_sales"],
    "run_quality_suite": ["check_unique", "check_not_null", "check_not_empty", "check_between",
                          "check_non_negative", "check_reconciliation", "check_grid",
                          "check_coverage", "check_churn", "check_inactivity"],
    "dim_date": ["build_fact_sales"],
    "dim_month": ["dim_date"],
    "ingest_feed_pages": [],
    "feed_page_gaps": [],
    "land_raw_lines": [],
    "month_slice": [],
    "cursor_extract": [],
    "union_batches": ["ingest_feed_pages"],
    "expected_count_ledger": [],
    "incremental_stage_sales": ["stage_sales"],
    "fetch_feed_pages": [],
    "load_alias_lists": [],
    "lookback_coverage": [],
    "lost_values": ["stage_sales"],
    "refetch_months": ["land_raw_lines", "ingest_feed_pages"],
    "restandardize_fact": ["core_sales"],
    "restated_revenue": [],
    "forecast_categories": ["category_mart"],
    "rebuild_store_history": ["stage_sales"],
    "suggest_vendor_aliases": ["standardize_sales"],
    "store_version_sales": ["dim_store", "stage_sales"],
    "stream_land_lines": ["land_raw_lines"],
    "stream_feed_pages": ["ingest_feed_pages"],
    "stream_daily_revenue": ["stage_sales"],
}


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("sql/*.sql")}


def available() -> list[str]:
    """Names of jobs with reference SQL."""
    return sorted(n for n in _files() if n in DEPENDS)


def query_text(name: str) -> str:
    """The SELECT of one reference file, without upstream jobs."""
    return _files()[name].read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in DEPENDS.get(name, []):
        _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def reference_sql(name: str) -> str:
    """Standalone SQL for ``name`` with all upstream jobs inlined as CTEs."""
    chain = _order(name, [])
    upstream = chain[:-1]
    body = query_text(name)
    if not upstream:
        return body
    ctes = ",\n".join(f"{n} AS (\n{query_text(n)}\n)" for n in upstream)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
