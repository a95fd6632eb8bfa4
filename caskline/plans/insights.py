"""Dashboard analyses over the fact and the marts.

Each function returns a DataFrame; nothing is collected except single
aggregate values (a mean, a total) that are folded back in as literals.
Orderings carry an explicit tie-break on the entity name so results are
deterministic.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.casts import safe_divide
from caskline.operators.materialize import materialize, scalar
from caskline.operators.ranking import rank_and_running_sum
from caskline.operators.timeseries import MONTH, dense_grid, month_range

CATEGORY = "category_name_standardized"
VENDOR = "vendor_name_standardized"
UNASSIGNED = "UNASSIGNED"
# Stores whose revenue lies more than this below the mean store revenue are high risk.
RISK_THRESHOLD = -20000.0


# --- executive overview -----------------------------------------------------

def executive_kpis(fact: DataFrame) -> DataFrame:
    """Net revenue, litres and the unweighted mean line unit price of the whole period."""
    return fact.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("volume_liters_sold"), F.lit(0.0)).alias("total_volume"),
        F.avg("avg_unit_price").alias("avg_unit_price"),
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Net revenue per sale day (0 when every revenue of the day is NULL)."""
    return (fact.where(F.col("transaction_date").isNotNull())
                .groupBy("transaction_date")
                .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("daily_revenue")))


def daily_moving_average(fact: DataFrame, n: int = 7) -> DataFrame:
    """Daily revenue and its mean over this and the ``n - 1`` previous observed days.

    The window runs over one row per calendar day, a set bounded by the
    calendar rather than by the data volume.
    """
    w = Window.orderBy("transaction_date").rowsBetween(-(n - 1), 0)
    return (daily_revenue(fact)
            .withColumn("moving_avg_7", F.when(F.count(F.lit(1)).over(w) == n,
                                               F.avg("daily_revenue").over(w))))


# --- categories --------------------------------------------------------------

def category_revenue(category_mart: DataFrame) -> DataFrame:
    """Whole-period revenue per category (groups merged), largest first."""
    return (category_mart.where(F.col(CATEGORY).isNotNull())
            .groupBy(CATEGORY).agg(F.sum("total_revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc(CATEGORY)))


def category_kpis(category_mart: DataFrame) -> DataFrame:
    """Top category by whole-period revenue and the mean MoM growth over all rows."""
    per_name = (category_mart.groupBy(CATEGORY).agg(
        F.sum("total_revenue").alias("rev"),
        F.sum("mom_growth_pct").alias("mom_sum"),
        F.count("mom_growth_pct").alias("mom_n")))
    rank_key = F.when(F.col(CATEGORY).isNotNull(), F.struct(
        F.col("rev").isNull().alias("no_rev"), (-F.col("rev")).alias("neg_rev"),
        F.col(CATEGORY).alias("name")))
    return per_name.agg(
        F.min_by(CATEGORY, rank_key).alias("top_category"),
        safe_divide(F.sum("mom_sum"), F.sum("mom_n")).alias("avg_mom_growth"),
    )


def category_momentum(category_mart: DataFrame) -> DataFrame:
    """Mean MoM growth per category, descending with NULLs last."""
    return (category_mart.where(F.col(CATEGORY).isNotNull())
            .groupBy(CATEGORY).agg(F.avg("mom_growth_pct").alias("avg_mom_growth"))
            .orderBy(F.desc_nulls_last("avg_mom_growth"), F.asc(CATEGORY)))


def category_trends(category_mart: DataFrame, selected: Sequence[str] | None = None,
                    k: int = 5) -> DataFrame:
    """Monthly series of the chosen categories; by default the first month's top ``k``."""
    cols = [MONTH, CATEGORY, "category_group", "total_revenue"]
    if selected is not None:
        return category_mart.where(F.col(CATEGORY).isin(list(selected))).select(*cols)
    first_seen = (category_mart.where(F.col(CATEGORY).isNotNull())
                  .groupBy(CATEGORY)
                  .agg(F.min(F.struct(
                      F.col(MONTH).alias("m"),
                      F.col("total_revenue").isNull().alias("no_rev"),
                      (-F.col("total_revenue")).alias("neg_rev"),
                      F.col(CATEGORY).alias("name"))).alias("first"))
                  .orderBy("first").limit(k).select(CATEGORY))
    # At most k rows, so the broadcast is bounded.
    return (category_mart.join(F.broadcast(first_seen), CATEGORY, "left_semi").select(*cols))


def growth_matrix(category_mart: DataFrame) -> DataFrame:
    """Category x month mean MoM growth in long form; all-NULL cells are absent."""
    return (category_mart
            .where(F.col(CATEGORY).isNotNull() & F.col("mom_growth_pct").isNotNull())
            .groupBy(CATEGORY, MONTH)
            .agg(F.avg("mom_growth_pct").alias("mean_mom_growth")))


# --- vendors -----------------------------------------------------------------

def vendor_totals(vendor_mart: DataFrame) -> DataFrame:
    """Whole-period revenue per vendor of the vendor mart."""
    return vendor_mart.groupBy(VENDOR).agg(F.sum("total_revenue").alias("total_revenue"))


def overall_hhi(vendor_mart: DataFrame, entity: str = VENDOR) -> DataFrame:
    """Whole-period concentration: sum of squared totals over the squared sum."""
    totals = vendor_mart.groupBy(entity).agg(F.sum("total_revenue").alias("x"))
    return totals.agg(safe_divide(F.sum(F.col("x") * F.col("x")),
                                  F.sum("x") * F.sum("x")).alias("hhi"))


def top_vendors(vendor_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest whole-period revenue, ranked from 1."""
    top = (vendor_totals(vendor_mart)
           .orderBy(F.desc_nulls_last("total_revenue"), F.asc(VENDOR)).limit(k))
    w = Window.orderBy(F.desc_nulls_last("total_revenue"), F.asc(VENDOR))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), VENDOR, "total_revenue")


def vendor_pareto(vendor_mart: DataFrame) -> DataFrame:
    """Vendors by revenue with rank and cumulative share of all revenue."""
    totals = materialize(vendor_totals(vendor_mart))
    grand = scalar(totals, F.sum("total_revenue"))
    ranked = rank_and_running_sum(
        totals, [F.desc_nulls_last("total_revenue"), F.asc(VENDOR)], "total_revenue")
    cum = (safe_divide(F.col("running_sum"), F.lit(grand)) if grand
           else F.lit(None).cast("double"))
    return ranked.select("rank", VENDOR, "total_revenue", cum.alias("cum_pct"))


def vendor_scorecard(vendor_mart: DataFrame) -> DataFrame:
    """Per vendor: revenue, rank, cumulative share, mean share, active months, latest growth."""
    pareto = vendor_pareto(vendor_mart)
    stats = vendor_mart.groupBy(VENDOR).agg(
        F.avg("revenue_share").alias("avg_revenue_share"),
        F.count(F.when(F.col("transaction_count") > 0, F.lit(1))).alias("months_active"),
        F.max_by("mom_growth_pct", MONTH).alias("latest_mom_growth"),
    )
    return (pareto.join(stats, VENDOR, "inner")
            .select(VENDOR, "total_revenue", "rank", "cum_pct", "avg_revenue_share",
                    "months_active", "latest_mom_growth"))


# --- counties ----------------------------------------------------------------

def county_kpis(county_mart: DataFrame) -> DataFrame:
    """Leading county, counties covered and the revenue share without a county."""
    per = county_mart.groupBy("county").agg(F.sum("total_revenue").alias("rev"))
    assigned = F.col("county") != F.lit(UNASSIGNED)
    lead_key = F.when(assigned & F.col("county").isNotNull(), F.struct(
        F.col("rev").isNull().alias("no_rev"), (-F.col("rev")).alias("neg_rev"),
        F.col("county").alias("name")))
    total = F.sum("rev")
    unassigned = F.sum(F.when(~assigned, F.col("rev")))
    leakage = F.when((total > 0) & unassigned.isNotNull(), unassigned / total).otherwise(F.lit(0.0))
    return per.agg(
        F.min_by("county", lead_key).alias("leading_county"),
        F.count_distinct(F.when(assigned, F.col("county"))).alias("counties_covered"),
        leakage.alias("leakage"),
    )


def county_revenue(county_mart: DataFrame) -> DataFrame:
    """Whole-period revenue per county with a known location, largest first."""
    return (county_mart.where(F.col("county") != F.lit(UNASSIGNED))
            .groupBy("county").agg(F.sum("total_revenue").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue"), F.asc("county")))


def approx_active_stores(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct stores per county and month on the county grid."""
    cells = materialize(fact.where(F.col(MONTH).isNotNull())
                        .groupBy("county", MONTH)
                        .agg(F.approx_count_distinct("store_id", rsd).alias("approx_active_stores")))
    first, last = month_range(cells)
    grid = dense_grid(cells, "county", first, last, ["approx_active_stores"])
    return grid.select("county", MONTH, F.col("approx_active_stores").cast("bigint"))


# --- stores ------------------------------------------------------------------

def store_kpis(store_mart: DataFrame) -> DataFrame:
    """Number of stores and mean store revenue."""
    return store_mart.agg(F.count_distinct("store_id").alias("store_count"),
                          F.avg("total_revenue").alias("avg_store_revenue"))


def top_stores(store_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the largest lifetime revenue."""
    order = [F.desc_nulls_last("total_revenue"), F.asc("store_id")]
    top = store_mart.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "store_id", "store_name", "total_revenue")


def revenue_per_liter(store_mart: DataFrame) -> DataFrame:
    """Stores with revenue per litre; NULL when either side is NULL or no litres were sold."""
    return store_mart.withColumn("revenue_per_liter",
                                 safe_divide("total_revenue", "total_volume_liters"))


def store_efficiency(store_mart: DataFrame) -> DataFrame:
    """Revenue per litre per store and the unweighted mean of those ratios."""
    per = materialize(revenue_per_liter(store_mart).select("store_id", "revenue_per_liter"))
    mean = scalar(per, F.avg("revenue_per_liter"))
    return per.withColumn("mean_efficiency", F.lit(mean).cast("double"))


def top_efficient_stores(store_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest revenue per litre."""
    order = [F.desc("revenue_per_liter"), F.asc("store_id")]
    top = (revenue_per_liter(store_mart).where(F.col("revenue_per_liter").isNotNull())
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "store_id", "store_name", "total_revenue", "revenue_per_liter")


def with_variance(store_mart: DataFrame) -> DataFrame:
    """Store revenue minus the mean non-NULL store revenue."""
    stores = materialize(store_mart)
    mean = scalar(stores, F.avg("total_revenue"))
    return stores.withColumn("variance", F.col("total_revenue") - F.lit(mean).cast("double"))


def revenue_risk(store_mart: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Stores whose revenue lies strictly more than ``-threshold`` below the mean."""
    return (with_variance(store_mart).where(F.col("variance") < threshold)
            .select("store_id", "store_name", "county", "total_revenue", "variance"))


def store_health_report(store_mart: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    """Revenue, churn stage, risk flag and efficiency per store."""
    stores = revenue_per_liter(with_variance(store_mart))
    return stores.select(
        "store_id", "store_name", "county", "total_revenue", "churn_status", "churn_stage",
        "variance", F.coalesce(F.col("variance") < threshold, F.lit(False)).alias("high_risk"),
        "revenue_per_liter")


# --- dashboard filters --------------------------------------------------------

def filter_sales(fact: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None, categories: Sequence[str] | None = None,
                 vendors: Sequence[str] | None = None) -> DataFrame:
    """Inclusive date range and membership filters; an empty vendor list means no filter,
    an empty category choice gives no rows."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("transaction_date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("transaction_date") <= F.lit(end).cast("date"))
    if start is not None or end is not None:
        cond = cond & F.col("transaction_date").isNotNull()
    if categories is not None:
        chosen = F.col(CATEGORY).isin(list(categories)) if categories else F.lit(False)
        cond = cond & chosen
    if vendors:
        cond = cond & F.col(VENDOR).isin(list(vendors))
    return fact.where(cond)


def filter_domains(fact: DataFrame, category_mart: DataFrame,
                   vendor_mart: DataFrame) -> DataFrame:
    """Date range of the fact and sorted category and vendor lists, in one aggregate."""
    dates = fact.select(F.col("transaction_date").alias("d"),
                        F.lit(None).cast("string").alias("c"),
                        F.lit(None).cast("string").alias("v"))
    cats = category_mart.select(F.lit(None).cast("date").alias("d"),
                                F.col(CATEGORY).alias("c"),
                                F.lit(None).cast("string").alias("v")).distinct()
    vens = vendor_mart.select(F.lit(None).cast("date").alias("d"),
                              F.lit(None).cast("string").alias("c"),
                              F.col(VENDOR).alias("v")).distinct()
    return dates.unionByName(cats).unionByName(vens).agg(
        F.min("d").alias("min_date"),
        F.max("d").alias("max_date"),
        F.sort_array(F.collect_set("c")).alias("categories"),
        F.sort_array(F.collect_set("v")).alias("vendors"),
    )


def growth_drivers(category_mart: DataFrame) -> DataFrame:
    """Revenue change of each category month against the one before it, as volume and price effects.

    Volume counts at the earlier price per litre, price at this month's volume, so both add up.
    """
    keys = ["category_group", "category_name_standardized"]
    before = Window.partitionBy(*keys).orderBy("sales_month")
    priced = category_mart.select(*keys, "sales_month", "total_revenue", "total_volume",
                                  safe_divide("total_revenue", "total_volume").alias("price_per_liter"))
    last = {c: F.lag(c).over(before) for c in ("total_revenue", "total_volume", "price_per_liter")}
    return priced.select(
        *keys, "sales_month", "price_per_liter",
        (F.col("total_revenue") - last["total_revenue"]).alias("revenue_change"),
        ((F.col("total_volume") - last["total_volume"]) * last["price_per_liter"]).alias("volume_effect"),
        ((F.col("price_per_liter") - last["price_per_liter"]) * F.col("total_volume")).alias("price_effect"))


def _neighbour_trend(value: str, keys: list[str]) -> Column:
    """Median of the two months before and the two after; NULL with fewer than two of them."""
    in_order = Window.partitionBy(*keys).orderBy("sales_month")
    near = F.sort_array(F.array_compact(F.array(*[F.lag(value, k).over(in_order) for k in (-2, -1, 1, 2)])))
    middle = [F.get(near, F.floor((F.size(near) + k) / 2).cast("int")) for k in (-1, 0)]
    return F.when(F.size(near) > 1, (middle[0] + middle[1]) / 2)


def anomaly_report(category_mart: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Category months whose revenue lies unusually far from trend and season, furthest first.

    The season is what the median category did against its neighbouring months (with fewer than
    three categories: nothing).  The trend is the median of a month's neighbours without their
    season, so a month never hides its own jump.  ``score`` is the relative departure in units of
    the category's usual departure, at least 5%.  Months with fewer than two neighbours, or with a
    trend or season of zero or less, are not judged.
    """
    keys = ["category_group", "category_name_standardized"]
    same_month = Window.partitionBy("sales_month")
    judged = (category_mart.select(*keys, "sales_month", "total_revenue")
              .withColumn("_near", _neighbour_trend("total_revenue", keys))
              .withColumn("_ratio", F.when(F.col("_near") > 0, F.col("total_revenue") / F.col("_near")))
              .withColumn("_season", F.when(F.count("_ratio").over(same_month) > 2, F.median("_ratio").over(same_month))
                          .otherwise(F.lit(1.0)))
              .withColumn("_plain", F.when(F.col("_season") > 0, F.col("total_revenue") / F.col("_season")))
              .withColumn("_trend", _neighbour_trend("_plain", keys))
              .where((F.col("_trend") > 0) & F.col("_plain").isNotNull())
              .withColumn("_departure", F.col("_plain") / F.col("_trend") - 1))
    # 1.4826 turns a median absolute departure into a standard deviation.
    usual = 1.4826 * F.median(F.abs("_departure")).over(Window.partitionBy(*keys))
    scored = judged.withColumn("score", F.col("_departure") / F.greatest(usual, F.lit(0.05)))
    return (scored.where(F.abs("score") > threshold)
            .select(*keys, "sales_month", "total_revenue", (F.col("_trend") * F.col("_season")).alias("expected_revenue"),
                    "score")
            .orderBy(F.abs("score").desc(), *keys, "sales_month"))


def forecast_categories(category_mart: DataFrame, months: int = 3) -> DataFrame:
    """Revenue of each category in the months after the mart's last one: latest trend times season.

    ``typical_error`` is the mean absolute miss of the same forecast made for each past month from
    the months before it.  Without a season for a calendar month the forecast is NULL.
    """
    keys = ["category_group", "category_name_standardized"]
    last = scalar(category_mart, F.max(MONTH))
    before = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(Window.unboundedPreceding, -1)
    same_before = (Window.partitionBy(*keys, F.month(MONTH)).orderBy(MONTH)
                   .rowsBetween(Window.unboundedPreceding, -1))
    season_then = safe_divide(F.avg("total_revenue").over(same_before), F.avg("total_revenue").over(before))
    trend_then = F.lag("trend_revenue").over(Window.partitionBy(*keys).orderBy(MONTH))
    missed = category_mart.withColumn("_miss", F.abs(F.col("total_revenue") - trend_then * season_then))

    ahead = [F.add_months(F.lit(last).cast("date"), k) for k in range(1, months + 1)]
    season = [F.max(F.when(F.month(MONTH) == F.month(m), F.col("seasonal_index"))) for m in ahead]
    per_category = missed.groupBy(*keys).agg(
        F.max_by("trend_revenue", MONTH).alias("_trend"), F.avg("_miss").alias("typical_error"),
        F.array(*[F.struct(m.alias(MONTH), s.alias("_season")) for m, s in zip(ahead, season)]).alias("_ahead"))
    return (per_category.select(*keys, "_trend", "typical_error", F.inline("_ahead"))
            .select(*keys, MONTH, (F.col("_trend") * F.col("_season")).alias("forecast_revenue"), "typical_error"))
