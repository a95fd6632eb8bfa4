"""The four marts built on the sales fact.

- ``vendor_mart`` and ``county_mart``: dense entity-by-month grids with market
  share, growth and a monthly Herfindahl index; the county mart adds active
  stores and a pooled seasonality index.
- ``category_mart``: observed months only, with growth, a 3-row rolling trend,
  a per-category seasonal index and a trend-times-season decomposition.
- ``store_mart``: lifetime metrics, inactivity and churn stage per current store.

Aggregated monthly cells are checkpointed once: the month range is read from
them, and every later window runs on them instead of on sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.casts import safe_divide
from caskline.operators.materialize import materialize, scalar
from caskline.operators.timeseries import (
    decompose,
    dense_grid,
    exact_sum,
    market_share,
    month_range,
    monthly_hhi,
    monthly_metrics,
    period_growth,
    pooled_seasonality,
    rolling_trend,
    seasonal_index,
)

VENDOR = "vendor_name_standardized"
CATEGORY_KEYS = ["category_group", "category_name_standardized"]

VENDOR_MART_COLUMNS = [
    "sales_month", VENDOR, "total_revenue", "total_volume", "transaction_count",
    "state_total_revenue", "state_total_volume", "revenue_share", "volume_share",
    "prev_month_revenue", "prev_year_revenue", "mom_growth_pct", "yoy_growth_pct",
    "revenue_share_squared", "hhi_index",
]
COUNTY_MART_COLUMNS = [
    "sales_month", "county", "total_revenue", "total_volume", "transaction_count",
    "active_stores", "state_total_revenue", "state_total_volume", "revenue_share",
    "volume_share", "prev_month_revenue", "prev_year_revenue", "mom_growth_pct",
    "yoy_growth_pct", "seasonality_index", "revenue_share_squared", "hhi_index",
]
CATEGORY_MART_COLUMNS = [
    "sales_month", "category_name_standardized", "category_group", "total_revenue",
    "total_volume", "transaction_count", "prev_month_revenue", "prev_year_revenue",
    "mom_growth_pct", "yoy_growth_pct", "trend_revenue", "seasonal_index",
    "expected_revenue", "residual_revenue",
]
STORE_MART_COLUMNS = [
    "store_id", "store_name", "county", "city", "total_transactions", "total_revenue",
    "total_bottles_sold", "total_volume_liters", "first_purchase_date", "last_purchase_date",
    "active_days", "avg_order_value", "revenue_per_active_day", "avg_transactions_per_day",
    "repeat_purchase_intensity", "category_diversity", "vendor_diversity", "inactivity_days",
    "churn_status", "churn_stage",
]

# Inactivity bands in days and the churn stages they map to.
CHURN_BANDS = ((30, "ACTIVE", 1), (60, "AT_RISK_30_60", 2), (90, "AT_RISK_60_90", 3))
CHURNED = ("CHURNED_90_PLUS", 4)
NO_ACTIVITY = ("NO_ACTIVITY", 0)


def _grid_mart(cells: DataFrame, entity: str, with_stores: bool) -> DataFrame:
    first, last = month_range(cells)
    metrics = ["total_revenue", "total_volume", "transaction_count"]
    if with_stores:
        metrics.append("active_stores")
    grid = dense_grid(cells, entity, first, last, metrics)
    # Both per-month windows first, so they share one exchange; then the per-entity lags.
    return period_growth(monthly_hhi(market_share(grid)), [entity])


def vendor_cells(fact: DataFrame) -> DataFrame:
    """Revenue, litres and lines per vendor and month."""
    return monthly_metrics(fact, [VENDOR])


def county_cells(fact: DataFrame) -> DataFrame:
    """Revenue, litres, lines and active stores per county and month."""
    return monthly_metrics(fact, ["county"], with_stores=True)


def category_cells(fact: DataFrame) -> DataFrame:
    """Revenue, litres and lines per category and month."""
    return monthly_metrics(fact, CATEGORY_KEYS)


def vendor_mart_of(cells: DataFrame) -> DataFrame:
    """The vendor mart from stored vendor cells."""
    return _grid_mart(cells, VENDOR, with_stores=False).select(*VENDOR_MART_COLUMNS)


def county_mart_of(cells: DataFrame) -> DataFrame:
    """The county mart from stored county cells."""
    return pooled_seasonality(_grid_mart(cells, "county", with_stores=True)).select(*COUNTY_MART_COLUMNS)


def category_mart_of(cells: DataFrame, dense: bool = False) -> DataFrame:
    """The category mart from category cells."""
    mart = decompose(seasonal_index(rolling_trend(period_growth(cells, CATEGORY_KEYS, dense),
                                                  CATEGORY_KEYS), CATEGORY_KEYS))
    return mart.select(*CATEGORY_MART_COLUMNS)


def vendor_mart(fact: DataFrame) -> DataFrame:
    """Vendor x month grid with share, growth and concentration."""
    return vendor_mart_of(materialize(vendor_cells(fact)))


def county_mart(fact: DataFrame) -> DataFrame:
    """County x month grid with active stores, share, growth, pooled seasonality and HHI."""
    return county_mart_of(materialize(county_cells(fact)))


def category_mart(fact: DataFrame, dense: bool = False) -> DataFrame:
    """Observed category months with growth, trend, seasonal index and decomposition.

    Growth compares with the previous observed month; ``dense`` compares with
    the calendar month before instead.
    """
    return category_mart_of(category_cells(fact), dense)


def store_metrics(fact: DataFrame) -> DataFrame:
    """Lifetime metrics per store from the fact (lines are unique per invoice_id)."""
    return (fact.groupBy("store_id").agg(
        F.count("invoice_id").alias("total_transactions"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("bottles_sold").alias("total_bottles_sold"),
        F.sum("volume_liters_sold").alias("total_volume_liters"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count_distinct("transaction_date").alias("active_days"),
        F.count_distinct("category_group").alias("category_diversity"),
        F.count_distinct(VENDOR).alias("vendor_diversity"),
    ))


def store_cells(fact: DataFrame) -> DataFrame:
    """What one month adds to each store's lifetime metrics; lines without a date have a NULL month.

    A day lies in one month, so day counts add up.  Categories and vendors recur, so their names are kept.
    """
    return (fact.groupBy("store_id", "sales_month").agg(
        F.count("invoice_id").alias("transactions"),
        F.sum("revenue").alias("revenue"),
        F.sum("bottles_sold").alias("bottles"),
        F.sum("volume_liters_sold").alias("liters"),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        F.count_distinct("transaction_date").alias("days"),
        F.collect_set("category_group").alias("categories"),
        F.collect_set(VENDOR).alias("vendors")))


def store_metrics_of(cells: DataFrame) -> DataFrame:
    """Lifetime metrics per store from its monthly cells."""
    names = lambda c: F.size(F.array_distinct(F.flatten(F.collect_list(c)))).cast("bigint")
    return (cells.groupBy("store_id").agg(
        F.sum("transactions").alias("total_transactions"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("bottles").alias("total_bottles_sold"),
        F.sum("liters").alias("total_volume_liters"),
        F.min("first_day").alias("first_purchase_date"),
        F.max("last_day").alias("last_purchase_date"),
        F.sum("days").alias("active_days"),
        names("categories").alias("category_diversity"),
        names("vendors").alias("vendor_diversity")))


def churn_columns(inactivity) -> dict:
    """churn_status and churn_stage from inactivity days."""
    status = F.when(inactivity.isNull(), F.lit(NO_ACTIVITY[0]))
    stage = F.when(inactivity.isNull(), F.lit(NO_ACTIVITY[1]))
    for bound, name, number in CHURN_BANDS:
        status = status.when(inactivity <= bound, F.lit(name))
        stage = stage.when(inactivity <= bound, F.lit(number))
    return {
        "churn_status": status.otherwise(F.lit(CHURNED[0])),
        "churn_stage": stage.otherwise(F.lit(CHURNED[1])).cast("bigint"),
    }


def store_mart(fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """One row per current store of the dimension with its lifetime metrics and churn stage."""
    return store_mart_of(store_metrics(fact), dim_store)


def store_mart_of(metrics: DataFrame, dim_store: DataFrame) -> DataFrame:
    """The store mart from lifetime metrics per store."""
    metrics = materialize(metrics)
    latest = scalar(metrics, F.max("last_purchase_date"))
    current = dim_store.where(F.col("is_current")).select("store_id", "store_name", "county", "city")
    joined = current.join(metrics, "store_id", "left")
    inactivity = (F.datediff(F.lit(latest), F.col("last_purchase_date")).cast("bigint")
                  if latest is not None else F.lit(None).cast("bigint"))
    out = joined.withColumns({
        "avg_order_value": safe_divide("total_revenue", "total_transactions"),
        "revenue_per_active_day": safe_divide("total_revenue", "active_days"),
        "avg_transactions_per_day": safe_divide("total_transactions", "active_days"),
        "repeat_purchase_intensity": safe_divide("total_transactions", "active_days"),
        "inactivity_days": inactivity,
    })
    out = out.withColumns(churn_columns(F.col("inactivity_days")))
    return out.select(*STORE_MART_COLUMNS)


def store_version_sales(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Sales of each store version: a line counts for the version in force on its day (UTC).

    Lines from before a store's first version count for that one.  Lines are summed per store and
    day before they meet the versions, so a large store never shuffles line by line.
    """
    days = (fact.where(F.col("transaction_date").isNotNull())
            .groupBy(F.col("store_id").alias("_store"), F.col("transaction_date").alias("_day"))
            .agg(F.count(F.lit(1)).alias("_lines"), exact_sum("revenue").alias("_revenue")))
    in_order = Window.partitionBy("store_id").orderBy("valid_from")
    versions = (dim.select("store_id", "valid_from", "store_name", "city", "county", F.date_from_unix_date(
                    F.floor(F.unix_seconds("valid_from") / 86400).cast("int")).alias("_start"))
                .withColumn("_is_first", F.row_number().over(in_order) == 1)
                .withColumn("_end", F.lead("_start").over(in_order)))
    in_force = ((F.col("store_id") == F.col("_store"))
                & (F.col("_is_first") | (F.col("_day") >= F.col("_start")))
                & (F.col("_end").isNull() | (F.col("_day") < F.col("_end"))))
    return (versions.join(days, in_force, "left")
            .groupBy("store_id", "valid_from", "store_name", "city", "county")
            .agg(F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
                 F.coalesce(exact_sum("_revenue"), F.lit(0.0)).alias("revenue"),
                 F.count("_day").alias("active_days"), F.min("_day").alias("first_sale"), F.max("_day").alias("last_sale")))
