"""Monthly time-series building blocks for the marts.

All windows here run on aggregated rows (one per entity and month), never on
sales lines, so their partitions stay small however large the fact grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.casts import safe_divide

MONTH = "sales_month"


def exact_sum(column: str):
    """Sum of money or litres through decimals, so that the order of addition never shows."""
    return F.sum(F.col(column).try_cast("decimal(28,6)")).cast("double")


def monthly_metrics(fact: DataFrame, keys: Sequence[str], with_stores: bool = False) -> DataFrame:
    """Per key and month: revenue and litre sums, line count (and distinct stores).

    The fact holds one row per invoice_id, so counting lines equals counting
    distinct invoice ids without a distinct aggregate.
    """
    aggs = [
        exact_sum("revenue").alias("total_revenue"),
        F.sum("volume_liters_sold").alias("total_volume"),
        F.count("invoice_id").alias("transaction_count"),
    ]
    if with_stores:
        aggs.append(F.count_distinct("store_id").alias("active_stores"))
    return (fact.where(F.col(MONTH).isNotNull())
                .groupBy(*keys, MONTH)
                .agg(*aggs))


def month_range(cells: DataFrame):
    """First and last month of aggregated cells (two scalars), or (None, None)."""
    row = cells.agg(F.min(MONTH).alias("lo"), F.max(MONTH).alias("hi")).first()
    return row["lo"], row["hi"]


def dense_grid(cells: DataFrame, entity: str, first_month, last_month,
               metrics: Sequence[str]) -> DataFrame:
    """Every non-NULL entity times every month of the range; gaps get 0 metrics.

    The month list comes from two scalars and is generated per entity with
    ``explode(sequence(...))``, so no cross join or broadcast is needed.
    """
    entities = cells.where(F.col(entity).isNotNull()).select(entity).distinct()
    if first_month is None:
        return cells.where(F.lit(False))
    spine = F.explode(F.sequence(F.lit(first_month), F.lit(last_month),
                                 F.expr("INTERVAL 1 MONTH")))
    grid = entities.select(entity, spine.alias(MONTH))
    filled = grid.join(cells, [entity, MONTH], "left")
    return filled.fillna(0, subset=list(metrics))


def market_share(df: DataFrame) -> DataFrame:
    """Monthly totals over all entities and each entity's share of them."""
    w = Window.partitionBy(MONTH)
    return (df.withColumn("state_total_revenue", F.sum("total_revenue").over(w))
              .withColumn("state_total_volume", F.sum("total_volume").over(w))
              .withColumn("revenue_share", safe_divide("total_revenue", "state_total_revenue"))
              .withColumn("volume_share", safe_divide("total_volume", "state_total_volume")))


def period_growth(df: DataFrame, keys: Sequence[str], dense: bool = False) -> DataFrame:
    """Revenue one month and twelve months earlier within the entity, and growth as fractions.

    By default lags count rows, so on a sparse series "previous month" is the
    previous observed month (on a dense grid, the calendar month before).  With
    ``dense`` the previous values are those of the calendar month one and
    twelve months back, NULL when the entity had no row then.
    """
    if dense:
        index = F.year(MONTH) * 12 + F.month(MONTH)
        w = Window.partitionBy(*keys).orderBy(index)
        prev_m = F.max("total_revenue").over(w.rangeBetween(-1, -1))
        prev_y = F.max("total_revenue").over(w.rangeBetween(-12, -12))
    else:
        w = Window.partitionBy(*keys).orderBy(MONTH)
        prev_m = F.lag("total_revenue", 1).over(w)
        prev_y = F.lag("total_revenue", 12).over(w)
    return (df.withColumn("prev_month_revenue", prev_m)
              .withColumn("prev_year_revenue", prev_y)
              .withColumn("mom_growth_pct", safe_divide(
                  F.col("total_revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue")))
              .withColumn("yoy_growth_pct", safe_divide(
                  F.col("total_revenue") - F.col("prev_year_revenue"), F.col("prev_year_revenue"))))


def monthly_hhi(df: DataFrame) -> DataFrame:
    """Squared revenue share and its monthly sum (Herfindahl index, 0-1 scale)."""
    w = Window.partitionBy(MONTH)
    return (df.withColumn("revenue_share_squared", F.col("revenue_share") * F.col("revenue_share"))
              .withColumn("hhi_index", F.sum("revenue_share_squared").over(w)))


def rolling_trend(df: DataFrame, keys: Sequence[str], n: int = 3) -> DataFrame:
    """Mean revenue of this row and up to ``n - 1`` rows before it."""
    w = Window.partitionBy(*keys).orderBy(MONTH).rowsBetween(-(n - 1), 0)
    return df.withColumn("trend_revenue", F.avg("total_revenue").over(w))


def seasonal_index(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entity's mean revenue in this calendar month (any year) over its overall mean."""
    by_month = Window.partitionBy(*keys, F.month(MONTH))
    overall = Window.partitionBy(*keys)
    return df.withColumn("seasonal_index", safe_divide(
        F.avg("total_revenue").over(by_month), F.avg("total_revenue").over(overall)))


def decompose(df: DataFrame) -> DataFrame:
    """Expected revenue = trend x season; residual = actual - expected."""
    return (df.withColumn("expected_revenue", F.col("trend_revenue") * F.col("seasonal_index"))
              .withColumn("residual_revenue", F.col("total_revenue") - F.col("expected_revenue")))


def pooled_seasonality(df: DataFrame) -> DataFrame:
    """Revenue over the mean of all rows (every entity, every year) of the same calendar month."""
    w = Window.partitionBy(F.month(MONTH))
    return df.withColumn("seasonality_index", safe_divide(
        "total_revenue", F.avg("total_revenue").over(w)))
