"""Data-quality checks.

Each check returns the violating rows; an empty result means the check
passes.  Checks report and never raise, so a build can go on and publish its
findings.  ``quality_summary`` turns a set of checks into one report row per
check with its violation count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.text import is_blank
from caskline.operators.materialize import scalar
from caskline.operators.timeseries import exact_sum

# Accepted revenue range of a sales line, bounds included.
REVENUE_RANGE = (-100000.0, 500000.0)
# Inactivity bands (upper bound in days, status) used by the churn check.
CHURN_STATUS_BANDS = ((30, "ACTIVE"), (60, "AT_RISK_30_60"), (90, "AT_RISK_60_90"))
CHURNED_STATUS = "CHURNED_90_PLUS"


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` occurring in more than one row, with their counts."""
    return (df.where(F.col(col).isNotNull())
              .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return df.where(cond).select(key, *cols)


def check_not_empty(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Rows where any of ``cols`` is empty after stripping Unicode white space."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(is_blank(c), F.lit(False))
    return df.where(cond).select(key, *cols)


def check_between(df: DataFrame, col: str, key: str,
                  bounds: tuple[float, float] = REVENUE_RANGE) -> DataFrame:
    """Rows whose ``col`` lies outside the inclusive range; NULL passes."""
    lo, hi = bounds
    return df.where((F.col(col) < lo) | (F.col(col) > hi)).select(key, col)


def check_non_negative(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Rows with any of ``cols`` below 0; NULL passes."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return df.where(cond).select(key, *cols)


def check_reconciliation(fact: DataFrame, marts: Mapping[str, tuple[DataFrame, str]],
                         metric: str = "revenue", threshold: float = 0.01,
                         strict: bool = False) -> DataFrame:
    """Per mart, month and entity: mart total minus fact sum beyond ``threshold``.

    ``marts`` maps a mart name to (mart, entity column).  By default pairs are
    matched with an inner join, so only VALUE_MISMATCH can be reported and a
    NULL entity never matches.  With ``strict`` the sides are fully joined
    (NULL-safe): a fact pair without a mart row is MISSING_IN_GOLD, and a mart
    row with lines but no fact pair is MISSING_IN_FACT; zero-filled grid rows
    are ignored.
    """
    out = None
    for name, (mart, entity) in marts.items():
        fact_side = (fact.where(F.col("sales_month").isNotNull()
                                & (F.col(entity).isNotNull() | F.lit(strict)))
                     .groupBy("sales_month", entity)
                     .agg(exact_sum(metric).alias(f"fact_{metric}")))
        mart_rows = mart.where(F.col(entity).isNotNull() | F.lit(strict))
        if strict and "transaction_count" in mart.columns:
            mart_rows = mart_rows.where(F.col("transaction_count") > 0)
        mart_side = (mart_rows.groupBy("sales_month", entity)
                     .agg(exact_sum(f"total_{metric}").alias(f"mart_{metric}")))
        m, f = mart_side.alias("m"), fact_side.alias("f")
        if strict:
            on = (F.col("m.sales_month") == F.col("f.sales_month")) & \
                F.col(f"m.{entity}").eqNullSafe(F.col(f"f.{entity}"))
            joined = m.join(f, on, "full_outer").select(
                F.coalesce("m.sales_month", "f.sales_month").alias("sales_month"),
                F.coalesce(f"m.{entity}", f"f.{entity}").alias("entity"),
                F.col(f"m.mart_{metric}").alias(f"mart_{metric}"),
                F.col(f"f.fact_{metric}").alias(f"fact_{metric}"),
                F.col("m.sales_month").isNull().alias("_no_mart"),
                F.col("f.sales_month").isNull().alias("_no_fact"))
        else:
            joined = m.join(f, ["sales_month", entity], "inner").select(
                "sales_month", F.col(entity).alias("entity"), f"mart_{metric}", f"fact_{metric}",
                F.lit(False).alias("_no_mart"), F.lit(False).alias("_no_fact"))
        diff = F.col(f"mart_{metric}") - F.col(f"fact_{metric}")
        test_type = (F.when(F.col("_no_mart"), F.lit("MISSING_IN_GOLD"))
                     .when(F.col("_no_fact"), F.lit("MISSING_IN_FACT"))
                     .when(F.abs(diff) > threshold, F.lit("VALUE_MISMATCH")))
        found = (joined.select(F.lit(name).alias("mart"), "sales_month", "entity",
                               f"mart_{metric}", f"fact_{metric}", diff.alias("diff"),
                               test_type.alias("test_type"))
                 .where(F.col("test_type").isNotNull()))
        out = found if out is None else out.unionByName(found)
    return out


def grid_pairs(fact: DataFrame, entity: str, month: str = "sales_month") -> DataFrame:
    """Every distinct entity of the fact with every distinct month, together or not.

    The distinct fact months are one per calendar month of the data span, a
    set bounded by the calendar, so they travel as a literal array.
    """
    months = sorted(r[0] for r in fact.where(F.col(month).isNotNull())
                    .select(month).distinct().collect())
    if not months:
        return fact.select(entity, month).where(F.lit(False))
    return (fact.select(entity).distinct()
            .select(entity, F.explode(F.array(*[F.lit(m) for m in months])).alias(month)))


def check_grid(fact: DataFrame, mart: DataFrame, entity: str,
               month: str = "sales_month") -> DataFrame:
    """Fact entity x fact month pairs without a mart row; a NULL entity matches nothing."""
    return grid_pairs(fact, entity, month).join(mart.select(entity, month), [entity, month], "left_anti")


def check_coverage(dim: DataFrame, mart: DataFrame, key: str = "store_id") -> DataFrame:
    """Current dimension keys without a mart row."""
    current = dim.where(F.col("is_current")).select(key).distinct()
    return current.join(mart.select(key), key, "left_anti")


def expected_churn_status(inactivity) -> F.Column:
    """The churn status an inactivity in days falls into."""
    status = None
    for bound, name in CHURN_STATUS_BANDS:
        status = (F.when(inactivity <= bound, F.lit(name)) if status is None
                  else status.when(inactivity <= bound, F.lit(name)))
    return status.otherwise(F.lit(CHURNED_STATUS))


def check_churn(store_mart: DataFrame) -> DataFrame:
    """Stores whose churn status disagrees with their inactivity band; NULL inactivity skipped."""
    inactivity = F.col("inactivity_days")
    wrong = ~F.col("churn_status").eqNullSafe(expected_churn_status(inactivity))
    return (store_mart.where(inactivity.isNotNull() & wrong)
            .select("store_id", "inactivity_days", "churn_status"))


def check_inactivity(store_mart: DataFrame) -> DataFrame:
    """Stores with negative inactivity, beside the dataset's latest purchase date."""
    latest = scalar(store_mart, F.max("last_purchase_date"))
    return (store_mart.where(F.col("inactivity_days") < 0)
            .select("store_id", "inactivity_days", "last_purchase_date",
                    F.lit(latest).cast("date").alias("latest_date")))


def quality_summary(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: violation count and PASS/FAIL status."""
    out = None
    for name, df in checks.items():
        row = df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "violations")
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("violations") == 0, F.lit("PASS"))
                          .otherwise(F.lit("FAIL")))
