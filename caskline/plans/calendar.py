"""Calendar dimensions derived from the span of the sales data.

The day calendar covers every day from the first to the last sale day (whole
years), so month grids and joins never fall off a fixed calendar.  Weeks are
given two ways: ``week_of_year`` counts Sunday-started weeks from 0 (days
before the year's first Sunday are week 0), ``iso_week`` is the ISO-8601 week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_date(fact: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """One row per calendar day of the whole years spanned by the fact's dates."""
    lo, hi = fact.agg(F.min(date_col), F.max(date_col)).first()
    spark = fact.sparkSession
    if lo is None:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day")).where("false")
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(lo.year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(hi.year), F.lit(12), F.lit(31)))).alias("date_day"))
    d = F.col("date_day")
    quarter_start = F.trunc(d, "quarter")
    return days.select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.trunc(d, "month").alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("bigint").alias("week_of_year"),
        F.weekofyear(d).cast("bigint").alias("iso_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (d == F.trunc(d, "month")).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
        (d == quarter_start).alias("is_quarter_start"),
        (d == F.last_day(F.add_months(quarter_start, 2))).alias("is_quarter_end"),
        (d == F.trunc(d, "year")).alias("is_year_start"),
        (d == F.make_date(F.year(d), F.lit(12), F.lit(31))).alias("is_year_end"),
    )


def dim_month(dates: DataFrame) -> DataFrame:
    """Distinct month starts of the day calendar with year, month number and label."""
    return (dates.select("month_start_date").distinct()
            .select("month_start_date",
                    F.year("month_start_date").cast("bigint").alias("year"),
                    F.month("month_start_date").cast("bigint").alias("month_number"),
                    F.date_format("month_start_date", "yyyy-MM").alias("year_month_string"))
            .orderBy("month_start_date"))
