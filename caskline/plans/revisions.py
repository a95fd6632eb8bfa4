"""How corrected lines have changed the revenue that was first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.casts import to_double, to_iso_day
from caskline.operators.timeseries import exact_sum


def restated_revenue(raw: DataFrame) -> DataFrame:
    """Per month: revenue of the lines as first landed and as they stand now, and how many lines changed.

    A line that moved to another month counts in its first month's old revenue and in its new
    month's current revenue.
    """
    version = F.struct("load_id", "row_id", F.trunc(to_iso_day("date"), "month").alias("month"),
                       to_double("sale_dollars").alias("revenue"))
    lines = raw.groupBy("invoice_line_no").agg(F.min(version).alias("first"), F.max(version).alias("current"))
    changed = ~(F.col("first.month").eqNullSafe(F.col("current.month"))
                & F.col("first.revenue").eqNullSafe(F.col("current.revenue")))
    nothing = F.lit(None).cast("double")
    sides = F.array(*[
        F.struct(F.col(f"{side}.month").alias("sales_month"), first.alias("first"), current.alias("current"),
                 restated.alias("restated"))
        for side, first, current, restated in (("first", F.col("first.revenue"), nothing, F.lit(False)),
                                               ("current", nothing, F.col("current.revenue"), changed))])
    totals = lines.select(F.inline(sides)).groupBy("sales_month").agg(
        F.coalesce(exact_sum("first"), F.lit(0.0)).alias("first_revenue"),
        F.coalesce(exact_sum("current"), F.lit(0.0)).alias("current_revenue"),
        F.count_if("restated").alias("restated_lines"))
    return totals.select("sales_month", "first_revenue", "current_revenue",
                         (F.col("current_revenue") - F.col("first_revenue")).alias("revenue_change"), "restated_lines")
