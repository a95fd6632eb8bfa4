"""Profiling of raw columns: fill rates, distinct values, frequencies, correlations.

Distinct counts per column use a two-level aggregation over the unpivoted
table: first by (column, value), which spreads every value across the
cluster, then by column with map-side partial aggregation, so even a column
whose values are all distinct never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.casts import to_double

# Raw numeric fields compared by the correlation report.
CORRELATION_FIELDS = ("state_bottle_cost", "state_bottle_retail", "sale_bottles",
                      "sale_dollars", "sale_liters")


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: stored type, non-NULL and NULL counts, exact distinct non-NULL values."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"))
    type_col = None
    for c in cols:
        type_col = (F.when(F.col("column_name") == c, F.lit(types[c])) if type_col is None
                    else type_col.when(F.col("column_name") == c, F.lit(types[c])))
    return prof.select("column_name", type_col.alias("data_type"), "non_null", "nulls",
                       "distinct_values")


def value_counts(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-NULL values, ranked by count then value."""
    order = [F.desc("count"), F.asc("value")]
    top = (df.where(F.col(col).isNotNull())
             .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("count"))
             .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "value", "count")


def missing_value_context(df: DataFrame, missing: str, context: Sequence[str]) -> DataFrame:
    """For rows where ``missing`` is NULL: counts of each non-NULL value of the context columns."""
    rows = df.where(F.col(missing).isNull()).select(*[F.col(c).cast("string") for c in context])
    long = rows.unpivot([], list(context), "column_name", "value")
    return (long.where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def _pearson(y: str, x: str):
    """Pearson r over rows where both are non-NULL; NULL for < 2 rows or zero variance."""
    return F.try_divide(F.regr_sxy(F.col(y), F.col(x)),
                        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))))


def correlation_matrix(df: DataFrame, fields: Sequence[str] = CORRELATION_FIELDS) -> DataFrame:
    """Pearson r for every ordered pair of numeric raw fields (text read leniently)."""
    nums = df.select(*[to_double(c).alias(c) for c in fields])
    aggs = {}
    for a, b in combinations(fields, 2):
        aggs[f"{a}|{b}"] = _pearson(b, a)
    for a in fields:
        defined = (F.regr_count(F.col(a), F.col(a)) >= 2) & (F.regr_sxx(F.col(a), F.col(a)) > 0)
        aggs[f"{a}|{a}"] = F.when(defined, F.lit(1.0))
    one = nums.agg(*[expr.alias(name) for name, expr in aggs.items()])
    cells = []
    for a in fields:
        for b in fields:
            name = f"{a}|{b}" if f"{a}|{b}" in aggs else f"{b}|{a}"
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.col(f"`{name}`").cast("double").alias("corr")))
    return one.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def correlation_by_type(df: DataFrame, x: str = "sale_liters", y: str = "sale_dollars") -> DataFrame:
    """Pearson r of ``x`` and ``y`` separately for sales and returns (dollars <= 0)."""
    nums = df.select(to_double(x).alias("x"), to_double(y).alias("y"))
    typed = nums.withColumn("transaction_type", F.when(F.col("y") <= 0, F.lit("RETURN"))
                            .otherwise(F.lit("SALE")))
    return typed.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), _pearson("y", "x").alias("corr"))
