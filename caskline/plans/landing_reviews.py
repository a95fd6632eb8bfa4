"""Reviews of what incremental refreshes and staging miss, to set their rules better."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskline.functions.casts import to_double, to_iso_day, to_long
from caskline.operators.dedup import newest_landed
from caskline.operators.joins import lookup_join

# Staged columns that are read from text as a day or a number: the raw column and the reading rule.
READ_COLUMNS = {
    "transaction_date": ("date", to_iso_day),
    "pack_size": ("pack", to_long),
    "bottle_volume_ml": ("bottle_volume_ml", to_double),
    "state_bottle_cost": ("state_bottle_cost", to_double),
    "state_bottle_retail": ("state_bottle_retail", to_double),
    "bottles_sold": ("sale_bottles", to_long),
    "revenue": ("sale_dollars", to_double),
    "volume_liters_sold": ("sale_liters", to_double),
    "volume_gallons_sold": ("sale_gallons", to_double),
}


def lookback_coverage(raw: DataFrame, current_days: int = 10) -> DataFrame:
    """New and corrected lines that a refresh misses with each length of lookback.

    A line lags by the days from its date to the latest date landed before its load.  Only one row per
    load and one per lag is compared with the others; the lines themselves are counted once.
    """
    lines = raw.dropDuplicates(["row_id"]).select("invoice_line_no", "load_id", "row_id", to_iso_day("date").alias("day"),
                                                  to_double("sale_dollars").try_cast("decimal(28,6)").alias("revenue"))
    earlier = Window.orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    loads = lines.groupBy("load_id").agg(F.max("day").alias("last")).select("load_id", F.max("last").over(earlier).alias("seen"))
    versions = Window.partitionBy("invoice_line_no").orderBy("load_id", "row_id")
    first = F.row_number().over(versions) == 1
    lags = (lookup_join(lines.withColumn("is_new", first), loads, "load_id")
            .groupBy(F.datediff("seen", "day").cast("bigint").alias("lag"))
            .agg(F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("corrections"),
                 F.sum(F.when(F.col("is_new"), F.col("revenue"))).alias("revenue"))
            .where(F.col("lag") > 0))
    asked = raw.sparkSession.range(1).select(F.explode(F.array(F.lit(0), F.lit(current_days)).cast("array<bigint>")).alias("lag"))
    none = asked.select("lag", F.lit(0).alias("new"), F.lit(0).alias("corrections"), F.lit(None).cast("decimal(38,6)").alias("revenue"))
    per_lag = lags.unionByName(none).groupBy("lag").agg(*[F.sum(c).alias(c) for c in ("new", "corrections", "revenue")])
    longer = Window.orderBy(F.col("lag").desc()).rangeBetween(Window.unboundedPreceding, -1)
    missed = lambda c: F.coalesce(F.sum(c).over(longer), F.lit(0))
    return per_lag.select(F.col("lag").alias("lookback_days"), missed("new").cast("bigint").alias("missed_new"),
                          missed("corrections").cast("bigint").alias("missed_corrections"),
                          missed("revenue").cast("double").alias("missed_revenue"))


def lost_values(raw: DataFrame) -> DataFrame:
    """Raw texts that staging cannot read and turns into NULL, with the number of lines that lose them."""
    texts = F.array(*[F.struct(F.lit(name).alias("column_name"), F.when(read(text).isNull(), F.col(text)).alias("raw_value"))
                      for name, (text, read) in READ_COLUMNS.items()])
    return (newest_landed(raw).select(F.inline(texts)).where(F.col("raw_value").isNotNull())
            .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines")))
