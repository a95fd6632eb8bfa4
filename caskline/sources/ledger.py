"""The expected-count ledger: one source row count per month, compared with landed lines.

The source reports a row count per month at check time; a month may be
checked several times and the latest check counts.  Comparing it with the
distinct lines actually landed for that month shows gaps in ingestion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.operators.dedup import keep_newest



def latest_check_order():
    """Order of checks of one month: latest first, larger count on equal times (NULL last)."""
    return [F.col("checked_at").desc(), F.col("expected_rows").desc_nulls_last()]


def latest_checks(checks: DataFrame) -> DataFrame:
    """One row per partition: its latest check (larger count on equal times)."""
    return keep_newest(checks, ["partition"], latest_check_order()).select(
        "partition", "expected_rows", "checked_at")


def update_count_ledger(ledger: DataFrame, new_checks: DataFrame) -> DataFrame:
    """Ledger after new checks: a new check replaces its partition's row when it is later."""
    return latest_checks(ledger.unionByName(new_checks))


def landed_counts(raw: DataFrame) -> DataFrame:
    """Distinct landed lines per sale month, keyed by the month's ``YYYY-MM`` prefix."""
    return (raw.groupBy(F.substring("date", 1, 7).alias("ym"))
               .agg(F.count_distinct("invoice_line_no").alias("landed_rows")))


def expected_count_ledger(checks: DataFrame, raw: DataFrame) -> DataFrame:
    """Latest expected count per month beside the landed lines and their difference."""
    ledger = latest_checks(checks).withColumn("ym", F.substring("partition", 1, 7))
    joined = ledger.join(landed_counts(raw), "ym", "left")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "partition", "expected_rows", "checked_at", landed.alias("landed_rows"),
        (landed - F.col("expected_rows")).alias("difference"))


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Replace the stored ledger (one row per month) as a single CSV file with a header."""
    (ledger.coalesce(1).write.mode("overwrite").option("header", True)
           .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def read_ledger(spark, path: str) -> DataFrame:
    """The stored ledger written by ``write_ledger``."""
    return (spark.read.option("header", True)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .schema("partition string, expected_rows bigint, checked_at timestamp").csv(path))
