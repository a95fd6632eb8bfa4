"""Mending a stored sales fact in place instead of building it anew.

Both repairs first find the lines that are wrong, then rewrite only the months that hold them.
Run a second time, they find nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.functions.text import normalize_key
from caskline.operators.incremental import merge_partitions, stored_copies
from caskline.operators.joins import lookup_join
from caskline.operators.materialize import materialize
from caskline.operators.standardize import vendor_lookup
from caskline.operators.timeseries import exact_sum
from caskline.plans.build import read_fact
from caskline.plans.fact import FACT_COLUMNS

VENDOR = "vendor_name_standardized"


def replace_lines(spark: SparkSession, target: str, lines: DataFrame) -> None:
    """Merge fact lines into the fact stored at ``target``."""
    merge_partitions(spark, target, lines.select(*FACT_COLUMNS), "invoice_id", ["sales_month"], sort_cols=["invoice_id"])


def differing_lines(spark: SparkSession, target: str, correct: DataFrame) -> DataFrame:
    """Those of the ``correct`` lines that the fact stored at ``target`` lacks or holds otherwise, as ``_stored``.

    The stored side is read only in the months that hold the lines.
    """
    facts = F.struct(*[c for c in FACT_COLUMNS if c != "invoice_id"])
    correct = materialize(correct)
    stored = stored_copies(spark, target, correct.schema, correct.select("invoice_id"), "invoice_id", ["sales_month"])
    stored = stored.select("invoice_id", facts.alias("_stored"))
    return materialize(correct.join(stored, "invoice_id", "left").where(~facts.eqNullSafe(F.col("_stored"))))


def repair_fact(spark: SparkSession, target: str, correct: DataFrame) -> DataFrame:
    """Mend the fact stored at ``target``; returns the lines that were missing or outdated.

    ``correct`` may be all lines or only those that can be wrong, such as lines landed after the fact
    was last built whole.
    """
    wrong = differing_lines(spark, target, correct)
    replace_lines(spark, target, wrong)
    return wrong.select(
        "invoice_id", F.when(F.col("_stored").isNull(), "MISSING").otherwise("OUTDATED").alias("problem"), "sales_month",
        F.col("_stored.revenue").alias("stored_revenue"), F.col("revenue").alias("correct_revenue"))


def changed_vendor_keys(old_aliases: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """Vendor keys whose canonical name differs between two alias lists, with the new one (NULL: no entry)."""
    old, new = (vendor_lookup(aliases).withColumnRenamed("vendor_mapping_match", name)
                for aliases, name in ((old_aliases, "_before"), (new_aliases, "_after")))
    return old.join(new, "vendor_key", "full").where(~F.col("_before").eqNullSafe(F.col("_after"))).drop("_before")


def restandardize_vendors(spark: SparkSession, target: str, staged: DataFrame, fact_schema,
                          old_aliases: DataFrame, new_aliases: DataFrame) -> DataFrame:
    """Give the fact stored at ``target`` the vendor names of an edited alias list.

    ``staged`` holds the lines with the vendor names as received.  Returns lines and revenue that
    moved, per month, old name and new name.
    """
    named = staged.select("invoice_id", "vendor_name", normalize_key("vendor_name").alias("vendor_key"))
    renamed = (lookup_join(named, changed_vendor_keys(old_aliases, new_aliases), "vendor_key", how="inner")
               .select("invoice_id", F.coalesce("_after", "vendor_name").alias("new_vendor")))
    moved = materialize(read_fact(spark, target, fact_schema).join(renamed, "invoice_id")
                        .where(~F.col(VENDOR).eqNullSafe(F.col("new_vendor"))))
    replace_lines(spark, target, moved.withColumn(VENDOR, F.col("new_vendor")))
    return (moved.groupBy("sales_month", F.col(VENDOR).alias("old_vendor"), "new_vendor")
            .agg(F.count(F.lit(1)).alias("lines"), exact_sum("revenue").alias("revenue")))
