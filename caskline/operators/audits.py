"""Audits of the alias lists and of vendor-name cleaning.

The mapping audits list what the alias lists fail to map, weighted by
revenue, so the lists can be extended where it matters most.  The cleaning
helpers apply the legal-suffix and joint-name rules to every distinct raw
vendor spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.casts import safe_divide
from caskline.functions.text import primary_vendor, strip_legal_suffix
from caskline.operators.materialize import materialize, scalar


def audit_unmapped_categories(standardized: DataFrame) -> DataFrame:
    """Category names the alias list misses, with line counts and revenue (2 places)."""
    return (standardized.where(F.col("category_mapping_match").isNull())
            .groupBy(F.col("category_name_standardized").alias("category_fallback_name"))
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.round(F.sum("revenue"), 2).alias("unmapped_revenue"))
            .orderBy(F.desc_nulls_last("unmapped_revenue"), F.asc_nulls_first("category_fallback_name")))


def audit_unmapped_vendors(standardized: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` unmapped vendor names by revenue with their share of all unmapped revenue.

    The share is taken over every unmapped group before the top-k cut.
    """
    groups = materialize(
        standardized.where(F.col("vendor_mapping_match").isNull())
        .groupBy(F.col("vendor_name_standardized").alias("vendor_fallback_name"))
        .agg(F.count(F.lit(1)).alias("transaction_count"),
             F.sum("revenue").alias("revenue"),
             F.max("vendor_name").alias("sample_raw_name")))
    pool = scalar(groups, F.sum("revenue"))
    share = (F.round(safe_divide(F.col("revenue") * 100.0, F.lit(pool)), 2) if pool
             else F.lit(None).cast("double"))
    return (groups.select("vendor_fallback_name", "transaction_count",
                          F.round("revenue", 2).alias("unmapped_revenue"),
                          share.alias("pct_of_unmapped_pool"), "sample_raw_name")
            .orderBy(F.desc_nulls_last("unmapped_revenue"), F.asc_nulls_first("vendor_fallback_name"))
            .limit(k))


def cleaned_vendor_names(raw: DataFrame, col: str = "vendor_name") -> DataFrame:
    """Each distinct raw vendor spelling with its legal suffix removed."""
    return (raw.where(F.col(col).isNotNull()).select(col).distinct()
            .select(F.col(col).alias("vendor_name"), strip_legal_suffix(col).alias("cleaned")))


def primary_vendor_names(raw: DataFrame, col: str = "vendor_name") -> DataFrame:
    """Each distinct raw vendor spelling reduced to its first named firm."""
    return (raw.where(F.col(col).isNotNull()).select(col).distinct()
            .select(F.col(col).alias("vendor_name"), primary_vendor(col).alias("primary_vendor")))


def find_variants(raw: DataFrame, needle: str, col: str = "vendor_name") -> DataFrame:
    """Distinct spellings containing ``needle`` (case ignored) and their line counts."""
    return (raw.where(F.upper(F.col(col)).contains(needle.upper()))
            .groupBy(F.col(col).alias("vendor_name"))
            .agg(F.count(F.lit(1)).alias("lines")))


def suggest_vendor_aliases(standardized: DataFrame) -> DataFrame:
    """An alias-list entry for every vendor name that the list misses, for its keepers to review.

    The proposal is the canonical name that most mapped lines with the same vendor numbers have
    (``basis`` NUMBER), else the first named firm without its legal suffix (CLEANED).  A name of which
    nothing is left gets none.  Sales are read once and reduced to one row per name, number and match.
    """
    cells = materialize(standardized.where(F.col("vendor_name").isNotNull())
                        .groupBy("vendor_key", "vendor_id", "vendor_mapping_match")
                        .agg(F.count(F.lit(1)).alias("lines"),
                             F.sum(F.col("revenue").try_cast("decimal(28,6)")).alias("revenue")))
    numbered = cells.where(F.col("vendor_id") != "")
    missed = F.col("vendor_mapping_match").isNull()
    mapped = (numbered.where(~missed).groupBy("vendor_id", "vendor_mapping_match")
              .agg(F.sum("lines").alias("lines")))
    by_number = (numbered.where(missed).select("vendor_key", "vendor_id").join(mapped, "vendor_id")
                 .groupBy("vendor_key", "vendor_mapping_match").agg(F.sum("lines").alias("lines"))
                 .groupBy("vendor_key")
                 .agg(F.min(F.struct(-F.col("lines"), "vendor_mapping_match"))["vendor_mapping_match"].alias("named")))
    names = (cells.where(missed).groupBy("vendor_key")
             .agg(F.sum("lines").alias("lines"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue")))
    cleaned = F.nullif(primary_vendor("vendor_key"), F.lit(""))
    return (names.join(by_number, "vendor_key", "left")
            .select(F.col("vendor_key").alias("raw_vendor_name"),
                    F.coalesce("named", cleaned).alias("canonical_vendor_name"),
                    F.when(F.col("named").isNotNull(), "NUMBER").when(cleaned.isNotNull(), "CLEANED").alias("basis"),
                    "lines", "revenue"))
