"""Vendor and category standardization through the alias lists.

Alias lists are keyed by the normalized raw name (white-space runs collapsed,
trimmed, upper-cased).  Before joining, each list is reduced to one row per
key: canonical values are trimmed, identical entries collapse, and a key with
several canonical values takes the smallest in code-point order, so a repeated
or conflicting entry can never multiply sales lines.  ``mapping_conflicts``
reports those entries so the list can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.text import normalize_key, primary_vendor, strip_unicode
from caskline.operators.joins import BROADCAST_ROW_LIMIT, balanced_join, fits_broadcast

# Group and spirit type given to categories without a match.
OTHER = "OTHER"

# Column layouts of the two alias lists, as DDL strings.
VENDOR_ALIAS_COLS = "raw_vendor_name string, canonical_vendor_name string, notes string"
CATEGORY_ALIAS_COLS = ("raw_category_name string, canonical_category string, "
                       "category_group string, spirit_type string")

STANDARDIZED_EXTRA = [
    "vendor_key", "category_key", "vendor_name_standardized", "vendor_mapping_match",
    "category_name_standardized", "category_mapping_match", "category_group", "spirit_type",
]


def vendor_lookup(aliases: DataFrame) -> DataFrame:
    """One row per vendor key with its canonical name."""
    return (aliases
            .select(normalize_key("raw_vendor_name").alias("vendor_key"),
                    strip_unicode("canonical_vendor_name").alias("canonical"))
            .where(F.col("vendor_key").isNotNull() & F.col("canonical").isNotNull())
            .groupBy("vendor_key")
            .agg(F.min("canonical").alias("vendor_mapping_match")))


def category_lookup(aliases: DataFrame) -> DataFrame:
    """One row per category key: the entry with the smallest canonical name."""
    best = F.min(F.struct(
        strip_unicode("canonical_category").alias("canonical"),
        strip_unicode("category_group").alias("group"),
        strip_unicode("spirit_type").alias("spirit"),
    ))
    return (aliases
            .where(F.col("raw_category_name").isNotNull() & F.col("canonical_category").isNotNull())
            .groupBy(normalize_key("raw_category_name").alias("category_key"))
            .agg(best.alias("m"))
            .select("category_key",
                    F.col("m.canonical").alias("category_mapping_match"),
                    F.col("m.group").alias("mapped_group"),
                    F.col("m.spirit").alias("mapped_spirit")))


def _with_aliases(sales: DataFrame, lookup: DataFrame, key: str, max_rows: int) -> DataFrame:
    if fits_broadcast(lookup, max_rows):
        return sales.join(F.broadcast(lookup), key, "left")
    return balanced_join(sales, lookup, key)


def standardize_sales(core: DataFrame, vendor_aliases: DataFrame,
                      category_aliases: DataFrame, vendor_fallback: str = "name",
                      max_alias_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Canonical vendor and category names with fallbacks and audit columns.

    An unmapped vendor keeps its staged name (``vendor_fallback="name"``), or,
    with ``vendor_fallback="primary"``, the first firm of a joint name without
    its legal suffix.  Alias lists beyond ``max_alias_rows`` or the byte limit of a
    broadcast are joined by a shuffle that splits NULL and common names.
    """
    if vendor_fallback not in ("name", "primary"):
        raise ValueError(f"unknown vendor fallback: {vendor_fallback}")
    keyed = core.withColumns({
        "vendor_key": normalize_key("vendor_name"),
        "category_key": normalize_key("category_name"),
    })
    joined = _with_aliases(keyed, vendor_lookup(vendor_aliases), "vendor_key", max_alias_rows)
    joined = _with_aliases(joined, category_lookup(category_aliases), "category_key", max_alias_rows)
    return joined.select(
        *core.columns,
        "vendor_key",
        "category_key",
        F.coalesce("vendor_mapping_match",
                   primary_vendor("vendor_name") if vendor_fallback == "primary"
                   else F.col("vendor_name")).alias("vendor_name_standardized"),
        "vendor_mapping_match",
        F.coalesce("category_mapping_match", "category_name").alias("category_name_standardized"),
        "category_mapping_match",
        F.coalesce("mapped_group", F.lit(OTHER)).alias("category_group"),
        F.coalesce("mapped_spirit", F.lit(OTHER)).alias("spirit_type"),
    )


def mapping_conflicts(aliases: DataFrame, raw_col: str = "raw_vendor_name",
                      canonical_col: str = "canonical_vendor_name") -> DataFrame:
    """Alias keys with repeated entries, padded canonical values or several canonical names."""
    canonical = F.col(canonical_col)
    per_key = (aliases
               .where(F.col(raw_col).isNotNull())
               .groupBy(normalize_key(raw_col).alias("mapping_key"))
               .agg(F.count(F.lit(1)).alias("entries"),
                    F.count_distinct(strip_unicode(canonical)).alias("canonical_names"),
                    F.coalesce(F.max(canonical != strip_unicode(canonical)), F.lit(False))
                    .alias("padded")))
    return (per_key
            .where((F.col("entries") > 1) | F.col("padded"))
            .withColumn("is_conflict", F.col("canonical_names") > 1))
