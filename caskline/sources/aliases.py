"""Hand-edited alias lists: CSV files in, one clean lookup table out.

Raw names are compared without regard to case and spacing.  Entries without a raw or a canonical
name cannot be used and are set aside for whoever keeps the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskline.functions.text import normalize_key, strip_unicode

# Quotes are doubled inside quoted values, which may span lines; outer spaces belong to the value.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_alias_csv(aliases: DataFrame, path: str) -> None:
    """Write an alias list as CSV; NULL becomes an empty field."""
    aliases.write.options(**CSV_FORMAT, quoteAll=True).csv(path)


def read_alias_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An alias list kept as CSV with a header; empty fields are NULL."""
    fields = spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, mode="FAILFAST").csv(path)
    return fields.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in fields.columns])


def alias_entries(aliases: DataFrame, alias_list: str, raw: str, canonical: str) -> DataFrame:
    """Entries of one list in the layout that all lists share, with ``is_usable``."""
    def optional(name: str) -> Column:
        return (F.col(name) if name in aliases.columns else F.lit(None).cast("string")).alias(name)
    entries = aliases.select(
        F.lit(alias_list).alias("alias_list"), F.col(raw).alias("raw_name"), normalize_key(raw).alias("alias_key"),
        strip_unicode(canonical).alias("canonical_name"), optional("category_group"), optional("spirit_type"))
    usable = (F.col("alias_key") != "") & (F.col("canonical_name") != "")
    return entries.withColumn("is_usable", F.coalesce(usable, F.lit(False)))


def alias_lookup(entries: DataFrame) -> DataFrame:
    """One row per list and key: the entry with the smallest names, and whether the key has several."""
    # A structure sorts NULL first, so a flag before each optional value puts NULL last.
    order = F.struct("canonical_name", *[part for c in ("category_group", "spirit_type")
                                         for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))])
    return (entries.where("is_usable").groupBy("alias_list", "alias_key")
            .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("entries"),
                 (F.min("canonical_name") != F.max("canonical_name")).alias("is_conflict"))
            .select("alias_list", "alias_key", "best.canonical_name", "best.category_group", "best.spirit_type",
                    "entries", "is_conflict"))
