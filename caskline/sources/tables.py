"""Readers for the raw tables.

Raw invoice lines keep every column as text exactly as the feed sent it, so the
schema is declared rather than inferred: a drifted file then fails loudly
instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 22 fields of a feed record, in feed order.
FEED_FIELDS = [
    "invoice_line_no", "date", "store", "name", "address", "city", "zipcode", "county",
    "category", "category_name", "vendor_no", "vendor_name", "itemno", "im_desc", "pack",
    "bottle_volume_ml", "state_bottle_cost", "state_bottle_retail", "sale_bottles",
    "sale_dollars", "sale_liters", "sale_gallons",
]
# Landed rows add a per-row id and the id of the landing batch.
RAW_COLUMNS = FEED_FIELDS + ["row_id", "load_id"]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

VENDOR_ALIAS_SCHEMA = T.StructType([
    T.StructField("raw_vendor_name", T.StringType()),
    T.StructField("canonical_vendor_name", T.StringType()),
    T.StructField("notes", T.StringType()),
])
CATEGORY_ALIAS_SCHEMA = T.StructType([
    T.StructField("raw_category_name", T.StringType()),
    T.StructField("canonical_category", T.StringType()),
    T.StructField("category_group", T.StringType()),
    T.StructField("spirit_type", T.StringType()),
])
STORE_HISTORY_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("scd_id", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])
FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("page_number", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
COUNT_CHECK_SCHEMA = T.StructType([
    T.StructField("partition", T.StringType()),
    T.StructField("expected_rows", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
])

SCHEMAS = {
    "invoice_lines": RAW_SCHEMA,
    "vendor_aliases": VENDOR_ALIAS_SCHEMA,
    "category_aliases": CATEGORY_ALIAS_SCHEMA,
    "store_versions": STORE_HISTORY_SCHEMA,
    "feed_pages": FEED_PAGE_SCHEMA,
    "count_checks": COUNT_CHECK_SCHEMA,
    "count_ledger": COUNT_CHECK_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Path of table ``name`` in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed raw invoice lines, all text."""
    return read_table(spark, source_dir, "invoice_lines")


def vendor_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vendor alias list."""
    return read_table(spark, source_dir, "vendor_aliases")


def category_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category alias list with groups and spirit types."""
    return read_table(spark, source_dir, "category_aliases")


def store_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved type-2 store history."""
    return read_table(spark, source_dir, "store_versions")


def feed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetched feed page attempts with their JSON bodies."""
    return read_table(spark, source_dir, "feed_pages")


def count_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source row counts per month, as checked over time."""
    return read_table(spark, source_dir, "count_checks")
