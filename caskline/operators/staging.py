"""Staging: from landed raw text to typed, cleaned sales lines.

``stage_sales`` keeps the newest landed version of each invoice line, renames
the ids, cleans six text columns and casts dates and numbers leniently (a bad
value becomes NULL, the row stays).  ``core_sales`` fills missing geography and
classifies sales and returns.  ``latest_store`` picks each store's attributes
from its newest line as input to the store history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.casts import to_double, to_iso_day, to_long
from caskline.functions.text import clean_upper
from caskline.operators.dedup import keep_newest, newest_landed

# Value given to missing city and county.
UNASSIGNED = "UNASSIGNED"

STAGED_COLUMNS = [
    "invoice_id", "store_id", "vendor_id", "item_id", "transaction_date", "store_name",
    "city", "county", "category_name", "vendor_name", "item_description", "pack_size",
    "bottle_volume_ml", "state_bottle_cost", "state_bottle_retail", "bottles_sold",
    "revenue", "volume_liters_sold", "volume_gallons_sold", "row_id", "load_id",
]
CORE_COLUMNS = STAGED_COLUMNS[:-2] + ["transaction_type", "is_return"]


def stage_columns(raw: DataFrame) -> DataFrame:
    """Rename, clean and cast raw columns; no deduplication."""
    return raw.select(
        F.col("invoice_line_no").alias("invoice_id"),
        F.col("store").alias("store_id"),
        F.col("vendor_no").alias("vendor_id"),
        F.col("itemno").alias("item_id"),
        to_iso_day("date").alias("transaction_date"),
        clean_upper("name").alias("store_name"),
        clean_upper("city").alias("city"),
        clean_upper("county").alias("county"),
        clean_upper("category_name").alias("category_name"),
        clean_upper("vendor_name").alias("vendor_name"),
        clean_upper("im_desc").alias("item_description"),
        to_long("pack").alias("pack_size"),
        to_double("bottle_volume_ml").alias("bottle_volume_ml"),
        to_double("state_bottle_cost").alias("state_bottle_cost"),
        to_double("state_bottle_retail").alias("state_bottle_retail"),
        to_long("sale_bottles").alias("bottles_sold"),
        to_double("sale_dollars").alias("revenue"),
        to_double("sale_liters").alias("volume_liters_sold"),
        to_double("sale_gallons").alias("volume_gallons_sold"),
        F.col("row_id"),
        F.col("load_id"),
    )


def stage_sales(raw: DataFrame) -> DataFrame:
    """Staged sales: one row per invoice_id, the newest landed version, typed and cleaned."""
    return stage_columns(newest_landed(raw))


def fill_geography(df: DataFrame, default: str = UNASSIGNED) -> DataFrame:
    """NULL city and county become ``default``; an empty string stays empty."""
    return df.withColumns({
        "city": F.coalesce(F.col("city"), F.lit(default)),
        "county": F.coalesce(F.col("county"), F.lit(default)),
    })


def classify_transactions(df: DataFrame) -> DataFrame:
    """Revenue <= 0 is a RETURN (zero included); anything else, NULL included, a SALE."""
    is_return = F.coalesce(F.col("revenue") <= 0, F.lit(False))
    return df.withColumns({
        "transaction_type": F.when(is_return, F.lit("RETURN")).otherwise(F.lit("SALE")),
        "is_return": is_return,
    })


def core_sales(staged: DataFrame) -> DataFrame:
    """Core sales: filled geography, sale/return class, load metadata dropped."""
    return classify_transactions(fill_geography(staged)).select(*CORE_COLUMNS)


def latest_store(staged: DataFrame) -> DataFrame:
    """Each store's attributes from its newest line (load_id, then date, then invoice_id)."""
    newest = keep_newest(staged, ["store_id"], [
        F.col("load_id").desc(),
        F.col("transaction_date").desc_nulls_last(),
        F.col("invoice_id").desc(),
    ])
    return fill_geography(newest).select(
        "store_id", "store_name", "city", "county", F.col("load_id").alias("ingested_at"))
