"""The line-grain sales fact.

One row per invoice line with calendar parts and unit economics.  Returns are
kept with negative revenue, so every downstream figure is net of returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskline.functions.casts import safe_divide
from caskline.operators.staging import core_sales, stage_sales
from caskline.operators.standardize import standardize_sales

FACT_COLUMNS = [
    "invoice_id", "transaction_date", "sales_month", "calendar_year", "calendar_month",
    "vendor_name_standardized", "category_name_standardized", "category_group", "spirit_type",
    "store_id", "store_name", "county", "city", "item_id", "item_description", "bottles_sold",
    "revenue", "volume_liters_sold", "volume_gallons_sold", "price_per_liter", "avg_unit_price",
]


def fact_sales(standardized: DataFrame) -> DataFrame:
    """Fact rows from standardized sales: month, year, month number, price per litre and per bottle."""
    d = F.col("transaction_date")
    return standardized.select(
        "invoice_id",
        "transaction_date",
        F.trunc(d, "month").alias("sales_month"),
        F.year(d).cast("bigint").alias("calendar_year"),
        F.month(d).cast("bigint").alias("calendar_month"),
        "vendor_name_standardized",
        "category_name_standardized",
        "category_group",
        "spirit_type",
        "store_id",
        "store_name",
        "county",
        "city",
        "item_id",
        "item_description",
        "bottles_sold",
        "revenue",
        "volume_liters_sold",
        "volume_gallons_sold",
        safe_divide("revenue", "volume_liters_sold").alias("price_per_liter"),
        safe_divide("revenue", "bottles_sold").alias("avg_unit_price"),
    )


def fact_from_staged(staged: DataFrame, vendor_aliases: DataFrame, category_aliases: DataFrame) -> DataFrame:
    """Staged lines to fact rows: core, standardize, fact."""
    return fact_sales(standardize_sales(core_sales(staged), vendor_aliases, category_aliases))


def build_fact(raw: DataFrame, vendor_aliases: DataFrame, category_aliases: DataFrame) -> DataFrame:
    """Raw landed lines to the fact in one lazy plan: stage, core, standardize, fact."""
    return fact_from_staged(stage_sales(raw), vendor_aliases, category_aliases)
