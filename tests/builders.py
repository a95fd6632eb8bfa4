"""Small hand-built inputs for tests; every name and value in them is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caskline.plans.fact import FACT_COLUMNS
from caskline.sources.tables import RAW_COLUMNS, RAW_SCHEMA

FACT_SCHEMA = T.StructType([
    T.StructField(c, {
        "transaction_date": T.DateType(), "sales_month": T.DateType(),
        "calendar_year": T.LongType(), "calendar_month": T.LongType(),
        "bottles_sold": T.LongType(), "revenue": T.DoubleType(),
        "volume_liters_sold": T.DoubleType(), "volume_gallons_sold": T.DoubleType(),
        "price_per_liter": T.DoubleType(), "avg_unit_price": T.DoubleType(),
    }.get(c, T.StringType())) for c in FACT_COLUMNS])


def raw_lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw invoice lines; unspecified fields get plausible text values."""
    defaults = {
        "date": "2025-01-15T00:00:00.000", "store": "1", "name": "SHOP", "address": "1 MAIN ST",
        "city": "TOWN", "zipcode": "50000", "county": "NORTH", "category": "1",
        "category_name": "GRAIN VODKAS", "vendor_no": "7", "vendor_name": "ACME LLC",
        "itemno": "11", "im_desc": "ACME 750", "pack": "12", "bottle_volume_ml": "750",
        "state_bottle_cost": "5.0", "state_bottle_retail": "7.5", "sale_bottles": "2",
        "sale_dollars": "15.0", "sale_liters": "1.5", "sale_gallons": "0.4",
        "row_id": None, "load_id": "1700000000.000000",
    }
    out = []
    for i, r in enumerate(rows):
        full = dict(defaults)
        full["invoice_line_no"] = f"INV-{i:011d}"
        full["row_id"] = f"R{i:013d}"
        full.update(r)
        out.append(tuple(full[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(out, RAW_SCHEMA)


def fact_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Fact lines; a row gives at least a date (or month) and revenue."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("transaction_date") or r.get("sales_month")
        full = {c: None for c in FACT_COLUMNS}
        full.update({
            "invoice_id": f"INV-{i:05d}", "transaction_date": d,
            "sales_month": d.replace(day=1) if d else None,
            "calendar_year": d.year if d else None, "calendar_month": d.month if d else None,
            "store_id": "1", "county": "NORTH", "city": "TOWN",
            "vendor_name_standardized": "V", "category_name_standardized": "C",
            "category_group": "G", "spirit_type": "S", "bottles_sold": 1,
            "volume_liters_sold": 1.0,
        })
        full.update(r)
        out.append(tuple(full[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(out, FACT_SCHEMA)


def month(y: int, m: int) -> dt.date:
    return dt.date(y, m, 1)


# The three-month series used by several cases: A sells 100 in January and 150
# in March; B sells 100, 50 and 50 in January, February and March.
def series(spark: SparkSession, entity_col: str) -> DataFrame:
    rows = [("A", 1, 100.0), ("A", 3, 150.0), ("B", 1, 100.0), ("B", 2, 50.0), ("B", 3, 50.0)]
    return fact_rows(spark, [{entity_col: e, "transaction_date": dt.date(2025, m, 10),
                              "revenue": v, "store_id": f"S{e}"} for e, m, v in rows])


def partitions_read(df: DataFrame) -> int:
    """How many partition folders the file scans of a query read."""
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan()
    plan = plan.executedPlan() if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec" else plan
    leaves = plan.collectLeaves()
    scans = [leaves.apply(k) for k in range(leaves.size())]
    return sum(scan.selectedPartitions().partitionCount() for scan in scans
               if scan.getClass().getSimpleName() == "FileSourceScanExec")
