"""Putting months that were fetched again into the landed table, the staged table and the fact.

The source corrects and withdraws lines after they were landed.  A month whose pages all arrived is
complete: what it no longer holds was withdrawn.  A month with a page missing may add and correct
lines but loses none.  Only lines that differ are merged, so a second run rewrites nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from caskline.operators.incremental import in_partitions, merge_partitions, stored_copies
from caskline.operators.materialize import materialize
from caskline.operators.staging import stage_columns
from caskline.plans.build import STAGED_PARTITION, with_staged_partition
from caskline.sources.feed import PAGE_KEYS
from caskline.sources.landing import PARTITIONS, read_landed, stamp_batch, with_month_folders
from caskline.sources.tables import FEED_FIELDS

LINE = "invoice_line_no"


def month_states(fetched: DataFrame) -> DataFrame:
    """``(month, pages, missing_pages)`` of fetched pages; a month without missing pages is complete."""
    pages = fetched.groupBy(*PAGE_KEYS).agg(F.max("fetched").alias("fetched"))
    return pages.groupBy("month").agg(F.count(F.lit(1)).alias("pages"),
                                      F.count_if(~F.col("fetched")).alias("missing_pages"))


def landed_changes(spark: SparkSession, landed_path: str, records: DataFrame, complete: list[str]) -> DataFrame:
    """Lines that differ between the landed table and newly fetched ``records``, one row per line.

    ``old`` and ``new`` hold the raw fields, NULL where a line was added or withdrawn.  Of the landed
    table only the complete months and the partitions that hold fetched lines are read.
    """
    landed = read_landed(spark, landed_path)
    fields = F.struct(*FEED_FIELDS)
    new = materialize(records.select(LINE, fields.alias("new")))
    stored = stored_copies(spark, landed_path, landed.schema, new.select(LINE), LINE, PARTITIONS)
    differing = (new.join(stored.select(LINE, fields.alias("old")), LINE, "left")
                 .where(~F.col("new").eqNullSafe(F.col("old"))).select(LINE, "old", "new"))
    folders = [Row(year=int(month[:4]), month=int(month[5:])) for month in complete]
    withdrawn = (in_partitions(landed, folders, PARTITIONS).where(F.left("date", F.lit(7)).isin(complete))
                 .join(new.select(LINE), LINE, "left_anti")
                 .select(LINE, fields.alias("old"), F.lit(None).cast(new.schema["new"].dataType).alias("new")))
    return materialize(differing.unionByName(withdrawn))


def apply_refetch(spark: SparkSession, records: DataFrame, complete: list[str], load_id: str, landed_path: str,
                  staged_path: str, fact_path: str, to_fact: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bring all three tables in line with newly fetched ``records``; returns the changed lines.

    ``complete`` lists the months (``YYYY-MM``) of which every page was fetched.  New versions are
    stamped with ``load_id``, which must be later than every landed load.  The landed table is written
    last: after a stop before that, the next run finds the same changes again.
    """
    changes = landed_changes(spark, landed_path, records, complete)
    lines = with_month_folders(stamp_batch(changes.where(F.col("new").isNotNull()).select("new.*"), load_id))
    gone = changes.where(F.col("new").isNull()).select(LINE)
    staged, gone_ids = with_staged_partition(stage_columns(lines)), gone.withColumnRenamed(LINE, "invoice_id")
    merge_partitions(spark, fact_path, to_fact(staged.drop(STAGED_PARTITION)), "invoice_id", ["sales_month"],
                     sort_cols=["invoice_id"], removed=gone_ids)
    merge_partitions(spark, staged_path, staged, "invoice_id", [STAGED_PARTITION], sort_cols=["invoice_id"], removed=gone_ids)
    merge_partitions(spark, landed_path, lines, LINE, PARTITIONS, sort_cols=[LINE], removed=gone)
    change = (F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "WITHDRAWN").otherwise("CHANGED"))
    return changes.select(LINE, change.alias("change"), F.col("old.date").alias("old_date"),
                          F.col("old.sale_dollars").alias("old_dollars"), F.col("new.date").alias("new_date"),
                          F.col("new.sale_dollars").alias("new_dollars"))
